"""Schemas and readers for the input tables, each stored as ``<name>.parquet`` in a data directory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tallyray.sources import storage

SCHEMAS = {
    "posts": (
        "row_id bigint, page_id bigint, page_total_likes bigint, type int, category int, post_month int, "
        "post_weekday int, post_hour int, paid double, total_reach bigint, total_interactions bigint"
    ),
    "post_files": "file_id bigint, file_path string, modified_at timestamp_ntz, content string",
    "post_predictions": "row_id bigint, model string, predicted double",
    "xray_archives": "archive_id bigint, folder string, modified_at timestamp_ntz, content binary",
    "xray_files": "file_id bigint, file_path string, modified_at timestamp_ntz, content binary",
    "xray_images": "image_id bigint, site_id bigint, label int, height int, width int, pixels array<float>",
    "xray_features": "sample_id bigint, split string, label int, features array<double>",
    "xray_scores": (
        "image_id bigint, run_id bigint, epoch int, split string, label int, logits array<double>, "
        "scored_at timestamp_ntz"
    ),
    "training_runs": (
        "run_id bigint, network string, augmentation string, optimizer string, learning_rate double, "
        "weight_decay double, dropout double, epochs int"
    ),
    "net_weights": (
        "unit_id bigint, network string, layer_no int, kind string, unit_no int, weights array<float>, bias float"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists in ``data_dir``."""
    return storage.exists(spark, table_path(data_dir, name))


def input_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the table's path if it exists, otherwise ``data_dir`` itself for reading raw files."""
    return table_path(data_dir, name) if has_table(spark, data_dir, name) else data_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def require_numeric(df: DataFrame, columns: Sequence[str]) -> None:
    """Raise a ``ValueError`` listing any of ``columns`` that are missing or non-numeric."""
    dtypes = {field.name: field.dataType for field in df.schema}
    errors = [
        f"{name} is {dtypes[name].simpleString() if name in dtypes else 'missing'}"
        for name in columns
        if not isinstance(dtypes.get(name), NumericType)
    ]
    if errors:
        raise ValueError(f"expected numeric columns, but {', '.join(errors)}")


def file_metadata_columns(
    spark: SparkSession, data_dir: str, path: Column, modified_at: Column
) -> list[Column]:
    """Build a raw file's ``file_id``, ``file_path`` and ``modified_at``. The ID hashes the path relative to ``data_dir``."""
    relative_path = F.substr(
        path, F.lit(len(storage.qualify_path(spark, data_dir)) + 2)
    )
    modified_utc = F.timestamp_add(
        "microsecond",
        F.unix_micros(modified_at),
        F.expr("timestamp_ntz'1970-01-01 00:00:00'"),
    )
    return [
        F.xxhash64(relative_path).alias("file_id"),
        relative_path.alias("file_path"),
        modified_utc.alias("modified_at"),
    ]
