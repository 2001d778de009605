"""Read posts and X-rays from a data directory's tables, falling back to the raw files.

Raw files are reloaded for every job. Unreadable records are skipped here and reported by the ingest jobs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyray.domain import CLASS_FOLDERS, IMAGE_SIZE
from tallyray.functions.numeric import nan_to_null
from tallyray.operators.images import resize_images
from tallyray.sources import post_csv
from tallyray.sources.image_files import is_loaded, read_class_files
from tallyray.sources.image_formats import decode_any_format
from tallyray.sources.outputs import write_scratch_table
from tallyray.sources.tables import has_table, read_table


def read_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``posts`` table with NaN in ``paid`` as null, falling back to the latest posts in the CSV exports."""
    if has_table(spark, data_dir, "posts"):
        return read_table(spark, data_dir, "posts").withColumn(
            "paid", nan_to_null("paid")
        )
    posts = post_csv.get_latest_posts(
        write_scratch_table(
            post_csv.parse_lines(post_csv.read_export_lines(spark, data_dir))
        )
    )
    row_id, *value_columns = posts.columns
    null_page_id = F.lit(None).cast("bigint").alias("page_id")
    return _persist_and_validate(
        posts.select(row_id, null_page_id, *value_columns),
        f"{data_dir} has neither posts.parquet nor CSV posts",
    )


def read_images(
    spark: SparkSession, data_dir: str, side: int | None = None
) -> DataFrame:
    """Read ``xray_images``, falling back to readable files in the class folders. Resizes to ``side`` if given."""
    if has_table(spark, data_dir, "xray_images"):
        images = read_table(spark, data_dir, "xray_images")
        skip_resize = (
            side is None
            or images.filter(
                (F.col("height") != side) | (F.col("width") != side)
            ).isEmpty()
        )
        return (
            images if skip_resize else resize_images(images, side, side, rounded=True)
        )
    side = side or IMAGE_SIZE
    decoded = decode_any_format(read_class_files(spark, data_dir), side).filter(
        is_loaded()
    )
    size_exprs = (f"{side} as height", f"{side} as width")
    images = decoded.selectExpr(
        "file_id as image_id", "bigint(null) as site_id", "label", *size_exprs, "pixels"
    )
    return _persist_and_validate(
        images,
        f"{data_dir} has neither xray_images.parquet nor images in {', '.join(CLASS_FOLDERS)}",
    )


def _persist_and_validate(df: DataFrame, error_message: str) -> DataFrame:
    stored = write_scratch_table(df)
    if stored.isEmpty():
        raise FileNotFoundError(error_message)
    return stored
