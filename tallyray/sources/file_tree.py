"""Distributed listing and reading of raw files in a directory tree.

Spark's built-in file sources skip empty files and names that start with ``.`` or ``_``. Every uploaded
file must be accounted for, so this module traverses the tree itself, breadth-first.
"""

from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyray.runtime import create_local_df, materialize, compute_task_count, union_all
from tallyray.sources import storage

LISTING_SCHEMA = (
    "file_id bigint, file_path string, modified_at timestamp_ntz, location string"
)

_FILES_PER_TASK = 2000
_BATCH_BYTES = 16 << 20


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified Hadoop path to a PyArrow filesystem and path for use in Python tasks."""
    if location.startswith("file:"):
        return fs.LocalFileSystem(), location.removeprefix("file:")
    return fs.FileSystem.from_uri(
        quote(location.replace("s3a://", "s3://", 1), safe="/:@")
    )


def repartition_files(paths: DataFrame, n_paths: int, partition_key: str) -> DataFrame:
    """Repartition paths based on their count, since their byte size does not reflect the work each one requires."""
    return paths.repartition(
        compute_task_count(paths.sparkSession, n_paths, 1, _FILES_PER_TASK),
        partition_key,
    )


def list_files(spark: SparkSession, folder: str, suffix: str = "") -> DataFrame:
    """Recursively list files whose lowercased name ends with ``suffix``, as repartitioned ``LISTING_SCHEMA`` rows.

    ``file_path`` is relative to ``folder``, and ``file_id`` is its hash. ``folder`` may also be a single file.
    """
    root = storage.qualify_path(spark, folder)

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = resolve_filesystem(root)
        for path in (
            base_path + path for batch in batches for path in batch["path"].to_pylist()
        ):
            file_info = filesystem.get_file_info(path)
            if entries := (
                [file_info]
                if file_info.is_file
                else filesystem.get_file_info(fs.FileSelector(path))
            ):
                columns = zip(
                    *(
                        (
                            e.path[len(base_path) :],
                            e.type.name,
                            (e.mtime_ns or 0) // 10**6,
                        )
                        for e in entries
                    )
                )
                yield pa.record_batch(
                    list(map(list, columns)), ["path", "kind", "millis"]
                )

    levels = []
    n_files = 0
    folders = create_local_df(spark, [[""]], "path string")
    n_folders = 1
    while n_folders:
        repartitioned = repartition_files(folders, n_folders, "path")
        levels.append(
            materialize(
                repartitioned.mapInArrow(
                    list_entries, "path string, kind string, millis bigint"
                )
            )
        )
        type_counts = dict(levels[-1].groupBy("kind").count().collect())
        folders = levels[-1].filter("kind = 'Directory'").select("path")
        n_files = n_files + type_counts.get("File", 0)
        n_folders = type_counts.get("Directory", 0)
    relative_path = F.substr("path", F.lit(2))
    files = union_all(levels).filter(
        (F.col("kind") == "File")
        & F.lower(F.concat(F.lit(root), "path")).endswith(suffix)
    )
    return repartition_files(files, n_files, "path").select(
        F.xxhash64(relative_path).alias("file_id"),
        relative_path.alias("file_path"),
        F.timestamp_add(
            "millisecond", "millis", F.expr("timestamp_ntz'1970-01-01 00:00:00'")
        ).alias("modified_at"),
        F.concat(F.lit(root), "path").alias("location"),
    )


def with_content(
    files: DataFrame, folder: str, path_column: str = "file_path"
) -> DataFrame:
    """Add file bytes as ``content``, resolving ``path_column`` relative to ``folder``. Supports batch and streaming."""
    root = storage.qualify_path(files.sparkSession, folder)

    def read_contents(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        filesystem, base_path = resolve_filesystem(root)
        for paths in batches:
            buffer, buffered_bytes = [], 0
            for n_read, relative_path in enumerate(paths.to_pylist(), start=1):
                with filesystem.open_input_file(
                    f"{base_path}/{relative_path}" if relative_path else base_path
                ) as file:
                    buffer.append(file.read())
                buffered_bytes += len(buffer[-1])
                if buffered_bytes >= _BATCH_BYTES or n_read == len(paths):
                    yield pa.array(buffer, pa.binary())
                    buffer, buffered_bytes = [], 0

    return files.withColumn(
        "content", F.arrow_udf(read_contents, "binary")(path_column)
    )
