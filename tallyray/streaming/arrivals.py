"""Streaming file sources and helpers for running streaming queries.

Each job stores its checkpoint in its output folder. A rerun with the same directories processes only
new input, even after an interruption mid-batch. By default a job stops once it has processed all available
data, which suits scheduled runs. With a trigger interval such as ``every="30 seconds"``, it keeps running.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyray.runtime import create_local_df
from tallyray.sources import storage
from tallyray.sources.file_tree import LISTING_SCHEMA, list_files
from tallyray.sources.outputs import OutputFolder
from tallyray.sources.tables import SCHEMAS, has_table, table_path

# Maximum number of input files per micro-batch when processing a backlog.
FILES_PER_BATCH = 10_000

# By default, Spark ignores files more than a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream a table with its declared schema as Parquet files are added to it."""
    # The file stream source rejects a single-file path but accepts a glob, which matches a file or a directory.
    escaped_path = storage.escape_glob(table_path(data_dir, name))
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.option("maxFileAge", _MAX_FILE_AGE).parquet(
        f"{escaped_path[:-1]}[{escaped_path[-1]}]"
    )


@dataclass(frozen=True)
class FileStreamSource:
    """A streaming source over a ``table`` of files, or over the raw files in ``data_dir`` if that table is absent.

    Spark's file stream source skips empty and hidden files. Each raw file is therefore recorded once in the
    ``arrivals`` manifest table in the output folder, and the manifest is streamed instead.
    """

    output: OutputFolder
    data_dir: str
    table: str
    files_per_batch: int
    ending: str = ""

    @property
    def is_raw(self) -> bool:
        """Whether rows contain each file's location instead of its ``content``."""
        return not has_table(self.output.spark, self.data_dir, self.table)

    @property
    def _arrivals(self) -> str:
        return f"{self.output.path}/arrivals"

    def stream(self) -> DataFrame:
        """Return a stream of the existing files and any that :meth:`look` discovers later."""
        if not self.is_raw:
            return stream_table(
                self.output.spark, self.data_dir, self.table, self.files_per_batch
            )
        self.look()
        reader = self.output.spark.readStream.schema(LISTING_SCHEMA).options(
            maxFilesPerTrigger=1, maxFileAge=_MAX_FILE_AGE
        )
        return reader.parquet(self._arrivals)

    def look(self) -> None:
        """Append new raw files to the manifest, with at most ``files_per_batch`` entries per Parquet file."""
        if not self.is_raw:
            return
        spark = self.output.spark
        known_files = create_local_df(spark, [], LISTING_SCHEMA)
        if manifest_exists := storage.exists(spark, self._arrivals):
            known_files = spark.read.schema(LISTING_SCHEMA).parquet(self._arrivals)
        new_files = list_files(spark, self.data_dir, self.ending).join(
            known_files, "file_path", "left_anti"
        )
        if (count := new_files.count()) or not manifest_exists:
            writer = new_files.repartition(
                1 + count // self.files_per_batch
            ).write.mode("append")
            writer.option("maxRecordsPerFile", self.files_per_batch).parquet(
                self._arrivals
            )


def run_stream(
    writer: DataStreamWriter,
    output: OutputFolder,
    every: str | None,
    source: FileStreamSource | None = None,
) -> None:
    """Process all available input and return or, given a trigger interval, run until the query is stopped."""
    configured_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    query = configured_writer.option(
        "checkpointLocation", f"{output.path}/_checkpoint"
    ).start()
    try:
        if every and source:
            epoch_plus_interval = F.timestamp_seconds(F.lit(0)) + F.lit(every).cast(
                "interval"
            )
            poll_seconds = (
                output.spark.range(1)
                .select(F.unix_seconds(epoch_plus_interval))
                .first()[0]
            )
            while not query.awaitTermination(max(1, poll_seconds)):
                source.look()
        query.awaitTermination()
    finally:
        query.stop()


def append_exactly_once(
    df: DataFrame, source: FileStreamSource, name: str, every: str | None
) -> DataFrame:
    """Append a stream exactly once to a Parquet table partitioned by ``status``, and return the whole table."""
    output = source.output
    path = f"{source.output.path}/{name}"
    run_stream(
        df.writeStream.format("parquet").partitionBy("status").option("path", path),
        output,
        every,
        source,
    )
    return output.spark.read.schema(df.schema).parquet(path)


def stream_aggregate_updates(
    aggregation: DataFrame,
    write_batch: Callable[[DataFrame], object],
    output: OutputFolder,
    every: str | None,
) -> None:
    """Call ``write_batch`` with the aggregate rows updated by each micro-batch. A batch may be replayed."""
    writer = aggregation.writeStream.outputMode("update").foreachBatch(
        lambda updates, _: write_batch(updates)
    )
    run_stream(writer, output, every)
