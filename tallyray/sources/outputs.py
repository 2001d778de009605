"""Versioned output tables for jobs.

A table is never overwritten in place. Each write goes to a new ``<table>/vNNNNNN`` directory of plain
Parquet, and readers use the latest version with Spark's ``_SUCCESS`` marker. An interrupted job
therefore leaves the previous result readable, and a rerun never sees partial output or duplicate rows.
"""

import hashlib
import re
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyray.runtime import new_scratch_path, run_concurrently
from tallyray.sources import storage

_VERSION_PATTERN = re.compile(r"v(?P<number>\d{6})(?:-(?P<stamp>\w+))?")
_SUCCESS_MARKER_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class OutputFolder:
    """The named tables of one job. Without a path they go to a new folder under ``spark.checkpoint.dir``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        fingerprint: str | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/") if path else new_scratch_path(spark, "output")
        self._stamp = fingerprint
        self._written: dict[str, str] = {}

    @classmethod
    def resumable(
        cls,
        spark: SparkSession,
        path: str | None,
        input_paths: Sequence[str],
        settings: object = None,
    ) -> "OutputFolder":
        """Create an output folder that reuses completed steps only if the input files and settings are unchanged."""
        if path is None:
            return cls(spark)
        files = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(list(input_paths))
        )
        listing_hash = files.agg(
            F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        ).first()[0]
        return cls(spark, path, _stamp(listing_hash, settings))

    def child(self, name: str, settings: object = None) -> "OutputFolder":
        """Return a subfolder whose fingerprint also includes ``settings``."""
        fingerprint = self._stamp if settings is None else _stamp(self._stamp, settings)
        return OutputFolder(self.spark, f"{self.path}/{name}", fingerprint)

    def write(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write ``df`` as a new table version and return a DataFrame that reads it back."""
        versions = self._versions(name)
        next_version = int(versions[-1]["number"]) + 1 if versions else 1
        path = f"{self.path}/{name}/v{next_version:06d}" + (
            f"-{self._stamp}" if self._stamp else ""
        )
        writer = (df.coalesce(1) if df.isLocal() else df).write
        writer.option(_SUCCESS_MARKER_KEY, "true").parquet(
            path, partitionBy=partition_by
        )
        self._written[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def write_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write independent tables concurrently."""
        return dict(
            zip(
                tables,
                run_concurrently(
                    self.spark,
                    [partial(self.write, *table) for table in tables.items()],
                ),
            )
        )

    def step(
        self, name: str, build: Callable[[], DataFrame], partition_by: str | None = None
    ) -> DataFrame:
        """Reuse the table if a previous attempt completed it; otherwise build and write it."""
        if not self.is_finished(name):
            return self.write(name, build(), partition_by)
        # An empty partitioned table has no data files to infer the schema from.
        reader = (
            self.spark.read.schema(build().schema) if partition_by else self.spark.read
        )
        return reader.parquet(self.location(name))

    def steps(self, **builders: Callable[[], DataFrame]) -> dict[str, DataFrame]:
        """Run independent steps concurrently."""
        return dict(
            zip(
                builders,
                run_concurrently(
                    self.spark, [partial(self.step, *item) for item in builders.items()]
                ),
            )
        )

    def is_finished(self, name: str) -> bool:
        """Return whether the table's latest complete version was built from this run's inputs and settings."""
        version = self._newest_complete(name)
        return version is not None and version["stamp"] == self._stamp

    def names(self) -> list[str]:
        """Return the sorted names of all tables and subfolders, including incomplete ones."""
        return storage.list_dir(self.spark, self.path)

    def location(self, name: str) -> str:
        """Return the Parquet directory of the table's latest complete version."""
        version = self._newest_complete(name)
        if version is None:
            raise FileNotFoundError(f"no complete table {name!r} in {self.path}")
        return f"{self.path}/{name}/{version[0]}"

    def read(self, *names: str) -> DataFrame:
        """Read one table, or several with the same schema."""
        return self.spark.read.parquet(*map(self.location, names))

    def discard(self, name: str) -> None:
        """Delete the version of a superseded table that this instance last wrote, if any. Older versions are kept."""
        if name in self._written:
            storage.remove(self.spark, self._written.pop(name))

    def _versions(self, name: str) -> list[re.Match]:
        return list(
            filter(
                None,
                map(
                    _VERSION_PATTERN.fullmatch,
                    storage.list_dir(self.spark, f"{self.path}/{name}"),
                ),
            )
        )

    def _newest_complete(self, name: str) -> re.Match | None:
        for version in reversed(self._versions(name)):
            if storage.exists(self.spark, f"{self.path}/{name}/{version[0]}/_SUCCESS"):
                return version
        return None


def _stamp(*parts: object) -> str:
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:12]


def write_scratch_table(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared scratch directory until the application exits.

    Unlike a checkpoint, this allows column pruning in later scans, which matters for tables with pixel data.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "scratch")
    df.write.parquet(path)
    storage.remove(spark, path, at_exit=True)
    return spark.read.schema(df.schema).parquet(path)
