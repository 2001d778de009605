"""Batch upserts into a plain Parquet table with one current row per key."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyray.runtime import union_all
from tallyray.sources.outputs import OutputFolder


def get_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_cols``. Partial aggregation reduces hot keys before the shuffle."""
    value_cols = [name for name in df.columns if name not in key_cols]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_cols))
    return (
        df.groupBy(*key_cols).agg(latest.alias("newest")).select(*key_cols, "newest.*")
    )


@dataclass(frozen=True)
class UpsertTable:
    """A table that keeps the row with the highest ``order`` per key, so late or replayed batches are safe.

    An upsert uses size-tiered compaction instead of rewriting the table. An existing part is merged in only
    if it covers no more batches than the new part has accumulated, so after n batches there are at most
    log2(n) + 1 parts and each row has been written at most that many times.
    """

    folder: OutputFolder
    schema: StructType | str
    keys: Sequence[str]
    order: Sequence[str]

    def upsert(self, df: DataFrame, distinct_keys: bool = False) -> DataFrame:
        """Atomically upsert one batch and return the stored part that now contains it.

        Set ``distinct_keys`` if keys are guaranteed to be unique within the batch, which can save a shuffle.
        """
        num_batches = self._batches()
        active_parts = _get_part_names(num_batches + 1)
        parts_to_compact = [
            part for part in _get_part_names(num_batches) if part not in active_parts
        ]
        if parts_to_compact or not distinct_keys:
            df = get_latest_per_key(
                union_all([df, *map(self._read_part, parts_to_compact)]),
                self.keys,
                self.order,
            )
        new_part = self.folder.write(
            active_parts[0], df.sortWithinPartitions(*self.keys)
        )
        for part in parts_to_compact:
            self.folder.discard(part)
        return new_part

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        parts = [self._read_part(part) for part in _get_part_names(self._batches())]
        if len(parts) > 1:
            return get_latest_per_key(union_all(parts), self.keys, self.order).select(
                *parts[0].columns
            )
        return parts[0] if parts else self.folder.spark.createDataFrame([], self.schema)

    def _read_part(self, part: str) -> DataFrame:
        return self.folder.spark.read.schema(self.schema).parquet(
            self.folder.location(part)
        )

    def _batches(self) -> int:
        committed_parts = (
            name
            for name in reversed(self.folder.names())
            if self.folder.is_finished(name)
        )
        return int(next(committed_parts, "through-0").removeprefix("through-"))


def _get_part_names(num_batches: int) -> list[str]:
    """Return the part names covering the first ``num_batches`` batches, newest first: one per set bit of the count."""
    return (
        [
            f"through-{num_batches:09d}",
            *_get_part_names(num_batches & (num_batches - 1)),
        ]
        if num_batches
        else []
    )
