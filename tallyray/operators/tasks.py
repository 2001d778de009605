"""Helpers for running NumPy inside Spark tasks to compute columns and partial sums."""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, LongType, StructType

from tallyray.functions.hashing import uniform
from tallyray.kernels.arrays import rebatch

# Rows processed per batch within a task, regardless of the session's Arrow batch size.
BATCH_ROWS = 256

# Partial sums whose total size exceeds this are aggregated through a shuffle before being collected.
MAX_COLLECTED_BYTES = 64 << 20

_SLICE_SCHEMA = (
    StructType()
    .add("start", LongType())
    .add("lane", LongType())
    .add("values", BinaryType())
)
_VALUES_PER_SLICE = 1 << 16
_MAX_COLLECTED_PARTIALS = 512


def map_columns(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], Sequence[pa.Array | np.ndarray | list]],
    added_ddl: str,
    drops: Sequence[str] = (),
    rows: int = BATCH_ROWS,
) -> DataFrame:
    """Add or replace the columns declared in ``added_ddl``, computing them per batch with ``batch_fn``."""
    added_schema = StructType.fromDDL(added_ddl)
    passthrough_schema = StructType(
        [
            field
            for field in df.schema
            if field.name not in (*drops, *added_schema.names)
        ]
    )
    passthrough_names = passthrough_schema.names
    added_fields = to_arrow_schema(added_schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, rows):
            added_columns = [
                pa.array(values, field.type)
                for values, field in zip(batch_fn(batch), added_fields, strict=True)
            ]
            yield pa.record_batch(
                [*batch.select(passthrough_names).columns, *added_columns],
                [*passthrough_names, *added_fields.names],
            )

    return df.mapInArrow(map_batches, StructType([*passthrough_schema, *added_schema]))


def sum_over_tasks(
    df: DataFrame,
    partial: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    size: int,
    tasks: int,
    dtype: type = np.float64,
    collected_bytes: int = MAX_COLLECTED_BYTES,
) -> np.ndarray:
    """Sum the vectors of length ``size`` that ``partial`` returns for each of at most ``tasks`` partitions.

    Vectors are serialized in slices. When there are many, executors pre-aggregate them by slice, so the
    driver collects at most ``collected_bytes`` (or one vector, if larger), regardless of cluster size.
    """
    max_partials = max(
        1,
        min(
            _MAX_COLLECTED_PARTIALS,
            collected_bytes // (size * np.dtype(dtype).itemsize),
        ),
    )
    slice_starts = range(0, size, _VALUES_PER_SLICE)
    n_salts = max(1, min(max_partials, math.isqrt(tasks) // len(slice_starts)))

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vector = np.reshape(partial(batches), size)
        salt = TaskContext.get().partitionId() % n_salts
        for start in slice_starts:
            yield _encode_slice(
                start,
                salt,
                vector[start : start + _VALUES_PER_SLICE].astype(dtype, copy=False),
            )

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = {}
        for start, salt, values in _decode_slices(batches, dtype):
            sums[start, salt] = sums.get((start, salt), 0) + values
        for (start, salt), values in sums.items():
            yield _encode_slice(start, salt, values)

    slices_df = df.coalesce(tasks).mapInArrow(compute_partial_sums, _SLICE_SCHEMA)
    if tasks > max_partials:
        slices_df = slices_df.repartition(
            min(tasks, n_salts * len(slice_starts)), "start", "lane"
        ).mapInArrow(merge_partial_sums, _SLICE_SCHEMA)
    total = np.zeros(size, dtype)
    for start, _, values in _decode_slices(slices_df.toArrow().to_batches(), dtype):
        total[start : start + len(values)] += values
    return total


def _encode_slice(start: int, salt: int, values: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"start": [start], "lane": [salt], "values": [values.tobytes()]}
    )


def _decode_slices(
    batches: Iterator[pa.RecordBatch], dtype: type
) -> Iterator[tuple[int, int, np.ndarray]]:
    for batch in batches:
        for start, salt, values in zip(*batch.columns):
            yield start.as_py(), salt.as_py(), np.frombuffer(values.as_buffer(), dtype)


def draw_sample(
    df: DataFrame, key: str, n_rows: int, size: int, seed: int
) -> DataFrame:
    """Draw a reproducible uniform sample of at most ``size`` out of ``n_rows`` rows, sorting only about ``2 * size``."""
    candidates_df = df.withColumn("draw", uniform(seed, "sample", key)).where(
        F.col("draw") * n_rows < 2 * size + 50
    )
    return candidates_df.orderBy("draw").limit(size).drop("draw")


def collect_sample(
    df: DataFrame, key: str, n_rows: int, size: int, seed: int
) -> pa.Table:
    """Collect the result of :func:`draw_sample` as an Arrow table, for choosing cut points or landmarks."""
    return draw_sample(df, key, n_rows, size, seed).toArrow()
