"""Running NumPy over texts inside tasks, a bounded number of bytes at a time."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# What a task works on at once, whatever the session's Arrow batch size. A longer text is taken whole, on its own.
SLICE_BYTES = 1 << 20

# However short its text, a row needs working memory, so it counts as at least this many bytes.
_ROW_BYTES = 2048

Columns = Sequence[pa.Array | np.ndarray | list]


def slice_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows, in runs with at most ``size`` bytes of strings and binaries."""
    for batch in batches:
        sizes = np.zeros(len(batch), np.int64)
        for column in batch.columns:
            if column.type in (
                pa.string(),
                pa.large_string(),
                pa.binary(),
                pa.large_binary(),
            ):
                sizes += pc.binary_length(column).fill_null(0).to_numpy()
        before = np.r_[0, np.cumsum(np.maximum(sizes, _ROW_BYTES))]
        start = 0
        while start < len(batch):
            end = max(
                start + 1, np.searchsorted(before, before[start] + size, "right") - 1
            )
            yield batch.slice(start, end - start)
            start = end


def _to_record_batch(columns: Columns, fields: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, fields, strict=True)
    ]
    return pa.record_batch(arrays, schema=fields)


def arrow_struct_column(
    compute: Callable[[pa.RecordBatch], Columns],
    returns: str,
    size: int = SLICE_BYTES,
    **inputs: Column
) -> Column:
    """A struct with the fields ``returns``, which ``compute`` gives for each slice of the named ``inputs``.

    Only the inputs travel to Python. The column is marked so that a filter on it doesn't compute it again.
    """
    declared = StructType.fromDDL(returns)
    fields = to_arrow_schema(declared)

    def run(structs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in slice_batches(map(pa.RecordBatch.from_struct_array, structs), size):
            yield _to_record_batch(compute(part), fields).to_struct_array()

    packed = F.struct(*(column.alias(name) for name, column in inputs.items()))
    return F.arrow_udf(run, declared).asNondeterministic()(packed)


def map_slices(
    df: DataFrame,
    produce: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    returns: str,
    size: int = SLICE_BYTES,
) -> DataFrame:
    """The rows, any number of them, that ``produce`` yields column by column from each task's slices."""
    declared = StructType.fromDDL(returns)
    fields = to_arrow_schema(declared)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _to_record_batch(made, fields)
            for made in produce(slice_batches(batches, size))
        )

    return df.mapInArrow(run, declared)


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ``counts[i]`` items of every owner ``i``: each item's owner, and its number from 0 within the owner."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - (np.cumsum(counts) - counts)[owner]


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """The positions at which a run of equal values in all ``keys`` begins."""
    opens = np.ones(len(keys[0]), bool)
    opens[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(opens)


def group_into_lists(values: pa.Array | np.ndarray, counts: np.ndarray) -> pa.Array:
    """An array column whose row ``i`` holds the next ``counts[i]`` of ``values``."""
    return pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(counts)].astype(np.int32), values
    )


def splitmix_hash(values: np.ndarray, salt: np.ndarray | int = 0) -> np.ndarray:
    """A 64-bit hash of each ``uint64`` value and its salt, by the SplitMix64 generator's constants."""
    state = values + (np.atleast_1d(salt).astype(np.uint64) + np.uint64(1)) * np.uint64(
        0x9E3779B97F4A7C15
    )
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        state ^= state >> np.uint64(shift)
        state *= np.uint64(factor)
    state ^= state >> np.uint64(31)
    return state


def flatten_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column without nulls, end to end, and the bounds between its values."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


class EncodedWords(NamedTuple):
    """The words of several texts in order: word ``i`` is ``vocabulary[codes[i]]`` and lies in text ``owner[i]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    owner: np.ndarray


def split_words(texts: pa.Array) -> EncodedWords:
    """Split at white space. Work on the vocabulary is then done once per distinct word."""
    # Untrimmed, the white space that ends a batch can come back as a word.
    pieces = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(texts))
    encoded = pieces.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    owner = pc.list_parent_indices(pieces).to_numpy()
    filled = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
    return EncodedWords(encoded.dictionary, codes[filled], owner[filled])
