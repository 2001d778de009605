"""Vectorized conversions between Arrow columns and NumPy matrices."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A matrix block of this size stays in the CPU cache while every row is multiplied by it.
_CACHE_BLOCK_BYTES = 256 << 10


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays or binary values (read as ``uint8``) to matrix rows."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if pa.types.is_nested(column.type):
        lengths = column.value_lengths()
        values = column.flatten().to_numpy(zero_copy_only=False)
    else:
        lengths = pc.binary_length(column)
        values = np.frombuffer(b"".join(column.drop_null().to_pylist()), np.uint8)
    if column.null_count or len(lengths.unique()) != 1:
        raise ValueError(
            f"expected values of one length, found lengths {lengths.unique().to_pylist()}"
        )
    return values.reshape(len(column), -1)


def to_list_array(
    rows: np.ndarray | Sequence[np.ndarray], dtype: type = np.float64
) -> pa.Array:
    """Convert rows to an Arrow list array, flattening each row."""
    offsets = np.r_[0, np.cumsum([row.size for row in rows])].astype(np.int32)
    values = (
        rows
        if isinstance(rows, np.ndarray)
        else np.concatenate([row.ravel() for row in rows])
    )
    return pa.ListArray.from_arrays(offsets, values.astype(dtype, copy=False).ravel())


def to_bytes(rows: np.ndarray) -> pa.Array:
    """Convert rows to an Arrow binary array with one byte per element."""
    return pa.array(
        [row.tobytes() for row in rows.astype(np.uint8, copy=False)], pa.binary()
    )


def rowwise_matmul(rows: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Compute ``rows @ matrix`` row by row, since rounding in a single matmul depends on a row's batch position."""
    row_vectors = np.ascontiguousarray(rows)[:, None]
    step = 1 + _CACHE_BLOCK_BYTES // max(1, matrix[0].nbytes)
    return sum(
        row_vectors[..., i : i + step] @ matrix[i : i + step]
        for i in range(0, len(matrix), step)
    )[:, 0]


def raise_malloc_trim_threshold() -> None:
    """Raise glibc's trim threshold so memory is reused across mini-batches, avoiding repeated page faults.

    glibc releases free memory to the OS beyond twice the largest block freed so far, counting only blocks under 32 MB.
    The block allocated here is never accessed, so it uses no physical memory.
    """
    np.empty(31 << 20, np.uint8)


def rebatch(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of exactly ``batch_size``. The last batch may be smaller."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        while buffered_rows + len(batch) >= batch_size:
            head = batch.slice(0, batch_size - buffered_rows)
            batch = batch.slice(batch_size - buffered_rows)
            yield pa.concat_batches([*buffer, head]) if buffered_rows else head
            buffer, buffered_rows = [], 0
        buffer.append(batch)
        buffered_rows += len(batch)
    if buffered_rows:
        yield pa.concat_batches(buffer)
