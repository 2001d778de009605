"""Helpers for building small input tables and comparing results."""

import hashlib
import io
import math
import struct
import zipfile
import zlib
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tallyray.runtime import create_local_df
from tallyray.sources.tables import SCHEMAS

NOON = datetime(2024, 1, 1, 12)
HEADER = ",page_total_likes,type,category,post_month,post_weekday,post_hour,paid,total_reach,total_interactions"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "float": pa.float32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<float>": pa.list_(pa.float32()),
    "array<double>": pa.list_(pa.float64()),
}


def write_table(data_dir, name, rows, part="part-0") -> str:
    """Write rows (tuples in column order) as a Parquet part file of an input table and return the data directory."""
    fields = [field.split() for field in SCHEMAS[name].split(", ")]
    columns = {
        column: pa.array([row[i] for row in rows], _ARROW_TYPES[dtype])
        for i, (column, dtype) in enumerate(fields)
    }
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), table_dir / f"{part}.parquet")
    return str(data_dir)


def read_rows(data_dir, name) -> list[tuple]:
    """Read an input table's rows as tuples without using Spark."""
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    ]


def run_sql(data_dir, sql) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in a data directory and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def collect_rows(df) -> list[tuple]:
    """Collect a DataFrame's rows as plain tuples."""
    return [tuple(row.values()) for row in df.toArrow().to_pylist()]


def assert_rows(actual, expected, rel=1e-7, tolerance=1e-9):
    """Assert that rows match in any order, comparing floats approximately and treating an expected NaN as null."""
    actual = actual if isinstance(actual, list) else collect_rows(actual)
    actual, expected = sorted(actual, key=_sort_key), sorted(
        (tuple(map(_normalize_value, row)) for row in expected), key=_sort_key
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if not _is_close(actual_row, expected_row, rel, tolerance):
            raise AssertionError(
                f"{str(actual_row)[:500]} != {str(expected_row)[:500]}"
            )


def _normalize_value(value):
    value = value.tolist() if isinstance(value, np.ndarray | np.generic) else value
    return None if isinstance(value, float) and math.isnan(value) else value


def _sort_key(row):
    exact_values = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float | list)
    ]
    return exact_values, [
        float(f"{value:.6g}") for value in row if isinstance(value, float)
    ]


def _is_close(actual, expected, rel, tolerance):
    if actual == expected:
        return True
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            _is_close(a, b, rel, tolerance) for a, b in zip(actual, expected)
        )
    return (
        isinstance(actual, float)
        and expected is not None
        and math.isclose(actual, expected, rel_tol=rel, abs_tol=tolerance)
    )


def train_mask(keys, seed=42) -> np.ndarray:
    """Return a boolean mask of the training keys: the first 80% when sorted by seeded MD5 hash."""
    order = np.argsort(
        [hashlib.md5(f"{seed}:{key}".encode()).hexdigest() for key in keys]
    )
    return np.isin(np.arange(len(order)), order[: len(order) * 4 // 5])


def png_bytes(image, filters=(0,)) -> bytes:
    """Encode a ``(height, width[, channels])`` array as an 8-bit PNG, cycling through the given scanline filters."""
    image = np.atleast_3d(np.asarray(image, int))
    height, width, channels = image.shape
    padded = np.pad(image, ((1, 0), (1, 0), (0, 0)))
    left = padded[1:, :-1]
    up = padded[:-1, 1:]
    upper_left = padded[:-1, :-1]
    neighbours = np.stack([left, up, upper_left])
    paeth = np.choose(
        np.abs(neighbours - (left + up - upper_left)).argmin(axis=0), neighbours
    )
    predictors = [0 * image, left, up, (left + up) // 2, paeth]
    filter_types = (filters[row % len(filters)] for row in range(height))
    scanlines = (
        bytes(
            [
                filter_type,
                *((image - predictors[filter_type])[row].ravel() % 256).tolist(),
            ]
        )
        for row, filter_type in enumerate(filter_types)
    )
    data = zlib.compress(b"".join(scanlines))
    header = struct.pack(
        ">IIBBBBB", width, height, 8, {1: 0, 2: 4, 3: 2, 4: 6}[channels], 0, 0, 0
    )
    chunks = (
        (b"IHDR", header),
        (b"IDAT", data[:5]),
        (b"IDAT", data[5:]),
        (b"IEND", b""),
    )
    return b"\x89PNG\r\n\x1a\n" + b"".join(
        struct.pack(">I", len(body))
        + tag
        + body
        + struct.pack(">I", zlib.crc32(tag + body))
        for tag, body in chunks
    )


def zip_bytes(members: dict[str, bytes], compression=zipfile.ZIP_DEFLATED) -> bytes:
    """Build an in-memory ZIP archive, preserving member names exactly."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in members.items():
            archive.writestr(zipfile.ZipInfo(name), content, compression)
    return buffer.getvalue()


def make_labelled_images(count, image_size=16, seed=0) -> list[tuple]:
    """Generate noisy ``xray_images`` rows. A bright band's vertical position encodes the label, even when mirrored."""
    rng, rows = np.random.default_rng(seed), []
    for image_id, label in enumerate(
        rng.choice(4, count, p=[0.5, 0.2, 0.1, 0.2]).tolist()
    ):
        image = rng.integers(40, 90, (image_size, image_size))
        image[label * image_size // 4 : (label + 1) * image_size // 4] += 120
        rows.append(
            (
                image_id * 3 + 2**33,
                image_id % 3 or None,
                label,
                image_size,
                image_size,
                image.ravel().astype(float).tolist(),
            )
        )
    return rows


def make_samples_df(spark, x, y):
    """Build a classifier input DataFrame with sample IDs starting at 0."""
    rows = zip(
        range(len(x)), np.asarray(y, int).tolist(), np.asarray(x, float).tolist()
    )
    return create_local_df(
        spark, rows, "sample_id bigint, actual int, features array<double>"
    )
