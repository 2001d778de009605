"""Per-image transformations that never shuffle image data.

``pixels`` stores an image in row-major order, as ``array<float>`` or packed as one byte per pixel. Packed
images are a quarter of the size and transfer to Python in a single copy, so jobs that read images more
than once pack them first. Functions that take grayscale images accept both formats.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyray.domain import MAX_PIXEL_VALUE
from tallyray.functions.numeric import exact_sum
from tallyray.kernels import imaging
from tallyray.kernels.arrays import rebatch, to_bytes, to_list_array, to_matrix
from tallyray.operators.tasks import BATCH_ROWS, map_columns


@dataclass(frozen=True)
class PixelScaling:
    """Scales pixels as ``(pixel - mean) / sd`` using global statistics. The defaults scale to [0, 1]."""

    mean: float = 0.0
    sd: float = float(MAX_PIXEL_VALUE)

    @property
    def is_defined(self) -> bool:
        """Whether ``sd`` is finite and positive. False if fitted on empty or constant data."""
        return math.isfinite(self.sd) and self.sd > 0

    def apply(self, pixels: np.ndarray, dtype: type = np.float64) -> np.ndarray:
        """Scale grayscale values."""
        return (pixels.astype(dtype) - self.mean) / self.sd

    def undo(self, scaled: np.ndarray) -> np.ndarray:
        """Convert scaled values back to grayscale values."""
        return scaled * self.sd + self.mean


def with_pixel_stats(images: DataFrame, keep_pixels: bool = True) -> DataFrame:
    """Add ``pixel_count`` and exact ``pixel_sum`` and ``pixel_squares`` to each grayscale image.

    ``pixels`` is packed into bytes if ``keep_pixels`` is true and dropped otherwise.
    """

    def compute_stats(batch: pa.RecordBatch) -> list:
        raw_pixels = to_matrix(batch["pixels"])
        pixels = raw_pixels.astype(np.uint8)
        if not np.array_equal(pixels, raw_pixels):
            raise ValueError(
                f"gray pixels must be whole numbers from 0 to {MAX_PIXEL_VALUE}"
            )
        sum_squares = np.square(pixels, dtype=np.uint16).sum(axis=1, dtype=np.int64)
        stats = [
            np.full(len(pixels), pixels.shape[1]),
            pixels.sum(axis=1, dtype=np.int64),
            sum_squares,
        ]
        return [*stats, to_bytes(pixels)] if keep_pixels else stats

    schema = "pixel_count bigint, pixel_sum bigint, pixel_squares bigint" + (
        ", pixels binary" if keep_pixels else ""
    )
    return map_columns(images, compute_stats, schema, drops=["pixels"])


def sums_by_position(images: DataFrame, group_col: str) -> DataFrame:
    """Compute ``n`` and exact ``total`` and ``squares`` per ``group_col``, ``pixel_row`` and ``pixel_column``.

    Expects square grayscale images and a low-cardinality integer ``group_col``. Each task pre-aggregates
    its partition, so the shuffle size does not grow with the number of images in it.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums_by_code = {}
        for batch in rebatch(batches, BATCH_ROWS):
            pixels = to_matrix(batch["pixels"]).astype(np.int64)
            codes = batch[group_col].to_numpy()
            for code in np.unique(codes):
                group_pixels = pixels[codes == code]
                partial_sums = [
                    np.full(group_pixels.shape[1], len(group_pixels)),
                    group_pixels.sum(axis=0),
                    np.square(group_pixels).sum(axis=0),
                ]
                sums_by_code[code] = sums_by_code.get(code, 0) + np.array(partial_sums)
        for code, partial_sums in sums_by_code.items():
            positions = np.divmod(
                np.arange(partial_sums.shape[1], dtype=np.int32),
                math.isqrt(partial_sums.shape[1]),
            )
            yield pa.record_batch(
                [np.full(partial_sums.shape[1], code), *positions, *partial_sums],
                [*keys, "n", "total", "squares"],
            )

    keys = [group_col, "pixel_row", "pixel_column"]
    schema = f"{' int, '.join(keys)} int, n bigint, total bigint, squares bigint"
    sum_exprs = (exact_sum(name).alias(name) for name in ("total", "squares"))
    return (
        images.select(group_col, "pixels")
        .mapInArrow(aggregate_partition, schema)
        .groupBy(*keys)
        .agg(F.sum("n").alias("n"), *sum_exprs)
    )


def scale_pixels(images: DataFrame, scaling: PixelScaling) -> DataFrame:
    """Convert grayscale ``pixels`` to scaled floats, or to null if the scaling is undefined."""
    if not scaling.is_defined:
        return images.withColumn("pixels", F.lit(None).cast("array<float>"))
    return _map_pixels(images, scaling.apply)


def unscale_pixels(images: DataFrame, scaling: PixelScaling) -> DataFrame:
    """Convert scaled ``pixels`` back to grayscale values."""
    return _map_pixels(images, scaling.undo)


def _map_pixels(
    images: DataFrame, transform: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    def transform_batch(batch: pa.RecordBatch) -> list:
        return [to_list_array(transform(to_matrix(batch["pixels"])), np.float32)]

    return map_columns(images, transform_batch, "pixels array<float>")


def resize_images(
    images: DataFrame, height: int, width: int, rounded: bool = False
) -> DataFrame:
    """Bilinearly resize float images of any size to ``height`` by ``width``, rounding half up if ``rounded``."""

    def resize_batch(batch: pa.RecordBatch) -> list:
        resized = np.array(
            [imaging.resize(image, height, width) for image in _to_image_arrays(batch)]
        )
        resized = np.floor(resized + 0.5) if rounded else resized
        return [
            [height] * len(batch),
            [width] * len(batch),
            to_list_array(resized, np.float32),
        ]

    return map_columns(
        images, resize_batch, "height int, width int, pixels array<float>", rows=32
    )


def resizing_errors(images: DataFrame, sides: Sequence[int]) -> DataFrame:
    """Return one row per float image and ``side``, with the ``rmse`` of resizing to that square size and back."""

    def compute_round_trip_rmse(image: np.ndarray, side: int) -> float:
        return np.sqrt(
            np.square(
                imaging.resize(imaging.resize(image, side, side), *image.shape) - image
            ).mean()
        )

    def compute_errors(batch: pa.RecordBatch) -> list:
        return [
            [
                [compute_round_trip_rmse(image, side) for side in sides]
                for image in _to_image_arrays(batch)
            ]
        ]

    errors_df = map_columns(
        images, compute_errors, "errors array<double>", drops=["pixels"], rows=32
    )
    rmse_by_side = F.explode(F.map_from_arrays(F.lit(list(sides)), "errors")).alias(
        "side", "rmse"
    )
    return errors_df.select("*", rmse_by_side).drop("errors")


def _to_image_arrays(batch: pa.RecordBatch) -> list[np.ndarray]:
    flat_images = batch["pixels"].to_numpy(zero_copy_only=False)
    return [
        pixels.reshape(height, -1)
        for pixels, height in zip(flat_images, batch["height"].to_pylist())
    ]


def pixel_rows(
    pixels_col: str = "pixels", height_col: str = "height", width_col: str = "width"
) -> Column:
    """Reshape a flat float image into an array of rows. ``flatten`` is the inverse."""
    row_indices = F.sequence(F.lit(0), F.col(height_col) - 1)
    return F.transform(
        row_indices,
        lambda row: F.slice(pixels_col, row * F.col(width_col) + 1, F.col(width_col)),
    )
