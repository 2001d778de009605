"""NumPy helpers for image processing inside Spark tasks."""

import numpy as np
from numpy.typing import ArrayLike

# ITU-R BT.601 luma weights of red, green and blue, in thousandths.
LUMA_WEIGHTS = np.array([299, 587, 114])

# Warp about this many pixels at a time so their coordinates stay in the CPU cache.
_WARP_CHUNK_PIXELS = 1 << 15


def gray(image: np.ndarray) -> np.ndarray:
    """Convert a ``(height, width, channels)`` image to grayscale, rounding half up. Alpha is ignored."""
    if image.shape[2] < 3:
        return image[:, :, 0]
    return ((image[:, :, :3] @ LUMA_WEIGHTS + 500) // 1000).astype(np.uint8)


def quantize(values: np.ndarray) -> np.ndarray:
    """Clip pixel values to 0-255 and round down, tolerating floating-point error just below an integer."""
    return np.clip(values + 1e-9, 0, 255).astype(np.uint8)


def _bilinear_taps(
    src_size: int, dst_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each output pixel's two source indices and the second one's weight, scaled by ``2 * dst_size``."""
    centres = np.clip(
        (2 * np.arange(dst_size) + 1) * src_size - dst_size,
        0,
        2 * dst_size * (src_size - 1),
    )
    lower, weight = np.divmod(centres, 2 * dst_size)
    return lower, np.minimum(lower + 1, src_size - 1), weight


def resize(image: np.ndarray, height: int, width: int) -> np.ndarray:
    """Resize an image using bilinear interpolation with half-pixel centres.

    Integer weights and a single final division keep results ending in .5 exact,
    so they can be rounded reliably.
    """
    top, bottom, y_weight = _bilinear_taps(image.shape[0], height)
    left, right, x_weight = _bilinear_taps(image.shape[1], width)
    rows = (
        image[top] * (2 * height - y_weight)[:, None]
        + image[bottom] * y_weight[:, None]
    )
    return (rows[:, left] * (2 * width - x_weight) + rows[:, right] * x_weight) / (
        4 * height * width
    )


def _nearest_pixel_indices(
    x_term: np.ndarray, y_term: np.ndarray, size: int
) -> np.ndarray:
    """Map offsets ``x_term + y_term`` from the centre to pixel indices. Out-of-bounds indices are >= ``size``."""
    # A matmul computes the outer sum several times faster than broadcasting, with identical rounding.
    offsets = np.dstack([y_term, np.ones_like(y_term)]) @ np.hstack(
        [np.ones_like(x_term), x_term]
    )
    offsets += size / 2
    return np.floor(offsets, out=offsets).astype(np.int32).view(np.uint32)


def _rotate_and_zoom(
    images: np.ndarray,
    x: np.ndarray,
    y: np.ndarray,
    degrees: np.ndarray,
    zoom: ArrayLike,
) -> np.ndarray:
    """Sample rotated and zoomed images at offsets ``x`` (row vector) and ``y`` (column vector) from the centre."""
    count, height, width = images.shape
    cos = np.cos(np.radians(degrees)) / zoom
    sin = np.sin(np.radians(degrees)) / zoom
    columns = _nearest_pixel_indices(x * cos, y * sin, width)
    indices = _nearest_pixel_indices(-x * sin, y * cos, height)
    in_bounds = (columns < width) & (indices < height)
    indices += height * np.arange(count, dtype=np.uint32)[:, None, None]
    indices *= width
    indices += columns
    return images.take(indices, mode="clip") * in_bounds.view(np.uint8)


def warp(
    images: np.ndarray,
    angle: ArrayLike,
    zoom: ArrayLike,
    shift_x: ArrayLike,
    shift_y: ArrayLike,
    flipped: ArrayLike,
    second_angle: ArrayLike,
) -> np.ndarray:
    """Rotate clockwise, zoom, translate, optionally flip horizontally, then rotate again.

    Uses nearest-neighbour sampling and fills out-of-bounds pixels with black. Accepts a single image
    or a batch; each transform parameter can be a scalar or one value per image.
    """
    height, width = images.shape[-2:]
    warped = images.reshape(-1, height, width).copy()
    params = np.empty((6, len(warped)))
    for row, values in zip(
        params, (angle, zoom, shift_x, shift_y, second_angle, flipped)
    ):
        row[:] = values
    needs_warp = (params[:5].T != (0, 1, 0, 0, 0)).any(axis=1)
    flip_only = ~needs_warp & (params[5] != 0)
    warped[flip_only] = warped[flip_only, :, ::-1]
    x = np.arange(width) - (width - 1) / 2
    y = np.arange(height)[:, None] - (height - 1) / 2
    warp_indices = np.flatnonzero(needs_warp)
    step = max(1, _WARP_CHUNK_PIXELS // (height * width))
    for chunk in (
        warp_indices[i : i + step] for i in range(0, len(warp_indices), step)
    ):
        first_degrees, scale, dx, dy, second_degrees, flip = params[
            :, chunk, None, None
        ]
        rotated = _rotate_and_zoom(
            warped[chunk], np.where(flip, -x, x) - dx, y - dy, first_degrees, scale
        )
        warped[chunk] = _rotate_and_zoom(rotated, x, y, second_degrees, 1.0)
    return warped.reshape(images.shape)
