"""Principal component analysis (PCA) of images.

The exact fit scans the images once and aggregates their Gram matrix across tasks. The approximate
fit takes several passes but never materializes that matrix, so it also handles larger images.
The amount of data collected to the driver depends only on the pixels per image, not the image count.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyray.kernels import imaging
from tallyray.kernels.arrays import (
    rebatch,
    rowwise_matmul,
    to_bytes,
    to_list_array,
    to_matrix,
)
from tallyray.operators.images import PixelScaling
from tallyray.operators.preparation import PreparedImages
from tallyray.operators.splitting import TRAIN
from tallyray.operators.tasks import BATCH_ROWS, map_columns, sum_over_tasks
from tallyray.runtime import compute_task_count

# Pixels centered on mid-gray have magnitude at most 2**7, so products over 2**10 images sum exactly in float32.
_MID_GRAY, _EXACT_ROWS = 128, 1024

# The upper triangle of the Gram matrix is computed and transferred in blocks of this many rows.
_STRIP = 512

# Block width, iteration limit and relative residual tolerance for the subspace iteration that the exact fit tries first.
_BLOCK, _BLOCK_STEPS, _RESIDUAL = 128, 30, 1e-10

# The approximate fit oversamples by this many vectors and stops when the relative variance gain is below this tolerance.
_OVERSAMPLING, _SETTLED = 38, 1e-3


@dataclass(frozen=True)
class Components:
    """Principal components (unit-norm rows of ``loadings``) in scaled pixel space, with their training variances."""

    scaling: PixelScaling
    mean: np.ndarray
    loadings: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def cumulative_ratios(self) -> np.ndarray:
        """The cumulative explained variance ratio at each component."""
        return np.cumsum(self.variances) / self.total_variance

    def explaining(self, share: float) -> "Components":
        """Return the fewest leading components that explain at least ``share`` of the variance."""
        n_components = np.searchsorted(self.cumulative_ratios, share) + 1
        return replace(
            self,
            loadings=self.loadings[:n_components],
            variances=self.variances[:n_components],
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the model as a DataFrame. Component 0 is the mean image; principal components start at 1."""
        columns = {
            "component": np.arange(len(self.variances) + 1, dtype=np.int32),
            "variance": pa.array([None, *self.variances], pa.float64()),
            "loadings": to_list_array(np.vstack([self.mean, self.loadings])),
        }
        return spark.createDataFrame(pa.table(columns))

    def project(self, images: DataFrame) -> DataFrame:
        """Replace grayscale ``pixels`` with component ``scores``, centered but not whitened."""
        bc_model = images.sparkSession.sparkContext.broadcast(
            (self.mean, self.loadings)
        )
        scaling = self._workable_scaling()

        def project_batch(batch: pa.RecordBatch) -> list:
            mean, loadings = bc_model.value
            return [
                to_list_array(
                    rowwise_matmul(
                        scaling.apply(to_matrix(batch["pixels"])) - mean, loadings.T
                    )
                )
            ]

        return map_columns(
            images, project_batch, "scores array<double>", drops=["pixels"]
        )

    def reconstruct(self, images: DataFrame, quantized: bool = False) -> DataFrame:
        """Reconstruct grayscale ``pixels`` from their scores and add ``mean_pixel``, ``rmse`` and ``max_error``.

        With ``quantized``, pixels are clipped to 0-255, floored and packed as bytes.
        All four columns are null if the scaling is undefined.
        """
        bc_model = images.sparkSession.sparkContext.broadcast(
            (self.mean, self.loadings)
        )
        scaling = self.scaling

        def reconstruct_batch(batch: pa.RecordBatch) -> list:
            if not scaling.is_defined:
                return [[None] * len(batch)] * 4
            (mean, loadings), original = bc_model.value, to_matrix(batch["pixels"])
            center = scaling.undo(mean)
            reconstructed = (original - center) @ loadings.T @ loadings + center
            errors = np.abs(reconstructed - original)
            pixels = (
                to_bytes(imaging.quantize(reconstructed))
                if quantized
                else to_list_array(reconstructed, np.float32)
            )
            return [
                reconstructed.mean(axis=1),
                np.sqrt((errors**2).mean(axis=1)),
                errors.max(axis=1),
                pixels,
            ]

        dtype = "binary" if quantized else "array<float>"
        return map_columns(
            images,
            reconstruct_batch,
            f"mean_pixel double, rmse double, max_error double, pixels {dtype}",
        )

    def _workable_scaling(self) -> PixelScaling:
        return self.scaling if self.scaling.is_defined else PixelScaling()


def fit_components(prepared: PreparedImages, share: float) -> Components:
    """Fit exact PCA on the training images, keeping enough components to explain at least ``share`` of the variance.

    Each component's largest-magnitude entry is positive. Fewer than two distinct images yield no components.
    """
    n = prepared.count(TRAIN)
    n_pixels = prepared.side**2
    scaling = prepared.scaling
    if not scaling.is_defined:
        return _empty_components(scaling, np.zeros(n_pixels))
    sums, scatter = _pixel_sums_and_gram_matrix(
        prepared.kept(TRAIN).select("pixels"), n, n_pixels
    )
    mean = scaling.apply(sums / n + _MID_GRAY)
    for start in range(0, n_pixels, _STRIP):
        scatter[start : start + _STRIP] -= np.outer(
            sums[start : start + _STRIP], sums / n
        )
    trace = np.trace(scatter)
    divisor = (n - 1) * scaling.sd**2
    if trace <= 0:
        return _empty_components(scaling, mean)
    eigvals, eigvecs = _leading_eigenpairs(scatter, share * trace)
    return Components(
        scaling, mean, _normalize_signs(eigvecs), eigvals / divisor, trace / divisor
    ).explaining(share)


def estimate_components(prepared: PreparedImages, k: int, seed: int = 0) -> Components:
    """Estimate up to ``k`` leading components by subspace iteration (Halko, Martinsson and Tropp 2011).

    The returned variances are exact along the estimated directions.
    """
    n = prepared.count(TRAIN)
    n_pixels = prepared.side**2
    scaling = prepared.scaling
    if not scaling.is_defined:
        return _empty_components(scaling, np.zeros(n_pixels))
    images = prepared.kept(TRAIN).select("pixels")
    k = min(k, n - 1, n_pixels)
    n_tasks = compute_task_count(images.sparkSession, n, 512, 1 << 20)
    center = np.full(n_pixels, scaling.mean)

    def multiply_scatter(block: np.ndarray) -> np.ndarray:
        """Multiply the scatter matrix by ``block``. Also updates ``center`` in place to the mean image."""
        shift = center.copy()
        bc_block = images.sparkSession.sparkContext.broadcast(block)

        def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            acc = np.zeros((n_pixels, bc_block.value.shape[1] + 1))
            for batch in rebatch(batches, BATCH_ROWS):
                pixels = to_matrix(batch["pixels"]) - shift
                acc += pixels.T @ np.pad(
                    pixels @ bc_block.value, ((0, 0), (0, 1)), constant_values=1
                )
            return acc

        total = sum_over_tasks(
            images, aggregate_partition, block.size + n_pixels, n_tasks
        ).reshape(n_pixels, -1)
        bc_block.destroy()
        center[:] = shift + total[:, -1] / n
        return total[:, :-1] - np.outer(total[:, -1], total[:, -1] @ block / n)

    roundoff_tol = 1e-14 * n * n_pixels * scaling.sd**2
    for eigvals, eigvecs, residuals in _subspace_iteration(
        multiply_scatter, n_pixels, k + _OVERSAMPLING, seed
    ):
        variances = np.where(eigvals > roundoff_tol, eigvals, 0)[:k]
        # To first order, another pass would add 2 * residual**2 / variance to each component's variance.
        gains = 2 * residuals[:k] ** 2 / np.where(variances > 0, variances, np.inf)
        if np.all(np.cumsum(gains) <= _SETTLED * np.cumsum(variances)):
            break
    divisor = max(n - 1, 1) * scaling.sd**2
    trace = prepared.splits[TRAIN].pixels.squares - n * center @ center
    return Components(
        scaling,
        scaling.apply(center),
        _normalize_signs(eigvecs[:, :k]),
        variances / divisor,
        trace / divisor,
    )


def _empty_components(scaling: PixelScaling, mean: np.ndarray) -> Components:
    return Components(scaling, mean, np.empty((0, len(mean))), np.empty(0), 0.0)


def _normalize_signs(vectors: np.ndarray) -> np.ndarray:
    max_abs_entries = vectors[
        np.abs(vectors).argmax(axis=0), np.arange(vectors.shape[1])
    ]
    return np.ascontiguousarray((vectors * np.sign(max_abs_entries)).T)


def _pixel_sums_and_gram_matrix(
    images: DataFrame, n: int, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the exact per-pixel sums and Gram matrix of the images after subtracting mid-gray."""
    shapes = {
        start: (min(_STRIP, width - start), width - start)
        for start in range(0, width, _STRIP)
    }
    end_offsets = np.cumsum(
        [width, *(rows * columns for rows, columns in shapes.values())]
    )

    def select_int_dtype(n_images: int) -> type:
        return np.int32 if n_images * _MID_GRAY**2 < 2**31 else np.int64

    def unpack(vector: np.ndarray) -> tuple[np.ndarray, dict[int, np.ndarray]]:
        sums, *blocks = np.split(vector, end_offsets[:-1])
        return sums, {
            start: block.reshape(shapes[start]) for start, block in zip(shapes, blocks)
        }

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        acc = np.zeros(end_offsets[-1], np.int32)
        n_images = 0
        for batch in rebatch(batches, _EXACT_ROWS):
            # int64 doubles memory use, so upcast only once this task's sums could overflow int32.
            n_images += len(batch)
            acc = acc.astype(select_int_dtype(n_images), copy=False)
            sums, blocks = unpack(acc)
            pixels = to_matrix(batch["pixels"]) - np.float32(_MID_GRAY)
            sums += pixels.sum(axis=0).astype(acc.dtype)
            for start, block in blocks.items():
                block += (
                    pixels[:, start : start + _STRIP].T @ pixels[:, start:]
                ).astype(acc.dtype)
        return acc

    # A task's result is as large as `width` images, so each task should process at least that many.
    n_tasks = compute_task_count(images.sparkSession, n, width // 2, 1 << 20)
    sums, blocks = unpack(
        sum_over_tasks(
            images,
            aggregate_partition,
            int(end_offsets[-1]),
            n_tasks,
            select_int_dtype(n),
        )
    )
    gram = np.empty((width, width))
    for start, block in blocks.items():
        gram[start : start + _STRIP, start:], gram[start:, start : start + _STRIP] = (
            block,
            block.T,
        )
    return sums.astype(np.float64), gram


def _leading_eigenpairs(
    matrix: np.ndarray, target_sum: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return descending eigenvalues that sum to at least ``target_sum``, and their eigenvectors.

    Falls back to a full eigendecomposition if subspace iteration does not find them.
    """
    for eigvals, eigvecs, residuals in islice(
        _subspace_iteration(matrix.dot, len(matrix), _BLOCK, 0), _BLOCK_STEPS
    ):
        k = np.searchsorted(np.cumsum(eigvals), target_sum) + 1
        if k <= len(eigvals) and np.all(residuals[:k] <= _RESIDUAL * eigvals[0]):
            return eigvals[:k], eigvecs[:, :k]
    eigvals, eigvecs = np.linalg.eigh(matrix)
    return eigvals[::-1], eigvecs[:, ::-1]


def _subspace_iteration(
    matmul: Callable[[np.ndarray], np.ndarray], size: int, width: int, seed: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield successive estimates of a symmetric matrix's leading eigenvalues and eigenvectors, with residual norms."""
    block = np.random.default_rng(seed).standard_normal((size, min(width, size)))
    while True:
        basis = np.linalg.qr(block).Q
        block = matmul(basis)
        eigvals, rotation = np.linalg.eigh(basis.T @ block)
        eigvals = eigvals[::-1]
        rotation = np.ascontiguousarray(rotation[:, ::-1])
        eigvecs = basis @ rotation
        block = block @ rotation
        yield eigvals, eigvecs, np.linalg.norm(block - eigvecs * eigvals, axis=0)
