"""Mini-batch forward and backward passes for fixed architectures of convolution blocks and dense layers.

Images are ``(n, height, width)`` arrays. Weights are a dict of arrays: ``conv0`` is a
``(3, 3, inputs, units)`` kernel, ``dense0`` an ``(inputs, units)`` matrix and ``norm0`` a per-channel scale
(gamma), each with a ``.bias``. For inference, batch norm layers also have a ``.mean`` and a ``.variance``.
"""

import math
from collections.abc import Callable, Iterator
from functools import wraps
from itertools import product
from typing import NamedTuple

import numpy as np

from tallyray.kernels.arrays import rowwise_matmul
from tallyray.kernels.convolution import (
    GrayConvolution,
    TiledConvolution,
    band_shape,
    framed,
    inside,
)

Weights = dict[str, np.ndarray]
LossAndGradient = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]

NORM_EPSILON = 1e-5

# Without batch norm, images are independent, so forward and backward passes run in chunks of about this many pixels.
_PIXELS_PER_CHUNK = 1 << 17

# Elementwise operations process about this many values at a time to stay in the CPU cache.
_CACHE_BLOCK_VALUES = 1 << 15


def _with_small_ufunc_buffer(function: Callable) -> Callable:
    """Run ``function`` with a small ufunc buffer, since NumPy copies operands with rows shorter than the buffer."""

    @wraps(function)
    def wrapper(*args: object, **kwargs: object) -> object:
        with np.errstate():
            np.setbufsize(256)
            return function(*args, **kwargs)

    return wrapper


@_with_small_ufunc_buffer
def logits(weights: Weights, images: np.ndarray, apart: bool = True) -> np.ndarray:
    """Compute logits without dropout and with stored batch norm statistics, so images are scored independently.

    ``apart=True`` is slower, but also makes floating-point rounding independent of the other images in the batch.
    """
    activations = images.reshape(len(images), -1)
    if "conv0" in weights:
        step = max(1, _PIXELS_PER_CHUNK // images[0].size)
        chunks = np.split(images, range(step, len(images), step))
        activations = np.vstack(
            [
                _extract_features(weights, chunk, len(chunk) if apart else 1)
                for chunk in chunks
            ]
        )
    for layer in range(_count_layers(weights, "dense")):
        inputs = np.maximum(activations, 0) if layer else activations
        activations = (
            rowwise_matmul(inputs, weights[f"dense{layer}"])
            + weights[f"dense{layer}.bias"]
        )
    return activations


def _extract_features(weights: Weights, images: np.ndarray, groups: int) -> np.ndarray:
    """Run the convolution blocks in inference mode and return one feature vector per image."""
    maps = _to_feature_maps(images, groups)
    for index in range(_count_layers(weights, "conv")):
        kernel = weights[f"conv{index}"]
        bias = weights[f"conv{index}.bias"]
        norm_key = f"norm{index}"
        if norm_key in weights:
            scale = weights[norm_key] / np.sqrt(
                weights[f"{norm_key}.variance"] + NORM_EPSILON
            )
            kernel = kernel * scale
            bias = (bias - weights[f"{norm_key}.mean"]) * scale + weights[
                f"{norm_key}.bias"
            ]
        maps = _apply_relu(_convolve(index, maps, kernel).pooled, bias)
    return inside(maps).transpose(0, 3, 1, 2, 4).reshape(len(images), -1)


def cross_entropy(
    outputs: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-row loss and its gradient. A single output is treated as the binary logit for class 1."""
    num_outputs = outputs.shape[1]
    class_logits = (
        np.hstack([np.zeros_like(outputs), outputs]) if num_outputs == 1 else outputs
    )
    shifted = class_logits - class_logits.max(axis=1, keepdims=True)
    log_probs = shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))
    one_hot = np.eye(class_logits.shape[1], dtype=bool)[targets]
    return -log_probs[one_hot], (np.exp(log_probs) - one_hot)[:, -num_outputs:]


@_with_small_ufunc_buffer
def gradients(
    weights: Weights,
    images: np.ndarray,
    targets: np.ndarray,
    dropout: float,
    rng: np.random.Generator,
    loss: LossAndGradient = cross_entropy,
) -> tuple[float, Weights]:
    """Compute the batch's total loss and weight gradients, applying dropout before the last layer."""
    can_chunk = "conv0" in weights and "norm0" not in weights
    step = max(1, _PIXELS_PER_CHUNK // images[0].size) if can_chunk else len(images)
    total_loss, grads = _compute_gradients(
        weights, images[:step], targets[:step], dropout, rng, loss
    )
    for i in range(step, len(images), step):
        chunk_loss, chunk_grads = _compute_gradients(
            weights, images[i : i + step], targets[i : i + step], dropout, rng, loss
        )
        total_loss, grads = total_loss + chunk_loss, {
            name: grads[name] + chunk_grads[name] for name in grads
        }
    return total_loss, grads


def _compute_gradients(
    weights: Weights,
    images: np.ndarray,
    targets: np.ndarray,
    dropout: float,
    rng: np.random.Generator,
    loss: LossAndGradient,
) -> tuple[float, Weights]:
    blocks = _forward_blocks(weights, images, traced=True)
    maps = inside(blocks[-1].outputs).transpose(3, 0, 1, 2, 4) if blocks else images
    activations = maps.reshape(len(images), -1)
    layers = []
    num_layers = _count_layers(weights, "dense")
    for layer in range(num_layers):
        mask = activations > 0 if layer else None
        if dropout and layer == num_layers - 1:
            keep_mask = _dropout_mask(activations.shape, dropout, rng)
            mask = (
                (keep_mask & mask if layer else keep_mask)
                .view(np.uint8)
                .astype(activations.dtype)
            )
            mask *= 1 / activations.dtype.type(1 - dropout)
        inputs = activations if mask is None else activations * mask
        layers.append((f"dense{layer}", inputs, mask))
        activations = inputs @ weights[f"dense{layer}"] + weights[f"dense{layer}.bias"]

    losses, upstream_grad = loss(activations, targets)
    grads = {}
    for name, inputs, mask in reversed(layers):
        grads |= {
            name: inputs.T @ upstream_grad,
            f"{name}.bias": upstream_grad.sum(axis=0),
        }
        if blocks or name != "dense0":
            upstream_grad = np.dot(upstream_grad, weights[name].T)
            if mask is not None:
                upstream_grad *= mask
    if blocks:
        upstream_grad = (
            upstream_grad.reshape(maps.shape).transpose(1, 2, 3, 0, 4).copy()
        )
    for index, block in reversed(list(enumerate(blocks))):
        upstream_grad = _backward_block(weights, index, block, upstream_grad, grads)
    return float(losses.sum()), grads


def _dropout_mask(
    shape: tuple[int, ...], dropout: float, rng: np.random.Generator
) -> np.ndarray:
    """Which values dropout leaves. A random word holds two draws of 24 bits, which are compared as whole numbers."""
    size = math.prod(shape)
    samples = rng.integers(1 << 64, size=(size + 1) // 2, dtype=np.uint64).view(
        np.uint32
    )
    return samples[:size].reshape(shape) >= math.ceil(np.float32(dropout) * 2**24) << 8


@_with_small_ufunc_buffer
def norm_inputs(weights: Weights, images: np.ndarray) -> np.ndarray:
    """Return the per-channel mean and mean square of the batch norm inputs, as two rows in layer order."""
    return np.hstack(
        [
            (block.mean, block.variance + block.mean**2)
            for block in _forward_blocks(weights, images)
        ]
    )


class _BlockCache(NamedTuple):
    """Forward-pass results of a convolution block, cached for backpropagation."""

    convolution: GrayConvolution | TiledConvolution
    mean: np.ndarray | None
    variance: np.ndarray | None
    outputs: np.ndarray


def _forward_blocks(
    weights: Weights, images: np.ndarray, traced: bool = False
) -> list[_BlockCache]:
    """Run the convolution blocks in training mode and return their caches.

    Bias, ReLU and gamma's magnitude preserve ordering, so only gamma's sign must be applied before max pooling.
    """
    if "conv0" not in weights:
        return []
    blocks = []
    maps = _to_feature_maps(images, groups=1)
    for index in range(_count_layers(weights, "conv")):
        kernel = weights[f"conv{index}"]
        bias = weights[f"conv{index}.bias"]
        norm_key = f"norm{index}"
        if norm_key in weights:
            sign = np.copysign(1, weights[norm_key])
            signed_conv = _convolve(index, maps, kernel * sign, traced, measured=True)
            variance = np.maximum(signed_conv.square - signed_conv.mean**2, 0)
            scale = np.abs(weights[norm_key]) / np.sqrt(variance + NORM_EPSILON)
            maps = _apply_relu(
                signed_conv.pooled,
                weights[f"{norm_key}.bias"] - signed_conv.mean * scale,
                scale,
            )
            blocks.append(
                _BlockCache(signed_conv, signed_conv.mean * sign + bias, variance, maps)
            )
        else:
            conv = _convolve(index, maps, kernel, traced)
            maps = _apply_relu(conv.pooled, bias)
            blocks.append(_BlockCache(conv, None, None, maps))
    return blocks


def _backward_block(
    weights: Weights,
    index: int,
    block: _BlockCache,
    upstream_grad: np.ndarray,
    grads: Weights,
) -> np.ndarray | None:
    """Store the block's weight gradients in ``grads`` and return its input gradient. Overwrites the block's cache."""
    conv_key = f"conv{index}"
    norm_key = f"norm{index}"
    conv = block.convolution
    masked_grad = inside(block.outputs)
    chunk_shape = next(_iter_chunks(masked_grad)).shape
    has_norm = norm_key in weights
    ones = np.ones(chunk_shape[1], masked_grad.dtype)
    sums = np.zeros((2, chunk_shape[0], chunk_shape[2]), masked_grad.dtype)
    if has_norm:
        sign = np.copysign(1, weights[norm_key])
        std = np.sqrt(block.variance + NORM_EPSILON)
        scale = np.abs(weights[norm_key]) / std
        scales = np.full(chunk_shape, scale, masked_grad.dtype)
    for upstream_chunk, grad_chunk, pooled in zip(
        _iter_chunks(upstream_grad),
        _iter_chunks(masked_grad),
        _iter_chunks(inside(conv.pooled)),
    ):
        grad_chunk[:] = (grad_chunk > 0).view(np.uint8)
        grad_chunk *= upstream_chunk
        sums[0] += ones @ grad_chunk
        if has_norm:
            sums[1] += ones @ np.multiply(grad_chunk, pooled, out=pooled)
            grad_chunk *= scales
    bias_grad, weighted_sum = sums.sum(axis=1)
    if not has_norm:
        grads[conv_key], upstream_grad = conv.retrace(masked_grad, None)
        grads[f"{conv_key}.bias"] = bias_grad
        return upstream_grad
    size = 4 * masked_grad[..., 0].size
    gamma_grad = (weighted_sum - conv.mean * bias_grad) / std
    slope = -scale * gamma_grad / (std * size)
    offset = -scale * bias_grad / size - slope * conv.mean
    kernel_grad, upstream_grad = conv.retrace(
        masked_grad, (slope.astype(masked_grad.dtype), offset.astype(masked_grad.dtype))
    )
    grads |= {
        conv_key: kernel_grad * sign,
        f"{conv_key}.bias": np.zeros_like(bias_grad),
    }
    grads |= {
        norm_key: gamma_grad.astype(masked_grad.dtype) * sign,
        f"{norm_key}.bias": bias_grad,
    }
    return upstream_grad


def _count_layers(weights: Weights, prefix: str) -> int:
    return sum(name.startswith(prefix) and "." not in name for name in weights)


def _convolve(
    block_index: int,
    maps: np.ndarray,
    kernel: np.ndarray,
    traced: bool = False,
    measured: bool = False,
) -> GrayConvolution | TiledConvolution:
    return (TiledConvolution if block_index else GrayConvolution)(
        maps, kernel, traced, measured
    )


def _to_feature_maps(images: np.ndarray, groups: int) -> np.ndarray:
    """Convert images to padded single-channel feature maps, split into equal-sized groups."""
    grouped = images.reshape(groups, -1, *images.shape[1:], 1).transpose(0, 2, 3, 1, 4)
    maps = framed(grouped.shape, images.dtype)
    inside(maps)[:] = grouped
    return maps


def _iter_chunks(maps: np.ndarray) -> Iterator[np.ndarray]:
    """Iterate over equal-sized views of the feature maps, each indexed by row, position in the row and channel."""
    groups, height, width, n, channels = maps.shape
    rows, length = band_shape(height, width * n, _CACHE_BLOCK_VALUES // channels)
    chunks = maps.reshape(groups, height // rows, rows, -1, length, channels).swapaxes(
        2, 3
    )
    return (chunks[index] for index in product(*map(range, chunks.shape[:3])))


def _apply_relu(
    maps: np.ndarray, bias: np.ndarray, scale: np.ndarray | None = None
) -> np.ndarray:
    """Compute ``max(maps * scale + bias, 0)``, excluding padding. Modifies ``maps`` in place if ``scale`` is None."""
    out = maps if scale is None else framed(inside(maps).shape, maps.dtype)
    chunk_shape = next(_iter_chunks(inside(maps))).shape
    biases, zeros, scales = (
        np.full(chunk_shape, fill, maps.dtype)
        for fill in (bias, 0, 1 if scale is None else scale)
    )
    for in_chunk, out_chunk in zip(
        _iter_chunks(inside(maps)), _iter_chunks(inside(out))
    ):
        if scale is not None:
            np.multiply(in_chunk, scales, out=out_chunk)
        out_chunk += biases
        np.maximum(out_chunk, zeros, out=out_chunk)
    return out
