"""Image network architectures, weight table serialization, and inference.

A weight table has one row per output unit of a layer. A conv unit's ``weights`` are flattened in
(input channel, kernel row, kernel column) order, and a dense unit's in the (channel, row, column)
order of its input. A batch norm unit stores its scale, mean and variance.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyray.domain import CLASS_NAMES, IMAGE_SIZE
from tallyray.kernels import convnet
from tallyray.kernels.arrays import to_list_array, to_matrix
from tallyray.operators.images import PixelScaling
from tallyray.operators.tasks import map_columns

ImageModel = Callable[[np.ndarray], np.ndarray]
ImageTransform = Callable[[np.ndarray], np.ndarray]

_SCORING_BATCH_SIZE = 32

# float32 logits have an error of about 1e-5. Rows with a margin below this are rescored in full precision.
_NEAR_TIE_MARGIN = 1e-2


class Layer(NamedTuple):
    """A layer's kind, weight dict key, unit count, and per-unit input shape ``(rows, columns, channels)``."""

    kind: str
    name: str
    units: int
    inputs: tuple[int, int, int]

    @property
    def shape(self) -> tuple[int, ...]:
        """The shape of the layer's weight array."""
        leading_dims = {
            "conv": self.inputs,
            "norm": (),
            "dense": (math.prod(self.inputs),),
        }
        return (*leading_dims[self.kind], self.units)


@dataclass(frozen=True)
class Architecture:
    """Blocks of 3x3 convolution, optional batch norm, ReLU and 2x2 max pooling, followed by dense layers."""

    channels: tuple[int, ...]
    dense: tuple[int, ...]
    normalized: bool = False

    def layers(self, side: int = IMAGE_SIZE) -> Iterator[Layer]:
        """Yield the layers in order for square images with the given side length."""
        if side < 1 or side % 2 ** len(self.channels):
            raise ValueError(
                f"{len(self.channels)} poolings cannot halve a side of {side}"
            )
        in_channels = 1
        for index, units in enumerate(self.channels):
            yield Layer("conv", f"conv{index}", units, (3, 3, in_channels))
            if self.normalized:
                yield Layer("norm", f"norm{index}", units, (1, 1, 1))
            in_channels, side = units, side // 2
        for index, units in enumerate(self.dense):
            yield Layer("dense", f"dense{index}", units, (side, side, in_channels))
            in_channels, side = units, 1

    def parameter_count(self, side: int = IMAGE_SIZE) -> int:
        """Return the number of trainable parameters."""
        return sum(math.prod(layer.shape) + layer.units for layer in self.layers(side))


ARCHITECTURES = {
    "linear": Architecture(channels=(), dense=(1,)),
    "cnn": Architecture(channels=(32, 64), dense=(1,)),
    "deep_cnn": Architecture(channels=(32, 64, 128), dense=(256, 1), normalized=True),
    "multiclass_cnn": Architecture(channels=(32, 64), dense=(len(CLASS_NAMES),)),
}


@dataclass(frozen=True)
class Network:
    """Weights for one of the ``ARCHITECTURES``, with the expected image side length and pixel scaling."""

    name: str
    weights: convnet.Weights
    scaling: PixelScaling = PixelScaling()
    side: int = IMAGE_SIZE

    @property
    def parameter_count(self) -> int:
        """The number of trainable parameters."""
        return ARCHITECTURES[self.name].parameter_count(self.side)

    @classmethod
    def from_table(
        cls,
        weights_df: DataFrame,
        name: str,
        side: int = IMAGE_SIZE,
        dtype: type = np.float64,
    ) -> "Network":
        """Load a network from a weight table, which must contain exactly the units of its architecture.

        Scaling defaults to division by 255 if the ``pixel_mean`` and ``pixel_sd`` columns are missing.
        The side length defaults to ``side`` if the ``image_side`` column is missing.
        """
        expected = sum(layer.units for layer in ARCHITECTURES[name].layers())
        table = (
            weights_df.filter(F.col("network") == name)
            .limit(expected + 1)
            .toArrow()
            .sort_by("unit_no")
        )
        if len(table) != expected:
            found = "more" if len(table) > expected else len(table)
            raise ValueError(
                f"network {name!r} has {expected} units, but the weight table holds {found} for it"
            )
        side, weights = (
            table["image_side"][0].as_py()
            if "image_side" in weights_df.columns
            else side
        ), {}
        for layer_no, layer in enumerate(ARCHITECTURES[name].layers(side), start=1):
            rows = table.filter(pc.field("layer_no") == layer_no)
            values = to_matrix(rows["weights"])
            weights[f"{layer.name}.bias"] = rows["bias"].to_numpy().reshape(layer.units)
            if layer.kind == "norm":
                weights |= dict(zip(_norm_names(layer), values.T, strict=True))
            else:
                channels_first = values.reshape(
                    layer.units, layer.inputs[2], *layer.inputs[:2]
                )
                weights[layer.name] = channels_first.transpose(2, 3, 1, 0).reshape(
                    layer.shape
                )
        pixel_stats = [
            table[column][0].as_py()
            for column in ("pixel_mean", "pixel_sd")
            if column in weights_df.columns
        ]
        weights = {
            key: np.ascontiguousarray(values, dtype) for key, values in weights.items()
        }
        return cls(name, weights, PixelScaling(*pixel_stats), side)

    def table(self, spark: SparkSession) -> DataFrame:
        """Serialize the network to a weight table that :meth:`from_table` can load."""
        units, weight_rows = [], []
        for layer_no, layer in enumerate(
            ARCHITECTURES[self.name].layers(self.side), start=1
        ):
            if layer.kind == "norm":
                weight_rows += list(
                    np.column_stack([self.weights[name] for name in _norm_names(layer)])
                )
            else:
                weight_rows += list(
                    self.weights[layer.name]
                    .reshape(*layer.inputs, -1)
                    .transpose(3, 2, 0, 1)
                )
            units += [
                (layer_no, layer.kind, *unit)
                for unit in enumerate(self.weights[f"{layer.name}.bias"])
            ]
        layer_nos, kinds, unit_nos, biases = zip(*units)
        columns = {
            "unit_id": np.arange(1, len(units) + 1),
            "network": [self.name] * len(units),
            "layer_no": np.array(layer_nos, np.int32),
            "kind": kinds,
            "unit_no": np.array(unit_nos, np.int32),
            "weights": to_list_array(weight_rows, np.float32),
            "bias": np.array(biases, np.float32),
            "pixel_mean": np.full(len(units), self.scaling.mean),
            "pixel_sd": np.full(len(units), self.scaling.sd),
            "image_side": np.full(len(units), self.side, np.int32),
        }
        return spark.createDataFrame(pa.table(columns))

    def score(
        self,
        images: DataFrame,
        for_decisions: bool = False,
        transform: ImageTransform | None = None,
    ) -> DataFrame:
        """Replace grayscale ``pixels`` with the network's ``logits``.

        Only the weights are broadcast, so the broadcast size is bounded by the architecture.

        ``for_decisions`` halves the runtime by scoring in float32 and rescoring images near a decision
        boundary in full precision. The predicted classes are the same either way.
        """
        bc_weights = images.sparkSession.sparkContext.broadcast(self.weights)
        scaling = self.scaling
        side = self.side

        def load_model() -> ImageModel:
            full_weights = bc_weights.value
            fast_weights = (
                {k: v.astype(np.float32) for k, v in full_weights.items()}
                if for_decisions
                else full_weights
            )

            def forward(weights: convnet.Weights, pixels: np.ndarray) -> np.ndarray:
                return convnet.logits(
                    weights,
                    scaling.apply(pixels, weights["dense0"].dtype).reshape(
                        -1, side, side
                    ),
                )

            def predict_logits(pixels: np.ndarray) -> np.ndarray:
                pixels = (
                    transform(pixels.reshape(-1, side, side).astype(np.float64))
                    if transform
                    else pixels
                )
                logits = forward(fast_weights, pixels).astype(np.float64)
                if (
                    for_decisions
                    and (
                        near_tie_mask := _top_class_margin(logits) < _NEAR_TIE_MARGIN
                    ).any()
                ):
                    logits[near_tie_mask] = forward(full_weights, pixels[near_tie_mask])
                return logits

            return predict_logits

        return score_images(images, load_model)


def score_images(images: DataFrame, load_model: Callable[[], ImageModel]) -> DataFrame:
    """Replace ``pixels`` with a model's ``logits`` in a batch or streaming DataFrame, propagating nulls.

    Each task calls ``load_model`` at most once. The model maps a grayscale matrix (one image per row) to logits.
    """
    model_cache = []

    def score_batch(batch: pa.RecordBatch) -> list:
        null_mask = np.asarray(batch["pixels"].is_null())
        if null_mask.all():
            return [[None] * len(batch)]
        if not model_cache:
            model_cache.append(load_model())
        logits = to_list_array(model_cache[0](to_matrix(batch["pixels"].drop_null())))
        return [logits.take(pa.array(np.cumsum(~null_mask) - 1, mask=null_mask))]

    return map_columns(
        images,
        score_batch,
        "logits array<double>",
        drops=["pixels"],
        rows=_SCORING_BATCH_SIZE,
    )


def _top_class_margin(logits: np.ndarray) -> np.ndarray:
    """Return the logit margin between the top two classes for each row."""
    return (
        np.abs(logits[:, 0])
        if logits.shape[1] == 1
        else np.diff(np.sort(logits, axis=1))[:, -1]
    )


def _norm_names(layer: Layer) -> tuple[str, str, str]:
    return layer.name, f"{layer.name}.mean", f"{layer.name}.variance"


def parameter_counts(weights_df: DataFrame) -> DataFrame:
    """Count trainable parameters (``n_params``) per ``network``. Batch norm mean and variance are not trainable."""
    params_per_unit = F.when(F.col("kind") == "norm", 2).otherwise(
        F.array_size("weights") + 1
    )
    return weights_df.groupBy("network").agg(F.sum(params_per_unit).alias("n_params"))
