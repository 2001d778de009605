"""Batch inference on X-rays with saved networks. Each image is scored independently.

Networks are loaded from ``weights_dir``, which defaults to ``data_dir``. It must contain a ``net_weights`` table
or be the output directory of a training run. Images are resized to the size that the network was trained on.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyray.domain import CLASS_NAMES
from tallyray.functions.labels import label_name
from tallyray.operators.classification_metrics import (
    screening_report,
    with_predictions,
    with_probabilities,
)
from tallyray.operators.networks import ARCHITECTURES, Network
from tallyray.operators.pca import fit_components
from tallyray.plans.xray_components import RETAINED_VARIANCE
from tallyray.plans.xray_preparation import read_prepared
from tallyray.runtime import (
    SMALL_BATCH_CONFIG,
    configured,
    materialize,
    ensure_parallelism,
    union_all,
)
from tallyray.sources.datasets import read_images
from tallyray.sources.outputs import OutputFolder
from tallyray.sources.tables import has_table, read_table


def read_network(spark: SparkSession, weights_dir: str, name: str) -> Network:
    """Load a network from the ``net_weights`` table, falling back to a training run's ``weights`` output."""
    if has_table(spark, weights_dir, "net_weights"):
        return Network.from_table(read_table(spark, weights_dir, "net_weights"), name)
    return Network.from_table(OutputFolder(spark, weights_dir).read("weights"), name)


def _score_images(
    spark: SparkSession, data_dir: str, weights_dir: str | None, name: str
) -> DataFrame:
    network = read_network(spark, weights_dir or data_dir, name)
    images = read_images(spark, data_dir, network.side).select(
        "image_id", "label", "pixels"
    )
    images = (
        ensure_parallelism(images, "image_id")
        if ARCHITECTURES[name].channels
        else images
    )
    return with_probabilities(with_predictions(network.score(images)))


def _score_binary(
    spark: SparkSession, data_dir: str, weights_dir: str | None, name: str
) -> DataFrame:
    logit = F.get("logits", 0).alias("logit")
    probability = F.get("probabilities", 1).alias("probability")
    return _score_images(spark, data_dir, weights_dir, name).select(
        "image_id", "label", logit, probability, "predicted"
    )


def score_linear_network(
    spark: SparkSession, data_dir: str, weights_dir: str | None = None
) -> DataFrame:
    """Screen every X-ray for disease with the saved linear network."""
    return _score_binary(spark, data_dir, weights_dir, "linear")


def score_cnn(
    spark: SparkSession, data_dir: str, weights_dir: str | None = None
) -> DataFrame:
    """Screen every X-ray for disease with the saved two-block convolutional network."""
    return _score_binary(spark, data_dir, weights_dir, "cnn").drop("logit")


def score_deep_cnn(
    spark: SparkSession, data_dir: str, weights_dir: str | None = None
) -> DataFrame:
    """Screen every X-ray for disease with the saved three-block network, using its stored normalization statistics."""
    return _score_binary(spark, data_dir, weights_dir, "deep_cnn").drop("logit")


def score_multiclass_cnn(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    weights_dir: str | None = None,
) -> DataFrame:
    """Classify every X-ray with the saved four-class network. Writes ``predictions`` with per-class probabilities."""
    probabilities = (
        F.get("probabilities", label).alias(f"p_{name.lower()}")
        for label, name in enumerate(CLASS_NAMES)
    )
    predictions = _score_images(spark, data_dir, weights_dir, "multiclass_cnn").select(
        "image_id",
        "label",
        *probabilities,
        "predicted",
        label_name("predicted").alias("predicted_name"),
    )
    return OutputFolder(spark, output_dir).write("predictions", predictions)


def cnn_on_reconstructions(
    spark: SparkSession,
    data_dir: str,
    weights_dir: str | None = None,
    variance_ratio: float = RETAINED_VARIANCE,
) -> DataFrame:
    """Compare the saved screening network's metrics on the prepared X-rays and on their 8-bit PCA reconstructions."""
    network = read_network(spark, weights_dir or data_dir, "cnn")
    with configured(spark, SMALL_BATCH_CONFIG):
        prepared = read_prepared(spark, data_dir, side=network.side)
        originals = prepared.kept().select("split", "label", "pixels")
        reconstructed = (
            fit_components(prepared, variance_ratio)
            .reconstruct(originals, quantized=True)
            .select(*originals.columns)
        )
        variants = {
            "original": originals,
            "reconstructed": reconstructed.filter(F.col("pixels").isNotNull()),
        }
        images = union_all(
            df.withColumn("variant", F.lit(variant)) for variant, df in variants.items()
        )
        scored = network.score(images, for_decisions=True)
        return materialize(
            screening_report(with_predictions(scored), ["variant", "split"])
        )
