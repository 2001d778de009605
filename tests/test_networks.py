"""Tests for training gradients and for scoring saved networks against a reference built from the weight table."""

import math

import numpy as np
import pytest

from tallyray.kernels import convnet
from tallyray.operators.networks import ARCHITECTURES, Architecture, Network
from tallyray.plans import xray_scoring as jobs
from tallyray.runtime import create_local_df
from tallyray.sources.tables import read_table
from tests.by_hand import reference_pca, reference_logits
from tests.support import assert_rows, read_rows, collect_rows


@pytest.mark.parametrize(
    "network, job", [("cnn", jobs.score_cnn), ("deep_cnn", jobs.score_deep_cnn)]
)
def test_binary_cnn_scores_match_reference(spark, data, network, job):
    ids, _, labels, _, _, pixels = zip(*read_rows(data("sf0.001"), "xray_images"))
    logits = reference_logits(data("sf0.001"), network, pixels)[:, 0]
    assert_rows(
        job(spark, data("sf0.001")),
        zip(ids, labels, 1 / (1 + np.exp(-logits)), (logits > 0).astype(int)),
    )


def test_multiclass_cnn_scores_match_reference(spark, data):
    ids, _, labels, _, _, pixels = zip(*read_rows(data("sf0.001"), "xray_images"))
    exp_logits = np.exp(reference_logits(data("sf0.001"), "multiclass_cnn", pixels))
    predicted = exp_logits.argmax(axis=1)
    class_names = np.array(["Normal", "COVID", "Pneumonia", "Opacity"])
    expected = zip(
        ids,
        labels,
        *(exp_logits.T / exp_logits.sum(axis=1)),
        predicted,
        class_names[predicted],
    )
    assert_rows(jobs.score_multiclass_cnn(spark, data("sf0.001")), expected)


def test_cnn_metrics_on_pca_reconstructions(spark, data):
    reference = reference_pca(data("sf0.001"))
    expected = []
    for variant, pixels in (
        ("original", reference.pixels),
        ("reconstructed", np.floor(reference.rebuilt.clip(0, 255) + 1e-9)),
    ):
        predicted = reference_logits(reference.folder, "cnn", pixels)[:, 0] > 0
        actual = reference.labels != 0
        for split in ("train", "test"):
            outcomes = (
                predicted & actual,
                predicted & ~actual,
                ~predicted & actual,
                ~predicted & ~actual,
            )
            tp, fp, fn, tn = counts = [
                outcome[reference.splits == split].sum() for outcome in outcomes
            ]
            metrics = (
                (tp + tn) / sum(counts),
                tp / max(tp + fp, 1),
                tp / max(tp + fn, 1),
                2 * tp / max(2 * tp + fp + fn, 1),
            )
            expected.append((variant, split, *counts, *metrics))
    assert_rows(jobs.cnn_on_reconstructions(spark, reference.folder), expected)


@pytest.mark.parametrize(
    "name, parameters",
    [
        ("linear", 4097),
        ("cnn", 35201),
        ("deep_cnn", 2190785),
        ("multiclass_cnn", 84356),
    ],
)
def test_weight_table_round_trip(spark, data, name, parameters):
    weights_df = (
        read_table(spark, data("sf0.001"), "net_weights")
        .filter(f"network = '{name}'")
        .drop("unit_id")
    )
    assert_rows(
        Network.from_table(weights_df, name).table(spark).select(*weights_df.columns),
        collect_rows(weights_df),
    )
    assert ARCHITECTURES[name].parameter_count() == parameters


def test_uses_double_precision_near_decision_boundary(spark):
    # In single precision the weight rounds to 1 and the logit to exactly 0, which would be classified as healthy.
    network = Network(
        "linear",
        {"dense0": np.array([[1 + 1e-9]]), "dense0.bias": np.array([-1.0])},
        side=1,
    )
    scored_df = network.score(
        create_local_df(spark, [([255.0],), (None,)], "pixels array<float>"),
        for_decisions=True,
    )
    assert_rows(scored_df, [([1e-9],), (None,)], rel=1e-6, tolerance=0)


def test_rejects_incomplete_weight_table(spark, data):
    with pytest.raises(ValueError, match="97 units"):
        Network.from_table(
            read_table(spark, data("sf0.001"), "net_weights").filter("unit_no != 5"),
            "cnn",
        )


@pytest.mark.parametrize(
    "layout",
    [
        Architecture((), (1,)),
        Architecture((3, 4), (4,)),
        Architecture((2, 3, 4), (5, 1), normalized=True),
    ],
    ids=str,
)
def test_gradients_match_finite_differences(layout):
    rng, weights = np.random.default_rng(8), {}
    for layer in layout.layers(side=8):
        weights |= {
            layer.name: rng.normal(0, 0.5, layer.shape),
            f"{layer.name}.bias": rng.normal(0.2, 0.3, layer.units),
        }
    images = rng.normal(size=(5, 8, 8))
    targets = rng.integers(max(layout.dense[-1], 2), size=5)
    images[0, :6] = (
        -1.0
    )  # A constant region, like the border left by a warp, causes ties in pooling.

    def evaluate(overrides):
        return convnet.gradients(
            weights | overrides, images, targets, 0.3, np.random.default_rng(0)
        )

    _, gradients = evaluate({})
    assert gradients.keys() == weights.keys()
    for name, values in weights.items():
        perturbation = rng.normal(size=values.shape) * 1e-7
        loss_diff = (
            evaluate({name: values + perturbation})[0]
            - evaluate({name: values - perturbation})[0]
        )
        assert loss_diff / 2 == pytest.approx(
            (gradients[name] * perturbation).sum(), rel=1e-4, abs=1e-13
        )
