"""Test reports on small tables against hand-calculated expected values."""

import math

import numpy as np
import pytest

from tallyray.operators.gathering import broadcast_or_bloom_join, split_by_bloom_filter
from tallyray.plans import (
    post_evaluation,
    post_profile,
    post_regression,
    xray_evaluation,
)
from tallyray.plans.xray_preparation import class_mean_images
from tests.support import NOON, assert_rows, write_table

LN3 = math.log(3)


def make_post(row_id, interactions, likes=100):
    return row_id, 1, likes, 0, 1, 1, 1, 3, 0.0, None, interactions


@pytest.fixture
def three_posts(tmp_path):
    """Write predictions and posts whose non-null interactions are 0, 10 and 20 (standard deviation 10)."""
    complete = [
        (1, "good", 2.5),
        (1, "good", 2.5),
        (2, "good", 15.0),
        (3, "good", 10.0),
    ]
    incomplete = [
        (1, "patchy", 11.0),
        (2, "patchy", math.nan),
        (4, "patchy", 5.0),
        (99, "absent", 1.0),
    ]
    write_table(
        tmp_path,
        "posts",
        [make_post(1, 0), make_post(2, 10), make_post(3, 20), make_post(4, None)],
    )
    return write_table(tmp_path, "post_predictions", complete + incomplete)


def test_regression_errors(spark, three_posts):
    expected = [
        ("good", 3, 0, (6.25 + 25 + 100) / 3, 1),
        ("patchy", 1, 2, 121.0, 2),
        ("absent", 0, 3, None, 3),
    ]
    assert_rows(post_evaluation.regression_errors(spark, three_posts), expected)


def test_accuracy_threshold_is_inclusive(spark, three_posts):
    hit_counts = {"good": (1, 2, 3), "patchy": (0, 0, 0), "absent": (0, 0, 0)}
    expected = [
        (model, t, 3, n, n / 3)
        for model, counts in hit_counts.items()
        for t, n in zip((0.25, 0.5, 1.0), counts)
    ]
    assert_rows(post_evaluation.threshold_accuracy(spark, three_posts), expected)


def test_histogram_bins_include_their_lower_edge(spark, three_posts):
    expected = [
        ("total_interactions", b, (b - 1) * 2 / 3, b * 2 / 3, int(b in (1, 16, 30)))
        for b in range(1, 31)
    ]
    assert_rows(post_profile.outcome_histograms(spark, three_posts), expected)


def test_kernel_density_at_grid_endpoints(spark, three_posts):
    # With bandwidth 8.02742, the three values lie 0, 1.24573 and 2.49146 bandwidths from either endpoint.
    density = (1 + 0.460279 + 0.044883) / 3 / (8.02742 * 2.506628)
    endpoints_df = post_profile.outcome_density(spark, three_posts).filter(
        "point_no in (0, 199)"
    )
    expected = [
        ("total_interactions", point, x, density, 2 * density)
        for point, x in ((0, 0.0), (199, 20.0))
    ]
    assert_rows(endpoints_df, expected, rel=1e-5)


def test_box_stats_for_lowest_quintile(spark, tmp_path):
    write_table(tmp_path, "posts", [make_post(value, value) for value in range(1, 26)])
    predictions = [
        (row_id, "m", {1: 1.0, 2: 4.0, 3: 5.0, 4: 6.0, 5: 9.5}.get(row_id))
        for row_id in range(1, 26)
    ]
    stats_df = post_evaluation.prediction_box_stats(
        spark, write_table(tmp_path, "post_predictions", predictions)
    )
    expected = [
        ("m", 1, "Actual", 5, 2.0, 3.0, 4.0, 1.0, 5.0, 0),
        ("m", 1, "Predicted", 5, 4.0, 5.0, 6.0, 1.0, 6.0, 1),
    ]
    assert_rows(stats_df.filter("quintile = 1 or variable = 'Predicted'"), expected)


@pytest.fixture
def scores(tmp_path):
    """Write logits for a screening run (probabilities 3/4, 1/2, 1/4 and 1) and a mostly incorrect four-class run."""
    screening = [
        (1, 2, [LN3]),
        (1, 2, [LN3]),
        (2, 1, [0.0]),
        (3, 0, [-LN3]),
        (4, 0, [800.0]),
        (5, 0, [math.nan]),
    ]
    diagnosis = [
        (1, 2, [0.0] * 4),
        (2, 2, [LN3, 0, 0, 0]),
        (3, 1, [0, 0, 0, LN3]),
        (4, 3, [900, 900, 900, 900 + LN3]),
    ]
    runs = {1: screening, 2: diagnosis}
    rows = [
        (key, run, 5, "test", label, logits, NOON)
        for run, run_rows in runs.items()
        for key, label, logits in run_rows
    ]
    return write_table(tmp_path, "xray_scores", rows)


def test_decode_logits(spark, scores):
    screening = [
        (1, [0.25, 0.75], True),
        (0, [0.5, 0.5], False),
        (0, [0.75, 0.25], True),
        (1, [0.0, 1.0], False),
    ]
    class0_probs = [1 / 2, 1 / 6, 1 / 6, 1 / 6]
    class3_probs = [1 / 6, 1 / 6, 1 / 6, 1 / 2]
    diagnosis = [
        (0, [0.25] * 4, False),
        (0, class0_probs, False),
        (3, class3_probs, False),
        (3, class3_probs, True),
    ]
    expected = [
        (run, 5, key, *row)
        for run, run_rows in ((1, screening), (2, diagnosis))
        for key, row in enumerate(run_rows, 1)
    ]
    assert_rows(xray_evaluation.decode_logits(spark, scores), expected)


def test_mean_losses(spark, scores):
    screening_loss = (math.log(4 / 3 * 2 * 4 / 3) + 800) / 4
    diagnosis_loss = math.log(4 * 6 * 6 * 2) / 4
    expected = [
        (1, 5, 0, 4, 1, None, screening_loss),
        (2, 5, 0, 4, 0, None, diagnosis_loss),
    ]
    assert_rows(xray_evaluation.loss_history(spark, scores), expected)


def test_screening_metrics(spark, scores):
    brier = (1 / 16 + 1 / 4 + 1 / 16 + 1) / 4
    expected = [(1, 5, "test", 1, 1, 1, 1, 0.5, 0.5, 0.5, 0.5, brier)]
    assert_rows(xray_evaluation.screening_metrics(spark, scores), expected)


def test_top_confusions(spark, scores):
    assert_rows(
        xray_evaluation.top_confusions(spark, scores),
        [(2, 1, 2, 0, 2, 2 / 3, 1), (2, 2, 1, 3, 1, 1 / 3, 3)],
    )


def test_class_mean_images(spark, tmp_path):
    images = [
        (1, 1, 0, 2, 2, [0, 10, 20, 30]),
        (2, 1, 0, 2, 2, [4, 10, 20, 50]),
        (3, 1, 2, 2, 2, [1, 15, 20, 255]),
    ]
    normal_stats = [
        (0, 0, 2, 2.0, 2.0),
        (0, 1, 2, 10.0, 0.0),
        (1, 0, 2, 20.0, 0.0),
        (1, 1, 2, 40.0, 10.0),
    ]
    abnormal_stats = [(0, 0, 1, 1.0, 0.0, -1.0), (0, 1, 1, 15.0, 0.0, 5.0)]
    abnormal_stats += [(1, 0, 1, 20.0, 0.0, 0.0), (1, 1, 1, 255.0, 0.0, 215.0)]
    expected = [
        *((0, *row, 0.0) for row in normal_stats),
        *((2, *row) for row in abnormal_stats),
    ]
    assert_rows(
        class_mean_images(spark, write_table(tmp_path, "xray_images", images)), expected
    )


@pytest.mark.parametrize("step", [1, -1], ids=["nulls first", "nulls last"])
def test_statistics_of_large_values_are_independent_of_row_order(spark, tmp_path, step):
    rng = np.random.default_rng(8)
    likes = rng.integers(0, 500, 2000)
    codes = rng.integers(0, 2, (2000, 6))
    interactions = likes + rng.integers(0, 200, 2000)
    rows = [
        (
            i,
            1,
            None if i < 25 else 10**10 + int(likes[i]),
            *codes[i].tolist(),
            None,
            int(interactions[i]),
        )
        for i in range(2000)
    ]
    data_dir = write_table(tmp_path, "posts", rows[::step])
    x = np.c_[likes, codes, np.ones(2000)][25:]
    y = interactions[25:]
    likes_stats = [
        next(
            row
            for row in job(spark, data_dir).collect()
            if set(column_names) <= set(row)
        )
        for job, column_names in (
            (
                post_profile.post_correlations,
                ("page_total_likes", "total_interactions"),
            ),
            (post_profile.post_exploration_report, ("page_total_likes",)),
            (
                post_regression.multilinear_least_squares,
                ("page_total_likes", "total_interactions"),
            ),
        )
    ]
    actual = likes_stats[0].r, likes_stats[1].sd, likes_stats[2].coefficient
    assert actual == pytest.approx(
        (
            np.corrcoef(x[:, 0], y)[0, 1],
            x[:, 0].std(ddof=1),
            np.linalg.lstsq(x, y)[0][0],
        )
    )


def test_bloom_filter_join_prunes_large_table_without_dropping_matches(spark):
    large_df = spark.range(100_000)
    lookup_df = spark.range(0, 2000).selectExpr("id div 2 * 77 as id", "id as asker")
    candidate_count, pruned_count = (
        df.count() for df in split_by_bloom_filter(large_df, lookup_df, "id", 2000)
    )
    assert 1000 <= candidate_count < 2000 and candidate_count + pruned_count == 100_000
    assert_rows(
        broadcast_or_bloom_join(large_df, lookup_df, "id", broadcast_rows=10),
        [(i // 2 * 77, i) for i in range(2000)],
    )
