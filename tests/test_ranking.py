"""Tests for ranking, quantiles, quantile buckets and equal-width bins."""

from fractions import Fraction

import numpy as np
import pytest

from tallyray.functions.numeric import equal_width_bin
from tallyray.operators.ranking import exact_quantiles, fit_quantile_buckets, with_rank
from tallyray.plans.post_evaluation import (
    align_predictions,
    approx_prediction_quartiles,
)
from tallyray.plans.post_profile import approx_outcome_quintiles
from tallyray.runtime import create_local_df
from tests.support import assert_rows, read_rows, collect_rows


def test_rank_matches_row_number_across_partitions(spark, many_partitions):
    df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, null, if(id % 3 = 1, -1, id div 100)) as g", "-id as x"
    )
    ranked_df = with_rank(df, ["g"], ["x"])
    expected_df = df.selectExpr(
        "*",
        "row_number() over (partition by g order by x)",
        "count(*) over (partition by g)",
    )
    assert_rows(ranked_df, collect_rows(expected_df))


def test_quantiles_match_numpy_on_skewed_data(spark, many_partitions):
    rng = np.random.default_rng(2)
    groups = {
        None: [*rng.normal(size=700), *[0.25] * 600],
        "one": [3.0],
        "two": [1.0, 2.0],
        "many": rng.normal(size=333),
    }
    rows = [
        (key, float(value)) for key, values in groups.items() for value in values
    ] + [("none", None), ("one", None)]
    probabilities = {f"q{index}": Fraction(index, 7) for index in range(8)}
    expected = [
        (key, len(values), *np.quantile(values, np.arange(8) / 7))
        for key, values in groups.items()
    ]
    assert_rows(
        exact_quantiles(
            create_local_df(spark, rows, "g string, x double"),
            "x",
            probabilities,
            ["g"],
        ),
        expected,
    )


@pytest.mark.parametrize(
    "values, buckets",
    [
        ([1, 1, 1, 1, 1, 2, 3, 4, 5, 6, None], [1, 1, 1, 1, 1, 1, 2, 2, 3, 3, None]),
        ([1, 1, 1], [None] * 3),
        ([4, 9], [1, 5]),
        ([None], [None]),
    ],
)
@pytest.mark.parametrize("compact_values", [1000, 0], ids=["from counts", "by ranking"])
def test_equal_values_get_same_bucket(spark, values, buckets, compact_values):
    df = create_local_df(spark, [(value,) for value in values], "x bigint")
    bucketizer = fit_quantile_buckets(df, "x", compact_values=compact_values)
    assert [row[0] for row in df.select(bucketizer.number("x")).collect()] == buckets


@pytest.mark.parametrize(
    "kind, values",
    [
        (
            "bigint",
            [
                -(2**63),
                -1,
                0,
                1,
                2**63 - 1,
                *(2**63 // 15 + step for step in range(-2, 3)),
            ],
        ),
        ("bigint", list(range(91))),
        ("double", [index / 10 for index in range(31)]),
    ],
)
def test_equal_width_bins_are_exact(spark, kind, values):
    low, high = min(values), max(values)
    binned_df = create_local_df(
        spark, [(value,) for value in values], f"x {kind}"
    ).select("x", equal_width_bin("x", low, high, 30))
    span = Fraction(high) - Fraction(low)
    assert dict(binned_df.collect()) == {
        x: min(30, 30 * (Fraction(x) - Fraction(low)) // span + 1) for x in values
    }


def assert_near_quantile(values, estimate, probability):
    values = np.array([value for value in values if value is not None])
    assert (values < estimate).sum() <= (probability + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - 0.001) * len(values) - 1
    return len(values)


def test_approx_quintile_edges_are_within_rank_tolerance(spark, data):
    *_, reach, interactions = zip(*read_rows(data("sf0.1"), "posts"))
    edges = approx_outcome_quintiles(spark, data("sf0.1")).collect()
    assert len(edges) == 8
    for row in edges:
        assert row.n == assert_near_quantile(
            reach if row.outcome == "total_reach" else interactions,
            row.edge,
            row.edge_no / 5,
        )


def test_approx_quartiles_are_within_rank_tolerance(spark, data):
    aligned_rows = align_predictions(spark, data("sf0.01")).collect()
    summaries = approx_prediction_quartiles(spark, data("sf0.01")).collect()
    assert len(summaries) == 30
    for summary in summaries:
        values = [
            row[summary.variable.lower()]
            for row in aligned_rows
            if (row.model, row.quintile) == summary[:2]
        ]
        for estimate, probability in (
            (summary.min_value, 0),
            (summary.q1, 0.25),
            (summary.median, 0.5),
            (summary.q3, 0.75),
            (summary.max_value, 1),
        ):
            assert summary.n == assert_near_quantile(values, estimate, probability)
