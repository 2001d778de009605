"""Tests that every job expressible in SQL matches its reference query."""

import math

import numpy as np
import pytest

from tallyray.cli import find_jobs
from tallyray.plans import (
    post_cleaning_sql,
    post_evaluation_sql,
    post_profile_sql,
    post_regression_sql,
    xray_evaluation_sql,
    xray_preparation_sql,
    xray_scoring_sql,
)
from tallyray.streaming import streams_sql
from tests.support import NOON, assert_rows, read_rows, run_sql, write_table

JOBS = find_jobs()
SQL_MODULES = (
    post_cleaning_sql,
    post_evaluation_sql,
    post_profile_sql,
    post_regression_sql,
    xray_evaluation_sql,
    xray_preparation_sql,
    xray_scoring_sql,
    streams_sql,
)
SQL = {
    name: getattr(module, name.upper())
    for module in SQL_MODULES
    for name in JOBS
    if hasattr(module, name.upper())
}


@pytest.fixture(scope="module")
def odd_tables(tmp_path_factory, data):
    """Write synthetic tables with nulls, non-finite values, ties, duplicates, constant columns and a skewed key."""
    data_dir = tmp_path_factory.mktemp("odd")
    rng = np.random.default_rng(5)

    def pick(*values):
        return values[rng.integers(len(values))]

    posts = [
        (
            row_id * 7 - 50,
            pick(1, 1, 1, None, 2, 2**40 + row_id),
            pick(None, *(10**8 + rng.integers(0, 900, 9)).tolist()),
            pick(0, 0, 1, 2, 3, None),
            2,
            pick(None, *range(1, 13)),
            pick(1, 4, 7, row_id),
            pick(None, 0, 1, 9, 10, 11, 21, 21, 23),
            pick(0.0, 0.0, 0.0, 1.0, 1.0, math.nan, None),
            pick(77, None),
            pick(
                None,
                5,
                5,
                5,
                5,
                -int(rng.pareto(1) * 9),
                *(rng.pareto(0.8, 4) * 30).astype(int).tolist()
            ),
        )
        for row_id in range(600)
    ]
    predictions = [
        (
            row_id * 7 - 50,
            model,
            pick(
                None, math.nan, math.inf, -math.inf, 5.0, *rng.normal(9, 30, 9).tolist()
            ),
        )
        for row_id in range(350, 640)
        for model in ("linear", "Linear", "o'clock `model`", "")
        if rng.random() < 0.8
    ] + [(10**12, "never matched", 1.0), (-50, "only null", None)]

    def make_logits(width):
        valid = [
            pick(0.0, -0.0, 1.5, 1.5, 800.0, -900.0, *rng.normal(0, 3, 6).tolist())
            for _ in range(width)
        ]
        invalid = pick(
            None,
            [],
            [1.0, 2.0],
            *([*valid[1:], bad] for bad in (None, math.nan, math.inf, -math.inf))
        )
        return valid if rng.random() < 0.8 else invalid

    images = [
        (2 * i, *image[1:])
        for i, image in enumerate(read_rows(data("sf0.001"), "xray_images"))
    ]
    images += [(2**41, None, 1, 64, 64, [255.0] * 4096), (-3, None, 2, *images[0][3:])]
    scores = [
        (
            image_id,
            run_id,
            epoch,
            pick("train", "test"),
            pick(0, 0, 1, 2, 3),
            make_logits(width),
            NOON.replace(day=pick(1, 9)),
        )
        for run_id, width in ((1, 1), (8, 4), (99, 4))
        for epoch in (5, 10)
        for image_id in [*range(-3, 260), 2**41]
    ] + [(1, 2, 5, "test", 1, [1.0], NOON), (1, 2, 10, "train", 1, None, NOON)]

    write_table(data_dir, "posts", posts)
    write_table(
        data_dir,
        "post_predictions",
        predictions + predictions[:40] + [predictions[3]] * 400,
    )
    write_table(data_dir, "xray_images", images)
    write_table(data_dir, "xray_scores", scores + scores[::9] + [scores[300]] * 800)
    write_table(data_dir, "training_runs", read_rows(data("sf0.001"), "training_runs"))
    weights = [
        unit
        for unit in read_rows(data("sf0.001"), "net_weights")
        if unit[1] != "deep_cnn" or unit[2] < 5
    ]
    return write_table(data_dir, "net_weights", weights)


def assert_job_matches_sql(spark, data_dir, name):
    result_df = JOBS[name](spark, data_dir)
    columns, expected = run_sql(data_dir, SQL[name])
    assert result_df.columns == columns
    assert expected
    assert_rows(result_df, expected, rel=1e-6)


@pytest.mark.parametrize("name", SQL)
def test_matches_sql_on_generated_tables(spark, data, name):
    assert_job_matches_sql(spark, data("sf0.01"), name)


@pytest.mark.parametrize("name", SQL)
def test_matches_sql_on_edge_case_tables(spark, odd_tables, name):
    assert_job_matches_sql(spark, odd_tables, name)
