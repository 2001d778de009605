"""Tests for running post and X-ray jobs directly on a CSV file or class directories."""

import numpy as np
import pytest

from tallyray.plans.post_cleaning import clean_posts
from tallyray.plans.post_profile import post_exploration_report
from tallyray.plans.post_regression import model_equations
from tallyray.plans.xray_scoring import score_linear_network
from tests.support import HEADER, assert_rows, read_rows, collect_rows


@pytest.mark.parametrize("job", [model_equations, post_exploration_report])
def test_csv_and_table_inputs_give_same_results(spark, data, tmp_path, job):
    posts = (
        (row_id, *values) for row_id, _, *values in read_rows(data("sf0.001"), "posts")
    )
    lines = (
        ",".join(
            "" if value is None else str(value).replace("nan", "NaN") for value in post
        )
        for post in posts
    )
    (tmp_path / "posts.csv").write_text("\n".join([HEADER, *lines]))
    assert_rows(
        job(spark, f"{tmp_path}/posts.csv"), collect_rows(job(spark, data("sf0.001")))
    )


@pytest.mark.parametrize("job", [clean_posts])
def test_raises_when_directory_has_no_table_or_raw_input(spark, tmp_path, job):
    (tmp_path / "notes.txt").write_text("nothing to load")
    with pytest.raises(FileNotFoundError, match="neither"):
        job(spark, str(tmp_path))
