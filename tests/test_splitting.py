"""Tests for exact-size train/test splits."""

import pytest

from tallyray.operators.splitting import find_split_boundaries, fit_split
from tests.support import collect_rows, train_mask


@pytest.mark.parametrize(
    "n, share, train",
    [(424, 0.2, 339), (1, 0.2, 0), (10, 0.9, 1), (10, 0, 10), (10, 1, 0), (0, 0.2, 0)],
)
def test_split_sizes_are_exact(spark, n, share, train):
    df = spark.range(n)
    assert (
        df.filter(fit_split(df, ["id"], test_share=share) == "train").count() == train
    )


def test_split_is_independent_of_input_partitioning(spark):
    df = (
        spark.range(-300, 900).selectExpr("id div 7 as a", "id % 7 as b").repartition(5)
    )
    rows = collect_rows(df.withColumn("split", fit_split(df, ["a", "b"], seed=9)))
    assert [split == "train" for *_, split in rows] == train_mask(
        [f"{a}:{b}" for a, b, _ in rows], 9
    ).tolist()


def test_multi_pass_search_finds_same_split_boundaries(spark):
    df = spark.range(30_000)
    assert find_split_boundaries(df, ["id"], [1, 2], digits=1) == find_split_boundaries(
        df, ["id"], [1, 2]
    )


def test_rejects_out_of_range_test_share(spark):
    with pytest.raises(ValueError, match="test_share"):
        fit_split(spark.range(3), ["id"], test_share=20)
