"""Tests that PCA aggregates stay exact while per-task partial sums use a compact dtype."""

import numpy as np
import pyarrow as pa

from tallyray.operators import pca


def test_partial_sums_are_upcast_only_when_task_could_overflow(
    spark, monkeypatch, pretend_cores
):
    original_sum_over_tasks = pca.sum_over_tasks
    n = 140_000
    dtypes = []

    def spy_sum_over_tasks(images_df, partial_fn, *args):
        dtypes.append(partial_fn(iter([pa.record_batch({"pixels": [bytes(4)]})])).dtype)
        return original_sum_over_tasks(images_df, partial_fn, *args)

    monkeypatch.setattr(pca, "sum_over_tasks", spy_sum_over_tasks)
    for cores in (1, 4):
        pretend_cores(cores)
        sums, gram_matrix = pca._pixel_sums_and_gram_matrix(
            spark.range(0, n, 1, cores).selectExpr("x'00000000' as pixels"), n, 4
        )
        assert np.all(sums == -128 * n) and np.all(gram_matrix == 128**2 * n)
    assert dtypes == [np.int32, np.int32]
