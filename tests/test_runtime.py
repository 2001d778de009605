"""Tests for output folders, upserts, size checks and partial sums."""

from types import SimpleNamespace

import numpy as np
import pytest

from tallyray.operators.tasks import sum_over_tasks
from tallyray.plans.post_profile import post_exploration_report
from tallyray.runtime import (
    broadcast_if_small,
    collect_small,
    create_local_df,
    get_checkpoint_dir,
)
from tallyray.sources.datasets import read_posts
from tallyray.sources.outputs import OutputFolder
from tallyray.sources.upserts import UpsertTable
from tests.support import collect_rows


def test_failed_write_leaves_previous_version_readable(spark, tmp_path):
    output = OutputFolder(spark, str(tmp_path))
    output.write("numbers", spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        output.write(
            "numbers",
            spark.range(9).selectExpr("if(id < 8, id, raise_error('stopped')) as id"),
        )
    assert output.read("numbers").count() == 3
    assert (
        output.write("numbers", spark.range(5)).count()
        == output.read("numbers").count()
        == 5
    )


def test_step_is_reused_only_for_same_inputs_and_settings(spark, tmp_path):
    def run_step(num_rows, settings):
        output = OutputFolder.resumable(
            spark, f"{tmp_path}/out", [f"{tmp_path}/input"], settings
        )
        return output.step("numbers", lambda: spark.range(num_rows)).count()

    (tmp_path / "input").write_text("first")
    assert [run_step(1, "a"), run_step(2, "a"), run_step(3, "b")] == [1, 1, 3]
    (tmp_path / "input").write_text("changed")
    assert run_step(4, "b") == 4


def test_discard_removes_only_tables_written_by_same_run(spark, tmp_path):
    first_run = OutputFolder(spark, str(tmp_path))
    second_run = OutputFolder(spark, str(tmp_path))
    first_run.write("numbers", spark.range(3))
    second_run.discard("numbers")
    assert second_run.is_finished("numbers")
    first_run.discard("numbers")
    assert not second_run.is_finished("numbers")


def test_upsert_keeps_latest_row_per_key_and_limits_part_count(spark, tmp_path):
    table, expected = (
        UpsertTable(
            OutputFolder(spark, str(tmp_path)),
            "key int, version int",
            ["key"],
            ["version"],
        ),
        {},
    )
    assert table.read().isEmpty()
    for version in (5, 2, 9, 1, 7, 8, 3):
        rows = [(key, version) for key in (None, version, version % 3)]
        table.upsert(create_local_df(spark, rows, "key int, version int"))
        expected |= {key: max(version, expected.get(key, 0)) for key, _ in rows}
        assert sorted(collect_rows(table.read()), key=str) == sorted(
            expected.items(), key=str
        )
    assert len(list(tmp_path.glob("*/*/_SUCCESS"))) == 3


def test_broadcast_and_collect_respect_row_limits(spark, many_partitions):
    def get_join_plan(max_rows):
        joined_df = spark.range(100).join(
            broadcast_if_small(spark.range(10), max_rows), "id"
        )
        assert joined_df.count() == 10
        return joined_df._jdf.queryExecution().executedPlan().toString()

    assert "Broadcast" in get_join_plan(10) and "Broadcast" not in get_join_plan(9)
    with pytest.raises(ValueError, match="at most 9 things"):
        collect_small(spark.range(10), "things", 9)


@pytest.mark.parametrize("collected_bytes", [1, 2_000_000, 1 << 30])
def test_sum_over_tasks_is_independent_of_collect_size_limit(spark, collected_bytes):
    def compute_partial_sum(batches):
        return sum(batch["id"].to_numpy().sum() for batch in batches) * np.arange(
            100_000
        )

    total = sum_over_tasks(
        spark.range(0, 7, 1, 20),
        compute_partial_sum,
        100_000,
        9,
        collected_bytes=collected_bytes,
    )
    assert np.array_equal(total, 21 * np.arange(100_000))


def test_configured_checkpoint_dir_is_used_and_required_on_cluster():
    def make_cluster_session(conf, recorded_dirs):
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=recorded_dirs.append,
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    recorded_dirs = []
    assert (
        [
            get_checkpoint_dir(
                make_cluster_session(
                    {"spark.checkpoint.dir": "hdfs:///shared"}, recorded_dirs
                )
            )
        ]
        == recorded_dirs
        == ["hdfs:///shared"]
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_cluster_session({}, recorded_dirs))


def test_report_validates_schema_and_is_replaced_on_rerun(spark, data, tmp_path):
    posts_df = read_posts(spark, data("sf0.001"))
    posts_df.drop("paid").withColumn(
        "type", posts_df.type.cast("string")
    ).write.parquet(f"{tmp_path}/posts.parquet")
    with pytest.raises(ValueError, match="type is string, paid is missing"):
        post_exploration_report(spark, str(tmp_path))
    for scale in ("sf0.01", "sf0.001"):
        post_exploration_report(spark, data(scale), f"{tmp_path}/report")
    report = OutputFolder(spark, f"{tmp_path}/report")
    assert report.names() == [
        "correlations",
        "densities",
        "histograms",
        "profile",
        "time_counts",
    ]
    assert [row.n_rows for row in report.read("profile").collect()] == [
        posts_df.count()
    ] * 9
