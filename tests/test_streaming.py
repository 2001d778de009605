"""Check that streaming results match batch results regardless of arrival order, batching and restarts."""

import os
import time
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

from tallyray.plans.post_ingest import merge_post_exports, rejected_post_lines
from tallyray.sources import post_csv
from tallyray.sources.outputs import OutputFolder
from tallyray.streaming import streams_sql
from tallyray.streaming.post_streams import (
    stream_engagement_profile,
    stream_post_upserts,
)
from tallyray.streaming.xray_streams import (
    stream_training_monitor,
    stream_xray_diagnosis,
    stream_xray_ingest,
)
from tests.by_hand import reference_load_image, reference_logits
from tests.odd_inputs import IMAGE_FILES, VALID_PNG, EDGE_CASE_CSV_FILES, IMAGES
from tests.support import (
    HEADER,
    assert_rows,
    read_rows,
    collect_rows,
    run_sql,
    write_table,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Stream shuffled rows to a job in three micro-batches, simulating a crash just before the second commits."""

    def run_with_restart(job, table, rows, **job_kwargs):
        rows = [rows[i] for i in np.random.default_rng(13).permutation(len(rows))]
        for part in (0, 1):
            data_dir = write_table(
                tmp_path / "in", table, rows[part::3], f"part-{part}"
            )
        job(spark, data_dir, f"{tmp_path}/out", files_per_batch=1, **job_kwargs)
        for commit_file in (tmp_path / "out" / "_checkpoint" / "commits").glob("*1*"):
            commit_file.unlink()
        write_table(tmp_path / "in", table, rows[2::3], "late")
        os.utime(tmp_path / "in" / f"{table}.parquet" / "late.parquet", (1e9, 1e9))
        return job(spark, data_dir, f"{tmp_path}/out", files_per_batch=1, **job_kwargs)

    return run_with_restart


def test_upserts_match_batch_merge_and_quarantine_rejected_lines_once(
    spark, data, tmp_path, deliver
):
    upserted_df = deliver(
        stream_post_upserts,
        "post_files",
        read_rows(data("sf0.01"), "post_files") + EDGE_CASE_CSV_FILES,
    )
    assert_rows(upserted_df, collect_rows(merge_post_exports(spark, f"{tmp_path}/in")))
    output = OutputFolder(spark, f"{tmp_path}/out/lines")
    quarantined = [
        row
        for batch in output.names()
        for row in collect_rows(post_csv.rejected_lines(output.read(batch)))
    ]
    assert_rows(quarantined, collect_rows(rejected_post_lines(spark, f"{tmp_path}/in")))


def test_engagement_profile_counts_each_post_once(data, tmp_path, deliver):
    profile_df = deliver(
        stream_engagement_profile, "posts", read_rows(data("sf0.001"), "posts")
    )
    assert_rows(
        profile_df, run_sql(tmp_path / "in", streams_sql.STREAM_ENGAGEMENT_PROFILE)[1]
    )


def test_retried_scores_are_deduplicated_across_batches(data, tmp_path, deliver):
    accuracy_df = deliver(
        stream_training_monitor,
        "xray_scores",
        read_rows(data("sf0.001"), "xray_scores") * 2,
    )
    assert_rows(
        accuracy_df, run_sql(data("sf0.001"), streams_sql.STREAM_TRAINING_MONITOR)[1]
    )


def test_each_readable_file_is_diagnosed_once(spark, data, tmp_path, deliver):
    diagnoses_df = deliver(
        stream_xray_diagnosis, "xray_files", IMAGE_FILES, weights_dir=data("sf0.001")
    )
    pixels = [reference_load_image(IMAGES[key], 64) for key in (1, 2, 3, 1)]
    exp_logits = np.exp(reference_logits(data("sf0.001"), "multiclass_cnn", pixels))
    expected = [
        (*file[:2], row.argmax(), row.max() / row.sum())
        for file, row in zip(IMAGE_FILES, exp_logits)
    ]
    assert_rows(diagnoses_df.drop("predicted_name"), expected)
    assert (
        spark.read.parquet(f"{tmp_path}/out/diagnoses")
        .filter("reason is not null")
        .count()
        == 6
    )


def test_raw_files_are_ingested_incrementally(spark, tmp_path):
    input_dir = tmp_path / "in box"
    for count, class_name in enumerate(("normal", "covid"), start=1):
        (input_dir / class_name / "deep").mkdir(parents=True)
        (input_dir / class_name / "deep" / "scan one.png").write_bytes(VALID_PNG)
        (input_dir / f"{class_name}.csv").write_text(
            f"{HEADER}\n{count},5,0,1,2,3,4,1.0,6,7\n"
        )
        images_df = stream_xray_ingest(
            spark, str(input_dir), f"{tmp_path}/images"
        ).filter("status = 'loaded'")
        assert sorted(row.label for row in images_df.collect()) == list(range(count))
        assert (
            stream_post_upserts(spark, str(input_dir), f"{tmp_path}/posts").count()
            == count
        )


def test_long_running_stream_processes_new_files_until_stopped(spark, tmp_path):
    data_dir = write_table(tmp_path / "in", "post_files", EDGE_CASE_CSV_FILES[:1])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_post_upserts, spark, data_dir, f"{tmp_path}/out", every="1 second"
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            write_table(tmp_path / "upload", "post_files", EDGE_CASE_CSV_FILES[1:])
            os.link(
                f"{tmp_path}/upload/post_files.parquet/part-0.parquet",
                f"{data_dir}/post_files.parquet/new.parquet",
            )
            # Wait twice: the first call may return after a directory listing that started before the file existed.
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
    assert_rows(future.result(), collect_rows(merge_post_exports(spark, data_dir)))
