"""Streaming jobs that update the post tables as exports and posts arrive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyray.domain import CATEGORICAL_FEATURES, TARGET
from tallyray.functions.numeric import nan_to_null
from tallyray.operators.profiling import target_by_attribute
from tallyray.sources import post_csv
from tallyray.sources.outputs import OutputFolder
from tallyray.sources.upserts import UpsertTable
from tallyray.streaming.arrivals import (
    FILES_PER_BATCH,
    FileStreamSource,
    stream_aggregate_updates,
    run_stream,
    stream_table,
)


def stream_post_upserts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Upsert incoming CSV exports into the ``posts`` table and return the latest row for each post.

    Records are ordered by export time, not arrival time, so a late file never overwrites newer data. Each batch's
    loaded and quarantined lines are written once to ``lines/batch-<number>``, even if the batch is replayed.
    """
    output = OutputFolder(spark, output_dir)
    posts_table = post_csv.get_posts_table(output)
    lines_output = output.child("lines")
    source = FileStreamSource(
        output, data_dir, "post_files", files_per_batch, post_csv.EXPORT_ENDING
    )

    def upsert_batch(files: DataFrame, batch_id: int) -> None:
        lines = (
            post_csv.read_listed_lines(files, data_dir)
            if source.is_raw
            else post_csv.split_lines(files)
        )
        parsed_lines = lines_output.step(
            f"batch-{batch_id:09d}", lambda: post_csv.parse_lines(lines), "status"
        )
        posts_table.upsert(post_csv.select_loaded_lines(parsed_lines))

    run_stream(
        source.stream().writeStream.foreachBatch(upsert_batch), output, every, source
    )
    return posts_table.read().select(*post_csv.EXPORT_FIELDS, "file_id")


def stream_engagement_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Maintain the count, mean and standard deviation of interactions per page and attribute value in ``profile``.

    The state is a few numbers per group, and each batch is partially aggregated before the shuffle, so a page
    with most of the posts doesn't cause skew.
    """
    output = OutputFolder(spark, output_dir)
    posts = stream_table(spark, data_dir, "posts", files_per_batch).withColumn(
        "paid", nan_to_null("paid")
    )
    profile = target_by_attribute(
        posts.filter(F.col(TARGET).isNotNull()),
        CATEGORICAL_FEATURES,
        TARGET,
        ["page_id"],
    ).drop("n_rows")
    profile_table = UpsertTable(
        output.child("profile"),
        profile.schema,
        ["page_id", "attribute", "value"],
        order=["n"],
    )
    stream_aggregate_updates(
        profile, partial(profile_table.upsert, distinct_keys=True), output, every
    )
    return profile_table.read()
