"""Jobs for ingesting CSV exports of posts.

``data_dir`` contains either a ``post_files`` table or raw ``.csv`` files, which are discovered recursively.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyray.runtime import materialize
from tallyray.sources import post_csv
from tallyray.sources.csv_headers import HeadedLines
from tallyray.sources.outputs import OutputFolder
from tallyray.sources.tables import input_path


def load_post_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw CSV exports into typed posts, one row per valid line, without deduplicating.

    Writes ``lines`` in a single pass. The ``status=loaded`` partition is the typed posts table and
    ``status=rejected`` is the quarantine, so invalid lines neither fail the load nor get lost.
    """
    lines = store_parsed_lines(spark, data_dir, OutputFolder(spark, output_dir))
    return post_csv.select_loaded_lines(lines).drop("modified_at")


def rejected_post_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the full text of each rejected CSV line, with its file, line number and rejection reason.

    The reason is the first of ``field_count``, ``bad_value`` and ``no_id`` that applies. Writes ``rejected_lines``.
    """
    parsed_df = post_csv.parse_lines(
        post_csv.filter_suspect_lines(post_csv.read_export_lines(spark, data_dir))
    )
    return OutputFolder(spark, output_dir).write(
        "rejected_lines", post_csv.rejected_lines(materialize(parsed_df))
    )


def infer_post_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each export's column names and types to detect drift from the declared schema."""
    return post_csv.infer_column_types(post_csv.read_export_lines(spark, data_dir))


def load_posts_by_header(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load CSV exports by header, in any column order, returning each value with its column name and inferred type.

    For duplicate header names, the first occurrence is used. Writes ``posts``, with one column per name, and
    ``quarantine``, with the lines that have a wrong field count or an unclosed quote.
    """
    lines_with_headers = HeadedLines.of(post_csv.read_export_lines(spark, data_dir))
    OutputFolder(spark, output_dir).write_all(
        posts=lines_with_headers.table(), quarantine=lines_with_headers.quarantine()
    )
    return lines_with_headers.values()


def merge_post_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert a batch of overlapping exports into the stored ``posts`` table and return the latest row per post.

    The record from the latest export replaces the entire row, including with nulls. Run the job once per batch
    with the same ``output_dir``; batches may arrive out of order or be replayed. Each batch's parsed and
    quarantined lines are stored as a version of ``lines``.
    """
    output = OutputFolder.resumable(
        spark, output_dir, [input_path(spark, data_dir, "post_files")]
    )
    posts_table = post_csv.get_posts_table(output)
    posts_table.upsert(
        post_csv.select_loaded_lines(store_parsed_lines(spark, data_dir, output))
    )
    return posts_table.read().select(*post_csv.EXPORT_FIELDS, "file_id")


def store_parsed_lines(
    spark: SparkSession, data_dir: str, output: OutputFolder
) -> DataFrame:
    """Parse the exports once into the ``lines`` table, partitioned by ``status`` (loaded or rejected)."""
    return output.step(
        "lines",
        lambda: post_csv.parse_lines(post_csv.read_export_lines(spark, data_dir)),
        "status",
    )
