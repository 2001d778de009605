"""Read post CSV exports as numbered lines, parse them into typed rows, and record why lines are rejected."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyray.functions import csv_fields
from tallyray.functions.csv_fields import DECIMAL_PATTERN, NULL_MARKERS, INTEGER_PATTERN
from tallyray.functions.numeric import is_finite
from tallyray.runtime import broadcast_if_small, collect_small, repartition_evenly
from tallyray.sources import storage
from tallyray.sources.file_tree import list_files, with_content
from tallyray.sources.outputs import OutputFolder, write_scratch_table
from tallyray.sources.tables import file_metadata_columns, has_table, read_table
from tallyray.sources.upserts import UpsertTable, get_latest_per_key

# The declared schema of an export: its fields in file order, with their types.
EXPORT_FIELDS = {
    "row_id": "bigint",
    "page_total_likes": "bigint",
    "type": "int",
    "category": "int",
    "post_month": "int",
    "post_weekday": "int",
    "post_hour": "int",
    "paid": "double",
    "total_reach": "bigint",
    "total_interactions": "bigint",
}
EXPORT_ENDING = ".csv"
_EXPORT_PATTERN = "*.[cC][sS][vV]"

# Candidate types for schema inference, from narrowest to widest.
INFERRED_TYPES = ("bigint", "double", "string")

# Sort key for deduplication: the line with the highest value is a post's latest record.
RECENCY_COLUMNS = ("modified_at", "file_id", "line_no")


def read_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read numbered lines from the ``post_files`` table, falling back to the ``.csv`` files in ``data_dir``."""
    if has_table(spark, data_dir, "post_files"):
        return split_lines(read_table(spark, data_dir, "post_files"))
    raw_lines = spark.read.text(
        data_dir, lineSep="\n", recursiveFileLookup=True, pathGlobFilter=_EXPORT_PATTERN
    )
    hidden_lines = _read_hidden_file_lines(
        list_files(spark, data_dir, EXPORT_ENDING), data_dir
    )
    return _number_lines(raw_lines, data_dir).unionByName(hidden_lines)


def read_listed_lines(files: DataFrame, data_dir: str) -> DataFrame:
    """Read numbered lines from the files under ``data_dir`` that are listed in a micro-batch."""
    spark = files.sparkSession
    hidden_lines = _read_hidden_file_lines(files, data_dir)
    visible_files = collect_small(
        files.filter(~_is_hidden()).select("location"), "files in a batch"
    )
    if not visible_files:
        return hidden_lines
    raw_lines = spark.read.text(
        [storage.escape_glob(row.location) for row in visible_files], lineSep="\n"
    )
    return _number_lines(raw_lines, data_dir).unionByName(hidden_lines)


def _is_hidden() -> Column:
    """Return a predicate for files that Spark's text source skips as hidden."""
    return F.col("file_path").rlike(r"(\A|/)(\.|_[^=/]*(/|\z))")


def _read_hidden_file_lines(files: DataFrame, data_dir: str) -> DataFrame:
    hidden_files = with_content(files.filter(_is_hidden()), data_dir)
    return split_lines(
        hidden_files.withColumn("content", F.col("content").cast("string"))
    )


def split_lines(files: DataFrame) -> DataFrame:
    """Explode ``content`` into lines numbered from 1, repartitioned so that large files are parsed in parallel."""
    exploded = F.posexplode(F.split("content", r"\r?\n")).alias("line_no", "line")
    lines = files.filter(F.col("content") != "").select(
        "file_id", "file_path", "modified_at", exploded
    )
    return repartition_evenly(
        lines.withColumn("line_no", F.col("line_no") + 1),
        "file_id",
        F.shiftright("line_no", 8),
    )


def _number_lines(raw_lines: DataFrame, data_dir: str) -> DataFrame:
    """Number each file's lines by adding the line count of earlier input splits to the position within a split."""
    spark = raw_lines.sparkSession
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    lines = write_scratch_table(
        raw_lines.select(
            *file_metadata_columns(
                spark, data_dir, path, F.col("_metadata.file_modification_time")
            ),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.monotonically_increasing_id().alias("serial"),
            F.regexp_replace("value", r"\r\z", "").alias("line"),
        )
    )
    splits = lines.groupBy("file_id", "split_start").agg(
        F.count("*").alias("n"), F.max("serial").alias("last")
    )
    cumulative_count = F.sum("n").over(
        Window.partitionBy("file_id").orderBy("split_start")
    )
    offsets = splits.select(
        "file_id", "split_start", (cumulative_count - F.col("last")).alias("offset")
    )
    line_no = (F.col("serial") + F.col("offset")).cast("int").alias("line_no")
    lines_with_offsets = lines.join(
        broadcast_if_small(offsets), ["file_id", "split_start"]
    )
    return lines_with_offsets.select(
        "file_id", "file_path", "modified_at", line_no, "line"
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate lines, skipping headers and empty lines.

    ``status`` is ``loaded``, with the typed fields, or ``rejected``, with a ``reason`` and the ``raw_line``.
    """
    line = F.col("line")
    tokens = F.when(
        csv_fields.matches(line, _build_line_pattern()),
        F.split(F.replace(line, F.lit('"')), ","),
    )
    null_markers_sql = ", ".join(f"'{marker}'" for marker in NULL_MARKERS)
    typed_cols = {
        name: F.expr(
            f"if(tokens[{index}] in ({null_markers_sql}), null, try_cast(tokens[{index}] as {dtype}))"
        )
        for index, (name, dtype) in enumerate(EXPORT_FIELDS.items())
    }
    cast_checks = [
        F.expr(f"{name} is not null or tokens[{index}] in ({null_markers_sql})")
        for index, name in enumerate(typed_cols)
    ]
    has_valid_values = reduce(and_, cast_checks) & (
        F.isnull("paid") | is_finite("paid")
    )
    is_malformed = csv_fields.has_unclosed_quote(line) | (
        F.size(csv_fields.split_fields(line)) != len(EXPORT_FIELDS)
    )
    reason = (
        F.when(has_valid_values, F.when(F.isnull("row_id"), "no_id"))
        .when(is_malformed, "field_count")
        .otherwise("bad_value")
    )
    is_rejected = F.col("reason").isNotNull()
    return (
        lines.filter((F.col("line_no") > 1) & (line != ""))
        .withColumn("tokens", tokens)
        .withColumns(typed_cols)
        .withColumn("reason", reason)
        .withColumns(
            {
                "raw_line": F.when(is_rejected, line),
                "status": F.when(is_rejected, "rejected").otherwise("loaded"),
            }
        )
        .drop("line", "tokens")
    )


def _build_line_pattern() -> str:
    """Build a regex for a line of correctly typed numbers or null markers, so the common case needs only one match."""
    number_patterns = (
        DECIMAL_PATTERN if dtype == "double" else INTEGER_PATTERN
        for dtype in EXPORT_FIELDS.values()
    )
    field_patterns = ("|".join([pattern, *NULL_MARKERS]) for pattern in number_patterns)
    return ",".join(f'(?:{pattern}|"(?:{pattern})")' for pattern in field_patterns)


def filter_suspect_lines(lines: DataFrame) -> DataFrame:
    """Return lines that might be rejected, excluding those with only plain numbers too short to overflow their types."""
    safe_patterns = {
        "int": "[0-9]{1,9}",
        "bigint": "[0-9]{1,18}",
        "double": r"[0-9]{1,18}(?:\.[0-9]++)?",
    }
    return lines.filter(
        ~csv_fields.matches(
            F.col("line"),
            ",".join(safe_patterns[dtype] for dtype in EXPORT_FIELDS.values()),
        )
    )


def select_loaded_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the successfully parsed posts with their export time, source file and line number."""
    return parsed_lines.filter(F.col("status") == "loaded").select(
        *RECENCY_COLUMNS, *EXPORT_FIELDS
    )


def get_latest_posts(parsed_lines: DataFrame) -> DataFrame:
    """Deduplicate the loaded lines, keeping the latest record for each post."""
    return get_latest_per_key(
        select_loaded_lines(parsed_lines), ["row_id"], RECENCY_COLUMNS
    ).select(*EXPORT_FIELDS)


def rejected_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the quarantined lines with their rejection reasons."""
    return parsed_lines.filter(F.col("status") == "rejected").select(
        "file_id", "line_no", "file_path", "reason", "raw_line"
    )


def get_posts_table(output: OutputFolder) -> UpsertTable:
    """Return the upsert table of current posts in ``output``, which persists across export batches."""
    fields_ddl = ", ".join(f"{name} {dtype}" for name, dtype in EXPORT_FIELDS.items())
    schema = f"{fields_ddl}, modified_at timestamp_ntz, file_id bigint, line_no int"
    return UpsertTable(
        OutputFolder(output.spark, f"{output.path}/posts"),
        schema,
        ["row_id"],
        RECENCY_COLUMNS,
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Return the name, value and missing counts, and narrowest type of each file's columns, without sampling.

    Fields are grouped by their line's field count and their position. The groups that contain a header
    field are the file's columns, which avoids joining data lines to their header.
    """
    is_header = F.col("line_no") == 1
    line = F.col("line")
    fields = csv_fields.split_fields(
        F.when(is_header, F.regexp_replace(line, "\\A\ufeff", "")).otherwise(line)
    )
    cells = (
        lines.filter(is_header | ((line != "") & ~csv_fields.has_unclosed_quote(line)))
        .select("file_id", "line_no", fields.alias("fields"))
        .select(
            "file_id",
            "line_no",
            F.size("fields").alias("width"),
            F.posexplode_outer("fields").alias("at", "text"),
        )
        .withColumn("text", csv_fields.unquote(F.col("text")))
        .withColumn("generality", F.when(~is_header, _infer_type_rank(F.col("text"))))
    )
    column_stats = cells.groupBy(
        "file_id", "width", "at", F.when(is_header, F.col("text")).alias("header")
    ).agg(
        F.count_if(F.col("generality") > 0).alias("n_values"),
        F.count_if(F.col("generality") == 0).alias("n_missing"),
        F.max("generality").alias("generality"),
    )
    # Aggregating a string would force a sort of all cells, so a window attaches the counts to each header afterward.
    column_window = Window.partitionBy("file_id", "width", "at")
    return column_stats.select(
        "file_id",
        (F.col("at") + 1).alias("column_no"),
        F.when(F.col("header") == "", "row_id")
        .otherwise(F.col("header"))
        .alias("column_name"),
        F.sum("n_values").over(column_window).alias("n_values"),
        F.sum("n_missing").over(column_window).alias("n_missing"),
        F.get(
            F.lit([None, *INFERRED_TYPES]), F.max("generality").over(column_window)
        ).alias("inferred_type"),
    ).filter(F.col("column_name").isNotNull())


def _infer_type_rank(text: Column) -> Column:
    """Return 0 for a missing value, 1 for a 64-bit integer, 2 for any other number and 3 for anything else."""
    return (
        F.when(text.isin(*NULL_MARKERS), 0)
        .when(
            csv_fields.matches(text, INTEGER_PATTERN)
            & text.try_cast("bigint").isNotNull(),
            1,
        )
        .when(csv_fields.matches(text, DECIMAL_PATTERN), 2)
        .otherwise(3)
    )
