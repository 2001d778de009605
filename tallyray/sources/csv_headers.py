"""Parse CSV exports without a declared schema, using each file's header for column names and inferring types."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyray.functions import csv_fields
from tallyray.runtime import broadcast_if_small, collect_small, materialize
from tallyray.sources.post_csv import INFERRED_TYPES, infer_column_types

# Maximum number of distinct column names in a wide table.
MAX_COLUMNS = 2000

_VALUE_COLUMNS = dict(
    zip(INFERRED_TYPES, ("long_value", "double_value", "string_value"))
)
_BROADCAST_FILES = 10_000


@dataclass(frozen=True)
class HeadedLines:
    """Per-file ``headers`` (column names and types) and the non-empty body ``lines``, split and joined to them."""

    headers: DataFrame
    lines: DataFrame

    @classmethod
    def of(cls, numbered_lines: DataFrame) -> "HeadedLines":
        """Infer column types from all lines and tag malformed lines with a rejection ``reason``."""
        line = F.col("line")
        is_header = F.col("line_no") == 1
        columns = F.sort_array(
            F.collect_list(F.struct("column_no", "column_name", "inferred_type"))
        ).alias("columns")
        column_types = infer_column_types(
            numbered_lines.filter(~(is_header & csv_fields.has_unclosed_quote(line)))
        )
        file_schemas = column_types.groupBy("file_id").agg(columns)
        header_exprs = (
            "columns.column_name as names",
            "columns.inferred_type as types",
        )
        headers = materialize(file_schemas.selectExpr("file_id", *header_exprs))
        reason = (
            F.when(F.isnull("names"), "open_quote_in_header")
            .when(csv_fields.has_unclosed_quote(line), "open_quote")
            .when(F.size("fields") != F.size("names"), "field_count")
        )
        body_lines = numbered_lines.filter(~is_header & (line != ""))
        joined = body_lines.join(
            broadcast_if_small(headers, _BROADCAST_FILES), "file_id", "left"
        )
        return cls(
            headers,
            joined.withColumn("fields", csv_fields.split_fields(line)).withColumn(
                "reason", reason
            ),
        )

    def quarantine(self) -> DataFrame:
        """Return the rejected lines with their raw text and ``reason``."""
        rejected = self.lines.dropna(subset="reason")
        return rejected.selectExpr(
            "file_id", "line_no", "file_path", "reason", "line as raw_line"
        )

    def values(self) -> DataFrame:
        """Return one row per valid line and column name. The file's ``inferred_type`` selects the value column."""
        cells = self.lines.filter(F.isnull("reason")).select(
            "*", F.posexplode("names").alias("at", "column_name")
        )
        deduplicated = cells.filter(
            F.array_position("names", F.col("column_name")) == F.col("at") + 1
        )
        typed = deduplicated.withColumns(
            {"inferred_type": F.get("types", "at"), "text": _parse_field(F.col("at"))}
        )
        values = (
            F.when(
                F.col("inferred_type") == data_type, F.col("text").try_cast(data_type)
            ).alias(name)
            for data_type, name in _VALUE_COLUMNS.items()
        )
        return typed.select(
            "file_id", "line_no", "column_name", "inferred_type", *values
        )

    def table(self) -> DataFrame:
        """Return one row per valid line, casting each column to the widest type inferred across files.

        Case-insensitive column name collisions are resolved by appending underscores.
        """
        max_type_rank = F.max(
            F.array_position(F.lit(list(INFERRED_TYPES)), F.col("types"))
        )
        exploded = self.headers.select(
            F.col("names").alias("all"), F.posexplode(F.arrays_zip("names", "types"))
        )
        deduplicated = exploded.filter(
            F.array_position("all", F.col("col.names")) == F.col("pos") + 1
        ).select("col.*")
        used_names, columns = {"file_id", "line_no"}, []
        for name, type_rank in sorted(
            collect_small(
                deduplicated.groupBy("names").agg(max_type_rank),
                "column names",
                MAX_COLUMNS,
            )
        ):
            alias = name
            while alias.lower() in used_names:
                alias += "_"
            used_names.add(alias.lower())
            text = _parse_field((F.array_position("names", name) - 1).cast("int"))
            columns.append(
                text.try_cast(INFERRED_TYPES[(type_rank or 0) - 1]).alias(alias)
            )
        return self.lines.filter(F.isnull("reason")).select(
            "file_id", "line_no", *columns
        )


def _parse_field(index: Column) -> Column:
    text = csv_fields.unquote(F.get("fields", index))
    return F.when(~text.isin(*csv_fields.NULL_MARKERS), text)
