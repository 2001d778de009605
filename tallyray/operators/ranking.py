"""Distributed ranking and exact quantiles for groups of any size.

A window partitioned by group sorts each group in a single task. To avoid that, rows are range-partitioned
by sort key; each task ranks its own partition and offsets the ranks by the row counts of earlier partitions.
"""

import math
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyray.runtime import SMALL_TABLE_ROWS, broadcast_if_small, materialize

QUARTILES = {"q1": Fraction(1, 4), "median": Fraction(1, 2), "q3": Fraction(3, 4)}

# The relative rank error of an approximate quantile is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000


def with_rank(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add each row's 1-based ``rank`` in its group and the ``group_size``. ``order_cols`` must be unique per group."""
    partitioned_df = _range_partition(df, [*group_cols, *order_cols]).withColumn(
        "copies", F.lit(1)
    )
    return _rank_range_partitions(partitioned_df, group_cols, order_cols).select(
        *df.columns, "rank", "group_size"
    )


def _range_partition(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Range-partition by ``order_cols`` and add the partition ID as ``range_no``.

    Range bounds are sampled, so a checkpoint is required to keep partitions consistent across readers and retries.
    """
    return materialize(
        df.repartitionByRange(*order_cols).withColumn(
            "range_no", F.spark_partition_id()
        )
    )


def _rank_range_partitions(
    partitioned_df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Rank rows within each group, weighted by ``copies``. Each row gets the rank of its last copy."""
    group_window = Window.partitionBy(*group_cols)
    row_count = F.sum("copies")
    # One offset row per group and partition sorts first and holds the group's row count from earlier partitions.
    offsets_df = (
        partitioned_df.groupBy(*group_cols, "range_no")
        .agg(row_count.alias("copies"))
        .withColumns(
            {
                "copies": row_count.over(group_window.orderBy("range_no"))
                - F.col("copies"),
                "group_size": row_count.over(group_window),
            }
        )
    )
    running_window = (
        Window.partitionBy(*group_cols, "range_no")
        .orderBy("real", *order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned_df.unionByName(offsets_df, allowMissingColumns=True)
        .withColumn("real", F.isnull("group_size"))
        .withColumns(
            {
                "rank": row_count.over(running_window),
                "group_size": F.max("group_size").over(running_window),
            }
        )
        .filter("real")
    )


def _partition_value_counts(
    df: DataFrame, column: str, group_cols: Sequence[str]
) -> DataFrame:
    """Count each non-null value as ``copies``, then range-partition. Pre-aggregating avoids skew from frequent values."""
    counts_df = (
        df.filter(F.col(column).isNotNull())
        .groupBy(*group_cols, column)
        .agg(F.count("*").alias("copies"))
    )
    return _range_partition(counts_df, [*group_cols, column])


def _interpolate_quantiles(
    counts_df: DataFrame,
    column: str,
    probs: Mapping[str, Fraction],
    group_cols: Sequence[str],
) -> DataFrame:
    def build_quantile_expr(prob: Fraction) -> Column:
        numerator = f"({prob.numerator} * (group_size - 1))"
        denominator = prob.denominator
        lower = (
            f"double(min(if(rank > {numerator} div {denominator}, `{column}`, null)))"
        )
        upper = f"double(min(if(rank > ({numerator} + {denominator - 1}) div {denominator}, `{column}`, null)))"
        return F.expr(
            f"{lower} + ({upper} - {lower}) * max({numerator} % {denominator}) / {denominator}"
        )

    quantiles = (build_quantile_expr(prob).alias(name) for name, prob in probs.items())
    return (
        _rank_range_partitions(counts_df, group_cols, [column])
        .groupBy(*group_cols)
        .agg(F.max("group_size").alias("n"), *quantiles)
    )


def exact_quantiles(
    df: DataFrame,
    column: str,
    probs: Mapping[str, Fraction],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute the non-null count ``n`` and each named quantile per group, using linear interpolation."""
    return _interpolate_quantiles(
        _partition_value_counts(df, column, group_cols), column, probs, group_cols
    )


def approx_quantiles(column: str, probs: Sequence[Fraction]) -> Column:
    """Return an aggregate that estimates quantiles in one pass and fixed memory, with accuracy ``SKETCH_ACCURACY``."""
    return F.percentile_approx(
        F.col(column).cast("double"), [float(prob) for prob in probs], SKETCH_ACCURACY
    )


def box_stats(df: DataFrame, column: str, group_cols: Sequence[str]) -> DataFrame:
    """Compute box plot statistics per group: exact quartiles, whiskers within 1.5 * IQR, and the outlier count."""
    counts_df = _partition_value_counts(df, column, group_cols)
    quartiles_df = _interpolate_quantiles(
        counts_df, column, QUARTILES, group_cols
    ).select(F.struct(*group_cols).alias("group"), "n", *QUARTILES)
    value = F.col(column)
    fence_offset = 1.5 * (F.col("q3") - F.col("q1"))
    low_fence = F.col("q1") - fence_offset
    high_fence = F.col("q3") + fence_offset
    return (
        counts_df.withColumn("group", F.struct(*group_cols))
        .join(broadcast_if_small(quartiles_df), "group")
        .groupBy(*group_cols, "n", *QUARTILES)
        .agg(
            F.least("q1", F.min(F.when(value >= low_fence, value))).alias(
                "whisker_low"
            ),
            F.greatest("q3", F.max(F.when(value <= high_fence, value))).alias(
                "whisker_high"
            ),
            F.sum(
                F.when(value.between(low_fence, high_fence), 0).otherwise(
                    F.col("copies")
                )
            ).alias("n_outliers"),
        )
    )


@dataclass(frozen=True)
class QuantileBuckets:
    """Right-inclusive buckets defined by distinct edges. Equal values always fall in the same bucket."""

    edges: Sequence[float]

    def number(self, column: str) -> Column:
        """Return the 1-based bucket number, or null if the value is null or all fitted values were equal."""
        if len(self.edges) < 2:
            return F.lit(None).cast("int")
        above_edge_flags = (
            (F.col(column) > edge).cast("int") for edge in self.edges[1:-1]
        )
        return F.when(F.col(column).isNotNull(), sum(above_edge_flags, F.lit(1)))

    def edge(self, index: Column) -> Column:
        """Return the edge at ``index``. Bucket ``b`` lies between edges ``b - 1`` and ``b``."""
        return F.get(F.lit(list(self.edges)).cast("array<double>"), index)


def fit_quantile_buckets(
    df: DataFrame,
    column: str,
    n_buckets: int = 5,
    compact_values: int = SMALL_TABLE_ROWS,
) -> QuantileBuckets:
    """Fit equal-frequency buckets at exact quantiles. Duplicate edges are dropped, leaving fewer buckets.

    Columns with at most ``compact_values`` distinct values, as is typical of counts and category codes,
    are handled on the driver without distributed ranking.
    """
    probs = {
        f"edge_{index}": Fraction(index, n_buckets) for index in range(n_buckets + 1)
    }
    value_counts = (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .count()
        .take(compact_values + 1)
    )
    if len(value_counts) > compact_values:
        edges = exact_quantiles(df, column, probs).select(*probs).first()
    else:
        edges = (
            _quantiles_from_counts(sorted(value_counts), probs.values())
            if value_counts
            else []
        )
    return QuantileBuckets(sorted(set(edges)))


def _quantiles_from_counts(
    value_counts: Sequence[tuple[float, int]], probs: Iterable[Fraction]
) -> Iterator[float]:
    ranks = list(accumulate(count for _, count in value_counts))
    for position in (prob * (ranks[-1] - 1) for prob in probs):
        lower, upper = (
            value_counts[bisect_right(ranks, round_fn(position))][0]
            for round_fn in (math.floor, math.ceil)
        )
        yield float(lower + (upper - lower) * (position % 1))
