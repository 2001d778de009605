"""Iterative sigma clipping: drop values too far from the mean until a round drops nothing.

Each round retains a contiguous range of values, so the algorithm only needs the count of each distinct
value, which takes one scan. Up to ``MAX_COMPACT_VALUES`` distinct values are clipped in memory with
exact arithmetic. Higher-cardinality columns or groups use one Spark aggregation per round.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyray.runtime import broadcast_if_small, materialize, union_all

MAX_COMPACT_VALUES = 100_000


class RoundStats(NamedTuple):
    """Summary statistics of the values remaining at the start of a round."""

    n: int
    low: float
    high: float
    mean: float
    sd: float | None


@dataclass(frozen=True)
class ClippingResult:
    """A column's value range before the first round and after each round that dropped outliers."""

    column: str
    ranges: Sequence[tuple[float, float]]

    def keeps(self) -> Column:
        """Return a predicate for the retained rows that can be pushed down to a Parquet scan."""
        return (
            F.col(self.column).between(*self.ranges[-1])
            if self.ranges
            else F.lit(False)
        )

    def dropped_round(self) -> Column:
        """Return the round in which each row is dropped: 0 for a null value, null for a retained row."""
        value = F.col(self.column)
        round_expr = F.when(value.isNull(), 0).when(self.keeps(), None)
        for round_number, bounds in enumerate(self.ranges[1:], start=1):
            round_expr = round_expr.when(~value.between(*bounds), round_number)
        return round_expr


def fit_clipping(
    df: DataFrame,
    column: str,
    sigmas: float = 3,
    max_compact_values: int = MAX_COMPACT_VALUES,
) -> ClippingResult:
    """Fit clipping bounds for a column over the whole table, at ``sigmas`` sample standard deviations."""
    values = _grouped_values(df, column, F.lit(0))
    counts = values.groupBy("value").count().take(max_compact_values + 1)
    if len(counts) <= max_compact_values:
        rounds = _clip_counts(sorted(counts), sigmas)
    else:
        rounds = [summary.first() for summary in _clip_by_scans(values, sigmas)]
    return ClippingResult(column, [(stats.low, stats.high) for stats in rounds])


def clip_per_group(
    df: DataFrame,
    column: str,
    group_cols: Sequence[str],
    sigmas: float = 3,
    max_compact_values: int = MAX_COMPACT_VALUES,
) -> DataFrame:
    """Sigma-clip each group independently. A null key forms its own group.

    Returns one row per group with non-null values: the initial count ``n``, the number of ``rounds`` that
    dropped outliers, and ``n_kept``, ``min_kept``, ``max_kept``, ``mean`` and ``sd`` of the retained values.
    """
    non_null_df = df.filter(F.col(column).isNotNull())
    counts = non_null_df.groupBy(*group_cols, column).agg(F.count("*").alias("n"))
    counts = materialize(
        counts.select(
            F.struct(*group_cols).alias("group"), F.col(column).alias("value"), "n"
        )
    )
    high_cardinality_groups = (
        counts.groupBy("group")
        .count()
        .filter(F.col("count") > max_compact_values)
        .select("group")
    )
    high_cardinality_groups = broadcast_if_small(high_cardinality_groups)
    if high_cardinality_groups.isEmpty():
        clipped = _clip_compact_groups(counts, sigmas)
    else:
        high_cardinality_values = _grouped_values(
            df, column, F.struct(*group_cols)
        ).join(high_cardinality_groups, "group", "left_semi")
        clipped_compact = _clip_compact_groups(
            counts.join(high_cardinality_groups, "group", "left_anti"), sigmas
        )
        clipped = clipped_compact.unionByName(
            _clip_high_cardinality_groups(high_cardinality_values, sigmas)
        )
    return clipped.select(
        "group.*",
        "n",
        F.col("kept.n").alias("n_kept"),
        "rounds",
        F.col("kept.low").alias("min_kept"),
        F.col("kept.high").alias("max_kept"),
        "kept.mean",
        "kept.sd",
    )


def _grouped_values(df: DataFrame, column: str, group_key: Column) -> DataFrame:
    return df.filter(F.col(column).isNotNull()).select(
        group_key.alias("group"), F.col(column).alias("value")
    )


def _clip_counts(
    counts: Sequence[tuple[float, int]], sigmas: float
) -> list[RoundStats]:
    """Sigma-clip ascending ``(value, count)`` pairs. Prefix sums reduce each round to two binary searches."""
    exact_values = [
        value if isinstance(value, int) else Fraction(value) for value, _ in counts
    ]
    prefix_sums = [
        [
            0,
            *accumulate(
                n * value**power for value, (_, n) in zip(exact_values, counts)
            ),
        ]
        for power in range(3)
    ]
    sigma_numerator, sigma_denominator = sigmas.as_integer_ratio()
    rounds, index_range = [], (0, len(counts))
    while index_range[0] < index_range[1]:
        start, stop = index_range
        n, total, sum_squares = (prefix[stop] - prefix[start] for prefix in prefix_sums)
        scaled_scatter = n * sum_squares - total * total
        sd = math.sqrt(scaled_scatter / (n * (n - 1))) if n > 1 else None
        rounds.append(
            RoundStats(
                int(n), counts[start][0], counts[stop - 1][0], float(total / n), sd
            )
        )

        def compare_to_bounds(value: Fraction) -> int:
            """Return -1 below the bounds, 0 within and 1 above. Compares squares to avoid square-root rounding."""
            scaled_deviation = n * value - total
            return (
                0
                if (scaled_deviation * sigma_denominator) ** 2 * (n - 1)
                <= sigma_numerator**2 * n * scaled_scatter
                else 1 if scaled_deviation > 0 else -1
            )

        index_range = tuple(
            bisect_left(exact_values, target, start, stop, key=compare_to_bounds)
            for target in (0, 1)
        )
        if index_range == (start, stop):
            break
    return rounds


def _clip_compact_groups(counts: DataFrame, sigmas: float) -> DataFrame:
    value_type = counts.schema["value"].dataType.simpleString()

    @F.arrow_udf(
        f"n bigint, rounds int, kept struct<n: bigint, low: {value_type}, high: {value_type}, mean: double, sd: double>"
    )
    def clip(groups: pa.Array) -> pa.Array:
        pairs = list(zip(*(field.to_pylist() for field in groups.flatten().flatten())))
        offsets = [0, *accumulate(groups.value_lengths().to_pylist())]
        rounds_per_group = (
            _clip_counts(sorted(pairs[start:stop]), sigmas)
            for start, stop in pairwise(offsets)
        )
        return pa.array(
            [
                {
                    "n": rounds[0].n,
                    "rounds": len(rounds) - 1,
                    "kept": rounds[-1]._asdict(),
                }
                for rounds in rounds_per_group
            ]
        )

    groups = counts.groupBy("group").agg(
        F.collect_list(F.struct("value", "n")).alias("counts")
    )
    return groups.select("group", clip("counts").alias("clipped")).select(
        "group", "clipped.*"
    )


def _clip_high_cardinality_groups(values: DataFrame, sigmas: float) -> DataFrame:
    return (
        union_all(_clip_by_scans(values, sigmas))
        .groupBy("group")
        .agg(
            F.max("n").alias("n"),
            (F.count("*") - 1).cast("int").alias("rounds"),
            F.min_by(F.struct(*RoundStats._fields), "n").alias("kept"),
        )
    )


def _clip_by_scans(values: DataFrame, sigmas: float) -> Iterator[DataFrame]:
    """Yield each round's :class:`RoundStats` as a DataFrame, for the groups that have not yet converged."""
    remaining = values
    while True:
        summary = materialize(
            remaining.groupBy("group").agg(
                F.count("*").alias("n"),
                F.min("value").alias("low"),
                F.max("value").alias("high"),
                F.avg("value").alias("mean"),
                F.stddev_samp("value").alias("sd"),
            )
        )
        yield summary
        lower_bound = F.col("mean") - sigmas * F.col("sd")
        upper_bound = F.col("mean") + sigmas * F.col("sd")
        groups_with_outliers = summary.filter(
            (F.col("low") < F.col("high"))
            & ((F.col("low") < lower_bound) | (F.col("high") > upper_bound))
        )
        bound_exprs = F.greatest("low", lower_bound).alias("floor"), F.least(
            "high", upper_bound
        ).alias("ceiling")
        bounds = broadcast_if_small(groups_with_outliers.select("group", *bound_exprs))
        if bounds.isEmpty():
            return
        remaining = values.join(bounds, "group").filter(
            F.col("value").between(F.col("floor"), F.col("ceiling"))
        )
