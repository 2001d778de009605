"""Data profiling: value counts, grouped statistics and source tables for exploratory charts."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyray.functions.numeric import equal_width_bin, is_finite
from tallyray.operators.moments import MomentsWithGaps
from tallyray.runtime import create_local_df

BINS = 30
DENSITY_POINTS = 200
NEGLIGIBLE_DENSITY = 1e-15

# Distance, in bandwidths, at which a Gaussian kernel underflows to 0 in double precision.
_KERNEL_CUTOFF = 39


def unpivot_attributes(
    df: DataFrame, attributes: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to ``(attribute, value)`` rows, dropping nulls, so all attributes can be aggregated in one scan."""
    value_cols = [F.col(name).cast("double").alias(name) for name in attributes]
    return df.unpivot(list(keep), value_cols, "attribute", "value").filter(
        F.col("value").isNotNull()
    )


def mean_and_sd(column: str) -> list[Column]:
    """Return aggregate expressions for the ``n``, ``mean`` and sample ``sd`` of a column's non-null values."""
    return [
        F.count(column).alias("n"),
        F.avg(column).alias("mean"),
        F.stddev_samp(column).alias("sd"),
    ]


def value_counts(df: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Return each value's count ``n``, its ``share`` of the attribute, and its rank ``place`` by descending count."""
    counts_df = (
        unpivot_attributes(df, attributes)
        .groupBy("attribute", "value")
        .agg(F.count("*").alias("n"))
    )
    attribute_window = Window.partitionBy("attribute")
    return counts_df.withColumns(
        {
            "share": F.col("n") / F.sum("n").over(attribute_window),
            "place": F.row_number().over(
                attribute_window.orderBy(F.desc("n"), "value")
            ),
        }
    )


def count_categories(df: DataFrame, codes: Mapping[str, Sequence[int]]) -> DataFrame:
    """Count the rows for each listed category code, returning 0 for codes that do not occur."""
    counts_sql = ", ".join(
        f"struct('{name}' as attribute, {code:d} as value, count_if(`{name}` = {code:d}) as n)"
        for name, values in codes.items()
        for code in values
    )
    return df.agg(F.expr(f"array({counts_sql})").alias("counts")).select(
        F.inline("counts")
    )


def column_summary(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the group size ``n_rows`` and the ``n``, ``mean`` and sample ``sd`` per group and ``column_name``."""
    stats_sql = ", ".join(
        f"struct('{name}' as column_name, count(*) as n_rows, count(`{name}`) as n,"
        f" avg(`{name}`) as mean, stddev_samp(`{name}`) as sd)"
        for name in columns
    )
    return (
        df.groupBy(*group_cols)
        .agg(F.expr(f"array({stats_sql})").alias("columns"))
        .select(*group_cols, F.inline("columns"))
    )


def target_by_attribute(
    df: DataFrame,
    attributes: Sequence[str],
    target: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return ``n_rows`` and the target's ``n``, ``mean`` and sample ``sd`` for each value of each attribute."""
    long_df = unpivot_attributes(df, attributes, keep=[*group_cols, target])
    return long_df.groupBy(*group_cols, "attribute", "value").agg(
        F.count("*").alias("n_rows"), *mean_and_sd(target)
    )


def column_profile(
    df: DataFrame, columns: Sequence[str], target: str, moments: MomentsWithGaps
) -> DataFrame:
    """Return each column's missing count, exact distinct count, range, moments and correlation with the target."""
    distinct_counts = df.agg(*map(F.count_distinct, columns)).first()
    rows = []
    for name, n_distinct in zip(columns, distinct_counts):
        col_moments = moments.where_present(name)
        pair_moments = moments.where_present(name, target)
        stats = (
            *col_moments.low,
            *col_moments.high,
            *col_moments.mean,
            *col_moments.sd,
            pair_moments.correlation[0, 1],
        )
        rows.append((name, moments.n, moments.n - col_moments.n, n_distinct, *stats))
    return create_local_df(
        df.sparkSession,
        rows,
        "column_name string, n_rows bigint, n_missing bigint, n_distinct bigint, min_value double, "
        "max_value double, mean double, sd double, target_r double",
    )


def correlation_matrix(
    spark: SparkSession, columns: Sequence[str], moments: MomentsWithGaps
) -> DataFrame:
    """Return Pearson's ``r`` for each ordered pair of columns, over the ``n`` pairwise-complete rows."""
    pairs = ((a, b, moments.where_present(a, b)) for a in columns for b in columns)
    rows = (
        (a, b, pair_moments.n, pair_moments.correlation[0, 1])
        for a, b, pair_moments in pairs
    )
    return create_local_df(
        spark, rows, "column_a string, column_b string, n bigint, r double"
    )


def column_ranges(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, tuple[float, float]]:
    """Return each column's minimum and maximum finite value, omitting columns with no finite values."""
    finite_cols = [
        F.when(is_finite(F.col(name).cast("double")), F.col(name)) for name in columns
    ]
    ranges = df.agg(*(F.array(F.min(col), F.max(col)) for col in finite_cols)).first()
    return {
        name: (low, high)
        for name, (low, high) in zip(columns, ranges)
        if low is not None
    }


def fit_bins(
    df: DataFrame, columns: Sequence[str], bins: int = BINS
) -> dict[str, Column]:
    """Return an equal-width binning expression for each column, fitted on its full range."""
    ranges = column_ranges(df, columns)
    return {
        name: equal_width_bin(name, *ranges.get(name, (0, 0)), bins) for name in columns
    }


def histograms(df: DataFrame, columns: Sequence[str], bins: int = BINS) -> DataFrame:
    """Compute equal-width histograms, including empty bins. A constant column uses the range value +/- 0.5."""
    ranges = column_ranges(df, columns)
    bin_exprs = dict.fromkeys(columns, F.lit(None).cast("int"))
    grid = []
    for name, (low, high) in ranges.items():
        if low < high:
            bin_exprs[name] = equal_width_bin(name, low, high, bins)
        else:
            bin_exprs[name], low, high = (
                F.when(F.col(name).isNotNull(), bins // 2 + 1),
                low - 0.5,
                high + 0.5,
            )
        edges = [low + index * (high - low) / bins for index in range(bins + 1)]
        grid += [
            (name, bin_no, edges[bin_no - 1], edges[bin_no])
            for bin_no in range(1, bins + 1)
        ]
    binned_df = df.withColumns(bin_exprs).unpivot(
        [], list(columns), "column_name", "bin"
    )
    counts_df = binned_df.groupBy("column_name", "bin").agg(F.count("*").alias("n"))
    grid = create_local_df(
        df.sparkSession,
        grid,
        "column_name string, bin int, lower_edge double, upper_edge double",
    )
    return grid.join(counts_df, ["column_name", "bin"], "left").fillna({"n": 0})


def kernel_densities(
    df: DataFrame,
    columns: Sequence[str],
    n_points: int = DENSITY_POINTS,
    bins: int = BINS,
) -> DataFrame:
    """Compute Gaussian KDEs with Scott's bandwidth, plus expected counts for a histogram with ``bins`` bins.

    Duplicate values are pre-aggregated, and each contributes only to grid points within the kernel cutoff.
    """
    counts_df = (
        unpivot_attributes(df, columns)
        .groupBy("attribute", "value")
        .agg(F.count("*").alias("copies"))
    )
    stats_exprs = (
        F.struct(F.count(name), F.min(name), F.max(name), F.stddev_samp(name))
        for name in columns
    )
    kde_params = [
        (name, n, float(low), float(high - low), sd * n**-0.2)
        for name, (n, low, high, sd) in zip(columns, df.agg(*stats_exprs).first())
        if n and low < high
    ]
    kde_params = create_local_df(
        df.sparkSession,
        kde_params,
        "attribute string, n bigint, low double, span double, h double",
    )
    step = F.col("span") / (n_points - 1)
    position = (F.col("value") - F.col("low")) / step
    radius = _KERNEL_CUTOFF * F.col("h") / step
    first = F.greatest(F.floor(position - radius), F.lit(0))
    last = F.least(F.ceil(position + radius), F.lit(n_points - 1))
    x = F.col("low") + F.col("point_no") * F.col("span") / (n_points - 1)
    kernel = F.exp(-F.pow((x - F.col("value")) / F.col("h"), 2) / 2)
    contributions_df = (
        counts_df.join(F.broadcast(kde_params), "attribute")
        .withColumn("point_no", F.explode(F.sequence(first, last)))
        .select(
            *kde_params.columns, "point_no", (F.col("copies") * kernel).alias("mass")
        )
    )
    grid_df = kde_params.withColumn(
        "point_no", F.explode(F.sequence(F.lit(0), F.lit(n_points - 1)))
    )
    density = F.col("mass") / (F.col("n") * F.col("h") * math.sqrt(2 * math.pi))
    return (
        contributions_df.unionByName(grid_df.withColumn("mass", F.lit(0.0)))
        .groupBy(*kde_params.columns, "point_no")
        .agg(F.sum("mass").alias("mass"))
        .withColumn(
            "density", F.when(density < NEGLIGIBLE_DENSITY, 0.0).otherwise(density)
        )
        .select(
            F.col("attribute").alias("column_name"),
            F.col("point_no").cast("int"),
            x.alias("x"),
            "density",
            (F.col("density") * F.col("n") * F.col("span") / bins).alias(
                "expected_count"
            ),
        )
    )
