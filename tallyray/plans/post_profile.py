"""Profiling jobs for the raw posts table, producing data for count plots, histograms, heatmaps and scatter plots."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyray.domain import (
    CATEGORICAL_FEATURES,
    FEATURES,
    LIKES_COLUMN,
    OUTCOMES,
    RARE_CATEGORIES,
    TARGET,
)
from tallyray.functions.numeric import nan_to_null
from tallyray.operators import profiling
from tallyray.operators.moments import MomentsWithGaps
from tallyray.operators.ranking import fit_quantile_buckets, approx_quantiles
from tallyray.runtime import run_concurrently
from tallyray.sources.datasets import read_posts
from tallyray.sources.outputs import OutputFolder
from tallyray.sources.tables import has_table, require_numeric, table_path

MEASURES = (*FEATURES, *OUTCOMES)
TIME_CODES = ("post_month", "post_weekday", "post_hour")


def post_exploration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile every feature and outcome of the raw posts and write the data for the exploratory charts.

    The table is read with its stored schema and rejected if a required column is missing or non-numeric. Writes
    ``profile``, ``time_counts``, ``histograms``, ``densities`` and ``correlations``; a rerun replaces them.
    """
    table_exists = has_table(spark, data_dir, "posts")
    posts = (
        spark.read.parquet(table_path(data_dir, "posts"))
        if table_exists
        else read_posts(spark, data_dir)
    )
    require_numeric(posts, MEASURES)
    posts = posts.withColumns(
        {
            name: nan_to_null(name)
            for name, dtype in posts.dtypes
            if dtype in ("float", "double")
        }
    )
    output = OutputFolder(spark, output_dir)

    def write_statistics() -> DataFrame:
        moments = MomentsWithGaps.of(posts, MEASURES)
        output.write(
            "correlations", profiling.correlation_matrix(spark, MEASURES, moments)
        )
        return output.write(
            "profile", profiling.column_profile(posts, MEASURES, TARGET, moments)
        )

    profile, *_ = run_concurrently(
        spark,
        [
            write_statistics,
            lambda: output.write(
                "time_counts", profiling.value_counts(posts, TIME_CODES)
            ),
            lambda: output.write("histograms", profiling.histograms(posts, OUTCOMES)),
            lambda: output.write(
                "densities", profiling.kernel_densities(posts, OUTCOMES)
            ),
        ],
    )
    return profile


def post_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, proportion and frequency rank of each value of each categorical feature."""
    return profiling.value_counts(read_posts(spark, data_dir), CATEGORICAL_FEATURES)


def sparse_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the posts in each rare category that cleaning excludes, and in hour 0, which should not occur."""
    categories = {**RARE_CATEGORIES, "post_hour": (0, *RARE_CATEGORIES["post_hour"])}
    return profiling.count_categories(read_posts(spark, data_dir), categories)


def post_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation matrix of the features and outcomes, using pairwise-complete rows."""
    return profiling.correlation_matrix(
        spark, MEASURES, MomentsWithGaps.of(read_posts(spark, data_dir), MEASURES)
    )


def outcome_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of interactions and reach with 30 equal-width bins each, including empty bins."""
    return profiling.histograms(
        read_posts(spark, data_dir), OUTCOMES
    ).withColumnRenamed("column_name", "outcome")


def outcome_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kernel density estimates of interactions and reach at 200 points, to overlay on their histograms."""
    return profiling.kernel_densities(
        read_posts(spark, data_dir), OUTCOMES
    ).withColumnRenamed("column_name", "outcome")


def feature_target_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram (30 x 30 bins) of each feature against interactions."""
    posts = read_posts(spark, data_dir)
    binned = posts.withColumns(profiling.fit_bins(posts, [*FEATURES, TARGET]))
    return (
        binned.unpivot(TARGET, list(FEATURES), "feature", "feature_bin")
        .groupBy("feature", "feature_bin", F.col(TARGET).alias("interactions_bin"))
        .agg(F.count("*").alias("n"))
        .dropna()
    )


def likes_grid_by_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram of page likes against interactions per attribute value, on a shared 30 x 30 grid."""
    posts = read_posts(spark, data_dir)
    bins = profiling.fit_bins(posts, [LIKES_COLUMN, TARGET])
    bin_columns = {"likes_bin": bins[LIKES_COLUMN], "interactions_bin": bins[TARGET]}
    long_df = profiling.unpivot_attributes(
        posts.dropna(subset=[LIKES_COLUMN, TARGET]).withColumns(bin_columns),
        CATEGORICAL_FEATURES,
        list(bin_columns),
    )
    return long_df.groupBy("attribute", "value", *bin_columns).agg(
        F.count("*").alias("n")
    )


def interaction_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each post its exact interactions quintile and bucket edges. Tied values share a bucket."""
    posts = read_posts(spark, data_dir)
    buckets = fit_quantile_buckets(posts, TARGET)
    quintile = F.col("quintile")
    return posts.select(
        "row_id", TARGET, buckets.number(TARGET).alias("quintile")
    ).withColumns(
        {"lower_edge": buckets.edge(quintile - 1), "upper_edge": buckets.edge(quintile)}
    )


def approx_outcome_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the four inner quintile edges of interactions and reach in one pass, without sorting."""
    probabilities = [Fraction(edge_no, 5) for edge_no in range(1, 5)]
    sketches = (
        F.struct(F.lit(name), F.count(name), approx_quantiles(name, probabilities))
        for name in OUTCOMES
    )
    return (
        read_posts(spark, data_dir)
        .agg(F.array(*sketches).alias("sketches"))
        .select(F.inline("sketches").alias("outcome", "n", "edges"))
        .select("outcome", "n", F.posexplode("edges").alias("at", "edge"))
        .select("outcome", (F.col("at") + 1).alias("edge_no"), "n", "edge")
    )
