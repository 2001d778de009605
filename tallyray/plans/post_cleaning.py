"""Jobs for cleaning, splitting and scaling the posts table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyray.domain import (
    CATEGORICAL_FEATURES,
    FEATURES,
    MAIN_SEED,
    REGRESSION_HOLDOUT_SEEDS,
    RARE_CATEGORIES,
    TARGET,
)
from tallyray.operators import profiling
from tallyray.operators.categories import excludes_values, drop_rows_with_rare_values
from tallyray.operators.clipping import clip_per_group, fit_clipping
from tallyray.operators.splitting import with_repeated_splits
from tallyray.runtime import create_local_df
from tallyray.sources.datasets import read_posts
from tallyray.sources.outputs import OutputFolder

STAGES = ("raw", "clipped", "cleaned")


def fit_cleaning_filter(posts: DataFrame, target: str = TARGET) -> Column:
    """Return a predicate that excludes posts with a ``target`` outlier or a rare category."""
    return fit_clipping(posts, target).keeps() & excludes_values(RARE_CATEGORIES)


def explode_by_stage(posts: DataFrame) -> DataFrame:
    """Emit each post once per cleaning ``stage`` that retains it, so a single scan can profile all stages."""
    is_inlier = fit_clipping(posts, TARGET).keeps()
    n_stages = (
        F.when(is_inlier & excludes_values(RARE_CATEGORIES), 3)
        .when(is_inlier, 2)
        .otherwise(1)
    )
    exploded_df = posts.select(
        "*",
        n_stages.alias("reached"),
        F.posexplode(F.lit(list(STAGES))).alias("passed", "stage"),
    )
    return exploded_df.filter(F.col("passed") < F.col("reached")).drop(
        "passed", "reached"
    )


def clip_interaction_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether iterative three-sigma clipping of interactions keeps each post, or which round drops it.

    Posts with null interactions are dropped before the first round and reported as round 0.
    """
    posts = read_posts(spark, data_dir)
    flagged_df = posts.withColumn(
        "dropped_round", fit_clipping(posts, TARGET).dropped_round()
    )
    return flagged_df.select(
        "row_id", TARGET, F.isnull("dropped_round").alias("kept"), "dropped_round"
    )


def clip_outliers_per_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sigma-clip interactions using each page's mean and standard deviation, and summarize its retained posts."""
    return clip_per_group(
        read_posts(spark, data_dir), TARGET, ["page_id"]
    ).withColumnRenamed("n", "n_posts")


def clean_posts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target: str = TARGET,
) -> DataFrame:
    """Build the modelling table without ``target`` outliers, rare hours or the rare type. Writes ``cleaned_posts``."""
    posts = read_posts(spark, data_dir)
    return OutputFolder(spark, output_dir).write(
        "cleaned_posts", posts.filter(fit_cleaning_filter(posts, target))
    )


def drop_rare_categories(
    spark: SparkSession, data_dir: str, min_frequency: float = 0.01
) -> DataFrame:
    """Drop posts with any category whose relative frequency is below ``min_frequency``, without a hardcoded list."""
    return drop_rows_with_rare_values(
        read_posts(spark, data_dir).select("row_id", *CATEGORICAL_FEATURES),
        CATEGORICAL_FEATURES,
        min_frequency,
    )


def cleaning_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of posts removed and each column's mean and standard deviation per cleaning stage."""
    columns = (TARGET, *FEATURES)
    summary_rows = profiling.column_summary(
        explode_by_stage(read_posts(spark, data_dir)), columns, ["stage"]
    ).collect()
    statistics = {
        (row.stage, row.column_name): (row.n, row.mean, row.sd) for row in summary_rows
    }
    row_counts = dict.fromkeys(STAGES, 0) | {
        row.stage: row.n_rows for row in summary_rows
    }
    rows = (
        (
            stage,
            name,
            row_counts[stage],
            row_counts[previous] - row_counts[stage],
            *statistics.get((stage, name), (0, None, None)),
        )
        for previous, stage in zip((STAGES[0], *STAGES), STAGES)
        for name in columns
    )
    schema = "stage string, column_name string, n_rows bigint, n_removed bigint, n bigint, mean double, sd double"
    return create_local_df(spark, rows, schema)


def engagement_by_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize interactions by each post attribute for the raw, clipped and cleaned stages."""
    exploded_df = explode_by_stage(read_posts(spark, data_dir))
    return profiling.target_by_attribute(
        exploded_df, CATEGORICAL_FEATURES, TARGET, ["stage"]
    ).withColumnRenamed("n_rows", "n_posts")


def split_posts(
    spark: SparkSession,
    data_dir: str,
    seeds: Sequence[int] = (MAIN_SEED, *REGRESSION_HOLDOUT_SEEDS),
) -> DataFrame:
    """Assign each post to train or test in an exact, reproducible 80/20 split, once per seed."""
    return with_repeated_splits(
        read_posts(spark, data_dir).select("row_id"), ["row_id"], seeds
    )
