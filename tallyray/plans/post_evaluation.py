"""Jobs for evaluating stored regression predictions against actual post interactions.

A post is evaluated if it has non-null interactions and a prediction row from any model. Prediction
rows are deduplicated, and absent or non-finite predictions are treated as missing.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyray.domain import FEATURES, TARGET
from tallyray.functions.numeric import is_finite
from tallyray.operators import profiling
from tallyray.operators.ranking import (
    QUARTILES,
    box_stats,
    fit_quantile_buckets,
    approx_quantiles,
)
from tallyray.operators.regression_metrics import (
    TOLERANCES,
    unpivot_actual_and_predicted,
    count_within_tolerance,
    mean_squared_error,
)
from tallyray.runtime import collect_small, create_local_df, materialize
from tallyray.sources.datasets import read_posts
from tallyray.sources.tables import read_table

BOX_KEYS = ("model", "quintile", "variable")
MAX_MODELS = 10_000


@dataclass(frozen=True)
class Evaluation:
    """The model names, and one row per evaluated post with its ``actual`` value and per-model ``predictions``."""

    models: list[str]
    posts: DataFrame

    @classmethod
    def of(cls, posts: DataFrame, predictions: DataFrame) -> "Evaluation":
        """Join posts to predictions, pre-aggregated to one row per post so duplicates cannot skew the join."""
        model_names_df = predictions.select("model").distinct()
        models = sorted(
            row.model for row in collect_small(model_names_df, "models", MAX_MODELS)
        )
        finite_prediction = F.when(is_finite("predicted"), F.col("predicted"))
        prediction_array = F.array(
            *(
                F.max(F.when(F.col("model") == name, finite_prediction))
                for name in models
            )
        ).cast("array<double>")
        post_predictions_df = predictions.groupBy("row_id").agg(
            prediction_array.alias("predictions")
        )
        actuals_df = posts.filter(F.col(TARGET).isNotNull()).select(
            "row_id", F.col(TARGET).alias("actual")
        )
        return cls(models, materialize(actuals_df.join(post_predictions_df, "row_id")))

    def per_model(self) -> DataFrame:
        """Return one row per evaluated post and model, with a null ``predicted`` for missing predictions."""
        exploded_df = self.posts.select(
            "row_id", "actual", F.posexplode("predictions").alias("at", "predicted")
        )
        model_name = F.get(F.lit(self.models).cast("array<string>"), "at")
        return exploded_df.select(
            "row_id", model_name.alias("model"), "actual", "predicted"
        )

    def aligned(self) -> DataFrame:
        """Return :meth:`per_model` with each post's ``quintile`` of ``actual`` among the evaluated posts."""
        return self.per_model().withColumn(
            "quintile", fit_quantile_buckets(self.posts, "actual").number("actual")
        )

    def summarize(self, *aggregates: Column) -> dict[str, list]:
        """Aggregate :meth:`per_model` by model name. The result is empty if no posts are evaluated."""
        return {
            model: values
            for model, *values in self.per_model()
            .groupBy("model")
            .agg(*aggregates)
            .collect()
        }


def _read_evaluation(spark: SparkSession, data_dir: str) -> Evaluation:
    return Evaluation.of(
        read_posts(spark, data_dir), read_table(spark, data_dir, "post_predictions")
    )


def holdout_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare column statistics between holdout posts and all other posts to detect a biased split."""
    holdout_ids_df = (
        read_table(spark, data_dir, "post_predictions").select("row_id").distinct()
    )
    flagged_df = read_posts(spark, data_dir).join(
        holdout_ids_df.withColumn("held_out", F.lit(True)), "row_id", "left"
    )
    summary_df = profiling.column_summary(
        flagged_df.fillna({"held_out": False}), [TARGET, *FEATURES], ["held_out"]
    )
    return summary_df.withColumnRenamed("n_rows", "n_posts")


def align_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each evaluated post's actual interactions and quintile to every model's prediction."""
    return _read_evaluation(spark, data_dir).aligned()


def regression_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the models by mean squared error on the evaluated posts, and count each model's missing predictions."""
    evaluation = _read_evaluation(spark, data_dir)
    metrics = evaluation.summarize(
        F.count("predicted"), F.count_if(F.isnull("predicted")), mean_squared_error()
    )
    rows = [(model, *metrics.get(model, (0, 0, None))) for model in evaluation.models]
    ranked_rows = sorted(rows, key=lambda row: (row[-1] is None, row[-1] or 0.0))
    schema = "model string, n_scored bigint, n_missing bigint, mse double, place int"
    return create_local_df(
        spark, ((*row, rank) for rank, row in enumerate(ranked_rows, start=1)), schema
    )


def threshold_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy within 0.25, 0.5 and 1 standard deviation of the actual value."""
    evaluation = _read_evaluation(spark, data_dir)
    n, sd = evaluation.posts.agg(F.count("*"), F.stddev_samp("actual")).first()
    thresholds = TOLERANCES.values()
    counts = (
        evaluation.summarize(
            *(count_within_tolerance(F.lit(threshold * sd)) for threshold in thresholds)
        )
        if n > 1
        else {}
    )
    rows = (
        (
            model,
            threshold,
            n,
            *((counts[model][i], counts[model][i] / n) if counts else (None, None)),
        )
        for model in evaluation.models
        for i, threshold in enumerate(thresholds)
    )
    return create_local_df(
        spark,
        rows,
        "model string, threshold double, n bigint, n_within bigint, accuracy double",
    )


def prediction_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics of actual and predicted interactions for each model and quintile."""
    return box_stats(
        unpivot_actual_and_predicted(align_predictions(spark, data_dir)),
        "value",
        BOX_KEYS,
    )


def approx_prediction_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the box plot quartiles from fixed-size sketches, without sorting the predictions."""
    summary_df = (
        unpivot_actual_and_predicted(align_predictions(spark, data_dir))
        .groupBy(*BOX_KEYS)
        .agg(
            F.count("*").alias("n"),
            F.min("value").alias("min_value"),
            approx_quantiles("value", list(QUARTILES.values())).alias("quartiles"),
            F.max("value").alias("max_value"),
        )
    )
    quartiles = (F.get("quartiles", i).alias(name) for i, name in enumerate(QUARTILES))
    return summary_df.select(*BOX_KEYS, "n", "min_value", *quartiles, "max_value")
