"""Jobs for training and persisting models for each outcome, and scoring the posts in new exports."""

from collections import defaultdict
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyray.domain import OUTCOMES
from tallyray.operators.regression import model_from_terms
from tallyray.plans import post_regression
from tallyray.plans.post_ingest import store_parsed_lines
from tallyray.runtime import collect_small, run_concurrently, union_all
from tallyray.sources import post_csv
from tallyray.sources.datasets import read_posts
from tallyray.sources.outputs import OutputFolder


def forecast_export_outcomes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    targets: Sequence[str] = OUTCOMES,
    models_dir: str | None = None,
) -> DataFrame:
    """Fit and persist three models per target on historical ``posts``, then score every post in the CSV exports.

    Writes ``models``, their train and test ``metrics``, ``lines`` (loaded and quarantined) and ``predictions``.
    If ``models_dir`` points to an earlier run's output, training is skipped and only the exports are required.
    """
    output = OutputFolder(spark, output_dir)
    if models_dir is None:
        posts = read_posts(spark, data_dir)
        models, metrics = zip(
            *run_concurrently(
                spark, [partial(_fit_target, posts, target) for target in targets]
            )
        )
        output.write_all(
            models=union_all(models).coalesce(1), metrics=union_all(metrics)
        )
    return predict_exports(data_dir, models_dir or output.path, output)


def predict_exports(
    exports_dir: str, models_dir: str, output: OutputFolder
) -> DataFrame:
    """Score the latest version of each exported post, returning one row per post, stored target and model.

    The prediction is null if a feature required by the model is missing.
    """
    terms_by_model = defaultdict(dict)
    for row in collect_small(
        OutputFolder(output.spark, models_dir).read("models"), "coefficients"
    ):
        terms_by_model[row.target, row.model][row.term] = row.coefficient
    prediction_structs = (
        F.struct(
            F.lit(target).alias("target"),
            F.lit(model).alias("model"),
            F.col(target).alias("actual"),
            model_from_terms(dict(sorted(terms.items())), target)
            .predict()
            .alias("predicted"),
        )
        for (target, model), terms in terms_by_model.items()
    )
    posts = post_csv.get_latest_posts(
        store_parsed_lines(output.spark, exports_dir, output)
    )
    return output.write(
        "predictions", posts.select("row_id", F.inline(F.array(*prediction_structs)))
    )


def _fit_target(posts: DataFrame, target: str) -> list[DataFrame]:
    holdout = post_regression.Holdout.of(posts, target)
    models = post_regression.fit_models(holdout.train, target)
    split_df = posts.filter(holdout.used).withColumn("split", holdout.split)
    predictions = post_regression.apply_models(split_df, models, target)
    coefficients = post_regression.build_coefficient_table(posts.sparkSession, models)
    metrics = post_regression.build_error_table(
        predictions, holdout.train, holdout.test, target
    )
    return [
        df.select(F.lit(target).alias("target"), "*") for df in (coefficients, metrics)
    ]
