"""End-to-end post pipeline: ingest raw CSV exports, then fit and evaluate three regression models of interactions."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tallyray.domain import TARGET
from tallyray.operators.ranking import box_stats, fit_quantile_buckets
from tallyray.operators.regression import Model
from tallyray.operators.regression_metrics import unpivot_actual_and_predicted
from tallyray.operators.splitting import TEST, TRAIN, fit_split, is_test
from tallyray.plans import post_regression
from tallyray.plans.post_evaluation import BOX_KEYS
from tallyray.plans.post_ingest import store_parsed_lines
from tallyray.sources import post_csv
from tallyray.sources.outputs import OutputFolder, write_scratch_table
from tallyray.sources.tables import input_path


def post_regression_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target: str = TARGET,
) -> DataFrame:
    """Load, merge, clean and split CSV exports, fit the three models, and report error metrics per model and split.

    ``data_dir`` contains a ``post_files`` table or the raw ``.csv`` files. Writes ``lines`` (loaded and
    quarantined), ``cleaned_posts``, ``coefficients``, ``equations``, ``test_predictions``, ``box_stats``
    and ``metrics``. A rerun with the same directories resumes after the last completed table.
    """
    output = OutputFolder.resumable(
        spark, output_dir, [input_path(spark, data_dir, "post_files")], target
    )
    posts = output.step(
        "cleaned_posts",
        lambda: _prepare_modelling_posts(
            store_parsed_lines(spark, data_dir, output), target
        ),
    )
    moments = post_regression.compute_split_moments(posts, target)
    train, test = moments[(TRAIN,)], moments[(TEST,)]
    models = post_regression.fit_models(train, target)

    def compute_test_box_stats() -> DataFrame:
        predictions = output.step(
            "test_predictions", lambda: _predict_test_posts(posts, models, target)
        )
        return box_stats(unpivot_actual_and_predicted(predictions), "value", BOX_KEYS)

    predictions = post_regression.apply_models(posts, models, target)
    return output.steps(
        coefficients=lambda: post_regression.build_coefficient_table(spark, models),
        equations=lambda: post_regression.build_equation_table(spark, models),
        box_stats=compute_test_box_stats,
        metrics=lambda: post_regression.build_error_table(
            predictions, train, test, target
        ),
    )["metrics"]


def _prepare_modelling_posts(lines: DataFrame, target: str) -> DataFrame:
    posts = write_scratch_table(post_csv.get_latest_posts(lines))
    modelling_posts = posts.filter(post_regression.fit_modelling_filter(posts, target))
    return modelling_posts.withColumn("split", fit_split(modelling_posts, ["row_id"]))


def _predict_test_posts(
    posts: DataFrame, models: Mapping[str, Model], target: str
) -> DataFrame:
    test_posts = posts.filter(is_test())
    quintile = fit_quantile_buckets(test_posts, target).number("actual")
    return (
        post_regression.apply_models(test_posts, models, target)
        .withColumn("quintile", quintile)
        .drop("split")
    )
