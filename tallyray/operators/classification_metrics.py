"""Convert logits to predictions and compute classification metrics and error analyses.

Predictions have an ``actual`` and a ``predicted`` class. Every metric is an aggregation or a top-k,
which Spark reduces before the shuffle, so skewed groups are safe.
"""

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyray.functions import logits
from tallyray.functions.labels import label_name, unhealthy
from tallyray.functions.numeric import ratio_or_zero
from tallyray.kernels.arrays import to_matrix
from tallyray.operators.tasks import map_columns

SCREENING_METRICS = ("accuracy", "precision", "recall", "f1")


def with_predictions(scored_df: DataFrame) -> DataFrame:
    """Add ``actual``, ``predicted`` and ``correct`` to rows with ``logits`` and a ``label``.

    A single logit predicts unhealthy (1) if above 0 and healthy (0) otherwise. Four logits predict the label.
    """
    is_binary = F.array_size("logits") == 1
    predictions = scored_df.withColumns(
        {
            "actual": F.when(is_binary, unhealthy()).otherwise(F.col("label")),
            "predicted": logits.argmax(logits.to_class_logits(F.col("logits"))),
        }
    )
    return predictions.withColumn("correct", F.col("actual") == F.col("predicted"))


def _with_softmax_terms(
    scored_df: DataFrame, output_col: str, build_expr: Callable[..., Column]
) -> DataFrame:
    """Add a column derived from the class logits, their maximum and the softmax denominator, each computed once."""
    class_logits, max_logit, denominator = map(F.col, ("class_logits", "top", "total"))
    return (
        scored_df.withColumn("class_logits", logits.to_class_logits(F.col("logits")))
        .withColumn("top", F.array_max(class_logits))
        .withColumn("total", logits.softmax_denominator(class_logits, max_logit))
        .select(
            *scored_df.columns,
            build_expr(class_logits, max_logit, denominator).alias(output_col),
        )
    )


def with_probabilities(scored_df: DataFrame, decimals: int | None = None) -> DataFrame:
    """Add the softmax ``probabilities`` of the two or four classes, computed from ``logits``."""
    return _with_softmax_terms(
        scored_df, "probabilities", partial(logits.softmax, decimals=decimals)
    )


def with_loss(
    predictions: DataFrame,
    loss_fn: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None,
) -> DataFrame:
    """Add a per-row ``loss`` to the output of :func:`with_predictions`. ``loss_fn`` defaults to cross-entropy."""
    if loss_fn is None:
        return _with_softmax_terms(
            predictions, "loss", partial(logits.cross_entropy, actual=F.col("actual"))
        )

    def compute_loss(batch: pa.RecordBatch) -> list:
        return [loss_fn(to_matrix(batch["logits"]), batch["actual"].to_numpy())]

    return map_columns(predictions, compute_loss, "loss double")


def accuracy(
    predictions: DataFrame, group_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute ``n``, ``n_correct`` and ``accuracy`` per group, followed by any ``extra_aggs``."""
    n = F.count("*")
    n_correct = F.count_if(F.col("actual") == F.col("predicted"))
    return predictions.groupBy(*group_cols).agg(
        n.alias("n"),
        n_correct.alias("n_correct"),
        F.try_divide(n_correct, n).alias("accuracy"),
        *extra_aggs,
    )


def class_accuracy(predictions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute :func:`accuracy` per group and true ``label``, with the group's overall accuracy as ``run_accuracy``."""
    window = Window.partitionBy(*group_cols)
    overall_accuracy = F.sum("n_correct").over(window) / F.sum("n").over(window)
    with_label_names = predictions.withColumn("label_name", label_name("label"))
    return accuracy(with_label_names, [*group_cols, "label", "label_name"]).withColumn(
        "run_accuracy", overall_accuracy
    )


def screening_report(
    predictions: DataFrame, group_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute each group's confusion counts and ``SCREENING_METRICS`` for class 1, followed by any ``extra_aggs``."""
    outcomes = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
    count_exprs = (
        F.expr(f"count_if(actual = {actual} and predicted = {predicted}) as {name}")
        for name, (actual, predicted) in outcomes.items()
    )
    counts = predictions.groupBy(*group_cols).agg(*count_exprs, *extra_aggs)
    tp, fp, fn, tn = map(F.col, outcomes)
    return counts.select(
        *group_cols,
        *outcomes,
        ratio_or_zero(tp + tn, tp + fp + fn + tn).alias("accuracy"),
        ratio_or_zero(tp, tp + fp).alias("precision"),
        ratio_or_zero(tp, tp + fn).alias("recall"),
        ratio_or_zero(2 * tp, 2 * tp + fp + fn).alias("f1"),
        *counts.columns[len(group_cols) + len(outcomes) :],
    )


def aic_and_bic(n_params: Column, n: Column, nll: Column) -> dict[str, Column]:
    """Compute AIC and BIC from the total negative log-likelihood ``nll`` of ``n`` training rows. Lower is better."""
    return {"aic": 2 * n_params + 2 * nll, "bic": n_params * F.log(n) + 2 * nll}


def confusion_counts(predictions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the image count ``n`` and ``first_image_id`` per group and observed (``label``, ``predicted``) pair."""
    grouped = predictions.groupBy(*group_cols, "label", "predicted")
    return grouped.agg(
        F.count("*").alias("n"), F.min("image_id").alias("first_image_id")
    )


def confusion_matrix(predictions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return :func:`confusion_counts` with class names added and each group's missing cells zero-filled."""
    classes = F.sequence(F.lit(0), F.lit(logits.NUM_CLASSES - 1))
    observed_counts = confusion_counts(predictions, group_cols).withColumnsRenamed(
        {"label": "from_label", "predicted": "to_label"}
    )
    grid = observed_counts.withColumn("label", F.explode(classes)).withColumn(
        "predicted", F.explode(classes)
    )
    is_matching_cell = (F.col("label") == F.col("from_label")) & (
        F.col("predicted") == F.col("to_label")
    )
    return grid.groupBy(*group_cols, "label", "predicted").agg(
        label_name("label").alias("label_name"),
        label_name("predicted").alias("predicted_name"),
        F.sum(F.when(is_matching_cell, F.col("n")).otherwise(0)).alias("n"),
        F.min(F.when(is_matching_cell, F.col("first_image_id"))).alias(
            "first_image_id"
        ),
    )


def top_misclassifications(
    predictions: DataFrame, group_cols: Sequence[str], top_k: int
) -> DataFrame:
    """Return each group's ``top_k`` most confused class pairs, with their rank (``place``) and ``share`` of errors."""
    error_counts = confusion_counts(
        predictions.filter(F.col("label") != F.col("predicted")), group_cols
    )
    window = Window.partitionBy(*group_cols)
    return error_counts.select(
        *group_cols,
        F.row_number()
        .over(window.orderBy(F.desc("n"), "label", "predicted"))
        .alias("place"),
        "label",
        "predicted",
        "n",
        (F.col("n") / F.sum("n").over(window)).alias("share"),
        "first_image_id",
    ).filter(F.col("place") <= top_k)


def most_confident_predictions(
    scored_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return the image with the highest probability per group and ``class_no``, breaking ties by smallest id."""
    class_probabilities = scored_df.select(
        *group_cols,
        "image_id",
        "label",
        F.posexplode_outer("probabilities").alias("class_no", "p"),
    )
    best = F.min(F.struct((-F.col("p")).alias("doubt"), "image_id", "label")).alias(
        "best"
    )
    top_predictions = class_probabilities.groupBy(*group_cols, "class_no").agg(best)
    return top_predictions.select(
        *group_cols,
        "class_no",
        "best.image_id",
        (-F.col("best.doubt")).alias("probability"),
        "best.label",
    )
