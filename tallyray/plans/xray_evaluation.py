"""Evaluation jobs for training runs, based on the logits logged in ``xray_scores``.

Duplicate rows are counted once. A row is valid if it has one screening logit or four class
logits, all finite. A run's final results come from its highest logged epoch.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyray.domain import IMAGE_SIZE
from tallyray.functions import logits
from tallyray.operators import classification_metrics as metrics
from tallyray.operators.gathering import broadcast_or_bloom_join
from tallyray.operators.images import pixel_rows, resize_images
from tallyray.operators.networks import parameter_counts
from tallyray.operators.splitting import is_test, is_train
from tallyray.runtime import broadcast_if_small
from tallyray.sources.datasets import read_images
from tallyray.sources.outputs import OutputFolder
from tallyray.sources.tables import read_table

SCORE_KEYS = ("run_id", "epoch", "image_id")
PROBABILITY_DECIMALS = 9

# (true, predicted) label pairs to track: opacity and COVID misclassified as normal, and normal as opacity.
TRACKED_CONFUSION_PAIRS = ((3, 0), (1, 0), (0, 3))


def once(scores: DataFrame) -> DataFrame:
    """Deduplicate score rows. Call this after reducing the logits to the required values, to shuffle less data."""
    # Duplicates share the same split. Using this string column as a key, not a value, preserves hash aggregation.
    return scores.dropDuplicates([*SCORE_KEYS, "split"])


def _has_valid_logits() -> Column:
    return logits.is_valid_logits(F.col("logits"))


def _read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "xray_scores")


def _get_last_epochs(scores: DataFrame) -> DataFrame:
    return broadcast_if_small(
        scores.groupBy("run_id").agg(F.max("epoch").alias("epoch"))
    )


def get_final_test_scores(scores: DataFrame) -> DataFrame:
    """Return the valid test rows of each run's last epoch, with predictions. Duplicates are not removed."""
    return metrics.with_predictions(
        scores.filter(is_test() & _has_valid_logits()).join(
            _get_last_epochs(scores), ["run_id", "epoch"]
        )
    )


def _read_final_multiclass_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_final_test_scores(_read_scores(spark, data_dir)).filter(
        F.array_size("logits") == logits.NUM_CLASSES
    )


def _join_images(spark: SparkSession, data_dir: str, df: DataFrame) -> DataFrame:
    images = read_images(spark, data_dir).select(
        "image_id", "height", "width", "pixels"
    )
    return broadcast_or_bloom_join(images, df, "image_id")


def decode_logits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each valid row's logits into a predicted class, class probabilities and a correctness flag."""
    predictions = metrics.with_predictions(
        once(_read_scores(spark, data_dir).filter(_has_valid_logits()))
    )
    decoded = metrics.with_probabilities(predictions, PROBABILITY_DECIMALS)
    return decoded.select(*SCORE_KEYS, "predicted", "probabilities", "correct")


def loss_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean train and test loss and the number of invalid rows per run and epoch."""
    losses = metrics.with_loss(metrics.with_predictions(_read_scores(spark, data_dir)))
    train_loss, test_loss = (
        F.when(in_split, F.col("loss")) for in_split in (is_train(), is_test())
    )
    return (
        once(losses.withColumn("loss", F.when(_has_valid_logits(), F.col("loss"))))
        .groupBy("run_id", "epoch")
        .agg(
            F.count(train_loss).alias("n_train"),
            F.count(test_loss).alias("n_test"),
            F.count_if(F.isnull("loss")).alias("n_unusable"),
            F.avg(train_loss).alias("train_loss"),
            F.avg(test_loss).alias("test_loss"),
        )
    )


def screening_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report accuracy, precision, recall, F1 and Brier score of every screening run, per epoch and split."""
    scores = _read_scores(spark, data_dir).filter(
        _has_valid_logits() & (F.array_size("logits") == 1)
    )
    error = logits.sigmoid(F.get("logits", 0)) - F.col("actual")
    predictions = once(
        metrics.with_predictions(scores).withColumn("squared_miss", error * error)
    )
    return metrics.screening_report(
        predictions, ["run_id", "epoch", "split"], F.avg("squared_miss").alias("brier")
    )


def information_criteria(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute AIC and BIC for each run in ``training_runs`` from its final training loss and parameter count."""
    scores = _read_scores(spark, data_dir)
    last_epochs = _get_last_epochs(scores)
    final_scores = scores.filter(is_train() & _has_valid_logits()).join(
        last_epochs, ["run_id", "epoch"]
    )
    losses = once(metrics.with_loss(metrics.with_predictions(final_scores))).select(
        "run_id", "epoch", "loss"
    )
    loss_totals = (
        losses.unionByName(last_epochs, allowMissingColumns=True)
        .groupBy("run_id", "epoch")
        .agg(F.count("loss").alias("n"), F.sum("loss").alias("nll"))
    )
    return (
        read_table(spark, data_dir, "training_runs")
        .join(
            parameter_counts(read_table(spark, data_dir, "net_weights")),
            "network",
            "left",
        )
        .join(loss_totals, "run_id", "left")
        .select(
            "run_id",
            "network",
            "n_params",
            "epoch",
            F.coalesce("n", F.lit(0)).alias("n"),
            "nll",
        )
        .withColumns(metrics.aic_and_bic(F.col("n_params"), F.col("n"), F.col("nll")))
    )


def accuracy_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's per-class and overall test accuracy at its last epoch."""
    return metrics.class_accuracy(
        once(get_final_test_scores(_read_scores(spark, data_dir))), ["run_id"]
    )


def prediction_review(
    spark: SparkSession, data_dir: str, max_images: int = 100
) -> DataFrame:
    """List each run's first ``max_images`` test images by ID, with their final prediction and a mismatch flag."""
    final_scores = once(
        get_final_test_scores(_read_scores(spark, data_dir)).withColumn(
            "top_logit", F.array_max("logits")
        )
    )
    # Spark pushes this filter down as a per-run limit before the shuffle, avoiding a full sort of each run.
    row_number = F.row_number().over(Window.partitionBy("run_id").orderBy("image_id"))
    review_df = final_scores.withColumns(
        {"place": row_number, "mismatch": ~F.col("correct")}
    ).filter(F.col("place") <= max_images)
    return review_df.select(
        "run_id", "place", "image_id", "label", "top_logit", "predicted", "mismatch"
    )


def most_confident_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the test X-ray with the highest probability per multiclass run and class, regardless of its true label."""
    scored = metrics.with_probabilities(
        _read_final_multiclass_scores(spark, data_dir), PROBABILITY_DECIMALS
    )
    return metrics.most_confident_predictions(scored, ["run_id"])


def top_confusions(spark: SparkSession, data_dir: str, top_n: int = 3) -> DataFrame:
    """Find each multiclass run's most frequent test misclassifications, with the first example of each."""
    return metrics.top_misclassifications(
        once(_read_final_multiclass_scores(spark, data_dir)), ["run_id"], top_n
    )


def disease_error_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build each multiclass run's test confusion matrix, with class names and an example per non-empty cell.

    Writes ``confusion_matrix`` and ``score_quality``, which counts each run's duplicate and invalid rows.
    """
    key_counts = (
        _read_scores(spark, data_dir)
        .groupBy(*SCORE_KEYS, _has_valid_logits().alias("usable"))
        .agg(F.count("*").alias("copies"))
    )
    quality = key_counts.groupBy("run_id").agg(
        F.sum("copies").alias("n_logged"),
        F.sum(F.col("copies") - 1).alias("n_repeated"),
        F.count_if(~F.col("usable")).alias("n_unusable"),
    )
    matrix = metrics.confusion_matrix(
        once(_read_final_multiclass_scores(spark, data_dir)), ["run_id"]
    )
    return OutputFolder(spark, output_dir).write_all(
        confusion_matrix=matrix, score_quality=quality
    )["confusion_matrix"]


def gather_misclassified_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test images that each multiclass run misclassified at its last epoch, as pixel rows for review."""
    misclassified = _read_final_multiclass_scores(spark, data_dir).filter(
        ~F.col("correct")
    )
    errors = misclassified.select("run_id", "image_id", "label", "predicted").distinct()
    return _join_images(spark, data_dir, errors).select(
        *errors.columns, pixel_rows().alias("pixel_rows")
    )


def first_error_examples(
    spark: SparkSession,
    data_dir: str,
    confusion_pairs: Sequence[tuple[int, int]] = TRACKED_CONFUSION_PAIRS,
) -> DataFrame:
    """Return each multiclass run's first test X-ray for every tracked (true, predicted) label pair that occurs."""
    counts = metrics.confusion_counts(
        once(_read_final_multiclass_scores(spark, data_dir)), ["run_id"]
    )
    tracked_counts = counts.filter(
        F.array("label", "predicted").isin(
            [F.lit(list(pair)) for pair in confusion_pairs]
        )
    )
    examples = _join_images(
        spark, data_dir, tracked_counts.withColumnRenamed("first_image_id", "image_id")
    )
    return examples.select(
        "run_id",
        "label",
        "predicted",
        "n",
        "image_id",
        pixel_rows().alias("pixel_rows"),
    )


def zoom_class_exemplars(
    spark: SparkSession, data_dir: str, factor: int = 4
) -> DataFrame:
    """Upscale the highest-probability test X-ray for each multiclass run and class."""
    exemplars = most_confident_per_class(spark, data_dir).select(
        "run_id", "class_no", "image_id"
    )
    images = _join_images(spark, data_dir, exemplars).select(
        *exemplars.columns, "height", "width", "pixels"
    )
    return resize_images(images, factor * IMAGE_SIZE, factor * IMAGE_SIZE)
