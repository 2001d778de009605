"""X-ray preprocessing: splitting, outlier removal, scaling, rebalancing, batching and augmentation."""

import logging
import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyray.domain import MAIN_SEED
from tallyray.functions.labels import label_name, unhealthy
from tallyray.functions.numeric import exact_sum
from tallyray.operators.augmentation import augment
from tallyray.operators.images import with_pixel_stats, scale_pixels, sums_by_position
from tallyray.operators.preparation import PreparedImages, Spread, prepare_images
from tallyray.operators.resampling import assign_batches, class_sizes, rebalance
from tallyray.operators.splitting import TRAIN, fit_split, is_train
from tallyray.runtime import broadcast_if_small, create_local_df, materialize
from tallyray.sources.datasets import read_images
from tallyray.sources.outputs import OutputFolder
from tallyray.sources.tables import input_path

log = logging.getLogger(__name__)

# Target training row counts for COVID and pneumonia: absolute, and relative to the normal class (3,500 per 8,000).
CLASS_TARGETS = {1: 3500, 2: 3500}
TARGET_PER_NORMAL = Fraction(7, 16)

# A scaled pixel mean within this tolerance of 0 is reported as 0.
NEGLIGIBLE_SCALED_MEAN = 1e-6


def read_prepared(
    spark: SparkSession,
    data_dir: str,
    keep_pixels: bool = True,
    side: int | None = None,
) -> PreparedImages:
    """Read ``xray_images``, apply the main train/test split and compute the statistics shared by all image jobs."""
    images = read_images(spark, data_dir, side).select("image_id", "label", "pixels")
    return prepare_images(images, keep_pixels=keep_pixels)


def xray_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the image count, class share and pooled pixel statistics for each site and class."""
    images = with_pixel_stats(
        read_images(spark, data_dir).select("site_id", "label", "pixels"),
        keep_pixels=False,
    )
    sums = (
        exact_sum(name).alias(name)
        for name in ("pixel_count", "pixel_sum", "pixel_squares")
    )
    class_stats = images.groupBy("site_id", "label").agg(F.count("*").alias("n"), *sums)
    pixel_count, total, sum_squares = (
        F.col(name) for name in ("pixel_count", "pixel_sum", "pixel_squares")
    )
    return class_stats.select(
        "site_id",
        "label",
        label_name("label").alias("label_name"),
        unhealthy().alias("unhealthy"),
        "n",
        (F.col("n") / F.sum("n").over(Window.partitionBy("site_id"))).alias("share"),
        (total.cast("double") / pixel_count).alias("pixel_mean"),
        (F.sqrt(pixel_count * sum_squares - total * total) / pixel_count).alias(
            "pixel_sd"
        ),
    )


def class_mean_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each class's per-pixel mean, standard deviation and difference from the normal class mean."""
    sums = sums_by_position(read_images(spark, data_dir), "label")
    n, total, sum_squares = (F.col(name) for name in ("n", "total", "squares"))
    mean = total.cast("double") / n
    normal_mean = F.max(F.when(F.col("label") == 0, mean)).over(
        Window.partitionBy("pixel_row", "pixel_column")
    )
    stats = {
        "mean": mean,
        "sd": F.sqrt(n * sum_squares - total * total) / n,
        "above_normal": mean - normal_mean,
    }
    return sums.withColumns(stats).drop("total", "squares")


def prepare_xray_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the X-rays, then drop intensity outliers and scale the pixels using training set statistics.

    Writes ``prepared_images``, the fitted ``statistics``, and ``split_counts`` before and after outlier removal.
    """
    prepared = read_prepared(spark, data_dir)
    images = prepared.kept().select(
        "image_id", "split", "label", unhealthy().alias("unhealthy"), "pixels"
    )
    return OutputFolder(spark, output_dir).write_all(
        prepared_images=scale_pixels(images, prepared.scaling),
        statistics=prepared.statistics_table(),
        split_counts=prepared.counts_table(),
    )["prepared_images"]


def xray_intensity_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag X-rays whose pixel sum is more than three standard deviations from the training mean."""
    prepared = read_prepared(spark, data_dir, keep_pixels=False)
    z = prepared.brightness.z_score("pixel_sum")
    is_inlier = prepared.brightness.admits("pixel_sum")
    return prepared.all.select(
        "image_id", "split", "pixel_sum", z.alias("z"), (~is_inlier).alias("outlier")
    )


def pixel_scaling_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each split's image counts before and after outlier removal, and its raw and scaled pixel moments."""
    prepared = read_prepared(spark, data_dir, keep_pixels=False)
    train_sd = prepared.scaling.sd or math.nan
    rows = []
    for split, stats in prepared.splits.items():
        if stats.n_before:
            scaled_mean = (stats.pixels.mean - prepared.scaling.mean) / train_sd
            scaled = (
                0.0 if abs(scaled_mean) <= NEGLIGIBLE_SCALED_MEAN else scaled_mean,
                stats.pixels.sd / train_sd,
            )
            rows.append(
                (
                    split,
                    stats.n_before,
                    stats.n_after,
                    stats.pixels.mean,
                    stats.pixels.sd,
                    *scaled,
                )
            )
    moments_schema = (
        "raw_mean double, raw_sd double, scaled_mean double, scaled_sd double"
    )
    return create_local_df(
        spark, rows, f"split string, n_before bigint, n_after bigint, {moments_schema}"
    )


def split_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count retained images and dropped outliers by split and class, to check for class imbalance."""
    prepared = read_prepared(spark, data_dir, keep_pixels=False)
    is_inlier = prepared.brightness.admits("pixel_sum")
    counts = prepared.all.groupBy("split", "label").agg(
        label_name("label").alias("label_name"),
        F.count_if(is_inlier).alias("n"),
        F.count_if(~is_inlier).alias("n_dropped"),
    )
    return counts.withColumn(
        "share", F.try_divide("n", F.sum("n").over(Window.partitionBy("split")))
    )


def rebalance_classes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    targets: Mapping[int, int] = CLASS_TARGETS,
    seed: int = MAIN_SEED,
) -> DataFrame:
    """Resample the prepared training images so that each class in ``targets`` has exactly its target row count.

    Writes ``class_sizes`` with the counts before and after resampling, flagging target classes that have no images.
    """
    train = read_prepared(spark, data_dir, keep_pixels=False).kept(TRAIN)
    sizes = class_sizes(train)
    OutputFolder(spark, output_dir).write(
        "class_sizes", _build_class_size_report(spark, sizes, targets)
    )
    return rebalance(train, "image_id", targets, sizes, seed)


def rebalance_and_refilter(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = MAIN_SEED,
) -> DataFrame:
    """Build the four-class training set: rebalance relative to the normal class, then filter outliers again.

    Resampling shifts the mean and standard deviation of the pixel sums, so some rows are no longer ``kept``. Writes
    ``class_sizes``, and the retained rows with their scaled pixels as ``training_images``.
    """
    prepared = read_prepared(spark, data_dir)
    output = OutputFolder.resumable(
        spark, output_dir, [input_path(spark, data_dir, "xray_images")], seed
    )
    samples, brightness = build_balanced_samples(prepared, output, seed)
    stored = output.write(
        "training_images",
        scale_pixels(join_retained_sample_images(prepared, samples), prepared.scaling),
    )
    if not stored.filter(~brightness.admits("pixel_sum")).select("image_id").isEmpty():
        raise RuntimeError(
            f"a stored training image has a pixel sum outside {brightness.bounds()}"
        )
    return samples


def build_balanced_samples(
    prepared: PreparedImages, output: OutputFolder, seed: int = MAIN_SEED
) -> tuple[DataFrame, Spread]:
    """Return the rebalanced four-class samples with a ``kept`` flag, and the brightness statistics used to set it."""
    train = prepared.kept(TRAIN)
    sizes = class_sizes(train)
    targets = dict.fromkeys(
        CLASS_TARGETS, math.ceil(TARGET_PER_NORMAL * sizes.get(0, 0))
    )
    output.step(
        "class_sizes", lambda: _build_class_size_report(output.spark, sizes, targets)
    )
    samples = materialize(
        rebalance(train, "image_id", targets, sizes, seed, carry=["pixel_sum"])
    )
    brightness = Spread.of(samples, "pixel_sum")
    return samples.withColumn("kept", brightness.admits("pixel_sum")), brightness


def join_retained_sample_images(
    prepared: PreparedImages, samples: DataFrame
) -> DataFrame:
    """Join the retained samples to their source images' ``pixel_sum`` and grayscale ``pixels``."""
    images = prepared.kept(TRAIN).select("image_id", "pixel_sum", "pixels")
    return images.join(
        broadcast_if_small(samples.filter("kept").drop("kept", "pixel_sum")), "image_id"
    )


def _build_class_size_report(
    spark: SparkSession, sizes: Mapping[int, int], targets: Mapping[int, int]
) -> DataFrame:
    rows = []
    for label in sorted({*sizes, *targets}):
        n_before = sizes.get(label, 0)
        rows.append(
            (
                label,
                targets.get(label),
                n_before,
                targets.get(label, n_before) if n_before else 0,
                not n_before,
            )
        )
        if not n_before:
            log.warning(
                "class %d should have %d rows but has no train image to draw from",
                label,
                targets[label],
            )
    return create_local_df(
        spark,
        rows,
        "label int, target bigint, n_before bigint, n_after bigint, empty boolean",
    )


def assign_training_batches(
    spark: SparkSession, data_dir: str, epochs: int = 10, seed: int = MAIN_SEED
) -> DataFrame:
    """Assign prepared images to mini-batches of 64, reshuffling train rows each epoch and ordering test rows by ID."""
    return assign_batches(
        read_prepared(spark, data_dir, keep_pixels=False).kept(),
        "image_id",
        epochs,
        seed,
    )


def augment_with_flips(
    spark: SparkSession, data_dir: str, seed: int = MAIN_SEED, epoch: int = 1
) -> DataFrame:
    """Prepare one epoch for linear models: flip half of the training images and scale all pixels to 0-1."""
    return _augment_images(spark, data_dir, "flips", seed, epoch)


def augment_with_warps(
    spark: SparkSession, data_dir: str, seed: int = MAIN_SEED, epoch: int = 1
) -> DataFrame:
    """Prepare one epoch for CNNs: randomly rotate, zoom, translate, flip and rotate each training image again.

    The sampled parameters are returned with the pixels, which are scaled to 0-1. Test images are only scaled.
    """
    return _augment_images(spark, data_dir, "warps", seed, epoch)


def _augment_images(
    spark: SparkSession, data_dir: str, augmentation: str, seed: int, epoch: int
) -> DataFrame:
    images = read_images(spark, data_dir)
    split_images = images.select(
        "image_id", fit_split(images, ["image_id"]).alias("split"), "label", "pixels"
    )
    return augment(
        split_images, augmentation, ["image_id"], seed, epoch, where=is_train()
    )
