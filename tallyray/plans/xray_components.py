"""PCA jobs for the prepared X-rays. Components are always fitted on the training images only."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyray.operators.pca import estimate_components, fit_components
from tallyray.plans.xray_preparation import read_prepared
from tallyray.runtime import create_local_df
from tallyray.sources.outputs import OutputFolder

# Explained variance thresholds to compare, in percent, and the fraction of variance retained for modelling.
VARIANCE_PERCENTS = (95, 90, 85, 80, 75)
RETAINED_VARIANCE = 0.9


def pca_spectrum(
    spark: SparkSession, data_dir: str, variance_ratio: float = 0.95
) -> DataFrame:
    """List the variances of the leading components that together explain ``variance_ratio`` of the pixel variance."""
    pca = fit_components(read_prepared(spark, data_dir), variance_ratio)
    spectrum = zip(
        pca.variances, pca.variances / pca.total_variance, pca.cumulative_ratios
    )
    rows = ((component, *values) for component, values in enumerate(spectrum, start=1))
    return create_local_df(
        spark,
        rows,
        "component int, variance double, ratio double, cumulative_ratio double",
    )


def components_for_variance(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = VARIANCE_PERCENTS
) -> DataFrame:
    """Find the minimum number of components that explain each percentage of the pixel variance, using a single fit."""
    pca = fit_components(read_prepared(spark, data_dir), max(percents) / 100)
    ratios_by_percent = {
        percent: pca.explaining(percent / 100).cumulative_ratios for percent in percents
    }
    rows = (
        (percent, len(ratios), ratios[-1])
        for percent, ratios in ratios_by_percent.items()
        if len(ratios)
    )
    return create_local_df(spark, rows, "variance_percent int, k int, explained double")


def pca_project_images(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    variance_ratio: float = RETAINED_VARIANCE,
) -> DataFrame:
    """Project each prepared X-ray onto the components that retain ``variance_ratio`` of the training variance.

    Writes ``scores``, ``components`` (with the mean image as component 0) and the preprocessing ``statistics``.
    """
    prepared = read_prepared(spark, data_dir)
    pca = fit_components(prepared, variance_ratio)
    return OutputFolder(spark, output_dir).write_all(
        scores=pca.project(
            prepared.kept().select("image_id", "split", "label", "pixels")
        ),
        components=pca.table(spark),
        statistics=prepared.statistics_table(),
    )["scores"]


def pca_reconstruct_images(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    variance_ratio: float = RETAINED_VARIANCE,
) -> DataFrame:
    """Reconstruct each prepared X-ray from its component scores and return the reconstruction error in gray levels.

    Writes ``reconstructions``, which also includes the reconstructed pixels.
    """
    prepared = read_prepared(spark, data_dir)
    pca = fit_components(prepared, variance_ratio)
    images = prepared.kept().select(
        "image_id", "split", F.lit(len(pca.variances)).alias("k"), "pixels"
    )
    return (
        OutputFolder(spark, output_dir)
        .write("reconstructions", pca.reconstruct(images))
        .drop("pixels")
    )


def approx_leading_components(
    spark: SparkSession, data_dir: str, num_components: int = 58
) -> DataFrame:
    """Approximate the leading components in a few inexpensive passes, without building the pixel covariance matrix."""
    return (
        estimate_components(read_prepared(spark, data_dir), num_components)
        .table(spark)
        .filter(F.col("component") > 0)
    )
