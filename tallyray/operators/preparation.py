"""Image preprocessing: train/test split, brightness outlier detection, and pixel scaling.

Pixels are scanned once. All statistics are derived from each image's integer sum and sum of squares,
so rounding error cannot misclassify an image that lies exactly on an outlier bound.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyray.domain import IMAGE_SIZE, MAIN_SEED
from tallyray.functions.numeric import double_literal, exact_sum
from tallyray.operators.images import PixelScaling, with_pixel_stats
from tallyray.operators.splitting import TEST, TRAIN, fit_split, is_train
from tallyray.runtime import create_local_df, run_concurrently, ensure_parallelism
from tallyray.sources.outputs import write_scratch_table

OUTLIER_SIGMAS = 3


@dataclass(frozen=True)
class Spread:
    """The count, sum and sum of squares of some whole numbers."""

    n: int = 0
    total: int = 0
    squares: int = 0

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "Spread":
        """Compute the count, sum and sum of squares of an integer column."""
        square_expr = f"cast({column} as decimal(14, 0)) * {column}"
        return cls(
            *map(
                int,
                df.agg(
                    F.count(column), exact_sum(column), exact_sum(square_expr)
                ).first(),
            )
        )

    @property
    def mean(self) -> float:
        """The mean, or NaN if there are no values."""
        return self.total / self.n if self.n else math.nan

    @property
    def sd(self) -> float:
        """The population standard deviation, or NaN if there are no values."""
        return (
            math.sqrt(self.n * self.squares - self.total**2) / self.n
            if self.n
            else math.nan
        )

    def bounds(
        self, sigmas: int = OUTLIER_SIGMAS
    ) -> tuple[int, int] | tuple[None, None]:
        """The least and greatest whole numbers within ``sigmas`` deviations of the mean."""
        if not self.n:
            return None, None
        scaled_margin = math.isqrt(sigmas**2 * (self.n * self.squares - self.total**2))
        return (
            -((scaled_margin - self.total) // self.n),
            (self.total + scaled_margin) // self.n,
        )

    def admits(self, column: str, sigmas: int = OUTLIER_SIGMAS) -> Column:
        """Return a predicate for values within :meth:`bounds`. Always true if no values were aggregated."""
        return F.col(column).between(*self.bounds(sigmas)) if self.n else F.lit(True)

    def z_score(self, column: str) -> Column:
        """Return the column's z-score, or null if the standard deviation is zero."""
        return F.try_divide(
            F.col(column) - double_literal(self.mean), double_literal(self.sd)
        )


@dataclass(frozen=True)
class SplitSummary:
    """A split's image counts before and after outlier removal, and pooled pixel statistics of the remaining images."""

    n_before: int = 0
    n_after: int = 0
    pixels: Spread = Spread()


@dataclass(frozen=True)
class PreparedImages:
    """Images with pixel statistics and a ``split`` column, plus statistics fitted on train. Pixels are unscaled."""

    all: DataFrame
    brightness: Spread
    splits: dict[str, SplitSummary]

    @property
    def scaling(self) -> PixelScaling:
        """The pixel mean and standard deviation of the training images after outlier removal."""
        pixel_stats = self.splits[TRAIN].pixels
        return PixelScaling(pixel_stats.mean, pixel_stats.sd)

    @property
    def model_scaling(self) -> PixelScaling:
        """The :attr:`scaling`, falling back to division by 255 if undefined so that models always get valid inputs."""
        return self.scaling if self.scaling.is_defined else PixelScaling()

    @property
    def side(self) -> int:
        """The side length of the square images."""
        pixels_per_image = max(
            summary.pixels.n // (summary.n_after or 1)
            for summary in self.splits.values()
        )
        return math.isqrt(pixels_per_image) or IMAGE_SIZE

    def count(self, split: str) -> int:
        """Return the number of images in a split after outlier removal."""
        return self.splits[split].n_after

    def kept(self, split: str | None = None) -> DataFrame:
        """Return the images that are not brightness outliers, optionally filtered to one split."""
        images = self.all.filter(self.brightness.admits("pixel_sum"))
        return images.filter(F.col("split") == split) if split else images

    def resplit(self, seed: int) -> "PreparedImages":
        """Split the images with a new seed and refit all statistics without rereading the pixels."""
        return _fit_on_train(
            self.all.withColumn("split", fit_split(self.all, ["image_id"], seed))
        )

    def statistics_table(self) -> DataFrame:
        """Return a single-row DataFrame of the fitted statistics needed to preprocess new images."""
        row = (
            self.brightness.mean,
            self.brightness.sd,
            *self.brightness.bounds(),
            self.scaling.mean,
            self.scaling.sd,
        )
        schema = "sum_mean double, sum_sd double, min_sum bigint, max_sum bigint, pixel_mean double, pixel_sd double"
        return create_local_df(self.all.sparkSession, [row], schema)

    def counts_table(self) -> DataFrame:
        """Return the image counts per split before and after outlier removal."""
        rows = (
            (split, summary.n_before, summary.n_after)
            for split, summary in self.splits.items()
        )
        return create_local_df(
            self.all.sparkSession, rows, "split string, n_before bigint, n_after bigint"
        )


def prepare_images(
    images: DataFrame,
    keys: Sequence[str] = ("image_id",),
    seed: int = MAIN_SEED,
    keep_pixels: bool = True,
) -> PreparedImages:
    """Split same-size square grayscale images 80/20 by ``keys``, then fit outlier bounds and scaling on train."""
    stats_df = (
        ensure_parallelism(with_pixel_stats(images), *keys)
        if keep_pixels
        else with_pixel_stats(images, keep_pixels=False)
    )
    staged_df, split_col = run_concurrently(
        images.sparkSession,
        [lambda: write_scratch_table(stats_df), lambda: fit_split(images, keys, seed)],
    )
    return _fit_on_train(staged_df.withColumn("split", split_col))


def _fit_on_train(images: DataFrame) -> PreparedImages:
    brightness = Spread.of(images.filter(is_train()), "pixel_sum")
    sum_exprs = (
        exact_sum(f"if(kept, {name}, 0)")
        for name in ("pixel_count", "pixel_sum", "pixel_squares")
    )
    by_split = images.withColumn("kept", brightness.admits("pixel_sum")).groupBy(
        "split"
    )
    splits = {TRAIN: SplitSummary(), TEST: SplitSummary()}
    for name, n_before, n_after, *sums in by_split.agg(
        F.count("*"), F.count_if("kept"), *sum_exprs
    ).collect():
        splits[name] = SplitSummary(n_before, n_after, Spread(*map(int, sums)))
    return PreparedImages(images, brightness, splits)
