"""The selected screening model as a persistable pipeline: outlier bounds, scaling, PCA and kernel classifier."""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyray.functions.labels import unhealthy
from tallyray.operators.classifiers import TrainingSet
from tallyray.operators.images import PixelScaling
from tallyray.operators.kernel_svm import Kernel, KernelMachines, fit_kernel_svms
from tallyray.operators.pca import Components, fit_components
from tallyray.operators.preparation import PreparedImages
from tallyray.operators.splitting import TRAIN
from tallyray.runtime import create_local_df

MODEL_SCHEMA = (
    "side int, min_sum bigint, max_sum bigint, pixel_mean double, pixel_sd double, mean_image array<double>, "
    "loadings array<array<double>>, variances array<double>, total_variance double, kernel string, gamma double, "
    "landmarks array<array<double>>, costs array<double>, weights array<array<double>>"
)


@dataclass(frozen=True)
class ScreeningModel:
    """The fitted state needed to score grayscale images of size ``side`` with the training preprocessing."""

    side: int
    usual_sums: tuple[int, int]
    components: Components
    machine: KernelMachines

    @classmethod
    def fit(
        cls,
        prepared: PreparedImages,
        variance_ratio: float,
        kernel: str = "poly",
        cost: float = 1.0,
    ) -> Self | None:
        """Fit on the training images. Return None if they have no principal components or lack a class."""
        components = fit_components(prepared, variance_ratio)
        if not len(components.variances):
            return None
        images = prepared.kept(TRAIN).withColumns(
            {"sample_id": F.col("image_id"), "actual": unhealthy()}
        )
        training_set = TrainingSet.of(
            components.project(images).withColumnRenamed("scores", "features")
        )
        if not training_set.has_both_classes:
            return None
        return cls(
            prepared.side,
            prepared.brightness.bounds(),
            components,
            fit_kernel_svms(training_set, kernel, [cost]),
        )

    @classmethod
    def from_table(cls, model_df: DataFrame) -> Self | None:
        """Deserialize a model from the output of :meth:`table`. Return None if the table is empty."""
        row = model_df.first()
        if row is None:
            return None
        arrays = (
            np.array(values) for values in (row.mean_image, row.loadings, row.variances)
        )
        components = Components(
            PixelScaling(row.pixel_mean, row.pixel_sd), *arrays, row.total_variance
        )
        kernel = Kernel(row.kernel, row.gamma, np.array(row.landmarks))
        classifier = KernelMachines(kernel, row.costs, np.array(row.weights))
        return cls(row.side, (row.min_sum, row.max_sum), components, classifier)

    def table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model at full precision to a single row, so its stored parts cannot get out of sync."""
        pca, kernel = self.components, self.machine.kernel
        row = (
            *(self.side, *self.usual_sums, pca.scaling.mean, pca.scaling.sd),
            *(
                pca.mean.tolist(),
                pca.loadings.tolist(),
                pca.variances.tolist(),
                pca.total_variance,
            ),
            *(
                kernel.name,
                kernel.gamma,
                kernel.landmarks.tolist(),
                self.machine.costs,
                self.machine.weights.tolist(),
            ),
        )
        return create_local_df(spark, [row], MODEL_SCHEMA)

    def screen(self, images: DataFrame) -> DataFrame:
        """Replace ``pixels`` with ``margin`` and ``predicted``, and add an ``outlier`` flag based on ``pixel_sum``."""
        flagged_df = images.withColumn(
            "outlier", ~F.col("pixel_sum").between(*self.usual_sums)
        )
        return self.machine(
            self.components.project(flagged_df).withColumnRenamed("scores", "features")
        ).drop("cost")
