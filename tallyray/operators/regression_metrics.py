"""Regression evaluation metrics. Inputs have an ``actual`` and a ``predicted`` column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Tolerances in standard deviations of the actual values, keyed by metric name.
TOLERANCES = {"within_quarter_sd": 0.25, "within_half_sd": 0.5, "within_one_sd": 1.0}


def mean_squared_error() -> Column:
    """Return an aggregate expression for the MSE over rows that have a prediction."""
    error = F.col("actual") - F.col("predicted")
    return F.avg(error * error)


def count_within_tolerance(tolerance: Column) -> Column:
    """Count predictions with an absolute error of at most ``tolerance``. Null predictions are out of tolerance."""
    return F.count_if(F.abs(F.col("predicted") - F.col("actual")) <= tolerance)


def unpivot_actual_and_predicted(aligned_df: DataFrame) -> DataFrame:
    """Unpivot to ``(model, quintile, variable, value)`` for box plots, dropping null quintiles and values."""
    value_columns = [
        F.col("actual").cast("double").alias("Actual"),
        F.col("predicted").alias("Predicted"),
    ]
    bucketed_df = aligned_df.filter(F.col("quintile").isNotNull()).select(
        "model", "quintile", *value_columns
    )
    return bucketed_df.unpivot(["model", "quintile"], None, "variable", "value").filter(
        F.col("value").isNotNull()
    )
