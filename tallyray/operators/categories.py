"""Filters that remove rows whose category codes are too rare to model."""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyray.operators.profiling import unpivot_attributes
from tallyray.runtime import collect_small


def excludes_values(values_by_column: Mapping[str, Sequence]) -> Column:
    """Build a predicate that excludes rows containing any of the listed values. Nulls never match and are kept."""
    predicates = (
        F.isnull(name) | ~F.col(name).isin(*values)
        for name, values in values_by_column.items()
    )
    return reduce(and_, predicates, F.lit(True))


def drop_rows_with_rare_values(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Drop rows containing a value that occurs in less than ``min_share`` of all rows. Nulls never count as rare.

    A column can have any number of rare values but at most ``1 / min_share`` common ones, so the
    common values are collected into an ``isin`` filter, which avoids shuffling the rows.
    """
    min_count = math.ceil(Fraction(str(min_share)) * df.count())
    counts = unpivot_attributes(df, columns).groupBy("attribute", "value").count()
    common_values = collect_small(
        counts.filter(F.col("count") >= min_count), "common values"
    )
    predicates = (
        F.isnull(name)
        | F.col(name).isin(
            [row.value for row in common_values if row.attribute == name]
        )
        for name in columns
    )
    return df.filter(reduce(and_, predicates))
