"""Mean-centered sums and cross products of a few numeric columns, computed in one aggregation.

These are sufficient statistics for means, standard deviations, correlations, squared errors and their
gradients, so one scan supports any number of statistics, models and gradient descent steps.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyray.runtime import collect_small


@dataclass(frozen=True)
class Moments:
    """First and second moments of a set of rows. Undefined statistics are NaN.

    ``products`` is the sum over rows of ``v vᵀ`` for ``v = (1, x - origin)``. Centering on the table's
    mean keeps the sums numerically stable when a column's mean is much larger than its spread.
    """

    columns: tuple[str, ...]
    origin: np.ndarray
    products: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def empty(cls, columns: Sequence[str]) -> "Moments":
        """Return the moments of an empty dataset."""
        n_columns = len(columns)
        return cls(
            tuple(columns),
            np.zeros(n_columns),
            np.zeros((n_columns + 1, n_columns + 1)),
            *np.full((2, n_columns), np.nan),
        )

    @classmethod
    def merge(cls, groups: Iterable["Moments"], columns: Sequence[str]) -> "Moments":
        """Merge the moments of ``columns`` across groups, which must come from the same aggregation."""
        groups = [group.select(columns) for group in groups]
        if not groups:
            return cls.empty(columns)
        return replace(
            groups[0],
            products=sum(group.products for group in groups),
            low=np.min([group.low for group in groups], axis=0),
            high=np.max([group.high for group in groups], axis=0),
        )

    def select(self, columns: Sequence[str]) -> "Moments":
        """Return the moments of a subset of columns, in the given order."""
        indices = np.array([self.columns.index(name) for name in columns])
        indices_with_intercept = np.r_[0, indices + 1]
        products = self.products[np.ix_(indices_with_intercept, indices_with_intercept)]
        return Moments(
            tuple(columns),
            self.origin[indices],
            products,
            self.low[indices],
            self.high[indices],
        )

    @property
    def n(self) -> int:
        """The number of rows."""
        return int(self.products[0, 0])

    @property
    def mean(self) -> np.ndarray:
        """Each column's mean."""
        return self.origin + self.products[0, 1:] / (self.n or math.nan)

    @property
    def scatter(self) -> np.ndarray:
        """The scatter matrix (sums of products of deviations from the means). Exactly 0 for a constant column."""
        sums = self.products[0, 1:]
        is_non_constant = self.low < self.high
        with np.errstate(invalid="ignore"):
            return (
                self.products[1:, 1:] - np.outer(sums, sums) / (self.n or math.nan)
            ) * np.outer(is_non_constant, is_non_constant)

    @property
    def sd(self) -> np.ndarray:
        """Each column's sample standard deviation."""
        return np.sqrt(np.maximum(np.diag(self.scatter), 0) / (self.n - 1 or math.nan))

    @property
    def unit(self) -> np.ndarray:
        """Each column's z-score denominator: the standard deviation, or NaN for a constant column."""
        return np.where(self.sd > 0, self.sd, math.nan)

    @property
    def correlation(self) -> np.ndarray:
        """The Pearson correlation matrix."""
        sum_squares = np.where(self.sd > 0, np.diag(self.scatter), math.nan)
        return np.clip(
            self.scatter / np.sqrt(np.outer(sum_squares, sum_squares)), -1, 1
        )


def grouped_moments(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[Column | str]
) -> dict[tuple, Moments]:
    """Compute and collect the moments of a small number of groups.

    A column's moments are only valid in groups where it has no nulls.
    """
    origin = _finite_means(df, columns)
    centered = [
        f"(double(`{name}`) - {value!r}D)" for name, value in zip(columns, origin)
    ]
    upper_triangle = np.triu_indices(len(columns) + 1)
    terms = ["1D", *centered]
    summary = df.groupBy(*group_cols).agg(
        F.expr(
            f"array({', '.join(f'sum({terms[i]} * {terms[j]})' for i, j in zip(*upper_triangle))})"
        ),
        F.expr(f"array({', '.join(f'double(min(`{name}`))' for name in columns)})"),
        F.expr(f"array({', '.join(f'double(max(`{name}`))' for name in columns)})"),
    )
    moments_by_group = {}
    for *key, sums, low, high in collect_small(summary, "groups of moments"):
        products = np.empty((len(terms), len(terms)))
        products[upper_triangle] = products.T[upper_triangle] = np.array(sums, float)
        moments_by_group[tuple(key)] = Moments(
            tuple(columns), np.array(origin), products, *np.array([low, high], float)
        )
    return moments_by_group


def _finite_means(df: DataFrame, columns: Sequence[str]) -> list[float]:
    """Return the mean of each column's finite values, or 0 if it has none."""
    finite_exprs = (
        f"if(abs(double(`{name}`)) < double('inf'), `{name}`, null)" for name in columns
    )
    mean_exprs = (F.expr(f"coalesce(avg({expr}), 0D)") for expr in finite_exprs)
    return [float(mean) for mean in df.agg(*mean_exprs).first()]


@dataclass(frozen=True)
class MomentsWithGaps:
    """Moments grouped by null pattern, used to derive complete-case moments for any subset of columns."""

    patterns: dict[frozenset[str], Moments]

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> "MomentsWithGaps":
        """Compute the moments of every null pattern in one grouped aggregation."""
        non_null_bitmask = F.expr(
            " | ".join(
                f"if(`{name}` is null, 0L, {1 << bit}L)"
                for bit, name in enumerate(columns)
            )
        )
        moments_by_mask = grouped_moments(df, columns, [non_null_bitmask])
        return cls(
            {
                _decode_bitmask(mask, columns): moments
                for (mask,), moments in moments_by_mask.items()
            }
        )

    @property
    def n(self) -> int:
        """The total number of rows, including those with nulls."""
        return sum(moments.n for moments in self.patterns.values())

    def where_present(self, *columns: str) -> Moments:
        """Return the moments of ``columns`` over the rows where all of them are non-null."""
        return Moments.merge(
            (
                moments
                for non_null_cols, moments in self.patterns.items()
                if non_null_cols >= set(columns)
            ),
            columns,
        )


def _decode_bitmask(mask: int, names: Sequence[str]) -> frozenset[str]:
    return frozenset(name for bit, name in enumerate(names) if mask >> bit & 1)
