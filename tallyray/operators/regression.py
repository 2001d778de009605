"""Regression models fitted from :class:`Moments`.

The gradient of the mean squared error is linear in the rows' cross products. Hundreds of full-batch
steps, for any number of models and learning rates, therefore need only a single Spark aggregation.
A model that cannot be fitted has NaN coefficients and predicts null.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyray.functions.numeric import double_literal
from tallyray.operators.moments import Moments

# Gradient descent defaults. All parameters are initialized to 1.
NUM_STEPS = 300
LEARNING_RATE = 0.1

# Features are treated as linearly dependent if their correlation matrix has an eigenvalue below this.
_SINGULARITY_TOLERANCE = 1e-11


def z_score(scaling: Moments, column: str) -> Column:
    """Standardize a column using the ``scaling`` moments. The result is null if their variance is zero."""
    column_moments = scaling.select([column])
    return (F.col(column) - double_literal(column_moments.mean[0])) / double_literal(
        column_moments.unit[0]
    )


def interaction_column_name(first: str, second: str) -> str:
    """Return the name of the ``first * second`` column required in the moments of a bilinear model."""
    return f"{first}_times_{second}"


@dataclass(frozen=True)
class LinearModel:
    """``target = coefficients @ features + intercept`` in original units."""

    features: Sequence[str]
    target: str
    coefficients: np.ndarray
    intercept: float
    scaled_weights: np.ndarray | None = None

    @classmethod
    def from_z_scores(
        cls, scaling: Moments, bias: float, weights: np.ndarray
    ) -> "LinearModel":
        """Convert a fit on z-scores to original units. ``scaling`` lists the features, then the target."""
        *features, target = scaling.columns
        coefficients = weights * scaling.unit[-1] / scaling.unit[:-1]
        intercept = (
            scaling.mean[-1]
            + bias * scaling.unit[-1]
            - coefficients @ scaling.mean[:-1]
        )
        return cls(features, target, coefficients, intercept, weights)

    def terms(self) -> dict[str, float]:
        """Return the coefficients keyed by term name."""
        return {
            **dict(zip(self.features, self.coefficients)),
            "intercept": self.intercept,
        }

    def predict(self) -> Column:
        """Return the prediction expression, which is null if any feature is null."""
        products = (
            double_literal(weight) * F.col(name)
            for name, weight in zip(self.features, self.coefficients)
        )
        return sum(products, double_literal(self.intercept))

    def mse(self, rows: Moments) -> float:
        """Compute the mean squared error from moments, as residual variance plus squared mean residual."""
        rows = rows.select([*self.features, self.target])
        residual_weights = np.r_[self.coefficients, -1]
        variance = np.maximum(
            residual_weights @ rows.scatter @ residual_weights / (rows.n or math.nan), 0
        )
        return variance + (residual_weights @ rows.mean + self.intercept) ** 2

    def equation(self, names: Sequence[str] | None = None) -> str | None:
        """Format the equation to four decimal places, optionally overriding the feature ``names``."""
        if not math.isfinite(self.intercept):
            return None
        products = (
            f"{weight:.4f}*{name}"
            for name, weight in zip(names or self.features, self.coefficients)
        )
        return f"y={'+'.join(products)}+{self.intercept:.4f}"


@dataclass(frozen=True)
class BilinearModel:
    """``target = (slope * first + shift) * (slope * second + shift) + baseline`` in original units."""

    features: tuple[str, str]
    target: str
    slopes: np.ndarray
    shifts: np.ndarray
    baseline: float

    def terms(self) -> dict[str, float]:
        """Return the coefficients keyed by term name."""
        terms = {}
        for name, slope, shift in self._factors():
            terms |= {f"{name}_slope": slope, f"{name}_shift": shift}
        return {**terms, "baseline": self.baseline}

    def predict(self) -> Column:
        """Return the prediction expression, which is null if any feature is null."""
        first, second = (
            double_literal(slope) * F.col(name) + double_literal(shift)
            for name, slope, shift in self._factors()
        )
        return first * second + double_literal(self.baseline)

    def mse(self, rows: Moments) -> float:
        """Compute the mean squared error from moments by expanding the product into a linear model."""
        columns = [*self.features, interaction_column_name(*self.features)]
        coefficients = np.r_[self.slopes * self.shifts[::-1], self.slopes.prod()]
        return LinearModel(
            columns, self.target, coefficients, self.shifts.prod() + self.baseline
        ).mse(rows)

    def equation(self) -> str | None:
        """Format the equation to four decimal places."""
        if not math.isfinite(self.baseline):
            return None
        factors = (
            f"({slope:.4f}*{name}+{shift:.4f})"
            for name, slope, shift in self._factors()
        )
        return f"y={'*'.join(factors)}+{self.baseline:.4f}"

    def _factors(self):
        return zip(self.features, self.slopes, self.shifts)


Model = LinearModel | BilinearModel


def model_from_terms(terms: Mapping[str, float | None], target: str) -> Model:
    """Rebuild a model from its stored ``terms()``, where null marks an undefined coefficient."""

    def get_values(*names: str) -> np.ndarray:
        return np.array([terms[name] for name in names], float)

    if "baseline" not in terms:
        features = [name for name in terms if name != "intercept"]
        return LinearModel(
            features, target, get_values(*features), *get_values("intercept")
        )
    features = tuple(
        name.removesuffix("_slope") for name in terms if name.endswith("_slope")
    )
    slopes, shifts = (
        get_values(*(f"{name}_{suffix}" for name in features))
        for suffix in ("slope", "shift")
    )
    return BilinearModel(features, target, slopes, shifts, *get_values("baseline"))


def _standardization_matrix(rows: Moments, scaling: Moments) -> np.ndarray:
    """Return the matrix that maps a row's ``(1, x - origin)`` to ``(1, z)`` under the given scaling."""
    basis = np.diag(np.r_[1, 1 / scaling.unit])
    basis[1:, 0] = (rows.origin - scaling.mean) / scaling.unit
    return basis


@np.errstate(over="ignore", invalid="ignore")
def fit_linear_by_descent(
    rows: Moments,
    features: Sequence[str],
    target: str,
    rate: float = LEARNING_RATE,
    steps: int = NUM_STEPS,
    scaling: Moments | None = None,
) -> LinearModel:
    """Run fixed-step gradient descent on z-scores, with no convergence check. ``scaling`` defaults to ``rows``."""
    rows, scaling = (
        moments.select([*features, target]) for moments in (rows, scaling or rows)
    )
    basis = _standardization_matrix(rows, scaling)
    gram = basis @ rows.products @ basis.T / (rows.n or math.nan)
    weights = np.ones(len(features) + 1)
    for _ in range(steps):
        weights -= rate * 2 * (gram[:-1, :-1] @ weights - gram[:-1, -1])
    return LinearModel.from_z_scores(scaling, weights[0], weights[1:])


@np.errstate(over="ignore", invalid="ignore")
def fit_bilinear_by_descent(
    rows: Moments,
    first: str,
    second: str,
    target: str,
    rate: float = LEARNING_RATE,
    steps: int = NUM_STEPS,
) -> BilinearModel:
    """Fit a bilinear model on z-scores. The moments must include the :func:`interaction_column_name` column."""
    rows = rows.select([first, second, interaction_column_name(first, second), target])
    mean, scale = rows.mean, rows.unit
    constant, a, b, ab, y = np.eye(5) + np.outer(np.r_[0, rows.origin], np.eye(5)[0])
    z_a, z_b, z_y = (
        (column - mean[i] * constant) / scale[i]
        for column, i in ((a, 0), (b, 1), (y, 3))
    )
    z_ab = (ab - mean[1] * a - mean[0] * b + mean[0] * mean[1] * constant) / (
        scale[0] * scale[1]
    )
    basis = np.array([z_ab, z_a, z_b, constant, z_y])
    gram = basis @ rows.products @ basis.T / (rows.n or math.nan)

    # Each linear factor is (slope, shift); their outer product gives the weights of the first four basis terms.
    factors = np.ones((2, 2))
    for _ in range(steps):
        weight_gradient = 2 * (
            gram[:4, :4] @ np.outer(*factors).ravel() - gram[:4, 4]
        ).reshape(2, 2)
        factors = factors - rate * np.array(
            [weight_gradient @ factors[1], weight_gradient.T @ factors[0]]
        )
    if not np.isfinite(factors).all():
        return BilinearModel(
            (first, second), target, *np.full((2, 2), math.nan), math.nan
        )
    factors[0] *= scale[3]
    slopes = factors[:, 0] / scale[:2]
    return BilinearModel(
        (first, second), target, slopes, factors[:, 1] - slopes * mean[:2], mean[3]
    )


def fit_least_squares(
    rows: Moments, features: Sequence[str], target: str
) -> LinearModel:
    """Fit ordinary least squares in closed form. The coefficients are NaN if there is no unique solution."""
    rows = rows.select([*features, target])
    correlation = rows.correlation[:-1, :-1]
    scale = rows.unit[:-1]
    if (
        not np.isfinite(correlation).all()
        or np.linalg.eigvalsh(correlation)[0] < _SINGULARITY_TOLERANCE
    ):
        return LinearModel(features, target, np.full(len(features), math.nan), math.nan)
    coefficients = (
        np.linalg.solve(correlation, rows.scatter[:-1, -1] / (rows.n - 1) / scale)
        / scale
    )
    return LinearModel(
        features, target, coefficients, rows.mean[-1] - coefficients @ rows.mean[:-1]
    )
