"""Numeric expressions that safely handle missing, infinite and constant input."""

import math
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(column: Column | str) -> Column:
    """Replace NaN with null. Spark sorts NaN above every number and propagates it through aggregates."""
    return F.nanvl(column, F.lit(None))


def is_finite(column: Column | str) -> Column:
    """Check whether a value is neither NaN nor infinite. Null input returns null."""
    return F.abs(column) < math.inf


def all_finite(values: Column) -> Column:
    """Return true if all array elements are finite, and false or null if any is null, NaN or infinite."""
    # array_contains returns null if there is a null element and no match, and NaN sorts above infinity.
    return ~F.array_contains(values, -math.inf) & (F.array_max(values) < math.inf)


def double_literal(value: float) -> Column:
    """Convert a fitted value to a double literal, or null if it is not finite."""
    return F.lit(float(value)) if math.isfinite(value) else F.lit(None).cast("double")


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def exact_sum(int_expr: str) -> Column:
    """Sum an integer SQL expression as a 38-digit decimal to avoid rounding and overflow."""
    return F.expr(f"coalesce(sum(cast({int_expr} as decimal(28, 0))), 0)")


def equal_width_bin(name: str, low: float, high: float, bins: int) -> Column:
    """Return the one-based bin number for a column with values in ``[low, high]``. The last bin includes ``high``.

    To prevent rounding or overflow from misassigning values, the column is compared against edges computed in
    exact arithmetic whenever 64-bit integer division cannot be used. Pass int bounds for an integer column.
    """
    if isinstance(low, int) and 0 < bins * (high - low) < 2**63:
        return F.expr(
            f"int(if(`{name}` = {high}L, {bins}, (`{name}` - {low}L) * {bins} div {high - low}L + 1))"
        )

    def format_lower_bound(bin_no: int) -> str:
        edge = Fraction(low) + (Fraction(high) - Fraction(low)) * (bin_no - 1) / bins
        if isinstance(low, int):
            return f"{math.ceil(edge)}L"
        return f"{float(edge) if float(edge) >= edge else math.nextafter(float(edge), math.inf)!r}D"

    def build_binary_search(first: int, last: int) -> str:
        if first == last:
            return str(first)
        mid = (first + last + 1) // 2
        return f"if(`{name}` < {format_lower_bound(mid)}, {build_binary_search(first, mid - 1)}, {build_binary_search(mid, last)})"

    return F.expr(
        f"if(`{name}` is null, null, {build_binary_search(1, bins if low < high else 1)})"
    )
