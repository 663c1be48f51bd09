"""Exact integer arithmetic for thresholds, where rounding errors would drop valid results."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit


def ceil_div(numerator: int, denominator: int) -> int:
    """Return the ceiling of ``numerator / denominator``."""
    return -(-numerator // denominator)


def min_support_from_divisor(n_baskets: int, divisor: int, at_least: int = 1) -> int:
    """Return the support threshold ``ceil(n_baskets / divisor)``, no lower than ``at_least``."""
    return max(at_least, ceil_div(n_baskets, divisor))


def decimal_product(*factors: Column | str | int) -> Column:
    """Multiply counts as decimals to avoid integer overflow and precision loss."""
    result = lit(1).cast("decimal(38, 0)")
    for factor in factors:
        result = result * (col(factor) if isinstance(factor, str) else lit(factor))
    return result


def ratio_at_least(
    count: Column | str, total: Column | str, threshold: Fraction
) -> Column:
    """Check whether ``count / total >= threshold`` using exact arithmetic."""
    return decimal_product(count, threshold.denominator) >= decimal_product(
        total, threshold.numerator
    )


def ceil_fraction(total_expr: str, fraction: Fraction) -> Column:
    """Return the ceiling of ``fraction`` times the SQL expression ``total_expr``."""
    numerator, denominator = fraction.as_integer_ratio()
    return expr(
        f"(({total_expr}) * {numerator}L + {denominator - 1}) div {denominator}"
    )


def require_positive_int(name: str, value: object) -> int:
    """Return ``value`` if it is a positive integer; otherwise raise ``ValueError``."""
    if isinstance(value, bool) or not isinstance(value, int) or value < 1:
        raise ValueError(f"{name} must be a whole number of at least 1, not {value!r}")
    return value
