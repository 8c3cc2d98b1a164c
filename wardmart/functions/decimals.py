"""Exact totals, means and percentages, computed without floating point.

Decimal division rounds its quotient, so rounding it again can cause a double-rounding error.
Ratios therefore use truncating integer division with one guard digit, and round only once.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, expr, lit, nullifzero

TOTAL_TYPE = "decimal(22,2)"


def total(amount: str) -> Column:
    """Sum a column or SQL expression, returning 0 if there are no non-null values."""
    return expr(sum_amount_sql(amount))


def sum_amount_sql(amount: str) -> str:
    return f"CAST(coalesce(sum({amount}), 0) AS {TOTAL_TYPE})"


def mean(value: str, precision: int, scale: int = 2) -> Column:
    """Average the non-null values, returning null if there are none."""
    return ratio(F.sum(value), count(value), precision, scale)


def ratio(
    dividend: Column | str,
    divisor: Column | str,
    precision: int,
    scale: int = 2,
    factor: int = 1,
) -> Column:
    """Return ``factor * dividend / divisor`` rounded half away from zero, or null if the divisor is 0."""
    dividend = col(dividend) if isinstance(dividend, str) else dividend
    scaled = dividend * lit(Decimal(factor * 10 ** (scale + 1)))
    return _rounded_quotient(scaled, divisor, precision, scale)


def ratio_sql(
    dividend: str, divisor: str, precision: int, scale: int = 2, factor: int = 1
) -> str:
    """Return :func:`ratio` as a SQL expression string."""
    truncated = (
        f"({dividend}) * {factor * 10 ** (scale + 1)}BD DIV nullifzero({divisor})"
    )
    return f"CAST(({truncated}) * {Decimal(1).scaleb(-scale - 1):f}BD AS decimal({precision},{scale}))"


def percent(part: Column | str, whole: Column | str, precision: int = 5) -> Column:
    """Return ``part`` as a percentage of ``whole`` to two decimal places, or null if ``whole`` is 0."""
    return ratio(part, whole, precision, factor=100)


def to_cents(amount: str) -> Column:
    """Convert an amount with two decimal places to integer cents."""
    return expr(f"CAST({amount} * 100 AS BIGINT)")


def integer_ratio(dividend: Column, divisor: Column, precision: int) -> Column:
    """Compute :func:`ratio` to two decimal places for integers of up to 15 digits.

    Uses 64-bit arithmetic, which is much faster and so better suited to row-level calculations.
    """
    return _rounded_quotient(dividend * 1000, divisor, precision, 2)


def _rounded_quotient(
    scaled: Column, divisor: Column | str, precision: int, scale: int
) -> Column:
    truncated = call_function("div", scaled, nullifzero(divisor))
    return (truncated * lit(Decimal(1).scaleb(-scale - 1))).cast(
        f"decimal({precision},{scale})"
    )
