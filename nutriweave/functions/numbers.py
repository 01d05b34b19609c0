"""Exact arithmetic. Ratios are rounded once, half away from zero; division by zero returns null."""

from __future__ import annotations

from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

PERCENT = DecimalType(5, 2)


def long_array(values: Iterable[int]) -> Column:
    """Build an `array<bigint>` literal from a single SQL expression, regardless of its length."""
    return F.expr(f"array({', '.join(f'{value:d}L' for value in values)})").cast(
        "array<bigint>"
    )


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, truncated toward zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def exact_ratio(total: Column, count: Column, dtype: DecimalType) -> Column:
    """Return `total / count` as `dtype`. The scale of `total` must not exceed that of `dtype`.

    Decimal division and `avg` already round at a higher scale, and double rounding can put the last
    digit off by one. The quotient is therefore truncated to one extra place and then rounded once.
    """
    step = Decimal(1).scaleb(-dtype.scale - 1)
    scaled_total = total.cast(f"decimal(30,{dtype.scale})") * int(1 / step)
    quotient = integer_divide(scaled_total, F.nullif(count, F.lit(0))) * step
    return quotient.cast(dtype.simpleString())


def exact_mean(column: Column | str, dtype: DecimalType) -> Column:
    """Return an aggregate expression for the mean of the non-null values."""
    return exact_ratio(F.sum(column), F.count(column), dtype)


def percentage(
    numerator: str, denominator: str, dtype: DecimalType = PERCENT
) -> Column:
    """Return the ratio of two count columns as a percentage."""
    return exact_ratio(F.col(numerator) * 100, F.col(denominator), dtype)
