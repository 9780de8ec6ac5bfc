"""Row-level arithmetic that returns NULL instead of raising when the result is undefined."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or NULL if either is NULL or the denominator is 0."""
    return F.try_divide(numerator, denominator)


def smoothed_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / (1 + denominator)``, for denominators that are often 0."""
    return ratio(numerator, denominator + 1.0)


def null_if_positive(value: Column) -> Column:
    """Replace positive values with NULL; they are sentinels in columns of past time offsets."""
    return F.when(value <= 0, value)


def floor_at_zero(value: Column) -> Column:
    """Clip negative values to 0. Unlike ``greatest``, this preserves NULLs."""
    return F.when(value < 0, 0.0).otherwise(value)


def divide_up(dividend: Column, divisor: Column) -> Column:
    """Compute ceiling division of non-negative integers without floating-point precision loss."""
    return F.call_function("div", dividend + divisor - 1, divisor)
