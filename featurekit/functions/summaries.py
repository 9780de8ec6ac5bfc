"""Summary statistics that can be merged without rereading the source rows.

A summary is a struct of ``count``, ``sum``, ``min``, ``max`` and ``spread``, the sum of squared
deviations from the mean (M2). M2 is merged with the formula of Chan, Golub and LeVeque (1979),
which, unlike a naive sum of squares, is numerically stable for large values with low variance.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def summarise(value: Column) -> Column:
    """Aggregate a group's non-NULL values into a summary struct."""
    count = F.count(value)
    spread = F.coalesce(F.var_pop(value) * count, F.lit(0.0))
    return _summary_struct(count, F.sum(value), F.min(value), F.max(value), spread)


def merge_summaries(left: Column, right: Column) -> Column:
    """Merge two summaries. ``left`` may be NULL if there are no previous values."""
    left_count, left_sum = left["count"], left["sum"]
    right_count = right["count"]
    right_sum = right["sum"]
    between_group_ss = between_group_sum_of_squares(
        left_count, left_sum, right_count, right_sum
    )
    merged = _summary_struct(
        left_count + right_count,
        F.coalesce(left_sum + right_sum, left_sum, right_sum),
        F.least(left["min"], right["min"]),
        F.greatest(left["max"], right["max"]),
        left["spread"] + right["spread"] + between_group_ss,
    )
    return F.nvl2(left, merged, right)


def between_group_sum_of_squares(
    count_a: Column, sum_a: Column, count_b: Column, sum_b: Column
) -> Column:
    """Return the between-group sum of squares for two groups, or 0 if either is empty."""
    delta = F.try_divide(sum_a, count_a) - F.try_divide(sum_b, count_b)
    return F.coalesce(
        delta * delta * count_a * F.try_divide(count_b, count_a + count_b), F.lit(0.0)
    )


def sample_variance(count: Column, spread: Column) -> Column:
    """Return the sample variance from M2 (``spread``), or NULL for fewer than two values."""
    return F.when(count > 1, spread / (count - 1))


def get_statistic(summary: Column, name: str) -> Column:
    """Get ``count``, ``min``, ``max``, ``sum``, ``mean``, ``var`` or ``std`` from a summary."""
    if name == "mean":
        return F.try_divide(summary["sum"], summary["count"])
    if name == "var":
        return sample_variance(summary["count"], summary["spread"])
    if name == "std":
        return F.sqrt(get_statistic(summary, "var"))
    return summary[name]


def _summary_struct(
    count: Column, total: Column, minimum: Column, maximum: Column, spread: Column
) -> Column:
    return F.struct(
        count.alias("count"),
        total.alias("sum"),
        minimum.alias("min"),
        maximum.alias("max"),
        spread.alias("spread"),
    )
