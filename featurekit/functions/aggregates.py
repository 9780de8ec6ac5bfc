"""Named aggregates for rollups, and aggregates that select one row per group."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class Aggregate(NamedTuple):
    """A single-column aggregate expression and the suffix for its output column name."""

    name: str
    build: Callable[[Column], Column]


def _sample_stddev(value: Column) -> Column:
    """Compute the sample standard deviation via ``var_samp`` to share its aggregation buffer."""
    return F.sqrt(F.var_samp(value))


BUILTIN_AGGREGATES: dict[str, Callable[[Column], Column]] = {
    "count": F.count,
    "min": F.min,
    "max": F.max,
    "mean": F.avg,
    "sum": F.sum,
    "var": F.var_samp,
    "std": _sample_stddev,
}


def resolve(function: str | Aggregate) -> Aggregate:
    """Look up a built-in aggregate by name, or return a custom ``Aggregate`` unchanged."""
    if isinstance(function, Aggregate):
        return function
    if function not in BUILTIN_AGGREGATES:
        raise ValueError(
            f"Unknown aggregate {function!r}; choose from {sorted(BUILTIN_AGGREGATES)}"
        )
    return Aggregate(function, BUILTIN_AGGREGATES[function])


def most_frequent_value(value: Column, count: Column) -> Column:
    """Return the non-NULL value with the highest ``count``, breaking ties by smallest value.

    Unlike ``mode``, this keeps one candidate per group instead of every distinct value.
    """
    candidate = F.struct((-count).alias("rarity"), value.alias("value"))
    return F.min(F.when(value.isNotNull(), candidate))["value"]


def root_mean_squared_error(prediction: Column, label: Column) -> Column:
    """Return the RMSE over rows where both values are non-NULL, or NULL if there are none."""
    error = prediction - label
    return F.sqrt(F.avg(error * error))
