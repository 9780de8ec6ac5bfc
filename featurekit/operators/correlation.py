"""Pearson correlations over pairwise-complete observations."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurekit.functions.missing import null_if_missing
from featurekit.operators.reshape import unpivot_by_position, explode_column_pairs
from featurekit.sources.literals import create_literal_df


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the correlation and count of complete ``pairs`` for each ``column_a`` < ``column_b``.

    Partial aggregation reduces each task to one set of moments per column pair before the shuffle.
    """
    names = sorted(columns)
    stats_df = (
        explode_column_pairs(df, _as_doubles(df, names))
        .groupBy("a", "b")
        .agg(
            F.count("*").alias("pairs"),
            _pearson("value_a", "value_b").alias("correlation"),
        )
    )
    column_pairs_df = create_literal_df(
        df.sparkSession,
        (first + second for first, second in combinations(enumerate(names), 2)),
        "a int, column_a string, b int, column_b string",
    )
    return (
        column_pairs_df.join(stats_df, ["a", "b"], "left")
        .drop("a", "b")
        .fillna(0, "pairs")
    )


def label_correlations(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Compute ``pairs``, ``correlation`` with a 0/1 label, and class means per ``column_name``."""
    value, label_value = F.col("value"), F.col(label)
    stats_df = (
        unpivot_by_position(
            df.where(label_value.isNotNull()), _as_doubles(df, columns), [label]
        )
        .groupBy("at")
        .agg(
            F.count("*").alias("pairs"),
            _pearson("value", label).alias("correlation"),
            F.avg(F.when(label_value == 1, value)).alias("mean_positive"),
            F.avg(F.when(label_value == 0, value)).alias("mean_negative"),
        )
    )
    names_df = create_literal_df(
        df.sparkSession, enumerate(columns), "at int, column_name string"
    )
    return names_df.join(stats_df, "at", "left").drop("at").fillna(0, "pairs")


def _as_doubles(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    return [null_if_missing(df, name).cast("double") for name in columns]


def _pearson(x: str, y: str) -> Column:
    """Return the Pearson correlation, or NULL if either column is constant.

    Constants are detected with min and max, because merging partial aggregates can leave their
    standard deviation slightly above 0.
    """
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(
        both_vary, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )
