"""Impute missing values: the mean for numeric columns, the mode for string columns."""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from featurekit.functions.aggregates import most_frequent_value
from featurekit.functions.missing import null_if_missing
from featurekit.operators.columns import infer_column_roles
from featurekit.operators.rows import nullify_missing
from featurekit.sources.files import read_json, write_json


@dataclass(frozen=True)
class FillValues:
    """The fill value for each column, or None if the column had no non-missing values."""

    values: dict[str, float | str | None]

    @classmethod
    def fit(cls, df: DataFrame, exclude: Collection[str] = ()) -> FillValues:
        """Compute fill values for all numeric and string columns not in ``exclude``."""
        return profile_missing_values(df, exclude).fill_values

    def transform(self, df: DataFrame) -> DataFrame:
        """Impute the fitted columns found in ``df``, preserving types and non-missing values."""
        return df.withColumns(
            {
                name: F.coalesce(
                    null_if_missing(df, name), F.lit(self.values[name]).cast(type_name)
                )
                for name, type_name in df.dtypes
                if name in self.values
            }
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the fill values to a JSON file."""
        write_json(spark, path, self.values)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FillValues:
        """Load fill values written by ``save``."""
        return cls(read_json(spark, path))


@dataclass(frozen=True)
class MissingValueStats:
    """A table's row count, with the missing count and fill value for each column."""

    row_count: int
    missing: dict[str, int]
    fill_values: FillValues


def profile_missing_values(
    df: DataFrame, exclude: Collection[str] = ()
) -> MissingValueStats:
    """Count missing values and compute fill values in one scan, regardless of table width.

    The mean of an integer column is truncated toward zero to match the column's type.
    """
    roles = infer_column_roles(df, exclude)
    agg_exprs = [
        F.count("*"),
        *(F.count(name) for name in df.columns),
        *(F.expr(f"sum(double(`{name}`))") for name in roles.numerical),
    ]
    (row_count, *totals), modes = _totals_and_modes(
        nullify_missing(df), agg_exprs, roles.categorical
    )
    counts = dict(zip(df.columns, totals))
    sums = dict(zip(roles.numerical, totals[len(counts) :]))

    def compute_mean(name: str) -> float | None:
        if not counts[name]:
            return None
        value = sums[name] / counts[name]
        return (
            math.trunc(value)
            if isinstance(df.schema[name].dataType, IntegralType)
            else value
        )

    return MissingValueStats(
        row_count,
        {name: row_count - count for name, count in counts.items()},
        FillValues({name: compute_mean(name) for name in roles.numerical} | modes),
    )


def _totals_and_modes(
    df: DataFrame, agg_exprs: Sequence[Column], string_columns: Sequence[str]
) -> tuple[list, dict[str, str | None]]:
    """Return the global totals of ``agg_exprs`` and the mode of each string column.

    The aggregates must be additive, and the first must be a row count. They are computed in the
    same pass as the value counts, which avoids parsing a CSV source twice. Only one row per
    string column is collected, regardless of cardinality.
    """
    if not string_columns:
        return list(df.agg(*agg_exprs).collect()[0]), {}
    agg_names = [f"measure_{position}" for position in range(len(agg_exprs))]
    column_stats = (
        df.select(
            "*", F.posexplode(F.array(*string_columns)).alias("_column", "_value")
        )
        .groupBy("_column", "_value")
        .agg(*agg_exprs)
        .toDF("_column", "_value", *agg_names)
        .groupBy("_column")
        .agg(
            most_frequent_value(F.col("_value"), F.col(agg_names[0])),
            *map(F.sum, agg_names),
        )
        .collect()
    )
    if not column_stats:
        return [0] * len(agg_exprs), dict.fromkeys(string_columns)
    column_stats.sort()
    return list(column_stats[0][2:]), {
        string_columns[position]: mode for position, mode, *_ in column_stats
    }
