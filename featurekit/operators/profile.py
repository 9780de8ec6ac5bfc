"""Profile a table's shape, missing values and distributions, each in one scan at any width."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from featurekit.functions.aggregates import most_frequent_value
from featurekit.functions.missing import is_missing, null_if_missing
from featurekit.operators.columns import infer_column_roles
from featurekit.operators.reshape import (
    aggregate_per_column,
    column_names,
    unpivot_categorical,
    unpivot_strings,
)


def shape(df: DataFrame, exclude: Collection[str] = ()) -> DataFrame:
    """Return one row with the row count, column count and column names by role."""
    roles = infer_column_roles(df, exclude)._asdict()
    return df.agg(F.count("*").alias("row_count")).select(
        "row_count",
        F.lit(len(df.columns)).alias("column_count"),
        *(
            F.lit(roles[role]).cast("array<string>").alias(f"{role}_columns")
            for role in roles
        ),
    )


def missing_counts(df: DataFrame, exclude: Collection[str] = ()) -> DataFrame:
    """Return ``role``, ``missing_count`` and ``missing_share`` per column with missing values."""
    roles = infer_column_roles(df, exclude)
    row_count = F.count("*")
    counts_df = aggregate_per_column(
        df,
        df.columns,
        lambda name: {
            "role": F.lit(roles.role_of(name)),
            "missing_count": F.count_if(is_missing(df, name)),
            "rows": row_count,
        },
    )
    return (
        counts_df.where(F.col("missing_count") > 0)
        .withColumn("missing_share", F.col("missing_count") / F.col("rows"))
        .drop("rows")
    )


def profile_missing_by_group(
    df: DataFrame, group_column: str, columns: Sequence[str]
) -> DataFrame:
    """Return ``row_count``, ``missing_count`` and the mean (if numeric) per group and column."""
    numeric_columns = infer_column_roles(df).numerical
    row_count = F.count("*")
    null_mean = F.lit(None).cast("double")
    return aggregate_per_column(
        df,
        columns,
        lambda name: {
            "row_count": row_count,
            "missing_count": F.count_if(is_missing(df, name)),
            "mean_value": (
                F.avg(null_if_missing(df, name))
                if name in numeric_columns
                else null_mean
            ),
        },
        [group_column],
    )


def find_incomplete_rows(df: DataFrame, key: str) -> DataFrame:
    """Return the key, sorted ``missing_columns`` and ``missing_count`` of each incomplete row."""
    missing_columns = F.array(
        *(F.when(is_missing(df, name), name) for name in sorted(df.columns))
    )
    has_missing = F.coalesce(
        *(F.when(is_missing(df, name), True) for name in df.columns)
    )
    return (
        df.where(has_missing)
        .select(key, F.array_compact(missing_columns).alias("missing_columns"))
        .withColumn("missing_count", F.size("missing_columns"))
    )


def means(df: DataFrame, exclude: Collection[str] = ()) -> DataFrame:
    """Return ``present_count``, ``mean_value`` and ``fill_value`` for each numeric column.

    The fill value is the mean, truncated toward zero for integer columns.
    """

    def build_aggregates(name: str) -> dict[str, Column]:
        value = null_if_missing(df, name)
        mean = F.avg(value)
        is_integral = isinstance(df.schema[name].dataType, IntegralType)
        return {
            "present_count": F.count(value),
            "mean_value": mean,
            "fill_value": mean.cast("bigint").cast("double") if is_integral else mean,
        }

    return aggregate_per_column(
        df, infer_column_roles(df, exclude).numerical, build_aggregates
    )


def value_counts(df: DataFrame, exclude: Collection[str] = ()) -> DataFrame:
    """Count rows per string column and ``value``, treating NULL and "" as distinct values."""
    unpivoted_df = unpivot_strings(df, infer_column_roles(df, exclude).categorical)
    return unpivoted_df.groupBy("column_name", "value").agg(
        F.count("*").alias("row_count")
    )


def count_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``row_count`` per ``column_name`` and non-missing ``value``.

    Each column also gets a row with a NULL value that holds its missing count, even if it is zero.
    """
    unpivoted_df = unpivot_categorical(df, columns).withColumn("row_count", F.lit(1))
    zero_counts_df = column_names(df.sparkSession, columns).withColumn(
        "row_count", F.lit(0)
    )
    return (
        unpivoted_df.unionByName(zero_counts_df, allowMissingColumns=True)
        .groupBy("column_name", "value")
        .agg(F.sum("row_count").alias("row_count"))
    )


def modes(df: DataFrame, exclude: Collection[str] = ()) -> DataFrame:
    """Return each string column's mode, mode count and total count, ignoring missing values."""
    value = F.col("value")
    non_missing_count = F.when(value.isNotNull(), F.col("row_count")).otherwise(0)
    return (
        count_categories(df, infer_column_roles(df, exclude).categorical)
        .groupBy("column_name")
        .agg(
            most_frequent_value(value, F.col("row_count")).alias("mode_value"),
            F.max(non_missing_count).alias("mode_count"),
            F.sum(non_missing_count).alias("present_count"),
        )
    )
