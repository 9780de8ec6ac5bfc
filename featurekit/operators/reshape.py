"""Unpivot columns into rows so that all columns can be processed in one scan and one shuffle."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekit.functions.missing import null_if_missing
from featurekit.sources.literals import create_literal_df


def named(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key."""
    return [column.alias(name) for name, column in columns.items()]


def column_names(spark: SparkSession, columns: Sequence[str]) -> DataFrame:
    """Return one ``column_name`` row per column, so reports can include columns with no values."""
    return create_literal_df(spark, ([name] for name in columns), "column_name string")


def unpivot_strings(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot string columns into (``column_name``, ``value``) rows, leaving values unchanged."""
    return _unpivot(df, columns, id_columns, "string")


def unpivot_categorical(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot like ``unpivot_strings``, converting missing values to NULL."""
    unpivoted_df = unpivot_strings(df, columns, id_columns)
    return unpivoted_df.withColumn("value", null_if_missing(unpivoted_df, "value"))


def unpivot_numeric(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into (``column_name``, ``value``) rows, dropping NULL and NaN."""
    value = F.col("value")
    return _unpivot(df, columns, id_columns, "double").where(
        value.isNotNull() & ~F.isnan(value)
    )


def unpivot_by_position(
    df: DataFrame, values: Sequence[Column], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Return a row per non-NULL ``value``, with its index ``at`` and the full ``values`` array.

    The generated code does not grow with the number of columns, so this suits very wide tables.
    """
    # A non-outer explode gets an inferred filter on array size, which evaluates every value twice.
    return (
        df.select(*id_columns, F.array(*values).alias("values"))
        .select("*", F.posexplode_outer("values").alias("at", "value"))
        .where(F.isnotnull("value"))
    )


def explode_column_pairs(df: DataFrame, values: Sequence[Column]) -> DataFrame:
    """Explode each row into all pairs of its non-NULL ``values``, for aggregation by column pair.

    Returns the positions ``a`` < ``b``, ``value_a`` and ``value_b``. Rows are never paired with
    each other, so the cost is linear in the number of rows.
    """
    next_position = F.col("at") + 1
    remaining_values = F.slice("values", next_position + 1, len(values))
    return (
        unpivot_by_position(df, values)
        .select(
            "at", "value", F.posexplode(remaining_values).alias("offset", "partner")
        )
        .where(F.isnotnull("partner"))
        .select("at", next_position + F.col("offset"), "value", "partner")
        .toDF("a", "b", "value_a", "value_b")
    )


def aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    build_aggregates: Callable[[str], Mapping[str, Column]],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group and ``column_name`` with the aggregates from ``build_aggregates``.

    The table is aggregated in wide format, and only the result is unpivoted.
    """
    agg_structs = [
        F.struct(*named({"column_name": F.lit(name), **build_aggregates(name)}))
        for name in columns
    ]
    return (
        df.groupBy(*group_by)
        .agg(F.array(*agg_structs).alias("records"))
        .select(*group_by, F.inline("records"))
    )


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns that are evaluated once per row, however often they are referenced downstream.

    The optimizer inlines a projected expression into every filter on it; a generator prevents this.
    """
    return df.select("*", F.inline(F.array(F.struct(*named(columns)))))


def _unpivot(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str], value_type: str
) -> DataFrame:
    if not columns:
        placeholder_columns = {
            "column_name": F.lit(""),
            "value": F.lit(None).cast(value_type),
        }
        return df.select(*id_columns, *named(placeholder_columns)).where(F.lit(False))
    typed_df = df.selectExpr(
        *id_columns,
        *(f"CAST(`{name}` AS {value_type}) AS `{name}`" for name in columns),
    )
    return typed_df.unpivot(list(id_columns), list(columns), "column_name", "value")
