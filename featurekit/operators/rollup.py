"""Aggregate a child table to one row per parent key."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurekit.functions.aggregates import Aggregate, resolve
from featurekit.functions.missing import null_if_missing
from featurekit.operators.columns import infer_column_roles
from featurekit.operators.joins import find_hot_keys, with_group_totals
from featurekit.operators.reshape import named, unpivot_categorical

AggregationSpec = Mapping[str, Sequence[str | Aggregate]]
"""Maps each input column to its aggregates: built-in names or custom ``Aggregate`` objects."""


def rollup(
    df: DataFrame,
    keys: Sequence[str],
    spec: AggregationSpec,
    prefix: str = "",
    first_text_by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per key, with a ``<prefix>_<column>_<aggregate>`` column per spec entry.

    Missing values are ignored, and an aggregate over no values is NULL. If ``first_text_by`` is set,
    each string column of the key's first row in that order is added as ``<prefix>_<column>_first``.

    All aggregates are combined map-side, so the single shuffle carries one row per key and input
    split, regardless of how many rows a key has.
    """
    agg_columns = build_aggregate_columns(df, spec, prefix)
    if first_text_by:
        string_columns = infer_column_roles(df, exclude=keys).categorical
        first_row = _first_row_expr(first_text_by, string_columns)
        agg_columns += [
            (format_aggregate_name(prefix, name, "first"), first_row[name])
            for name in string_columns
        ]
    output_names = [*keys, *(name for name, _ in agg_columns)]
    duplicate_names = [
        name
        for name, count in Counter(map(str.lower, output_names)).items()
        if count > 1
    ]
    if duplicate_names:
        raise ValueError(
            f"The rollup would have these columns twice: {duplicate_names}"
        )
    return (
        df.groupBy(*keys)
        .agg(*(column for _, column in agg_columns))
        .toDF(*output_names)
    )


def build_aggregate_columns(
    df: DataFrame,
    spec: AggregationSpec,
    prefix: str = "",
    condition: Column | None = None,
) -> list[tuple[str, Column]]:
    """Return (name, expression) for each aggregate in ``spec``, over rows matching ``condition``."""
    agg_columns = []
    for name, functions in spec.items():
        value = (
            null_if_missing(df, name)
            if condition is None
            else F.when(condition, null_if_missing(df, name))
        )
        for aggregate in map(resolve, functions):
            agg_columns.append(
                (
                    format_aggregate_name(prefix, name, aggregate.name),
                    aggregate.build(value),
                )
            )
    return agg_columns


def build_numeric_spec(
    df: DataFrame, functions: Sequence[str | Aggregate], exclude: Collection[str] = ()
) -> AggregationSpec:
    """Build a spec that applies the same aggregates to every numeric column not in ``exclude``."""
    return dict.fromkeys(infer_column_roles(df, exclude).numerical, functions)


def format_aggregate_name(prefix: str, column: str, aggregate: str) -> str:
    """Return the name of a rollup output column."""
    return f"{prefix}_{column}_{aggregate}" if prefix else f"{column}_{aggregate}"


def get_first_row_per_key(
    df: DataFrame, key: str, order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the unmodified ``order_by`` and ``columns`` values from each key's first row."""
    return (
        df.groupBy(key)
        .agg(_first_row_expr(order_by, columns).alias("first"))
        .select(key, "first.*")
    )


def rollup_windows(
    df: DataFrame,
    key: str,
    spec: AggregationSpec,
    prefix: str,
    time_column: str,
    window_lengths: Sequence[int],
) -> DataFrame:
    """Aggregate per key and ``window_length`` over rows with ``time_column`` in [-length, 0].

    Empty windows still produce a row. Conditional aggregation avoids duplicating input rows.
    """
    window_structs = []
    for length in window_lengths:
        in_window = F.col(time_column).between(-length, 0)
        base_columns = {
            "window_length": F.lit(length),
            "row_count": F.count_if(in_window),
        }
        window_structs.append(
            F.struct(
                *named(
                    base_columns
                    | dict(build_aggregate_columns(df, spec, prefix, in_window))
                )
            )
        )
    return (
        df.groupBy(key)
        .agg(F.array(*window_structs).alias("windows"))
        .select(key, F.inline("windows"))
    )


def compute_category_shares(
    df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return ``row_count`` and ``share`` per key, ``column_name`` and non-missing ``value``.

    The share is relative to all of the key's rows, so it equals the mean of the value's one-hot
    indicator. ``is_commonest`` flags the mode per key and column, breaking ties by smallest value.
    """
    value = F.col("value")
    row_count = F.col("row_count")
    counts_df = (
        unpivot_categorical(df, columns, [key])
        .groupBy(key, "column_name", "value")
        .agg(F.count("*").alias("row_count"))
    )
    sort_key = F.when(value.isNotNull(), F.struct((-row_count).alias("rarity"), value))
    agg_exprs = {"key_rows": F.sum(row_count), "top": F.min(sort_key)}
    is_hot = F.col(key).isin(find_hot_keys(df, key))
    return (
        with_group_totals(counts_df, [key, "column_name"], agg_exprs, is_hot)
        .where(value.isNotNull())
        .select(
            *counts_df.columns,
            (row_count / F.col("key_rows")).alias("share"),
            (value == F.col("top.value")).alias("is_commonest"),
        )
    )


def _first_row_expr(order_by: Sequence[str], columns: Sequence[str]) -> Column:
    """Build an aggregate for a group's first row, breaking ties on ``columns`` for determinism."""
    return F.min(F.struct(*dict.fromkeys([*order_by, *columns])))
