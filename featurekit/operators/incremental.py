"""Incremental and point-in-time rollups built from mergeable summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurekit.functions.missing import null_if_missing
from featurekit.functions.summaries import (
    merge_summaries,
    sample_variance,
    between_group_sum_of_squares,
    get_statistic,
    summarise,
)
from featurekit.operators.joins import join_stored
from featurekit.operators.rollup import format_aggregate_name

_SUMMARY_SUFFIX = "_summary"


def summarise_rows(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return one row per key, with its ``row_count`` and a mergeable summary of each column."""
    summaries = (
        summarise(null_if_missing(df, name)).alias(name + _SUMMARY_SUFFIX)
        for name in columns
    )
    return df.groupBy(key).agg(F.count("*").alias("row_count"), *summaries)


def merge_into_stored(batch_df: DataFrame, stored_df: DataFrame, key: str) -> DataFrame:
    """Merge a batch's summaries with the stored ones, returning only the keys in the batch.

    Any other columns of ``stored_df`` are passed through, and are NULL for new keys.
    """
    summary_columns = _summary_columns(stored_df)
    if set(_summary_columns(batch_df)) != set(summary_columns):
        raise ValueError(
            f"A delivery must have the columns of the stored rollup: {summary_columns}"
        )
    updates_df = batch_df.select(
        key, F.struct("row_count", *summary_columns).alias("_new")
    )
    merge_exprs = {
        name: merge_summaries(F.col(name), F.col(f"_new.{name}"))
        for name in summary_columns
    }
    merge_exprs["row_count"] = F.zeroifnull("row_count") + F.col("_new.row_count")
    return (
        join_stored(updates_df, stored_df, key)
        .withColumns(merge_exprs)
        .select(*stored_df.columns)
    )


def expand_summaries(
    stored_df: DataFrame, functions: Sequence[str], prefix: str = ""
) -> DataFrame:
    """Replace summary columns with final statistics, matching ``rollup`` values and names."""
    summaries = {name: F.col(name) for name in _summary_columns(stored_df)}
    statistics = {
        format_aggregate_name(
            prefix, name.removesuffix(_SUMMARY_SUFFIX), function
        ): get_statistic(summary, function)
        for name, summary in summaries.items()
        for function in functions
    }
    return stored_df.withColumns(statistics).drop(*summaries)


def rollup_as_of(
    df: DataFrame,
    key: str,
    time_column: str,
    amount_column: str,
    cutoffs: Sequence[int],
) -> DataFrame:
    """Aggregate per key and ``cutoff`` over the rows where ``time_column`` <= the cutoff.

    Returns ``row_count``, ``last_time``, and the ``sum``, ``mean`` and ``std`` of ``amount_column``
    for cutoffs with at least one row. Each row is summarised once, in the period ending at the
    earliest cutoff that includes it. Running totals are then computed over the periods, so a
    window partition holds at most one row per cutoff.
    """
    period_ends = sorted(set(cutoffs))
    event_time = null_if_missing(df, time_column)
    period = F.coalesce(
        *(F.when(event_time <= end, index) for index, end in enumerate(period_ends))
    )
    periods_df = (
        df.where(event_time <= period_ends[-1])
        .groupBy(key, period.alias("period"))
        .agg(
            F.count("*").alias("rows"),
            F.max(event_time).alias("last_time"),
            summarise(null_if_missing(df, amount_column)).alias("own"),
        )
    )

    period_window = Window.partitionBy(key).orderBy("period")
    preceding_window = period_window.rowsBetween(Window.unboundedPreceding, -1)
    running_window = period_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    count = F.col("own.count")
    total = F.col("own.sum")
    sum_of_squares_delta = F.col("own.spread") + between_group_sum_of_squares(
        F.sum(count).over(preceding_window),
        F.sum(total).over(preceding_window),
        count,
        total,
    )
    running_count = F.sum(count).over(running_window)
    # Forward-fill each period's statistics to every cutoff before the next non-empty period.
    num_cutoffs = F.lead("period", 1, len(period_ends)).over(period_window) - F.col(
        "period"
    )
    cumulative_df = periods_df.withColumn("added_spread", sum_of_squares_delta).select(
        key,
        F.slice(F.lit(period_ends), F.col("period") + 1, num_cutoffs).alias("cutoff"),
        F.sum("rows").over(running_window).alias("row_count"),
        "last_time",
        F.sum(total).over(running_window).alias("sum"),
        F.try_divide(F.sum(total).over(running_window), running_count).alias("mean"),
        F.sqrt(
            sample_variance(running_count, F.sum("added_spread").over(running_window))
        ).alias("std"),
    )
    return cumulative_df.withColumn("cutoff", F.explode("cutoff"))


def _summary_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name.endswith(_SUMMARY_SUFFIX)]
