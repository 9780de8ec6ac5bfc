"""Exact ranks, running totals and quantiles for groups that are too large for one task.

A window over a whole column sends all of it to one task. Instead, rows are range-partitioned into
ordered slices, each slice is totalled, and the window runs within each slice, offset by the total
of the preceding slices. Groups are expected to be few and large, such as one per column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurekit.operators.reshape import named, unpivot_numeric
from featurekit.sources.scratch import materialize

Order = Sequence[Column | str]


def with_running_totals(
    df: DataFrame, group_by: Sequence[str], order_by: Order, measures: Sequence[str]
) -> DataFrame:
    """Add each measure's cumulative sum ``running_<measure>`` and group total ``total_<measure>``.

    ``order_by`` must be unique within a group, so pre-aggregate duplicate values into counts; this
    also stops a frequent value from skewing one slice. Group keys and measures must not be NULL.
    """
    weights = {name: F.col(name) for name in measures}
    return _accumulate(
        _assign_slices(df, group_by, order_by, weights), group_by, order_by, weights
    )


def with_row_numbers(
    df: DataFrame, group_by: Sequence[str], order_by: Order
) -> DataFrame:
    """Add each row's 1-based ``position`` in its group, and the group size as ``total_rows``."""
    weights = {"rows": F.lit(1)}
    numbered_df = _accumulate(
        _assign_slices(df, group_by, order_by, weights), group_by, order_by, weights
    )
    return numbered_df.withColumnRenamed("running_rows", "position")


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], num_bins: int
) -> dict[str, list[float]]:
    """Return each column's exact quantile cut points, or an empty list if it has no values.

    Cut point i, from 1 to ``num_bins`` - 1, is at position ceil(i * n / num_bins) of the n sorted
    non-missing values. Slices without a cut point are pruned before the window's shuffle and sort.
    """
    group_by = ["column_name"]
    order_by = ["value"]
    weights = {"count": F.col("count")}

    def count_cuts_up_to(position: Column) -> Column:
        return F.call_function("div", position * num_bins, F.col("total_count"))

    counts_df = unpivot_numeric(df, columns).groupBy("column_name", "value").count()
    sliced_df = _assign_slices(counts_df, group_by, order_by, weights).where(
        count_cuts_up_to(F.col("_before_count"))
        < count_cuts_up_to(F.col("_through_count"))
    )
    first_cut = count_cuts_up_to(F.col("running_count") - F.col("count")) + 1
    last_cut = count_cuts_up_to(F.col("running_count"))
    cuts_df = (
        _accumulate(sliced_df, group_by, order_by, weights)
        .where(first_cut <= last_cut)
        .select(
            "column_name",
            F.explode(F.sequence(first_cut, last_cut)).alias("cut"),
            "value",
        )
        .where(F.col("cut") < num_bins)
    )
    quantiles: dict[str, list[float]] = {name: [] for name in columns}
    for name, _, value in sorted(cuts_df.collect()):
        quantiles[name].append(value)
    return quantiles


def _assign_slices(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    weights: Mapping[str, Column],
) -> DataFrame:
    """Add each row's slice ID and its group's weight sums before it, through it and in total."""
    # Range bounds are sampled, so materialize the slices to keep them consistent across both reads.
    sliced_df = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*group_by)
    offsets = {}
    for name in weights:
        running_total = F.sum(name).over(group_window.orderBy("_slice"))
        offsets[f"_before_{name}"] = running_total - F.col(name)
        offsets[f"_through_{name}"] = running_total
        offsets[f"total_{name}"] = F.sum(name).over(group_window)
    offsets_df = (
        sliced_df.groupBy(*group_by, "_slice")
        .agg(*(F.sum(weight).alias(name) for name, weight in weights.items()))
        .select(*group_by, "_slice", *named(offsets))
    )
    # Safe to broadcast: each range bound splits at most one group, so there are fewer slices than
    # partitions plus groups.
    return sliced_df.join(F.broadcast(offsets_df), [*group_by, "_slice"])


def _accumulate(
    sliced_df: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    weights: Mapping[str, Column],
) -> DataFrame:
    running_window = (
        Window.partitionBy(*group_by, "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        f"running_{name}": F.col(f"_before_{name}") + F.sum(weight).over(running_window)
        for name, weight in weights.items()
    }
    temp_columns = (
        f"_{bound}_{name}" for bound in ("before", "through") for name in weights
    )
    return sliced_df.withColumns(running_totals).drop("_slice", *temp_columns)
