"""Approximate statistics from fixed-size sketches, in one scan and without shuffling input rows."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurekit.functions.missing import null_if_missing
from featurekit.operators.reshape import aggregate_per_column

# Merge sketches in groups of this size, so no task receives one from every input partition.
_MERGE_FAN_IN = 512

# Gives a rank error of 0.0002 at 99% confidence, five times tighter than the documented 0.001.
_QUANTILE_SKETCH_SIZE = 16_384

# 2**14 registers give a relative standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14

_Aggregate = Callable[[Column], Column]


def estimate_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Return the exact ``present_count`` and approximate ``quantiles`` per ``column_name``.

    Each probability yields a value from the column with a rank error of at most 0.001, and
    probability 1 yields the exact maximum. All quantiles are NULL for a column with no values.
    """

    def build_sketch(value: Column) -> Column:
        kll_sketch = F.kll_sketch_agg_double(value, _QUANTILE_SKETCH_SIZE)
        return F.struct(kll_sketch.alias("ranks"), F.max(value).alias("max"))

    def merge_sketches(sketch: Column) -> Column:
        kll_sketch = F.kll_merge_agg_double(sketch["ranks"], _QUANTILE_SKETCH_SIZE)
        return F.struct(kll_sketch.alias("ranks"), F.max(sketch["max"]).alias("max"))

    values = {name: null_if_missing(df, name).cast("double") for name in columns}
    probs = F.lit([float(p) for p in probabilities])
    estimates = F.when(
        F.col("present_count") > 0,
        F.kll_sketch_get_quantile_double("sketch.ranks", probs),
    ).otherwise(F.array())
    quantiles = F.zip_with(
        probs,
        estimates,
        lambda p, value: F.when(p < 1, value).otherwise(F.col("sketch.max")),
    )
    return _build_column_sketches(df, values, build_sketch, merge_sketches).select(
        "column_name", "present_count", quantiles.alias("quantiles")
    )


def estimate_distinct(df: DataFrame) -> DataFrame:
    """Return each column's exact ``present_count`` and a ``distinct_estimate`` within 5%."""
    values = {name: null_if_missing(df, name) for name in df.columns}
    hashes = {
        name: F.when(F.isnotnull(value), F.xxhash64(value))
        for name, value in values.items()
    }
    sketches = _build_column_sketches(
        df,
        hashes,
        lambda value: F.hll_sketch_agg(value, _DISTINCT_SKETCH_BITS),
        F.hll_union_agg,
    )
    estimate = F.least(F.hll_sketch_estimate("sketch"), F.col("present_count"))
    return sketches.select(
        "column_name", "present_count", estimate.alias("distinct_estimate")
    )


def estimate_heavy_hitters(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Return the most frequent keys with their ``rows_estimate`` and the exact ``table_rows``.

    The estimation error is less than ``min_share`` / 4 of the total row count. Every key above
    ``min_share`` is therefore reported and none below half of it, giving at most
    2 / ``min_share`` rows. Rows with a NULL key are not counted.
    """
    max_tracked = F.lit(math.ceil(32 / min_share))
    top_k = F.lit(math.ceil(2 / min_share))
    partial_sketches = _build_partial_sketches(
        df.where(F.isnotnull(key)),
        {"key": F.col(key)},
        lambda value: F.call_function("approx_top_k_accumulate", value, max_tracked),
    )
    merged = F.call_function("approx_top_k_combine", F.col("key_sketch"), max_tracked)
    top_keys = F.call_function("approx_top_k_estimate", merged, top_k)
    # Group by a constant: otherwise an empty task would combine zero sketches, which fails.
    return (
        partial_sketches.groupBy(F.lit("all"))
        .agg(top_keys.alias("top"), F.sum("key_count").alias("table_rows"))
        .select(F.inline("top").alias(key, "rows_estimate"), "table_rows")
        .where(F.col("rows_estimate") > 0.75 * min_share * F.col("table_rows"))
    )


def _build_column_sketches(
    df: DataFrame, values: Mapping[str, Column], build: _Aggregate, merge: _Aggregate
) -> DataFrame:
    """Return the ``present_count`` and merged ``sketch`` per ``column_name``."""
    return aggregate_per_column(
        _build_partial_sketches(df, values, build),
        list(values),
        lambda name: {
            "present_count": F.zeroifnull(F.sum(f"{name}_count")),
            "sketch": merge(F.col(f"{name}_sketch")),
        },
    )


def _build_partial_sketches(
    df: DataFrame, values: Mapping[str, Column], build: _Aggregate
) -> DataFrame:
    """Compute each column's ``<name>_count`` and ``<name>_sketch`` per group of partitions."""
    merge_group = F.floor(F.spark_partition_id() / _MERGE_FAN_IN)
    return (
        df.select(merge_group, *values.values())
        .toDF("_merge_group", *values)
        .groupBy("_merge_group")
        .agg(
            *(F.count(name).alias(f"{name}_count") for name in values),
            *(build(F.col(name)).alias(f"{name}_sketch") for name in values),
        )
    )
