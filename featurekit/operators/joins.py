"""Joins between parent and child tables that handle skewed keys."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurekit.operators.reshape import named
from featurekit.operators.sketches import estimate_heavy_hitters

# One partition's share out of 30,000, the resolution limit of Spark's largest sketch.
_MIN_HOT_KEY_SHARE = 1 / 30_000


def join_features(
    parent_df: DataFrame, feature_dfs: Iterable[DataFrame], key: str, how: str = "left"
) -> DataFrame:
    """Join feature tables with one row per key to the parent; ``left`` preserves its exact rows.

    Rollups grow with the parent, so none is broadcast. Their aggregation already partitions them
    by ``key``, so the whole chain of joins shuffles only the parent, once.
    """
    return reduce(
        lambda joined_df, feature_df: joined_df.join(feature_df, key, how),
        feature_dfs,
        parent_df,
    )


def join_stored(batch_df: DataFrame, stored_df: DataFrame, key: str) -> DataFrame:
    """Left-join an incoming batch to a stored table; both must have one row per key.

    A left join cannot broadcast its left side, so it would shuffle the whole stored table for
    every batch. The stored table is therefore prefiltered with a semi-join on the batch's keys,
    which Spark broadcasts if they are under the broadcast threshold. Otherwise, both joins share
    one shuffle of the stored table.
    """
    return batch_df.join(
        stored_df.join(batch_df.select(key), key, "left_semi"), key, "left"
    )


def find_hot_keys(df: DataFrame, key: str) -> list[Any]:
    """Estimate which keys would each fill a shuffle partition, in one scan of the key column."""
    min_share = max(1 / _shuffle_partitions(df), _MIN_HOT_KEY_SHARE)
    return [row[key] for row in estimate_heavy_hitters(df, key, min_share).collect()]


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str, hot_keys: Sequence[Any]
) -> DataFrame:
    """Run an ``inner``, ``left`` or ``left_semi`` join to a lookup table with one row per key.

    Rows with ``hot_keys`` are salted across all partitions, and their lookup rows are replicated
    for each salt. Adaptive query execution cannot split a skewed join whose other side is an
    aggregate, as a lookup table usually is.
    """
    if not hot_keys:
        return df.join(lookup_df, key, how)
    num_salts = _shuffle_partitions(df)
    is_hot = F.col(key).isin(list(hot_keys))
    # Salting by input partition ID spreads exact duplicates and, unlike a random salt, is retry-safe.
    salt = F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(0)
    lookup_salts = F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    return (
        df.withColumn("_salt", salt)
        .join(
            lookup_df.withColumn("_salt", F.explode(lookup_salts)), [key, "_salt"], how
        )
        .drop("_salt")
    )


def with_group_totals(
    df: DataFrame,
    group_by: Sequence[str],
    agg_exprs: Mapping[str, Column],
    is_hot: Column,
) -> DataFrame:
    """Add group aggregates to each row without putting a hot group in one window partition.

    Regular groups use a window. Groups matching ``is_hot`` are aggregated separately and their
    totals are broadcast, so their rows stay distributed. The number of hot groups must be bounded.
    """
    hot_totals_df = (
        df.where(is_hot)
        .groupBy(*group_by)
        .agg(F.struct(*named(agg_exprs)).alias("_hot"))
    )
    window = Window.partitionBy(*group_by, F.when(is_hot, F.xxhash64(*df.columns)))
    total_exprs = {
        name: F.when(is_hot, F.col("_hot")[name]).otherwise(agg_expr.over(window))
        for name, agg_expr in agg_exprs.items()
    }
    return (
        df.join(F.broadcast(hot_totals_df), list(group_by), "left")
        .withColumns(total_exprs)
        .drop("_hot")
    )


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
