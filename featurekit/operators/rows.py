"""Operators to union, split and select rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurekit.functions.missing import null_if_missing


def nullify_missing(df: DataFrame) -> DataFrame:
    """Replace NaN and empty strings with NULL in every column."""
    return df.select(*(null_if_missing(df, name) for name in df.columns)).toDF(
        *df.columns
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicate rows."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_source(dfs: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Union DataFrames, prepending a ``source_col`` column with each row's source name."""
    return union_all(
        df.select(F.lit(name).alias(source_col), "*") for name, df in dfs.items()
    )


def split_on_label(
    df: DataFrame, label_col: str, sentinel: int
) -> tuple[DataFrame, DataFrame]:
    """Split into labelled rows and unlabelled rows, whose label equals ``sentinel``.

    The label column is dropped from the unlabelled rows. Rows with a NULL label are excluded from
    both: they can't be used for training and weren't submitted for scoring.
    """
    is_unlabelled = F.col(label_col) == sentinel
    return df.where(~is_unlabelled), df.where(is_unlabelled).drop(label_col)


def get_latest_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the latest row per key by ``order_by``, with the key's row count as ``versions``.

    Using an aggregation supports streaming and pre-aggregates hot keys before the shuffle.
    """
    value_cols = [name for name in df.columns if name != key]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_by))
    return (
        df.groupBy(key)
        .agg(latest.alias("latest"), F.count("*").alias("versions"))
        .select(key, "latest.*", "versions")
    )


def get_first_n_rows(df: DataFrame, key: str, count: int) -> DataFrame:
    """Return the ``count`` rows with the smallest keys, with a 1-based ``position`` column."""
    row = F.struct(key, *(name for name in df.columns if name != key))
    return (
        df.orderBy(key)
        .limit(count)
        .agg(F.sort_array(F.collect_list(row)).alias("rows"))
        .select(F.posexplode("rows").alias("offset", "row"))
        .select((F.col("offset") + 1).alias("position"), "row.*")
    )
