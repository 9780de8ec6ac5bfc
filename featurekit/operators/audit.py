"""Count duplicate and unmatched keys using only aggregations, without joining raw rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurekit.operators.rows import union_all


def count_duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return a one-row summary of total rows, distinct rows, keys, and keys with conflicting rows."""
    key_counts_df = (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("_copies"))
        .groupBy(*key_cols)
        .agg(F.sum("_copies").alias("_rows"), F.count("*").alias("_variants"))
    )
    return key_counts_df.agg(
        F.zeroifnull(F.sum("_rows")).alias("row_count"),
        F.zeroifnull(F.sum("_variants")).alias("distinct_rows"),
        F.count("*").alias("distinct_keys"),
        F.count_if(F.col("_variants") > 1).alias("conflicting_keys"),
        F.zeroifnull(F.max("_rows")).alias("max_rows_per_key"),
    )


def count_rows_per_key(tables: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Return one row per key found in any table, with a row count column for each table."""
    source = F.col("_source")
    keys_df = union_all(
        df.select(key, F.lit(index).alias("_source"))
        for index, df in enumerate(tables.values())
    )
    return keys_df.groupBy(key).agg(
        *(F.count_if(source == index).alias(name) for index, name in enumerate(tables))
    )


def count_unmatched_rows(
    tables: Mapping[str, DataFrame], key: str, table_pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """For each table pair, count the left table's rows and its rows and keys unmatched on the right.

    All pairs share a single shuffle of per-key counts.
    """

    def build_unmatched_stats(left_table: str, right_table: str) -> Column:
        row_count = F.col(left_table)
        is_unmatched = (row_count > 0) & (F.col(right_table) == 0)
        return F.struct(
            F.lit(left_table).alias("table_name"),
            F.lit(right_table).alias("other_table"),
            F.zeroifnull(F.sum(row_count)).alias("row_count"),
            F.zeroifnull(F.sum(F.when(is_unmatched, row_count))).alias(
                "unmatched_rows"
            ),
            F.count_if(is_unmatched).alias("unmatched_ids"),
        )

    referenced_tables = {name: tables[name] for pair in table_pairs for name in pair}
    return (
        count_rows_per_key(referenced_tables, key)
        .agg(
            F.array(*(build_unmatched_stats(*pair) for pair in table_pairs)).alias(
                "links"
            )
        )
        .select(F.inline("links"))
    )
