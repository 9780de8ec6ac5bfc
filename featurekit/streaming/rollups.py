"""Incrementally update history features and feed statistics as rows arrive.

Running aggregates live in Spark's state store and use the same definitions as the batch jobs.
Each micro-batch is partially aggregated before the shuffle, and only updated keys are written.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from featurekit.operators.joins import find_hot_keys, lookup_join
from featurekit.operators.profile import profile_missing_by_group
from featurekit.plans.features import select_feature_inputs
from featurekit.plans.history import (
    build_bureau_features,
    build_credit_month_features,
    build_payment_features,
)
from featurekit.plans.tables import (
    APPLICANT_ID,
    BUREAU,
    CREDIT_ID,
    get_id_and_label_columns,
)
from featurekit.sources.buckets import BucketedTable
from featurekit.sources.keyed_table import KeyedTable
from featurekit.streaming.runner import RunOptions, start, make_upsert_writer


def get_features_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return a rollup stream's output table, with one row per applicant."""
    return KeyedTable(spark, f"{folder}/features", [APPLICANT_ID])


def get_profile_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the profile stream's output table, with one row per month and column."""
    return KeyedTable(spark, f"{folder}/profile", ["months_balance", "column_name"])


def start_payment_rollup(
    payments: DataFrame, folder: str, options: RunOptions = RunOptions()
) -> list[StreamingQuery]:
    """Incrementally update each applicant's 29 payment features."""
    write_batch = make_upsert_writer(get_features_table(payments.sparkSession, folder))
    return [
        start(
            build_payment_features(payments),
            write_batch,
            f"{folder}/checkpoint",
            options,
        )
    ]


def start_bureau_rollup(
    balances: DataFrame,
    bureau: DataFrame,
    folder: str,
    options: RunOptions = RunOptions(),
) -> list[StreamingQuery]:
    """Update the 21 bureau credit features as monthly balances arrive; ``bureau`` is static.

    The stream maintains per-credit statistics. A mean of means cannot be updated from new balances
    alone, so each batch recomputes the applicants with an updated credit from the stored statistics
    of all their credits. No balance is read twice. The first batch scans ``bureau`` once, both for
    its own rollup and to write it in buckets, one per state partition. Later batches read only the
    buckets that contain their keys.
    """
    spark = balances.sparkSession
    credit_stats = build_credit_month_features(balances)
    bureau_inputs = select_feature_inputs(BUREAU, bureau)
    owners_table = BucketedTable(bureau.sparkSession, f"{folder}/owners", CREDIT_ID)
    bureau_table = BucketedTable(bureau.sparkSession, f"{folder}/bureau", APPLICANT_ID)
    stats_table = BucketedTable(spark, f"{folder}/credits", CREDIT_ID)

    def create_table(table: BucketedTable, df: DataFrame) -> None:
        BucketedTable.create(df, table.folder, table.key, options.state_partitions)

    def upsert_features(
        credits_df: DataFrame, stats_df: DataFrame, batch_id: int
    ) -> None:
        joined_df = lookup_join(
            credits_df,
            stats_df,
            CREDIT_ID,
            "inner",
            find_hot_keys(credits_df, CREDIT_ID),
        )
        features_table.upsert(build_bureau_features(joined_df), f"batch-{batch_id}")

    def write_first_batch(updates: DataFrame) -> None:
        """Run the initial load. No other credit has balances yet, so no lookups are needed."""
        source_df = bureau_table.read() if bureau_table.is_stored() else bureau_inputs
        with _cached(source_df, StorageLevel.DISK_ONLY):
            create_table(bureau_table, source_df)
            create_table(
                owners_table, source_df.select(CREDIT_ID, APPLICANT_ID).distinct()
            )
            upsert_features(source_df.dropna(subset=APPLICANT_ID), updates, 0)

    def write_batch(updates: DataFrame, batch_id: int) -> None:
        with _cached(updates):
            latest_stats = stats_table.at_version(batch_id).upsert(updates)
            if batch_id == 0:
                write_first_batch(updates)
                return
            with _cached(
                owners_table.matching(updates).select(APPLICANT_ID).distinct()
            ) as applicants:
                with _cached(bureau_table.matching(applicants)) as credits_df:
                    upsert_features(
                        credits_df,
                        latest_stats.matching(credits_df.select(CREDIT_ID).distinct()),
                        batch_id,
                    )

    create_table(stats_table, spark.createDataFrame([], credit_stats.schema).limit(0))
    features_table = get_features_table(spark, folder)
    return [start(credit_stats, write_batch, f"{folder}/checkpoint", options)]


def start_card_profile(
    cards: DataFrame, folder: str, options: RunOptions = RunOptions()
) -> list[StreamingQuery]:
    """Track missing-value counts and means per month and column to detect a broken feed."""
    columns = cards.drop("months_balance", *get_id_and_label_columns(cards)).columns
    profile = profile_missing_by_group(cards, "months_balance", columns)
    write_batch = make_upsert_writer(get_profile_table(cards.sparkSession, folder))
    return [start(profile, write_batch, f"{folder}/checkpoint", options)]


@contextmanager
def _cached(
    df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    try:
        yield df.persist(level)
    finally:
        df.unpersist()
