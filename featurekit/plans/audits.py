"""Audits for duplicate keys, orphan rows and key skew that rollups and joins would hide."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekit.operators.audit import (
    count_duplicate_keys,
    count_rows_per_key,
    count_unmatched_rows,
)
from featurekit.operators.joins import find_hot_keys, lookup_join
from featurekit.operators.rows import union_all
from featurekit.operators.sketches import estimate_heavy_hitters
from featurekit.plans.tables import (
    APPLICANT_ID,
    APPLICATIONS,
    BUREAU,
    BUREAU_MONTHS,
    CARDS,
    CREDIT_ID,
    HISTORY_TABLES,
    LOAN_ID,
    PAYMENTS,
    POS_CASH,
    PREVIOUS,
    load_tables,
    build_per_table_report,
)

# The columns expected to uniquely identify a row in each history table.
NATURAL_KEYS = {
    BUREAU: (CREDIT_ID,),
    BUREAU_MONTHS: (CREDIT_ID, "months_balance"),
    PREVIOUS: (LOAN_ID,),
    POS_CASH: (LOAN_ID, "months_balance"),
    PAYMENTS: (LOAN_ID, "num_instalment_version", "num_instalment_number"),
    CARDS: (LOAN_ID, "months_balance"),
}

# Feature prefixes for the history tables that have an applicant id column.
HISTORY_TABLE_PREFIXES = {
    PREVIOUS: "prev",
    POS_CASH: "pos",
    PAYMENTS: "inst",
    CARDS: "card",
    BUREAU: "bureau",
}

# Name for the union of both application tables.
_APPLICANTS = "applications"

# (table, referenced table) pairs for each join key.
FOREIGN_KEYS = {
    APPLICANT_ID: [(table, _APPLICANTS) for table in HISTORY_TABLE_PREFIXES],
    LOAN_ID: [(table, PREVIOUS) for table in (POS_CASH, PAYMENTS, CARDS)],
    CREDIT_ID: [(BUREAU_MONTHS, BUREAU), (BUREAU, BUREAU_MONTHS)],
}

HEAVY_HITTER_SHARE = 0.01


def repeated_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows and conflicting records per history table; rollups include them all."""
    return build_per_table_report(
        spark,
        data_dir,
        lambda table, df: count_duplicate_keys(df, NATURAL_KEYS[table]),
        HISTORY_TABLES,
    )


def join_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and ids that an inner join on each foreign key would silently drop."""
    tables = _load_with_applicants(spark, data_dir)
    return union_all(
        count_unmatched_rows(tables, key, pairs) for key, pairs in FOREIGN_KEYS.items()
    )


def history_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each applicant's rows per history table, to find thin files and very large accounts.

    ``sources`` counts the history tables that reference the applicant directly. ``balance_rows``
    counts the monthly records of their bureau credits, after deduplicating the credits.
    """
    tables = _load_with_applicants(spark, data_dir)
    history = {
        f"{prefix}_rows": tables[table]
        for table, prefix in HISTORY_TABLE_PREFIXES.items()
    }
    credits = tables[BUREAU].select(APPLICANT_ID, CREDIT_ID)
    per_credit = tables[BUREAU_MONTHS].groupBy(CREDIT_ID).count()
    balance_counts = (
        lookup_join(
            credits, per_credit, CREDIT_ID, "inner", find_hot_keys(credits, CREDIT_ID)
        )
        .distinct()
        .groupBy(APPLICANT_ID)
        .agg(F.sum("count").alias("balance_rows"))
    )
    return (
        count_rows_per_key({_APPLICANTS: tables[_APPLICANTS], **history}, APPLICANT_ID)
        .where(F.col(_APPLICANTS) > 0)
        .join(balance_counts, APPLICANT_ID, "left")
        .select(
            APPLICANT_ID,
            *history,
            F.zeroifnull("balance_rows").alias("balance_rows"),
            sum((F.col(count_col) > 0).cast("int") for count_col in history).alias(
                "sources"
            ),
        )
    )


def approx_heavy_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find applicants with about 1% or more of a history table's rows, who skew its means."""
    return build_per_table_report(
        spark,
        data_dir,
        lambda _, df: estimate_heavy_hitters(df, APPLICANT_ID, HEAVY_HITTER_SHARE),
        list(HISTORY_TABLE_PREFIXES),
    )


def _load_with_applicants(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    tables = load_tables(spark, data_dir)
    applicants = union_all(tables[table].select(APPLICANT_ID) for table in APPLICATIONS)
    return tables | {_APPLICANTS: applicants}
