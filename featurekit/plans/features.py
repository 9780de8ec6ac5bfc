"""Feature stage: join cleaned applications, ratios and history aggregates into one table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from featurekit.concurrency import map_concurrently
from featurekit.operators.columns import infer_column_roles
from featurekit.operators.joins import join_features
from featurekit.plans import history
from featurekit.plans.cleaning import CleanedTable, clean_table
from featurekit.plans.ratios import RATIO_INPUTS, with_ratios
from featurekit.plans.tables import (
    ALL_TABLES,
    APPLICANT_ID,
    BUREAU,
    BUREAU_MONTHS,
    CARDS,
    CREDIT_ID,
    LOAN_ID,
    PAYMENTS,
    POS_CASH,
    PREVIOUS,
    TARGET,
    TEST,
    TRAIN,
    load_table,
)

# Columns referenced by name in the feature definitions. All others are optional.
REQUIRED_COLUMNS = {
    TRAIN: (APPLICANT_ID, TARGET, *RATIO_INPUTS),
    TEST: (APPLICANT_ID, *RATIO_INPUTS),
    BUREAU: (APPLICANT_ID, CREDIT_ID, *history.BUREAU_SPEC),
    BUREAU_MONTHS: (CREDIT_ID, "months_balance"),
    PREVIOUS: (APPLICANT_ID, LOAN_ID, *history.PREVIOUS_SPEC),
    POS_CASH: (APPLICANT_ID, *history.POS_CASH_SPEC),
    PAYMENTS: (APPLICANT_ID, *history.PAYMENT_SPEC),
    CARDS: (APPLICANT_ID, LOAN_ID, "months_balance"),
}


def build_history_features(tables: Mapping[str, DataFrame]) -> list[DataFrame]:
    """Return the five history aggregates in feature table order, each with one row per applicant."""
    return [
        history.build_previous_application_features(tables[PREVIOUS]),
        history.build_pos_cash_features(tables[POS_CASH]),
        history.build_payment_features(tables[PAYMENTS]),
        history.build_card_features(tables[CARDS]),
        history.build_bureau_features(
            history.join_credit_month_features(tables[BUREAU], tables[BUREAU_MONTHS])
        ),
    ]


def assemble_feature_table(cleaned_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per train or test application, with NULL features for missing history."""
    applications = with_ratios(cleaned_tables[TRAIN].unionByName(cleaned_tables[TEST]))
    return join_features(
        applications, build_history_features(cleaned_tables), APPLICANT_ID
    )


def clean_tables(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = ALL_TABLES
) -> dict[str, CleanedTable]:
    """Clean raw tables without writing them, reading only the columns that features use."""

    def load_and_clean(table: str) -> CleanedTable:
        return clean_table(
            table, select_feature_inputs(table, load_table(spark, data_dir, table))
        )

    return dict(zip(tables, map_concurrently(spark, load_and_clean, tables)))


def load_cleaned(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = ALL_TABLES
) -> dict[str, DataFrame]:
    """Return the DataFrames from ``clean_tables``, keyed by table name."""
    return {
        table: cleaned.rows
        for table, cleaned in clean_tables(spark, data_dir, tables).items()
    }


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide table of applications, ratios and history aggregates from cleaned inputs.

    ``label`` is the target, or -23 for an application to be scored.
    """
    return assemble_feature_table(load_cleaned(spark, data_dir))


def select_feature_inputs(table: str, raw_df: DataFrame) -> DataFrame:
    """Select the columns needed to build a table's features."""
    if table in (TRAIN, TEST, CARDS):
        return raw_df
    categorical_columns = (
        infer_column_roles(raw_df).categorical if table == PREVIOUS else []
    )
    return raw_df.select(*REQUIRED_COLUMNS[table], *categorical_columns)
