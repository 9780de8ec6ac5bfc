"""Names, keys, declared schemas and loaders for the lender's source tables.

::

    application_train, application_test      one row per applicant
     |- previous_application                 one row per previous loan
     |   |- pos_cash_balance                 by loan and month
     |   |- credit_card_balance              by card and month
     |   `- installments_payments            one row per payment
     `- bureau                               credits with other lenders
         `- bureau_balance                   by credit and month
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from featurekit.concurrency import map_concurrently
from featurekit.models.boosting import LABEL
from featurekit.operators.rows import union_with_source
from featurekit.sources.csv import read_csv
from featurekit.sources.files import exists, list_names

APPLICANT_ID = "sk_id_curr"
LOAN_ID = "sk_id_prev"
CREDIT_ID = "sk_id_bureau"
TARGET = "target"

# Sentinel label for applications to be scored.
UNLABELLED = -23

TRAIN, TEST = APPLICATIONS = ("application_train", "application_test")
BUREAU = "bureau"
BUREAU_MONTHS = "bureau_balance"
PREVIOUS = "previous_application"
POS_CASH = "pos_cash_balance"
PAYMENTS = "installments_payments"
CARDS = "credit_card_balance"
HISTORY_TABLES = (BUREAU, BUREAU_MONTHS, PREVIOUS, POS_CASH, PAYMENTS, CARDS)
ALL_TABLES = (*APPLICATIONS, *HISTORY_TABLES)

# Additional applications arrive as CSV files, stored with one row per raw line.
RAW_APPLICATION_LINES = "application_csv"


def _parse_column_types(ddl: str) -> dict[str, str]:
    return dict(column.split() for column in ddl.split(","))


_APPLICATION_FIELDS = """
    name_contract_type string, flag_own_car string, cnt_children int, amt_income_total double,
    amt_credit double, amt_annuity double, amt_goods_price double, name_income_type string,
    name_education_type string, name_family_status string, occupation_type string,
    organization_type string, days_birth int, days_employed int, own_car_age double,
    days_last_phone_change double, region_rating int, cnt_enquiries int, ext_source_1 double,
    ext_source_2 double, ext_source_3 double, livingarea_avg double, livingarea_mode double,
    livingarea_medi double, wallsmaterial_mode string, flag_medical_cover int
"""

# Declared column types. Types of any additional CSV columns are inferred.
COLUMN_TYPES = {
    TRAIN: _parse_column_types(f"sk_id_curr bigint, target int, {_APPLICATION_FIELDS}"),
    TEST: _parse_column_types(f"sk_id_curr bigint, {_APPLICATION_FIELDS}"),
    BUREAU: _parse_column_types("""
        sk_id_bureau bigint, sk_id_curr bigint, credit_active string, credit_type string,
        days_credit int, credit_day_overdue int, days_credit_enddate double,
        amt_credit_max_overdue double, cnt_credit_prolong int, amt_credit_sum double,
        amt_credit_sum_debt double, amt_credit_sum_limit double, amt_credit_sum_overdue double,
        days_credit_update int, amt_annuity double
    """),
    BUREAU_MONTHS: _parse_column_types(
        "sk_id_bureau bigint, months_balance int, balance_status string"
    ),
    PREVIOUS: _parse_column_types("""
        sk_id_prev bigint, sk_id_curr bigint, name_contract_type string, amt_annuity double,
        amt_application double, amt_credit double, amt_down_payment double, amt_goods_price double,
        hour_appr_process_start int, rate_down_payment double, name_contract_status string,
        days_decision int, code_reject_reason string, name_goods_category string,
        channel_type string, cnt_payment double
    """),
    POS_CASH: _parse_column_types("""
        sk_id_prev bigint, sk_id_curr bigint, months_balance int, cnt_instalment double,
        cnt_instalment_future double, name_contract_status string, sk_dpd int, sk_dpd_def int
    """),
    PAYMENTS: _parse_column_types("""
        sk_id_prev bigint, sk_id_curr bigint, num_instalment_version double,
        num_instalment_number int, days_instalment double, days_entry_payment double,
        amt_instalment double, amt_payment double
    """),
    CARDS: _parse_column_types("""
        sk_id_prev bigint, sk_id_curr bigint, months_balance int, amt_balance double,
        amt_credit_limit_actual int, amt_drawings_current double, amt_payment_current double,
        cnt_drawings_current int, name_contract_status string, sk_dpd int, sk_dpd_def int
    """),
    RAW_APPLICATION_LINES: _parse_column_types("""
        line_id bigint, file_name string, line_no int, received_at timestamp_ntz, line_text string
    """),
}


def get_id_and_label_columns(df: DataFrame) -> list[str]:
    """Return the ID and label columns, which are never imputed or used as features."""
    return [
        name
        for name in df.columns
        if name.startswith("sk_id_") or name in (TARGET, LABEL)
    ]


def find_csv(spark: SparkSession, folder: str, table: str) -> str:
    """Return the path of the ``<table>.csv`` file or directory, matched case-insensitively."""
    if exists(spark, f"{folder}/{table}.csv"):
        return f"{folder}/{table}.csv"
    for name in list_names(spark, folder):
        if name.lower() == f"{table}.csv":
            return f"{folder}/{name}"
    raise FileNotFoundError(f"{folder} holds no {table}.csv")


def has_table(spark: SparkSession, folder: str, table: str) -> bool:
    """Return whether the table exists in ``folder`` as Parquet or CSV."""
    return exists(spark, f"{folder}/{table}.parquet") or _has_csv(spark, folder, table)


def load_csv(
    spark: SparkSession,
    folder: str,
    table: str,
    known_types: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read ``<table>.csv``, casting booleans to integers so they are cleaned as numeric columns.

    Undeclared column types are inferred across both application files to keep them consistent.
    If ``known_types`` from a previous run is provided, the other file is not read.
    """
    sibling_tables = (
        set(APPLICATIONS) - {table}
        if table in APPLICATIONS and known_types is None
        else ()
    )
    sibling_paths = [
        find_csv(spark, folder, name)
        for name in sibling_tables
        if _has_csv(spark, folder, name)
    ]
    column_types = COLUMN_TYPES[table] | dict(known_types or {})
    return _cast_booleans_to_int(
        read_csv(spark, find_csv(spark, folder, table), column_types, sibling_paths)
    )


def load_table(
    spark: SparkSession,
    folder: str,
    table: str,
    known_types: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read ``<table>.parquet`` from ``folder``, falling back to ``<table>.csv``."""
    if exists(spark, f"{folder}/{table}.parquet"):
        return _cast_booleans_to_int(spark.read.parquet(f"{folder}/{table}.parquet"))
    return load_csv(spark, folder, table, known_types)


def load_tables(
    spark: SparkSession,
    folder: str,
    tables: Sequence[str] = ALL_TABLES,
    then: Callable[[str, DataFrame], DataFrame] = lambda table, df: df,
) -> dict[str, DataFrame]:
    """Load tables concurrently and apply ``then(table, df)`` to each."""

    def load_and_transform(table: str) -> DataFrame:
        return then(table, load_table(spark, folder, table))

    return dict(zip(tables, map_concurrently(spark, load_and_transform, tables)))


def build_per_table_report(
    spark: SparkSession,
    folder: str,
    report_fn: Callable[[str, DataFrame], DataFrame],
    tables: Sequence[str] = ALL_TABLES,
) -> DataFrame:
    """Apply ``report_fn`` to each table and union the results, adding a ``table_name`` column."""
    return union_with_source(
        load_tables(spark, folder, tables, report_fn), "table_name"
    )


def _has_csv(spark: SparkSession, folder: str, table: str) -> bool:
    return f"{table}.csv" in map(str.lower, list_names(spark, folder))


def _cast_booleans_to_int(df: DataFrame) -> DataFrame:
    cast_exprs = {
        name: df[name].cast("int")
        for name, type_name in df.dtypes
        if type_name == "boolean"
    }
    return df.withColumns(cast_exprs) if cast_exprs else df
