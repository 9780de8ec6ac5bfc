"""History features: aggregate each history table to one row per applicant.

Duplicate rows are counted, missing values are ignored, and an aggregate over no values is NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekit.functions.aggregates import Aggregate
from featurekit.operators.columns import infer_column_roles
from featurekit.operators.joins import find_hot_keys, lookup_join
from featurekit.operators.rollup import (
    get_first_row_per_key,
    rollup,
    build_numeric_spec,
)
from featurekit.plans.tables import (
    APPLICANT_ID,
    BUREAU,
    BUREAU_MONTHS,
    CARDS,
    CREDIT_ID,
    LOAN_ID,
    PAYMENTS,
    POS_CASH,
    PREVIOUS,
    get_id_and_label_columns,
    load_table,
)

# Aggregations to compute for each history column.
PREVIOUS_SPEC = {
    "amt_annuity": ("max", "mean"),
    "amt_application": ("max", "mean"),
    "amt_credit": ("max", "mean"),
    "amt_down_payment": ("max", "mean"),
    "amt_goods_price": ("max", "mean"),
    "hour_appr_process_start": ("max", "mean"),
    "rate_down_payment": ("max", "mean"),
    "days_decision": ("max", "mean"),
    "cnt_payment": ("mean", "sum"),
}
POS_CASH_SPEC = {
    "months_balance": ("max", "mean"),
    "sk_dpd": ("max", "mean"),
    "sk_dpd_def": ("max", "mean"),
}
PAYMENT_SPEC = {
    "num_instalment_version": ("max", "mean", "sum", "min", "std"),
    "num_instalment_number": ("max", "mean", "var", "min", "std"),
    "days_instalment": ("max", "mean", "var", "min", "std"),
    "amt_instalment": ("max", "mean", "sum", "min", "std"),
    "amt_payment": ("min", "max", "mean", "sum", "std"),
    "days_entry_payment": ("max", "mean", "sum", "std"),
}
BUREAU_SPEC = {
    "days_credit": ("mean", "var"),
    "days_credit_enddate": ("mean",),
    "days_credit_update": ("mean",),
    "credit_day_overdue": ("mean",),
    "amt_credit_max_overdue": ("mean",),
    "amt_credit_sum": ("mean", "sum"),
    "amt_credit_sum_debt": ("mean", "sum"),
    "amt_credit_sum_overdue": ("mean",),
    "amt_credit_sum_limit": ("mean", "sum"),
    "amt_annuity": ("max", "mean"),
    "cnt_credit_prolong": ("sum",),
}

# Computed for every numerical credit card column and for each bureau credit's months_balance.
SUMMARY_STATISTICS = ("min", "max", "mean", "var", "sum")

# Maps each per-credit months_balance statistic to its applicant-level aggregation.
_CROSS_CREDIT_AGGREGATES = {
    "min": "min",
    "max": "max",
    "mean": "mean",
    "sum": "sum",
    "var": "mean",
}


def build_previous_application_features(previous_applications: DataFrame) -> DataFrame:
    """Compute 18 previous application aggregates, plus categoricals from the lowest loan ID."""
    return rollup(
        previous_applications,
        [APPLICANT_ID],
        PREVIOUS_SPEC,
        "prev",
        first_text_by=[LOAN_ID],
    )


def build_pos_cash_features(snapshots: DataFrame) -> DataFrame:
    """Compute six POS/cash loan recency and delinquency aggregates, weighting snapshots equally."""
    return rollup(snapshots, [APPLICANT_ID], POS_CASH_SPEC, "pos")


def build_payment_features(payments: DataFrame) -> DataFrame:
    """Compute 29 instalment payment aggregates. ``payments`` may be a streaming DataFrame."""
    return rollup(payments, [APPLICANT_ID], PAYMENT_SPEC, "inst")


def build_card_features(card_balance: DataFrame) -> DataFrame:
    """Compute five aggregates per numerical column, plus categoricals from the first card's first month."""
    spec = build_numeric_spec(
        card_balance, SUMMARY_STATISTICS, get_id_and_label_columns(card_balance)
    )
    return rollup(
        card_balance,
        [APPLICANT_ID],
        spec,
        "card",
        first_text_by=[LOAN_ID, "months_balance"],
    )


def build_credit_month_features(bureau_balance: DataFrame) -> DataFrame:
    """Compute five ``months_balance`` aggregates per bureau credit. Supports streaming input."""
    return rollup(bureau_balance, [CREDIT_ID], {"months_balance": SUMMARY_STATISTICS})


def join_credit_month_features(
    bureau: DataFrame, bureau_balance: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join ``months_balance`` aggregates to bureau rows; a ``left`` join keeps unmatched rows."""
    credit_features = build_credit_month_features(bureau_balance)
    return lookup_join(
        bureau, credit_features, CREDIT_ID, how, find_hot_keys(bureau, CREDIT_ID)
    )


def build_bureau_features(bureau_credits: DataFrame) -> DataFrame:
    """Compute 21 aggregates over ``join_credit_month_features`` output, weighting rows equally."""
    month_aggs = {
        f"months_balance_{stat}": agg for stat, agg in _CROSS_CREDIT_AGGREGATES.items()
    }
    spec = BUREAU_SPEC | {name: (agg,) for name, agg in month_aggs.items()}
    return rollup(bureau_credits, [APPLICANT_ID], spec, "bureau").withColumnsRenamed(
        {f"bureau_{name}_{agg}": f"bureau_{name}" for name, agg in month_aggs.items()}
    )


def rollup_previous_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each applicant's previous applications into 18 statistics and one value per categorical."""
    return build_previous_application_features(load_table(spark, data_dir, PREVIOUS))


def rollup_pos_cash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly POS/cash loan snapshots into six features per applicant."""
    return build_pos_cash_features(load_table(spark, data_dir, POS_CASH))


def rollup_installments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate instalment payments into 29 features per applicant."""
    return build_payment_features(load_table(spark, data_dir, PAYMENTS))


def rollup_credit_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly credit card balances per applicant, inferring the columns from the schema."""
    return build_card_features(load_table(spark, data_dir, CARDS))


def rollup_bureau_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly bureau records into five features per credit."""
    return build_credit_month_features(load_table(spark, data_dir, BUREAU_MONTHS))


def rollup_bureau_two_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bureau data by credit, then by applicant, excluding credits with no monthly records."""
    bureau = load_table(spark, data_dir, BUREAU)
    bureau_balance = load_table(spark, data_dir, BUREAU_MONTHS)
    return build_bureau_features(join_credit_month_features(bureau, bureau_balance))


def rollup_by_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments by applicant and loan, including a custom aggregate for the range in days."""
    day_range = Aggregate("range", lambda day: F.max(day) - F.min(day))
    spec: dict[str, Sequence[str | Aggregate]] = {
        "amt_payment": ("min", "max", "mean", "sum", "var", "std"),
        "num_instalment_number": ("max", "sum"),
        "days_entry_payment": ("mean", day_range),
    }
    return rollup(load_table(spark, data_dir, PAYMENTS), [APPLICANT_ID, LOAN_ID], spec)


def first_strings_per_applicant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID and categorical columns of each applicant's first previous application by loan ID."""
    previous = load_table(spark, data_dir, PREVIOUS)
    return get_first_row_per_key(
        previous, APPLICANT_ID, [LOAN_ID], infer_column_roles(previous).categorical
    )
