"""Additional history features describing repayment behaviour and how it changes over time."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekit.functions.arithmetic import floor_at_zero, ratio
from featurekit.functions.missing import null_if_missing
from featurekit.operators.columns import infer_column_roles
from featurekit.operators.incremental import rollup_as_of
from featurekit.operators.joins import find_hot_keys, join_features, lookup_join
from featurekit.operators.rollup import compute_category_shares, rollup_windows
from featurekit.operators.rows import nullify_missing, union_all
from featurekit.plans.history import POS_CASH_SPEC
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
    load_table,
    load_tables,
)

RECENT_MONTHS = (3, 12, 36)
BACKTEST_CUTOFF_DAYS = range(0, -721, -90)

# Limits memory per task: nearly every payment is its own aggregation group, held in memory.
_PAYMENTS_PER_TASK = 400_000


def rollup_bureau_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each applicant's bureau credits, debt, months and late months by credit status.

    Totals are computed for all, open and settled credits. Credits without monthly records are
    included, and the months of a duplicated credit are counted once per copy.
    """
    bureau = load_table(spark, data_dir, BUREAU)
    per_credit = (
        load_table(spark, data_dir, BUREAU_MONTHS)
        .groupBy(CREDIT_ID)
        .agg(
            F.count("*").alias("months"),
            F.count_if(F.col("balance_status").startswith("late")).alias("late_months"),
        )
    )
    status = F.col("credit_active")
    debt = null_if_missing(bureau, "amt_credit_sum_debt")
    status_filters = {
        "all": F.lit(True),
        "open": status == "Open",
        "settled": status == "Settled",
    }
    agg_exprs = []
    for name, condition in status_filters.items():
        agg_exprs += [
            F.count_if(condition).alias(f"{name}_credits"),
            F.sum(F.when(condition, debt)).alias(f"{name}_debt_sum"),
            *(
                F.zeroifnull(F.sum(F.when(condition, F.col(metric)))).alias(
                    f"{name}_{metric}"
                )
                for metric in ("months", "late_months")
            ),
        ]
    credits = lookup_join(
        bureau, per_credit, CREDIT_ID, "left", find_hot_keys(bureau, CREDIT_ID)
    )
    return credits.groupBy(APPLICANT_ID).agg(*agg_exprs)


def rollup_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute category shares over each applicant's previous applications, one row per value."""
    previous = load_table(spark, data_dir, PREVIOUS)
    return compute_category_shares(
        previous, APPLICANT_ID, infer_column_roles(previous).categorical
    )


def rollup_payment_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each applicant's lateness and paid ratio by instalment rather than by payment.

    Rows are deduplicated, partial payments are summed, and an instalment's lateness is based on
    its last payment.
    """
    days_late = floor_at_zero(F.max("days_entry_payment") - F.max("days_instalment"))
    payments = load_table(spark, data_dir, PAYMENTS)
    cores = spark.sparkContext.defaultParallelism
    num_partitions = max(math.ceil(payments.count() / _PAYMENTS_PER_TASK), cores)
    instalments = (
        nullify_missing(payments)
        # Share one shuffle between distinct and groupBy, while still spreading skewed accounts.
        .repartition(num_partitions, LOAN_ID, "num_instalment_number")
        .distinct()
        .groupBy(
            APPLICANT_ID, LOAN_ID, "num_instalment_version", "num_instalment_number"
        )
        .agg(
            F.max("amt_instalment").alias("owed"),
            F.zeroifnull(F.sum("amt_payment")).alias("paid"),
            days_late.alias("days_late"),
        )
    )
    return instalments.groupBy(APPLICANT_ID).agg(
        F.count("*").alias("instalments"),
        F.count_if(F.col("days_late") > 0).alias("late_instalments"),
        F.max("days_late").alias("days_late_max"),
        F.avg("days_late").alias("days_late_mean"),
        ratio(F.sum("paid"), F.sum("owed")).alias("paid_ratio"),
    )


def rollup_through_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate repayment and worst arrears per loan, then per applicant, weighting loans equally.

    Every table is reduced to one row per loan before the joins, which prevents fan-out and skew.
    Rows with no matching previous application are excluded.
    """
    tables = load_tables(spark, data_dir, [PREVIOUS, PAYMENTS, POS_CASH, CARDS])
    # Rows with the same loan id are exact duplicates, so max() just deduplicates them.
    loans = (
        tables[PREVIOUS]
        .groupBy(LOAN_ID)
        .agg(
            F.max(APPLICANT_ID).alias(APPLICANT_ID),
            F.max(null_if_missing(tables[PREVIOUS], "amt_credit")).alias("lent"),
        )
    )
    payments = (
        tables[PAYMENTS]
        .groupBy(LOAN_ID)
        .agg(
            F.count("*").alias("payments"),
            F.sum(null_if_missing(tables[PAYMENTS], "amt_payment")).alias("paid"),
        )
    )
    arrears = (
        union_all(tables[name].select(LOAN_ID, "sk_dpd") for name in (POS_CASH, CARDS))
        .groupBy(LOAN_ID)
        .agg(F.max("sk_dpd").alias("worst_dpd"))
    )
    repaid_ratio = ratio(F.col("paid"), F.col("lent"))
    return (
        join_features(loans, [payments, arrears], LOAN_ID)
        .groupBy(APPLICANT_ID)
        .agg(
            F.count("*").alias("loans"),
            F.count("payments").alias("loans_with_payments"),
            F.min(repaid_ratio).alias("repaid_ratio_min"),
            F.avg(repaid_ratio).alias("repaid_ratio_mean"),
            F.max("worst_dpd").alias("worst_dpd_max"),
            F.avg("worst_dpd").alias("worst_dpd_mean"),
        )
    )


def rollup_recent_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate loan snapshots over the last 3, 12 and 36 months, to isolate recent arrears."""
    snapshots = load_table(spark, data_dir, POS_CASH)
    return rollup_windows(
        snapshots, APPLICANT_ID, POS_CASH_SPEC, "pos", "months_balance", RECENT_MONTHS
    ).withColumnRenamed("window_length", "window_months")


def rollup_as_of_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time payment features at 90-day intervals, to avoid leakage in backtests."""
    payments = load_table(spark, data_dir, PAYMENTS)
    as_of_features = rollup_as_of(
        payments,
        APPLICANT_ID,
        "days_entry_payment",
        "amt_payment",
        BACKTEST_CUTOFF_DAYS,
    )
    return as_of_features.select(
        APPLICANT_ID,
        F.col("cutoff").alias("cutoff_day"),
        F.col("row_count").alias("payments"),
        (F.col("cutoff") - F.col("last_time")).alias("days_since_payment"),
        *(F.col(stat).alias(f"amt_payment_{stat}") for stat in ("sum", "mean", "std")),
    )


def card_utilisation_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each applicant's mean, max and latest card utilisation, and its monthly trend."""
    cards = load_table(spark, data_dir, CARDS)
    month = F.col("months_balance")
    balance = null_if_missing(cards, "amt_balance")
    credit_limit = F.col("amt_credit_limit_actual")
    utilisation = F.col("utilisation")
    return (
        cards.where(month.isNotNull() & balance.isNotNull() & (credit_limit > 0))
        .groupBy(APPLICANT_ID, month)
        .agg((F.sum(balance) / F.sum(credit_limit)).alias("utilisation"))
        .groupBy(APPLICANT_ID)
        .agg(
            F.count("*").alias("months"),
            F.avg(utilisation).alias("utilisation_mean"),
            F.max(utilisation).alias("utilisation_max"),
            F.max_by(utilisation, month).alias("utilisation_latest"),
            F.regr_slope(utilisation, month).alias("utilisation_slope"),
        )
    )
