"""Month-to-month transitions between delinquency states (roll rates)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurekit.plans.tables import (
    BUREAU_MONTHS,
    CARDS,
    CREDIT_ID,
    LOAN_ID,
    POS_CASH,
    build_per_table_report,
)

# Ordered from best to worst. Each late state except the last spans 30 days past due.
DELINQUENCY_STATES = ["closed", "ok", "late1", "late2", "late3", "late4", "late5"]
DAYS_PER_STATE = 30


def arrears_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly delinquency state transition counts and roll rates for each table.

    ``roll_rate`` is the share of the ``moves`` from ``from_state`` that end in ``to_state``. If a
    month has several records, the worst state is used. Rows with no month or an unknown state are
    ignored, and only transitions between consecutive months are counted.
    """
    return build_per_table_report(
        spark, data_dir, _compute_roll_rates, (BUREAU_MONTHS, POS_CASH, CARDS)
    )


def _compute_roll_rates(table: str, months: DataFrame) -> DataFrame:
    state_names = F.lit(DELINQUENCY_STATES)
    if table == BUREAU_MONTHS:
        account_key = CREDIT_ID
        state = F.nullif(
            F.array_position(state_names, F.col("balance_status")), F.lit(0)
        )
    else:
        dpd_bucket = F.greatest(F.ceil(F.col("sk_dpd") / DAYS_PER_STATE), F.lit(0))
        state = F.least(
            DELINQUENCY_STATES.index("ok") + 1 + dpd_bucket,
            F.lit(len(DELINQUENCY_STATES)),
        )
        account_key = LOAN_ID
        state = F.when(F.isnotnull("sk_dpd"), state)
    # Aggregating to one row per month first keeps window partitions small despite duplicates.
    account_window = Window.partitionBy(account_key).orderBy("month")
    is_consecutive = F.lead("month").over(account_window) == F.col("month") + 1
    return (
        months.select(
            account_key, F.col("months_balance").cast("long"), state.cast("int")
        )
        .toDF(account_key, "month", "state")
        .dropna()
        .groupBy(account_key, "month")
        .agg(F.element_at(state_names, F.max("state")).alias("from_state"))
        .withColumn(
            "to_state",
            F.when(is_consecutive, F.lead("from_state").over(account_window)),
        )
        .dropna()
        .groupBy("from_state", "to_state")
        .agg(F.count("*").alias("moves"))
        .withColumn(
            "roll_rate",
            F.col("moves") / F.sum("moves").over(Window.partitionBy("from_state")),
        )
    )
