"""Affordability and stability ratios derived from application columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekit.functions.arithmetic import null_if_positive, ratio, smoothed_ratio
from featurekit.functions.missing import null_if_missing
from featurekit.operators.rows import union_all
from featurekit.plans.cleaning import with_label
from featurekit.plans.tables import APPLICANT_ID, APPLICATIONS, LABEL, load_tables

# Output column -> (ratio function, numerator, denominator).
RATIOS = {
    "new_credit_to_annuity_ratio": (ratio, "amt_credit", "amt_annuity"),
    "new_credit_to_goods_ratio": (ratio, "amt_credit", "amt_goods_price"),
    "new_inc_per_child": (smoothed_ratio, "amt_income_total", "cnt_children"),
    "new_employ_to_birth_ratio": (ratio, "days_employed", "days_birth"),
    "new_annuity_to_income_ratio": (smoothed_ratio, "amt_annuity", "amt_income_total"),
    "new_car_to_birth_ratio": (ratio, "own_car_age", "days_birth"),
    "new_car_to_employ_ratio": (ratio, "own_car_age", "days_employed"),
    "new_phone_to_birth_ratio": (ratio, "days_last_phone_change", "days_birth"),
    "new_phone_to_birth_ratio_employer": (
        ratio,
        "days_last_phone_change",
        "days_employed",
    ),
    "new_credit_to_income_ratio": (ratio, "amt_credit", "amt_income_total"),
}

RATIO_INPUTS = sorted({name for _, *operands in RATIOS.values() for name in operands})


def nullify_employment_placeholder(applications: DataFrame) -> DataFrame:
    """Set positive ``days_employed`` to NULL; a future start date is a sentinel for "not employed"."""
    return applications.withColumn(
        "days_employed", null_if_positive(F.col("days_employed"))
    )


def with_ratios(applications: DataFrame) -> DataFrame:
    """Nullify the employment placeholder, then add the ratio columns. Undefined ratios are NULL."""
    df = nullify_employment_placeholder(applications)
    return df.withColumns(
        {
            name: ratio_fn(
                null_if_missing(df, numerator), null_if_missing(df, denominator)
            )
            for name, (ratio_fn, numerator, denominator) in RATIOS.items()
        }
    )


def applicant_ratio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ratio features for all labelled and unlabelled applications, without imputation."""
    applications = union_all(
        load_tables(spark, data_dir, APPLICATIONS, with_label).values()
    )
    return with_ratios(applications).select(
        APPLICANT_ID, LABEL, "days_employed", *RATIOS
    )
