"""Data profiling reports for inspecting the raw tables before imputation and encoding."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekit.operators import profile, sketches
from featurekit.operators.columns import infer_column_roles, drop_matching_columns
from featurekit.operators.ordering import with_row_numbers
from featurekit.plans.cleaning import BUILDING_STATISTICS
from featurekit.plans.tables import (
    APPLICANT_ID,
    APPLICATIONS,
    TARGET,
    get_id_and_label_columns,
    build_per_table_report,
)

REPORTED_PERCENTILES = (1, 25, 50, 75, 99)


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each table's shape and its numerical, categorical and excluded columns."""
    return _profile_tables(spark, data_dir, profile.shape)


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the role, missing count and missing rate of each column with missing values."""
    return _profile_tables(spark, data_dir, profile.missing_counts)


def column_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each numerical column's mean and the value that cleaning would impute."""
    return _profile_tables(spark, data_dir, profile.means)


def column_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each categorical column's mode, which cleaning would use for imputation."""
    return _profile_tables(spark, data_dir, profile.modes)


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each categorical column's values by frequency, including NULL and empty strings."""
    partition_keys = ["table_name", "column_name"]
    counts = _profile_tables(spark, data_dir, profile.value_counts)
    return with_row_numbers(
        counts, partition_keys, [F.desc("row_count"), F.asc_nulls_first("value")]
    ).select(*partition_keys, F.col("position").cast("int"), "value", "row_count")


def incomplete_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report applications with missing model inputs, listing the affected columns."""

    def find_missing_inputs(_: str, applications: DataFrame) -> DataFrame:
        model_inputs = drop_matching_columns(applications, BUILDING_STATISTICS).drop(
            TARGET
        )
        return profile.find_incomplete_rows(model_inputs, APPLICANT_ID)

    return build_per_table_report(spark, data_dir, find_missing_inputs, APPLICATIONS)


def approx_column_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each numerical column's quartiles and tail percentiles to spot misleading means."""
    probabilities = [percentile / 100 for percentile in REPORTED_PERCENTILES]

    def estimate_numerical_quantiles(
        df: DataFrame, exclude: Collection[str]
    ) -> DataFrame:
        return sketches.estimate_quantiles(
            df, infer_column_roles(df, exclude).numerical, probabilities
        )

    percentile_pairs = F.arrays_zip(F.lit(list(REPORTED_PERCENTILES)), "quantiles")
    return (
        _profile_tables(spark, data_dir, estimate_numerical_quantiles)
        .select("*", F.inline(percentile_pairs).alias("percent", "estimate"))
        .select("table_name", "column_name", "percent", "present_count", "estimate")
    )


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality to help size one-hot encodings and aggregations."""
    return build_per_table_report(
        spark, data_dir, lambda _, df: sketches.estimate_distinct(df)
    )


def _profile_tables(
    spark: SparkSession,
    data_dir: str,
    describe: Callable[[DataFrame, Collection[str]], DataFrame],
) -> DataFrame:
    return build_per_table_report(
        spark, data_dir, lambda _, df: describe(df, get_id_and_label_columns(df))
    )
