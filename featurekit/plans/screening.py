"""Feature screening before modelling: predictive power, redundancy and drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekit.functions.arithmetic import ratio
from featurekit.models.metrics import find_best_splits
from featurekit.operators.binning import equal_frequency_bins, population_stability
from featurekit.operators.columns import infer_column_roles
from featurekit.operators.correlation import correlation_matrix, label_correlations
from featurekit.operators.reshape import unpivot_categorical
from featurekit.operators.rows import split_on_label, union_all
from featurekit.plans.cleaning import with_label
from featurekit.plans.features import build_feature_table
from featurekit.plans.ratios import nullify_employment_placeholder
from featurekit.plans.scoring import BIN_COUNTS
from featurekit.plans.tables import (
    APPLICATIONS,
    LABEL,
    TARGET,
    TEST,
    TRAIN,
    UNLABELLED,
    get_id_and_label_columns,
    load_table,
    load_tables,
)


def default_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate and its lift over the overall rate for each categorical value."""
    labelled_df = _load_labelled_applications(spark, data_dir)
    has_defaulted = F.col(TARGET) == 1
    overall_rate = labelled_df.agg(F.avg(has_defaulted.cast("int"))).scalar()
    return (
        unpivot_categorical(
            labelled_df, infer_column_roles(labelled_df).categorical, [TARGET]
        )
        .groupBy("column_name", "value")
        .agg(
            F.count("*").alias("applicants"),
            F.count_if(has_defaulted).alias("defaults"),
        )
        .withColumn("default_rate", F.col("defaults") / F.col("applicants"))
        .withColumn("lift", ratio(F.col("default_rate"), overall_rate))
    )


def feature_label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric feature's correlation with the label and its mean per class."""
    labelled_df, _ = split_on_label(
        build_feature_table(spark, data_dir), LABEL, UNLABELLED
    )
    return label_correlations(
        labelled_df, _get_numeric_columns(labelled_df), LABEL
    ).toDF("feature", "pairs", "correlation", "mean_defaulted", "mean_repaid")


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of numeric application columns to find redundant features."""
    applications_df = union_all(
        load_tables(spark, data_dir, APPLICATIONS, with_label).values()
    )
    return correlation_matrix(
        nullify_employment_placeholder(applications_df),
        _get_numeric_columns(applications_df),
    )


def train_test_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each column's population stability index (PSI) between the train and test sets."""
    train_df = load_table(spark, data_dir, TRAIN)
    test_df = load_table(spark, data_dir, TEST)
    return population_stability(train_df, test_df, get_id_and_label_columns(test_df))


def approx_feature_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin numeric columns into 16, 32 and 48 approximate quantiles, with exact default counts."""
    labelled_df = _load_labelled_applications(spark, data_dir)
    bins_df = equal_frequency_bins(
        labelled_df, _get_numeric_columns(labelled_df), TARGET, BIN_COUNTS
    )
    return bins_df.withColumnsRenamed({"rows": "applicants", "positives": "defaults"})


def best_split_per_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact split threshold that best separates defaults for each numeric column."""
    labelled_df = _load_labelled_applications(spark, data_dir)
    return find_best_splits(labelled_df, _get_numeric_columns(labelled_df), TARGET)


def _load_labelled_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, TRAIN).where(F.isnotnull(TARGET))


def _get_numeric_columns(df: DataFrame) -> list[str]:
    return infer_column_roles(df, get_id_and_label_columns(df)).numerical
