"""Individual pipeline steps, each run on a full raw table to inspect its effect in isolation."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekit.functions.aggregates import root_mean_squared_error
from featurekit.functions.arithmetic import floor_at_zero, ratio, smoothed_ratio
from featurekit.functions.missing import is_missing, null_if_missing
from featurekit.operators.columns import infer_column_roles, drop_matching_columns
from featurekit.operators.encode import (
    INDEX_SUFFIX,
    ONE_HOT_SUFFIX,
    CategoryEncoder,
    vectors_as_arrays,
)
from featurekit.operators.impute import FillValues
from featurekit.operators.joins import join_features
from featurekit.operators.profile import value_counts
from featurekit.operators.rollup import rollup, build_numeric_spec
from featurekit.operators.rows import (
    get_first_n_rows,
    split_on_label,
    union_all,
    union_with_source,
)
from featurekit.plans.cleaning import BUILDING_STATISTICS, reshape_table, with_label
from featurekit.plans.features import build_history_features
from featurekit.plans.history import SUMMARY_STATISTICS, join_credit_month_features
from featurekit.plans.profiles import missing_profile
from featurekit.plans.ratios import RATIOS, nullify_employment_placeholder, with_ratios
from featurekit.plans.scorecards import EXTERNAL_SCORES
from featurekit.plans.tables import (
    APPLICANT_ID,
    APPLICATIONS,
    BUREAU,
    BUREAU_MONTHS,
    CARDS,
    CREDIT_ID,
    HISTORY_TABLES,
    LABEL,
    LOAN_ID,
    PAYMENTS,
    POS_CASH,
    PREVIOUS,
    TARGET,
    TEST,
    TRAIN,
    UNLABELLED,
    get_id_and_label_columns,
    load_table,
    load_tables,
)
from featurekit.sources.csv import read_typed_csv, write_csv
from featurekit.sources.parquet import write_parquet
from featurekit.sources.scratch import create_scratch_dir


def unpaid_instalments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return instalments missing both a payment day and a payment amount, using a pruned scan."""
    payments_df = load_table(spark, data_dir, PAYMENTS)
    # Parquet statistics exclude NaN, so pushing down a NaN comparison would drop rows.
    is_unpaid = is_missing(payments_df, "days_entry_payment") & is_missing(
        payments_df, "amt_payment"
    )
    return payments_df.where(is_unpaid).select(
        APPLICANT_ID, LOAN_ID, "days_instalment", "amt_instalment"
    )


def export_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Round-trip previous applications through CSV; only empty strings become NULL."""
    previous_df = load_table(spark, data_dir, PREVIOUS)
    path = f"{output_dir or create_scratch_dir(spark, 'export')}/{PREVIOUS}.csv"
    write_csv(previous_df, path)
    return read_typed_csv(spark, path, dict(previous_df.dtypes))


def export_parquet(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite one Parquet dataset with all pruned, labelled applications and read it back."""
    path = f"{output_dir or create_scratch_dir(spark, 'export')}/applications.parquet"
    return write_parquet(stacked_applications(spark, data_dir), path, overwrite=True)


def rename_colliding_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prefix non-key previous application columns with ``prev_`` if the train table has them."""
    previous_df = load_table(spark, data_dir, PREVIOUS)
    current_df = load_table(spark, data_dir, TRAIN)
    current_columns = current_df.drop(APPLICANT_ID).columns
    return previous_df.withColumnsRenamed(
        {name: f"prev_{name}" for name in current_columns}
    )


def label_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training applications with the target renamed to ``label`` and moved to the end."""
    return with_label(TRAIN, load_table(spark, data_dir, TRAIN))


def tag_unlabelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test applications with ``label`` set to the ``UNLABELLED`` sentinel."""
    return with_label(TEST, load_table(spark, data_dir, TEST))


def drop_child_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop loan and credit IDs from card balances, as they are meaningless at applicant level."""
    return load_table(spark, data_dir, CARDS).drop(LOAN_ID, CREDIT_ID)


def drop_building_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop training application columns whose names contain ``avg``, ``mode`` or ``medi``."""
    return drop_matching_columns(
        load_table(spark, data_dir, TRAIN), BUILDING_STATISTICS
    )


def order_columns_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reorder training application columns: ID and target, then numeric, then categorical."""
    train_df = load_table(spark, data_dir, TRAIN)
    roles = infer_column_roles(train_df, get_id_and_label_columns(train_df))
    return train_df.select(*roles.excluded, *roles.numerical, *roles.categorical)


def applications_missing(
    spark: SparkSession, data_dir: str, column: str = "occupation_type"
) -> DataFrame:
    """Return training applications where ``column`` is NULL, NaN or empty."""
    train_df = load_table(spark, data_dir, TRAIN)
    return train_df.where(is_missing(train_df, column))


def stacked_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the train and test applications, pruned and labelled but not imputed."""
    return union_all(load_tables(spark, data_dir, APPLICATIONS, reshape_table).values())


def split_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application's split (train or test), excluding rows with a NULL label."""
    train_df, test_df = split_on_label(
        stacked_applications(spark, data_dir), LABEL, UNLABELLED
    )
    splits = {
        "train": train_df.select(APPLICANT_ID),
        "test": test_df.select(APPLICANT_ID),
    }
    return union_with_source(splits, "split")


def employment_without_placeholder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``days_employed`` per application, with the "not employed" placeholder as NULL."""
    applications_df = nullify_employment_placeholder(
        stacked_applications(spark, data_dir)
    )
    return applications_df.select(APPLICANT_ID, LABEL, "days_employed")


def plain_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the eight ratio features of the form a / b for each application."""
    return _select_ratios_by_kind(spark, data_dir, ratio)


def smoothed_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the two ratio features of the form a / (1 + b) for each application."""
    return _select_ratios_by_kind(spark, data_dir, smoothed_ratio)


def card_debt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly card debt as the balance, floored at 0 for overpaid cards."""
    cards_df = load_table(spark, data_dir, CARDS)
    debt = floor_at_zero(null_if_missing(cards_df, "amt_balance"))
    return cards_df.select(
        LOAN_ID, APPLICANT_ID, "months_balance", debt.alias("amt_debt")
    )


def missing_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns with missing values and their total missing count per table and role."""
    return (
        missing_profile(spark, data_dir)
        .groupBy("table_name", "role")
        .agg(
            F.sort_array(F.collect_list("column_name")).alias("column_names"),
            F.sum("missing_count").alias("missing_count"),
        )
    )


def impute_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute only the numeric columns of the bureau table, using their means."""
    bureau_df = load_table(spark, data_dir, BUREAU)
    numeric_df = bureau_df.select(
        infer_column_roles(bureau_df, get_id_and_label_columns(bureau_df)).numerical
    )
    return FillValues.fit(numeric_df).transform(bureau_df)


def impute_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute only the categorical columns of previous applications, using their modes."""
    previous_df = load_table(spark, data_dir, PREVIOUS)
    return FillValues.fit(
        previous_df.select(infer_column_roles(previous_df).categorical)
    ).transform(previous_df)


def outside_credit_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all six numeric aggregates of bureau credit amounts per applicant."""
    spec = {"amt_credit_sum": (*SUMMARY_STATISTICS, "std")}
    return rollup(load_table(spark, data_dir, BUREAU), [APPLICANT_ID], spec)


def rollup_all_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five summary statistics per applicant for each numeric POS/cash snapshot column."""
    snapshots_df = load_table(spark, data_dir, POS_CASH)
    spec = build_numeric_spec(
        snapshots_df, SUMMARY_STATISTICS, get_id_and_label_columns(snapshots_df)
    )
    return rollup(snapshots_df, [APPLICANT_ID], spec, "pos")


def reported_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join bureau credits to their monthly balance aggregates, dropping unmatched credits."""
    bureau_df = load_table(spark, data_dir, BUREAU)
    balances_df = load_table(spark, data_dir, BUREAU_MONTHS)
    return join_credit_month_features(bureau_df, balances_df).drop(CREDIT_ID)


def applicants_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each application's ID and label to all five history rollups, without imputation."""
    applicants_df = stacked_applications(spark, data_dir).select(APPLICANT_ID, LABEL)
    rollups = build_history_features(load_tables(spark, data_dir, HISTORY_TABLES))
    return join_features(applicants_df, rollups, APPLICANT_ID)


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mode of each categorical application column, counting NULL as a value."""
    most_frequent = F.min(F.struct((-F.col("row_count")).alias("rarity"), "value"))
    return (
        value_counts(load_table(spark, data_dir, TRAIN))
        .groupBy("column_name")
        .agg(
            most_frequent["value"].alias("value"), F.max("row_count").alias("row_count")
        )
    )


def preview_applications(
    spark: SparkSession, data_dir: str, count: int = 20
) -> DataFrame:
    """Return the first ``count`` test applications by applicant ID."""
    return get_first_n_rows(load_table(spark, data_dir, TEST), APPLICANT_ID, count)


def indexed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the categorical application columns as indices ordered by frequency."""
    applications_df, encoder, categorical_columns = _fit_application_categories(
        spark, data_dir
    )
    index_columns = (name + INDEX_SUFFIX for name in categorical_columns)
    return encoder.index(applications_df).select(APPLICANT_ID, LABEL, *index_columns)


def one_hot_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the categorical application columns as one-hot arrays."""
    encoded_df = encoded_applications(spark, data_dir)
    one_hot_columns = (
        name for name in encoded_df.columns if name.endswith(ONE_HOT_SUFFIX)
    )
    return encoded_df.select(APPLICANT_ID, LABEL, *one_hot_columns)


def encoded_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return applications with numeric columns unchanged, followed by one-hot encoded columns."""
    applications_df, encoder, _ = _fit_application_categories(spark, data_dir)
    return vectors_as_arrays(encoder.transform(applications_df))


def fallback_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score test applications without a model: ``target`` is 1 minus the mean external score."""
    test_df = load_table(spark, data_dir, TEST)
    return test_df.select(APPLICANT_ID, _external_risk_expr(test_df).alias(TARGET))


def sorted_fallback_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order fallback scores by ID to match the score file, using a range-partitioned sort."""
    return fallback_scores(spark, data_dir).orderBy(APPLICANT_ID)


def fallback_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fallback score's RMSE over labelled applications with a non-null score."""
    train_df = load_table(spark, data_dir, TRAIN)
    prediction = _external_risk_expr(train_df)
    target = F.col(TARGET)
    return train_df.agg(
        F.count(prediction - target).alias("applicants"),
        root_mean_squared_error(prediction, target).alias("rmse"),
    )


def _select_ratios_by_kind(
    spark: SparkSession, data_dir: str, kind: Callable
) -> DataFrame:
    ratio_columns = [
        name for name, (ratio_fn, *_) in RATIOS.items() if ratio_fn is kind
    ]
    return with_ratios(stacked_applications(spark, data_dir)).select(
        APPLICANT_ID, LABEL, *ratio_columns
    )


def _fit_application_categories(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, CategoryEncoder, list[str]]:
    applications_df = stacked_applications(spark, data_dir)
    categorical_columns = infer_column_roles(applications_df).categorical
    return (
        applications_df,
        CategoryEncoder.fit(applications_df, categorical_columns),
        categorical_columns,
    )


def _external_risk_expr(applications_df: DataFrame) -> Column:
    scores = [null_if_missing(applications_df, name) for name in EXTERNAL_SCORES]
    non_null_count = sum(score.isNotNull().cast("int") for score in scores)
    return 1 - ratio(sum(map(F.zeroifnull, scores)), non_null_count)
