"""Check that every job with an exact result matches its reference SQL in DuckDB."""

import math

import pytest

from featurekit.plans import (
    arrears,
    arrears_sql,
    audits,
    audits_sql,
    behaviour,
    behaviour_sql,
    cleaning,
    cleaning_sql,
    features,
    features_sql,
    history,
    history_sql,
    peers,
    peers_sql,
    profiles,
    profiles_sql,
    ratios,
    ratios_sql,
    scorecards,
    scorecards_sql,
    screening,
    screening_sql,
    steps,
    steps_sql,
)
from featurekit.plans.tables import COLUMN_TYPES, PAYMENTS
from tests.compare import assert_matches_sql
from tests.made_up import write_rows, write_tables

SQL_BY_JOB = {
    arrears.arrears_roll_rates: arrears_sql.ROLL_RATES,
    peers.neighbour_default_rate: peers_sql.NEIGHBOUR_DEFAULT_RATES,
    cleaning.impute_test_from_train: cleaning_sql.TEST_IMPUTED_FROM_TRAIN,
    ratios.applicant_ratio_features: ratios_sql.APPLICANT_RATIOS,
    history.rollup_previous_applications: history_sql.PREVIOUS_FEATURES,
    history.rollup_pos_cash: history_sql.POS_CASH_FEATURES,
    history.rollup_installments: history_sql.PAYMENT_FEATURES,
    history.rollup_credit_card: history_sql.CARD_FEATURES,
    history.rollup_bureau_balance: history_sql.CREDIT_MONTH_FEATURES,
    history.rollup_bureau_two_level: history_sql.BUREAU_FEATURES,
    history.rollup_by_spec: history_sql.PAYMENTS_PER_LOAN,
    history.first_strings_per_applicant: history_sql.FIRST_APPLICATION_TEXT,
    behaviour.rollup_bureau_by_status: behaviour_sql.CREDITS_BY_STATUS,
    behaviour.rollup_category_shares: behaviour_sql.CATEGORY_SHARES,
    behaviour.rollup_payment_lateness: behaviour_sql.PAYMENT_LATENESS,
    behaviour.rollup_through_loans: behaviour_sql.REPAYMENT_THROUGH_LOANS,
    behaviour.rollup_recent_windows: behaviour_sql.RECENT_WINDOWS,
    behaviour.rollup_as_of_cutoffs: behaviour_sql.PAYMENTS_AS_OF_CUTOFFS,
    behaviour.card_utilisation_trend: behaviour_sql.CARD_UTILISATION,
    features.build_feature_table: features_sql.FEATURE_TABLE,
    profiles.table_shapes: profiles_sql.TABLE_SHAPES,
    profiles.missing_profile: profiles_sql.MISSING_COUNTS,
    profiles.incomplete_applications: profiles_sql.INCOMPLETE_APPLICATIONS,
    profiles.column_means: profiles_sql.COLUMN_MEANS,
    profiles.column_modes: profiles_sql.COLUMN_MODES,
    profiles.value_frequencies: profiles_sql.VALUE_FREQUENCIES,
    audits.repeated_key_audit: audits_sql.DUPLICATE_KEYS,
    audits.join_loss_audit: audits_sql.UNMATCHED_ROW_COUNTS,
    audits.history_coverage: audits_sql.HISTORY_COVERAGE,
    screening.default_rate_by_category: screening_sql.DEFAULT_RATES,
    screening.feature_label_correlation: screening_sql.LABEL_CORRELATIONS,
    screening.feature_correlation_matrix: screening_sql.CORRELATION_MATRIX,
    screening.train_test_drift: screening_sql.POPULATION_STABILITY,
    screening.best_split_per_feature: screening_sql.BEST_SPLITS,
    scorecards.baseline_cv_rmse: scorecards_sql.BASELINE_ERRORS,
    scorecards.evaluate_scores: scorecards_sql.SCORE_SEPARATION,
    scorecards.score_deciles: scorecards_sql.SCORE_DECILES,
    steps.unpaid_instalments: steps_sql.UNPAID_INSTALMENTS,
    steps.export_csv: steps_sql.PREVIOUS_WITHOUT_EMPTY_TEXT,
    steps.export_parquet: steps_sql.STACKED_APPLICATIONS,
    steps.rename_colliding_columns: steps_sql.RENAMED_PREVIOUS,
    steps.label_last: steps_sql.LABEL_LAST,
    steps.tag_unlabelled: steps_sql.TAGGED_UNLABELLED,
    steps.drop_child_ids: steps_sql.CARDS_WITHOUT_LOAN_ID,
    steps.drop_building_statistics: steps_sql.PRUNED_TRAIN,
    steps.order_columns_by_role: steps_sql.TRAIN_BY_ROLE,
    steps.applications_missing: steps_sql.WITHOUT_OCCUPATION,
    steps.split_membership: steps_sql.SPLIT_MEMBERSHIP,
    steps.fallback_scores: steps_sql.FALLBACK_SCORES,
    steps.employment_without_placeholder: steps_sql.EMPLOYMENT_WITHOUT_PLACEHOLDER,
    steps.plain_ratios: steps_sql.PLAIN_RATIOS,
    steps.smoothed_ratios: steps_sql.SMOOTHED_RATIOS,
    steps.card_debt: steps_sql.CARD_DEBT,
    steps.missing_by_role: steps_sql.MISSING_BY_ROLE,
    steps.impute_means: steps_sql.MEAN_IMPUTED_BUREAU,
    steps.impute_modes: steps_sql.MODE_IMPUTED_PREVIOUS,
    steps.outside_credit_amounts: steps_sql.OUTSIDE_CREDIT_AMOUNTS,
    steps.rollup_all_columns: steps_sql.ALL_SNAPSHOT_STATISTICS,
    steps.reported_credits: steps_sql.REPORTED_CREDITS,
    steps.applicants_with_history: steps_sql.APPLICANTS_WITH_HISTORY,
    steps.stacked_applications: steps_sql.STACKED_APPLICATIONS,
    steps.sorted_fallback_scores: steps_sql.FALLBACK_SCORES,
    steps.top_values: steps_sql.TOP_VALUES,
    steps.preview_applications: steps_sql.FIRST_APPLICATIONS,
    steps.indexed_text: steps_sql.INDEXED_TEXT,
    steps.one_hot_text: steps_sql.ONE_HOT_TEXT,
    steps.encoded_applications: steps_sql.ENCODED_APPLICATIONS,
    steps.fallback_rmse: steps_sql.FALLBACK_RMSE,
}

HISTORY_REPORTS = [
    features.build_feature_table,
    behaviour.rollup_category_shares,
    profiles.table_shapes,
    profiles.missing_profile,
    profiles.value_frequencies,
    audits.repeated_key_audit,
    audits.join_loss_audit,
    audits.history_coverage,
]

COLUMN_REPORTS = [
    profiles.column_means,
    profiles.column_modes,
    screening.best_split_per_feature,
    scorecards.evaluate_scores,
]


def name_of(job):
    return job.__name__


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=name_of)
def test_job_matches_sql_on_sample_tables(spark, sample_dir, job):
    assert_matches_sql(job(spark, sample_dir), SQL_BY_JOB[job], sample_dir)


@pytest.mark.parametrize("job", COLUMN_REPORTS, ids=name_of)
def test_report_has_one_row_per_column_for_empty_tables(spark, tmp_path, job):
    data_dir = write_tables(tmp_path, dict.fromkeys(COLUMN_TYPES, []))
    result = job(spark, data_dir)
    assert not result.isEmpty()
    assert_matches_sql(result, SQL_BY_JOB[job], data_dir)


def test_instalment_is_unpaid_only_if_day_and_amount_are_missing(spark, tmp_path):
    # No column mixes NULL and NaN within a file, so Parquet statistics do not reveal the NaN rows.
    pairs = [(day, amount) for day in (1.0, math.nan) for amount in (1.0, math.nan)]
    pairs += [
        (None, None),
        (None, 1.0),
        (1.0, None),
        (None, math.nan),
        (math.nan, None),
    ]
    rows = [
        {"sk_id_prev": i, "days_entry_payment": day, "amt_payment": amount}
        for i, (day, amount) in enumerate(pairs)
    ]
    for part, part_rows in enumerate([rows[:4], rows[4:7], rows[7:8], rows[8:]]):
        write_rows(
            tmp_path / f"{PAYMENTS}.parquet" / f"{part}.parquet", PAYMENTS, part_rows
        )
    unpaid_rows = steps.unpaid_instalments(spark, str(tmp_path)).collect()
    assert sorted(row.sk_id_prev for row in unpaid_rows) == [3, 4, 7, 8]
