"""Test the physical plan properties that determine whether a job scales."""

import re

import pytest

from featurekit.operators.impute import profile_missing_values
from featurekit.plans import (
    audits,
    behaviour,
    features,
    history,
    profiles,
    scoring,
    steps,
)

pytestmark = pytest.mark.usefixtures("cluster_plans")


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(job):
        job(spark, sample_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (history.rollup_installments, 1),
        (history.rollup_credit_card, 1),
        (behaviour.rollup_recent_windows, 1),
        (behaviour.rollup_as_of_cutoffs, 2),
        (behaviour.rollup_payment_lateness, 2),
        (history.rollup_bureau_two_level, 3),
        (behaviour.rollup_through_loans, 4),
        (audits.join_loss_audit, 3),
        (profiles.missing_profile, 0),
        (profiles.incomplete_applications, 0),
        (features.build_feature_table, 8),
    ],
)
def test_job_has_expected_shuffle_count_and_stays_in_jvm(plan_of, job, shuffles):
    plan = plan_of(job)
    assert plan.count("Exchange hashpartitioning") == shuffles
    assert not re.search("Python|Cartesian|NestedLoop|BroadcastExchange", plan)


def test_partition_count_scales_with_payment_count(
    spark, sample_dir, plan_of, monkeypatch
):
    num_payments = spark.read.parquet(
        f"{sample_dir}/installments_payments.parquet"
    ).count()
    monkeypatch.setattr(behaviour, "_PAYMENTS_PER_TASK", 100, raising=False)
    plan = plan_of(behaviour.rollup_payment_lateness)
    (num_partitions,) = re.findall(r"hashpartitioning\(sk_id_prev.*, (\d+)\)", plan)
    assert num_payments / int(num_partitions) <= 100


def test_feature_table_scans_each_source_once_and_prunes_columns(plan_of):
    plan = plan_of(features.build_feature_table)
    assert plan.count("FileScan") == 8
    assert not re.search("balance_status|cnt_instalment_future|livingarea", plan)


def test_filters_are_pushed_down_to_scan(plan_of):
    plan = plan_of(steps.unpaid_instalments)
    assert (
        "DataFilters: [isnull(nanvl(days_entry_payment" in plan
        and "num_instalment" not in plan
    )
    plan = plan_of(
        lambda spark, data_dir: scoring.materialize_feature_splits(spark, data_dir)[1]
    )
    assert "PushedFilters: [IsNotNull(label), EqualTo(label,-23)]" in plan


def test_missing_value_profiling_job_count_is_independent_of_column_count(spark):
    sc = spark.sparkContext

    def count_spark_jobs(width):
        numeric_exprs = (f"id AS number_{i}" for i in range(width))
        string_exprs = (f"string(id) AS text_{i}" for i in range(width))
        sc.setJobGroup(f"width-{width}", "measure gaps")
        try:
            profile_missing_values(
                spark.range(10).selectExpr(*numeric_exprs, *string_exprs)
            )
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        return len(sc.statusTracker().getJobIdsForGroup(f"width-{width}"))

    assert count_spark_jobs(1) == count_spark_jobs(20) <= 3
