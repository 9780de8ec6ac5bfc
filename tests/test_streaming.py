"""Test streaming jobs against batch results with incremental input, restarts and batch replay."""

import math
import os
import time

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from featurekit.plans.cleaning import impute_test_from_train
from featurekit.plans.history import (
    build_bureau_features,
    join_credit_month_features,
    rollup_pos_cash,
)
from featurekit.plans.tables import (
    BUREAU,
    BUREAU_MONTHS,
    CARDS,
    COLUMN_TYPES,
    CREDIT_ID,
    RAW_APPLICATION_LINES,
    PAYMENTS,
    POS_CASH,
    TEST,
    TRAIN,
    load_table,
)
from featurekit.streaming import applications, rollups
from featurekit.streaming.runner import (
    RunOptions,
    read_parquet_stream,
    start,
    await_queries,
)
from tests.compare import assert_rows_equal
from tests.made_up import write_rows, write_tables


@pytest.fixture
def job_dir(tmp_path):
    return str(tmp_path / "job")


def test_single_credit_batch_reads_only_affected_buckets(spark, job_dir, tmp_path):
    def run_batch(file_name, months):
        rows = [
            {"sk_id_bureau": credit_id, "months_balance": month}
            for credit_id, month in months
        ]
        write_rows(tmp_path / "inbox" / file_name, BUREAU_MONTHS, rows)
        stream = read_parquet_stream(
            spark, f"{tmp_path}/inbox", COLUMN_TYPES[BUREAU_MONTHS]
        )
        await_queries(rollups.start_bureau_rollup(stream, bureau_df, job_dir))

    credits = [
        {"sk_id_bureau": credit_id, "sk_id_curr": credit_id // 2}
        for credit_id in range(80)
    ]
    bureau_df = load_table(spark, write_tables(tmp_path, {BUREAU: credits}), BUREAU)
    run_batch("0.parquet", [(credit_id, -1) for credit_id in range(80)])
    # Corrupt every file that has no credit for applicant 3, so any unnecessary read fails.
    files = [*tmp_path.glob("job/*/*/rows/bucket=*/*.parquet")]
    unrelated_files = [
        path
        for path in files
        if not {6, 7} & set(pq.read_table(path)[CREDIT_ID].to_pylist())
    ]
    assert len(unrelated_files) >= len(files) - 5 > 15
    for path in [*unrelated_files, *tmp_path.glob("bureau.parquet/*")]:
        path.write_text("damaged")
    run_batch("1.parquet", [(6, -9)])
    features_df = rollups.get_features_table(spark, job_dir).read()
    means = dict(
        features_df.select("sk_id_curr", "bureau_months_balance_mean").collect()
    )
    assert means == dict.fromkeys(range(40), -1) | {3: -3}


@pytest.fixture
def deliver_months(spark, job_dir, tmp_path):
    def run_batches(bureau_df, *batches):
        """Run the bureau rollup with one new micro-batch per list of (credit ID, month) pairs."""
        (input_dir := tmp_path / "inbox").mkdir(exist_ok=True)
        for index, batch in enumerate(batches, start=len(os.listdir(input_dir))):
            rows = [
                {"sk_id_bureau": credit_id, "months_balance": month}
                for credit_id, month in batch
            ]
            write_rows(input_dir / f"{index}.parquet", BUREAU_MONTHS, rows)
        stream = read_parquet_stream(
            spark, str(input_dir), COLUMN_TYPES[BUREAU_MONTHS], 1
        )
        await_queries(
            rollups.start_bureau_rollup(stream, bureau_df, job_dir, RunOptions(None, 2))
        )

    return run_batches


def test_bureau_is_scanned_once_and_unpersisted(
    spark, job_dir, tmp_path, deliver_months
):
    reads = spark.sparkContext.accumulator(0)
    get_cached = spark.sparkContext._jsc.getPersistentRDDs
    count_reads = F.udf(lambda: reads.add(1) is None, "boolean").asNondeterministic()
    credits = [
        {"sk_id_bureau": credit_id, "sk_id_curr": credit_id // 2}
        for credit_id in range(20)
    ]
    bureau_df = load_table(spark, write_tables(tmp_path, {BUREAU: credits}), BUREAU)
    cached_before = set(get_cached())
    deliver_months(
        bureau_df.where(count_reads()), [(credit_id, -1) for credit_id in range(10)]
    )
    assert rollups.get_features_table(spark, job_dir).read().count() == 5
    assert reads.value == len(credits)
    assert set(get_cached()) <= cached_before


def test_delayed_and_replayed_first_batch_handles_null_shared_and_unknown_credit_ids(
    spark, job_dir, tmp_path, deliver_months
):
    def assert_matches_batch_job():
        months_df = spark.read.parquet(f"{tmp_path}/inbox")
        expected_df = build_bureau_features(
            join_credit_month_features(valid_bureau_df, months_df)
        )
        assert_rows_equal(
            rollups.get_features_table(spark, job_dir).read(), expected_df.collect()
        )

    id_pairs = [
        (1, 10),
        (1, 10),
        (1, 11),
        (2, 10),
        (3, 12),
        (4, 13),
        (None, 10),
        (None, 14),
    ]
    credits = [
        {"sk_id_bureau": credit_id, "sk_id_curr": applicant_id, "days_credit": -index}
        for index, (credit_id, applicant_id) in enumerate(id_pairs)
    ]
    orphan_rows = [{"sk_id_bureau": 1}, {"sk_id_bureau": 5}]
    bureau_df = load_table(
        spark, write_tables(tmp_path, {BUREAU: credits + orphan_rows}), BUREAU
    )
    valid_bureau_df = bureau_df.dropna(subset="sk_id_curr")
    deliver_months(bureau_df)
    deliver_months(
        bureau_df, [(1, -1), (1, -1), (1, -4), (3, None), (5, -1), (9, -1), (None, -2)]
    )
    assert_matches_batch_job()
    # Simulate a crash in the first batch, between writing the bureau table and the owners table.
    for marker_glob in (
        "checkpoint/commits/*0*",
        "owners/0/_SUCCESS",
        "features/*/_SUCCESS",
    ):
        for path in [*tmp_path.glob(f"job/{marker_glob}")]:
            path.unlink()
    deliver_months(bureau_df, [(2, -7), (None, -3)])
    assert_matches_batch_job()


def test_card_profile_and_application_ratios_match_expected_values(
    spark, job_dir, tmp_path
):
    def create_input_stream(table, rows):
        write_tables(tmp_path / "inbox", {table: rows})
        return read_parquet_stream(
            spark, f"{tmp_path}/inbox/{table}.parquet", COLUMN_TYPES[table], 1
        )

    cards = [
        {"months_balance": -1, "amt_balance": value}
        for value in (2.0, None, math.nan, 7.0)
    ]
    await_queries(
        rollups.start_card_profile(
            create_input_stream(CARDS, cards), f"{job_dir}/cards"
        )
    )
    profile_df = rollups.get_profile_table(spark, f"{job_dir}/cards").read()
    assert_rows_equal(
        profile_df.where("column_name = 'amt_balance'"),
        [(-1, "amt_balance", 4, 2, 4.5)],
    )

    train_rows = [{"amt_credit": 100.0, "amt_annuity": 10.0}, {"amt_credit": 300.0}]
    snapshots = [{"sk_id_curr": 1, "sk_dpd": days} for days in (0, 30)]
    data_dir = write_tables(tmp_path, {TRAIN: train_rows, POS_CASH: snapshots})
    applications.save_preparation_artifacts(spark, data_dir, job_dir)
    test_rows = [
        {"sk_id_curr": 1, "amt_annuity": 50.0},
        {"sk_id_curr": 2, "amt_credit": 30.0},
    ]
    await_queries(
        applications.start_preparation(create_input_stream(TEST, test_rows), job_dir)
    )
    columns = "sk_id_curr", "new_credit_to_annuity_ratio", "pos_sk_dpd_mean"
    prepared_df = applications.read_output(spark, job_dir).select(*columns)
    assert_rows_equal(prepared_df, [(1, 4.0, 15.0), (2, 3.0, None)])


def test_batch_failure_propagates_and_leaves_session_conf_unchanged(spark, tmp_path):
    def fail_batch(batch_df, batch_id):
        raise RuntimeError("the sink is down")

    conf_before = spark.conf.getAll
    write_rows(tmp_path / "inbox" / "0.parquet", CARDS, [])
    stream = read_parquet_stream(spark, f"{tmp_path}/inbox", COLUMN_TYPES[CARDS])
    with pytest.raises(StreamingQueryException, match="the sink is down"):
        await_queries(
            [
                start(
                    stream,
                    fail_batch,
                    f"{tmp_path}/checkpoint",
                    RunOptions("1 second", 3),
                )
            ]
        )
    assert spark.conf.getAll == conf_before
