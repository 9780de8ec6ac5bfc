import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from featurekit.sources.keyed_table import KeyedTable
from featurekit.sources.literals import create_literal_df
from tests.compare import assert_rows_equal


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path), ["key"], compact_after=2)


def rows(spark, values):
    return create_literal_df(spark, values.items(), "key int, value int")


def test_upsert_keeps_latest_value_per_key_across_compactions(spark, table, tmp_path):
    rng, expected = random.Random(3), {}
    for step in range(7):
        changes = dict.fromkeys(
            rng.sample([None, *range(6)], 3), rng.choice([step, None])
        )
        assert table.upsert(rows(spark, changes), f"step-{step}")
        expected |= changes
        assert_rows_equal(table.read(), expected.items())
    *older_dirs, latest_dir = sorted(map(str, tmp_path.iterdir()))
    assert table.superseded() == older_dirs
    assert all(latest_dir in path for path in table.read().inputFiles())


def test_large_table_is_fully_rewritten_only_after_large_changes(
    spark, table, tmp_path
):
    large_df = spark.range(20_000).selectExpr("int(id) AS key", "hash(id) AS value")
    table.upsert(large_df, "start")
    expected = dict(large_df.collect())
    for step in range(3):
        changes = {0: step, -step - 1: None}
        table.upsert(rows(spark, changes), f"step-{step}")
        expected |= changes
    assert_rows_equal(table.read(), expected.items())
    snapshot_dir, *delta_dirs, compacted_dir = sorted(tmp_path.iterdir())
    assert [*tmp_path.glob("*-full-*")] == [snapshot_dir]
    assert spark.read.parquet(str(compacted_dir)).count() == 4
    assert table.superseded() == list(map(str, delta_dirs))

    table.upsert(large_df.withColumn("value", F.hash("value")), "all")
    assert all("-full-all" in path for path in table.read().inputFiles())
    assert table.read().count() == len(expected)


def test_duplicate_change_id_is_ignored_after_compaction(spark, table):
    for step in range(4):
        table.upsert(rows(spark, {1: step}), f"step-{step}")
    assert not table.upsert(rows(spark, {1: 99}), "step-1")
    assert_rows_equal(table.read(), [(1, 3)])


def test_failed_upsert_leaves_table_unchanged_and_can_be_retried(spark, table):
    table.upsert(rows(spark, {1: 1, 2: 2}), "start")
    changes_df = rows(spark, {2: 20, 3: 30})
    with pytest.raises(PySparkException):
        table.upsert(
            changes_df.withColumn("value", F.raise_error("stopped").cast("int")), "next"
        )
    assert_rows_equal(table.read(), [(1, 1), (2, 2)])
    assert table.upsert(changes_df, "next")
    assert_rows_equal(table.read(), [(1, 1), (2, 20), (3, 30)])


def test_uncommitted_write_is_ignored(spark, table, tmp_path):
    table.upsert(rows(spark, {1: 1}), "start")
    table.upsert(rows(spark, {1: 2}), "next")
    next(tmp_path.glob("*-next/_SUCCESS")).unlink()
    assert_rows_equal(table.read(), [(1, 1)])
    assert not table.has_applied("next")


def test_read_provides_snapshot_isolation(spark, table):
    table.upsert(rows(spark, {1: 1}), "start")
    snapshot_df = table.read()
    table.upsert(rows(spark, {1: 2}), "next")
    assert_rows_equal(snapshot_df, [(1, 1)])


def test_raises_on_missing_table_or_invalid_change_id(spark, table):
    with pytest.raises(FileNotFoundError):
        table.read()
    with pytest.raises(ValueError, match="change id"):
        table.upsert(rows(spark, {}), "../elsewhere")
