"""Test that a hot key with a third of all rows is spread across tasks without changing results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from featurekit.operators.joins import find_hot_keys, lookup_join, with_group_totals
from tests.compare import assert_rows_equal

pytestmark = pytest.mark.usefixtures("cluster_plans")

ROW_COUNT = 6_000


@pytest.fixture
def skewed(spark):
    return spark.range(ROW_COUNT, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 7, id) AS key", "id"
    )


def max_hot_key_rows_per_task(df):
    rows = df.select("key", F.spark_partition_id().alias("task")).collect()
    partition_ids = [row.task for row in rows if row.key == 7]
    return max(map(partition_ids.count, set(partition_ids)))


def test_find_hot_keys_returns_only_hot_keys(skewed):
    assert find_hot_keys(skewed, "key") == [7]
    assert find_hot_keys(skewed, "id") == []
    assert find_hot_keys(skewed.where("id < 0"), "key") == []


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_join_spreads_duplicate_rows_across_partitions(spark, skewed, how):
    keys_df = skewed.select("key")
    lookup_df = spark.range(1, ROW_COUNT, 2).selectExpr("id AS key", "-id AS found")
    joined_df = lookup_join(
        keys_df, lookup_df, "key", how, find_hot_keys(keys_df, "key")
    )
    assert_rows_equal(joined_df, keys_df.join(lookup_df, "key", how).collect())
    assert max_hot_key_rows_per_task(joined_df) < ROW_COUNT / 6


def test_group_totals_match_window_sum_without_partition_skew(skewed):
    totals_df = with_group_totals(
        skewed, ["key"], {"total": F.sum("id")}, F.col("key") == 7
    )
    expected_df = skewed.withColumn(
        "total", F.sum("id").over(Window.partitionBy("key"))
    )
    assert_rows_equal(totals_df, expected_df.collect())
    assert max_hot_key_rows_per_task(totals_df.where("total >= 0")) < ROW_COUNT / 6
