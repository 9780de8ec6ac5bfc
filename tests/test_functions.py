import math
import statistics

import pytest
from pyspark.sql import functions as F

from featurekit.functions.arithmetic import (
    divide_up,
    floor_at_zero,
    null_if_positive,
    ratio,
    smoothed_ratio,
)
from featurekit.functions.missing import is_missing
from featurekit.functions.summaries import merge_summaries, get_statistic, summarise
from featurekit.sources.literals import create_literal_df


@pytest.mark.parametrize(
    ("function", "schema", "cases"),
    [
        (ratio, "a int, b int", {(10, 4): 2.5, (10, 0): None, (10, None): None}),
        (smoothed_ratio, "a int, b int", {(10, 0): 10.0, (10, 1): 5.0, (10, -1): None}),
        (smoothed_ratio, "a int, b int", {(0, 2**31 - 1): 0.0}),
        (null_if_positive, "a int", {(9999,): None, (0,): 0, (-5,): -5, (None,): None}),
        (
            floor_at_zero,
            "a double",
            {(-0.2,): 0.0, (0.3,): 0.3, (1.2,): 1.2, (None,): None},
        ),
        (
            divide_up,
            "a bigint, b bigint",
            {(0, 3): 0, (3, 3): 1, (2**60 + 1, 2**60): 2},
        ),
    ],
)
def test_arithmetic_edge_cases(spark, function, schema, cases):
    df = create_literal_df(spark, cases, schema)
    results = df.select(function(*map(F.col, df.columns))).collect()
    assert [row[0] for row in results] == list(cases.values())


def test_only_null_nan_and_empty_string_are_missing(spark):
    rows = [(None, None, None), ("", math.nan, 0), (" ", 0.0, -1), ("NaN", 1.0, 1)]
    df = create_literal_df(spark, rows, "text string, amount float, count int")
    flags = df.select(*(is_missing(df, name) for name in df.columns)).collect()
    assert [sum(row) for row in flags] == [3, 2, 0, 0]


@pytest.mark.parametrize(
    ("left", "right"),
    [
        ([1e9 + 0.25, 1e9 + 0.5], [1e9 + 0.75, 1e9 + 1]),
        ([], [2.0, 5.0]),
        ([3.0, 3.0], []),
    ],
)
def test_merge_summaries_is_numerically_stable(spark, left, right):
    rows = [(value, None) for value in left] + [(None, value) for value in right]
    df = create_literal_df(spark, rows, "a double, b double")
    merged = merge_summaries(summarise(F.col("a")), summarise(F.col("b")))
    result = df.agg(
        *(get_statistic(merged, name) for name in ("count", "min", "mean", "std"))
    )
    values = left + right
    expected = (
        len(values),
        min(values),
        statistics.mean(values),
        statistics.stdev(values),
    )
    assert tuple(result.first()) == pytest.approx(expected, rel=1e-12)
