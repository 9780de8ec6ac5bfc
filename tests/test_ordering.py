import math
import random

import pytest
from pyspark.sql import functions as F

from featurekit.operators.ordering import (
    exact_quantiles,
    with_running_totals,
    with_row_numbers,
)
from featurekit.sources.literals import create_literal_df
from tests.compare import assert_rows_equal

pytestmark = pytest.mark.usefixtures("cluster_plans")


def test_running_totals_accumulate_across_partitions(spark):
    rng = random.Random(1)
    rows = [(rng.choice("aaaab"), i, rng.randint(-5, 9)) for i in range(400)] + [
        ("c", 0, 1)
    ]
    df = create_literal_df(spark, rows, "part string, at int, amount int")

    def sum_up_to(group, max_index):
        return sum(
            amount
            for row_group, i, amount in rows
            if row_group == group and i <= max_index
        )

    result = with_running_totals(df, ["part"], ["at"], ["amount"])
    assert_rows_equal(
        result.select("part", "at", "running_amount", "total_amount"),
        [
            (group, i, sum_up_to(group, i), sum_up_to(group, math.inf))
            for group, i, _ in rows
        ],
    )


def test_row_numbers_follow_custom_sort_order(spark):
    df = spark.range(300).selectExpr("'all' AS part", "id % 3 AS score", "id")
    ranked_df = with_row_numbers(df, ["part"], [F.desc("score"), "id"]).select(
        "position", "id"
    )
    assert_rows_equal(
        ranked_df,
        enumerate(sorted(range(300), key=lambda key: (-(key % 3), key)), start=1),
    )


@pytest.mark.parametrize("parts", [2, 16])
def test_exact_quantiles_match_nearest_rank_values(spark, parts):
    rng, num_rows = random.Random(2), 1_003
    columns = {
        "distinct": [rng.gauss(0, 1) for _ in range(num_rows)],
        "tied": [
            rng.choice([0.0, 0.0, -0.0, 1.5, rng.random(), math.nan])
            for _ in range(num_rows)
        ],
        "few": [3.0, 1.0, 2.0] + [None] * (num_rows - 3),
        "none": [None] * num_rows,
    }
    df = create_literal_df(
        spark, zip(*columns.values()), ", ".join(f"`{c}` double" for c in columns)
    )
    for name, quantiles in exact_quantiles(df, list(columns), parts).items():
        values = sorted(v for v in columns[name] if v is not None and not math.isnan(v))
        ranks = (math.ceil(i * len(values) / parts) for i in range(1, parts))
        assert quantiles == [values[rank - 1] for rank in ranks if values]
