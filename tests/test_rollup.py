import math

import pytest
from pyspark.sql import functions as F

from featurekit.functions.aggregates import Aggregate
from featurekit.operators.incremental import rollup_as_of
from featurekit.operators.joins import join_features
from featurekit.operators.rollup import rollup
from featurekit.plans import history
from featurekit.sources.literals import create_literal_df
from tests.compare import assert_rows_equal


@pytest.fixture
def children(spark):
    rows = [
        (1, 9, 2.0, "late"),
        (1, 8, 6.0, None),
        (1, 10, math.nan, "x"),
        (2, 7, None, ""),
    ]
    return create_literal_df(
        spark, rows, "parent int, child int, amount double, note string"
    )


def test_named_custom_and_first_aggregates(children):
    spec = {
        "amount": [
            "sum",
            "var",
            Aggregate("range", lambda col: F.max(col) - F.min(col)),
        ]
    }
    result = rollup(children, ["parent"], spec, "p", first_text_by=["child"])
    assert result.columns[1:] == [
        "p_amount_sum",
        "p_amount_var",
        "p_amount_range",
        "p_note_first",
    ]
    assert_rows_equal(result, [(1, 8.0, 8.0, 4.0, None), (2, None, None, None, "")])


@pytest.mark.parametrize(
    ("functions", "message"), [(["avg"], "Unknown"), (["max"] * 2, "twice")]
)
def test_rollup_rejects_invalid_spec(children, functions, message):
    with pytest.raises(ValueError, match=message):
        rollup(children, ["parent"], {"amount": functions})


def test_card_features_are_derived_from_input_schema(spark):
    schema = (
        "sk_id_curr int, sk_id_prev int, sk_id_shop int, months_balance int, fee double"
    )
    features_df = history.build_card_features(
        create_literal_df(spark, [], f"{schema}, brand string")
    )
    source_cols = {
        name.removeprefix("card_").rpartition("_")[0]
        for name in features_df.columns[1:]
    }
    assert source_cols == {"months_balance", "fee", "brand"}


def test_two_level_rollup_averages_means_and_drops_credits_without_months(spark):
    credit_rows = [(10, 1, 100.0), (11, 1, 300.0), (12, 1, 1000.0), (13, 2, 50.0)]
    bureau_df = create_literal_df(
        spark, credit_rows, "sk_id_bureau int, sk_id_curr bigint, amount double"
    )
    bureau_df = bureau_df.withColumns(
        dict.fromkeys(history.BUREAU_SPEC, F.col("amount"))
    )
    month_rows = [(10, 0), (10, -1), (10, -2), (11, -4), (13, -3), (13, -5), (99, -1)]
    months_df = create_literal_df(
        spark, month_rows, "sk_id_bureau int, months_balance int"
    )
    features_df = history.build_bureau_features(
        history.join_credit_month_features(bureau_df, months_df)
    )
    joined_df = join_features(
        spark.range(1, 4).toDF("sk_id_curr"), [features_df], "sk_id_curr"
    )
    assert_rows_equal(
        joined_df.select(
            "sk_id_curr", "bureau_amt_credit_sum_sum", *features_df.columns[-5:]
        ),
        [
            (1, 400.0, -4, 0, -2.5, -7, 1.0),
            (2, 50.0, -5, -3, -4.0, -8, 2.0),
            (3, *[None] * 6),
        ],
    )
    assert history.join_credit_month_features(bureau_df, months_df, "left").count() == 4


def test_rollup_as_of_includes_cutoff_day_and_excludes_later_events(spark):
    rows = [
        (1, -20.0, 1.0),
        (1, -25.0, 3.0),
        (1, -0.5, 1e12),
        (1, math.nan, 5.0),
        (2, 1.0, 5.0),
    ]
    events_df = create_literal_df(spark, rows, "key int, day double, amount double")
    result = rollup_as_of(events_df, "key", "day", "amount", [0, -10, -20, -30])
    assert_rows_equal(
        result.where("cutoff < 0"),
        [(1, cutoff, 2, -20.0, 4.0, 2.0, math.sqrt(2)) for cutoff in (-20, -10)],
    )
    assert_rows_equal(result.where("cutoff = 0").select("key", "row_count"), [(1, 3)])
