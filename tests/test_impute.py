import math

import pytest

from featurekit.operators.impute import FillValues, profile_missing_values
from featurekit.sources.literals import create_literal_df
from tests.compare import assert_rows_equal


@pytest.fixture
def gappy(spark):
    return create_literal_df(
        spark,
        [
            (1, -1, 1.0, "b", math.nan, ""),
            (2, -2, math.nan, "b", None, None),
            (3, None, None, "a", None, None),
            (4, -2, 0.0, "a", None, None),
            (5, None, 5.0, None, None, None),
            (None, None, 2.0, "", None, None),
            (7, -2, 2.0, "", None, None),
        ],
        "id int, whole int, amount double, text string, no_amount double, no_text string",
    )


def test_profile_reports_missing_counts_and_fill_values(gappy):
    profile = profile_missing_values(gappy, exclude=["id"])
    assert profile.row_count == 7
    assert list(profile.missing.values()) == [1, 3, 2, 3, 7, 7]
    # The mean -1.75 is truncated. The mode ignores missing strings; ties go to the smaller value.
    expected = {
        "whole": -1,
        "amount": 2.0,
        "no_amount": None,
        "text": "a",
        "no_text": None,
    }
    assert profile.fill_values.values == expected


def test_imputation_preserves_types_and_existing_values_and_is_idempotent(gappy):
    imputed_df = FillValues.fit(gappy, ["id"]).transform(gappy)
    assert imputed_df.dtypes == gappy.dtypes
    assert_rows_equal(
        imputed_df.where("id IS NULL OR id < 3"),
        [
            (1, -1, 1.0, "b", None, None),
            (2, -2, 2.0, "b", None, None),
            (None, -1, 2.0, "a", None, None),
        ],
    )
    assert_rows_equal(
        FillValues.fit(imputed_df, ["id"]).transform(imputed_df), imputed_df.collect()
    )


def test_fill_values_round_trip_exactly(spark, tmp_path):
    values = FillValues(
        {"amount": 0.1 + 0.2, "whole": -3, "text": 'é "\U0001f600"', "none": None}
    )
    values.save(spark, f"{tmp_path}/fill.json")
    assert FillValues.load(spark, f"{tmp_path}/fill.json") == values


def test_empty_table_yields_null_fill_values(gappy):
    profile = profile_missing_values(gappy.where("false"))
    assert (profile.row_count, set(profile.fill_values.values.values())) == (0, {None})
