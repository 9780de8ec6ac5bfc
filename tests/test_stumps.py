import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from featurekit.models.stumps import boost_stumps
from featurekit.plans.scorecards import boosted_stumps
from featurekit.plans.tables import TRAIN
from featurekit.plans.tables_sql import numbers
from featurekit.sources.literals import create_literal_df
from tests.compare import assert_rows_equal


def reference_boost_stumps(pdf, feature_cols=numbers(TRAIN), stumps=100):
    """Fit boosted stumps by brute force, scanning all rows for each stump's candidate splits."""
    labels, split_masks = pdf["target"].to_numpy(), {}
    for column in sorted(feature_cols):
        values = np.sort(pdf[column].dropna().to_numpy(float))
        for quantile_index in range(1, 16 if len(values) else 0):
            threshold = float(values[math.ceil(quantile_index * len(values) / 16) - 1])
            left_mask = (pdf[column] <= threshold).to_numpy()
            if not left_mask.all():
                split_masks[column, threshold] = left_mask
    residuals = labels - labels.mean()
    for iteration in range(1, stumps + 1):
        gains = {
            split: sum(
                residuals[mask].sum() ** 2 / mask.sum()
                for mask in (left_mask, ~left_mask)
            )
            for split, left_mask in split_masks.items()
        }
        max_gain = max(gains.values())
        best = min(split for split, gain in gains.items() if gain >= max_gain - 1e-9)
        leaf_values = [
            0.1 * residuals[mask].mean()
            for mask in (split_masks[best], ~split_masks[best])
        ]
        residuals = residuals - np.where(split_masks[best], *leaf_values)
        yield iteration, *best, *leaf_values, math.sqrt((residuals**2).mean())


def test_matches_reference_on_wide_table(spark):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(rng.random((150, 300)).round(2)).add_prefix("x")
    feature_cols = list(pdf)
    pdf["target"] = (pdf["x7"] + pdf["x299"] + rng.random(150) > 1.8).astype(int)
    stumps = boost_stumps(
        spark.createDataFrame(pa.table(pdf)), feature_cols, "target", stumps=20
    )
    actual_rows = [
        (iteration, *stump) for iteration, stump in enumerate(stumps, start=1)
    ]
    assert_rows_equal(actual_rows, reference_boost_stumps(pdf, feature_cols, stumps=20))


def test_ties_break_by_column_name_and_missing_values_go_right(spark):
    rows = [(1.0, 1.0, 0), (1.0, 1.0, 0), (None, math.nan, 1)]
    df = create_literal_df(spark, rows, "b double, a double, label int")
    stumps = boost_stumps(df, ["b", "a"], "label", stumps=2, step=1.0)
    assert_rows_equal(
        stumps, [("a", 1.0, -1 / 3, 2 / 3, 0.0), ("a", 1.0, 0.0, 0.0, 0.0)]
    )


@pytest.mark.parametrize("rows", [[], [(2.0, 0), (2.0, 1), (3.0, None)]])
def test_returns_no_stumps_when_no_valid_split_exists(spark, rows):
    assert (
        boost_stumps(
            create_literal_df(spark, rows, "a double, label int"), ["a"], "label"
        )
        == []
    )
