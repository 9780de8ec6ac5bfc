"""Test the model jobs on the sample tables, mostly with few trees to keep runs fast."""

import json
import math
import os
from statistics import correlation, fmean

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from featurekit.models.boosting import Boosting
from featurekit.plans import scoring
from featurekit.plans.features_sql import FEATURE_TABLE
from featurekit.plans.tables import TEST, TRAIN
from tests.compare import connect_duckdb

FAST_BOOSTING = Boosting(max_depth=3, trees=4)


@pytest.fixture(scope="module")
def labels(sample_dir):
    rows = pq.read_table(f"{sample_dir}/{TRAIN}.parquet").to_pylist()
    return {
        row["sk_id_curr"]: row["target"] for row in rows if row["target"] is not None
    }


@pytest.fixture(scope="module")
def external_scores(sample_dir):
    rows = pq.read_table(f"{sample_dir}/{TEST}.parquet").to_pylist()
    return {row["sk_id_curr"]: row["ext_source_2"] for row in rows}


def assert_plausible_scores(rows, labels, external_scores):
    """Assert one score per applicant, a mean near the default rate, and agreement with external scores."""
    assert sorted(row.sk_id_curr for row in rows) == sorted(external_scores)
    assert all(0 <= row.target < math.inf for row in rows)
    assert 0.5 < fmean(row.target for row in rows) / fmean(labels.values()) < 2
    pairs = [(external_scores[row.sk_id_curr], row.target) for row in rows]
    assert (
        correlation(*zip(*(pair for pair in pairs if pair[0] and pair[0] > 0))) < -0.2
    )


def compute_baseline_rmse(labels, fold):
    mean = fmean(label for key, label in labels.items() if key % 3 != fold)
    return math.sqrt(
        fmean((label - mean) ** 2 for key, label in labels.items() if key % 3 == fold)
    )


def test_default_boosting_config_and_tuning_grid():
    assert Boosting() == Boosting(
        max_depth=5, max_bins=32, trees=100, step=0.1, seed=123456
    )
    assert set(scoring.TUNING_GRID) == {
        Boosting(depth, bins) for depth in (4, 5, 6, 7) for bins in (16, 32, 48)
    }


def test_scores_are_consistent_across_outputs(
    spark, sample_dir, labels, external_scores, tmp_path
):
    rows = sorted(
        scoring.saved_model_rescore(
            spark, sample_dir, str(tmp_path), FAST_BOOSTING
        ).collect()
    )
    assert_plausible_scores(rows, labels, external_scores)
    assert all(row.reloaded_prediction == row.prediction for row in rows)
    scores = {row.sk_id_curr: max(row.prediction, 0) for row in rows}
    saved_scores_df = scoring.read_score_file(spark, f"{tmp_path}/scores.csv")
    assert saved_scores_df.collect() == list(scores.items())

    assert sorted(
        scoring.preview_scores(spark, sample_dir, FAST_BOOSTING).collect()
    ) == [
        (i, row.sk_id_curr, row.prediction, row.target)
        for i, row in enumerate(rows[:20], 1)
    ]

    reasons = scoring.score_reason_codes(spark, sample_dir, FAST_BOOSTING).collect()
    assert {
        row.sk_id_curr: row.target for row in reasons if row.position == 1
    } == scores
    assert all(
        row.contribution > 0 for row in reasons if row.feature or row.position > 1
    )
    highest_risk_id = max(scores, key=scores.get)
    assert any(
        "ext_source" in row.feature
        for row in reasons
        if row.sk_id_curr == highest_risk_id
    )
