"""Simple, deterministic baselines for benchmarking the boosted model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekit.models.logistic import LogisticScorecard
from featurekit.models.metrics import score_bands, discrimination_metrics
from featurekit.models.stumps import boost_stumps
from featurekit.models.validation import baseline_errors
from featurekit.operators.columns import infer_column_roles
from featurekit.plans.scoring import get_next_model_dir, materialize_feature_splits
from featurekit.plans.tables import (
    APPLICANT_ID,
    LABEL,
    TARGET,
    TRAIN,
    get_id_and_label_columns,
    load_table,
)
from featurekit.sources.literals import create_literal_df
from featurekit.sources.scratch import create_scratch_dir

# Third-party credit scores from 0 to 1; lower is riskier.
EXTERNAL_SCORES = ("ext_source_1", "ext_source_2", "ext_source_3")

_LENDING_COLUMN_NAMES = {
    "column_name": "score_name",
    "band": "decile",
    "rows": "applicants",
    "positives": "defaults",
    "rate": "default_rate",
}

_STUMP_SCHEMA = """
    round_no int, column_name string, threshold double,
    left_step double, right_step double, rmse double
"""


def baseline_cv_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cross-validated RMSE for a constant baseline and each categorical column's default rates."""
    train = load_table(spark, data_dir, TRAIN)
    return baseline_errors(
        train, APPLICANT_ID, TARGET, infer_column_roles(train).categorical
    )


def boosted_stumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 100 boosted decision stumps on numerical application columns and return one row per stump."""
    train = load_table(spark, data_dir, TRAIN)
    stumps = boost_stumps(
        train,
        infer_column_roles(train, get_id_and_label_columns(train)).numerical,
        TARGET,
    )
    rows = ((round_no, *stump) for round_no, stump in enumerate(stumps, start=1))
    return create_literal_df(spark, rows, _STUMP_SCHEMA)


def logistic_scorecard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a regularised logistic regression, then predict unlabelled default probabilities.

    Uses all numerical features and the application's categorical columns. If the labelled data
    does not contain both classes, probabilities are NULL and no model is saved.
    """
    labelled, unlabelled = materialize_feature_splits(spark, data_dir)
    history_categoricals = (
        name
        for name in infer_column_roles(labelled).categorical
        if name.endswith("_first")
    )
    labelled = labelled.where(F.col(LABEL).isin(0, 1)).drop(*history_categoricals)
    if labelled.select(LABEL).distinct().count() < 2:
        return unlabelled.select(
            APPLICANT_ID, F.lit(None).cast("double").alias("probability")
        )
    model_dir = get_next_model_dir(
        spark, output_dir or create_scratch_dir(spark, "logistic")
    )
    LogisticScorecard.fit(labelled, APPLICANT_ID).save(spark, model_dir)
    scorecard = LogisticScorecard.load(spark, model_dir)
    return scorecard.predict(unlabelled).select(APPLICANT_ID, "probability")


def evaluate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RMSE, exact ROC AUC and Kolmogorov-Smirnov statistic of each external score."""
    train = load_table(spark, data_dir, TRAIN)
    return discrimination_metrics(train, EXTERNAL_SCORES, TARGET).withColumnsRenamed(
        _LENDING_COLUMN_NAMES
    )


def score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report default counts and capture rates by decile of each external score, riskiest first."""
    train = load_table(spark, data_dir, TRAIN)
    deciles = score_bands(train, EXTERNAL_SCORES, APPLICANT_ID, TARGET, bands=10)
    return deciles.withColumnsRenamed(_LENDING_COLUMN_NAMES)
