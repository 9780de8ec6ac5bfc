"""Prepare and score applications as they arrive.

Fitted artifacts and rollups are saved before the stream starts, using only labelled applications
and history. An application's result is therefore independent of the other rows in its micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from featurekit.models.boosting import Boosting, ScoringModel
from featurekit.operators.impute import FillValues
from featurekit.operators.joins import join_features, join_stored
from featurekit.plans.cleaning import reshape_table
from featurekit.plans.features import build_history_features, load_cleaned
from featurekit.plans.history import rollup_pos_cash
from featurekit.plans.ratios import RATIO_INPUTS, RATIOS, with_ratios
from featurekit.plans.scoring import score
from featurekit.plans.tables import (
    APPLICANT_ID,
    HISTORY_TABLES,
    LABEL,
    TARGET,
    TRAIN,
    get_id_and_label_columns,
    load_table,
)
from featurekit.sources.buckets import BucketedTable
from featurekit.sources.files import has_success_marker
from featurekit.sources.scratch import materialize
from featurekit.streaming.runner import (
    RunOptions,
    make_append_writer,
    read_committed_batches,
    start,
)

_FILL_VALUES = "fill_values.json"
_ROLLUPS = "rollups"
_MODEL = "model"
_OUTPUT = "output"


def save_preparation_artifacts(spark: SparkSession, data_dir: str, folder: str) -> None:
    """Save the training means and the loan snapshot rollup, unless they already exist."""
    if _get_rollup_table(spark, folder).is_stored():
        return
    means = FillValues.fit(load_table(spark, data_dir, TRAIN).select(RATIO_INPUTS))
    means.save(spark, f"{folder}/{_FILL_VALUES}")
    BucketedTable.create(
        rollup_pos_cash(spark, data_dir), f"{folder}/{_ROLLUPS}", APPLICANT_ID
    )


def save_scoring_artifacts(
    spark: SparkSession, data_dir: str, folder: str, config: Boosting = Boosting()
) -> None:
    """Save fill values, all history rollups and a fitted model, unless they already exist."""
    if has_success_marker(spark, f"{folder}/{_MODEL}"):
        return
    first_df, *other_dfs = build_history_features(
        load_cleaned(spark, data_dir, HISTORY_TABLES)
    )
    rollups = join_features(first_df, other_dfs, APPLICANT_ID, how="full")
    rollups = BucketedTable.create(rollups, f"{folder}/{_ROLLUPS}", APPLICANT_ID)

    train_df = reshape_table(TRAIN, load_table(spark, data_dir, TRAIN))
    fill_values = FillValues.fit(train_df, get_id_and_label_columns(train_df))
    fill_values.save(spark, f"{folder}/{_FILL_VALUES}")
    labelled_df = _enrich(train_df.where(F.isnotnull(LABEL)), fill_values, rollups)
    model = ScoringModel.fit(materialize(labelled_df), APPLICANT_ID, config)
    model.save(spark, f"{folder}/{_MODEL}")


def start_preparation(
    applications: DataFrame, folder: str, options: RunOptions = RunOptions()
) -> list[StreamingQuery]:
    """Append each application's ratios (computed after imputation) and loan snapshot features."""
    fill_values, rollups = _load_enrichment(applications.sparkSession, folder)
    columns = list(
        dict.fromkeys([APPLICANT_ID, "days_employed", *RATIOS, *rollups.columns()])
    )

    def prepare_batch(batch_df: DataFrame) -> DataFrame:
        return _enrich(batch_df, fill_values, rollups).select(columns)

    input_df = applications.select(APPLICANT_ID, *RATIO_INPUTS)
    write_batch = make_append_writer(f"{folder}/{_OUTPUT}", prepare_batch)
    return [start(input_df, write_batch, f"{folder}/checkpoint", options)]


def start_scoring(
    applications: DataFrame, folder: str, options: RunOptions = RunOptions()
) -> list[StreamingQuery]:
    """Append a score for every application, even with missing values, categories or history."""
    fill_values, rollups = _load_enrichment(applications.sparkSession, folder)
    model = ScoringModel.load(applications.sparkSession, f"{folder}/{_MODEL}")

    def score_batch(batch_df: DataFrame) -> DataFrame:
        enriched_df = _enrich(batch_df, fill_values, rollups)
        return score(model, enriched_df).select(APPLICANT_ID, TARGET)

    write_batch = make_append_writer(f"{folder}/{_OUTPUT}", score_batch)
    return [start(applications, write_batch, f"{folder}/checkpoint", options)]


def read_output(spark: SparkSession, folder: str) -> DataFrame:
    """Read all committed output of the preparation or scoring stream in ``folder``."""
    return read_committed_batches(spark, f"{folder}/{_OUTPUT}")


def _get_rollup_table(spark: SparkSession, folder: str) -> BucketedTable:
    return BucketedTable(spark, f"{folder}/{_ROLLUPS}", APPLICANT_ID)


def _load_enrichment(
    spark: SparkSession, folder: str
) -> tuple[FillValues, BucketedTable]:
    return FillValues.load(spark, f"{folder}/{_FILL_VALUES}"), _get_rollup_table(
        spark, folder
    )


def _enrich(
    applications: DataFrame, fill_values: FillValues, rollups: BucketedTable
) -> DataFrame:
    prepared_df = with_ratios(fill_values.transform(applications))
    return join_stored(prepared_df, rollups.buckets_of(applications), APPLICANT_ID)
