"""Training and scoring stages: fit boosted trees, save them, and score new applicants.

A score is the regression prediction of the 0/1 label, with negative values clipped to 0. It ranks
risk and has no upper bound; it is not a calibrated probability.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict
from functools import partial

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekit.concurrency import map_concurrently
from featurekit.functions.arithmetic import floor_at_zero
from featurekit.models.boosting import PREDICTION, Boosting, ScoringModel, TrainingSet
from featurekit.models.explain import top_contributions, value_of
from featurekit.models.validation import (
    best_trial,
    cross_validate,
    settings_grid,
    validate_and_refit,
)
from featurekit.models.vectorizer import Vectorizer
from featurekit.operators.rows import (
    nullify_missing,
    get_first_n_rows,
    split_on_label,
    union_with_source,
)
from featurekit.plans.cleaning import reshape_table
from featurekit.plans.deliveries import FIELDS, ingest, latest_applications
from featurekit.plans.encoding import (
    read_categories,
    read_encoded_splits,
    write_encoded_splits,
)
from featurekit.plans.features import (
    build_feature_table,
    clean_tables,
    assemble_feature_table,
)
from featurekit.plans.recipe import Recipe
from featurekit.plans.tables import (
    APPLICANT_ID,
    RAW_APPLICATION_LINES,
    LABEL,
    TARGET,
    TEST,
    UNLABELLED,
    has_table,
    load_table,
    load_tables,
)
from featurekit.sources.csv import read_typed_csv, write_sorted_csv
from featurekit.sources.files import has_success_marker, list_names, write_json
from featurekit.sources.scratch import materialize, create_scratch_dir

# Hyperparameter search space: tree depths and bin counts.
TREE_DEPTHS = (4, 5, 6, 7)
BIN_COUNTS = (16, 32, 48)
TUNING_GRID = settings_grid(TREE_DEPTHS, BIN_COUNTS)

PREVIEW_ROWS = 20
REASONS_PER_APPLICANT = 4


def materialize_feature_splits(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Materialize the feature table for reuse and return its labelled and unlabelled splits."""
    return split_on_label(
        materialize(build_feature_table(spark, data_dir)), LABEL, UNLABELLED
    )


def tune_model(
    train: DataFrame,
    recipe: Recipe,
    folder: str,
    grid: Sequence[Boosting] = TUNING_GRID,
) -> None:
    """Run a cross-validated grid search, refit the best model on all rows and save it to ``folder``.

    The preprocessing ``recipe`` is saved with the model, so the directory is self-contained.
    Per-fold RMSE for every configuration is written to ``tuning.json`` in the same directory.
    """
    spark = train.sparkSession
    if has_success_marker(spark, folder):
        raise FileExistsError(f"{folder} already holds a model")
    vectorizer = Vectorizer.fit(train, exclude=(APPLICANT_ID, LABEL))
    training_set = TrainingSet.prepare(
        train, APPLICANT_ID, vectorizer, grid[0].partitions
    )
    refit = partial(ScoringModel.fit_prepared, training_set, vectorizer)
    trials, model = validate_and_refit(training_set, grid, refit)
    best = best_trial(trials)
    tuning_results = [
        asdict(trial.boosting)
        | {"fold_rmse": trial.fold_rmse, "is_best": trial is best}
        for trial in trials
    ]
    write_json(spark, f"{folder}/tuning.json", tuning_results)
    recipe.save(spark, folder)
    model.save(spark, folder)


def score(model: ScoringModel, applicants: DataFrame) -> DataFrame:
    """Return each applicant's ID, raw ``prediction`` and score (as ``target``)."""
    return model.predict(applicants).select(
        APPLICANT_ID, PREDICTION, floor_at_zero(F.col(PREDICTION)).alias(TARGET)
    )


def write_score_file(scores: DataFrame, path: str) -> None:
    """Overwrite the scores CSV, sorted by ID and with the header ``SK_ID_CURR,TARGET``."""
    output_df = scores.select(APPLICANT_ID, TARGET).toDF(
        APPLICANT_ID.upper(), TARGET.upper()
    )
    write_sorted_csv(output_df, path, APPLICANT_ID.upper())


def read_score_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a scores CSV written by ``write_score_file``."""
    return read_typed_csv(spark, path, {APPLICANT_ID: "bigint", TARGET: "double"})


def train_and_score(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grid: Sequence[Boosting] = TUNING_GRID,
) -> DataFrame:
    """Tune on the encoded train split, then score the test split with the saved model."""
    run_dir = output_dir or create_scratch_dir(spark, "scoring")
    cleaned_tables = clean_tables(spark, data_dir)
    feature_table = assemble_feature_table(
        {table: df for table, (df, _) in cleaned_tables.items()}
    )
    write_encoded_splits(materialize(feature_table), f"{run_dir}/encoded")
    train, test = read_encoded_splits(spark, f"{run_dir}/encoded")
    model_dir = get_next_model_dir(spark, run_dir)
    recipe = Recipe.of(cleaned_tables, read_categories(spark, f"{run_dir}/encoded"))
    tune_model(train, recipe, model_dir, grid)
    write_score_file(
        score(ScoringModel.load(spark, model_dir), test), f"{run_dir}/scores.csv"
    )
    return read_score_file(spark, f"{run_dir}/scores.csv")


def score_with_saved_model(
    spark: SparkSession, model_dir: str, data_dir: str, output_dir: str
) -> DataFrame:
    """Score applicants with a previously tuned model and overwrite ``scores.csv``.

    Nothing is fitted and no training data is read, so each score depends only on the model and that
    applicant's records. ``source`` is ``test`` for test applications. If ``data_dir`` has raw application
    lines, their new applicants are also scored, as ``delivered``, and invalid lines are written to
    ``delivery/quarantine.parquet``. A missing model, table or column fails before any write.
    """
    model = ScoringModel.load(spark, model_dir)
    recipe = Recipe.load(spark, model_dir)
    tables = recipe.load_inputs(spark, data_dir)
    applications = tables[TEST].withColumn("_source", F.lit("test"))
    if has_table(spark, data_dir, RAW_APPLICATION_LINES):
        valid_records = ingest(
            load_table(spark, data_dir, RAW_APPLICATION_LINES), f"{output_dir}/delivery"
        )
        new_applications = latest_applications(valid_records).join(
            applications, APPLICANT_ID, "left_anti"
        )
        delivered = new_applications.select(
            *FIELDS, F.lit("delivered").alias("_source")
        )
        applications = applications.unionByName(delivered, allowMissingColumns=True)
    predictions = model.predict(recipe.encode(tables | {TEST: applications}))
    score_col = floor_at_zero(F.col(PREDICTION)).alias(TARGET)
    scores = materialize(
        predictions.select(APPLICANT_ID, F.col("_source").alias("source"), score_col)
    )
    write_score_file(scores, f"{output_dir}/scores.csv")
    return scores


def batch_score(
    spark: SparkSession, data_dir: str, boosting: Boosting = Boosting()
) -> DataFrame:
    """Fit one untuned model and score every unlabelled applicant, without saving the model or scores."""
    labelled, unlabelled = materialize_feature_splits(spark, data_dir)
    return score(ScoringModel.fit(labelled, APPLICANT_ID, boosting), unlabelled)


def preview_scores(
    spark: SparkSession, data_dir: str, boosting: Boosting = Boosting()
) -> DataFrame:
    """Return scores for the first 20 applicants by ID, as a spot check before publishing."""
    return get_first_n_rows(
        batch_score(spark, data_dir, boosting), APPLICANT_ID, PREVIEW_ROWS
    )


def saved_model_rescore(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Save and reload a model, write the reloaded model's scores, and return both models' predictions."""
    run_dir = output_dir or create_scratch_dir(spark, "rescore")
    labelled, unlabelled = materialize_feature_splits(spark, data_dir)
    fitted_model = ScoringModel.fit(labelled, APPLICANT_ID, boosting)
    model_dir = get_next_model_dir(spark, run_dir)
    fitted_model.save(spark, model_dir)
    reloaded_scores = score(ScoringModel.load(spark, model_dir), unlabelled)
    write_score_file(reloaded_scores, f"{run_dir}/scores.csv")
    return (
        fitted_model.predict(unlabelled)
        .select(APPLICANT_ID, PREDICTION)
        .join(
            reloaded_scores.withColumnRenamed(PREDICTION, "reloaded_prediction"),
            APPLICANT_ID,
        )
    )


def calibrate_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Calibrate scores to default probabilities using isotonic regression on out-of-fold scores.

    Labelled applicants are scored out of fold, and unlabelled ones by a model fitted on all labelled
    rows. ``probability`` is the best non-decreasing fit of the labels to the out-of-fold scores, with
    linear interpolation. The calibration model is saved under ``calibration`` in the model directory.
    """
    labelled, unlabelled = materialize_feature_splits(spark, data_dir)
    vectorizer = Vectorizer.fit(labelled, exclude=(APPLICANT_ID, LABEL))
    training_set = TrainingSet.prepare(
        labelled, APPLICANT_ID, vectorizer, boosting.partitions
    )
    fit_tasks = (
        partial(cross_validate, training_set, [boosting]),
        partial(ScoringModel.fit_prepared, training_set, vectorizer, boosting),
    )
    (trial,), model = map_concurrently(spark, lambda task: task(), fit_tasks)
    test_predictions = model.predict(unlabelled).withColumn(LABEL, F.lit(None))
    splits = {
        "train": trial.out_of_fold().select(test_predictions.columns),
        "test": test_predictions,
    }
    score_col = floor_at_zero(F.col(PREDICTION)).alias("score")
    scores = materialize(
        union_with_source(splits, "split").select(
            APPLICANT_ID, "split", LABEL, score_col
        )
    )
    if trial.mean_rmse is None:
        return scores.withColumn("probability", F.lit(None).cast("double"))
    regression = IsotonicRegression(
        featuresCol="score", labelCol=LABEL, predictionCol="probability"
    )
    calibration_model = regression.fit(scores.where(F.col("split") == "train"))
    model_dir = get_next_model_dir(
        spark, output_dir or create_scratch_dir(spark, "calibrated")
    )
    calibration_model.save(f"{model_dir}/calibration")
    model.save(spark, model_dir)
    return calibration_model.transform(scores)


def score_reason_codes(
    spark: SparkSession, data_dir: str, boosting: Boosting = Boosting()
) -> DataFrame:
    """Return up to four features that most increased each applicant's risk, ranked by contribution.

    ``contribution`` is the amount the feature adds to ``base_value``, the prediction for an average
    applicant. ``feature_value`` is computed from the applicant's records without imputation.
    ``was_filled`` is true if the model input differed because some or all source values were missing.
    Applicants with no positive contributions get a single row with a NULL feature.
    """
    labelled, unlabelled = materialize_feature_splits(spark, data_dir)
    model = ScoringModel.fit(labelled, APPLICANT_ID, boosting)
    feature_columns = list(model.vectorizer.widths)
    raw_tables = load_tables(
        spark, data_dir, then=lambda name, df: nullify_missing(reshape_table(name, df))
    )
    _, raw_features = split_on_label(
        materialize(assemble_feature_table(raw_tables)), LABEL, UNLABELLED
    )
    raw_value = F.col("_given")
    model_input = F.col("value")
    # Compare with a tolerance: floating-point sums over the same rows can differ slightly.
    abs_diff = F.abs(raw_value.try_cast("double") - model_input.try_cast("double"))
    matches_raw = (raw_value == model_input) | (
        abs_diff <= 1e-9 * (1 + F.abs(model_input.try_cast("double")))
    )
    reason_columns = {
        "feature": F.col("column_name"),
        "feature_value": raw_value,
        "was_filled": ~F.coalesce(matches_raw, F.lit(False)),
        "contribution": F.col("contribution"),
    }
    increases_risk = F.col("contribution") > 0
    return (
        top_contributions(model, unlabelled, APPLICANT_ID, REASONS_PER_APPLICANT)
        .where(increases_risk | (F.col("position") == 1))
        .join(
            raw_features.select(
                APPLICANT_ID, F.struct(*feature_columns).alias("_cells")
            ),
            APPLICANT_ID,
        )
        .withColumn("_given", value_of("_cells", feature_columns, F.col("column_name")))
        .select(
            APPLICANT_ID,
            "position",
            *(
                F.when(increases_risk, value).alias(name)
                for name, value in reason_columns.items()
            ),
            "base_value",
            floor_at_zero(F.col(PREDICTION)).alias(TARGET),
        )
    )


def get_next_model_dir(spark: SparkSession, folder: str) -> str:
    """Return the next ``models/<version>`` path. Reruns overwrite scores but keep earlier models."""
    versions = [
        int(name) for name in list_names(spark, f"{folder}/models") if name.isdigit()
    ]
    return f"{folder}/models/{max(versions, default=0) + 1:04d}"
