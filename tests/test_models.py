"""Test the model layer on small tables whose expected results can be verified by hand."""

import math
import random

import pytest
from featurekit.models.boosting import Boosting, ScoringModel, TrainingSet
from featurekit.models.vectorizer import Vectorizer
from featurekit.sources.literals import create_literal_df
from tests.compare import assert_rows_equal

SINGLE_STUMP = Boosting(max_depth=1, trees=1)


@pytest.fixture(scope="module")
def labelled(spark):
    """Return data whose label depends only on ``kind`` and, more weakly, ``size``."""
    rng, rows = random.Random(5), []
    for key in range(-20, 280):
        kind = rng.choice(["risky", "safe"])
        size = rng.choice([0.0, 1.0, None])
        label = rng.random() < 0.02 + 0.6 * (kind == "risky") + 0.36 * (size == 1)
        rows.append((key, int(label), size, rng.random(), 4, None, kind))
    return create_literal_df(
        spark,
        rows,
        "id int, label int, size double, noise double, flat int, void int, kind string",
    )


@pytest.fixture(scope="module")
def training(labelled):
    return TrainingSet.prepare(
        labelled, "id", Vectorizer.fit(labelled, ["id", "label"])
    )


@pytest.fixture(scope="module")
def model(labelled):
    return ScoringModel.fit(labelled, "id", Boosting(max_depth=3, trees=4))


def test_model_is_independent_of_input_partitioning(labelled, model):
    refitted = ScoringModel.fit(
        labelled.repartition(7), "id", Boosting(max_depth=3, trees=4)
    )
    assert_rows_equal(refitted.predict(labelled), model.predict(labelled).collect())


def test_saved_model_round_trips_and_cannot_be_overwritten(
    spark, labelled, model, tmp_path
):
    with pytest.raises(FileNotFoundError):
        ScoringModel.load(spark, str(tmp_path))
    model.save(spark, str(tmp_path))
    loaded = ScoringModel.load(spark, str(tmp_path))
    assert sorted(loaded.predict(labelled).collect()) == sorted(
        model.predict(labelled).collect()
    )
    with pytest.raises(FileExistsError):
        model.save(spark, str(tmp_path))


def test_training_is_parallel_by_default_and_saves_partition_count(
    spark, labelled, model, tmp_path
):
    assert model.boosting.partitions == max(
        spark.sparkContext.defaultParallelism // 2, 2
    )
    config = Boosting(max_depth=1, trees=1, partitions=3)
    ScoringModel.fit(labelled, "id", config).save(spark, str(tmp_path))
    assert ScoringModel.load(spark, str(tmp_path)).boosting == config
    training_set = TrainingSet.prepare(labelled, "id", model.vectorizer, partitions=5)
    assert training_set.rows.rdd.getNumPartitions() == 5
    with pytest.raises(ValueError, match="5 partitions"):
        training_set.fit(config)


def test_vectorizer_accepts_booleans_and_reports_unsupported_types(spark):
    df = spark.range(3).selectExpr(
        "id", "nullif(id, 2) = 1 AS flag", "current_date() AS day"
    )
    with pytest.raises(ValueError, match=r"day \(date\)"):
        Vectorizer.fit(df, ["id"])
    rows = Vectorizer.fit(df, ["id", "day"]).transform(df).orderBy("id").collect()
    assert [list(row.features) for row in rows] == [[0], [1], [0.5]]
