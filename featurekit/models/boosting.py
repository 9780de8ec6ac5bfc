"""Gradient-boosted regression trees: training, scoring and model persistence."""

from __future__ import annotations

import math
from collections.abc import Collection
from dataclasses import asdict, dataclass, replace

from pyspark.ml.feature import VectorSlicer
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession

from featurekit.models.vectorizer import FEATURES_COLUMN, Vectorizer, VectorLayout
from featurekit.sources.files import (
    has_success_marker,
    write_success_marker,
    read_json,
    write_json,
)
from featurekit.sources.scratch import checkpoint

LABEL, PREDICTION = "label", "prediction"

# Large enough to aggregate all nodes of a tree level in a single pass over the data.
_HISTOGRAM_MEMORY_MB = 1024

# Row count times vector size. MLlib stores four bytes per entry, so a cached block is 64 MB.
_ENTRIES_PER_PARTITION = 1 << 24


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters for gradient boosting. The loss is always squared error.

    ``partitions`` is the number of training data partitions. It defaults to half the cluster's
    cores, with a minimum of two; large tables use a multiple of that to bound the partition size.
    MLlib samples each partition to compute bin boundaries, so the partition count affects the
    trees just as the seed does. It is saved with the model; pass the same value to reproduce a fit
    on another cluster. Fits that hold out a fold do not depend on it.
    """

    max_depth: int = 5
    max_bins: int = 32
    trees: int = 100
    step: float = 0.1
    seed: int = 123456
    partitions: int | None = None


@dataclass(frozen=True)
class TrainingSet:
    """Checkpointed training data (key, ``label`` and ``features``), reusable across fits."""

    rows: DataFrame
    key: str
    layout: VectorLayout
    partitions: int

    @classmethod
    def prepare(
        cls,
        labelled_df: DataFrame,
        key: str,
        vectorizer: Vectorizer,
        partitions: int | None = None,
    ) -> TrainingSet:
        """Vectorize and checkpoint the training data.

        Rows are repartitioned by key and sorted within partitions, so the model does not depend
        on the input partitioning.
        """
        if not vectorizer.layout.columns or not (row_count := labelled_df.count()):
            raise ValueError("There are no labelled rows with features to learn from")
        min_partitions = max(
            labelled_df.sparkSession.sparkContext.defaultParallelism // 2, 2
        )
        num_entries = row_count * sum(vectorizer.widths.values())
        partitions = partitions or min_partitions * math.ceil(
            num_entries / (min_partitions * _ENTRIES_PER_PARTITION)
        )
        sorted_df = labelled_df.repartition(partitions, key).sortWithinPartitions(key)
        train_df = checkpoint(
            vectorizer.transform(sorted_df).select(key, LABEL, FEATURES_COLUMN)
        )
        return cls(train_df, key, vectorizer.layout, partitions)

    def where(self, condition: Column) -> TrainingSet:
        """Return a training set filtered by the condition."""
        return replace(self, rows=self.rows.where(condition))

    def with_only(self, columns: Collection[str]) -> TrainingSet:
        """Return a training set with feature vectors sliced to the given columns."""
        spans = {
            name: span for name, span in self.layout.entries.items() if name in columns
        }
        indices = self.layout.entries_of(columns)
        slicer = VectorSlicer(
            inputCol="_all", outputCol=FEATURES_COLUMN, indices=indices
        )
        sliced_df = slicer.transform(
            self.rows.withColumnRenamed(FEATURES_COLUMN, "_all")
        ).drop("_all")
        layout = VectorLayout({name: len(span) for name, span in spans.items()})
        return replace(self, rows=sliced_df, layout=layout)

    def fit(self, config: Boosting) -> GBTRegressionModel:
        """Train the model. MLlib checkpoints intermediate predictions in the shared directory."""
        if config.partitions not in (None, self.partitions):
            raise ValueError(
                f"These rows were prepared for {self.partitions} partitions"
            )
        return GBTRegressor(
            featuresCol=FEATURES_COLUMN,
            labelCol=LABEL,
            predictionCol=PREDICTION,
            lossType="squared",
            maxDepth=config.max_depth,
            maxBins=config.max_bins,
            maxIter=config.trees,
            stepSize=config.step,
            seed=config.seed,
            maxMemoryInMB=_HISTOGRAM_MEMORY_MB,
        ).fit(self.rows)


@dataclass(frozen=True)
class ScoringModel:
    """A GBT model bundled with the fill values, categories and feature order used in training."""

    vectorizer: Vectorizer
    trees: GBTRegressionModel
    boosting: Boosting

    @classmethod
    def fit(cls, labelled_df: DataFrame, key: str, config: Boosting) -> ScoringModel:
        """Train a model to predict ``label`` from all other columns except the key."""
        vectorizer = Vectorizer.fit(labelled_df, exclude=(key, LABEL))
        training_set = TrainingSet.prepare(
            labelled_df, key, vectorizer, config.partitions
        )
        return cls.fit_prepared(training_set, vectorizer, config)

    @classmethod
    def fit_prepared(
        cls, training_set: TrainingSet, vectorizer: Vectorizer, config: Boosting
    ) -> ScoringModel:
        """Train a model on data already transformed by ``vectorizer``."""
        resolved_config = replace(config, partitions=training_set.partitions)
        return cls(vectorizer, training_set.fit(config), resolved_config)

    def predict(self, df: DataFrame) -> DataFrame:
        """Replace the feature columns with the raw ``prediction``."""
        return self.trees.transform(self.vectorizer.transform(df)).drop(FEATURES_COLUMN)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model. Overwrite a partial write, but raise if a complete model exists."""
        if has_success_marker(spark, folder):
            raise FileExistsError(f"{folder} already holds a model")
        self.vectorizer.save(spark, folder)
        write_json(spark, f"{folder}/boosting.json", asdict(self.boosting))
        self.trees.write().overwrite().save(f"{folder}/trees")
        write_success_marker(spark, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ScoringModel:
        """Load a model from its self-contained directory."""
        if not has_success_marker(spark, folder):
            raise FileNotFoundError(f"{folder} holds no finished model")
        return cls(
            Vectorizer.load(spark, folder),
            GBTRegressionModel.load(f"{folder}/trees"),
            Boosting(**read_json(spark, f"{folder}/boosting.json")),
        )
