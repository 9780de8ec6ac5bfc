"""Logistic regression scorecard with one weight per standardised numeric feature and category."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekit.functions.missing import null_if_missing
from featurekit.models.boosting import LABEL
from featurekit.models.vectorizer import FEATURES_COLUMN, Vectorizer
from featurekit.operators.columns import infer_column_roles
from featurekit.operators.reshape import unpivot_by_position
from featurekit.sources.files import (
    has_success_marker,
    write_success_marker,
    read_json,
    write_json,
)

# Features with a standard deviation below this are treated as constant.
_MIN_STDDEV = 1e-6


@dataclass(frozen=True)
class LogisticScorecard:
    """A logistic regression model bundled with its fitted preprocessing.

    ``scaling`` maps each numeric column to its mean and standard deviation. Constant columns map
    to None and are encoded as 0.
    """

    vectorizer: Vectorizer
    scaling: dict[str, tuple[float, float] | None]
    regression: LogisticRegressionModel | None

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, key: str, penalty: float = 0.005
    ) -> LogisticScorecard:
        """Minimise the mean log loss of ``label`` plus ``penalty`` times the squared weights."""
        numeric_cols = infer_column_roles(labelled_df, (key, LABEL)).numerical
        values = [
            null_if_missing(labelled_df, name).cast("double") for name in numeric_cols
        ]
        grouped = unpivot_by_position(labelled_df, values).groupBy("at")
        scaling = dict.fromkeys(numeric_cols) | {
            numeric_cols[index]: (mean, stddev)
            for index, mean, stddev in grouped.agg(
                F.avg("value"), F.stddev_pop("value")
            ).collect()
            if stddev >= _MIN_STDDEV
        }
        unfitted = cls(
            Vectorizer.fit(labelled_df, (key, LABEL), exact=True), scaling, None
        )
        # MLlib halves the L2 penalty, and its standardization would also scale one-hot features.
        regression = LogisticRegression(
            labelCol=LABEL,
            regParam=2 * penalty,
            standardization=False,
            maxIter=2000,
            tol=1e-10,
        )
        return replace(
            unfitted, regression=regression.fit(unfitted._vectorize(labelled_df))
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Replace the feature columns with the ``probability`` of label 1."""
        features_df = self._vectorize(df)
        probability = vector_to_array(F.col("probability"))[1].alias("probability")
        return self.regression.transform(features_df).select(
            *features_df.drop(FEATURES_COLUMN).columns, probability
        )

    def weights(self) -> dict[str, float]:
        """Return the coefficients by feature name, using ``column=value`` for categories."""
        encoder, suffixes = self.vectorizer.categories, {}
        if encoder:
            rows = encoder.dictionary.select(
                "column_name", "category_index", "value"
            ).collect()
            suffixes = {(name, index): f"={value}" for name, index, value in rows}
        feature_names = (
            name + suffixes.get((name, index), "")
            for name, width in self.vectorizer.widths.items()
            for index in range(width)
        )
        return dict(
            zip(
                feature_names,
                self.regression.coefficients.toArray().tolist(),
                strict=True,
            )
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model, writing its intercept, weights and scaling to ``scorecard.json``."""
        if has_success_marker(spark, folder):
            raise FileExistsError(f"{folder} already holds a model")
        scorecard = {"intercept": self.regression.intercept, "weights": self.weights()}
        write_json(
            spark, f"{folder}/scorecard.json", scorecard | {"scaling": self.scaling}
        )
        self.vectorizer.save(spark, folder)
        self.regression.write().overwrite().save(f"{folder}/regression")
        write_success_marker(spark, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LogisticScorecard:
        """Load a scorecard from its self-contained directory."""
        if not has_success_marker(spark, folder):
            raise FileNotFoundError(f"{folder} holds no finished model")
        return cls(
            Vectorizer.load(spark, folder),
            read_json(spark, f"{folder}/scorecard.json")["scaling"],
            LogisticRegressionModel.load(f"{folder}/regression"),
        )

    def _vectorize(self, df: DataFrame) -> DataFrame:
        scaled_cols = {
            name: (
                F.zeroifnull((null_if_missing(df, name) - stats[0]) / stats[1])
                if stats
                else F.lit(0.0)
            )
            for name, stats in self.scaling.items()
        }
        return self.vectorizer.transform(df.withColumns(scaled_cols))
