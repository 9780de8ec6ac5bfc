"""Default rate feature based on each applicant's k-nearest neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from featurekit.operators.impute import FillValues
from featurekit.operators.neighbours import with_neighbour_means
from featurekit.operators.rows import union_with_source
from featurekit.plans.scorecards import EXTERNAL_SCORES
from featurekit.plans.tables import APPLICANT_ID, APPLICATIONS, TARGET, load_tables


def neighbour_default_rate(
    spark: SparkSession, data_dir: str, count: int = 100
) -> DataFrame:
    """Compute the default rate of each applicant's ``count`` nearest labelled neighbours by external score.

    Applicants are excluded from their own neighbours to prevent target leakage. Missing scores are
    imputed with the training mean, or 0 if the score is missing from every training application.
    """
    train, test = load_tables(spark, data_dir, APPLICATIONS).values()
    means = FillValues.fit(train.select(*EXTERNAL_SCORES)).values
    impute = FillValues({name: mean or 0.0 for name, mean in means.items()}).transform
    columns = APPLICANT_ID, *EXTERNAL_SCORES
    applicants = union_with_source(
        {"train": train.select(*columns), "test": test.select(*columns)}, "split"
    )
    labelled = impute(train).dropna(subset=TARGET)
    return (
        with_neighbour_means(
            impute(applicants), labelled, APPLICANT_ID, EXTERNAL_SCORES, TARGET, count
        )
        .withColumnRenamed("neighbour_mean", "default_rate")
        .select(APPLICANT_ID, "split", "neighbours", "radius", "default_rate")
    )
