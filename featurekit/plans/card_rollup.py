"""Update card features incrementally as new months arrive, without rereading history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekit.operators.columns import infer_column_roles
from featurekit.operators.incremental import (
    expand_summaries,
    merge_into_stored,
    summarise_rows,
)
from featurekit.plans.history import SUMMARY_STATISTICS
from featurekit.plans.tables import APPLICANT_ID, get_id_and_label_columns
from featurekit.sources.keyed_table import KeyedTable


class CardRollupStore:
    """A directory-backed store of mergeable summaries of each applicant's monthly card records.

    Merges are atomic and idempotent: an interrupted merge leaves the previous table intact, and a
    repeated delivery is applied only once.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._table = KeyedTable(spark, folder, [APPLICANT_ID])

    def start(self, cards: DataFrame) -> bool:
        """Initialise the store from existing history. Returns False if already initialised."""
        summaries = _summarise(cards).withColumn("starting_rows", F.col("row_count"))
        return self._table.upsert(summaries, "start")

    def merge(self, cards: DataFrame, delivery_id: str) -> bool:
        """Merge new monthly records. Returns False if this delivery id was already merged."""
        change_id = f"delivery-{delivery_id}"
        if self._table.has_applied(change_id):
            return False
        merged = merge_into_stored(_summarise(cards), self._table.read(), APPLICANT_ID)
        return self._table.upsert(merged, change_id)

    def features(self) -> DataFrame:
        """Return statistics over all months so far, equivalent to a full recompute.

        ``outcome`` indicates whether deliveries inserted, updated or kept the applicant's row.
        """
        outcome = (
            F.when(F.isnull("starting_rows"), "inserted")
            .when(F.col("starting_rows") < F.col("row_count"), "updated")
            .otherwise("kept")
        )
        stored = self._table.read()
        summary_cols = stored.drop(APPLICANT_ID, "starting_rows").columns
        with_outcome = stored.select(
            APPLICANT_ID, outcome.alias("outcome"), *summary_cols
        )
        return expand_summaries(with_outcome, SUMMARY_STATISTICS, "card")


def _summarise(cards: DataFrame) -> DataFrame:
    return summarise_rows(
        cards,
        APPLICANT_ID,
        infer_column_roles(cards, get_id_and_label_columns(cards)).numerical,
    )
