"""Ingest delivered CSV lines as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from featurekit.plans.deliveries import (
    accepted_lines,
    latest_applications,
    parse_deliveries,
    rejected_lines,
    without_accepted_text,
)
from featurekit.plans.tables import APPLICANT_ID
from featurekit.sources.keyed_table import KeyedTable
from featurekit.streaming.runner import (
    RunOptions,
    stage_stream,
    start,
    make_upsert_writer,
)


def start_ingestion(
    lines: DataFrame, folder: str, options: RunOptions = RunOptions()
) -> list[StreamingQuery]:
    """Upsert each applicant's latest application and quarantine invalid lines.

    "Latest" is determined by delivery time, not processing order, so a late-arriving old file
    never overwrites a newer application. ``versions`` counts an applicant's accepted lines.
    Each line is parsed once and staged in ``parsed``, which feeds the applications and quarantine.
    """
    parsed_df = without_accepted_text(parse_deliveries(lines))
    parse_query, staged_df = stage_stream(
        parsed_df, f"{folder}/parsed", f"{folder}/checkpoint/parsed", options
    )
    latest_df = latest_applications(accepted_lines(staged_df)).drop("received_at")
    write_batch = make_upsert_writer(get_applications_table(lines.sparkSession, folder))
    return [
        parse_query,
        start(latest_df, write_batch, f"{folder}/checkpoint/applications", options),
    ]


def get_applications_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the ingestion stream's output table, with one row per applicant."""
    return KeyedTable(spark, f"{folder}/applications", [APPLICANT_ID])


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines rejected so far during ingestion, with their rejection reasons."""
    return rejected_lines(spark.read.parquet(f"{folder}/parsed"))
