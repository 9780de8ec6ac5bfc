"""The cleaning stage: prune and label applications, and impute missing values in every table."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekit.concurrency import map_concurrently
from featurekit.operators.columns import (
    infer_column_roles,
    drop_matching_columns,
    move_column_to_end,
)
from featurekit.operators.impute import (
    FillValues,
    MissingValueStats,
    profile_missing_values,
)
from featurekit.plans.tables import (
    ALL_TABLES,
    LABEL,
    TARGET,
    TEST,
    TRAIN,
    UNLABELLED,
    find_csv,
    get_id_and_label_columns,
    load_csv,
    load_table,
)
from featurekit.sources.csv import read_typed_csv, write_csv
from featurekit.sources.files import exists, has_success_marker, read_json, write_json
from featurekit.sources.literals import create_literal_df
from featurekit.sources.scratch import create_scratch_dir

# Column name substrings for statistics on an applicant's building, which are mostly missing.
BUILDING_STATISTICS = ("avg", "mode", "medi")


class CleaningReport(NamedTuple):
    """Cleaning metrics for one table. The last three fields are cell counts."""

    table_name: str
    row_count: int
    columns_in: int
    columns_out: int
    numbers_filled: int
    texts_filled: int
    missing_left: int


class CleanedTable(NamedTuple):
    """A table's cleaned rows and the fill values used for imputation."""

    rows: DataFrame
    fill_values: FillValues


_REPORT_SCHEMA = """
    table_name string, row_count bigint, columns_in int, columns_out int,
    numbers_filled bigint, texts_filled bigint, missing_left bigint
"""


def with_label(table: str, applications: DataFrame) -> DataFrame:
    """Add ``label`` as the last column: the target, or the unlabelled sentinel for test rows."""
    if table == TEST:
        return applications.withColumn(LABEL, F.lit(UNLABELLED))
    return move_column_to_end(applications.withColumnRenamed(TARGET, LABEL), LABEL)


def reshape_table(table: str, raw: DataFrame) -> DataFrame:
    """Prune and label application tables to a common schema. History tables are unchanged."""
    if table in (TRAIN, TEST):
        return with_label(table, drop_matching_columns(raw, BUILDING_STATISTICS))
    return raw


def clean_table(table: str, raw: DataFrame) -> CleanedTable:
    """Reshape a table and impute from its own statistics. Ids and labels are never imputed."""
    reshaped = reshape_table(table, raw)
    fill_values = FillValues.fit(reshaped, get_id_and_label_columns(reshaped))
    return CleanedTable(fill_values.transform(reshaped), fill_values)


def clean_file(
    spark: SparkSession, input_dir: str, output_dir: str, table: str
) -> CleaningReport:
    """Clean ``<table>.csv`` into the output directory, using one scan to profile and one to write.

    A ``<table>.json`` metadata file next to the output records column types, missing value counts
    and fill values. Completed output is never overwritten; partial output is rewritten.
    """
    _require_absent_or_incomplete(spark, output_dir, table)
    raw = load_csv(spark, input_dir, table)
    output_path = f"{output_dir}/{table}.csv"
    reshaped = reshape_table(table, raw)
    stats = profile_missing_values(reshaped, get_id_and_label_columns(reshaped))
    report = _build_cleaning_report(table, raw, reshaped, stats)
    metadata = {
        "report": report._asdict(),
        "column_types": dict(reshaped.dtypes),
        "missing_values": stats.missing,
        "fill_values": stats.fill_values.values,
    }
    # Write the metadata first, so that every completed output has it.
    write_json(spark, f"{output_dir}/{table}.json", metadata)
    write_csv(stats.fill_values.transform(reshaped), output_path, overwrite=True)
    return report


def clean_folder(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    tables: Sequence[str] = ALL_TABLES,
) -> DataFrame:
    """Clean all input files concurrently and report on each. Reruns skip completed tables."""
    completed = {
        table
        for table in tables
        if has_success_marker(spark, f"{output_dir}/{table}.csv")
    }
    for table in tables:
        if table not in completed:
            find_csv(spark, input_dir, table)

    def clean_if_needed(table: str) -> CleaningReport:
        if table in completed:
            return CleaningReport(
                **read_json(spark, f"{output_dir}/{table}.json")["report"]
            )
        return clean_file(spark, input_dir, output_dir, table)

    return create_literal_df(
        spark, map_concurrently(spark, clean_if_needed, tables), _REPORT_SCHEMA
    )


def read_cleaned(spark: SparkSession, output_dir: str, table: str) -> DataFrame:
    """Read a cleaned table with the schema it was written with."""
    path = f"{output_dir}/{table}.csv"
    if not has_success_marker(spark, path):
        raise FileNotFoundError(
            f"{path} is not a finished output of the cleaning stage"
        )
    column_types = read_json(spark, f"{output_dir}/{table}.json")["column_types"]
    return read_typed_csv(spark, path, column_types)


def read_cleaned_table(
    spark: SparkSession, output_dir: str, table: str
) -> CleanedTable:
    """Read a cleaned table together with its fill values."""
    df = read_cleaned(spark, output_dir, table)
    metadata = read_json(spark, f"{output_dir}/{table}.json")
    return CleanedTable(df, FillValues(metadata["fill_values"]))


def impute_test_from_train(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute the test applications using saved fill values fitted on the training set only.

    Unlike the cleaning stage, this makes an application's values independent of the other
    applications in the same scoring batch.
    """
    path = f"{output_dir or create_scratch_dir(spark, 'fill')}/fill_values.json"
    train = load_table(spark, data_dir, TRAIN)
    FillValues.fit(train, get_id_and_label_columns(train)).save(spark, path)
    return FillValues.load(spark, path).transform(load_table(spark, data_dir, TEST))


def _require_absent_or_incomplete(
    spark: SparkSession, output_dir: str, table: str
) -> None:
    """Raise ``FileExistsError`` unless the output is absent or a partial write from this stage."""
    output_path = f"{output_dir}/{table}.csv"
    has_metadata = exists(spark, f"{output_dir}/{table}.json")
    if has_success_marker(spark, output_path) or (
        exists(spark, output_path) and not has_metadata
    ):
        raise FileExistsError(f"Refusing to overwrite {output_path}")


def _build_cleaning_report(
    table: str, raw: DataFrame, reshaped: DataFrame, stats: MissingValueStats
) -> CleaningReport:
    def count_filled(columns: Sequence[str]) -> int:
        fill_values = stats.fill_values.values
        return sum(
            stats.missing[name] for name in columns if fill_values[name] is not None
        )

    roles = infer_column_roles(reshaped, get_id_and_label_columns(reshaped))
    numeric_fills = count_filled(roles.numerical)
    string_fills = count_filled(roles.categorical)
    unfilled = sum(stats.missing.values()) - numeric_fills - string_fills
    return CleaningReport(
        table,
        stats.row_count,
        len(raw.columns),
        len(reshaped.columns),
        numeric_fills,
        string_fills,
        unfilled,
    )
