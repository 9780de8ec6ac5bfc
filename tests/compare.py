"""Compare Spark results against DuckDB or expected rows, ignoring row order."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path
from typing import Any

import duckdb
from pyspark.sql import DataFrame

from featurekit.plans.tables import COLUMN_TYPES

SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DOUBLE": "double",
    "DOUBLE[]": "array<double>",
    "INTEGER": "int",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for table in COLUMN_TYPES:
        path = Path(data_dir, f"{table}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
    return connection


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str, check_types: bool = True
) -> None:
    """Assert that ``df`` matches the DuckDB query's column names, rows and, optionally, types."""
    expected = connect_duckdb(data_dir).sql(sql)
    assert df.columns == list(expected.columns)
    if check_types:
        expected_types = [
            SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in expected.types
        ]
        assert df.dtypes == list(zip(df.columns, expected_types))
    assert_rows_equal(df, expected.fetchall())


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, side), key=_sort_key) for side in (rows, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        pairs = enumerate(zip(actual_row, expected_row, strict=True))
        differences = {index: pair for index, pair in pairs if not _values_match(*pair)}
        assert (
            not differences
        ), f"row {actual_row[:3]}: (got, expected) by column {differences}"


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the mtime of each file under ``folder``, to check that a rerun did not rewrite it."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def _values_match(got: Any, wanted: Any) -> bool:
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-8)
    return got == wanted


def _sort_key(row: tuple) -> tuple:
    """Sort by exact values first, so that rounding errors cannot misalign the compared rows."""
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list, tuple))
    ]
    return exact_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]
