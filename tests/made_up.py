"""Small edge-case tables for tests. All people, values and malformed lines are synthetic."""

from __future__ import annotations

import csv
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from featurekit.plans.tables import (
    BUREAU,
    BUREAU_MONTHS,
    CARDS,
    COLUMN_TYPES,
    RAW_APPLICATION_LINES,
    PAYMENTS,
    POS_CASH,
    PREVIOUS,
    TEST,
    TRAIN,
)

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Includes composed and decomposed accents, and two characters whose order differs between code
# points and UTF-16.
TEXTS = [
    *(None, "", " ", "NaN", "Open", "open", "Settled", "late1", "Late2", "#1"),
    *(
        'say "no", twice',
        "back\\slash\\",
        "caf\u00e9",
        "cafe\u0301",
        "\uff21",
        "\U0001f600",
    ),
]

VALID_FIELDS = {
    "bigint": ["1", "2", "+3", '"4"', "-7", "101", "102", "0103", "5000000000"],
    "int": ["", "0", "-12", '"7"', '""', "2147483647", "-2147483648"],
    "double": [
        "",
        "1.5",
        "-.5",
        "2.",
        "1e3",
        "+1E-2",
        "NaN",
        '"8"',
        "99999999999999999999",
    ],
    "string": [
        "",
        '""',
        " ",
        "plain",
        '"a, b"',
        '"say ""no"""',
        "ends\\",
        '"\\"',
        "NaN",
        '""""',
    ],
}
INVALID_FIELDS = [
    *(
        "",
        " 1",
        "1 ",
        "1.0",
        "1d",
        "0x1F",
        "nan",
        "Infinity",
        "1e999",
        "2147483648",
        "١",
    ),
    *("99999999999999999999", '"open', 'mid"quote', '"a"b', "a,b", "-", "."),
]


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows to a Parquet file using the schema of the given lender table."""
    schema = pa.schema(
        {
            name: ARROW_TYPES[data_type]
            for name, data_type in COLUMN_TYPES[table].items()
        }
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write each table as two Parquet files, so that it is read by more than one task."""
    for table, rows in tables.items():
        for part in range(2):
            write_rows(
                folder / f"{table}.parquet" / f"{part}.parquet", table, rows[part::2]
            )
    return str(folder)


def write_csv_files(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write each table as one CSV file with an upper-case header, without Spark."""
    folder.mkdir(exist_ok=True)
    for table, rows in tables.items():
        name = "POS_CASH_balance" if table == POS_CASH else table
        with open(folder / f"{name}.csv", "w", newline="", encoding="utf-8") as file:
            writer = csv.writer(file)
            writer.writerow(column.upper() for column in rows[0])
            writer.writerows(map(_format_csv_field, row.values()) for row in rows)
    return str(folder)


def _format_csv_field(value: object) -> object:
    return "NaN" if isinstance(value, float) and math.isnan(value) else value
