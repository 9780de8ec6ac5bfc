"""CSV I/O with headers, using a dialect that preserves any string without line breaks or NULs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from featurekit.sources.files import append_files, list_names, write_success_marker
from featurekit.sources.scratch import materialize, create_scratch_dir

# Quotes are escaped by doubling, backslashes are literal, and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    # Match the spelling used by NumPy and C libraries. Spark still reads and writes "NaN".
    "nanValue": "nan",
}

# Inferred integer types, narrowest first. Any other mix of numeric types widens to double.
_INTEGER_TYPES = ("int", "bigint")


def to_ddl_schema(column_types: Mapping[str, str]) -> str:
    """Convert a mapping of column names to type names into a Spark DDL schema string."""
    return ", ".join(
        f"`{name}` {type_name}" for name, type_name in column_types.items()
    )


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the lowercase column names of a CSV file or directory, reading only the header."""
    return [name.lower() for name in spark.read.csv(path, **_CSV_OPTIONS).columns]


def read_csv(
    spark: SparkSession,
    path: str,
    declared_types: Mapping[str, str] | None = None,
    siblings: Sequence[str] = (),
) -> DataFrame:
    """Read the columns listed in the CSV header, lowercasing their names.

    Types missing from ``declared_types`` are inferred across this input and ``siblings``, the
    files it will be unioned with. Inference requires an extra scan of all of them, so it only
    runs when there are undeclared columns.
    """
    column_types = dict(declared_types or {})
    columns = read_header(spark, path)
    if undeclared_columns := [name for name in columns if name not in column_types]:
        column_types |= infer_types(spark, [path, *siblings], undeclared_columns)
    return read_typed_csv(spark, path, {name: column_types[name] for name in columns})


def infer_types(
    spark: SparkSession, paths: Sequence[str], columns: Sequence[str]
) -> dict[str, str]:
    """Infer a common type for each column across the files where it has non-null values."""
    dfs = [spark.read.csv(path, inferSchema=True, **_CSV_OPTIONS) for path in paths]
    schemas = [{name.lower(): type_name for name, type_name in df.dtypes} for df in dfs]

    def infer_column_type(name: str) -> str:
        candidates = [
            (df, schema[name]) for df, schema in zip(dfs, schemas) if name in schema
        ]
        if len({type_name for _, type_name in candidates}) > 1:
            # Ignore all-NULL columns, which Spark infers as string regardless of their real type.
            candidates = [
                candidate
                for candidate in candidates
                if not candidate[0].dropna(subset=f"`{name}`").isEmpty()
            ]
        return _resolve_common_type({type_name for _, type_name in candidates})

    return {name: infer_column_type(name) for name in columns}


def read_typed_csv(
    spark: SparkSession, path: str, column_types: Mapping[str, str]
) -> DataFrame:
    """Read CSV files whose columns exactly match ``column_types``.

    A header mismatch or malformed value fails the job instead of producing NULLs.
    """
    return spark.read.csv(
        path,
        to_ddl_schema(column_types),
        mode="FAILFAST",
        enforceSchema=False,
        **_CSV_OPTIONS,
    )


def write_csv(df: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write a directory of CSV part files in parallel, each with a header."""
    df.write.options(**_CSV_OPTIONS).csv(
        path, mode="overwrite" if overwrite else "errorifexists"
    )


def write_sorted_csv(
    df: DataFrame, path: str, sort_key: str, multipart: bool = False
) -> None:
    """Overwrite the directory ``path`` with one CSV file of any size, sorted by ``sort_key``.

    Rows are computed, sorted and formatted in parallel; only the final file concatenation is
    serial. ``multipart`` skips that step and leaves multiple part files, each with a header,
    that are globally sorted when read in filename order.
    """
    spark = df.sparkSession
    sorted_df = materialize(df).orderBy(sort_key)
    if multipart:
        write_csv(sorted_df, path, overwrite=True)
        return
    parts_dir = f"{create_scratch_dir(spark, 'sorted')}/parts"
    sorted_df.write.options(**_CSV_OPTIONS).csv(parts_dir, header=False)
    no_marker_options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}
    sorted_df.limit(0).write.options(**_CSV_OPTIONS, **no_marker_options).csv(
        path, mode="overwrite"
    )
    (header_file,) = _list_part_files(spark, path)
    append_files(spark, header_file, _list_part_files(spark, parts_dir))
    write_success_marker(spark, path)


def _list_part_files(spark: SparkSession, folder: str) -> list[str]:
    """List part files in numeric order, even when part numbers exceed the zero-padded width."""
    file_names = (name for name in list_names(spark, folder) if name.endswith(".csv"))
    return [f"{folder}/{name}" for name in sorted(file_names, key=len)]


def _resolve_common_type(types: set[str]) -> str:
    if len(types) == 1:
        return next(iter(types))
    if types and all(
        type_name.startswith((*_INTEGER_TYPES, "decimal", "double"))
        for type_name in types
    ):
        return _INTEGER_TYPES[-1] if types == set(_INTEGER_TYPES) else "double"
    return "string"
