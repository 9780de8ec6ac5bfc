"""Parquet I/O between pipeline stages, preserving types, ML vectors and their metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_parquet(df: DataFrame, path: str, overwrite: bool = False) -> DataFrame:
    """Write ``df`` as Parquet and read it back to truncate its lineage."""
    df.write.parquet(path, mode="overwrite" if overwrite else "errorifexists")
    return df.sparkSession.read.schema(df.schema).parquet(path)
