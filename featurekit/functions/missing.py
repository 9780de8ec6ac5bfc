"""Shared definition of a missing value: NULL, NaN or an empty string."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType


def null_if_missing(df: DataFrame, col_name: str) -> Column:
    """Normalise missing values to NULL. Whitespace and the string "NaN" are not missing."""
    # This is built for every column, so use SQL: it takes one JVM call instead of several dozen.
    column = f"`{col_name}`"
    data_type = df.schema[col_name].dataType
    if isinstance(data_type, StringType):
        return F.expr(f"if({column} = '', NULL, {column})")
    if isinstance(data_type, (DoubleType, FloatType)):
        return F.expr(f"nanvl({column}, NULL)")
    return F.expr(column)


def is_missing(df: DataFrame, col_name: str) -> Column:
    """Return a boolean column that flags missing values and is never NULL."""
    return F.isnull(null_if_missing(df, col_name))
