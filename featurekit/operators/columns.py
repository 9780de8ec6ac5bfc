"""Select, drop and reorder columns by name and type, without scanning any data."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StringType


class ColumnRoles(NamedTuple):
    """Column names grouped by role, each list in schema order."""

    numerical: list[str]
    categorical: list[str]
    excluded: list[str]

    def role_of(self, name: str) -> str:
        """Return the column's role: ``numerical``, ``categorical`` or ``excluded``."""
        return next(role for role, names in self._asdict().items() if name in names)


def infer_column_roles(df: DataFrame, exclude: Collection[str] = ()) -> ColumnRoles:
    """Classify columns as numerical, categorical (string) or excluded (``exclude``, other types)."""
    roles = ColumnRoles([], [], [])
    for field in df.schema:
        if field.name not in exclude and isinstance(field.dataType, NumericType):
            roles.numerical.append(field.name)
        elif field.name not in exclude and isinstance(field.dataType, StringType):
            roles.categorical.append(field.name)
        else:
            roles.excluded.append(field.name)
    return roles


def drop_matching_columns(df: DataFrame, substrings: Iterable[str]) -> DataFrame:
    """Drop columns whose name contains any of the given substrings."""
    return df.drop(
        *(name for substring in substrings for name in df.columns if substring in name)
    )


def move_column_to_end(df: DataFrame, name: str) -> DataFrame:
    """Move one column to the end."""
    return df.select(*(other for other in df.columns if other != name), name)
