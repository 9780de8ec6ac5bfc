"""DuckDB SQL fragments for the lender's source tables, shared by the ``*_sql`` modules."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from featurekit.plans.tables import ALL_TABLES, COLUMN_TYPES

_AGGREGATES = {"mean": "avg", "var": "var_samp", "std": "stddev_samp"}


def numbers(table: str) -> list[str]:
    """Return the table's numeric columns, excluding IDs and the target."""
    column_types = COLUMN_TYPES[table]
    return [
        name
        for name in column_types
        if column_types[name] in ("int", "double") and name != "target"
    ]


def texts(table: str) -> list[str]:
    """Return the table's string columns."""
    return [
        name for name, type_name in COLUMN_TYPES[table].items() if type_name == "string"
    ]


def prune_columns(columns: Iterable[str]) -> list[str]:
    """Filter out column names containing ``avg``, ``mode`` or ``medi``."""
    return [
        name
        for name in columns
        if not any(substring in name for substring in ("avg", "mode", "medi"))
    ]


def expand_template(
    template: str, names: Iterable[object], separator: str = ", "
) -> str:
    """Substitute each name for ``@`` in the template and join the results with ``separator``."""
    return separator.join(template.replace("@", str(name)) for name in names)


def union(queries: Iterable[str]) -> str:
    """Combine queries into a parenthesised UNION ALL."""
    return f"({' UNION ALL '.join(queries)})"


def present(table: str) -> str:
    """Build a subquery that replaces the table's NaNs and empty strings with NULL."""
    nullify_templates = {
        "double": "if(isnan(@), NULL, @) AS @",
        "string": "nullif(@, '') AS @",
    }
    select_exprs = (
        nullify_templates.get(type_name, "@").replace("@", name)
        for name, type_name in COLUMN_TYPES[table].items()
    )
    return f"(SELECT {', '.join(select_exprs)} FROM {table})"


def unpivot_sql(
    source: str, columns: Iterable[str], value_type: str, extra_columns: str = ""
) -> str:
    """Unpivot to (column_name, value) rows, keeping ``extra_columns`` (needs a trailing comma)."""
    return union(
        f"SELECT {extra_columns} '{name}' AS column_name, {name}::{value_type} AS value FROM {source}"
        for name in columns
    )


def or_null_row(source: str) -> str:
    """Select ``source``, or one all-NULL row if it is empty, so each column still forms a group."""
    return f"(SELECT stored.* FROM (SELECT 1) LEFT JOIN {source} AS stored ON true)"


def unpivot_all_tables_sql(
    get_columns: Callable[[str], Iterable[str]],
    value_type: str,
    get_source: Callable[[str], str] = str,
) -> str:
    """Union the ``unpivot_sql`` output of every table, adding a ``table_name`` column."""
    return union(
        unpivot_sql(
            get_source(table),
            get_columns(table),
            value_type,
            f"'{table}' AS table_name,",
        )
        for table in ALL_TABLES
        if get_columns(table)
    )


def aggregates_sql(table: str, prefix: str, **functions_by_column: str) -> str:
    """Build aggregates aliased <prefix><column>_<function> from space-separated function names."""
    select_exprs = []
    for name, function_names in functions_by_column.items():
        for function in function_names.split():
            is_integer_sum = function == "sum" and COLUMN_TYPES[table][name] == "int"
            aggregate = f"{_AGGREGATES.get(function, function)}({name})"
            select_exprs.append(
                f"{aggregate}{'::BIGINT' * is_integer_sum} AS {prefix}{name}_{function}"
            )
    return ", ".join(select_exprs)
