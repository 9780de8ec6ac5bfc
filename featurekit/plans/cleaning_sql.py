"""DuckDB SQL reference implementation of ``cleaning``."""

from __future__ import annotations

from collections.abc import Iterable

from featurekit.plans.tables import COLUMN_TYPES, TEST, TRAIN
from featurekit.plans.tables_sql import prune_columns, present


def imputed_columns_sql(columns: Iterable[str], fit_table: str) -> str:
    """Build a select list that imputes ``columns`` from the statistics of ``fit_table``."""
    source = present(fit_table)

    def impute_column(name: str) -> str:
        fill_by_type = {
            "bigint": "NULL",
            "int": f"(SELECT trunc(avg({name}))::INT FROM {source})",
            "double": f"(SELECT avg({name}) FROM {source})",
            "string": f"""(SELECT {name} FROM {source} WHERE {name} IS NOT NULL
                           GROUP BY {name} ORDER BY count(*) DESC, {name} LIMIT 1)""",
        }
        return (
            f"coalesce({name}, {fill_by_type[COLUMN_TYPES[fit_table][name]]}) AS {name}"
        )

    return ", ".join(map(impute_column, columns))


def cleaned_table_sql(table: str) -> str:
    """Build a query that returns the cleaned table."""
    if table in (TRAIN, TEST):
        label = "target" if table == TRAIN else "-23"
        columns = f"{imputed_columns_sql(prune_columns(COLUMN_TYPES[TEST]), table)}, {label} AS label"
    else:
        columns = imputed_columns_sql(COLUMN_TYPES[table], table)
    return f"SELECT {columns} FROM {present(table)}"


TEST_IMPUTED_FROM_TRAIN = (
    f"SELECT {imputed_columns_sql(COLUMN_TYPES[TEST], TRAIN)} FROM {present(TEST)}"
)
