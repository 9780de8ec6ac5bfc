"""DuckDB SQL equivalents of the exact (non-approximate) jobs in ``profiles``."""

from featurekit.plans.tables import ALL_TABLES, APPLICATIONS, COLUMN_TYPES, TEST
from featurekit.plans.tables_sql import (
    unpivot_all_tables_sql,
    expand_template,
    prune_columns,
    numbers,
    or_null_row,
    present,
    texts,
    union,
)

_COLUMNS = """(
    SELECT table_name, column_name, ordinal_position, data_type,
        CASE WHEN column_name = 'target' OR starts_with(column_name, 'sk_id_') THEN 'excluded'
             WHEN data_type = 'VARCHAR' THEN 'categorical' ELSE 'numerical' END AS role
    FROM information_schema.columns
)"""

_ROLE_LIST = """
    coalesce(list(column_name ORDER BY ordinal_position) FILTER (role = '@'), []) AS @_columns
"""

TABLE_SHAPES = f"""
SELECT table_name, row_count, count(*)::INT AS column_count,
    {expand_template(_ROLE_LIST, ["numerical", "categorical", "excluded"])}
FROM ({expand_template("SELECT '@' AS table_name, count(*) AS row_count FROM @", ALL_TABLES, " UNION ALL ")})
JOIN {_COLUMNS} USING (table_name)
GROUP BY table_name, row_count
"""

_ALL_CELLS = unpivot_all_tables_sql(COLUMN_TYPES.get, "VARCHAR", present)

MISSING_COUNTS = f"""
SELECT table_name, column_name, role, count(*) - count(value) AS missing_count,
    missing_count / count(*) AS missing_share
FROM {_ALL_CELLS} JOIN {_COLUMNS} USING (table_name, column_name)
GROUP BY table_name, column_name, role HAVING missing_count > 0
"""

COLUMN_MEANS = f"""
SELECT table_name, column_name, count(*) FILTER (NOT isnan(value)) AS present_count,
    avg(value) FILTER (NOT isnan(value)) AS mean_value,
    if(data_type = 'INTEGER', trunc(mean_value), mean_value) AS fill_value
FROM {unpivot_all_tables_sql(numbers, "DOUBLE", or_null_row)}
JOIN {_COLUMNS} USING (table_name, column_name)
GROUP BY table_name, column_name, data_type
"""

COLUMN_MODES = f"""
SELECT table_name, column_name,
    first(value ORDER BY row_count DESC, value) FILTER (value <> '') AS mode_value,
    max(if(value <> '', row_count, 0)) AS mode_count,
    sum(if(value <> '', row_count, 0))::BIGINT AS present_count
FROM (
    SELECT *, count(*) AS row_count FROM {unpivot_all_tables_sql(texts, "VARCHAR", or_null_row)}
    GROUP BY ALL
) GROUP BY table_name, column_name
"""

VALUE_FREQUENCIES = f"""
SELECT table_name, column_name,
    (row_number() OVER (
        PARTITION BY table_name, column_name ORDER BY row_count DESC, value NULLS FIRST
    ))::INT AS position,
    value, row_count
FROM (SELECT *, count(*) AS row_count FROM {unpivot_all_tables_sql(texts, "VARCHAR")} GROUP BY ALL)
"""

_MISSING_COLUMN_NAMES = expand_template(
    "if(@ IS NULL, ['@'], [])", prune_columns(COLUMN_TYPES[TEST])
)
_APPLICATION_MISSING_COLUMNS = union(
    f"""SELECT '{table}' AS table_name, sk_id_curr,
        list_sort(flatten([{_MISSING_COLUMN_NAMES}])) AS missing_columns FROM {present(table)}"""
    for table in APPLICATIONS
)

INCOMPLETE_APPLICATIONS = f"""
SELECT *, len(missing_columns)::INT AS missing_count FROM {_APPLICATION_MISSING_COLUMNS}
WHERE missing_count > 0
"""
