"""DuckDB SQL reference implementation of the exact (non-approximate) jobs in ``audits``."""

from featurekit.plans.audits import HISTORY_TABLE_PREFIXES, FOREIGN_KEYS, NATURAL_KEYS
from featurekit.plans.tables_sql import expand_template, union

_APPLICATIONS = """applications AS (
    SELECT sk_id_curr FROM application_train UNION SELECT sk_id_curr FROM application_test
)"""


def _duplicate_keys_sql(table: str) -> str:
    return f"""
        SELECT '{table}' AS table_name, coalesce(sum(copies), 0)::BIGINT AS row_count,
            coalesce(sum(variants), 0)::BIGINT AS distinct_rows, count(*) AS distinct_keys,
            count(*) FILTER (variants > 1) AS conflicting_keys,
            coalesce(max(copies), 0) AS max_rows_per_key
        FROM (
            SELECT count(*) AS copies, count(DISTINCT whole_row) AS variants
            FROM {table} AS whole_row GROUP BY {expand_template("@", NATURAL_KEYS[table])}
        )
    """


def _unmatched_rows_sql(table: str, other_table: str, key: str) -> str:
    return f"""
        SELECT '{table}' AS table_name, '{other_table}' AS other_table,
            (SELECT count(*) FROM {table}) AS row_count,
            count(*) AS unmatched_rows, count(DISTINCT {key}) AS unmatched_ids
        FROM {table} ANTI JOIN {other_table} USING ({key})
    """


DUPLICATE_KEYS = f"SELECT * FROM {union(map(_duplicate_keys_sql, NATURAL_KEYS))}"

UNMATCHED_ROW_COUNTS = f"""
WITH {_APPLICATIONS}
SELECT * FROM {union(_unmatched_rows_sql(*pair, key) for key, pairs in FOREIGN_KEYS.items() for pair in pairs)}
"""

_HISTORY_ROW_COUNTS = ", ".join(
    f"(SELECT count(*) FROM {table} WHERE sk_id_curr = applications.sk_id_curr) AS {prefix}_rows"
    for table, prefix in HISTORY_TABLE_PREFIXES.items()
)

HISTORY_COVERAGE = f"""
WITH {_APPLICATIONS},
months AS (
    FROM bureau_balance JOIN (SELECT DISTINCT sk_id_bureau, sk_id_curr FROM bureau)
    USING (sk_id_bureau)
),
counted AS (
    SELECT sk_id_curr, {_HISTORY_ROW_COUNTS},
        (SELECT count(*) FROM months WHERE sk_id_curr = applications.sk_id_curr) AS balance_rows
    FROM applications
)
SELECT *, {expand_template("(@_rows > 0)::INT", HISTORY_TABLE_PREFIXES.values(), " + ")} AS sources FROM counted
"""
