"""DuckDB SQL reference implementation of ``deliveries``."""

from featurekit.plans.deliveries import FIELD_TYPES, FIELDS
from featurekit.plans.tables_sql import expand_template

_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'
_INTEGER_PATTERN = "[+-]?[0-9]+"
_FLOAT_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN"

_SPLIT_LINES = f"""(
    SELECT *, CASE WHEN regexp_full_match(line_text, '({_FIELD_PATTERN})(,({_FIELD_PATTERN}))*') THEN
        list_transform(
            regexp_extract_all(line_text || ',', '({_FIELD_PATTERN}),', 1),
            lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
        ) END AS fields
    FROM application_csv
)"""


def _cast_field_sql(position: int, name: str) -> str:
    field = f"fields[{position}]"
    type_name = FIELD_TYPES[name]
    if type_name == "string":
        return f"nullif({field}, '') AS {name}"
    pattern = _FLOAT_PATTERN if type_name == "double" else _INTEGER_PATTERN
    cast_expr = f"try_cast({field} AS {type_name})"
    is_valid = f"regexp_full_match({field}, '{pattern}') AND isfinite({cast_expr})"
    return f"CASE WHEN {is_valid} THEN {cast_expr} END AS {name}"


def _invalid_field_sql(position: int, name: str) -> str:
    null_tokens = "'', 'NaN'" if FIELD_TYPES[name] == "double" else "''"
    return f"({name} IS NULL AND fields[{position}] NOT IN ({null_tokens}))"


_INDEXED_FIELDS = list(enumerate(FIELDS, start=1))

PARSED_LINES = f"""(
    SELECT *, CASE WHEN line_no = 1 THEN 'header'
        WHEN line_text = '' THEN 'blank'
        WHEN len(fields) IS DISTINCT FROM 12 THEN 'bad_shape'
        WHEN fields[1] = '' THEN 'no_id'
        WHEN {" OR ".join(_invalid_field_sql(*field) for field in _INDEXED_FIELDS)} THEN 'bad_number'
        ELSE 'accepted' END AS status
    FROM (SELECT *, {", ".join(_cast_field_sql(*field) for field in _INDEXED_FIELDS)} FROM {_SPLIT_LINES})
)"""

INFERRED_TYPES = f"""
WITH header AS (SELECT fields FROM {_SPLIT_LINES} WHERE line_no = 1 ORDER BY line_id LIMIT 1),
names AS (
    SELECT generate_subscripts(fields, 1) AS place, unnest(fields) AS column_name FROM header
),
classes AS (
    SELECT place, CASE WHEN field = '' THEN 'empty'
        WHEN regexp_full_match(field, '{_INTEGER_PATTERN}') AND try_cast(field AS INT) NOTNULL THEN 'int'
        WHEN regexp_full_match(field, '{_INTEGER_PATTERN}') AND try_cast(field AS BIGINT) NOTNULL
            THEN 'bigint'
        WHEN regexp_full_match(field, '{_FLOAT_PATTERN}') THEN 'double' ELSE 'string' END AS class
    FROM (
        SELECT generate_subscripts(fields, 1) AS place, unnest(fields) AS field FROM {_SPLIT_LINES}
        WHERE line_no <> 1 AND len(fields) = (SELECT len(fields) FROM header)
    )
),
counted AS (
    SELECT place, column_name,
        {expand_template("count(*) FILTER (class = '@') AS n_@", "empty int bigint double string".split())}
    FROM names LEFT JOIN classes USING (place) GROUP BY place, column_name
)
SELECT place::INT AS position, column_name,
    CASE WHEN n_string > 0 THEN 'string' WHEN n_double > 0 THEN 'double'
         WHEN n_bigint > 0 THEN 'bigint' WHEN n_int > 0 THEN 'int' ELSE 'string'
    END AS inferred_type,
    COLUMNS('^n_')
FROM counted
"""

ACCEPTED_LINES = f"""
SELECT line_id, file_name, {expand_template("@", FIELDS)} FROM {PARSED_LINES} WHERE status = 'accepted'
"""

REJECTED_LINES = f"""
SELECT line_id, file_name, line_no, line_text, status AS reason FROM {PARSED_LINES}
WHERE status NOT IN ('header', 'blank', 'accepted')
"""

LINES_BY_STATUS = f"""
SELECT file_name, count(*) AS line_count, count(*) FILTER (status = 'header') AS headers,
    {expand_template("count(*) FILTER (status = '@') AS @", ["blank", "bad_shape", "no_id", "bad_number"])},
    count(*) FILTER (status = 'accepted') AS accepted,
    count(DISTINCT sk_id_curr) FILTER (status = 'accepted') AS applicants
FROM {PARSED_LINES} GROUP BY file_name
"""

LATEST_APPLICATIONS = f"""
SELECT {expand_template("@", FIELDS)}, line_id, count(*) OVER (PARTITION BY sk_id_curr) AS versions
FROM {PARSED_LINES} WHERE status = 'accepted'
QUALIFY row_number() OVER (PARTITION BY sk_id_curr ORDER BY received_at DESC, line_id DESC) = 1
"""

MERGED_APPLICATIONS = f"""
WITH changes AS MATERIALIZED ({LATEST_APPLICATIONS})
SELECT {expand_template("@", FIELDS)},
    if(sk_id_curr IN (SELECT sk_id_curr FROM application_test), 'updated', 'inserted') AS outcome,
    line_id
FROM changes
UNION ALL
SELECT {expand_template("@", FIELDS)}, 'kept', NULL FROM application_test ANTI JOIN changes USING (sk_id_curr)
"""
