"""DuckDB SQL reference implementation of ``encoding``."""

from featurekit.plans.cleaning_sql import cleaned_table_sql
from featurekit.plans.features_sql import FEATURE_TABLE
from featurekit.plans.ratios_sql import LABELLED_APPLICATIONS
from featurekit.plans.tables import PREVIOUS, TEST, TRAIN
from featurekit.plans.tables_sql import (
    unpivot_sql,
    expand_template,
    prune_columns,
    numbers,
    or_null_row,
    texts,
)

APPLICATION_CATEGORICAL_COLUMNS = prune_columns(texts(TRAIN))

_FEATURE_CATEGORICAL_COLUMNS = [
    *APPLICATION_CATEGORICAL_COLUMNS,
    *(f"prev_{name}_first" for name in texts(PREVIOUS)),
    "card_name_contract_status_first",
]


def ranked_values_sql(source: str, columns: list[str]) -> str:
    """Build a one-row query of ``<column>_values``: non-missing values, most frequent first."""
    template = f"""coalesce((
        SELECT list(@ ORDER BY uses DESC, @)
        FROM (SELECT @, count(*) AS uses FROM {source} WHERE @ <> '' GROUP BY @)
    ), []) AS @_values"""
    return f"(SELECT {expand_template(template, columns)})"


STRING_INDEX_TEMPLATE = "coalesce(list_position(@_values, @) - 1, len(@_values))::INT"
ONE_HOT_TEMPLATE = "list_transform(@_values, lambda value: (value IS NOT DISTINCT FROM @)::INT::DOUBLE)"

ENCODED_SPLITS = f"""
WITH wide AS MATERIALIZED ({FEATURE_TABLE})
SELECT sk_id_curr, if(label = -23, 'test', 'train') AS split,
    wide.* EXCLUDE (sk_id_curr, {expand_template("@", _FEATURE_CATEGORICAL_COLUMNS)}) REPLACE (nullif(label, -23) AS label),
    {expand_template(f"{ONE_HOT_TEMPLATE} AS @_onehot_encoded", _FEATURE_CATEGORICAL_COLUMNS)}
FROM wide, {ranked_values_sql("wide", _FEATURE_CATEGORICAL_COLUMNS)} WHERE label IS NOT NULL
"""

_NUMERIC_COLUMNS = (
    f"COLUMNS(* EXCLUDE (label, {expand_template('@', _FEATURE_CATEGORICAL_COLUMNS)}))"
)

SPLIT_SHAPES = f"""
WITH wide AS MATERIALIZED ({FEATURE_TABLE}), gaps AS (
    SELECT label, list_sum([*COLUMNS(* EXCLUDE (label))]) AS gaps
    FROM (SELECT label, ({_NUMERIC_COLUMNS} IS NULL)::INT FROM wide)
), datasets(dataset, column_count) AS (VALUES ('wide', 153), ('train', 153), ('test', 152))
SELECT dataset, count(gaps) AS row_count, column_count,
    count(gaps) - count(label) AS null_label_rows, coalesce(sum(gaps), 0)::BIGINT AS null_numbers
FROM datasets LEFT JOIN gaps ON dataset = 'wide' OR (label = -23) = (dataset = 'test')
GROUP BY ALL
"""

_APPLICATIONS = or_null_row(LABELLED_APPLICATIONS)

CATEGORY_DICTIONARY = f"""
WITH cells AS {unpivot_sql(_APPLICATIONS, APPLICATION_CATEGORICAL_COLUMNS, "VARCHAR", "sk_id_curr,")}
SELECT column_name,
    (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) - 1)::INT
        AS category_index,
    value, count(*) AS row_count
FROM cells WHERE value IS NOT NULL GROUP BY column_name, value
UNION ALL
SELECT column_name, count(DISTINCT value)::INT, NULL, count(sk_id_curr) - count(value)
FROM cells GROUP BY column_name
"""

TEST_ENCODED_FROM_TRAIN = f"""
SELECT sk_id_curr,
    {expand_template(f"{STRING_INDEX_TEMPLATE} AS @_string_indexed, {ONE_HOT_TEMPLATE} AS @_onehot_encoded", APPLICATION_CATEGORICAL_COLUMNS)}
FROM application_test, {ranked_values_sql(TRAIN, APPLICATION_CATEGORICAL_COLUMNS)}
"""

ASSEMBLED_APPLICATIONS = f"""
WITH applications AS MATERIALIZED ({cleaned_table_sql(TRAIN)} UNION ALL {cleaned_table_sql(TEST)})
SELECT sk_id_curr, label,
    flatten([
        [{expand_template("coalesce(@, avg(@) OVER (), 0)", prune_columns(numbers(TRAIN)))}],
        {expand_template(ONE_HOT_TEMPLATE, APPLICATION_CATEGORICAL_COLUMNS)}
    ]) AS features
FROM applications, {ranked_values_sql("applications", APPLICATION_CATEGORICAL_COLUMNS)}
"""
