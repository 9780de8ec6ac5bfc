"""DuckDB SQL equivalent of ``peers``, using brute-force pairwise comparison."""

from featurekit.plans.tables_sql import expand_template

_SCORES = ["ext_source_1", "ext_source_2", "ext_source_3"]
_NAN_TO_NULL_TEMPLATE = "if(isnan(@), NULL, @)"
_IMPUTE_TEMPLATE = f"coalesce({_NAN_TO_NULL_TEMPLATE}, (SELECT avg({_NAN_TO_NULL_TEMPLATE}) FROM application_train), 0) AS @"

NEIGHBOUR_DEFAULT_RATES = f"""
WITH points AS MATERIALIZED (
    SELECT sk_id_curr, split, target, {expand_template(_IMPUTE_TEMPLATE, _SCORES)}
    FROM (
        SELECT 'train' AS split, * FROM application_train
        UNION ALL BY NAME SELECT 'test' AS split, * FROM application_test
    )
), pairs AS MATERIALIZED (
    SELECT a.sk_id_curr, a.split, b.sk_id_curr AS other, b.target,
        sqrt(list_sum([{expand_template("(a.@ - b.@) ** 2", _SCORES)}])) AS distance
    FROM points a LEFT JOIN points b ON b.target IS NOT NULL AND a.sk_id_curr <> b.sk_id_curr
), radii AS (
    SELECT sk_id_curr, split, list_max(min(distance, 100)) AS radius FROM pairs GROUP BY ALL
), chosen AS (
    FROM pairs JOIN radii USING (sk_id_curr, split)
    WHERE radius IS NULL OR distance <= radius + 1e-9
    QUALIFY row_number()
        OVER (PARTITION BY sk_id_curr, split ORDER BY distance >= radius - 1e-9, other) <= 100
)
SELECT sk_id_curr, split, count(other)::INT AS neighbours, radius, avg(target) AS default_rate
FROM chosen GROUP BY ALL
"""
