"""DuckDB SQL equivalents of the exact (non-approximate) jobs in ``screening``."""

from featurekit.plans.features_sql import FEATURE_TABLE
from featurekit.plans.ratios_sql import LABELLED_APPLICATIONS, with_ratios_sql
from featurekit.plans.tables import TEST, TRAIN
from featurekit.plans.tables_sql import (
    unpivot_sql,
    numbers,
    or_null_row,
    present,
    texts,
)

LABELLED_CTE = f"known AS (FROM {present(TRAIN)} WHERE target IS NOT NULL)"

DEFAULT_RATES = f"""
WITH {LABELLED_CTE}
SELECT column_name, value, count(*) AS applicants, count(*) FILTER (target = 1) AS defaults,
    defaults / applicants AS default_rate,
    default_rate / (SELECT nullif(avg(target), 0) FROM known) AS lift
FROM {unpivot_sql("known", texts(TRAIN), "VARCHAR", "target,")} GROUP BY column_name, value
"""

LABEL_CORRELATIONS = f"""
WITH numerical AS (
    SELECT label, COLUMNS(
        lambda name: name NOT IN {("sk_id_curr", "label", *texts(TRAIN))} AND name NOT LIKE '%first'
    )::DOUBLE
    FROM ({FEATURE_TABLE}) WHERE label <> -23
)
SELECT feature, count(value) AS pairs, nullif(corr(value, label), 'NaN'::DOUBLE) AS correlation,
    avg(value) FILTER (label = 1) AS mean_defaulted, avg(value) FILTER (label = 0) AS mean_repaid
FROM numerical UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE label)))
GROUP BY feature
"""

CORRELATION_MATRIX = f"""
WITH applications AS MATERIALIZED {with_ratios_sql(LABELLED_APPLICATIONS)},
cells AS {unpivot_sql("applications", numbers(TRAIN), "DOUBLE", "sk_id_curr, ifnull(label, -1) AS tag,")}
SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.value + b.value) AS pairs,
    nullif(corr(a.value, b.value), 'NaN'::DOUBLE) AS correlation
FROM cells a JOIN cells b USING (sk_id_curr, tag)
WHERE a.column_name < b.column_name GROUP BY ALL
"""

POPULATION_STABILITY = f"""
WITH sides AS MATERIALIZED (
    SELECT * EXCLUDE (target), true AS in_train FROM {present(TRAIN)}
    UNION ALL SELECT *, false FROM {present(TEST)}
),
amounts AS {unpivot_sql("sides", numbers(TEST), "DOUBLE", "in_train,")},
sorted AS (
    SELECT column_name, list(value ORDER BY value) FILTER (in_train AND value NOTNULL) AS seen
    FROM amounts GROUP BY column_name
),
cuts AS (
    SELECT column_name, [seen[(i * len(seen) + 9) // 10] FOR i IN range(1, 10)] AS edges FROM sorted
),
binned AS (
    SELECT in_train, column_name,
        if(value IS NULL, NULL, len(list_filter(edges, lambda edge: edge < value)))::VARCHAR AS bin
    FROM amounts JOIN cuts USING (column_name)
    UNION ALL FROM {unpivot_sql("sides", texts(TEST), "VARCHAR", "in_train,")}
),
shares AS (
    SELECT column_name, bin,
        count(*) FILTER (in_train) / (SELECT count(*) FROM application_train) AS train,
        count(*) FILTER (NOT in_train) / (SELECT count(*) FROM application_test) AS test
    FROM binned GROUP BY column_name, bin
)
SELECT column_name, sum(if(bin IS NULL, train, 0)) AS train_missing_share,
    sum(if(bin IS NULL, test, 0)) AS test_missing_share, sum((p - q) * ln(p / q)) AS psi
FROM (SELECT *, greatest(train, 0.0001) AS p, greatest(test, 0.0001) AS q FROM shares)
GROUP BY column_name
"""

BEST_SPLITS = f"""
WITH {LABELLED_CTE},
cells AS {unpivot_sql(or_null_row("known"), numbers(TRAIN), "DOUBLE", "target,")},
sides AS (
    SELECT DISTINCT column_name, value, count(*) OVER up_to AS n_left,
        sum(target::DOUBLE) OVER up_to AS s_left,
        count(*) OVER whole AS n, sum(target::DOUBLE) OVER whole AS s
    FROM cells WHERE value IS NOT NULL
    WINDOW whole AS (PARTITION BY column_name), up_to AS (PARTITION BY column_name ORDER BY value)
),
near_best AS (
    SELECT column_name, value AS threshold,
        s_left ** 2 / n_left + (s - s_left) ** 2 / (n - n_left) - s ** 2 / n AS gain,
        n_left AS left_rows, s_left / n_left AS left_mean, (s - s_left) / (n - n_left) AS right_mean
    FROM sides WHERE n_left < n
    QUALIFY gain >= max(gain) OVER (PARTITION BY column_name) - 1e-9
)
SELECT * FROM (SELECT column_name, count(value) AS used_rows FROM cells GROUP BY column_name)
LEFT JOIN (
    FROM near_best QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY threshold) = 1
) USING (column_name)
"""
