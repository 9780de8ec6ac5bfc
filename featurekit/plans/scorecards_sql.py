"""DuckDB SQL equivalents of the metrics in ``scorecards``. Boosted stumps are not covered."""

from featurekit.plans.scorecards import EXTERNAL_SCORES
from featurekit.plans.screening_sql import LABELLED_CTE
from featurekit.plans.tables import TRAIN
from featurekit.plans.tables_sql import unpivot_sql, texts

_SCORES = f"""scores AS (
    SELECT column_name AS score_name, sk_id_curr, target, value
    FROM {unpivot_sql("known", EXTERNAL_SCORES, "DOUBLE", "sk_id_curr, target,")}
)"""

BASELINE_ERRORS = f"""
WITH {LABELLED_CTE},
folded AS (SELECT *, ((sk_id_curr % 3 + 3) % 3)::INT AS fold, NULL AS constant FROM known),
cells AS {unpivot_sql("folded", ["constant", *texts(TRAIN)], "VARCHAR", "fold, target,")},
predicted AS (
    SELECT *, coalesce(
        (SELECT avg(target) FROM cells WHERE fold <> own.fold AND column_name = own.column_name
            AND value IS NOT DISTINCT FROM own.value),
        (SELECT avg(target) FROM folded WHERE fold <> own.fold)
    ) AS prediction
    FROM cells own
),
errors AS (
    SELECT column_name AS predictor, fold, count(*) AS fold_rows,
        sqrt(avg((prediction - target) ** 2)) AS rmse
    FROM predicted GROUP BY column_name, fold
)
SELECT *, avg(rmse) OVER (PARTITION BY predictor) AS mean_rmse FROM errors
"""

SCORE_SEPARATION = f"""
WITH {LABELLED_CTE}, {_SCORES},
ranked AS (
    SELECT *, (rank() OVER up_to + count(*) OVER up_to) / 2 AS mid_rank,
        sum(target) OVER up_to / nullif(sum(target) OVER whole, 0)
            - sum(1 - target) OVER up_to / nullif(sum(1 - target) OVER whole, 0) AS gap
    FROM scores WHERE value IS NOT NULL
    WINDOW whole AS (PARTITION BY score_name), up_to AS (PARTITION BY score_name ORDER BY value)
)
SELECT score_name, count(value) AS applicants, count(*) FILTER (target = 1) AS defaults,
    sqrt(avg((target - (1 - value)) ** 2)) AS rmse,
    (avg(mid_rank) FILTER (target = 0) - (applicants - defaults + 1) / 2) / nullif(defaults, 0)
        AS auc,
    max(abs(gap)) AS ks
FROM (SELECT unnest({list(EXTERNAL_SCORES)}) AS score_name) LEFT JOIN ranked USING (score_name)
GROUP BY score_name
"""

SCORE_DECILES = f"""
WITH {LABELLED_CTE}, {_SCORES},
banded AS (
    SELECT *, ceil(
        10 * row_number() OVER (PARTITION BY score_name ORDER BY value, sk_id_curr)
        / count(*) OVER (PARTITION BY score_name)
    )::INT AS decile
    FROM scores WHERE value IS NOT NULL
),
deciles AS (
    SELECT score_name, decile, count(*) AS applicants, count(*) FILTER (target = 1) AS defaults,
        min(value) AS score_min, max(value) AS score_max
    FROM banded GROUP BY score_name, decile
)
SELECT *, defaults / applicants AS default_rate,
    sum(defaults) OVER (PARTITION BY score_name ORDER BY decile)
        / nullif(sum(defaults) OVER (PARTITION BY score_name), 0) AS captured_share
FROM deciles
"""
