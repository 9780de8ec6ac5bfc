"""DuckDB SQL equivalent of ``ratios``."""

from featurekit.plans.tables import TEST, TRAIN
from featurekit.plans.tables_sql import present


def with_ratios_sql(source: str) -> str:
    """Return a subquery that nullifies the employment placeholder and adds the ten ratio columns."""
    return f"""(
        SELECT *,
            amt_credit / nullif(amt_annuity, 0) AS new_credit_to_annuity_ratio,
            amt_credit / nullif(amt_goods_price, 0) AS new_credit_to_goods_ratio,
            amt_income_total / nullif(1::DOUBLE + cnt_children, 0) AS new_inc_per_child,
            days_employed / nullif(days_birth, 0) AS new_employ_to_birth_ratio,
            amt_annuity / nullif(1 + amt_income_total, 0) AS new_annuity_to_income_ratio,
            own_car_age / nullif(days_birth, 0) AS new_car_to_birth_ratio,
            own_car_age / nullif(days_employed, 0) AS new_car_to_employ_ratio,
            days_last_phone_change / nullif(days_birth, 0) AS new_phone_to_birth_ratio,
            days_last_phone_change / nullif(days_employed, 0) AS new_phone_to_birth_ratio_employer,
            amt_credit / nullif(amt_income_total, 0) AS new_credit_to_income_ratio
        FROM (
            SELECT * REPLACE (CASE WHEN days_employed <= 0 THEN days_employed END AS days_employed)
            FROM {source}
        )
    )"""


LABELLED_APPLICATIONS = f"""(
    SELECT * EXCLUDE (target), target AS label FROM {present(TRAIN)}
    UNION ALL SELECT *, -23 FROM {present(TEST)}
)"""

APPLICANT_RATIOS = f"""
SELECT sk_id_curr, label, days_employed, COLUMNS('^new_') FROM {with_ratios_sql(LABELLED_APPLICATIONS)}
"""
