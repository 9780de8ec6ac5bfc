"""DuckDB SQL reference implementation of ``behaviour``."""

from featurekit.plans.tables import BUREAU, CARDS, PAYMENTS, POS_CASH, PREVIOUS
from featurekit.plans.tables_sql import (
    unpivot_sql,
    expand_template,
    present,
    aggregates_sql,
    texts,
)

_STATUS_AGGREGATES = """
    count(*) FILTER (is_@) AS @_credits,
    sum(amt_credit_sum_debt) FILTER (is_@) AS @_debt_sum,
    coalesce(sum(months) FILTER (is_@), 0)::BIGINT AS @_months,
    coalesce(sum(late_months) FILTER (is_@), 0)::BIGINT AS @_late_months
"""

CREDITS_BY_STATUS = f"""
SELECT sk_id_curr, {expand_template(_STATUS_AGGREGATES, ["all", "open", "settled"])}
FROM (
    SELECT *, true AS is_all, credit_active = 'Open' AS is_open,
        credit_active = 'Settled' AS is_settled
    FROM {present(BUREAU)}
) LEFT JOIN (
    SELECT sk_id_bureau, count(*) AS months,
        count(*) FILTER (balance_status LIKE 'late%') AS late_months
    FROM bureau_balance GROUP BY sk_id_bureau
) USING (sk_id_bureau)
GROUP BY sk_id_curr
"""

CATEGORY_SHARES = f"""
SELECT sk_id_curr, column_name, value, row_count, row_count / applications AS share,
    row_number() OVER (PARTITION BY sk_id_curr, column_name ORDER BY row_count DESC, value) = 1
        AS is_commonest
FROM (
    SELECT sk_id_curr, column_name, value, count(*) AS row_count
    FROM {unpivot_sql(PREVIOUS, texts(PREVIOUS), "VARCHAR", "sk_id_curr,")}
    WHERE value <> '' GROUP BY ALL
) JOIN (
    SELECT sk_id_curr, count(*) AS applications FROM previous_application GROUP BY sk_id_curr
) USING (sk_id_curr)
"""

PAYMENT_LATENESS = f"""
WITH instalments AS (
    SELECT sk_id_curr, max(amt_instalment) AS owed, coalesce(sum(amt_payment), 0) AS paid,
        max(days_entry_payment) - max(days_instalment) AS delay
    FROM (SELECT DISTINCT * FROM {present(PAYMENTS)})
    GROUP BY sk_id_curr, sk_id_prev, num_instalment_version, num_instalment_number
)
SELECT sk_id_curr, count(*) AS instalments, count(*) FILTER (delay > 0) AS late_instalments,
    max(if(delay < 0, 0, delay)) AS days_late_max, avg(if(delay < 0, 0, delay)) AS days_late_mean,
    sum(paid) / nullif(sum(owed), 0) AS paid_ratio
FROM instalments GROUP BY sk_id_curr
"""

REPAYMENT_THROUGH_LOANS = f"""
WITH loans AS (SELECT DISTINCT sk_id_prev, sk_id_curr, amt_credit FROM {present(PREVIOUS)}),
paid AS (
    SELECT sk_id_prev, 1 AS seen, sum(amt_payment) AS paid FROM {present(PAYMENTS)} GROUP BY 1
),
arrears AS (
    SELECT sk_id_prev, max(sk_dpd) AS worst
    FROM (
        SELECT sk_id_prev, sk_dpd FROM pos_cash_balance
        UNION ALL SELECT sk_id_prev, sk_dpd FROM credit_card_balance
    ) GROUP BY sk_id_prev
)
SELECT sk_id_curr, count(*) AS loans, count(seen) AS loans_with_payments,
    min(paid.paid / nullif(amt_credit, 0)) AS repaid_ratio_min,
    avg(paid.paid / nullif(amt_credit, 0)) AS repaid_ratio_mean,
    max(worst) AS worst_dpd_max, avg(worst) AS worst_dpd_mean
FROM loans LEFT JOIN paid USING (sk_id_prev) LEFT JOIN arrears USING (sk_id_prev)
GROUP BY sk_id_curr
"""

RECENT_WINDOWS = f"""
SELECT windows.sk_id_curr, window_months, count(months_balance) AS row_count,
    {aggregates_sql(POS_CASH, "pos_", months_balance="max mean", sk_dpd="max mean")},
    {aggregates_sql(POS_CASH, "pos_", sk_dpd_def="max mean")}
FROM (
    SELECT DISTINCT sk_id_curr, unnest([3, 12, 36]) AS window_months FROM pos_cash_balance
) windows
LEFT JOIN pos_cash_balance snapshots
    ON snapshots.sk_id_curr = windows.sk_id_curr AND months_balance BETWEEN -window_months AND 0
GROUP BY ALL
"""

PAYMENTS_AS_OF_CUTOFFS = f"""
SELECT sk_id_curr, cutoff_day, count(*) AS payments,
    cutoff_day - max(days_entry_payment) AS days_since_payment,
    {aggregates_sql(PAYMENTS, "", amt_payment="sum mean std")}
FROM (SELECT *, unnest(range(-720, 1, 90))::INT AS cutoff_day FROM {present(PAYMENTS)})
WHERE days_entry_payment <= cutoff_day
GROUP BY sk_id_curr, cutoff_day
"""

CARD_UTILISATION = f"""
SELECT sk_id_curr, count(*) AS months, avg(used) AS utilisation_mean, max(used) AS utilisation_max,
    arg_max(used, months_balance) AS utilisation_latest,
    if(count(*) > 1, regr_slope(used, months_balance), NULL) AS utilisation_slope
FROM (
    SELECT sk_id_curr, months_balance, sum(amt_balance) / sum(amt_credit_limit_actual) AS used
    FROM {present(CARDS)}
    WHERE months_balance IS NOT NULL AND amt_balance IS NOT NULL AND amt_credit_limit_actual > 0
    GROUP BY ALL
) GROUP BY sk_id_curr
"""
