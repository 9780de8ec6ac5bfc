"""DuckDB SQL equivalent of ``history``. The feature query builders take a table name or subquery."""

from featurekit.plans.tables import (
    BUREAU,
    BUREAU_MONTHS,
    CARDS,
    PAYMENTS,
    POS_CASH,
    PREVIOUS,
)
from featurekit.plans.tables_sql import (
    expand_template,
    numbers,
    present,
    aggregates_sql,
    texts,
)

CARD_STATISTICS = aggregates_sql(
    CARDS, "card_", **dict.fromkeys(numbers(CARDS), "min max mean var sum")
)


def nan_to_null_sql(table: str) -> str:
    """Return a subquery that replaces NaN with NULL and leaves string columns unchanged."""
    return f"(SELECT * REPLACE ({expand_template('if(isnan(@), NULL, @) AS @', numbers(table))}) FROM {table})"


def previous_features_sql(source: str) -> str:
    """Return the query for previous application features."""
    spec = dict.fromkeys(numbers(PREVIOUS), "max mean") | {"cnt_payment": "mean sum"}
    return f"""
        SELECT sk_id_curr, {aggregates_sql(PREVIOUS, "prev_", **spec)},
            {expand_template("first(@ ORDER BY sk_id_prev) AS prev_@_first", texts(PREVIOUS))}
        FROM {source} GROUP BY sk_id_curr
    """


def pos_cash_features_sql(source: str) -> str:
    """Return the query for POS/cash loan features."""
    spec = dict.fromkeys(["months_balance", "sk_dpd", "sk_dpd_def"], "max mean")
    return f"SELECT sk_id_curr, {aggregates_sql(POS_CASH, 'pos_', **spec)} FROM {source} GROUP BY 1"


def payment_features_sql(source: str) -> str:
    """Return the query for instalment payment features."""
    agg_exprs = aggregates_sql(
        PAYMENTS,
        "inst_",
        num_instalment_version="max mean sum min std",
        num_instalment_number="max mean var min std",
        days_instalment="max mean var min std",
        amt_instalment="max mean sum min std",
        amt_payment="min max mean sum std",
        days_entry_payment="max mean sum std",
    )
    return f"SELECT sk_id_curr, {agg_exprs} FROM {source} GROUP BY sk_id_curr"


def card_features_sql(source: str) -> str:
    """Return the query for credit card balance features."""
    return f"""
        SELECT sk_id_curr, {CARD_STATISTICS},
            first(
                name_contract_status
                ORDER BY sk_id_prev, months_balance NULLS FIRST, name_contract_status NULLS FIRST
            ) AS card_name_contract_status_first
        FROM {source} GROUP BY sk_id_curr
    """


def credit_month_features_sql(source: str) -> str:
    """Return the query that aggregates ``months_balance`` per bureau credit."""
    agg_exprs = aggregates_sql(BUREAU_MONTHS, "", months_balance="min max mean var sum")
    return f"SELECT sk_id_bureau, {agg_exprs} FROM {source} GROUP BY sk_id_bureau"


def bureau_features_sql(bureau_source: str, balance_source: str) -> str:
    """Return the query for credit bureau features."""
    agg_exprs = aggregates_sql(
        BUREAU,
        "bureau_",
        days_credit="mean var",
        days_credit_enddate="mean",
        days_credit_update="mean",
        credit_day_overdue="mean",
        amt_credit_max_overdue="mean",
        amt_credit_sum="mean sum",
        amt_credit_sum_debt="mean sum",
        amt_credit_sum_overdue="mean",
        amt_credit_sum_limit="mean sum",
        amt_annuity="max mean",
        cnt_credit_prolong="sum",
    )
    return f"""
        SELECT sk_id_curr, {agg_exprs},
            min(months_balance_min) AS bureau_months_balance_min,
            max(months_balance_max) AS bureau_months_balance_max,
            avg(months_balance_mean) AS bureau_months_balance_mean,
            sum(months_balance_sum)::BIGINT AS bureau_months_balance_sum,
            avg(months_balance_var) AS bureau_months_balance_var
        FROM {bureau_source} JOIN ({credit_month_features_sql(balance_source)}) USING (sk_id_bureau)
        GROUP BY sk_id_curr
    """


PREVIOUS_FEATURES = previous_features_sql(nan_to_null_sql(PREVIOUS))
POS_CASH_FEATURES = pos_cash_features_sql(POS_CASH)
PAYMENT_FEATURES = payment_features_sql(present(PAYMENTS))
CARD_FEATURES = card_features_sql(nan_to_null_sql(CARDS))
CREDIT_MONTH_FEATURES = credit_month_features_sql(BUREAU_MONTHS)
BUREAU_FEATURES = bureau_features_sql(present(BUREAU), BUREAU_MONTHS)

PAYMENTS_PER_LOAN = f"""
SELECT sk_id_curr, sk_id_prev,
    {aggregates_sql(PAYMENTS, "", amt_payment="min max mean sum var std")},
    {aggregates_sql(PAYMENTS, "", num_instalment_number="max sum", days_entry_payment="mean")},
    max(days_entry_payment) - min(days_entry_payment) AS days_entry_payment_range
FROM {present(PAYMENTS)} GROUP BY sk_id_curr, sk_id_prev
"""

FIRST_APPLICATION_TEXT = f"""
SELECT sk_id_curr, sk_id_prev, {expand_template("@", texts(PREVIOUS))} FROM previous_application
QUALIFY row_number() OVER (PARTITION BY sk_id_curr ORDER BY sk_id_prev) = 1
"""
