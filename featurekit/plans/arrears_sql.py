"""DuckDB SQL reference implementation of ``arrears``."""

_STATE_FROM_DPD = "if(sk_dpd <= 0, 'ok', 'late' || least(ceil(sk_dpd / 30)::INT, 5))"

ROLL_RATES = f"""
WITH reports(table_name, account, month, state) AS (
    SELECT 'bureau_balance', sk_id_bureau, months_balance, balance_status FROM bureau_balance
    UNION ALL SELECT 'pos_cash_balance', sk_id_prev, months_balance, {_STATE_FROM_DPD}
    FROM pos_cash_balance WHERE sk_dpd IS NOT NULL
    UNION ALL SELECT 'credit_card_balance', sk_id_prev, months_balance, {_STATE_FROM_DPD}
    FROM credit_card_balance WHERE sk_dpd IS NOT NULL
), worst AS (
    SELECT table_name, account, month, arg_max(
        state, list_position(['closed', 'ok', 'late1', 'late2', 'late3', 'late4', 'late5'], state)
    ) AS state
    FROM reports GROUP BY table_name, account, month
)
SELECT a.table_name, a.state AS from_state, b.state AS to_state, count(*) AS moves,
    count(*) / sum(count(*)) OVER (PARTITION BY a.table_name, a.state) AS roll_rate
FROM worst a JOIN worst b USING (table_name, account)
WHERE b.month = a.month + 1 AND a.state IS NOT NULL AND b.state IS NOT NULL
GROUP BY a.table_name, a.state, b.state
"""
