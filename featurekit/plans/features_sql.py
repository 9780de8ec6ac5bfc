"""DuckDB SQL equivalent of ``features``."""

from featurekit.plans import history_sql
from featurekit.plans.cleaning_sql import cleaned_table_sql
from featurekit.plans.ratios_sql import with_ratios_sql
from featurekit.plans.tables import ALL_TABLES

_CLEANED_TABLES = ", ".join(
    f"clean_{table} AS ({cleaned_table_sql(table)})" for table in ALL_TABLES
)

FEATURE_TABLE = f"""
WITH {_CLEANED_TABLES}
SELECT * FROM {with_ratios_sql("(FROM clean_application_train UNION ALL FROM clean_application_test)")}
LEFT JOIN ({history_sql.previous_features_sql("clean_previous_application")}) USING (sk_id_curr)
LEFT JOIN ({history_sql.pos_cash_features_sql("clean_pos_cash_balance")}) USING (sk_id_curr)
LEFT JOIN ({history_sql.payment_features_sql("clean_installments_payments")}) USING (sk_id_curr)
LEFT JOIN ({history_sql.card_features_sql("clean_credit_card_balance")}) USING (sk_id_curr)
LEFT JOIN ({history_sql.bureau_features_sql("clean_bureau", "clean_bureau_balance")}) USING (sk_id_curr)
"""
