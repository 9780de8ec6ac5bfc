"""DuckDB SQL equivalents of the jobs in ``steps``."""

from featurekit.plans import history_sql
from featurekit.plans.cleaning_sql import imputed_columns_sql
from featurekit.plans.encoding_sql import (
    APPLICATION_CATEGORICAL_COLUMNS,
    STRING_INDEX_TEMPLATE,
    ONE_HOT_TEMPLATE,
    ranked_values_sql,
)
from featurekit.plans.profiles_sql import MISSING_COUNTS
from featurekit.plans.ratios_sql import APPLICANT_RATIOS
from featurekit.plans.tables import (
    BUREAU,
    CARDS,
    COLUMN_TYPES,
    POS_CASH,
    PREVIOUS,
    TEST,
    TRAIN,
)
from featurekit.plans.tables_sql import (
    unpivot_sql,
    expand_template,
    prune_columns,
    numbers,
    present,
    aggregates_sql,
    texts,
)

_RETAINED_COLUMNS = expand_template("@", prune_columns(COLUMN_TYPES[TEST]))
_SMOOTHED_RATIO_COLUMNS = "new_inc_per_child, new_annuity_to_income_ratio"
_EXTERNAL_RISK = "1 - list_avg([ext_source_1, ext_source_2, ext_source_3])"

UNPAID_INSTALMENTS = """
SELECT sk_id_curr, sk_id_prev, days_instalment, amt_instalment FROM installments_payments
WHERE isnan(days_entry_payment) IS NOT FALSE AND isnan(amt_payment) IS NOT FALSE
"""

PREVIOUS_WITHOUT_EMPTY_TEXT = f"""
SELECT * REPLACE ({expand_template("nullif(@, '') AS @", texts(PREVIOUS))}) FROM previous_application
"""

RENAMED_PREVIOUS = f"""
SELECT * RENAME (
    {expand_template("@ AS prev_@", ["name_contract_type", "amt_annuity", "amt_credit", "amt_goods_price"])}
) FROM previous_application
"""

LABEL_LAST = "SELECT * EXCLUDE (target), target AS label FROM application_train"

TAGGED_UNLABELLED = "SELECT *, -23 AS label FROM application_test"

CARDS_WITHOUT_LOAN_ID = "SELECT * EXCLUDE (sk_id_prev) FROM credit_card_balance"

PRUNED_TRAIN = f"SELECT {expand_template('@', prune_columns(COLUMN_TYPES[TRAIN]))} FROM application_train"

TRAIN_BY_ROLE = f"""
SELECT sk_id_curr, target, {expand_template("@", numbers(TRAIN) + texts(TRAIN))} FROM application_train
"""

WITHOUT_OCCUPATION = (
    "SELECT * FROM application_train WHERE coalesce(occupation_type, '') = ''"
)

STACKED_APPLICATIONS = f"""
SELECT {_RETAINED_COLUMNS}, target AS label FROM application_train
UNION ALL SELECT {_RETAINED_COLUMNS}, -23 FROM application_test
"""

SPLIT_MEMBERSHIP = """
SELECT 'train' AS split, sk_id_curr FROM application_train WHERE target IS NOT NULL
UNION ALL SELECT 'test', sk_id_curr FROM application_test
"""

EMPLOYMENT_WITHOUT_PLACEHOLDER = f"""
SELECT sk_id_curr, label, days_employed FROM ({APPLICANT_RATIOS})
"""

PLAIN_RATIOS = f"SELECT * EXCLUDE (days_employed, {_SMOOTHED_RATIO_COLUMNS}) FROM ({APPLICANT_RATIOS})"

SMOOTHED_RATIOS = (
    f"SELECT sk_id_curr, label, {_SMOOTHED_RATIO_COLUMNS} FROM ({APPLICANT_RATIOS})"
)

CARD_DEBT = f"""
SELECT sk_id_prev, sk_id_curr, months_balance, if(amt_balance < 0, 0, amt_balance) AS amt_debt
FROM {present(CARDS)}
"""

MISSING_BY_ROLE = f"""
SELECT table_name, role, list(column_name ORDER BY column_name) AS column_names,
    sum(missing_count)::BIGINT AS missing_count
FROM ({MISSING_COUNTS}) GROUP BY table_name, role
"""

MEAN_IMPUTED_BUREAU = f"""
SELECT * REPLACE ({imputed_columns_sql(numbers(BUREAU), BUREAU)}) FROM {history_sql.nan_to_null_sql(BUREAU)}
"""

MODE_IMPUTED_PREVIOUS = f"""
SELECT * REPLACE ({imputed_columns_sql(texts(PREVIOUS), PREVIOUS)}) FROM ({PREVIOUS_WITHOUT_EMPTY_TEXT})
"""

OUTSIDE_CREDIT_AMOUNTS = f"""
SELECT sk_id_curr, {aggregates_sql(BUREAU, "", amt_credit_sum="min max mean var sum std")}
FROM {present(BUREAU)} GROUP BY sk_id_curr
"""

ALL_SNAPSHOT_STATISTICS = f"""
SELECT sk_id_curr,
    {aggregates_sql(POS_CASH, "pos_", **dict.fromkeys(numbers(POS_CASH), "min max mean var sum"))}
FROM {present(POS_CASH)} GROUP BY sk_id_curr
"""

REPORTED_CREDITS = f"""
SELECT * EXCLUDE (sk_id_bureau)
FROM bureau JOIN ({history_sql.CREDIT_MONTH_FEATURES}) USING (sk_id_bureau)
"""

APPLICANTS_WITH_HISTORY = f"""
SELECT * FROM (SELECT sk_id_curr, label FROM ({STACKED_APPLICATIONS}))
LEFT JOIN ({history_sql.PREVIOUS_FEATURES}) USING (sk_id_curr)
LEFT JOIN ({history_sql.POS_CASH_FEATURES}) USING (sk_id_curr)
LEFT JOIN ({history_sql.PAYMENT_FEATURES}) USING (sk_id_curr)
LEFT JOIN ({history_sql.CARD_FEATURES}) USING (sk_id_curr)
LEFT JOIN ({history_sql.BUREAU_FEATURES}) USING (sk_id_curr)
"""

TOP_VALUES = f"""
SELECT column_name, value, count(*) AS row_count FROM {unpivot_sql(TRAIN, texts(TRAIN), "VARCHAR")}
GROUP BY column_name, value
QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY row_count DESC, value NULLS FIRST) = 1
"""

FIRST_APPLICATIONS = """
SELECT (row_number() OVER (ORDER BY sk_id_curr))::INT AS position, * FROM application_test
ORDER BY sk_id_curr LIMIT 20
"""

_WITH_VALUES = f"""(
    WITH applications AS ({STACKED_APPLICATIONS})
    FROM applications, {ranked_values_sql("applications", APPLICATION_CATEGORICAL_COLUMNS)}
)"""
_ONE_HOT_BLOCKS = expand_template(
    f"{ONE_HOT_TEMPLATE} AS @_onehot_encoded", APPLICATION_CATEGORICAL_COLUMNS
)

INDEXED_TEXT = f"""
SELECT sk_id_curr, label, {expand_template(f"{STRING_INDEX_TEMPLATE} AS @_string_indexed", APPLICATION_CATEGORICAL_COLUMNS)}
FROM {_WITH_VALUES}
"""

ONE_HOT_TEXT = f"SELECT sk_id_curr, label, {_ONE_HOT_BLOCKS} FROM {_WITH_VALUES}"

ENCODED_APPLICATIONS = f"""
SELECT sk_id_curr, {expand_template("@", prune_columns(numbers(TRAIN)))}, label, {_ONE_HOT_BLOCKS} FROM {_WITH_VALUES}
"""

FALLBACK_SCORES = f"""
SELECT sk_id_curr, {_EXTERNAL_RISK} AS target FROM {present(TEST)} ORDER BY sk_id_curr
"""

FALLBACK_RMSE = f"""
SELECT count(error) AS applicants, sqrt(avg(error ** 2)) AS rmse
FROM (SELECT {_EXTERNAL_RISK} - target AS error FROM {present(TRAIN)})
"""
