"""DuckDB reference queries for the `model` results that do not require model fitting."""

from paywarden.plans.shared_sql import ARCHIVED_MESSAGES, TOTALS, LATEST_LABELS


def _category_values(table: str) -> str:
    return f"""(SELECT unnest(['merchant_id', 'location', 'currency']) AS feature,
        unnest([coalesce(merchant_id, 'UNKNOWN'), coalesce(location, 'UNKNOWN'), coalesce(currency, 'UNKNOWN')])
            AS feature_value FROM {table})"""


_FILLED_AMOUNT = "CASE WHEN NOT isnan(amount::varchar::double) THEN amount::varchar::double ELSE 0 END"

TRAINING_ROWS = f"""
SELECT txn_id, user_id, {_FILLED_AMOUNT} AS amount, coalesce(merchant_id, 'UNKNOWN') AS merchant_id,
    coalesce(location, 'UNKNOWN') AS location, coalesce(currency, 'UNKNOWN') AS currency, category, date_partition,
    coalesce(amount > 5000 OR isnan(amount), false)::double AS label
FROM txn_archive
"""

CATEGORY_INDEXES = f"""
SELECT *, row_number() OVER (PARTITION BY feature ORDER BY row_count DESC, feature_value) - 1 AS value_index
FROM (SELECT feature, feature_value, count(*) AS row_count FROM {_category_values("txn_archive")} GROUP BY ALL)
"""


def _category_index(column: str) -> str:
    from_clause = f"FROM ranks WHERE feature = '{column}'"
    return f"""coalesce((SELECT value_index {from_clause} AND feature_value = coalesce({column}, 'UNKNOWN')),
        (SELECT count(*) {from_clause}))::double"""


FEATURE_VECTORS = f"""
WITH ranks AS MATERIALIZED ({CATEGORY_INDEXES})
SELECT seq, {_FILLED_AMOUNT} AS amount, {_category_index("merchant_id")} AS merchant_index,
    {_category_index("location")} AS location_index, {_category_index("currency")} AS currency_index
FROM txn_events
"""

FEATURE_DRIFT = f"""
WITH sizes AS (
    SELECT nullif((SELECT count(*) FROM txn_archive), 0) AS old_rows,
        nullif((SELECT count(*) FROM txn_events), 0) AS new_rows),
categories AS (
    SELECT feature, feature_value, count(*) FILTER (NOT is_new) AS was, count(*) FILTER (is_new) AS now
    FROM (SELECT *, false AS is_new FROM {_category_values("txn_archive")}
        UNION ALL SELECT *, true FROM {_category_values("txn_events")}) GROUP BY ALL),
amounts AS (
    SELECT count(*) FILTER (NOT is_new) OVER (ORDER BY x) AS was, count(*) FILTER (is_new) OVER (ORDER BY x) AS now
    FROM (SELECT {_FILLED_AMOUNT} AS x, false AS is_new FROM txn_archive
        UNION ALL SELECT {_FILLED_AMOUNT}, true FROM txn_events))
SELECT feature, sum(abs(was / (SELECT old_rows FROM sizes) - now / (SELECT new_rows FROM sizes))) / 2 AS distance,
    count(*) FILTER (was = 0) AS unseen_values, coalesce(sum(now) FILTER (was = 0), 0)::bigint AS unseen_rows
FROM (VALUES ('merchant_id'), ('location'), ('currency')) features(feature) LEFT JOIN categories USING (feature)
GROUP BY feature
UNION ALL SELECT 'amount', max(abs(was / (SELECT old_rows FROM sizes) - now / (SELECT new_rows FROM sizes))), NULL, NULL
FROM amounts
"""

# The remaining queries exclude columns that depend on a random split or a fitted model.
ROWS_PER_ID = "SELECT txn_id, count(*) AS row_count FROM txn_archive GROUP BY ALL"

AMOUNT_LABELS = f"""
SELECT txn_id, user_id, CASE WHEN isfinite(amount) THEN amount ELSE 0 END AS amount, label FROM ({TRAINING_ROWS})
"""

CONFIRMED_LABELS = f"SELECT txn_id, user_id, is_fraud::double AS label FROM txn_archive JOIN {LATEST_LABELS} USING (txn_id)"

ARCHIVED_LABEL_COUNTS = f"""
SELECT count(*) AS loaded_rows, count(*) FILTER (amount > 5000) AS positive_rows FROM {ARCHIVED_MESSAGES}
"""

RULE_SCORES = f"""
SELECT seq, txn_id, user_id,
    CASE WHEN window_total > 10000 THEN 0.95 WHEN amount > 5000 THEN 0.85
        WHEN window_count > 5 THEN 0.6 ELSE 0 END::double AS rule_score
FROM {TOTALS}
"""
