"""DuckDB reference queries for the `rule_tuning` plans."""

from paywarden.plans.shared_sql import (
    CURRENCY,
    SCORABLE,
    TOTALS,
    LATEST_LABELS,
    blank,
    floor_timestamp,
    hits,
    in_window,
    with_window_totals,
)

_SWEPT_WINDOWS = " UNION ALL ".join(
    f"SELECT {seconds} AS window_seconds, * FROM {with_window_totals('txn_events', seconds)}"
    for seconds in (30, 60, 300, 3600)
)

THRESHOLD_SWEEP = f"""
WITH totals AS MATERIALIZED ({_SWEPT_WINDOWS}),
measured AS (
    SELECT 'HIGH' AS severity, 0 AS window_seconds, user_id, amount::decimal(28,6) AS measure FROM {SCORABLE}
    UNION ALL SELECT 'CRITICAL', window_seconds, user_id, window_total FROM totals
    UNION ALL SELECT 'MEDIUM', window_seconds, user_id, window_count FROM totals),
settings AS (
    SELECT severity, window_seconds, unnest(thresholds) AS threshold FROM (
        SELECT 'HIGH' AS severity, 0 AS window_seconds, [2500, 5000, 10000] AS thresholds
        UNION ALL SELECT 'CRITICAL', unnest([30, 60, 300, 3600]), [5000, 10000, 20000]
        UNION ALL SELECT 'MEDIUM', unnest([30, 60, 300, 3600]), [3, 5, 10]))
SELECT severity, window_seconds, threshold, count(*) FILTER (measure > threshold) AS alert_count,
    count(DISTINCT user_id) FILTER (measure > threshold) AS user_count
FROM settings LEFT JOIN measured USING (severity, window_seconds) GROUP BY ALL
"""

ROLLING_VS_TUMBLING_HITS = f"""
SELECT * FROM (
    SELECT user_id, {floor_timestamp("arrived_at", 60)} AS minute_start, unnest(['CRITICAL', 'MEDIUM']) AS severity,
        unnest([count(*) FILTER (window_total > 10000), count(*) FILTER (window_count > 5)]) AS rolling_hits,
        unnest([sum(amount) > 10000, count(*) > 5]) AS tumbling_hit
    FROM {TOTALS} GROUP BY user_id, minute_start)
WHERE rolling_hits > 0 OR tumbling_hit
"""

ARRIVAL_VS_EVENT_TIME_HITS = f"""
WITH timed AS (SELECT *, coalesce(event_time, arrived_at) AS own FROM txn_events)
SELECT seq, severity, user_id, CASE WHEN by_arrival THEN 'arrival' ELSE 'client' END AS hit_on,
    arrival_total, arrival_count, client_total, client_count
FROM (SELECT seq, a.user_id, a.window_total AS arrival_total, a.window_count AS arrival_count,
        c.window_total AS client_total, c.window_count AS client_count, unnest(['CRITICAL', 'MEDIUM']) AS severity,
        unnest([a.window_total > 10000, a.window_count > 5]) AS by_arrival,
        unnest([c.window_total > 10000, c.window_count > 5]) AS by_client
    FROM {TOTALS} a JOIN {with_window_totals("timed", clock="own")} c USING (seq))
WHERE by_arrival <> by_client
"""

RETRY_INFLATED_HITS = f"""
WITH firsts AS MATERIALIZED (
    FROM txn_events
    QUALIFY {blank("txn_id")} OR row_number() OVER (PARTITION BY txn_id, user_id, amount ORDER BY arrived_at, seq) = 1),
clean AS MATERIALIZED {with_window_totals("firsts")}
SELECT seq, severity, raw.user_id, clean.seq IS NULL AS is_retry, raw.window_total AS raw_total,
    raw.window_count AS raw_count, clean.window_total AS clean_total, clean.window_count AS clean_count
FROM {hits(TOTALS)} raw ANTI JOIN {hits("clean")} kept USING (seq, severity) LEFT JOIN clean USING (seq)
"""

MIXED_CURRENCY_HITS = f"""
WITH priced AS (SELECT * REPLACE ({CURRENCY} AS currency) FROM {SCORABLE})
SELECT r.seq, r.user_id, r.currency, sum(x.amount)::decimal(28,6) AS window_total,
    count(DISTINCT x.currency) AS currency_count,
    (sum(x.amount) FILTER (x.currency = r.currency))::decimal(28,6) AS own_currency_total,
    own_currency_total > 10000 AS still_hits
FROM priced r JOIN priced x ON {in_window("r", "x")}
GROUP BY r.seq, r.user_id, r.currency HAVING window_total > 10000 AND currency_count > 1
"""

PRECISION_AND_RECALL = f"""
WITH per_id AS (
    SELECT is_fraud, [bool_or(amount > 5000), bool_or(window_total > 10000), bool_or(window_count > 5)] AS flags
    FROM {TOTALS} JOIN {LATEST_LABELS} USING (txn_id) GROUP BY txn_id, is_fraud),
judged AS (
    SELECT is_fraud, unnest(['HIGH', 'CRITICAL', 'MEDIUM', 'ANY']) AS rule_name,
        unnest(list_append(flags, list_contains(flags, true))) AS flagged FROM per_id)
SELECT rule_name, count(*) FILTER (flagged AND is_fraud) AS tp, count(*) FILTER (flagged AND NOT is_fraud) AS fp,
    count(*) FILTER (NOT flagged AND is_fraud) AS fn, count(*) FILTER (NOT flagged AND NOT is_fraud) AS tn,
    tp / nullif(tp + fp, 0) AS precision_rate, tp / nullif(tp + fn, 0) AS recall_rate
FROM (VALUES ('HIGH'), ('CRITICAL'), ('MEDIUM'), ('ANY')) rules(rule_name) LEFT JOIN judged USING (rule_name)
GROUP BY rule_name
"""

ROC_AUC = (
    f"WITH cases AS MATERIALIZED (FROM {TOTALS} JOIN {LATEST_LABELS} USING (txn_id))"
    + " UNION ALL ".join(f"""
    SELECT '{measure}' AS measure, count(*) FILTER (is_fraud) AS positives, count(*) FILTER (NOT is_fraud) AS negatives,
        (sum(mid_rank) FILTER (is_fraud) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
    FROM (SELECT is_fraud,
            rank() OVER (ORDER BY {measure}) + (count(*) OVER (PARTITION BY {measure}) - 1) / 2 AS mid_rank
        FROM cases)""" for measure in ("amount", "window_total", "window_count"))
)

AMOUNT_LIMIT_CURVE = f"""
WITH cases AS MATERIALIZED (FROM {SCORABLE} JOIN {LATEST_LABELS} USING (txn_id))
SELECT threshold, count(*) FILTER (is_fraud) AS tp, count(*) FILTER (NOT is_fraud) AS fp,
    tp / nullif(tp + fp, 0) AS precision_rate,
    tp / nullif((SELECT count(*) FROM cases WHERE is_fraud), 0) AS recall_rate,
    fp / nullif((SELECT count(*) FROM cases WHERE NOT is_fraud), 0) AS false_alarm_rate
FROM (SELECT DISTINCT amount AS threshold FROM cases) LEFT JOIN cases ON amount > threshold GROUP BY threshold
"""
