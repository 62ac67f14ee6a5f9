"""DuckDB reference queries for the `investigation` plans."""

from paywarden.plans.shared_sql import (
    SCORABLE,
    SEVERITY_CLASS,
    TOTALS,
    LATEST_LABELS,
    blank,
    floor_timestamp,
    in_window,
)

ALERT_CASES = f"""
WITH marked AS (
    SELECT *, {SEVERITY_CLASS} AS class,
        coalesce(epoch_us(detected_at) - lag(epoch_us(detected_at)) OVER in_time > 1800000000, true) AS opens
    FROM stored_alerts WHERE user_id IS NOT NULL AND detected_at IS NOT NULL
    WINDOW in_time AS (PARTITION BY user_id ORDER BY detected_at)),
numbered AS (SELECT *, sum(opens::int) OVER (PARTITION BY user_id ORDER BY detected_at) AS number FROM marked),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, number, txn_id ORDER BY txn_amount DESC NULLS LAST) AS place
    FROM numbered)
SELECT user_id, min(detected_at) AS opened_at, max(detected_at) AS last_alert_at, count(*) AS alert_count,
    count(DISTINCT txn_id) AS txn_count,
    coalesce(sum(txn_amount) FILTER (place = 1 AND txn_id IS NOT NULL), 0)::decimal(28,6) AS exposure,
    min_by(class, list_position(['CRITICAL', 'HIGH', 'MEDIUM', 'OTHER'], class)) AS worst_severity
FROM ranked GROUP BY user_id, number
"""

ALERT_EVIDENCE = f"""
SELECT x.seq, x.txn_id, x.user_id, x.amount, count(*) FILTER (r.window_total > 10000) AS critical_hits,
    count(*) FILTER (r.window_count > 5) AS medium_hits, first(r.seq ORDER BY r.arrived_at, r.seq) AS first_trigger_seq
FROM {TOTALS} r JOIN {SCORABLE} x ON {in_window("r", "x")}
WHERE r.window_total > 10000 OR r.window_count > 5 GROUP BY ALL
"""

VELOCITY_PROFILE = f"""
WITH pairs AS (
    SELECT r.seq, r.user_id, r.arrived_at, x.amount, x.merchant_id,
        epoch_us(r.arrived_at) - epoch_us(x.arrived_at) < 3600000000 AS in_hour
    FROM {SCORABLE} r JOIN {SCORABLE} x ON {in_window("r", "x", 86400)})
SELECT seq, user_id, (sum(amount) FILTER (in_hour))::decimal(28,6) AS hour_total,
    count(*) FILTER (in_hour) AS hour_count,
    sum(amount)::decimal(28,6) AS day_total, count(*) AS day_count,
    count(DISTINCT merchant_id) FILTER (in_hour) AS hour_merchants,
    epoch_us(arrived_at) - lag(epoch_us(arrived_at)) OVER (PARTITION BY user_id ORDER BY arrived_at, seq) AS gap_us
FROM pairs GROUP BY seq, user_id, arrived_at
"""

MERCHANT_ALERT_RATES = f"""
SELECT merchant_id, count(*) AS txn_count, count(*) FILTER (alerted) AS alerted_count,
    count(DISTINCT user_id) FILTER (alerted) AS alerted_users, alerted_count / txn_count AS alert_rate,
    count(*) FILTER (alerted AND is_fraud) AS confirmed_count,
    count(*) FILTER (NOT alerted AND is_fraud) AS missed_count
FROM (SELECT *, NOT {blank("txn_id")} AND EXISTS (FROM stored_alerts a WHERE a.txn_id = t.txn_id) AS alerted
    FROM txn_archive t) LEFT JOIN {LATEST_LABELS} USING (txn_id)
GROUP BY merchant_id
"""

FRAUD_RINGS = f"""
WITH RECURSIVE visits AS (
    SELECT DISTINCT user_id, merchant_id, {floor_timestamp("detected_at", 3600)} AS hour_start
    FROM stored_alerts WHERE NOT {blank("merchant_id")}),
links AS MATERIALIZED (
    SELECT DISTINCT a.user_id, b.user_id AS peer
    FROM visits a JOIN visits b USING (merchant_id, hour_start) WHERE a.user_id <> b.user_id),
reached AS (SELECT * FROM links UNION SELECT r.user_id, l.peer FROM reached r JOIN links l ON r.peer = l.user_id)
SELECT user_id, min(peer) AS ring_id, count(*) AS ring_size FROM reached GROUP BY user_id
"""

_RISK_STEPS = ", ".join(f"""risk_{step + 1} AS MATERIALIZED (
        SELECT user_id, seed, count(*) AS merchant_count, 0.15 * seed + 0.85 * avg(mean_risk) AS risk
        FROM (SELECT merchant_id, avg(risk) AS mean_risk FROM links JOIN risk_{step} USING (user_id) GROUP BY ALL)
            JOIN links USING (merchant_id) JOIN risk_0 USING (user_id)
        GROUP BY user_id, seed)""" for step in range(10))

PROPAGATED_RISK = f"""
WITH counted AS (FROM txn_events WHERE user_id IS NOT NULL AND NOT {blank("merchant_id")}),
links AS MATERIALIZED (SELECT DISTINCT user_id, merchant_id FROM counted),
risk_0 AS MATERIALIZED (
    SELECT user_id, coalesce(bool_or(is_fraud), false)::double AS seed, seed AS risk
    FROM counted LEFT JOIN {LATEST_LABELS} USING (txn_id) GROUP BY user_id),
{_RISK_STEPS}
SELECT user_id, seed = 1 AS known_fraud, merchant_count, risk FROM risk_10
"""
