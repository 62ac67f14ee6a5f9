"""DuckDB reference queries for the final results of the `streams` plans."""

from paywarden.plans.shared_sql import (
    ALERT_CONTENT,
    SCORABLE,
    SEVERITY_CLASS,
    SEVERITY_COUNTS,
    VALID_ALERTS,
    VALID_MESSAGES,
    blank,
    utc_date,
    floor_timestamp,
    hits,
    with_window_totals,
)
from paywarden.schemas import ALERT_COLUMNS

DETECTED_ALERTS = f"""
WITH valid AS MATERIALIZED {VALID_MESSAGES}
SELECT topic_partition, topic_offset, {ALERT_CONTENT} FROM {hits(with_window_totals("valid"))}
"""

DETECTOR_OUTPUTS_BY_DAY = f"""
WITH scored AS MATERIALIZED (FROM {VALID_MESSAGES} WHERE user_id IS NOT NULL AND amount IS NOT NULL)
SELECT {utc_date("arrived_at")} AS arrival_date, count(*) FILTER (kind = 'raw') AS raw_rows,
    raw_rows - count(*) FILTER (kind = 'scored') AS rejected_rows, count(*) FILTER (kind = 'HIGH') AS high,
    count(*) FILTER (kind = 'CRITICAL') AS critical, count(*) FILTER (kind = 'MEDIUM') AS medium
FROM (SELECT arrived_at, 'raw' AS kind FROM txn_messages
    UNION ALL SELECT arrived_at, 'scored' FROM scored
    UNION ALL SELECT arrived_at, severity FROM {hits(with_window_totals("scored"))})
GROUP BY arrival_date
"""

TUMBLING_ALERTS = f"""
WITH buckets AS (
    SELECT user_id, {floor_timestamp("arrived_at", 60)} AS minute_start,
        sum(amount)::decimal(28,6) AS window_total, count(*) AS window_count
    FROM {SCORABLE} GROUP BY ALL)
SELECT user_id, minute_start, 'CRITICAL' AS severity, 0.95::double AS score, window_total, window_count
FROM buckets WHERE window_total > 10000
UNION ALL SELECT user_id, minute_start, 'MEDIUM', 0.6, window_total, window_count FROM buckets WHERE window_count > 5
"""

CLIENT_TIME_BUCKETS = f"""
WITH timed AS (
    SELECT *, coalesce(event_time, arrived_at) AS own, abs(epoch_us(own) - epoch_us(arrived_at)) <= 300000000 AS counted
    FROM {SCORABLE}),
buckets AS (
    SELECT user_id, {floor_timestamp("own", 60)} AS minute_start,
        coalesce(sum(amount) FILTER (counted), 0)::decimal(28,6) AS window_total,
        count(*) FILTER (counted) AS window_count, count(*) FILTER (NOT counted) AS set_aside_rows
    FROM timed GROUP BY ALL)
SELECT *, window_total > 10000 AS is_critical, window_count > 5 AS is_medium
FROM buckets WHERE is_critical OR is_medium OR set_aside_rows > 0
"""

EVENT_TIME_TOTALS = f"""
WITH timed AS MATERIALIZED (
    SELECT *, coalesce(event_time, arrived_at) AS own, row_number() OVER arrival AS place,
        max(coalesce(event_time, arrived_at)) OVER arrival AS counted_at
    FROM {SCORABLE} WINDOW arrival AS (PARTITION BY user_id ORDER BY arrived_at, seq))
SELECT seq, user_id, counted_at, counted_at > own AS is_late, window_total, window_count,
    window_total > 10000 AS is_critical, window_count > 5 AS is_medium
FROM {with_window_totals("timed", clock="counted_at", tie="place")}
"""

USER_BURSTS = f"""
WITH marked AS (
    SELECT *, coalesce(epoch_us(arrived_at) - lag(epoch_us(arrived_at)) OVER arrival >= 60000000, true) AS opens
    FROM {SCORABLE} WINDOW arrival AS (PARTITION BY user_id ORDER BY arrived_at, seq)),
numbered AS (SELECT *, sum(opens::int) OVER (PARTITION BY user_id ORDER BY arrived_at, seq) AS burst FROM marked)
SELECT user_id, min(arrived_at) AS started_at, min(seq) FILTER (opens) AS first_seq, max(arrived_at) AS ended_at,
    count(*) AS txn_count, sum(amount)::decimal(28,6) AS total_amount, max(amount) AS max_amount
FROM numbered GROUP BY user_id, burst
"""

DEDUPLICATED_TRANSACTIONS = f"""
SELECT * FROM txn_events r WHERE {blank("txn_id")} OR NOT EXISTS (
    FROM txn_events x
    WHERE x.txn_id = r.txn_id AND x.user_id IS NOT DISTINCT FROM r.user_id AND x.amount IS NOT DISTINCT FROM r.amount
        AND (x.arrived_at, x.seq) < (r.arrived_at, r.seq)
        AND epoch_us(r.arrived_at) - epoch_us(x.arrived_at) < 3600000000)
"""

STORED_ALERTS = f"SELECT topic_partition, topic_offset, {', '.join(ALERT_COLUMNS)} FROM {VALID_ALERTS}"

ALERT_COUNTERS = f"SELECT {SEVERITY_COUNTS} FROM {VALID_ALERTS}"

NOTIFICATIONS = f"""
WITH RECURSIVE alerts AS MATERIALIZED (
    SELECT topic_partition, topic_offset, arrived_at, alert_id, user_id, {SEVERITY_CLASS} AS severity,
        row_number() OVER (PARTITION BY user_id, {SEVERITY_CLASS} ORDER BY seq) AS place
    FROM {VALID_ALERTS} WHERE user_id IS NOT NULL),
successors AS MATERIALIZED (
    SELECT a.user_id, a.severity, a.place, min(b.place) AS next_place
    FROM alerts a JOIN alerts b USING (user_id, severity)
    WHERE epoch_us(b.arrived_at) >= epoch_us(a.arrived_at) + 600000000 GROUP BY ALL),
notified AS (
    SELECT user_id, severity, place, 0::bigint AS suppressed_before FROM alerts WHERE place = 1
    UNION ALL SELECT user_id, severity, next_place, next_place - place - 1
    FROM notified JOIN successors USING (user_id, severity, place))
SELECT * EXCLUDE (place) FROM alerts JOIN notified USING (user_id, severity, place)
"""

USER_RISK = f"""
SELECT user_id, count(*) AS alert_count, count(*) FILTER (upper(severity) = 'CRITICAL') AS critical_count,
    max(score) AS max_score, min(detected_at) AS first_detected_at, max(detected_at) AS last_detected_at,
    last(severity ORDER BY seq) AS last_severity
FROM (FROM {VALID_ALERTS} WHERE user_id IS NOT NULL
    QUALIFY alert_id IS NULL OR row_number() OVER (PARTITION BY user_id, alert_id ORDER BY seq) = 1)
GROUP BY user_id
"""

ALERT_RATES = f"""
SELECT {floor_timestamp("arrived_at", 900)} - to_minutes(age) AS window_start, {SEVERITY_CLASS} AS severity,
    count(*) AS alert_count, count(DISTINCT user_id) AS user_count, max(window_total) AS max_window_total
FROM (SELECT *, unnest([0, 15, 30, 45]) AS age FROM {VALID_ALERTS}) GROUP BY ALL
"""

ALERT_LATENCIES = f"""
SELECT a.topic_partition AS alert_partition, a.topic_offset AS alert_offset,
    t.topic_partition AS txn_partition, t.topic_offset AS txn_offset, t.txn_id, t.user_id, t.amount, a.severity,
    epoch_us(a.arrived_at) - epoch_us(t.arrived_at) AS latency_us, latency_us > 5000000 AS is_slow
FROM {VALID_ALERTS} a JOIN {VALID_MESSAGES} t ON a.txn_id = t.txn_id
WHERE NOT {blank("a.txn_id")} AND latency_us BETWEEN 0 AND 3600000000
"""
