"""DuckDB reference queries for the `audits` plans."""

from paywarden.plans.shared_sql import (
    ARCHIVED_MESSAGES,
    VALID_MESSAGES,
    VALID_REQUESTS,
    LATEST_LABELS,
    blank,
    utc_date,
    decode_payloads,
    parse_timestamp,
)
from paywarden.schemas import ALERT_FIELDS, ARCHIVE_COLUMNS, TRANSACTION_FIELDS

UNDELIVERED_REQUESTS = f"""
SELECT request_id, received_at, txn_id, user_id, amount FROM {VALID_REQUESTS} ANTI JOIN {VALID_MESSAGES} USING (txn_id)
WHERE NOT {blank("txn_id")} AND received_at <= (SELECT max(arrived_at) FROM txn_messages)
"""

RECONCILIATION = f"""
WITH sent AS (SELECT txn_id, count(*) AS n, min({utc_date("arrived_at")}) AS since FROM {ARCHIVED_MESSAGES} GROUP BY ALL),
kept AS (SELECT txn_id, count(*) AS n, min(date_partition) AS since FROM txn_archive GROUP BY ALL)
SELECT least(sent.since, kept.since) AS first_day, count(*) FILTER (sent.n = kept.n) AS matched_ids,
    count(*) FILTER (sent.n <> kept.n) AS uneven_ids, count(*) FILTER (kept.n IS NULL) AS topic_only_ids,
    count(*) FILTER (sent.n IS NULL) AS archive_only_ids
FROM sent FULL JOIN kept USING (txn_id) WHERE NOT {blank("txn_id")} GROUP BY ALL
"""

MISDELIVERED_ALERTS = f"""
WITH due AS (
    SELECT txn_id, count(*) AS n FROM txn_archive
    WHERE user_id IS NOT NULL AND isfinite(amount) AND amount > 5000 GROUP BY ALL),
got AS (SELECT txn_id, count(*) AS n FROM stored_alerts WHERE upper(severity) = 'HIGH' GROUP BY ALL)
SELECT txn_id, coalesce(due.n, 0) AS expected_alerts, coalesce(got.n, 0) AS found_alerts,
    CASE WHEN expected_alerts = 0 THEN 'UNEXPLAINED' WHEN found_alerts < expected_alerts THEN 'MISSING'
        ELSE 'REPEATED' END AS finding
FROM due FULL JOIN got USING (txn_id) WHERE NOT {blank("txn_id")} AND expected_alerts <> found_alerts
"""

DUPLICATE_IDS = f"""
SELECT txn_id, count(*) AS deliveries,
    count(DISTINCT (user_id, amount, merchant_id, location, currency, category, event_time)) AS variants,
    count(DISTINCT user_id) AS user_count, min(amount) AS min_amount, max(amount) AS max_amount,
    min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at
FROM txn_events WHERE NOT {blank("txn_id")} GROUP BY txn_id HAVING deliveries > 1
"""

_INVALID_CONDITIONS = {column: blank(column) for column in ARCHIVE_COLUMNS} | {
    "amount": "NOT isfinite(amount)",
    "event_time_text": f"({parse_timestamp('event_time_text')}) IS NULL",
}

FIELD_QUALITY = " UNION ALL ".join(
    f"""
    SELECT date_partition, '{column}' AS field_name, count(*) AS row_count,
        count(*) FILTER ({" AND ".join(f"{name} IS NULL" for name in ARCHIVE_COLUMNS)}) AS empty_rows,
        count(*) - count({column}) AS null_rows, count({column}) FILTER ({is_invalid}) AS bad_rows,
        count(DISTINCT {column}) FILTER (NOT ({is_invalid})) AS distinct_values
    FROM txn_archive GROUP BY date_partition"""
    for column, is_invalid in _INVALID_CONDITIONS.items()
)

ARRIVAL_LAGS = f"""
SELECT {utc_date("arrived_at")} AS arrival_date, count(*) AS row_count, count(*) - count(lag_us) AS untimed_rows,
    count(*) FILTER (lag_us < 0) AS ahead_rows, count(*) FILTER (lag_us > 60000000) AS late_rows,
    count(*) FILTER (user_id IS NOT NULL AND event_time < newest_before) AS out_of_order_rows,
    (list(lag_us ORDER BY lag_us NULLS LAST))[(count(lag_us) + 1) // 2] AS median_lag_us,
    (list(lag_us ORDER BY lag_us NULLS LAST))[(99 * count(lag_us) + 99) // 100] AS p99_lag_us
FROM (SELECT *, epoch_us(arrived_at) - epoch_us(event_time) AS lag_us, max(event_time) OVER (
        PARTITION BY user_id ORDER BY arrived_at, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
    FROM txn_events)
GROUP BY arrival_date
"""

REJECTIONS = f"""
WITH checked AS (
    SELECT 'requests' AS source, fault AS reject_reason, bad_field,
        received_at AS arrived_at, 0::bigint AS part, request_id AS place
    FROM {decode_payloads("txn_requests", TRANSACTION_FIELDS)}
    UNION ALL SELECT 'transactions',
        coalesce(fault, CASE WHEN user_id IS NULL THEN 'NO_USER' WHEN amount IS NULL THEN 'NO_AMOUNT' END),
        bad_field, arrived_at, topic_partition, topic_offset
    FROM {decode_payloads("txn_messages", TRANSACTION_FIELDS)}
    UNION ALL SELECT 'alerts', fault, bad_field, arrived_at, topic_partition, topic_offset
    FROM {decode_payloads("alert_messages", ALERT_FIELDS)})
SELECT source, reject_reason, bad_field, count(*) AS message_count,
    min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at,
    first(part ORDER BY arrived_at, part) AS first_partition,
    first(place ORDER BY arrived_at, part, place) AS first_offset
FROM checked WHERE reject_reason IS NOT NULL GROUP BY ALL
"""

PARTITION_HEALTH = """
WITH messages AS (
    SELECT 'transactions' AS topic, topic_partition, topic_offset, epoch_us(arrived_at) AS clock FROM txn_messages
    UNION ALL SELECT 'alerts', topic_partition, topic_offset, epoch_us(arrived_at) FROM alert_messages),
steps AS (
    SELECT *, max(clock) OVER by_offset - clock AS behind, topic_offset - lag(topic_offset) OVER by_offset - 1 AS gap
    FROM messages WINDOW by_offset AS (PARTITION BY topic, topic_partition ORDER BY topic_offset))
SELECT topic, topic_partition, count(*) AS message_count, coalesce(sum(gap), 0)::bigint AS missing_offsets,
    count(*) FILTER (behind > 0) AS out_of_order_messages, max(behind) AS max_disorder_us
FROM steps GROUP BY ALL
"""

LABEL_DELAYS = f"""
WITH delays AS (
    SELECT v.is_fraud, count(DISTINCT l.is_fraud) > 1 AS disputed,
        greatest(epoch_us(max(labeled_at)) - epoch_us(min(processing_time)), 0) // 86400000000 AS delay_days
    FROM txn_archive JOIN fraud_labels l USING (txn_id) JOIN {LATEST_LABELS} v USING (txn_id) GROUP BY txn_id, v.is_fraud)
SELECT is_fraud, delay_days, count(*) AS settled_ids, count(*) FILTER (disputed) AS disputed_ids,
    sum(count(*)) OVER (PARTITION BY is_fraud ORDER BY delay_days) / sum(count(*)) OVER (PARTITION BY is_fraud)
        AS share_settled
FROM delays GROUP BY is_fraud, delay_days
"""
