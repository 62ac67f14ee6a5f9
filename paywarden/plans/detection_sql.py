"""DuckDB reference queries for the `detection` plans."""

from paywarden.plans.shared_sql import (
    ALERT_CONTENT,
    EXACT_AMOUNT,
    TOTALS,
    utc_date,
    hits,
    parse_timestamp,
    with_window_totals,
)

ROLLING_TOTALS = (
    f"SELECT seq, user_id, arrived_at, amount, window_total, window_count FROM {TOTALS}"
)

ALL_ALERTS = f"SELECT seq, {ALERT_CONTENT} FROM {hits(TOTALS)}"
HIGH_VALUE_ALERTS = f"{ALL_ALERTS} WHERE severity = 'HIGH'"
WINDOW_TOTAL_ALERTS = f"{ALL_ALERTS} WHERE severity = 'CRITICAL'"
VELOCITY_ALERTS = f"{ALL_ALERTS} WHERE severity = 'MEDIUM'"

ALERTS_BY_DAY = f"""
SELECT seq, severity, {utc_date("arrived_at")} AS arrival_date, txn_id, user_id, reported AS window_total
FROM {hits(TOTALS)}
"""

RESCORED_ARCHIVE = f"""
WITH replayed AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY counted_at, txn_id NULLS FIRST, amount) AS seq FROM (
        SELECT txn_id, user_id, {EXACT_AMOUNT} AS amount,
            coalesce({parse_timestamp("event_time_text")}, processing_time) AS counted_at
        FROM txn_archive))
SELECT txn_id, user_id, counted_at, amount AS txn_amount, severity, reported AS window_total
FROM {hits(with_window_totals("replayed", clock="counted_at"))}
"""
