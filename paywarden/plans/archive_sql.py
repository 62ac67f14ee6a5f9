"""DuckDB reference queries for the `archive` plans."""

from paywarden.plans.shared_sql import (
    ARCHIVED_MESSAGES,
    CURRENCY,
    EXACT_AMOUNT,
    blank,
    utc_date,
)

SNAPSHOT = f"SELECT * EXCLUDE (arrived_at) FROM {ARCHIVED_MESSAGES}"

BACKFILLED_ARCHIVE = f"""
WITH rebuilt AS (
    SELECT * EXCLUDE (arrived_at), arrived_at AS processing_time, {utc_date("arrived_at")} AS date_partition
    FROM {ARCHIVED_MESSAGES})
SELECT * FROM rebuilt UNION ALL SELECT * FROM txn_archive ANTI JOIN rebuilt USING (date_partition)
"""

# Omits the file counts, which depend on how the archive was written.
DAILY_ARCHIVE_STATS = """
SELECT date_partition, count(*) AS row_count, count(DISTINCT txn_id) AS id_count,
    min(processing_time) AS first_processed_at, max(processing_time) AS last_processed_at
FROM txn_archive GROUP BY ALL
"""

LAST_WEEK_USER_ACTIVITY = """
SELECT user_id, count(*) AS txn_count, count(DISTINCT date_partition) AS active_days,
    count(DISTINCT merchant_id) AS merchant_count, max(amount) FILTER (isfinite(amount)) AS max_amount,
    max(processing_time) AS last_processed_at
FROM txn_archive WHERE date_partition > (SELECT max(date_partition) - 7 FROM txn_archive) GROUP BY ALL
"""

VOLUME_ROLLUP = f"""
SELECT CASE grouping(date_partition, category) WHEN 3 THEN 'currency' WHEN 1 THEN 'day' ELSE 'category' END AS grain,
    currency, date_partition, category, count(*) AS txn_count, count(DISTINCT user_id) AS user_count,
    coalesce(sum(amount), 0)::decimal(28,6) AS net_amount,
    count(*) FILTER (amount < 0) AS refund_count, count(*) FILTER (amount > 5000) AS high_value_count
FROM (SELECT * REPLACE ({CURRENCY} AS currency, {EXACT_AMOUNT} AS amount) FROM txn_archive)
GROUP BY currency, ROLLUP (date_partition, category)
"""

LEDGER = f"""
SELECT * EXCLUDE (seq, arrived_at), seq AS last_seq, arrived_at AS last_arrived_at,
    min(arrived_at) OVER (PARTITION BY txn_id) AS first_arrived_at, count(*) OVER (PARTITION BY txn_id) AS deliveries
FROM txn_events WHERE NOT {blank("txn_id")}
QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY arrived_at DESC, seq DESC) = 1
"""
