"""DuckDB reference queries for the `messaging` plans."""

from paywarden.plans.shared_sql import (
    CURRENCY,
    SEVERITY_COUNTS,
    VALID_REQUESTS,
    blank,
    decode_payloads,
    hits,
    with_window_totals,
)
from paywarden.schemas import TRANSACTION_COLUMNS, TRANSACTION_FIELDS

# Excludes `txn_id`, which may be generated during ingestion.
COMPLETED_SUBMISSIONS = f"""
SELECT request_id, user_id AS msg_key, CASE WHEN NOT {blank("txn_id")} THEN txn_id END AS given_id, user_id, amount,
    merchant_id, location, {CURRENCY} AS currency, category, coalesce(event_time, received_at) AS event_time,
    'ACCEPTED' AS receipt_status, 'Transaction submitted for fraud detection processing' AS receipt_message
FROM {VALID_REQUESTS}
"""

REQUEST_POSITIONS_BY_USER = f"""
SELECT request_id, user_id AS msg_key, CASE WHEN user_id IS NOT NULL
    THEN row_number() OVER (PARTITION BY user_id ORDER BY received_at, request_id) END AS key_position, amount
FROM {VALID_REQUESTS}
"""

DECODED_TRANSACTIONS = f"""
SELECT topic_partition, topic_offset,
    {", ".join(f"CASE WHEN fault IS NULL THEN {column} END AS {column}" for column in TRANSACTION_COLUMNS)},
    coalesce(fault, CASE WHEN user_id IS NULL THEN 'NO_USER' WHEN amount IS NULL THEN 'NO_AMOUNT' END) AS reject_reason
FROM {decode_payloads("txn_messages", TRANSACTION_FIELDS)}
"""

# These two queries exclude `payload` because its exact serialization is unspecified.
REPUBLISHED_TRANSACTIONS = (
    "SELECT * EXCLUDE (arrived_at), user_id AS msg_key FROM txn_events"
)
REPUBLISHED_ALERTS = "SELECT * FROM stored_alerts"

SUBMISSION_ALERT_COUNTS = f"""
WITH submitted AS MATERIALIZED {VALID_REQUESTS}
SELECT user_id, {SEVERITY_COUNTS} FROM {hits(with_window_totals("submitted"))} GROUP BY user_id
"""

RECORDS_PER_STAGE = f"""
WITH submitted AS MATERIALIZED {VALID_REQUESTS}, raised AS MATERIALIZED {hits(with_window_totals("submitted"))}
SELECT *, 'folder' AS transport FROM (
    SELECT 'submitted' AS stage, count(*) AS records FROM txn_requests
    UNION ALL SELECT 'refused', count(*) FROM txn_requests ANTI JOIN submitted USING (request_id)
    UNION ALL SELECT unnest(['acknowledged', 'published', 'archived']), count(*) FROM submitted
    UNION ALL SELECT 'quarantined', count(*) FROM submitted WHERE user_id IS NULL OR amount IS NULL
    UNION ALL SELECT unnest(['alerts_published', 'alerts_stored']), count(*) FROM raised)
"""
