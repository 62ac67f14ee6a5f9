"""Record schemas for JSON messages and tables."""

from collections.abc import Sequence
from typing import NamedTuple

AMOUNT_TYPE = "decimal(18,6)"
TOTAL_TYPE = "decimal(28,6)"


class Field(NamedTuple):
    """A record field's JSON name, table column name and Spark type."""

    name: str
    column: str
    type: str


# Message schemas shared by producers and consumers of the transaction and alert topics.
TRANSACTION_FIELDS = (
    Field("id", "txn_id", "string"),
    Field("userId", "user_id", "string"),
    Field("amount", "amount", AMOUNT_TYPE),
    Field("merchantId", "merchant_id", "string"),
    Field("location", "location", "string"),
    Field("currency", "currency", "string"),
    Field("category", "category", "string"),
    Field("timestamp", "event_time", "timestamp"),
)
ALERT_FIELDS = (
    Field("alertId", "alert_id", "string"),
    Field("transactionId", "txn_id", "string"),
    Field("userId", "user_id", "string"),
    Field("reason", "reason", "string"),
    Field("score", "score", "double"),
    Field("transactionAmount", "txn_amount", AMOUNT_TYPE),
    Field("windowTotal", "window_total", TOTAL_TYPE),
    Field("merchantId", "merchant_id", "string"),
    Field("location", "location", "string"),
    Field("detectedAt", "detected_at", "timestamp"),
    Field("severity", "severity", "string"),
)

# The archive accepts unvalidated input, so it uses more permissive types than the detector for two fields.
_ARCHIVE_FIELD_OVERRIDES = {
    "amount": Field("amount", "amount", "double"),
    "timestamp": Field("timestamp", "event_time_text", "string"),
}
ARCHIVE_FIELDS = tuple(
    _ARCHIVE_FIELD_OVERRIDES.get(field.name, field) for field in TRANSACTION_FIELDS
)


def column_names(fields: Sequence[Field]) -> list[str]:
    """Return the table column names for `fields`."""
    return [field.column for field in fields]


def schema_ddl(fields: Sequence[Field]) -> str:
    """Return the table schema for `fields` as a DDL string."""
    return ", ".join(f"{field.column} {field.type}" for field in fields)


TRANSACTION_COLUMNS = column_names(TRANSACTION_FIELDS)
ALERT_COLUMNS = column_names(ALERT_FIELDS)
ARCHIVE_COLUMNS = column_names(ARCHIVE_FIELDS)

# Columns that identify a record and break timestamp ties, in a topic and in a decoded feed respectively.
MESSAGE_POSITION = ("topic_partition", "topic_offset")
FEED_POSITION = ("seq",)

REQUEST_SCHEMA = "request_id bigint, received_at timestamp, payload string"
ARRIVAL_SCHEMA = "topic_partition bigint, topic_offset bigint, arrived_at timestamp"
MESSAGE_SCHEMA = f"{ARRIVAL_SCHEMA}, msg_key string, payload string"
ALERT_SCHEMA = schema_ddl(ALERT_FIELDS)
EVENT_SCHEMA = f"seq bigint, arrived_at timestamp, {schema_ddl(TRANSACTION_FIELDS)}"
ARCHIVE_SCHEMA = (
    f"{schema_ddl(ARCHIVE_FIELDS)}, processing_time timestamp, date_partition date"
)

# Schemas of the tables in a data directory, by table name.
TABLE_SCHEMAS = {
    "txn_requests": REQUEST_SCHEMA,
    "txn_messages": MESSAGE_SCHEMA,
    "txn_events": EVENT_SCHEMA,
    "txn_archive": ARCHIVE_SCHEMA,
    "alert_messages": f"{ARRIVAL_SCHEMA}, payload string",
    "stored_alerts": f"alert_seq bigint, {ALERT_SCHEMA}",
    "alert_lookups": "lookup_id bigint, user_id string, severity string",
    "fraud_labels": "txn_id string, is_fraud boolean, labeled_at timestamp",
}
