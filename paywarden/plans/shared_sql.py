"""DuckDB SQL fragments shared by the `*_sql` modules.

These are deliberately naive reference implementations, using self-joins where the library uses running sums,
so that the two share no logic. They are only suitable for test-sized tables.
"""

from collections.abc import Sequence

from paywarden.schemas import ALERT_FIELDS, ARCHIVE_FIELDS, TRANSACTION_FIELDS, Field

_WHITE_SPACE = r"[\t-\r\x1c-\x20\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*"
_NUMBER = r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?"
_ISO_INSTANT = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)"


def blank(expr: str) -> str:
    """Build a predicate that checks whether `expr` is null, empty or whitespace-only."""
    return f"coalesce(regexp_full_match({expr}, '{_WHITE_SPACE}'), true)"


def utc_date(timestamp: str) -> str:
    """Build an expression for the UTC date of `timestamp`."""
    return f"make_timestamp(epoch_us({timestamp}))::date"


def floor_timestamp(timestamp: str, seconds: int) -> str:
    """Build an expression that rounds `timestamp` down to a multiple of `seconds` since the epoch."""
    return f"make_timestamptz(floor(epoch_us({timestamp}) / {seconds}e6)::bigint * {seconds} * 1000000)"


def parse_timestamp(expr: str) -> str:
    """Build an expression that parses `expr` as an ISO 8601 timestamp or epoch seconds, yielding null if invalid."""
    return rf"""CASE WHEN regexp_full_match({expr}, '{_ISO_INSTANT}')
        THEN try_cast(regexp_replace({expr}, '(\.\d{{6}})\d+', '\1') AS timestamptz)
        WHEN regexp_full_match({expr}, '-?\d{{1,11}}')
        THEN make_timestamptz(try_cast({expr} AS bigint) * 1000000) END"""


def in_window(
    current: str,
    other: str,
    seconds: int | str = 60,
    clock: str = "arrived_at",
    tie: str = "seq",
) -> str:
    """Build a join condition that matches rows of alias `other` within the rolling window of alias `current`."""
    return f"""{other}.user_id = {current}.user_id
        AND epoch_us({other}.{clock}) > epoch_us({current}.{clock}) - {seconds} * 1000000::bigint
        AND {other}.{clock} <= {current}.{clock} AND ({other}.{clock} < {current}.{clock} OR {other}.{tie} <= {current}.{tie})"""


def with_window_totals(
    table: str, seconds: int = 60, clock: str = "arrived_at", tie: str = "seq"
) -> str:
    """Build a subquery that selects the scorable rows of `table` and adds `window_total` and `window_count`."""
    return f"""(SELECT r.*, sum(x.amount)::decimal(28,6) AS window_total, count(*) AS window_count
        FROM {table} r JOIN {table} x ON {in_window("r", "x", seconds, clock, tie)}
        WHERE r.amount IS NOT NULL AND x.amount IS NOT NULL GROUP BY ALL)"""


def hits(totals: str) -> str:
    """Build a subquery with one row per rule hit in `totals`, adding `severity`, `score`, `reason` and `reported`."""
    return f"""(WITH totals AS MATERIALIZED (FROM {totals})
        SELECT *, 'HIGH' AS severity, 0.85::double AS score, amount::decimal(28,6) AS reported,
            'Single transaction exceeds $5000 threshold' AS reason FROM totals WHERE amount > 5000
        UNION ALL SELECT *, 'CRITICAL', 0.95, window_total,
            'Window total $' || round(window_total, 2) || ' exceeds $10000 in 1 minute'
            FROM totals WHERE window_total > 10000
        UNION ALL SELECT *, 'MEDIUM', 0.6, window_total,
            'High velocity: ' || window_count || ' transactions in 1-minute window'
            FROM totals WHERE window_count > 5)"""


def _parse_json_objects(table: str) -> str:
    return f"""(SELECT *, CASE WHEN json_type(doc) = 'OBJECT' THEN doc END AS object
        FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS doc FROM {table}))"""


def _parse_field_strict(field: Field) -> str:
    raw_value = f"(object ->> '{field.name}')"
    json_type = f"json_type(object, '{field.name}')"
    if field.type == "string":
        return f"CASE WHEN {json_type} IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN {raw_value} END"
    if field.type == "timestamp":
        return parse_timestamp(raw_value)
    return f"CASE WHEN regexp_full_match({raw_value}, '{_NUMBER}') THEN try_cast({raw_value} AS {field.type}) END"


def decode_payloads(table: str, fields: Sequence[Field]) -> str:
    """Build a subquery that parses the payloads of `table` into typed `fields`, with any parse error in `fault`."""
    field_exprs = ", ".join(
        f"{_parse_field_strict(field)} AS {field.column}" for field in fields
    )
    bad_field_cases = " ".join(
        f"WHEN (object ->> '{f.name}') IS NOT NULL AND {f.column} IS NULL THEN '{f.name}'"
        for f in fields
    )
    return f"""(SELECT * EXCLUDE (payload, doc, object), CASE {bad_field_cases} END AS bad_field,
        CASE WHEN object IS NULL THEN 'MALFORMED' WHEN bad_field IS NOT NULL THEN 'BAD_FIELD' END AS fault
        FROM (SELECT *, {field_exprs} FROM {_parse_json_objects(table)}))"""


def _parse_field_lenient(field: Field) -> str:
    if field.type == "string":
        return f"(object ->> '{field.name}') AS {field.column}"
    return f"""CASE WHEN json_type(object, '{field.name}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN try_cast(object ->> '{field.name}' AS double) END AS {field.column}"""


_TOPIC_SEQ = (
    "row_number() OVER (ORDER BY arrived_at, topic_partition, topic_offset) AS seq"
)

VALID_MESSAGES = f"(SELECT *, {_TOPIC_SEQ} FROM {decode_payloads('txn_messages', TRANSACTION_FIELDS)} WHERE fault IS NULL)"
VALID_REQUESTS = f"""(SELECT *, request_id AS seq, received_at AS arrived_at
    FROM {decode_payloads("txn_requests", TRANSACTION_FIELDS)} WHERE fault IS NULL)"""
VALID_ALERTS = f"""(SELECT * REPLACE (coalesce(score, 0) AS score), {_TOPIC_SEQ}
    FROM {decode_payloads("alert_messages", ALERT_FIELDS)} WHERE fault IS NULL)"""
ARCHIVED_MESSAGES = f"""(SELECT {", ".join(map(_parse_field_lenient, ARCHIVE_FIELDS))}, arrived_at
    FROM {_parse_json_objects("txn_messages")})"""

SCORABLE = "(FROM txn_events WHERE user_id IS NOT NULL AND amount IS NOT NULL)"
TOTALS = with_window_totals("txn_events")
LATEST_LABELS = """(SELECT txn_id, is_fraud FROM fraud_labels
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY labeled_at DESC, is_fraud DESC) = 1)"""

CURRENCY = f"CASE WHEN {blank('currency')} THEN 'USD' ELSE currency END"
EXACT_AMOUNT = (
    "CASE WHEN abs(amount) < 1e12 THEN try_cast(amount::varchar AS decimal(18,6)) END"
)
SEVERITY_CLASS = "CASE WHEN upper(severity) IN ('CRITICAL', 'HIGH', 'MEDIUM') THEN upper(severity) ELSE 'OTHER' END"
SEVERITY_COUNTS = """count(*) AS total_alerts, count(*) FILTER (upper(severity) = 'CRITICAL') AS critical,
    count(*) FILTER (upper(severity) = 'HIGH') AS high, count(*) FILTER (upper(severity) = 'MEDIUM') AS medium"""
# Alert columns determined by the transaction: everything except the alert ID and detection timestamp.
ALERT_CONTENT = """txn_id, user_id, reason, score, amount AS txn_amount, reported AS window_total,
    merchant_id, location, severity"""
