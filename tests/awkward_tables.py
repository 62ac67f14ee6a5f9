"""A small edge-case dataset for tests. All values, including the malformed payloads, are synthetic.

Users, IDs and timestamps are sampled from small pools, so ties, exact window boundaries, duplicates and hot keys
are common. Arrival times cluster around midnight, and offsets and sequence numbers are independent of time.
"""

import json
import random
from datetime import timedelta
from decimal import Decimal

from paywarden.schemas import ALERT_FIELDS, TRANSACTION_FIELDS
from tests.support import timestamp_at

USERS = ["acct-hub"] * 6 + [
    "ACCT-HUB",
    "ann",
    "bo",
    "cy",
    "",
    " ",
    "\uff5e",
    "\U0001f600",
    None,
]
MERCHANTS = ["m-big"] * 3 + ["m1", "m2", "m3", "M1", "UNKNOWN", "", "\t", None]
LOCATIONS = [
    "here",
    "here",
    "caf\u00e9",
    "cafe\u0301",
    'a "b" \\ c\n',
    "x" * 3000,
    "",
    None,
]
CURRENCIES = ["USD", "USD", "EUR", "eur", "", "\u2003", "\u00a0", None]
AMOUNTS = [
    "5000",
    "5000.000001",
    "4999.995",
    "10000",
    "2500",
    "0",
    "0.000001",
    "-3000",
    "12.5",
    "75",
    "99999.99",
    None,
]
EDGE_CASE_DOUBLES = [float("nan"), float("inf"), -0.0, 5000.0000005]
SEVERITIES = [
    "HIGH",
    "HIGH",
    "high",
    "CRITICAL",
    "Critical",
    "MEDIUM",
    " HIGH",
    "LOW",
    "",
    None,
]
OFFSETS = [
    0,
    0,
    0,
    0.000001,
    1,
    30,
    59.999999,
    60,
    60.000001,
    120,
    600,
    900,
    1800,
    2400,
    3600,
    3660,
]
CLOCK_SKEWS = [
    0,
    0,
    -1,
    -60,
    -61,
    -300,
    300,
    -300.000001,
    300.000001,
    -86400,
    -1_704_000_000,
    None,
]
MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    "ping",
    '{"id":"cut',
    '{"amount":"1,2","score":"x"}',
    '{"userId":true}',
    "{}",
]


def generate_edge_case_tables(
    seed: int = 7, num_rows: int = 400
) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    choice = rng.choice
    txn_ids = (
        [f"t{i}" for i in range(num_rows // 4)]
        + ["t-hot"] * (num_rows // 10)
        + [None, "", " \n"] * 4
    )

    def sample_timestamp():
        return timestamp_at(
            86400 * choice([1, 1, 1, 2, 8, 9, 15, 16])
            + choice([-1, 1]) * choice(OFFSETS)
        )

    def sample_amount():
        amount_text = choice(AMOUNTS)
        return amount_text and Decimal(amount_text)

    def make_transaction() -> dict:
        arrived_at = sample_timestamp()
        clock_skew = 3e8 if rng.random() < 0.005 else choice(CLOCK_SKEWS)
        return {
            "arrived_at": arrived_at,
            "txn_id": choice(txn_ids),
            "user_id": choice(USERS),
            "amount": sample_amount(),
            "merchant_id": choice(MERCHANTS),
            "location": choice(LOCATIONS),
            "currency": choice(CURRENCIES),
            "category": choice(["food", "", None]),
            "event_time": (
                None
                if clock_skew is None
                else arrived_at + timedelta(seconds=clock_skew)
            ),
        }

    def make_alert() -> dict:
        transaction = make_transaction()
        return {
            **transaction,
            "alert_id": choice([None, "", *(f"a{i}" for i in range(num_rows // 8))]),
            "reason": choice(["too much", "", None]),
            "score": choice([0.0, 0.6, 0.95]),
            "txn_amount": transaction["amount"],
            "window_total": sample_amount(),
            "detected_at": choice([transaction["arrived_at"]] * 9 + [None]),
            "severity": choice(SEVERITIES),
        }

    def make_payload(row: dict, field_map: dict[str, str]) -> str | None:
        if rng.random() < 0.1:
            return choice(MALFORMED_PAYLOADS)
        fields = {
            name: row[column]
            for name, column in field_map.items()
            if row[column] is not None or rng.random() < 0.5
        }
        encode_decimal = choice([float, float, str])
        return json.dumps(
            fields,
            default=lambda value: (
                encode_decimal(value)
                if isinstance(value, Decimal)
                else value.isoformat()
            ),
        )

    def make_messages(row_factory, fields) -> list[dict]:
        field_map = {field.name: field.column for field in fields}
        return [
            {
                **row,
                "topic_partition": row["place"] % 3,
                "topic_offset": row["place"] // 3,
                "payload": make_payload(row, field_map),
            }
            for row in make_numbered_rows(row_factory, "place")
        ]

    def make_numbered_rows(row_factory, seq_col: str) -> list[dict]:
        return [
            {**row_factory(), seq_col: seq}
            for seq in rng.sample(range(-5, num_rows - 5), num_rows)
        ]

    def make_archive_row() -> dict:
        row = make_transaction()
        event_time = row["event_time"]
        return {
            **row,
            "amount": choice(
                [None if row["amount"] is None else float(row["amount"])] * 20
                + EDGE_CASE_DOUBLES
            ),
            "event_time_text": event_time
            and choice(
                [event_time.isoformat()] * 5
                + [str(int(event_time.timestamp())), "2024-02-30T00:00:00Z", "now"]
            ),
            "processing_time": row["arrived_at"],
            "date_partition": row["arrived_at"].date(),
        }

    archive = [make_archive_row() for _ in range(num_rows)]
    malformed_row = {
        "processing_time": timestamp_at(86400),
        "date_partition": timestamp_at(86400).date(),
    }
    requests = make_messages(make_transaction, TRANSACTION_FIELDS)
    labeled_ids = [txn_id for txn_id in txn_ids if txn_id is not None] + ["never-seen"]
    return {
        "txn_requests": [
            {**row, "request_id": row["place"], "received_at": row["arrived_at"]}
            for row in requests
        ],
        "txn_messages": make_messages(make_transaction, TRANSACTION_FIELDS),
        "txn_events": make_numbered_rows(make_transaction, "seq"),
        "txn_archive": archive
        + [{**archive[0], "user_id": "ann", "amount": 600.0}] * (num_rows // 3)
        + [malformed_row] * 3,
        "alert_messages": make_messages(make_alert, ALERT_FIELDS),
        "stored_alerts": make_numbered_rows(make_alert, "alert_seq"),
        "alert_lookups": [
            {
                "lookup_id": i,
                "user_id": choice([*USERS, None, None, "nobody"]),
                "severity": choice(SEVERITIES),
            }
            for i in range(40)
        ],
        "fraud_labels": [
            {
                "txn_id": choice(labeled_ids),
                "is_fraud": rng.random() < 0.4,
                "labeled_at": timestamp_at(86400 * choice([3, 7, 7, 20])),
            }
            for _ in range(num_rows // 2)
        ],
    }
