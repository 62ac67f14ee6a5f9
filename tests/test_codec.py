"""Tests for message decoding and encoding. All payloads, including the corrupt ones, are synthetic."""

import json
from datetime import UTC, datetime
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from paywarden.operators import codec
from paywarden.schemas import ARCHIVE_COLUMNS, TRANSACTION_COLUMNS, TRANSACTION_FIELDS
from paywarden.session import session_settings
from tests.support import START, timestamp_at, make_message, collect_records, table

MALFORMED = [
    None,
    "",
    "  ",
    "null",
    "42",
    '"text"',
    "ping",
    '[{"id":"a"}]',
    "[]",
    '{"id":"a"',
    '{"id":"a","x":{"y":1}',
    "{'id':'a'}",
    '{"id":"a",}',
    '{"id":01}',
    '{"amount":NaN}',
    '{"id":"a\tb"}',
    '{"note":"a\tb"}',
    '{"id":"a\\x,"b":1}',
    '{"id":"a"} junk',
    '{"id":"a"}}',
    '{"id":"a"}]',
    '{"id":"a"},',
    '{"id":"a"}{"id":"b"}',
    '{"id":"a"},{"seal":0}]',
]
INVALID_FIELD_PAYLOADS = [
    '{"amount":"48,75"}',
    '{"amount":"$3"}',
    '{"amount":""}',
    '{"amount":" 5"}',
    '{"amount":"+5"}',
    '{"amount":"NaN"}',
    '{"amount":true}',
    '{"amount":[1]}',
    '{"amount":1000000000000}',
    '{"amount":999999999999.9999995}',
    '{"amount":1e13}',
    '{"amount":1e999999999}',
    '{"amount":"1e999999999"}',
    '{"timestamp":"2024-01-01T00:00:00"}',
    '{"timestamp":"2024-02-30T00:00:00Z"}',
    '{"timestamp":"2024-01-01 00:00:00Z"}',
    '{"timestamp":"2024-01-01"}',
    '{"timestamp":""}',
    '{"timestamp":1704067200.5}',
    '{"timestamp":99999999999999999999}',
    '{"id":true}',
    '{"id":1.0}',
    '{"id":1e999}',
    '{"userId":{"a":1}}',
    '{"category":[]}',
]
DECODING_CASES = [
    ('{"amount":"12.5"}', "amount", Decimal("12.5")),
    ('{"amount":0.0000005}', "amount", Decimal("0.000001")),
    ('{"amount":-0.0000005}', "amount", Decimal("-0.000001")),
    ('{"amount":0.00000049999999999999999999}', "amount", Decimal(0)),
    ('{"amount":999999999999.999999}', "amount", Decimal("999999999999.999999")),
    ('{"amount":123456789012123456E-6}', "amount", Decimal("123456789012.123456")),
    ('{"amount":"1.5e3"}', "amount", Decimal(1500)),
    ('{"amount":1e-999999999}', "amount", Decimal(0)),
    ('{"amount":"1e-999999999"}', "amount", Decimal(0)),
    ('{"amount":1,"amount":null}', "amount", None),
    ('{"amount":"junk","amount":2}', "amount", Decimal(2)),
    ('{"origin":{"amount":7,"amount":8},"Amount":9}', "amount", None),
    ('{"id":7}', "txn_id", "7"),
    ('{"id":' + "9" * 50 + "}", "txn_id", "9" * 50),
    ('{"id":"true"}', "txn_id", "true"),
    ('{"id":"1.5"}', "txn_id", "1.5"),
    ('{"id":"{\\"a\\":[1]}"}', "txn_id", '{"a":[1]}'),
    (' {\n"\\u0069d" : " \\u00e9 " }\n', "txn_id", " é "),
    ('{"id":"a","_damage":"x"}', "txn_id", "a"),
    ("{}", "txn_id", None),
    (
        '{"timestamp":"2024-01-01T00:00:00.123456999Z"}',
        "event_time",
        timestamp_at(0.123456),
    ),
    ('{"timestamp":"2024-01-01T05:30:00+05:30"}', "event_time", START),
    ('{"timestamp":"2024-01-01T00:01Z"}', "event_time", timestamp_at(60)),
    ('{"timestamp":1704067200}', "event_time", START),
    ('{"timestamp":"1704067200"}', "event_time", START),
]


def decode_payloads(
    spark, payloads, decoder=lambda df: codec.decode(df, TRANSACTION_FIELDS)
):
    messages_df = table(
        spark,
        "txn_messages",
        [make_message(offset, 0, payload) for offset, payload in enumerate(payloads)],
    )
    return collect_records(decoder(messages_df).orderBy("topic_offset"))


@pytest.fixture(params=["true", "false"], ids=["ansi", "not ansi"])
def any_ansi_mode(request, spark):
    with session_settings(
        spark,
        {
            "spark.sql.ansi.enabled": request.param,
            "spark.sql.session.timeZone": "Asia/Tokyo",
        },
    ):
        yield


@pytest.mark.parametrize(
    ("payloads", "reason"),
    [(MALFORMED, "MALFORMED"), (INVALID_FIELD_PAYLOADS, "BAD_FIELD")],
)
def test_invalid_payloads_have_reject_reason_and_null_fields(
    spark, any_ansi_mode, payloads, reason
):
    for row in decode_payloads(spark, payloads):
        assert row["reject_reason"] == reason, row["payload"]
        assert row["bad_field"] == (
            row["payload"].split('"')[1] if reason == "BAD_FIELD" else None
        )
        assert [row[column] for column in TRANSACTION_COLUMNS] == [None] * 8


def test_valid_payloads_decode_to_exact_values(spark, any_ansi_mode):
    for row, (payload, column, expected) in zip(
        decode_payloads(spark, [case[0] for case in DECODING_CASES]),
        DECODING_CASES,
        strict=True,
    ):
        assert (row["reject_reason"], row[column]) == (None, expected), payload


def test_transaction_validation_checks_user_before_amount(spark):
    rows = decode_payloads(
        spark,
        [{"id": "a"}, {"userId": "u"}, {"userId": "", "amount": 0}],
        codec.decode_transactions,
    )
    assert [row["reject_reason"] for row in rows] == ["NO_USER", "NO_AMOUNT", None]
    assert rows[0]["txn_id"] == "a"


def test_missing_alert_score_defaults_to_zero(spark):
    payloads = [
        {},
        {"score": None},
        {"score": "0.5"},
        {"score": "severe"},
        {"windowTotal": 1e15},
    ]
    rows = decode_payloads(spark, payloads, codec.decode_alerts)
    assert [row["score"] for row in rows] == [0.0, 0.0, 0.5, None, 0.0]
    assert rows[4]["window_total"] == 10**15


def test_archive_decoder_parses_fields_independently(spark):
    payloads = [
        {"id": 7, "amount": "12.5", "timestamp": 1704067200},
        {"userId": "u", "amount": 1e13, "timestamp": "now"},
    ]
    string_amount_row, large_amount_row, *malformed_rows = decode_payloads(
        spark, payloads + MALFORMED, codec.decode_for_archive
    )
    assert (
        string_amount_row["txn_id"],
        string_amount_row["amount"],
        string_amount_row["event_time_text"],
    ) == ("7", None, "1704067200")
    assert (
        large_amount_row["user_id"],
        large_amount_row["amount"],
        large_amount_row["event_time_text"],
    ) == ("u", 1e13, "now")
    assert {row[column] for row in malformed_rows for column in ARCHIVE_COLUMNS} == {
        None
    }


_TEXT = st.none() | st.text()
_AMOUNT = st.none() | st.integers(1 - 10**18, 10**18 - 1).map(
    lambda micros: Decimal(micros).scaleb(-6)
)
_TIME = st.none() | st.datetimes(
    datetime(1700, 1, 1), datetime(2200, 1, 1), timezones=st.just(UTC)
)
_TRANSACTION = st.fixed_dictionaries(
    dict.fromkeys(TRANSACTION_COLUMNS, _TEXT) | {"amount": _AMOUNT, "event_time": _TIME}
)


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(transactions=st.lists(_TRANSACTION, min_size=25, max_size=40))
def test_encode_decode_round_trip_is_lossless(spark, transactions):
    events_df = table(
        spark,
        "txn_events",
        [
            {**txn, "seq": seq, "arrived_at": START}
            for seq, txn in enumerate(transactions)
        ],
    )
    messages_df = codec.encode_transactions(
        codec.with_message_position(events_df, "seq")
    )
    for row in collect_records(codec.decode(messages_df, TRANSACTION_FIELDS)):
        original = transactions[row["topic_offset"]]
        assert {column: row[column] for column in TRANSACTION_COLUMNS} == original
        assert row["msg_key"] == original["user_id"]
        payload = json.loads(row["payload"], parse_float=Decimal)
        assert set(payload) == {
            field.name
            for field in TRANSACTION_FIELDS
            if original[field.column] is not None
        }
        assert payload.get("amount") == original["amount"]
        assert payload.get("timestamp", "Z").endswith("Z")
