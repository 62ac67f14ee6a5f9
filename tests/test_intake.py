"""Tests for applying defaults to submissions and acknowledging them. All submissions are synthetic."""

import json

import pytest

from paywarden.operators.intake import complete_submissions
from paywarden.plans import messaging
from paywarden.sources.tables import read_table
from paywarden.sources.topics import FolderTopic
from paywarden.streaming.intake import Intake
from tests.support import (
    timestamp_at,
    make_message,
    collect_records,
    table,
    collect_sorted_tuples,
)


def create_submissions_df(spark, *payloads):
    return table(
        spark,
        "txn_messages",
        [make_message(offset, 5, payload) for offset, payload in enumerate(payloads)],
    )


@pytest.fixture
def intake(tmp_path):
    return Intake(str(tmp_path), FolderTopic(f"{tmp_path}/topic"))


def test_complete_submission_is_published_unchanged_and_acknowledged(spark, intake):
    submission = {
        "id": "t1",
        "userId": "ann",
        "amount": 7500,
        "currency": "eur",
        "timestamp": "2024-01-01T00:00:00.000001Z",
    }
    intake.process(create_submissions_df(spark, submission), 0)
    ((key, payload),) = collect_sorted_tuples(
        intake.topic.read(spark), "msg_key", "payload"
    )
    assert (key, json.loads(payload)) == ("ann", submission)
    assert collect_sorted_tuples(
        intake.receipts.read(spark), "txn_id", "receipt_status", "receipt_message"
    ) == [("t1", "ACCEPTED", "Transaction submitted for fraud detection processing")]


def test_only_blank_values_are_replaced(spark):
    blanks = [None, "", " \t\n", "\u2003"]
    non_blanks = [" x ", "eur", "\u00a0"]
    payloads = [{"id": text, "currency": text} for text in blanks + non_blanks]
    rows = collect_records(
        complete_submissions(create_submissions_df(spark, *payloads)).orderBy(
            "topic_offset"
        )
    )
    assert [row["currency"] for row in rows] == ["USD"] * len(blanks) + non_blanks
    assert [row["txn_id"] for row in rows[len(blanks) :]] == non_blanks
    assert {len(row["txn_id"]) for row in rows[: len(blanks)]} == {36}
    assert {row["event_time"] for row in rows} == {timestamp_at(5)}


def test_no_receipt_is_issued_when_publishing_fails(spark, intake, tmp_path):
    (tmp_path / "topic").write_text("in the way")
    with pytest.raises(Exception, match="(?i)directory|mkdirs"):
        intake.process(create_submissions_df(spark, {"id": "t1"}), 0)
    assert not (tmp_path / "receipts").exists()


def test_intake_generates_unique_ids_and_accounts_for_every_request(
    spark, awkward_dir, tmp_path
):
    result = collect_records(
        messaging.intake_submissions(spark, awkward_dir, str(tmp_path))
    )
    generated_ids = [row["txn_id"] for row in result if row["given_id"] is None]
    assert generated_ids and len(
        set(generated_ids) - {row["given_id"] for row in result}
    ) == len(generated_ids)
    assert all(
        row["given_id"] in (None, row["txn_id"]) and row["txn_id"].strip()
        for row in result
    )
    rejected_offsets = [
        offset
        for (offset,) in collect_sorted_tuples(
            spark.read.parquet(f"{tmp_path}/rejects"), "topic_offset"
        )
    ]
    requests = collect_sorted_tuples(
        read_table(spark, awkward_dir, "txn_requests"), "request_id"
    )
    assert sorted(rejected_offsets + [row["request_id"] for row in result]) == [
        request_id for (request_id,) in requests
    ]
