"""Boundary tests for the high-value, window-total and velocity rules."""

from datetime import timedelta
from decimal import Decimal

import pytest

from paywarden import RuleLimits
from paywarden.jobs.scoring import score_table
from paywarden.operators.rules import high_value_alerts, score, with_window_totals
from tests.support import (
    assert_same_rows,
    make_event,
    collect_records,
    table,
    collect_sorted_tuples,
)

# (user ID, time offset in seconds, amount, expected window total, expected window count, expected severities)
BOUNDARY_CASES = [
    ("on the limit", 0, "5000", "5000", 1, ""),
    ("over the limit", 0, "5000.000001", "5000.000001", 1, "HIGH"),
    ("exact sum", 0, "5000", "5000", 1, ""),
    ("exact sum", 1, "5000", "10000", 2, ""),
    ("exact sum", 2, "0.01", "10000.01", 3, "CRITICAL"),
    ("expiry", 0, "4000", "4000", 1, ""),
    ("expiry", 30, "4000", "8000", 2, ""),
    ("expiry", 60, "4000", "8000", 2, ""),
    ("expiry", 89.999999, "4000", "12000", 3, "CRITICAL"),
    ("over midnight", -10, "4000", "4000", 1, ""),
    ("over midnight", -5, "4000", "8000", 2, ""),
    ("over midnight", 5, "4000", "12000", 3, "CRITICAL"),
    *[("ties", 0, "1", str(count), count, "") for count in range(1, 6)],
    ("ties", 0, "1", "6", 6, "MEDIUM"),
    ("ties", 0, "12000.005", "12006.005", 7, "HIGH CRITICAL MEDIUM"),
    ("refund", 0, "12000", "12000", 1, "HIGH CRITICAL"),
    ("refund", 1, "-3000", "9000", 2, ""),
]


@pytest.fixture
def edges(spark):
    invalid_events = [make_event(100, None, 0, 9000), make_event(101, "ties", -1, None)]
    return table(
        spark,
        "txn_events",
        [make_event(seq, *row[:3]) for seq, row in enumerate(BOUNDARY_CASES)][::-1]
        + invalid_events,
    )


def test_window_totals(edges, any_layout):
    expected = [
        (seq, Decimal(row[3]), row[4]) for seq, row in enumerate(BOUNDARY_CASES)
    ]
    assert (
        collect_sorted_tuples(
            with_window_totals(edges), "seq", "window_total", "window_count"
        )
        == expected
    )


def test_alerts(edges, any_layout):
    expected = sorted(
        (seq, severity)
        for seq, row in enumerate(BOUNDARY_CASES)
        for severity in row[5].split()
    )
    assert collect_sorted_tuples(score(edges), "seq", "severity") == expected


def test_alerts_include_score_total_and_reason(edges):
    assert collect_sorted_tuples(
        score(edges).filter("txn_amount = 12000.005"), "score", "window_total", "reason"
    ) == [
        (0.6, Decimal("12006.005"), "High velocity: 7 transactions in 1-minute window"),
        (0.85, Decimal("12000.005"), "Single transaction exceeds $5000 threshold"),
        (
            0.95,
            Decimal("12006.005"),
            "Window total $12006.01 exceeds $10000 in 1 minute",
        ),
    ]


def test_only_high_value_payment_raises_alert(spark):
    payments = [
        make_event(1, "ann", 0, 100),
        make_event(2, "ann", 0, 7500, merchant_id="m", location="there"),
        make_event(3, "bo", 0, 200),
    ]
    (alert,) = collect_records(score(table(spark, "txn_events", payments)))
    assert (
        alert["txn_id"],
        alert["user_id"],
        alert["merchant_id"],
        alert["location"],
    ) == ("t2", "ann", "m", "there")
    assert alert["txn_amount"] == alert["window_total"] == 7500
    assert alert["detected_at"] is not None


def test_custom_limits_change_alerts_and_reasons(spark):
    limits = RuleLimits(Decimal("9.5"), Decimal(15), 1, timedelta(hours=2))
    alerts_df = score(
        table(
            spark,
            "txn_events",
            [make_event(1, "u", 0, 6), make_event(2, "u", 7199, 10)],
        ),
        limits,
    )
    assert collect_sorted_tuples(alerts_df, "reason") == [
        ("High velocity: 2 transactions in 2-hour window",),
        ("Single transaction exceeds $9.5 threshold",),
        ("Window total $16.00 exceeds $15 in 2 hours",),
    ]


def test_rejects_zero_length_window():
    with pytest.raises(ValueError, match="positive"):
        RuleLimits(window=timedelta(0))


def test_alert_ids_are_unique_and_stable_after_repartitioning(edges):
    alert_rows = collect_sorted_tuples(score(edges), "alert_id", "seq", "severity")
    assert len({row[0] for row in alert_rows}) == len(alert_rows)
    assert (
        collect_sorted_tuples(
            score(edges.repartition(5)), "alert_id", "seq", "severity"
        )
        == alert_rows
    )


def test_stateless_high_value_rule_matches_full_scoring(edges):
    expected_df = score(edges).filter("severity = 'HIGH'").drop("detected_at")
    assert_same_rows(high_value_alerts(edges).drop("detected_at"), expected_df)


def test_invalid_rows_are_quarantined(spark, edges, tmp_path):
    score_table(edges, f"{tmp_path}/alerts", f"{tmp_path}/quarantine")
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/quarantine"), "seq", "reject_reason"
    ) == [(100, "NO_USER"), (101, "NO_AMOUNT")]
