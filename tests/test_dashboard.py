"""Tests for dashboard filters and counts on a small set of alerts."""

import pytest

from paywarden.reports.dashboard import count_alerts, find_alerts, list_alerts
from tests.support import table, collect_sorted_tuples

ALERTS = [
    ("u1", "HIGH"),
    ("u1", "critical"),
    ("u2", "High"),
    ("u2", "MEDIUM"),
    ("U1", " HIGH"),
    (None, None),
]

# Each case is (user filter, severity filter, expected alert_seq values).
REQUESTS = [
    ("u1", None, [0, 1]),
    ("u1", "MEDIUM", [0, 1]),
    (None, "high", [0, 2]),
    (" \t", "medium", [3]),
    ("\u00a0", "medium", []),
    ("nobody", None, []),
    (None, " high", [4]),
    ("", "\n", [0, 1, 2, 3, 4, 5]),
    (None, None, [0, 1, 2, 3, 4, 5]),
]


@pytest.fixture
def alerts(spark):
    rows = [
        {"alert_seq": seq, "user_id": user, "severity": severity}
        for seq, (user, severity) in enumerate(ALERTS)
    ]
    return table(spark, "stored_alerts", rows[::-1])


@pytest.mark.parametrize(("user", "severity", "found"), REQUESTS)
def test_find_alerts_filters_by_user_or_severity(alerts, user, severity, found):
    assert collect_sorted_tuples(find_alerts(alerts, user, severity), "alert_seq") == [
        (seq,) for seq in found
    ]


def test_list_alerts_returns_ordered_matches_per_lookup(spark, alerts, any_layout):
    lookups = [
        {"lookup_id": n, "user_id": user, "severity": severity}
        for n, (user, severity, _) in enumerate(REQUESTS)
    ]
    expected = [
        (n, position, seq)
        for n, request in enumerate(REQUESTS)
        for position, seq in enumerate(request[2], 1)
    ]
    result_df = list_alerts(alerts, table(spark, "alert_lookups", lookups))
    assert (
        collect_sorted_tuples(result_df, "lookup_id", "list_position", "alert_seq")
        == expected
    )


def test_unknown_severities_count_only_in_the_total(alerts):
    assert collect_sorted_tuples(count_alerts(alerts)) == [(6, 1, 2, 1)]
