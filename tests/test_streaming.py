"""Tests for streaming jobs across micro-batch boundaries, restarts and crashes, using synthetic messages."""

import time
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from paywarden import RuleLimits
from paywarden.operators import ordered
from paywarden.operators.codec import decode_alerts
from paywarden.operators.intake import requests_to_messages
from paywarden.operators.skew import CHUNK_ROWS_SETTING
from paywarden.plans import messaging, messaging_sql, streams, streams_sql
from paywarden.reports.dashboard import count_alerts
from paywarden.schemas import TABLE_SCHEMAS
from paywarden.session import session_settings
from paywarden.sources.batches import AppendTable, VersionedTable
from paywarden.sources.dated import DatePartitionedTable
from paywarden.sources.sizes import BATCH_ROWS_SETTING
from paywarden.sources.tables import read_table, stream_files, stream_table, table_path
from paywarden.sources.topics import FolderTopic
from paywarden.streaming import handover
from paywarden.streaming.alerts import (
    AlertCollector,
    LiveCounters,
    Notifier,
    UserRisk,
    compute_alert_latencies,
    find_hot_ids,
)
from paywarden.streaming.archiver import start_archiver
from paywarden.streaming.detector import Detector
from paywarden.streaming.handover import Handover
from paywarden.streaming.intake import Intake
from paywarden.streaming.replay import (
    REPLAY_SEGMENTS_SETTING,
    Feed,
    deliver_in_intervals,
)
from paywarden.streaming.runner import start_parquet_sink, await_queries
from paywarden.streaming.services import Services
from paywarden.streaming.trailing import EventTimeScorer, RetryDeduplicator
from paywarden.streaming.windows import (
    AlertRates,
    ClientTimeBuckets,
    FixedWindowAlerts,
    UserSessions,
)
from tests.support import (
    assert_same_rows,
    timestamp_at,
    capture_task_metrics,
    make_event,
    make_message,
    collect_records,
    run_sql,
    table,
    collect_sorted_tuples,
)


class MicroBatchSource:
    """A file-based streaming source that tests append to one micro-batch at a time."""

    def __init__(self, spark, folder: Path, table_name: str) -> None:
        self.spark = spark
        self.name = table_name
        self.path = folder / table_name
        self.path.mkdir()

    def after(self, rows: list[dict]):
        if rows:
            table(self.spark, self.name, rows).write.mode("append").parquet(
                str(self.path)
            )
        return stream_files(self.spark, str(self.path), TABLE_SCHEMAS[self.name])


@pytest.fixture
def events(spark, tmp_path):
    return MicroBatchSource(spark, tmp_path, "txn_events")


@pytest.fixture
def transactions(spark, tmp_path):
    return MicroBatchSource(spark, tmp_path, "txn_messages")


@pytest.fixture
def alerts(spark, tmp_path):
    return MicroBatchSource(spark, tmp_path, "alert_messages")


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def searches(spark, monkeypatch):
    """Record the keys of each skew detection call, lowering the chunk size so a few thousand rows trigger one."""
    recorded_keys = []
    original_find_cuts = ordered.find_cuts

    def find_cuts_spy(df, keys, order):
        recorded_keys.append(list(keys))
        return original_find_cuts(df, keys, order)

    monkeypatch.setattr(ordered, "find_cuts", find_cuts_spy)
    with session_settings(spark, {CHUNK_ROWS_SETTING: "100"}):
        yield recorded_keys


def run_batches(job, source, *batches):
    for rows in batches:
        await_queries(job.start(source.after(rows)))


def make_payment_message(offset, arrival_seconds, user_id, amount):
    return make_message(
        offset,
        arrival_seconds,
        {"id": f"t{offset}", "userId": user_id, "amount": amount},
    )


def detector(folder, **options):
    return Detector(folder, FolderTopic(f"{folder}/alerts"), **options)


def read_published_alerts(spark, job):
    return decode_alerts(job.alerts.read(spark))


def test_detector_retains_open_windows_and_evicts_expired_state(
    spark, folder, transactions
):
    job = detector(folder)
    first_batch = [
        make_payment_message(0, 0, "idle", 1),
        make_payment_message(1, 100, "u", 4000),
        make_message(2, 100, "{cut"),
        make_payment_message(3, 130, "u", 4000),
    ]
    run_batches(
        job,
        transactions,
        first_batch,
        [make_message(4, 130, {"amount": 1})],
        [make_payment_message(5, 130, "u", 4000), make_payment_message(6, 160, "u", 1)],
    )
    assert collect_sorted_tuples(
        read_published_alerts(spark, job),
        "topic_offset",
        "severity",
        "window_total",
        "msg_key",
    ) == [(5, "CRITICAL", 12000, None)]
    assert collect_sorted_tuples(
        job.quarantine.read(spark), "topic_offset", "payload", "reject_reason"
    ) == [
        (2, "{cut", "MALFORMED"),
        (4, '{"amount": 1}', "NO_USER"),
    ]
    assert collect_sorted_tuples(job.windows.table.read(spark)) == [
        ("u", timestamp_at(130), 8000, 2),
        ("u", timestamp_at(160), 1, 1),
    ]


def test_detector_without_skew_samples_once_and_skips_intermediate_writes(
    spark, folder, transactions, searches, tmp_path
):
    job, user_count = detector(folder), 1000
    stream_df = transactions.after(
        [
            make_payment_message(n, n, f"u{n % user_count}", 1)
            for n in range(3 * user_count)
        ]
    )
    with capture_task_metrics(spark, tmp_path) as metrics:
        await_queries(job.start(stream_df))
    assert metrics["wrote"] == job.windows.table.read(spark).count() == user_count
    assert 3 * user_count <= metrics["read"] < 4 * user_count
    assert searches == [["user_id"]]


def test_detector_splits_hot_key_into_chunks(
    spark, folder, transactions, searches, monkeypatch
):
    split_flags = []
    original_add = ordered.OrderedGroups.add

    def add_spy(groups, df, **aggregates):
        split_flags.append(groups.is_cut)
        return original_add(groups, df, **aggregates)

    monkeypatch.setattr(ordered.OrderedGroups, "add", add_spy)
    job = detector(folder)
    run_batches(
        job,
        transactions,
        [make_payment_message(n, n // 2 / 10, "busy", 1) for n in range(3000)],
    )
    assert split_flags == [True, True]
    assert collect_sorted_tuples(job.windows.table.read(spark)) == [
        ("busy", timestamp_at(tenth / 10), 2, 2) for tenth in range(900, 1500)
    ]
    assert collect_sorted_tuples(read_published_alerts(spark, job), "topic_offset") == [
        (n,) for n in range(5, 3000)
    ]


def test_detector_counts_duplicates_and_retains_state_across_invalid_batch(
    spark, folder, transactions, any_layout
):
    job = detector(folder)
    first_batch = [
        make_payment_message(0, 0, "u", 4000),
        make_payment_message(1, 0, "", 1),
        make_payment_message(2, 0, None, 9000),
    ]
    run_batches(
        job,
        transactions,
        first_batch * 2,
        [make_message(3, 1, None), make_payment_message(4, 1, "u", None)],
        [make_payment_message(5, 2, "u", 4000)],
    )
    assert collect_sorted_tuples(
        read_published_alerts(spark, job), "topic_offset", "window_total"
    ) == [(5, 12000)]
    assert collect_sorted_tuples(job.quarantine.read(spark), "topic_offset") == [
        (2,),
        (2,),
        (3,),
        (4,),
    ]
    assert collect_sorted_tuples(job.windows.table.read(spark)) == [
        ("", timestamp_at(0), 2, 2),
        ("u", timestamp_at(0), 8000, 2),
        ("u", timestamp_at(2), 4000, 1),
    ]


def test_grace_period_retains_window_state_for_lagging_partition(
    spark, folder, transactions
):
    job = detector(folder, grace=timedelta(minutes=5))
    run_batches(
        job,
        transactions,
        [
            make_payment_message(0, 0, "slow", 5000),
            make_payment_message(1, 1, "slow", 5000),
            make_payment_message(2, 300, "fast", 1),
        ],
    )
    run_batches(job, transactions, [make_payment_message(3, 2, "slow", 1)])
    assert collect_sorted_tuples(
        read_published_alerts(spark, job), "topic_offset", "window_total"
    ) == [(3, 10001)]


def test_wall_clock_windows_expire_by_processing_time(spark, folder, transactions):
    job = detector(
        folder, limits=RuleLimits(window=timedelta(seconds=1)), wall_clock=True
    )
    run_batches(
        job,
        transactions,
        [
            make_payment_message(offset, offset * 3600, user_id, 4000)
            for offset, user_id in enumerate(["u", "u", "u", "idle"])
        ],
    )
    time.sleep(1)
    run_batches(job, transactions, [make_payment_message(4, 2 * 3600, "u", 4000)])
    assert collect_sorted_tuples(
        read_published_alerts(spark, job), "topic_offset", "window_total"
    ) == [(2, 12000)]
    assert collect_sorted_tuples(
        job.windows.table.read(spark), "user_id", "payments"
    ) == [("u", 1)]


def test_wall_clock_plan_expires_payments_while_processing_backlog(spark, tmp_path):
    backlog = [
        make_payment_message(offset, offset // 2, "u", 4000) for offset in range(4)
    ]
    table(spark, "txn_messages", backlog).write.parquet(
        table_path(tmp_path, "txn_messages")
    )
    with session_settings(spark, {REPLAY_SEGMENTS_SETTING: "3"}):
        short_window_count, long_window_count = (
            streams.detect_fraud_wall_clock(
                spark, str(tmp_path), limits=RuleLimits(window=window)
            ).count()
            for window in (timedelta(milliseconds=100), timedelta(hours=1))
        )
    assert (short_window_count, long_window_count) == (0, 2)


def test_wall_clock_detector_evicts_idle_users_without_new_input(
    spark, folder, transactions
):
    job = detector(
        folder, limits=RuleLimits(window=timedelta(milliseconds=100)), wall_clock=True
    )
    run_batches(job, transactions, [make_payment_message(0, 0, "idle", 1)])
    assert collect_sorted_tuples(job.windows.table.read(spark), "user_id") == [
        ("idle",)
    ]
    run_batches(job, transactions, [])
    assert job.windows.table.read(spark).isEmpty()


@pytest.mark.parametrize("ahead", [3600, 10**9])
def test_single_future_timestamp_does_not_evict_other_open_windows(
    spark, folder, transactions, ahead
):
    job = detector(folder)
    first_batch = [
        make_payment_message(0, -500, "idle", 1),
        make_payment_message(1, 0, "u", 4000),
        make_payment_message(2, 1, "u", 4000),
    ]
    run_batches(
        job,
        transactions,
        first_batch,
        [make_payment_message(3, ahead, "wrong", 1)],
        [make_payment_message(4, 2, "u", 4000)],
    )
    assert collect_sorted_tuples(
        read_published_alerts(spark, job), "topic_offset", "window_total"
    ) == [(4, 12000)]
    assert set(collect_sorted_tuples(job.windows.table.read(spark), "user_id")) == {
        ("u",),
        ("wrong",),
    }


def test_outlier_timestamp_does_not_skew_replay_intervals(spark):
    df = spark.range(8001).select(
        F.timestamp_seconds(F.col("id") + 10**9 * F.sign("id")).alias("arrived_at")
    )
    feed = Feed.of(df)
    with session_settings(spark, {BATCH_ROWS_SETTING: "1001"}):
        assert len(list(deliver_in_intervals([feed]))) == 8
    assert all(
        900 < spark.read.parquet(f"{feed.folder}/delivered/{n}").count() < 1100
        for n in range(8)
    )


def test_backlog_split_across_batches_produces_same_alerts(spark, awkward_dir, folder):
    topic = FolderTopic(f"{folder}/transactions")
    job = detector(folder)
    with session_settings(spark, {BATCH_ROWS_SETTING: "250"}):
        topic.publish(read_table(spark, awkward_dir, "txn_messages"), 0)
        await_queries(query := job.start(topic.stream(spark)))
        counts_df = messaging.submit_to_dashboard(
            spark, awkward_dir, f"{folder}/services"
        )
    expected = run_sql(awkward_dir, streams_sql.DETECTED_ALERTS)
    assert len(query.recentProgress) >= 3
    assert_same_rows(
        read_published_alerts(spark, job).select(*expected.column_names), expected
    )
    assert Path(folder, "services/intake/receipts/batch_id=1").is_dir()
    assert_same_rows(
        counts_df, run_sql(awkward_dir, messaging_sql.SUBMISSION_ALERT_COUNTS)
    )


def test_intake_publishes_message_for_every_receipt_with_new_checkpoint(
    spark, tmp_path
):
    topic = FolderTopic(f"{tmp_path}/topic")
    jobs = [Intake(f"{tmp_path}/run-{run}", topic) for run in range(2)]
    for run, job in enumerate(jobs):
        (source_dir := tmp_path / f"inbox-{run}").mkdir()
        run_batches(
            job,
            MicroBatchSource(spark, source_dir, "txn_messages"),
            [make_payment_message(run, 9 - run, "u", 1)],
        )
    receipts_df = jobs[0].receipts.read(spark).union(jobs[1].receipts.read(spark))
    assert (
        collect_sorted_tuples(topic.read(spark), "topic_offset")
        == collect_sorted_tuples(receipts_df, "topic_offset")
        == [(0,), (1,)]
    )
    assert [
        row[-1]
        for row in collect_sorted_tuples(
            topic.read_in_order(spark), "file_modification_time", "topic_offset"
        )
    ] == [0, 1]


def test_new_checkpoint_is_rejected_for_existing_outputs(folder, alerts, monkeypatch):
    run_batches(LiveCounters(folder), alerts, [make_message(0, 0, {})])
    monkeypatch.setattr(LiveCounters, "checkpoint", f"{folder}/another")
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        run_batches(LiveCounters(folder), alerts, [])


def test_user_risk_updates_state_only_for_keys_in_batch(spark, folder, alerts):
    job = UserRisk(folder)
    run_batches(
        job,
        alerts,
        [
            make_message(n, 0, {"alertId": f"a{n}", "userId": f"u{n}"})
            for n in range(3000)
        ],
    )
    await_queries(
        query := job.start(
            alerts.after([make_message(3000, 1, {"alertId": "new", "userId": "u7"})])
        )
    )
    state_metrics = query.lastProgress.stateOperators[0]
    assert (state_metrics.numRowsUpdated, state_metrics.numRowsTotal) == (1, 3001)
    assert collect_sorted_tuples(
        spark.read.parquet(f"{job.output.path}/changes/slot-1"),
        "user_id",
        "alert_count",
    ) == [("u7", 2)]
    assert job.output.read(spark).count() == 3000


def test_latency_join_replicates_alerts_only_for_hot_keys(
    spark, folder, alerts, transactions
):
    txn_messages = [
        make_message(n, n, {"id": "busy" if n else "plain"}) for n in range(10)
    ]
    alert_messages = [
        make_message(n, 20, {"transactionId": txn_id})
        for n, txn_id in enumerate(["plain", "busy"])
    ]
    with session_settings(spark, {CHUNK_ROWS_SETTING: "3"}):
        salt_counts = find_hot_ids(table(spark, "txn_messages", txn_messages))
    await_queries(
        query := start_parquet_sink(
            compute_alert_latencies(
                alerts.after(alert_messages),
                transactions.after(txn_messages),
                lanes=salt_counts,
            ),
            folder,
        )
    )
    assert salt_counts == {"busy": 3} and spark.read.parquet(folder).count() == len(
        txn_messages
    )
    assert (
        query.recentProgress[0].stateOperators[0].numRowsTotal
        == len(txn_messages) + 1 + 2 * 3
    )


def test_late_event_counts_at_latest_event_time_and_state_stays_bounded(
    spark, folder, events
):
    job = EventTimeScorer(folder)
    run_batches(
        job,
        events,
        [
            make_event(seq, "u", seq, 4000, event_time=timestamp_at(event_seconds))
            for seq, event_seconds in enumerate([50, 55, 65])
        ],
    )
    run_batches(
        job,
        events,
        [
            make_event(3, "u", 3, 1, event_time=timestamp_at(0)),
            make_event(4, "u", 4, 2, event_time=timestamp_at(10**8)),
        ],
    )
    run_batches(job, events, [make_event(5, "u", 5000, 3)])
    later_events_df = job.output.read(spark).filter("seq > 2")
    assert collect_sorted_tuples(
        later_events_df, "seq", "counted_at", "is_late", "window_total", "window_count"
    ) == [
        (3, timestamp_at(65), True, 12001, 4),
        (4, timestamp_at(10**8), False, 2, 1),
        (5, timestamp_at(10**8), True, 5, 2),
    ]
    assert job.windows.table.read(spark).count() == 1


@pytest.mark.parametrize("busy_rows", [0, 1000])
def test_event_time_scorer_scans_batch_and_state_once(
    spark, folder, events, searches, tmp_path, busy_rows
):
    job = EventTimeScorer(folder)
    user_ids = [f"u{n}" for n in range(3000)]
    run_batches(
        job,
        events,
        [make_event(seq, user_id, 0, 1) for seq, user_id in enumerate(user_ids)],
    )
    batch = [
        make_event(seq, user_id, 1, 1)
        for seq, user_id in enumerate(user_ids + ["busy"] * busy_rows, len(user_ids))
    ]
    stream_df = events.after(batch)
    persisted_rdd_ids = set(spark._jsc.getPersistentRDDs())
    searches.clear()
    with capture_task_metrics(spark, tmp_path) as metrics:
        await_queries(job.start(stream_df))
    assert (
        len(batch) + len(user_ids)
        <= metrics["read"]
        < 1.1 * (len(batch) + len(user_ids))
    )
    assert len(searches) == (2 if busy_rows else 1)
    assert set(spark._jsc.getPersistentRDDs()) <= persisted_rdd_ids
    counts = [
        count
        for _, count in collect_sorted_tuples(
            job.output.read(spark), "seq", "window_count"
        )
    ]
    assert counts == [1] * len(user_ids) + [2] * len(user_ids) + list(
        range(1, busy_rows + 1)
    )


def test_event_time_scorer_counts_duplicates_and_retains_state_across_invalid_batch(
    spark, folder, events, any_layout
):
    job = EventTimeScorer(folder)
    invalid_events = [
        make_event(0, None, 0, 1),
        make_event(1, "u", 0, None, event_time=timestamp_at(9000)),
    ]
    duplicates = [make_event(2, "u", 1, 5, event_time=timestamp_at(30))] * 2
    run_batches(
        job,
        events,
        invalid_events,
        [*duplicates, make_event(3, "", 1, 1)],
        invalid_events,
        [make_event(4, "u", 2, 1)],
    )
    assert collect_sorted_tuples(
        job.output.read(spark),
        "seq",
        "counted_at",
        "is_late",
        "window_total",
        "window_count",
    ) == [
        (2, timestamp_at(30), False, 5, 1),
        (2, timestamp_at(30), False, 10, 2),
        (3, timestamp_at(1), False, 1, 1),
        (4, timestamp_at(30), True, 11, 3),
    ]
    assert collect_sorted_tuples(job.windows.table.read(spark)) == [
        ("", timestamp_at(1), 1, 1),
        ("u", timestamp_at(30), 11, 3),
    ]


def test_each_retry_refreshes_deduplication_ttl(spark, folder, events):
    job = RetryDeduplicator(folder)
    attempts = [
        make_event(seq, "u", seconds, 5, txn_id="same")
        for seq, seconds in enumerate([0, 0, 3000, 6000, 9600])
    ]
    run_batches(
        job,
        events,
        [attempts[0], make_event(9, "u", 0, 6, txn_id="same")],
        attempts[1:3],
        attempts[3:],
    )
    assert collect_sorted_tuples(job.output.read(spark), "seq") == [(0,), (4,), (9,)]
    assert collect_sorted_tuples(job.remembered.read(spark), "arrived_at") == [
        (timestamp_at(9600),)
    ]


def test_tumbling_window_is_emitted_once_on_close(spark, folder, events):
    job = FixedWindowAlerts(folder)
    run_batches(
        job,
        events,
        [make_event(0, "u", 0, 11000), make_event(1, "refunded", 30, 11000)],
    )
    assert job.closed.read(spark).isEmpty() and job.read(spark).count() == 2
    run_batches(
        job,
        events,
        [
            make_event(2, "refunded", 30, -2000),
            make_event(3, "u", 59.999999, 1),
            make_event(4, "last", 60, 10001),
        ],
    )
    assert collect_sorted_tuples(job.closed.read(spark), "user_id", "window_total") == [
        ("u", 11001)
    ]
    assert collect_sorted_tuples(job.open_windows(spark), "user_id") == [("last",)]


def test_client_clock_skew_does_not_drop_other_rows(spark, folder, events):
    job = ClientTimeBuckets(folder)
    future_events = [
        make_event(0, "ahead", 359, 1, event_time=timestamp_at(659)),
        make_event(1, "wild", 359, 1, event_time=timestamp_at(10**8)),
    ]
    run_batches(
        job,
        events,
        future_events,
        [make_event(2, "behind", 359, 10001, event_time=timestamp_at(59))],
    )
    await_queries(job.start_setting_aside(events.after([])))
    assert collect_sorted_tuples(
        job.read(spark), "user_id", "window_count", "set_aside_rows"
    ) == [("behind", 1, 0), ("wild", 0, 1)]


def test_session_spans_restarts_and_closes_after_one_minute_gap(spark, folder, events):
    job = UserSessions(folder)
    run_batches(
        job,
        events,
        [make_event(5, "u", 0.000001, 1), make_event(1, "other", 60, 1)],
        [make_event(2, "u", 60, 2)],
        [make_event(3, "u", 120, 4)],
    )
    assert collect_sorted_tuples(job.read(spark).filter("user_id = 'u'")) == [
        ("u", timestamp_at(0.000001), 5, timestamp_at(60), 2, 3, 2),
        ("u", timestamp_at(120), 3, timestamp_at(120), 1, 4, 4),
    ]


def test_alert_rates_evicts_closed_windows(spark, folder, alerts):
    job = AlertRates(folder)
    run_batches(
        job,
        alerts,
        [make_message(0, 0, {"userId": "u"})],
        [make_message(1, 0, {"userId": "u"}), make_message(2, 7200, {})],
    )
    assert (
        collect_sorted_tuples(job.closed.read(spark), "alert_count", "user_count")
        == [(2, 1)] * 4
    )
    assert job.open_windows(spark).count() == 4
    assert job.read(spark).count() == spark.read.parquet(job.table_path).count() == 8
    run_batches(job, alerts, [make_message(3, 14400, {})])
    assert (
        collect_sorted_tuples(spark.read.parquet(job.table_path), "state")
        == [("closed",)] * 8
    )


def test_counters_are_published_after_each_batch(spark, folder, alerts):
    job = LiveCounters(folder)
    run_batches(job, alerts, [make_message(0, 0, "junk")])
    assert collect_sorted_tuples(job.output.read(spark)) == [(0, 0, 0, 0)]
    run_batches(
        job,
        alerts,
        [make_message(1, 0, {"severity": "high"})],
        [make_message(2, 0, {}), make_message(3, 0, {"severity": "HIGH"})],
    )
    assert collect_sorted_tuples(job.output.read(spark)) == [(3, 0, 2, 0)]


def test_collector_records_skipped_messages(spark, folder, alerts):
    job = AlertCollector(folder)
    run_batches(
        job,
        alerts,
        [
            make_message(0, 0, {"userId": "u", "transactionAmount": 9500.5}),
            make_message(1, 0, None),
        ],
    )
    assert collect_sorted_tuples(job.store.read(spark), "user_id", "txn_amount") == [
        ("u", Decimal("9500.5"))
    ]
    assert collect_sorted_tuples(
        job.skipped.read(spark), "topic_offset", "reject_reason"
    ) == [(1, "MALFORMED")]


@pytest.mark.parametrize("alerts_lead", [True, False])
def test_latency_join_matches_when_either_stream_lags(
    spark, folder, alerts, transactions, alerts_lead
):
    alert_messages = [
        make_message(n, seconds, {"transactionId": "t"})
        for n, seconds in enumerate([99.999999, 100, 3700, 3700.000001])
    ]
    txn_messages = [make_message(0, 100, {"id": "t"})]
    watermark_advance_step = [make_message(9, 90000, {"transactionId": "t"})], [
        make_message(9, 90000, {"id": "other"})
    ]
    alert_steps = [(alert_messages[:2], []), (alert_messages[2:], [])]
    steps = (
        [*alert_steps, ([], txn_messages)]
        if alerts_lead
        else [([], txn_messages), *alert_steps]
    )
    for new_alerts, new_transactions in [*steps, watermark_advance_step]:
        query = start_parquet_sink(
            compute_alert_latencies(
                alerts.after(new_alerts), transactions.after(new_transactions)
            ),
            folder,
        )
        await_queries(query)
    assert collect_sorted_tuples(
        spark.read.parquet(folder), "alert_offset", "latency_us", "is_slow"
    ) == [(1, 0, False), (2, 3600 * 10**6, True)]
    assert query.lastProgress.stateOperators[0].numRowsTotal <= 3


def test_archiver_partitions_by_processing_date_and_resumes_from_checkpoint(
    spark, folder, transactions
):
    start_time = datetime.now(UTC) - timedelta(seconds=1)
    for rows in (
        [make_payment_message(0, 0, "u", 1), make_message(1, 0, "junk")],
        [],
        [make_payment_message(2, 0, "u", 2)],
    ):
        await_queries(start_archiver(transactions.after(rows), folder, every=None))
    archived_rows = collect_records(DatePartitionedTable(spark, folder).read())
    assert sorted(row["txn_id"] or "" for row in archived_rows) == ["", "t0", "t2"]
    for row in archived_rows:
        assert (
            row["processing_time"] >= start_time
            and row["date_partition"] == row["processing_time"].date()
        )
        assert Path(folder, f"date_partition={row['date_partition']}").is_dir()
    assert Path(folder, "_checkpoint").is_dir()


def test_small_batch_skips_idle_keys_and_preserves_their_state(spark, folder, tmp_path):
    state = VersionedTable(folder, "key string, seen bigint")
    state.write(
        spark.range(5000).selectExpr("nullif(string(id), '0') AS key", "1L AS seen"), 0
    )
    spark.createDataFrame([("7", 1), (None, 1), ("new", 1)], state.schema).coalesce(
        1
    ).write.parquet(f"{tmp_path}/batch")
    batch_df = spark.read.parquet(f"{tmp_path}/batch")
    batch_state = Handover.to(batch_df, 1, state, ["key"])
    assert collect_sorted_tuples(batch_state.active) == [(None, 1), ("7", 1)]
    batch_state.hand_on(
        batch_state.with_state(batch_df).groupBy("key").agg(F.sum("seen").alias("seen"))
    )
    assert state.read(spark).count() == 5001
    assert collect_sorted_tuples(state.read(spark).filter("seen > 1")) == [
        (None, 2),
        ("7", 2),
    ]


def read_job_output(spark, job):
    return job.output.read(spark)


@pytest.mark.parametrize(
    ("make_job", "source", "read", "sql"),
    [
        (detector, "txn_messages", read_published_alerts, streams_sql.DETECTED_ALERTS),
        (EventTimeScorer, "txn_events", read_job_output, streams_sql.EVENT_TIME_TOTALS),
        (
            RetryDeduplicator,
            "txn_events",
            read_job_output,
            streams_sql.DEDUPLICATED_TRANSACTIONS,
        ),
        (
            UserSessions,
            "txn_events",
            lambda spark, job: job.read(spark),
            streams_sql.USER_BURSTS,
        ),
        (LiveCounters, "alert_messages", read_job_output, streams_sql.ALERT_COUNTERS),
        (Notifier, "alert_messages", read_job_output, streams_sql.NOTIFICATIONS),
        (UserRisk, "alert_messages", read_job_output, streams_sql.USER_RISK),
    ],
    ids=[
        "detector",
        "client clock",
        "retries",
        "bursts",
        "counters",
        "notifier",
        "user risk",
    ],
)
def test_output_is_exactly_once_despite_crash_after_each_write(
    spark, awkward_dir, folder, monkeypatch, make_job, source, read, sql
):
    crashed_writes = set()

    def crash_once_after(write):
        def wrapper(output, df, batch_id):
            result = write(output, df, batch_id)
            if (output.path, batch_id) not in crashed_writes:
                crashed_writes.add((output.path, batch_id))
                raise ConnectionError("staged crash")
            return result

        return wrapper

    monkeypatch.setattr(AppendTable, "append", crash_once_after(AppendTable.append))
    monkeypatch.setattr(FolderTopic, "publish", crash_once_after(FolderTopic.publish))
    monkeypatch.setattr(VersionedTable, "write", crash_once_after(VersionedTable.write))
    job = make_job(folder)
    feed = Feed.of(read_table(spark, awkward_dir, source))
    for _ in deliver_in_intervals([feed]):
        while True:
            try:
                await_queries(job.start(feed.stream()))
                break
            except StreamingQueryException as error:
                assert "staged crash" in str(error)
    expected = run_sql(awkward_dir, sql)
    assert len(crashed_writes) >= 2
    assert_same_rows(read(spark, job).select(*expected.column_names), expected)


@pytest.mark.parametrize(
    ("plan", "sql"),
    [
        (streams.late_event_scoring_stream, streams_sql.EVENT_TIME_TOTALS),
        (streams.detect_with_raw_sink_stream, streams_sql.DETECTOR_OUTPUTS_BY_DAY),
        (streams.drop_retries_stream, streams_sql.DEDUPLICATED_TRANSACTIONS),
        (streams.suppress_repeat_alerts_stream, streams_sql.NOTIFICATIONS),
        (streams.user_risk_upsert_stream, streams_sql.USER_RISK),
    ],
    ids=["client clock", "detector", "retries", "notifier", "user risk"],
)
def test_peak_traffic_micro_batches_match_sql_when_idle_keys_are_skipped(
    spark, awkward_dir, tmp_path, monkeypatch, plan, sql
):
    for table_name in TABLE_SCHEMAS:
        df = read_table(spark, awkward_dir, table_name)
        if "arrived_at" in df.columns:
            df = df.filter(
                F.col("arrived_at").between(
                    timestamp_at(86400 - 120), timestamp_at(86400 + 900)
                )
            )
        df.write.parquet(table_path(tmp_path, table_name))
    # State has fewer columns than the batch, so negating the column count makes its size estimate the larger one.
    monkeypatch.setattr(handover, "input_bytes", lambda df: -len(df.columns))
    with session_settings(spark, {REPLAY_SEGMENTS_SETTING: "8"}):
        assert_same_rows(plan(spark, str(tmp_path)), run_sql(tmp_path, sql))


def test_services_run_concurrently(spark, awkward_dir, folder):
    services = Services(
        folder, FolderTopic(f"{folder}/transactions"), FolderTopic(f"{folder}/alerts")
    )
    queries = services.start(
        requests_to_messages(stream_table(spark, awkward_dir, "txn_requests")),
        timedelta(milliseconds=10),
    )
    try:
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    counts_df = count_alerts(services.collector.store.read(spark), "user_id")
    assert_same_rows(
        counts_df, run_sql(awkward_dir, messaging_sql.SUBMISSION_ALERT_COUNTS)
    )
    assert (
        DatePartitionedTable(spark, services.archive_path).read().count()
        == services.intake.receipts.read(spark).count()
    )
