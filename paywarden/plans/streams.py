"""Plans that run the streaming jobs over stored tables until all available data is processed.

Jobs that depend on arrival order receive their input through a replay, which restarts them from their
checkpoints partway through. The others stream directly from the table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paywarden.functions.times import utc_date
from paywarden.limits import DEFAULT_LIMITS, RuleLimits
from paywarden.operators.codec import decode_alerts
from paywarden.operators.rules import ALL_RULES, RULE_INPUTS, high_value_alerts
from paywarden.schemas import ALERT_COLUMNS, MESSAGE_POSITION
from paywarden.sources.scratch import new_scratch_path
from paywarden.sources.tables import read_table, stream_table
from paywarden.sources.topics import FolderTopic
from paywarden.streaming.alerts import (
    AlertCollector,
    LiveCounters,
    Notifier,
    UserRisk,
    compute_alert_latencies,
    find_hot_ids,
)
from paywarden.streaming.detector import Detector
from paywarden.streaming.replay import replay
from paywarden.streaming.runner import start_parquet_sink, await_queries
from paywarden.streaming.trailing import EventTimeScorer, RetryDeduplicator
from paywarden.streaming.windows import (
    AlertRates,
    ClientTimeBuckets,
    FixedWindowAlerts,
    UserSessions,
)


def detect_fraud_stream(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Run the detector over the transaction topic, and decode the alerts it publishes.

    Returns one row per message and rule hit, with the partition and offset of the triggering message.
    """
    return _read_published_alerts(spark, _run_detector(spark, data_dir, out))


def detect_fraud_wall_clock(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    limits: RuleLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Run the detector on processing time: a transaction expires from its window one minute after it is read.

    Producers cannot manipulate processing time. However, a backlog is read much faster than it arrived, so it
    raises many more window alerts than it would live; use `detect_fraud_stream` for replays.
    """
    return _read_published_alerts(
        spark, _run_detector(spark, data_dir, out, limits=limits, wall_clock=True)
    )


def detect_with_raw_sink_stream(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Run the detector with a raw transaction sink, and count the rows in each output by arrival date.

    The raw sink records the input behind each alert, and stays consistent with the alerts across restarts.
    """
    detector = _run_detector(spark, data_dir, out, keep_raw=True)
    outputs_df = (
        detector.raw.read(spark)
        .select("arrived_at", F.lit("raw_rows").alias("kind"))
        .union(
            detector.quarantine.read(spark).select("arrived_at", F.lit("rejected_rows"))
        )
        .union(
            decode_alerts(detector.alerts.read(spark)).select("arrived_at", "severity")
        )
    )
    kinds = ("raw_rows", "rejected_rows", *ALL_RULES)
    count_exprs = [
        F.count_if(F.col("kind") == kind).alias(kind.lower()) for kind in kinds
    ]
    return outputs_df.groupBy(utc_date("arrived_at").alias("arrival_date")).agg(
        *count_exprs
    )


def high_value_alerts_stream(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Apply the stateless high-value rule, emitting each alert in the same micro-batch as its transaction."""
    out = out or new_scratch_path(spark, "large-payments")
    alerts_df = high_value_alerts(stream_table(spark, data_dir, "txn_events")).select(
        "seq", *ALERT_COLUMNS
    )
    await_queries(start_parquet_sink(alerts_df, out))
    return spark.read.schema(alerts_df.schema).parquet(out)


def tumbling_alerts_stream(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Evaluate the window rules per user over one-minute tumbling windows on arrival time.

    This emits one alert where rolling windows emit many, but misses bursts that span a window boundary.
    """
    job = FixedWindowAlerts(out or new_scratch_path(spark, "fixed-minutes"))
    replay(job.start, read_table(spark, data_dir, "txn_events").select(*RULE_INPUTS))
    return job.read(spark)


def client_time_buckets_stream(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Evaluate the window rules over one-minute tumbling windows on event time.

    Delayed transactions count toward the minute in which they occurred. Rows whose event time is more than five
    minutes from their arrival time are excluded from the totals and counted separately.
    """
    job = ClientTimeBuckets(out or new_scratch_path(spark, "client-minutes"))
    replay(
        lambda df: [job.start(df), job.start_setting_aside(df)],
        read_table(spark, data_dir, "txn_events"),
    )
    return job.read(spark)


def late_event_scoring_stream(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Maintain rolling totals on event time, counting late events as soon as they arrive.

    Each scorable transaction is emitted in the micro-batch it arrives in, and later events never update its row.
    """
    job = EventTimeScorer(out or new_scratch_path(spark, "client-clock"))
    replay(
        job.start,
        read_table(spark, data_dir, "txn_events").select(*RULE_INPUTS, "event_time"),
    )
    return job.output.read(spark)


def user_bursts_stream(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Aggregate each user's transactions into sessions that close after one minute of inactivity.

    Card testing appears as one long session, which is easier to review than its individual alerts.
    """
    job = UserSessions(out or new_scratch_path(spark, "bursts"))
    replay(job.start, read_table(spark, data_dir, "txn_events").select(*RULE_INPUTS))
    return job.read(spark)


def drop_retries_stream(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Deduplicate client retries, keeping state for each transaction for one hour.

    The rules count a retry as a new transaction, so this should run upstream of the detector.
    """
    job = RetryDeduplicator(out or new_scratch_path(spark, "retries"))
    replay(job.start, read_table(spark, data_dir, "txn_events"))
    return job.output.read(spark)


def store_alerts_stream(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Ingest the alert topic into the alert store, skipping messages that fail to parse."""
    job = AlertCollector(out or new_scratch_path(spark, "collector"))
    await_queries(job.start(stream_table(spark, data_dir, "alert_messages")))
    return job.store.read(spark).select(*MESSAGE_POSITION, *ALERT_COLUMNS)


def dashboard_stats_stream(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Update the dashboard counters from the alert topic."""
    job = LiveCounters(out or new_scratch_path(spark, "counters"))
    await_queries(job.start(stream_table(spark, data_dir, "alert_messages")))
    return job.output.read(spark)


def suppress_repeat_alerts_stream(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Throttle notifications to at most one every ten minutes per user and severity.

    The rules alert on every transaction in a burst. Recipients get one notification with a suppressed alert count.
    """
    job = Notifier(out or new_scratch_path(spark, "notifier"))
    replay(job.start, read_table(spark, data_dir, "alert_messages"))
    return job.output.read(spark)


def user_risk_upsert_stream(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert one risk row per user from the alert topic.

    Other services can then look up a user without scanning the alerts. Redelivered alerts are counted once.
    """
    job = UserRisk(out or new_scratch_path(spark, "user-risk"))
    replay(job.start, read_table(spark, data_dir, "alert_messages"))
    return job.output.read(spark)


def alert_rate_stream(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Aggregate alerts by severity over a one-hour window that slides every 15 minutes.

    A spike in alerts from few users suggests a single account; a spike in both suggests an attack or a bad threshold.
    """
    job = AlertRates(out or new_scratch_path(spark, "alert-rates"))
    replay(job.start, read_table(spark, data_dir, "alert_messages"))
    return job.read(spark)


def alert_latency_stream(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Measure alert latency with a stream-stream join of the alert and transaction topics.

    Returns one row per alert and matching transaction in the preceding hour. Latencies over five seconds are
    flagged as slow.
    """
    out = out or new_scratch_path(spark, "latencies")
    topic_dfs = read_table(spark, data_dir, "alert_messages"), read_table(
        spark, data_dir, "txn_messages"
    )
    hot_ids = find_hot_ids(topic_dfs[1])
    replay(
        lambda alerts_df, transactions_df: start_parquet_sink(
            compute_alert_latencies(alerts_df, transactions_df, lanes=hot_ids), out
        ),
        *topic_dfs,
    )
    return spark.read.parquet(out)


def _run_detector(
    spark: SparkSession, data_dir: str, out: str | None, **options: bool | RuleLimits
) -> Detector:
    out = out or new_scratch_path(spark, "detector")
    detector = Detector(out, FolderTopic(f"{out}/alerts"), **options)
    replay(detector.start, read_table(spark, data_dir, "txn_messages"))
    return detector


def _read_published_alerts(spark: SparkSession, detector: Detector) -> DataFrame:
    return decode_alerts(detector.alerts.read(spark)).select(
        *MESSAGE_POSITION, *ALERT_COLUMNS
    )
