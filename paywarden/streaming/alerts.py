"""Consumers of the alert stream: storage, live counters, notifications, user risk and latency."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paywarden.functions.severity import CRITICAL, has_severity, normalize_severity
from paywarden.functions.text import has_text
from paywarden.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    to_interval_string,
    to_micros,
    period_index,
    utc_date,
)
from paywarden.operators.codec import (
    filter_accepted,
    decode,
    decode_alerts,
    filter_rejected,
    drop_accepted_payloads,
)
from paywarden.operators.skew import get_chunk_rows
from paywarden.operators.throttle import throttle
from paywarden.reports.dashboard import count_alerts
from paywarden.schemas import (
    ALERT_COLUMNS,
    ALERT_SCHEMA,
    ARRIVAL_SCHEMA,
    MESSAGE_POSITION,
    TRANSACTION_FIELDS,
)
from paywarden.session import run_concurrently
from paywarden.sources.batches import AppendTable, KeyedTable, VersionedTable
from paywarden.sources.cache import cached
from paywarden.sources.dated import DatePartitionedTable
from paywarden.sources.scratch import materialize
from paywarden.streaming.handover import Handover, is_recent, estimate_stream_time
from paywarden.streaming.runner import StreamJob, materialize_batch

# Maximum number of hot IDs to salt in the latency join. The rest still join correctly, without salting.
MAX_HOT_IDS = 1_000


@dataclass(frozen=True)
class AlertStore:
    """Stores alerts with their message position and arrival time, in date partitions that can be compacted."""

    path: str

    def by_day(self, spark: SparkSession) -> DatePartitionedTable:
        """Return the underlying date-partitioned table."""
        return DatePartitionedTable(
            spark,
            self.path,
            f"{ARRIVAL_SCHEMA}, {ALERT_SCHEMA}, arrival_date date",
            "arrival_date",
        )

    def append(self, alerts: DataFrame, batch_id: int) -> None:
        """Append a micro-batch idempotently."""
        alerts_with_date = alerts.withColumn("arrival_date", utc_date("arrived_at"))
        self.by_day(alerts.sparkSession).append_batch(alerts_with_date, batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all alerts."""
        return self.by_day(spark).read().drop("arrival_date")


@dataclass(frozen=True)
class AlertCollector(StreamJob):
    """Appends every valid alert, including duplicates, to a persistent store under `folder`."""

    @property
    def store(self) -> AlertStore:
        """The store of collected alerts."""
        return AlertStore(f"{self.folder}/alerts")

    @property
    def skipped(self) -> AppendTable:
        """The dead-letter table for messages that could not be decoded."""
        return AppendTable(f"{self.folder}/skipped")

    def process(self, messages: DataFrame, batch_id: int) -> None:
        with cached(drop_accepted_payloads(decode_alerts(messages))) as decoded:
            alerts = filter_accepted(decoded).select(
                *MESSAGE_POSITION, "arrived_at", *ALERT_COLUMNS
            )
            run_concurrently(
                messages.sparkSession,
                lambda: self.store.append(alerts, batch_id),
                lambda: self.skipped.append(filter_rejected(decoded), batch_id),
            )


@dataclass(frozen=True)
class LiveCounters(StreamJob):
    """Maintains the dashboard counters in Spark's state store and publishes them after each batch."""

    output_mode = "complete"

    @property
    def output(self) -> VersionedTable:
        """A single-row table with the current counters."""
        schema = "total_alerts bigint, critical bigint, high bigint, medium bigint"
        return VersionedTable(f"{self.folder}/counters", schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return count_alerts(filter_accepted(decode_alerts(stream)))

    def process(self, counters: DataFrame, batch_id: int) -> None:
        if not self.output.write(counters, batch_id):
            materialize_batch(counters)


@dataclass(frozen=True)
class Notifier(StreamJob):
    """Throttles notifications to at most one per `wait` for each user and severity, and counts suppressed alerts."""

    wait: timedelta = 10 * MINUTE

    @property
    def output(self) -> AppendTable:
        """The alerts that triggered a notification."""
        return AppendTable(f"{self.folder}/notifications")

    @property
    def waits(self) -> KeyedTable:
        """The throttle state per user and severity.

        Holds the arrival time of the last notified alert and the alert count since then, including that alert.
        """
        schema = "user_id string, severity string, arrived_at timestamp, alerts bigint"
        return KeyedTable(f"{self.folder}/waits", schema, ["user_id", "severity"])

    def process(self, messages: DataFrame, batch_id: int) -> None:
        keys = self.waits.keys
        output_columns = [*MESSAGE_POSITION, "arrived_at", "alert_id", *keys]
        normalized = _decode_user_alerts(messages).withColumn(
            "severity", normalize_severity()
        )
        with cached(
            normalized.select(*output_columns, F.lit(1).alias("alerts"))
        ) as alerts:
            # Prepend each key's last notification so that its cooldown carries over into this batch.
            combined = Handover.of_keys(alerts, batch_id, self.waits).with_state(alerts)
            notified = materialize(
                throttle(
                    combined,
                    keys,
                    "arrived_at",
                    MESSAGE_POSITION,
                    self.wait,
                    F.col("alerts"),
                )
            )
        new_notifications = notified.filter(
            F.isnotnull("topic_offset")
        ).withColumnRenamed("held_before", "suppressed_before")
        throttle_state = notified.groupBy(*keys).agg(
            F.max("arrived_at").alias("arrived_at"),
            (F.max_by("held_after", "arrived_at") + 1).alias("alerts"),
        )
        should_retain = (F.col("alerts") > 1) | is_recent(
            "arrived_at",
            self.wait,
            estimate_stream_time(new_notifications, "arrived_at"),
        )
        run_concurrently(
            messages.sparkSession,
            lambda: self.output.append(
                new_notifications.select(*output_columns, "suppressed_before"), batch_id
            ),
            lambda: self.waits.write(throttle_state, batch_id, keep=should_retain),
        )


@dataclass(frozen=True)
class UserRisk(StreamJob):
    """Maintains one row of alert metrics per user, deduplicating redelivered alerts.

    Redeliveries can arrive at any time, so Spark's state store retains every alert. Each batch looks up only its
    own alerts and upserts only the affected users.
    """

    output_mode = "update"

    @property
    def output(self) -> KeyedTable:
        """The current alert metrics for each user."""
        return KeyedTable(
            f"{self.folder}/users",
            "user_id string, alert_count bigint, critical_count bigint, max_score double,"
            " first_detected_at timestamp, last_detected_at timestamp, last_severity string",
            ["user_id"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        arrival = F.struct("arrived_at", *MESSAGE_POSITION)
        # Alerts without an ID are never treated as duplicates, so each gets its own grouping key.
        dedup_columns = {
            "unnamed": F.when(F.isnull("alert_id"), F.to_json(arrival)),
            "batch_time": F.current_timestamp(),
        }
        return (
            _decode_user_alerts(stream)
            .withColumns(dedup_columns)
            .groupBy("user_id", "alert_id", "unnamed")
            .agg(
                F.min(
                    F.struct(
                        arrival.alias("arrival"), "severity", "score", "detected_at"
                    )
                ).alias("first"),
                (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
            )
        )

    def process(self, alerts: DataFrame, batch_id: int) -> None:
        increments = materialize(
            alerts.filter("is_new").select("user_id", "first.*")
        ).select(
            "user_id",
            F.lit(1).alias("alert_count"),
            F.when(has_severity(CRITICAL), 1).otherwise(0).alias("critical_count"),
            F.col("score").alias("max_score"),
            F.col("detected_at").alias("first_detected_at"),
            F.col("detected_at").alias("last_detected_at"),
            F.col("severity").alias("last_severity"),
            "arrival",
        )
        user_state = Handover.of_keys(increments, batch_id, self.output)
        per_user = user_state.with_state(increments).groupBy("user_id")
        merged = per_user.agg(
            F.sum("alert_count").alias("alert_count"),
            F.sum("critical_count").alias("critical_count"),
            F.max("max_score").alias("max_score"),
            F.min("first_detected_at").alias("first_detected_at"),
            F.max("last_detected_at").alias("last_detected_at"),
            F.max(F.struct("arrival", "last_severity"))["last_severity"].alias(
                "last_severity"
            ),
        )
        user_state.hand_on(merged)


def find_hot_ids(
    txn_messages: DataFrame, join_window: timedelta = HOUR
) -> dict[str, int]:
    """Find transaction IDs in stored messages that are too frequent for one task, with a salt bucket count for each."""
    transactions = filter_accepted(decode(txn_messages, TRANSACTION_FIELDS)).filter(
        has_text("txn_id")
    )
    id_counts = transactions.groupBy(
        "txn_id", period_index(F.unix_micros("arrived_at"), join_window)
    ).count()
    max_rows = get_chunk_rows(txn_messages.sparkSession)
    hot_ids = (
        id_counts.filter(F.col("count") > max_rows)
        .groupBy("txn_id")
        .agg(F.ceil(F.max("count") / max_rows).alias("lanes"))
    )
    return dict(hot_ids.orderBy(F.desc("lanes"), "txn_id").limit(MAX_HOT_IDS).collect())


def compute_alert_latencies(
    alert_messages: DataFrame,
    txn_messages: DataFrame,
    join_window: timedelta = HOUR,
    slow_threshold: timedelta = 5 * SECOND,
    watermark_delay: timedelta = SECOND,
    lanes: Mapping[str, int] | None = None,
) -> DataFrame:
    """Join each alert to the transactions with its `txn_id` that arrived at most `join_window` before it.

    The time bounds let Spark evict state that can no longer match. Unsalted messages are stored in state once.
    `lanes` maps hot IDs to salt bucket counts. Their transactions are split by period and salt, and their alerts,
    which are far fewer, are replicated to every salt bucket of the current and previous periods. `lanes` must
    not change for the lifetime of a checkpoint.
    """
    salt_counts = F.create_map(
        *[F.lit(item) for entry in (lanes or {}).items() for item in entry]
    ).cast("map<string, int>")
    num_salts = F.coalesce(salt_counts[F.col("txn_id")], F.lit(1))
    period = period_index(F.unix_micros("arrived_at"), join_window)
    transactions = (
        filter_accepted(decode(txn_messages, TRANSACTION_FIELDS))
        .filter(has_text("txn_id"))
        .select(
            F.col("topic_partition").alias("txn_partition"),
            F.col("topic_offset").alias("txn_offset"),
            F.col("arrived_at").alias("txn_at"),
            "txn_id",
            "user_id",
            "amount",
            F.when(num_salts > 1, period).otherwise(0).alias("period"),
            F.pmod(F.hash(*MESSAGE_POSITION), num_salts).alias("lane"),
        )
    )
    alerts = (
        filter_accepted(decode_alerts(alert_messages))
        .filter(has_text("txn_id"))
        .select(
            F.col("topic_partition").alias("alert_partition"),
            F.col("topic_offset").alias("alert_offset"),
            F.col("arrived_at").alias("alert_at"),
            "txn_id",
            "severity",
            F.explode(
                F.when(num_salts > 1, F.array(period - 1, period)).otherwise(F.lit([0]))
            ).alias("period"),
        )
    )
    salt = F.explode(F.sequence(F.lit(0), num_salts - 1))
    alerts = alerts.withColumn("lane", salt).withWatermark(
        "alert_at", to_interval_string(watermark_delay)
    )
    joined = alerts.join(
        transactions.withWatermark("txn_at", to_interval_string(watermark_delay)),
        ["txn_id", "period", "lane"],
    )
    latency = F.unix_micros("alert_at") - F.unix_micros("txn_at")
    return joined.filter(
        F.col("alert_at").between(F.col("txn_at"), F.col("txn_at") + F.lit(join_window))
    ).select(
        "alert_partition",
        "alert_offset",
        "txn_partition",
        "txn_offset",
        "txn_id",
        "user_id",
        "amount",
        "severity",
        latency.alias("latency_us"),
        (latency > to_micros(slow_threshold)).alias("is_slow"),
    )


def _decode_user_alerts(messages: DataFrame) -> DataFrame:
    return filter_accepted(decode_alerts(messages)).filter(F.isnotnull("user_id"))
