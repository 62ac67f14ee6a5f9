"""Streaming aggregations over tumbling, sliding and session windows, backed by Spark's state store.

Each window is emitted once, when the watermark passes it, and is then evicted. The latest windows stay open
until newer rows arrive. At the end of a run their partial results are written to the table, and the next run
clears them. No sentinel row is needed to close them, so the stream can resume afterwards.
"""

from abc import abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import timedelta
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paywarden.functions.money import sum_amounts
from paywarden.functions.severity import CRITICAL, MEDIUM, normalize_severity
from paywarden.functions.times import (
    HOUR,
    MICROSECOND,
    MINUTE,
    to_interval_string,
    to_micros,
    period_start,
)
from paywarden.limits import DEFAULT_LIMITS, RuleLimits
from paywarden.operators.codec import filter_accepted, decode_alerts
from paywarden.operators.rules import (
    WINDOW_RULES,
    alert_score,
    explode_rule_hits,
    rule_conditions,
    filter_scorable,
)
from paywarden.sources import files
from paywarden.sources.batches import AppendTable
from paywarden.sources.tables import empty_dataframe
from paywarden.streaming.runner import StreamJob, materialize_batch, start_parquet_sink

# Watermarks have millisecond precision.
_WATERMARK_STEP = timedelta(milliseconds=1)


@dataclass(frozen=True)
class WindowedJob(StreamJob):
    """Base class for jobs whose `prepare` is a watermarked aggregation. `grace` is the allowed lateness."""

    grace: timedelta = timedelta(0)

    # Maps each output column of `prepare` to its field in Spark's state data source.
    state_fields: ClassVar[Mapping[str, str]]

    @abstractmethod
    def report(self, windows_df: DataFrame) -> DataFrame:
        """Build the output rows for a batch of aggregated windows."""

    @property
    def table_path(self) -> str:
        """Path of the Parquet table of all windows, partitioned by state (open or closed)."""
        return f"{self.folder}/windows"

    @property
    def closed(self) -> AppendTable:
        """The table partition holding finalized windows."""
        return AppendTable(f"{self.table_path}/state=closed")

    @property
    def _open_path(self) -> str:
        return f"{self.table_path}/state=open/batch_id=0"

    def open_windows(self, spark: SparkSession) -> DataFrame:
        """Read the windows still open after the last micro-batch from the state store."""
        state_df = spark.read.format("statestore").load(self.checkpoint)
        return state_df.select(
            *[F.col(field).alias(column) for column, field in self.state_fields.items()]
        )

    def finish_run(self, spark: SparkSession) -> None:
        """Write the open windows to the table. Call this after the job has stopped."""
        self.report(self.open_windows(spark)).write.mode("overwrite").parquet(
            self._open_path
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Write the last run's open windows, then read the table of all windows."""
        self.finish_run(spark)
        return spark.read.parquet(self.table_path).drop("state", "batch_id")

    def start(
        self, stream: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        spark = stream.sparkSession
        if files.glob_paths(spark, f"{self._open_path}/part-*"):
            empty_dataframe(
                spark, spark.read.parquet(self._open_path).schema
            ).write.mode("overwrite").parquet(self._open_path)
        return super().start(stream, every)

    def process(self, windows_df: DataFrame, batch_id: int) -> None:
        if not self.closed.append(self.report(windows_df), batch_id):
            materialize_batch(windows_df)


@dataclass(frozen=True)
class FixedWindowAlerts(WindowedJob):
    """Evaluates the two window rules per user over one-minute tumbling windows of arrival time."""

    limits: RuleLimits = DEFAULT_LIMITS

    state_fields = {
        "user_id": "key.user_id",
        "window": "key.window",
        "window_total": "value.sum",
        "window_count": "value.count",
    }

    def prepare(self, stream: DataFrame) -> DataFrame:
        return _aggregate_window_totals(
            filter_scorable(stream), "arrived_at", self.limits.window, self.grace
        )

    def report(self, windows_df: DataFrame) -> DataFrame:
        return explode_rule_hits(
            windows_df, rule_conditions(self.limits, WINDOW_RULES)
        ).select(
            "user_id",
            F.col("window.start").alias("minute_start"),
            "severity",
            alert_score().alias("score"),
            "window_total",
            "window_count",
        )


@dataclass(frozen=True)
class ClientTimeBuckets(WindowedJob):
    """Computes totals per user and event-time minute, for rows timestamped within `tolerance` of their arrival.

    Other rows are excluded before they can advance the watermark, so client clock skew affects no other rows.
    """

    limits: RuleLimits = DEFAULT_LIMITS
    tolerance: timedelta = 5 * MINUTE

    state_fields = FixedWindowAlerts.state_fields

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Consecutive rows can be skewed by up to `tolerance` in opposite directions.
        delay = 2 * self.tolerance + self.grace
        return _aggregate_window_totals(
            self._timed(stream).filter("is_counted"),
            "own_time",
            self.limits.window,
            delay,
        )

    def report(self, windows_df: DataFrame) -> DataFrame:
        return windows_df.select(
            "user_id",
            F.col("window.start").alias("minute_start"),
            "window_total",
            "window_count",
        )

    def start_setting_aside(
        self, stream: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start a second query that writes the rows excluded for clock skew."""
        return start_parquet_sink(
            self._timed(stream).filter(~F.col("is_counted")),
            f"{self.folder}/set_aside",
            every,
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the windows that trigger a rule or have excluded rows, however late those rows arrived."""
        excluded_df = spark.read.parquet(f"{self.folder}/set_aside").select(
            "user_id",
            period_start("own_time", self.limits.window).alias("minute_start"),
            F.lit(1).alias("aside"),
        )
        combined_df = (
            super().read(spark).unionByName(excluded_df, allowMissingColumns=True)
        )
        totals_df = combined_df.groupBy("user_id", "minute_start").agg(
            sum_amounts("window_total").alias("window_total"),
            F.zeroifnull(F.sum("window_count")).alias("window_count"),
            F.count("aside").alias("set_aside_rows"),
        )
        conditions = rule_conditions(self.limits)
        flagged_df = totals_df.withColumns(
            {"is_critical": conditions[CRITICAL], "is_medium": conditions[MEDIUM]}
        )
        return flagged_df.filter(
            F.col("is_critical") | F.col("is_medium") | (F.col("set_aside_rows") > 0)
        )

    def _timed(self, stream: DataFrame) -> DataFrame:
        record_time = F.coalesce("event_time", "arrived_at")
        clock_skew = F.abs(F.unix_micros(record_time) - F.unix_micros("arrived_at"))
        return filter_scorable(stream).withColumns(
            {
                "own_time": record_time,
                "is_counted": clock_skew <= to_micros(self.tolerance),
            }
        )


@dataclass(frozen=True)
class UserSessions(WindowedJob):
    """Aggregates each user's transactions into sessions separated by at least `gap` of inactivity."""

    gap: timedelta = DEFAULT_LIMITS.window

    state_fields = {
        "user_id": "value.user_id",
        "session_window": "value.session_window",
        "first": "value.min",
        "txn_count": "value.count",
        "total_amount": "value.sum",
        "max_amount": "value.max",
    }

    @property
    def longest_pause(self) -> timedelta:
        """The gap duration passed to Spark: just under `gap`, because Spark also merges adjacent sessions."""
        return self.gap - MICROSECOND

    def prepare(self, stream: DataFrame) -> DataFrame:
        session_window = F.session_window(
            "arrived_at", to_interval_string(self.longest_pause)
        )
        watermarked_df = filter_scorable(stream).withWatermark(
            "arrived_at", to_interval_string(self.grace + _WATERMARK_STEP)
        )
        return watermarked_df.groupBy("user_id", session_window).agg(
            F.min(F.struct("arrived_at", "seq")).alias("first"),
            F.count("*").alias("txn_count"),
            F.sum("amount").alias("total_amount"),
            F.max("amount").alias("max_amount"),
        )

    def report(self, windows_df: DataFrame) -> DataFrame:
        start_columns = F.col("first.arrived_at").alias("started_at"), F.col(
            "first.seq"
        ).alias("first_seq")
        ended_at = F.timestamp_micros(
            F.unix_micros("session_window.end") - to_micros(self.longest_pause)
        ).alias("ended_at")
        return windows_df.select(
            "user_id",
            *start_columns,
            ended_at,
            "txn_count",
            "total_amount",
            "max_amount",
        )


@dataclass(frozen=True)
class AlertRates(WindowedJob):
    """Computes alert volume per severity over windows of `length` that slide by `step`.

    State is keyed by user, giving exact distinct user counts without accumulating a set in a single task. A
    window closes for all of its users in the same batch, where the per-user results are aggregated.
    """

    length: timedelta = HOUR
    step: timedelta = 15 * MINUTE

    state_fields = {
        "window": "key.window",
        "severity": "key.severity",
        "user_id": "key.user_id",
        "alerts": "value.count",
        "max_window_total": "value.max",
    }

    def prepare(self, stream: DataFrame) -> DataFrame:
        alerts = filter_accepted(decode_alerts(stream)).withColumn(
            "severity", normalize_severity()
        )
        window = F.window(
            "arrived_at", to_interval_string(self.length), to_interval_string(self.step)
        )
        per_user = alerts.withWatermark(
            "arrived_at", to_interval_string(self.grace)
        ).groupBy(window, "severity", "user_id")
        return per_user.agg(
            F.count("*").alias("alerts"),
            F.max("window_total").alias("max_window_total"),
        )

    def report(self, windows_df: DataFrame) -> DataFrame:
        return windows_df.groupBy(
            F.col("window.start").alias("window_start"), "severity"
        ).agg(
            F.sum("alerts").alias("alert_count"),
            F.count("user_id").alias("user_count"),
            F.max("max_window_total").alias("max_window_total"),
        )


def _aggregate_window_totals(
    transactions: DataFrame, time_col: str, duration: timedelta, delay: timedelta
) -> DataFrame:
    grouped = transactions.withWatermark(time_col, to_interval_string(delay)).groupBy(
        "user_id", F.window(time_col, to_interval_string(duration))
    )
    return grouped.agg(
        F.sum("amount").alias("window_total"), F.count("*").alias("window_count")
    )
