"""Stateful trailing windows and retry deduplication across micro-batches."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paywarden.functions.money import sum_amounts
from paywarden.functions.severity import CRITICAL, MEDIUM
from paywarden.functions.times import HOUR, to_micros
from paywarden.limits import DEFAULT_LIMITS, RuleLimits
from paywarden.operators.ordered import (
    OrderedGroups,
    with_running_aggregates,
    group_aggregate,
    running_max,
)
from paywarden.operators.retries import RETRY_KEY, with_previous_attempt
from paywarden.operators.rules import RULE_INPUTS, rule_conditions, filter_scorable
from paywarden.operators.timeline import Timeline, trailing_count, trailing_total
from paywarden.schemas import AMOUNT_TYPE, FEED_POSITION, TOTAL_TYPE
from paywarden.session import run_concurrently
from paywarden.sources.batches import AppendTable, KeyedTable, VersionedTable
from paywarden.sources.cache import cached
from paywarden.streaming.handover import Handover, is_recent, estimate_stream_time
from paywarden.streaming.runner import StreamJob


@dataclass(frozen=True)
class TrailingWindowState:
    """Per-user spend within the trailing `window`, stored as one row per user and timestamp.

    Batches are expected in `clock` order. If rows can be up to `grace` late, for example from a lagging
    broker partition, state is retained that much longer.
    """

    path: str
    window: timedelta
    clock: str = "arrived_at"
    ties: Sequence[str] = FEED_POSITION
    grace: timedelta = timedelta(0)
    keeps_idle_users: bool = False

    @property
    def table(self) -> VersionedTable | KeyedTable:
        """The state table of per-user spend."""
        schema = f"user_id string, {self.clock} timestamp, spend {TOTAL_TYPE}, payments bigint"
        if self.keeps_idle_users:
            return KeyedTable(self.path, schema, ["user_id"])
        return VersionedTable(self.path, schema)

    def advance(
        self, transactions: DataFrame, batch_id: int, now: Column | None = None
    ) -> tuple[DataFrame, Callable[[], None]]:
        """Return the batch's scorable transactions with window totals, and a callback that saves the state.

        Spend that cannot fall in any later window is evicted, so idle users expire. Pass `now` if timestamps are
        reliable. Otherwise state expires by each user's own timestamps, and by stream time only when both the
        previous state and the current batch agree, so one bad timestamp cannot evict other users' state.
        """
        combined_df, state = self.open(transactions, batch_id)
        spend_df = self.per_instant(combined_df)
        ttl = self.window + self.grace
        if now is not None:
            return self.totals(combined_df), lambda: state.hand_on(
                spend_df, keep=is_recent(self.clock, ttl, now)
            )
        # Detect hot keys once and reuse the result for both the totals and the state update.
        groups = OrderedGroups.of(combined_df, ["user_id"], [self.clock])

        def save_state() -> None:
            with_latest_df = with_running_aggregates(
                spend_df,
                groups.keys,
                groups.order,
                groups,
                newest=group_aggregate(F.max, self.clock),
            )
            recent_df = with_latest_df.filter(
                is_recent(self.clock, ttl, F.least("newest", F.current_timestamp()))
            )
            state_time = (
                self.table.read(combined_df.sparkSession, before=batch_id)
                .agg(F.max(self.clock))
                .scalar()
            )
            batch_time = estimate_stream_time(transactions, self.clock)
            is_unexpired = is_recent(self.clock, ttl, state_time) | is_recent(
                self.clock, ttl, batch_time
            )
            state.hand_on(recent_df.drop("newest"), keep=is_unexpired)

        return self.totals(combined_df, light=not groups.is_cut), save_state

    def open(
        self, transactions: DataFrame, batch_id: int
    ) -> tuple[DataFrame, Handover]:
        """Load state and union it with the batch's scorable transactions, which are flagged `is_new`."""
        spend_columns = {
            "spend": F.col("amount"),
            "payments": F.lit(1),
            "is_new": F.lit(True),
        }
        new_df = filter_scorable(transactions).withColumns(spend_columns)
        if self.keeps_idle_users:
            state = Handover.of_keys(new_df, batch_id, self.table)
        else:
            state = Handover.to(new_df, batch_id, self.table, ["user_id"])
        return state.with_state(new_df), state

    def totals(self, df: DataFrame, light: bool = False) -> DataFrame:
        """Return the new rows from the output of `open`, with `window_total` and `window_count` added.

        Set `light` if every user's rows fit in a single task.
        """
        timeline = Timeline.of(
            df,
            ["user_id"],
            F.unix_micros(self.clock),
            self.ties,
            self.window,
            light=light,
        ).add(
            window_total=trailing_total(F.col("spend"), self.window),
            window_count=trailing_count(self.window, F.col("payments")),
        )
        return timeline.rows().filter("is_new").drop("spend", "payments", "is_new")

    def per_instant(self, df: DataFrame) -> DataFrame:
        """Aggregate the output of `open` by user and timestamp to match the state schema."""
        aggregations = sum_amounts("spend").alias("spend"), F.sum("payments").alias(
            "payments"
        )
        return df.groupBy("user_id", self.clock).agg(*aggregations)


@dataclass(frozen=True)
class EventTimeScorer(StreamJob):
    """Maintains trailing totals by client event time, counting late rows at their user's latest timestamp.

    No rows are buffered or dropped. The trade-off is that a user's latest timestamp never expires, and a
    far-future timestamp keeps the window open. State stays bounded even then, because all subsequent rows
    are counted at that same timestamp.
    """

    limits: RuleLimits = DEFAULT_LIMITS

    @property
    def output(self) -> AppendTable:
        """Table with one row of totals per scorable transaction."""
        return AppendTable(f"{self.folder}/totals")

    @property
    def windows(self) -> TrailingWindowState:
        """State holding each user's latest window."""
        tiebreakers = ["arrived_at", "seq"]
        return TrailingWindowState(
            f"{self.folder}/windows",
            self.limits.window,
            "counted_at",
            tiebreakers,
            keeps_idle_users=True,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(*RULE_INPUTS, "event_time")

    def process(self, transactions: DataFrame, batch_id: int) -> None:
        # Cache so that state lookup, hot key detection and scoring do not each rescan the source and the state.
        with cached(filter_scorable(transactions)) as batch_df:
            combined_df, state = self.windows.open(batch_df, batch_id)
            with cached(state.active):
                self._score(combined_df, state, batch_id)

    def _score(self, df: DataFrame, state: Handover, batch_id: int) -> None:
        window_state = self.windows
        conditions = rule_conditions(self.limits)
        record_time = F.coalesce("counted_at", "event_time", "arrived_at")
        # Spark does not push column pruning below a cache, so drop columns that are no longer needed.
        df = df.withColumn("own_time", record_time).drop(
            "counted_at", "event_time", "amount"
        )
        # State rows have a null arrival time, so they sort first, by their own timestamps, which stay unchanged.
        by_arrival = OrderedGroups.of(df, ["user_id"], [*window_state.ties, "own_time"])
        adjusted_df = by_arrival.add(
            df,
            counted_at=running_max("own_time"),
            newest=group_aggregate(F.max, "own_time"),
        )
        is_in_window = F.unix_micros("newest") - F.unix_micros(
            "counted_at"
        ) < to_micros(window_state.window)
        with cached(adjusted_df):
            totals_df = window_state.totals(
                adjusted_df, light=not by_arrival.is_cut
            ).select(
                "seq",
                "user_id",
                "counted_at",
                (F.col("counted_at") > F.col("own_time")).alias("is_late"),
                "window_total",
                "window_count",
                conditions[CRITICAL].alias("is_critical"),
                conditions[MEDIUM].alias("is_medium"),
            )
            # The first write populates the cache. Concurrent writes could each sort the batch separately.
            self.output.append(totals_df, batch_id)
            state.hand_on(window_state.per_instant(adjusted_df.filter(is_in_window)))


@dataclass(frozen=True)
class RetryDeduplicator(StreamJob):
    """Drops transactions last seen less than `memory` ago. Each retry refreshes this TTL.

    Spark's built-in streaming deduplication would not refresh it, and would expire keys by batch, not timestamp.
    """

    memory: timedelta = HOUR

    @property
    def output(self) -> AppendTable:
        """Table of deduplicated transactions."""
        return AppendTable(f"{self.folder}/kept")

    @property
    def remembered(self) -> VersionedTable:
        """State table with the latest arrival time of each transaction seen within `memory`."""
        schema = (
            f"txn_id string, user_id string, amount {AMOUNT_TYPE}, arrived_at timestamp"
        )
        return VersionedTable(f"{self.folder}/remembered", schema)

    def process(self, transactions: DataFrame, batch_id: int) -> None:
        state = Handover.to(transactions, batch_id, self.remembered, RETRY_KEY)
        df = state.with_state(transactions)
        gap_micros = F.unix_micros("arrived_at") - F.unix_micros("previous_attempt_at")
        should_emit = F.isnotnull("seq") & (
            gap_micros.isNull() | (gap_micros >= to_micros(self.memory))
        )
        is_unexpired = is_recent(
            "arrived_at", self.memory, estimate_stream_time(transactions, "arrived_at")
        )
        last_seen_df = (
            df.filter(is_unexpired)
            .groupBy(*RETRY_KEY)
            .agg(F.max("arrived_at").alias("arrived_at"))
        )
        run_concurrently(
            transactions.sparkSession,
            lambda: self.output.append(
                with_previous_attempt(df).filter(should_emit).select(*df.columns),
                batch_id,
            ),
            lambda: state.hand_on(last_seen_df, keep=is_unexpired),
        )
