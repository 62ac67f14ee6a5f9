"""Streaming job that scores transaction messages and publishes alerts."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paywarden.limits import DEFAULT_LIMITS, RuleLimits
from paywarden.operators.codec import (
    filter_accepted,
    decode_transactions,
    encode_alerts,
    filter_rejected,
    drop_accepted_payloads,
)
from paywarden.operators.ordered import OrderedGroups, running_max
from paywarden.operators.rules import build_alerts
from paywarden.schemas import MESSAGE_POSITION, TRANSACTION_COLUMNS
from paywarden.session import run_concurrently
from paywarden.sources.batches import AppendTable, VersionedTable
from paywarden.sources.cache import cached
from paywarden.sources.topics import Topic
from paywarden.streaming.handover import is_recent
from paywarden.streaming.runner import StreamJob
from paywarden.streaming.trailing import TrailingWindowState


@dataclass(frozen=True)
class Detector(StreamJob):
    """Applies the detection rules to a stream and publishes to `alerts`.

    Progress and window state are saved with every micro-batch. With `keep_raw`, each decoded transaction
    is also written to a table in the same micro-batch as the alerts.

    Windows use the record timestamp by default. With `wall_clock` they use processing time: each transaction is
    timestamped when a task reads it, regardless of batch duration, and idle users' state expires even without
    new input. A backlog then looks like a burst, so use this mode only when the consumer is not lagging.
    """

    alerts: Topic
    limits: RuleLimits = DEFAULT_LIMITS
    grace: timedelta = timedelta(0)
    keep_raw: bool = False
    wall_clock: bool = False

    @property
    def quarantine(self) -> AppendTable:
        """The messages that could not be scored, with their rejection reasons."""
        return AppendTable(f"{self.folder}/quarantine")

    @property
    def raw(self) -> AppendTable:
        """Every message's partition, offset, arrival time and transaction fields."""
        return AppendTable(f"{self.folder}/raw")

    @property
    def windows(self) -> TrailingWindowState:
        """The trailing-window spending state used to score later transactions."""
        tiebreakers = ["arrived_at", *MESSAGE_POSITION]
        return TrailingWindowState(
            f"{self.folder}/windows",
            self.limits.window,
            "counted_at",
            tiebreakers,
            self.grace,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        if not self.wall_clock:
            return stream
        # The heartbeat adds no rows but advances its offset on every trigger, so batches run even with idle input.
        heartbeat = (
            stream.sparkSession.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )
        return stream.unionByName(
            heartbeat.filter(F.lit(False)).select(), allowMissingColumns=True
        )

    def process(self, messages: DataFrame, batch_id: int) -> None:
        if not self.wall_clock:
            self._score(
                messages.withColumn("counted_at", F.col("arrived_at")), batch_id
            )
        elif (
            timestamped := self._stamped(messages, batch_id)
        ).isEmpty() and batch_id > 0:
            state_table = self.windows.table
            unexpired = is_recent(
                "counted_at", self.limits.window + self.grace, F.current_timestamp()
            )
            state_table.write(
                state_table.read(messages.sparkSession, before=batch_id).filter(
                    unexpired
                ),
                batch_id,
            )
        else:
            self._score(
                timestamped, batch_id, now=timestamped.agg(F.max("counted_at")).scalar()
            )

    def _stamped(self, messages: DataFrame, batch_id: int) -> DataFrame:
        """Add each message's processing time and persist the result, so a replayed batch gets the same timestamps."""
        now_ms = F.java_method(
            F.lit("java.lang.System"), F.lit("currentTimeMillis")
        ).cast("bigint")
        timestamped = messages.withColumn("counted_at", F.timestamp_millis(now_ms))
        table = VersionedTable(f"{self.folder}/stamped", timestamped.schema.toDDL())
        table.write(timestamped, batch_id)
        return table.read(messages.sparkSession)

    def _in_turn(self, transactions: DataFrame) -> DataFrame:
        """Make each user's processing times non-decreasing in arrival order, as parallel tasks read out of order."""
        if not self.wall_clock:
            return transactions
        df = transactions.withColumnRenamed("counted_at", "read_at")
        return OrderedGroups.of(df, ["user_id"], self.windows.ties).add(
            df, counted_at=running_max("read_at")
        )

    def _score(
        self, messages: DataFrame, batch_id: int, now: Column | None = None
    ) -> None:
        with cached(
            drop_accepted_payloads(decode_transactions(messages.drop("msg_key")))
        ) as decoded:
            # This write populates the cache. Concurrent writes on a cold cache would each decode the messages.
            self.quarantine.append(filter_rejected(decoded), batch_id)
            totals, save_windows = self.windows.advance(
                self._in_turn(filter_accepted(decoded)), batch_id, now
            )
            alerts = build_alerts(totals, self.limits, MESSAGE_POSITION)
            writes = [
                lambda: self.alerts.publish(encode_alerts(alerts), batch_id),
                save_windows,
            ]
            if self.keep_raw:
                raw_df = decoded.select(
                    *MESSAGE_POSITION, "arrived_at", *TRANSACTION_COLUMNS
                )
                writes.append(lambda: self.raw.append(raw_df, batch_id))
            run_concurrently(messages.sparkSession, *writes)
