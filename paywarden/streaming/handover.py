"""Table-backed state carried between micro-batches.

Keyed state in Python would route all of a hot key's rows through one task. Instead, each batch is unioned with
the state for its keys and runs the same operators as the batch jobs, so streaming and batch produce the same
results and handle skew the same way. Short-lived state is small and is fully rewritten by every batch.
Long-lived state is stored in a `KeyedTable`, where a batch reads and writes only its own keys.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paywarden.functions.times import to_micros
from paywarden.operators.skew import LookupTable
from paywarden.sources.batches import KeyedTable, VersionedTable
from paywarden.sources.sizes import input_bytes


@dataclass(frozen=True)
class Handover:
    """State at the start of a batch, split into the `active` rows it needs and the remaining `idle` rows."""

    table: VersionedTable | KeyedTable
    batch_id: int
    active: DataFrame
    idle: DataFrame

    @classmethod
    def to(
        cls,
        batch_df: DataFrame,
        batch_id: int,
        table: VersionedTable,
        keys: Sequence[str],
    ) -> "Handover":
        """Load state for `batch_df`. If the batch is small and the state larger, unmatched keys skip its shuffles."""
        state_df = table.read(batch_df.sparkSession, before=batch_id)
        key_hash = F.xxhash64(*keys).alias("_key")
        if input_bytes(state_df) > input_bytes(batch_df):
            batch_keys = LookupTable.of(batch_df.select(key_hash).distinct())
            if batch_keys.is_small:
                keyed_df = state_df.select("*", key_hash)
                active, idle = (
                    batch_keys.join_to(keyed_df, ["_key"], how).drop("_key")
                    for how in ("semi", "anti")
                )
                return cls(table, batch_id, active, idle)
        return cls(table, batch_id, state_df, state_df.limit(0))

    @classmethod
    def of_keys(
        cls, batch_df: DataFrame, batch_id: int, table: KeyedTable
    ) -> "Handover":
        """Load state for the keys in `batch_df`, leaving the rest of `table` untouched."""
        state_df = table.read(batch_df.sparkSession, before=batch_id, of=batch_df)
        return cls(table, batch_id, state_df, state_df.limit(0))

    def with_state(self, batch_df: DataFrame) -> DataFrame:
        """Union `batch_df` with the active state, filling missing columns with nulls."""
        return batch_df.unionByName(self.active, allowMissingColumns=True)

    def hand_on(self, updated_df: DataFrame, keep: Column | None = None) -> None:
        """Write the next state, replacing the active rows with `updated_df` and filtering by `keep` if given."""
        state_df = updated_df.unionByName(self.idle)
        self.table.write(
            state_df if keep is None else state_df.filter(keep), self.batch_id
        )


def estimate_stream_time(batch_df: DataFrame, clock: str) -> Column:
    """Conservatively estimate the current time of a stream ordered by `clock`. Null if `batch_df` is empty.

    Producers can set record timestamps, so this uses the batch median, which is robust to a few bad clocks,
    capped at the processing time.
    """
    median = F.percentile_approx(clock, 0.5, 100)
    return batch_df.agg(
        F.when(F.count(clock) > 0, F.least(median, F.current_timestamp()))
    ).scalar()


def is_recent(clock: str, ttl: timedelta, now: Column) -> Column:
    """Return whether a row's `clock` is less than `ttl` before `now`. Nothing expires if `now` is null."""
    return F.coalesce(
        F.unix_micros(clock) > F.unix_micros(now) - to_micros(ttl), F.lit(True)
    )
