"""Replay stored records to a streaming job in arrival order.

A file stream does not read files in record arrival order, so a table cannot be streamed directly to a stateful
job. A replay splits it into consecutive time intervals and delivers them one at a time, with rows unchanged.
"""

import math
from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paywarden.functions.times import EPOCH, MICROSECOND, to_micros
from paywarden.session import run_concurrently
from paywarden.sources import files
from paywarden.sources.scratch import scratch_scope, create_scratch_dir
from paywarden.sources.sizes import (
    get_batch_rows,
    limit_partitions,
    repartition_small_input,
)
from paywarden.sources.tables import stream_files
from paywarden.streaming.runner import await_queries

REPLAY_SEGMENTS_SETTING = "spark.paywarden.replayStretches"
MIN_REPLAY_SEGMENTS = 2


class ReplayInterval(NamedTuple):
    """A delivered interval. Every row that arrived before `end` is now available in its feed."""

    number: int
    end: datetime
    is_last: bool


@dataclass(frozen=True)
class Feed:
    """A source table with an `arrived_at` column and the staging directory used to replay it."""

    rows: DataFrame
    folder: str

    @classmethod
    def of(cls, df: DataFrame) -> "Feed":
        """Create a feed for `df` with no rows delivered yet."""
        feed = cls(df, create_scratch_dir(df.sparkSession, "feed"))
        files.make_dir(df.sparkSession, f"{feed.folder}/delivered")
        return feed

    def stream(
        self, only: ReplayInterval | None = None, any_order: bool = False
    ) -> DataFrame:
        """Return the delivered rows as a stream, restricted to the interval `only` if given.

        Files within an interval are unordered, so each batch reads whole intervals unless `any_order` is set.
        """
        path = (
            f"{self.folder}/delivered/{only.number}"
            if only
            else f"{self.folder}/delivered"
        )
        return stream_files(
            self.rows.sparkSession, path, self.rows.schema, bounded=any_order
        )

    def split(self, interval_index: Column) -> None:
        """Stage the rows for delivery, partitioned by `interval_index`."""
        indexed_df = limit_partitions(repartition_small_input(self.rows)).withColumn(
            "stretch", interval_index
        )
        indexed_df.write.partitionBy("stretch").parquet(f"{self.folder}/waiting")

    def deliver(self, interval_index: int) -> None:
        """Move an interval's partition, if it exists, into the stream's source directory."""
        staged_path = f"{self.folder}/waiting/stretch={interval_index}"
        if files.exists(self.rows.sparkSession, staged_path):
            files.move(
                self.rows.sparkSession,
                staged_path,
                f"{self.folder}/delivered/{interval_index}",
            )


def deliver_in_intervals(
    feeds: Sequence[Feed],
    fewest: int = MIN_REPLAY_SEGMENTS,
    stops: Collection[datetime] = (),
) -> Iterator[ReplayInterval]:
    """Deliver consecutive time intervals to all `feeds`, yielding after each.

    Boundaries are arrival-time quantiles, so each interval holds about one micro-batch of rows regardless of
    the time distribution. `stops` adds extra boundaries. Rows with the same arrival time stay together. The
    tables are partitioned in one pass, and each interval is delivered atomically by a rename.
    """
    spark = feeds[0].rows.sparkSession
    arrival_micros = F.unix_micros("arrived_at")
    arrivals_df = reduce(
        DataFrame.union,
        [feed.rows.select(arrival_micros.alias("clock")) for feed in feeds],
    )
    row_count, max_micros = arrivals_df.agg(F.count("*"), F.max("clock")).first()
    if row_count == 0:
        for feed in feeds:
            feed.rows.write.parquet(f"{feed.folder}/delivered/0")
        yield ReplayInterval(0, EPOCH, is_last=True)
        return
    num_intervals = max(
        fewest,
        math.ceil(row_count / get_batch_rows(spark)),
        int(spark.conf.get(REPLAY_SEGMENTS_SETTING, "1")),
    )
    bounds = sorted(
        {
            *_compute_quantile_boundaries(arrivals_df, num_intervals),
            *(to_micros(stop - EPOCH) for stop in stops),
        }
    )
    run_concurrently(
        spark,
        *[
            partial(
                feed.split,
                _count_boundaries_reached(arrival_micros, bounds, 0, len(bounds)),
            )
            for feed in feeds
        ],
    )
    for index, end_micros in enumerate([*bounds, max_micros + 1]):
        for feed in feeds:
            feed.deliver(index)
        yield ReplayInterval(
            index, EPOCH + end_micros * MICROSECOND, index == len(bounds)
        )


def replay(
    start_job: Callable[..., StreamingQuery | Sequence[StreamingQuery]],
    *tables: DataFrame,
    fewest: int = MIN_REPLAY_SEGMENTS,
) -> None:
    """Run a job over `tables` in at least `fewest` intervals, restarting it from its checkpoint for each.

    `start_job` receives one stream per table and must start queries that stop once they have caught up.
    """
    with scratch_scope():
        feeds = [Feed.of(table) for table in tables]
        for _ in deliver_in_intervals(feeds, fewest):
            queries = start_job(*[feed.stream() for feed in feeds])
            await_queries(*(queries if isinstance(queries, Sequence) else [queries]))


def _compute_quantile_boundaries(
    arrivals_df: DataFrame, num_intervals: int
) -> list[int]:
    if num_intervals == 1:
        return []
    probabilities = [i / num_intervals for i in range(1, num_intervals)]
    return (
        limit_partitions(arrivals_df)
        .agg(F.percentile_approx("clock", probabilities, 50 * num_intervals))
        .first()[0]
    )


def _count_boundaries_reached(
    micros: Column, bounds: Sequence[int], low: int, high: int
) -> Column:
    """Count the sorted `bounds` at or before `micros`, using binary search between `low` and `high`."""
    if low == high:
        return F.lit(low)
    mid = (low + high) // 2
    left = _count_boundaries_reached(micros, bounds, low, mid)
    right = _count_boundaries_reached(micros, bounds, mid + 1, high)
    return F.when(micros < bounds[mid], left).otherwise(right)
