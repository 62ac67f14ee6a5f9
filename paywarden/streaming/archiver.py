"""Streaming job that writes every transaction message, including malformed ones, to the date-partitioned archive."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paywarden.jobs.archive import build_archive_rows
from paywarden.sources.dated import DatePartitionedTable
from paywarden.streaming.runner import StreamJob

COMMIT_INTERVAL = timedelta(seconds=30)


@dataclass(frozen=True)
class Archiver(StreamJob):
    """Appends messages to the archive in `folder` exactly once.

    Rows are timestamped with the processing time, or with the arrival time if `by_arrival` is set.
    The archive uses plain date partitions with no file sink log, so it can be compacted and repaired in place.
    """

    by_arrival: bool = False

    @property
    def checkpoint(self) -> str:
        return f"{self.folder}/_checkpoint"

    def prepare(self, stream: DataFrame) -> DataFrame:
        return build_archive_rows(
            stream, F.col("arrived_at") if self.by_arrival else F.current_timestamp()
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        DatePartitionedTable(batch_df.sparkSession, self.folder).append_batch(
            batch_df, batch_id
        )


def start_archiver(
    messages: DataFrame,
    path: str,
    every: timedelta | None = COMMIT_INTERVAL,
    by_arrival: bool = False,
) -> StreamingQuery:
    """Start or resume an `Archiver` on the archive at `path`. The query requires no shuffle."""
    return Archiver(path, by_arrival).start(messages, every)
