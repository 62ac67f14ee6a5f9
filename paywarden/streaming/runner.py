"""Utilities for running streaming queries.

Every job takes `every`, its trigger interval. If None, the job processes all available data and stops,
which suits scheduled runs and replays; the next run resumes from the checkpoint.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from datetime import timedelta
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from paywarden.functions.times import to_interval_string
from paywarden.session import available_cores, get_current_stream_id, session_settings
from paywarden.sources import files
from paywarden.sources.scratch import scratch_scope


@dataclass(frozen=True)
class StreamJob(ABC):
    """Base class for `foreachBatch` jobs that store their checkpoint, state and outputs under `folder`."""

    folder: str

    output_mode: ClassVar[str] = "append"

    @property
    def checkpoint(self) -> str:
        """The job's checkpoint location."""
        return f"{self.folder}/checkpoint"

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before `process`."""
        return stream

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int, /) -> None:
        """Write the outputs of one micro-batch. Implementations must be idempotent."""

    def start(
        self, stream: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start the job, or resume it from its checkpoint."""
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._run_batch)
        )
        return _start_query(stream.sparkSession, writer, self.checkpoint, every)

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id == 0:
            self._claim_folder(batch_df.sparkSession)
        with scratch_scope():
            self.process(batch_df, batch_id)

    def _claim_folder(self, spark: SparkSession) -> None:
        """Bind `folder` to this checkpoint. A new one restarts batch IDs at 0, which would be mistaken for retries."""
        marker_name = f"_stream-{get_current_stream_id(spark)}"
        if any(
            not path.endswith(marker_name)
            for path in files.glob_paths(spark, f"{self.folder}/_stream-*")
        ):
            raise RuntimeError(
                f"{self.folder} was written under another checkpoint; restore it or use a new folder"
            )
        files.touch(spark, f"{self.folder}/{marker_name}")


def start_parquet_sink(
    stream: DataFrame,
    path: str,
    every: timedelta | None = None,
    partition_by: str | None = None,
) -> StreamingQuery:
    """Append `stream` to a Parquet directory exactly once, checkpointing to its `_checkpoint` subdirectory."""
    writer = stream.writeStream.format("parquet").option("path", path)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    return _start_query(stream.sparkSession, writer, f"{path}/_checkpoint", every)


def materialize_batch(batch_df: DataFrame) -> None:
    """Evaluate a retried micro-batch whose output is already written. Spark commits its state only if it runs."""
    batch_df.write.format("noop").mode("overwrite").save()


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all `queries` to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    every: timedelta | None,
) -> StreamingQuery:
    trigger = (
        {"availableNow": True}
        if every is None
        else {"processingTime": to_interval_string(every)}
    )
    defaults = {
        # Merge a hot key's rows into sessions before the shuffle rather than after it.
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
        # Each state partition costs one commit per batch, and AQE cannot coalesce idle ones.
        "spark.sql.shuffle.partitions": str(available_cores(spark)),
    }
    settings = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    with session_settings(spark, settings):
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )
