"""Kafka-backed and file-backed message topics. Both expose the columns of `MESSAGE_SCHEMA`."""

import re
import time
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol
from urllib.parse import parse_qsl, urlsplit
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from paywarden.schemas import MESSAGE_POSITION, MESSAGE_SCHEMA
from paywarden.session import available_cores, get_current_stream_id
from paywarden.sources import files
from paywarden.sources.scratch import materialize
from paywarden.sources.sizes import STORED_ROW_BYTES, get_batch_rows, input_bytes
from paywarden.sources.tables import stream_files

# Wait for all in-sync replicas, retry failed sends, and enable idempotence so retries create no duplicates.
RELIABLE_PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "3",
    "kafka.enable.idempotence": "true",
}
DELIVERY_ORDER = ("file_modification_time", "file_path", "row_index")

_ARRIVAL_ORDER = ("arrived_at", *MESSAGE_POSITION)


class Topic(Protocol):
    """A message log that any number of consumers can read independently."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages from the earliest to the latest."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream size-limited micro-batches, starting from the consumer's checkpoint or the earliest message."""

    def publish(self, messages: DataFrame, batch_id: int) -> None:
        """Publish a batch of messages in arrival order per key, blocking until they are durable."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files, with one publisher at a time. Publishing is exactly-once.

    Batches are deduplicated by batch ID and stream ID, or by batch ID and content hash outside a stream. A replayed
    batch is therefore written once, while a job with a new checkpoint appends. Messages are written in arrival
    order, and file modification times increase within and across batches so that consumers read in that order.

    Each message retains the partition, offset and arrival time of its source record, so it is traceable
    and reprocessing old data reproduces the original scores.
    """

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        return (
            spark.read.schema(MESSAGE_SCHEMA)
            .option("recursiveFileLookup", "true")
            .parquet(self.path)
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        if not files.exists(spark, self.path):
            files.make_dir(spark, self.path)
        return stream_files(spark, self.path, MESSAGE_SCHEMA)

    def read_in_order(self, spark: SparkSession) -> DataFrame:
        """Read all messages with the DELIVERY_ORDER columns, which give each message's position in the topic."""
        return self.read(spark).select(
            "*", *[f"_metadata.{name}" for name in DELIVERY_ORDER]
        )

    def publish(self, messages: DataFrame, batch_id: int) -> None:
        spark = messages.sparkSession
        published = [
            batch_dir.split("_")[-3:]
            for batch_dir in files.glob_paths(spark, f"{self.path}/batch_*_*_*")
        ]
        committed_keys = {
            (source_id, int(batch_number)) for _, source_id, batch_number in published
        }
        publisher_id = get_current_stream_id(spark)
        if (publisher_id, batch_id) in committed_keys:
            return
        staging_dir = f"{self.path}/_pending-{uuid4().hex}"
        cleanup = files.make_temp_dir(spark, staging_dir)
        _write_sorted(messages, staging_dir)
        part_files = sorted(
            files.glob_paths(spark, f"{staging_dir}/part-*"), key=_parse_part_number
        )
        publisher_id = publisher_id or _content_hash(
            spark.read.schema(MESSAGE_SCHEMA).parquet(*part_files)
        )
        if (publisher_id, batch_id) not in committed_keys:
            base_ms = max(
                [
                    time.time_ns() // 1_000_000,
                    *[int(last_ms) for last_ms, _, _ in published],
                ]
            )
            for i, file in enumerate(part_files, 1):
                files.set_modification_time(spark, file, base_ms + i)
            files.move(
                spark,
                staging_dir,
                f"{self.path}/batch_{base_ms + len(part_files)}_{publisher_id}_{batch_id}",
            )
        cleanup()


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    Publishing is at-least-once: a replayed batch resends the same IDs, so consumers can deduplicate.
    `options` are passed through to the connector, for example security settings or `maxOffsetsPerTrigger`.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def reader_options(self) -> dict[str, str]:
        """Return the connector options for reading."""
        subscription = {"subscribe": self.name, "startingOffsets": "earliest"}
        return {"kafka.bootstrap.servers": self.servers, **subscription, **self.options}

    def writer_options(self) -> dict[str, str]:
        """Return the connector options for publishing."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **RELIABLE_PRODUCER_OPTIONS,
            **self.options,
        }

    def read(self, spark: SparkSession) -> DataFrame:
        return self._load(spark, spark.read)

    def stream(self, spark: SparkSession) -> DataFrame:
        return self._load(
            spark,
            spark.readStream.option("maxOffsetsPerTrigger", get_batch_rows(spark)),
        )

    def publish(self, messages: DataFrame, batch_id: int) -> None:
        to_kafka_records(messages).write.format("kafka").options(
            **self.writer_options()
        ).save()

    def _load(
        self, spark: SparkSession, reader: DataFrameReader | DataStreamReader
    ) -> DataFrame:
        # Topics have few partitions and a hot user can skew one, so split them into offset ranges to use all cores.
        options = {
            "minPartitions": str(available_cores(spark)),
            **self.reader_options(),
        }
        return from_kafka_records(reader.format("kafka").options(**options).load())


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema."""
    return records.select(
        F.col("partition").cast("bigint").alias("topic_partition"),
        F.col("offset").alias("topic_offset"),
        F.col("timestamp").alias("arrived_at"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("payload"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records, partitioned by key and sorted by arrival. Null keys are spread across tasks.

    Kafka preserves order only per producer, so a hot key cannot be split. The batch size limits the skew.
    """
    partition_key = F.coalesce("msg_key", F.concat_ws("-", *MESSAGE_POSITION))
    sorted_df = messages.repartition(partition_key).sortWithinPartitions(
        *_ARRIVAL_ORDER
    )
    return sorted_df.select(
        F.col("msg_key").alias("key"), F.col("payload").alias("value")
    )


def open_topic(uri: str) -> Topic:
    """Return a `KafkaTopic` for `kafka://host:port/name?option=value`, or a `FolderTopic` for any other path."""
    parts = urlsplit(uri)
    if parts.scheme != "kafka":
        return FolderTopic(uri)
    name = parts.path.strip("/")
    if not parts.netloc or not name:
        raise ValueError(f"expected kafka://host:port/topic, not {uri}")
    return KafkaTopic(parts.netloc, name, dict(parse_qsl(parts.query)))


def _write_sorted(messages: DataFrame, output_dir: str) -> None:
    """Write messages in arrival order, limiting each file to the per-core batch size.

    A global sort scans its input twice, so inputs larger than one output file are materialized first.
    """
    spark = messages.sparkSession
    rows_per_file = -(-get_batch_rows(spark) // available_cores(spark))
    if input_bytes(messages) <= rows_per_file * STORED_ROW_BYTES:
        sorted_df = messages.repartition(1).sortWithinPartitions(*_ARRIVAL_ORDER)
    else:
        sorted_df = materialize(messages).orderBy(*_ARRIVAL_ORDER)
    sorted_df.write.mode("append").option("maxRecordsPerFile", rows_per_file).parquet(
        output_dir
    )


def _content_hash(messages: DataFrame) -> str:
    hashes = F.xxhash64(*MESSAGE_POSITION, "msg_key", "payload").cast("decimal(38)")
    return str(messages.agg(F.zeroifnull(F.sum(hashes))).first()[0])


def _parse_part_number(path: str) -> tuple[int, ...]:
    """Parse the task's partition index and the per-task file counter from a part file path."""
    return tuple(map(int, re.search(r"/part-(\d+)-[^/]*c(\d+)\.[^/]*$", path).groups()))
