"""Plans that ingest, decode and publish messages, including the end-to-end path from submission to dashboard."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paywarden.jobs.scoring import decode_and_route_messages
from paywarden.operators import codec
from paywarden.operators.intake import requests_to_messages
from paywarden.operators.ordered import OrderedGroups, running_sum
from paywarden.reports.dashboard import count_alerts
from paywarden.schemas import (
    ALERT_COLUMNS,
    MESSAGE_POSITION,
    TRANSACTION_COLUMNS,
    TRANSACTION_FIELDS,
)
from paywarden.sources.dated import DatePartitionedTable
from paywarden.sources.scratch import materialize, new_scratch_path, scratch_scope
from paywarden.sources.tables import read_table, stream_table
from paywarden.sources.topics import DELIVERY_ORDER, FolderTopic, open_topic
from paywarden.streaming.intake import Intake
from paywarden.streaming.replay import Feed, deliver_in_intervals, replay
from paywarden.streaming.runner import await_queries
from paywarden.streaming.services import Services

BROKER_SETTING = "spark.paywarden.broker"


def intake_submissions(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Fill in defaults, publish the submitted transactions, and return each message joined to its receipt.

    Clients may omit the id, timestamp and currency, which downstream stages require. Returns one row per
    parseable request; malformed requests are written to a rejects directory.
    """
    out = out or new_scratch_path(spark, "intake")
    intake = Intake(out, FolderTopic(f"{out}/transactions"))
    await_queries(
        intake.start(
            requests_to_messages(stream_table(spark, data_dir, "txn_requests"))
        )
    )
    published = codec.decode(intake.topic.read(spark), TRANSACTION_FIELDS)
    return published.join(
        intake.receipts.read(spark), [*MESSAGE_POSITION, "txn_id"]
    ).select(
        F.col("topic_offset").alias("request_id"),
        "msg_key",
        "given_id",
        *TRANSACTION_COLUMNS,
        "receipt_status",
        "receipt_message",
    )


def publish_in_user_order(
    spark: SparkSession, data_dir: str, out: str | None = None, min_runs: int = 2
) -> DataFrame:
    """Publish to one topic in at least `min_runs` intake runs and number each user's messages.

    Each run uses a new checkpoint. `key_position` is a message's position in its user's delivery order. The
    window rules require this to match submission order, even after intake is redeployed.
    """
    out = out or new_scratch_path(spark, "intake-runs")
    topic = FolderTopic(f"{out}/transactions")
    with scratch_scope():
        feed = Feed.of(
            requests_to_messages(read_table(spark, data_dir, "txn_requests"))
        )
        for interval in deliver_in_intervals([feed], min_runs):
            await_queries(
                Intake(f"{out}/run-{interval.number}", topic).start(
                    feed.stream(only=interval)
                )
            )
    decoded = codec.decode(topic.read_in_order(spark), TRANSACTION_FIELDS)
    messages = materialize(
        decoded.select("topic_offset", "msg_key", "amount", *DELIVERY_ORDER)
    )
    keyed = messages.filter(F.isnotnull("msg_key"))
    numbered = OrderedGroups.of(keyed, ["msg_key"], DELIVERY_ORDER).add(
        keyed, key_position=running_sum(F.lit(1))
    )
    all_messages = numbered.unionByName(
        messages.filter(F.isnull("msg_key")), allowMissingColumns=True
    )
    return all_messages.select(
        F.col("topic_offset").alias("request_id"), "msg_key", "key_position", "amount"
    )


def decode_transactions(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Decode the transaction topic into a typed table and a quarantine, and return the rows of both.

    One bad producer must not stop detection, so every message produces a row, with a `reject_reason` if it is
    invalid.
    """
    out = out or new_scratch_path(spark, "decoding")
    decoded = decode_and_route_messages(
        read_table(spark, data_dir, "txn_messages"), f"{out}/messages"
    )
    return decoded.select(*MESSAGE_POSITION, *TRANSACTION_COLUMNS, "reject_reason")


def publish_transactions(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish typed transactions as messages keyed by user, then read them back and decode them.

    Reading the files in name order yields each user's messages in arrival order. A high-volume user's
    messages span several files.
    """
    topic = FolderTopic(out or new_scratch_path(spark, "transactions"))
    events = codec.with_message_position(
        read_table(spark, data_dir, "txn_events"), "seq"
    )
    topic.publish(codec.encode_transactions(events), 0)
    decoded = codec.decode(topic.read(spark), TRANSACTION_FIELDS)
    return decoded.select(
        F.col("topic_offset").alias("seq"), "msg_key", "payload", *TRANSACTION_COLUMNS
    )


def publish_alerts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish the stored alerts as unkeyed messages, then read them back and decode them.

    Downstream systems consume alerts this way. The round trip shows that the export is lossless.
    """
    topic = FolderTopic(out or new_scratch_path(spark, "alerts"))
    alerts = read_table(spark, data_dir, "stored_alerts").withColumn(
        "arrived_at", F.current_timestamp()
    )
    topic.publish(
        codec.encode_alerts(codec.with_message_position(alerts, "alert_seq")), 0
    )
    decoded = codec.decode_alerts(topic.read(spark))
    return decoded.select(
        F.col("topic_offset").alias("alert_seq"), "payload", *ALERT_COLUMNS
    )


def submit_to_dashboard(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Run the submissions through intake, detection and the alert store, and count each user's alerts.

    Each stage reads only the previous stage's output, so this serves as an end-to-end integration check.
    """
    out = out or new_scratch_path(spark, "services")
    services = Services(
        out, FolderTopic(f"{out}/transactions"), FolderTopic(f"{out}/alerts")
    )
    replay(
        services.intake.start,
        requests_to_messages(read_table(spark, data_dir, "txn_requests")),
        fewest=1,
    )
    await_queries(services.detector.start(services.transactions.stream(spark)))
    await_queries(services.collector.start(services.alerts.stream(spark)))
    return count_alerts(services.collector.store.read(spark), "user_id")


def broker_delivery(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Run all four services over two topics, and count the `records` that reached each `stage`.

    The topics use the broker configured in `spark.paywarden.broker`, such as `kafka://host:9092`, or
    directories if it is unset. The `transport` column reports which was used.
    """
    out = out or new_scratch_path(spark, "services")
    broker = spark.conf.get(BROKER_SETTING, None) or f"{out}/topics"
    services = Services(
        out, open_topic(f"{broker}/transactions"), open_topic(f"{broker}/alerts")
    )
    with scratch_scope():
        feed = Feed.of(
            requests_to_messages(read_table(spark, data_dir, "txn_requests"))
        )
        for _ in deliver_in_intervals([feed], fewest=1):
            services.catch_up(feed.stream())
    stages = {
        "submitted": read_table(spark, data_dir, "txn_requests"),
        "refused": services.intake.rejects.read(spark),
        "acknowledged": services.intake.receipts.read(spark),
        "published": services.transactions.read(spark),
        "archived": DatePartitionedTable(spark, services.archive_path).read(),
        "quarantined": services.detector.quarantine.read(spark),
        "alerts_published": services.alerts.read(spark),
        "alerts_stored": services.collector.store.read(spark),
    }
    counts = [
        df.agg(F.lit(stage).alias("stage"), F.count("*").alias("records"))
        for stage, df in stages.items()
    ]
    transport = "folder" if isinstance(services.transactions, FolderTopic) else "kafka"
    return reduce(DataFrame.union, counts).withColumn("transport", F.lit(transport))
