"""Batch decoding and scoring of stored transactions."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paywarden.functions.money import to_decimal_amount
from paywarden.functions.times import parse_instant
from paywarden.limits import DEFAULT_LIMITS, RuleLimits
from paywarden.operators.codec import decode_transactions, drop_accepted_payloads
from paywarden.operators.days import filter_by_arrival_dates, filter_date_range
from paywarden.operators.rules import (
    alert_total,
    explode_rule_hits,
    rule_conditions,
    score,
    filter_unscorable,
    with_window_totals,
)
from paywarden.schemas import ALERT_SCHEMA
from paywarden.session import run_concurrently
from paywarden.sources.dated import DatePartitionedTable


def decode_and_route_messages(messages: DataFrame, path: str) -> DataFrame:
    """Decode messages in one pass into `path/status=accepted` and the quarantine partition `path/status=rejected`.

    Only rejected messages keep their payload. Return both partitions, read back from storage.
    """
    status = F.when(F.isnull("reject_reason"), "accepted").otherwise("rejected")
    decoded = drop_accepted_payloads(decode_transactions(messages)).withColumn(
        "status", status
    )
    decoded.write.partitionBy("status").parquet(path)
    return messages.sparkSession.read.schema(decoded.schema).parquet(path)


def score_table(
    transactions: DataFrame,
    alerts_path: str,
    quarantine_path: str,
    limits: RuleLimits = DEFAULT_LIMITS,
) -> None:
    """Score a full table, writing alerts and unscorable rows to two new directories."""
    run_concurrently(
        transactions.sparkSession,
        lambda: score(transactions, limits).write.parquet(alerts_path),
        lambda: filter_unscorable(transactions).write.parquet(quarantine_path),
    )


def rescore_history(
    archive: DataFrame, quarantine_path: str, limits: RuleLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return the rule hits in a Parquet-backed `archive`, using event time if parseable, otherwise processing time."""
    normalized = archive.withColumns(
        {"archived_amount": F.col("amount"), "amount": to_decimal_amount("amount")}
    )
    quarantined = (
        filter_unscorable(normalized)
        .withColumn("amount", F.col("archived_amount"))
        .drop("archived_amount")
    )
    quarantined.write.parquet(quarantine_path)
    transactions = normalized.select(
        "txn_id",
        "user_id",
        "amount",
        F.coalesce(parse_instant(F.col("event_time_text")), "processing_time").alias(
            "counted_at"
        ),
        # The archive has no unique key. Break ties by file path and row index so large runs of duplicates can be split.
        F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("copy"),
    )
    totals = with_window_totals(
        transactions, limits.window, "counted_at", ties=["txn_id", "amount", "copy"]
    )
    return explode_rule_hits(totals, rule_conditions(limits)).select(
        "txn_id",
        "user_id",
        "counted_at",
        F.col("amount").alias("txn_amount"),
        "severity",
        alert_total().alias("window_total"),
    )


def daily_alert_table(spark: SparkSession, path: str) -> DatePartitionedTable:
    """Return the output table for `score_new_days`: alerts partitioned by transaction arrival date."""
    schema = f"seq bigint, arrived_at timestamp, {ALERT_SCHEMA}, arrival_date date"
    return DatePartitionedTable(spark, path, schema, "arrival_date")


def score_new_days(
    transactions: DataFrame,
    days: Sequence[date],
    table: DatePartitionedTable,
    limits: RuleLimits = DEFAULT_LIMITS,
) -> None:
    """Incrementally score the complete `days`, skipping those finished by a previous run.

    Reads only the remaining days, plus a lookback of one window length for windows that span midnight.
    """
    days = sorted(set(days) - table.finished_days())
    if not days:
        return
    alerts = filter_by_arrival_dates(
        score(filter_date_range(transactions, days, lead_in=limits.window), limits),
        days,
    )
    table.rewrite_days(table.evenly_sized(alerts), days, finishes=days)
