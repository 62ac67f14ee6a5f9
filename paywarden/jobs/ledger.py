"""Transaction ledger with one current row per transaction id. Retries and corrections are upserted."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paywarden.functions.text import has_text
from paywarden.functions.times import utc_date
from paywarden.operators.days import filter_by_arrival_dates, filter_date_range
from paywarden.operators.skew import LookupTable
from paywarden.schemas import (
    EVENT_SCHEMA,
    TRANSACTION_COLUMNS,
    TRANSACTION_FIELDS,
    schema_ddl,
)
from paywarden.session import run_concurrently
from paywarden.sources import files
from paywarden.sources.dated import DatePartitionedTable
from paywarden.sources.sizes import input_bytes

_ENTRY_SCHEMA = (
    f"{schema_ddl(TRANSACTION_FIELDS)}, last_seq bigint, last_arrived_at timestamp,"
    " first_arrived_at timestamp, deliveries bigint, first_day date"
)
_REJECT_SCHEMA = f"{EVENT_SCHEMA}, arrival_date date"


@dataclass(frozen=True)
class Ledger:
    """A transaction ledger stored under `folder`.

    Entries are partitioned by first arrival date. A merge scans the ids in all partitions but rewrites
    only the affected partitions, which for retries are the most recent ones.
    """

    spark: SparkSession
    folder: str

    @property
    def entries(self) -> DatePartitionedTable:
        """Table containing the current row for each transaction id."""
        return DatePartitionedTable(
            self.spark, f"{self.folder}/entries", _ENTRY_SCHEMA, "first_day"
        )

    @property
    def rejects(self) -> DatePartitionedTable:
        """Table of records rejected for a blank transaction id."""
        return DatePartitionedTable(
            self.spark, f"{self.folder}/rejects", _REJECT_SCHEMA, "arrival_date"
        )

    def merge(self, transactions: DataFrame, days: Sequence[date]) -> None:
        """Upsert transactions that arrived on the complete `days`, in any order. Each day is merged only once."""
        days = sorted(set(days) - self.entries.finished_days())
        if not days:
            return
        batch = filter_by_arrival_dates(filter_date_range(transactions, days), days)
        staging_dir = f"{self.folder}/_pending-{uuid4().hex}"
        cleanup = files.make_temp_dir(self.spark, staging_dir)
        try:
            (inserts, updates), _ = run_concurrently(
                self.spark,
                lambda: self._split_by_known_id(
                    batch.filter(has_text("txn_id")), staging_dir
                ),
                lambda: self.rejects.overwrite_days(batch.filter(~has_text("txn_id"))),
            )
            self.entries.rewrite_days(
                self._updated(updates),
                updates.days(),
                finishes=days,
                added=inserts.data_files(),
            )
        finally:
            cleanup()

    def _split_by_known_id(
        self, transactions: DataFrame, staging_dir: str
    ) -> tuple[DatePartitionedTable, DatePartitionedTable]:
        """Stage one entry per incoming id under `staging_dir` and return the (inserts, updates) tables.

        Insert files can be added to the ledger as is. Updates use the partition date of the existing entry.
        """
        entries = self.entries
        # Deduplication leaves the incoming rows sorted by id, so a sort-merge join adds no shuffle or sort on that side.
        existing_ids = (
            entries.read()
            .select("txn_id", F.col("first_day").alias("stored_day"))
            .hint("merge")
        )
        joined = _deduplicate_entries(_to_ledger_entries(transactions)).join(
            existing_ids, "txn_id", "left"
        )
        partition_columns = {
            "is_known": F.isnotnull("stored_day"),
            "first_day": F.coalesce("stored_day", "first_day"),
        }
        staged = entries.evenly_sized(
            joined.withColumns(partition_columns).drop("stored_day")
        )
        staged.write.mode("append").partitionBy(*partition_columns).parquet(staging_dir)
        return replace(entries, path=f"{staging_dir}/is_known=false"), replace(
            entries, path=f"{staging_dir}/is_known=true"
        )

    def _updated(self, updates: DatePartitionedTable) -> DataFrame:
        """Return the entries of the affected partitions with `updates` applied."""
        changes = updates.read()
        updated = _apply_updates(self.entries.read(updates.days()), changes)
        # Small change sets are broadcast, which preserves the entries' input partitioning by day.
        is_broadcast = LookupTable(changes, input_bytes(changes)).is_small
        return updated if is_broadcast else self.entries.evenly_sized(updated)


def _to_ledger_entries(transactions: DataFrame) -> DataFrame:
    return transactions.select(
        *TRANSACTION_COLUMNS,
        F.col("seq").alias("last_seq"),
        F.col("arrived_at").alias("last_arrived_at"),
        F.col("arrived_at").alias("first_arrived_at"),
        F.lit(1).alias("deliveries"),
    )


def _deduplicate_entries(entries: DataFrame) -> DataFrame:
    deduplicated = entries.groupBy("txn_id").agg(
        F.max(_version_struct()).alias("latest"),
        F.min("first_arrived_at").alias("first_arrived_at"),
        F.sum("deliveries").alias("deliveries"),
    )
    return _to_storage_schema(deduplicated)


def _apply_updates(entries: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge each entry with its matching update, if any. `txn_id` must be unique on both sides."""
    new_versions = updates.select(
        "txn_id",
        _version_struct().alias("new_version"),
        F.col("first_arrived_at").alias("new_first_arrived_at"),
        F.col("deliveries").alias("new_deliveries"),
    )
    merged = entries.join(new_versions, "txn_id", "left").select(
        "txn_id",
        F.greatest(_version_struct(), "new_version").alias("latest"),
        F.least("first_arrived_at", "new_first_arrived_at").alias("first_arrived_at"),
        (F.col("deliveries") + F.zeroifnull("new_deliveries")).alias("deliveries"),
    )
    return _to_storage_schema(merged)


def _version_struct() -> Column:
    """Pack an entry's fields into a struct that sorts by arrival time, then sequence number."""
    return F.struct(
        "last_arrived_at",
        "last_seq",
        *[column for column in TRANSACTION_COLUMNS if column != "txn_id"],
    )


def _to_storage_schema(entries: DataFrame) -> DataFrame:
    first_day = utc_date("first_arrived_at").alias("first_day")
    return entries.select(
        "txn_id", "latest.*", "first_arrived_at", "deliveries", first_day
    )
