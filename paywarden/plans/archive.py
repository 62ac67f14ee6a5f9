"""Plans that write, maintain and summarise the archive and the ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paywarden.functions.times import DAY
from paywarden.jobs.archive import TARGET_FILE_BYTES, backfill, compact, write_snapshot
from paywarden.jobs.ledger import Ledger
from paywarden.operators.days import list_arrival_days, split_days_into_groups
from paywarden.reports import history
from paywarden.sources.dated import DatePartitionedTable
from paywarden.sources.scratch import materialize, new_scratch_path
from paywarden.sources.tables import read_table, stream_table
from paywarden.streaming.archiver import start_archiver
from paywarden.streaming.runner import await_queries


def archive_stream(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Stream the transaction topic into an archive partitioned by processing date.

    Topic retention is limited. The archive keeps one row per message, even if malformed, for training and audits.
    """
    archive = DatePartitionedTable(spark, out or new_scratch_path(spark, "archive"))
    await_queries(
        start_archiver(
            stream_table(spark, data_dir, "txn_messages"), archive.path, every=None
        )
    )
    return archive.read()


def archive_snapshot(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the whole transaction topic as an unpartitioned snapshot.

    This is a quick way to get a table for analysis or training when no archiver is running.
    """
    out = out or new_scratch_path(spark, "snapshot")
    write_snapshot(read_table(spark, data_dir, "txn_messages"), out)
    return spark.read.parquet(out)


def archive_backfill(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Partition the history by date and backfill the partitions that the transaction topic still covers.

    This repairs the archive after an archiver outage or duplicate writes. The backfill is idempotent.
    """
    archive = _write_partitioned_archive(spark, data_dir, out)
    backfill(read_table(spark, data_dir, "txn_messages"), archive)
    return archive.read()


def archive_compaction(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    num_commits: int = 3,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Write the history in `num_commits` appends, compact it, and report row and file counts per partition.

    Frequent commits create thousands of small files a day, which adds file-open overhead to every later scan.
    """
    archive = DatePartitionedTable(spark, out or new_scratch_path(spark, "archive"))
    transactions = read_table(spark, data_dir, "txn_archive")
    for commit in range(num_commits):
        archive.append(
            transactions.filter(
                F.floor(F.hour("processing_time") * num_commits / 24) == commit
            )
        )
    files_before = materialize(
        archive.file_sizes().select(
            "date_partition", F.col("files").alias("files_before")
        )
    )
    compact(archive, target_bytes)
    files_after = archive.file_sizes().select(
        "date_partition", F.col("files").alias("files_after")
    )
    partition_stats = (
        archive.read()
        .groupBy("date_partition")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("txn_id").alias("id_count"),
            F.min("processing_time").alias("first_processed_at"),
            F.max("processing_time").alias("last_processed_at"),
        )
    )
    return partition_stats.join(files_before, "date_partition").join(
        files_after, "date_partition"
    )


def read_history_range(
    spark: SparkSession, data_dir: str, out: str | None = None, lookback_days: int = 7
) -> DataFrame:
    """Partition the history by date and summarise user activity, reading only its last `lookback_days` days."""
    archive = _write_partitioned_archive(spark, data_dir, out)
    partition_dates = archive.days()
    return history.summarize_user_activity(
        archive.read(
            [
                day
                for day in partition_dates
                if day > partition_dates[-1] - lookback_days * DAY
            ]
        )
    )


def daily_volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up archived payment volume per currency, with subtotals by day and by day and category."""
    return history.volume_rollup(read_table(spark, data_dir, "txn_archive"))


def ledger_upsert(
    spark: SparkSession, data_dir: str, out: str | None = None, num_batches: int = 3
) -> DataFrame:
    """Upsert the transactions into a ledger in `num_batches` batches of whole days.

    Accounting needs only the latest version of each payment, regardless of duplicate deliveries.
    """
    transactions = read_table(spark, data_dir, "txn_events")
    ledger = Ledger(spark, out or new_scratch_path(spark, "ledger"))
    for days in split_days_into_groups(list_arrival_days(transactions), num_batches):
        ledger.merge(transactions, days)
    return ledger.entries.read().drop("first_day")


def _write_partitioned_archive(
    spark: SparkSession, data_dir: str, out: str | None
) -> DatePartitionedTable:
    archive = DatePartitionedTable(spark, out or new_scratch_path(spark, "archive"))
    archive.overwrite_days(read_table(spark, data_dir, "txn_archive"))
    return archive
