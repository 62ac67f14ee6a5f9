"""Batch jobs for the archive: snapshots, backfills and compaction."""

import math
from collections.abc import Mapping
from datetime import date
from functools import partial, reduce
from itertools import batched
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paywarden.functions.times import start_of_day, utc_date
from paywarden.operators.codec import decode_for_archive
from paywarden.operators.days import filter_date_range
from paywarden.schemas import ARCHIVE_COLUMNS
from paywarden.session import session_settings
from paywarden.sources.dated import DatePartitionedTable

TARGET_FILE_BYTES = 256 * 1024 * 1024
DAYS_PER_COMMIT = 32
SPLITS_PER_FILE = 8


def build_archive_rows(messages: DataFrame, processed_at: Column) -> DataFrame:
    """Build one archive row per message, including malformed ones, with `processed_at` and its partition date."""
    metadata_columns = processed_at.alias("processing_time"), utc_date(
        processed_at
    ).alias("date_partition")
    return decode_for_archive(messages).select(*ARCHIVE_COLUMNS, *metadata_columns)


def write_snapshot(messages: DataFrame, path: str) -> None:
    """Overwrite the unpartitioned snapshot at `path` with one row per message, without processing metadata."""
    decode_for_archive(messages).select(*ARCHIVE_COLUMNS).write.mode(
        "overwrite"
    ).parquet(path)


def backfill(messages: DataFrame, archive: DatePartitionedTable) -> None:
    """Rebuild the partition for each arrival date in `messages`, leaving other partitions unchanged."""
    archive.overwrite_days(
        build_archive_rows(messages, processed_at=F.col("arrived_at"))
    )


def backfill_incomplete_days(
    archive: DatePartitionedTable, messages: DataFrame, before: date
) -> list[date]:
    """Rebuild partitions older than `before` with fewer rows than that day's `messages`, and return their dates.

    Intended for archives partitioned by arrival date, and for days the streaming job has finished. A day that has
    partly expired from the topic is skipped as long as the archive has at least as many rows for it.
    """
    archive.recover()
    arrival_date = utc_date("arrived_at")
    source_counts = _count_rows_by_day(
        messages.filter(F.col("arrived_at") < start_of_day(before)), arrival_date
    )
    archive_counts = _count_rows_by_day(archive.read(source_counts), archive.day_column)
    incomplete_days = sorted(
        day
        for day, row_count in source_counts.items()
        if archive_counts.get(day, 0) < row_count
    )
    for days in batched(incomplete_days, DAYS_PER_COMMIT):
        rows = build_archive_rows(
            filter_date_range(messages, days).filter(arrival_date.isin(*days)),
            processed_at=F.col("arrived_at"),
        )
        archive.rewrite_days(archive.evenly_sized(rows), days)
    return incomplete_days


def compact(
    archive: DatePartitionedTable,
    target_bytes: int = TARGET_FILE_BYTES,
    into: DatePartitionedTable | None = None,
    before: date = date.max,
) -> list[date]:
    """Compact partitions older than `before` into files of about `target_bytes`, and return the rewritten dates.

    In-place compaction skips partitions that already have few enough files and allows concurrent streaming appends.
    A directory with a file sink metadata log cannot be modified in place; it is copied `into` another table, writing
    only partitions that are new or have grown. Old files are replaced only after the new row counts are validated.
    """
    destination = into or archive
    destination.recover()
    partition_stats = (
        archive.file_sizes().filter(F.col(archive.day_column) < before).collect()
    )
    target_file_counts = {
        day: min(file_count, math.ceil(size_bytes / target_bytes))
        for day, file_count, size_bytes in partition_stats
    }
    # Use the same file listing to count, copy and replace, because a running archiver keeps adding files.
    snapshot = archive.read(
        [
            day
            for day, file_count, _ in partition_stats
            if into or target_file_counts[day] < file_count
        ]
    )
    input_files = [unquote(uri) for uri in snapshot.inputFiles()]
    destination_counts = (
        _count_rows_by_day(into.read(), into.day_column) if into else {}
    )
    source_counts = _count_rows_by_day(snapshot, archive.day_column)
    expected = {
        day: row_count
        for day, row_count in source_counts.items()
        if row_count != destination_counts.get(day)
    }
    settings = {
        # Otherwise Spark assigns all single-file date partitions to the same task.
        "spark.sql.unionOutputPartitioning": "false",
        # Coalesce can merge input splits but not divide them, so they must be well below the target file size.
        "spark.sql.files.maxPartitionBytes": str(
            max(1, target_bytes // SPLITS_PER_FILE)
        ),
        "spark.sql.files.openCostInBytes": "1",
    }
    for days in batched(sorted(expected), DAYS_PER_COMMIT):
        rows = _one_task_per_file(
            snapshot, archive.day_column, {day: target_file_counts[day] for day in days}
        )
        check_counts = partial(
            _check_row_counts, {day: expected[day] for day in days}, archive.day_column
        )
        partition_dirs = {f"{archive.day_column}={day}" for day in days}
        files_to_replace = (
            None
            if into
            else [file for file in input_files if file.split("/")[-2] in partition_dirs]
        )
        with session_settings(archive.spark, settings):
            destination.rewrite_days(
                rows, days, check=check_counts, replaced=files_to_replace
            )
    return sorted(expected)


def backfill_and_compact(
    archive: DatePartitionedTable,
    messages: DataFrame,
    before: date,
    target_bytes: int = TARGET_FILE_BYTES,
) -> list[date]:
    """Backfill, then compact, partitions older than `before` and return the backfilled dates. Idempotent."""
    backfilled_days = backfill_incomplete_days(archive, messages, before)
    compact(archive, target_bytes, before=before)
    return backfilled_days


def _count_rows_by_day(rows: DataFrame, day: Column | str) -> dict[date, int]:
    return dict(rows.groupBy(day).count().collect())


def _check_row_counts(
    expected: Mapping[date, int], day_column: str, rewritten: DataFrame
) -> None:
    actual = _count_rows_by_day(rewritten, day_column)
    if actual != expected:
        raise RuntimeError(
            f"compaction wrote {actual} rows instead of {expected}; nothing was replaced in these days"
        )


def _one_task_per_file(
    rows: DataFrame, day_column: str, file_counts: Mapping[date, int]
) -> DataFrame:
    """Coalesce each day to its target file count, so each task writes one file without a shuffle."""
    daily_dfs = [
        rows.filter(F.col(day_column) == day).coalesce(file_count)
        for day, file_count in file_counts.items()
    ]
    return reduce(DataFrame.union, daily_dfs)
