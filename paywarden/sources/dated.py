"""Date-partitioned Parquet tables."""

from collections.abc import Callable, Collection
from dataclasses import dataclass, replace
from datetime import date
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paywarden.schemas import ARCHIVE_SCHEMA
from paywarden.session import get_current_stream_id
from paywarden.sources import files
from paywarden.sources.tables import empty_dataframe


@dataclass(frozen=True)
class DatePartitionedTable:
    """A table partitioned by a date column. Defaults to the archive's schema and partition column.

    Supports one streaming query appending batches concurrently with at most one job rewriting partitions.
    """

    spark: SparkSession
    path: str
    schema: str = ARCHIVE_SCHEMA
    day_column: str = "date_partition"

    def days(self) -> list[date]:
        """Return the sorted partition dates without reading any data."""
        return [
            _parse_partition_date(partition_dir)
            for partition_dir in files.glob_paths(self.spark, self._folder("*"))
        ]

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the partitions for `days` (default: all) without listing the files of other partitions."""
        existing_days = self.days()
        selected_days = (
            existing_days if days is None else sorted(set(days) & set(existing_days))
        )
        if not selected_days:
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema)
        if days is None:
            return reader.parquet(self.path)
        if self.has_commit_log():
            return reader.parquet(self.path).filter(
                F.col(self.day_column).isin(selected_days)
            )
        return reader.option("basePath", self.path).parquet(
            *[self._folder(day) for day in selected_days]
        )

    def file_sizes(self) -> DataFrame:
        """Return each partition's file count (`files`) and total size (`bytes`) without reading any data."""
        if not self.days():
            return empty_dataframe(
                self.spark, f"{self.day_column} date, files bigint, bytes bigint"
            )
        files_df = self.spark.read.format("binaryFile").load(self.path)
        by_day = files_df.groupBy(
            F.col(self.day_column).cast("date").alias(self.day_column)
        )
        return by_day.agg(F.count("*").alias("files"), F.sum("length").alias("bytes"))

    def data_files(self, days: Collection[date] | None = None) -> list[str]:
        """List the data files in the partitions for `days` (default: all)."""
        patterns = ["*"] if days is None else days
        return [
            file
            for day in patterns
            for file in files.glob_paths(self.spark, f"{self._folder(day)}/[^_.]*")
        ]

    def has_commit_log(self) -> bool:
        """Return whether the table has a streaming file sink log. If so, readers see only the files in that log."""
        return files.exists(self.spark, f"{self.path}/_spark_metadata")

    def evenly_sized(self, df: DataFrame) -> DataFrame:
        """Rebalance by date to avoid small files while still splitting large partitions across tasks."""
        return df.hint("rebalance", self.day_column)

    def append(self, df: DataFrame) -> None:
        """Append rows to their date partitions."""
        self._prepare_write()
        self._write(self.evenly_sized(df), "append")

    def append_batch(self, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch without a shuffle. Idempotent even if its partitions are rewritten before a replay.

        The batch is staged in a per-stream directory under `_incoming` and committed with a marker file. Its files
        are then moved to their partitions. Only the latest batch can be replayed, so the next reuses that directory.
        """
        self._refuse_commit_log()
        incoming = replace(
            self,
            path=f"{self.path}/_incoming/{get_current_stream_id(self.spark) or uuid4()}",
        )
        marker = f"{incoming.path}/_batch-{batch_id}"
        if not files.exists(self.spark, marker):
            incoming._write(df, "overwrite", overwritten="static")
            files.touch(self.spark, marker)
        self._move_files(incoming.data_files(), self.path)

    def overwrite_days(self, df: DataFrame) -> None:
        """Overwrite the partitions present in `df`. If interrupted, retry with the same data."""
        self._prepare_write()
        self._write(self.evenly_sized(df), "overwrite")

    def rewrite_days(
        self,
        df: DataFrame,
        days: Collection[date],
        finishes: Collection[date] = (),
        check: Callable[[DataFrame], None] | None = None,
        replaced: Collection[str] | None = None,
        added: Collection[str] = (),
    ) -> None:
        """Replace the partitions for `days` with `df`, which may be derived from them and is not repartitioned.

        New files are staged, validated by `check`, and only then renamed into place. `recover` completes a run
        interrupted during the renames. The input dates in `finishes` are marked as processed in the same
        commit. Replaced files are kept under `_history`; retention is left to the table owner.

        Only the files in `replaced` (default: the partitions' current files) are removed, so concurrent streaming
        appends are preserved. The files in `added` are moved into the table in the same commit and must be in
        date partition directories on the same file system.
        """
        self._prepare_write()
        replaced = self.data_files(days) if replaced is None else replaced
        staged = replace(self, path=f"{self.path}/_staging/{uuid4().hex}")
        staged._write(df, "errorifexists")
        self._move_files(added, staged.path)
        files.write_lines(self.spark, f"{staged.path}/_REPLACES", replaced)
        for day in finishes:
            files.touch(self.spark, f"{staged.path}/_finished-{day}")
        if check:
            check(staged.read())
        files.touch(self.spark, f"{staged.path}/_READY")
        self.recover()

    def recover(self) -> None:
        """Finish applying committed batches and validated rewrites. Every step is safe to retry after a failure."""
        for incoming_dir in files.glob_paths(self.spark, f"{self.path}/_incoming/*"):
            # List files before checking the marker, so one batch's marker cannot commit the next batch's files.
            pending_files = replace(self, path=incoming_dir).data_files()
            if files.glob_paths(self.spark, f"{incoming_dir}/_batch-*"):
                self._move_files(pending_files, self.path)
        for marker in files.glob_paths(self.spark, f"{self.path}/_staging/*/_READY"):
            rewrite_id = marker.split("/")[-2]
            staged = replace(self, path=f"{self.path}/_staging/{rewrite_id}")
            self._move_files(
                files.read_lines(self.spark, f"{staged.path}/_REPLACES"),
                f"{staged.path}/replaced",
            )
            self._move_files(staged.data_files(), self.path)
            files.move(self.spark, staged.path, f"{self.path}/_history/{rewrite_id}")

    def finished_days(self) -> set[date]:
        """Return the input dates marked as processed by committed rewrites."""
        self.recover()
        return {
            _parse_partition_date(marker)
            for marker in files.glob_paths(
                self.spark, f"{self.path}/_history/*/_finished-*"
            )
        }

    def _folder(self, day: date | str) -> str:
        return f"{self.path}/{self.day_column}={day}"

    def _move_files(self, paths: Collection[str], target_root: str) -> None:
        """Move files to their partitions under `target_root`, skipping any moved by an earlier or concurrent run."""
        for path in paths:
            target = "/".join([target_root, *path.split("/")[-2:]])
            try:
                files.move(self.spark, path, target)
            except (OSError, Py4JJavaError):
                if files.exists(self.spark, path) or not files.exists(
                    self.spark, target
                ):
                    raise

    def _refuse_commit_log(self) -> None:
        if self.has_commit_log():
            raise ValueError(
                f"{self.path} belongs to a stream with a file log, whose readers would miss the change"
            )

    def _prepare_write(self) -> None:
        self._refuse_commit_log()
        self.recover()

    def _write(self, df: DataFrame, mode: str, overwritten: str = "dynamic") -> None:
        writer = df.write.mode(mode).option("partitionOverwriteMode", overwritten)
        writer.partitionBy(self.day_column).parquet(self.path)


def _parse_partition_date(path: str) -> date:
    return date.fromisoformat(path[-len("yyyy-MM-dd") :])
