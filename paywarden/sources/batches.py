"""Idempotent Parquet sinks keyed by batch ID.

On restart, Spark replays the unfinished micro-batch with the same batch ID and input, so these sinks
give a `foreachBatch` job exactly-once semantics, even when it writes to several of them.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paywarden.sources import files
from paywarden.sources.tables import empty_dataframe

RETAINED_VERSIONS = 3
BATCHES_PER_COMPACTION = 100
# Maximum number of keys to push down to the Parquet scan, which can then skip pages with no matching key.
MAX_PUSHDOWN_KEYS = 2_000


@dataclass(frozen=True)
class AppendTable:
    """An append-only table with one partition per batch. If `schema` is set, it can be read before the first write."""

    path: str
    schema: str | None = None

    def append(self, df: DataFrame, batch_id: int) -> bool:
        """Append a batch atomically. Return False if the batch is already committed."""
        spark = df.sparkSession
        batch_path = f"{self.path}/batch_id={batch_id}"
        if files.exists(spark, batch_path):
            return False
        staging_path = f"{self.path}/_pending-{uuid4().hex}"
        df.write.parquet(staging_path)
        files.move(spark, staging_path, batch_path)
        return True

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """Read all batches, or only those older than batch `before`."""
        if self.schema and not files.exists(spark, self.path):
            return empty_dataframe(spark, self.schema)
        df = spark.read.load(self.path, "parquet", self.schema)
        return (df if before is None else df.filter(F.col("batch_id") < before)).drop(
            "batch_id"
        )


@dataclass(frozen=True)
class VersionedTable:
    """A table that stores a full snapshot per batch, for running aggregates and state carried between batches.

    Versions rotate through a fixed set of slot directories, which bounds storage while keeping the previous
    version intact for a replayed batch. A version is committed by a marker file written after its data.
    """

    path: str
    schema: str
    kept_versions: int = RETAINED_VERSIONS

    def versions(
        self, spark: SparkSession, before: int | None = None
    ) -> dict[int, str]:
        """Return the path of each retained version, or only of those older than batch `before`."""
        return {
            version: slot
            for version, slot in self._slots(spark).items()
            if before is None or version < before
        }

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """Read the latest version, or the latest older than batch `before`. The result is empty if none exists."""
        if not (versions := self.versions(spark, before)):
            return empty_dataframe(spark, self.schema)
        return spark.read.schema(self.schema).parquet(versions[max(versions)])

    def write(self, df: DataFrame, batch_id: int) -> bool:
        """Write `df` as the snapshot for `batch_id`. Return False if this or a later batch is already committed."""
        spark = df.sparkSession
        slots = self._slots(spark)
        if slots and batch_id <= max(slots):
            return False
        free_slots = [slot for slot in self._slot_paths() if slot not in slots.values()]
        slot = free_slots[0] if free_slots else slots[min(slots)]
        df.write.mode("overwrite").parquet(slot)
        files.touch(spark, f"{slot}/_version-{batch_id}")
        return True

    def _slot_paths(self) -> list[str]:
        return [f"{self.path}/slot-{index}" for index in range(self.kept_versions)]

    def _slots(self, spark: SparkSession) -> dict[int, str]:
        markers = [
            marker.split("/")[-2:]
            for marker in files.glob_paths(spark, f"{self.path}/slot-*/_version-*")
        ]
        return {
            int(name.removeprefix("_version-")): f"{self.path}/{slot}"
            for slot, name in markers
        }


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that upserts each batch by key, for long-lived state.

    Each batch writes only a delta. Deltas are periodically compacted into a base snapshot, and reads return the
    latest rows for each key. Files are sorted by key hash, so lookups for a small batch can skip most of the data.
    """

    path: str
    schema: str
    keys: Sequence[str]
    batches_per_fold: int = BATCHES_PER_COMPACTION

    def read(
        self,
        spark: SparkSession,
        before: int | None = None,
        of: DataFrame | None = None,
    ) -> DataFrame:
        """Read the latest rows per key, optionally limited to batches older than `before` and to the keys in `of`."""
        base_versions = self._base.versions(spark, before)
        delta_versions = self._changes.versions(spark, before)
        last_compacted = max(base_versions, default=-1)
        paths = [
            path
            for version, path in (delta_versions | base_versions).items()
            if version >= last_compacted
        ]
        if not paths:
            return empty_dataframe(spark, self.schema)
        df = spark.read.schema(self._base.schema).parquet(*paths)
        if of is not None:
            df = self._of_keys(
                df,
                self._hashed(of.select(*self.keys)).select("_hash", "_key").distinct(),
            )
        if len(paths) > 1:
            df = df.join(
                df.groupBy("_key").agg(F.max("_batch").alias("_batch")),
                ["_key", "_batch"],
                "semi",
            )
        return df.drop("_hash", "_key", "_batch")

    def write(self, df: DataFrame, batch_id: int, keep: Column | None = None) -> None:
        """Upsert `df` as batch `batch_id`, replacing all existing rows for its keys.

        If `keep` is given, compaction retains only the rows that match it.
        """
        spark = df.sparkSession
        self._changes.write(self._laid_out(df, batch_id), batch_id)
        if (
            batch_id - max(self._base.versions(spark), default=-1)
            >= self.batches_per_fold
        ):
            snapshot = self.read(spark)
            self._base.write(
                self._laid_out(
                    snapshot if keep is None else snapshot.filter(keep), batch_id
                ),
                batch_id,
            )

    @property
    def _base(self) -> VersionedTable:
        return VersionedTable(
            f"{self.path}/base",
            f"{self.schema}, _key string, _hash bigint, _batch bigint",
        )

    @property
    def _changes(self) -> VersionedTable:
        return VersionedTable(
            f"{self.path}/changes",
            self._base.schema,
            self.batches_per_fold + RETAINED_VERSIONS,
        )

    def _hashed(self, df: DataFrame) -> DataFrame:
        """Add the `_key` and `_hash` columns. Serializing the key as JSON makes joins on it null-safe."""
        return df.withColumn("_key", F.to_json(F.struct(*self.keys))).withColumn(
            "_hash", F.xxhash64("_key")
        )

    def _laid_out(self, df: DataFrame, batch_id: int) -> DataFrame:
        return (
            self._hashed(df)
            .withColumn("_batch", F.lit(batch_id).cast("bigint"))
            .sortWithinPartitions("_hash")
        )

    def _of_keys(self, df: DataFrame, lookup_keys: DataFrame) -> DataFrame:
        collected_keys = lookup_keys.limit(MAX_PUSHDOWN_KEYS + 1).collect()
        if len(collected_keys) > MAX_PUSHDOWN_KEYS:
            return df.join(lookup_keys, ["_hash", "_key"], "semi")
        hashes = ", ".join(str(row[0]) for row in collected_keys) or "NULL"
        return df.filter(f"_hash IN ({hashes})").join(
            F.broadcast(lookup_keys), ["_hash", "_key"], "semi"
        )
