"""Skew detection and skew-aware joins for groups that are too large for one task.

A single user, merchant or transaction id can account for a large fraction of all rows. A small sample of the key
columns identifies these keys. Sampling only affects how work is distributed, never the results.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paywarden.session import available_cores
from paywarden.sources.scratch import materialize
from paywarden.sources.sizes import STORED_ROW_BYTES, input_bytes

CHUNK_ROWS_SETTING = "spark.paywarden.pieceRows"
DEFAULT_CHUNK_ROWS = 100_000
# Upper bound on the rows-per-core skew threshold, regardless of input size.
MAX_SKEW_THRESHOLD_ROWS = 5_000_000
# Caps the chunk boundaries, and so all broadcast data about skewed groups. Larger inputs get larger chunks instead.
MAX_CUTS = 40_000
SAMPLES_PER_CHUNK = 16

GROUP = "_group"
BOUNDARIES_COL = "_cuts"
_SALT_COL = "_salt"
_NUM_SALTS_COL = "_ways"


def sort_key(order: Sequence[str]) -> Column:
    """Combine the `order` columns into one comparable struct that sorts nulls first."""
    return F.struct(*[F.col(name).alias(f"by_{i}") for i, name in enumerate(order)])


def fits_single_task(rows: DataFrame) -> bool:
    """Return whether the input of `rows` is at most about one chunk in size, so skew can be ignored."""
    return input_bytes(rows) <= get_chunk_rows(rows.sparkSession) * STORED_ROW_BYTES


def find_cuts(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame | None:
    """Find boundaries that split each skewed group into task-sized chunks, or return None if there is no skew.

    The result has one row per skewed group, with its key hash in GROUP and sorted boundaries in BOUNDARIES_COL.
    It holds at most MAX_CUTS boundaries in total, and is materialized so that retried tasks see the same ones.
    """
    samples_per_chunk = min(SAMPLES_PER_CHUNK, get_chunk_rows(rows.sparkSession))
    fraction = samples_per_chunk / get_chunk_rows(rows.sparkSession)
    sort_keys = rows.select(
        F.xxhash64(*keys).alias(GROUP), sort_key(order).alias("position")
    )
    group_counts = sort_keys.sample(fraction, seed=0).groupBy(GROUP).count()
    sample_size, max_count = group_counts.agg(
        F.zeroifnull(F.sum("count")), F.zeroifnull(F.max("count"))
    ).first()
    # Target half of MAX_CUTS to allow for variance in the second sample.
    chunk_scale = max(1.0, sample_size / (samples_per_chunk * MAX_CUTS / 2))
    if max_count < max(
        2 * samples_per_chunk * chunk_scale,
        fraction * _skew_threshold_rows(rows.sparkSession, sample_size / fraction),
    ):
        return None
    row_number = F.row_number().over(Window.partitionBy(GROUP).orderBy("position"))
    sample = sort_keys.sample(fraction / chunk_scale, seed=0).withColumn(
        "place", row_number
    )
    boundaries = sample.filter(F.col("place") % samples_per_chunk == 0).limit(MAX_CUTS)
    return materialize(
        boundaries.groupBy(GROUP).agg(
            F.sort_array(F.collect_list("position")).alias(BOUNDARIES_COL)
        )
    )


@dataclass(frozen=True)
class Salting:
    """Salts skewed join keys, scaling the number of salts with each key's row count."""

    keys: Sequence[str]
    cuts: DataFrame | None

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str]) -> "Salting":
        """Detect skewed keys in `rows` and return the salting for them."""
        return cls(
            keys, None if fits_single_task(rows) else find_cuts(rows, keys, keys)
        )

    @property
    def join_keys(self) -> list[str]:
        """The join key columns, including the salt if any key is skewed."""
        return list(self.keys) if self.cuts is None else [*self.keys, _SALT_COL]

    def spread(self, rows: DataFrame) -> DataFrame:
        """Assign each row a deterministic salt, so a retried task sends it to the same partition."""
        if self.cuts is None:
            return rows
        salt = F.pmod(
            F.xxhash64(F.spark_partition_id(), *rows.columns), F.col(_NUM_SALTS_COL)
        ).cast("int")
        return self._with_ways(rows).select(*rows.columns, salt.alias(_SALT_COL))

    def join(self, salted_df: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
        """Join the output of `spread` with `lookup_df`, replicating each lookup row for every salt of its key."""
        if self.cuts is not None:
            salts = F.explode(F.sequence(F.lit(0), F.col(_NUM_SALTS_COL) - 1))
            lookup_df = self._with_ways(lookup_df).select(
                *lookup_df.columns, salts.alias(_SALT_COL)
            )
        return salted_df.join(lookup_df, self.join_keys, how).drop(_SALT_COL)

    def _with_ways(self, rows: DataFrame) -> DataFrame:
        salt_counts = F.broadcast(
            self.cuts.select(GROUP, (F.size(BOUNDARIES_COL) + 1).alias(_NUM_SALTS_COL))
        )
        return rows.join(
            salt_counts, F.xxhash64(*self.keys) == F.col(GROUP), "left"
        ).fillna({_NUM_SALTS_COL: 1})


@dataclass(frozen=True)
class LookupTable:
    """A materialized lookup table and its estimated size in bytes, for joins on potentially skewed keys."""

    rows: DataFrame
    size: int

    @classmethod
    def of(cls, df: DataFrame) -> "LookupTable":
        """Materialize a flat `df` and estimate its size. Small files are sized by row, as they can expand in memory."""
        materialized = materialize(df)
        on_disk = cls(materialized, input_bytes(materialized))
        if not on_disk.is_small:
            return on_disk
        return cls(
            materialized,
            materialized.coalesce(1)
            .agg(F.zeroifnull(F.sum(estimate_row_bytes(materialized))))
            .first()[0],
        )

    @property
    def is_small(self) -> bool:
        """Whether the table is within the session's broadcast threshold."""
        return self.size <= _broadcast_threshold(self.rows.sparkSession)

    def join_to(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        key_source: DataFrame | None = None,
    ) -> DataFrame:
        """Join to `rows` with a broadcast join if the table is small, otherwise with a salted shuffle join.

        `how` is inner, left, semi or anti. If given, `key_source` is used to detect skewed keys, which helps when
        the same keys are cheaper to read from it than from `rows`.
        """
        if self.is_small:
            return rows.join(F.broadcast(self.rows), list(keys), how)
        salting = Salting.of(rows if key_source is None else key_source, keys)
        return salting.join(salting.spread(rows), self.rows, how)


def skew_aware_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed `rows` with a `lookup_df` that has few rows per key."""
    return LookupTable.of(lookup_df).join_to(rows, keys, how)


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the bytes that each row of a flat `df` occupies in a hash table, erring on the high side."""
    string_sizes = [
        F.coalesce(F.octet_length(name), F.lit(0))
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    return sum(string_sizes, F.lit(16 * len(df.columns)).cast("bigint"))


def get_chunk_rows(spark: SparkSession) -> int:
    """Return the target number of rows per task for a skewed group."""
    return int(spark.conf.get(CHUNK_ROWS_SETTING, str(DEFAULT_CHUNK_ROWS)))


def _skew_threshold_rows(spark: SparkSession, all_rows: float) -> float:
    """Return the capped rows per core, below which a group causes no straggler, or 0 if a chunk size is set."""
    if spark.conf.get(CHUNK_ROWS_SETTING, None) is not None:
        return 0
    return min(all_rows / available_cores(spark), MAX_SKEW_THRESHOLD_ROWS)


def _broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)
