"""Helpers for running NumPy and Arrow code inside Spark tasks in batches of bounded size."""

import ctypes
import os
import platform
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paywarden.session import available_cores

SLICE_BYTES = 2 * 1024 * 1024
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 6_000_000

# One output batch: the values of each column, in schema order.
ColumnBatch = Sequence[np.ndarray | pa.Array | list]


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def map_column_batches(
    func: Callable[[pa.Array], pa.Array], column: Column | str, result_type: str
) -> Column:
    """Apply `func` to a column in batches using an Arrow UDF."""
    _configure_worker_env(SparkSession.active())

    def apply(values: pa.Array) -> pa.Array:
        return func(values)

    return F.arrow_udf(apply, result_type)(column)


def map_text_batches(
    func: Callable[[list[bytes]], pa.Array], text: Column | str, result_type: str
) -> Column:
    """Apply `func` to a text column in size-limited batches. Individual texts are never split."""

    def apply(texts: pa.Array) -> pa.Array:
        batches = slice_batches([pa.record_batch({"text": texts})])
        return pa.concat_arrays([func(batch["text"].to_pylist()) for batch in batches])

    return map_column_batches(apply, to_utf8_bytes(text), result_type)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[ColumnBatch]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition's record batches and return a DataFrame with `schema`."""
    _configure_worker_env(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            arrays = [
                pa.array(values, field.type)
                for values, field in zip(columns, arrow_schema, strict=True)
            ]
            yield pa.record_batch(arrays, schema=arrow_schema)
        _release_unused_memory()

    return df.mapInArrow(apply, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Iterable[ColumnBatch]],
    schema: str,
    several: bool = False,
) -> DataFrame:
    """Apply `func` to each group and return a DataFrame with `schema`.

    The caller must bound group sizes, and keys must be non-null. With `several`, each call receives multiple
    complete, contiguous groups, which is more efficient for very small groups.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for batch in _align_batches_to_groups(batches, keys):
            starts = [0] if several else find_group_starts(batch, keys).tolist()
            for start, end in zip(starts, [*starts[1:], len(batch)]):
                yield from func(batch[start:end])

    spark = df.sparkSession
    num_partitions = max(
        available_cores(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return map_partitions(
        df.repartition(num_partitions, *keys).sortWithinPartitions(*keys), apply, schema
    )


def find_group_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    key_changes = [
        pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(zero_copy_only=False)
        for key in keys
    ]
    return np.flatnonzero(np.r_[True, np.logical_or.reduce(key_changes)])


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = SLICE_BYTES,
    max_rows: int = 10_000,
) -> Iterator[pa.RecordBatch]:
    """Split batches so that their binary columns total at most `max_bytes`. An oversized row gets its own slice."""
    for batch in batches:
        sizes = sum(
            pc.binary_length(column).to_numpy()
            for column in batch.columns
            if _is_binary(column.type)
        )
        offsets = np.r_[0, np.cumsum(sizes)]
        start = 0
        while start < len(batch):
            max_end = np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1
            end = int(np.clip(max_end, start + 1, start + max_rows))
            yield batch[start:end]
            start = end


def _is_binary(data_type: pa.DataType) -> bool:
    return pa.types.is_binary(data_type) or pa.types.is_large_binary(data_type)


def _align_batches_to_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        if last_group_start := int(find_group_starts(batch, keys)[-1]):
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def _release_unused_memory() -> None:
    """Return unused memory to the OS. Workers are reused, so each allocator would otherwise retain its peak usage."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def _configure_worker_env(spark: SparkSession) -> None:
    # Documents are long, so the default 10,000-row Arrow batch would use far more memory than a worker needs.
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    # Let workers import the package from a source checkout. On a cluster it is installed or shipped with --py-files.
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).resolve().parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))
