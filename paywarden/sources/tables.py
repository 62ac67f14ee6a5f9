"""Batch and streaming readers for plain Parquet tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paywarden.schemas import TABLE_SCHEMAS
from paywarden.sources.sizes import get_batch_bytes, repartition_small_input


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table `name` in `data_dir`. It may be a single file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table `name` from `data_dir`."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables from `data_dir`, in the order of `names`."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_files(
    spark: SparkSession, path: str, schema: StructType | str, bounded: bool = True
) -> DataFrame:
    """Stream the Parquet files at or under `path`: existing files oldest first, then new files as they arrive.

    If `bounded` is false, each micro-batch reads all available files.
    """
    limit_options = {"maxBytesPerTrigger": get_batch_bytes(spark)} if bounded else {}
    return (
        spark.readStream.schema(schema)
        .options(recursiveFileLookup=True, **limit_options)
        .parquet(path)
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream table `name` in place, in size-limited micro-batches with no ordering guarantee."""
    stream = stream_files(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])
    return (
        repartition_small_input(stream, read_table(spark, data_dir, name))
        if "payload" in stream.columns
        else stream
    )


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.read.schema(schema).parquet().limit(0)


def literal_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Build a small DataFrame from literals. Unlike `createDataFrame`, this starts no Python workers."""
    records = F.array(
        *[F.struct(*map(F.lit, row)).cast(f"struct<{schema}>") for row in rows]
    )
    return (
        spark.range(1, numPartitions=1).select(F.inline(records))
        if rows
        else empty_dataframe(spark, schema)
    )
