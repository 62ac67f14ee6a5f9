"""Size partitions and micro-batches for the input and the cluster without triggering a Spark job."""

from pyspark.sql import DataFrame, SparkSession

from paywarden.session import available_cores

MIN_PARTITION_BYTES = 256 * 1024
MAX_ROW_GROUP_BYTES = 128 * 1024 * 1024
TASKS_PER_CORE = 4
# Approximate size of one transaction in Parquet.
STORED_ROW_BYTES = 64
BATCH_ROWS_SETTING = "spark.paywarden.batchRows"
# A core scores this many messages in well under a minute, so checkpoints are less than a minute apart.
BATCH_ROWS_PER_CORE = 200_000


def get_batch_rows(spark: SparkSession) -> int:
    """Return the approximate row limit per micro-batch. Remaining rows are deferred to later batches."""
    return int(
        spark.conf.get(BATCH_ROWS_SETTING, None)
        or BATCH_ROWS_PER_CORE * available_cores(spark)
    )


def get_batch_bytes(spark: SparkSession) -> int:
    """Estimate the on-disk size of a micro-batch of `get_batch_rows` rows."""
    return get_batch_rows(spark) * STORED_ROW_BYTES


def input_bytes(df: DataFrame) -> int:
    """Return Spark's total size estimate for the sources of `df`. The value is very large if the size is unknown."""
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        leaf_nodes.apply(i).computeStats().sizeInBytes()
        for i in range(leaf_nodes.size())
    )


def repartition_small_input(
    df: DataFrame, source_df: DataFrame | None = None
) -> DataFrame:
    """Repartition a small single-file input before expensive per-row work. Other inputs are returned unchanged.

    Such a file is usually one row group, which Spark cannot split. For a stream, pass the static table as `source_df`.
    """
    source_df = df if source_df is None else source_df
    size_bytes = 0 if source_df.isStreaming else input_bytes(source_df)
    num_partitions = min(
        size_bytes // MIN_PARTITION_BYTES, available_cores(df.sparkSession)
    )
    if (
        num_partitions < 2
        or size_bytes > MAX_ROW_GROUP_BYTES
        or len(source_df.inputFiles()) != 1
    ):
        return df
    return df.repartition(num_partitions)


def limit_partitions(df: DataFrame) -> DataFrame:
    """Cap the partition count by cluster size, for stages where each task produces sketches or files."""
    return df.coalesce(TASKS_PER_CORE * available_cores(df.sparkSession))
