"""DataFrame utilities shared across operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paywarden.session import session_settings
from paywarden.sources.scratch import scratch_scope, create_scratch_dir

# Maximum number of IDs to broadcast (about 30 MB as a hash table).
MAX_BROADCAST_IDS = 500_000

_CHECKPOINT_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


def checkpoint_to_parquet(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to shared storage and immediately clean up its shuffle files, which are no longer needed."""
    return checkpoint_step(df.sparkSession, lambda: df)


def checkpoint_step(spark: SparkSession, step: Callable[[], DataFrame]) -> DataFrame:
    """Checkpoint the result of `step` like `checkpoint_to_parquet`, and clean up its intermediate tables."""
    path = create_scratch_dir(spark, "step")
    with scratch_scope():
        df = step()
        with session_settings(spark, _CHECKPOINT_CONF):
            df.write.mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. In array functions, Spark would re-evaluate each reference."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def text_key() -> Column:
    """Return a text hash that distinguishes documents with the same `doc_id`. Null text is treated as empty."""
    return F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key")


def exclude_documents(documents: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Return documents whose (`doc_id`, `text_key`) is not in `excluded_keys`, preserving all columns."""
    return _join_document_keys(documents, excluded_keys, "anti")


def select_documents(documents: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Return one document per (`doc_id`, `text_key`) in `selected_keys`, preserving all columns."""
    matches_by_key = _join_document_keys(documents, selected_keys, "semi").groupBy(
        "doc_id", text_key()
    )
    return matches_by_key.agg(F.first(F.struct("*")).alias("row")).select("row.*")


def _join_document_keys(documents: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Join on document keys, broadcasting small key sets to avoid shuffling the text. Large sets use a shuffle join."""
    keys = checkpoint_to_parquet(keys.select("doc_id", "text_key").distinct())
    num_keys = keys.count()
    if num_keys == 0:
        return documents if how == "anti" else documents.limit(0)
    keys = F.broadcast(keys) if num_keys <= MAX_BROADCAST_IDS else keys
    join_condition = F.col("own.doc_id").eqNullSafe(F.col("listed.doc_id")) & (
        text_key() == F.col("listed.text_key")
    )
    return documents.alias("own").join(keys.alias("listed"), join_condition, how)
