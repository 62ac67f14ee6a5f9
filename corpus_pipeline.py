"""Pipeline from raw documents to packed training sequences: filter, deduplicate, decontaminate, mask PII and pack.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the data directory containing the labels and the benchmark.
All stages except the last preserve the input columns. The first stage drops null and empty texts and the second
drops duplicate rows; later stages run in isolation pass such rows through. Empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paywarden.llm import plans
from paywarden.llm.decontamination import drop_contaminated
from paywarden.llm.frames import checkpoint_step
from paywarden.llm.pii import redact_pii
from paywarden.llm.quality import filter_by_quality
from paywarden.llm.simhash import drop_near_duplicates
from paywarden.sources.sizes import repartition_small_input
from paywarden.sources.tables import table_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects or that contain no words."""
    return filter_by_quality(
        repartition_small_input(docs),
        plans.quality_labels(spark, sf_dir),
        plans.QUALITY_THRESHOLD,
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of near-duplicates."""
    return drop_near_duplicates(docs, plans.SIMHASH_SETTINGS)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark."""
    return drop_contaminated(
        docs,
        plans.read_corpus_table(spark, sf_dir, "benchmark"),
        plans.CONTAMINATION_RULE,
    )


def mask_pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a placeholder for its type, and recompute `n_chars` if present."""
    masked = redact_pii(docs)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def tokenize_and_pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks into training sequences."""
    return plans.pack_documents(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", mask_pii),
    ("packing", tokenize_and_pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, checkpointing each result to shared storage."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = checkpoint_step(spark, partial(stage, spark, docs, sf_dir))
    return docs
