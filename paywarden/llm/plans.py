"""Run each operator with its production settings on a data directory containing one `NAME.parquet` per table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paywarden.llm.decontamination import ContaminationRule, measure_contamination
from paywarden.llm.embeddings import CosineSettings, cluster_embeddings
from paywarden.llm.frames import checkpoint_to_parquet
from paywarden.llm.labels import Holdout
from paywarden.llm.packing import (
    SequenceLimits,
    build_instruction_examples,
    pack_examples,
)
from paywarden.llm.phrase_index import PhraseIndex
from paywarden.llm.pii import find_pii
from paywarden.llm.quality import fit_quality_model, compute_text_statistics
from paywarden.llm.simhash import SimHashSettings, cluster_by_simhash
from paywarden.llm.substrings import remove_repeated_passages
from paywarden.llm.tokens import resolve_tokenizer_path
from paywarden.llm.toxicity import fit_toxicity_model, score_toxicity
from paywarden.llm.urls import ALLOW, BLOCK, classify_urls
from paywarden.llm.warc import read_warc, write_warc
from paywarden.sources.scratch import create_scratch_dir
from paywarden.sources.sizes import repartition_small_input
from paywarden.sources.tables import table_path

URL_RULES = {
    "net/": BLOCK,
    "example.net/en/": ALLOW,
    "example.com/de/": BLOCK,
    "org/fr/": ALLOW,
}
TOXICITY_HOLDOUT = Holdout(folds=5, remainder=0)
TOXICITY_THRESHOLD = 0.5
QUALITY_HOLDOUT = Holdout(folds=4, remainder=2)
QUALITY_THRESHOLD = 0.7
TOKENIZER_FILENAME = "byte_bpe_50k.json"
SEQUENCE_LIMITS = SequenceLimits(
    tokens=1024, segments=128, loss_tokens=1024, max_padding=8
)
INSTRUCTION_LIMITS = SequenceLimits(tokens=2048, segments=8, loss_tokens=1792)
SIMHASH_SETTINGS = SimHashSettings(shingle_words=3, max_distance=3)
CONTAMINATION_RULE = ContaminationRule(window_words=13)
REPEAT_WINDOW_WORDS = 50
COSINE_SETTINGS = CosineSettings(threshold=0.93)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table `name`, repartitioning it across all cores if it is a single small file."""
    return repartition_small_input(spark.read.parquet(table_path(data_dir, name)))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify pages by URL alone, so blocked pages can be dropped before their content is processed."""
    return classify_urls(spark.read.parquet(table_path(data_dir, "pages")), URL_RULES)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic. Holdout labels are reserved for evaluation."""
    documents_df = read_corpus_table(spark, data_dir, "documents")
    labels_df = TOXICITY_HOLDOUT.training_labels(
        read_corpus_table(spark, data_dir, "labels"), "toxic"
    )
    scored_df = score_toxicity(
        documents_df, fit_toxicity_model(documents_df, labels_df)
    )
    return _select_predictions(scored_df, TOXICITY_HOLDOUT, TOXICITY_THRESHOLD)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality. Holdout labels are excluded from training."""
    documents_df = read_corpus_table(spark, data_dir, "documents")
    features_df = checkpoint_to_parquet(
        documents_df.select(
            "doc_id", compute_text_statistics("text").alias("statistics")
        )
    )
    model = fit_quality_model(features_df, quality_labels(spark, data_dir))
    scored_df = features_df.select("doc_id", model.score("statistics").alias("score"))
    return _select_predictions(scored_df, QUALITY_HOLDOUT, QUALITY_THRESHOLD)


def quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality labels in the training split."""
    return QUALITY_HOLDOUT.training_labels(
        read_corpus_table(spark, data_dir, "labels"), "quality"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the training sequences, with a checksum instead of its token ids."""
    return pack_documents(read_corpus_table(spark, data_dir, "documents")).drop("ids")


def pack_documents(documents_df: DataFrame) -> DataFrame:
    """Pack documents into training sequences and return each chunk with its token ids and their checksum."""
    chunks_df = pack_examples(
        documents_df, resolve_tokenizer_path(TOKENIZER_FILENAME), SEQUENCE_LIMITS
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_instructions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the prompt-response pairs of all conversations into sequences with roughly equal loss token counts."""
    examples_df = build_instruction_examples(
        read_corpus_table(spark, data_dir, "conversations")
    )
    return pack_examples(
        examples_df,
        resolve_tokenizer_path(TOKENIZER_FILENAME),
        INSTRUCTION_LIMITS,
        "prompt",
        keys=["conv_id", "turn"],
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and near-duplicate cluster. Training needs only one document per cluster."""
    clusters_df = cluster_by_simhash(
        read_corpus_table(spark, data_dir, "documents"), SIMHASH_SETTINGS
    )
    return clusters_df.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def pii_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the kinds and positions of PII in each document for auditing, without exposing the values."""

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    def count_base_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    base_spans = F.filter("spans", lambda span: span["base"])
    return find_pii(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_base_spans, ("email", "ip", "card", "phone")),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark, which would inflate the score of a model trained on it."""
    index = PhraseIndex.build(read_corpus_table(spark, data_dir, "documents"))
    return measure_contamination(
        index, read_corpus_table(spark, data_dir, "benchmark"), CONTAMINATION_RULE
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write pages as WARC with deduplicated payloads to `output_dir` or scratch space, then read the records back."""
    warc_dir = output_dir or create_scratch_dir(spark, "warc")
    write_warc(read_corpus_table(spark, data_dir, "pages"), warc_dir)
    return read_warc(spark, warc_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed as duplicates of earlier documents, and hash the remaining text."""
    deduplicated_df = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents"), REPEAT_WINDOW_WORDS
    )
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings and select one representative per cluster."""
    return cluster_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), COSINE_SETTINGS
    )


def _select_predictions(
    scored_df: DataFrame, holdout: Holdout, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", holdout.holds().alias("held_out"), "score", predicted
    )
