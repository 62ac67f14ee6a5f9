"""Find candidate duplicate passages across documents using only hashes, without shuffling every window.

A window's anchor is its minimizer (the smallest of its n-gram hashes), so identical windows have the same anchor.
Consecutive windows with the same anchor are merged into a span, giving about 20x fewer spans than windows. A span
whose anchor occurs in only one document cannot contain a duplicate. Inside a copied passage, whole spans match.
Individual windows are compared only at its boundaries, where spans share an anchor but differ in content.

Positions are zero-based word offsets. A range of windows is identified by their start positions, end exclusive.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from paywarden.llm.frames import bind_once, checkpoint_to_parquet, checkpoint_step
from paywarden.llm.tasks import (
    ColumnBatch,
    map_partitions,
    slice_batches,
    to_utf8_bytes,
)
from paywarden.llm.words import RangeHashes, Words, concat_ranges
from paywarden.operators.skew import skew_aware_join

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
DOCUMENT_KEY_COLUMNS = ["doc_id", "text_key"]
SOURCE_KEY_COLUMNS = ["owner_id", "owner_key"]

_HASHED_SPAN_SCHEMA = (
    "doc_id bigint, text_key bigint, start int, end int, anchor bigint, content bigint"
)


def find_repeat_boundaries(texts_df: DataFrame, window_words: int) -> DataFrame:
    """Return the boundaries of each run of windows whose hashes match an earlier (source) document.

    `texts_df` has DOCUMENT_KEY_COLUMNS and `text`. Each output row has DOCUMENT_KEY_COLUMNS, SOURCE_KEY_COLUMNS, a
    `position` in the source, the `shift` from that position to the one in the document, and a `step` that is
    positive at the start of a run and negative at its end.
    """
    candidates_df = checkpoint_step(
        texts_df.sparkSession,
        lambda: _with_first_occurrence(_find_shared_spans(texts_df, window_words)),
    )
    unresolved_df = candidates_df.filter(
        F.col("varies") & F.col("owner_id").isNull()
    ).select(*DOCUMENT_KEY_COLUMNS, "start", "end")
    passages_df = extract_passages(texts_df, unresolved_df, window_words)
    windows_df = checkpoint_to_parquet(
        map_partitions(
            passages_df, partial(_hash_spans, window_words, False), _HASHED_SPAN_SCHEMA
        )
    )
    repeats_df = (
        candidates_df.drop("varies")
        .unionByName(_with_first_occurrence(windows_df))
        .filter(F.col("owner_id").isNotNull())
    )
    endpoints = F.expr(
        "stack(2, owner_start, 1, owner_start + end - start, -1) as (position, step)"
    )
    boundaries_df = repeats_df.select(
        *DOCUMENT_KEY_COLUMNS,
        *SOURCE_KEY_COLUMNS,
        (F.col("start") - F.col("owner_start")).alias("shift"),
        endpoints,
    )
    # Adjacent repeats merge because their steps cancel at the shared boundary.
    net_steps_df = boundaries_df.groupBy(
        *DOCUMENT_KEY_COLUMNS, *SOURCE_KEY_COLUMNS, "shift", "position"
    ).agg(F.sum("step").alias("step"))
    return net_steps_df.filter(F.col("step") != 0)


def find_recurring_passages(boundaries_df: DataFrame, max_windows: int) -> DataFrame:
    """Return the window ranges (DOCUMENT_KEY_COLUMNS, `start`, `end`) that are repeated in later documents.

    Each source document is split at every repeat boundary. Every repeat therefore consists of whole passages, and
    a source has at most one passage per window, regardless of how many documents copy it.
    """
    split_points_df = (
        boundaries_df.groupBy(*SOURCE_KEY_COLUMNS, "position")
        .agg(F.sum("step").alias("step"))
        .toDF(*DOCUMENT_KEY_COLUMNS, "first", "step")
    )
    window_spec = Window.partitionBy(DOCUMENT_KEY_COLUMNS).orderBy("first")
    intervals_df = split_points_df.withColumns(
        {
            "last": F.lead("first").over(window_spec),
            "open": F.sum("step").over(window_spec),
        }
    )
    starts = F.explode(
        F.sequence("first", F.col("last") - 1, F.lit(max_windows))
    ).alias("start")
    chunks_df = intervals_df.filter(F.col("open") > 0).select(
        *DOCUMENT_KEY_COLUMNS, "last", starts
    )
    return chunks_df.select(
        *DOCUMENT_KEY_COLUMNS,
        "start",
        F.least(F.col("start") + max_windows, "last").alias("end"),
    )


def extract_passages(
    texts_df: DataFrame, ranges_df: DataFrame, window_words: int
) -> DataFrame:
    """Add the words each range covers as `text` to `ranges_df` (DOCUMENT_KEY_COLUMNS, `start`, `end`, any others)."""
    range_columns = [
        name for name in ranges_df.columns if name not in DOCUMENT_KEY_COLUMNS
    ]

    def with_text(words: Column, window_range: Column) -> Column:
        passage_words = F.slice(
            words,
            window_range["start"] + 1,
            window_range["end"] - window_range["start"] + window_words - 1,
        )
        return window_range.withField(
            "text", to_utf8_bytes(F.array_join(passage_words, " "))
        )

    words = F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0)
    passages = bind_once(
        words,
        lambda bound_words: F.transform(
            "ranges", lambda window_range: with_text(bound_words, window_range)
        ),
    )
    return join_sorted_ranges(
        texts_df, ranges_df, F.struct(*range_columns), "inner"
    ).select(*DOCUMENT_KEY_COLUMNS, F.inline(passages))


def join_sorted_ranges(
    texts_df: DataFrame, ranges_df: DataFrame, range_expr: Column, how: str
) -> DataFrame:
    """Join each text to a sorted array of its distinct `ranges`. The array size is bounded by the text length.

    The arrays are checkpointed first because Spark only splits a skewed join if no aggregation shares its shuffle.
    They are not broadcast: they grow with the corpus and compress so well that their file size is misleading. A
    shuffle hash join avoids sorting the texts.
    """
    grouped_ranges_df = checkpoint_to_parquet(
        ranges_df.groupBy(DOCUMENT_KEY_COLUMNS).agg(
            F.sort_array(F.collect_set(range_expr)).alias("ranges")
        )
    )
    return texts_df.join(
        grouped_ranges_df.hint("shuffle_hash"), DOCUMENT_KEY_COLUMNS, how
    )


def _find_shared_spans(texts_df: DataFrame, window_words: int) -> DataFrame:
    """Return spans whose anchor occurs in multiple documents. `varies` flags anchors whose spans differ in content."""
    full_texts_df = texts_df.select(
        *DOCUMENT_KEY_COLUMNS,
        F.lit(0).alias("start"),
        to_utf8_bytes("text").alias("text"),
    )
    spans_df = checkpoint_to_parquet(
        map_partitions(
            full_texts_df, partial(_hash_spans, window_words, True), _HASHED_SPAN_SCHEMA
        )
    )
    anchors_df = spans_df.groupBy("anchor").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("shared"),
        (F.min("content") < F.max("content")).alias("varies"),
    )
    return checkpoint_to_parquet(
        skew_aware_join(
            spans_df, anchors_df.filter("shared").drop("shared"), ["anchor"]
        )
    )


def _with_first_occurrence(spans_df: DataFrame) -> DataFrame:
    """Add SOURCE_KEY_COLUMNS and `owner_start` for the first occurrence of each span's hashes.

    `owner_id` is null unless that occurrence is in a document with a smaller id.
    """
    first_occurrence = F.min(F.struct(*DOCUMENT_KEY_COLUMNS, "start")).alias("first")
    occurrences_df = spans_df.groupBy("anchor", "content").agg(
        first_occurrence, F.max("doc_id").alias("last_id")
    )
    repeated_df = occurrences_df.filter(
        F.col("first.doc_id") < F.col("last_id")
    ).select("anchor", "content", "first.*")
    sources_df = repeated_df.toDF(
        "anchor", "content", *SOURCE_KEY_COLUMNS, "owner_start"
    )
    joined_df = skew_aware_join(
        spans_df, sources_df, ["anchor", "content"], "left"
    ).drop("anchor", "content")
    return joined_df.withColumn(
        "owner_id", F.when(F.col("owner_id") < F.col("doc_id"), F.col("owner_id"))
    )


def _hash_spans(
    window_words: int, merged: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    """Hash each text's spans if `merged`, otherwise its individual windows. `start` is the text's word offset."""
    ngram_size = max(1, window_words // 4)
    for batch in slice_batches(batches):
        words = Words.of(batch["text"].to_pylist())
        window_starts = concat_ranges(
            words.bounds[:-1], np.maximum(words.counts - window_words + 1, 0)
        )
        if not len(window_starts):
            continue
        vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
        hashes = RangeHashes(
            np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64)[words.codes]
        )
        ngram_hashes = hashes.between(slice(0, -ngram_size), slice(ngram_size, None))
        anchors, row_indices = (
            _sliding_minimum(ngram_hashes, window_words - ngram_size + 1)[
                window_starts
            ],
            words.owners[window_starts],
        )
        continues_span = (
            (anchors[1:] == anchors[:-1])
            & (row_indices[1:] == row_indices[:-1])
            & merged
        )
        span_offsets = np.flatnonzero(np.r_[True, ~continues_span])
        starts, ends, row_indices = (
            window_starts[span_offsets],
            window_starts[np.r_[span_offsets[1:] - 1, -1]] + 1,
            row_indices[span_offsets],
        )
        shift = batch["start"].to_numpy()[row_indices] - words.bounds[row_indices]
        document_keys = [batch[name].take(row_indices) for name in DOCUMENT_KEY_COLUMNS]
        yield *document_keys, starts + shift, ends + shift, anchors[
            span_offsets
        ], hashes.between(starts, ends + window_words - 1)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
