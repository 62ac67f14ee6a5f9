"""Exact substring deduplication across documents using sharded Aho-Corasick automata.

Hashing all documents identifies recurring passages (see `passages`). These are sharded by the first document that
contains them, and each shard is compiled into word-level automata. Documents are then streamed through the
automata, which match every occurrence exactly, so a hash collision never removes anything. The number of shards
grows with the corpus, so a document is routed only to shards where its hashes indicate a candidate match.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paywarden.llm.frames import checkpoint_to_parquet, checkpoint_step, text_key
from paywarden.llm.passages import (
    DOCUMENT_KEY_COLUMNS,
    SOURCE_KEY_COLUMNS,
    extract_passages,
    find_recurring_passages,
    find_repeat_boundaries,
    join_sorted_ranges,
)
from paywarden.llm.tasks import (
    ColumnBatch,
    map_groups,
    map_partitions,
    slice_batches,
    to_utf8_bytes,
)
from paywarden.llm.words import Words
from paywarden.operators.skew import skew_aware_join

SHARD_WORDS = 100_000
# A shard is salted when its candidate words exceed this multiple of the shard size: its patterns are replicated
# and its candidates are split across the salt values (the `lane` column).
VISITORS_PER_LANE = 4
PASSAGE_WINDOWS = 1000

_DIGIT_BITS = 5
_RESULT_SCHEMA = "doc_id bigint, n_words bigint, n_removed bigint, removed array<array<int>>, text binary"


def remove_repeated_passages(
    documents: DataFrame, window_words: int = 50, shard_words: int = SHARD_WORDS
) -> DataFrame:
    """Remove every run of `window_words` consecutive words that also occurs in a document with a smaller id.

    Windows are matched against the original input. Each output row has `doc_id`, `n_words`, `n_removed`, the
    `removed` ranges of word positions, and `text`, the remaining words joined by single spaces.

    Null text is treated as empty. Repeats within a document, or across rows with the same id, are not removed, and
    rows with a null id are excluded from matching. Other columns are ignored; empty input returns an empty result.
    """
    texts = documents.select(F.col("doc_id").cast("bigint"), text_key(), "text")
    spans = find_repeated_spans(
        texts.filter(F.col("doc_id").isNotNull()), window_words, shard_words
    )
    with_spans = join_sorted_ranges(
        texts, spans, F.array("start", "end"), "left"
    ).withColumn("text", to_utf8_bytes("text"))
    return map_partitions(with_spans, _remove_spans, _RESULT_SCHEMA).withColumn(
        "text", F.col("text").cast("string")
    )


def find_repeated_spans(
    texts: DataFrame, window_words: int, shard_words: int
) -> DataFrame:
    """Find word spans (DOCUMENT_KEY_COLUMNS, `start`, `end`) that occur in an earlier document. Spans may overlap."""
    if window_words < 1:
        raise ValueError("a window needs a word")
    boundaries = checkpoint_step(
        texts.sparkSession, lambda: find_repeat_boundaries(texts, window_words)
    )
    passages = checkpoint_to_parquet(
        find_recurring_passages(boundaries, PASSAGE_WINDOWS)
    )
    total_words = F.sum(F.col("end") - F.col("start") + window_words - 1)
    num_shards = passages.agg(F.zeroifnull(total_words)).first()[0] // shard_words + 1

    def hash_bucket(num_buckets: Column | int, *columns: str) -> Column:
        return F.pmod(F.xxhash64(*columns), num_buckets)

    doc_position = F.col("position") + F.col("shift")
    by_shard = boundaries.groupBy(
        *DOCUMENT_KEY_COLUMNS,
        hash_bucket(num_shards, *SOURCE_KEY_COLUMNS).alias("shard"),
    )
    candidates = by_shard.agg(
        F.min(doc_position).alias("start"), F.max(doc_position).alias("end")
    )
    salt_counts = candidates.groupBy("shard").agg(
        F.ceil(total_words / (VISITORS_PER_LANE * shard_words)).alias("lanes")
    )
    patterns = passages.withColumns(
        {
            "shard": hash_bucket(num_shards, *DOCUMENT_KEY_COLUMNS),
            "is_pattern": F.lit(True),
        }
    )
    spans = skew_aware_join(
        patterns.unionByName(candidates.withColumn("is_pattern", F.lit(False))),
        salt_counts,
        ["shard"],
    )
    all_salts = F.sequence(F.lit(0), F.col("lanes") - 1)
    doc_salt = F.array(hash_bucket(F.col("lanes"), *DOCUMENT_KEY_COLUMNS))
    salt = F.explode(F.when(F.col("is_pattern"), all_salts).otherwise(doc_salt))
    salted_passages = (
        extract_passages(texts, spans, window_words).distinct().withColumn("lane", salt)
    )
    schema = "doc_id bigint, text_key bigint, start int, end int"
    return map_groups(
        salted_passages,
        ["shard", "lane"],
        partial(_match_with_aho_corasick, 2 * shard_words),
        schema,
    )


def _match_with_aho_corasick(
    automaton_words: int, rows: pa.RecordBatch
) -> Iterator[ColumnBatch]:
    words = Words.of(rows["text"].to_pylist())
    encoded, width = _encode_fixed_width(words)
    doc_ids = rows["doc_id"].to_pylist()
    is_pattern = rows["is_pattern"].to_numpy(zero_copy_only=False)
    patterns = np.flatnonzero(is_pattern)
    candidates = np.flatnonzero(~is_pattern)
    for chunk in np.split(
        patterns,
        np.flatnonzero(np.diff(np.cumsum(words.counts[patterns]) // automaton_words))
        + 1,
    ):
        automaton = ahocorasick.Automaton()
        # Adding a duplicate pattern overwrites its value, so insert in descending order to keep the smallest id.
        for row in sorted(chunk, key=doc_ids.__getitem__, reverse=True):
            automaton.add_word(encoded[row], (doc_ids[row], len(encoded[row])))
        automaton.make_automaton()
        matches = []
        for row in candidates:
            hits = automaton.iter(encoded[row])
            spans = (
                (last + 1 - size, last + 1)
                for last, (source_id, size) in hits
                if source_id < doc_ids[row]
            )
            matches += [
                (row, start // width, end // width)
                for start, end in _merge_spans(spans)
            ]
        row_indices, starts, ends = np.array(matches, np.int64).reshape(-1, 3).T
        offsets = rows["start"].to_numpy()[row_indices]
        yield rows["doc_id"].take(row_indices), rows["text_key"].take(
            row_indices
        ), offsets + starts, offsets + ends


def _encode_fixed_width(words: Words) -> tuple[list[str], int]:
    """Encode every word as a fixed number of characters and return the encoded texts and that width.

    The automaton scans a node's children linearly, so the alphabet is kept small. A word's first character comes
    from a separate alphabet, which keeps matches aligned to word boundaries.
    """
    width = -(-len(words.vocabulary).bit_length() // _DIGIT_BITS)
    digits = (
        words.codes[:, None] >> _DIGIT_BITS * np.arange(width, dtype=np.int32)
    ).astype(np.uint8) % 2**_DIGIT_BITS
    digits[:, 0] += 2**_DIGIT_BITS
    encoded = (digits + ord("0")).tobytes().decode()
    offsets = (words.bounds * width).tolist()
    return [encoded[start:end] for start, end in zip(offsets, offsets[1:])], width


def _merge_spans(spans: Iterable[Sequence[int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans. The input must be sorted by start or by end."""
    merged = []
    for start, end in spans:
        while merged and merged[-1][1] >= start:
            previous = merged.pop()
            start = min(start, previous[0])
            end = max(end, previous[1])
        merged.append((start, end))
    return merged


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    for rows in slice_batches(batches):
        results = []
        for text, spans in zip(rows["text"].to_pylist(), rows["ranges"].to_pylist()):
            words = text.split()
            removed_spans = _merge_spans(spans or ())
            kept_words = []
            cursor = 0
            for start, end in [*removed_spans, (len(words), None)]:
                kept_words += words[cursor:start]
                cursor = end
            results.append(
                (
                    len(words),
                    len(words) - len(kept_words),
                    removed_spans,
                    b" ".join(kept_words),
                )
            )
        yield rows["doc_id"], *zip(*results)
