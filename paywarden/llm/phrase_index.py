"""A positional inverted index stored as a Parquet table, with phrase and proximity search.

The index is partitioned by document. Each segment covers a few megabytes of text and numbers its words
consecutively across documents, so even the most frequent term has a bounded posting list per segment and indexing
needs no shuffle. A search shuffles only the posting lists of its query terms.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paywarden.llm.frames import checkpoint_to_parquet, text_key
from paywarden.llm.tasks import (
    ColumnBatch,
    map_groups,
    map_partitions,
    slice_batches,
    to_utf8_bytes,
)
from paywarden.llm.words import Words, sizes_to_offsets, concat_ranges
from paywarden.sources.tables import empty_dataframe

SEGMENT_BYTES = 8 * 1024 * 1024
QUERY_BLOCK_BYTES = 4 * 1024 * 1024
CANDIDATE_BATCH_SIZE = 500_000

# The empty term marks a segment's metadata row: its documents, their start positions and the final end position.
POSTINGS_SCHEMA = "segment bigint, term binary, positions array<int>, doc_ids array<bigint>, text_keys array<bigint>"
MATCH_SCHEMA = (
    "segment bigint, place int, doc_id bigint, item_id string, start int, end int"
)


@dataclass(frozen=True)
class PhraseIndex:
    """An inverted index backed by a POSTINGS_SCHEMA table.

    Tokenization lowercases A-Z and splits on non-alphanumeric ASCII characters.
    """

    postings: DataFrame

    @classmethod
    def build(
        cls,
        documents_df: DataFrame,
        path: str | None = None,
        segment_bytes: int = SEGMENT_BYTES,
    ) -> "PhraseIndex":
        """Index `documents_df` (`doc_id`, `text`), writing to the new directory `path` or to scratch space."""
        texts_df = documents_df.select(
            F.col("doc_id").cast("bigint"),
            text_key(),
            to_utf8_bytes("text").alias("text"),
        )
        postings_df = map_partitions(
            texts_df, partial(_build_postings, segment_bytes), POSTINGS_SCHEMA
        )
        if path is None:
            return cls(checkpoint_to_parquet(postings_df))
        postings_df.write.parquet(path)
        return cls(documents_df.sparkSession.read.schema(POSTINGS_SCHEMA).parquet(path))

    def documents(self) -> DataFrame:
        """Return `doc_id`, `text_key` and `n_words` for each indexed row, keyed by `segment` and `place`."""

        def build_document_struct(doc_id: Column, index: Column) -> Column:
            n_words = F.col("positions")[index + 1] - F.col("positions")[index]
            key = F.col("text_keys")[index].alias("text_key")
            return F.struct(
                index.alias("place"),
                doc_id.alias("doc_id"),
                key,
                n_words.cast("bigint").alias("n_words"),
            )

        metadata_df = self.postings.filter(F.col("term") == F.lit(b""))
        return metadata_df.select(
            "segment", F.inline(F.transform("doc_ids", build_document_struct))
        )

    def search(
        self,
        items_df: DataFrame,
        window_words: int,
        slop: int = 0,
        block_bytes: int = QUERY_BLOCK_BYTES,
    ) -> DataFrame:
        """Return every match of a window from `items_df` (`item_id`, `text`) as MATCH_SCHEMA rows.

        A window is `window_words` consecutive words, or the whole item if it is shorter. It matches where a document
        contains its words in order with at most `slop` intervening words; 0 requires the exact phrase. `start` and
        `end` are word offsets in the document, and `end` is the exclusive end of the shortest match from `start`.

        Items are broadcast in blocks of about `block_bytes`, and each block scans the index once.
        """
        if window_words < 1 or slop < 0:
            raise ValueError("a window needs a word, and slop cannot be negative")
        spark = self.postings.sparkSession
        rows = (
            items_df.select(F.col("item_id").cast("string"), to_utf8_bytes("text"))
            .distinct()
            .toLocalIterator()
        )
        match_dfs = [
            self._search(_Phrases.of(block, window_words), slop)
            for block in _split_into_blocks(rows, block_bytes)
        ]
        return reduce(DataFrame.union, match_dfs, empty_dataframe(spark, MATCH_SCHEMA))

    def _search(self, phrases: "_Phrases", slop: int) -> DataFrame:
        spark = self.postings.sparkSession
        terms = pa.array([*phrases.terms, b""], pa.binary())
        query_terms_df = spark.createDataFrame(
            pa.table({"term": terms, "code": np.arange(len(terms))})
        )
        postings_df = self.postings.join(F.broadcast(query_terms_df), "term").select(
            "segment", "code", "positions", "doc_ids"
        )
        broadcast_phrases = spark.sparkContext.broadcast(phrases)
        return map_groups(
            postings_df,
            ["segment"],
            lambda segment: _match_segment(segment, broadcast_phrases.value, slop),
            MATCH_SCHEMA,
        )


@dataclass(frozen=True)
class _Phrases:
    """Distinct query windows, with one table per window length. Each row is an item index followed by term codes."""

    terms: list[bytes]
    item_ids: list[str | None]
    tables: list[np.ndarray]

    @classmethod
    def of(cls, items: list[tuple[str | None, bytes]], window_words: int) -> "_Phrases":
        words = Words.normalised([text for _, text in items])
        lengths = np.minimum(words.counts, window_words)
        tables = []
        for length in np.unique(lengths[lengths > 0]):
            item_indices = np.flatnonzero(lengths == length)
            window_counts = words.counts[item_indices] - length + 1
            codes = words.codes[
                concat_ranges(words.bounds[item_indices], window_counts)[:, None]
                + np.arange(length)
            ]
            tables.append(
                np.unique(
                    np.column_stack(
                        [np.repeat(item_indices, window_counts).astype(np.int32), codes]
                    ),
                    axis=0,
                )
            )
        return cls(
            words.vocabulary.to_pylist(), [item_id for item_id, _ in items], tables
        )


class _PostingLists:
    """A segment's posting lists packed into one sorted array, with the term code in the upper 32 bits of each key."""

    def __init__(self, batch: pa.RecordBatch, terms: int) -> None:
        codes = batch["code"].to_numpy()
        sizes = batch["positions"].value_lengths().to_numpy()
        self.sizes = np.bincount(codes, sizes, terms).astype(np.int64)
        self._bounds = sizes_to_offsets(self.sizes)
        self._positions = batch["positions"].flatten().to_numpy().astype(np.int64)
        self._keys = np.append(
            np.repeat(codes << 32, sizes) + self._positions, terms << 32
        )

    def positions(self, codes: np.ndarray) -> np.ndarray:
        """Return the concatenated posting lists of the given terms."""
        return self._positions[concat_ranges(self._bounds[codes], self.sizes[codes])]

    def following(self, codes: np.ndarray, min_positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after `min_positions`, or a value past all positions if none."""
        base_keys = codes.astype(np.int64) << 32
        search_keys = base_keys + np.clip(min_positions, 0, 2**32 - 1)
        return self._keys[np.searchsorted(self._keys, search_keys)] - base_keys


def _build_postings(
    segment_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    for segment_id, batch in zip(
        count(TaskContext.get().partitionId() << 32),
        slice_batches(batches, segment_bytes),
    ):
        words = Words.normalised(batch["text"].to_pylist())
        yield [segment_id], [b""], [words.bounds.tolist()], [
            batch["doc_id"].to_pylist()
        ], [batch["text_key"].to_pylist()]
        n_terms = len(words.vocabulary)
        positions_by_term = np.sort(
            words.codes.astype(np.int64) << 32 | np.arange(len(words.codes))
        ).astype(np.int32)
        posting_lists = pa.ListArray.from_arrays(
            sizes_to_offsets(np.bincount(words.codes)), positions_by_term
        )
        nulls = pa.nulls(n_terms, pa.list_(pa.int64()))
        yield np.full(n_terms, segment_id), words.vocabulary.cast(
            pa.binary()
        ), posting_lists, nulls, nulls


def _split_into_blocks(
    items: Iterable[tuple], block_bytes: int
) -> Iterator[list[tuple]]:
    block, size = [], 0
    for item_id, text in items:
        block.append((item_id, bytes(text)))
        size += len(text) + len(item_id or "")
        if size >= block_bytes:
            yield block
            block, size = [], 0
    if block:
        yield block


def _match_segment(
    segment: pa.RecordBatch, phrases: _Phrases, slop: int
) -> Iterator[ColumnBatch]:
    segment = segment.sort_by("code")
    doc_offsets = segment["positions"][-1].values.to_numpy()
    doc_ids = segment["doc_ids"][-1].values
    posting_lists = _PostingLists(segment[:-1], len(phrases.terms))
    item_ids = pa.array(phrases.item_ids, pa.string())
    for table in phrases.tables:
        candidate_counts = posting_lists.sizes[table[:, 1:]].min(axis=1)
        table = table[candidate_counts > 0]
        candidate_counts = candidate_counts[candidate_counts > 0]
        for chunk in np.split(
            table,
            np.flatnonzero(np.diff(np.cumsum(candidate_counts) // CANDIDATE_BATCH_SIZE))
            + 1,
        ):
            window_indices, starts, ends = _intersect_postings(
                posting_lists, chunk[:, 1:], slop
            )
            doc_indices = np.searchsorted(doc_offsets, starts, "right") - 1
            within_doc = ends <= doc_offsets[doc_indices + 1]
            doc_indices = doc_indices[within_doc]
            matched_item_ids = item_ids.take(chunk[window_indices[within_doc], 0])
            starts = starts[within_doc] - doc_offsets[doc_indices]
            ends = ends[within_doc] - doc_offsets[doc_indices]
            yield pa.repeat(
                segment["segment"][0], len(doc_indices)
            ), doc_indices, doc_ids.take(doc_indices), matched_item_ids, starts, ends


def _intersect_postings(
    posting_lists: _PostingLists, terms: np.ndarray, slop: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Intersect each window's posting lists, shortest first, after subtracting each term's offset in the window."""
    offsets_by_rarity = np.argsort(posting_lists.sizes[terms], axis=1)
    rarest_terms = terms[np.arange(len(terms)), offsets_by_rarity[:, 0]]
    window_indices = np.repeat(np.arange(len(terms)), posting_lists.sizes[rarest_terms])
    starts = (
        posting_lists.positions(rarest_terms) - offsets_by_rarity[window_indices, 0]
    )
    for rank in range(1, terms.shape[1]):
        offset = offsets_by_rarity[window_indices, rank]
        within_slop = (
            posting_lists.following(
                terms[window_indices, offset], starts + offset - slop
            )
            <= starts + offset + slop
        )
        window_indices = window_indices[within_slop]
        starts = starts[within_slop]
    if not slop:
        return window_indices, starts, starts + terms.shape[1]
    # Every term is within `slop` of its expected position. Try each possible start and match the terms greedily.
    candidate_starts = (starts[:, None] - np.arange(slop + 1)).ravel()
    window_indices, starts = np.unique(
        np.stack([np.repeat(window_indices, slop + 1), candidate_starts]), axis=1
    )
    ends = starts
    for codes in terms[window_indices].T:
        ends = posting_lists.following(codes, ends) + 1
    is_match = (posting_lists.following(terms[window_indices, 0], starts) == starts) & (
        ends - starts <= terms.shape[1] + slop
    )
    return window_indices[is_match], starts[is_match], ends[is_match]
