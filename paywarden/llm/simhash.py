"""Near-duplicate detection using a trie-based similarity self-join on SimHash fingerprints.

The join traverses pairs of binary trie nodes, accumulates the Hamming distance between their prefixes, and prunes a
pair once that exceeds the error budget. The budget grows with depth. Split a fingerprint into k + 1 blocks: if two
differ in at most k bits, then some rotation of the blocks has no mismatch in its first block, at most one in its
first two, and so on. So k + 1 rotated tries under that tighter budget miss no match, and their subtrees below the
first block are independent, which lets Spark distribute them across tasks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from paywarden.llm.components import UnionFind, assign_component_ids
from paywarden.llm.frames import (
    select_documents,
    checkpoint_to_parquet,
    text_key,
    exclude_documents,
)
from paywarden.llm.tasks import (
    ColumnBatch,
    find_group_starts,
    map_groups,
    map_text_batches,
)
from paywarden.operators.skew import LookupTable, skew_aware_join

FINGERPRINT_BITS = 64
SEED = 42
# Number of trie levels to descend when splitting a node pair that is too large for one task.
STRIDE = 4
MAX_FRONTIER = 100_000

# Key of a node pair: the trie's rotation, the depth, the smaller of the two prefixes, and the XOR of the prefixes.
_PAIR_KEY_COLUMNS = ["turn", "depth", "path", "difference"]


@dataclass(frozen=True)
class SimHashSettings:
    """Shingle size in words, maximum Hamming distance for a match, and maximum fingerprints joined per task."""

    shingle_words: int = 3
    max_distance: int = 3
    task_fingerprints: int = 50_000

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 <= self.max_distance < FINGERPRINT_BITS
            or self.task_fingerprints < 2
        ):
            raise ValueError(f"out of range: {self}")

    @property
    def block_bits(self) -> int:
        """Block size in bits. Each further block allows one more mismatch."""
        return FINGERPRINT_BITS // (self.max_distance + 1)

    def budget(self, depth: int) -> int:
        """Return the maximum Hamming distance allowed between two prefixes of `depth` bits."""
        return min((depth - 1) // self.block_bits, self.max_distance)


def fingerprint(text: Column | str, shingle_words: int) -> Column:
    """Compute a text's SimHash, the strict bitwise majority of its shingles' XXH64 hashes, as a signed integer.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text shorter than `shingle_words` forms
    a single shingle. A null text or one with no words has the fingerprint 0.
    """
    return map_text_batches(
        partial(_compute_fingerprints, shingle_words), text, "bigint"
    )


def cluster_by_simhash(
    documents: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return `doc_id`, `text_key`, `fingerprint`, `group_key` and `component_id` for each row of `documents`.

    `component_id` is the smallest id in the connected component, or null if all its ids are null. Fingerprints are
    deduplicated before the join, so each enters it once; this also covers duplicate rows and empty texts.
    Other columns are ignored, and empty input returns an empty result.
    """
    fingerprints = checkpoint_to_parquet(
        documents.select(
            "doc_id",
            text_key(),
            fingerprint("text", settings.shingle_words).alias("node"),
        )
    )
    nodes = checkpoint_to_parquet(
        fingerprints.groupBy("node").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
        )
    )
    clustered = nodes.join(
        assign_component_ids(nodes, build_near_duplicate_edges(nodes, settings)),
        "node",
        "left",
    )
    duplicates = clustered.filter((F.col("copies") > 1) | F.col("root").isNotNull())
    components = duplicates.select(
        "node", "root", F.coalesce("component_id", "first_id").alias("component_id")
    )
    return skew_aware_join(fingerprints, components, ["node"], "left").select(
        "doc_id",
        "text_key",
        F.col("node").alias("fingerprint"),
        F.coalesce("root", "node").alias("group_key"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each cluster, preserving all columns.

    Ties are broken by text hash, and duplicate rows are reduced to one.
    """
    clusters = checkpoint_to_parquet(cluster_by_simhash(documents, settings))
    candidates = clusters.filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
    candidate_counts = candidates.groupBy("group_key", "doc_id", "text_key").count()
    selected = candidate_counts.groupBy("group_key").agg(
        F.min(F.struct("text_key", "doc_id", "count")).alias("leader")
    )
    canonical = checkpoint_to_parquet(selected.select("leader.*"))
    excluded = clusters.select("text_key", "doc_id").subtract(
        canonical.filter(F.col("count") == 1).drop("count")
    )
    return exclude_documents(documents, excluded).union(
        select_documents(documents, canonical.filter(F.col("count") > 1))
    )


def build_near_duplicate_edges(
    nodes: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Return edges (`node`, `peer`) spanning each near-duplicate cluster of the distinct fingerprints in `node`."""
    rotations = F.explode(
        F.lit(
            [block * settings.block_bits for block in range(settings.max_distance + 1)]
        )
    )
    rotated = F.expr(
        f"shiftleft(node, turn) | shiftrightunsigned(node, {FINGERPRINT_BITS} - turn)"
    )
    members = nodes.select("node", rotations.alias("turn")).withColumn("key", rotated)
    depth, unskewed_dfs = settings.block_bits, []
    members = _assign_pair_keys(members, depth, F.lit(0).cast("bigint"))
    while (skewed_pairs := _find_skewed_pairs(members, settings)) is not None:
        members = skewed_pairs.join_to(members, _PAIR_KEY_COLUMNS, "left")
        unskewed_dfs.append(
            members.filter(F.col("has_both_nodes").isNull()).drop("has_both_nodes")
        )
        levels = min(STRIDE, FINGERPRINT_BITS - depth)
        depth += levels
        expanded = members.filter("has_both_nodes").withColumn(
            "flips", F.explode(F.lit(list(range(2**levels))))
        )
        expanded = _assign_pair_keys(
            expanded, depth, F.shiftleft("difference", levels) + F.col("flips")
        )
        members = checkpoint_to_parquet(
            expanded.filter(F.bit_count("difference") <= settings.budget(depth))
        )
    pairs = reduce(DataFrame.unionByName, unskewed_dfs, members)
    return map_groups(
        pairs,
        _PAIR_KEY_COLUMNS,
        partial(_find_spanning_edges, settings),
        "node bigint, peer bigint",
        several=True,
    )


def _assign_pair_keys(members: DataFrame, depth: int, xor_mask: Column) -> DataFrame:
    prefix = F.shiftrightunsigned("key", FINGERPRINT_BITS - depth)
    min_prefix = F.least(prefix, prefix.bitwiseXOR(xor_mask))
    pair_key = (
        F.lit(depth).alias("depth"),
        min_prefix.alias("path"),
        xor_mask.alias("difference"),
    )
    return members.select(
        "node",
        "key",
        "turn",
        *pair_key,
        (prefix != min_prefix).cast("int").alias("side"),
    )


def _find_skewed_pairs(
    members: DataFrame, settings: SimHashSettings
) -> LookupTable | None:
    has_both_nodes = (F.col("difference") == 0) | (F.min("side") < F.max("side"))
    sizes = members.groupBy(_PAIR_KEY_COLUMNS).agg(
        F.count("*").alias("size"), has_both_nodes.alias("has_both_nodes")
    )
    skewed_pairs = sizes.filter(F.col("size") > settings.task_fingerprints).drop("size")
    return None if skewed_pairs.isEmpty() else LookupTable.of(skewed_pairs)


def _find_spanning_edges(
    settings: SimHashSettings, members: pa.RecordBatch
) -> Iterator[ColumnBatch]:
    starts = find_group_starts(members, _PAIR_KEY_COLUMNS)
    ends = np.r_[starts[1:], len(members)]
    keys = members["key"].to_numpy().view(np.uint64)
    sides = members["side"].to_numpy()
    order = np.lexsort((keys, sides, np.repeat(starts, ends - starts)))
    splits = ends - np.add.reduceat(sides, starts)
    is_self_pair = members["difference"].to_numpy()[starts] == 0
    root_pairs = np.stack(
        [
            starts,
            splits,
            np.where(is_self_pair, starts, splits),
            ends,
            np.zeros_like(starts),
        ]
    )
    union_find = UnionFind(len(members))
    for left, right in _search_near_keys(keys[order], root_pairs, settings):
        union_find.link(order[left], order[right])
    nodes = members["node"].to_numpy()
    non_root_indices = np.flatnonzero(nodes != nodes[union_find.roots])
    yield nodes[non_root_indices], nodes[union_find.roots[non_root_indices]]


def _search_near_keys(
    keys: np.ndarray, root_pairs: np.ndarray, settings: SimHashSettings
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of keys within the maximum Hamming distance.

    A trie node is a range of sorted keys, and a node pair is two ranges plus their mismatch count.
    """

    @cache
    def cumulative_set_bits(depth: int) -> np.ndarray:
        return np.r_[
            0,
            np.cumsum(
                (keys >> np.uint64(FINGERPRINT_BITS - 1 - depth)) & np.uint64(1),
                dtype=np.int32,
            ),
        ]

    stack = [(0, root_pairs)]
    while stack:
        depth, pairs = stack.pop()
        left, left_end, right, right_end, _ = pairs
        is_leaf = (left_end - left == 1) & (right_end - right == 1)
        is_match = (
            np.bitwise_count(keys[left[is_leaf]] ^ keys[right[is_leaf]])
            <= settings.max_distance
        )
        yield left[is_leaf][is_match], right[is_leaf][is_match]
        left, left_end, right, right_end, mismatches = pairs[
            :, (left < left_end) & (right < right_end) & ~is_leaf
        ]
        if not len(left):
            continue
        ones = cumulative_set_bits(depth)
        left_split = left_end - ones[left_end] + ones[left]
        right_split = right_end - ones[right_end] + ones[right]
        may_differ = mismatches < settings.budget(depth + 1)
        children = np.hstack(
            [
                np.stack([left, left_split, right, right_split, mismatches]),
                np.stack([left_split, left_end, right_split, right_end, mismatches]),
                np.stack([left, left_split, right_split, right_end, mismatches + 1])[
                    :, may_differ
                ],
                np.stack([left_split, left_end, right, right_split, mismatches + 1])[
                    :, may_differ & (left != right)
                ],
            ]
        )
        for offset in range(0, children.shape[1], MAX_FRONTIER):
            stack.append((depth + 1, children[:, offset : offset + MAX_FRONTIER]))


def _compute_fingerprints(shingle_words: int, texts: list[bytes]) -> pa.Array:
    majority_bits = np.zeros((len(texts), FINGERPRINT_BITS), bool)
    for row, text in enumerate(texts):
        if words := text.lower().split():
            shingles = map(
                b" ".join,
                zip(
                    *[
                        words[offset:]
                        for offset in range(min(shingle_words, len(words)))
                    ]
                ),
            )
            hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
            bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(
                -1, FINGERPRINT_BITS
            )
            majority_bits[row] = bits.sum(axis=0, dtype=np.uint32) > len(hashes) // 2
    return pa.array(np.packbits(majority_bits, bitorder="little").view("<i8"))
