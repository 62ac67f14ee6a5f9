"""Brute-force reference implementations that compute the expected output of each operator."""

import re
from collections import defaultdict
from itertools import combinations

import numpy as np
from xxhash import xxh64_intdigest


def lowercase_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def find_component_ids(
    ids: list[int | None], edges: list[tuple[int, int]]
) -> list[int | None]:
    """Return the smallest non-null ID in each node's connected component. Edges are pairs of indices into `ids`."""
    components = [{node} for node in range(len(ids))]
    for left, right in edges:
        if components[left] is not components[right]:
            for node in (merged := components[left] | components[right]):
                components[node] = merged
    return [
        min((ids[node] for node in component if ids[node] is not None), default=None)
        for component in components
    ]


def compute_simhash(text: str | None, size: int = 3) -> int:
    words = split_on_whitespace(lowercase_ascii(text))
    shingles = (
        [words[start : start + size] for start in range(max(1, len(words) - size + 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_near_duplicate_pairs(
    fingerprints: list[int], max_distance: int
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(range(len(fingerprints)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]


def compute_simhash_groups(rows: list[tuple]) -> list[tuple]:
    ids = [doc_id for doc_id, _ in rows]
    fingerprints = [compute_simhash(text) for _, text in rows]
    return list(
        zip(
            ids,
            fingerprints,
            find_component_ids(ids, find_near_duplicate_pairs(fingerprints, 3)),
        )
    )


def compute_contamination(
    rows: list[tuple], benchmark_items: list[tuple], ngram_size: int = 13
) -> list[tuple]:
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        words = terms(text)
        for start in range(max(1, len(words) - ngram_size + 1) if words else 0):
            item_ids_by_ngram[tuple(words[start : start + ngram_size])].add(item_id)
    results = []
    lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        words = terms(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    hit_positions.update(range(start, start + length))
                    matched_ids.update(
                        str(matched_id)
                        for matched_id in item_ids
                        if matched_id is not None
                    )
        results.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(matched_ids),
                bool(hit_positions) and 20 * len(hit_positions) >= len(words),
            )
        )
    return results


def remove_duplicate_substrings(rows: list[tuple], ngram_size: int) -> list[tuple]:
    def build_ngrams(words: list[str]) -> list[str]:
        return [
            " ".join(words[start : start + ngram_size])
            for start in range(len(words) - ngram_size + 1)
        ]

    min_doc_id_by_ngram, results = {}, []
    for doc_id, text in rows:
        for ngram in (
            build_ngrams(split_on_whitespace(text)) if doc_id is not None else ()
        ):
            min_doc_id_by_ngram[ngram] = min(
                min_doc_id_by_ngram.get(ngram, doc_id), doc_id
            )
    for doc_id, text in rows:
        words, removed_positions = split_on_whitespace(text), set()
        for start, ngram in enumerate(
            build_ngrams(words) if doc_id is not None else ()
        ):
            if min_doc_id_by_ngram[ngram] < doc_id:
                removed_positions.update(range(start, start + ngram_size))
        deduplicated_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        results.append((doc_id, len(words), len(removed_positions), deduplicated_text))
    return results


def find_base_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(match: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def passes_luhn(match: str) -> bool:
        return (
            sum(
                sum(divmod(digit << i % 2, 10))
                for i, digit in enumerate(reversed(extract_digits(match)))
            )
            % 10
            == 0
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda match: 16 <= len(extract_digits(match)) <= 19 and passes_luhn(match),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 8 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def compute_embedding_groups(rows: list[tuple], threshold: float = 0.93) -> list[tuple]:
    indices_by_blocking_key = defaultdict(list)
    edges = []
    for index, (_, vector, label) in enumerate(rows):
        if (
            label is not None
            and vector
            and None not in vector
            and np.isfinite(vector).all()
            and any(vector)
        ):
            indices_by_blocking_key[label, len(vector)].append(index)
    for indices in indices_by_blocking_key.values():
        vectors = np.array([rows[index][1] for index in indices], float)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        edges += [
            (indices[a], indices[b])
            for a, b in np.argwhere(np.triu(vectors @ vectors.T >= threshold, 1))
        ]
    ids = [row[0] for row in rows]
    degrees = np.bincount(np.array(edges, int).ravel(), minlength=len(rows)).tolist()
    nodes = zip(ids, degrees, find_component_ids(ids, edges))
    return [
        (vec_id, degree, component_id, vec_id is not None and vec_id == component_id)
        for vec_id, degree, component_id in nodes
    ]
