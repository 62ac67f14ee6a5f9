"""Tests for the positional index and contamination rule, checked against a brute-force n-gram scan."""

import random
from hashlib import sha256

from paywarden.llm import plans
from paywarden.llm.decontamination import (
    ContaminationRule,
    measure_contamination,
    drop_contaminated,
)
from paywarden.llm.phrase_index import PhraseIndex
from tests.llm import brute_force
from tests.llm.corpora import documents, create_df, sort_rows, generate_prose, read_rows
from tests.support import collect_sorted_tuples


def create_benchmark_df(spark, items):
    return create_df(spark, items, "item_id bigint, text string")


def generate_random_text(rng, num_words):
    return " ".join(
        rng.choices(["a", "A,", "b", "c_", "é", "É"], [9, 3, 5, 3, 1, 1], k=num_words)
    )


def test_handles_edge_cases_across_segments_and_query_blocks(spark):
    rng = random.Random(2)
    rows = [
        (doc_id, generate_random_text(rng, rng.randint(0, 40))) for doc_id in range(150)
    ]
    rows += [
        rows[3],
        (3, "a b"),
        (None, rows[5][1]),
        (200, None),
        (201, "?!"),
        (202, generate_prose(rng, 100_000) + " é É"),
    ]
    items = [
        (item_id, generate_random_text(rng, rng.randint(3, 9)))
        for item_id in range(5, 25)
    ]
    items += [
        items[0],
        (None, "c c c"),
        (30, None),
        (31, "..."),
        (32, "é É"),
        (33, "in no document"),
    ]
    index = PhraseIndex.build(documents(spark, rows), segment_bytes=500)
    contamination_df = measure_contamination(
        index, create_benchmark_df(spark, items), ContaminationRule(window_words=5)
    ).drop("text_key")
    assert collect_sorted_tuples(contamination_df) == sort_rows(
        brute_force.compute_contamination(rows, items, 5)
    )
    multi_block_df = index.search(create_benchmark_df(spark, items), 5, block_bytes=150)
    assert collect_sorted_tuples(multi_block_df) == collect_sorted_tuples(
        index.search(create_benchmark_df(spark, items), 5)
    )


def test_proximity_search_allows_gaps_within_slop(spark, tmp_path):
    rng, slop = random.Random(3), 2
    rows = [(doc_id, generate_random_text(rng, 30)) for doc_id in range(40)]
    items = [
        (item_id, generate_random_text(rng, rng.randint(1, 5))) for item_id in range(15)
    ]
    expected = []
    for doc_id, words in ((doc_id, brute_force.terms(text)) for doc_id, text in rows):
        for item_id, query_terms in (
            (item_id, brute_force.terms(text)) for item_id, text in items
        ):
            for start in (
                position
                for position, word in enumerate(words)
                if word == query_terms[0]
            ):
                window_iter = iter(
                    enumerate(words[start : start + len(query_terms) + slop], start + 1)
                )
                ends = [
                    next((end for end, word in window_iter if word == term), None)
                    for term in query_terms
                ]
                expected += (
                    [(doc_id, str(item_id), start, ends[-1])] if all(ends) else []
                )
    matches_df = PhraseIndex.build(documents(spark, rows), f"{tmp_path}/index").search(
        create_benchmark_df(spark, items), 5, slop
    )
    assert collect_sorted_tuples(
        matches_df, "doc_id", "item_id", "start", "end"
    ) == sorted(expected)


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    rows = [
        (1, "hit" + " x" * 19),
        (1, "hit" + " x" * 20),
        (None, "hit"),
        (None, None),
        (2, ""),
        (2, ""),
    ]
    input_df = documents(spark, rows)
    decontaminated_df = drop_contaminated(
        input_df, create_benchmark_df(spark, [(0, "Hit!")])
    )
    assert decontaminated_df.columns == input_df.columns
    assert collect_sorted_tuples(decontaminated_df, "doc_id", "text") == [
        (None, None),
        rows[1],
        (2, ""),
        (2, ""),
    ]


def test_handles_empty_documents_or_benchmark(spark):
    assert drop_contaminated(
        documents(spark, []), create_benchmark_df(spark, [(0, "a")])
    ).isEmpty()
    assert (
        drop_contaminated(
            documents(spark, [(0, "a")]), create_benchmark_df(spark, [])
        ).count()
        == 1
    )
    assert (
        drop_contaminated(
            documents(spark, [(0, None)]), create_benchmark_df(spark, [(0, None)])
        ).count()
        == 1
    )


def test_contamination_report_matches_brute_force(spark, sample_dir):
    rows = read_rows(sample_dir, "documents", "doc_id", "text")
    reference = brute_force.compute_contamination(
        rows, read_rows(sample_dir, "benchmark", "item_id", "text")
    )
    expected = [
        (*row[:3], len(row[3]), sha256(",".join(row[3]).encode()).hexdigest(), row[4])
        for row in reference
    ]
    assert any(row[-1] for row in expected)
    assert collect_sorted_tuples(
        plans.contamination_report(spark, sample_dir)
    ) == sorted(expected)
