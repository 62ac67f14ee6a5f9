"""Tests for repeated passage removal against a brute-force reference that indexes every window."""

import random

import duckdb
import pytest

from paywarden.llm import plans, plans_sql
from paywarden.llm.substrings import remove_repeated_passages
from paywarden.sources.tables import table_path
from tests.llm import brute_force
from tests.llm.corpora import documents, sort_rows, words
from tests.support import assert_same_rows, collect_sorted_tuples

RESULT_COLUMNS = ["doc_id", "n_words", "n_removed", "text"]


def generate_overlapping_documents(rng, window):
    """Yield documents built from overlapping slices of a few sources, one of them highly repetitive."""
    sources = [
        words(rng, 6 * window),
        words(rng, 3 * window),
        rng.choices("ab", [9, 1], k=6 * window),
    ]
    for doc_id in rng.sample(range(-50, 500), 120):
        spans = [
            rng.choice(sources)[rng.randrange(3 * window) :][
                : rng.randrange(3 * window)
            ]
            for _ in range(3)
        ]
        yield doc_id, "".join(
            word + rng.choice([" ", " ", "\n", "\t "])
            for span in spans
            for word in span
        )


@pytest.mark.parametrize(("window", "shard_words"), [(8, 60), (50, 100_000)])
def test_edge_cases_match_brute_force_across_shard_sizes(spark, window, shard_words):
    rng = random.Random(window)
    rows, long_text = list(generate_overlapping_documents(rng, window)), " ".join(
        words(rng, 30_000)
    )
    passage = " ".join(words(rng, window))
    long_word_text = " ".join(["x" * 500_000, *words(rng, window)])
    rows += [
        rows[0],
        rows[0],
        (rows[1][0], rows[2][1]),
        (None, rows[3][1]),
        (600, None),
        (601, ""),
        (602, " \n"),
    ]
    rows += [
        (None, passage),
        (603, f"{passage} {passage}"),
        (603, passage),
        (604, long_text),
        (605, f"new {long_text} end"),
    ]
    rows += [
        (606, long_word_text),
        (607, long_word_text),
        *((doc_id, rows[4][1]) for doc_id in range(700, 760)),
    ]
    result_df = remove_repeated_passages(documents(spark, rows), window, shard_words)
    assert collect_sorted_tuples(result_df, *RESULT_COLUMNS) == sort_rows(
        brute_force.remove_duplicate_substrings(rows, window)
    )


def test_documents_sharing_a_hot_passage_are_split_across_tasks(spark, largest_group):
    passage = " ".join(words(random.Random(0), 50))
    rows = [(doc_id, f"start{doc_id} {passage} end{doc_id}") for doc_id in range(600)]
    result_df = remove_repeated_passages(documents(spark, rows), shard_words=500)
    assert collect_sorted_tuples(
        result_df, *RESULT_COLUMNS
    ) == brute_force.remove_duplicate_substrings(rows, 50)
    assert largest_group() < 80


@pytest.mark.parametrize("rows", [[], [(1, "nothing  recurs")]])
def test_corpus_without_duplicates_matches_brute_force(spark, rows):
    assert collect_sorted_tuples(
        remove_repeated_passages(documents(spark, rows)), *RESULT_COLUMNS
    ) == brute_force.remove_duplicate_substrings(rows, 50)


def test_plan_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(sample_dir, "documents")).create_view(
            "documents"
        )
        expected = connection.sql(plans_sql.REPEATED_PASSAGES_SQL).to_arrow_table()
    assert any(expected["n_removed"].to_pylist())
    assert_same_rows(plans.repeated_passage_report(spark, sample_dir), expected)
