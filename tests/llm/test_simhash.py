"""Tests for SimHash fingerprints, the trie join and clustering, checked against a brute-force all-pairs comparison."""

import random

import pytest

from paywarden.llm import plans
from paywarden.llm.components import EDGES_PER_TASK_CONF, assign_component_ids
from paywarden.llm.simhash import (
    SimHashSettings,
    drop_near_duplicates,
    build_near_duplicate_edges,
    cluster_by_simhash,
)
from paywarden.session import session_settings
from tests.llm import brute_force
from tests.llm.corpora import documents, create_df, sort_rows, generate_prose, read_rows
from tests.support import collect_sorted_tuples


@pytest.fixture(scope="module")
def odd_rows():
    rng = random.Random(1)
    long_text = generate_prose(rng, 200_000)
    duplicate_text = generate_prose(rng, 300)
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one",
        "two\x0bwords",
        "É a b",
        "é a b",
        "a\xa0b c d",
        long_text,
        f"{long_text} more",
    ]
    return [
        *enumerate(texts, -2),
        (20, duplicate_text),
        (20, duplicate_text),
        (20, duplicate_text.upper()),
        (None, duplicate_text),
        (None, "no id at all"),
    ]


def generate_clustered_fingerprints(seed: int) -> list[int]:
    """Generate random walks that flip a few bits per step, plus a dense cluster that varies in only ten bits."""
    rng = random.Random(seed)
    fingerprints = {0, 2**64 - 1, 2**63}
    for _ in range(40):
        current = rng.getrandbits(64)
        for _ in range(8):
            fingerprints.add(
                current := current
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
            )
    variable_bits = rng.sample(range(40), 10)
    return sorted(
        fingerprints
        | {
            current ^ sum(rng.getrandbits(1) << bit for bit in variable_bits)
            for _ in range(150)
        }
    )


@pytest.mark.parametrize(
    "settings",
    [
        SimHashSettings(max_distance=0),
        SimHashSettings(),
        SimHashSettings(max_distance=5),
        SimHashSettings(task_fingerprints=70),
    ],
)
def test_trie_join_components_match_brute_force(spark, largest_group, settings):
    fingerprints = generate_clustered_fingerprints(settings.max_distance)
    nodes_df = create_df(
        spark, [((value ^ 2**63) - 2**63,) for value in fingerprints], "node bigint"
    )
    edges = [
        [fingerprints.index(node % 2**64) for node in edge]
        for edge in collect_sorted_tuples(
            build_near_duplicate_edges(nodes_df, settings)
        )
    ]
    expected = brute_force.find_near_duplicate_pairs(
        fingerprints, settings.max_distance
    )
    assert brute_force.find_component_ids(
        fingerprints, edges
    ) == brute_force.find_component_ids(fingerprints, expected)
    assert largest_group() <= settings.task_fingerprints


def test_contracts_graph_exceeding_per_task_edge_limit(spark):
    nodes_df = spark.range(120).selectExpr(
        "id AS node", "nullif(1000 - id, 941) AS first_id"
    )
    edges_df = (
        spark.range(120)
        .filter("id % 60 > 0")
        .selectExpr("id AS node", "id - 1 AS peer")
    )
    with session_settings(spark, {EDGES_PER_TASK_CONF: "60"}):
        actual = collect_sorted_tuples(
            assign_component_ids(nodes_df, edges_df), "node", "component_id"
        )
    assert actual == [(node, 942 if node < 60 else 881) for node in range(120)]


def test_edge_case_clusters_match_brute_force(spark, odd_rows):
    actual = collect_sorted_tuples(
        cluster_by_simhash(documents(spark, odd_rows)),
        "doc_id",
        "fingerprint",
        "component_id",
    )
    actual_unsigned = [
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in actual
    ]
    assert sort_rows(actual_unsigned) == sort_rows(
        brute_force.compute_simhash_groups(odd_rows)
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [
        (3, "a b c"),
        (1, "A b c"),
        (1, "a  b c"),
        (1, "A b c"),
        (None, "a b c"),
        (None, "x"),
        (None, "x"),
    ]
    input_df = documents(
        spark, [*rows, (7, None), (8, ""), (9, "same id"), (9, "but another text")]
    )
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id") == [
        (None,),
        (1,),
        (7,),
        (9,),
        (9,),
    ]


def test_empty_input_produces_empty_output(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_simhash_components_match_brute_force(spark, sample_dir):
    reference = brute_force.compute_simhash_groups(
        read_rows(sample_dir, "documents", "doc_id", "text")
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in reference
    ]
    assert collect_sorted_tuples(
        plans.simhash_components(spark, sample_dir)
    ) == sort_rows(expected)
