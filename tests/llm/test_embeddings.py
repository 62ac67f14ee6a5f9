"""Tests for embedding clustering, checked against a brute-force all-pairs comparison."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from paywarden.llm import cell_tree, plans
from paywarden.llm.cell_tree import CellSplitter
from paywarden.llm.cliques import NO_CLIQUE, Cliques
from paywarden.llm.embeddings import CosineSettings, cluster_embeddings
from tests.llm import brute_force
from tests.llm.corpora import create_df, sort_rows, read_rows
from tests.support import collect_sorted_tuples

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def test_handles_edge_cases_and_dense_cluster_across_tiles(spark, largest_group):
    rng = np.random.default_rng(0)
    rows = [
        (vec_id, (np.ones(8) + rng.normal(0, 0.4, 8)).tolist(), vec_id % 2)
        for vec_id in range(300)
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows += [(400 + i, vector, 0) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (500, [1.0, 0.0], None),
        (501, [1.0, 0.0], None),
        (502, [1.0, 0.0], 0),
        (503, [1e30, 1e29], 0),
    ]
    rows += [
        rows[0],
        rows[0],
        (None, rows[1][1], 1),
        (None, [1.0], 7),
        (-1, rows[2][1], 0),
    ]
    clusters_df = cluster_embeddings(
        create_df(spark, rows, SCHEMA), CosineSettings(tile_vectors=40)
    )
    assert collect_sorted_tuples(clusters_df) == sort_rows(
        brute_force.compute_embedding_groups(rows)
    )
    assert largest_group() < 3 * 40


def test_multiple_cells_find_near_threshold_pairs_without_double_counting(spark):
    rng = np.random.default_rng(1)
    vectors = np.repeat(rng.normal(size=(600, 64)), 4, axis=0) + rng.normal(
        0, 0.27, (2400, 64)
    )
    rows = [(vec_id, vector.tolist(), 0) for vec_id, vector in enumerate(vectors)]
    clusters_df = cluster_embeddings(
        create_df(spark, rows, SCHEMA),
        CosineSettings(cell_vectors=20, sample_vectors=500),
    )
    degrees = np.array(collect_sorted_tuples(clusters_df, "vec_id", "n_links"))[:, 1]
    exact_degrees = np.array(
        [row[1] for row in brute_force.compute_embedding_groups(rows)]
    )
    assert (
        degrees <= exact_degrees
    ).all() and degrees.sum() >= 0.97 * exact_degrees.sum() > 2000


def test_split_cells_find_near_threshold_pairs_without_double_counting(
    spark, largest_group, monkeypatch
):
    monkeypatch.setattr(cell_tree, "PIECE_VECTORS", 500)
    rng = np.random.default_rng(2)
    vectors = np.repeat(rng.normal(size=(1000, 64)), 4, axis=0) + rng.normal(
        0, 0.27, (4000, 64)
    )
    rows = [(vec_id, vector.tolist(), 0) for vec_id, vector in enumerate(vectors)]
    settings = CosineSettings(max_cells=2, cell_vectors=20, crowded_vectors=600)
    degrees = np.array(
        collect_sorted_tuples(
            cluster_embeddings(create_df(spark, rows, SCHEMA), settings),
            "vec_id",
            "n_links",
        )
    )[:, 1]
    exact_degrees = np.array(
        [row[1] for row in brute_force.compute_embedding_groups(rows)]
    )
    assert (
        degrees <= exact_degrees
    ).all() and degrees.sum() >= 0.97 * exact_degrees.sum() > 4000
    assert largest_group() < len(rows) / 3


def test_splits_dispersed_cell_and_keeps_dense_cluster_intact(spark):
    rng = np.random.default_rng(3)
    vectors_by_label = {
        "spread": rng.normal(size=(2000, 32)),
        "near": 1 + rng.normal(0, 0.01, (2000, 32)),
    }
    labelled_vectors = [
        (label, vector.tolist())
        for label, vectors in vectors_by_label.items()
        for vector in vectors
    ]
    rows = [
        (node, 1, label, 32, vector, [7])
        for node, (label, vector) in enumerate(labelled_vectors)
    ]
    schema = "node bigint, copies bigint, label string, dimensions int, embedding array<double>, cells array<bigint>"
    split_df = CellSplitter(20, 600, 0.93, 0.99).divide(create_df(spark, rows, schema))
    cell_sizes_df = (
        split_df.groupBy("label", F.col("cells")[0])
        .count()
        .groupBy("label")
        .agg(F.sum("count"), F.max("count"))
    )
    dense_stats, dispersed_stats = collect_sorted_tuples(cell_sizes_df)
    assert dense_stats == ("near", 2000, 2000)
    assert dispersed_stats[1] == 2000 and dispersed_stats[2] <= 600


def test_clique_edges_to_neighbours_and_other_cliques_match_brute_force(spark):
    rng = np.random.default_rng(4)
    centroids = np.ones(8), np.r_[2.2, np.ones(7)]
    vectors = [
        centroid + rng.normal(0, noise, 8)
        for centroid in centroids
        for noise in (0.03, 0.03, 0.3) * 70
    ]
    rows = [
        (vec_id, vector.tolist(), vec_id % 2) for vec_id, vector in enumerate(vectors)
    ]
    rows += [
        rows[0],
        rows[0],
        (None, rows[1][1], 1),
        (900, [*rows[0][1], 9.0], 0),
        (901, rows[0][1], 5),
    ]
    clusters_df = cluster_embeddings(
        create_df(spark, rows, SCHEMA),
        CosineSettings(tile_vectors=30, clique_vectors=50),
    )
    assert collect_sorted_tuples(clusters_df) == sort_rows(
        brute_force.compute_embedding_groups(rows)
    )


def test_counts_dense_cluster_edges_without_tile_comparison(spark, largest_group):
    vectors = 1 + np.random.default_rng(5).normal(0, 0.02, (3000, 16))
    rows = [(vec_id, vector.tolist(), 0) for vec_id, vector in enumerate(vectors)] + [
        (3000, [-1.0] * 16, 1)
    ]
    expected = [(vec_id, 2999, 0, vec_id == 0) for vec_id in range(3000)] + [
        (3000, 0, 3000, True)
    ]
    assert (
        collect_sorted_tuples(cluster_embeddings(create_df(spark, rows, SCHEMA)))
        == expected
    )
    assert largest_group() == 1


@pytest.mark.parametrize("threshold", [0.1, 0.93, 0.999])
def test_min_clique_similarity_is_at_or_just_above_threshold(threshold):
    angles = np.random.default_rng(6).uniform(0, 2 * np.pi, 4000)
    unit_vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    clique_ids = Cliques.fit(unit_vectors, threshold, 20).holding(unit_vectors)
    cliques = [
        unit_vectors[clique_ids == clique_id]
        for clique_id in set(clique_ids) - {NO_CLIQUE}
    ]
    assert (
        threshold
        <= min((clique @ clique.T).min() for clique in cliques)
        < threshold + (1 - threshold) / 10
    )


@pytest.mark.parametrize("rows", [[], [(1, None, 1)], [(1, [2.0], 1)]])
def test_handles_empty_and_single_row_inputs(spark, rows):
    assert collect_sorted_tuples(
        cluster_embeddings(create_df(spark, rows, SCHEMA))
    ) == brute_force.compute_embedding_groups(rows)


def test_embedding_components_match_brute_force(spark, sample_dir):
    expected = brute_force.compute_embedding_groups(
        read_rows(sample_dir, "embeddings", "vec_id", "embedding", "label")
    )
    assert collect_sorted_tuples(
        plans.embedding_components(spark, sample_dir)
    ) == sorted(expected)
