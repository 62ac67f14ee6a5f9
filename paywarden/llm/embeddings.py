"""Detect near-duplicate embeddings by cosine similarity within spherical k-means cells.

Identical vectors are deduplicated before comparison. Each vector is assigned to its nearest (primary) cell and also
probes the next nearest cells to catch pairs that cross a cell boundary. Oversized cells are split with another level
of k-means (see `cell_tree`). A cell's primary vectors are compared with all vectors that probe it, in tiles of bounded
size, so a cell that is still large produces more tiles without skipping any pairs. Each tile emits a link count and
one edge per vector instead of every pair. Links within a dense cluster of near-duplicates are counted without dot
products (see `cliques`), so only its pairs with other vectors need tiled comparison.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paywarden.llm.cell_tree import (
    CELL_KEY_COLUMNS,
    CellSplitter,
    explode_cell_assignments,
)
from paywarden.llm.cliques import NO_CLIQUE, Cliques, build_clique_edges
from paywarden.llm.components import UnionFind, assign_component_ids
from paywarden.llm.frames import checkpoint_to_parquet
from paywarden.llm.kmeans import Cells, to_unit_vectors
from paywarden.llm.tasks import ColumnBatch, map_groups, map_column_batches
from paywarden.llm.words import sizes_to_offsets
from paywarden.operators.skew import skew_aware_join
from paywarden.sources.tables import empty_dataframe

MATMUL_BATCH_ROWS = 256
# Bounds the element count of the sample, and therefore of the broadcast centroids, regardless of vector dimension.
MAX_SAMPLE_ELEMENTS = 8_000_000

# Two 64-bit hashes form a 128-bit key for each (label, vector) pair.
_CONTENT_KEY_COLUMNS = ["content_a", "content_b"]
_EDGE_SCHEMA = "node bigint, peer bigint, links bigint"


@dataclass(frozen=True)
class CosineSettings:
    """Similarity threshold and indexing parameters.

    The first index level is fitted on at most `sample_vectors` vectors and has at most `max_cells` cells. Within
    those limits, the largest label gets about `cell_vectors` vectors per cell. Cells larger than `crowded_vectors`
    are split into another level. At each level, vectors probe enough cells to achieve `recall` for pairs exactly at
    the threshold; recall is higher for closer pairs. Each tile has about `tile_vectors` vectors per side. The sample
    is also used to detect cliques of about `clique_vectors` vectors or more.
    """

    threshold: float = 0.93
    recall: float = 0.99
    cell_vectors: int = 512
    crowded_vectors: int = 16_384
    max_cells: int = 8192
    sample_vectors: int = 65_536
    tile_vectors: int = 2048
    clique_vectors: int = 512

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall <= 1):
            raise ValueError(f"out of range: {self}")


def cluster_embeddings(
    embeddings: DataFrame, settings: CosineSettings = CosineSettings()
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for each input row (`vec_id`, `embedding`, `label`).

    Vectors with the same label and dimension are linked if their double-precision cosine similarity meets the
    threshold. `component_id` is the minimum ID in the connected component, and the row with that ID is kept.

    Rows with a null label, or a vector that is null, empty, zero or has a null or non-finite element, have no links.
    Every row counts as a vector, so duplicate rows link to each other. Rows with a null ID are never kept. Other
    columns are ignored, and empty input produces empty output.
    """
    label = F.col("label").cast("string")
    is_valid = label.isNotNull() & _is_finite_nonzero(F.col("embedding"))
    content_hashes = [
        F.when(is_valid, F.xxhash64(F.lit(name), label, "embedding")).alias(name)
        for name in _CONTENT_KEY_COLUMNS
    ]
    hashed = embeddings.select(
        "vec_id", "embedding", label.alias("label"), *content_hashes
    )
    by_content = hashed.filter(F.col(_CONTENT_KEY_COLUMNS[0]).isNotNull()).groupBy(
        *_CONTENT_KEY_COLUMNS, "label", "embedding"
    )
    deduplicated = by_content.agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")
    )
    nodes = checkpoint_to_parquet(
        deduplicated.withColumn("node", F.monotonically_increasing_id())
    )
    edges = checkpoint_to_parquet(_build_similarity_edges(nodes, settings))
    node_degrees = nodes.join(
        edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    clustered = node_degrees.join(
        assign_component_ids(nodes, edges.select("node", "peer")), "node", "left"
    ).select(
        *_CONTENT_KEY_COLUMNS,
        (F.col("copies") - 1 + F.zeroifnull("links")).alias("n_links"),
        F.coalesce("component_id", "first_id").alias("component_id"),
    )
    joined = skew_aware_join(
        hashed.select("vec_id", *_CONTENT_KEY_COLUMNS),
        clustered.filter(F.col("n_links") > 0),
        _CONTENT_KEY_COLUMNS,
        "left",
    )
    component_id = F.coalesce("component_id", "vec_id")
    return joined.select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(F.col("vec_id") == component_id, F.lit(False)).alias("kept"),
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    return is_finite & F.exists(vector, lambda value: value != 0)


def _build_similarity_edges(nodes: DataFrame, settings: CosineSettings) -> DataFrame:
    label_stats = nodes.groupBy("label").agg(
        F.count("*").alias("count"), F.max(F.size("embedding")).alias("width")
    )
    num_nodes, max_label_size, max_dimensions = label_stats.agg(
        F.sum("count"), F.max("count"), F.max("width")
    ).first()
    if not num_nodes:
        return empty_dataframe(nodes.sparkSession, _EDGE_SCHEMA)
    sample_size = min(
        settings.sample_vectors, MAX_SAMPLE_ELEMENTS // max_dimensions + 1
    )
    downsampled = nodes.filter(
        F.pmod(
            _CONTENT_KEY_COLUMNS[0], F.lit(max(1, num_nodes // (2 * sample_size + 64)))
        )
        == 0
    )
    sample = (
        downsampled.orderBy(_CONTENT_KEY_COLUMNS[1])
        .limit(sample_size)
        .select("embedding")
        .toArrow()
    )
    vectors = sample["embedding"].combine_chunks()
    dimensions = pc.mode(vectors.value_lengths())[0]["mode"].as_py()
    num_cells = min(-(-max_label_size // settings.cell_vectors), settings.max_cells)
    unit_vectors = to_unit_vectors(vectors, dimensions)
    cliques = Cliques.fit(
        unit_vectors,
        settings.threshold,
        max(2, settings.clique_vectors * len(vectors) // num_nodes),
    )
    cells = Cells.fit(
        cliques.collapsed(unit_vectors), num_cells, settings.threshold, settings.recall
    )
    broadcast_cells = nodes.sparkSession.sparkContext.broadcast(cells)
    probed_cells = map_column_batches(
        lambda batch: broadcast_cells.value.visited(batch), "embedding", "array<bigint>"
    )
    assignments = nodes.select(
        "node", "copies", "label", "embedding", F.size("embedding").alias("dimensions")
    )
    assignments = checkpoint_to_parquet(assignments.withColumn("cells", probed_cells))
    if max_label_size > settings.crowded_vectors:
        splitter = CellSplitter(
            settings.cell_vectors,
            settings.crowded_vectors,
            settings.threshold,
            settings.recall,
        )
        assignments = splitter.divide(assignments)
    assignments = _assign_cliques(assignments, cliques)
    tiles = _assign_tiles(explode_cell_assignments(assignments), settings.tile_vectors)
    tile_edges = map_groups(
        tiles,
        [*CELL_KEY_COLUMNS, "row", "column"],
        partial(_compare_tile_vectors, settings.threshold),
        _EDGE_SCHEMA,
    )
    return (
        tile_edges.unionByName(build_clique_edges(assignments))
        if len(cliques.centres)
        else tile_edges
    )


def _assign_cliques(assignments: DataFrame, cliques: Cliques) -> DataFrame:
    if not len(cliques.centres):
        return assignments.withColumn("clique", F.lit(NO_CLIQUE))
    broadcast_cliques = assignments.sparkSession.sparkContext.broadcast(cliques)
    clique_id = map_column_batches(
        lambda batch: broadcast_cliques.value.assigned(batch), "embedding", "int"
    )
    return checkpoint_to_parquet(assignments.withColumn("clique", clique_id))


def _assign_tiles(probes: DataFrame, tile_vectors: int) -> DataFrame:
    """Tile each cell, replicating each primary vector across one `row` and every vector down one `column`.

    The last rows and columns are reserved for the cell's largest clique (`core`). Core-to-core tiles are skipped.
    """
    is_primary = F.col("resident")
    in_core = F.col("clique").eqNullSafe(F.col("core"))

    def hash_to_bucket(axis: str) -> Column:
        core_bucket, non_core_bucket = (
            F.pmod(F.xxhash64("node"), F.nullifzero(size))
            for size in (f"core_{axis}", axis)
        )
        return F.when(in_core, F.col(axis) + core_bucket).otherwise(non_core_bucket)

    def list_tiles(axis: str, make_tile: Callable[[Column], Column]) -> Column:
        num_tiles = F.col(axis) + F.when(in_core, 0).otherwise(F.col(f"core_{axis}"))
        return F.transform(
            F.array_repeat(F.lit(0), num_tiles.cast("int")),
            lambda _, i: make_tile(i.cast("bigint")),
        )

    row = hash_to_bucket("rows")
    column = hash_to_bucket("columns")
    column_tiles = list_tiles(
        "rows", lambda i: F.struct(i.alias("row"), column.alias("column"))
    )
    row_tiles = list_tiles(
        "columns", lambda i: F.struct(row.alias("row"), i.alias("column"))
    )
    probes_with_grid = skew_aware_join(
        probes, _compute_tile_grids(probes, tile_vectors), CELL_KEY_COLUMNS
    )
    exploded = probes_with_grid.select(
        "*",
        F.inline(
            F.when(is_primary, F.array_union(column_tiles, row_tiles)).otherwise(
                column_tiles
            )
        ),
    )
    side_flags = (is_primary & (F.col("row") == row)).alias("in_row"), (
        F.col("column") == column
    ).alias("in_column")
    return exploded.select(*probes.columns, "row", "column", *side_flags)


def _compute_tile_grids(probes: DataFrame, tile_vectors: int) -> DataFrame:
    """Return each cell's `core` (or null) and grid sizes: `core_rows`, `core_columns` and non-core `rows`, `columns`."""
    clique_sizes = probes.groupBy(*CELL_KEY_COLUMNS, "clique").agg(
        F.count_if("resident").alias("rows"), F.count("*").alias("columns")
    )
    largest_clique = F.max(
        F.when(F.col("clique") != NO_CLIQUE, F.struct("columns", "rows", "clique"))
    )
    grid_sizes = []
    for axis in ("rows", "columns"):
        core_size = F.zeroifnull(largest_clique[axis])
        grid_sizes.append(F.ceil(core_size / tile_vectors).alias(f"core_{axis}"))
        grid_sizes.append(F.ceil((F.sum(axis) - core_size) / tile_vectors).alias(axis))
    return clique_sizes.groupBy(CELL_KEY_COLUMNS).agg(
        largest_clique["clique"].alias("core"), *grid_sizes
    )


def _compare_tile_vectors(
    threshold: float, tile: pa.RecordBatch
) -> Iterator[ColumnBatch]:
    vectors = to_unit_vectors(tile["embedding"], tile["dimensions"][0].as_py())
    nodes, copies, cliques = (
        tile[name].to_numpy() for name in ("node", "copies", "clique")
    )
    primary_cells, probe_matrix = _build_probe_matrix(tile["cells"])
    row_indices, column_indices = (
        np.flatnonzero(tile[side].to_numpy(zero_copy_only=False))
        for side in ("in_row", "in_column")
    )
    column_vectors = vectors[column_indices].T
    link_counts = np.zeros(len(tile), np.int64)
    union_find = UnionFind(len(tile))
    for start in range(0, len(row_indices), MATMUL_BATCH_ROWS):
        batch_indices = row_indices[start : start + MATMUL_BATCH_ROWS]
        rows, columns = np.nonzero(vectors[batch_indices] @ column_vectors >= threshold)
        left = batch_indices[rows]
        right = column_indices[columns]
        # If the left vector also probes the right vector's primary cell, the pair appears twice. Count it only once.
        pair_mask = (nodes[left] < nodes[right]) | ~probe_matrix[
            left, primary_cells[right]
        ]
        pair_mask &= (cliques[left] == NO_CLIQUE) | (cliques[left] != cliques[right])
        left, right = left[pair_mask], right[pair_mask]
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        union_find.link(left, right)
    linked_indices = np.flatnonzero(link_counts)
    yield nodes[linked_indices], nodes[union_find.roots[linked_indices]], link_counts[
        linked_indices
    ]


def _build_probe_matrix(cells: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's tile-local primary cell index and a boolean (vector, primary cell) probe matrix."""
    sizes = cells.value_lengths().to_numpy()
    probed_cells = cells.flatten().to_numpy()
    unique_cells, primary_cells = np.unique(
        probed_cells[sizes_to_offsets(sizes)[:-1]], return_inverse=True
    )
    vector_indices = np.repeat(np.arange(len(cells)), sizes)
    is_primary = np.isin(probed_cells, unique_cells)
    probe_matrix = np.zeros((len(cells), len(unique_cells)), bool)
    probe_matrix[
        vector_indices[is_primary],
        np.searchsorted(unique_cells, probed_cells[is_primary]),
    ] = True
    return primary_cells, probe_matrix
