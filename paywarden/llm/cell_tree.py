"""Hierarchical splitting of oversized k-means cells, so that the vector index scales with the data.

A single level of centroids must be small enough to broadcast, so cell sizes would grow linearly with the input and
comparisons quadratically. Each oversized cell therefore gets its own centroids, fitted by one task on a bounded
sample. These centroids are stored in a table and replicated to each bounded chunk of the cell's vectors.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paywarden.llm.frames import checkpoint_to_parquet
from paywarden.llm.kmeans import Cells, to_unit_vectors
from paywarden.llm.tasks import ColumnBatch, map_groups
from paywarden.operators.skew import skew_aware_join

CELL_KEY_COLUMNS = ["label", "dimensions", "cell"]
MAX_PARTS, SAMPLE_PER_PART = 128, 40
PIECE_VECTORS = 8192
# Vectors probe several subcells, so split a cell only if at most this fraction of its comparisons remains.
MAX_REMAINING_WORK_RATIO = 1 / 3

_CELL_SPLIT_SCHEMA = "label string, dimensions int, cell bigint, pieces bigint, probes int, centroids array<float>"


def explode_cell_assignments(indexed_vectors: DataFrame) -> DataFrame:
    """Explode `cells` into one row per `cell`, with `resident` flagging the vector's primary (first) cell."""
    assignments = indexed_vectors.select("*", F.explode("cells").alias("cell"))
    return assignments.withColumn("resident", F.col("cell") == F.col("cells")[0])


@dataclass(frozen=True)
class CellSplitter:
    """Splits cells with more than `crowded_vectors` primary members into subcells of about `cell_vectors`.

    Each level targets the given `recall` for pairs whose cosine similarity equals `threshold`.
    """

    cell_vectors: int
    crowded_vectors: int
    threshold: float
    recall: float

    def divide(self, indexed_vectors: DataFrame) -> DataFrame:
        """Split oversized cells, returning only `node`, `copies`, `label`, `dimensions`, `embedding` and `cells`.

        A cell of tightly clustered vectors does not benefit from splitting and is left unchanged.
        """
        indexed_vectors = indexed_vectors.select(
            "node", "copies", "label", "dimensions", "embedding", "cells"
        )
        while (
            splits := self._divisions(explode_cell_assignments(indexed_vectors))
        ) is not None:
            indexed_vectors = checkpoint_to_parquet(
                _reassign_to_subcells(indexed_vectors, splits)
            )
        return indexed_vectors

    def _divisions(self, assignments: DataFrame) -> DataFrame | None:
        num_chunks = F.ceil(F.count("*") / PIECE_VECTORS).alias("pieces")
        cell_sizes = assignments.groupBy(CELL_KEY_COLUMNS).agg(
            F.count_if("resident").alias("residents"), num_chunks
        )
        oversized_cells = cell_sizes.filter(F.col("residents") > self.crowded_vectors)
        if oversized_cells.isEmpty():
            return None
        num_subcells = F.least(
            F.ceil(F.col("residents") / self.cell_vectors), F.lit(MAX_PARTS)
        )
        primary_members = skew_aware_join(
            assignments.filter("resident").select(
                *CELL_KEY_COLUMNS, "node", "embedding"
            ),
            oversized_cells,
            CELL_KEY_COLUMNS,
        )
        sample = primary_members.filter(
            F.pmod(F.xxhash64("node", "cell"), "residents")
            < num_subcells * SAMPLE_PER_PART
        )
        splits = checkpoint_to_parquet(
            map_groups(
                sample.withColumn("parts", num_subcells),
                CELL_KEY_COLUMNS,
                self._fit,
                _CELL_SPLIT_SCHEMA,
            )
        )
        return None if splits.isEmpty() else splits

    def _fit(self, sample: pa.RecordBatch) -> Iterator[ColumnBatch]:
        vectors = to_unit_vectors(
            sample.sort_by("node")["embedding"], sample["dimensions"][0].as_py()
        )
        # Two vectors with different primary cells may share only this cell, so one-way probing must meet the recall target.
        subcells = Cells.fit(
            vectors,
            sample["parts"][0].as_py(),
            self.threshold,
            self.recall,
            mutual=False,
        )
        if subcells.share_compared(vectors) <= MAX_REMAINING_WORK_RATIO:
            yield *[sample[name][:1] for name in (*CELL_KEY_COLUMNS, "pieces")], [
                subcells.probes
            ], [subcells.centroids.ravel()]


def _reassign_to_subcells(indexed_vectors: DataFrame, splits: DataFrame) -> DataFrame:
    to_reassign = skew_aware_join(
        explode_cell_assignments(indexed_vectors).select(
            *CELL_KEY_COLUMNS, "node", "embedding"
        ),
        splits.select(*CELL_KEY_COLUMNS, "pieces"),
        CELL_KEY_COLUMNS,
    )
    vectors = to_reassign.withColumn("piece", F.pmod(F.xxhash64("node"), "pieces"))
    centroids = splits.withColumn(
        "piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))
    )
    vectors_and_centroids = vectors.unionByName(centroids, allowMissingColumns=True)
    nearest_subcells = map_groups(
        vectors_and_centroids,
        [*CELL_KEY_COLUMNS, "piece"],
        _find_nearest_subcells,
        "node bigint, cell bigint, parts array<bigint>",
    )
    subcells_by_node = nearest_subcells.groupBy("node").agg(
        F.map_from_entries(F.collect_list(F.struct("cell", "parts"))).alias("parts")
    )

    def expand_cell(cell: Column) -> Column:
        return F.coalesce(
            F.transform(
                F.col("parts")[cell], lambda subcell: F.xxhash64(cell, subcell)
            ),
            F.array(cell),
        )

    joined = indexed_vectors.join(subcells_by_node, "node", "left")
    return joined.withColumn(
        "cells", F.flatten(F.transform("cells", expand_cell))
    ).drop("parts")


def _find_nearest_subcells(piece: pa.RecordBatch) -> Iterator[ColumnBatch]:
    split = piece.filter(piece["node"].is_null())
    vectors = piece.filter(piece["node"].is_valid())
    if len(vectors):
        centroids = (
            split["centroids"]
            .flatten()
            .to_numpy()
            .reshape(-1, split["dimensions"][0].as_py())
        )
        subcells = Cells(centroids, split["probes"][0].as_py())
        yield vectors["node"], vectors["cell"], subcells.visited(vectors["embedding"])
