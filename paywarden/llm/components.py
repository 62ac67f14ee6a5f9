"""Connected components over edges that upstream tasks have already reduced to spanning forests."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paywarden.llm.frames import checkpoint_to_parquet
from paywarden.llm.tasks import ColumnBatch, map_partitions
from paywarden.operators.graphs import connected_components
from paywarden.operators.skew import skew_aware_join

EDGES_PER_TASK_CONF = "spark.paywarden.llm.taskLinks"
DEFAULT_EDGES_PER_TASK = 250_000


class UnionFind:
    """Disjoint sets over `range(size)`. `roots` maps each element to the smallest member of its set."""

    def __init__(self, size: int) -> None:
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing `left[i]` and `right[i]` for each `i`."""
        while (disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[disjoint]]
            right = self.roots[right[disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self.roots[self.roots]) != self.roots).any():
                self.roots = grandparents


def assign_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the component `root` and `component_id` for each `node` in `edges` (`node`, `peer`).

    The component ID is the component's minimum `first_id` in `nodes`.

    The graph is contracted with joins until the remaining edge count is small enough to finish in a single task.
    """
    max_edges_per_task = int(
        nodes.sparkSession.conf.get(EDGES_PER_TASK_CONF, str(DEFAULT_EDGES_PER_TASK))
    )

    def try_finish_in_single_task(remaining_edges: DataFrame) -> DataFrame | None:
        if remaining_edges.count() > max_edges_per_task:
            return None
        return map_partitions(
            remaining_edges.coalesce(1),
            _find_partition_roots,
            "node bigint, root bigint",
        )

    members = checkpoint_to_parquet(
        connected_components(edges, try_finish_in_single_task).join(
            nodes.select("node", "first_id"), "node"
        )
    )
    component_ids = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return skew_aware_join(members, component_ids, ["root"]).select(
        "node", "root", "component_id"
    )


def _find_partition_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    edges = pa.Table.from_batches(list(batches))
    nodes, node_indices = np.unique(
        np.r_[edges["node"].to_numpy(), edges["peer"].to_numpy()], return_inverse=True
    )
    union_find = UnionFind(len(nodes))
    union_find.link(node_indices[: len(edges)], node_indices[len(edges) :])
    yield nodes, nodes[union_find.roots]
