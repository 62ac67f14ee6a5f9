"""Graph algorithms built on joins and aggregations. High-degree nodes are pre-aggregated and salted in joins."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paywarden.operators.skew import LookupTable, Salting, skew_aware_join
from paywarden.sources.scratch import materialize


def connected_components(
    edges: DataFrame, solver: Callable[[DataFrame], DataFrame | None] | None = None
) -> DataFrame:
    """Label each `node` with the `root` of its connected component, given undirected edges (`node`, `peer`).

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020): each node merges into the neighbour with
    the smallest hash, so the graph shrinks by a constant fraction per iteration regardless of its diameter.
    Self-loops are ignored. `solver` runs before each iteration and may return the components to stop early.
    """
    levels = []
    edges = materialize(_normalize_edges(edges))
    roots = None
    while not edges.isEmpty():
        if solver and (roots := solver(edges)) is not None:
            break
        root_lookup = LookupTable.of(_choose_representatives(edges, seed=len(levels)))
        levels.append(root_lookup)
        relabeled = root_lookup.join_to(edges, ["node"]).select(
            F.col("peer").alias("node"), F.col("root").alias("peer")
        )
        contracted = root_lookup.join_to(
            relabeled, ["node"], key_source=edges.select(F.col("peer").alias("node"))
        )
        edges = materialize(
            _normalize_edges(contracted.select(F.col("root").alias("node"), "peer"))
        )
    if roots is None:
        roots = levels.pop().rows if levels else edges.withColumnRenamed("peer", "root")
    for level in reversed(levels):
        joined = skew_aware_join(
            level.rows, roots.toDF("root", "final_root"), ["root"], "left"
        )
        roots = joined.select("node", F.coalesce("final_root", "root").alias("root"))
    return roots


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("node", "peer").alias("node"), F.greatest("node", "peer").alias(
        "peer"
    )
    return edges.filter(F.col("node") != F.col("peer")).select(*endpoints).distinct()


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def hash_priority(endpoint: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("draw"),
            F.col(endpoint).alias("owner"),
        )

    endpoints = F.explode(F.array("node", "peer")).alias("node")
    candidates = edges.select(
        F.least(hash_priority("node"), hash_priority("peer")).alias("lot"), endpoints
    )
    return candidates.groupBy("node").agg(F.min("lot")["owner"].alias("root"))


def propagate_scores(
    edges: DataFrame, src: str, dst: str, seed: str, iterations: int, reset_prob: float
) -> DataFrame:
    """Propagate `seed` scores over a bipartite graph of distinct edges, as in personalised PageRank.

    In each iteration, a `dst` node takes the mean `value` of its `src` neighbours. Each `src` node then takes a
    weighted average of its seed (weight `reset_prob`) and the mean of its `dst` neighbours. Returns each `src`
    node's seed, degree (`links`) and final `value`.

    The edges are partitioned and cached once per direction, so each iteration shuffles only the scores.
    """
    src_salting = Salting.of(edges, [src])
    dst_salting = Salting.of(edges, [dst])
    edges_by_src = _laid_out(edges.select(src, dst), src_salting)
    edges_by_dst = _laid_out(edges, dst_salting)
    try:
        degree = F.count("*").alias("links")
        src_scores = (
            edges.groupBy(src, seed).agg(degree).withColumn("value", F.col(seed))
        )
        for _ in range(iterations):
            messages_to_dst = src_salting.join(
                edges_by_src, src_scores.select(src, "value"), "inner"
            )
            dst_scores = messages_to_dst.groupBy(dst).agg(F.avg("value").alias("value"))
            score = reset_prob * F.col(seed) + (1 - reset_prob) * F.avg("value")
            messages_to_src = dst_salting.join(edges_by_dst, dst_scores, "inner")
            src_scores = materialize(
                messages_to_src.groupBy(src, seed).agg(degree, score.alias("value"))
            )
        return src_scores
    finally:
        edges_by_src.unpersist()
        edges_by_dst.unpersist()


def _laid_out(edges: DataFrame, salting: Salting) -> DataFrame:
    keys = salting.join_keys
    return (
        salting.spread(edges).repartition(*keys).sortWithinPartitions(*keys).persist()
    )
