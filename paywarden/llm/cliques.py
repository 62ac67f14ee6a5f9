"""Detect cliques of near-duplicate vectors using the triangle inequality instead of pairwise dot products.

Two vectors within half the threshold angle of a common centroid are within the threshold angle of each other.
All vectors in such a spherical cap therefore form a clique, and its size alone determines each member's degree.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paywarden.llm.kmeans import normalised, to_unit_vectors
from paywarden.operators.skew import skew_aware_join

NO_CLIQUE = -1
# Number of sampled vectors tried as clique seeds. Cliques that no seed hits fall back to tiled comparison.
NUM_SEEDS = 256
# Safety margin on the membership cosine, so rounding errors never link a pair below the threshold.
COSINE_MARGIN = 1e-9


@dataclass(frozen=True)
class Cliques:
    """Up to NUM_SEEDS unit centroids and the minimum cosine similarity required for clique membership."""

    centres: np.ndarray
    min_cosine: float

    @classmethod
    def fit(cls, sample: np.ndarray, threshold: float, min_members: int) -> "Cliques":
        """Find cliques with at least `min_members` members in a shuffled sample of unit vectors."""
        min_cosine = float(np.sqrt((1 + threshold) / 2)) + COSINE_MARGIN
        centroids = []
        unassigned = np.ones(len(sample), bool)
        for seed in range(min(NUM_SEEDS, len(sample))):
            if (
                not unassigned[seed]
                or (
                    neighbours := unassigned & (sample @ sample[seed] >= threshold)
                ).sum()
                < min_members
            ):
                continue
            centroid = normalised((neighbours @ sample)[None])[0]
            if (
                members := unassigned & (sample @ centroid >= min_cosine)
            ).sum() >= min_members:
                centroids.append(centroid)
                unassigned &= ~members
        return cls(np.reshape(centroids, (-1, sample.shape[1])), min_cosine)

    def holding(self, vectors: np.ndarray) -> np.ndarray:
        """Return the ID of the first clique containing each unit vector, or NO_CLIQUE."""
        clique_ids = np.full(len(vectors), NO_CLIQUE, np.int32)
        for clique_id, centroid in enumerate(self.centres):
            clique_ids[
                (clique_ids == NO_CLIQUE) & (vectors @ centroid >= self.min_cosine)
            ] = clique_id
        return clique_ids

    def assigned(self, embeddings: pa.Array) -> pa.Array:
        """Apply `holding` to an Arrow list array. Vectors whose dimension differs from the centroids get NO_CLIQUE."""
        dimensions = self.centres.shape[1]
        clique_ids = self.holding(to_unit_vectors(embeddings, dimensions))
        clique_ids[embeddings.value_lengths().to_numpy() != dimensions] = NO_CLIQUE
        return pa.array(clique_ids)

    def collapsed(self, sample: np.ndarray) -> np.ndarray:
        """Replace each clique in the sample with its centroid, so k-means does not waste centroids splitting it."""
        return np.concatenate([sample[self.holding(sample) == NO_CLIQUE], self.centres])


def build_clique_edges(assignments: DataFrame) -> DataFrame:
    """Return `node`, one `peer` and the `links` count per clique member, given `node`, `copies`, `label`, `clique`."""
    members = assignments.filter(F.col("clique") != NO_CLIQUE).select(
        "node", "copies", "label", "clique"
    )
    totals = members.groupBy("label", "clique").agg(
        F.min("node").alias("peer"), F.sum("copies").alias("vectors")
    )
    joined = skew_aware_join(members, totals, ["label", "clique"])
    return joined.select(
        "node", "peer", (F.col("vectors") - F.col("copies")).alias("links")
    )
