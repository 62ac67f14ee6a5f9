"""Partition the unit sphere into cells by fitting spherical k-means on a bounded sample."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

ITERATIONS = 10
CALIBRATION_PAIRS = 2000
DOT_PRODUCTS_PER_BATCH = 2_000_000


@dataclass(frozen=True)
class Cells:
    """Unit centroids and the number of nearest cells each vector probes. The nearest is its primary cell."""

    centroids: np.ndarray
    probes: int

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        num_cells: int,
        threshold: float,
        recall: float,
        mutual: bool = True,
        seed: int = 0,
    ) -> "Cells":
        """Fit on unit vectors and calibrate the probe count to achieve `recall` for pairs exactly at `threshold`.

        Centroids are biased towards their training vectors, so 20% of the sample is held out to measure recall. With
        `mutual`, a pair is found if either vector probes the other's primary cell; otherwise only one direction counts.
        """
        rng = np.random.default_rng(seed)
        holdout, sample = np.split(
            rng.permutation(sample.astype(np.float32)), [len(sample) // 5]
        )
        centroids = sample[:num_cells]
        for _ in range(ITERATIONS):
            sums = np.zeros_like(centroids)
            np.add.at(sums, cls(centroids, 1).nearest(sample)[:, 0], sample)
            centroids = np.where(
                sums.any(axis=1, keepdims=True), normalised(sums), centroids
            )
        if len(holdout) < 2:
            return cls(centroids, len(centroids))
        ranks = _sample_probe_ranks(centroids, holdout, threshold, rng)
        return cls(
            centroids,
            int(
                np.quantile(
                    ranks.min(axis=1) if mutual else ranks, recall, method="higher"
                )
            )
            + 1,
        )

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cells each vector probes, with its primary cell first."""
        results = []
        batch_size = max(1, DOT_PRODUCTS_PER_BATCH // len(self.centroids))
        for start in range(0, len(vectors), batch_size):
            distances = (
                -vectors[start : start + batch_size].astype(np.float32)
                @ self.centroids.T
            )
            results.append(
                np.argpartition(distances, [0, self.probes - 1], axis=1)[
                    :, : self.probes
                ].astype(np.int32)
            )
        return np.concatenate(results)

    def visited(self, embeddings: pa.Array) -> pa.Array:
        """Apply `nearest` to an Arrow list array, returning a list of cell IDs per embedding."""
        probed_cells = self.nearest(
            to_unit_vectors(embeddings, self.centroids.shape[1])
        )
        return pa.ListArray.from_arrays(
            np.arange(len(embeddings) + 1) * self.probes,
            probed_cells.ravel().astype(np.int64),
        )

    def share_compared(self, vectors: np.ndarray) -> float:
        """Return the fraction of ordered pairs of `vectors` where the first probes the second's primary cell."""
        probed_cells = self.nearest(vectors)
        num_cells = len(self.centroids)
        primary_counts = np.bincount(probed_cells[:, 0], minlength=num_cells)
        probe_counts = np.bincount(probed_cells.ravel(), minlength=num_cells)
        return float(primary_counts @ probe_counts) / len(vectors) ** 2


def normalised(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise each row, avoiding overflow and underflow. Zero rows stay zero."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def to_unit_vectors(embeddings: pa.Array, dimensions: int) -> np.ndarray:
    """Convert an Arrow list array to float64 unit vectors, truncated or zero-padded to `dimensions`."""
    sizes = embeddings.value_lengths().to_numpy()
    values = embeddings.flatten().to_numpy().astype(float)
    if (sizes == dimensions).all():
        return normalised(values.reshape(-1, dimensions))
    indices = (np.cumsum(sizes) - sizes)[:, None] + np.arange(dimensions)
    return normalised(
        np.where(
            np.arange(dimensions) < sizes[:, None], values.take(indices, mode="clip"), 0
        )
    )


def _sample_probe_ranks(
    centroids: np.ndarray,
    sample: np.ndarray,
    threshold: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Generate pairs at cosine `threshold` and return each vector's probe rank for the other's primary cell."""
    anchors, others = sample[rng.integers(len(sample), size=(2, CALIBRATION_PAIRS))]
    orthogonal = normalised(
        others - anchors * (anchors * others).sum(axis=1, keepdims=True)
    )
    rotated = threshold * anchors + float(np.sqrt(1 - threshold**2)) * orthogonal
    ranks = []
    for left, right in zip(anchors, rotated):
        left, right = centroids @ left, centroids @ right
        ranks.append(
            [(left > left[right.argmax()]).sum(), (right > right[left.argmax()]).sum()]
        )
    return np.array(ranks)
