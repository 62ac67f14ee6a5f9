"""High-precision NumPy reference implementation of the fraud model, used to validate the Spark fit."""

import math
from collections import Counter

import numpy as np

CATEGORICAL_COLUMNS = ("merchant_id", "location", "currency")


class ExactModel:
    def __init__(self, rows: list[dict], strength: float = 0.01) -> None:
        self.ranks = {}
        for column in CATEGORICAL_COLUMNS:
            counts = Counter(_known(row[column]) for row in rows)
            self.ranks[column] = {
                value: rank
                for rank, value in enumerate(
                    sorted(counts, key=lambda v: (-counts[v], v))
                )
            }
        features = self.features(rows)
        labels = _extract_labels(rows)
        self.mean = features.mean(axis=0)
        self.deviation = features.std(axis=0, ddof=1)
        self.l1, self.l2 = (
            np.array([0, 1, 1, 1, 1]) * strength * ratio for ratio in (0.8, 0.2)
        )
        self.scaled_weights = self._solve(self._design(rows), labels)
        penalty = (
            self.l1 @ np.abs(self.scaled_weights) + self.l2 @ self.scaled_weights**2 / 2
        )
        self.objective = self.log_loss(rows) + penalty

    def features(self, rows: list[dict]) -> np.ndarray:
        def encode_row(row: dict) -> list[float]:
            amount = float(row["amount"] or 0)
            ranks = [
                mapping.get(_known(row[column]), len(mapping))
                for column, mapping in self.ranks.items()
            ]
            return [amount if math.isfinite(amount) else 0.0, *ranks]

        return np.array([encode_row(row) for row in rows])

    def probabilities(self, rows: list[dict]) -> np.ndarray:
        return _sigmoid(self._design(rows) @ self.scaled_weights)

    def log_loss(self, rows: list[dict]) -> float:
        margins = self._design(rows) @ self.scaled_weights
        return float(
            np.mean(np.logaddexp(0, margins) - _extract_labels(rows) * margins)
        )

    def _design(self, rows: list[dict]) -> np.ndarray:
        scaled = (self.features(rows) - self.mean) / np.where(
            self.deviation > 0, self.deviation, np.inf
        )
        return np.column_stack([np.ones(len(rows)), scaled])

    def _solve(self, design: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Run proximal gradient descent to convergence, using the Lipschitz bound for a safe step size."""
        step_size = 1 / (
            np.linalg.eigvalsh(design.T @ design / len(labels)).max() / 4
            + self.l2.max()
        )
        weights = np.zeros(design.shape[1])
        while True:
            new_weights = weights - step_size * (
                design.T @ (_sigmoid(design @ weights) - labels) / len(labels)
                + self.l2 * weights
            )
            new_weights = np.sign(new_weights) * np.maximum(
                np.abs(new_weights) - step_size * self.l1, 0
            )
            if np.abs(new_weights - weights).max() < 1e-10:
                return new_weights
            weights = new_weights


def _known(value: str | None) -> str:
    return "UNKNOWN" if value is None else value


def _extract_labels(rows: list[dict]) -> np.ndarray:
    return np.array([row["label"] for row in rows], dtype=float)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))
