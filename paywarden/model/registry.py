"""A versioned model registry for publishing trained models to a running stream."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from paywarden.model.classifier import FraudModel
from paywarden.sources import files


@dataclass(frozen=True)
class ModelRegistry:
    """A single-writer model directory. Versions are immutable and become visible only once fully written."""

    spark: SparkSession
    path: str

    def latest(self) -> int | None:
        """Return the latest version number, or None if nothing has been published."""
        markers = files.glob_paths(self.spark, f"{self.path}/_published-*")
        return max((int(marker.rpartition("-")[2]) for marker in markers), default=None)

    def publish(self, model: FraudModel) -> int:
        """Save `model` as the next version and return its number."""
        version = (self.latest() or 0) + 1
        model.save(f"{self.path}/version-{version}")
        files.touch(self.spark, f"{self.path}/_published-{version}")
        return version

    def load(self, version: int) -> FraudModel:
        """Load the model for a published `version`."""
        return FraudModel.load(self.spark, f"{self.path}/version-{version}")
