"""Binary document labels and train/holdout splits."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Holdout:
    """Holds out documents where the CRC-32 of the stringified ID, modulo `folds`, equals `remainder`."""

    folds: int
    remainder: int

    def holds(self) -> Column:
        """Return whether each row is in the holdout set. Rows with a null `doc_id` are never held out."""
        return (F.crc32(F.col("doc_id").cast("string")) % self.folds).eqNullSafe(
            self.remainder
        )

    def training_labels(self, labels: DataFrame, label_col: str) -> DataFrame:
        """Return `doc_id` and `label` (from `label_col`) for rows in the training set."""
        return labels.filter(~self.holds()).select(
            "doc_id", F.col(label_col).alias("label")
        )


def clean_labels(labels: DataFrame) -> DataFrame:
    """Return one `label` per `doc_id`, dropping nulls, non-binary values and documents with conflicting labels."""
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)
    )
    label_ranges = valid_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    return label_ranges.filter(F.col("label") == F.col("highest")).select(
        "doc_id", F.col("label").cast("int")
    )
