"""Confirmed fraud labels for transactions, from investigations and chargebacks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paywarden.operators.skew import skew_aware_join


def latest_label() -> Column:
    """Return an aggregate expression for the latest `is_fraud` label. Conflicting ties resolve to fraud."""
    last_fraud_labeled_at = F.max(F.when(F.col("is_fraud"), F.col("labeled_at")))
    return last_fraud_labeled_at.eqNullSafe(F.max("labeled_at")).alias("is_fraud")


def get_latest_labels(labels: DataFrame) -> DataFrame:
    """Return the latest label for each `txn_id`."""
    return labels.groupBy("txn_id").agg(latest_label())


def with_latest_label(
    transactions: DataFrame, labels: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each transaction to its latest `is_fraud` label. Use `how="left"` to keep unlabelled transactions."""
    return skew_aware_join(transactions, get_latest_labels(labels), ["txn_id"], how)
