"""Detect client retries: later arrivals with the same transaction id, user and amount."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paywarden.functions.text import has_text
from paywarden.operators.ordered import OrderedGroups, previous_non_null
from paywarden.schemas import FEED_POSITION

RETRY_KEY = ("txn_id", "user_id", "amount")


def with_previous_attempt(
    transactions: DataFrame, position_cols: Sequence[str] = FEED_POSITION
) -> DataFrame:
    """Add `previous_attempt_at`, the transaction's previous arrival time. Null for first attempts and blank ids."""
    retry_groups = OrderedGroups.of(
        transactions, RETRY_KEY, ["arrived_at", *position_cols]
    )
    attempts = retry_groups.add(
        transactions, previous_attempt_at=previous_non_null("arrived_at")
    )
    return attempts.withColumn(
        "previous_attempt_at", F.when(has_text("txn_id"), F.col("previous_attempt_at"))
    )
