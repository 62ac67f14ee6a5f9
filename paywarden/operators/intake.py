"""Fill in defaults for submitted transactions and build their receipts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paywarden.functions.money import currency_or_default
from paywarden.functions.text import deterministic_id, text_or_default
from paywarden.operators.codec import decode, with_message_position
from paywarden.schemas import MESSAGE_POSITION, TRANSACTION_FIELDS

# Status and message returned to the client for an accepted submission.
RECEIPT_STATUS = "ACCEPTED"
RECEIPT_MESSAGE = "Transaction submitted for fraud detection processing"


def requests_to_messages(requests: DataFrame) -> DataFrame:
    """Convert a request log (`request_id`, `received_at`, `payload`) to messages, using the request id as offset."""
    messages = with_message_position(requests, "request_id")
    return messages.select(
        *MESSAGE_POSITION, F.col("received_at").alias("arrived_at"), "payload"
    )


def fill_defaults(
    transactions: DataFrame, default_id: Column, now: Column
) -> DataFrame:
    """Apply defaults for a blank id, blank currency or null event time. Supplied values are left unchanged."""
    return transactions.withColumns(
        {
            "txn_id": text_or_default("txn_id", default_id),
            "currency": currency_or_default(),
            "event_time": F.coalesce("event_time", now),
        }
    )


def complete_submissions(submissions: DataFrame) -> DataFrame:
    """Decode submissions and fill in their defaults, keeping the client-supplied id in `given_id`.

    Generated ids are derived from the submission's position and arrival time. A random id could differ between
    the message and its receipt when a task is retried.
    """
    decoded = decode(submissions, TRANSACTION_FIELDS).withColumn(
        "given_id", text_or_default("txn_id", F.lit(None))
    )
    default_id = deterministic_id(F.unix_micros("arrived_at"), *MESSAGE_POSITION)
    return fill_defaults(decoded, default_id, now=F.col("arrived_at"))


def receipts(transactions: DataFrame) -> DataFrame:
    """Build one receipt per accepted transaction, keyed by its submission's position."""
    return transactions.select(
        *MESSAGE_POSITION,
        "given_id",
        "txn_id",
        F.lit(RECEIPT_STATUS).alias("receipt_status"),
        F.lit(RECEIPT_MESSAGE).alias("receipt_message"),
    )
