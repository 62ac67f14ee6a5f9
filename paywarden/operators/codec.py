"""Decode messages into typed rows and encode rows as messages. All functions support batch and streaming input.

Decoding never drops rows or fails on invalid input. It preserves the input columns, adds the decoded columns
and records any error in `reject_reason`, so a single bad message cannot fail a job.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paywarden.functions.json import (
    parse_unquoted_number,
    is_single_json_object,
    parse_json_object,
    get_raw_type,
    to_json_object,
    parse_typed_value,
)
from paywarden.schemas import (
    ALERT_FIELDS,
    ARCHIVE_FIELDS,
    MESSAGE_POSITION,
    TRANSACTION_FIELDS,
    Field,
)
from paywarden.sources.sizes import repartition_small_input

MALFORMED = "MALFORMED"
BAD_FIELD = "BAD_FIELD"
NO_USER = "NO_USER"
NO_AMOUNT = "NO_AMOUNT"


def decode(messages: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Decode `payload` strictly. All decoded fields are null for rows rejected as MALFORMED or BAD_FIELD.

    `bad_field` names the first field that fails validation.
    """
    parse_exprs, typed_exprs, validation_exprs, record_expr = (
        _build_strict_decode_exprs(tuple(fields))
    )
    validated_df = (
        repartition_small_input(messages)
        .withColumns(parse_exprs)
        .withColumns(typed_exprs)
        .withColumns(validation_exprs)
    )
    return validated_df.select(*messages.columns, record_expr)


def decode_transactions(messages: DataFrame) -> DataFrame:
    """Decode transactions for scoring, also marking unscorable rows as NO_USER or NO_AMOUNT."""
    decoded_df = decode(messages, TRANSACTION_FIELDS)
    return decoded_df.withColumn(
        "reject_reason", F.coalesce("reject_reason", unscorable_reason())
    )


def decode_alerts(messages: DataFrame) -> DataFrame:
    """Decode alerts. A missing score on a valid alert defaults to 0."""
    score = F.when(F.isnull("reject_reason"), F.coalesce("score", F.lit(0.0)))
    return decode(messages, ALERT_FIELDS).withColumn("score", score)


def decode_for_archive(
    messages: DataFrame, fields: Sequence[Field] = ARCHIVE_FIELDS
) -> DataFrame:
    """Decode each field independently without rejecting rows. Only unquoted numbers are parsed as amounts."""
    payload = F.col("payload")
    parsed = F.col("_parsed")
    raw_types = {
        field.name: "variant" if field.type == "double" else "string"
        for field in fields
    }
    parsed_df = repartition_small_input(messages).withColumn(
        "_parsed", parse_json_object(payload, raw_types)
    )
    parsed_df = parsed_df.withColumn(
        "_parsed", F.when(is_single_json_object(parsed, payload), parsed)
    )
    record_cols = [
        (
            parse_unquoted_number(parsed[f.name])
            if f.type == "double"
            else parsed[f.name]
        ).alias(f.column)
        for f in fields
    ]
    return parsed_df.select(*messages.columns, _pushdown_barrier(*record_cols))


def unscorable_reason() -> Column:
    """Return the reason the rules cannot score a transaction, or null if it is scorable."""
    return F.when(F.isnull("user_id"), NO_USER).when(F.isnull("amount"), NO_AMOUNT)


def drop_accepted_payloads(decoded_df: DataFrame) -> DataFrame:
    """Null out `payload` on accepted rows before storing or caching. Only quarantined rows need it."""
    return decoded_df.withColumn(
        "payload", F.when(F.isnotnull("reject_reason"), F.col("payload"))
    )


def filter_accepted(decoded_df: DataFrame) -> DataFrame:
    """Return the valid rows without the payload and rejection columns."""
    return decoded_df.filter(F.isnull("reject_reason")).drop(
        "payload", "reject_reason", "bad_field"
    )


def filter_rejected(decoded_df: DataFrame) -> DataFrame:
    """Return the messages to quarantine, with their partition, offset, payload and rejection reason."""
    rejected_df = decoded_df.filter(F.isnotnull("reject_reason"))
    return rejected_df.select(
        *MESSAGE_POSITION, "arrived_at", "payload", "reject_reason", "bad_field"
    )


def with_message_position(df: DataFrame, offset_col: str) -> DataFrame:
    """Add partition and offset columns for a single-partition topic, taking the offsets from `offset_col`."""
    return df.withColumns(
        {"topic_partition": F.lit(0).cast("bigint"), "topic_offset": F.col(offset_col)}
    )


def encode_transactions(transactions: DataFrame) -> DataFrame:
    """Encode each transaction as a JSON message keyed by `user_id`."""
    return _encode(transactions, TRANSACTION_FIELDS, F.col("user_id"))


def encode_alerts(alerts: DataFrame) -> DataFrame:
    """Encode each alert as a JSON message with a null key."""
    return _encode(alerts, ALERT_FIELDS, F.lit(None).cast("string"))


def _encode(df: DataFrame, fields: Sequence[Field], key: Column) -> DataFrame:
    return df.select(
        *MESSAGE_POSITION,
        "arrived_at",
        key.alias("msg_key"),
        to_json_object(fields).alias("payload"),
    )


@cache
def _build_strict_decode_exprs(
    fields: tuple[Field, ...],
) -> tuple[dict, dict, dict, Column]:
    """Build expressions to parse, cast, validate and project a record. Cached because every micro-batch needs them."""
    payload = F.col("payload")
    parsed = F.col("_parsed")
    typed_exprs = {"_is_object": is_single_json_object(parsed, payload)}
    bad_field = F.when(~F.col("_is_object"), None)
    for field in fields:
        typed_exprs[field.column] = parse_typed_value(
            field, parsed[field.name], payload
        )
        typed_exprs[f"_has_{field.column}"] = (
            parsed[field.name].cast("string").isNotNull()
        )
        bad_field = bad_field.when(
            F.col(f"_has_{field.column}") & F.isnull(field.column), field.name
        )
    is_valid = F.col("_is_object") & F.isnull("bad_field")
    reject_reason = (
        F.when(~F.col("_is_object"), MALFORMED)
        .when(~is_valid, BAD_FIELD)
        .alias("reject_reason")
    )
    record_cols = [
        F.when(is_valid, F.col(field.column)).alias(field.column) for field in fields
    ]
    parse_expr = parse_json_object(
        payload, {field.name: get_raw_type(field) for field in fields}
    )
    return (
        {"_parsed": parse_expr},
        typed_exprs,
        {"bad_field": bad_field},
        _pushdown_barrier(*record_cols, reject_reason, "bad_field"),
    )


def _pushdown_barrier(*columns: Column | str) -> Column:
    """Wrap `columns` in a single-row generator to block predicate pushdown.

    A pushed-down filter would duplicate the JSON parsing for every reference to a decoded column.
    """
    return F.inline(F.array(F.struct(*columns)))
