"""Strict parsing and lossless serialization of JSON objects.

Spark's parser is permissive: it ignores trailing content, parses the amount "48,75" as 4875 and coerces
`true` to the string "true". Payloads are therefore parsed into raw values first, and the format of each
value is then validated. The few values that remain ambiguous are parsed a second time.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from paywarden.functions.times import ISO_INSTANT_FORMAT, parse_instant
from paywarden.schemas import Field

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_damage",
}
_NUMBER_PATTERN = r"\A-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?\z"
# Matches how Spark renders an array, object, infinity, boolean or fractional number parsed as a string.
_MAYBE_NON_STRING_PATTERN = r'\A([\[{"]|true\z|false\z|-?\d+\.)'


def to_json_object(fields: Sequence[Field]) -> Column:
    """Serialize `fields` as a JSON object with exact amounts and microsecond UTC timestamps, omitting nulls."""
    record = F.struct(*[F.col(field.column).alias(field.name) for field in fields])
    return F.to_json(
        record,
        {
            "ignoreNullFields": "true",
            "timeZone": "UTC",
            "timestampFormat": ISO_INSTANT_FORMAT,
        },
    )


def parse_json_object(payload: Column, field_types: Mapping[str, str]) -> Column:
    """Parse the fields in `field_types` from `payload` into a struct. Validate it with `is_single_json_object`."""
    fields_ddl = ", ".join(
        f"`{name}` {data_type}" for name, data_type in field_types.items()
    )
    return F.from_json(payload, f"{fields_ddl}, _damage string", _STRICT_JSON_OPTIONS)


def is_single_json_object(parsed: Column, payload: Column) -> Column:
    """Check that `payload`, `parsed` into strings and variants, is one well-formed object with no trailing content.

    There is no trailing content if the first closing brace ends the payload. Otherwise the payload is wrapped in
    an array, followed by a sentinel containing its checksum. Any trailing content displaces the sentinel.
    """
    ends_at_first_brace = F.octet_length(
        F.substring_index(payload, "}", 1)
    ) + 1 == F.octet_length(payload)
    checksum = F.xxhash64(payload).cast("string")
    wrapped = F.concat(F.lit("["), payload, F.lit(',{"seal":'), checksum, F.lit("}]"))
    sentinel_matches = F.get(F.from_json(wrapped, "array<struct<seal: string>>"), 1)[
        "seal"
    ].eqNullSafe(checksum)
    return (
        parsed.isNotNull()
        & parsed["_damage"].isNull()
        & (ends_at_first_brace | sentinel_matches)
    )


def parse_unquoted_number(variant: Column) -> Column:
    """Return the value as a double if it is an unquoted JSON number, otherwise null."""
    data_type = F.schema_of_variant(variant)
    return F.when(
        data_type.isin("BIGINT", "DOUBLE") | data_type.startswith("DECIMAL"),
        variant.cast("string").try_cast("double"),
    )


def get_raw_type(field: Field) -> str:
    """Return the raw type of `field` for `parse_typed_value`. Decimals read as strings would pass through a double."""
    return "variant" if field.type.startswith("decimal") else "string"


def parse_typed_value(field: Field, raw: Column, payload: Column) -> Column:
    """Convert `raw` to the type of `field`, or null if its format is invalid."""
    text = raw.cast("string")
    if field.type == "string":
        is_string = (
            F.schema_of_variant(_extract_json_field(payload, field.name, "variant"))
            == "STRING"
        )
        return F.when(~text.rlike(_MAYBE_NON_STRING_PATTERN) | is_string, text)
    if field.type == "timestamp":
        return parse_instant(text)
    if field.type == "double":
        return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))
    # Handle extreme exponents by magnitude alone: rescaling 1e-999999999 as a decimal would fail the task.
    magnitude = F.abs(text.try_cast("double"))
    amount = (
        F.when(magnitude < 1e-9, F.lit(0).cast(field.type))
        .when(magnitude > 1e38, None)
        # A variant preserves full precision unless the number has an exponent or is very long.
        .when(
            F.schema_of_variant(raw) == "DOUBLE",
            _extract_json_field(payload, field.name, field.type),
        )
        .otherwise(text.try_cast(field.type))
    )
    return F.when(text.rlike(_NUMBER_PATTERN), amount)


def _extract_json_field(payload: Column, name: str, data_type: str) -> Column:
    return F.from_json(payload, f"`{name}` {data_type}")[name]
