"""Column expressions for timestamps. Day, hour and minute boundaries are always in UTC."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

ISO_INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"

_ISO_MINUTE_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d"
_ISO_ZONE_PATTERN = r"(Z|[+-]\d\d(:?\d\d)?)\z"
_EPOCH_SECONDS_OF_YEARS_1_TO_9999 = (-62_135_596_800, 253_402_300_799)


def to_micros(duration: timedelta) -> int:
    """Convert `duration` to microseconds."""
    return duration // MICROSECOND


def to_interval_string(duration: timedelta) -> str:
    """Format `duration` as an interval string for Spark windows, watermarks and triggers."""
    return f"{to_micros(duration)} microseconds"


def start_of_day(day: date) -> datetime:
    """Return midnight UTC at the start of `day`."""
    return datetime.combine(day, time(), UTC)


def period_index(epoch_micros: Column, duration: timedelta) -> Column:
    """Return the index, counted from the Unix epoch, of the `duration`-long period containing `epoch_micros`."""
    period_micros = F.lit(to_micros(duration))
    return F.call_function(
        "div", epoch_micros - F.pmod(epoch_micros, period_micros), period_micros
    )


def period_start(timestamp: Column | str, duration: timedelta) -> Column:
    """Truncate `timestamp` to the start of its minute, hour or other `duration`-long period."""
    return F.timestamp_micros(
        period_index(F.unix_micros(timestamp), duration) * to_micros(duration)
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of `timestamp`."""
    return F.date_from_unix_date(
        period_index(F.unix_micros(timestamp), DAY).cast("int")
    )


def parse_instant(text: Column) -> Column:
    """Parse ISO-8601 with a UTC offset (truncated to microseconds) or integer epoch seconds. Otherwise return null.

    The format is validated first because a plain cast would assume a time zone for timestamps without one.
    """
    with_seconds = F.overlay(text, F.lit(":00"), len("yyyy-MM-ddTHH:mm") + 1, 0)
    epoch_seconds = text.try_cast("bigint")
    is_epoch = text.rlike(r"\A-?\d+\z") & epoch_seconds.between(
        *_EPOCH_SECONDS_OF_YEARS_1_TO_9999
    )
    return (
        F.when(
            text.rlike(_ISO_MINUTE_PATTERN + r":\d\d(\.\d+)?" + _ISO_ZONE_PATTERN),
            text.try_cast("timestamp"),
        )
        .when(
            text.rlike(_ISO_MINUTE_PATTERN + _ISO_ZONE_PATTERN),
            with_seconds.try_cast("timestamp"),
        )
        .when(is_epoch, F.timestamp_seconds(epoch_seconds))
    )
