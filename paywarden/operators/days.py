"""Helpers for processing transactions by arrival date."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paywarden.functions.times import DAY, start_of_day, utc_date


def list_arrival_days(transactions: DataFrame) -> list[date]:
    """Return the distinct UTC arrival dates in ascending order."""
    return sorted(
        day
        for (day,) in transactions.select(utc_date("arrived_at")).distinct().collect()
    )


def split_days_into_groups(
    days: Sequence[date], num_groups: int
) -> list[Sequence[date]]:
    """Split `days` into `num_groups` consecutive groups of nearly equal size."""
    return [
        days[len(days) * i // num_groups : len(days) * (i + 1) // num_groups]
        for i in range(num_groups)
    ]


def filter_date_range(
    df: DataFrame, days: Sequence[date], lead_in: timedelta = timedelta(0)
) -> DataFrame:
    """Filter to the date range spanned by `days`, plus a `lead_in` lookback. Supports predicate pushdown."""
    arrived_at = F.col("arrived_at")
    return df.filter(
        (arrived_at >= start_of_day(min(days)) - lead_in)
        & (arrived_at < start_of_day(max(days)) + DAY)
    )


def filter_by_arrival_dates(df: DataFrame, days: Sequence[date]) -> DataFrame:
    """Add `arrival_date` and keep only the rows that arrived on one of `days`."""
    return df.withColumn("arrival_date", utc_date("arrived_at")).filter(
        F.col("arrival_date").isin(list(days))
    )
