"""Trailing window aggregates for each row.

A row's window contains the row itself and the earlier rows with the same key that are less than one span
old. Rows with equal timestamps are included in tiebreaker order, which a plain range frame cannot express.
A trailing sum is therefore computed as the running sum of added values minus the running sum of expired
values, which takes linear time after the sort regardless of window size.

Skewed keys are split at two levels. Rows are bucketed by time, with lookback rows copied from the previous
bucket, which needs no extra pass. `OrderedGroups` splits any bucket that is still too large into chunks.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paywarden.functions.times import to_micros, period_index
from paywarden.operators.ordered import (
    IS_SKEWED_COL,
    OrderedGroups,
    RunningAggregate,
    following,
    previous_non_null,
    running_sum,
)
from paywarden.operators.skew import fits_single_task
from paywarden.schemas import TOTAL_TYPE
from paywarden.sources.scratch import materialize

SPANS_PER_BUCKET = 15

TIME_COL = "_clock"
_TICK_COL = "_tick"
_TIME_BUCKET_COL = "_slab"
_LOOKBACK_COL = "_lead_in"
_DELAY_COL = "_delay"
_PREV_SEEN_COL = "_seen_before"
_NEXT_SEEN_COL = "_seen_next"


@dataclass(frozen=True)
class TrailingAggregate:
    """A trailing sum where each row adds `enters` at its timestamp and subtracts `leaves` one `span` later."""

    enters: Column
    leaves: Column
    span: timedelta
    type: str


WindowAggregate = TrailingAggregate | RunningAggregate


def trailing_total(amount: Column, span: timedelta) -> TrailingAggregate:
    """Return an aggregate for the exact sum of `amount` over the window."""
    return TrailingAggregate(amount, amount, span, TOTAL_TYPE)


def trailing_count(span: timedelta, weight: Column | None = None) -> TrailingAggregate:
    """Count the rows in the window, optionally weighted by `weight`. A boolean weight counts as 1 or 0."""
    weight = F.lit(1) if weight is None else weight.cast("bigint")
    return TrailingAggregate(weight, weight, span, "bigint")


def trailing_distinct(column: str, span: timedelta) -> TrailingAggregate:
    """Count the distinct non-null values in the window exactly. Must be used after `Timeline.per(column)`.

    A value is added if it did not occur in the preceding span and expires once it has not recurred for a
    full span, so the distinct values never need to be collected into a set.
    """

    def is_full_span_gap(gap: Column) -> Column:
        return (F.isnotnull(column) & (gap.isNull() | (gap >= to_micros(span)))).cast(
            "int"
        )

    time_us = F.col(TIME_COL)
    return TrailingAggregate(
        is_full_span_gap(time_us - F.col(_PREV_SEEN_COL)),
        is_full_span_gap(F.col(_NEXT_SEEN_COL) - time_us),
        span,
        "bigint",
    )


@dataclass(frozen=True)
class Timeline:
    """A builder for trailing and running aggregates over time-ordered rows."""

    laid_out: DataFrame
    groups: OrderedGroups
    reach: timedelta | None
    costly: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        time_us: Column,
        tiebreakers: Sequence[str],
        reach: timedelta | None = None,
        costly: bool = False,
        light: bool = False,
    ) -> "Timeline":
        """Build a timeline partitioned by `keys` and ordered by `time_us` (microseconds), then `tiebreakers`.

        `reach` is the maximum lookback of any aggregate, if bounded. Set `costly` if materializing `df` is
        cheaper than recomputing it. Set `light` if no key is skewed, to skip skew detection.
        """
        if costly and not fits_single_task(df):
            df, costly = materialize(df), False
        # Use two ticks per microsecond: rows expire on the first and are added on the second.
        df = df.withColumn(TIME_COL, time_us).withColumn(
            _TICK_COL, 2 * F.col(TIME_COL) + 1
        )
        if reach is not None:
            first_bucket = period_index(F.col(TIME_COL), reach * SPANS_PER_BUCKET)
            last_bucket = period_index(
                F.col(TIME_COL) + (to_micros(reach) - 1), reach * SPANS_PER_BUCKET
            )
            buckets = F.when(
                first_bucket == last_bucket, F.array(first_bucket)
            ).otherwise(F.array(first_bucket, last_bucket))
            df = df.select(
                "*", F.posexplode(buckets).alias(_LOOKBACK_COL, _TIME_BUCKET_COL)
            )
            # Sort by bucket first: numbers compare faster than ids, which usually share a prefix.
            keys = [_TIME_BUCKET_COL, *keys]
        order = [_TICK_COL, *tiebreakers]
        return cls(
            df,
            OrderedGroups(keys, order) if light else OrderedGroups.of(df, keys, order),
            reach,
            costly,
        )

    def add(self, **aggregates: WindowAggregate) -> "Timeline":
        """Add one column per named aggregate."""
        return self._extended(self.laid_out, self.groups, aggregates)

    def per(self, column: str, **aggregates: WindowAggregate) -> "Timeline":
        """Add `aggregates` computed with `column` as an extra partition key."""
        keys = [*self.groups.keys, column]
        order = self.groups.order
        aggregates = {
            _PREV_SEEN_COL: previous_non_null(TIME_COL),
            _NEXT_SEEN_COL: following(TIME_COL),
            **aggregates,
        }
        if self.groups.is_cut:
            return self._extended(
                self.laid_out, OrderedGroups.of(self.laid_out, keys, order), aggregates
            )
        # Subgroups of unskewed groups need no skew handling, and one shuffle on the parent keys serves both.
        return self._extended(
            self.laid_out.repartition(*self.groups.keys),
            OrderedGroups(keys, order),
            aggregates,
        )

    def rows(self) -> DataFrame:
        """Return the original rows with the aggregate columns added so far."""
        df = self.laid_out
        if self.reach is not None:
            df = df.filter(F.col(_LOOKBACK_COL) == 0)
        return df.drop(
            TIME_COL,
            _TICK_COL,
            _TIME_BUCKET_COL,
            _LOOKBACK_COL,
            _PREV_SEEN_COL,
            _NEXT_SEEN_COL,
        )

    def _extended(
        self,
        df: DataFrame,
        groups: OrderedGroups,
        aggregates: Mapping[str, WindowAggregate],
    ) -> "Timeline":
        for name, agg in aggregates.items():
            if (
                self.reach is not None
                and isinstance(agg, TrailingAggregate)
                and agg.span > self.reach
            ):
                raise ValueError(
                    f"{name} looks back {agg.span}, beyond the timeline's reach of {self.reach}"
                )
        if self.costly and groups.is_cut:
            df = materialize(df)
        return replace(
            self, laid_out=_add_aggregates(df, groups, aggregates), costly=True
        )


def _add_aggregates(
    df: DataFrame, groups: OrderedGroups, aggregates: Mapping[str, WindowAggregate]
) -> DataFrame:
    trailing_aggs = {
        name: agg
        for name, agg in aggregates.items()
        if isinstance(agg, TrailingAggregate)
    }
    running_aggs = {
        name: agg for name, agg in aggregates.items() if name not in trailing_aggs
    }
    columns = [*df.columns, *running_aggs]
    needs_expiry_rows = groups.is_cut and bool(trailing_aggs)
    if needs_expiry_rows:
        df, groups, trailing_aggs = _with_expiry_rows(df, groups, trailing_aggs)
    running_aggs |= {
        f"_entered_{name}": running_sum(agg.enters)
        for name, agg in trailing_aggs.items()
    }
    running_aggs |= {
        f"_left_{name}": _expired_sum(agg) for name, agg in trailing_aggs.items()
    }
    result = groups.add(df, **running_aggs)
    if needs_expiry_rows:
        result = result.filter(F.col(_DELAY_COL) == 0)
    trailing_columns = [
        (F.zeroifnull(f"_entered_{name}") - F.zeroifnull(f"_left_{name}"))
        .cast(agg.type)
        .alias(name)
        for name, agg in trailing_aggs.items()
    ]
    return result.select(*columns, *trailing_columns)


def _expired_sum(agg: TrailingAggregate) -> RunningAggregate:
    """Return the running sum of expired values within the current chunk."""
    frame = (Window.unboundedPreceding, -2 * to_micros(agg.span))
    return RunningAggregate(
        lambda window: F.sum(agg.leaves).over(
            window.orderBy(_TICK_COL).rangeBetween(*frame)
        )
    )


def _with_expiry_rows(
    df: DataFrame, groups: OrderedGroups, trailing_aggs: Mapping[str, TrailingAggregate]
) -> tuple[DataFrame, OrderedGroups, dict[str, TrailingAggregate]]:
    """For each row in a skewed group, add one expiry row per span that subtracts its contribution.

    A row may expire in a later chunk than the one it was added in. Its expiry row sorts into that chunk, which
    reduces the trailing sum to a single running sum. To keep expiry rows small, all input columns except the
    partition and sort keys are null.
    """
    delays = {agg.span: 2 * to_micros(agg.span) - 1 for agg in trailing_aggs.values()}
    tick_offsets = F.when(F.col(IS_SKEWED_COL), F.lit([0, *delays.values()])).otherwise(
        F.lit([0])
    )
    is_original = F.col(_DELAY_COL) == 0
    columns = {
        name: F.when(is_original, F.col(name))
        for name in df.drop(*groups.keys, *groups.order).columns
    }
    for name, agg in trailing_aggs.items():
        is_expiry = F.col(_DELAY_COL) == delays[agg.span]
        columns[f"_enters_{name}"] = F.when(is_original, agg.enters).when(
            is_expiry, -agg.leaves
        )
        columns[f"_leaves_{name}"] = F.when(~F.col(IS_SKEWED_COL), agg.leaves)
    exploded = groups.mark_heavy(df).withColumn(_DELAY_COL, F.explode(tick_offsets))
    exploded = exploded.withColumns(
        {**columns, _TICK_COL: F.col(_TICK_COL) + F.col(_DELAY_COL)}
    ).drop(IS_SKEWED_COL)
    rewritten_aggs = {
        name: replace(
            agg, enters=F.col(f"_enters_{name}"), leaves=F.col(f"_leaves_{name}")
        )
        for name, agg in trailing_aggs.items()
    }
    return exploded, groups.echoed(list(delays.values())), rewritten_aggs
