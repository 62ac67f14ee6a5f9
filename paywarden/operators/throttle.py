"""Throttle rows to at most one per key per cooldown period."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paywarden.functions.times import to_micros
from paywarden.operators.ordered import (
    OrderedGroups,
    following,
    group_aggregate,
    previous_non_null,
    running_sum,
)
from paywarden.operators.skew import Salting
from paywarden.sources.scratch import materialize

_KEY_TIME_COLS = ["_key", "_at"]


def throttle(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tiebreakers: Sequence[str],
    cooldown: timedelta,
    weight: Column,
) -> DataFrame:
    """Emit the first row per key, then each row that is at least `cooldown` after the last emitted row.

    `held_before` and `held_after` count the rows suppressed since the previous emitted row and until the next. A
    row with `weight` n represents itself and n - 1 rows that were suppressed immediately after it.

    A row following a gap of at least `cooldown` is always emitted. It starts a chain of emitted rows, in which each
    timestamp's successor is the first one at least `cooldown` later. Chains are traversed by pointer doubling, so no
    group is ever collected, and a burst spanning n cooldown periods takes log n iterations regardless of row count.
    """
    df = df.withColumn("_at", F.unix_micros(time_col))
    counts_df = OrderedGroups.of(df, keys, ["_at", *tiebreakers]).add(
        df,
        _through=running_sum(weight),
        _in_all=group_aggregate(F.sum, weight),
        _after=previous_non_null("_at"),
    )
    gap_micros = F.coalesce(F.col("_at") - F.col("_after"), F.lit(to_micros(cooldown)))
    candidates = counts_df.filter(gap_micros > 0).select(
        *df.columns,
        "_in_all",
        (F.col("_through") - weight + 1).alias("_place"),
        (gap_micros >= to_micros(cooldown)).alias("_opens"),
        # Serialize the key to JSON so that joins on it are null-safe.
        F.to_json(F.struct(*keys)).alias("_key"),
    )
    candidates = materialize(candidates)
    emitted = candidates.join(
        _find_reachable(
            candidates.filter("_opens").select(_KEY_TIME_COLS),
            _find_successors(candidates, cooldown),
        ),
        _KEY_TIME_COLS,
        "semi",
    )
    # Partition size is bounded: each key emits at most one row per cooldown period, regardless of its row count.
    window = Window.partitionBy("_key").orderBy("_place")
    position = F.col("_place")
    suppressed_counts = {
        "held_before": position - F.zeroifnull(F.lag(position).over(window)) - 1,
        "held_after": F.coalesce(F.lead(position).over(window) - 1, "_in_all")
        - position,
    }
    return emitted.withColumns(suppressed_counts).drop(
        *_KEY_TIME_COLS, "_place", "_in_all", "_opens"
    )


def _find_successors(candidates: DataFrame, cooldown: timedelta) -> DataFrame:
    """Link each timestamp to the first one at least `cooldown` later (`_next`), unless that starts a new chain."""
    as_target = F.struct(
        F.col("_at").alias("_due"), F.struct("_at", "_opens").alias("_target")
    )
    as_source = F.struct(
        (F.col("_at") + to_micros(cooldown)).alias("_due"), F.lit(None).alias("_target")
    )
    events = candidates.select(*_KEY_TIME_COLS, F.inline(F.array(as_target, as_source)))
    linked = OrderedGroups.of(events, ["_key"], ["_due", "_target"]).add(
        events, _next=following("_target")
    )
    sources = linked.filter(F.isnull("_target") & ~F.col("_next._opens"))
    return sources.select(*_KEY_TIME_COLS, F.col("_next._at").alias("_next"))


def _find_reachable(reachable: DataFrame, edges: DataFrame) -> DataFrame:
    """Expand `reachable` by pointer doubling: each iteration follows `edges`, then doubles their hop length."""
    while not (edges := materialize(edges)).isEmpty():
        reachable = reachable.union(
            materialize(
                edges.join(reachable, _KEY_TIME_COLS, "semi").select("_key", "_next")
            )
        )
        salting = Salting.of(edges, ["_key", "_next"])
        two_hop_edges = salting.join(
            salting.spread(edges), edges.toDF("_key", "_next", "_further"), "inner"
        )
        edges = two_hop_edges.select(*_KEY_TIME_COLS, F.col("_further").alias("_next"))
    return reachable
