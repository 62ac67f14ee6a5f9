"""Skew-aware running aggregates over ordered groups.

A regular window function sorts an entire group in one task. This module first splits skewed groups into
consecutive chunks. Each chunk is its own window partition, and values from other chunks come from a table with
one pre-aggregated row per chunk. If no group is skewed, the plan is just a regular window.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from paywarden.operators.skew import (
    BOUNDARIES_COL,
    GROUP,
    find_cuts,
    fits_single_task,
    sort_key,
)
from paywarden.sources.scratch import materialize

CHUNK_COL = "_piece"
IS_SKEWED_COL = "_heavy"


@dataclass(frozen=True)
class RunningAggregate:
    """A window aggregate that can be computed per chunk and then merged.

    `within` computes it inside one chunk, `summary` aggregates a chunk, `across` derives the other chunks'
    contribution from their summaries, and `merge` combines the local and cross-chunk results. An aggregate
    without `summary` depends only on its own chunk.
    """

    within: Callable[[WindowSpec], Column]
    summary: Column | None = None
    across: Callable[[Column, WindowSpec], Column] | None = None
    merge: Callable[[Column, Column], Column] = F.coalesce


def running_sum(value: Column | str) -> RunningAggregate:
    """Return the cumulative sum of `value` within the group, including the current row."""
    return RunningAggregate(
        within=lambda window: F.sum(value).over(_so_far(window)),
        summary=F.sum(value),
        across=lambda summary, chunk_window: F.sum(summary).over(
            _preceding_frame(chunk_window)
        ),
        merge=lambda local_sum, prior_sum: F.coalesce(
            local_sum + prior_sum, local_sum, prior_sum
        ),
    )


def running_max(value: Column | str) -> RunningAggregate:
    """Return the cumulative maximum of `value` within the group, including the current row."""
    return RunningAggregate(
        within=lambda window: F.max(value).over(_so_far(window)),
        summary=F.max(value),
        across=lambda summary, chunk_window: F.max(summary).over(
            _preceding_frame(chunk_window)
        ),
        merge=F.greatest,
    )


def group_aggregate(
    agg_func: Callable[[Column | str], Column], value: Column | str
) -> RunningAggregate:
    """Aggregate `value` over the entire group with `F.sum`, `F.min` or `F.max`."""
    return RunningAggregate(
        within=lambda window: agg_func(value).over(_unbounded_frame(window)),
        summary=agg_func(value),
        across=lambda summary, chunk_window: agg_func(summary).over(
            _unbounded_frame(chunk_window)
        ),
        merge=lambda local_value, group_value: F.coalesce(group_value, local_value),
    )


def previous_non_null(column: str) -> RunningAggregate:
    """Return the previous non-null value of `column`, which must be non-decreasing in the sort order."""
    return RunningAggregate(
        within=F.expr(f"lag(`{column}`) IGNORE NULLS").over,
        summary=F.max(column),
        across=lambda summary, chunk_window: F.max(summary).over(
            _preceding_frame(chunk_window)
        ),
    )


def following(column: str) -> RunningAggregate:
    """Return the next non-null value of `column`, which must be non-decreasing in the sort order."""
    return RunningAggregate(
        within=F.expr(f"lead(`{column}`) IGNORE NULLS").over,
        summary=F.min(column),
        across=lambda summary, chunk_window: F.min(summary).over(
            _preceding_frame(chunk_window.orderBy(F.desc(CHUNK_COL)))
        ),
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and sorted by `order`, ascending with nulls first. Null keys are grouped too.

    Rows that tie on `order` stay in the same chunk, so the last sort column should be a tiebreaker.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: DataFrame | None = None
    most_cuts: int = 0

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "OrderedGroups":
        """Find chunk boundaries for the skewed groups in `df`. Scans the key columns unless the input is small."""
        return (
            cls(keys, order)
            if fits_single_task(df)
            else cls.from_sample(df, keys, order)
        )

    @classmethod
    def from_sample(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "OrderedGroups":
        """Like `of`, but always sample. Use for narrow tables, where a small file can hold very many rows."""
        boundaries = find_cuts(df, keys, order)
        if boundaries is None:
            return cls(keys, order)
        return cls(
            keys,
            order,
            boundaries,
            boundaries.agg(F.max(F.size(BOUNDARIES_COL))).first()[0] or 0,
        )

    @property
    def is_cut(self) -> bool:
        """Whether any group is skewed, in which case `add` reads its input twice."""
        return self.cuts is not None

    @property
    def piece_keys(self) -> list[str]:
        """The columns that identify a chunk."""
        return [*self.keys, CHUNK_COL] if self.is_cut else list(self.keys)

    def add(self, df: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add a column for each of `aggregates`."""
        return self.add_by_piece(df, aggregates).drop(CHUNK_COL)

    def add_by_piece(
        self, df: DataFrame, aggregates: Mapping[str, RunningAggregate]
    ) -> DataFrame:
        """Like `add`, but keep the `piece_keys` columns, by which the result is already partitioned."""
        if self.is_cut:
            df = self._with_piece(df)
        window = Window.partitionBy(*self.piece_keys).orderBy(*self.order)
        result = df.withColumns(
            {name: agg.within(window) for name, agg in aggregates.items()}
        )
        if not self.is_cut:
            return result
        cross_chunk_aggs = {
            name: agg for name, agg in aggregates.items() if agg.summary is not None
        }
        join_condition = [
            F.col(key).eqNullSafe(F.col(f"_of_{key}")) for key in self.piece_keys
        ]
        result = result.join(
            F.broadcast(self._shares_of_other_pieces(df, cross_chunk_aggs)),
            join_condition,
            "left",
        )
        merged_cols = {
            name: agg.merge(F.col(name), F.col(f"_other_{name}"))
            for name, agg in cross_chunk_aggs.items()
        }
        return (
            result.withColumns(merged_cols)
            .select(*df.columns, *aggregates)
            .drop(IS_SKEWED_COL)
        )

    def mark_heavy(self, df: DataFrame) -> DataFrame:
        """Add IS_SKEWED_COL, which flags rows whose group is split into chunks."""
        return self._with_cuts(df).select(
            *df.columns, F.isnotnull(BOUNDARIES_COL).alias(IS_SKEWED_COL)
        )

    def echoed(self, offsets: Sequence[int]) -> "OrderedGroups":
        """Extend the boundaries to cover copies of each row, with each of `offsets` added to the first sort column."""

        def shift_boundaries(offset: int) -> Column:
            return F.transform(
                BOUNDARIES_COL,
                lambda boundary: boundary.withField("by_0", boundary["by_0"] + offset),
            )

        boundaries = self.cuts.withColumn(
            BOUNDARIES_COL,
            F.sort_array(F.concat(BOUNDARIES_COL, *map(shift_boundaries, offsets))),
        )
        return replace(
            self, cuts=boundaries, most_cuts=self.most_cuts * (1 + len(offsets))
        )

    def _with_cuts(self, df: DataFrame) -> DataFrame:
        return df.join(
            F.broadcast(self.cuts), F.xxhash64(*self.keys) == F.col(GROUP), "left"
        )

    def _with_piece(self, df: DataFrame) -> DataFrame:
        """Assign each row a chunk index, using binary search to count the boundaries before it.

        The search is unrolled into projections, which compile into one loop with the join. A higher-order
        function would break whole-stage codegen and copy the group's boundary array into every row.
        """
        chunked = self._with_cuts(df).withColumns(
            {"_position": sort_key(self.order), CHUNK_COL: F.lit(0)}
        )
        for power in reversed(range(self.most_cuts.bit_length())):
            candidate = F.col(CHUNK_COL) + 2**power
            is_past_boundary = F.get(BOUNDARIES_COL, candidate - 1) < F.col("_position")
            chunked = chunked.withColumn(
                CHUNK_COL,
                F.when(is_past_boundary, candidate).otherwise(F.col(CHUNK_COL)),
            )
        return chunked.select(
            *df.columns, CHUNK_COL, F.isnotnull(BOUNDARIES_COL).alias(IS_SKEWED_COL)
        )

    def _shares_of_other_pieces(
        self, df: DataFrame, aggregates: Mapping[str, RunningAggregate]
    ) -> DataFrame:
        """Compute cross-chunk values, with one row per chunk of a skewed group (at most two per boundary)."""
        summaries = (
            df.filter(IS_SKEWED_COL)
            .groupBy(*self.piece_keys)
            .agg(*[agg.summary.alias(name) for name, agg in aggregates.items()])
        )
        chunk_window = Window.partitionBy(*self.keys).orderBy(CHUNK_COL)
        return summaries.select(
            *[F.col(key).alias(f"_of_{key}") for key in self.piece_keys],
            *[
                agg.across(F.col(name), chunk_window).alias(f"_other_{name}")
                for name, agg in aggregates.items()
            ],
        )


def with_running_aggregates(
    aggregated_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    groups: OrderedGroups | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running `aggregates` to an aggregated DataFrame, evaluating it only once regardless of its size.

    Aggregation only shrinks groups, so `groups` built from its input with the same keys and order can be reused.
    Passing them skips sampling, and `aggregated_df` is then materialized only if a group is split into chunks.
    """
    if groups is not None:
        return groups.add(
            materialize(aggregated_df) if groups.is_cut else aggregated_df, **aggregates
        )
    if fits_single_task(aggregated_df):
        return OrderedGroups(keys, order).add(aggregated_df, **aggregates)
    materialized = materialize(aggregated_df)
    return OrderedGroups.from_sample(materialized, keys, order).add(
        materialized, **aggregates
    )


def _so_far(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
