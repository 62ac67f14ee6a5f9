"""Tests comparing the generic operators with brute-force results, with and without group chunking."""

import random
from datetime import timedelta
from fractions import Fraction
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F

from paywarden.operators.distributions import exact_quantiles, compute_roc_auc
from paywarden.operators.graphs import connected_components
from paywarden.operators.ordered import (
    OrderedGroups,
    following,
    group_aggregate,
    previous_non_null,
    running_max,
    running_sum,
)
from paywarden.operators.skew import skew_aware_join
from paywarden.operators.throttle import throttle
from paywarden.operators.timeline import (
    Timeline,
    trailing_count,
    trailing_distinct,
    trailing_total,
)
from tests.support import assert_same_rows, collect_records, collect_sorted_tuples

KEYS = ["hot"] * 6 + ["warm", "warm", "", None]


@pytest.fixture(scope="module")
def rows():
    """Return time-ordered (key, clock, tie, value, colour) tuples, including duplicate and pre-epoch timestamps."""
    rng = random.Random(3)
    random_rows = [
        (
            rng.choice(KEYS),
            rng.randint(-150, 150) // 3 * 3,
            tiebreaker,
            rng.choice([None, *range(-3, 9)]),
            rng.choice([*"abc", None]),
        )
        for tiebreaker in rng.sample(range(300), 300)
    ]
    return sorted(
        [*random_rows, ("alone", 0, 300, None, None)], key=lambda row: row[1:3]
    )


@pytest.fixture
def frame(spark, rows):
    return spark.createDataFrame(
        rows, "key string, clock bigint, tie bigint, value bigint, colour string"
    )


def test_running_aggregates(frame, rows, any_layout):
    aggregates = {
        "sum": running_sum("value"),
        "max": running_max("value"),
        "all": group_aggregate(F.sum, "value"),
        "before": previous_non_null("clock"),
        "after": following("clock"),
    }
    expected = []
    for key in {row[0] for row in rows}:
        _, timestamps, tiebreakers, values, _ = zip(
            *[row for row in rows if row[0] == key]
        )
        prefixes = [
            [value for value in values[: index + 1] if value is not None]
            for index in range(len(values))
        ]
        sums = [sum(prefix) if prefix else None for prefix in prefixes]
        maxima = [max(prefix, default=None) for prefix in prefixes]
        expected += zip(
            tiebreakers,
            sums,
            maxima,
            [sums[-1]] * len(tiebreakers),
            [None, *timestamps],
            [*timestamps[1:], None],
        )
    result_df = OrderedGroups.of(frame, ["key"], ["clock", "tie"]).add(
        frame, **aggregates
    )
    assert collect_sorted_tuples(result_df, "tie", *aggregates) == sorted(expected)


@pytest.mark.parametrize(
    "reach", [None, timedelta(microseconds=9)], ids=["no slabs", "slabs"]
)
def test_trailing_window_aggregates(frame, rows, any_layout, reach):
    short_window = timedelta(microseconds=3)
    long_window = timedelta(microseconds=9)
    timeline = Timeline.of(frame, ["key"], F.col("clock"), ["tie"], reach).per(
        "colour", alike=trailing_count(long_window)
    )
    result = timeline.add(
        total=trailing_total(F.col("value"), long_window),
        recent=trailing_count(short_window),
        colours=trailing_distinct("colour", long_window),
    )
    expected = []
    for index, (key, timestamp, tiebreaker, _, colour) in enumerate(rows):
        window_rows = [
            row for row in rows[: index + 1] if row[0] == key and timestamp - row[1] < 9
        ]
        total = sum(row[3] or 0 for row in window_rows)
        recent_count = sum(timestamp - row[1] < 3 for row in window_rows)
        colours = [row[4] for row in window_rows]
        expected.append(
            (
                tiebreaker,
                total,
                recent_count,
                len(set(colours) - {None}),
                colours.count(colour),
            )
        )
    assert collect_sorted_tuples(
        result.rows(), "tie", "total", "recent", "colours", "alike"
    ) == sorted(expected)


def test_rejects_window_exceeding_max_lookback(frame):
    timeline = Timeline.of(
        frame, ["key"], F.col("clock"), ["tie"], reach=timedelta(minutes=1)
    )
    with pytest.raises(ValueError, match="reach"):
        timeline.add(hourly=trailing_count(timedelta(hours=1)))


@pytest.mark.parametrize("wait", [45, 1000])
def test_throttle(frame, rows, any_layout, wait):
    expected = []
    for key in {row[0] for row in rows}:
        group, emitted_indexes = [row for row in rows if row[0] == key], []
        for index, row in enumerate(group):
            if not emitted_indexes or row[1] - group[emitted_indexes[-1]][1] >= wait:
                emitted_indexes.append(index)
        suppressed_counts = [
            end - start - 1
            for start, end in pairwise([-1, *emitted_indexes, len(group)])
        ]
        expected += zip(
            [group[index][2] for index in emitted_indexes],
            suppressed_counts,
            suppressed_counts[1:],
        )
    timestamped_df = frame.withColumn("time", F.timestamp_micros("clock"))
    result_df = throttle(
        timestamped_df, ["key"], "time", ["tie"], timedelta(microseconds=wait), F.lit(1)
    )
    assert collect_sorted_tuples(
        result_df, "tie", "held_before", "held_after"
    ) == sorted(expected)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_skew_aware_join_matches_plain_join(spark, frame, any_layout, how):
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("", 3), (None, 4), ("absent", 5)],
        "key string, name int",
    )
    assert_same_rows(
        skew_aware_join(frame, lookup_df, ["key"], how),
        frame.join(lookup_df, "key", how),
    )


def test_exact_quantiles(frame, rows, any_layout):
    result_df = exact_quantiles(
        frame, ["key"], "value", {"median": Fraction(1, 2), "high": Fraction(9, 10)}
    )
    assert result_df.count() == len(set(KEYS))
    for actual in collect_records(result_df):
        values = sorted(
            row[3] for row in rows if row[0] == actual["key"] and row[3] is not None
        )
        assert (actual["median"], actual["high"]) == (
            values[(len(values) - 1) // 2],
            values[(9 * len(values) - 1) // 10],
        )


def test_roc_auc_matches_pairwise_comparison(frame, rows, any_layout):
    positives, negatives = (
        [row[1] for row in rows if (row[2] < 100) == label] for label in (True, False)
    )
    concordant_pairs = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    (actual,) = collect_records(compute_roc_auc(frame, ["clock"], F.col("tie") < 100))
    assert actual["auc"] == pytest.approx(
        concordant_pairs / len(positives) / len(negatives), abs=1e-12
    )
    assert compute_roc_auc(frame, ["clock"], F.lit(True)).first().auc is None


def test_connected_components_of_long_chain_star_and_pairs(spark):
    bounds = list(accumulate([0, 600, 200, 2, 2, 3]))
    chain, star, *small_components = components = [
        range(start, end) for start, end in pairwise(bounds)
    ]
    edges = [
        *pairwise(chain),
        *[(leaf, star[0]) for leaf in star],
        *[edge for component in small_components for edge in pairwise(component)] * 2,
    ]
    roots_df = connected_components(
        spark.createDataFrame([*edges, (-1, -1)], "node bigint, peer bigint")
    )
    members_df = roots_df.groupBy("root").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    assert sorted(row["nodes"] for row in collect_records(members_df)) == [
        list(component) for component in components
    ]
