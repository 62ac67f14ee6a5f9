"""Tests for sketch estimates against exact results, on inputs large enough to force approximation."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from paywarden.plans import estimates as plans
from paywarden.plans.shared_sql import CURRENCY, TOTALS, utc_date
from paywarden.reports import estimates
from tests.support import (
    assert_same_rows,
    make_event,
    collect_records,
    run_sql,
    table,
    collect_sorted_tuples,
)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_quantile(estimate, quantile, values):
    rank_tolerance = 0.0005 * len(values) + 1
    assert estimate in values
    assert (
        bisect_left(values, estimate) - rank_tolerance
        <= float(quantile) * len(values)
        <= bisect_right(values, estimate) + rank_tolerance
    )


def assert_distinct_users(result, visits):
    daily_users = defaultdict(set)
    txn_counts = Counter()
    for merchant, day, user in visits:
        daily_users[merchant, day].add(user)
        txn_counts[merchant, day] += 1
    assert {
        (row["merchant_id"], row["date_partition"]): row["txn_count"] for row in result
    } == txn_counts
    for row in result:
        trailing_week = [
            daily_users[
                row["merchant_id"], row["date_partition"] - timedelta(days=days_ago)
            ]
            for days_ago in range(7)
        ]
        assert row["day_users"] == pytest.approx(len(trailing_week[0]), rel=0.04)
        assert row["week_users"] == pytest.approx(
            len(set().union(*trailing_week)), rel=0.04
        )


def assert_hot_keys(result, pairs):
    exact_counts = Counter(
        key
        for user, merchant in pairs
        for key in [("user", user), ("merchant", merchant)]
        if key[1] is not None
    )
    estimated_counts = {
        (row["key_kind"], row["key_value"]): row["estimated_rows"] for row in result
    }
    assert {row["total_rows"] for row in result} == {len(pairs)}
    assert {
        key for key, count in exact_counts.items() if count >= 0.005 * len(pairs)
    } <= estimated_counts.keys()
    for key, estimate in estimated_counts.items():
        assert exact_counts[key] >= 0.004 * len(pairs) and abs(
            estimate - exact_counts[key]
        ) <= 0.001 * len(pairs)


def test_amount_quantiles(spark, data_dir):
    sql = f"""SELECT {CURRENCY} AS name, list(amount ORDER BY amount) AS amounts
        FROM txn_archive WHERE isfinite(amount) GROUP BY ALL"""
    amounts_by_currency = {
        row["name"]: row["amounts"] for row in run_sql(data_dir, sql).to_pylist()
    }
    result = collect_sorted_tuples(plans.approx_amount_quantiles(spark, data_dir))
    assert len(result) == 4 * len(amounts_by_currency)
    for currency, quantile, row_count, estimate in result:
        assert row_count == len(amounts_by_currency[currency])
        assert_quantile(estimate, quantile, amounts_by_currency[currency])


def test_amount_quantiles_on_large_input(spark):
    archive_df = spark.range(400_009).select(
        (F.col("id") * 7919 % 400_009).cast("double").alias("amount"),
        F.lit("").alias("currency"),
    )
    for quantile, estimate in collect_sorted_tuples(
        estimates.estimate_amount_quantiles(archive_df), "p", "estimate"
    ):
        assert_quantile(int(estimate), quantile, range(400_009))


def test_rule_limits(spark, data_dir):
    daily_peaks = run_sql(
        data_dir,
        f"""SELECT max(amount) AS amount, max(window_total) AS window_total, max(window_count) AS window_count
        FROM {TOTALS} GROUP BY user_id, {utc_date("arrived_at")}""",
    )
    result = collect_sorted_tuples(plans.approx_rule_limits(spark, data_dir))
    assert len(result) == 9
    for measure, quantile, user_days, estimate in result:
        assert user_days == daily_peaks.num_rows
        assert_quantile(estimate, quantile, sorted(daily_peaks[measure].to_pylist()))


def test_rule_limits_preserve_decimal_precision(spark):
    limits_df = estimates.estimate_rule_limits(
        table(spark, "txn_events", [make_event(1, "u", 0, "999999999999.999997")])
    )
    assert set(collect_sorted_tuples(limits_df, "estimate")) == {
        (Decimal("999999999999.999997"),),
        (1,),
    }


def test_distinct_users(spark, data_dir):
    visits_df = (
        spark.read.parquet(f"{data_dir}/txn_archive.parquet")
        .select("merchant_id", "date_partition", "user_id")
        .dropna()
    )
    assert_distinct_users(
        collect_records(plans.approx_distinct_users(spark, data_dir)),
        collect_sorted_tuples(visits_df),
    )


def test_distinct_users_ignore_duplicates_and_order_at_high_cardinality(spark):
    visits_df = spark.range(200_000).select(
        F.lit("m").alias("merchant_id"),
        F.date_add(F.lit(date(2024, 1, 1)), (F.col("id") % 4 * 3).cast("int")).alias(
            "date_partition"
        ),
        (F.col("id") % 90_001).cast("string").alias("user_id"),
    )
    baseline_df, with_duplicates_df = (
        estimates.estimate_distinct_users(estimates.daily_user_sketches(df))
        for df in (visits_df, visits_df.union(visits_df).repartition(5))
    )
    assert_distinct_users(
        collect_records(baseline_df), collect_sorted_tuples(visits_df)
    )
    assert_same_rows(
        with_duplicates_df.drop("txn_count"), baseline_df.drop("txn_count")
    )


def test_hot_keys(spark, data_dir):
    pairs = collect_sorted_tuples(
        spark.read.parquet(f"{data_dir}/txn_events.parquet"), "user_id", "merchant_id"
    )
    assert_hot_keys(collect_records(plans.approx_hot_keys(spark, data_dir)), pairs)


def test_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 10_000
    user = (
        F.when(bucket < 50, "on the line")
        .when(bucket < 89, "under")
        .when(bucket < 3000, "hub")
        .otherwise(F.col("id").cast("string"))
    )
    events_df = spark.range(300_000).select(
        user.alias("user_id"), F.when(bucket < 50, "").alias("merchant_id")
    )
    assert_hot_keys(
        collect_records(estimates.find_hot_keys(events_df)),
        collect_sorted_tuples(events_df),
    )


def test_empty_tables(spark, empty_dir):
    assert (
        collect_sorted_tuples(
            plans.approx_rule_limits(spark, empty_dir), "user_days", "estimate"
        )
        == [(0, None)] * 9
    )
    for plan in (
        plans.approx_amount_quantiles,
        plans.approx_distinct_users,
        plans.approx_hot_keys,
    ):
        assert plan(spark, empty_dir).isEmpty()
