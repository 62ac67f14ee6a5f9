"""Scalability tests for large and skewed tables, covering physical plans and hot key distribution."""

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from paywarden.functions.times import MINUTE
from paywarden.operators import codec, skew
from paywarden.operators.ordered import OrderedGroups, running_sum
from paywarden.operators.throttle import throttle
from paywarden.operators.timeline import Timeline, trailing_count
from paywarden.plans import dashboard, detection, investigation, rule_tuning
from paywarden.session import session_settings
from paywarden.sources.batches import KeyedTable
from paywarden.sources.tables import read_table

ROWS, PIECE_ROWS = 300_000, 2_000


def get_query_plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        with session_settings(
            df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}
        ):
            df.explain()
    return buffer.getvalue()


def get_max_group_size(df, keys) -> int:
    return df.groupBy(*keys).count().agg(F.max("count")).first()[0]


@pytest.fixture
def flood(spark):
    """Yield a skewed DataFrame in which a third of the rows share the same key and timestamp."""
    is_hot = F.col("id") % 3 == 0
    columns = {
        "key": F.when(is_hot, -1).otherwise(F.col("id") % 5000),
        "clock": F.when(is_hot, 0).otherwise(F.col("id")),
    }
    with session_settings(spark, {skew.CHUNK_ROWS_SETTING: str(PIECE_ROWS)}):
        yield spark.range(ROWS).withColumns(columns)


@pytest.mark.parametrize(
    "plan",
    [
        detection.rolling_totals,
        detection.velocity_alerts,
        rule_tuning.mixed_currency_alerts,
        investigation.velocity_profile,
    ],
)
def test_trailing_windows_use_one_scan_and_one_shuffle(spark, sample_dir, plan):
    query_plan = get_query_plan(plan(spark, sample_dir))
    assert (query_plan.count("FileScan"), query_plan.count("Exchange")) == (1, 1)
    assert "Python" not in query_plan and "category" not in query_plan


def test_high_value_filter_is_pushed_down(spark, sample_dir):
    query_plan = get_query_plan(detection.high_value_alerts(spark, sample_dir))
    assert "GreaterThan(amount,5000" in query_plan and "Exchange" not in query_plan


def test_user_filter_is_pushed_down(spark, sample_dir):
    assert "EqualTo(user_id,ann)" in get_query_plan(
        dashboard.alerts_by_user(spark, sample_dir, "ann")
    )


def test_alert_listing_uses_equi_join(spark, sample_dir):
    assert not re.search(
        "NestedLoop|Cartesian",
        get_query_plan(dashboard.dashboard_alert_listing(spark, sample_dir)),
    )


def test_top_alerted_users_applies_group_limit_before_shuffle(spark, sample_dir):
    assert re.search(
        r"WindowGroupLimit.*Partial",
        get_query_plan(dashboard.top_alerted_users(spark, sample_dir)),
    )


def test_filters_do_not_duplicate_json_parsing(spark, sample_dir):
    decoded_df = codec.decode_transactions(
        read_table(spark, sample_dir, "txn_messages")
    )
    filtered_df = codec.filter_accepted(decoded_df).filter("amount > 1")
    assert get_query_plan(filtered_df).count("from_json") == get_query_plan(
        decoded_df
    ).count("from_json")


def test_skewed_group_is_split_into_balanced_chunks(flood):
    groups = OrderedGroups.of(flood, ["key"], ["clock", "id"])
    numbered_df = groups.add_by_piece(flood, {"place": running_sum(F.lit(1))})
    assert groups.cuts.count() == 1
    assert get_max_group_size(numbered_df, groups.piece_keys) < 3 * PIECE_ROWS
    assert numbered_df.filter("key = -1 AND place <> id / 3 + 1").isEmpty()


def test_simultaneous_window_expirations_are_split_across_chunks(flood, monkeypatch):
    max_chunk_sizes = []
    original_add_by_piece = OrderedGroups.add_by_piece

    def spy_add_by_piece(groups, df, aggregates):
        result_df = original_add_by_piece(groups, df, aggregates)
        max_chunk_sizes.append(get_max_group_size(result_df, groups.piece_keys))
        return result_df

    monkeypatch.setattr(OrderedGroups, "add_by_piece", spy_add_by_piece)
    counts_df = (
        Timeline.of(flood, ["key"], F.col("clock"), ["id"], MINUTE)
        .add(count=trailing_count(MINUTE))
        .rows()
    )
    assert max(max_chunk_sizes) < 3 * PIECE_ROWS
    assert counts_df.agg(F.count("*"), F.max("count")).first() == (ROWS, ROWS // 3)


def test_chunk_size_grows_to_respect_split_point_limit(flood, monkeypatch):
    monkeypatch.setattr(skew, "MAX_CUTS", 60)
    groups = OrderedGroups.of(flood, ["key"], ["id"])
    assert 5 <= groups.most_cuts <= 20
    assert (
        get_max_group_size(
            groups.add_by_piece(flood, {"n": running_sum("id")}), groups.piece_keys
        )
        < ROWS / 12
    )


def test_only_skewed_groups_are_split_by_default(spark):
    parallelism = spark.sparkContext.defaultParallelism
    uniform_df = spark.range(3 * parallelism * 400_000).withColumn(
        "key", F.col("id") % (3 * parallelism)
    )
    assert not OrderedGroups.of(uniform_df, ["key"], ["id"]).is_cut
    skewed_df = spark.range(21_000_000).withColumn(
        "key", F.when(F.col("id") % 3 > 0, F.col("id"))
    )
    assert OrderedGroups.of(skewed_df, ["key"], ["id"]).is_cut


def test_hot_join_key_is_salted(flood):
    salting = skew.Salting.of(flood, ["key"])
    assert get_max_group_size(salting.spread(flood), salting.join_keys) < 3 * PIECE_ROWS


def test_only_tables_under_threshold_are_broadcast(spark):
    df = spark.range(100_000).withColumn("name", F.md5(F.col("id").cast("string")))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        assert "BroadcastHashJoin" in get_query_plan(
            skew.skew_aware_join(df, df.filter("id < 10"), ["id"], "left")
        )
        assert "BroadcastHashJoin" not in get_query_plan(
            skew.skew_aware_join(df, df, ["id"], "left")
        )


def test_alert_breakdown_does_not_expand_raw_rows_for_subtotals(spark, sample_dir):
    expand_nodes = re.findall(
        r"Expand \[(.*)\], \[",
        get_query_plan(dashboard.alert_breakdown(spark, sample_dir)),
    )
    assert {projections.count("[") for projections in expand_nodes} == {2}


def test_throttle_job_count_grows_logarithmically_with_burst_length(spark):
    def count_spark_jobs(seconds: int) -> int:
        burst_df = spark.range(seconds).select(
            F.lit("hot").alias("key"), "id", F.timestamp_seconds("id").alias("time")
        )
        spark.sparkContext.setLocalProperty(
            "spark.jobGroup.id", job_group := f"burst-{seconds}"
        )
        try:
            assert (
                throttle(burst_df, ["key"], "time", ["id"], MINUTE, F.lit(1)).count()
                == seconds // 60
            )
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    with session_settings(spark, {skew.CHUNK_ROWS_SETTING: "50"}):
        assert count_spark_jobs(60 * 16**2) <= 2.5 * count_spark_jobs(60 * 16)


def test_single_row_batch_scans_small_fraction_of_state_table(spark, tmp_path):
    state_table = KeyedTable(str(tmp_path), "id bigint", ["id"])
    state_table.write(spark.range(ROWS, numPartitions=1), 0)
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        matched_df = state_table.read(spark, of=spark.range(7, 8))
        assert matched_df.collect() == [(7,)]
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() < ROWS / 10
