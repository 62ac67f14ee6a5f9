"""Tests for topics, storage tables and the jobs that rewrite them, including crash recovery."""

from datetime import date
from itertools import count
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from paywarden.jobs import archive as archive_jobs
from paywarden.jobs.ledger import Ledger
from paywarden.jobs.scoring import daily_alert_table, score_new_days
from paywarden.operators.days import list_arrival_days
from paywarden.plans import archive, archive_sql, detection, detection_sql, messaging
from paywarden.schemas import ARCHIVE_COLUMNS, ARCHIVE_FIELDS
from paywarden.session import available_cores, run_concurrently, session_settings
from paywarden.sources import files
from paywarden.sources.batches import (
    RETAINED_VERSIONS,
    AppendTable,
    KeyedTable,
    VersionedTable,
)
from paywarden.sources.dated import DatePartitionedTable
from paywarden.sources.history import read_history
from paywarden.sources.scratch import materialize, scratch_scope, get_scratch_root
from paywarden.sources.tables import read_table, stream_table, table_path
from paywarden.sources.topics import (
    FolderTopic,
    from_kafka_records,
    open_topic,
    to_kafka_records,
)
from paywarden.streaming.archiver import start_archiver
from paywarden.streaming.runner import start_parquet_sink, await_queries
from tests.support import (
    assert_same_rows,
    timestamp_at,
    capture_task_metrics,
    make_event,
    make_message,
    collect_records,
    run_sql,
    table,
    collect_sorted_tuples,
)


@pytest.fixture
def history(spark, awkward_dir):
    return read_table(spark, awkward_dir, "txn_archive")


@pytest.fixture
def fragmented(spark, history, tmp_path):
    history.repartition(6).write.partitionBy("date_partition").parquet(
        f"{tmp_path}/archive"
    )
    return DatePartitionedTable(spark, f"{tmp_path}/archive")


def data_files(partitioned_table: DatePartitionedTable) -> set[Path]:
    return set(
        Path(partitioned_table.path).glob(f"{partitioned_table.day_column}=*/*.parquet")
    )


def simulate_crash_at_rename(monkeypatch, rename_number: int, job) -> None:
    rename_counter = count(1)
    original_move = files.move

    def failing_move(*args):
        if next(rename_counter) == rename_number:
            raise ConnectionError("staged crash")
        original_move(*args)

    with monkeypatch.context() as patch, pytest.raises(Exception, match="staged crash"):
        patch.setattr(files, "move", failing_move)
        job()


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    output = AppendTable(str(tmp_path))
    for batch_id in (0, 1, 1):
        output.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert collect_sorted_tuples(output.read(spark)) == [(0,), (1,)]
    assert collect_sorted_tuples(output.read(spark, before=1)) == [(0,)]


def test_failed_batch_is_rewritten_on_retry(spark, tmp_path):
    output = AppendTable(str(tmp_path))
    with pytest.raises(Exception, match="staged crash"):
        output.append(
            spark.range(9).filter(
                F.assert_true(F.col("id") < 8, "staged crash").isNull()
            ),
            0,
        )
    output.append(spark.range(9), 0)
    assert_same_rows(output.read(spark), spark.range(9))


def test_versioned_table_retains_fixed_number_of_versions(spark, tmp_path):
    state = VersionedTable(str(tmp_path), "id bigint")
    for batch_id in (0, 1, 2, 3, 3, 6):
        state.write(
            state.read(spark, before=batch_id).union(
                spark.range(batch_id, batch_id + 1)
            ),
            batch_id,
        )
    assert collect_sorted_tuples(state.read(spark)) == [(0,), (1,), (2,), (3,), (6,)]
    assert len(list(tmp_path.iterdir())) == RETAINED_VERSIONS


def test_keyed_table_compacts_changes_and_bounds_storage(spark, tmp_path):
    state = KeyedTable(
        str(tmp_path), "key string, seen bigint", ["key"], batches_per_fold=2
    )
    for batch_id, key in [
        (0, "old"),
        (1, None),
        (1, None),
        (2, "a"),
        (3, None),
        (4, "a"),
        (5, "b"),
        (6, "a"),
    ]:
        batch_df = spark.range(1, 2).select(
            F.lit(key).cast("string").alias("key"), F.col("id").alias("seen")
        )
        merged_df = (
            batch_df.union(state.read(spark, batch_id, of=batch_df))
            .groupBy("key")
            .agg(F.sum("seen").alias("seen"))
        )
        state.write(merged_df, batch_id, keep=~F.col("key").eqNullSafe("old"))
    assert collect_sorted_tuples(state.read(spark)) == [(None, 2), ("a", 3), ("b", 1)]
    assert len(list(tmp_path.glob("changes/*"))) == 2 + RETAINED_VERSIONS


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_scratch_root(
            SimpleNamespace(
                conf={"spark.checkpoint.dir": "/shared"}, sparkContext=context
            )
        )
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))


def test_available_cores_uses_shuffle_partitions_while_cluster_scales_up():
    context = SimpleNamespace(master="yarn", defaultParallelism=2)
    assert (
        available_cores(
            SimpleNamespace(
                conf={"spark.sql.shuffle.partitions": "4000"}, sparkContext=context
            )
        )
        == 4000
    )


def test_scratch_scope_deletes_only_its_own_files(spark):
    outer_df = materialize(spark.range(1))
    with scratch_scope():
        (inner_df,) = run_concurrently(spark, lambda: materialize(spark.range(1)))
        assert inner_df.count() == 1
    assert [files.exists(spark, df.inputFiles()[0]) for df in (outer_df, inner_df)] == [
        True,
        False,
    ]


def test_open_topic_parses_addresses():
    topic = open_topic("kafka://one:9092,two:9092/payments?maxOffsetsPerTrigger=5")
    assert topic.reader_options() == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "payments",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "5",
    }
    assert (
        topic.writer_options().items()
        >= {"topic": "payments", "kafka.acks": "all", "kafka.retries": "3"}.items()
    )
    assert open_topic("/data/payments") == FolderTopic("/data/payments")
    with pytest.raises(ValueError, match="topic"):
        open_topic("kafka://one:9092")


def test_kafka_records_round_trip(spark):
    produced_df = to_kafka_records(
        table(spark, "txn_messages", [{**make_message(4, 1, "é"), "msg_key": "u"}])
    )
    consumed_df = produced_df.select(
        *[F.col(name).cast("binary") for name in produced_df.columns],
        F.lit(2).alias("partition"),
        F.lit(7).alias("offset"),
        F.lit(timestamp_at(3)).alias("timestamp"),
    )
    assert collect_sorted_tuples(from_kafka_records(consumed_df)) == [
        (2, 7, timestamp_at(3), "u", "é")
    ]


def test_kafka_records_are_partitioned_by_key_and_ordered(spark):
    unordered_messages = [
        {**make_message(n, n * 37 % 100, str(n * 37 % 100)), "msg_key": "abc"[n % 3]}
        for n in range(100)
    ]
    produced_df = to_kafka_records(
        table(spark, "txn_messages", unordered_messages).repartition(5)
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        rows = collect_records(produced_df.withColumn("task", F.spark_partition_id()))
    for key_rows in ([row for row in rows if row["key"] == key] for key in "abc"):
        assert len({row["task"] for row in key_rows}) == 1 and key_rows == sorted(
            key_rows, key=lambda row: int(row["value"])
        )


def test_non_streaming_publish_deduplicates_batches_by_content(spark, tmp_path):
    topic = FolderTopic(str(tmp_path))
    for payload in ("first", "first", "second"):
        topic.publish(table(spark, "txn_messages", [make_message(0, 0, payload)]), 0)
    assert collect_sorted_tuples(topic.read(spark), "payload") == [
        ("first",),
        ("second",),
    ]


def test_published_files_preserve_message_order_per_user(spark, sample_dir, tmp_path):
    messaging.publish_transactions(spark, sample_dir, str(tmp_path))
    last_position_by_key = {}
    for row in (
        row
        for file in sorted(tmp_path.glob("*/*.parquet"))
        for row in pq.read_table(file).to_pylist()
    ):
        position = (row["arrived_at"], row["topic_offset"])
        assert position >= last_position_by_key.get(row["msg_key"], position)
        last_position_by_key[row["msg_key"]] = position
    assert len(last_position_by_key) > 100


def test_snapshot_overwrites_previous_snapshot(
    spark, sample_dir, awkward_dir, tmp_path
):
    archive.archive_snapshot(spark, sample_dir, str(tmp_path))
    assert_same_rows(
        archive.archive_snapshot(spark, awkward_dir, str(tmp_path)),
        run_sql(awkward_dir, archive_sql.SNAPSHOT),
    )


def test_backfill_overwrites_only_affected_partitions(spark, fragmented):
    day = date(2024, 1, 2)
    unaffected_files = {
        file for file in data_files(fragmented) if str(day) not in file.parent.name
    }
    for _ in range(2):
        archive_jobs.backfill(
            table(spark, "txn_messages", [make_message(0, 86400, {"id": "new"})]),
            fragmented,
        )
    assert collect_sorted_tuples(fragmented.read([day]), "txn_id") == [("new",)]
    assert len(
        data_files(fragmented) - unaffected_files
    ) == 1 and unaffected_files <= data_files(fragmented)


def test_read_by_date_prunes_other_partitions(fragmented):
    assert {
        Path(file).parent.name
        for file in fragmented.read([date(2024, 1, 2)]).inputFiles()
    } == {"date_partition=2024-01-02"}


def test_compaction_preserves_rows_and_is_idempotent(history, fragmented):
    assert archive_jobs.compact(fragmented) == fragmented.days()
    assert set(collect_sorted_tuples(fragmented.file_sizes(), "files")) == {(1,)}
    assert_same_rows(fragmented.read(), history)
    assert archive_jobs.compact(fragmented) == []


def test_compaction_respects_target_file_size(fragmented):
    day, _, partition_bytes = max(
        collect_sorted_tuples(fragmented.file_sizes()), key=lambda row: row[2]
    )
    archive_jobs.compact(fragmented, target_bytes=partition_bytes // 3 + 1)
    assert (
        dict(collect_sorted_tuples(fragmented.file_sizes(), "date_partition", "files"))[
            day
        ]
        == 3
    )


def test_compaction_respects_small_target_file_size(spark, tmp_path):
    archive_table = DatePartitionedTable(
        spark, str(tmp_path), "txn_id string, date_partition date"
    )
    df = spark.range(80_000, numPartitions=40).selectExpr(
        "md5(string(id)) txn_id", "current_date date_partition"
    )
    df.write.mode("append").partitionBy("date_partition").parquet(archive_table.path)
    ((partition_bytes,),) = collect_sorted_tuples(archive_table.file_sizes(), "bytes")
    archive_jobs.compact(archive_table, target_bytes=partition_bytes // 20 + 1)
    file_sizes = [file.stat().st_size for file in data_files(archive_table)]
    assert 18 <= len(file_sizes) <= 20 and max(file_sizes) < 1.6 * partition_bytes / 20


@pytest.mark.parametrize("rename", [1, 2, 5])
def test_compaction_can_be_retried_after_crash(
    history, fragmented, monkeypatch, rename
):
    simulate_crash_at_rename(
        monkeypatch, rename, lambda: archive_jobs.compact(fragmented)
    )
    archive_jobs.compact(fragmented)
    assert_same_rows(fragmented.read(), history)
    assert set(collect_sorted_tuples(fragmented.file_sizes(), "files")) == {(1,)}


def test_compaction_aborts_on_row_loss_without_replacing_files(fragmented, monkeypatch):
    original_files = data_files(fragmented)
    monkeypatch.setattr(
        archive_jobs, "_one_task_per_file", lambda df, *_: df.filter("amount > 0")
    )
    with pytest.raises(RuntimeError, match="nothing was replaced"):
        archive_jobs.compact(fragmented)
    fragmented.recover()
    assert data_files(fragmented) == original_files


def test_compacting_file_sink_archive_requires_separate_target(
    spark, awkward_dir, tmp_path
):
    source_table = DatePartitionedTable(spark, f"{tmp_path}/streamed")
    target_table = DatePartitionedTable(spark, f"{tmp_path}/copy")
    stream_df = archive_jobs.build_archive_rows(
        stream_table(spark, awkward_dir, "txn_messages"), F.current_timestamp()
    )
    await_queries(
        start_parquet_sink(stream_df, source_table.path, partition_by="date_partition")
    )
    source_df = source_table.read()
    with pytest.raises(ValueError, match="belongs to a stream"):
        archive_jobs.compact(source_table)
    assert archive_jobs.compact(source_table, into=target_table) == source_table.days()
    assert archive_jobs.compact(source_table, into=target_table) == []
    assert_same_rows(target_table.read(), source_df)


def test_concurrent_commit_is_deferred_to_next_compaction(
    spark, history, fragmented, tmp_path, monkeypatch
):
    target_table = DatePartitionedTable(spark, f"{tmp_path}/copy")
    original_repartition = archive_jobs._one_task_per_file

    def append_then_repartition(*args):
        fragmented.append(history)
        return original_repartition(*args)

    with monkeypatch.context() as patch:
        patch.setattr(archive_jobs, "_one_task_per_file", append_then_repartition)
        archive_jobs.compact(fragmented, into=target_table)
    assert_same_rows(target_table.read(), history)
    archive_jobs.compact(fragmented, into=target_table)
    assert_same_rows(target_table.read(), history.union(history))


def test_in_place_compaction_preserves_concurrent_append(
    history, fragmented, monkeypatch
):
    original_repartition = archive_jobs._one_task_per_file
    monkeypatch.setattr(
        archive_jobs,
        "_one_task_per_file",
        lambda *args: fragmented.append_batch(history, 0)
        or original_repartition(*args),
    )
    archive_jobs.compact(fragmented)
    assert_same_rows(fragmented.read(), history.union(history))


@pytest.mark.parametrize("rename", [1, 2])
def test_archiver_and_maintenance_recover_from_crashes_on_shared_table(
    spark, tmp_path, monkeypatch, rename
):
    topic = FolderTopic(f"{tmp_path}/topic")
    archive_table = DatePartitionedTable(spark, f"{tmp_path}/the archive")

    def publish_messages(*offsets):
        topic.publish(
            table(
                spark,
                "txn_messages",
                [make_message(n, n * 30000, {"id": f"t{n}"}) for n in offsets],
            ),
            0,
        )

    def run_archiver():
        await_queries(
            start_archiver(
                topic.stream(spark), archive_table.path, every=None, by_arrival=True
            )
        )

    def run_maintenance():
        return archive_jobs.backfill_and_compact(
            archive_table, topic.read(spark), before=date(2024, 1, 3)
        )

    publish_messages(0, 3)
    run_archiver()
    min(data_files(archive_table)).unlink()
    publish_messages(1, 2, 4, 5)
    simulate_crash_at_rename(monkeypatch, rename, run_archiver)
    simulate_crash_at_rename(monkeypatch, 3, run_maintenance)
    run_maintenance()
    assert run_maintenance() == [] and collect_sorted_tuples(
        archive_table.file_sizes(), "files"
    ) == [(1,), (1,)]
    publish_messages(6)
    run_archiver()
    assert collect_sorted_tuples(archive_table.read(), "txn_id") == [
        (f"t{n}",) for n in range(7)
    ]


def test_read_history_accepts_column_aliases_and_rejects_missing_columns(
    spark, history, tmp_path
):
    snake_case_df = history.select(*ARCHIVE_COLUMNS).withColumn(
        "category", F.lit(None).cast("string")
    )
    camel_case_df = snake_case_df.withColumnsRenamed(
        {field.column: field.name for field in ARCHIVE_FIELDS}
    )
    for df in (snake_case_df, camel_case_df.select(*reversed(camel_case_df.columns))):
        df.write.mode("append").parquet(f"{tmp_path}/mixed")
    assert_same_rows(
        read_history(spark, f"{tmp_path}/mixed").select(*ARCHIVE_COLUMNS),
        snake_case_df.union(snake_case_df),
    )
    camel_case_df.drop("merchantId", "currency").write.parquet(f"{tmp_path}/lacking")
    with pytest.raises(ValueError, match="merchantId or merchant_id, currency"):
        read_history(spark, f"{tmp_path}/lacking")


def test_ledger_merge_is_unaffected_by_batching_order_retries_and_crashes(
    spark, awkward_dir, tmp_path, monkeypatch
):
    events_df = read_table(spark, awkward_dir, "txn_events")
    ledger = Ledger(spark, str(tmp_path))
    days = list_arrival_days(events_df)
    ledger.merge(events_df, days[1::2])
    simulate_crash_at_rename(monkeypatch, 3, lambda: ledger.merge(events_df, days[:4]))
    for batch_days in (days[:4], days[2:], days):
        ledger.merge(events_df, batch_days)
    entries_df = ledger.entries.read().drop("first_day")
    assert_same_rows(entries_df, run_sql(awkward_dir, archive_sql.LEDGER))
    assert (
        entries_df.agg(F.sum("deliveries")).first()[0] + ledger.rejects.read().count()
        == events_df.count()
    )


def write_and_read_events(spark, data_dir, rows):
    table(spark, "txn_events", rows).coalesce(1).write.parquet(
        table_path(data_dir, "txn_events")
    )
    return read_table(spark, data_dir, "txn_events")


def test_ledger_merge_avoids_extra_scan_and_shuffles_only_ledger_ids(spark, tmp_path):
    ledger = Ledger(spark, f"{tmp_path}/ledger")
    existing_count = 3000
    incoming_count = 1000
    existing_df = write_and_read_events(
        spark,
        tmp_path / "first",
        [make_event(seq, "u", 0, 1) for seq in range(existing_count)],
    )
    rows = [
        make_event(existing_count + n, "u", 86400, 2) for n in range(1, incoming_count)
    ] + [make_event(existing_count, "u", 86400, 2, txn_id="t7")]
    incoming_df = write_and_read_events(spark, tmp_path / "second", rows)
    ledger.merge(existing_df, [timestamp_at(0).date()])
    with capture_task_metrics(spark, tmp_path) as metrics:
        ledger.merge(incoming_df, [timestamp_at(86400).date()])
    assert collect_sorted_tuples(
        ledger.entries.read().filter("deliveries > 1"), "txn_id", "amount"
    ) == [("t7", 2)]
    assert ledger.entries.read().count() == existing_count + incoming_count - 1
    assert (
        existing_count < metrics["read"] < 2 * existing_count + 2 * incoming_count + 10
    )
    assert metrics["shuffled"] <= existing_count + 2 * incoming_count


def test_ledger_handles_nulls_duplicates_and_updates_across_out_of_order_days(
    spark, tmp_path, any_layout
):
    day_seconds = 86400
    rows = [
        *[
            make_event(seq, "u", seq * day_seconds, 1, txn_id=blank_id)
            for seq, blank_id in enumerate([None, "", " \t"])
        ]
        * 2,
        *[make_event(3, None, day_seconds, None)] * 2,
        make_event(4, "u", day_seconds, 1, txn_id="emptied", location="Oslo"),
        make_event(5, None, 2 * day_seconds, None, txn_id="emptied"),
        make_event(6, "new", day_seconds, 2, txn_id="earlier"),
        make_event(7, "old", 0, 1, txn_id="earlier"),
        *[make_event(8 + n, "u", n * day_seconds, n, txn_id="daily") for n in range(3)]
        * 2,
    ]
    events_df = write_and_read_events(spark, tmp_path, rows)
    ledger = Ledger(spark, f"{tmp_path}/ledger")
    for day_offset in (1, 2, 9, 0):
        ledger.merge(events_df, [timestamp_at(day_offset * day_seconds).date()])
    columns = (
        "txn_id",
        "user_id",
        "amount",
        "location",
        "last_seq",
        "last_arrived_at",
        "first_arrived_at",
        "deliveries",
    )
    assert collect_sorted_tuples(ledger.entries.read(), *columns) == [
        ("daily", "u", 2, None, 10, timestamp_at(2 * day_seconds), timestamp_at(0), 6),
        ("earlier", "new", 2, None, 6, timestamp_at(day_seconds), timestamp_at(0), 2),
        (
            "emptied",
            None,
            None,
            None,
            5,
            timestamp_at(2 * day_seconds),
            timestamp_at(day_seconds),
            2,
        ),
        (
            "t3",
            None,
            None,
            None,
            3,
            timestamp_at(day_seconds),
            timestamp_at(day_seconds),
            2,
        ),
    ]
    assert ledger.entries.read().filter("first_day <> date(first_arrived_at)").isEmpty()
    assert_same_rows(
        ledger.rejects.read().drop("arrival_date"), events_df.filter("seq < 3")
    )
    assert {folder.name for folder in Path(ledger.folder).iterdir()} == {
        "entries",
        "rejects",
    }


@pytest.mark.parametrize("rename", range(1, 6))
def test_ledger_commits_inserts_and_updates_together(
    spark, tmp_path, monkeypatch, rename
):
    rows = [
        make_event(0, "u", 0, 1),
        make_event(1, "u", 86400, 2),
        make_event(2, "u", 86400, 3, txn_id="t0"),
    ]
    events_df = write_and_read_events(spark, tmp_path, rows)
    ledger = Ledger(spark, f"{tmp_path}/ledger")
    days = list_arrival_days(events_df)
    ledger.merge(events_df, days[:1])
    simulate_crash_at_rename(monkeypatch, rename, lambda: ledger.merge(events_df, days))
    ledger.merge(events_df, days)
    assert collect_sorted_tuples(
        ledger.entries.read(), "txn_id", "amount", "deliveries"
    ) == [("t0", 3, 2), ("t1", 2, 1)]


def test_daily_scoring_spans_midnight_and_skips_completed_days(
    spark, awkward_dir, tmp_path, monkeypatch
):
    events_df = read_table(spark, awkward_dir, "txn_events")
    alert_table = daily_alert_table(spark, str(tmp_path))
    days = list_arrival_days(events_df)
    score_new_days(events_df, days[:1], alert_table)
    first_day_files = data_files(alert_table)
    simulate_crash_at_rename(
        monkeypatch, 2, lambda: score_new_days(events_df, days[:4], alert_table)
    )
    result_df = detection.incremental_daily_scoring(
        spark, awkward_dir, alert_table.path, runs=len(days)
    )
    assert_same_rows(result_df, run_sql(awkward_dir, detection_sql.ALERTS_BY_DAY))
    assert alert_table.finished_days() == set(days) and first_day_files <= data_files(
        alert_table
    )


def test_rescoring_quarantines_invalid_rows_unmodified(spark, awkward_dir, tmp_path):
    detection.rescore_archive(spark, awkward_dir, str(tmp_path))
    expected_sql = """SELECT *, CASE WHEN user_id IS NULL THEN 'NO_USER' ELSE 'NO_AMOUNT' END AS reject_reason
        FROM txn_archive WHERE user_id IS NULL OR amount IS NULL OR NOT isfinite(amount)"""
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/quarantine"), run_sql(awkward_dir, expected_sql)
    )
