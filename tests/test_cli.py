"""Tests for the command-line interface. All submissions are synthetic."""

import json
from datetime import date

import pyarrow.parquet as pq
import pytest

from paywarden import cli
from paywarden.model.classifier import FraudModel
from paywarden.schemas import ARCHIVE_FIELDS
from paywarden.sources.tables import table_path
from tests.support import (
    timestamp_at,
    make_message,
    collect_records,
    table,
    collect_sorted_tuples,
)


@pytest.mark.parametrize("arguments", [[], ["bake"], ["train", "a", "b", "c"]])
def test_invalid_arguments_fail_and_list_available_jobs(arguments, capsys):
    assert cli.main(arguments) == 2
    stderr = capsys.readouterr().err
    assert all(f"  {name} [" in stderr for name in cli.JOBS)


def test_settings_precedence_is_argument_then_environment_then_default():
    environment = {
        "PAYWARDEN_TRANSACTION_TOPIC": "unused",
        "PAYWARDEN_ARCHIVE": "/inherited",
        "PAYWARDEN_COMMIT_EVERY": " ",
    }
    expected_settings = {
        "transaction_topic": "/given",
        "archive": "/inherited",
        "commit_every": "30",
    }
    assert cli.resolve(["archive", "/given"], environment) == (
        "archive",
        expected_settings,
    )


def test_submissions_produce_dashboard_alerts_end_to_end(spark, tmp_path, monkeypatch):
    for setting in (
        "requests",
        "transaction_topic",
        "alert_topic",
        "intake_folder",
        "detector_folder",
        "collector_folder",
    ):
        monkeypatch.setenv(f"PAYWARDEN_{setting.upper()}", f"{tmp_path}/{setting}")
    monkeypatch.setenv("PAYWARDEN_EVERY", cli.ONCE)
    payments = [("ann", 9500), ("ann", 600), ("Ann", 6000), ("bo", 150)]
    requests = [
        {
            "request_id": index,
            "received_at": timestamp_at(index),
            "payload": json.dumps({"userId": user, "amount": amount}),
        }
        for index, (user, amount) in enumerate(payments)
    ]
    table(spark, "txn_requests", requests).write.parquet(f"{tmp_path}/requests")
    for job in ("intake", "detect", "collect"):
        cli.run_job(spark, [job])

    def query_alerts(*filters):
        return collect_sorted_tuples(
            cli.run_job(spark, ["alerts", f"{tmp_path}/collector_folder", *filters]),
            "user_id",
            "severity",
        )

    assert collect_sorted_tuples(cli.run_job(spark, ["stats"])) == [(3, 1, 2, 0)]
    assert (
        query_alerts("ann")
        == query_alerts("ann", "MEDIUM")
        == [("ann", "CRITICAL"), ("ann", "HIGH")]
    )
    assert query_alerts(" ", "high") == [("Ann", "HIGH"), ("ann", "HIGH")]
    assert (len(query_alerts()), query_alerts("nobody"), query_alerts("", " HIGH")) == (
        3,
        [],
        [],
    )


def test_trains_model_from_snapshot(spark, awkward_dir, tmp_path):
    cli.run_job(
        spark,
        ["snapshot", table_path(awkward_dir, "txn_messages"), f"{tmp_path}/snapshot"],
    )
    (summary,) = collect_records(
        cli.run_job(spark, ["train", f"{tmp_path}/snapshot", f"{tmp_path}/model"])
    )
    assert summary["train_rows"] + summary["test_rows"] == summary["loaded_rows"] == 400
    assert summary["test_auc"] > 0.8
    assert FraudModel.load(spark, f"{tmp_path}/model").weights.amount_weight > 0
    column_mapping = {field.column: field.name for field in ARCHIVE_FIELDS}
    spark.read.parquet(f"{tmp_path}/snapshot").withColumnsRenamed(
        column_mapping
    ).write.parquet(f"{tmp_path}/foreign")
    assert collect_records(
        cli.run_job(spark, ["train", f"{tmp_path}/foreign", f"{tmp_path}/same"])
    ) == [summary]


def test_lists_all_alerts_after_compaction(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setenv("PAYWARDEN_REPORTS", f"{tmp_path}/reports")
    messages_df = table(
        spark,
        "alert_messages",
        [make_message(n, 600 - n, {"userId": "u"}) for n in range(590)],
    )
    messages_df.repartition(4).write.parquet(f"{tmp_path}/topic")
    cli.run_job(spark, ["collect", f"{tmp_path}/topic", f"{tmp_path}/store", cli.ONCE])
    assert collect_sorted_tuples(
        cli.run_job(spark, ["compact-alerts", f"{tmp_path}/store"]), "files"
    ) == [(1,)]
    assert cli.main(["alerts", f"{tmp_path}/store"]) == 0
    report_table = pq.read_table(capsys.readouterr().out.split()[-1])
    assert report_table["topic_offset"].to_pylist() == list(reversed(range(590)))


def test_backfill_rebuilds_missing_partition_from_topic(spark, tmp_path, monkeypatch):
    monkeypatch.setenv("PAYWARDEN_FILED_BY", "arrival")
    table(
        spark, "txn_messages", [make_message(0, 0, {}), make_message(1, 86400, {})]
    ).write.parquet(f"{tmp_path}/topic")
    cli.run_job(
        spark, ["archive", f"{tmp_path}/topic", f"{tmp_path}/archive", cli.ONCE]
    )
    min(tmp_path.glob("archive/date_partition=*/*.parquet")).unlink()
    report_df = cli.run_job(
        spark, ["backfill", f"{tmp_path}/topic", f"{tmp_path}/archive"]
    )
    assert collect_sorted_tuples(
        report_df, "date_partition", "row_count", "was_rebuilt"
    ) == [(date(2024, 1, 1), 1, True), (date(2024, 1, 2), 1, False)]


def test_cluster_rejects_node_local_default_paths(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "is_local", lambda _: False)
    with pytest.raises(cli.UsageError, match="collector_folder"):
        cli.run_job(spark, ["stats"])
    assert cli.run_job(spark, ["stats", str(tmp_path)]).count() == 1


def test_stats_are_zero_for_empty_store(spark, tmp_path):
    assert collect_sorted_tuples(cli.run_job(spark, ["stats", str(tmp_path)])) == [
        (0, 0, 0, 0)
    ]


def test_archive_compact_retrain_predict_end_to_end(spark, awkward_dir, tmp_path):
    topic_path = table_path(awkward_dir, "txn_messages")
    labels_path = table_path(awkward_dir, "fraud_labels")
    cli.run_job(spark, ["archive", topic_path, f"{tmp_path}/archive", cli.ONCE])
    assert collect_sorted_tuples(
        cli.run_job(spark, ["compact", f"{tmp_path}/archive", f"{tmp_path}/compacted"]),
        "files",
    ) == [(1,)]
    cli.run_job(
        spark, ["retrain", f"{tmp_path}/compacted", labels_path, f"{tmp_path}/models"]
    )
    cli.run_job(
        spark,
        ["predict", topic_path, f"{tmp_path}/models", f"{tmp_path}/scorer", cli.ONCE],
    )
    scored_df, quarantined_df = (
        spark.read.parquet(f"{tmp_path}/scorer/{name}")
        for name in ("scores", "quarantine")
    )
    assert (
        scored_df.filter("probability BETWEEN 0 AND 1 AND model_version = 1").count()
        + quarantined_df.count()
        == 400
    )
