"""Command-line entry point: `python -m paywarden JOB [SETTING ...]`.

Settings are resolved in order of precedence: the positional argument, the environment variable `PAYWARDEN_<SETTING>`
if not blank, then the default. A job's full report is written to a new directory under `PAYWARDEN_REPORTS`.
"""

import logging
import os
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from inspect import signature
from itertools import zip_longest
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from paywarden.jobs.archive import compact, backfill_and_compact, write_snapshot
from paywarden.model.features import random_test_flag, with_amount_label
from paywarden.model.registry import ModelRegistry
from paywarden.model.training import retrain, train_and_save
from paywarden.operators.intake import requests_to_messages
from paywarden.reports.dashboard import count_alerts, find_alerts
from paywarden.reports.history import summarize_archive_partitions
from paywarden.schemas import ARCHIVE_COLUMNS, MESSAGE_POSITION, REQUEST_SCHEMA
from paywarden.session import build_session, is_local
from paywarden.sources import files
from paywarden.sources.dated import DatePartitionedTable
from paywarden.sources.history import read_history
from paywarden.sources.tables import stream_files
from paywarden.sources.topics import open_topic
from paywarden.streaming.alerts import AlertCollector
from paywarden.streaming.archiver import COMMIT_INTERVAL, start_archiver
from paywarden.streaming.detector import Detector
from paywarden.streaming.intake import Intake
from paywarden.streaming.runner import await_queries
from paywarden.streaming.scoring import LatestModelScorer

ONCE = "once"
DEFAULT_LOCATIONS = {
    "requests": "paywarden-data/requests",
    "transaction_topic": "kafka://localhost:9092/transactions",
    "alert_topic": "kafka://localhost:9092/alerts",
    "intake_folder": "paywarden-data/intake",
    "detector_folder": "paywarden-data/detector",
    "collector_folder": "paywarden-data/collector",
    "archive": "paywarden-data/archive",
    "compacted": "",
    "snapshot": "paywarden-data/snapshot",
    "model": "paywarden-data/model",
    "labels": "paywarden-data/labels",
    "registry": "paywarden-data/models",
    "scorer_folder": "paywarden-data/scorer",
    "reports": "paywarden-data/reports",
}
DEFAULTS = {
    **DEFAULT_LOCATIONS,
    "filed_by": "processing",
    "every": "1",
    "commit_every": str(COMMIT_INTERVAL.seconds),
    "grace": "60",
    "user": "",
    "severity": "",
}


class UsageError(ValueError):
    """Raised for a missing or unknown job, too many settings or an invalid setting."""


def _run_intake(
    spark: SparkSession,
    requests: str,
    transaction_topic: str,
    intake_folder: str,
    every: str,
) -> None:
    """Complete submitted transactions, publish them and issue receipts."""
    submissions = requests_to_messages(stream_files(spark, requests, REQUEST_SCHEMA))
    await_queries(
        Intake(intake_folder, open_topic(transaction_topic)).start(
            submissions, _parse_trigger_interval(every)
        )
    )


def _run_detector(
    spark: SparkSession,
    transaction_topic: str,
    alert_topic: str,
    detector_folder: str,
    every: str,
    grace: str,
) -> None:
    """Apply the rules to the transaction topic and publish alerts."""
    detector = Detector(
        detector_folder, open_topic(alert_topic), grace=timedelta(seconds=float(grace))
    )
    await_queries(
        detector.start(
            open_topic(transaction_topic).stream(spark), _parse_trigger_interval(every)
        )
    )


def _collect_alerts(
    spark: SparkSession, alert_topic: str, collector_folder: str, every: str
) -> None:
    """Append the alert topic to the alert store."""
    await_queries(
        AlertCollector(collector_folder).start(
            open_topic(alert_topic).stream(spark), _parse_trigger_interval(every)
        )
    )


def _list_alerts(
    spark: SparkSession, collector_folder: str, user: str, severity: str
) -> DataFrame:
    """List stored alerts in order of arrival: of a user, else of a severity, else all."""
    alerts = find_alerts(
        AlertCollector(collector_folder).store.read(spark), user, severity
    )
    return alerts.orderBy("arrived_at", *MESSAGE_POSITION)


def _count_alerts(spark: SparkSession, collector_folder: str) -> DataFrame:
    """Count the stored alerts by severity."""
    return count_alerts(AlertCollector(collector_folder).store.read(spark))


def _archive(
    spark: SparkSession, transaction_topic: str, archive: str, commit_every: str
) -> None:
    """Append the transaction topic to the archive, filed by the day of processing or as PAYWARDEN_FILED_BY says."""
    if (time_basis := _resolve_default("filed_by")) not in ("processing", "arrival"):
        raise UsageError(
            f"an archive is filed by processing or by arrival, not by {time_basis}"
        )
    messages = open_topic(transaction_topic).stream(spark)
    await_queries(
        start_archiver(
            messages,
            archive,
            _parse_trigger_interval(commit_every),
            by_arrival=time_basis == "arrival",
        )
    )


def _backfill(spark: SparkSession, transaction_topic: str, archive: str) -> DataFrame:
    """In an archive filed by arrival, rebuild incomplete days from the topic and compact all days but the newest."""
    table = DatePartitionedTable(spark, archive)
    days = table.days()
    return summarize_archive_partitions(
        table,
        (
            backfill_and_compact(
                table, open_topic(transaction_topic).read(spark), days[-1]
            )
            if days
            else []
        ),
    )


def _snapshot(spark: SparkSession, transaction_topic: str, snapshot: str) -> None:
    """Replace a flat snapshot by all that the transaction topic holds."""
    write_snapshot(open_topic(transaction_topic).read(spark), snapshot)


def _compact(spark: SparkSession, archive: str, compacted: str) -> DataFrame:
    """Rewrite the archive into large files, in place unless another folder is named."""
    source = DatePartitionedTable(spark, archive)
    target = DatePartitionedTable(spark, compacted or archive)
    compact(source, into=None if target == source else target)
    return target.file_sizes()


def _compact_alerts(spark: SparkSession, collector_folder: str) -> DataFrame:
    """Rewrite the alert store into large files."""
    store = AlertCollector(collector_folder).store.by_day(spark)
    compact(store)
    return store.file_sizes()


def _train(spark: SparkSession, archive: str, model: str) -> DataFrame:
    """Train, evaluate and save the model on an archive or a snapshot."""
    history = read_history(spark, archive).select(*ARCHIVE_COLUMNS)
    labeled = with_amount_label(history.withColumn("is_test", random_test_flag()))
    return train_and_save(labeled, model).summary()


def _retrain(spark: SparkSession, archive: str, labels: str, registry: str) -> None:
    """Publish a new model version from the archive and the labels so far. Run it on a schedule."""
    retrain(
        read_history(spark, archive),
        spark.read.parquet(labels),
        ModelRegistry(spark, registry),
    )


def _predict(
    spark: SparkSession,
    transaction_topic: str,
    registry: str,
    scorer_folder: str,
    every: str,
) -> None:
    """Score the transaction topic with whichever published model is newest."""
    scorer = LatestModelScorer(scorer_folder, ModelRegistry(spark, registry))
    await_queries(
        scorer.start(
            open_topic(transaction_topic).stream(spark), _parse_trigger_interval(every)
        )
    )


JOBS: dict[str, Callable[..., DataFrame | None]] = {
    "intake": _run_intake,
    "detect": _run_detector,
    "collect": _collect_alerts,
    "alerts": _list_alerts,
    "stats": _count_alerts,
    "archive": _archive,
    "snapshot": _snapshot,
    "backfill": _backfill,
    "compact": _compact,
    "compact-alerts": _compact_alerts,
    "train": _train,
    "retrain": _retrain,
    "predict": _predict,
}


def usage() -> str:
    """Return help text listing the available jobs and their settings."""
    lines = [
        f"  {name} [{'] ['.join(_get_setting_names(name))}]\n      {job.__doc__}"
        for name, job in JOBS.items()
    ]
    return "\n".join(
        [
            "known jobs:",
            *lines,
            f"Intervals are in seconds; '{ONCE}' catches up and stops.",
        ]
    )


def resolve(
    arguments: Sequence[str], environment: Mapping[str, str] = os.environ
) -> tuple[str, dict[str, str]]:
    """Parse `arguments` into a job name and its resolved settings."""
    if not arguments or arguments[0] not in JOBS:
        raise UsageError(
            f"unknown job {arguments[0]!r}\n{usage()}"
            if arguments
            else f"no job named\n{usage()}"
        )
    job_name, *job_args = arguments
    if len(job_args) > len(_get_setting_names(job_name)):
        raise UsageError(f"too many settings for {job_name}\n{usage()}")
    settings = zip_longest(_get_setting_names(job_name), job_args)
    return job_name, {
        key: _resolve_default(key, environment) if value is None else value
        for key, value in settings
    }


def run_job(spark: SparkSession, arguments: Sequence[str]) -> DataFrame | None:
    """Run the job specified by `arguments` and return its report, if any."""
    job_name, settings = resolve(arguments)
    for setting in settings.keys() & DEFAULT_LOCATIONS.keys():
        _require_shared_path(spark, setting, settings[setting])
    return JOBS[job_name](spark, **settings)


def write_report(report: DataFrame, job_name: str) -> str:
    """Write the full report as Parquet, preserving row order across files, and return the output directory."""
    _require_shared_path(report.sparkSession, "reports", _resolve_default("reports"))
    output_dir = (
        f"{_resolve_default('reports')}/{job_name}-{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
    )
    report.write.parquet(output_dir)
    return output_dir


def main(arguments: Sequence[str] | None = None) -> int:
    """Run a job from the command line and return the exit status."""
    arguments = sys.argv[1:] if arguments is None else arguments
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("paywarden").setLevel(logging.INFO)
    try:
        job_name, _ = resolve(arguments)
        spark = build_session(f"paywarden-{job_name}")
        if (report := run_job(spark, arguments)) is not None:
            saved_report = spark.read.parquet(
                output_dir := write_report(report, job_name)
            )
            if (row_count := saved_report.count()) == 1:
                saved_report.show(truncate=False)
            print(f"{row_count} rows written to {output_dir}")
    except UsageError as error:
        print(error, file=sys.stderr)
        return 2
    return 0


def _resolve_default(setting: str, environment: Mapping[str, str] = os.environ) -> str:
    env_value = environment.get(f"PAYWARDEN_{setting.upper()}", "")
    return env_value if env_value.strip() else DEFAULTS[setting]


def _require_shared_path(spark: SparkSession, setting: str, place: str) -> None:
    """Reject relative local paths on a cluster, where they resolve to a different directory on each node."""
    is_relative = place and not place.startswith("/") and not urlsplit(place).scheme
    if (
        is_relative
        and not is_local(spark)
        and files.qualify_path(spark, place).startswith("file:")
    ):
        raise UsageError(
            f"{setting} must be a place that all machines share, not {place}"
        )


def _get_setting_names(job_name: str) -> list[str]:
    return list(signature(JOBS[job_name]).parameters)[1:]


def _parse_trigger_interval(seconds: str) -> timedelta | None:
    return None if seconds == ONCE else timedelta(seconds=float(seconds))
