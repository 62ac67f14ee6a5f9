"""Batch plans that apply the fraud rules to stored tables."""

from pyspark.sql import DataFrame, SparkSession

from paywarden.functions.severity import CRITICAL, MEDIUM
from paywarden.jobs import scoring
from paywarden.limits import DEFAULT_LIMITS, RuleLimits
from paywarden.operators import rules
from paywarden.operators.days import list_arrival_days, split_days_into_groups
from paywarden.schemas import ALERT_COLUMNS
from paywarden.sources.scratch import new_scratch_path
from paywarden.sources.tables import read_table


def rolling_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with its user's exact spend and transaction count over the trailing minute.

    The window rules evaluate these two aggregates, so they explain why a rule did or did not trigger.
    """
    totals = rules.with_window_totals(read_table(spark, data_dir, "txn_events"))
    return totals.select(
        "seq", "user_id", "arrived_at", "amount", "window_total", "window_count"
    )


def score_transactions(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Score all transactions against the three rules and write the alert and quarantine tables.

    This produces the same alerts as the streaming detector. Use it to process backlogs or test new limits.
    """
    out = out or new_scratch_path(spark, "scoring")
    scoring.score_table(
        read_table(spark, data_dir, "txn_events"), f"{out}/alerts", f"{out}/quarantine"
    )
    return spark.read.parquet(f"{out}/alerts").select("seq", *ALERT_COLUMNS)


def high_value_alerts(
    spark: SparkSession, data_dir: str, limits: RuleLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Apply only the high-value rule, which filters the scan directly."""
    return rules.high_value_alerts(
        read_table(spark, data_dir, "txn_events"), limits
    ).select("seq", *ALERT_COLUMNS)


def window_total_alerts(
    spark: SparkSession, data_dir: str, limits: RuleLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Apply only the trailing-spend rule, for reruns with different `limits`."""
    alerts = rules.score(
        read_table(spark, data_dir, "txn_events"), limits, rules=[CRITICAL]
    )
    return alerts.select("seq", *ALERT_COLUMNS)


def velocity_alerts(
    spark: SparkSession, data_dir: str, limits: RuleLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Apply only the velocity (trailing-count) rule, for reruns with different `limits`."""
    return rules.score(
        read_table(spark, data_dir, "txn_events"), limits, rules=[MEDIUM]
    ).select("seq", *ALERT_COLUMNS)


def rescore_archive(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Rescore the archive using client-supplied event time.

    The archive records batch processing time but not message arrival time, so event time is the best available
    timestamp. Returns one row per transaction and triggered rule.
    """
    out = out or new_scratch_path(spark, "rescoring")
    return scoring.rescore_history(
        read_table(spark, data_dir, "txn_archive"), f"{out}/quarantine"
    )


def incremental_daily_scoring(
    spark: SparkSession, data_dir: str, out: str | None = None, runs: int = 3
) -> DataFrame:
    """Score the transactions incrementally in `runs` batches of whole days, as a scheduler would.

    Each run scores only its own days, and the final table matches the result of a single full run.
    """
    transactions = read_table(spark, data_dir, "txn_events")
    table = scoring.daily_alert_table(
        spark, out or new_scratch_path(spark, "daily-alerts")
    )
    for days in split_days_into_groups(list_arrival_days(transactions), runs):
        scoring.score_new_days(transactions, days, table)
    return table.read().select(
        "seq", "severity", "arrival_date", "txn_id", "user_id", "window_total"
    )
