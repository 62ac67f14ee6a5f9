"""Plans for evaluating and tuning the fraud rules."""

from pyspark.sql import DataFrame, SparkSession

from paywarden.reports import rule_tuning
from paywarden.sources.tables import read_table, read_tables


def rule_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts and flagged users per rule across different thresholds and window durations.

    Use this to estimate how a change would affect investigator workload before applying it.
    """
    return rule_tuning.threshold_sweep(read_table(spark, data_dir, "txn_events"))


def rolling_vs_tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rule hits on rolling and tumbling one-minute windows.

    Tumbling windows are cheaper to maintain. Rows with rolling hits but no tumbling hit are the bursts they miss.
    """
    return rule_tuning.compare_with_tumbling_windows(
        read_table(spark, data_dir, "txn_events")
    )


def clock_choice_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts that fire on either arrival time or client event time, but not both.

    Delayed uploads look like a burst in arrival time, while a client can hide a real burst by spacing its timestamps.
    """
    return rule_tuning.compare_arrival_and_event_time(
        read_table(spark, data_dir, "txn_events")
    )


def retry_inflated_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts that fire only because retried transactions are double-counted.

    Deduplicating retries upstream of the detector would eliminate these false positives.
    """
    return rule_tuning.find_retry_inflated_hits(
        read_table(spark, data_dir, "txn_events")
    )


def mixed_currency_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend alerts whose window total mixes currencies.

    Amounts are not converted, so the total may be meaningless. `still_hits` flags alerts that would also fire
    on the transaction's own currency alone.
    """
    return rule_tuning.find_mixed_currency_hits(
        read_table(spark, data_dir, "txn_events")
    )


def rule_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall against confirmed labels, for each rule and for all three combined.

    This shows which rules detect fraud and which mostly produce false positives.
    """
    return rule_tuning.compute_precision_recall(
        *read_tables(spark, data_dir, "txn_events", "fraud_labels")
    )


def score_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC AUC of amount, rolling spend and rolling count against confirmed labels.

    AUC is threshold-independent: 0.5 is a random ranking and 1 is a perfect one.
    """
    return rule_tuning.ranking_power(
        *read_tables(spark, data_dir, "txn_events", "fraud_labels")
    )


def amount_limit_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the high-value rule's precision, recall and false positive rate at every threshold.

    Use the curve to choose a threshold for a target false positive rate.
    """
    return rule_tuning.compute_amount_threshold_curve(
        *read_tables(spark, data_dir, "txn_events", "fraud_labels")
    )
