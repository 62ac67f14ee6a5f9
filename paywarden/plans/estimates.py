"""Approximate statistics computed from sketches."""

from pyspark.sql import DataFrame, SparkSession

from paywarden.reports import estimates
from paywarden.sources.scratch import new_scratch_path
from paywarden.sources.tables import read_table


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount percentiles per currency, to show how strict the single fixed limit is for each."""
    return estimates.estimate_amount_quantiles(
        read_table(spark, data_dir, "txn_archive")
    )


def approx_rule_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the rule limits that would flag only a given fraction of daily active users.

    This allows limits to be tuned to the investigators' review capacity.
    """
    return estimates.estimate_rule_limits(read_table(spark, data_dir, "txn_events"))


def approx_distinct_users(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write daily user sketches per merchant and merge them to estimate distinct users over each trailing week."""
    path = f"{out or new_scratch_path(spark, 'merchant-users')}/sketches"
    estimates.daily_user_sketches(
        read_table(spark, data_dir, "txn_archive")
    ).write.parquet(path)
    return estimates.estimate_distinct_users(spark.read.parquet(path))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users and merchants that each account for at least 0.5% of traffic.

    These hot keys generate large numbers of alerts and may need their own limits.
    """
    return estimates.find_hot_keys(read_table(spark, data_dir, "txn_events"))
