"""Dashboard queries over the alert store."""

from pyspark.sql import DataFrame, SparkSession

from paywarden.reports import dashboard
from paywarden.sources.tables import read_table


def dashboard_alert_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each lookup's alerts in stored order, filtered by user if given, otherwise by severity if given."""
    alerts = read_table(spark, data_dir, "stored_alerts")
    lookups = read_table(spark, data_dir, "alert_lookups")
    return dashboard.list_alerts(alerts, lookups)


def alerts_by_user(
    spark: SparkSession, data_dir: str, user_id: str = "acct-hub"
) -> DataFrame:
    """Return all stored alerts for the given user."""
    return dashboard.find_alerts(
        read_table(spark, data_dir, "stored_alerts"), user_id=user_id
    )


def alerts_by_severity(
    spark: SparkSession, data_dir: str, severity: str = "high"
) -> DataFrame:
    """Return all stored alerts with the given severity (case-insensitive)."""
    return dashboard.find_alerts(
        read_table(spark, data_dir, "stored_alerts"), severity=severity
    )


def alert_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total, critical, high and medium alert counts."""
    return dashboard.count_alerts(read_table(spark, data_dir, "stored_alerts"))


def top_alerted_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten users with the most serious alerts for each day.

    This is the investigators' work queue, ranked by critical, then high, then total alert count.
    """
    return dashboard.rank_daily_top_users(read_table(spark, data_dir, "stored_alerts"))


def alert_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of alert, user and transaction counts by day, severity and location.

    Distinct counts are not additive, so every drill-down level of the dashboard is precomputed here.
    """
    return dashboard.build_alert_cube(read_table(spark, data_dir, "stored_alerts"))
