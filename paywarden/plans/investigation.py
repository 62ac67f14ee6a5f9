"""Plans that support fraud investigations."""

from pyspark.sql import DataFrame, SparkSession

from paywarden.reports import investigation
from paywarden.sources.tables import read_table, read_tables


def alert_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's alerts into cases, with the highest severity and total exposure.

    One incident raises many alerts, which investigators review together. A case closes after 30 minutes of inactivity.
    """
    return investigation.sessionize_alerts(read_table(spark, data_dir, "stored_alerts"))


def alert_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every transaction that contributed to a window alert, whether or not it raised one itself.

    An alert references only the payment that exceeded the limit, but earlier ones in the window are equally suspect.
    """
    return investigation.find_contributing_transactions(
        read_table(spark, data_dir, "txn_events")
    )


def velocity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each transaction's user-level spend, count and merchant features over the trailing hour and day.

    Longer windows reveal users who space out their transactions to stay under the rule limits.
    """
    return investigation.compute_velocity_features(
        read_table(spark, data_dir, "txn_events")
    )


def merchant_alert_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each merchant's alert rate and its confirmed and missed fraud counts.

    Rules are evaluated per user, so a compromised merchant is only visible when alerts are aggregated across users.
    """
    return investigation.compute_merchant_rates(
        *read_tables(spark, data_dir, "txn_archive", "stored_alerts", "fraud_labels")
    )


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of users linked by alerts at the same merchant in the same hour.

    Coordinated accounts are likely to share an operator. Each ring is identified by its smallest user id.
    """
    return investigation.find_fraud_rings(read_table(spark, data_dir, "stored_alerts"))


def risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each user by propagating risk from confirmed fraud through shared merchants.

    This identifies users who have no alerts of their own but transact at merchants with known fraud.
    """
    return investigation.propagate_risk(
        *read_tables(spark, data_dir, "txn_events", "fraud_labels")
    )
