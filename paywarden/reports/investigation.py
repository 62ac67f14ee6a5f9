"""Fraud investigation reports: cases, alert evidence, velocity features, fraud rings and merchant risk."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paywarden.functions.money import sum_amounts
from paywarden.functions.severity import (
    CRITICAL,
    MEDIUM,
    SEVERITY_ORDER,
    normalize_severity,
)
from paywarden.functions.text import has_text
from paywarden.functions.times import DAY, HOUR, MINUTE, to_micros, period_start
from paywarden.limits import DEFAULT_LIMITS, RuleLimits
from paywarden.operators.graphs import connected_components, propagate_scores
from paywarden.operators.ordered import previous_non_null, running_max
from paywarden.operators.rules import (
    RULE_INPUTS,
    rule_conditions,
    build_user_timeline,
    with_window_totals,
)
from paywarden.operators.skew import skew_aware_join
from paywarden.operators.timeline import (
    TIME_COL,
    Timeline,
    trailing_count,
    trailing_distinct,
    trailing_total,
)
from paywarden.operators.verdicts import get_latest_labels
from paywarden.sources.scratch import materialize


def sessionize_alerts(
    alerts: DataFrame, session_gap: timedelta = 30 * MINUTE
) -> DataFrame:
    """Sessionize each user's alerts into cases, starting a new case after a gap longer than `session_gap`.

    `exposure` counts each transaction once, even if it raised several alerts.
    """
    ranked = alerts.dropna(subset=["user_id", "detected_at"]).select(
        "user_id",
        "detected_at",
        "alert_seq",
        "txn_id",
        "txn_amount",
        F.array_position(F.lit(list(SEVERITY_ORDER)), normalize_severity())
        .cast("int")
        .alias("rank"),
    )
    is_same_session = F.col(TIME_COL) - F.col("clock_before") <= to_micros(session_gap)
    session_start = F.when(is_same_session, None).otherwise(F.col("detected_at"))
    timeline = Timeline.of(
        ranked, ["user_id"], F.unix_micros("detected_at"), ["alert_seq"]
    )
    sessionized = (
        timeline.add(clock_before=previous_non_null(TIME_COL))
        .add(opened_at=running_max(session_start))
        .rows()
    )
    per_transaction = sessionized.groupBy("user_id", "opened_at", "txn_id").agg(
        F.max("detected_at").alias("detected_at"),
        F.count("*").alias("alerts"),
        F.max(F.when(F.isnotnull("txn_id"), F.col("txn_amount"))).alias("amount"),
        F.min("rank").alias("rank"),
    )
    return per_transaction.groupBy("user_id", "opened_at").agg(
        F.max("detected_at").alias("last_alert_at"),
        F.sum("alerts").alias("alert_count"),
        F.count("txn_id").alias("txn_count"),
        sum_amounts("amount").alias("exposure"),
        F.element_at(F.lit(list(SEVERITY_ORDER)), F.min("rank")).alias(
            "worst_severity"
        ),
    )


def find_contributing_transactions(
    transactions: DataFrame, limits: RuleLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return transactions in a rule hit's window, with the number of hits each contributes to and the first one.

    In reverse time order, a row's trailing window contains exactly the hits it contributes to. A second trailing
    count over negated timestamps therefore finds them without a range join.
    """
    conditions = rule_conditions(limits)
    totals = with_window_totals(
        transactions.select(*RULE_INPUTS, "txn_id"), limits.window
    )
    with_flags = totals.withColumns(
        {
            "is_critical": conditions[CRITICAL],
            "is_medium": conditions[MEDIUM],
            "mirrored_seq": F.bitwise_not("seq"),
        }
    ).drop("window_total", "window_count")
    is_critical = F.col("is_critical")
    is_medium = F.col("is_medium")
    reversed_timeline = Timeline.of(
        with_flags,
        ["user_id"],
        -F.unix_micros("arrived_at"),
        ["mirrored_seq"],
        limits.window,
        costly=True,
    )
    hit_counts = reversed_timeline.add(
        critical_hits=trailing_count(limits.window, is_critical),
        medium_hits=trailing_count(limits.window, is_medium),
        next_hit=running_max(
            F.when(is_critical | is_medium, F.struct(TIME_COL, "mirrored_seq", "seq"))
        ),
    ).rows()
    return hit_counts.filter(F.col("critical_hits") + F.col("medium_hits") > 0).select(
        "seq",
        "txn_id",
        "user_id",
        "amount",
        "critical_hits",
        "medium_hits",
        F.col("next_hit.seq").alias("first_trigger_seq"),
    )


def compute_velocity_features(transactions: DataFrame) -> DataFrame:
    """For each transaction, compute the user's trailing hour and day aggregates and the time since their last one."""
    projected = transactions.select(*RULE_INPUTS, "merchant_id")
    features = {
        "hour_total": trailing_total(F.col("amount"), HOUR),
        "hour_count": trailing_count(HOUR),
        "day_total": trailing_total(F.col("amount"), DAY),
        "day_count": trailing_count(DAY),
        "hour_merchants": trailing_distinct("merchant_id", HOUR),
    }
    enriched = (
        build_user_timeline(projected, reach=None)
        .per("merchant_id")
        .add(clock_before=previous_non_null(TIME_COL), **features)
        .rows()
    )
    gap_us = F.unix_micros("arrived_at") - F.col("clock_before")
    return enriched.select("seq", "user_id", *features, gap_us.alias("gap_us"))


def compute_merchant_rates(
    archive: DataFrame, alerts: DataFrame, labels: DataFrame
) -> DataFrame:
    """Compute each merchant's alert rate over the archive, with counts of detected and missed confirmed fraud."""
    alerted_ids = alerts.filter(has_text("txn_id")).select(
        "txn_id", F.lit(True).alias("alerted")
    )
    flags = alerted_ids.unionByName(
        get_latest_labels(labels).filter("is_fraud"), allowMissingColumns=True
    )
    # Combine the alert and fraud flags into one table so the archive is joined only once.
    txn_flags = flags.groupBy("txn_id").agg(
        F.max("alerted").alias("alerted"), F.max("is_fraud").alias("is_fraud")
    )
    enriched = skew_aware_join(
        archive.select("txn_id", "user_id", "merchant_id"),
        txn_flags,
        ["txn_id"],
        "left",
    ).fillna(False)
    is_alerted = F.col("alerted")
    is_fraud = F.col("is_fraud")
    return enriched.groupBy("merchant_id").agg(
        F.count("*").alias("txn_count"),
        F.count_if(is_alerted).alias("alerted_count"),
        F.count_distinct(F.when(is_alerted, F.col("user_id"))).alias("alerted_users"),
        (F.count_if(is_alerted) / F.count("*")).alias("alert_rate"),
        F.count_if(is_alerted & is_fraud).alias("confirmed_count"),
        F.count_if(~is_alerted & is_fraud).alias("missed_count"),
    )


def find_fraud_rings(alerts: DataFrame, period: timedelta = HOUR) -> DataFrame:
    """Find connected components of users with alerts at the same merchant in the same tumbling `period`.

    Each user is linked only to the smallest user ID for that merchant and period. This gives the same components
    as linking all pairs, with one edge per alert.
    """
    valid_alerts = alerts.dropna(subset=["user_id", "detected_at"]).filter(
        has_text("merchant_id")
    )
    visits = valid_alerts.select(
        "user_id", "merchant_id", period_start("detected_at", period).alias("period")
    )
    user_bounds = visits.groupBy("merchant_id", "period").agg(
        F.min("user_id").alias("peer"), F.max("user_id").alias("last")
    )
    multi_user_periods = user_bounds.filter(F.col("peer") != F.col("last")).drop("last")
    edges = skew_aware_join(
        visits, multi_user_periods, ["merchant_id", "period"]
    ).select(F.col("user_id").alias("node"), "peer")
    components = materialize(connected_components(edges))
    rings = components.groupBy("root").agg(
        F.min("node").alias("ring_id"), F.count("*").alias("ring_size")
    )
    return skew_aware_join(components, rings, ["root"]).select(
        F.col("node").alias("user_id"), "ring_id", "ring_size"
    )


def propagate_risk(
    transactions: DataFrame,
    labels: DataFrame,
    iterations: int = 10,
    restart_prob: float = 0.15,
) -> DataFrame:
    """Score users by their proximity to confirmed fraud in the user-merchant graph."""
    valid_txns = transactions.filter(F.isnotnull("user_id") & has_text("merchant_id"))
    fraud_txns = skew_aware_join(
        valid_txns.select("txn_id", "user_id"),
        get_latest_labels(labels).filter("is_fraud"),
        ["txn_id"],
        "semi",
    )
    seeds = fraud_txns.select("user_id", F.lit(1.0).alias("seed")).distinct()
    pairs = valid_txns.select("user_id", "merchant_id").distinct()
    edges = materialize(
        skew_aware_join(pairs, seeds, ["user_id"], "left").fillna({"seed": 0.0})
    )
    return propagate_scores(
        edges, "user_id", "merchant_id", "seed", iterations, restart_prob
    ).select(
        "user_id",
        (F.col("seed") == 1).alias("known_fraud"),
        F.col("links").alias("merchant_count"),
        F.col("value").alias("risk"),
    )
