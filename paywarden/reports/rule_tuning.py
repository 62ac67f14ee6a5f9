"""Rule evaluation and what-if analysis for different thresholds, windows, time semantics and inputs."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paywarden.functions.money import currency_or_default
from paywarden.functions.severity import CRITICAL, HIGH, MEDIUM
from paywarden.functions.times import period_start
from paywarden.limits import DEFAULT_LIMITS, RuleLimits
from paywarden.operators.distributions import compute_roc_auc, threshold_curve
from paywarden.operators.retries import with_previous_attempt
from paywarden.operators.rules import (
    RULE_METRICS,
    RULE_INPUTS,
    WINDOW_RULES,
    explode_rule_hits,
    rule_conditions,
    filter_scorable,
    build_user_timeline,
    with_window_totals,
)
from paywarden.operators.timeline import (
    trailing_count,
    trailing_distinct,
    trailing_total,
)
from paywarden.operators.verdicts import with_latest_label

SWEPT_THRESHOLDS = {
    HIGH: (2500, 5000, 10000),
    CRITICAL: (5000, 10000, 20000),
    MEDIUM: (3, 5, 10),
}
SWEPT_WINDOW_SECONDS = (30, 60, 300, 3600)


def threshold_sweep(
    transactions: DataFrame,
    thresholds: Mapping[str, Sequence[int]] = SWEPT_THRESHOLDS,
    window_seconds: Sequence[int] = SWEPT_WINDOW_SECONDS,
) -> DataFrame:
    """Count alerts and alerted users for each rule, window and threshold. All combinations share one sort."""
    metrics = {}
    for seconds in window_seconds:
        metrics[f"{CRITICAL}_{seconds}"] = trailing_total(
            F.col("amount"), timedelta(seconds=seconds)
        )
        metrics[f"{MEDIUM}_{seconds}"] = trailing_count(timedelta(seconds=seconds))
    timeline = build_user_timeline(
        transactions.select(*RULE_INPUTS), timedelta(seconds=max(window_seconds))
    )
    with_metrics = (
        timeline.add(**metrics).rows().withColumnRenamed("amount", f"{HIGH}_0")
    )
    param_grid = {
        f"{rule}_{seconds}_{threshold}": (rule, seconds, threshold)
        for rule in thresholds
        for seconds in (window_seconds if rule in WINDOW_RULES else [0])
        for threshold in thresholds[rule]
    }
    conditions = {
        name: F.col(f"{rule}_{seconds}") > threshold
        for name, (rule, seconds, threshold) in param_grid.items()
    }
    per_user = with_metrics.groupBy("user_id").agg(
        *[F.count_if(hit).alias(name) for name, hit in conditions.items()]
    )
    results = [
        F.struct(
            F.lit(rule).alias("severity"),
            F.lit(seconds).alias("window_seconds"),
            F.lit(threshold).alias("threshold"),
            F.zeroifnull(F.sum(name)).alias("alert_count"),
            F.count_if(F.col(name) > 0).alias("user_count"),
        )
        for name, (rule, seconds, threshold) in param_grid.items()
    ]
    return per_user.agg(F.array(*results).alias("results")).select(F.inline("results"))


def compare_with_tumbling_windows(
    transactions: DataFrame, limits: RuleLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Count trailing-window hits per user, tumbling window and rule, and flag whether the tumbling window hits."""
    totals = with_window_totals(transactions.select(*RULE_INPUTS), limits.window)
    tumbling_totals = totals.groupBy(
        "user_id", period_start("arrived_at", limits.window).alias("minute_start")
    ).agg(
        F.sum("amount").alias("fixed_total"),
        F.count("*").alias("fixed_count"),
        *[
            F.count_if(hit).alias(rule)
            for rule, hit in rule_conditions(limits, WINDOW_RULES).items()
        ],
    )
    outcomes = [
        F.struct(
            F.lit(rule).alias("severity"),
            F.col(rule).alias("rolling_hits"),
            hit.alias("tumbling_hit"),
        )
        for rule, hit in rule_conditions(limits, WINDOW_RULES, "fixed").items()
    ]
    comparison = tumbling_totals.select(
        "user_id", "minute_start", F.inline(F.array(*outcomes))
    )
    return comparison.filter((F.col("rolling_hits") > 0) | F.col("tumbling_hit"))


def compare_arrival_and_event_time(
    transactions: DataFrame, limits: RuleLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return rule hits that occur under either arrival time or client event time, but not both."""
    arrival_totals = with_window_totals(
        transactions.select(*RULE_INPUTS, "event_time"), limits.window, prefix="arrival"
    )
    totals = with_window_totals(
        arrival_totals,
        limits.window,
        F.coalesce("event_time", "arrived_at"),
        prefix="client",
    )
    arrival_hits = rule_conditions(limits, WINDOW_RULES, "arrival")
    client_hits = rule_conditions(limits, WINDOW_RULES, "client")
    is_arrival_hit = F.when(
        F.col("severity") == CRITICAL, arrival_hits[CRITICAL]
    ).otherwise(arrival_hits[MEDIUM])
    return explode_rule_hits(
        totals, {rule: arrival_hits[rule] != client_hits[rule] for rule in WINDOW_RULES}
    ).select(
        "seq",
        "severity",
        "user_id",
        F.when(is_arrival_hit, "arrival").otherwise("client").alias("hit_on"),
        "arrival_total",
        "arrival_count",
        "client_total",
        "client_count",
    )


def find_retry_inflated_hits(
    transactions: DataFrame, limits: RuleLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return rule hits that would not occur if retries were deduplicated first.

    The raw and clean aggregates share one sort, because the clean ones mask retries instead of dropping the rows.
    """
    attempts = with_previous_attempt(
        filter_scorable(transactions).select(*RULE_INPUTS, "txn_id")
    )
    with_retry_flag = attempts.select(
        *RULE_INPUTS, F.isnotnull("previous_attempt_at").alias("is_retry")
    )
    is_first = ~F.col("is_retry")
    amount = F.col("amount")
    totals = build_user_timeline(with_retry_flag, limits.window, costly=True).add(
        raw_total=trailing_total(amount, limits.window),
        raw_count=trailing_count(limits.window),
        clean_total=trailing_total(F.when(is_first, amount), limits.window),
        clean_count=trailing_count(limits.window, is_first),
    )
    raw_hits = rule_conditions(limits, prefix="raw")
    clean_hits = rule_conditions(limits, prefix="clean")
    inflated = explode_rule_hits(
        totals.rows(),
        {rule: raw_hits[rule] & ~(is_first & clean_hits[rule]) for rule in raw_hits},
    )
    clean_metrics = [
        F.when(is_first, F.col(name)).alias(name)
        for name in ("clean_total", "clean_count")
    ]
    return inflated.select(
        "seq",
        "severity",
        "user_id",
        "is_retry",
        "raw_total",
        "raw_count",
        *clean_metrics,
    )


def find_mixed_currency_hits(
    transactions: DataFrame, limits: RuleLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return spend rule hits that sum multiple currencies, flagging whether the row's currency alone would hit."""
    normalized = transactions.select(
        *RULE_INPUTS, currency_or_default().alias("currency")
    )
    trailing_spend = trailing_total(F.col("amount"), limits.window)
    totals = (
        build_user_timeline(normalized, limits.window)
        .per("currency", own_currency_total=trailing_spend)
        .add(
            window_total=trailing_spend,
            currency_count=trailing_distinct("currency", limits.window),
        )
        .rows()
    )
    return totals.filter(
        rule_conditions(limits)[CRITICAL] & (F.col("currency_count") > 1)
    ).select(
        "seq",
        "user_id",
        "currency",
        "window_total",
        "currency_count",
        "own_currency_total",
        rule_conditions(limits, prefix="own_currency")[CRITICAL].alias("still_hits"),
    )


def compute_precision_recall(
    transactions: DataFrame, labels: DataFrame, limits: RuleLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Compute precision and recall against the fraud labels, for each rule and for the rules combined (`ANY`).

    Each transaction ID counts once and is considered flagged if any of its rows triggers the rule.
    """
    conditions = rule_conditions(limits)
    totals = with_window_totals(
        transactions.select(*RULE_INPUTS, "txn_id"), limits.window
    )
    labeled = with_latest_label(
        totals.select("txn_id", *[hit.alias(rule) for rule, hit in conditions.items()]),
        labels,
    )
    txn_flags = labeled.groupBy("txn_id", "is_fraud").agg(
        *[F.max(rule).alias(rule) for rule in conditions]
    )
    matrices = F.array(
        *[_confusion_matrix(rule, F.col(rule)) for rule in conditions],
        _confusion_matrix("ANY", F.greatest(*conditions)),
    )
    counts = txn_flags.agg(matrices.alias("outcomes")).select(F.inline("outcomes"))
    return counts.withColumns(
        {
            "precision_rate": F.try_divide("tp", F.col("tp") + F.col("fp")),
            "recall_rate": F.try_divide("tp", F.col("tp") + F.col("fn")),
        }
    )


def ranking_power(
    transactions: DataFrame, labels: DataFrame, limits: RuleLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Compute the exact ROC AUC of each rule metric as a predictor of confirmed fraud."""
    totals = with_window_totals(
        transactions.select(*RULE_INPUTS, "txn_id"), limits.window
    )
    return compute_roc_auc(
        with_latest_label(totals.select("txn_id", *RULE_METRICS), labels),
        RULE_METRICS,
        F.col("is_fraud"),
    )


def compute_amount_threshold_curve(
    transactions: DataFrame, labels: DataFrame
) -> DataFrame:
    """Compute precision, recall and false positives of the large-payment rule at each threshold where they change."""
    labeled = with_latest_label(
        filter_scorable(transactions).select("txn_id", "amount"), labels
    )
    return threshold_curve(labeled, "amount", F.col("is_fraud"))


def _confusion_matrix(rule_name: str, flagged: Column) -> Column:
    is_fraud = F.col("is_fraud")
    cells = {
        "tp": flagged & is_fraud,
        "fp": flagged & ~is_fraud,
        "fn": ~flagged & is_fraud,
        "tn": ~flagged & ~is_fraud,
    }
    return F.struct(
        F.lit(rule_name).alias("rule_name"),
        *[F.count_if(condition).alias(cell) for cell, condition in cells.items()],
    )
