"""The three detection rules: a large payment, and high spend or high velocity in the user's trailing window.

Rules are independent, so a transaction raises zero to three alerts. Amounts are summed as is: refunds
reduce the total, retries are not deduplicated and currencies are not converted.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paywarden.functions.severity import CRITICAL, HIGH, MEDIUM
from paywarden.functions.text import deterministic_id
from paywarden.functions.times import DAY, HOUR, MINUTE
from paywarden.limits import DEFAULT_LIMITS, RuleLimits
from paywarden.operators.codec import unscorable_reason
from paywarden.operators.timeline import Timeline, trailing_count, trailing_total
from paywarden.schemas import FEED_POSITION, TOTAL_TYPE

# Risk scores and alert reason templates per rule. Each rule is identified by its severity.
SCORES = {HIGH: 0.85, CRITICAL: 0.95, MEDIUM: 0.6}
REASONS = {
    HIGH: "Single transaction exceeds ${amount} threshold",
    CRITICAL: "Window total $%s exceeds ${window_total} in {length}",
    MEDIUM: "High velocity: %s transactions in {adjective} window",
}
ALL_RULES = (HIGH, CRITICAL, MEDIUM)
WINDOW_RULES = (CRITICAL, MEDIUM)

RULE_INPUTS = ("seq", "arrived_at", "user_id", "amount")
RULE_METRICS = ("amount", "window_total", "window_count")


def filter_scorable(transactions: DataFrame) -> DataFrame:
    """Return the transactions with a non-null user and amount."""
    return transactions.filter(F.isnotnull("user_id") & F.isnotnull("amount"))


def filter_unscorable(transactions: DataFrame) -> DataFrame:
    """Return the transactions that `filter_scorable` excludes, with a `reject_reason`."""
    unscorable = transactions.filter(F.isnull("user_id") | F.isnull("amount"))
    return unscorable.withColumn("reject_reason", unscorable_reason())


def build_user_timeline(
    transactions: DataFrame,
    reach: timedelta | None,
    clock: Column | str = "arrived_at",
    ties: Sequence[str] = FEED_POSITION,
    costly: bool = False,
) -> Timeline:
    """Build a per-user timeline of scorable transactions, ordered by timestamp `clock` with `ties` as tiebreakers."""
    return Timeline.of(
        filter_scorable(transactions),
        ["user_id"],
        F.unix_micros(clock),
        ties,
        reach,
        costly,
    )


def with_window_totals(
    transactions: DataFrame,
    window: timedelta = DEFAULT_LIMITS.window,
    clock: Column | str = "arrived_at",
    ties: Sequence[str] = FEED_POSITION,
    prefix: str = "window",
) -> DataFrame:
    """Return scorable transactions with their user's trailing-window `<prefix>_total` and `<prefix>_count`."""
    aggregates = {
        f"{prefix}_total": trailing_total(F.col("amount"), window),
        f"{prefix}_count": trailing_count(window),
    }
    return (
        build_user_timeline(transactions, window, clock, ties).add(**aggregates).rows()
    )


def rule_conditions(
    limits: RuleLimits, rules: Sequence[str] = ALL_RULES, prefix: str = "window"
) -> dict[str, Column]:
    """Return the condition for each of `rules`, based on `amount`, `<prefix>_total` and `<prefix>_count`."""
    conditions = {
        HIGH: F.col("amount") > F.lit(limits.amount),
        CRITICAL: F.col(f"{prefix}_total") > F.lit(limits.window_total),
        MEDIUM: F.col(f"{prefix}_count") > limits.window_count,
    }
    return {rule: conditions[rule] for rule in rules}


def explode_rule_hits(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Explode each row into one row per matching rule, identified by `severity`. Reads the input once."""
    severities = F.array(
        *[F.when(condition, rule) for rule, condition in conditions.items()]
    )
    flagged = df.filter(reduce(or_, conditions.values()))
    return flagged.withColumn("severity", F.explode(severities)).filter(
        F.isnotnull("severity")
    )


def alert_score() -> Column:
    """Return the risk score of the rule identified by `severity`."""
    return _map_severity({rule: F.lit(score) for rule, score in SCORES.items()})


def alert_total() -> Column:
    """Return the total an alert reports: the amount for the large-payment rule, otherwise the window total."""
    return (
        F.when(F.col("severity") == HIGH, F.col("amount"))
        .otherwise(F.col("window_total"))
        .cast(TOTAL_TYPE)
    )


def max_rule_score(limits: RuleLimits = DEFAULT_LIMITS) -> Column:
    """Return the highest score among the matching rules, or 0 if none match. Requires window totals."""
    return F.greatest(
        F.lit(0.0),
        *[F.when(cond, SCORES[rule]) for rule, cond in rule_conditions(limits).items()],
    )


def build_alerts(
    totals_df: DataFrame,
    limits: RuleLimits = DEFAULT_LIMITS,
    position_cols: Sequence[str] = FEED_POSITION,
    rules: Sequence[str] = ALL_RULES,
) -> DataFrame:
    """Build alerts from transactions with window totals, keeping `position_cols` and `arrived_at`.

    An alert's id depends only on the arrival time, position and rule, so it is stable across reruns.
    """
    return explode_rule_hits(totals_df, rule_conditions(limits, rules)).select(
        *position_cols,
        "arrived_at",
        deterministic_id(F.unix_micros("arrived_at"), *position_cols, "severity").alias(
            "alert_id"
        ),
        "txn_id",
        "user_id",
        _alert_reason(limits).alias("reason"),
        alert_score().alias("score"),
        F.col("amount").alias("txn_amount"),
        alert_total().alias("window_total"),
        "merchant_id",
        "location",
        F.current_timestamp().alias("detected_at"),
        "severity",
    )


def score(
    transactions: DataFrame,
    limits: RuleLimits = DEFAULT_LIMITS,
    position_cols: Sequence[str] = FEED_POSITION,
    rules: Sequence[str] = ALL_RULES,
) -> DataFrame:
    """Evaluate `rules` on a batch of transactions, windowed by arrival time, and return the alerts."""
    return build_alerts(
        with_window_totals(transactions, limits.window, ties=position_cols),
        limits,
        position_cols,
        rules,
    )


def high_value_alerts(
    transactions: DataFrame,
    limits: RuleLimits = DEFAULT_LIMITS,
    position_cols: Sequence[str] = FEED_POSITION,
) -> DataFrame:
    """Build alerts for large payments. Needs no state or shuffle, and works on batch or streaming input."""
    totals_df = filter_scorable(transactions).withColumns(
        {"window_total": F.col("amount"), "window_count": F.lit(1)}
    )
    return build_alerts(totals_df, limits, position_cols, [HIGH])


def _map_severity(values: Mapping[str, Column]) -> Column:
    return F.coalesce(
        *[F.when(F.col("severity") == rule, value) for rule, value in values.items()]
    )


def _alert_reason(limits: RuleLimits) -> Column:
    number, unit = _format_duration(limits.window)
    template_args = {
        "amount": limits.amount,
        "window_total": limits.window_total,
        "length": f"{number} {unit}" + ("" if number == "1" else "s"),
        "adjective": f"{number}-{unit}",
    }
    reasons = {
        rule: template.format(**template_args) for rule, template in REASONS.items()
    }
    formatted_total = F.col("window_total").cast("decimal(28,2)").cast("string")
    return _map_severity(
        {
            HIGH: F.lit(reasons[HIGH]),
            CRITICAL: F.format_string(reasons[CRITICAL], formatted_total),
            MEDIUM: F.format_string(reasons[MEDIUM], "window_count"),
        }
    )


def _format_duration(duration: timedelta) -> tuple[str, str]:
    for name, unit in (("day", DAY), ("hour", HOUR), ("minute", MINUTE)):
        if not duration % unit:
            return str(duration // unit), name
    return f"{duration.total_seconds():.15g}", "second"
