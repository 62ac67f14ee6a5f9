"""Approximate metrics from bounded-size sketches, for when a full sort or exact count is not worth the cost."""

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paywarden.functions.money import currency_or_default, finite_or_null
from paywarden.functions.times import utc_date
from paywarden.limits import DEFAULT_LIMITS, RuleLimits
from paywarden.operators.rules import RULE_METRICS, RULE_INPUTS, with_window_totals
from paywarden.schemas import TOTAL_TYPE
from paywarden.sources.scratch import materialize
from paywarden.sources.sizes import limit_partitions

AMOUNT_QUANTILES = (Decimal("0.5"), Decimal("0.9"), Decimal("0.99"), Decimal("0.999"))
LIMIT_QUANTILES = AMOUNT_QUANTILES[1:]

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# 2^14 retained hashes: exact below that many users, a standard error of 0.8% above, and at most 128 KiB.
USER_SKETCH_BITS = 14


def estimate_amount_quantiles(
    archive: DataFrame, quantiles: Sequence[Decimal] = AMOUNT_QUANTILES
) -> DataFrame:
    """Estimate quantiles of the finite amounts, returning one row per currency and quantile `p`."""
    amounts = archive.select(
        currency_or_default().alias("currency"),
        finite_or_null("amount").alias("amount"),
    ).dropna()
    summaries = (
        limit_partitions(amounts)
        .groupBy("currency")
        .agg(
            F.count("*").alias("row_count"),
            _approx_quantiles("amount", quantiles).alias("estimates"),
        )
    )
    estimates = summaries.select(
        "currency", "row_count", F.posexplode("estimates").alias("place", "estimate")
    )
    quantile_col = F.get(
        F.array(*[_quantile_literal(quantile) for quantile in quantiles]), "place"
    )
    return estimates.select(
        "currency", quantile_col.alias("p"), "row_count", "estimate"
    )


def estimate_rule_limits(
    transactions: DataFrame,
    quantiles: Sequence[Decimal] = LIMIT_QUANTILES,
    limits: RuleLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Estimate, per rule metric and quantile `p`, the limit that a fraction `p` of user-days would not exceed.

    The sketch uses doubles, so a second pass over the daily peaks recovers the exact decimal for each estimate.
    """
    totals = with_window_totals(transactions.select(*RULE_INPUTS), limits.window)
    user_days = totals.groupBy("user_id", utc_date("arrived_at"))
    peaks = materialize(
        user_days.agg(
            *[F.max(name).cast(TOTAL_TYPE).alias(name) for name in RULE_METRICS]
        ).select(*RULE_METRICS)
    )
    double_cols = {name: F.col(name).cast("double") for name in RULE_METRICS}
    estimates_row = (
        limit_partitions(peaks)
        .agg(
            *[_approx_quantiles(double_cols[name], quantiles) for name in RULE_METRICS]
        )
        .first()
    )
    results = [
        F.struct(
            F.lit(name).alias("measure"),
            _quantile_literal(quantile).alias("p"),
            F.count("*").alias("user_days"),
            F.min(F.when(double_cols[name] == estimate, F.col(name))).alias("estimate"),
        )
        for name, estimates in zip(RULE_METRICS, estimates_row, strict=True)
        for quantile, estimate in zip(
            quantiles, estimates or [None] * len(quantiles), strict=True
        )
    ]
    return peaks.agg(F.array(*results).alias("results")).select(F.inline("results"))


def daily_user_sketches(archive: DataFrame) -> DataFrame:
    """Compute `txn_count` and a mergeable sketch of distinct `users` per merchant and day.

    A theta sketch keeps the smallest hashes, so its estimate depends only on the set of users. A HyperLogLog
    estimate would also vary with row order. User IDs are hashed first because sketches ignore empty strings.
    """
    valid_txns = archive.dropna(subset=["merchant_id", "user_id"])
    return valid_txns.groupBy("merchant_id", "date_partition").agg(
        F.count("*").alias("txn_count"),
        F.theta_sketch_agg(F.xxhash64("user_id"), USER_SKETCH_BITS).alias("users"),
    )


def estimate_distinct_users(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate each merchant's distinct users per day and over the trailing `days`, from `daily_user_sketches`.

    Each merchant has at most one sketch per day, so a plain window function needs no skew handling.
    """
    window_spec = (
        Window.partitionBy("merchant_id")
        .orderBy(F.unix_date("date_partition"))
        .rangeBetween(1 - days, 0)
    )
    return sketches.select(
        "merchant_id",
        "date_partition",
        "txn_count",
        F.theta_sketch_estimate("users").alias("day_users"),
        F.theta_sketch_estimate(
            F.theta_union_agg("users", USER_SKETCH_BITS).over(window_spec)
        ).alias("week_users"),
    )


def find_hot_keys(transactions: DataFrame, min_fraction: float = 0.005) -> DataFrame:
    """Find users and merchants that occur in at least `min_fraction` of rows, in one pass with bounded memory.

    The sketch is sized for an error below 10% of `min_fraction`, so every such key is reported and no key
    below 80% of `min_fraction` is.
    """
    key_cols = {"user": "user_id", "merchant": "merchant_id"}
    top_k = math.ceil(1 / (0.8 * min_fraction))
    max_items_tracked = math.ceil(50 / min_fraction)
    top_k_exprs = [
        F.struct(
            F.lit(kind).alias("key_kind"),
            F.call_function(
                "approx_top_k", F.col(column), F.lit(top_k), F.lit(max_items_tracked)
            ).alias("top"),
        )
        for kind, column in key_cols.items()
    ]
    keys = limit_partitions(transactions.select(*key_cols.values()))
    summary = keys.agg(
        F.count("*").alias("total_rows"), F.array(*top_k_exprs).alias("tops")
    )
    candidates = summary.select("total_rows", F.inline("tops")).select(
        "total_rows", "key_kind", F.inline("top")
    )
    return candidates.filter(
        F.isnotnull("item")
        & (F.col("count") >= 0.9 * min_fraction * F.col("total_rows"))
    ).select(
        "key_kind",
        F.col("item").alias("key_value"),
        F.col("count").alias("estimated_rows"),
        "total_rows",
    )


def _approx_quantiles(column: Column | str, quantiles: Sequence[Decimal]) -> Column:
    return F.percentile_approx(
        column, [float(quantile) for quantile in quantiles], QUANTILE_ACCURACY
    )


def _quantile_literal(quantile: Decimal) -> Column:
    return F.lit(quantile).cast("decimal(4,3)")
