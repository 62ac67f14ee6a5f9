"""Alert dashboard queries: listings, counts, the daily review queue and drill-down aggregates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paywarden.functions.severity import (
    has_severity,
    normalize_severity,
    severity_counts,
)
from paywarden.functions.text import has_text
from paywarden.functions.times import utc_date
from paywarden.operators.ordered import OrderedGroups, running_sum
from paywarden.operators.skew import LookupTable

_FILTER_COLS = ["filter_by", "filter_value"]
# Cube dimensions, mapped to the bit each one sets in `rolled_up` when it is rolled up.
_GROUPING_BITS = {"alert_date": 4, "severity": 2, "location": 1}


def find_alerts(
    alerts: DataFrame, user_id: str | None = None, severity: str | None = None
) -> DataFrame:
    """Filter alerts by `user_id` if given, otherwise by `severity`. Return all alerts if neither is given.

    Blank values are treated as missing. The condition is constant-folded during planning, so a user filter
    is pushed down to the Parquet scan.
    """
    return alerts.filter(
        F.when(has_text(F.lit(user_id)), F.col("user_id") == user_id)
        .when(has_text(F.lit(severity)), has_severity(severity))
        .otherwise(True)
    )


def list_alerts(alerts: DataFrame, lookups: DataFrame) -> DataFrame:
    """Run a table of `find_alerts` lookups, numbering each one's results in stored order as `list_position`.

    Each alert is exploded into the three filter keys that could match it, so the lookups become an
    equi-join. Row numbers are computed once per distinct filter.
    """
    user_key = _filter_struct("user", F.col("user_id"))
    severity_key = _filter_struct("severity", F.upper("severity"))
    match_all_key = _filter_struct("nothing", F.lit(""))
    lookup_key = (
        F.when(has_text("user_id"), user_key)
        .when(has_text("severity"), severity_key)
        .otherwise(match_all_key)
    )
    requests = LookupTable.of(
        lookups.select("lookup_id", F.inline(F.array(lookup_key)))
    )
    exploded = alerts.select(
        "*", F.inline(F.array(user_key, severity_key, match_all_key))
    )
    matched = requests.join_to(exploded, _FILTER_COLS, "semi")
    numbered = OrderedGroups.of(matched, _FILTER_COLS, ["alert_seq"]).add(
        matched, list_position=running_sum(F.lit(1))
    )
    return requests.join_to(numbered, _FILTER_COLS, key_source=exploded).select(
        "lookup_id", "list_position", *alerts.columns
    )


def count_alerts(alerts: DataFrame, *group_cols: str) -> DataFrame:
    """Count total, critical, high and medium alerts, overall or by `group_cols`. Supports streaming input."""
    return alerts.groupBy(*group_cols).agg(*severity_counts())


def rank_daily_top_users(alerts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's `top_n` users, ranked by critical, then high, then total alert count.

    Spark also applies the rank filter before the final shuffle, so each task emits only its local top rows.
    """
    dated = alerts.dropna(subset=["user_id", "detected_at"]).withColumn(
        "alert_date", utc_date("detected_at")
    )
    counts = count_alerts(dated, "alert_date", "user_id")
    order_cols = F.desc("critical"), F.desc("high"), F.desc("total_alerts"), "user_id"
    position = F.row_number().over(
        Window.partitionBy("alert_date").orderBy(*order_cols)
    )
    ranked = counts.select(
        "alert_date",
        position.alias("queue_position"),
        *counts.drop("alert_date").columns
    )
    return ranked.filter(F.col("queue_position") <= top_n)


def build_alert_cube(alerts: DataFrame) -> DataFrame:
    """Build a cube of alert, distinct user and distinct transaction counts by day, severity and location.

    `rolled_up` is a grouping bitmask (day = 4, severity = 2, location = 1) that distinguishes subtotals from nulls.

    Alert counts are additive, so they are pre-aggregated at the finest grain and then summed. The same applies to
    user and transaction IDs that occur in a single cell, as nearly all transaction IDs do. Only IDs that span
    multiple cells are exploded across the grouping sets and deduplicated.
    """
    cell = F.struct(
        utc_date("detected_at").alias("alert_date"),
        normalize_severity().alias("severity"),
        "location",
    )
    facts = alerts.select(
        cell.alias("cell"),
        F.col("user_id").alias("user_count"),
        F.col("txn_id").alias("txn_count"),
    )
    cell_ids = (
        facts.unpivot("cell", ["user_count", "txn_count"], "figure", "member")
        .dropna(subset="member")
        .distinct()
    )
    id_stats = cell_ids.groupBy("figure", "member").agg(
        F.min("cell").alias("cell"), F.count("*").alias("cells")
    )
    additive = (
        id_stats.filter("cells = 1")
        .select("cell", "figure")
        .union(facts.select("cell", F.lit("alert_count")))
    )
    non_additive = cell_ids.join(
        id_stats.filter("cells > 1"), ["figure", "member"], "semi"
    )
    counts = (
        additive.groupBy("cell", "figure")
        .count()
        .select(_explode_grouping_sets(), "figure", "count")
        .union(
            non_additive.select(_explode_grouping_sets(), "figure", "member")
            .distinct()
            .withColumn("member", F.lit(1))
        )
    )
    totals = [
        F.sum(F.when(F.col("figure") == metric, F.col("count")).otherwise(0)).alias(
            metric
        )
        for metric in ("alert_count", "user_count", "txn_count")
    ]
    return counts.groupBy("rolled_up", *_GROUPING_BITS).agg(*totals)


def _explode_grouping_sets() -> Column:
    """Explode `cell` into one row for each of the eight grouping sets."""
    cell = F.col("cell")

    def build_grouping_struct(mask: int) -> Column:
        dimensions = [
            F.when(F.lit(not mask & bit), cell[name]).alias(name)
            for name, bit in _GROUPING_BITS.items()
        ]
        return F.struct(F.lit(mask).alias("rolled_up"), *dimensions)

    return F.inline(
        F.array(*map(build_grouping_struct, range(2 ** len(_GROUPING_BITS))))
    )


def _filter_struct(filter_by: str, value: Column) -> Column:
    return F.struct(F.lit(filter_by).alias("filter_by"), value.alias("filter_value"))
