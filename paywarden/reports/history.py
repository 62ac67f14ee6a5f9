"""Archive summaries and feature drift between archived and recent transactions."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paywarden.functions.money import (
    currency_or_default,
    to_decimal_amount,
    sum_amounts,
    finite_or_null,
)
from paywarden.limits import DEFAULT_LIMITS, RuleLimits
from paywarden.model.features import INDEX_COLUMNS, UNKNOWN
from paywarden.operators.distributions import cumulative_counts
from paywarden.sources.dated import DatePartitionedTable


def summarize_user_activity(archive: DataFrame) -> DataFrame:
    """Return each user's transaction, day and merchant counts, largest finite amount and latest processing time."""
    return archive.groupBy("user_id").agg(
        F.count("*").alias("txn_count"),
        F.count_distinct("date_partition").alias("active_days"),
        F.count_distinct("merchant_id").alias("merchant_count"),
        F.max(finite_or_null("amount")).alias("max_amount"),
        F.max("processing_time").alias("last_processed_at"),
    )


def volume_rollup(archive: DataFrame, limits: RuleLimits = DEFAULT_LIMITS) -> DataFrame:
    """Roll up exact transaction volume by (currency), (currency, day) and (currency, day, category).

    There is no grand total, because amounts in different currencies cannot be summed.
    """
    group_cols = ["currency", "date_partition", "category"]
    normalized = archive.withColumns(
        {"currency": currency_or_default(), "amount": to_decimal_amount("amount")}
    )
    grain = F.when(F.grouping("date_partition") == 1, "currency").when(
        F.grouping("category") == 1, "day"
    )
    volumes = normalized.groupingSets(
        [group_cols[:1], group_cols[:2], group_cols], *group_cols
    ).agg(
        grain.otherwise("category").alias("grain"),
        F.count("*").alias("txn_count"),
        F.count_distinct("user_id").alias("user_count"),
        sum_amounts("amount").alias("net_amount"),
        F.count_if(F.col("amount") < 0).alias("refund_count"),
        F.count_if(F.col("amount") > F.lit(limits.amount)).alias("high_value_count"),
    )
    return volumes.select("grain", *volumes.drop("grain").columns)


def compute_feature_drift(baseline: DataFrame, recent: DataFrame) -> DataFrame:
    """Compute a drift `distance` from 0 to 1 per model feature, and count categories seen only in `recent`.

    Categorical features use the total variation distance, and the amount uses the Kolmogorov-Smirnov statistic.
    """
    baseline_count = baseline.count()
    recent_count = recent.count()
    features = [F.col("amount").cast("double"), *INDEX_COLUMNS]
    combined = baseline.select(*features, F.lit(False).alias("is_new")).union(
        recent.select(*features, F.lit(True))
    )
    combined = combined.fillna(UNKNOWN).fillna(0.0)
    is_new = F.col("is_new")

    def proportion_diff(baseline_col: str, recent_col: str) -> Column:
        return F.abs(
            F.try_divide(baseline_col, F.lit(baseline_count))
            - F.try_divide(recent_col, F.lit(recent_count))
        )

    def summarize_feature(feature: str) -> Column:
        is_feature = F.col("feature") == feature
        is_unseen = is_feature & (F.col("old") == 0)
        return F.struct(
            F.lit(feature).alias("feature"),
            F.sum(F.when(is_feature, proportion_diff("old", "new") / 2)).alias(
                "distance"
            ),
            F.count_if(is_unseen).alias("unseen_values"),
            F.zeroifnull(F.sum(F.when(is_unseen, F.col("new")))).alias("unseen_rows"),
        )

    categorical_drift = (
        combined.unpivot("is_new", list(INDEX_COLUMNS), "feature", "value")
        .groupBy("feature", "value")
        .agg(F.count_if(~is_new).alias("old"), F.count_if(is_new).alias("new"))
        .agg(
            F.array(*[summarize_feature(feature) for feature in INDEX_COLUMNS]).alias(
                "summaries"
            )
        )
        .select(F.inline("summaries"))
        .withColumn(
            "distance", F.when(F.col("distance") > 1, 1.0).otherwise(F.col("distance"))
        )
    )
    amounts = combined.unpivot("is_new", ["amount"], "feature", "value")
    amounts = cumulative_counts(amounts, ["feature"], "value", old=~is_new, new=is_new)
    amount_drift = amounts.agg(
        F.lit("amount").alias("feature"),
        F.max(proportion_diff("old_so_far", "new_so_far")).alias("distance"),
    )
    return amount_drift.unionByName(categorical_drift, allowMissingColumns=True)


def summarize_archive_partitions(
    archive: DatePartitionedTable, rebuilt_dates: Collection[date] = ()
) -> DataFrame:
    """Return statistics for each archive partition after maintenance, flagging those in `rebuilt_dates`."""
    stats = (
        archive.read()
        .groupBy("date_partition")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(finite_or_null("amount") > float(DEFAULT_LIMITS.amount)).alias(
                "high_value_rows"
            ),
            F.min("processing_time").alias("first_processed_at"),
            F.max("processing_time").alias("last_processed_at"),
            F.col("date_partition").isin(list(rebuilt_dates)).alias("was_rebuilt"),
        )
    )
    return stats.join(
        archive.file_sizes().withColumnRenamed("files", "data_files").drop("bytes"),
        "date_partition",
    )
