"""Exact statistics over a fully sorted column: quantiles, threshold curves and ROC AUC.

Rows are first aggregated to one count per distinct value, and cumulative sums are then computed in parallel
chunks, so neither a frequent value nor a high-cardinality column overloads a single task.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paywarden.operators.ordered import (
    with_running_aggregates,
    group_aggregate,
    running_sum,
)


def cumulative_counts(
    df: DataFrame, keys: Sequence[str], value_col: str, **conditions: Column
) -> DataFrame:
    """Count the rows matching each of `conditions`, per group and distinct value of `value_col`.

    For a condition `x`, column `x` is the count for that value, `x_so_far` is the cumulative count up to and
    including it, and `x_in_all` is the group total.
    """
    counts = [
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    ]
    aggregates = {f"{name}_so_far": running_sum(name) for name in conditions}
    aggregates |= {
        f"{name}_in_all": group_aggregate(F.sum, name) for name in conditions
    }
    return with_running_aggregates(
        df.groupBy(*keys, value_col).agg(*counts), keys, [value_col], **aggregates
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Compute each named quantile q per group, as the value at rank ceil(q * n) among its n non-null values."""
    counts = cumulative_counts(
        df.filter(F.isnotnull(value_col)), keys, value_col, values=F.lit(True)
    )

    def quantile_expr(q: Fraction) -> Column:
        rank_reached = (
            F.col("values_so_far") * q.denominator
            >= F.col("values_in_all") * q.numerator
        )
        return F.min(F.when(rank_reached, F.col(value_col)))

    return counts.groupBy(*keys).agg(
        *[quantile_expr(q).alias(name) for name, q in quantiles.items()]
    )


def outcome_counts(
    labeled_df: DataFrame, measures: Sequence[str], is_positive: Column
) -> DataFrame:
    """Compute `cumulative_counts` of `positives` and `negatives` by `value` for each column in `measures`."""
    long_df = labeled_df.withColumn("positive", is_positive).unpivot(
        "positive", list(measures), "measure", "value"
    )
    return cumulative_counts(
        long_df,
        ["measure"],
        "value",
        positives=F.col("positive"),
        negatives=~F.col("positive"),
    )


def compute_roc_auc(
    labeled_df: DataFrame, measures: Sequence[str], is_positive: Column
) -> DataFrame:
    """Compute ROC AUC per measure: the fraction of positive-negative pairs ranked correctly, with ties as half.

    Pairs are counted without a cross join. The AUC is null if either class is empty.
    """
    negatives_below = F.col("negatives_so_far") - F.col("negatives") / 2

    def summarize_measure(measure: str) -> Column:
        positives, negatives, concordant_pairs = (
            F.zeroifnull(F.sum(F.when(F.col("measure") == measure, value)))
            for value in (
                F.col("positives"),
                F.col("negatives"),
                F.col("positives") * negatives_below,
            )
        )
        auc = F.try_divide(concordant_pairs, positives.cast("double") * negatives)
        return F.struct(
            F.lit(measure).alias("measure"),
            positives.alias("positives"),
            negatives.alias("negatives"),
            auc.alias("auc"),
        )

    stats = F.array(*[summarize_measure(measure) for measure in measures])
    return (
        outcome_counts(labeled_df, measures, is_positive)
        .agg(stats.alias("summaries"))
        .select(F.inline("summaries"))
    )


def threshold_curve(
    labeled_df: DataFrame, measure: str, is_positive: Column
) -> DataFrame:
    """Compute classification metrics for flagging rows above a `threshold`, at each distinct value of `measure`."""
    true_positives = F.col("positives_in_all") - F.col("positives_so_far")
    false_positives = F.col("negatives_in_all") - F.col("negatives_so_far")
    return outcome_counts(labeled_df, [measure], is_positive).select(
        F.col("value").alias("threshold"),
        true_positives.alias("tp"),
        false_positives.alias("fp"),
        F.try_divide(true_positives, true_positives + false_positives).alias(
            "precision_rate"
        ),
        F.try_divide(true_positives, "positives_in_all").alias("recall_rate"),
        F.try_divide(false_positives, "negatives_in_all").alias("false_alarm_rate"),
    )
