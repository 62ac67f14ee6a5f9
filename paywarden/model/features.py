"""Labels, train/test splits and the four features: the amount and three frequency-indexed categorical columns."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paywarden.functions.money import finite_or_null
from paywarden.limits import DEFAULT_LIMITS, RuleLimits
from paywarden.operators.ordered import with_running_aggregates, running_sum
from paywarden.operators.skew import LookupTable, estimate_row_bytes
from paywarden.operators.verdicts import with_latest_label
from paywarden.sources.scratch import materialize

log = logging.getLogger(__name__)

# Placeholder for null categorical values.
UNKNOWN = "UNKNOWN"
INDEX_COLUMNS = {
    "merchant_id": "merchant_index",
    "location": "location_index",
    "currency": "currency_index",
}
INPUT_COLUMNS = ["amount", *INDEX_COLUMNS]
FEATURE_COLUMNS = ["amount", *INDEX_COLUMNS.values()]

# Fraction of rows held out for testing, and the random seed for the split.
TEST_FRACTION = 0.2
SPLIT_SEED = 42
_SPLIT_BUCKETS = 1_000_000


def with_amount_label(
    history: DataFrame, limits: RuleLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Label large payments as fraud, then fill missing inputs. NaN counts as large; null does not.

    The label is derived from a feature, so a model trained on it only imitates the large-payment rule.
    """
    labeled_df = history.withColumn(
        "label", F.when(F.col("amount") > float(limits.amount), 1.0).otherwise(0.0)
    )
    return _fill_missing_categories(labeled_df).fillna(0.0, ["amount"])


def with_confirmed_label(history: DataFrame, labels: DataFrame) -> DataFrame:
    """Add each transaction's latest confirmed outcome as `label`, dropping unlabeled rows."""
    return (
        with_latest_label(history, labels)
        .withColumn("label", F.col("is_fraud").cast("double"))
        .drop("is_fraud")
    )


def random_test_flag(fraction: float = TEST_FRACTION, seed: int = SPLIT_SEED) -> Column:
    """Return a flag that samples each row into the test set independently.

    Apply it directly to a file scan, where a retried task reads rows in the same order and reproduces the split.
    """
    return F.rand(seed) < fraction


def hashed_test_flag(
    key: str, fraction: float = TEST_FRACTION, seed: int = SPLIT_SEED
) -> Column:
    """Return a deterministic test flag from a hash of `key` and `seed`, so rows with the same key share a split."""
    return (
        F.pmod(F.xxhash64(F.lit(seed), key), F.lit(_SPLIT_BUCKETS))
        < fraction * _SPLIT_BUCKETS
    )


def count_train_test_rows(split_df: DataFrame) -> tuple[int, int]:
    """Log and return the training and test row counts."""
    train_rows, test_rows = split_df.agg(
        F.count_if(~F.col("is_test")), F.count_if("is_test")
    ).first()
    log.info(
        "%d rows loaded: %d to train on, %d to test",
        train_rows + test_rows,
        train_rows,
        test_rows,
    )
    return train_rows, test_rows


def index_categories(df: DataFrame) -> DataFrame:
    """Index each categorical column's values from 0 by descending `row_count`, breaking ties in code point order."""
    unpivoted_df = _fill_missing_categories(df).unpivot(
        [], list(INDEX_COLUMNS), "feature", "feature_value"
    )
    counts_df = unpivoted_df.groupBy("feature", "feature_value").agg(
        F.count("*").alias("row_count")
    )
    counts_df = counts_df.withColumn("rarity", -F.col("row_count"))
    ranked_df = with_running_aggregates(
        counts_df, ["feature"], ["rarity", "feature_value"], place=running_sum(F.lit(1))
    )
    return ranked_df.select(
        "feature",
        "feature_value",
        "row_count",
        (F.col("place") - 1).alias("value_index"),
    )


@dataclass(frozen=True)
class CategoryIndexes:
    """Fitted category indexes, stored as a DataFrame.

    MLlib's `StringIndexer` produces the same indexes, but it holds every value in a single process, and merchant
    cardinality grows with the data.
    """

    table: DataFrame
    value_counts: Mapping[str, int]
    sizes: Mapping[str, int]

    @classmethod
    def learn(cls, train_df: DataFrame) -> "CategoryIndexes":
        """Fit the category indexes on `train_df`."""
        return cls.from_table(materialize(index_categories(train_df)))

    @classmethod
    def from_table(cls, table: DataFrame) -> "CategoryIndexes":
        """Wrap a materialized `index_categories` result, computing each feature's cardinality and estimated size."""
        stats_df = table.groupBy("feature").agg(
            F.count("*").alias("values"), F.sum(estimate_row_bytes(table)).alias("size")
        )
        stats = stats_df.collect()
        return cls(
            table,
            {row.feature: row.values for row in stats},
            {row.feature: row.size for row in stats},
        )

    def with_features(self, df: DataFrame) -> DataFrame:
        """Add FEATURE_COLUMNS as doubles. Null or non-finite amounts become 0, and unseen values are indexed last."""
        df = _fill_missing_categories(df).withColumn(
            "amount", F.zeroifnull(finite_or_null(F.col("amount").cast("double")))
        )
        features_df = df
        for category_col, index_col in INDEX_COLUMNS.items():
            index_df = self.table.filter(F.col("feature") == category_col).select(
                F.col("feature_value").alias(category_col),
                F.col("value_index").cast("double").alias(index_col),
            )
            lookup = LookupTable(index_df, self.sizes.get(category_col, 0))
            features_df = lookup.join_to(
                features_df, [category_col], "left", key_source=df
            )
        return features_df.fillna(
            {
                index_col: self.value_counts.get(category_col, 0)
                for category_col, index_col in INDEX_COLUMNS.items()
            }
        )


def with_feature_vector(features_df: DataFrame) -> DataFrame:
    """Assemble FEATURE_COLUMNS into an MLlib vector column named `features`."""
    return VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features").transform(
        features_df
    )


def _fill_missing_categories(df: DataFrame) -> DataFrame:
    return df.fillna(UNKNOWN, list(INDEX_COLUMNS))
