"""Regularized logistic regression, trained with MLlib and scored with native column expressions."""

import math
from dataclasses import astuple, dataclass, fields

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paywarden.model.features import (
    FEATURE_COLUMNS,
    INPUT_COLUMNS,
    CategoryIndexes,
    with_feature_vector,
)
from paywarden.sources.scratch import materialize
from paywarden.sources.tables import literal_dataframe


@dataclass(frozen=True)
class FitSettings:
    """Elastic-net regularization parameters (applied to standardized weights) and stopping criteria."""

    strength: float = 0.01
    l1_share: float = 0.8
    max_iterations: int = 100
    tolerance: float = 1e-7


DEFAULT_FIT = FitSettings()


@dataclass(frozen=True)
class Weights:
    """The intercept and the weights of the unscaled features."""

    intercept: float
    amount_weight: float = 0.0
    merchant_weight: float = 0.0
    location_weight: float = 0.0
    currency_weight: float = 0.0

    @classmethod
    def fit(
        cls, features_df: DataFrame, settings: FitSettings = DEFAULT_FIT
    ) -> "Weights":
        """Fit on the feature columns and `label`. The input is scanned repeatedly, so materialize it first."""
        if features_df.isEmpty():
            return cls(-math.inf)
        estimator = LogisticRegression(
            maxIter=settings.max_iterations,
            regParam=settings.strength,
            elasticNetParam=settings.l1_share,
            tol=settings.tolerance,
        )
        model = estimator.fit(with_feature_vector(features_df))
        return cls(model.intercept, *model.coefficients.toArray().tolist())

    @property
    def saw_both_labels(self) -> bool:
        """Whether the training data had both classes. If it had only one, that class is predicted with certainty."""
        return math.isfinite(self.intercept)

    def as_columns(self) -> dict[str, Column]:
        """Return the intercept and weights as literal columns, keyed by field name."""
        return {field.name: F.lit(getattr(self, field.name)) for field in fields(self)}

    def margin(self) -> Column:
        """Return the log-odds of fraud, computed from the feature columns."""
        return sum(
            (weight * F.col(feature) for feature, weight in self._by_feature()),
            F.lit(self.intercept),
        )

    def log_loss(self) -> Column:
        """Return the per-row log loss (natural log) from the features and `label`, without overflow on large margins."""
        wrong_class_margin = F.when(F.col("label") == 1, -self.margin()).otherwise(
            self.margin()
        )
        return F.greatest(wrong_class_margin, F.lit(0.0)) + F.log1p(
            F.exp(-F.abs(wrong_class_margin))
        )

    def objective(self, settings: FitSettings = DEFAULT_FIT) -> Column:
        """Return the training objective as an aggregate expression: mean log loss plus the regularization penalty."""
        scaled_weights = [
            weight * F.stddev_samp(feature) for feature, weight in self._by_feature()
        ]
        penalty = sum(
            settings.l1_share * F.abs(w) + (1 - settings.l1_share) / 2 * w * w
            for w in scaled_weights
        )
        return F.avg(self.log_loss()) + settings.strength * penalty

    def predict(self, features_df: DataFrame) -> DataFrame:
        """Add the `margin`, fraud `probability` and binary `prediction` columns."""
        return (
            features_df.withColumn("margin", self.margin())
            .withColumn("probability", 1 / (1 + F.exp(-F.col("margin"))))
            .withColumn("prediction", (F.col("probability") > 0.5).cast("double"))
        )

    def _by_feature(self) -> list[tuple[str, float]]:
        return list(zip(FEATURE_COLUMNS, astuple(self)[1:], strict=True))


@dataclass(frozen=True)
class FraudModel:
    """The category indexes and weights needed to score a transaction."""

    indexes: CategoryIndexes
    weights: Weights

    @classmethod
    def fit(
        cls, labeled_df: DataFrame, settings: FitSettings = DEFAULT_FIT
    ) -> "FraudModel":
        """Fit the category indexes and weights on all rows of `labeled_df`."""
        indexes = CategoryIndexes.learn(labeled_df)
        features_df = indexes.with_features(labeled_df.select(*INPUT_COLUMNS, "label"))
        return cls(
            indexes,
            Weights.fit(
                materialize(features_df.select(*FEATURE_COLUMNS, "label")), settings
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FraudModel":
        """Load the model from the directory `path`."""
        weights_row = spark.read.parquet(f"{path}/weights").first()
        if weights_row is None:
            raise ValueError(f"the model in {path} was not saved completely")
        return cls(
            CategoryIndexes.from_table(spark.read.parquet(f"{path}/indexes")),
            Weights(**weights_row.asDict()),
        )

    def save(self, path: str) -> None:
        """Save the model to the directory `path`, overwriting any existing model.

        The old weights are truncated first and the new ones written last, so an interrupted save leaves
        a directory that fails to load instead of one that mixes two models.
        """
        schema = ", ".join(f"{field.name} double" for field in fields(Weights))
        weights_df = literal_dataframe(
            self.indexes.table.sparkSession, [astuple(self.weights)], schema
        )
        weights_df.limit(0).write.mode("overwrite").parquet(f"{path}/weights")
        self.indexes.table.write.mode("overwrite").parquet(f"{path}/indexes")
        weights_df.write.mode("overwrite").parquet(f"{path}/weights")

    def predict(self, transactions: DataFrame) -> DataFrame:
        """Add features, `margin`, `probability` and `prediction`. Rows with nulls or unseen categories are kept."""
        return self.weights.predict(self.indexes.with_features(transactions))
