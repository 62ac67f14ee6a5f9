"""Model training with holdout evaluation: the training job, regularization tuning and the weekly backtest."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paywarden.functions.money import to_decimal_amount
from paywarden.functions.times import start_of_day
from paywarden.model.classifier import DEFAULT_FIT, FitSettings, FraudModel, Weights
from paywarden.model.features import (
    FEATURE_COLUMNS,
    INPUT_COLUMNS,
    CategoryIndexes,
    count_train_test_rows,
    with_amount_label,
    with_confirmed_label,
)
from paywarden.model.registry import ModelRegistry
from paywarden.operators.distributions import compute_roc_auc
from paywarden.operators.verdicts import with_latest_label
from paywarden.session import run_concurrently
from paywarden.sources.scratch import materialize
from paywarden.sources.tables import literal_dataframe

log = logging.getLogger(__name__)

PREVIEW_ROWS = 10
PENALTY_STRENGTHS = (Decimal("0.001"), Decimal("0.01"), Decimal("0.03"), Decimal("0.1"))


@dataclass(frozen=True)
class Holdout:
    """A featurized train/test split whose category indexes are fitted on the training set only."""

    indexes: CategoryIndexes
    featured: DataFrame
    train_rows: int
    test_rows: int

    @classmethod
    def of(cls, split_df: DataFrame, keep: Sequence[str] = ()) -> "Holdout":
        """Build a holdout from rows with `label` and `is_test`, passing through the columns in `keep`."""
        passthrough_cols = [*keep, "label", "is_test"]
        split_df = split_df.select(*INPUT_COLUMNS, *passthrough_cols)
        indexes = CategoryIndexes.learn(split_df.filter(~F.col("is_test")))
        features_df = materialize(
            indexes.with_features(split_df).select(*FEATURE_COLUMNS, *passthrough_cols)
        )
        return cls(indexes, features_df, *count_train_test_rows(features_df))

    @property
    def loaded_rows(self) -> int:
        """The total number of training and test rows."""
        return self.train_rows + self.test_rows

    def fit(self, settings: FitSettings = DEFAULT_FIT) -> FraudModel:
        """Fit a model on the training set."""
        return FraudModel(
            self.indexes, Weights.fit(self.featured.filter(~F.col("is_test")), settings)
        )

    def predictions(self, model: FraudModel) -> DataFrame:
        """Score all rows with a `model` fitted on this holdout."""
        return model.weights.predict(self.featured)

    def preview(self, model: FraudModel, num_rows: int = PREVIEW_ROWS) -> DataFrame:
        """Return a sample of test predictions. Sorting by a hash makes the sample arbitrary but deterministic."""
        test_df = self.predictions(model).filter("is_test")
        preview_df = test_df.select(
            "user_id", "amount", "label", "prediction", "probability"
        )
        return preview_df.orderBy(
            F.xxhash64("user_id", "amount"), *preview_df.columns
        ).limit(num_rows)

    def test_auc(self, model: FraudModel) -> float | None:
        """Return the exact ROC AUC on the test set, or None if it does not contain both classes."""
        return (
            compute_roc_auc(
                self.predictions(model).filter("is_test"),
                ["margin"],
                F.col("label") == 1,
            )
            .first()
            .auc
        )

    def calibration(self, model: FraudModel, num_bins: int = 20) -> DataFrame:
        """Return the test set's mean predicted probability and observed fraud rate per probability bin."""
        bin_start = (
            F.least(F.floor(F.col("probability") * num_bins), F.lit(num_bins - 1))
            / num_bins
        )
        test_df = self.predictions(model).filter("is_test")
        return test_df.groupBy(bin_start.alias("band_start")).agg(
            F.count("*").alias("test_rows"),
            F.avg("probability").alias("predicted_rate"),
            F.avg("label").alias("observed_rate"),
        )

    def test_loss(self, model: FraudModel) -> float | None:
        """Return the mean test log loss, or None if the test set is empty or the training set lacks a class."""
        if not model.weights.saw_both_labels:
            return None
        return (
            self.featured.filter("is_test")
            .agg(F.avg(model.weights.log_loss()))
            .first()[0]
        )


@dataclass(frozen=True)
class TrainingRun:
    """The results of a training job."""

    holdout: Holdout
    model: FraudModel
    test_auc: float | None

    def predictions(self) -> DataFrame:
        """Return every loaded row with its prediction and the run's `test_auc`."""
        return self.holdout.predictions(self.model).withColumn(
            "test_auc", F.lit(self.test_auc).cast("double")
        )

    def summary(self) -> DataFrame:
        """Return a single-row DataFrame with the run's row counts and `test_auc`."""
        holdout = self.holdout
        return literal_dataframe(
            holdout.featured.sparkSession,
            [
                (
                    holdout.loaded_rows,
                    holdout.train_rows,
                    holdout.test_rows,
                    self.test_auc,
                )
            ],
            "loaded_rows bigint, train_rows bigint, test_rows bigint, test_auc double",
        )


def train_and_save(
    split_df: DataFrame, model_path: str, settings: FitSettings = DEFAULT_FIT
) -> TrainingRun:
    """Fit, evaluate and save a model using rows with `label` and `is_test`. Raises if the save fails."""
    holdout = Holdout.of(split_df, keep=["txn_id", "user_id"])
    model = holdout.fit(settings)
    if not model.weights.saw_both_labels:
        log.warning(
            "the training rows do not hold both labels, so the model predicts a constant"
        )
    test_auc, preview, _ = run_concurrently(
        split_df.sparkSession,
        partial(holdout.test_auc, model),
        holdout.preview(model).collect,
        partial(model.save, model_path),
    )
    log.info("area under the ROC curve on the test rows: %s", test_auc)
    log.info("some test rows:\n%s", "\n".join(str(row) for row in preview))
    log.info("model saved in %s", model_path)
    return TrainingRun(holdout, model, test_auc)


def retrain(archive: DataFrame, labels: DataFrame, registry: ModelRegistry) -> int:
    """Publish a model fitted on the archive's scorable rows and return its version.

    Confirmed labels take weeks to arrive, so unlabeled rows fall back to the amount-based label. Extreme amounts
    that scoring rejects are filtered out, since a single such outlier would dominate the scaling of that feature.
    """
    scorable_df = archive.filter(
        F.isnotnull("user_id") & to_decimal_amount("amount").isNotNull()
    )
    joined_df = with_latest_label(
        with_amount_label(scorable_df.select("txn_id", *INPUT_COLUMNS)), labels, "left"
    )
    labeled_df = joined_df.select(
        *INPUT_COLUMNS,
        F.coalesce(F.col("is_fraud").cast("double"), "label").alias("label")
    )
    version = registry.publish(FraudModel.fit(materialize(labeled_df)))
    log.info("published model version %d in %s", version, registry.path)
    return version


def tune_penalty(
    archive: DataFrame,
    labels: DataFrame,
    model_path: str,
    strengths: Sequence[Decimal] = PENALTY_STRENGTHS,
    validation_days: int = 7,
) -> DataFrame:
    """Evaluate each regularization strength on confirmed labels for the archive's last days and save the best model.

    A time-based split, unlike a random one, matches production use, where the model scores future data.
    Ties go to the strongest regularization, which gives the simplest model.
    """
    spark = archive.sparkSession
    max_date = F.lit(archive.agg(F.max("date_partition")).first()[0]).cast("date")
    is_validation = F.col("date_partition") > F.date_sub(max_date, validation_days)
    holdout = Holdout.of(
        _load_confirmed_rows(archive, labels).withColumn("is_test", is_validation)
    )

    def run_trial(strength: Decimal) -> tuple[FraudModel, float | None]:
        model = holdout.fit(replace(DEFAULT_FIT, strength=float(strength)))
        return model, holdout.test_loss(model)

    trials = dict(
        zip(
            strengths,
            run_concurrently(
                spark, *[partial(run_trial, strength) for strength in strengths]
            ),
        )
    )
    losses = {
        strength: loss for strength, (_, loss) in trials.items() if loss is not None
    }
    best_strength = min(
        losses, key=lambda strength: (losses[strength], -strength), default=None
    )
    if best_strength is not None:
        trials[best_strength][0].save(model_path)
    return literal_dataframe(
        spark,
        [
            (
                strength,
                holdout.train_rows,
                holdout.test_rows,
                losses.get(strength),
                strength == best_strength,
            )
            for strength in strengths
        ],
        "strength decimal(4,3), train_rows bigint, validation_rows bigint, log_loss double, is_best boolean",
    )


def backtest_weekly(
    archive: DataFrame, labels: DataFrame, settings: FitSettings = DEFAULT_FIT
) -> DataFrame:
    """Run a walk-forward backtest and return the log loss for each week after the first.

    Labels arrive weeks late, so training uses only the rows and labels available before the week starts on Monday.
    Evaluation uses all labels, regardless of when they arrived.
    """
    spark = archive.sparkSession
    week_start_col = F.date_sub("date_partition", F.weekday("date_partition"))
    weeks = sorted(
        week for (week,) in archive.select(week_start_col).distinct().collect()
    )
    confirmed_df = _load_confirmed_rows(archive, labels)

    def backtest_week(week_start: date) -> tuple[date, int, int, float | None]:
        date_col = F.col("date_partition")
        available_labels = labels.filter(F.col("labeled_at") < start_of_day(week_start))
        train_df = with_confirmed_label(
            confirmed_df.filter(date_col < week_start).drop("label"), available_labels
        )
        test_df = confirmed_df.filter(
            date_col.between(week_start, week_start + timedelta(days=6))
        )
        holdout = Holdout.of(
            train_df.unionByName(test_df).withColumn("is_test", date_col >= week_start)
        )
        loss = holdout.test_loss(holdout.fit(settings)) if holdout.test_rows else None
        return week_start, holdout.train_rows, holdout.test_rows, loss

    results = run_concurrently(
        spark, *[partial(backtest_week, week_start) for week_start in weeks[1:]]
    )
    return literal_dataframe(
        spark,
        results,
        "week_start date, train_rows bigint, test_rows bigint, log_loss double",
    )


def _load_confirmed_rows(archive: DataFrame, labels: DataFrame) -> DataFrame:
    return materialize(
        with_confirmed_label(
            archive.select("txn_id", *INPUT_COLUMNS, "date_partition"), labels
        )
    )
