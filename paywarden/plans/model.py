"""Feature preparation, training, evaluation and scoring for the fraud model."""

from contextlib import ExitStack
from datetime import timedelta

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paywarden.cli import ONCE, run_job
from paywarden.functions.money import finite_or_null
from paywarden.functions.times import DAY, EPOCH, period_index
from paywarden.limits import DEFAULT_LIMITS
from paywarden.model import features, training
from paywarden.model.classifier import FraudModel
from paywarden.model.registry import ModelRegistry
from paywarden.reports import history
from paywarden.sources.dated import DatePartitionedTable
from paywarden.sources.scratch import materialize, new_scratch_path, scratch_scope
from paywarden.sources.tables import read_table, read_tables, table_path
from paywarden.streaming.archiver import start_archiver
from paywarden.streaming.replay import Feed, deliver_in_intervals, replay
from paywarden.streaming.runner import await_queries
from paywarden.streaming.scoring import LatestModelScorer, RuleAndModelScorer


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived transactions with amount-based labels and missing inputs imputed.

    These are the exact rows the model trains on, before categorical encoding.
    """
    labelled_df = features.with_amount_label(read_table(spark, data_dir, "txn_archive"))
    return labelled_df.select(
        "txn_id",
        "user_id",
        *features.INPUT_COLUMNS,
        "category",
        "date_partition",
        "label",
    )


def category_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the archive's merchants, locations and currencies by descending frequency.

    These indexes are the model's three categorical features. The most frequent value gets index 0.
    """
    return features.index_categories(read_table(spark, data_dir, "txn_archive"))


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recent transaction's feature vector as four columns, using the archive's category indexes.

    The indexes must match those used in training, so new transactions never affect them.
    """
    archive_df, transactions_df = read_tables(
        spark, data_dir, "txn_archive", "txn_events"
    )
    vectors_df = features.with_feature_vector(
        features.CategoryIndexes.learn(archive_df).with_features(transactions_df)
    )
    feature_cols = [
        F.col("vector")[i].alias(name)
        for i, name in enumerate(features.FEATURE_COLUMNS)
    ]
    return vectors_df.withColumn("vector", vector_to_array("features")).select(
        "seq", *feature_cols
    )


def train_test_split(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the archive as train and test partitions, and return the row count and split for each transaction ID.

    Rows with the same ID go to the same split, so retries cannot leak training data into the test set.
    """
    path = f"{out or new_scratch_path(spark, 'split')}/rows"
    split_df = read_table(spark, data_dir, "txn_archive").withColumn(
        "is_test", features.hashed_test_flag("txn_id")
    )
    split_df.write.partitionBy("is_test").parquet(path)
    written_df = spark.read.schema(split_df.schema).parquet(path)
    features.count_train_test_rows(written_df)
    id_counts_df = written_df.groupBy("txn_id", "is_test").agg(
        F.count("*").alias("row_count")
    )
    return id_counts_df.select("txn_id", "row_count", "is_test")


def train_fraud_model(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Train, evaluate and save the model on the archive, and return predictions for every archived row.

    `test_auc` is the ROC AUC on a 20% holdout set.
    """
    run = training.train_and_save(
        _amount_labelled_split(spark, data_dir), out or new_scratch_path(spark, "model")
    )
    columns = [
        "txn_id",
        "user_id",
        "amount",
        "label",
        "is_test",
        "probability",
        "prediction",
        "test_auc",
    ]
    return run.predictions().select(*columns)


def prediction_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten test-set predictions that the training job shows as a preview."""
    holdout = training.Holdout.of(
        _amount_labelled_split(spark, data_dir), keep=["user_id"]
    )
    return holdout.preview(holdout.fit())


def run_analytics_jobs(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Archive the transaction topic and train on that archive, running both jobs through the CLI entry point."""
    out = out or new_scratch_path(spark, "analytics")
    run_job(
        spark, ["archive", table_path(data_dir, "txn_messages"), f"{out}/archive", ONCE]
    )
    summary_df = run_job(spark, ["train", f"{out}/archive", f"{out}/model"])
    high_value_df = (
        DatePartitionedTable(spark, f"{out}/archive")
        .read()
        .filter(finite_or_null("amount") > float(DEFAULT_LIMITS.amount))
    )
    positive_rows = F.lit(high_value_df.count()).cast("bigint").alias("positive_rows")
    return summary_df.select(
        "loaded_rows", positive_rows, "train_rows", "test_rows", "test_auc"
    )


def fit_model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the model on the full archive, and return one row with its coefficients and objective value.

    Regularization shrinks uninformative coefficients to zero, so the row shows which features the model relies on.
    """
    labelled_df = features.with_amount_label(read_table(spark, data_dir, "txn_archive"))
    dataset = training.Holdout.of(labelled_df.withColumn("is_test", F.lit(False)))
    weights = dataset.fit().weights
    fit_summary = {**weights.as_columns(), "objective": weights.objective()}
    return dataset.featured.agg(
        F.count("*").alias("fitted_rows"),
        F.count_if(F.col("label") == 1).alias("positive_rows"),
        *[
            F.when(F.lit(weights.saw_both_labels), value).alias(name)
            for name, value in fit_summary.items()
        ],
    )


def score_with_saved_model(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Fit and save a model on the archive, then reload it and score the recent transactions.

    Scoring needs only the model directory, so it can run long after training and without the archive.
    """
    out = out or new_scratch_path(spark, "model")
    archive_df, transactions_df = read_tables(
        spark, data_dir, "txn_archive", "txn_events"
    )
    FraudModel.fit(features.with_amount_label(archive_df)).save(out)
    predictions_df = FraudModel.load(spark, out).predict(transactions_df)
    return predictions_df.select(
        "seq", "txn_id", "user_id", "margin", "probability", "prediction"
    )


def train_on_confirmed_labels(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Train, evaluate and save the model using confirmed labels instead of amount-based labels.

    Only confirmed labels let the model learn patterns beyond the high-value rule.
    """
    run = training.train_and_save(
        _confirmed_split(spark, data_dir), out or new_scratch_path(spark, "model")
    )
    return run.predictions().select(
        "txn_id", "user_id", "label", "is_test", "probability", "test_auc"
    )


def model_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the probability calibration of a model trained on confirmed labels."""
    holdout = training.Holdout.of(_confirmed_split(spark, data_dir))
    return holdout.calibration(holdout.fit())


def tune_model_penalty(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Tune regularization strength by loss on the latest week of confirmed labels, and save the best model."""
    archive_df, labels_df = read_tables(spark, data_dir, "txn_archive", "fraud_labels")
    return training.tune_penalty(
        archive_df, labels_df, out or new_scratch_path(spark, "model")
    )


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest weekly retraining over the archive, and return the loss for each week.

    This estimates production performance, where labels arrive late and future data is unavailable.
    """
    return training.backtest_weekly(
        *read_tables(spark, data_dir, "txn_archive", "fraud_labels")
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift between the archive and the recent transactions.

    Increasing drift or many unseen values indicate that the model needs retraining.
    """
    return history.compute_feature_drift(
        *read_tables(spark, data_dir, "txn_archive", "txn_events")
    )


def rules_and_model_stream(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Train and save a model on confirmed labels, then score the stream with both the model and the rules.

    Having both scores on each transaction allows the model to be validated before it replaces a rule.
    """
    out = out or new_scratch_path(spark, "rules-and-model")
    transactions_df, archive_df, labels_df = read_tables(
        spark, data_dir, "txn_events", "txn_archive", "fraud_labels"
    )
    labelled_df = features.with_confirmed_label(
        archive_df.select("txn_id", *features.INPUT_COLUMNS), labels_df
    )
    FraudModel.fit(materialize(labelled_df)).save(f"{out}/model")
    job = RuleAndModelScorer(out, FraudModel.load(spark, f"{out}/model"))
    replay(job.start, transactions_df)
    return job.output.read(spark)


def retrain_and_swap_stream(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    retrain_interval: timedelta = 3 * DAY,
) -> DataFrame:
    """Archive and score the transaction topic, retraining after each `retrain_interval` that contains messages.

    The scoring query starts with the first model and is never restarted. Each message is scored once, by the
    latest model at its arrival time. Messages in the first interval wait for the first model, which is trained
    on them, and are flagged `in_sample`.
    """
    out = out or new_scratch_path(spark, "retraining")
    messages_df, labels_df = read_tables(
        spark, data_dir, "txn_messages", "fraud_labels"
    )
    periods = sorted(
        messages_df.select(period_index(F.unix_micros("arrived_at"), retrain_interval))
        .distinct()
        .collect()
    )
    retrain_times = [
        EPOCH + (period + 1) * retrain_interval for (period,) in periods[:-1]
    ]
    archive = DatePartitionedTable(spark, f"{out}/archive")
    registry = ModelRegistry(spark, f"{out}/models")
    scorer = LatestModelScorer(f"{out}/scorer", registry)
    with scratch_scope(), ExitStack() as stack:
        feed, scoring_query = Feed.of(messages_df), None
        for interval in deliver_in_intervals([feed], fewest=1, stops=retrain_times):
            await_queries(start_archiver(feed.stream(), archive.path, every=None))
            if scoring_query:
                scoring_query.processAllAvailable()
            if interval.end in retrain_times or (
                interval.is_last and not scoring_query
            ):
                training.retrain(
                    archive.read(),
                    labels_df.filter(F.col("labeled_at") < interval.end),
                    registry,
                )
                if not scoring_query:
                    scoring_query = scorer.start(
                        feed.stream(any_order=True), every=timedelta(milliseconds=200)
                    )
                    stack.callback(scoring_query.stop)
                    scoring_query.processAllAvailable()
    in_sample = F.col("arrived_at") < retrain_times[0] if retrain_times else F.lit(True)
    return scorer.output.read(spark).withColumn("in_sample", in_sample)


def _amount_labelled_split(spark: SparkSession, data_dir: str) -> DataFrame:
    archive_df = read_table(spark, data_dir, "txn_archive")
    return features.with_amount_label(
        archive_df.withColumn("is_test", features.random_test_flag())
    )


def _confirmed_split(spark: SparkSession, data_dir: str) -> DataFrame:
    archive_df, labels_df = read_tables(spark, data_dir, "txn_archive", "fraud_labels")
    labelled_df = features.with_confirmed_label(
        archive_df.select("txn_id", "user_id", *features.INPUT_COLUMNS), labels_df
    )
    return materialize(
        labelled_df.withColumn("is_test", features.hashed_test_flag("txn_id"))
    )
