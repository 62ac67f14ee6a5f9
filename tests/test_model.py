"""Tests for fraud model feature engineering, training, evaluation and persistence."""

import logging
import math
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.ml.feature import StringIndexer
from pyspark.sql import functions as F

from paywarden.functions.times import start_of_day
from paywarden.model import features
from paywarden.model.classifier import FraudModel
from paywarden.model.registry import ModelRegistry
from paywarden.model.training import train_and_save
from paywarden.operators.codec import filter_accepted, decode_transactions
from paywarden.operators.distributions import compute_roc_auc
from paywarden.plans import model as plans
from paywarden.schemas import MESSAGE_POSITION
from paywarden.session import session_settings
from paywarden.sources.tables import read_table
from paywarden.streaming.replay import REPLAY_SEGMENTS_SETTING
from tests.exact_model import ExactModel
from tests.support import (
    assert_same_rows,
    collect_records,
    table,
    collect_sorted_tuples,
)

PROBABILITY_TOLERANCE = 0.002


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def label_by_amount(rows):
    return [
        {**row, "label": row["amount"] is not None and not row["amount"] <= 5000}
        for row in rows
    ]


def label_by_verdict(rows, labels):
    latest_labels = {
        row["txn_id"]: row["is_fraud"]
        for row in sorted(labels, key=lambda row: (row["labeled_at"], row["is_fraud"]))
    }
    return [
        {**row, "label": latest_labels[row["txn_id"]]}
        for row in rows
        if row["txn_id"] in latest_labels
    ]


def load(spark, data_dir, *table_names):
    return [collect_records(read_table(spark, data_dir, name)) for name in table_names]


def create_history_df(spark, amounts):
    return table(
        spark,
        "txn_archive",
        [
            {"txn_id": f"t{index}", "amount": amount}
            for index, amount in enumerate(amounts)
        ],
    )


def assert_matches_holdout(result, rows):
    reference_model = ExactModel([row for row in rows if not row["is_test"]])
    actual = np.sort([row["probability"] for row in result])
    assert (
        np.abs(actual - np.sort(reference_model.probabilities(rows))).max()
        < PROBABILITY_TOLERANCE
    )
    positives, negatives = (
        np.array(
            [
                row["probability"]
                for row in result
                if row["is_test"] and row["label"] == label
            ]
        )
        for label in (1, 0)
    )
    expected_auc = (np.sign(positives[:, None] - negatives).mean() + 1) / 2
    assert [*{row["test_auc"] for row in result}] == [
        pytest.approx(expected_auc, abs=1e-6)
    ]


def test_label_is_computed_before_amount_imputation(spark):
    labeled_df = features.with_amount_label(
        create_history_df(spark, [5000.0, 5000.01, None, math.nan])
    )
    assert collect_sorted_tuples(labeled_df, "txn_id", "amount", "label") == [
        ("t0", 5000, 0),
        ("t1", 5000.01, 1),
        ("t2", 0, 0),
        ("t3", 0, 1),
    ]


def test_category_indexes_match_mllib_string_indexer(spark, any_layout):
    train_df = table(
        spark, "txn_archive", [{"merchant_id": name} for name in "zzzbbaacdefghij"]
    )
    test_df = table(
        spark,
        "txn_archive",
        [{"merchant_id": name} for name in ["z", "a", "b", "j", "new"]],
    )
    indexer = StringIndexer(
        inputCol="merchant_id", outputCol="merchant_index", handleInvalid="keep"
    )
    actual_df = features.CategoryIndexes.learn(train_df).with_features(test_df)
    expected_df = indexer.fit(train_df).transform(test_df)
    assert collect_sorted_tuples(
        actual_df, "merchant_id", "merchant_index"
    ) == collect_sorted_tuples(expected_df, "merchant_id", "merchant_index")


def test_hash_split_has_expected_ratio_and_depends_only_on_txn_id(spark, sample_dir):
    is_test_by_id = dict(
        collect_sorted_tuples(
            plans.train_test_split(spark, sample_dir), "txn_id", "is_test"
        )
    )
    assert abs(sum(is_test_by_id.values()) - 0.2 * len(is_test_by_id)) <= 2 * math.sqrt(
        len(is_test_by_id)
    )
    subset_df = (
        read_table(spark, sample_dir, "txn_archive")
        .filter("amount > 50 OR txn_id IS NULL")
        .repartition(7)
    )
    assert (
        dict(
            collect_sorted_tuples(
                subset_df.select("txn_id", features.hashed_test_flag("txn_id"))
            )
        ).items()
        <= is_test_by_id.items()
    )


def test_coefficients_converge_to_optimum(spark, data_dir):
    rows = label_by_amount(*load(spark, data_dir, "txn_archive"))
    reference_model, (fitted,) = ExactModel(rows), collect_records(
        plans.fit_model_coefficients(spark, data_dir)
    )
    assert (fitted["fitted_rows"], fitted["positive_rows"]) == (
        len(rows),
        sum(row["label"] for row in rows),
    )
    assert fitted["objective"] == pytest.approx(reference_model.objective, rel=1e-5)
    assert fitted["amount_weight"] == pytest.approx(
        reference_model.scaled_weights[1] / reference_model.deviation[0], rel=0.01
    )


def test_training_job_fits_on_train_split_only(spark, data_dir, caplog):
    with caplog.at_level(logging.INFO, "paywarden"):
        result = collect_records(plans.train_fraud_model(spark, data_dir))
    rows = label_by_amount(
        collect_records(
            read_table(spark, data_dir, "txn_archive").withColumn(
                "is_test", features.random_test_flag()
            )
        )
    )
    assert_matches_holdout(result, rows)
    test_count = sum(row["is_test"] for row in result)
    assert abs(test_count - 0.2 * len(rows)) <= 2 * math.sqrt(len(rows))
    assert all(row["prediction"] == (row["probability"] > 0.5) for row in result)
    assert (
        f"{len(rows)} rows loaded: {len(rows) - test_count} to train on, {test_count} to test"
        in caplog.text
    )
    assert caplog.text.count("probability=") == 10


def test_training_on_confirmed_labels(spark, data_dir):
    split_rows = collect_records(
        read_table(spark, data_dir, "txn_archive").withColumn(
            "is_test", features.hashed_test_flag("txn_id")
        )
    )
    rows = label_by_verdict(split_rows, *load(spark, data_dir, "fraud_labels"))
    assert_matches_holdout(
        collect_records(plans.train_on_confirmed_labels(spark, data_dir)), rows
    )


def test_calibration_bins_aggregate_test_rows(spark, data_dir):
    bins = defaultdict(list)
    for row in collect_records(
        plans.train_on_confirmed_labels(spark, data_dir).filter("is_test")
    ):
        bins[min(int(row["probability"] * 20), 19) / 20].append(
            (row["probability"], row["label"])
        )
    expected = [
        (bin_start, len(rows), *np.mean(rows, axis=0))
        for bin_start, rows in sorted(bins.items())
    ]
    assert np.allclose(
        collect_sorted_tuples(plans.model_calibration(spark, data_dir)),
        expected,
        atol=1e-6,
    )


def test_prediction_preview_returns_ten_test_rows(spark, awkward_dir):
    preview_rows = collect_sorted_tuples(
        plans.prediction_preview(spark, awkward_dir),
        "user_id",
        "amount",
        "label",
        "prediction",
    )
    test_rows = collect_sorted_tuples(
        plans.train_fraud_model(spark, awkward_dir).filter("is_test"),
        "user_id",
        "amount",
        "label",
        "prediction",
    )
    assert len(preview_rows) == 10 and set(preview_rows) <= set(test_rows)


@pytest.mark.parametrize(
    "plan", [plans.score_with_saved_model, plans.rules_and_model_stream]
)
def test_saved_model_predictions_match_reference_model(spark, data_dir, plan):
    archive, events, labels = load(
        spark, data_dir, "txn_archive", "txn_events", "fraud_labels"
    )
    reference_model = ExactModel(
        label_by_amount(archive)
        if plan is plans.score_with_saved_model
        else label_by_verdict(archive, labels)
    )
    expected = dict(
        zip([row["seq"] for row in events], reference_model.probabilities(events))
    )
    actual = dict(collect_sorted_tuples(plan(spark, data_dir), "seq", "probability"))
    assert plan is plans.rules_and_model_stream or actual.keys() == expected.keys()
    assert (
        max(abs(probability - expected[seq]) for seq, probability in actual.items())
        < PROBABILITY_TOLERANCE
    )


def test_tuning_saves_model_with_lowest_validation_loss(spark, data_dir, tmp_path):
    archive, labels = load(spark, data_dir, "txn_archive", "fraud_labels")
    validation_start = max(row["date_partition"] for row in archive) - timedelta(days=6)
    train_rows, validation_rows = (
        [
            row
            for row in label_by_verdict(archive, labels)
            if (row["date_partition"] >= validation_start) == is_validation
        ]
        for is_validation in (False, True)
    )
    result = collect_records(plans.tune_model_penalty(spark, data_dir, str(tmp_path)))
    for row in result:
        assert (row["train_rows"], row["validation_rows"]) == (
            len(train_rows),
            len(validation_rows),
        )
        assert row["log_loss"] == pytest.approx(
            ExactModel(train_rows, float(row["strength"])).log_loss(validation_rows),
            rel=1e-3,
        )
    (best,) = [row for row in result if row["is_best"]]
    assert best == min(result, key=lambda row: (row["log_loss"], -row["strength"]))
    saved_model = FraudModel.load(spark, str(tmp_path))
    validation_df = features.with_confirmed_label(
        table(spark, "txn_archive", validation_rows),
        read_table(spark, data_dir, "fraud_labels"),
    )
    assert saved_model.predict(validation_df).agg(
        F.avg(saved_model.weights.log_loss())
    ).first()[0] == pytest.approx(best["log_loss"])


def test_backtest_has_no_lookahead_bias(spark, data_dir):
    archive, labels = load(spark, data_dir, "txn_archive", "fraud_labels")
    for row in archive:
        row["week"] = row["date_partition"] - timedelta(
            days=row["date_partition"].weekday()
        )
    result = collect_sorted_tuples(plans.walk_forward_backtest(spark, data_dir))
    assert [row[0] for row in result] == sorted({row["week"] for row in archive})[1:]
    for week, train_count, test_count, loss in result:
        known_labels = [
            label for label in labels if label["labeled_at"] < start_of_day(week)
        ]
        train_rows = label_by_verdict(
            [row for row in archive if row["week"] < week], known_labels
        )
        test_rows = label_by_verdict(
            [row for row in archive if row["week"] == week], labels
        )
        assert (train_count, test_count) == (len(train_rows), len(test_rows))
        assert loss == pytest.approx(
            ExactModel(train_rows).log_loss(test_rows), rel=1e-3
        )


def test_no_model_is_fitted_on_empty_input(spark, empty_dir):
    assert collect_sorted_tuples(plans.fit_model_coefficients(spark, empty_dir)) == [
        (0, 0, *[None] * 6)
    ]
    assert set(
        collect_sorted_tuples(
            plans.tune_model_penalty(spark, empty_dir), "log_loss", "is_best"
        )
    ) == {(None, False)}
    assert plans.walk_forward_backtest(spark, empty_dir).isEmpty()


@pytest.mark.parametrize(
    ("amounts", "probability"), [([1.0, 2.0], 0.0), ([6000.0, 7000.0], 1.0)]
)
def test_single_class_input_produces_constant_model(spark, amounts, probability):
    history_df = features.with_amount_label(create_history_df(spark, amounts))
    model = FraudModel.fit(history_df)
    assert not model.weights.saw_both_labels
    assert set(collect_sorted_tuples(model.predict(history_df), "probability")) == {
        (probability,)
    }


def test_save_overwrites_previous_model_and_preserves_predictions(
    spark, awkward_dir, tmp_path
):
    history_df = features.with_amount_label(
        read_table(spark, awkward_dir, "txn_archive")
    )
    FraudModel.fit(history_df.filter("amount < 10")).save(str(tmp_path))
    model = FraudModel.fit(history_df)
    model.save(str(tmp_path))
    events_df = read_table(spark, awkward_dir, "txn_events")
    assert_same_rows(
        FraudModel.load(spark, str(tmp_path)).predict(events_df),
        model.predict(events_df),
    )


def test_training_fails_if_model_cannot_be_saved(spark, tmp_path):
    (tmp_path / "file").write_text("in the way")
    split_df = features.with_amount_label(
        create_history_df(spark, [1.0, 9000.0])
    ).withColumn("is_test", F.lit(False))
    with pytest.raises(Exception, match="(?i)directory|mkdirs"):
        train_and_save(split_df, f"{tmp_path}/file/model")


def test_running_stream_switches_to_each_new_model_version(spark, sample_dir, tmp_path):
    scored_df = plans.retrain_and_swap_stream(spark, sample_dir, str(tmp_path))
    messages_df = filter_accepted(
        decode_transactions(read_table(spark, sample_dir, "txn_messages"))
    )
    assert_same_rows(
        scored_df.select(*MESSAGE_POSITION), messages_df.select(*MESSAGE_POSITION)
    )
    assert collect_sorted_tuples(scored_df.select("model_version").distinct()) == [
        (1,),
        (2,),
    ]
    for version in (1, 2):
        actual_df = scored_df.filter(F.col("model_version") == version).select(
            *MESSAGE_POSITION, "probability"
        )
        expected_df = (
            ModelRegistry(spark, f"{tmp_path}/models")
            .load(version)
            .predict(messages_df.join(actual_df, [*MESSAGE_POSITION], "semi"))
        )
        assert_same_rows(actual_df, expected_df.select(*actual_df.columns))
    assert collect_sorted_tuples(
        scored_df.select("model_version", "in_sample").distinct()
    ) == [(1, False), (1, True), (2, False)]
    with session_settings(spark, {REPLAY_SEGMENTS_SETTING: "8"}):
        small_batches_df = plans.retrain_and_swap_stream(spark, sample_dir)
    assert collect_sorted_tuples(
        small_batches_df, *MESSAGE_POSITION, "model_version"
    ) == collect_sorted_tuples(scored_df, *MESSAGE_POSITION, "model_version")
    out_of_sample_df = scored_df.filter("model_version = 2").join(
        messages_df, [*MESSAGE_POSITION]
    )
    assert (
        compute_roc_auc(out_of_sample_df, ["probability"], F.col("amount") > 5000)
        .first()
        .auc
        > 0.99
    )


def test_fit_converges_with_extreme_amount_outlier(spark, sample_dir):
    (archive,) = load(spark, sample_dir, "txn_archive")
    archive.append({**archive[0], "amount": 4e12})
    history_df = features.with_amount_label(table(spark, "txn_archive", archive))
    actual = [
        probability
        for (probability,) in collect_sorted_tuples(
            FraudModel.fit(history_df).predict(history_df), "probability"
        )
    ]
    assert (
        np.abs(
            actual
            - np.sort(ExactModel(label_by_amount(archive)).probabilities(archive))
        ).max()
        < PROBABILITY_TOLERANCE
    )
