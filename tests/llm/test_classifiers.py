"""Tests for the quality and toxicity classifiers. The low-quality text and insults are synthetic."""

import random
from zlib import crc32

import numpy as np
import pytest

from paywarden.llm import gru, plans
from paywarden.llm.labels import Holdout, clean_labels
from paywarden.llm.quality import Gaussian, filter_by_quality
from paywarden.llm.toxicity import ToxicitySettings, fit_toxicity_model, score_toxicity
from tests.llm.corpora import documents, create_df, generate_prose, read_rows, words
from tests.support import collect_records, collect_sorted_tuples


def create_labels_df(spark, rows):
    return create_df(spark, rows, "doc_id bigint, label int")


def test_training_excludes_holdout_and_invalid_labels(spark):
    rows = [(doc_id, doc_id % 2) for doc_id in range(-5, 40)]
    training_df = Holdout(folds=4, remainder=2).training_labels(
        create_labels_df(spark, rows), "label"
    )
    assert collect_sorted_tuples(training_df) == [
        row for row in rows if crc32(str(row[0]).encode()) % 4 != 2
    ]
    edge_case_rows = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (None, 1),
        (4, 7),
        (5, 0),
        (5, None),
    ]
    assert collect_sorted_tuples(
        clean_labels(create_labels_df(spark, edge_case_rows))
    ) == [(1, 1), (5, 0)]


@pytest.mark.parametrize(
    ("plan", "column", "folds", "remainder", "threshold", "accuracy"),
    [
        (plans.quality_scores, "quality", 4, 2, 0.7, 0.95),
        (plans.toxicity_scores, "toxic", 5, 0, 0.5, 0.93),
    ],
)
def test_plans_meet_holdout_accuracy(
    spark, sample_dir, plan, column, folds, remainder, threshold, accuracy
):
    true_labels = dict(read_rows(sample_dir, "labels", "doc_id", column))
    rows = collect_records(plan(spark, sample_dir))
    assert len(rows) == len(read_rows(sample_dir, "documents", "doc_id"))
    for row in rows:
        assert row["held_out"] == (
            crc32(str(row["doc_id"]).encode()) % folds == remainder
        )
        assert 0 <= row["score"] <= 1 and row["predicted"] == (
            row["score"] >= threshold
        )
    holdout_rows = [
        row for row in rows if row["held_out"] and row["doc_id"] in true_labels
    ]
    assert (
        np.mean(
            [row["predicted"] == true_labels[row["doc_id"]] for row in holdout_rows]
        )
        >= accuracy
    )


def test_log_density_from_cached_factor_matches_mahalanobis_formula():
    points = np.random.default_rng(0).normal(size=(20, 4))
    mean = points.mean(axis=0)
    covariance = np.cov(points.T)
    distances = np.einsum(
        "ni,ij,nj->n", points - mean, np.linalg.inv(covariance), points - mean
    )
    expected = np.log(0.3) - (np.linalg.slogdet(covariance)[1] + distances) / 2
    assert Gaussian.of(mean, covariance, 0.3).log_density(points) == pytest.approx(
        expected
    )


def test_quality_filter_drops_junk_and_blank_text_and_keeps_prose_of_any_length(spark):
    rng = random.Random(1)
    corruptions = [
        " | ".join,
        "!! ".join,
        lambda tokens: " ".join(tokens).upper(),
        lambda tokens: f"{tokens[0]} " * len(tokens),
    ]
    clean_rows = [
        (doc_id, generate_prose(rng, rng.randint(5, 400))) for doc_id in range(200)
    ]
    junk_rows = [
        (doc_id, rng.choice(corruptions)(words(rng, rng.randint(30, 400))))
        for doc_id in range(200, 280)
    ]
    labels_df = create_labels_df(
        spark, [(doc_id, int(doc_id < 200)) for doc_id in range(0, 280, 2)]
    )
    clean_rows += [
        clean_rows[0],
        (None, generate_prose(rng, 100)),
        (201, generate_prose(rng, 100)),
        (300, generate_prose(rng, 100_000)),
    ]
    input_df = documents(
        spark, [*clean_rows, *junk_rows, (301, None), (302, ""), (303, " \n")]
    )
    filtered_df = filter_by_quality(input_df, labels_df, 0.7)
    assert filtered_df.columns == input_df.columns
    assert collect_sorted_tuples(filtered_df, "doc_id") == collect_sorted_tuples(
        documents(spark, clean_rows), "doc_id"
    )


@pytest.mark.parametrize("rows", [[], [(1, "some words")]])
def test_rejects_nothing_when_a_label_class_is_missing(spark, rows):
    input_df = documents(spark, rows)
    labels_df = create_labels_df(spark, [(1, 0)])
    assert filter_by_quality(input_df, labels_df, 0.7).count() == len(rows)
    assert collect_sorted_tuples(
        score_toxicity(input_df, fit_toxicity_model(input_df, labels_df)), "score"
    ) == [(0.0,)] * len(rows)


def test_gru_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(size=values.shape)
        for name, values in gru.init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 3))
    mask = np.arange(5)[:, None] < [5, 3, 1]
    d_logits = rng.normal(size=3)
    logits, backward = gru.forward(weights, inputs, mask)
    gradients, d_inputs = backward(d_logits)
    for values, gradient in [
        (inputs, d_inputs),
        *((weights[name], gradients[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            values[index] += 1e-7
            numerical_gradient = (
                d_logits @ (gru.forward(weights, inputs, mask)[0] - logits) / 1e-7
            )
            values[index] -= 1e-7
            assert gradient[index] == pytest.approx(numerical_gradient, abs=1e-4)
    assert not d_inputs[~mask].any()


def test_detects_unseen_insult_variants_at_any_position(spark):
    rng = random.Random(2)

    def generate_text(
        num_words: int, insult: str = "", position: int | None = None
    ) -> str:
        tokens = words(rng, num_words)
        tokens.insert(
            rng.randint(0, num_words) if position is None else position, insult
        )
        return " ".join(tokens)

    rows = [
        (doc_id, generate_text(80, f"grumpf{words(rng, 1)[0]}" * (doc_id % 4 == 0)))
        for doc_id in range(400)
    ]
    labels_df = create_labels_df(
        spark, [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(403)]
    )
    input_df = documents(
        spark, [*rows, rows[0], (None, "no id"), (401, None), (402, "x " * 100_000)]
    )
    model = fit_toxicity_model(
        input_df,
        labels_df,
        ToxicitySettings(sample_documents=500, sample_bytes=300_000),
    )
    toxic_texts = [
        generate_text(60_000, "Grumpfish!", 60_000),
        generate_text(500, "GRUMPFY", 0),
        generate_text(3, "grumpfo"),
    ]
    scored_df = score_toxicity(
        documents(
            spark,
            list(
                enumerate(
                    [*toxic_texts, generate_text(5000), generate_text(2), None, "", "?"]
                )
            ),
        ),
        model,
    )
    scores = [score for _, score in collect_sorted_tuples(scored_df)]
    assert min(scores[:3]) > 0.5 > max(scores[3:5]) and scores[5:] == [0, 0, 0]
    assert score_toxicity(input_df, model).count() == input_df.count()
