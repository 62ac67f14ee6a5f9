"""A text quality classifier using regularised quadratic discriminant analysis (QDA) on text statistics.

High-quality prose clusters tightly in feature space, while low-quality text deviates in many directions. A
covariance matrix per class captures this, so the model also rejects text that a linear decision boundary would miss.
"""

from dataclasses import dataclass
from string import ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paywarden.llm.labels import clean_labels
from paywarden.llm.tasks import map_column_batches, map_text_batches
from paywarden.llm.words import Words, sizes_to_offsets
from paywarden.operators.skew import skew_aware_join

# Ratio features and their typical values in prose.
BASELINE_RATIOS = {
    "capitals": 0.02,
    "digits": 0.0,
    "symbols": 0.0,
    "stops_and_commas": 0.03,
    "line_breaks": 0.005,
    "short_words": 0.35,
    "words_repeating_the_last": 0.01,
    "most_frequent_word": 0.07,
    "repeated_word_pairs": 0.02,
}
# Pseudocounts for smoothing ratios towards the baseline, since ratios from short texts are noisy.
SMOOTHING_WORDS, USUAL_WORD_BYTES = 10, 6
STATISTICS = (*BASELINE_RATIOS, "word_bytes", "words")

_CHARACTER_CLASSES = [
    characters.encode()
    for characters in (
        ascii_uppercase,
        digits,
        "".join(sorted(set(punctuation) - set(".,'\"-():;?"))),
        ".,",
        "\n",
    )
]


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional Gaussian: its mean, inverse Cholesky factor and log(prior / sqrt(det(covariance)))."""

    mean: np.ndarray
    whitener: np.ndarray
    log_weight: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> "Gaussian":
        """Factor the covariance once, so that scoring is a single triangular matrix product."""
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean,
            np.linalg.inv(factor),
            float(np.log(prior) - np.log(np.diag(factor)).sum()),
        )

    def log_density(self, statistics: np.ndarray) -> np.ndarray:
        """Return log(prior * density) for each row, up to a constant shared by all classes."""
        return (
            self.log_weight
            - np.square((statistics - self.mean) @ self.whitener.T).sum(axis=1) / 2
        )


@dataclass(frozen=True)
class QualityModel:
    """A binary QDA model. Both Gaussians are None if the training labels did not cover both classes."""

    bad: Gaussian | None = None
    good: Gaussian | None = None

    def score(self, statistics: Column | str) -> Column:
        """Return the probability that a text is high quality, given its `compute_text_statistics` output.

        Null, empty or blank text scores 0. An unfitted model scores all other text as 1.
        """
        return map_column_batches(self._probabilities, statistics, "double")

    def _probabilities(self, statistics: pa.Array) -> pa.Array:
        features = statistics.flatten().to_numpy().reshape(-1, len(STATISTICS))
        log_odds = (
            self.good.log_density(features) - self.bad.log_density(features)
            if self.good
            else np.inf
        )
        has_words = features[:, STATISTICS.index("words")] > 0
        return pa.array(np.where(has_words, np.exp(-np.logaddexp(0, -log_odds)), 0.0))


def compute_text_statistics(text: Column | str) -> Column:
    """Compute the STATISTICS feature vector for a text.

    Ratios use the variance-stabilising arcsine square root transform, and sizes are log-transformed.
    """
    return map_text_batches(_compute_batch_statistics, text, "array<double>")


def fit_quality_model(
    features_df: DataFrame,
    labels_df: DataFrame,
    pooling: float = 0.05,
    shrinkage: float = 0.02,
) -> QualityModel:
    """Fit a model on `features_df` (`doc_id`, `statistics`) joined to `labels_df` (`doc_id`, `label`; 1 is good).

    Each class covariance is shrunk towards the pooled covariance by `pooling`, then towards the pooled diagonal by
    `shrinkage` (Friedman, 1989). Only per-class counts and first and second moments are collected to the driver.
    """
    n_features = len(STATISTICS)
    means_sql = ", ".join(f"avg(statistics[{row}])" for row in range(n_features))
    lower_indices = np.tril_indices(n_features)
    products_sql = ", ".join(
        f"avg(statistics[{row}] * statistics[{column}])"
        for row, column in zip(*lower_indices)
    )
    by_label = skew_aware_join(
        features_df.select("doc_id", "statistics"), clean_labels(labels_df), ["doc_id"]
    ).groupBy("label")
    moments = by_label.agg(
        F.count("*"), F.expr(f"array({means_sql})"), F.expr(f"array({products_sql})")
    ).collect()
    if len(moments) < 2:
        return QualityModel()
    _, counts, means, second_moments = map(np.array, zip(*sorted(moments)))
    covariances = np.zeros((2, n_features, n_features))
    covariances[:, lower_indices[0], lower_indices[1]] = covariances[
        :, lower_indices[1], lower_indices[0]
    ] = second_moments
    covariances -= means[:, :, None] * means[:, None, :]
    pooled = covariances.mean(axis=0)
    covariances += pooling * (pooled - covariances)
    covariances += shrinkage * (np.diag(np.diag(pooled)) - covariances) + 1e-6 * np.eye(
        n_features
    )
    return QualityModel(*map(Gaussian.of, means, covariances, counts / counts.sum()))


def filter_by_quality(
    documents_df: DataFrame, labels_df: DataFrame, threshold: float
) -> DataFrame:
    """Fit a quality model on the documents and keep those scoring at least `threshold`, preserving all columns.

    Each row is scored on its own text, so null and duplicate ids are allowed and no text is shuffled.
    """
    model = fit_quality_model(
        documents_df.select(
            "doc_id", compute_text_statistics("text").alias("statistics")
        ),
        labels_df,
    )
    return documents_df.filter(
        model.score(compute_text_statistics("text")) >= threshold
    )


def _compute_batch_statistics(texts: list[bytes]) -> pa.Array:
    words = Words.of(texts)
    row_indices = words.owners
    codes = words.codes.astype(np.int64)
    vocab_size = max(len(words.vocabulary), 1)
    word_bytes = pc.binary_length(words.vocabulary).to_numpy()[codes]

    def sum_per_text(
        indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(indices, weights, len(texts))

    term_keys, term_counts = np.unique(
        row_indices * vocab_size + codes, return_counts=True
    )
    max_term_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(max_term_counts, term_keys // vocab_size, term_counts)
    bigram_starts = np.flatnonzero(row_indices[1:] == row_indices[:-1])
    bigram_keys = np.sort(
        (row_indices[bigram_starts] * vocab_size + codes[bigram_starts]) * vocab_size
        + codes[bigram_starts + 1]
    )
    word_feature_counts = [
        sum_per_text(row_indices[word_bytes <= 3]),
        sum_per_text(
            row_indices[bigram_starts[codes[bigram_starts] == codes[bigram_starts + 1]]]
        ),
        max_term_counts,
        sum_per_text(
            bigram_keys[1:][bigram_keys[1:] == bigram_keys[:-1]] // vocab_size**2
        ),
    ]
    text_lengths = np.array([len(text) for text in texts])
    char_class_counts = [
        text_lengths - [len(text.translate(None, char_class)) for text in texts]
        for char_class in _CHARACTER_CLASSES
    ]
    denominators = [(text_lengths, SMOOTHING_WORDS * USUAL_WORD_BYTES)] * len(
        char_class_counts
    )
    denominators += [(words.counts, SMOOTHING_WORDS)] * len(word_feature_counts)
    ratios = [
        (count + baseline * smoothing) / (total + smoothing)
        for count, baseline, (total, smoothing) in zip(
            char_class_counts + word_feature_counts,
            BASELINE_RATIOS.values(),
            denominators,
        )
    ]
    mean_word_bytes = (
        sum_per_text(row_indices, word_bytes) + SMOOTHING_WORDS * USUAL_WORD_BYTES
    ) / (words.counts + SMOOTHING_WORDS)
    features = np.column_stack(
        [*np.arcsin(np.sqrt(ratios)), np.log(mean_word_bytes), np.log1p(words.counts)]
    )
    return pa.ListArray.from_arrays(
        sizes_to_offsets([len(STATISTICS)] * len(texts)), features.ravel()
    )
