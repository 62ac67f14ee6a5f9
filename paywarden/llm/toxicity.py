"""A toxicity classifier that scores overlapping windows of a text with a GRU and takes the maximum.

Each word is represented by the word itself and by character features, namely prefixes and suffixes of several
lengths, so the model generalizes to unseen forms of a known stem. Each feature has a learned embedding and a
log-count ratio between toxic and clean texts (Wang and Manning, 2012). The ratios let a small network learn from
document-level labels, which indicate only that some word in a long document is toxic.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paywarden.llm import gru
from paywarden.llm.frames import checkpoint_to_parquet, text_key
from paywarden.llm.labels import clean_labels
from paywarden.llm.tasks import map_text_batches, to_utf8_bytes
from paywarden.llm.words import RangeHashes, Words, from_binary_array, concat_ranges
from paywarden.operators.skew import skew_aware_join

PREFIX_BYTES = (3, 4, 5, 6, 7, 8, 10)
SUFFIX_BYTES = (3, 5)
NUM_FEATURES = 1 + len(PREFIX_BYTES) + len(SUFFIX_BYTES)
EMBEDDING_BITS, EMBEDDING_SIZE = 15, 4
# Additive smoothing for the log-count ratios, as a pseudo-count of uninformative documents per feature.
SMOOTHING_DOCUMENTS = 4
SCORING_BATCH_WINDOWS = 512

_BYTE_HASHES = np.random.default_rng(0).integers(0, 2**64, 256, np.uint64)


@dataclass(frozen=True)
class ToxicitySettings:
    """Model and training hyperparameters. The training sample is capped by document count and by bytes.

    `unexplained` is the label noise rate: the assumed probability that a clean text is labeled toxic.
    """

    sample_documents: int = 6_000
    sample_bytes: int = 16_000_000
    window_words: int = 32
    stride_words: int = 24
    hidden_units: int = 8
    epochs: int = 3
    steps_per_epoch: int = 80
    batch_windows: int = 64
    learning_rate: float = 0.02
    embedding_rate: float = 0.03
    unexplained: float = 0.05
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.stride_words <= self.window_words:
            raise ValueError("windows must leave no word out")


@dataclass(frozen=True)
class _Windows:
    """Sliding windows over a batch of texts, stored as text index and start offset. A text with no words has none."""

    words: Words
    owners: np.ndarray
    starts: np.ndarray
    size: int

    @classmethod
    def of(cls, words: Words, settings: ToxicitySettings) -> "_Windows":
        max_starts = np.maximum(words.counts - settings.window_words, 0)
        counts = (words.counts > 0) * (1 - (-max_starts // settings.stride_words))
        text_indices = np.repeat(np.arange(len(counts)), counts)
        starts = np.minimum(
            concat_ranges(np.zeros_like(counts), counts) * settings.stride_words,
            max_starts[text_indices],
        )
        return cls(
            words,
            text_indices,
            words.bounds[text_indices] + starts,
            settings.window_words,
        )

    def codes(
        self, window_indices: np.ndarray | slice
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the selected windows' word codes, shaped (step, window), and a mask of non-padding positions."""
        positions = self.starts[window_indices] + np.arange(self.size)[:, None]
        ends = self.words.bounds[self.owners[window_indices] + 1]
        return self.words.codes[np.minimum(positions, ends - 1)], positions < ends

    def logits(self, network: gru.Weights, inputs: np.ndarray) -> np.ndarray:
        """Compute the logit of every window from `inputs`, which is indexed by word code."""
        logits = np.empty(len(self.starts), np.float32)
        for offset in range(0, len(logits), SCORING_BATCH_WINDOWS):
            codes, mask = self.codes(
                batch := slice(offset, offset + SCORING_BATCH_WINDOWS)
            )
            logits[batch] = gru.forward(network, inputs.take(codes, axis=0), mask)[0]
        return logits

    def worst(self, scores: np.ndarray) -> np.ndarray:
        """Return the index of the highest-scoring window for each text that has windows."""
        order = np.lexsort((-scores, self.owners))
        return order[np.flatnonzero(np.diff(self.owners, prepend=-1))]


@dataclass(frozen=True)
class ToxicityModel:
    """Network weights, word and character-feature embeddings, and the positive log-count ratios by feature.

    Model size is bounded by the training sample. If `network` is None, every text scores 0.
    """

    settings: ToxicitySettings
    network: gru.Weights | None = None
    embeddings: np.ndarray | None = None
    ratios: pd.Series | None = None

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text of any length is toxic. A null text or one with no words scores 0."""
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)
        return map_text_batches(
            lambda texts: pa.array(broadcast_model.value.probabilities(texts)),
            text,
            "double",
        )

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Return the toxicity probability of each UTF-8 text."""
        scores = np.zeros(len(texts))
        if self.network is not None:
            windows = _Windows.of(Words.normalised(texts), self.settings)
            features = _hash_features(windows.words.vocabulary)
            ratio_indices = self.ratios.index.get_indexer(features.ravel())
            ratios = np.append(self.ratios.to_numpy(), np.float32(0))[
                ratio_indices
            ].reshape(features.shape)
            logits = windows.logits(
                self.network,
                _build_inputs(ratios, _to_embedding_buckets(features), self.embeddings),
            )
            np.maximum.at(scores, windows.owners, gru.sigmoid(logits.astype(float)))
        return scores


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Train on a bounded sample of the `documents` that have `labels` (`doc_id`, `label`; 1 is toxic).

    Each class gets half of the sample budget. Texts are sampled by hash, so duplicates count once (as toxic if any
    copy is) and the model does not depend on row order. Null ids and other columns are ignored. The model has no
    network unless both classes contain a text with at least one word.
    """
    sizes = documents.select(
        "doc_id", text_key(), F.length(to_utf8_bytes("text")).alias("bytes")
    )
    by_text = skew_aware_join(sizes, clean_labels(labels), ["doc_id"]).groupBy(
        "text_key", "bytes"
    )
    text_labels = checkpoint_to_parquet(by_text.agg(F.max("label").alias("label")))
    sampled_labels = {}
    for label in (0, 1):
        remaining_bytes = settings.sample_bytes // 2
        candidates = (
            text_labels.where(F.col("label") == label)
            .orderBy("text_key")
            .limit(settings.sample_documents // 2)
        )
        for key, size, _ in candidates.collect():
            if size <= remaining_bytes:
                sampled_labels[key], remaining_bytes = label, remaining_bytes - size
    sampled_keys = documents.sparkSession.createDataFrame(
        pa.table({"text_key": pa.array(list(sampled_labels), pa.int64())})
    )
    sampled_texts = documents.select(
        text_key(), to_utf8_bytes("text").alias("text")
    ).join(F.broadcast(sampled_keys), "text_key")
    sample = sampled_texts.distinct().toArrow().sort_by("text_key")
    targets = np.array(
        [sampled_labels[key] for key in sample["text_key"].to_pylist()], np.int32
    )
    words = Words.normalised(sample["text"].to_pylist())
    if len(set(targets[words.counts > 0])) < 2:
        return ToxicityModel(settings)
    return _train(words, targets, text_labels.agg(F.avg("label")).first()[0], settings)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id` and `score` for every row, including null or duplicate ids. Other columns are ignored."""
    return documents.select("doc_id", model.score("text").alias("score"))


def _train(
    words: Words, targets: np.ndarray, toxic_prior: float, settings: ToxicitySettings
) -> ToxicityModel:
    """Train on each text's highest-scoring window, using the text's label.

    Windows are reselected every epoch: by log-count ratio in the first, and by the network's logits afterwards.
    """
    rng = np.random.default_rng(settings.seed)
    features = _hash_features(words.vocabulary)
    feature_ratios, ratios = _compute_feature_ratios(words, features, targets)
    # A word's leave-one-out ratios differ between toxic and clean texts, so it gets a second code in toxic ones.
    codes = words.codes + np.repeat(targets, words.counts) * len(words.vocabulary)
    windows = _Windows.of(Words(words.vocabulary, codes, words.bounds), settings)
    buckets = np.tile(_to_embedding_buckets(features), 2)
    network = gru.init_weights(
        NUM_FEATURES + 2 * EMBEDDING_SIZE, settings.hidden_units, rng
    )
    embeddings = np.zeros((2, 2**EMBEDDING_BITS, EMBEDDING_SIZE), np.float32)
    optimizer = gru.Adam(network)
    for epoch in range(settings.epochs):
        if epoch:
            top_windows = windows.worst(
                windows.logits(network, _build_inputs(ratios, buckets, embeddings))
            )
        else:
            top_windows = windows.worst(
                ratios.max(axis=0)[windows.codes(slice(None))[0]].max(axis=0)
            )
        by_class = [
            top_windows[targets[windows.owners[top_windows]] == label]
            for label in (0, 1)
        ]
        for _ in range(settings.steps_per_epoch):
            batch = np.concatenate(
                [
                    rng.choice(indices, settings.batch_windows // 2)
                    for indices in by_class
                ]
            )
            batch_codes, mask = windows.codes(batch)
            logits, backward = gru.forward(
                network,
                _build_inputs(
                    ratios[:, batch_codes], buckets[:, batch_codes], embeddings
                ),
                mask,
            )
            d_logits = _log_loss_gradient(
                gru.sigmoid(logits),
                targets[windows.owners[batch]],
                settings.unexplained,
            )
            gradients, d_inputs = backward(d_logits / len(batch))
            optimizer.step(gradients, settings.learning_rate / (1 + epoch))
            d_word, d_characters = np.split(
                settings.embedding_rate * d_inputs[..., NUM_FEATURES:], 2, axis=-1
            )
            np.subtract.at(embeddings[0], buckets[0, batch_codes], d_word)
            np.subtract.at(
                embeddings[1],
                buckets[1:, batch_codes],
                d_characters / (NUM_FEATURES - 1),
            )
    # Training batches are class-balanced but the corpus is not, so correct the bias for the class prior.
    network["bias"] += np.log(toxic_prior / (1 - toxic_prior))
    return ToxicityModel(settings, network, embeddings, feature_ratios)


def _log_loss_gradient(
    predicted: np.ndarray, targets: np.ndarray, noise_rate: float
) -> np.ndarray:
    """Compute the log loss gradient with respect to the logits, allowing for label noise.

    A clean window is assumed to be labeled toxic with probability `noise_rate`, which keeps the network from
    overfitting to a few mislabeled texts.
    """
    scaled_probs = (1 - noise_rate) * predicted
    return np.where(
        targets, (predicted - 1) * scaled_probs / (scaled_probs + noise_rate), predicted
    )


def _compute_feature_ratios(
    words: Words, features: np.ndarray, targets: np.ndarray
) -> tuple[pd.Series, np.ndarray]:
    """Return the positive log-count ratios by feature, and each word's training ratios for clean, then toxic texts.

    The training ratios use leave-one-out counts. Otherwise every rare word would leak its text's label.
    """
    num_texts = len(targets)
    vocab_size = len(words.vocabulary)
    text_indices, codes = np.divmod(
        pd.unique(words.owners * vocab_size + words.codes), vocab_size
    )
    toxic_fraction = targets[text_indices].mean()

    def log_ratio(toxic_counts: np.ndarray, clean_counts: np.ndarray) -> np.ndarray:
        log_toxic = np.log(
            SMOOTHING_DOCUMENTS + np.maximum(toxic_counts, 0) / toxic_fraction
        )
        log_clean = np.log(
            SMOOTHING_DOCUMENTS + np.maximum(clean_counts, 0) / (1 - toxic_fraction)
        )
        return (np.maximum(log_toxic - log_clean, 0) * (toxic_counts > 1)).astype(
            np.float32
        )

    feature_ratios, leave_one_out = [], []
    for hashes in features:
        feature_ids, unique_hashes = pd.factorize(hashes)
        pair_features, pair_texts = np.divmod(
            pd.unique(feature_ids[codes] * num_texts + text_indices), num_texts
        )
        toxic_counts = np.bincount(pair_features, targets[pair_texts])
        clean_counts = np.bincount(pair_features) - toxic_counts
        feature_ratios.append(
            pd.Series(log_ratio(toxic_counts, clean_counts), unique_hashes).loc[
                lambda values: values > 0
            ]
        )
        leave_one_out.append(
            np.r_[
                log_ratio(toxic_counts, clean_counts - 1)[feature_ids],
                log_ratio(toxic_counts - 1, clean_counts)[feature_ids],
            ]
        )
    return pd.concat(feature_ratios).groupby(level=0).max(), np.array(leave_one_out)


def _hash_features(vocabulary: pa.Array) -> np.ndarray:
    """Hash each word, its prefixes and its suffixes into an array shaped (feature, word)."""
    data, offsets = from_binary_array(vocabulary)
    hashes = RangeHashes(_BYTE_HASHES[data])
    starts = offsets[:-1]
    ends = offsets[1:]
    spans = [(starts, ends)]
    spans += [(starts, np.minimum(starts + size, ends)) for size in PREFIX_BYTES]
    spans += [(np.maximum(ends - size, starts), ends) for size in SUFFIX_BYTES]
    return np.array(
        [
            hashes.between(*span) + feature_index
            for feature_index, span in enumerate(spans)
        ]
    )


def _to_embedding_buckets(features: np.ndarray) -> np.ndarray:
    return (features.view(np.uint64) >> np.uint64(64 - EMBEDDING_BITS)).astype(
        np.uint16
    )


def _build_inputs(
    ratios: np.ndarray, buckets: np.ndarray, embeddings: np.ndarray
) -> np.ndarray:
    """Concatenate each word's ratios, word embedding and mean character embedding.

    The first axis of `ratios` and `buckets` indexes features, and any remaining axes index words.
    """
    char_embeddings = sum(
        embeddings[1].take(indices, axis=0) for indices in buckets[1:]
    ) / (NUM_FEATURES - 1)
    return np.concatenate(
        [
            np.moveaxis(ratios, 0, -1),
            embeddings[0].take(buckets[0], axis=0),
            char_embeddings,
        ],
        axis=-1,
    )
