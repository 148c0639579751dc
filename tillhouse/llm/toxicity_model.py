"""Toxicity classifier: character and word features, sliding windows, and training on document-level labels.

A word vector is the sum of a whole-word embedding and the embeddings of its character trigrams and prefixes, so the
model generalises to unseen inflections of a known stem. The `gru` network scores each window of words, and evidence
is summed over a text's top-k windows, so a single ambiguous word does not necessarily flag the text as toxic.
"""

import io
import math
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm import arrays, gru
from tillhouse.llm.shingle_sets import shingle_sets

WINDOW_WORDS = 32
WINDOW_STRIDE = 24
TOP_K_WINDOWS = 4

# Non-alphanumeric ASCII characters are word separators.
_SEPARATOR_TABLE = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)],
    np.uint8,
)
_NO_WORD = _NO_WINDOW = -1
# Logit of a single-window text with no evidence of toxicity.
_INITIAL_OUTPUT_BIAS = -3.5
# Score windows in fixed-size batches so that floating-point rounding does not depend on the other input texts.
_SCORING_BATCH_SIZE = 512
_EMBEDDING_BATCH_SIZE = 8192


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Each epoch selects the top-k windows per text and runs `steps` mini-batches."""

    embedding_size: int = 8
    hidden_size: int = 8
    max_features: int = 1 << 15
    min_texts_per_feature: int = 3
    epochs: int = 4
    steps: int = 60
    batch_size: int = 64
    rate: float = 0.02
    embedding_rate: float = 0.3
    seed: int = 0


class Features(NamedTuple):
    """Ragged array of per-word features. The features of word `i` are `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    def of(self, words: np.ndarray) -> "Features":
        sizes = self.offsets[words + 1] - self.offsets[words]
        return Features(
            self.values[arrays.concat_ranges(self.offsets[words], sizes)],
            arrays.sizes_to_offsets(sizes),
        )

    def numbered(self, vocabulary: np.ndarray) -> "Features":
        """Map feature hashes to vocabulary indices, dropping out-of-vocabulary features."""
        indices = arrays.index_in(vocabulary, self.values)
        return Features(
            indices[indices >= 0], arrays.sizes_to_offsets(indices >= 0)[self.offsets]
        )

    def summed(self, embeddings: np.ndarray) -> np.ndarray:
        """Sum the feature embeddings of each word, with a trailing zero vector for the `_NO_WORD` padding index."""
        vectors = np.zeros((len(self.offsets), embeddings.shape[1]), embeddings.dtype)
        known_words = np.flatnonzero(np.diff(self.offsets))
        for batch_start in range(0, len(known_words), _EMBEDDING_BATCH_SIZE):
            words = known_words[batch_start : batch_start + _EMBEDDING_BATCH_SIZE]
            start = self.offsets[words[0]]
            end = self.offsets[words[-1] + 1]
            feature_vectors = embeddings.take(self.values[start:end], axis=0)
            vectors[words] = np.add.reduceat(
                feature_vectors, self.offsets[words] - start
            )
        return vectors


class ToxicityModel(NamedTuple):
    """Feature hash vocabulary, feature embeddings and network parameters. At most a few megabytes in total."""

    vocabulary: np.ndarray
    embeddings: np.ndarray
    parameters: gru.Parameters

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic. A text with no words is scored as one empty window."""
        words = tokenize(texts)
        windows, offsets = build_windows(words)
        logits = self.window_logits(
            word_features(words.distinct).numbered(self.vocabulary), windows
        )
        return _text_probabilities(
            logits[_top_window_indices(logits, offsets)].astype(np.float64),
            np.diff(offsets),
        )

    def window_logits(self, features: Features, windows: np.ndarray) -> np.ndarray:
        vectors = features.summed(self.embeddings)
        padded = np.pad(
            windows,
            [(0, -len(windows) % _SCORING_BATCH_SIZE), (0, 0)],
            constant_values=_NO_WORD,
        )
        batches = padded.reshape(-1, _SCORING_BATCH_SIZE, WINDOW_WORDS)
        logits = [
            gru.logits(self.parameters, *_build_inputs(vectors, batch))
            for batch in batches
        ]
        return np.concatenate(logits)[: len(windows)]

    def to_bytes(self) -> bytes:
        """Serialise the model as a NumPy `.npz` archive."""
        archive = io.BytesIO()
        np.savez(
            archive,
            vocabulary=self.vocabulary,
            embeddings=self.embeddings,
            **self.parameters
        )
        return archive.getvalue()

    @classmethod
    def from_bytes(cls, archive: bytes) -> "ToxicityModel":
        with np.load(io.BytesIO(archive)) as npz_file:
            parameters = dict(npz_file)
        return cls(
            parameters.pop("vocabulary"), parameters.pop("embeddings"), parameters
        )


def tokenize(texts: pa.Array) -> arrays.TokenizedTexts:
    data, offsets = arrays.to_byte_buffer(pc.utf8_lower(texts))
    return arrays.split_words(
        arrays.from_byte_buffer(_SEPARATOR_TABLE[data], offsets).view(pa.string())
    )


def build_windows(words: arrays.TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return one row of word codes per sliding window, and each text's row offsets. The windows cover every word."""
    counts = (
        np.maximum(np.diff(words.offsets) - WINDOW_WORDS + WINDOW_STRIDE - 1, 0)
        // WINDOW_STRIDE
        + 1
    )
    starts = np.repeat(
        words.offsets[:-1], counts
    ) + WINDOW_STRIDE * arrays.concat_ranges(np.zeros_like(counts), counts)
    indices = starts[:, None] + np.arange(WINDOW_WORDS)
    indices[indices >= np.repeat(words.offsets[1:], counts)[:, None]] = -1
    return np.append(words.codes, np.int32(_NO_WORD))[indices], arrays.sizes_to_offsets(
        counts
    )


def word_features(words: pa.Array) -> Features:
    """Hash the trigram and prefix ending at each byte. An appended space makes the last prefix a whole-word feature."""
    data, offsets = arrays.to_byte_buffer(pc.binary_join_element_wise(words, "", " "))
    sizes = np.diff(offsets)
    positions = arrays.concat_ranges(np.zeros_like(sizes), sizes)
    byte_hashes = arrays.mix64(positions << 8 | data)
    running_sums = np.cumsum(byte_hashes)
    prefixes = running_sums - np.repeat(
        (running_sums - byte_hashes)[offsets[:-1]], sizes
    )
    padded = np.append(np.full(2, ord(" "), np.uint64), data)
    trigrams = (
        np.where(positions > 0, padded[:-2], 0) << 16 | padded[1:-1] << 8 | padded[2:]
    )
    return Features(np.column_stack([trigrams, prefixes]).ravel(), 2 * offsets)


def fit(texts: pa.Array, labels: np.ndarray, config: TrainingConfig) -> ToxicityModel:
    """Train on texts labelled 0 or 1. Training is deterministic for the same texts in the same order.

    Labels are document-level, so each epoch trains on each text's highest-scoring windows: the most likely toxic spans
    for label 1, and hard negatives for label 0. With no training data, the model classifies everything as non-toxic.
    """
    rng = np.random.default_rng(config.seed)
    deduped_indices = _drop_near_duplicates(texts)
    words = tokenize(texts.take(deduped_indices))
    labels = labels[deduped_indices]
    hashed = word_features(words.distinct)
    vocabulary, initial_weights = _build_vocabulary(words, hashed, labels, config)
    embeddings = rng.normal(0, 0.01, (len(vocabulary), config.embedding_size)).astype(
        np.float32
    )
    embeddings[:, 0] = initial_weights
    parameters = gru.init_parameters(rng, config.embedding_size, config.hidden_size)
    model = ToxicityModel(vocabulary, embeddings, parameters)
    if len(labels) == 0:
        return model

    features = hashed.numbered(vocabulary)
    optimizer = gru.Adam(parameters)
    windows, offsets = build_windows(words)
    for epoch in range(config.epochs):
        if epoch == 0:
            logits = features.summed(initial_weights[:, None])[:, 0][windows].max(
                axis=1
            )
        else:
            logits = model.window_logits(features, windows)
        top_windows = _top_window_indices(logits, offsets)
        decay = 1 - epoch / config.epochs
        for indices in np.resize(
            rng.permutation(len(labels)), (config.steps, config.batch_size)
        ):
            batch = _Batch(
                windows[top_windows[indices].ravel()],
                np.diff(offsets)[indices],
                labels[indices],
            )
            _train_step(
                model,
                optimizer,
                features,
                batch,
                config.rate * decay,
                config.embedding_rate * decay,
            )
    return model


class _Batch(NamedTuple):
    """A training mini-batch: the top-k windows, total window count and label of each text."""

    windows: np.ndarray
    window_counts: np.ndarray
    labels: np.ndarray


def _top_window_indices(logits: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the indices of the highest-scoring windows, one row per text, padded with `_NO_WINDOW`."""
    order = np.lexsort([-logits, np.repeat(offsets[:-1], np.diff(offsets))])
    indices = offsets[:-1, None] + np.arange(TOP_K_WINDOWS)
    return np.where(
        indices < offsets[1:, None], order.take(indices, mode="clip"), _NO_WINDOW
    )


def _top_window_mask(window_counts: np.ndarray) -> np.ndarray:
    return np.arange(TOP_K_WINDOWS) < window_counts[:, None]


def _text_probabilities(logits: np.ndarray, window_counts: np.ndarray) -> np.ndarray:
    """Pool window logits into text probabilities. Softplus keeps non-toxic windows from raising or lowering the sum.

    Longer texts are more prone to false positives, so they get a small length penalty.
    """
    evidence = (np.logaddexp(0, logits) * _top_window_mask(window_counts)).sum(axis=1)
    return gru.sigmoid(_INITIAL_OUTPUT_BIAS - 0.5 * np.log(window_counts) + evidence)


def _drop_near_duplicates(texts: pa.Array) -> np.ndarray:
    """Return the row indices left after MinHash deduplication. Copies of a toxic text would bias all of its words."""
    deduped_indices, seen_hashes = [], set()
    for rows in arrays.slice_by_bytes(texts, 1 << 20):
        hashes, offsets = shingle_sets(texts[rows], 3)
        for row, (start, end) in enumerate(pairwise(offsets), rows.start):
            signature = set(hashes[start:end][:16].tolist())
            if 3 * len(signature & seen_hashes) <= len(signature):
                deduped_indices.append(row)
                seen_hashes |= signature
    return np.array(deduped_indices, np.int64)


def _build_vocabulary(
    words: arrays.TokenizedTexts,
    hashed: Features,
    labels: np.ndarray,
    config: TrainingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features to embed and their initial weights, which guide window selection in the first epoch.

    The weight is derived from a feature's log-count ratio between the labels (Wang and Manning, 2012). It is zero
    unless the ratio is statistically significant after correcting for the number of features tested.
    """
    encoded = pa.array(hashed.values).dictionary_encode()
    indexed_features = Features(encoded.indices.to_numpy(), hashed.offsets)
    counts = np.zeros((2, len(encoded.dictionary)), np.int32)
    for label, (start, end) in zip(labels, pairwise(words.offsets), strict=True):
        counts[label, indexed_features.of(words.codes[start:end]).values] += 1
    toxic_prior = (counts[1].sum() + 1) / (counts.sum() + 2)
    frequent = np.flatnonzero(counts.sum(axis=0) >= config.min_texts_per_feature)
    non_toxic_counts, toxic_counts = counts[:, frequent]
    doc_freq = non_toxic_counts + toxic_counts

    significance = toxic_counts * np.log(
        np.maximum(toxic_counts, 1) / (doc_freq * toxic_prior)
    )
    significance += non_toxic_counts * np.log(
        np.maximum(non_toxic_counts, 1) / (doc_freq * (1 - toxic_prior))
    )
    log_ratio = np.log(
        (toxic_counts / toxic_prior + 1) / (non_toxic_counts / (1 - toxic_prior) + 1)
    )
    weights = np.where(
        significance > 0.75 * math.log(len(frequent) + 1),
        np.clip(log_ratio - 1.5, 0, 2) / 2,
        0,
    )
    top_indices = np.lexsort([-doc_freq, -weights])[: config.max_features]
    return encoded.dictionary.to_numpy()[frequent[top_indices]], weights[
        top_indices
    ].astype(np.float32)


def _build_inputs(
    vectors: np.ndarray, windows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    time_major_ids = np.ascontiguousarray(windows.T)
    return vectors.take(time_major_ids, axis=0), (time_major_ids != _NO_WORD).astype(
        vectors.dtype
    )


def _train_step(
    model: ToxicityModel,
    optimizer: gru.Adam,
    features: Features,
    batch: _Batch,
    lr: float,
    embedding_lr: float,
) -> None:
    """Run one gradient step on the cross-entropy loss. Embeddings use plain SGD so that rare features barely change."""
    is_word = batch.windows != _NO_WORD
    windows = np.full_like(batch.windows, _NO_WORD)
    words, windows[is_word] = np.unique(batch.windows[is_word], return_inverse=True)
    batch_features = features.of(words)
    vectors = batch_features.summed(model.embeddings)
    logits, backward = gru.logits_with_gradients(
        model.parameters, *_build_inputs(vectors, windows)
    )
    logits = logits.reshape(-1, TOP_K_WINDOWS)
    errors = (_text_probabilities(logits, batch.window_counts) - batch.labels) / len(
        batch.labels
    )
    d_logits = (
        errors[:, None] * gru.sigmoid(logits) * _top_window_mask(batch.window_counts)
    )
    gradients, d_inputs = backward(d_logits.astype(np.float32).ravel())
    optimizer.step(gradients, lr)

    sizes = np.diff(batch_features.offsets)
    time_major_ids = windows.T.ravel() % len(vectors)
    for column, d_column in zip(
        model.embeddings.T, d_inputs.reshape(len(time_major_ids), -1).T, strict=True
    ):
        d_words = np.bincount(time_major_ids, d_column, len(vectors))[:-1]
        column -= embedding_lr * np.bincount(
            batch_features.values, np.repeat(d_words, sizes), len(column)
        )
