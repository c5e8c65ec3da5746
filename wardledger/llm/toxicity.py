"""Toxicity classifier that runs a GRU over overlapping windows of each document.

Each word is represented by its word embedding concatenated with the sum of its character n-gram
embeddings, which generalize to unseen inflections and compounds. The document score is the maximum
window score, so a single insult in a long text is not diluted.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.llm import arrays, gru, tasks, training
from wardledger.llm.texts import PUNCTUATION_DROPPED, Texts, sliding_uint64
from wardledger.llm.training import Adam, Weights, sigmoid

WINDOW_WORDS = 64
WINDOW_STRIDE = 48
ROWS_PER_CLASS = 1500
MAX_TRAINING_TEXT_BYTES = 2**14
MAX_FEATURES = 2**16
_EMBEDDING_DIM = 8
_HIDDEN_UNITS = 8
# Length of the sliding n-grams, and lengths of the prefix n-grams, extracted from each word.
_NGRAM_BYTES = 6
_STEM_BYTES = (4, 5, 7, 8)
_WINDOWS_PER_PASS = 512
_ATTRIBUTION_ROUNDS = 4
# Number of occurrences in clean documents that halves a feature's attribution.
_CLEAN_TOLERANCE = 2
# Up to this many occurrences in toxic documents may be chance or label noise, and are ignored.
_CHANCE_THRESHOLD = 3
_NETWORK_LEARNING_RATE = 0.02
_EMBEDDING_LEARNING_RATE = 0.1
_SHRINKAGE_FRACTION = 0.1
_FEATURE_DROPOUT_RATE = 0.25
_TRAINING_STEPS = 210
_TRAINING_ROUNDS = 3
_BATCH_WINDOWS = 128


class Windows:
    """Overlapping word windows for a batch of texts; `doc` maps each window to its text.

    `words` holds the hashes of the batch's distinct words, and `sequence` maps each position to an
    index into `words`. `grams` holds the distinct words' n-grams, delimited by `gram_offsets`.
    """

    def __init__(self, column: pa.Array):
        texts = Texts.lower_cased(column)
        tokens = texts.words(PUNCTUATION_DROPPED, fold_case=False)
        self.sequence, self.words = pd.factorize(tokens.hashes)
        self.offsets = tokens.offsets
        occurrence_idx = np.empty(len(self.words), np.int64)
        occurrence_idx[self.sequence] = np.arange(len(self.sequence))
        self.grams, self.gram_offsets = _extract_ngrams(
            texts, tokens.starts[occurrence_idx], tokens.ends[occurrence_idx]
        )

        lengths = np.diff(self.offsets)
        window_counts = (lengths > 0) - np.minimum(
            WINDOW_WORDS - lengths, 0
        ) // WINDOW_STRIDE
        self.doc = np.repeat(np.arange(len(texts)), window_counts)
        self._first = self.offsets[self.doc] + WINDOW_STRIDE * arrays.concat_ranges(
            0, window_counts
        )

    def contents(self, window_idx: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index at each (step, window) and a mask that is False for padding."""
        positions = self._first[window_idx] + np.arange(WINDOW_WORDS)[:, None]
        return (
            self.sequence.take(positions, mode="clip"),
            positions < self.offsets[self.doc[window_idx] + 1],
        )


@dataclass(frozen=True)
class Embeddings:
    """Embedding table with one row per known feature and a final zero row for unknown features."""

    features: pd.Index
    vectors: np.ndarray

    def look_up(self, features: np.ndarray) -> np.ndarray:
        return self.vectors.take(self.features.get_indexer(features), axis=0)

    def move(self, features: np.ndarray, updates: np.ndarray) -> None:
        rows = self.features.get_indexer(features)
        np.add.at(self.vectors, rows[rows >= 0], updates[rows >= 0])


@dataclass(frozen=True)
class ToxicityModel:
    """Word and n-gram embeddings (up to MAX_FEATURES each) and the GRU weights."""

    words: Embeddings
    grams: Embeddings
    network: Weights

    def score(self, texts: pa.Array) -> np.ndarray:
        windows = Windows(texts)
        max_logits = np.full(len(texts), -np.inf)
        np.maximum.at(max_logits, windows.doc, self.window_logits(windows))
        return sigmoid(max_logits)

    def embed(
        self, words: np.ndarray, ngrams: np.ndarray, ngram_offsets: np.ndarray
    ) -> np.ndarray:
        """Return each word's embedding concatenated with the sum of its n-gram embeddings."""
        ngram_sums = np.add.reduceat(self.grams.look_up(ngrams), ngram_offsets[:-1])
        return np.hstack([self.words.look_up(words), ngram_sums])

    def window_logits(self, windows: Windows) -> np.ndarray:
        embeddings = self.embed(windows.words, windows.grams, windows.gram_offsets)
        logits = np.empty(len(windows.doc))
        for start in range(0, len(logits), _WINDOWS_PER_PASS):
            batch = slice(start, start + _WINDOWS_PER_PASS)
            word_ids, mask = windows.contents(batch)
            inputs = embeddings.take(word_ids, axis=0).transpose(0, 2, 1)
            logits[batch] = gru.ForwardPass(self.network, inputs, mask).logits
        return logits


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_class: int = ROWS_PER_CLASS,
    max_text_bytes: int = MAX_TRAINING_TEXT_BYTES,
) -> ToxicityModel:
    """Fit a model on the `doc_id, text` rows that have a matching `doc_id, label` row.

    The sample is collected to the driver, so it is capped at `rows_per_class` documents per class.
    Documents over `max_text_bytes` are skipped, not truncated. If the sample contains only one
    class, scores are close to that label; if it is empty, they are close to 0.
    """
    clean_labels, toxic_labels = (
        training.sample_labels(labels.where(f"label = {n}"), rows_per_class)
        for n in (0, 1)
    )
    short_docs = docs.where(F.octet_length("text") <= max_text_bytes)
    sample = (
        training.join_texts(clean_labels.union(toxic_labels), short_docs)
        .toArrow()
        .sort_by("doc_id")
    )
    toxic_share = labels.agg(F.avg("label")).first()[0]
    model = train(
        sample["text"].combine_chunks(), sample["label"].to_numpy(), toxic_share
    )
    tasks.release_memory()
    return model


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, keep: Sequence[str] | None = None
) -> DataFrame:
    """Add `score`, the maximum toxicity probability over the windows of the row's text.

    Returns one row per input row, scored on its text alone. Null texts and texts without words
    score 0, and long texts are not truncated. The columns in `keep` (default: all) are passed
    through, except an existing `score` column.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return tasks.with_computed_columns(
        docs,
        "text",
        lambda texts: {"score": broadcast_model.value.score(texts)},
        "score double",
        keep,
    )


def train(texts: pa.Array, labels: np.ndarray, toxic_share: float) -> ToxicityModel:
    """Train with multiple-instance learning: a document is toxic if any of its windows is.

    Each round trains on the top-scoring window of every document, plus random windows from clean
    documents. The first round ranks windows by the initial embedding values. Batches are
    class-balanced, so the output bias is finally corrected to the corpus prior, `toxic_share`.
    """
    rng = np.random.default_rng(0)
    windows = Windows(texts)
    model = ToxicityModel(
        _init_embeddings(
            windows, labels, windows.words, np.arange(len(windows.words) + 1)
        ),
        _init_embeddings(windows, labels, windows.grams, windows.gram_offsets),
        gru.init_weights(2 * _EMBEDDING_DIM, _HIDDEN_UNITS, rng),
    )
    is_toxic = labels[windows.doc] == 1
    if is_toxic.all() or not is_toxic.any():
        model.network["output_bias"] += 20 if is_toxic.any() else -20
        return model

    optimizer = Adam(model.network)
    clean_idx = np.flatnonzero(~is_toxic)
    word_ids, mask = windows.contents(slice(None))
    attribution = model.embed(windows.words, windows.grams, windows.gram_offsets).sum(
        axis=1
    )
    for step in range(_TRAINING_STEPS):
        if step % (_TRAINING_STEPS // _TRAINING_ROUNDS) == 0:
            logits = (
                model.window_logits(windows)
                if step
                else (attribution[word_ids] * mask).max(axis=0)
            )
            top_idx = np.lexsort((-logits, windows.doc))[
                arrays.run_start_mask(windows.doc)
            ]
            pools = (
                top_idx[is_toxic[top_idx]],
                top_idx[is_toxic[top_idx]],
                top_idx[~is_toxic[top_idx]],
                clean_idx,
            )
        batch = np.concatenate(
            [rng.choice(pool, _BATCH_WINDOWS // len(pools)) for pool in pools]
        )
        _train_step(
            model,
            optimizer,
            windows,
            batch,
            is_toxic[batch],
            1 - step / _TRAINING_STEPS,
            rng,
        )
    model.network["output_bias"] += np.log(toxic_share / (1 - toxic_share))
    return model


def _extract_ngrams(
    texts: Texts, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed byte n-grams of the given words and their per-word offsets."""
    lengths = ends - starts
    # Zero padding marks the word boundaries and fills out the n-grams of short words.
    positions = arrays.lengths_to_offsets(lengths + 8)
    padded = np.zeros(positions[-1], np.uint8)
    padded[arrays.concat_ranges(positions[:-1] + 1, lengths)] = texts.values[
        arrays.concat_ranges(starts, lengths)
    ]
    counts = len(_STEM_BYTES) + np.maximum(lengths + 3 - _NGRAM_BYTES, 1)
    ngram_idx = arrays.concat_ranges(0, counts)
    unused_bits = 64 - 8 * np.array([*_STEM_BYTES, _NGRAM_BYTES], np.uint64)
    positions = np.repeat(positions[:-1], counts) + np.maximum(
        ngram_idx - len(_STEM_BYTES), 0
    )
    ngrams = sliding_uint64(padded.tobytes())[positions] << unused_bits.take(
        ngram_idx, mode="clip"
    )
    return arrays.mix64(ngrams), arrays.lengths_to_offsets(counts)


def _init_embeddings(
    windows: Windows, labels: np.ndarray, features: np.ndarray, offsets: np.ndarray
) -> Embeddings:
    """Initialize feature embeddings, with a toxicity attribution score in the first dimension.

    Document labels do not identify the toxic span. In each round, every toxic document therefore
    distributes one unit of attribution among its features in proportion to their current scores,
    discounted by their clean occurrences. Attribution concentrates on the few features that explain
    many documents and decays for those that merely co-occur with them.
    """
    feature_ids, unique_features = pd.factorize(features)
    word_ids = arrays.offsets_to_segment_ids(offsets)
    doc_word_pairs = pd.unique(
        arrays.offsets_to_segment_ids(windows.offsets) << 32 | windows.sequence
    )
    is_toxic = labels[doc_word_pairs >> 32] == 1
    toxic_docs, toxic_words = np.divmod(doc_word_pairs[is_toxic], 1 << 32)

    def sum_by_feature(
        words: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(
            feature_ids, np.bincount(words, weights, len(windows.words))[word_ids]
        )

    clean_counts = sum_by_feature(doc_word_pairs[~is_toxic] % (1 << 32))
    toxic_counts = sum_by_feature(toxic_words)
    attribution = np.ones(len(unique_features))
    for _ in range(_ATTRIBUTION_ROUNDS):
        doc_totals = np.bincount(
            toxic_docs, np.bincount(word_ids, attribution[feature_ids])[toxic_words]
        )
        attribution *= sum_by_feature(toxic_words, 1 / doc_totals[toxic_docs]) / (
            1 + clean_counts / _CLEAN_TOLERANCE
        )
    attribution *= np.clip(toxic_counts / _CHANCE_THRESHOLD - 1, 0, 1)
    top_features = np.lexsort((-clean_counts - toxic_counts, -attribution.round(2)))[
        :MAX_FEATURES
    ]
    vectors = np.zeros((len(top_features) + 1, _EMBEDDING_DIM), np.float32)
    vectors[:-1, 0] = np.log1p(attribution[top_features])
    return Embeddings(pd.Index(unique_features[top_features]), vectors)


def _train_step(
    model: ToxicityModel,
    optimizer: Adam,
    windows: Windows,
    batch: np.ndarray,
    targets: np.ndarray,
    lr_scale: float,
    rng: np.random.Generator,
) -> None:
    """Run one training step. Embeddings use plain SGD so that rare words stay close to zero."""
    sequence, mask = windows.contents(batch)
    word_ids, inverse = np.unique(sequence, return_inverse=True)
    ngram_counts = windows.gram_offsets[word_ids + 1] - windows.gram_offsets[word_ids]
    ngrams = windows.grams[
        arrays.concat_ranges(windows.gram_offsets[word_ids], ngram_counts)
    ]
    inputs = model.embed(
        windows.words[word_ids], ngrams, arrays.lengths_to_offsets(ngram_counts)
    )[inverse]
    # Crop some windows around their highest-attribution word so the model also learns short texts.
    center = np.where(mask, inputs.sum(axis=2), -np.inf).argmax(axis=0)
    is_cropped = rng.random(len(batch)) < _SHRINKAGE_FRACTION
    radius = np.where(is_cropped, rng.integers(0, 5, len(batch)), WINDOW_WORDS)
    mask &= np.abs(np.arange(WINDOW_WORDS)[:, None] - center) <= radius
    # Drop out the word embeddings of some windows to simulate unseen words, leaving only n-grams.
    keep_mask = rng.random((len(batch), 1)) >= _FEATURE_DROPOUT_RATE
    inputs[:, :, :_EMBEDDING_DIM] *= keep_mask
    forward = gru.ForwardPass(model.network, inputs.transpose(0, 2, 1), mask)
    weight_grads, input_grads = forward.gradients(
        (sigmoid(forward.logits) - targets) / len(targets)
    )
    optimizer.step(weight_grads, _NETWORK_LEARNING_RATE * lr_scale)
    input_grads[:, :_EMBEDDING_DIM] *= keep_mask.T
    word_grads = [
        np.bincount(inverse.ravel(), grad.ravel())
        for grad in input_grads.transpose(1, 0, 2)
    ]
    scaled_grads = (
        np.stack(word_grads, axis=1) / np.sqrt(np.bincount(inverse.ravel()))[:, None]
    )
    updates = (-lr_scale * _EMBEDDING_LEARNING_RATE * scaled_grads).astype(np.float32)
    model.words.move(windows.words[word_ids], updates[:, :_EMBEDDING_DIM])
    model.grams.move(
        ngrams, np.repeat(updates[:, _EMBEDDING_DIM:], ngram_counts, axis=0)
    )
