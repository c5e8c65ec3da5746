"""Quality classifier: a two-layer MLP on pooled random-indexing vectors, with temperature scaling."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wardledger.llm import arrays, tasks, training
from wardledger.llm.random_indexing import (
    DIMENSIONS,
    hash_words_to_slots,
    train_word_vectors,
)
from wardledger.llm.training import Adam, Weights, sigmoid

SAMPLE_ROWS = 20_000
_NEIGHBOUR_GAPS = (1, 2)
_NUM_FEATURES = 2 * DIMENSIONS + 2 * len(_NEIGHBOUR_GAPS) + 3
_HIDDEN_UNITS = 32
_TRAINING_STEPS = 2000
_BATCH_SIZE = 128
# Every nth row of the sample is held out from training to fit the temperature.
_CALIBRATION_STRIDE = 5


@dataclass(frozen=True)
class QualityModel:
    """A fixed-size word vector table and the network that scores the pooled features."""

    vectors: np.ndarray
    weights: Weights
    temperature: float

    def score(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(
            _forward(self.weights, pool_word_vectors(self.vectors, texts))[1]
            / self.temperature
        )


def fit_quality(
    docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS
) -> QualityModel:
    """Train word vectors on all `doc_id, text` rows and the network on `doc_id, label` rows.

    At most `sample_rows` labelled documents are used, and only their pooled features are collected.
    With a single class, every score is close to that label; with no labels, close to 1.
    """
    vectors = train_word_vectors(docs)
    tasks.release_memory()
    broadcast_vectors = docs.sparkSession.sparkContext.broadcast(vectors)

    def compute_features(texts: pa.Array):
        return {
            "pooled": list(
                map(
                    np.ndarray.tobytes,
                    pool_word_vectors(broadcast_vectors.value, texts),
                )
            )
        }

    sample = training.join_texts(training.sample_labels(labels, sample_rows), docs)
    sample = tasks.with_computed_columns(
        sample, "text", compute_features, "pooled binary", ["doc_id", "label"]
    )
    sample = sample.toArrow().sort_by("doc_id")
    features = arrays.from_binary(sample["pooled"], np.float32)[0].reshape(
        -1, _NUM_FEATURES
    )
    return QualityModel(vectors, *fit_network(features, sample["label"].to_numpy()))


def score_quality(
    docs: DataFrame, model: QualityModel, keep: Sequence[str] | None = None
) -> DataFrame:
    """Add `score`, the calibrated probability of label 1, computed from the text alone.

    Returns one row per input row, and identical texts get identical scores. Null text is treated
    as empty, which pools to zeros; long texts are not truncated. The `keep` columns (all by
    default) are passed through, except for any existing `score`.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return tasks.with_computed_columns(
        docs,
        "text",
        lambda texts: {"score": broadcast_model.value.score(texts)},
        "score double",
        keep,
    )


def pool_word_vectors(vectors: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Return one feature row per text with the mean and standard deviation of its word vectors.

    Summary statistics follow: the autocovariance and repeat rate of nearby vectors, the norm of
    the mean, the log word count, and the log fraction of distinct slots.
    """
    slots, offsets = hash_words_to_slots(texts)
    features = np.zeros((len(texts), _NUM_FEATURES), np.float32)
    for row in np.flatnonzero(np.diff(offsets)):
        row_slots = slots[offsets[row] : offsets[row + 1]]
        word_vectors, weights = vectors.take(row_slots, axis=0), np.full(
            len(row_slots), 1 / len(row_slots), np.float32
        )
        mean = weights @ word_vectors
        word_vectors -= mean
        lag_stats = [
            np.vdot(word_vectors[lag:], word_vectors[:-lag]) / len(row_slots)
            for lag in _NEIGHBOUR_GAPS
        ]
        lag_stats += [
            np.count_nonzero(row_slots[lag:] == row_slots[:-lag]) / len(row_slots)
            for lag in _NEIGHBOUR_GAPS
        ]
        num_distinct = 1 + np.count_nonzero(
            np.diff(np.sort(row_slots.astype(np.uint32)))
        )
        summary_stats = [
            *lag_stats,
            np.sqrt(mean @ mean),
            np.log(len(row_slots)),
            np.log(num_distinct / len(row_slots)),
        ]
        features[row] = np.concatenate(
            [mean, np.sqrt(weights @ (word_vectors * word_vectors)), summary_stats]
        )
    return features


def fit_network(features: np.ndarray, labels: np.ndarray) -> tuple[Weights, float]:
    """Train the network and return its weights with a temperature fitted on held-out rows."""
    rng = np.random.default_rng(0)
    weights = {
        "hidden": rng.normal(
            0, 0.1 / _NUM_FEATURES**0.5, (_NUM_FEATURES, _HIDDEN_UNITS)
        ),
        "hidden_bias": np.zeros(_HIDDEN_UNITS),
        "output": np.zeros(_HIDDEN_UNITS),
        "output_bias": np.zeros(1),
    }
    if len(np.unique(labels)) < 2:
        weights["output_bias"] += 10 if labels.all() else -10
        return weights, 1.0

    calibration_mask = np.zeros(len(labels), bool)
    calibration_mask[np.argsort(labels, kind="stable")[2::_CALIBRATION_STRIDE]] = True
    mean = features.mean(axis=0)
    std = features.std(axis=0) + 1e-3
    inputs = (features[~calibration_mask] - mean) / std
    targets = labels[~calibration_mask]
    optimizer = Adam(weights, decay=0.1)
    for step in range(_TRAINING_STEPS):
        batch_indices = rng.integers(0, len(targets), _BATCH_SIZE)
        noisy_inputs = inputs[batch_indices] + rng.normal(
            0, len(targets) ** -0.15, (_BATCH_SIZE, _NUM_FEATURES)
        )
        optimizer.step(
            _compute_gradients(weights, noisy_inputs, targets[batch_indices]),
            0.01 * (1 - step / _TRAINING_STEPS),
        )

    # Fold the feature standardisation into the first layer.
    weights["hidden"] /= std[:, None]
    weights["hidden_bias"] -= mean @ weights["hidden"]
    return weights, fit_temperature(
        _forward(weights, features[calibration_mask])[1], labels[calibration_mask]
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises the log loss of the scaled logits (Guo et al., 2017).

    Platt's label smoothing keeps a small, perfectly classified sample from driving it to zero.
    """
    if len(np.unique(labels)) < 2:
        return 1.0
    positives = labels.sum()
    negatives = len(labels) - labels.sum()
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))

    def log_loss(temperature: float) -> float:
        return np.sum(
            np.logaddexp(0, logits / temperature) - targets * logits / temperature
        )

    return float(min(np.geomspace(1 / 8, 8, 241), key=log_loss))


def _forward(weights: Weights, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    # Unlike matmul, einsum rounds a row identically regardless of its position in the batch.
    hidden = (
        np.einsum("rf,fh->rh", inputs, weights["hidden"]) + weights["hidden_bias"]
    ).clip(0)
    return hidden, (hidden * weights["output"]).sum(axis=1) + weights["output_bias"]


def _compute_gradients(
    weights: Weights, inputs: np.ndarray, targets: np.ndarray
) -> Weights:
    hidden, logits = _forward(weights, inputs)
    error = (sigmoid(logits) - targets) / len(targets)
    hidden_error = np.outer(error, weights["output"]) * (hidden > 0)
    return {
        "hidden": inputs.T @ hidden_error,
        "hidden_bias": hidden_error.sum(axis=0),
        "output": error @ hidden,
        "output_bias": error.sum(keepdims=True),
    }
