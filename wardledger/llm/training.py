"""Shared classifier training utilities: holdout split, bounded sampling and the Adam optimizer."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Weights = dict[str, np.ndarray]


def is_held_out() -> Column:
    """Return a predicate matching the quarter of `doc_id`s reserved for evaluation."""
    bucket = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    return bucket.eqNullSafe(2)


def get_training_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return `doc_id, label` rows outside the holdout set, dropping null and conflicting labels."""
    train_df = labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
    train_df = train_df.filter(
        F.col("doc_id").isNotNull() & ~is_held_out() & F.col("label").isin(0, 1)
    )
    min_max_exprs = F.min("label").alias("label"), F.max("label").alias("most")
    return (
        train_df.groupBy("doc_id")
        .agg(*min_max_exprs)
        .filter("label = most")
        .drop("most")
    )


def sample_labels(labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` labels deterministically, ordered by a hash of `doc_id`."""
    return labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)


def join_texts(sampled_labels: DataFrame, docs: DataFrame) -> DataFrame:
    """Return one `doc_id, label, text` row per id. The labels must be small enough to broadcast."""
    texts_df = docs.select("doc_id", "text").filter(F.col("text").isNotNull())
    joined_df = texts_df.join(F.broadcast(sampled_labels), "doc_id")
    return joined_df.groupBy("doc_id", "label").agg(F.min("text").alias("text"))


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Adam:
    """Adam optimizer with decoupled weight decay (AdamW). Updates the weights in place."""

    def __init__(self, weights: Weights, decay: float = 0.0):
        self._weights = weights
        self._decay = decay
        self._steps = 0
        self._moments = {
            name: np.zeros((2, *w.shape), w.dtype) for name, w in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._steps += 1
        bias_correction = (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            exp_avg, exp_avg_sq = self._moments[name]
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.001 * (gradient**2 - exp_avg_sq)
            weights = self._weights[name]
            weights -= learning_rate * (
                bias_correction * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)
                + self._decay * weights
            )
