"""Train word vectors on a full corpus by random indexing (Kanerva, Kristoferson and Holst, 2000).

Every word has a fixed sparse index vector with one +1 and one -1. A word's context vector is the
sum of its neighbours' index vectors over all occurrences; left and right neighbours use different
index vectors. Words are hashed to a fixed number of slots, so the table size is independent of
the corpus and the table can be broadcast.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from wardledger.llm import arrays, tasks
from wardledger.llm.texts import PUNCTUATION_APART, Texts

SLOT_BITS = 16
DIMENSIONS = 32
# Partial sums are shuffled as table stripes and merged in a two-stage reduce with this fan-out.
_NUM_STRIPES = 16
_NUM_REDUCE_LANES = 8
_PARTIAL_SUMS_SCHEMA = "strip int, lane int, sums binary"


def hash_words_to_slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return word slots and per-text offsets. Case-sensitive; punctuation counts as a word."""
    words = Texts.of(texts).words(PUNCTUATION_APART, fold_case=False)
    return (words.hashes >> 64 - SLOT_BITS).view(np.int64), words.offsets


def train_word_vectors(docs: DataFrame) -> np.ndarray:
    """Return one vector per slot: the normalised context vector followed by the log frequency."""
    partial_sums = tasks.map_batches(
        docs.select("text"), _sum_context_vectors, _PARTIAL_SUMS_SCHEMA
    )
    for partition_keys in (["strip", "lane"], ["strip"]):
        partial_sums = tasks.map_batches(
            partial_sums.repartition(*partition_keys),
            _merge_stripes,
            _PARTIAL_SUMS_SCHEMA,
        )
    table = np.zeros((_NUM_STRIPES, DIMENSIONS * 2**SLOT_BITS // _NUM_STRIPES))
    for row in partial_sums.collect():
        table[row.strip] += np.frombuffer(row.sums, np.int64)
    table = table.reshape(-1, DIMENSIONS)
    context, counts = table[:, :-1], table[:, -1:]
    # Subtract the mean context, since frequent neighbours common to all words are uninformative.
    context -= counts * context.sum(axis=0) / max(counts.sum(), 1)
    context /= np.maximum(np.linalg.norm(context, axis=1, keepdims=True), 1)
    counts[:] = np.log1p(counts) / np.log(2 + counts.max())
    return table.astype(np.float32)


def _sum_context_vectors(batches: Iterator[pa.RecordBatch]):
    """Compute one task's partial sums, using integers so the result is independent of merge order."""
    index_dims = np.random.default_rng(0).integers(
        0, DIMENSIONS - 1, (2, 2, 2**SLOT_BITS), np.uint8
    )
    table = np.zeros(DIMENSIONS * 2**SLOT_BITS, np.int64)
    for batch in tasks.rechunk_batches(batches, budget=2**19):
        slots, offsets = hash_words_to_slots(batch["text"])
        np.add.at(table, slots * DIMENSIONS + (DIMENSIONS - 1), 1)
        right_indices = np.flatnonzero(
            ~arrays.run_start_mask(arrays.offsets_to_segment_ids(offsets))
        )
        bigrams = slots[right_indices - 1], slots[right_indices]
        for (positive_dims, negative_dims), word_slots, neighbour_slots in zip(
            index_dims, bigrams, bigrams[::-1]
        ):
            np.add.at(
                table, word_slots * DIMENSIONS + positive_dims[neighbour_slots], 1
            )
            np.add.at(
                table, word_slots * DIMENSIONS + negative_dims[neighbour_slots], -1
            )
    yield _serialize_stripes(
        {
            stripe_id: sums
            for stripe_id, sums in enumerate(table.reshape(_NUM_STRIPES, -1))
            if sums.any()
        }
    )


def _merge_stripes(batches: Iterator[pa.RecordBatch]):
    totals = {}
    for batch in batches:
        sums = arrays.from_binary(batch["sums"], np.int64)[0].reshape(len(batch), -1)
        for stripe_id, values in zip(batch["strip"].to_pylist(), sums):
            totals[stripe_id] = totals.get(stripe_id, 0) + values
    yield _serialize_stripes(totals)


def _serialize_stripes(totals: dict[int, np.ndarray]):
    return {
        "strip": list(totals),
        "lane": [TaskContext.get().partitionId() % _NUM_REDUCE_LANES] * len(totals),
        "sums": [sums.tobytes() for sums in totals.values()],
    }
