"""Vectorized block-max WAND (Ding and Suel, 2011) for top-k retrieval over one shard.

Cursor-based traversal would cost one Python iteration per posting, so the algorithm's two pruning
tests are applied to all documents at once, against the same increasing threshold:

* The *pivot* test uses each posting list's maximum impact. The longest lists, whose maxima sum to
  less than the threshold, cannot produce a result on their own. These non-essential lists are
  never traversed.
* The *block-max* test adds the non-essential lists' block maxima to a document's score from the
  other lists. The non-essential lists are probed only if this upper bound reaches the threshold.

Documents are scored in descending order of upper bound, and each batch raises the threshold for
the next.
"""

import numpy as np

from wardledger.llm import arrays

BLOCK_DOCS = 16
# Lists covering more than this fraction of the shard are stored densely for lookup by document.
_LONG_LIST_SHARE = 1 / 16
# Memory limits for dense storage. Lists beyond them are treated as short and traversed in full.
_MAX_LONG_LIST_CELLS = 2**23
_MAX_LONG_LISTS = 4096
# Fraction of the threshold allowed for non-essential lists. Higher values weaken block-max pruning.
_NON_ESSENTIAL_FRACTION = 0.6
# Upper bounds are summed in float32, whose rounding error is well within this factor.
_SAFETY_FACTOR = 1 + 2**-10


class Shard:
    """Inverted index in which posting list `i` is `docs[offsets[i]:offsets[i + 1]]`, with `impacts`.

    Impacts are positive integers stored as float32, so float64 sums are exact in any order and
    identical documents get identical scores regardless of their location.
    """

    def __init__(
        self,
        ids: np.ndarray,
        offsets: np.ndarray,
        docs: np.ndarray,
        impacts: np.ndarray,
    ):
        self._ids = ids
        self._offsets = offsets
        self._docs = docs
        self._impacts = impacts
        self._lengths = np.diff(offsets)
        self._width = -(-len(ids) // BLOCK_DOCS) * BLOCK_DOCS
        long_lists = np.flatnonzero(self._lengths > max(1, len(ids) * _LONG_LIST_SHARE))
        capacity = min(_MAX_LONG_LIST_CELLS // self._width, _MAX_LONG_LISTS)
        long_lists = long_lists[np.argsort(-self._lengths[long_lists])][:capacity]
        self._row = np.full(len(self._lengths), -1)
        self._row[long_lists] = np.arange(len(long_lists))
        self._long = np.zeros((len(long_lists), self._width), np.float32)
        for row, start, end in zip(
            self._long, offsets[long_lists], offsets[long_lists + 1]
        ):
            row[docs[start:end]] = impacts[start:end]
        self._block_maxima = self._long[:, ::BLOCK_DOCS].copy()
        for position in range(1, BLOCK_DOCS):
            np.maximum(
                self._block_maxima,
                self._long[:, position::BLOCK_DOCS],
                out=self._block_maxima,
            )
        self._maxima = self._block_maxima.max(axis=1)
        self.evaluated = 0

    def top(self, list_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top `k` documents in these lists, breaking ties by id."""
        dense_rows = self._row[list_ids]
        short_lists, dense_rows = list_ids[dense_rows < 0], np.sort(
            dense_rows[dense_rows >= 0]
        )
        postings = arrays.concat_ranges(
            self._offsets[short_lists], self._lengths[short_lists]
        )
        partial_scores = np.bincount(
            self._docs.take(postings), self._impacts.take(postings), self._width
        )

        def score_docs(docs: np.ndarray) -> np.ndarray:
            self.evaluated += len(docs)
            dense_impacts = self._long.take(dense_rows[:, None] * self._width + docs)
            return partial_scores[docs] + dense_impacts.sum(axis=0, dtype=np.float64)

        # Initialize the threshold from the documents that score highest on the rare terms.
        threshold = _kth_largest(
            score_docs(_approx_top_indices(partial_scores, 2 * k)), k
        )
        pivot = np.searchsorted(
            np.cumsum(self._maxima[dense_rows]), threshold * _NON_ESSENTIAL_FRACTION
        )
        upper_bounds = np.repeat(
            self._block_maxima[dense_rows[:pivot]].sum(axis=0), BLOCK_DOCS
        )
        for row in dense_rows[pivot:].tolist():
            upper_bounds += self._long[row]
        upper_bounds = partial_scores + upper_bounds

        candidates = np.flatnonzero(upper_bounds >= threshold / _SAFETY_FACTOR)
        candidates = candidates[np.argsort(-upper_bounds[candidates])]
        scores = np.empty(0)
        while len(scores) < len(candidates):
            scores = np.append(
                scores, score_docs(candidates[len(scores) : 4 * (len(scores) + k)])
            )
            threshold = max(threshold, _kth_largest(scores, k))
            num_competitive = np.count_nonzero(
                upper_bounds[candidates] >= threshold / _SAFETY_FACTOR
            )
            candidates = candidates[: max(len(scores), num_competitive)]
        ids = self._ids[candidates[scores >= threshold]]
        scores = scores[scores >= threshold]
        top_k = np.lexsort((ids, -scores))[:k]
        return ids[top_k], scores[top_k]


def _approx_top_indices(values: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of up to `count` of the largest per-block maxima."""
    block_argmax = values.reshape(-1, BLOCK_DOCS).argmax(axis=1) + np.arange(
        0, len(values), BLOCK_DOCS
    )
    count = min(count, len(block_argmax))
    return block_argmax[np.argpartition(values[block_argmax], -count)[-count:]]


def _kth_largest(scores: np.ndarray, k: int) -> float:
    """Return the k-th largest score, floored at 1, the minimum score of a matching document."""
    return max(1.0, np.partition(scores, -k)[-k]) if len(scores) >= k else 1.0
