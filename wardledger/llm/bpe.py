"""Byte-level BPE encoding and decoding of whole documents, map-only with no shuffle.

Token ids and offsets are stored as binary columns of little-endian unsigned 32-bit integers, the
layout that training data loaders memory-map.
"""

import functools
import heapq
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wardledger.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    to_binary,
)
from wardledger.llm.pretokenizer import Pretokenizer
from wardledger.llm.tasks import with_computed_columns
from wardledger.llm.texts import Texts, sanitize_utf8
from wardledger.llm.vocabulary import Vocabulary, read_vocabulary

TOKEN_ID_DTYPE = np.dtype("<u4")
CACHED_PIECES = 2**16
# Vectorized merging needs one pass per merge, so longer pieces use a heap instead.
_SHORT_PIECE_BYTES = 64


def encode(
    docs: DataFrame,
    vocabulary_path: str,
    round_trip: bool = False,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Tokenize `text`, adding `n_tokens`, `token_ids` and `token_offsets` (start byte per token).

    With `round_trip`, the ids are also decoded in the same task, into the binary column `decoded`.
    Returns one row per input row, including duplicates. Null text is treated as empty and has no
    tokens; long texts are never truncated. Special token strings are encoded as ordinary text. The
    `keep` columns (default: all) are passed through unless an added column has the same name.
    """
    broadcast_codec = docs.sparkSession.sparkContext.broadcast(
        load_codec(vocabulary_path)
    )

    def encode_batch(column: pa.Array):
        codec = broadcast_codec.value
        ids, offsets = codec.encode(column)
        columns = {
            "n_tokens": np.diff(offsets),
            "token_ids": to_binary(ids, offsets),
            "token_offsets": to_binary(codec.byte_offsets(ids, offsets), offsets),
        }
        if round_trip:
            columns["decoded"] = codec.decode(ids, offsets).to_arrow()
        return columns

    token_schema = "n_tokens long, token_ids binary, token_offsets binary"
    return with_computed_columns(
        docs, "text", encode_batch, token_schema + ", decoded binary" * round_trip, keep
    )


def decode(
    encoded_df: DataFrame, vocabulary_path: str, keep: Sequence[str] | None = None
) -> DataFrame:
    """Decode `token_ids` into the binary column `decoded`. Null gives empty; unknown ids raise."""
    broadcast_codec = encoded_df.sparkSession.sparkContext.broadcast(
        load_codec(vocabulary_path)
    )

    def decode_batch(column: pa.Array):
        return {
            "decoded": broadcast_codec.value.decode(
                *from_binary(column, TOKEN_ID_DTYPE)
            ).to_arrow()
        }

    return with_computed_columns(
        encoded_df, "token_ids", decode_batch, "decoded binary", keep
    )


@functools.lru_cache(maxsize=4)
def load_codec(vocabulary_path: str) -> "Codec":
    """Load a vocabulary file's codec. Its size scales with the file, so it is safe to broadcast."""
    return Codec(read_vocabulary(vocabulary_path))


class Codec:
    """Batch BPE encoder and decoder, with a bounded cache of already encoded pieces."""

    def __init__(self, vocabulary: Vocabulary):
        self.size = len(vocabulary.tokens)
        self._pretokenizer = Pretokenizer()
        self._spellings = Texts.of(pa.array(vocabulary.tokens, pa.binary()))
        ids = {token: token_id for token_id, token in enumerate(vocabulary.tokens)}
        self._byte_ids = np.array([ids[bytes([value])] for value in range(256)])
        self._whole = pa.array(
            vocabulary.tokens if vocabulary.whole_pieces else [], pa.binary()
        )
        left, right, rank, merged = vocabulary.merges.astype(np.int64).T
        self._pairs = pd.Index(left << 32 | right)
        self._no_merge = int(rank.max(initial=0)) + 1
        self._ranks = np.append(rank, self._no_merge)
        self._merged = np.zeros(self._no_merge, np.int64)
        self._merged[rank] = merged
        self._cache = (
            pa.array([], pa.binary()),
            pa.array([], pa.binary()),
            np.zeros(0, np.int64),
        )

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat token ids of all texts and the offsets that delimit each text."""
        texts = Texts.of(sanitize_utf8(column))
        piece_offsets = self._pretokenizer.split(texts)
        ids, offsets = from_binary(
            self._look_up(to_binary(texts.values, piece_offsets)), TOKEN_ID_DTYPE
        )
        return ids, offsets[np.searchsorted(piece_offsets, texts.offsets)]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> Texts:
        token_bytes = Texts.of(self._spellings.to_arrow().take(pa.array(ids)))
        return Texts(token_bytes.data, token_bytes.offsets[offsets])

    def byte_offsets(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each token's byte offset in its text, for mapping token spans back to bytes."""
        starts = lengths_to_offsets(self._spellings.lengths.take(ids))
        return (starts[:-1] - np.repeat(starts[offsets[:-1]], np.diff(offsets))).astype(
            TOKEN_ID_DTYPE
        )

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        """Return each piece's packed token ids, and cache the most frequently used pieces."""
        cached_pieces, cached_ids, cached_counts = self._cache
        dict_encoded = pa.concat_arrays([cached_pieces, pieces]).dictionary_encode()
        ids = pa.concat_arrays(
            [cached_ids, self._merge(dict_encoded.dictionary[len(cached_pieces) :])]
        )
        codes = dict_encoded.indices[len(cached_pieces) :]
        counts = np.bincount(codes.to_numpy(), minlength=len(ids))
        counts[: len(cached_pieces)] += cached_counts
        top_indices = np.sort(np.argsort(counts, kind="stable")[-CACHED_PIECES:])
        self._cache = (
            dict_encoded.dictionary.take(top_indices),
            ids.take(top_indices),
            counts[top_indices],
        )
        return ids.take(codes)

    def _merge(self, pieces: pa.Array) -> pa.Array:
        """Compute the packed token ids of uncached pieces."""
        token_ids = pc.index_in(pieces, self._whole).fill_null(-1).to_numpy()
        is_long = pc.binary_length(pieces).to_numpy() > _SHORT_PIECE_BYTES
        whole_indices = np.flatnonzero(token_ids >= 0)
        long_indices = np.flatnonzero((token_ids < 0) & is_long)
        parts = [
            (
                whole_indices,
                to_binary(
                    token_ids[whole_indices].astype(TOKEN_ID_DTYPE),
                    np.arange(len(whole_indices) + 1),
                ),
            ),
            (
                long_indices,
                pa.array(
                    map(self._merge_long, pieces.take(long_indices).to_pylist()),
                    pa.binary(),
                ),
            ),
            *self._merge_short(pieces, np.flatnonzero((token_ids < 0) & ~is_long)),
        ]
        piece_indices, packed_ids = zip(*parts)
        return pa.concat_arrays(packed_ids).take(
            np.argsort(np.concatenate(piece_indices), kind="stable")
        )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._ranks[self._pairs.get_indexer(left << 32 | right)]

    def _merge_short(self, pieces: pa.Array, pending: np.ndarray) -> Iterator[tuple]:
        """Merge every piece's lowest-rank pair in each vectorized pass; yield finished pieces."""
        values, offsets = from_binary(pieces.take(pending), np.uint8)
        # Terminate each piece with an out-of-vocabulary sentinel id, which never merges.
        ids = np.insert(self._byte_ids[values], offsets[1:], self.size)
        ranks = self._rank(ids, np.roll(ids, -1))
        lengths = np.diff(offsets) + 1
        while len(pending):
            starts = lengths_to_offsets(lengths)[:-1]
            best_pairs = np.minimum.reduceat(ranks << 32 | np.arange(len(ids)), starts)
            done = best_pairs >> 32 == self._no_merge
            final_ids = ids[concat_ranges(starts[done], lengths[done] - 1)].astype(
                TOKEN_ID_DTYPE
            )
            yield pending[done], to_binary(
                final_ids, lengths_to_offsets(lengths[done] - 1)
            )
            merge_pos = best_pairs[~done] & 0xFFFFFFFF
            ids[merge_pos] = self._merged[ranks[merge_pos]]
            ranks[merge_pos] = self._rank(ids[merge_pos], ids[merge_pos + 2])
            ranks[merge_pos - 1] = self._rank(ids[merge_pos - 1], ids[merge_pos])
            remaining = np.repeat(~done, lengths)
            remaining[merge_pos + 1] = False
            remaining = np.flatnonzero(remaining)
            ids, ranks = ids[remaining], ranks[remaining]
            pending = pending[~done]
            lengths = lengths[~done] - 1

    @functools.cached_property
    def _rank_by_pair(self) -> dict[int, int]:
        return dict(zip(self._pairs.tolist(), self._ranks.tolist()))

    def _merge_long(self, piece: bytes) -> bytes:
        """Merge one piece in O(n log n), using a heap of pairs over a linked list of tokens."""
        ids = [*self._byte_ids[np.frombuffer(piece, np.uint8)].tolist(), self.size]
        next_pos = [*range(1, len(ids)), 0]
        prev_pos = list(range(-1, len(piece)))

        def rank_at(pos: int) -> int | None:
            return self._rank_by_pair.get(ids[pos] << 32 | ids[next_pos[pos]])

        heap = [
            (rank, pos)
            for pos in range(len(piece))
            if (rank := rank_at(pos)) is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            if rank_at(pos) != rank:
                continue
            right_pos = next_pos[pos]
            ids[pos], ids[right_pos] = int(self._merged[rank]), self.size
            next_pos[pos] = next_pos[right_pos]
            prev_pos[next_pos[pos]] = pos
            for changed_pos in (prev_pos[pos], pos):
                if (rank := rank_at(changed_pos)) is not None:
                    heapq.heappush(heap, (rank, changed_pos))
        return np.array(
            [token_id for token_id in ids if token_id != self.size], TOKEN_ID_DTYPE
        ).tobytes()
