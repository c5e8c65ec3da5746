"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007), for one shard of text.

Only a sample of the suffixes is fully ranked: those whose position modulo PERIOD is in
DIFFERENCE_COVER. For any two positions, some offset below PERIOD moves both to sampled positions,
so suffixes that share their first PERIOD bytes are ordered by two sample ranks, however long their
common prefix is. All other suffixes are sorted one bucket at a time, so the full suffix array is
never held in memory.
"""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from wardledger.llm.arrays import run_start_mask, stable_argsort
from wardledger.llm.texts import sliding_uint64

# A minimum-size set of residues whose pairwise differences cover every residue modulo 64.
PERIOD = 64
DIFFERENCE_COVER = (1, 2, 3, 6, 15, 17, 35, 43, 60)

_IS_SAMPLED = np.isin(np.arange(2 * PERIOD) % PERIOD, DIFFERENCE_COVER)
_SAMPLED_WINDOWS = sliding_window_view(_IS_SAMPLED, PERIOD)[:PERIOD]
_STEPS_TO_SAMPLE = (_SAMPLED_WINDOWS[:, None] & _SAMPLED_WINDOWS[None, :]).argmax(
    axis=2
)
_COVER_INDEX = np.cumsum(_IS_SAMPLED[:PERIOD]) - 1


class SuffixSorter:
    """Sorts any subset of a text's suffixes using the ranks of its difference cover sample."""

    def __init__(self, data: bytes):
        self._octets = sliding_uint64(data, padding=PERIOD)
        period_starts = PERIOD * np.arange(len(data) // PERIOD + 2)
        sample = np.add.outer(period_starts, DIFFERENCE_COVER).ravel()
        # Ranks decrease past the end of the text, so a suffix sorts before those it is a prefix of.
        self._ranks = -sample
        self._rank_sample(sample[sample < len(data)])

    def buckets(self, positions: np.ndarray, bucket_size: int) -> Iterator[np.ndarray]:
        """Yield the given suffixes in sorted order, range-partitioned by sampled splitters."""
        keys = self._octets[positions].byteswap()
        stride = max(1, bucket_size // 64)
        splitters = np.unique(np.sort(keys[::stride])[:: bucket_size // stride])
        bucket_ids = np.searchsorted(splitters, keys).astype(np.int32)
        for bucket_id in range(len(splitters) + 1):
            ties = self._sort_to_period(positions[bucket_ids == bucket_id])
            while len(ties.slots):
                ties.split(self._compare(ties.members(), ties.pivots()))
            yield ties.order

    def _sort_to_period(self, positions: np.ndarray) -> "_Ties":
        ties = _Ties(positions)
        for depth in range(0, PERIOD, 8):
            ties.split(self._octets[ties.members() + depth].byteswap())
        return ties

    def _rank_sample(self, sample: np.ndarray) -> None:
        """Rank the sample by prefix doubling; steps are whole periods, so they stay within it."""
        ties = self._sort_to_period(sample)
        step = len(DIFFERENCE_COVER)
        self._ranks[_sample_index(ties.order)] = np.arange(len(sample))
        while len(ties.slots):
            slots = ties.slots
            sample_idx = _sample_index(ties.members())
            self._ranks[sample_idx] = ties.first_slots()
            next_idx = sample_idx + step
            in_bounds = next_idx < len(sample)
            ranks = np.where(
                in_bounds, self._ranks.take(next_idx, mode="clip"), -next_idx
            )
            ties.split((ranks + 2**31).astype(np.uint64) << 32)
            self._ranks[_sample_index(ties.order[slots])] = slots
            step *= 2

    def _compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return less/equal/greater sort keys for suffixes that share their first PERIOD bytes."""
        steps = _STEPS_TO_SAMPLE[left % PERIOD, right % PERIOD]
        rank_diff = (
            self._ranks[_sample_index(left + steps)]
            - self._ranks[_sample_index(right + steps)]
        )
        return (np.sign(rank_diff) + 1).astype(np.uint64) << 62


def find_repeated_prefixes(
    data: bytes, positions: np.ndarray, length: int, bucket_size: int = 2**15
) -> np.ndarray:
    """Return a mask over `data` of the `positions` that share a `length`-byte prefix with another.

    Such suffixes are adjacent in the suffix array, so only consecutive pairs are compared.
    """
    is_repeated = np.zeros(len(data), bool)
    windows = sliding_window_view(np.frombuffer(data, np.uint8), length)
    previous = positions[:0]
    for bucket in SuffixSorter(data).buckets(positions, bucket_size):
        previous = suffixes = np.concatenate([previous[-1:], bucket])
        last_bytes = windows[suffixes, -1]
        pairs = np.flatnonzero(last_bytes[:-1] == last_bytes[1:])
        pairs = pairs[
            (windows[suffixes[pairs]] == windows[suffixes[pairs + 1]]).all(axis=1)
        ]
        is_repeated[suffixes[pairs]] = is_repeated[suffixes[pairs + 1]] = True
    return is_repeated


def _sample_index(positions: np.ndarray) -> np.ndarray:
    """Map each sampled text position to its index in the sample."""
    return (
        positions // PERIOD * len(DIFFERENCE_COVER)
        + _COVER_INDEX[positions & PERIOD - 1]
    )


class _Ties:
    """Partially sorted suffixes. `slots` holds the indices in `order` of those still tied."""

    def __init__(self, positions: np.ndarray):
        self.order = positions.copy()
        self.slots = np.arange(len(positions))
        self._opens_tie = self.slots == 0

    def members(self) -> np.ndarray:
        return self.order[self.slots]

    def first_slots(self) -> np.ndarray:
        """Return the start index of each tied suffix's tie group."""
        return np.maximum.accumulate(self.slots * self._opens_tie)

    def pivots(self) -> np.ndarray:
        """Return the middle suffix of each tied suffix's tie group."""
        group_starts = np.flatnonzero(self._opens_tie)
        group_sizes = np.diff(group_starts, append=len(self.slots))
        return np.repeat(
            self.order[self.slots[group_starts] + group_sizes // 2], group_sizes
        )

    def split(self, keys: np.ndarray) -> None:
        """Sort and split each tie group by `keys`, then drop singleton groups from `slots`."""
        group_ids = np.cumsum(self._opens_tie)
        is_unsorted = np.zeros(len(group_ids) + 1, bool)
        is_unsorted[group_ids[1:][(keys[1:] < keys[:-1]) & ~self._opens_tie[1:]]] = True
        unsorted_idx = np.flatnonzero(is_unsorted[group_ids])
        sorted_idx = unsorted_idx[stable_argsort(keys[unsorted_idx])]
        if (
            len(unsorted_idx)
            and group_ids[unsorted_idx[0]] != group_ids[unsorted_idx[-1]]
        ):
            sorted_idx = sorted_idx[
                stable_argsort(group_ids[sorted_idx].view(np.uint64) << 32)
            ]
        self.order[self.slots[unsorted_idx]] = self.order[self.slots[sorted_idx]]
        keys[unsorted_idx] = keys[sorted_idx]
        is_group_start = self._opens_tie | run_start_mask(keys)
        tied_idx = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        self.slots, self._opens_tie = self.slots[tied_idx], is_group_start[tied_idx]
