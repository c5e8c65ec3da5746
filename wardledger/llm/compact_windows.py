"""MinHash signatures for all passages of a text, using compact windows (Peng et al., 2023).

In the Cartesian tree of a text's shingle hashes, each node is the minimum of its interval. All
subranges of that interval that contain the node share one MinHash and form a compact window.
A text of n shingles has about 2n / width windows that are wide enough for a passage.
"""

import numpy as np

from wardledger.llm import arrays

_POSITION_MASK = np.uint64(2**32 - 1)
# The multiplier permutes positions modulo 2**32, and its modular inverse recovers them.
_POSITION_MULTIPLIER = 0x9E3779B1
_POSITION_MULTIPLIER_INVERSE = pow(_POSITION_MULTIPLIER, -1, 2**32)


def compact_windows(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (start, node, end) for the tree nodes spanning at least `width`, in text order.

    The trees of all texts are built together, one level per pass. Ties between hashes are broken
    by permuted position, which keeps the tree shallow for repetitive text.
    """
    permuted_positions = np.arange(len(hashes), dtype=np.uint32) * _POSITION_MULTIPLIER
    keys = np.append(hashes & ~_POSITION_MASK | permuted_positions, _POSITION_MASK)
    starts, ends = offsets[:-1], offsets[1:]
    levels = [np.empty((3, 0), np.int64)]
    while (is_wide := ends - starts >= width).any():
        starts, ends = starts[is_wide], ends[is_wide]
        min_keys = np.minimum.reduceat(keys[: ends[-1] + 1], _interleave(starts, ends))[
            ::2
        ]
        nodes = (min_keys * _POSITION_MULTIPLIER_INVERSE & _POSITION_MASK).view(
            np.int64
        )
        levels.append(np.stack([starts, nodes, ends]))
        starts = _interleave(starts, nodes + 1)
        ends = _interleave(nodes, ends)
    windows = np.concatenate(levels, axis=1)
    return tuple(windows[:, np.argsort(windows[1], kind="stable")])


def signature_runs(
    shingles: np.ndarray, offsets: np.ndarray, width: int, seeds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (signature, first, last) runs: passages starting at first..last share all MinHashes.

    A passage is `width` shingles long, and each seed defines one hash function. The runs are the
    intersections of the compact windows of all hash functions.
    """
    starts_by_seed, nodes_by_seed = [], []
    for seed in seeds:
        window_starts, nodes, _ = compact_windows(
            shingles * (seed | np.uint64(1)), offsets, width
        )
        starts_by_seed.append(np.maximum(window_starts, nodes - width + 1))
        nodes_by_seed.append(nodes)
    run_starts = np.sort(np.concatenate(starts_by_seed), kind="stable")
    run_starts = run_starts[arrays.run_start_mask(run_starts)]
    signatures = np.full(len(run_starts), seeds[0])
    for seed_starts, nodes in zip(starts_by_seed, nodes_by_seed):
        min_positions = nodes[np.searchsorted(seed_starts, run_starts, "right") - 1]
        signatures = arrays.mix64(signatures) + shingles[min_positions]
    text_ends = offsets[np.searchsorted(offsets, run_starts, "right")]
    next_starts = np.append(run_starts[1:], offsets[-1])[: len(run_starts)]
    return signatures, run_starts, np.minimum(next_starts - 1, text_ends - width)


def _interleave(even: np.ndarray, odd: np.ndarray) -> np.ndarray:
    return np.stack([even, odd], axis=1).ravel()
