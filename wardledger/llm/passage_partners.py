"""Use prefix filtering to find all earlier regions that may contain a near duplicate of a passage.

A repeated span starts and ends on shingles found in its source, as are most of those in between. A
region therefore selects its rarest shingles as *probes* until the rest cannot form such a span
alone. Every source then contains a probe, and all regions with a probe are candidates (partners).
Boilerplate too short to be a passage generates no pairs, because the surrounding text is probed.
"""

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wardledger.llm import arrays, tasks
from wardledger.llm.texts import Texts

_POSTING_DTYPE = np.dtype([("shingle", "<u8"), ("region", "<i8")])
COUNT_DTYPE = np.dtype([("shingle", "<u8"), ("earlier", "<i8")])
_REGION_COUNT_DTYPE = np.dtype(
    [("count", COUNT_DTYPE), ("region", "<i8"), ("crowd", "<i8")]
)
# Prevents rounding errors from pruning a span that is exactly at the threshold.
_TOLERANCE = 1e-3


def count_earlier_postings(
    regions: DataFrame, shingle_words: int, buckets: int
) -> DataFrame:
    """Return per-`region` `counts` of earlier regions containing each shared shingle of `excerpt`.

    Regions are numbered in document order. A region's shingles span many buckets, so the counts
    are also shuffled back as packed arrays rather than as one row per region and bucket.

    `most_earlier` is the maximum count. Regions belong to the same `family` if their most frequent
    shingles first occur in the same region.
    """

    def emit_postings(batches):
        for batch in tasks.rechunk_batches(batches, "excerpt", 2**20):
            shingles, offsets = (
                Texts.of(batch["excerpt"]).words().shingles(shingle_words)
            )
            order = arrays.stable_argsort(shingles)
            postings = np.empty(len(order), _POSTING_DTYPE)
            postings["shingle"] = shingles[order]
            postings["region"] = batch["region"].to_numpy()[
                arrays.offsets_to_segment_ids(offsets)[order]
            ]
            postings = postings[
                arrays.run_start_mask(postings["shingle"], postings["region"])
            ]
            yield tasks.pack_buckets(
                arrays.assign_buckets(postings["shingle"], buckets), held=postings
            )

    postings_df = tasks.map_batches(
        regions.select("region", "excerpt"), emit_postings, "bucket int, held binary"
    )
    count_postings = functools.partial(_count_bucket_postings, buckets)
    counts_df = tasks.map_buckets(
        postings_df, count_postings, "bucket int, counts binary"
    )
    schema = "region long, counts binary, most_earlier long, family long"
    return tasks.map_buckets(counts_df, _group_counts_by_region, schema)


def choose_probes(
    regions: DataFrame,
    counts: DataFrame,
    shingle_words: int,
    width: int,
    similarity: float,
) -> DataFrame:
    """Return one `region, shingle` row per probe, with the count of `earlier` regions containing it.

    Each `excerpt` begins at byte `start` of its document; `found` lists the spans already cut.
    """
    partitioned = regions.repartition(
        tasks.get_shuffle_partitions(regions.sparkSession), "region"
    )
    emit_probes = functools.partial(_emit_probes, shingle_words, width, similarity)
    regions_with_counts = partitioned.join(counts.hint("merge"), "region")
    return tasks.map_batches(
        regions_with_counts, emit_probes, "region long, shingle long, earlier long"
    )


def pair_with_earliest_postings(
    probes: DataFrame, counts: DataFrame, max_postings: int
) -> DataFrame:
    """Return `region, partner` pairs for the first `max_postings` regions containing each probe."""

    def emit_earliest_postings(batches):
        for batch in batches:
            shingle_counts, offsets = arrays.from_binary(batch["counts"], COUNT_DTYPE)
            within_limit = shingle_counts["earlier"] < max_postings
            yield {
                "shingle": shingle_counts["shingle"][within_limit].view(np.int64),
                "partner": np.repeat(batch["region"].to_numpy(), np.diff(offsets))[
                    within_limit
                ],
            }

    postings_df = tasks.map_batches(
        counts, emit_earliest_postings, "shingle long, partner long"
    )
    pairs = postings_df.join(probes, "shingle").filter("partner < region")
    return pairs.select("region", "partner").distinct()


def may_repeat(
    query_shingles: np.ndarray,
    uncut: np.ndarray,
    partner_shingles: np.ndarray,
    partner_offsets: np.ndarray,
    width: int,
    similarity: float,
) -> np.ndarray:
    """Return a mask of the partners that may match a query span containing an `uncut` shingle.

    A shingle entirely absent from the other side is penalized at only one of its positions, and
    all others count as shared. The filter therefore has no false negatives.
    """
    unique_shingles, first_indices, inverse = np.unique(
        query_shingles, return_index=True, return_inverse=True
    )
    order = arrays.stable_argsort(partner_shingles)
    shingles, partner_ids = (
        partner_shingles[order],
        arrays.offsets_to_segment_ids(partner_offsets)[order],
    )
    runs = arrays.run_offsets(shingles, partner_ids)
    first_positions = order[runs[:-1]]
    last_positions = order[runs[1:] - 1]
    shingles, partner_ids = shingles[runs[:-1]], partner_ids[runs[:-1]]
    unique_indices = unique_shingles[:-1].searchsorted(shingles)
    is_shared = unique_shingles[unique_indices] == shingles
    partner_cost = np.zeros(len(partner_shingles))
    partner_cost[first_positions[~is_shared]] = 1
    partner_cost = similarity * partner_cost.cumsum()

    def get_cumulative_cost(positions: np.ndarray, fill_value: float) -> np.ndarray:
        costs = np.full((len(unique_shingles), len(partner_offsets) - 1), fill_value)
        costs[unique_indices[is_shared], partner_ids[is_shared]] = partner_cost[
            positions[is_shared]
        ]
        return costs[inverse]

    min_cost = get_cumulative_cost(first_positions, np.inf)
    max_cost = get_cumulative_cost(last_positions, -np.inf)
    miss_penalty = np.zeros((len(query_shingles), 1))
    miss_penalty[first_indices] = -similarity
    score = np.where(min_cost < np.inf, 1 - similarity, miss_penalty).cumsum(axis=0)
    thresholds = np.minimum.accumulate(score - max_cost) - (1 - similarity + _TOLERANCE)
    ends = np.arange(len(query_shingles))
    last_start = np.minimum(
        ends - width + 1, np.maximum.accumulate(np.where(uncut, ends, -1))
    )
    ends = ends[last_start >= 0]
    return (score[ends] - min_cost[ends] >= thresholds[last_start[ends]]).any(axis=0)


def _count_bucket_postings(buckets: int, packed_postings: pa.Table):
    postings = arrays.from_binary(packed_postings["held"], _POSTING_DTYPE)[0]
    postings = postings.take(np.argsort(postings["region"], kind="stable"))
    order = arrays.stable_argsort(np.ascontiguousarray(postings["shingle"]))
    counts = np.empty(len(postings), _REGION_COUNT_DTYPE)
    counts["region"], counts["count"]["shingle"] = (
        postings["region"],
        postings["shingle"],
    )
    runs = arrays.run_offsets(postings["shingle"][order])
    doc_freq = np.diff(runs)
    first_regions = postings["region"][order[runs[:-1]]]
    counts["count"]["earlier"][order] = arrays.concat_ranges(0, doc_freq)
    # Pack the frequency above a hash of the first region, so that the maximum selects the family.
    family = (arrays.mix64(first_regions.view(np.uint64)) >> 32).view(np.int64)
    counts["crowd"][order] = np.repeat(doc_freq << 32 | family, doc_freq)
    is_shared = np.empty(len(postings), bool)
    is_shared[order] = np.repeat(doc_freq > 1, doc_freq)
    counts = counts.compress(is_shared)
    region_hashes = arrays.mix64(counts["region"].astype(np.uint64))
    yield tasks.pack_buckets(
        arrays.assign_buckets(region_hashes, buckets), counts=counts
    )


def _group_counts_by_region(packed_counts: pa.Table):
    counts = arrays.from_binary(packed_counts["counts"], _REGION_COUNT_DTYPE)[0]
    counts = counts.take(np.argsort(counts["region"], kind="stable"))
    offsets = arrays.run_offsets(counts["region"])
    yield {
        "region": counts["region"][offsets[:-1]],
        "counts": arrays.to_binary(counts["count"], offsets),
        "most_earlier": np.maximum.reduceat(counts["count"]["earlier"], offsets[:-1]),
        "family": np.maximum.reduceat(counts["crowd"], offsets[:-1]) % 2**32,
    }


def _emit_probes(shingle_words: int, width: int, similarity: float, batches):
    for batch in tasks.rechunk_batches(batches, "excerpt", 2**20):
        texts = Texts.of(batch["excerpt"])
        words = texts.words()
        shingles, offsets = words.shingles(shingle_words)
        (counts, count_offsets), probes = (
            arrays.from_binary(batch["counts"], COUNT_DTYPE),
            [],
        )
        for i, row in enumerate(batch.select(["start", "found"]).to_pylist()):
            doc_offset = texts.offsets[i] - row["start"]
            word_starts = (
                words.starts[words.offsets[i] : words.offsets[i + 1]] - doc_offset
            )
            uncut = np.ones(len(word_starts), bool)
            for span in row["found"] or []:
                uncut[
                    slice(*word_starts.searchsorted((span["start"], span["end"])))
                ] = False
            uncut = np.convolve(uncut, np.ones(shingle_words, bool), "valid")
            row_shingles = shingles[offsets[i] : offsets[i + 1]]
            row_counts = counts[count_offsets[i] : count_offsets[i + 1]]
            probes.append(
                count_offsets[i]
                + _select_rarest_shingles(
                    row_shingles, row_counts, uncut, width, similarity
                )
            )
        probe_indices = np.concatenate(probes)
        yield {
            "region": np.repeat(batch["region"].to_numpy(), list(map(len, probes))),
            "shingle": counts["shingle"][probe_indices].view(np.int64),
            "earlier": counts["earlier"][probe_indices],
        }


def _select_rarest_shingles(
    shingles: np.ndarray,
    counts: np.ndarray,
    uncut: np.ndarray,
    width: int,
    similarity: float,
) -> np.ndarray:
    """Return the `counts` indices of rare shingles that hit every source of a span with uncut words."""
    if not (uncut.any() and counts["earlier"].any()):
        return np.empty(0, np.int64)
    unique_shingles, first_indices, inverse = np.unique(
        shingles, return_index=True, return_inverse=True
    )
    earlier_counts = np.zeros(len(unique_shingles), np.int64)
    unique_indices = unique_shingles.searchsorted(counts["shingle"])
    earlier_counts[unique_indices] = counts["earlier"]
    # Penalize only a missing shingle's first occurrence, so set similarity is never underestimated.
    miss_penalty = np.zeros(len(shingles))
    miss_penalty[first_indices] = -similarity
    unprobed = earlier_counts > 0
    uncut_prefix_sum = arrays.lengths_to_offsets(uncut)
    while len(starts := np.flatnonzero(unprobed[inverse])):
        score = np.append(
            0, np.where(unprobed[inverse], 1 - similarity, miss_penalty).cumsum()
        )
        ends = (
            starts[
                arrays.last_index_at_least(
                    score[starts + 1], score[starts] - _TOLERANCE
                )
            ]
            + 1
        )
        may_match = (ends - starts >= width) & (
            uncut_prefix_sum[ends] > uncut_prefix_sum[starts]
        )
        if not may_match.any():
            break
        candidates = np.unique(
            inverse[starts[np.maximum.accumulate(ends * may_match) > starts]]
        )
        rarest = candidates[
            np.argsort(earlier_counts[candidates], kind="stable")[
                : 1 + len(candidates) // 24
            ]
        ]
        unprobed[rarest[earlier_counts[rarest] <= 2 * earlier_counts[rarest[0]]]] = (
            False
        )
    return np.flatnonzero(((earlier_counts > 0) & ~unprobed)[unique_indices])
