"""Group related regions into blocks so that a search can prune many near duplicates at once.

Regions containing the same frequent text share a block, and the block's first region to contain a
shingle represents all others in the index. Within a block, near duplicates are aligned, and the
most frequent shingle at each position forms their *template*. A mismatch with it is an *edit*.

An edit that occurs once in the duplicate and never in the query region only grows the union of the
two. The template is then at least as similar to the query as the duplicate is, so if the template
cannot match an uncut span, all such duplicates are pruned. The rest are checked individually.
"""

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.llm import arrays, tasks
from wardledger.llm.passage_partners import COUNT_DTYPE, may_repeat

# Each family is partitioned into splits of about this many regions, then chunked by byte size.
BLOCK_REGIONS = 2**12
_BLOCK_BYTES = 2**21
_MEMBER_SCHEMA = (
    "block long, region long, id long, digest long, excerpt binary, counts binary"
)
_VISITS_PER_SHARE = 2**9
# Most duplicates are resolved by a few early members, so check members in rounds of growing size.
_INITIAL_ROUND_SIZE = 16
_ROUND_SIZE_GROWTH = 4
_SHINGLES_PER_BATCH = 2**17


def assign_blocks(regions: DataFrame, counts: DataFrame) -> DataFrame:
    """Assign each region a `block`, keeping `counts` only for each shingle's first region in it."""
    regions_with_counts = regions.drop("start").join(counts.hint("merge"), "region")
    split_id = F.expr(f"most_earlier DIV {BLOCK_REGIONS}")
    partitioned = regions_with_counts.repartition(
        tasks.get_shuffle_partitions(regions.sparkSession), "family", split_id
    )
    return tasks.map_batches(
        partitioned.sortWithinPartitions("family", "region"),
        _split_into_blocks,
        _MEMBER_SCHEMA,
    )


def find_candidate_blocks(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Map `region, partner` pairs to distinct `region, block` rows using each partner's block."""
    partner_blocks = members.selectExpr("region AS partner", "block").hint("merge")
    return pairs.join(partner_blocks, "partner").select("region", "block").distinct()


def copartition_by_block(
    candidate_blocks: DataFrame, query_regions: DataFrame, members: DataFrame
) -> DataFrame:
    """Co-partition by `block, share`, with sorted members before query regions (`visiting`).

    To limit skew, a hot block's queries are salted by `share` and the block is replicated per salt.
    """
    salt_counts = F.ceil(F.count("*") / _VISITS_PER_SHARE).alias("shares")
    salt_counts = candidate_blocks.groupBy("block").agg(salt_counts).hint("merge")
    member_rows = members.drop("counts").join(salt_counts, "block")
    member_rows = member_rows.selectExpr(
        "*", "explode(sequence(0L, shares - 1)) AS share", "false AS visiting"
    )
    query_rows = candidate_blocks.join(salt_counts, "block").join(
        query_regions.hint("merge"), "region"
    )
    query_rows = query_rows.selectExpr(
        "*", "pmod(xxhash64(region), shares) AS share", "true AS visiting"
    )
    rows = member_rows.unionByName(query_rows, allowMissingColumns=True).drop("shares")
    rows = rows.repartition(
        tasks.get_shuffle_partitions(rows.sparkSession), "block", "share"
    )
    return rows.sortWithinPartitions("block", "share", "visiting", "region")


def _split_into_blocks(batches):
    for block in tasks.rechunk_batches(batches, "excerpt", _BLOCK_BYTES):
        block = block.sort_by("region")
        counts, offsets = arrays.from_binary(block["counts"], COUNT_DTYPE)
        order = arrays.stable_argsort(np.ascontiguousarray(counts["shingle"]))
        first_indices = np.sort(order[arrays.run_start_mask(counts["shingle"][order])])
        yield dict(zip(block.column_names, block.columns)) | {
            "block": np.full(len(block), block["region"][0].as_py()),
            "counts": arrays.to_binary(
                counts.take(first_indices), first_indices.searchsorted(offsets)
            ),
        }


class _InvertedIndex(NamedTuple):
    """Postings of (shingle, member), stored as parallel arrays sorted by shingle."""

    shingles: np.ndarray
    members: np.ndarray

    def holders(self, shingles: np.ndarray) -> np.ndarray:
        starts, ends = (
            self.shingles.searchsorted(shingles, side) for side in ("left", "right")
        )
        return self.members[arrays.concat_ranges(starts, ends - starts)]


class _Templates(NamedTuple):
    """Concatenated templates. They cannot prune `irregular` members, which repeat an edit."""

    shingles: np.ndarray
    offsets: np.ndarray
    of_member: np.ndarray
    edits: _InvertedIndex
    irregular: np.ndarray


class Block:
    """A shingle index over a block's members for finding sources. Members must be non-empty."""

    def __init__(
        self, shingles: np.ndarray, offsets: np.ndarray, width: int, similarity: float
    ):
        self._shingles = shingles
        self._offsets = offsets
        self._rules = (width, similarity)
        self._member = arrays.offsets_to_segment_ids(offsets)
        self._order = arrays.stable_argsort(shingles)
        postings = shingles[self._order], self._member[self._order]
        self._runs = arrays.run_offsets(*postings)
        self._index = _InvertedIndex(*(column[self._runs[:-1]] for column in postings))

    def shingles_of(self, member: int) -> np.ndarray:
        return self._shingles[self._offsets[member] : self._offsets[member + 1]]

    def holders(self, probes: np.ndarray) -> np.ndarray:
        """Return the sorted members that contain any of the probe shingles."""
        return np.flatnonzero(np.bincount(self._index.holders(probes)))

    def sources(
        self, query_shingles: np.ndarray, uncut: np.ndarray, members: np.ndarray
    ) -> Iterator[int]:
        """Yield, in order, the `members` that may match a query span containing an `uncut` word.

        The caller clears `uncut` in place as it finds matches, which prunes more later members.
        """
        may_match = functools.partial(self._possible, query_shingles, uncut)
        round_size = _INITIAL_ROUND_SIZE
        while len(members) and uncut.any():
            if len(members) > _INITIAL_ROUND_SIZE:
                templates = self._templates
                unprunable = templates.irregular.copy()
                unprunable[templates.edits.holders(query_shingles)] = True
                keep_mask = unprunable[members]
                template_ids, inverse = np.unique(
                    templates.of_member[members[~keep_mask]], return_inverse=True
                )
                keep_mask[~keep_mask] = may_match(
                    templates.shingles, templates.offsets, template_ids
                )[inverse]
                members = members[keep_mask]
            candidates = members[:round_size]
            members = members[round_size:]
            while len(
                candidates := candidates[
                    may_match(self._shingles, self._offsets, candidates)
                ]
            ):
                prev_uncut_count = uncut.sum()
                while len(candidates) and uncut.sum() == prev_uncut_count:
                    yield candidates[0]
                    candidates = candidates[1:]
            round_size *= _ROUND_SIZE_GROWTH

    def _possible(
        self, query_shingles, uncut, shingles, offsets, candidates: np.ndarray
    ) -> np.ndarray:
        """Evaluate `may_repeat` on the `candidates` segments of `shingles` in bounded batches."""
        if not (len(candidates) and uncut.any()):
            return np.zeros(len(candidates), bool)
        uncut = np.convolve(
            uncut, np.ones(len(uncut) - len(query_shingles) + 1, bool), "valid"
        )
        starts = offsets[candidates]
        may_match = np.empty(len(candidates), bool)
        lengths = offsets[candidates + 1] - starts
        for batch_slice in arrays.slice_by_weight(
            lengths + len(query_shingles), _SHINGLES_PER_BATCH
        ):
            batch_shingles = shingles[
                arrays.concat_ranges(starts[batch_slice], lengths[batch_slice])
            ]
            batch_offsets = arrays.lengths_to_offsets(lengths[batch_slice])
            may_match[batch_slice] = may_repeat(
                query_shingles, uncut, batch_shingles, batch_offsets, *self._rules
            )
        return may_match

    @functools.cached_property
    def _templates(self) -> _Templates:
        shingles = self._shingles
        offsets = self._offsets
        member_ids = self._member
        order = self._order
        term_freq = np.diff(self._runs)
        posting_counts = np.diff(arrays.run_offsets(self._index.shingles))
        doc_freq = np.empty(len(order), np.int64)
        is_repeated = np.empty(len(order), bool)
        doc_freq[order] = np.repeat(
            np.repeat(posting_counts, posting_counts), term_freq
        )
        is_repeated[order] = np.repeat(term_freq > 1, term_freq)

        # Align members on their most frequent shingle, excluding boilerplate that unrelated ones share.
        freq_order = order[np.argsort(doc_freq[order], kind="stable")]
        ranked = freq_order[np.argsort(member_ids[freq_order], kind="stable")]
        median_freq = doc_freq[ranked[(offsets[:-1] + offsets[1:]) // 2]]
        num_eligible = np.add.reduceat(
            doc_freq <= 2 * median_freq[member_ids], offsets[:-1]
        )
        anchor_indices = ranked[offsets[:-1] + num_eligible - 1]
        anchor_shingles, template_ids = np.unique(
            shingles[anchor_indices], return_inverse=True
        )

        prefix_lengths, suffix_lengths = np.zeros((2, len(anchor_shingles)), np.int64)
        np.maximum.at(prefix_lengths, template_ids, anchor_indices - offsets[:-1])
        np.maximum.at(suffix_lengths, template_ids, offsets[1:] - anchor_indices)
        template_offsets = arrays.lengths_to_offsets(prefix_lengths + suffix_lengths)
        positions = (
            np.arange(len(order))
            + ((template_offsets[:-1] + prefix_lengths)[template_ids] - anchor_indices)[
                member_ids
            ]
        )
        template_shingles = np.empty(template_offsets[-1], np.uint64)
        template_shingles[positions[freq_order]] = shingles[freq_order]

        is_edit = template_shingles[positions] != shingles
        edit_indices = order[is_edit[order]]
        irregular = np.logical_or.reduceat(is_edit & is_repeated, offsets[:-1])
        edit_index = _InvertedIndex(shingles[edit_indices], member_ids[edit_indices])
        return _Templates(
            template_shingles, template_offsets, template_ids, edit_index, irregular
        )
