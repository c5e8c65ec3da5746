"""Exact Jaccard self-join on word shingles, using a token-group matrix (Li et al., 2021).

Similar sets are partitioned into groups of bounded size, and each group stores the union of its
tokens as its row of the matrix. A query's overlap with that union is an upper bound on its overlap
with any member, so a group's members are compared only with queries whose bound meets the
threshold. The matrix's probe token columns select the candidate rows to compute bounds for.

With millions of near-duplicates, all their groups would still be candidates for each other, so the
join runs in two passes. The first pairs each group with only one central group per probe token,
which connects such a cluster at linear cost. The second compares all candidate groups that are not
already connected.
"""

import functools
from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.llm import arrays, tasks
from wardledger.llm.components import EDGE_SCHEMA, spanning_edges, merge_components
from wardledger.llm.shingle_sets import build_reduced_sets
from wardledger.operators.joins import lookup_join

GROUP_TOKENS = 2**15
# Fixed overhead per member, in tokens, so that the token budget also caps a group's member count.
_MEMBER_TOKENS = 64
_SET_KEY = ["digest", "size", "family"]


def jaccard_components(
    docs: DataFrame,
    similarity: float = 0.8,
    shingle_words: int = 5,
    group_tokens: int = GROUP_TOKENS,
) -> DataFrame:
    """Return `doc_id, n_shingles, component_id, component_size` for every `doc_id, text` row.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A text's set is its distinct
    shingles, or its whole word sequence if that is shorter than one shingle. Two rows are linked
    when the Jaccard similarity of their sets is at least `similarity`. No link is missed, barring
    collisions of the 64-bit shingle hashes. `component_id` is the smallest `doc_id` in the
    connected component.

    A null or blank text has an empty set and matches nothing, and long texts are not truncated.
    Returns one row per input row. Rows are matched on text alone, even if `doc_id` is null or
    duplicated, and other columns are ignored. `group_tokens` bounds per-task memory and does not
    affect the result.
    """
    if not 0 < similarity <= 1:
        raise ValueError("The similarity must be above 0 and at most 1")
    threshold = Fraction(similarity).limit_denominator(10**6)
    doc_sets = tasks.save_scratch(
        build_reduced_sets(docs, shingle_words, threshold), "shingle-sets"
    )
    candidates = doc_sets.filter("probes > 0")
    sets = candidates.groupBy(*_SET_KEY).agg(
        F.min("node").alias("component"),
        F.min("doc_id").alias("first_id"),
        F.count("*").alias("copies"),
        *(F.first(name).alias(name) for name in ("tokens", "weights", "probes")),
    )
    for find_pairs in (_find_central_pairs, _find_remaining_pairs):
        sets = tasks.save_scratch(sets, "distinct-sets")
        groups = tasks.save_scratch(_build_groups(sets, group_tokens), "token-groups")
        sets = merge_components(
            sets, _find_component_edges(groups, find_pairs(groups), threshold)
        )

    components = sets.groupBy("component").agg(
        F.min("first_id").alias("component_id"), F.sum("copies").alias("component_size")
    )
    components = lookup_join(
        sets.select(*_SET_KEY, "component"), components, ["component"]
    )
    labeled_docs = lookup_join(candidates, components, _SET_KEY).selectExpr(
        "doc_id", "size AS n_shingles", "component_id", "component_size"
    )
    return labeled_docs.union(
        doc_sets.filter("probes = 0").selectExpr("doc_id", "size", "doc_id", "1L")
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: float = 0.8,
    shingle_words: int = 5,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return the `keep` columns (all by default) of each component's lowest-`doc_id` document.

    Rows that share a `doc_id` are deduplicated, keeping the one with the longest text. Rows with a
    null `doc_id` cannot represent a component and are dropped.
    """
    representatives = jaccard_components(docs, similarity, shingle_words).filter(
        "doc_id = component_id"
    )
    row = F.struct(*map(tasks.named, tasks.get_passthrough_columns(docs, keep, [])))
    sort_key = F.struct(F.octet_length("text"), F.xxhash64(F.to_json(row)))
    unique_docs = docs.groupBy("doc_id").agg(F.max_by(row, sort_key).alias("row"))
    return unique_docs.join(
        representatives.select("doc_id").distinct(), "doc_id", "semi"
    ).select("row.*")


def _build_groups(sets: DataFrame, group_tokens: int) -> DataFrame:
    """Build the matrix rows: each `group` with its `members`, token `union` and `probes`.

    Each family is hash-partitioned into as many groups as its size requires, and a large component
    becomes its own family. `side` is the component if all members share one, otherwise the group.
    """
    total_tokens = F.sum(F.size("tokens") + _MEMBER_TOKENS)
    large_components = (
        sets.groupBy("component")
        .agg((total_tokens > group_tokens).alias("large"))
        .filter("large")
    )
    family = F.when(F.col("large"), F.col("component")).otherwise(F.col("family"))
    sets = lookup_join(sets, large_components, ["component"]).withColumn(
        "family", family
    )
    group_counts = sets.groupBy("family").agg(
        F.ceil(total_tokens / group_tokens).alias("parts")
    )
    sets = lookup_join(sets, group_counts.filter("parts > 1"), ["family"])
    group_key = F.expr("xxhash64(family, pmod(digest, coalesce(parts, 1))) AS group")
    groups = sets.groupBy(group_key).agg(
        F.expr("collect_list(struct(component, size, tokens, weights)) AS members"),
        F.expr(
            "array_distinct(flatten(collect_list(slice(tokens, 1, probes)))) AS probes"
        ),
        F.expr("min(component) != max(component) AS mixed"),
        F.expr(
            "max(aggregate(weights, 0L, (sum, weight) -> sum + weight) / size) AS centrality"
        ),
    )
    return groups.withColumns(
        {
            "union": F.expr("sort_array(array_distinct(flatten(members.tokens)))"),
            "side": F.expr("if(mixed, group, members[0].component)"),
        }
    )


def _explode_probes(groups: DataFrame) -> DataFrame:
    return groups.select(
        "group", "side", "centrality", F.explode("probes").alias("token")
    )


def _find_central_pairs(groups: DataFrame) -> DataFrame:
    """Pair each group with the highest-centrality group for each of its probe tokens.

    A group's centrality is the largest fraction of shared shingles among its members.
    """
    probes = _explode_probes(groups)
    central_group = F.max_by("group", F.struct("centrality", "group")).alias("target")
    pairs = lookup_join(probes, probes.groupBy("token").agg(central_group), ["token"])
    return pairs.filter("group != target").select("group", "target")


def _find_remaining_pairs(groups: DataFrame) -> DataFrame:
    """Return group pairs, in one direction, that share a probe and are not known to be connected.

    Joining via `side` avoids pairing the groups of one large component, even in intermediate results.
    """
    probes = _explode_probes(groups)
    targets = probes.selectExpr("token", "side AS other", "group AS target")
    candidates = lookup_join(
        probes, targets.select("token", "other").distinct(), ["token"], "inner"
    )
    pairs = lookup_join(
        candidates.filter("side < other"), targets, ["token", "other"], "inner"
    )
    return pairs.select("group", "target")


def _find_component_edges(
    groups: DataFrame, pairs: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return edges between components for the matches within groups and across the given pairs."""
    pairs = pairs.distinct().union(groups.filter("mixed").select("group", "group"))
    targets = groups.withColumnRenamed("group", "target")
    candidates = lookup_join(pairs, targets.select("target", "union"), ["target"])
    candidates = lookup_join(candidates, groups.select("group", "members"), ["group"])
    members_type = groups.schema["members"].dataType.simpleString()
    qualifying = tasks.map_batches(
        candidates,
        functools.partial(_filter_by_overlap_bound, threshold),
        f"target long, queries {members_type}",
    )
    to_verify = lookup_join(
        qualifying, targets.select("target", "union", "members"), ["target"]
    )
    return tasks.map_batches(
        to_verify, functools.partial(_verify_group_matches, threshold), EDGE_SCHEMA
    )


class _MemberSets:
    """A flattened view of a column of member lists. The sets of row `i` start at `offsets[i]`."""

    def __init__(self, column: pa.Array):
        self.sets, self.offsets = arrays.from_lists(column)
        self._component = self.sets.field("component").to_numpy()
        self._size = self.sets.field("size").to_numpy()
        tokens, self._bounds = arrays.from_lists(self.sets.field("tokens"))
        self._tokens = tokens.to_numpy()
        self._weights = self.sets.field("weights").flatten().to_numpy()

    def described(self, row: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the component and size of each set in a row."""
        set_slice = slice(*self.offsets[row : row + 2])
        return self._component[set_slice], self._size[set_slice]

    def entries(
        self, row: int, union: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (set index, index in `union`, weight) for each of a row's tokens found in `union`."""
        bounds = self._bounds[self.offsets[row] : self.offsets[row + 1] + 1]
        token_slice = slice(bounds[0], bounds[-1])
        union_idx = np.searchsorted(union, self._tokens[token_slice])
        in_union = union.take(union_idx, mode="clip") == self._tokens[token_slice]
        return (
            arrays.offsets_to_segment_ids(bounds)[in_union],
            union_idx[in_union],
            self._weights[token_slice][in_union],
        )


def _filter_by_overlap_bound(threshold: Fraction, batches: Iterator[pa.RecordBatch]):
    """Yield as queries the members whose overlap with the target's union meets the threshold."""
    for batch in batches:
        members = _MemberSets(batch["members"])
        qualifies = []
        for row, union in enumerate(batch["union"].to_numpy(False)):
            sizes = members.described(row)[1]
            member_idx, _, weights = members.entries(row, union)
            overlap_bound = np.bincount(member_idx, weights, len(sizes))
            qualifies.append(
                overlap_bound * threshold.denominator >= sizes * threshold.numerator
            )
        qualifies = np.concatenate(qualifies)
        offsets = arrays.lengths_to_offsets(qualifies)[members.offsets]
        queries = arrays.to_lists(members.sets.filter(qualifies), offsets)
        has_queries = np.diff(offsets) > 0
        yield {
            "target": batch["target"].filter(has_queries),
            "queries": queries.filter(has_queries),
        }


def _verify_group_matches(threshold: Fraction, batches: Iterator[pa.RecordBatch]):
    """Yield edges for matches, intersecting queries with all group members in one matrix product."""
    for batch in batches:
        queries = _MemberSets(batch["queries"])
        members = _MemberSets(batch["members"])
        edges = []
        for row, union in enumerate(batch["union"].to_numpy(False)):
            (left, left_size), (right, right_size) = queries.described(
                row
            ), members.described(row)
            query_matrix = np.zeros((len(left), len(union)))
            member_matrix = np.zeros((len(right), len(union)))
            query_idx, union_idx, weights = queries.entries(row, union)
            query_matrix[query_idx, union_idx] = weights
            member_matrix[members.entries(row, union)[:2]] = 1
            intersection_size = query_matrix @ member_matrix.T
            union_size = left_size[:, None] + right_size - intersection_size
            is_match = (
                intersection_size * threshold.denominator
                >= union_size * threshold.numerator
            )
            query_idx, member_idx = np.nonzero(is_match & (left[:, None] != right))
            edges.append(spanning_edges(left[query_idx], right[member_idx]).values())
        yield spanning_edges(*map(np.concatenate, zip(*edges)))
