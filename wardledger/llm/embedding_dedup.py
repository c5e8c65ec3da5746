"""Near-duplicate detection for embeddings, using a robust-pruned (Vamana) proximity graph.

1. Identical vectors collapse into one node, and `vector_shards` assigns nodes to overlapping shards.
2. A graph is built per shard, and each node's adjacency lists are unioned across its shards.
3. Every node is queried in each of its shards. Candidates are verified in double precision, and
   each task emits only a spanning forest of the verified links.
4. The links within each connected component are counted exactly.
5. Recall is audited against brute force, and the search is retried with a wider beam if too low.
"""

import functools
import math
import warnings
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.llm import arrays, tasks, vamana
from wardledger.llm.components import EDGE_SCHEMA, spanning_edges, merge_components
from wardledger.llm.vector_shards import (
    to_scaled_matrix,
    build_overlapping_shards,
    to_unit_matrix,
)
from wardledger.operators.joins import lookup_join

# The search runs in single precision, so its radius is widened by this margin.
_SEARCH_MARGIN = 1e-4


@dataclass(frozen=True)
class GraphSearchConfig:
    """Graph index and search settings. Each retry reshards the nodes and doubles the beam width.

    The audit samples `audit_queries` vectors at a time, until `audit_linked` have a true link.
    """

    shard_size: int = 2048
    degree: int = 16
    beam: int = 16
    audit_queries: int = 1024
    target_recall: float = 0.9
    attempts: int = 3
    audit_linked: int = 100


def embedding_components(
    embeddings: DataFrame,
    similarity: float = 0.98,
    config: GraphSearchConfig = GraphSearchConfig(),
) -> DataFrame:
    """Cluster `vec_id, embedding, label` rows into connected components of near-duplicates.

    Returns `vec_id, n_links, component_id, kept, audited_recall`. Rows with the same label and
    dimension are linked when their cosine similarity is at least `similarity`, never below it.
    `component_id` is the smallest `vec_id` reachable by the links found, and `kept` flags that row.
    `audited_recall` is the mean fraction of true links found per sampled vector.
    It is null if no two distinct vectors are linked, since recall is then undefined.

    Rows with a null label are never linked, nor are vectors that are null, empty, zero or have a
    null or non-finite element. There is one output row per input row; duplicate rows link to each
    other, and a row with a null `vec_id` is never flagged as `kept`. Other columns are ignored.
    """
    is_valid = F.expr(
        "coalesce(label IS NOT NULL AND exists(embedding, x -> x != 0)"
        " AND forall(embedding, x -> abs(x) < double('Infinity')), false)"
    )
    valid_rows = embeddings.where(is_valid).select(
        "vec_id", "label", F.col("embedding").alias("vector")
    )
    nodes = valid_rows.groupBy("label", "vector").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("first_id")
    )
    blocking_key = F.xxhash64("label", F.size("vector"))
    nodes = nodes.withColumns(
        {"node": F.monotonically_increasing_id(), "cell": blocking_key}
    )
    nodes = tasks.save_scratch(nodes, "vectors").withColumn("component", F.col("node"))

    for attempt in range(config.attempts):
        shards = build_overlapping_shards(nodes, config.shard_size, attempt)
        links = _search_links(shards, similarity, config.degree, config.beam << attempt)
        nodes = tasks.save_scratch(merge_components(nodes, links), "linked-vectors")
        link_counts = tasks.save_scratch(
            _count_links(nodes, similarity, config.shard_size), "links"
        )
        recall = _audit_recall(
            link_counts, similarity, config.audit_queries, config.audit_linked
        )
        if recall is None or recall >= config.target_recall:
            break
    else:
        warnings.warn(f"The audited recall is only {recall:.3f}", stacklevel=2)

    clustered_rows = lookup_join(valid_rows, link_counts, ["label", "vector"]).select(
        "vec_id", "n_links", "component_id"
    )
    result = clustered_rows.union(
        embeddings.where(~is_valid).selectExpr("vec_id", "0L", "vec_id")
    )
    is_representative = F.expr("coalesce(vec_id = component_id, false)")
    return result.withColumns(
        {"kept": is_representative, "audited_recall": F.lit(recall).cast("double")}
    )


def _search_links(
    shards: DataFrame, similarity: float, degree: int, beam: int
) -> DataFrame:
    build_fn = functools.partial(_build_shard_graph, degree, beam, 1 - similarity)
    adjacency_lists = tasks.map_groups(
        shards, ["shard"], build_fn, "node long, neighbours array<long>"
    )
    merged_neighbours = F.expr(
        "sort_array(array_distinct(flatten(collect_list(neighbours)))) AS neighbours"
    )
    graph = shards.join(adjacency_lists.groupBy("node").agg(merged_neighbours), "node")
    search_fn = functools.partial(_search_shard, similarity, beam)
    return tasks.map_groups(graph, ["shard"], search_fn, EDGE_SCHEMA)


def _build_shard_graph(degree: int, beam: int, radius: float, shard: pa.Table):
    shard = _sort_by_content(shard)
    vectors = to_unit_matrix(shard["vector"]).astype(np.float32)
    graph = vamana.build_graph(vectors, degree, beam, radius)
    node_ids = shard["node"].to_numpy()
    offsets = arrays.lengths_to_offsets((graph >= 0).sum(axis=1))
    return {
        "node": node_ids,
        "neighbours": arrays.to_lists(node_ids[graph[graph >= 0]], offsets),
    }


def _search_shard(similarity: float, beam: int, shard: pa.Table):
    """Search this shard's subgraph of the merged graph and verify the candidate pairs."""
    shard = _sort_by_content(shard)
    node_ids = shard["node"].to_numpy()
    vectors = to_scaled_matrix(shard["vector"])
    neighbours, offsets = arrays.from_lists(shard["neighbours"])
    local_indices = pd.Index(node_ids).get_indexer(neighbours.to_numpy())
    source_indices = arrays.offsets_to_segment_ids(offsets)[local_indices >= 0]
    degrees = np.bincount(source_indices, minlength=len(node_ids))
    graph = np.full((len(node_ids), max(1, degrees.max())), -1)
    graph[source_indices, arrays.concat_ranges(0, degrees)] = local_indices[
        local_indices >= 0
    ]

    unit_vectors = to_unit_matrix(shard["vector"]).astype(np.float32)
    edges = []
    for left, right in vamana.range_search(
        unit_vectors, graph, 1 - similarity + _SEARCH_MARGIN, beam
    ):
        left, right = left[left != right], right[left != right]
        (rows, row_idx), (columns, column_idx) = (
            np.unique(side, return_inverse=True) for side in (left, right)
        )
        is_match = (
            _cosine_similarities(vectors[rows], vectors[columns]) >= similarity
        )[row_idx, column_idx]
        edges.append(
            spanning_edges(node_ids[left[is_match]], node_ids[right[is_match]]).values()
        )
    return spanning_edges(*map(np.concatenate, zip(*edges)))


def _sort_by_content(shard: pa.Table) -> pa.Table:
    """Sort the rows deterministically, independent of shuffle fetch order."""
    return shard.take(
        np.lexsort(
            (shard["node"].to_numpy(), to_scaled_matrix(shard["vector"]).sum(axis=1))
        )
    )


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )


def _count_links(nodes: DataFrame, similarity: float, tile_size: int) -> DataFrame:
    """Add `component_id` and `n_links`, the exact link count within each component.

    *Core* nodes lie within half the threshold angle of the component's centroid, so they are all
    linked by the triangle inequality. Only pairs with a non-core node are compared, tile by tile.
    """
    component_stats = nodes.groupBy("component").agg(
        F.count("*").alias("size"), F.min("first_id").alias("component_id")
    )
    nodes = lookup_join(nodes, component_stats, ["component"])
    tile_id = F.pmod(F.xxhash64("node"), F.ceil(F.col("size") / tile_size))
    members = nodes.where("size > 1").withColumn("tile", tile_id)
    coordinates = members.where("tile = 0").select("component", F.posexplode("vector"))
    means = coordinates.groupBy("component", "pos").agg(F.avg("col").alias("mean"))
    centroids = means.groupBy("component").agg(
        F.expr("sort_array(collect_list(struct(pos, mean))).mean AS centre")
    )

    def dot_sql(left: str, right: str) -> str:
        return f"aggregate(zip_with({left}, {right}, (a, b) -> double(a) * b), 0D, (s, x) -> s + x)"

    norm_product = (
        f"sqrt({dot_sql('vector', 'vector')} * {dot_sql('centre', 'centre')})"
    )
    centroid_similarity = F.try_divide(
        F.expr(dot_sql("vector", "centre")), F.expr(norm_product)
    )
    is_core = centroid_similarity.between(
        math.sqrt((1 + similarity) / 2) + 1e-9, 2
    ).eqNullSafe(True)
    members = lookup_join(members, centroids, ["component"]).withColumn("core", is_core)
    tiles = members.groupBy("component", "tile", "core").agg(
        F.collect_list(F.struct("node", "copies", "vector")).alias("members"),
        F.sum("copies").alias("copies"),
    )
    tiles = tasks.save_scratch(tiles, "tiles")

    core_tiles = tiles.where("core")
    non_core_tiles = tiles.where("NOT core")
    core_sizes = core_tiles.groupBy("component").agg(F.sum("copies").alias("reached"))
    match_counts = lookup_join(core_tiles, core_sizes, ["component"])
    match_counts = match_counts.selectExpr("explode(members.node)", "reached")
    for left, right in ((non_core_tiles, tiles), (core_tiles, non_core_tiles)):
        other_tiles = right.selectExpr("component", "members AS others")
        tile_pairs = lookup_join(left, other_tiles, ["component"], "inner")
        compare_fn = functools.partial(_compare_tiles, similarity)
        match_counts = tasks.map_batches(
            tile_pairs, compare_fn, "node long, reached long"
        ).union(match_counts)
    match_counts = match_counts.groupBy("node").agg(F.sum("reached").alias("reached"))
    n_links = F.coalesce("reached", "copies") - 1
    return nodes.join(match_counts, "node", "left").withColumn("n_links", n_links)


def _compare_tiles(similarity: float, batches):
    for batch in batches:
        match_counts = []
        for left_tile, right_tile in zip(batch["members"], batch["others"]):
            left_ids, _, left = left_tile.values.flatten()
            right_ids, copies, right = right_tile.values.flatten()
            left_ids = left_ids.to_numpy()
            is_match = (
                _cosine_similarities(to_scaled_matrix(left), to_scaled_matrix(right))
                >= similarity
            )
            match_counts.append(
                (
                    left_ids,
                    (is_match | (left_ids[:, None] == right_ids.to_numpy()))
                    @ copies.to_numpy(),
                )
            )
        yield dict(zip(("node", "reached"), map(np.concatenate, zip(*match_counts))))


def _audit_recall(
    nodes: DataFrame, similarity: float, queries: int, min_linked: int
) -> float | None:
    """Estimate recall against brute force, sampling `queries` vectors at a time in hash order.

    Sampling stops once `min_linked` vectors have a true link or none remain, so the cost
    approaches an all-pairs comparison when links are rare.
    """
    nodes = nodes.select("cell", "node", "copies", "n_links", "vector")
    remaining = hashed_nodes = nodes.withColumn("draw", F.xxhash64("cell", "vector"))
    recalls = []
    while len(sample := remaining.orderBy("draw", "node").limit(queries).toArrow()):
        recalls += _compute_sample_recalls(nodes, sample, similarity)
        if len(recalls) >= min_linked or len(sample) < queries:
            break
        last_hash, last_node = (sample[name][-1].as_py() for name in ("draw", "node"))
        remaining = hashed_nodes.where(
            f"draw > {last_hash} OR draw = {last_hash} AND node > {last_node}"
        )
    return float(np.mean(recalls)) if recalls else None


def _compute_sample_recalls(
    nodes: DataFrame, sample: pa.Table, similarity: float
) -> list[float]:
    """Return the recall of each sampled vector that has at least one true link."""
    broadcast_sample = nodes.sparkSession.sparkContext.broadcast(sample)

    def count_true_links(batches):
        query_table = broadcast_sample.value
        match_counts = np.zeros(len(broadcast_sample.value), np.int64)
        for batch in batches:
            blocking_keys = query_table["cell"].to_numpy(), batch["cell"].to_numpy()
            for key in np.intersect1d(*blocking_keys):
                left = query_table.filter(blocking_keys[0] == key)
                right = batch.filter(blocking_keys[1] == key)
                for chunk in pa.Table.from_batches([right]).to_batches(1024):
                    is_match = (
                        _cosine_similarities(
                            to_scaled_matrix(left["vector"]),
                            to_scaled_matrix(chunk["vector"]),
                        )
                        >= similarity
                    )
                    is_match &= (
                        left["node"].to_numpy()[:, None] != chunk["node"].to_numpy()
                    )
                    match_counts[blocking_keys[0] == key] += (
                        is_match @ chunk["copies"].to_numpy()
                    )
        yield {
            "query": np.flatnonzero(match_counts),
            "reached": match_counts[match_counts > 0],
        }

    partial_counts = tasks.map_batches(
        nodes, count_true_links, "query long, reached long"
    )
    ground_truth = partial_counts.groupBy("query").sum("reached").collect()
    # Exact duplicates are found without searching, so they are excluded from recall.
    found_counts = sample["n_links"].to_numpy() + 1 - sample["copies"].to_numpy()
    return [
        found_counts[query_idx] / true_count
        for query_idx, true_count in sorted(ground_truth)
    ]
