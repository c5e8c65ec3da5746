"""Connected components by repeated local contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.llm import tasks
from wardledger.operators.joins import lookup_join

EDGE_SCHEMA = "node long, other long"
EDGES_PER_TASK = 250_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return `node, component` for `node, other` edges. A component's id is one of its node ids.

    Each round merges every node into its neighbour of lowest random priority, which shrinks the
    graph by a constant factor. It uses only aggregations and joins, so no adjacency list is
    collected. Once at most `edges_per_task` edges remain, a single task resolves the rest.
    """
    merge_mappings = []
    while (edges := tasks.save_scratch(edges, "edges")).count() > edges_per_task:
        endpoints = F.array("node", "other")
        neighbours = edges.select(
            F.explode(endpoints).alias("node"), endpoints.alias("ends")
        )
        neighbours = neighbours.select("node", F.explode("ends").alias("other"))
        merge_target = F.min_by(
            "other", F.xxhash64(F.lit(len(merge_mappings)), "other")
        ).alias("merged")
        merge_mappings.append(
            tasks.save_scratch(neighbours.groupBy("node").agg(merge_target), "merges")
        )
        for _ in range(2):
            edges = lookup_join(edges, merge_mappings[-1], ["node"])
            edges = edges.selectExpr("other AS node", "merged AS other")
        edges = edges.selectExpr(
            "least(node, other) AS node", "greatest(node, other) AS other"
        )
        edges = edges.filter("node != other").distinct()

    labels = tasks.map_batches(
        edges.coalesce(1), _resolve_local_components, "node long, component long"
    )
    for mapping in reversed(merge_mappings):
        labels = lookup_join(
            mapping, labels.withColumnRenamed("node", "merged"), ["merged"]
        )
        labels = labels.selectExpr("node", "coalesce(component, merged) AS component")
    return tasks.save_scratch(labels, "components")


def merge_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Relabel the `component` column so that component ids connected by `edges` share one id."""
    mapping = connected_components(edges).toDF("component", "merged")
    joined = lookup_join(nodes, mapping, ["component"])
    return joined.withColumn("component", F.coalesce("merged", "component")).drop(
        "merged"
    )


def spanning_edges(left: np.ndarray, right: np.ndarray) -> dict[str, np.ndarray]:
    """Reduce an edge list to a forest with the same components and fewer edges than nodes."""
    nodes, roots = _label_components(left, right)
    return {"node": nodes[nodes != roots], "other": roots[nodes != roots]}


def _label_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    nodes = np.union1d(left, right)
    left = np.searchsorted(nodes, left)
    right = np.searchsorted(nodes, right)
    parent = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        left, right = parent[left], parent[right]
        left, right = left[left != right], right[left != right]
    return nodes, nodes[parent]


def _resolve_local_components(batches):
    if batches := list(batches):
        edges = pa.Table.from_batches(batches)
        nodes, roots = _label_components(
            edges["node"].to_numpy(), edges["other"].to_numpy()
        )
        yield {"node": nodes, "component": roots}
