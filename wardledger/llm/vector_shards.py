"""Partition vectors into overlapping shards of bounded size using hierarchical k-means.

An oversized cell is split using centroids fitted on a bounded sample of its vectors. Centroids are
distributed by a shuffle, so there is no limit on the number or size of cells.
"""

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.llm import arrays, tasks
from wardledger.operators.joins import lookup_join

SAMPLE_VECTORS = 4096
_MAX_CENTROIDS = 128
_LLOYD_STEPS = 6
_VECTORS_PER_TASK = 8192


def to_scaled_matrix(column: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as rows, scaling each by a power of two so squares cannot overflow."""
    matrix = (
        arrays.from_lists(column)[0]
        .to_numpy()
        .astype(np.float64)
        .reshape(len(column), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def to_unit_matrix(column: pa.Array) -> np.ndarray:
    matrix = to_scaled_matrix(column)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def build_overlapping_shards(nodes: DataFrame, shard_size: int, seed: int) -> DataFrame:
    """Assign `cell, node, vector` rows to shards and return `shard, node, vector` rows.

    A shard never spans cells. At each split, a vector's primary copy is assigned to its nearest
    centroid and a replica to the second nearest, so close vectors on opposite sides of a cluster
    boundary still share a shard.
    """
    shards_df = nodes.selectExpr("cell AS shard", "node", "vector", "true AS main")
    completed_dfs = []
    for level in itertools.count():
        sizes_df = shards_df.groupBy("shard").agg(F.count("*").alias("size"))
        oversized_df = tasks.save_scratch(
            sizes_df.filter(F.col("size") > shard_size), "large-cells"
        )
        if oversized_df.isEmpty():
            break
        completed_dfs.append(lookup_join(shards_df, oversized_df, ["shard"], "anti"))
        shards_df = tasks.save_scratch(
            _split_large_shards(
                shards_df, oversized_df, shard_size, seed << 16 | level
            ),
            "cells",
        )
    for completed_df in completed_dfs:
        shards_df = shards_df.unionByName(completed_df)
    return shards_df.drop("main")


def _split_large_shards(
    shards_df: DataFrame, oversized_df: DataFrame, shard_size: int, seed: int
) -> DataFrame:
    oversized_df = oversized_df.selectExpr(
        "*",
        f"least({_MAX_CENTROIDS}, ceil(4 * size / {shard_size})) AS centroid_count",
        f"ceil(size / {_VECTORS_PER_TASK}) AS parts",
    )
    vectors_df = lookup_join(shards_df, oversized_df, ["shard"], "inner")
    vectors_df = vectors_df.withColumn("draw", F.xxhash64(F.lit(seed), "node"))
    sample_df = vectors_df.filter(F.pmod("draw", "size") < SAMPLE_VECTORS)
    schema = "shard long, parts long, centroids binary"
    centroids_df = tasks.map_groups(sample_df, ["shard"], _fit_centroids, schema)
    centroids_df = centroids_df.withColumn(
        "part", F.expr("explode(sequence(0, parts - 1))")
    )
    combined_df = vectors_df.withColumn("part", F.pmod("draw", "parts")).unionByName(
        centroids_df, True
    )
    return tasks.map_groups(
        combined_df, ["shard", "part"], _assign_to_centroids, shards_df.schema
    )


def _fit_centroids(sample: pa.Table):
    vectors = to_unit_matrix(sample.sort_by("draw")["vector"])
    centroids = vectors[: sample["centroid_count"][0].as_py()].copy()
    for _ in range(_LLOYD_STEPS):
        # Count each centroid as a member of its own cluster so that no cluster is ever empty.
        np.add.at(centroids, (vectors @ centroids.T).argmax(axis=1), vectors)
        centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-12)
    first_row = sample[:1]
    return {
        "shard": first_row["shard"],
        "parts": first_row["parts"],
        "centroids": [centroids.tobytes()],
    }


def _assign_to_centroids(part: pa.Table):
    rows = part.filter(part["node"].is_valid())
    if not len(rows):
        return {"shard": []}
    vectors = to_unit_matrix(rows["vector"])
    centroids = arrays.from_binary(part["centroids"], np.float64)[0].reshape(
        -1, vectors.shape[1]
    )
    child_ids = arrays.mix64(part["shard"].to_numpy()[:1].view(np.uint64))
    child_ids = arrays.mix64(child_ids + np.arange(len(centroids), dtype=np.uint64))
    # Break ties with jitter to evenly spread same-direction vectors, which centroids cannot separate.
    jitter = (
        arrays.mix64(rows["draw"].to_numpy().view(np.uint64)[:, None] + child_ids)
        * 2.0**-100
    )
    nearest = np.argsort(jitter - vectors @ centroids.T, axis=1)
    is_primary = rows["main"].to_numpy()
    output_rows = rows.take(np.append(np.arange(len(rows)), np.flatnonzero(is_primary)))
    return {
        "shard": child_ids[np.append(nearest[:, 0], nearest[is_primary, 1])].view(
            np.int64
        ),
        "node": output_rows["node"],
        "vector": output_rows["vector"],
        "main": np.append(is_primary, np.zeros(is_primary.sum(), bool)),
    }
