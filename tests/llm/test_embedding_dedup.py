import math

import numpy as np
import pytest

from tests.llm.corpora import (
    collect_sorted_tuples,
    make_documents_df,
    sort_rows,
    reference_components,
)
from wardledger.llm import embedding_dedup, queries, vamana
from wardledger.llm.components import EDGE_SCHEMA
from wardledger.llm.embedding_dedup import GraphSearchConfig, embedding_components
from wardledger.llm.vector_shards import build_overlapping_shards

SCHEMA = "vec_id long, embedding array<float>, label int"
COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def unit_vector_at_angle(degrees: float) -> list[float]:
    return [math.cos(math.radians(degrees)), math.sin(math.radians(degrees))]


def test_robust_prune_drops_edge_dominated_by_closer_neighbor():
    vectors = np.array([unit_vector_at_angle(degrees) for degrees in (0, 10, 12, -40)])
    neighbors = vamana.robust_prune(
        vectors, np.array([0]), np.array([[2, -1, 3, 1]]), degree=3
    )
    assert neighbors.tolist() == [[1, 3, -1]]


def test_range_search_recall_with_dense_cluster_at_medoid():
    rng = np.random.default_rng(15)
    centers = rng.normal(size=(600, 32))[
        [*range(600), *range(100), *[0] * 30, *[1] * 700]
    ]
    vectors = normalize_vectors(centers + rng.normal(0, 0.05, centers.shape)).astype(
        np.float32
    )
    found = np.zeros((len(vectors),) * 2, bool)
    graph = vamana.build_graph(vectors, degree=16, beam=16, radius=0.02)
    for left, right in vamana.range_search(vectors, graph, radius=0.02, beam=16):
        found[left, right] = found[right, left] = True
    ground_truth = vectors @ vectors.T >= 0.98
    assert (
        not (found & ~ground_truth).any()
        and (found.sum(axis=1) / ground_truth.sum(axis=1)).mean() > 0.97
    )


def test_components_respect_threshold_and_handle_edge_case_rows(spark):
    # A cosine similarity of 0.98 corresponds to an angle of 11.48 degrees.
    rows = [
        (3, unit_vector_at_angle(0), 1),
        (2, unit_vector_at_angle(11.4), 1),
        (4, unit_vector_at_angle(22.8), 1),
        (1, unit_vector_at_angle(34.4), 1),
    ]
    rows += [
        (5, unit_vector_at_angle(0), 2),
        (5, unit_vector_at_angle(0), 2),
        (None, [7.0, 0.0], 2),
        (6, [1.0, 0.0, 0.0], 2),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ] * 2
    rows += [(10 + n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    rows += [(30, unit_vector_at_angle(0), None), (31, unit_vector_at_angle(0), None)]
    expected = [
        (3, 1, 2, False),
        (2, 2, 2, True),
        (4, 1, 2, False),
        (None, 2, 5, False),
    ]
    expected += [(5, 2, 5, True)] * 2 + [
        (n, 0, n, True) for n in (1, 6, *range(10, 22), 30, 31)
    ]
    df = make_documents_df(spark, rows, SCHEMA).selectExpr(
        "*", "1 AS vector", "2 AS kept"
    )
    assert collect_sorted_tuples(embedding_components(df), *COLUMNS) == sort_rows(
        expected
    )


def test_recall_across_shards_with_cluster_larger_than_shard_size(spark):
    rng = np.random.default_rng(16)
    cluster_ids = np.array([*range(900), *range(300), *[0] * 500])
    centers = rng.normal(size=(900, 32))[cluster_ids]
    vectors = (normalize_vectors(centers) + rng.normal(0, 0.022, centers.shape)).astype(
        np.float32
    )
    labels = cluster_ids % 2
    df = make_documents_df(
        spark, zip(range(len(cluster_ids)), vectors.tolist(), labels.tolist()), SCHEMA
    )
    result = (
        embedding_components(df, 0.98, GraphSearchConfig(shard_size=150))
        .orderBy("vec_id")
        .toPandas()
    )

    unit_vectors = normalize_vectors(vectors.astype(float))
    ground_truth = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(unit_vectors), dtype=bool)
    )
    link_counts = ground_truth.sum(axis=1)
    component_ids = np.array(
        reference_components(len(unit_vectors), zip(*np.nonzero(ground_truth)))
    )
    assert (result.n_links <= link_counts).all() and (
        component_ids[result.component_id] == component_ids
    ).all()
    recall = (result.n_links[link_counts > 0] / link_counts[link_counts > 0]).mean()
    assert recall > 0.97 and result.audited_recall[0] == pytest.approx(recall, abs=0.02)


def test_collinear_vectors_are_split_across_shards(spark):
    nodes_df = spark.range(1, 601).selectExpr(
        "0L AS cell", "id AS node", "array(id * 1D, 0D) AS vector"
    )
    shard_sizes_df = (
        build_overlapping_shards(nodes_df, 100, seed=0).groupBy("shard").count()
    )
    assert shard_sizes_df.agg({"count": "max"}).first()[0] <= 100


def test_low_recall_retries_with_wider_beam_then_warns(spark, monkeypatch):
    beam_widths = []

    def stub_search_links(shards, similarity, degree, beam):
        beam_widths.append(beam)
        return make_documents_df(spark, [], EDGE_SCHEMA)

    monkeypatch.setattr(embedding_dedup, "_search_links", stub_search_links)
    df = make_documents_df(
        spark, [(n, unit_vector_at_angle(n), 1) for n in range(3)], SCHEMA
    )
    with pytest.warns(UserWarning, match="recall"):
        result = embedding_components(df, 0.98, GraphSearchConfig(attempts=2))
    assert (beam_widths, result.first().audited_recall) == ([16, 32], 0)


def test_recall_audit_keeps_sampling_until_it_finds_a_rare_link(spark, monkeypatch):
    empty_edges_df = make_documents_df(spark, [], EDGE_SCHEMA)
    monkeypatch.setattr(embedding_dedup, "_search_links", lambda *_: empty_edges_df)
    rows = [(n, unit_vector_at_angle(n), 1) for n in (1, *range(0, 360, 30))]
    config = GraphSearchConfig(audit_queries=3, attempts=1)
    with pytest.warns(UserWarning, match="recall"):
        result = embedding_components(
            make_documents_df(spark, rows, SCHEMA), 0.98, config
        )
    assert result.first().audited_recall == 0


def test_recall_is_null_when_there_are_no_links(spark):
    result = embedding_components(
        make_documents_df(
            spark, [(n, unit_vector_at_angle(n), 1) for n in (0, 90)], SCHEMA
        )
    )
    assert (
        result.first().audited_recall is None
        and ("audited_recall", "double") in result.dtypes
    )


def test_empty_input_returns_no_rows(spark):
    assert embedding_components(make_documents_df(spark, [], SCHEMA)).count() == 0


def test_query_returns_one_row_per_vector(spark, tiny_tables):
    ids = collect_sorted_tuples(
        queries.read_corpus_table(spark, tiny_tables, "embeddings"), "vec_id"
    )
    assert (
        collect_sorted_tuples(
            queries.near_duplicate_embeddings(spark, tiny_tables), "vec_id"
        )
        == ids
    )
