import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import make_documents_df, words
from wardledger.llm import arrays, queries
from wardledger.llm.search import build_index, search
from wardledger.llm.wand import Shard

QUERY_SCHEMA = "query_id long, text string"


def terms(text: str | None) -> Counter:
    return Counter(re.findall(r"[a-z0-9\x80-\U0010ffff]+", (text or "").lower()))


def brute_force_search(docs, query_rows, k: int) -> list[tuple]:
    doc_terms = [(doc_id, terms(text)) for doc_id, text in docs]
    doc_freq = Counter(term for _, term_freq in doc_terms for term in term_freq)
    avg_doc_length = sum(term_freq.total() for _, term_freq in doc_terms) / len(docs)

    def bm25_score(query_terms: Counter, term_freq: Counter) -> float:
        length_norm = 1.2 * (0.25 + 0.75 * term_freq.total() / avg_doc_length)
        return math.fsum(
            math.log(1 + (len(docs) - doc_freq[t] + 0.5) / (doc_freq[t] + 0.5))
            * term_freq[t]
            * 2.2
            / (term_freq[t] + length_norm)
            for t in query_terms.keys() & term_freq.keys()
        )

    hits = []
    for query_id, text in query_rows:
        top_k = sorted(
            (-bm25_score(terms(text), term_freq), doc_id is None, doc_id)
            for doc_id, term_freq in doc_terms
        )[:k]
        hits += [
            (query_id, rank, doc_id, -neg_score)
            for rank, (neg_score, _, doc_id) in enumerate(top_k, 1)
            if neg_score
        ]
    return hits


def assert_same_hits(result, expected) -> None:
    actual, expected = (
        sorted(rows, key=lambda r: repr(r[:2])) for rows in (result.collect(), expected)
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=1e-6
    )


def test_pruning_skips_most_documents_without_changing_results():
    rng = np.random.default_rng(13)
    term_probs = np.geomspace(0.9, 0.002, 400)[:, None]
    impacts = (rng.random((400, 3000)) < term_probs) * np.ceil(
        rng.integers(1, 4, (400, 3000)) / term_probs**0.3
    )
    term_ids, doc_ids = np.nonzero(impacts)
    offsets = arrays.lengths_to_offsets(np.bincount(term_ids, minlength=400))
    shard = Shard(
        np.arange(3000), offsets, doc_ids, impacts[term_ids, doc_ids].astype(np.float32)
    )
    for size in [1, 2, 5, 40, 200] * 20:
        query = rng.choice(400, size, replace=False)
        scores = impacts[query].sum(axis=0)
        expected_ids = [
            doc_id
            for doc_id in np.argsort(-scores, kind="stable")[:10]
            if scores[doc_id]
        ]
        top_ids, top_scores = shard.top(query, 10)
        assert (top_ids.tolist(), top_scores.tolist()) == (
            expected_ids,
            scores[expected_ids].tolist(),
        )
    assert shard.evaluated < 0.2 * 100 * 3000


def test_many_shards_and_blocks_with_edge_case_rows_match_brute_force(spark):
    rng = random.Random(14)
    vocabulary = words(rng, 300)

    def make_zipf_text(n_words: int) -> str:
        return " ".join(
            rng.choices(vocabulary, [1 / n for n in range(1, 301)], k=n_words)
        )

    docs = [(n, make_zipf_text(rng.randint(1, 80))) for n in range(400)]
    docs += [(n, "Tied, ÉQUAL texts!") for n in (None, 507, 500, 503, 503)]
    docs += [(600, None), (601, ""), (602, make_zipf_text(100_000) + " needle")]
    query_rows = [(n, make_zipf_text(rng.randint(3, 30))) for n in range(20)]
    query_rows += [
        (None, "équal"),
        (30, None),
        (31, "unheard"),
        (32, "NEEDLE"),
        (32, "NEEDLE"),
    ]
    index = build_index(
        make_documents_df(spark, docs).selectExpr("*", "1 AS id"), shard_bytes=6000
    )
    result = search(
        index, make_documents_df(spark, query_rows, QUERY_SCHEMA), k=5, block_terms=100
    )
    assert index.count() > 15
    assert_same_hits(result, brute_force_search(docs, query_rows, 5))


@pytest.mark.parametrize("docs, asked", [([], [(1, "a")]), ([(1, "a")], [])])
def test_empty_documents_or_queries_return_no_hits(spark, docs, asked):
    index = build_index(make_documents_df(spark, docs))
    assert search(index, make_documents_df(spark, asked, QUERY_SCHEMA)).count() == 0


def test_query_matches_brute_force(spark, tiny_tables):
    docs = (
        queries.read_corpus_table(spark, tiny_tables, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = brute_force_search(
        docs, [doc for doc in docs if doc.doc_id % 50 == 0], 10
    )
    assert_same_hits(queries.similar_documents(spark, tiny_tables), expected)
