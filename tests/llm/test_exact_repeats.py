import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    collect_sorted_tuples,
    make_documents_df,
    replace_random_words,
    sort_rows,
    random_text,
)
from wardledger.llm import queries
from wardledger.llm.exact_repeats import remove_exact_repeats
from wardledger.llm.suffix_array import DIFFERENCE_COVER, PERIOD, SuffixSorter

COLUMNS = ("doc_id", "n_bytes", "n_removed", "n_spans", "kept")
REPETITIVE_BYTES_STRATEGY = st.lists(
    st.tuples(st.sampled_from([b"\0", b"a", b"ab", b"\xff\0b"]), st.integers(1, 200))
)


def brute_force_repeats(rows, length: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        t[pos : pos + length] for t in texts for pos in range(len(t) - length + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        removed_mask = np.zeros(len(text), bool)
        for pos in range(len(text) - length + 1):
            if window_counts[text[pos : pos + length]] > 1:
                removed_mask[pos : pos + length] = True
        n_spans = int((np.diff(removed_mask.astype(int), prepend=0) == 1).sum())
        remaining_bytes = np.frombuffer(text, np.uint8)[~removed_mask].tobytes()
        results.append(
            (doc_id, len(text), int(removed_mask.sum()), n_spans, remaining_bytes)
        )
    return sort_rows(results)


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(max_examples=150, deadline=None, database=None)
@given(REPETITIVE_BYTES_STRATEGY, st.sampled_from([8, 100, 10_000]))
def test_buckets_are_in_suffix_order_with_long_common_prefixes(runs, bucket_size):
    data = b"".join(pattern * count for pattern, count in runs) * 2
    suffix_order = np.concatenate(
        list(SuffixSorter(data).buckets(np.arange(len(data)), bucket_size))
    )
    assert suffix_order.tolist() == sorted(range(len(data)), key=lambda pos: data[pos:])


def test_removes_repeats_at_min_length_and_keeps_shorter_ones(spark):
    rows = [
        (1, "<0123456789>"),
        (2, "[0123456789]"),
        (3, "(abcdefghi)"),
        (4, "{abcdefghi}"),
    ]
    rows += [(5, "+01234"), (6, "56789-")]
    result = (
        remove_exact_repeats(make_documents_df(spark, rows), 10)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept.decode() for row in result] == [
        "<>",
        "[]",
        *(text for _, text in rows[2:]),
    ]
    assert [tuple(span) for span in result[0].spans] == [(1, 11)]


@pytest.mark.parametrize("length, crowd", [(400, 10_000), (60, 3)])
def test_edge_case_rows_and_skewed_anchors_match_brute_force(spark, length, crowd):
    rng = random.Random(4)
    passage = random_text(rng, 90)
    base_text = random_text(rng, 600)
    long_text = random_text(rng, 50_000)
    rows = [
        (n, f"{random_text(rng, 80)} {passage} {random_text(rng, n)}")
        for n in range(30)
    ]
    rows += [(100 + n, replace_random_words(rng, base_text, 6)) for n in range(8)]
    rows += [
        (200, None),
        (201, ""),
        (None, base_text),
        (202, "a" * 3000),
        (203, "xyé" * 900 + " end"),
    ]
    rows += [
        (204, "b" * length),
        (205, long_text + long_text[1000:2000]),
        (3, random_text(rng, 100)),
    ]
    rows += [(206, random_text(rng, 100))] * 2 + [(207, "short")] * 2
    docs = make_documents_df(spark, rows).selectExpr(
        "*", "1 AS id", "2 AS digest", "'old' AS kept"
    )
    result = remove_exact_repeats(docs, length, crowd)
    assert result.columns[:4] == ["doc_id", "text", "id", "digest"]
    assert collect_sorted_tuples(result, *COLUMNS) == brute_force_repeats(rows, length)


def test_finds_repeats_across_chunk_boundaries_in_long_text(spark):
    long_text = random.Random(5).randbytes(1_200_000).hex()
    boundary_spans = [(2**20 - 399, 2**20 + 1), (2**21 - 1, 2**21 + 399)]
    rows = [
        (1, long_text),
        (2, "|".join(long_text[start:end] for start, end in boundary_spans)),
        (3, "z" * 1_500_000),
    ]
    result = (
        remove_exact_repeats(make_documents_df(spark, rows))
        .orderBy("doc_id")
        .select("spans")
    )
    spans = [list(map(tuple, row.spans)) for row in result.collect()]
    assert spans == [boundary_spans, [(0, 400), (401, 801)], [(0, 1_500_000)]]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "x")]])
def test_handles_empty_input_and_texts_shorter_than_window(spark, rows):
    assert collect_sorted_tuples(
        remove_exact_repeats(make_documents_df(spark, rows)), *COLUMNS
    ) == brute_force_repeats(rows, 400)


def test_query_matches_brute_force(spark, tiny_tables):
    docs = queries.read_corpus_table(spark, tiny_tables, "documents").select(
        "doc_id", "text"
    )
    expected = [
        (*r[:4], hashlib.sha256(r[4]).hexdigest())
        for r in brute_force_repeats(docs.collect(), 400)
    ]
    assert collect_sorted_tuples(
        queries.repeated_bytes(spark, tiny_tables)
    ) == sort_rows(expected)
