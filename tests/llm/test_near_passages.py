import itertools
import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    collect_sorted_tuples,
    make_below_threshold_variants,
    make_documents_df,
    replace_random_words,
    sort_rows,
    random_text,
)
from tests.measuring import collect_stage_metrics
from wardledger.llm import arrays, queries
from wardledger.llm.compact_windows import signature_runs
from wardledger.llm.near_passages import (
    PassageConfig,
    remove_near_passages,
    find_similar_spans,
)
from wardledger.llm.passage_partners import (
    choose_probes,
    count_earlier_postings,
    may_repeat,
    pair_with_earliest_postings,
)
from wardledger.llm.texts import Texts


def signatures_of(passage: list[str]) -> set[tuple]:
    shingles = Texts.of(pa.array([" ".join(passage)])).words().shingles(5)[0]
    seeds = arrays.mix64(np.arange(1, 7, dtype=np.uint64) * arrays.GOLDEN_GAMMA) | 1
    return {
        tuple((shingles * seed).min() for seed in band_seeds)
        for band_seeds in seeds.reshape(3, 2)
    }


def shingles_of(words: list) -> list[int]:
    return [hash(tuple(words[i : i + 5])) for i in range(len(words) - 4)]


def jaccard(left: list[int], right: list[int]) -> float:
    return len({*left} & {*right}) / len({*left, *right})


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(1, 12), max_size=40), min_size=1, max_size=4),
    st.integers(1, 9),
)
def test_signature_runs_cover_each_window_once_and_match_minhashes(texts, width):
    shingles = arrays.mix64(np.array(sum(texts, []), np.uint64))
    offsets = arrays.lengths_to_offsets(list(map(len, texts)))
    seeds = np.array([3, 5], np.uint64)
    signature, first, last = signature_runs(shingles, offsets, width, seeds)
    starts = [
        i
        for low, high in zip(offsets, offsets[1:])
        for i in range(low, high - width + 1)
    ]
    assert arrays.concat_ranges(first, last - first + 1).tolist() == starts
    minhashes = [
        tuple((shingles[i : i + width] * seed).min() for seed in seeds) for i in starts
    ]
    signatures = np.repeat(signature, last - first + 1).tolist()
    assert (
        len(set(minhashes))
        == len(set(signatures))
        == len(set(zip(minhashes, signatures)))
    )


def test_removes_later_duplicates_of_fifty_words_and_keeps_shorter_ones(spark):
    rng = random.Random(10)
    passage = random_text(rng, 50)
    short_passage = random_text(rng, 49)
    uppercased = passage.encode().upper().decode().replace(" ", "\n")
    rows = [
        (1, f"A1 {passage} A2 {short_passage} A3"),
        (2, f"B1 {uppercased} B2"),
        (3, f"C1 {short_passage} C2"),
    ]
    rows.append((4, f"{passage} {random_text(rng, 70)} {passage}"))
    result = {
        row.doc_id: row
        for row in remove_near_passages(make_documents_df(spark, rows)).collect()
    }
    assert [result[n].text for n in (1, 2, 3)] == [rows[0][1], "B1  B2", rows[2][1]]
    assert [tuple(span) for span in result[2].spans] == [(3, 3 + len(passage.encode()))]
    assert (result[4].n_removed_words, result[4].n_spans, result[4].source_doc_ids) == (
        100,
        2,
        [1],
    )


def test_removes_near_duplicates_and_keeps_dissimilar_passages(spark):
    rng = random.Random(11)
    passages = [random_text(rng, 100) for _ in range(100)]
    versions = [
        passages,
        [replace_random_words(rng, p, 2) for p in passages],
        [replace_random_words(rng, p, 25) for p in passages],
    ]
    texts = [
        f"{random_text(rng, 60)} {passage} {random_text(rng, 60)}"
        for version in versions
        for passage in version
    ]
    result = (
        remove_near_passages(make_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    original, similar, dissimilar = np.reshape(
        [row.n_removed_words for row in result], (3, 100)
    )
    assert not original.any() and not dissimilar.any()
    assert similar.max() <= 100 and (similar >= 80).mean() >= 0.95


def test_handles_frequent_passage_and_edge_case_rows(spark):
    rng = random.Random(12)
    boilerplate = random_text(rng, 60)
    long_text = random_text(rng, 150_000)
    unique_text = random_text(rng, 60)
    rows = [(10 + n, f"x{n} {boilerplate}") for n in range(500)]
    expected = [rows[0], *((n, text.removesuffix(boilerplate)) for n, text in rows[1:])]
    rows += [
        (1, None),
        (2, ""),
        (None, boilerplate),
        (900, f"{long_text} {boilerplate}"),
        (11, "same id"),
    ]
    expected += [(1, ""), (2, ""), (None, ""), (900, f"{long_text} "), (11, "same id")]
    unchanged = [(3, f"{unique_text} {unique_text}")] * 2
    docs = make_documents_df(spark, rows + unchanged).selectExpr(
        "*", "1 AS found", "'old' AS spans"
    )
    result = remove_near_passages(docs.repartition(5))
    assert collect_sorted_tuples(result, "doc_id", "text") == sort_rows(
        expected + unchanged
    )


def test_earlier_partial_matches_do_not_mask_exact_duplicates(spark):
    rng = random.Random(13)
    passages = [random_text(rng, 50) for _ in range(40)]
    partial_matches = [passage.rsplit(" ", 1)[0] + " other" for passage in passages]
    originals = [
        f"{partial} {passage}"
        for partial, passage in zip(partial_matches[:20], passages)
    ] + passages[20:]
    texts = [*partial_matches[20:], *originals, *passages]
    result = remove_near_passages(
        make_documents_df(spark, enumerate(texts)).repartition(3)
    )
    expected = enumerate([*partial_matches[20:], *originals, *[""] * len(passages)])
    assert collect_sorted_tuples(result, "doc_id", "text") == sort_rows(expected)


def test_removes_all_exact_duplicates_in_chains_of_edited_copies(spark):
    rng = random.Random(14)
    texts = [random_text(rng, 150)]
    for _ in range(300):
        texts.append(replace_random_words(rng, rng.choice(texts), 4))
    result = remove_near_passages(
        make_documents_df(spark, enumerate(texts)).repartition(4)
    )
    first_doc_by_ngram = {}
    for row in result.orderBy("doc_id").collect():
        words = texts[row.doc_id].encode().split()
        starts = arrays.lengths_to_offsets([len(word) + 1 for word in words])
        for i in range(len(words) - 49):
            if (
                first_doc_by_ngram.setdefault(tuple(words[i : i + 50]), row.doc_id)
                != row.doc_id
            ):
                assert any(
                    a <= starts[i] and starts[i + 50] - 1 <= b for a, b in row.spans
                )


def test_near_duplicates_sharing_a_frequent_line_match_correct_source(spark):
    # The line and its surrounding words are synthetic test data.
    line = [f"line{i}" for i in range(40)]
    texts = [line + [f"own{n}x{i}" for i in range(10)] for n in range(150)]
    texts += [[*line, f"edit{n}", *words[41:]] for n, words in enumerate(texts[50:])]
    shingles = list(map(shingles_of, texts))
    expected = {
        (n, 50, (source,))
        for n, doc_shingles in enumerate(shingles)
        for source in range(n)
        if jaccard(doc_shingles, shingles[source]) >= 0.8
    }
    docs = make_documents_df(spark, enumerate(map(" ".join, texts))).repartition(3)
    result = remove_near_passages(docs).filter("n_spans > 0").collect()
    actual = {
        (row.doc_id, row.n_removed_words, tuple(row.source_doc_ids)) for row in result
    }
    signatures = list(map(signatures_of, texts))
    colliding = {
        match for match in expected if signatures[match[0]] & signatures[match[2][0]]
    }
    assert (
        len(expected) == 100 and colliding <= actual <= expected and len(actual) >= 95
    )


def test_frequent_line_alone_produces_no_candidate_pairs(spark):
    line = " ".join(f"line{i}" for i in range(49))
    rows = [
        (n, 0, f"before{n} {line} after{n % 199}".encode(), None) for n in range(200)
    ]
    schema = "region long, start int, excerpt binary, found array<struct<start: int, end: int>>"
    regions = make_documents_df(spark, rows, schema)
    counts = count_earlier_postings(regions, 5, buckets=4)
    probes = choose_probes(regions, counts, 5, 46, 0.8)
    assert collect_sorted_tuples(
        pair_with_earliest_postings(probes, counts, len(rows))
    ) == [(199, 0)]


def test_posting_counts_do_not_shuffle_a_row_per_region_and_bucket(spark):
    rows = [
        (n, " ".join(f"word{n // 2}x{i}" for i in range(60)).encode())
        for n in range(1000)
    ]
    counts = count_earlier_postings(
        make_documents_df(spark, rows, "region long, excerpt binary"), 5, 16
    )
    count_rows = []
    shuffle_records = collect_stage_metrics(
        spark, lambda: count_rows.extend(counts.collect()), "shuffleWriteRecords"
    )
    assert max(shuffle_records) <= len(rows)
    earlier_counts = {
        row.region: np.frombuffer(row.counts, np.int64)[1::2].tolist()
        for row in count_rows
    }
    assert earlier_counts == {n: [n % 2] * 56 for n in range(1000)}


def test_finds_source_when_each_shingle_has_many_earlier_postings(spark):
    words = [f"word{i}" for i in range(50)]
    edited = [*words[:25], "edit", *words[26:]]
    texts = [
        text
        for n in range(20)
        for text in ([*words[:49], f"a{n}"], [f"b{n}", *words[1:]])
    ]
    docs = make_documents_df(spark, enumerate(map(" ".join, [*texts, words, edited])))
    result = remove_near_passages(docs).filter("n_spans > 0")
    assert collect_sorted_tuples(
        result, "doc_id", "n_removed_words", "source_doc_ids"
    ) == [(41, 50, [40])]


def test_below_threshold_variants_avoid_pairwise_shuffle(spark):
    docs = make_documents_df(spark, enumerate(make_below_threshold_variants(1000)))
    trimmed_rows = []

    def run_dedup():
        trimmed_rows.extend(remove_near_passages(docs).filter("n_spans > 0").collect())

    assert (
        max(collect_stage_metrics(spark, run_dedup, "shuffleWriteRecords")) <= 50 * 1000
    )
    assert not trimmed_rows


def test_finds_similar_span_across_middle_edit():
    source = list(range(83))
    edited = [-word if word in (10, 41, 72) else word for word in source]
    assert list(
        find_similar_spans(shingles_of(edited), shingles_of(source), PassageConfig())
    ) == [(11, 68)]


def test_line_repeated_in_source_can_align_with_either_occurrence():
    line = list(range(40))
    ending = list(range(40, 50))
    target_shingles = shingles_of([*line, -1, *ending[1:]])
    source_shingles = shingles_of([*line, *range(100, 160), *line, *ending])
    assert list(
        find_similar_spans(target_shingles, source_shingles, PassageConfig())
    ) == [(0, 46)]


def test_span_coverage_matches_brute_force_over_aligned_spans():
    rng = random.Random(15)
    source = list(range(1, 161))
    source_shingles = shingles_of(source)
    for _ in range(60):
        edited = list(source)
        for edit in range(rng.randint(2, 8)):
            pos = rng.randrange(len(edited))
            edited[pos : pos + rng.randint(0, 2)] = [-edit] * rng.randint(0, 2)
        target_shingles = shingles_of(edited)
        aligned = [
            (pos, source_shingles.index(shingle))
            for pos, shingle in enumerate(target_shingles)
            if shingle in source_shingles
        ]
        expected = set()
        for (start, low), (last, high) in itertools.combinations(aligned, 2):
            if (
                last - start >= 45
                and jaccard(
                    target_shingles[start : last + 1], source_shingles[low : high + 1]
                )
                >= 0.8
            ):
                expected.update(range(start, last + 1))
        spans = find_similar_spans(target_shingles, source_shingles, PassageConfig())
        assert {pos for span in spans for pos in range(*span)} == expected
        target_array, source_array = (
            np.array(shingles).view(np.uint64)
            for shingles in (target_shingles, source_shingles)
        )
        offsets = arrays.lengths_to_offsets([len(source_shingles)])
        assert may_repeat(
            target_array,
            np.ones(len(target_shingles), bool),
            source_array,
            offsets,
            46,
            0.8,
        )[0] == bool(expected)


def test_single_repeated_word_avoids_quadratic_runtime(spark):
    docs = make_documents_df(
        spark, [(1, "la " * 400_000), (2, "la " * 500_000 + "end")]
    )
    result = remove_near_passages(docs)
    assert collect_sorted_tuples(result, "doc_id", "n_removed_words") == [
        (1, 0),
        (2, 500_000),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_near_passages(make_documents_df(spark, [])).count() == 0


def test_query_removes_passages_found_by_brute_force(spark, small_tables):
    docs = (
        queries.read_corpus_table(spark, small_tables, "documents")
        .orderBy("doc_id")
        .collect()
    )
    result = queries.repeated_passages(spark, small_tables).orderBy("doc_id").collect()
    first_doc_by_ngram = {}
    n_expected = 0
    n_missed = 0
    for doc, row in zip(docs, result, strict=True):
        words = doc.text.encode().lower().split()
        covered = {width: np.zeros(len(words), bool) for width in (5, 50)}
        for width, mask in covered.items():
            for i in range(len(words) - width + 1):
                if (
                    first_doc_by_ngram.setdefault(
                        hash((*words[i : i + width],)), doc.doc_id
                    )
                    != doc.doc_id
                ):
                    mask[i : i + width] = True
        assert (
            row.n_words == len(words) and 0.8 * row.n_removed_words <= covered[5].sum()
        )
        n_expected += covered[50].sum()
        n_missed += max(0, covered[50].sum() - row.n_removed_words)
    assert n_expected > 10_000 and n_missed == 0
