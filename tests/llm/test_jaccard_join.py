import itertools
import random

import pytest

from tests.llm.corpora import (
    collect_sorted_tuples,
    make_documents_df,
    replace_random_words,
    sort_rows,
    random_text,
    reference_components,
    words,
)
from wardledger.llm import queries
from wardledger.llm.components import EDGE_SCHEMA, connected_components
from wardledger.llm.jaccard_join import drop_near_duplicates, jaccard_components

COLUMNS = ("doc_id", "n_shingles", "component_id")


def brute_force_components(
    rows, threshold_pct: int = 80, shingle_size: int = 5
) -> list[tuple]:
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    shingle_sets = []
    for _, text in rows:
        tokens = (text or "").encode().lower().split()
        starts = range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        shingle_sets.append(
            {b" ".join(tokens[start : start + shingle_size]) for start in starts}
        )
    edges = [
        (left, right)
        for (left, a), (right, b) in itertools.combinations(enumerate(shingle_sets), 2)
        if a and (100 + threshold_pct) * len(a & b) >= threshold_pct * (len(a) + len(b))
    ]
    roots = reference_components(len(rows), edges)
    return sort_rows(
        (row[0], len(shingles), rows[root][0])
        for row, shingles, root in zip(rows, shingle_sets, roots)
    )


def test_threshold_is_inclusive_and_components_are_transitive(spark):
    base_words = words(random.Random(5), 30)
    other_words = words(random.Random(6), 104)
    rows = [
        (3, " ".join(base_words[:20])),
        (2, " ".join(base_words[:24])),
        (1, " ".join(base_words[:29])),
    ]
    rows += [(4, " ".join(other_words)), (5, " ".join(other_words[:83]))]
    expected = [
        (1, 25, 1, 3),
        (2, 20, 1, 3),
        (3, 16, 1, 3),
        (4, 100, 4, 1),
        (5, 79, 5, 1),
    ]
    assert (
        collect_sorted_tuples(jaccard_components(make_documents_df(spark, rows)))
        == expected
    )


@pytest.mark.parametrize("percent, width, group_tokens", [(80, 5, 500), (50, 2, 2**15)])
def test_large_clusters_boilerplate_and_edge_case_rows_match_brute_force(
    spark, percent, width, group_tokens
):
    rng = random.Random(7)
    base_text = random_text(rng, 150)
    boilerplate = random_text(rng, 60)
    long_text = random_text(rng, 100_000)
    texts = [
        replace_random_words(rng, base_text, rng.randint(1, 5)) for _ in range(150)
    ]
    texts += [
        f"{boilerplate} {random_text(rng, rng.randint(1, 25))}" for _ in range(60)
    ]
    texts += itertools.accumulate(
        range(40),
        lambda t, _: replace_random_words(rng, t, 2),
        initial=random_text(rng, 100),
    )
    texts += [" ".join(rng.choices("abc", k=rng.randint(1, 9))) for _ in range(80)]
    texts += [
        None,
        None,
        "",
        " \n",
        "Two  WORDS",
        "two\twords",
        "É",
        "é",
        long_text,
        replace_random_words(rng, long_text, 9),
    ]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts),
        (None, base_text),
        (None, "alone"),
        (7, boilerplate),
        (7, boilerplate),
    ]
    docs = make_documents_df(spark, rows).selectExpr(
        "*", "1 AS size", "2 AS component_id"
    )
    result = jaccard_components(docs, percent / 100, width, group_tokens)
    assert collect_sorted_tuples(result, *COLUMNS) == brute_force_components(
        rows, percent, width
    )


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    text = random_text(random.Random(8), 50)
    rows = [
        (2, text),
        (2, text),
        (5, text + " more"),
        (6, None),
        (7, ""),
        (None, "no id"),
    ]
    deduped_df = drop_near_duplicates(
        make_documents_df(spark, rows).selectExpr("*", "'x' AS row")
    )
    assert collect_sorted_tuples(deduped_df) == [
        (2, text, "x"),
        (6, None, "x"),
        (7, "", "x"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert jaccard_components(make_documents_df(spark, [])).count() == 0


def test_query_matches_brute_force(spark, tiny_tables):
    docs = queries.read_corpus_table(spark, tiny_tables, "documents").select(
        "doc_id", "text"
    )
    result = queries.near_duplicate_documents(spark, tiny_tables)
    assert collect_sorted_tuples(result, *COLUMNS) == brute_force_components(
        docs.collect()
    )


def test_connected_components_contracts_graphs_too_large_for_one_task(spark):
    rng = random.Random(9)
    edges = [(n, n + 1) for n in range(100)] + [(200, n) for n in range(201, 300)]
    edges += [tuple(rng.sample(range(300, 500), 2)) for _ in range(100)]
    actual = connected_components(
        spark.createDataFrame(edges, EDGE_SCHEMA), 20
    ).collect()
    expected = reference_components(500, edges)
    assert sorted(node for node, _ in actual) == sorted(set(itertools.chain(*edges)))
    assert all(expected[node] == expected[component] for node, component in actual)
    assert len({component for _, component in actual}) == len(
        {expected[n] for n, _ in actual}
    )
