import random
import re

import duckdb
import pyarrow as pa
import pytest

from tests.llm.corpora import collect_sorted_tuples, make_documents_df, sort_rows
from wardledger.llm import queries
from wardledger.llm.texts import Texts
from wardledger.llm.url_filter import (
    ALLOW,
    BLOCK,
    ShiftAndAutomaton,
    Rule,
    apply_url_rules,
)

# The rules and sites are synthetic test data.
RULES = [
    Rule(ALLOW, "org/"),
    Rule(BLOCK, "example.org/es/"),
    Rule(BLOCK, "*bets*.net"),
    Rule(ALLOW, "tie.io/a?"),
    Rule(BLOCK, "tie.io/?b"),
]
CASES = [
    (
        "https://WWW.Example.ORG/es/1?x#y",
        "www.example.org",
        "/es/1",
        "example.org/es/",
        BLOCK,
    ),
    ("https://example.org/ES/1", "example.org", "/ES/1", "org/", ALLOW),
    ("https://notexample.org/es/1", "notexample.org", "/es/1", "org/", ALLOW),
    ("https://a.com/x.example.org/es/", "a.com", "/x.example.org/es/", None, ALLOW),
    ("https://example.org?next=/es/", "example.org", "", None, ALLOW),
    ("http://m.free-bets.net", "m.free-bets.net", "", "*bets*.net", BLOCK),
    ("http://bets.network/", "bets.network", "/", None, ALLOW),
    ("http://tie.io/ab", "tie.io", "/ab", "tie.io/?b", BLOCK),
    ("http://É.tie.io/界b\nc", "É.tie.io", "/界b\nc", "tie.io/?b", BLOCK),
    ("a://b://org/", "b:", "//org/", None, ALLOW),
    ("http://" + "a." * 5000 + "org/", "a." * 5000 + "org", "/", "org/", ALLOW),
    ("example.org/es/", "", "", None, ALLOW),
    ("", "", "", None, ALLOW),
    (None, "", "", None, ALLOW),
    (None, "", "", None, ALLOW),
]


def test_longest_matching_rule_determines_verdict(spark):
    pages = make_documents_df(
        spark, [(case[0], "old") for case in CASES], "url string, host string"
    )
    assert collect_sorted_tuples(apply_url_rules(pages, RULES)) == sort_rows(CASES)


def test_empty_rules_use_default_and_empty_input_returns_no_rows(spark):
    pages = make_documents_df(spark, [("http://a.org/",)], "url string")
    assert collect_sorted_tuples(
        apply_url_rules(pages, [], default=BLOCK), "rule", "verdict"
    ) == [(None, BLOCK)]
    assert apply_url_rules(pages.limit(0), RULES).count() == 0


def test_rejects_unknown_verdict():
    with pytest.raises(ValueError, match="verdict"):
        Rule("maybe", "org/")


def test_globs_spanning_many_machine_words_match_equivalent_regexes():
    rng = random.Random(1)
    globs = [
        "".join(rng.choices("abé./*?", [4, 4, 2, 2, 2, 2, 1], k=7)) for _ in range(300)
    ]
    texts = ["".join(rng.choices("abé./", k=rng.randint(0, 9))) for _ in range(5000)]

    def glob_to_regex(glob: str) -> re.Pattern:
        host, slash, path = glob.replace(".", r"\.").partition("/")
        host = host.replace("?", "[^/]").replace("*", "[^/]*")
        return re.compile(host + slash + path.replace("?", ".").replace("*", ".*"))

    patterns = list(map(glob_to_regex, globs))
    expected = [
        next((n for n, p in enumerate(patterns) if p.fullmatch(t)), 300) for t in texts
    ]
    actual = ShiftAndAutomaton([[glob] for glob in globs]).first_match(
        Texts.of(pa.array(texts))
    )
    assert actual.tolist() == expected
    assert len(set(expected)) > 50


def test_query_matches_reference_sql(spark, small_tables, tmp_path):
    pages = queries.read_corpus_table(spark, small_tables, "pages").select(
        "page_id", "url"
    )
    pages = pages.union(
        make_documents_df(spark, [(None, case[0]) for case in CASES], pages.schema)
    )
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    expected = (
        duckdb.connect()
        .register("pages", pages.toArrow())
        .sql(queries.URL_VERDICTS_SQL)
    )
    result = queries.url_verdicts(spark, str(tmp_path))
    assert (result.columns, collect_sorted_tuples(result)) == (
        expected.columns,
        sort_rows(expected.fetchall()),
    )
