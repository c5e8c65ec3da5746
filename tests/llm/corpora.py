"""Helpers for building small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession

DOC_SCHEMA = "doc_id long, text string"

# Tokenizer edge cases: contractions, whitespace runs, non-Latin scripts, control characters and long pre-tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "it's they're we've I'm you'll he'd don't 'S 'tis ''s 's's'x x'l'll ?'re\n's",
    "ends with '",
    "s begins the next text",
    "a  b   c \n\n d\t\te \u00a0f\u2003\u3000g\x1c\x85h   ",
    "naïve Straße Привет 世界 こんにちは مرحبا ١٢٣ ½ Ⅷ e\u0301 👩‍👩‍👧",
    "12345 3.14 a1b2 $%&!! <|endoftext|> \x00\x01\x7f",
    "a" * 3000 + " " + "ab" * 700 + "=" * 500 + " " * 300 + "界" * 200,
]


def words(rng: random.Random, count: int) -> list[str]:
    """Generate random words in which any 5-gram is unlikely to repeat."""
    return [
        "".join(rng.choices("abcdefghilmnoprstué", k=rng.randint(2, 9)))
        for _ in range(count)
    ]


def random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(words(rng, n_words))


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with `n_edits` randomly chosen words replaced."""
    tokens = text.split()
    for index in rng.sample(range(len(tokens)), n_edits):
        tokens[index] = words(rng, 1)[0] + "x"
    return " ".join(tokens)


def make_below_threshold_variants(count: int) -> list[str]:
    """Build text variants whose two unique words keep all passages just below the similarity threshold."""
    return [
        " ".join(
            f"own{n}x{pos}" if pos in (25, 45) else f"word{pos}" for pos in range(70)
        )
        for n in range(count)
    ]


def make_documents_df(spark: SparkSession, rows, schema: str = DOC_SCHEMA) -> DataFrame:
    return spark.createDataFrame(list(rows), schema)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic, null-safe order."""
    return sort_rows(df.select(*columns or df.columns).collect())


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def reference_components(n_nodes: int, edges) -> list[int]:
    """Label each node with the smallest node index in its connected component."""
    labels = list(range(n_nodes))
    for left, right in edges:
        low, high = sorted((labels[left], labels[right]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels
