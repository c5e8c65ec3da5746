"""Queries that run each operator with production settings on a folder of Parquet tables.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality, toxic),
`pages` (page_id, url) and `embeddings` (vec_id, embedding, label).
"""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardledger.llm import (
    bpe,
    embedding_dedup,
    exact_repeats,
    jaccard_join,
    near_passages,
    packing,
    quality,
    search,
    toxicity,
    url_filter,
)
from wardledger.llm.training import is_held_out, get_training_labels
from wardledger.llm.url_filter import ALLOW, BLOCK, Rule
from wardledger.llm.vocabulary import get_tokenizer_path

MULTILINGUAL_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
TRAINING_VOCABULARY = "byte_bpe_50k.json"
TRAINING_PACKING = packing.PackingConfig(end_id=1, sequence_length=2048)
QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.3
URL_RULES = (
    Rule(ALLOW, "org/"),
    Rule(BLOCK, "example.org/es/"),
    Rule(BLOCK, "example.org/en/1"),
    Rule(ALLOW, "com/fr/"),
    Rule(BLOCK, "com/de/"),
)

# DuckDB SQL equivalent of `url_verdicts` that does not use an automaton.
URL_VERDICTS_SQL = """
WITH rules(host, path, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'),
           ('example.org', '/en/1', 'block'), ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT parts.*, best.rule, coalesce(best.verdict, 'allow') AS verdict
FROM parts LEFT JOIN LATERAL (
    SELECT rules.host || rules.path AS rule, verdict
    FROM rules
    WHERE ends_with('.' || parts.host, '.' || rules.host) AND starts_with(parts.path, rules.path)
    ORDER BY length(rule) DESC
    LIMIT 1
) AS best ON true
"""


def read_corpus_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(folder, f"{table_name}.parquet"))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and SHA-256 hashes of its token ids and decoded bytes."""
    docs = read_corpus_table(spark, folder, "documents")
    tokenizer_path = get_tokenizer_path(MULTILINGUAL_VOCABULARY)
    return bpe.encode(docs, tokenizer_path, round_trip=True, keep=["doc_id"]).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's host, path, longest matching rule and allow/block verdict."""
    pages = read_corpus_table(spark, folder, "pages")
    return url_filter.apply_url_rules(pages, URL_RULES, keep=["page_id"])


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 BM25 matches in the corpus, querying with every 50th document's full text."""
    docs = read_corpus_table(spark, folder, "documents")
    queries = docs.filter(F.col("doc_id") % 50 == 0).select(
        F.col("doc_id").alias("query_id"), "text"
    )
    return search.search(search.build_index(docs), queries, k=10)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    docs = read_corpus_table(spark, folder, "documents")
    labels = get_training_labels(read_corpus_table(spark, folder, "labels"), "quality")
    model = quality.fit_quality(docs, labels)
    return _select_predictions(
        quality.score_quality(docs, model, keep=["doc_id"]), QUALITY_THRESHOLD
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = read_corpus_table(spark, folder, "documents")
    labels = get_training_labels(read_corpus_table(spark, folder, "labels"), "toxic")
    model = toxicity.fit_toxicity(docs, labels)
    return _select_predictions(
        toxicity.score_toxicity(docs, model, keep=["doc_id"]), TOXICITY_THRESHOLD
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's edges and connected component within its label, at cosine similarity 0.98."""
    embeddings = read_corpus_table(spark, folder, "embeddings")
    return embedding_dedup.embedding_components(embeddings, similarity=0.98)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into sequences with the corpus's source mix and return each piece's position."""
    docs = read_corpus_table(spark, folder, "documents")
    pieces = packing.pack_documents(
        docs, get_tokenizer_path(TRAINING_VOCABULARY), TRAINING_PACKING
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 50 or more words that are near duplicates of an earlier passage."""
    docs = read_corpus_table(spark, folder, "documents")
    return near_passages.remove_near_passages(docs, keep=["doc_id"])


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster at Jaccard similarity 0.8 on 5-word shingles."""
    return jaccard_join.jaccard_components(
        read_corpus_table(spark, folder, "documents")
    )


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Remove exact 400-byte repeats; return each document's removal counts and remaining text hash."""
    docs = read_corpus_table(spark, folder, "documents")
    return exact_repeats.remove_exact_repeats(docs, 400, keep=["doc_id"]).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def _select_predictions(scored_docs: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored_docs.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )
