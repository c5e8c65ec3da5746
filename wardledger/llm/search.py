"""Exact BM25 top-k search: an inverted index per shard, scored with corpus-wide statistics.

Shards are built within the input partitions, without a shuffle, so their size is bounded
regardless of skew. Each shard is cross-joined with each size-bounded query block, searched with
`wand`, and returns at most k hits per query. All shards use the same statistics, so merging their
hits gives the global top k.
"""

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.llm import arrays, tasks
from wardledger.llm.texts import PUNCTUATION_DROPPED, Texts
from wardledger.llm.wand import Shard
from wardledger.operators.joins import lookup_join

SHARD_BYTES = 36 * 2**20
QUERY_BLOCK_TERMS = 2**19
# Scores are quantized to integer multiples of this unit.
_SCORE_UNIT = 2.0**-30
_MERGE_FAN_IN = 1024
_NUM_TERM_RANGES = 16
_INDEX_SCHEMA = (
    "doc_ids array<long>, lengths binary, n_words long, "
    "terms array<long>, frequencies array<int>, docs binary, counts binary"
)


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters. A document's score is the sum, over distinct matching query terms, of

    ln(1 + (N - df + 0.5) / (df + 0.5)) * tf * (k1 + 1) / (tf + k1 * (1 - b + b * length / mean)).
    """

    k1: float = 1.2
    b: float = 0.75


def build_index(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Build and materialize an inverted index of `doc_id, text` rows, with one row per shard.

    Terms are lowercased runs of ASCII letters, digits and non-ASCII characters, identified by
    64-bit hashes. Every row is a document, even if its ID is null or duplicated. A null or empty
    text counts towards N and matches nothing; long texts are not truncated.
    """

    def index_partition(batches):
        for shard in tasks.rechunk_batches(batches, budget=shard_bytes):
            yield _build_inverted_index(shard)

    id_col = F.coalesce(F.col("doc_id").cast("long"), F.lit(tasks.NULL_ID)).alias("id")
    shards = tasks.map_batches(
        docs.select(id_col, "text"), index_partition, _INDEX_SCHEMA
    )
    shards = shards.withColumn("shard", F.xxhash64(F.monotonically_increasing_id()))
    return tasks.save_scratch(shards, "index", rows_per_file=1)


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    scoring: Bm25 = Bm25(),
    block_terms: int = QUERY_BLOCK_TERMS,
) -> DataFrame:
    """Return `query_id, rank, doc_id, score` for the top `k` documents per `query_id, text` row.

    Ranks start at 1, and ties are broken by ascending `doc_id`, nulls last. A query returns fewer
    rows if fewer documents share a term with it, so a null or empty query returns none. Duplicate
    query rows each get their own results. Other columns are ignored. Each term's score is rounded
    to single precision.
    """
    n_shards, n_docs, n_words = index.agg(
        F.count("*"), F.sum(F.size("doc_ids")), F.sum("n_words")
    ).first()
    query_blocks = _build_query_blocks(index, queries, n_docs or 0, block_terms)
    # Each task reads one shard and one query block from scratch storage; neither is shuffled.
    shard_block_pairs = index.crossJoin(query_blocks.hint("shuffle_replicate_nl"))
    hits = tasks.map_batches(
        shard_block_pairs,
        functools.partial(_search_shards, k, scoring, (n_words or 1) / (n_docs or 1)),
        "query long, query_id long, shard long, hits array<struct<loss: double, id: long>>",
    )
    top_k = F.slice(F.sort_array(F.flatten(F.collect_list("hits"))), 1, k).alias("hits")
    while n_shards > 1:
        n_shards = -(-n_shards // _MERGE_FAN_IN)
        hits = hits.groupBy(
            "query", "query_id", F.pmod("shard", n_shards).alias("shard")
        ).agg(top_k)
    return hits.select("query_id", F.posexplode("hits")).selectExpr(
        "query_id",
        "pos + 1 AS rank",
        f"nullif(col.id, {tasks.NULL_ID}) AS doc_id",
        "-col.loss AS score",
    )


def _build_postings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (term, document, term frequency) arrays, sorted by term and then document."""
    words = Texts.lower_cased(texts).words(PUNCTUATION_DROPPED, fold_case=False)
    order = arrays.stable_argsort(words.hashes)
    terms = words.hashes[order]
    docs = arrays.offsets_to_segment_ids(words.offsets)[order]
    bounds = arrays.run_offsets(terms, docs)
    return terms[bounds[:-1]], docs[bounds[:-1]], np.diff(bounds)


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def _build_inverted_index(shard: pa.RecordBatch):
    """Index a shard by sorting postings in small chunks and merging one term range at a time."""
    runs_by_range = [[] for _ in range(_NUM_TERM_RANGES)]
    doc_lengths = np.empty(0)
    for chunk in tasks.rechunk_batches([shard], budget=2**19):
        terms, docs, term_freqs = _build_postings(chunk["text"])
        splits = np.searchsorted(
            arrays.assign_buckets(terms, _NUM_TERM_RANGES), range(1, _NUM_TERM_RANGES)
        )
        columns = terms, _downcast(docs + len(doc_lengths)), _downcast(term_freqs)
        for runs, *run in zip(
            runs_by_range, *(np.split(column, splits) for column in columns)
        ):
            runs.append(run)
        doc_lengths = np.append(doc_lengths, np.bincount(docs, term_freqs, len(chunk)))

    def merge_runs(runs: list) -> tuple:
        terms, docs, term_freqs = map(np.concatenate, zip(*runs))
        order = arrays.stable_argsort(terms)
        bounds = arrays.run_offsets(terms[order])
        return (
            terms[order[bounds[:-1]]],
            np.diff(bounds),
            docs[order],
            term_freqs[order],
        )

    terms, doc_freqs, docs, term_freqs = map(
        np.concatenate, zip(*map(merge_runs, runs_by_range))
    )
    return {
        "doc_ids": [shard["id"].to_numpy()],
        "lengths": [doc_lengths.tobytes()],
        "n_words": [int(doc_lengths.sum())],
        "terms": [terms.view(np.int64)],
        "frequencies": [doc_freqs.astype(np.int32)],
        "docs": [docs.tobytes()],
        "counts": [term_freqs.tobytes()],
    }


def _build_query_blocks(
    index: DataFrame, queries: DataFrame, n_docs: int, block_terms: int
) -> DataFrame:
    """Materialize one row per query block, with each query's terms and their corpus-wide IDF."""

    def tokenize(batches):
        for batch in tasks.rechunk_batches(batches):
            terms, query_idx, _ = _build_postings(batch["text"])
            offsets = arrays.lengths_to_offsets(
                np.bincount(query_idx, minlength=len(batch))
            )
            terms = terms[np.argsort(query_idx, kind="stable")].view(np.int64)
            yield {
                "query_id": batch["query_id"],
                "terms": arrays.to_lists(terms, offsets),
            }

    tokenized = tasks.map_batches(
        queries.select("query_id", "text"), tokenize, "query_id long, terms array<long>"
    )
    tokenized = tokenized.withColumn("query", F.monotonically_increasing_id())
    tokenized = tasks.save_scratch(tokenized, "queries")
    n_blocks = (
        1 + (tokenized.agg(F.sum(F.size("terms"))).first()[0] or 0) // block_terms
    )

    shard_terms = index.select(F.inline(F.arrays_zip("terms", "frequencies"))).toDF(
        "term", "frequency"
    )
    doc_freq = F.sum("frequency")
    term_idf = shard_terms.groupBy("term").agg(
        F.log1p((n_docs - doc_freq + 0.5) / (doc_freq + 0.5)).alias("idf")
    )
    query_terms = tokenized.select(
        "query", "query_id", F.explode("terms").alias("term")
    )
    weighted = lookup_join(query_terms, term_idf, ["term"], "inner").groupBy(
        "query", "query_id"
    )
    weighted = weighted.agg(F.collect_list(F.struct("term", "idf")).alias("terms"))
    query_struct = F.expr(
        "struct(query, query_id, terms.term AS term, terms.idf AS idf)"
    )
    grouped = weighted.withColumn(
        "block", F.pmod(F.xxhash64("query"), n_blocks).cast("int")
    )
    grouped = grouped.repartition(n_blocks, "block").groupBy("block")
    query_blocks = grouped.agg(F.collect_list(query_struct).alias("queries")).select(
        "queries"
    )
    return tasks.save_scratch(query_blocks, "query-blocks", rows_per_file=1)


def _search_shards(
    k: int, scoring: Bm25, avg_doc_length: float, batches: Iterator[pa.RecordBatch]
):
    for pair in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
        queries = pair["queries"].flatten()
        query_terms, offsets = arrays.from_lists(queries.field("term"))
        query_terms = query_terms.to_numpy().view(np.uint64)
        shard_terms = pair["terms"].flatten().to_numpy().view(np.uint64)
        if not len(shard_terms):
            continue
        term_idx = np.searchsorted(shard_terms, query_terms)
        in_shard = shard_terms.take(term_idx, mode="clip") == query_terms
        idf = np.zeros(len(shard_terms))
        idf[term_idx[in_shard]] = queries.field("idf").flatten().to_numpy()[in_shard]
        shard = _load_scored_shard(pair, idf, scoring, avg_doc_length)
        terms_by_query = np.split(
            term_idx[in_shard], arrays.lengths_to_offsets(in_shard)[offsets[1:-1]]
        )
        doc_ids, scores = zip(*(shard.top(terms, k) for terms in terms_by_query))
        hits = arrays.to_structs(
            loss=np.concatenate(scores) * -_SCORE_UNIT, id=np.concatenate(doc_ids)
        )
        yield {
            "query": queries.field("query"),
            "query_id": queries.field("query_id"),
            "shard": pa.repeat(pair["shard"][0], len(queries)),
            "hits": arrays.to_lists(
                hits, arrays.lengths_to_offsets(list(map(len, doc_ids)))
            ),
        }


def _load_scored_shard(
    row: pa.RecordBatch, idf: np.ndarray, scoring: Bm25, avg_doc_length: float
) -> Shard:
    doc_freqs = row["frequencies"].flatten().to_numpy()
    offsets = arrays.lengths_to_offsets(doc_freqs)
    buffers = (
        arrays.from_binary(row[name], np.uint8)[0] for name in ("docs", "counts")
    )
    docs, term_freqs = (
        values.view(f"<u{len(values) // offsets[-1]}") for values in buffers
    )
    doc_lengths = arrays.from_binary(row["lengths"], np.float64)[0]
    length_norm = scoring.k1 * (
        1 - scoring.b + scoring.b * doc_lengths / avg_doc_length
    )
    impacts = np.empty(len(docs), np.float32)
    for term_slice in arrays.slice_by_weight(doc_freqs, 2**17):
        postings = slice(offsets[term_slice.start], offsets[term_slice.stop])
        weights = np.repeat(
            idf[term_slice] * (scoring.k1 + 1) / _SCORE_UNIT, doc_freqs[term_slice]
        )
        impacts[postings] = np.ceil(
            weights
            * term_freqs[postings]
            / (term_freqs[postings] + length_norm[docs[postings]])
        )
    return Shard(row["doc_ids"].flatten().to_numpy(), offsets, docs, impacts)
