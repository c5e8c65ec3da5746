"""Build a compact shingle set for each document that preserves all intersection sizes.

A shingle unique to one document only contributes to the set size. Shingles that occur in exactly
the same documents collapse into one token, weighted by the number of shingles. For example, 500
shingles shared by a page and its near-duplicate become one token, so the downstream join shuffles
little data.

Shingles are counted across the corpus in three stages. Each chunk of documents sends its distinct
shingles to hash buckets, tagged with a *holder* ID that identifies the set of documents in the
chunk containing the shingle. Each bucket derives a token ID from all holders of a shingle and sends
token records back to their chunks. Each chunk then maps the tokens to the holders' documents. A
bucket receives a shingle at most once per chunk, regardless of its frequency.
"""

import functools
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.llm import arrays, tasks
from wardledger.llm.texts import Texts

CHUNK_BYTES = 6 * 2**20
_TEXT_BYTES_PER_BUCKET = 2**24
# A global holder ID is the chunk ID followed by this many bits of chunk-local ID.
_LOCAL_DOC_BITS = 24
_TOKEN_RECORD_DTYPE = np.dtype(
    [("holder", "<i4"), ("token", "<u8"), ("frequency", "<i8"), ("weight", "<i4")]
)
_DOCUMENTS_SCHEMA = "documents array<struct<doc_id: long, size: long, digest: long, holders: array<int>>>"
_SETS_SCHEMA = (
    "node long, doc_id long, size long, digest long, "
    "tokens array<long>, weights array<int>, probes int, family long"
)


def build_reduced_sets(
    docs_df: DataFrame, shingle_size: int, similarity: Fraction
) -> DataFrame:
    """Return one row per input row with a unique `node`, `doc_id`, and the set's `size` and `digest`.

    Sets with enough shared shingles to potentially reach `similarity` also have `tokens`, sorted by
    ascending frequency, and their `weights`. `probes` is the prefix length for prefix filtering: two
    similar sets have a common token within their prefixes. `family` is a MinHash of the remaining
    tokens, which similar sets tend to share. For all other sets, `probes` is zero.
    """
    buckets = tasks.estimate_bucket_count(docs_df, _TEXT_BYTES_PER_BUCKET)
    # Sort so that chunk boundaries are deterministic across task retries.
    sorted_df = docs_df.select("doc_id", "text").sortWithinPartitions(
        "doc_id", F.hash("text")
    )
    shingles_df = tasks.map_batches(
        sorted_df,
        functools.partial(_partition_shingles, shingle_size, buckets),
        f"bucket int, shingles binary, holders binary, counts binary, chunk long, {_DOCUMENTS_SCHEMA}",
    )
    schema = f"bucket long, replies binary, {_DOCUMENTS_SCHEMA}"
    tokens_df = tasks.map_buckets(shingles_df, _assign_token_ids, schema)
    return tasks.map_groups(
        tokens_df,
        ["bucket"],
        functools.partial(_assemble_sets, similarity),
        _SETS_SCHEMA,
    )


def _partition_shingles(
    shingle_size: int, buckets: int, batches: Iterator[pa.RecordBatch]
):
    first_chunk_id = TaskContext.get().partitionId() << 16
    for chunk_id, docs in enumerate(
        tasks.rechunk_batches(batches, budget=CHUNK_BYTES), first_chunk_id
    ):
        shingles, doc_idx = _distinct_shingles(docs, shingle_size)
        offsets = arrays.run_offsets(shingles)
        counts = np.diff(offsets)
        holder_ids = doc_idx[offsets[:-1]]

        # Single-document holders use the document index as their ID; multi-document holder IDs follow.
        shared_idx = np.flatnonzero(counts > 1)
        set_hashes = np.add.reduceat(
            _marks(np.arange(len(docs)))[doc_idx], offsets[:-1]
        )[shared_idx]
        _, first_idx, set_ids = np.unique(
            set_hashes, return_index=True, return_inverse=True
        )
        holder_ids[shared_idx], first_idx = len(docs) + set_ids, shared_idx[first_idx]
        members = doc_idx[arrays.concat_ranges(offsets[first_idx], counts[first_idx])]
        members = np.append(np.arange(len(docs)), members)
        doc_holders = np.append(
            np.arange(len(docs)), np.repeat(holder_ids[first_idx], counts[first_idx])
        )
        doc_holders = doc_holders[np.argsort(members)]
        doc_offsets = arrays.lengths_to_offsets(np.bincount(members))

        digests = np.zeros(len(docs), np.uint64)
        np.add.at(digests, doc_idx, shingles)
        doc_metadata = arrays.to_structs(
            doc_id=docs["doc_id"],
            size=np.bincount(doc_idx, minlength=len(docs)),
            digest=digests.view(np.int64),
            holders=arrays.to_lists(doc_holders, doc_offsets),
        )
        yield {
            "bucket": arrays.assign_buckets(_marks(np.array([chunk_id])), buckets),
            "chunk": [chunk_id],
            "documents": arrays.to_lists(doc_metadata, np.array([0, len(docs)])),
        }
        # Sort by holder ID so the holder IDs in each packed row compress well.
        order = arrays.stable_argsort(holder_ids.view(np.uint64) << 32)
        shingles = shingles[offsets[order]]
        yield tasks.pack_buckets(
            arrays.assign_buckets(shingles, buckets),
            shingles=shingles,
            holders=holder_ids[order] | chunk_id << _LOCAL_DOC_BITS,
            counts=counts[order].astype(np.int32),
        )


def _distinct_shingles(
    docs: pa.RecordBatch, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (shingle, document index) pairs, sorted by shingle and then document."""
    shingled_batches = [
        Texts.of(batch["text"]).words().shingles(shingle_size, keep_short=True)
        for batch in tasks.rechunk_batches([docs], budget=2**19)
    ]
    shingles = np.concatenate([hashes for hashes, _ in shingled_batches])
    doc_idx = np.repeat(
        np.arange(len(docs)),
        np.concatenate([np.diff(offsets) for _, offsets in shingled_batches]),
    )
    order = arrays.stable_argsort(shingles)
    shingles = shingles[order]
    doc_idx = doc_idx[order]
    is_distinct = arrays.run_start_mask(shingles, doc_idx)
    return shingles[is_distinct], doc_idx[is_distinct]


def _marks(ids: np.ndarray) -> np.ndarray:
    """Hash each ID so that the sum of the hashes is an order-independent fingerprint of a set of IDs."""
    return arrays.mix64(arrays.mix64(ids.view(np.uint64) + arrays.GOLDEN_GAMMA))


def _assign_token_ids(bucket_rows: pa.Table):
    metadata_rows = bucket_rows.select(["chunk", "documents"]).drop_null()
    yield {"bucket": metadata_rows["chunk"], "documents": metadata_rows["documents"]}

    shingles = arrays.from_binary(bucket_rows["shingles"], np.uint64)[0]
    counts = arrays.from_binary(bucket_rows["counts"], np.int32)[0]
    order = arrays.stable_argsort(shingles)
    is_run_start = arrays.run_start_mask(shingles[order])
    is_shared = ~(is_run_start & np.roll(is_run_start, -1)) | (counts > 1)[order]
    order = order[is_shared]
    run_starts = np.flatnonzero(is_run_start[is_shared])
    holder_ids = arrays.from_binary(bucket_rows["holders"], np.int64)[0][order]
    shingle_idx = np.cumsum(is_run_start[is_shared]) - 1
    token_ids = np.add.reduceat(_marks(holder_ids), run_starts)[shingle_idx]
    frequencies = np.add.reduceat(counts[order].astype(np.int64), run_starts)[
        shingle_idx
    ]

    order = np.lexsort((token_ids, holder_ids))
    offsets = arrays.run_offsets(holder_ids[order], token_ids[order])
    first_idx = order[offsets[:-1]]
    records = np.empty(len(first_idx), _TOKEN_RECORD_DTYPE)
    chunk_ids, records["holder"] = np.divmod(
        holder_ids[first_idx], 1 << _LOCAL_DOC_BITS
    )
    records["token"], records["frequency"] = (
        token_ids[first_idx],
        frequencies[first_idx],
    )
    records["weight"] = np.diff(offsets)
    yield tasks.pack_buckets(chunk_ids, replies=records)


def _assemble_sets(similarity: Fraction, chunk_rows: pa.Table):
    """Build the reduced shingle sets for the documents in one chunk."""
    docs = arrays.from_lists(chunk_rows["documents"])[0]
    sizes = docs.field("size").to_numpy()
    records = arrays.from_binary(chunk_rows["replies"], _TOKEN_RECORD_DTYPE)[0]
    records = records.take(np.lexsort((records["token"], records["holder"])))
    run_starts = arrays.run_offsets(records["holder"], records["token"])[:-1]
    tokens = records.take(run_starts)
    tokens["weight"] = np.add.reduceat(records["weight"], run_starts)

    holder_ids, offsets = arrays.from_lists(docs.field("holders"))
    holder_ids, doc_idx = holder_ids.to_numpy(), arrays.offsets_to_segment_ids(offsets)
    starts, ends = (
        np.searchsorted(tokens["holder"], holder_ids, side)
        for side in ("left", "right")
    )
    cum_weights = arrays.lengths_to_offsets(tokens["weight"])
    shared_counts = np.add.reduceat(
        cum_weights[ends] - cum_weights[starts], offsets[:-1]
    )
    min_overlap = -(-sizes * similarity.numerator // similarity.denominator)
    counts = np.where((shared_counts >= min_overlap)[doc_idx], ends - starts, 0)
    tokens, doc_idx = tokens.take(arrays.concat_ranges(starts, counts)), np.repeat(
        doc_idx, counts
    )
    tokens = tokens.take(np.lexsort((tokens["token"], tokens["frequency"], doc_idx)))
    offsets = arrays.lengths_to_offsets(np.bincount(doc_idx, minlength=len(docs)))

    # Prefix filter: a token is a probe if the total weight from it onward meets the minimum overlap.
    token_ids = np.ascontiguousarray(tokens["token"])
    weights = np.ascontiguousarray(tokens["weight"])
    cum_weights = arrays.lengths_to_offsets(weights)
    is_probe = (
        cum_weights[offsets[doc_idx + 1]] - cum_weights[:-1] >= min_overlap[doc_idx]
    )
    probe_counts = np.bincount(doc_idx[is_probe], minlength=len(docs))
    minhash_keys = (
        -np.log1p(-(arrays.mix64(token_ids) >> 11).astype(float) / 2**53) / weights
    )
    minhash_keys[
        np.arange(len(doc_idx)) < offsets[doc_idx] + probe_counts[doc_idx] - 1
    ] = np.inf
    minhashes = np.zeros(len(docs), np.uint64)
    minhashes[probe_counts > 0] = token_ids[
        np.lexsort((minhash_keys, doc_idx))[offsets[:-1][probe_counts > 0]]
    ]
    return {
        "node": np.arange(len(docs))
        | chunk_rows["bucket"][0].as_py() << _LOCAL_DOC_BITS,
        "doc_id": docs.field("doc_id"),
        "size": sizes,
        "digest": docs.field("digest"),
        "tokens": arrays.to_lists(token_ids.view(np.int64), offsets),
        "weights": arrays.to_lists(weights, offsets),
        "probes": probe_counts,
        "family": minhashes.view(np.int64),
    }
