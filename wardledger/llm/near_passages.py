"""Remove passages that are near-duplicates of a passage in an earlier document.

1. `compact_windows` computes a few signatures per passage, each made of several MinHash values.
2. Each window is paired with the earliest window that has the same signature, first within a chunk
   of documents and then across chunks. A very frequent passage therefore shuffles only one window
   per chunk to its bucket, and no bucket needs an all-pairs comparison.
3. An interval join over all signatures merges the collisions of a document pair into candidates.
4. Each candidate is aligned with its source and verified by exact Jaccard similarity.
5. The earliest window of a signature may contain only part of what later windows share. Candidate
   passages with no exact match in a source are therefore matched again on a hash of all their
   shingles.
6. Each document's candidates are merged into regions, and identical regions are deduplicated,
   keeping the earliest. Text not yet removed is queried against the blocks of regions that
   `passage_partners` cannot prune, and verified against each earlier block member that
   `passage_blocks` cannot prune either.

Exact duplicates are never missed. Every window whose signature occurs in two documents belongs to a
candidate (the earliest as a self-match), so the first occurrence of a passage always reaches the
last two steps.
"""

import bisect
import functools
import itertools
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.llm import arrays, tasks
from wardledger.llm.compact_windows import signature_runs
from wardledger.llm.passage_blocks import (
    BLOCK_REGIONS,
    Block,
    find_candidate_blocks,
    copartition_by_block,
    assign_blocks,
)
from wardledger.llm.passage_partners import (
    choose_probes,
    count_earlier_postings,
    pair_with_earliest_postings,
)
from wardledger.llm.texts import Texts, TokenizedBatch

_LOCATION_DTYPE = np.dtype(
    [("id", "<i8"), ("digest", "<i8"), ("start", "<i4"), ("end", "<i4")]
)
_WINDOW_DTYPE = np.dtype([("signature", "<u8"), ("place", _LOCATION_DTYPE)])
_COLLISION_DTYPE = np.dtype([("place", _LOCATION_DTYPE), ("source", _LOCATION_DTYPE)])
_BUCKET_PAYLOAD_SCHEMA = "bucket int, windows binary, collisions binary"
_REGION_SCHEMA = "id long, digest long, start int, excerpt binary"
_REPEAT_SCHEMA = "id long, digest long, start int, end int, source_id long"
_MATCHED_SPAN_SCHEMA = f"{_REPEAT_SCHEMA}, region long, partner long, words array<int>"
_CANDIDATE_SCHEMA = (
    "id long, digest long, start int, end int, "
    "source_id long, source_digest long, source_start int, source_end int"
)
_ADDED_COLUMNS_SCHEMA = (
    "n_words long, n_removed_words long, n_spans long, "
    "spans array<struct<start: long, end: long>>, source_doc_ids array<long>, text string"
)
_IS_SELF_MATCH_SQL = "(id = source_id AND digest = source_digest)"
_TEXT_BYTES_PER_BUCKET = 2**25
_CHUNK_BYTES = 2**23
# The first few postings resolve most duplicates, so start small and grow by this factor per pass.
_POSTING_LIMIT_GROWTH = 16


@dataclass(frozen=True)
class PassageConfig:
    """Settings for near-duplicate passage detection.

    Passages of at least `min_words` words are duplicates if the Jaccard similarity of their word
    shingles is at least `similarity`.

    A passage becomes a candidate when all hashes of any one signature collide. An exact copy
    collides on every signature. With the defaults, a minimum-length passage at similarity 0.8
    becomes a candidate 95% of the time, and recall is higher for longer or more similar passages.
    No passage is removed without verification.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    signatures: int = 3
    hashes_per_signature: int = 2

    @property
    def width(self) -> int:
        """Number of shingles in a minimum-length passage."""
        return self.min_words - self.shingle_words + 1


def remove_near_passages(
    docs: DataFrame,
    passages: PassageConfig = PassageConfig(),
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Remove passages from `text` that duplicate a document with a smaller `doc_id`.

    The first occurrence is kept, as are duplicates within a single document. Words are split on
    ASCII whitespace and compared with ASCII case folding. Exact duplicates are always removed;
    near-duplicates are removed with the probability documented in `PassageConfig`.

    Adds `n_words`, `n_removed_words`, `spans` (the removed byte ranges of the input), `n_spans` and
    `source_doc_ids` (earlier documents that contain those spans). If several documents qualify,
    the one reported can depend on the partitioning.

    Returns one row per input row. Null text becomes empty, and long text is never truncated. Rows
    with the same `doc_id` and text count as one document and get the same result. Other ties are
    broken by a hash of the text, and null ids sort last. The `keep` columns (all by default) are
    passed through, unless their name clashes with an added column.
    """
    passthrough = tasks.PassthroughRows(docs, keep, _ADDED_COLUMNS_SCHEMA)
    buckets = tasks.estimate_bucket_count(docs, _TEXT_BYTES_PER_BUCKET)
    # Sort so that a retried task produces the same chunks.
    sorted_texts = passthrough.texts.sortWithinPartitions("id", "digest")
    windows = tasks.map_batches(
        sorted_texts,
        functools.partial(_emit_signatures, passages, buckets),
        _BUCKET_PAYLOAD_SCHEMA,
    )
    candidates = tasks.save_scratch(_find_collisions(windows, buckets), "candidates")

    texts = passthrough.texts.dropDuplicates(["id", "digest"])
    sources = texts.toDF("source_id", "source_digest", "text")
    excerpt_sql = (
        "substring(CAST(text AS BINARY), source_start + 1, source_end - source_start)"
    )
    with_sources = candidates.hint("merge").join(
        sources, ["source_id", "source_digest"]
    )
    candidates_by_doc = _group_spans_by_document(
        with_sources,
        "source_digest",
        f"if({_IS_SELF_MATCH_SQL}, NULL, {excerpt_sql}) AS excerpt",
    )
    verify = functools.partial(_verify_candidate_batches, passages, buckets)
    with_candidates = texts.join(candidates_by_doc, ["id", "digest"])
    verified = tasks.map_batches(
        with_candidates, verify, f"{_BUCKET_PAYLOAD_SCHEMA}, {_REGION_SCHEMA}"
    )
    verified = tasks.save_scratch(verified, "verified")

    payloads = verified.filter("bucket IS NOT NULL").select(
        "bucket", "windows", "collisions"
    )
    repeats = _find_collisions(payloads, buckets).filter(f"NOT {_IS_SELF_MATCH_SQL}")
    repeats = repeats.select("id", "digest", "start", "end", "source_id")
    repeats = tasks.save_scratch(repeats, "repeats")
    regions = verified.filter("bucket IS NULL").select(
        "id", "digest", "start", "excerpt"
    )
    repeats = _find_remaining_repeats(
        _deduplicate_regions(regions), repeats, passages, buckets
    )
    # Like the candidates, the repeats grow with the corpus, so always use a sort-merge join.
    return passthrough.finish(
        tasks.save_scratch(_group_spans_by_document(repeats), "passages").hint("merge"),
        _remove_spans,
    )


def _find_collisions(payloads: DataFrame, buckets: int) -> DataFrame:
    """Return one row per document span whose windows collide with those of a single source."""
    collisions = tasks.map_buckets(
        payloads,
        functools.partial(_detect_bucket_collisions, buckets),
        _BUCKET_PAYLOAD_SCHEMA,
    )
    return tasks.map_buckets(collisions, _emit_candidates, _CANDIDATE_SCHEMA)


def _deduplicate_regions(regions: DataFrame) -> DataFrame:
    """Drop regions identical to one in an earlier document, and add an increasing `region` id."""
    regions = regions.withColumn("content", F.xxhash64("excerpt"))
    earliest_docs = regions.groupBy("content").agg(
        F.expr("min(struct(id, digest)) AS first")
    )
    earliest_docs = earliest_docs.select("content", "first.*").hint("merge")
    regions = regions.join(earliest_docs, ["content", "id", "digest"], "semi").drop(
        "content"
    )
    sort_columns = ["id", "digest", "start"]
    num_partitions = tasks.get_shuffle_partitions(regions.sparkSession)
    regions = regions.repartitionByRange(
        num_partitions, *sort_columns
    ).sortWithinPartitions(*sort_columns)
    regions = regions.withColumn("region", F.monotonically_increasing_id())
    return tasks.save_scratch(regions, "regions")


def _find_remaining_repeats(
    regions: DataFrame, repeats: DataFrame, passages: PassageConfig, buckets: int
) -> DataFrame:
    """Extend `repeats` until every region is resolved or has exhausted its probes' postings."""
    posting_counts = tasks.save_scratch(
        count_earlier_postings(regions, passages.shingle_words, buckets), "holders"
    )
    members = tasks.save_scratch(assign_blocks(regions, posting_counts), "blocks")
    probe_params = passages.shingle_words, passages.width, passages.similarity
    verify = functools.partial(_verify_block_queries, passages)
    posting_limit = BLOCK_REGIONS
    while True:
        pending = regions.join(
            _group_spans_by_document(repeats).hint("merge"), ["id", "digest"], "left"
        )
        probes = tasks.save_scratch(
            choose_probes(pending, posting_counts, *probe_params), "probes"
        )
        max_postings = probes.agg(F.max("earlier")).first()[0]
        if max_postings is None:
            return repeats
        pairs = pair_with_earliest_postings(
            probes, members.select("region", "counts"), posting_limit
        )
        candidate_blocks = tasks.save_scratch(
            find_candidate_blocks(pairs, members), "visits"
        )
        probes_by_region = probes.groupBy("region").agg(
            F.collect_list("shingle").alias("probes")
        )
        copartitioned = copartition_by_block(
            candidate_blocks,
            pending.join(probes_by_region.hint("merge"), "region"),
            members,
        )
        spans = tasks.map_batches(copartitioned, verify, _MATCHED_SPAN_SCHEMA)
        spans = spans.repartition("region").sortWithinPartitions("region", "partner")
        new_repeats = tasks.map_batches(spans, _keep_earliest_matches, _REPEAT_SCHEMA)
        repeats = repeats.union(tasks.save_scratch(new_repeats, "repeats"))
        if max_postings <= posting_limit:
            return repeats
        regions = regions.join(
            probes.filter(F.col("earlier") > posting_limit), "region", "semi"
        )
        posting_limit *= _POSTING_LIMIT_GROWTH


def _verify_block_queries(passages: PassageConfig, batches: Iterator[pa.RecordBatch]):
    """Index each block once, then stream its query regions against it in chunks."""

    def iter_keyed_slices():
        for batch in tasks.rechunk_batches(batches, "excerpt", 2**20):
            keys = [np.asarray(batch[name]) for name in ("block", "share", "visiting")]
            for start, end in itertools.pairwise(arrays.run_offsets(*keys).tolist()):
                yield tuple(key[start] for key in keys), batch[start:end]

    for (*_, is_query), group in itertools.groupby(
        iter_keyed_slices(), lambda item: item[0]
    ):
        if not is_query:
            members = pa.Table.from_batches(rows for _, rows in group).combine_chunks()
            shingles = (
                Texts.of(members["excerpt"]).words().shingles(passages.shingle_words)
            )
            block = Block(*shingles, passages.width, passages.similarity)
            continue
        for _, queries in group:
            yield _query_block(queries, members, block, passages)


def _query_block(
    queries: pa.RecordBatch, members: pa.Table, block: Block, passages: PassageConfig
) -> tasks.Columns:
    """Check each query's candidates in order, and return the spans that remove new `words`."""
    texts = Texts.of(queries["excerpt"])
    words = texts.words()
    shingles, offsets = words.shingles(passages.shingle_words)
    probes, probe_offsets = arrays.from_lists(queries["probes"])
    probes = probes.to_numpy().view(np.uint64)
    spans = []
    newly_removed = []
    region, doc_id, digest = (
        members[name].to_numpy() for name in ("region", "id", "digest")
    )
    rows = queries.select(["region", "id", "digest", "start", "found"]).to_pylist()
    for i, row in enumerate(rows):
        word_slice = slice(*words.offsets[i : i + 2])
        doc_offset = texts.offsets[i] - row["start"]
        starts = words.starts[word_slice] - doc_offset
        ends = words.ends[word_slice] - doc_offset
        query_shingles = shingles[offsets[i] : offsets[i + 1]]
        keep_mask = np.ones(len(starts), bool)
        for removed_span in row["found"] or []:
            keep_mask[
                slice(
                    *starts.searchsorted((removed_span["start"], removed_span["end"]))
                )
            ] = False
        candidates = block.holders(probes[probe_offsets[i] : probe_offsets[i + 1]])
        candidates = candidates[region[candidates] < row["region"]]
        candidates = candidates[
            (doc_id[candidates] != row["id"]) | (digest[candidates] != row["digest"])
        ]
        for member_idx in block.sources(query_shingles, keep_mask, candidates):
            member_shingles = block.shingles_of(member_idx)
            for start, end in find_similar_spans(
                query_shingles.tolist(), member_shingles.tolist(), passages
            ):
                end += passages.shingle_words - 1
                if keep_mask[start:end].any():
                    newly_removed.append(
                        (start + np.flatnonzero(keep_mask[start:end])).tolist()
                    )
                    spans.append((i, member_idx, starts[start], ends[end - 1]))
                    keep_mask[start:end] = False
    query_idx, member_idx, span_starts, span_ends = (
        np.array(spans, np.int64).reshape(-1, 4).T.copy()
    )
    keys = {name: queries[name].take(query_idx) for name in ("id", "digest", "region")}
    sources = {"source_id": doc_id[member_idx], "partner": region[member_idx]}
    return (
        keys
        | sources
        | {"start": span_starts, "end": span_ends, "words": newly_removed}
    )


def _keep_earliest_matches(batches: Iterator[pa.RecordBatch]):
    """Across all blocks, keep only spans that remove a word no earlier partner region removes."""
    current_region, removed_words = None, set()
    for batch in batches:
        keep_mask = []
        for region, words in zip(batch["region"].to_pylist(), batch["words"]):
            if region != current_region:
                current_region, removed_words = region, set()
            previous_count = len(removed_words)
            removed_words.update(words.values.to_numpy().tolist())
            keep_mask.append(len(removed_words) > previous_count)
        yield dict(zip(batch.column_names, batch.filter(pa.array(keep_mask)).columns))


def _group_spans_by_document(spans: DataFrame, *extra_fields: str) -> DataFrame:
    fields = ", ".join(["start", "end", "source_id", *extra_fields])
    return spans.groupBy("id", "digest").agg(
        F.expr(f"collect_list(struct({fields})) AS found")
    )


def _emit_signatures(
    passages: PassageConfig, buckets: int, batches: Iterator[pa.RecordBatch]
):
    """Emit each chunk's earliest window per signature to its bucket; pair the rest map-side."""
    seeds = np.arange(
        1, passages.signatures * passages.hashes_per_signature + 1, dtype=np.uint64
    )
    seeds = arrays.mix64(seeds * arrays.GOLDEN_GAMMA).reshape(passages.signatures, -1)
    for chunk in tasks.rechunk_batches(batches, budget=_CHUNK_BYTES):
        chunk = chunk.filter(
            arrays.run_start_mask(chunk["id"].to_numpy(), chunk["digest"].to_numpy())
        )
        parts = tasks.rechunk_batches([chunk], budget=2**19)
        windows = np.concatenate(
            [_build_signature_windows(part, passages, seeds) for part in parts]
        )
        yield from _partition_windows(windows, buckets)


def _partition_windows(windows: np.ndarray, buckets: int):
    earliest, collisions = _pair_with_earliest(windows)
    yield tasks.pack_buckets(
        arrays.assign_buckets(earliest["signature"], buckets), windows=earliest
    )
    yield _bucket_by_document(_merge_overlapping_collisions(collisions), buckets)


class _ShingledBatch:
    """Shingles for a batch of documents. A passage is identified by its first shingle's index."""

    def __init__(self, docs: pa.RecordBatch, passages: PassageConfig):
        self._docs, self._passages = docs, passages
        self._texts = Texts.of(docs["text"])
        self._words = self._texts.words()
        self.shingles, self.offsets = self._words.shingles(passages.shingle_words)
        self._to_word = self._words.offsets - self.offsets

    def places(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Return the document key and byte range of each run of passages."""
        doc_idx = np.searchsorted(self.offsets, first, "right") - 1
        word_shift = self._to_word[doc_idx]
        doc_offsets = self._texts.offsets[doc_idx]
        locations = np.empty(len(doc_idx), _LOCATION_DTYPE)
        for field in ("id", "digest"):
            locations[field] = self._docs[field].to_numpy()[doc_idx]
        locations["start"] = self._words.starts[first + word_shift] - doc_offsets
        locations["end"] = (
            self._words.ends[last + word_shift + self._passages.min_words - 1]
            - doc_offsets
        )
        return locations

    def windows(
        self, signature: np.ndarray, first: np.ndarray, last: np.ndarray
    ) -> np.ndarray:
        windows = np.empty(len(signature), _WINDOW_DTYPE)
        windows["signature"], windows["place"] = signature, self.places(first, last)
        return windows

    def regions(self, first: np.ndarray, last: np.ndarray) -> tasks.Columns:
        """Return the text of each run of passages as `_REGION_SCHEMA` columns."""
        locations = self.places(first, last)
        doc_offsets = self._texts.offsets[
            np.searchsorted(self.offsets, first, "right") - 1
        ]
        byte_ranges = zip(
            (doc_offsets + locations["start"]).tolist(),
            (doc_offsets + locations["end"]).tolist(),
        )
        columns = {
            field: locations[field].copy() for field in ("id", "digest", "start")
        }
        return columns | {
            "excerpt": [self._texts.data[start:end] for start, end in byte_ranges]
        }

    def shingle_ranges(
        self, spans: pa.Array, doc_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        word_starts, word_ends = _byte_spans_to_word_ranges(
            self._texts, self._words, spans, doc_idx
        )
        overlap = self._passages.shingle_words - 1
        return (
            word_starts - self._to_word[doc_idx],
            word_ends - self._to_word[doc_idx] - overlap,
        )


def _byte_spans_to_word_ranges(
    texts: Texts, words: TokenizedBatch, spans: pa.Array, doc_idx: np.ndarray
):
    """Convert document-relative byte spans to start and end word indices within the batch."""
    return tuple(
        np.searchsorted(
            words.starts, texts.offsets[doc_idx] + spans.field(bound).to_numpy()
        )
        for bound in ("start", "end")
    )


def _build_signature_windows(
    docs: pa.RecordBatch, passages: PassageConfig, seeds: np.ndarray
) -> np.ndarray:
    """Return a window (signature and byte range) per run of passages that share a signature."""
    batch = _ShingledBatch(docs, passages)
    runs = [
        signature_runs(batch.shingles, batch.offsets, passages.width, signature_seeds)
        for signature_seeds in seeds
    ]
    return batch.windows(*map(np.concatenate, zip(*runs)))


def _pair_with_earliest(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the windows of each signature's earliest document, and collisions with the first one.

    If a signature occurs in several documents, every one of its windows yields a collision,
    including those of the earliest document.
    """
    order = arrays.stable_argsort(np.ascontiguousarray(windows["signature"]))
    is_group_start = arrays.run_start_mask(windows["signature"][order])
    is_shared = ~(is_group_start & np.roll(is_group_start, -1))
    rows = order[is_shared]
    group_ids = np.cumsum(is_group_start[is_shared]) - 1
    locations = windows.take(rows)["place"]
    order = np.lexsort(
        (locations["start"], locations["digest"], locations["id"], group_ids)
    )
    rows = rows[order]
    locations = locations.take(order)
    sources = locations.take(arrays.run_offsets(group_ids)[group_ids])
    is_later_doc = (locations["id"] != sources["id"]) | (
        locations["digest"] != sources["digest"]
    )
    is_collision = np.isin(group_ids, group_ids[is_later_doc], kind="table")
    collisions = np.empty(is_collision.sum(), _COLLISION_DTYPE)
    collisions["place"], collisions["source"] = (
        locations[is_collision],
        sources[is_collision],
    )
    return np.delete(windows, rows[is_later_doc]), collisions


def _bucket_by_document(collisions: np.ndarray, buckets: int):
    doc_id, digest = (
        collisions["place"][field].astype(np.uint64) for field in ("id", "digest")
    )
    doc_hash = arrays.mix64(arrays.mix64(doc_id) + digest)
    return tasks.pack_buckets(
        arrays.assign_buckets(doc_hash, buckets), collisions=collisions
    )


def _detect_bucket_collisions(buckets: int, payloads: pa.Table):
    _, cross_chunk = _pair_with_earliest(
        arrays.from_binary(payloads["windows"], _WINDOW_DTYPE)[0]
    )
    within_chunk = arrays.from_binary(payloads["collisions"], _COLLISION_DTYPE)[0]
    yield _bucket_by_document(np.concatenate([cross_chunk, within_chunk]), buckets)


def _merge_overlapping_collisions(collisions: np.ndarray) -> np.ndarray:
    """Merge collisions of the same (document, source) pair that overlap in the document."""

    def get_pair_keys(rows: np.ndarray) -> list[np.ndarray]:
        return [
            rows[side][field]
            for side in _COLLISION_DTYPE.names
            for field in ("id", "digest")
        ]

    ordered = collisions.take(
        np.lexsort((collisions["place"]["start"], *get_pair_keys(collisions)))
    )
    pair_offsets = np.cumsum(arrays.run_start_mask(*get_pair_keys(ordered))) << 32
    starts = pair_offsets + ordered["place"]["start"]
    ends = pair_offsets + ordered["place"]["end"]
    group_starts = np.searchsorted(starts, arrays.merge_intervals(starts, ends)[0])
    merged = ordered.take(group_starts)
    for side in _COLLISION_DTYPE.names:
        merged[side]["start"] = np.minimum.reduceat(
            ordered[side]["start"], group_starts
        )
        merged[side]["end"] = np.maximum.reduceat(ordered[side]["end"], group_starts)
    return merged


def _emit_candidates(payloads: pa.Table):
    merged = _merge_overlapping_collisions(
        arrays.from_binary(payloads["collisions"], _COLLISION_DTYPE)[0]
    )
    yield {
        prefix + field: np.ascontiguousarray(merged[side][field])
        for side, prefix in (("place", ""), ("source", "source_"))
        for field in _LOCATION_DTYPE.names
    }


def _verify_candidate_batches(
    passages: PassageConfig, buckets: int, batches: Iterator[pa.RecordBatch]
):
    for docs in tasks.rechunk_batches(batches, budget=2**20):
        repeats, unresolved_windows, regions = _check_candidates(docs, passages)
        yield _bucket_by_document(repeats, buckets)
        yield from _partition_windows(unresolved_windows, buckets)
        yield regions


def _check_candidates(
    docs: pa.RecordBatch, passages: PassageConfig
) -> tuple[np.ndarray, np.ndarray, tasks.Columns]:
    """Return the verified repeats, plus the windows and regions with no exact match in a source."""
    batch = _ShingledBatch(docs, passages)
    width = passages.width
    candidates, offsets = arrays.from_lists(docs["found"])
    doc_idx = arrays.offsets_to_segment_ids(offsets)
    starts, ends = batch.shingle_ranges(candidates, doc_idx)
    source_shingles, source_offsets = (
        Texts.of(candidates.field("excerpt")).words().shingles(passages.shingle_words)
    )

    candidate_idx, passage_idx, passage_hashes = _hash_passages(
        batch.shingles, starts, ends, width
    )
    source_idx, _, source_hashes = _hash_passages(
        source_shingles, source_offsets[:-1], source_offsets[1:], width
    )
    is_exact = pc.is_in(
        passage_hashes + candidate_idx.view(np.uint64),
        pa.array(source_hashes + source_idx.view(np.uint64)),
    ).to_numpy(zero_copy_only=False)
    exact_passages = passage_idx[is_exact]
    exact_candidates = candidate_idx[is_exact]
    run_offsets = arrays.run_offsets(
        exact_candidates, exact_passages - np.arange(len(exact_passages))
    )
    spans = list(
        zip(
            exact_candidates[run_offsets[:-1]],
            exact_passages[run_offsets[:-1]],
            exact_passages[run_offsets[1:] - 1],
        )
    )

    # Offset by the document index so that regions of adjacent documents are not merged.
    region_starts, region_ends = arrays.merge_intervals(
        starts + doc_idx, ends + doc_idx
    )
    region_doc_idx = (
        np.searchsorted(
            batch.offsets + np.arange(len(batch.offsets)), region_starts, "right"
        )
        - 1
    )
    regions = set(
        zip(region_starts - region_doc_idx, region_ends - region_doc_idx - width)
    ) - {span[1:] for span in spans}
    regions = batch.regions(*np.array(sorted(regions), np.int64).reshape(-1, 2).T)

    is_unresolved = np.isin(passage_idx, exact_passages, invert=True, kind="table")
    for i in np.unique(
        candidate_idx[is_unresolved & (np.diff(source_offsets) > 0)[candidate_idx]]
    ).tolist():
        query = batch.shingles[starts[i] : ends[i]]
        other = source_shingles[source_offsets[i] : source_offsets[i + 1]]
        for start, end in find_similar_spans(query.tolist(), other.tolist(), passages):
            spans.append((i, starts[i] + start, starts[i] + end - width))

    span_candidates, first, last = np.array(spans, np.int64).reshape(-1, 3).T
    repeats = np.zeros(len(span_candidates), _COLLISION_DTYPE)
    repeats["place"] = batch.places(first, last)
    for field in ("id", "digest"):
        repeats["source"][field] = candidates.field(f"source_{field}").to_numpy()[
            span_candidates
        ]
    unresolved, unique_idx = np.unique(passage_idx[is_unresolved], return_index=True)
    return (
        repeats,
        batch.windows(
            passage_hashes[is_unresolved][unique_idx], unresolved, unresolved
        ),
        regions,
    )


def _hash_passages(
    shingles: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
):
    """Return (range index, first shingle index, shingle hash sum) per passage in the ranges."""
    counts = np.maximum(ends - starts - width + 1, 0)
    passage_starts = arrays.concat_ranges(starts, counts)
    prefix_sums = np.zeros(len(shingles) + 1, np.uint64)
    np.cumsum(shingles, out=prefix_sums[1:])
    return (
        np.repeat(np.arange(len(counts)), counts),
        passage_starts,
        prefix_sums[passage_starts + width] - prefix_sums[passage_starts],
    )


def _remove_spans(texts: Texts, found: pa.Array):
    """Remove the duplicate spans from a batch of texts."""
    repeats, offsets = arrays.from_lists(found)
    doc_idx = arrays.offsets_to_segment_ids(offsets)
    words = texts.words()
    word_starts, word_ends = _byte_spans_to_word_ranges(texts, words, repeats, doc_idx)
    source_ids = repeats.field("source_id").to_pylist()
    sources_by_doc = [
        set(source_ids[start:end])
        for start, end in itertools.pairwise(offsets.tolist())
    ]

    # Offset by the document index so that spans of adjacent documents are not merged.
    word_starts, word_ends = arrays.merge_intervals(
        word_starts + doc_idx, word_ends + doc_idx
    )
    offsets = np.searchsorted(word_starts, words.offsets + np.arange(len(texts) + 1))
    doc_idx = arrays.offsets_to_segment_ids(offsets)
    starts = words.starts[word_starts - doc_idx]
    ends = words.ends[word_ends - doc_idx - 1]
    spans = arrays.to_structs(
        start=starts - texts.offsets[doc_idx], end=ends - texts.offsets[doc_idx]
    )
    ids, id_offsets = arrays.from_lists(
        pa.array(map(sorted, sources_by_doc), pa.list_(pa.int64()))
    )
    ids = pc.if_else(pc.equal(ids, tasks.NULL_ID), None, ids)
    return {
        "n_words": np.diff(words.offsets),
        "n_removed_words": np.diff(
            arrays.lengths_to_offsets(word_ends - word_starts)[offsets]
        ),
        "n_spans": np.diff(offsets),
        "spans": arrays.to_lists(spans, offsets),
        "source_doc_ids": arrays.to_lists(ids, id_offsets),
        "text": texts.without(starts, ends).to_arrow().view(pa.string()),
    }


def find_similar_spans(
    query: list[int], other: list[int], passages: PassageConfig
) -> Iterator[tuple[int, int]]:
    """Yield shingle ranges of `query` that meet the length and similarity thresholds in `other`.

    The ranges cover every qualifying span that starts and ends in an exact match. If `other` has
    duplicate shingles, the matches depend on the alignment direction, so both directions are tried.
    """
    if set(other).isdisjoint(query[passages.width - 1 :]):
        return
    forward_spans = list(_find_aligned_spans(query, other, passages))
    yield from forward_spans
    if forward_spans != [(0, len(query))] and len(set(other)) < len(other):
        for start, end in _find_aligned_spans(query[::-1], other[::-1], passages):
            yield len(query) - end, len(query) - start


def _find_aligned_spans(
    query: list[int], other: list[int], passages: PassageConfig
) -> Iterator[tuple[int, int]]:
    """Yield the longest similar span starting at each exact match, unless it is already covered.

    Adding a shingle to both sides never lowers their similarity, so a span that ends inside a match
    is contained in a similar span that includes the whole match.
    """
    matches = _find_exact_matches(query, other)
    covered_end = 0
    furthest = _find_furthest_matches(query, other, matches, passages.similarity)
    for (start, _, other_start, _), first, last in sorted(
        zip(matches, itertools.count(), furthest)
    ):
        min_end = max(covered_end + 1, start + passages.width)
        if last < first or matches[last][1] < min_end:
            continue
        query_set = set()
        other_set = set()
        union = set()
        end = start
        other_end = other_start
        for _, next_end, match_start, match_end in matches[first : last + 1]:
            query_added = query[end:next_end]
            other_added = other[match_start:other_start] + other[other_end:match_end]
            end = next_end
            other_start = min(other_start, match_start)
            other_end = max(other_end, match_end)
            query_set.update(query_added)
            other_set.update(other_added)
            union.update(query_added, other_added)
            intersection_size = len(query_set) + len(other_set) - len(union)
            if end >= min_end and intersection_size / len(union) >= passages.similarity:
                covered_end = end
        if covered_end >= min_end:
            yield start, covered_end


def _find_furthest_matches(
    query: list[int],
    other: list[int],
    matches: list[tuple[int, int, int, int]],
    similarity: float,
) -> list[int]:
    """For each match, bound the last match a similar span from it can reach. Only for pruning."""
    if len(matches) <= 4:
        return [len(matches) - 1] * len(matches)

    def count_missing_by_prefix(
        shingles: list[int], reference: list[int]
    ) -> np.ndarray:
        positions = dict(zip(shingles, itertools.count()))
        is_missing = np.zeros(len(shingles), bool)
        is_missing[[positions[shingle] for shingle in positions.keys() - reference]] = (
            True
        )
        return arrays.lengths_to_offsets(is_missing)

    # A shingle absent from the other side counts once; all others are assumed to be shared.
    query_slack = (1 - similarity) * np.arange(
        len(query) + 1
    ) - count_missing_by_prefix(query, other)
    other_penalty = similarity * count_missing_by_prefix(other, query)
    starts, ends, other_starts, other_ends = np.array(matches).T
    thresholds = query_slack[starts] - other_penalty[other_starts] - 1e-3
    return arrays.last_index_at_least(
        query_slack[ends] - other_penalty[other_ends], thresholds
    ).tolist()


def _find_exact_matches(
    query: list[int], other: list[int]
) -> list[tuple[int, int, int, int]]:
    """Greedily find maximal equal runs, left to right, as (start, end, other_start, other_end)."""
    positions_by_shingle = defaultdict(list)
    for position, shingle in enumerate(other):
        positions_by_shingle[shingle].append(position)
    matches, end, other_end = [], 0, 0
    for i, shingle in enumerate(query):
        if i < end or shingle not in positions_by_shingle:
            continue
        positions = positions_by_shingle[shingle]
        shift = positions[bisect.bisect_left(positions, other_end) % len(positions)] - i
        start, end = i, i + 1
        while start > max(0, -shift) and query[start - 1] == other[start - 1 + shift]:
            start -= 1
        max_end = min(len(query), len(other) - shift)
        while end < max_end and query[end] == other[end + shift]:
            end += 1
        other_end = end + shift
        matches.append((start, end, start + shift, other_end))
    return matches
