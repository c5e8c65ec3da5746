"""Exact substring deduplication: remove repeated fixed-length byte strings via sharded suffix arrays.

A suffix array of the corpus would be many times its size, so Spark first co-locates the suffixes
that can share a long prefix. Each window of `length` bytes has an anchor: the bytes starting at its
minimizer (smallest 8-byte hash). Equal windows have equal anchors, so windows whose anchor occurs
only once are never sorted or even shuffled. Consecutive windows with the same anchor are shuffled
as a single excerpt, and each shard of excerpts is sorted blockwise by `suffix_array`.
"""

import functools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.llm import arrays, tasks
from wardledger.llm.suffix_array import find_repeated_prefixes
from wardledger.llm.texts import Texts, sliding_uint64
from wardledger.operators.joins import lookup_join

SHARD_BYTES = 2**20
# Texts longer than this are scanned for anchors in chunks.
_SCAN_CHUNK_BYTES = 2**20
_ADDED_COLUMNS_SCHEMA = (
    "n_bytes long, n_removed long, n_spans long, "
    "spans array<struct<start: long, end: long>>, kept binary"
)
_TEXT_KEY = ["id", "digest"]
_EXCERPT_KEY = ["anchor", "fingerprint"]


def remove_exact_repeats(
    docs: DataFrame,
    length: int = 400,
    max_excerpts_per_anchor: int = 10_000,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Remove every byte covered by a substring of `length` bytes that occurs more than once.

    All occurrences are removed, including overlapping ones and those within a single document.
    Matches never cross document boundaries. Adds `n_bytes`, `n_removed`, the maximal removed
    `spans`, their count `n_spans`, and `kept`, the remaining UTF-8 bytes, which may be split
    mid-character.

    Returns one row per input row. Null text is treated as empty, and long texts are not truncated.
    Duplicate rows count as repeats of each other, and `doc_id` may be null or non-unique. The
    `keep` columns (all by default) are passed through, unless an added column has the same name.
    `max_excerpts_per_anchor` bounds per-task memory and does not affect the result.
    """
    if length < 8:
        raise ValueError("Repeats must be at least 8 bytes long")
    rows = tasks.PassthroughRows(docs, keep, _ADDED_COLUMNS_SCHEMA)
    spans = _find_repeated_spans(
        rows.texts, length, max(8, length // 2), max_excerpts_per_anchor
    )
    spans_by_text = spans.groupBy(*_TEXT_KEY).agg(
        F.collect_list(F.struct("start", "end")).alias("found")
    )
    return rows.finish(spans_by_text, _remove_spans)


def _find_repeated_spans(
    texts: DataFrame, length: int, anchor_bytes: int, max_excerpts: int
) -> DataFrame:
    """Return `start, end` spans that cover exactly the repeats in the `id, digest, text` rows."""
    find_excerpts = functools.partial(_find_excerpts, length, anchor_bytes)
    schema = "id long, digest long, start int, size int, extra int, anchor long, fingerprint long"
    locations = tasks.save_scratch(
        tasks.map_batches(texts, find_excerpts, schema), "anchors"
    )
    copies = F.sum(F.when(F.col("extra") > 0, 2).otherwise(1)).alias("copies")
    shared_anchors = (
        locations.groupBy("anchor").agg(copies).filter("copies > 1").select("anchor")
    )
    locations = tasks.save_scratch(
        lookup_join(locations, shared_anchors, ["anchor"], "semi"), "shared-anchors"
    )

    # Deduplicate and count excerpts, so a passage found in many documents is sorted only once.
    example = F.min(F.struct(*_TEXT_KEY, "start", "size")).alias("example")
    excerpts = (
        locations.groupBy(*_EXCERPT_KEY)
        .agg(copies, example)
        .select(*_EXCERPT_KEY, "copies", "example.*")
    )
    excerpts = excerpts.join(texts.dropDuplicates(_TEXT_KEY), _TEXT_KEY)
    excerpt_text = F.expr("substring(CAST(text AS BINARY), start + 1, size)").alias(
        "text"
    )
    excerpts = tasks.save_scratch(
        excerpts.select(*_EXCERPT_KEY, "copies", excerpt_text), "excerpts"
    )

    excerpt_spans = _find_spans_in_excerpts(
        excerpts, length, anchor_bytes, max_excerpts
    )
    excerpt_spans = excerpt_spans.withColumnsRenamed({"start": "low", "end": "high"})
    return lookup_join(locations, excerpt_spans, _EXCERPT_KEY, "inner").selectExpr(
        *_TEXT_KEY, "start + low AS start", "start + high + extra AS end"
    )


def _find_spans_in_excerpts(
    excerpts: DataFrame, length: int, anchor_bytes: int, max_excerpts: int
) -> DataFrame:
    """Return the repeated spans of each distinct excerpt.

    Excerpts of skewed anchors (those with more than `max_excerpts` excerpts) are processed
    recursively as a separate corpus with longer anchors. The recursion terminates because an anchor
    that spans a whole window has only one excerpt.
    """
    anchor_counts = excerpts.groupBy("anchor").count()
    skewed_anchors = tasks.save_scratch(
        anchor_counts.filter(F.col("count") > max_excerpts).select("anchor"), "crowded"
    )
    num_partitions = tasks.get_shuffle_partitions(excerpts.sparkSession)

    def find_spans(df: DataFrame) -> DataFrame:
        shards = df.repartition(num_partitions, "anchor").sortWithinPartitions("anchor")
        schema = "anchor long, fingerprint long, start long, end long"
        return tasks.map_batches(
            shards, functools.partial(_find_repeats_in_shards, length), schema
        )

    if skewed_anchors.isEmpty():
        return find_spans(excerpts)
    corpus = lookup_join(excerpts, skewed_anchors, ["anchor"], "semi")
    corpus = corpus.withColumns({"id": F.col("anchor"), "digest": F.col("fingerprint")})
    corpus = tasks.save_scratch(corpus, "crowded-excerpts")
    next_anchor_bytes = length - (length - anchor_bytes) // 8
    skewed_spans = _find_repeated_spans(
        corpus.select(*_TEXT_KEY, "text"), length, next_anchor_bytes, max_excerpts
    )
    skewed_spans = skewed_spans.join(corpus, _TEXT_KEY).select(
        *_EXCERPT_KEY, "start", "end"
    )
    full_spans = corpus.filter("copies > 1").selectExpr(
        *_EXCERPT_KEY, "0L AS start", "length(text) AS end"
    )
    return (
        find_spans(lookup_join(excerpts, skewed_anchors, ["anchor"], "anti"))
        .union(skewed_spans)
        .union(full_spans)
    )


def _find_excerpts(length: int, anchor_bytes: int, batches: Iterator[pa.RecordBatch]):
    """Yield the location and hashes of every excerpt.

    Periodic text produces a run of identical excerpts. Each run is collapsed into one row, which
    covers `extra` bytes beyond its first excerpt.
    """
    for batch in tasks.rechunk_batches(batches, budget=2**18):
        texts = Texts.of(batch["text"])
        for chunk_start in range(0, len(texts.data), _SCAN_CHUNK_BYTES):
            data = texts.data[
                chunk_start : chunk_start + _SCAN_CHUNK_BYTES + length - 1
            ]
            offsets = texts.offsets - chunk_start
            bounds = offsets.clip(0, len(data))
            starts = arrays.concat_ranges(
                bounds[:-1], np.maximum(np.diff(bounds) - length + 1, 0)
            )
            anchors = _find_minimizers(data, length - anchor_bytes + 1)[starts]
            runs = arrays.run_offsets(anchors)
            starts = starts[runs[:-1]]
            anchors = anchors[runs[:-1]]
            sizes, doc_idx = (
                np.diff(runs) + length - 1,
                np.searchsorted(offsets, starts, "right") - 1,
            )
            fingerprints = _compute_fingerprints(data, starts, starts + sizes)
            runs = arrays.run_offsets(doc_idx, fingerprints)
            first, last = runs[:-1], runs[1:] - 1
            yield {name: batch[name].take(doc_idx[first]) for name in _TEXT_KEY} | {
                "start": starts[first] - offsets[doc_idx[first]],
                "size": sizes[first],
                "extra": starts[last] - starts[first],
                "anchor": _compute_fingerprints(
                    data, anchors[first], anchors[first] + anchor_bytes
                ),
                "fingerprint": fingerprints[first],
            }


def _find_minimizers(data: bytes, width: int) -> np.ndarray:
    """Return the position of the leftmost minimum 8-byte hash in each window of `width` positions."""
    minima = sliding_uint64(data) * arrays.GOLDEN_GAMMA
    minima.view(np.uint32)[::2] = np.arange(len(minima), dtype=np.uint32)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return minima.view(np.uint32)[::2]


def _compute_fingerprints(
    data: bytes, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    slices = (data[start:end] for start, end in zip(starts.tolist(), ends.tolist()))
    return np.fromiter(map(xxhash.xxh3_64_intdigest, slices), np.uint64).view(np.int64)


def _find_repeats_in_shards(length: int, batches: Iterator[pa.RecordBatch]):
    """Sort the windows of each shard and yield the spans of those that occur more than once."""
    for shard in _shard_by_anchor(batches):
        texts = Texts.of(shard["text"])
        window_counts = texts.lengths - length + 1
        starts = arrays.concat_ranges(texts.offsets[:-1], window_counts)
        occurrences = np.repeat(shard["copies"].to_numpy(), window_counts)
        occurrences += find_repeated_prefixes(texts.data, starts, length)[starts]
        starts = starts[occurrences > 1]
        runs = arrays.run_offsets(starts - np.arange(len(starts)))
        span_starts = starts[runs[:-1]]
        span_ends = starts[runs[1:] - 1] + length
        row_idx = np.searchsorted(texts.offsets, span_starts, "right") - 1
        spans = {
            "start": span_starts - texts.offsets[row_idx],
            "end": span_ends - texts.offsets[row_idx],
        }
        yield {name: shard[name].take(row_idx) for name in _EXCERPT_KEY} | spans


def _shard_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Split excerpts sorted by anchor into shards, keeping each anchor within a single shard."""
    buffer = []
    for batch in tasks.rechunk_batches(batches, budget=SHARD_BYTES):
        split_idx = arrays.run_offsets(batch["anchor"].to_numpy())[-2]
        if split_idx or buffer and buffer[-1]["anchor"][-1] != batch["anchor"][0]:
            yield pa.Table.from_batches([*buffer, batch[:split_idx]])
            buffer = []
        buffer.append(batch[split_idx:])
    if buffer:
        yield pa.Table.from_batches(buffer)


def _remove_spans(texts: Texts, found: pa.Array):
    spans, offsets = arrays.from_lists(found)
    # Leave a one-byte gap between texts so that spans of adjacent documents are not merged.
    padded_offsets = texts.offsets + np.arange(len(texts) + 1)
    base = padded_offsets[arrays.offsets_to_segment_ids(offsets)]
    starts, ends = arrays.merge_intervals(
        *(base + field.to_numpy() for field in spans.flatten())
    )
    offsets = np.searchsorted(starts, padded_offsets)
    doc_idx = arrays.offsets_to_segment_ids(offsets)
    remaining = texts.without(starts - doc_idx, ends - doc_idx)
    spans = arrays.to_structs(
        start=starts - padded_offsets[doc_idx], end=ends - padded_offsets[doc_idx]
    )
    return {
        "n_bytes": texts.lengths,
        "n_removed": texts.lengths - remaining.lengths,
        "n_spans": np.diff(offsets),
        "spans": arrays.to_lists(spans, offsets),
        "kept": remaining.to_arrow(),
    }
