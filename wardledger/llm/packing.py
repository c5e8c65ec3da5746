"""Pack documents into training sequences that each mix the sources in target proportions.

Texts are tokenised once. The layout is planned from token counts alone: a distributed prefix sum
gives each document's offset in its source's queue, and each task runs the deficit round-robin from
`mixture` over a block of windows. A single join then attaches the piece boundaries to the token ids.
"""

import bisect
import functools
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardledger.llm import arrays
from wardledger.llm.bpe import TOKEN_ID_DTYPE, load_codec
from wardledger.llm.mixture import Mixture
from wardledger.llm.tasks import rechunk_batches, map_batches, map_groups, save_scratch

PIECE_SCHEMA = (
    "doc_id long, source string, start long, length long, doc_tokens long, "
    "sequence_id long, offset long, token_ids binary"
)
_SEQUENCES_PER_GROUP = 256
_SORT_COLUMNS = ["doc_id", "checksum", "row"]


@dataclass(frozen=True)
class PackingConfig:
    """Settings for sequence packing.

    `weights` sets the target share of each source. Unlisted sources share one queue, which uses the
    weight under the key None, or else the smallest weight. Without `weights`, the targets are the
    corpus's own token shares, the only targets that can be met through the last window. In that
    case the `max_queues` largest sources each get a queue and the rest share one, which a second
    round-robin fills in proportion to their shares. The targets are met within every window of
    `sequences_per_window` sequences; a longer window splits documents less often.
    """

    end_id: int
    sequence_length: int = 2048
    weights: Mapping[str | None, float] | None = None
    sequences_per_window: int = 1
    max_queues: int = 64
    windows_per_block: int = 512

    def __post_init__(self):
        if self.weights is not None and min(self.weights.values(), default=0) <= 0:
            raise ValueError(
                "Every source needs a positive weight, as all its tokens are packed"
            )


def pack_documents(
    docs: DataFrame, vocabulary_path: str, config: PackingConfig
) -> DataFrame:
    """Tokenise `doc_id, text, source` rows and split them into pieces with `PIECE_SCHEMA`.

    Each document is encoded as its BPE ids followed by `end_id`. A piece holds `length` tokens from
    index `start`, stored as little-endian 32-bit `token_ids`, and begins at `offset` in its
    sequence. Every token is in exactly one piece, and every sequence except the last is full.
    Within a source, documents are packed in `doc_id` order.

    Null or empty text is encoded as just `end_id`, and long text spans multiple sequences. Null
    sources go to the shared queue. Every row is packed, even with a null or duplicate `doc_id`;
    ties are broken by a hash of the token ids. Other columns are ignored, and empty input produces
    empty output.
    """
    tokens, storage_dtype = _tokenize(docs, vocabulary_path, config.end_id)
    queue, mixture, has_pooled_sources = _assign_queues(tokens, config)
    entries = tokens.select(queue, *_SORT_COLUMNS, "doc_tokens", F.lit(0).alias("skip"))
    sort_columns = _SORT_COLUMNS
    if has_pooled_sources:
        pooled_entries = _schedule_deficit_round_robin(
            tokens.filter(queue == 0), mixture
        )
        entries = entries.filter("queue > 0").unionByName(
            pooled_entries, allowMissingColumns=True
        )
        sort_columns = ["turn", "lane", *_SORT_COLUMNS]
    with_offsets = _with_queue_offsets(entries, sort_columns).select(
        "row", "queue", "doc_tokens", "skip", "place"
    )
    block_tokens = mixture.window * config.windows_per_block
    piece_bounds = map_groups(
        _assign_to_blocks(with_offsets, mixture, block_tokens),
        ["block"],
        functools.partial(_pack_block, mixture, block_tokens, config.sequence_length),
        "row long, cuts array<struct<start: long, length: long, position: long>>",
    )

    def split_into_pieces(batches):
        for batch in rechunk_batches(batches, "ids"):
            ids, id_offsets = arrays.from_binary(batch["ids"], storage_dtype)
            pieces, offsets = arrays.from_lists(batch["cuts"])
            start, length, position = (field.to_numpy() for field in pieces.flatten())
            row_idx = arrays.offsets_to_segment_ids(offsets)
            piece_ids = ids[
                arrays.concat_ranges(id_offsets[row_idx] + start, length)
            ].astype(TOKEN_ID_DTYPE)
            yield {
                name: batch[name].take(row_idx)
                for name in ("doc_id", "source", "doc_tokens")
            } | {
                "start": start,
                "length": length,
                "sequence_id": position // config.sequence_length,
                "offset": position % config.sequence_length,
                "token_ids": arrays.to_binary(
                    piece_ids, arrays.lengths_to_offsets(length)
                ),
            }

    return map_batches(
        tokens.drop("checksum").join(piece_bounds, "row"),
        split_into_pieces,
        PIECE_SCHEMA,
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: `input_ids`, and its pieces' `doc_ids`, `starts` and `lengths`.

    A sequence is padded to `sequence_length`, unless its `n_tokens` is a power of two.
    """

    def assemble_group(group: pa.Table):
        group = group.sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
        sequence_bounds = arrays.run_offsets(group["sequence_id"].to_numpy())
        ids, id_offsets = arrays.from_binary(group["token_ids"], TOKEN_ID_DTYPE)
        token_counts = np.diff(id_offsets[sequence_bounds])
        offsets = arrays.lengths_to_offsets(
            np.where(token_counts & (token_counts - 1), sequence_length, token_counts)
        )
        padded = np.full(offsets[-1], pad_id, np.int32)
        padded[arrays.concat_ranges(offsets[:-1], token_counts)] = ids
        return {
            "sequence_id": group["sequence_id"].take(sequence_bounds[:-1]),
            "n_tokens": token_counts,
            "input_ids": arrays.to_lists(padded, offsets),
            "doc_ids": arrays.to_lists(
                group["doc_id"].combine_chunks(), sequence_bounds
            ),
            "starts": arrays.to_lists(group["start"].combine_chunks(), sequence_bounds),
            "lengths": arrays.to_lists(
                group["length"].combine_chunks(), sequence_bounds
            ),
        }

    group_key = F.expr(f"sequence_id DIV {_SEQUENCES_PER_GROUP}")
    return map_groups(
        pieces.drop("source", "doc_tokens").withColumn("group", group_key),
        ["group"],
        assemble_group,
        "sequence_id long, n_tokens long, input_ids array<int>, "
        "doc_ids array<long>, starts array<long>, lengths array<long>",
    )


def _tokenize(
    docs: DataFrame, vocabulary_path: str, end_id: int
) -> tuple[DataFrame, np.dtype]:
    """Return the materialised token ids, keyed by a unique `row`, and their compact dtype."""
    codec = load_codec(vocabulary_path)
    storage_dtype = np.min_scalar_type(max(codec.size - 1, end_id))
    broadcast_codec = docs.sparkSession.sparkContext.broadcast(codec)

    def encode_batches(batches):
        for batch in rechunk_batches(batches):
            ids, offsets = broadcast_codec.value.encode(batch["text"])
            ids = np.insert(ids.astype(storage_dtype), offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            yield {
                "doc_id": batch["doc_id"],
                "source": batch["source"],
                "doc_tokens": np.diff(offsets),
                "ids": arrays.to_binary(ids, offsets),
            }

    tokens = map_batches(
        docs.select("doc_id", "source", "text"),
        encode_batches,
        "doc_id long, source string, doc_tokens long, ids binary",
    ).withColumns(
        {
            "row": F.monotonically_increasing_id(),
            "checksum": F.xxhash64("source", "ids"),
        }
    )
    return save_scratch(tokens, "tokens"), storage_dtype


def _assign_queues(
    tokens: DataFrame, config: PackingConfig
) -> tuple[Column, Mixture, bool]:
    """Return the queue column, the mixture, and whether queue 0 pools sources that have targets."""
    token_sum = F.sum("doc_tokens").alias("tokens")
    has_pooled_sources = False
    if config.weights is None:
        source_totals = (
            tokens.filter(F.col("source").isNotNull()).groupBy("source").agg(token_sum)
        )
        top_sources = source_totals.orderBy(F.desc("tokens"), "source").take(
            config.max_queues + 1
        )
        source_names = sorted(row.source for row in top_sources[: config.max_queues])
        has_pooled_sources = len(top_sources) > len(source_names)
    else:
        source_names = sorted(name for name in config.weights if name is not None)
    source_position = F.array_position(
        F.lit(source_names).cast("array<string>"), F.col("source")
    )
    queue = F.coalesce(source_position, F.lit(0)).alias("queue")
    tokens_by_queue = dict(tokens.groupBy(queue).agg(token_sum).collect())
    weights = sizes = [
        tokens_by_queue.get(queue_id, 0) for queue_id in range(len(source_names) + 1)
    ]
    if config.weights is not None:
        min_weight = min(config.weights.values())
        weights = [
            config.weights.get(name, min_weight) for name in [None, *source_names]
        ]
    window_tokens = config.sequence_length * config.sequences_per_window
    return queue, Mixture(sizes, weights, window_tokens), has_pooled_sources


def _schedule_deficit_round_robin(tokens: DataFrame, mixture: Mixture) -> DataFrame:
    """Split the shared queue's documents using deficit round-robin, with one `turn` per window.

    Each turn credits a source with its share of one window. Each output entry covers `doc_tokens`
    tokens of a document, starting at offset `skip`. Initial deficits are staggered so that small
    sources are not all scheduled in the same turns.
    """
    corpus_tokens = mixture.size
    window_tokens = mixture.window
    # Null sources get their own sub-queue (`lane`).
    lane_key = F.coalesce(F.concat(F.lit(":"), "source"), F.lit("")).alias("queue")
    docs = tokens.select(lane_key, *_SORT_COLUMNS, "doc_tokens")
    totals = docs.groupBy("queue").agg(F.sum("doc_tokens").alias("total"))
    totals = totals.withColumn(
        "deficit", F.pmod(F.xxhash64("queue"), F.lit(corpus_tokens))
    )

    def iter_entries(batch: pa.RecordBatch):
        columns = (
            batch[name].to_pylist()
            for name in ("place", "doc_tokens", "total", "deficit")
        )
        for doc_idx, (queue_offset, length, total, deficit) in enumerate(zip(*columns)):
            start = 0
            while start < length:
                turn = ((queue_offset + start + 1) * corpus_tokens - deficit - 1) // (
                    total * window_tokens
                )
                end = min(
                    length,
                    ((turn + 1) * total * window_tokens + deficit) // corpus_tokens
                    - queue_offset,
                )
                yield doc_idx, turn, start, end - start
                start = end

    def schedule_batches(batches):
        for batch in batches:
            for row_slice in arrays.slice_by_weight(
                batch["doc_tokens"].to_numpy(), 2**18
            ):
                doc_idx, turn, start, length = map(
                    np.array, zip(*iter_entries(batch[row_slice]))
                )
                yield {
                    name: batch[row_slice][name].take(doc_idx) for name in _SORT_COLUMNS
                } | {
                    "queue": np.zeros_like(doc_idx),
                    "turn": turn,
                    "lane": batch[row_slice]["queue"].take(doc_idx),
                    "doc_tokens": length,
                    "skip": start,
                }

    return map_batches(
        _with_queue_offsets(docs, _SORT_COLUMNS).join(totals, "queue"),
        schedule_batches,
        "queue long, turn long, lane string, doc_id long, checksum long, row long, "
        "doc_tokens long, skip long",
    )


def _with_queue_offsets(entries: DataFrame, sort_columns: list[str]) -> DataFrame:
    """Add `place`, each entry's token offset in its queue. Large queues are range-partitioned."""
    partitioned = entries.repartitionByRange("queue", *sort_columns)
    partitioned = save_scratch(
        partitioned.withColumn("part", F.spark_partition_id()), "queues"
    )

    def exclusive_prefix_sum(column: str, window) -> Column:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum(column).over(running_window) - F.col(column)

    partition_totals = partitioned.groupBy("queue", "part").agg(
        F.sum("doc_tokens").alias("tokens")
    )
    partition_totals = partition_totals.withColumn(
        "before",
        exclusive_prefix_sum("tokens", Window.partitionBy("queue").orderBy("part")),
    )
    local_offset = exclusive_prefix_sum(
        "doc_tokens", Window.partitionBy("queue", "part").orderBy(*sort_columns)
    )
    queue_offset = (F.col("before") + local_offset).alias("place")
    return partitioned.join(partition_totals, ["queue", "part"]).select(
        *entries.columns, queue_offset
    )


def _assign_to_blocks(
    entries: DataFrame, mixture: Mixture, block_tokens: int
) -> DataFrame:
    """Explode each document into one row per output block that may contain some of its tokens."""
    blocks = range(-(-mixture.size // block_tokens))

    def explode_by_block(batches):
        get_block_offsets = functools.lru_cache(4096)(
            lambda block: mixture.state(block * block_tokens)[0]
        )

        def find_block(queue: int, offset: int) -> int:
            return (
                bisect.bisect_right(
                    blocks, offset, key=lambda block: get_block_offsets(block)[queue]
                )
                - 1
            )

        for batch in batches:
            queues = batch["queue"].to_pylist()
            first_offsets = batch["place"].to_numpy()
            last_offsets = first_offsets + batch["doc_tokens"].to_numpy() - 1
            first_blocks = np.array(
                list(map(find_block, queues, first_offsets.tolist()))
            )
            block_counts = (
                np.array(list(map(find_block, queues, last_offsets.tolist())))
                - first_blocks
                + 1
            )
            rows = batch.take(np.repeat(np.arange(len(batch)), block_counts))
            yield dict(
                zip(rows.column_names, rows.columns),
                block=arrays.concat_ranges(first_blocks, block_counts),
            )

    schema = "row long, queue long, doc_tokens long, skip long, place long, block long"
    return map_batches(entries, explode_by_block, schema)


def _pack_block(
    mixture: Mixture, block_tokens: int, sequence_length: int, docs: pa.Table
):
    """Run the round-robin for one block, splitting turns at document and sequence boundaries."""
    block_start = docs["block"][0].as_py() * block_tokens
    queue, queue_offset, turn_tokens, position = np.array(
        list(mixture.turns(block_start, block_start + block_tokens))
    ).T
    # Flatten (queue, offset) into a single sortable address across all queues.
    turn_address = queue * mixture.size + queue_offset
    docs = docs.sort_by([("queue", "ascending"), ("place", "ascending")])
    doc_address = docs["queue"].to_numpy() * mixture.size + docs["place"].to_numpy()

    address_order = np.argsort(turn_address)
    turn_idx = address_order[
        np.searchsorted(turn_address[address_order], doc_address, "right") - 1
    ]
    offset_in_turn = doc_address - turn_address[turn_idx]
    doc_starts = (position[turn_idx] + offset_in_turn)[
        (0 <= offset_in_turn) & (offset_in_turn < turn_tokens[turn_idx])
    ]
    block_end = position[-1] + turn_tokens[-1]
    piece_starts = np.unique(
        np.concatenate(
            [position, doc_starts, np.arange(block_start, block_end, sequence_length)]
        )
    )

    turn_idx = np.searchsorted(position, piece_starts, "right") - 1
    piece_address = turn_address[turn_idx] + piece_starts - position[turn_idx]
    doc_idx = np.searchsorted(doc_address, piece_address, "right") - 1
    row_ids = docs["row"].to_numpy()[doc_idx]
    order = np.argsort(row_ids, kind="stable")
    pieces = arrays.to_structs(
        start=(piece_address - doc_address[doc_idx] + docs["skip"].to_numpy()[doc_idx])[
            order
        ],
        length=np.diff(piece_starts, append=block_end)[order],
        position=piece_starts[order],
    )
    row_bounds = arrays.run_offsets(row_ids[order])
    return {
        "row": row_ids[order[row_bounds[:-1]]],
        "cuts": arrays.to_lists(pieces, row_bounds),
    }
