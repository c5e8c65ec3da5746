import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import collect_sorted_tuples, make_documents_df, random_text
from wardledger.llm import queries
from wardledger.llm.mixture import Mixture
from wardledger.llm.packing import PackingConfig, assemble_sequences, pack_documents
from wardledger.llm.vocabulary import get_tokenizer_path

VOCABULARY_PATH = get_tokenizer_path(queries.TRAINING_VOCABULARY)
SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(VOCABULARY_PATH)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def sequence_lengths(pieces) -> list[int]:
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    return [lengths[sequence_id] for sequence_id in range(len(lengths))]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 300), st.integers(1, 9)), max_size=6),
    st.integers(1, 40),
)
def test_resuming_mixture_mid_stream_matches_single_pass(queues, window):
    sizes = [size for size, _ in queues]
    mixture = Mixture(sizes, [weight for _, weight in queues], window)
    all_turns = list(mixture.turns(0, mixture.size))
    starts = range(0, mixture.size, 3 * window)
    assert [
        turn for start in starts for turn in mixture.turns(start, start + 3 * window)
    ] == all_turns
    consumed, position = [0] * len(sizes), 0
    for queue, queue_offset, n_tokens, stream_offset in all_turns:
        assert (queue_offset, stream_offset) == (consumed[queue], position)
        consumed[queue] += n_tokens
        position += n_tokens
    assert consumed == sizes


def test_deficits_accumulate_for_shares_below_one_token():
    mixture = Mixture([10, 390], [1, 39], window=10)
    windows = [
        stream_offset // 10
        for queue, _, _, stream_offset in mixture.turns(0, 400)
        if queue == 0
    ]
    assert windows == list(range(3, 40, 4))


def test_windows_match_target_mix_until_a_source_is_exhausted(spark):
    rng = random.Random(2)
    rows = [(n, random_text(rng, rng.randint(1, 40)), "abc"[n % 3]) for n in range(150)]
    config = PackingConfig(
        1, 100, weights={"a": 0.5, "b": 0.335, "c": 0.165}, windows_per_block=7
    )
    pieces = pack_documents(
        make_documents_df(spark, rows, SCHEMA), VOCABULARY_PATH, config
    ).collect()
    mix = defaultdict(Counter)
    for piece in pieces:
        mix[piece.sequence_id][piece.source] += piece.length
    exhausted_at = max(sequence_id for sequence_id in mix if mix[sequence_id]["a"])
    assert exhausted_at > 30 and set(sequence_lengths(pieces)[:-1]) == {100}
    for source, weight in config.weights.items():
        counts = [mix[sequence_id][source] for sequence_id in range(exhausted_at)]
        assert np.abs(np.subtract(counts, 100 * weight)).max() < 2
        assert abs(sum(counts) - 100 * weight * exhausted_at) < 3


def test_long_tail_sources_keep_their_shares_in_every_window(spark, ids_of):
    rng = random.Random(4)
    rows = [
        (n, random_text(rng, 150), f"source{n // 2}" if n > 1 else None)
        for n in range(160)
    ]
    config = PackingConfig(1, windows_per_block=3)
    pieces = pack_documents(
        make_documents_df(spark, rows, SCHEMA), VOCABULARY_PATH, config
    ).collect()
    lengths = sequence_lengths(pieces)
    mix = np.zeros((len(lengths), 80))
    token_ids = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert piece.start == len(token_ids[piece.doc_id])
        token_ids[piece.doc_id] += np.frombuffer(piece.token_ids, "<u4").tolist()
        mix[piece.sequence_id, piece.doc_id // 2] += piece.length
    assert token_ids == {n: ids_of(text) for n, text, _ in rows} and set(
        lengths[:-1]
    ) == {2048}
    assert np.abs(mix - np.outer(lengths, mix.sum(axis=0) / mix.sum())).max() < 8


def test_packs_all_edge_case_rows_regardless_of_partitioning(spark, ids_of):
    rng = random.Random(3)
    rows = [
        (1, None, "a"),
        (2, "", None),
        (None, "no id", "b"),
        (4, random_text(rng, 3000), "a"),
    ]
    rows += [(5, "twice", "c"), (5, "twice", "c"), (5, "same id", "d")]
    docs = make_documents_df(spark, rows, SCHEMA).selectExpr(
        "*", "1 AS row", "2 AS queue", "3 AS start"
    )
    config = PackingConfig(
        1, 60, sequences_per_window=2, max_queues=2, windows_per_block=5
    )
    pieces = pack_documents(docs, VOCABULARY_PATH, config)
    packed_tokens = Counter(
        (piece.doc_id, piece.start + i, token)
        for piece in pieces.collect()
        for i, token in enumerate(np.frombuffer(piece.token_ids, "<u4").tolist())
    )
    assert packed_tokens == Counter(
        (n, *pair) for n, text, _ in rows for pair in enumerate(ids_of(text))
    )
    assert collect_sorted_tuples(pieces) == collect_sorted_tuples(
        pack_documents(docs.repartition(3), VOCABULARY_PATH, config)
    )


@pytest.mark.parametrize(
    "text, last", [("a b c d", [1]), ("a b c d e f", [304, 277, 1, 0])]
)
def test_last_sequence_is_padded_unless_length_is_power_of_two(spark, text, last):
    pieces = pack_documents(
        make_documents_df(spark, [(7, text, "a")], SCHEMA),
        VOCABULARY_PATH,
        PackingConfig(1, 4),
    )
    sequences = collect_sorted_tuples(
        assemble_sequences(pieces, 4), "sequence_id", "input_ids", "doc_ids"
    )
    assert sequences == [(0, [64, 275, 269, 288], [7]), (1, last, [7])]


def test_empty_input_returns_no_sequences(spark):
    pieces = pack_documents(
        make_documents_df(spark, [], SCHEMA), VOCABULARY_PATH, PackingConfig(1)
    )
    assert assemble_sequences(pieces, 2048).count() == 0


def test_query_packs_each_token_exactly_once(spark, tiny_tables, ids_of):
    docs = queries.read_corpus_table(spark, tiny_tables, "documents").collect()
    token_ids = {doc.doc_id: np.array(ids_of(doc.text), "<u4") for doc in docs}
    pieces = (
        queries.packed_pieces(spark, tiny_tables).orderBy("doc_id", "start").collect()
    )
    packed_counts = Counter()
    for piece in pieces:
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start :][: piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(tokens) for doc_id, tokens in token_ids.items()
    }
    assert set(sequence_lengths(pieces)[:-1]) == {2048}
