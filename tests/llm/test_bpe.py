import hashlib

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_tuples,
    make_documents_df,
    sort_rows,
)
from wardledger.llm import bpe, queries
from wardledger.llm.pretokenizer import Pretokenizer
from wardledger.llm.texts import Texts
from wardledger.llm.vocabulary import read_vocabulary, get_tokenizer_path

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
RANKS_PATH = get_tokenizer_path(queries.MULTILINGUAL_VOCABULARY)
MERGE_LIST_PATH = get_tokenizer_path(queries.TRAINING_VOCABULARY)
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.text("''' \n\t\u00a0stmdrevlS1½!é界😀", max_size=14), max_size=6
)


@pytest.fixture(scope="module")
def library_encoding():
    ranks = {
        token: rank for rank, token in enumerate(read_vocabulary(RANKS_PATH).tokens)
    }
    return tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def pretokenizer():
    return Pretokenizer()


def encode_texts(path: str, texts: list) -> list[list[int]]:
    ids, offsets = bpe.load_codec(path).encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@settings(max_examples=1500, deadline=None, database=None)
@given(EDGE_CASE_TEXT_STRATEGY)
def test_pretokenizer_matches_regex(pretokenizer, texts):
    batch = Texts.of(pa.array(texts, pa.string()))
    boundaries = pretokenizer.split(batch)
    pieces = [
        batch.data[start:end].decode() for start, end in zip(boundaries, boundaries[1:])
    ]
    assert pieces == [piece for text in texts for piece in regex.findall(PATTERN, text)]


@settings(max_examples=100, deadline=None, database=None)
@given(EDGE_CASE_TEXT_STRATEGY)
def test_token_ids_match_tiktoken(library_encoding, texts):
    assert encode_texts(RANKS_PATH, texts) == [
        library_encoding.encode_ordinary(text) for text in texts
    ]


def test_character_classes_match_tiktoken_for_all_code_points(pretokenizer):
    characters = [
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    ]
    byte_ranks = {bytes([value]): value for value in range(256)}
    for pattern, example in [(r"\p{L}", "a"), (r"\p{N}", "1"), (r"\s", "\t")]:
        matcher = tiktoken.Encoding(
            "", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        expected = bytes(matcher.encode_ordinary("".join(characters))).decode()
        pairs = Texts.of(pa.array([example + character for character in characters]))
        piece_counts = np.diff(
            np.searchsorted(pretokenizer.split(pairs), pairs.offsets)
        )
        assert (
            "".join(characters[i] for i in np.flatnonzero(piece_counts == 1))
            == expected
        )


def test_full_cache_does_not_change_token_ids(library_encoding, monkeypatch):
    monkeypatch.setattr(bpe, "CACHED_PIECES", 5)
    expected = [
        library_encoding.encode_ordinary(text or "") for text in EDGE_CASE_TEXTS
    ]
    assert (
        encode_texts(RANKS_PATH, EDGE_CASE_TEXTS)
        == encode_texts(RANKS_PATH, EDGE_CASE_TEXTS)
        == expected
    )


def test_merge_list_token_ids_match_huggingface_tokenizers():
    hf_tokenizer = Tokenizer.from_file(MERGE_LIST_PATH)
    hf_tokenizer.encode_special_tokens = True
    expected = [
        hf_tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in EDGE_CASE_TEXTS
    ]
    assert encode_texts(MERGE_LIST_PATH, EDGE_CASE_TEXTS) == expected


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        read_vocabulary(get_tokenizer_path("word_bpe_49k.json"))


def test_edge_case_rows_round_trip_with_correct_token_offsets(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (3, "twice"), (3, "twice")]
    rows.append((99, "a very long text. " * 150_000))
    docs = make_documents_df(spark, rows).selectExpr(
        "*", "'old' AS N_TOKENS", "7 AS `a.b`"
    )
    result = bpe.decode(bpe.encode(docs, RANKS_PATH), RANKS_PATH).toArrow().to_pylist()
    tokens = read_vocabulary(RANKS_PATH).tokens
    assert sort_rows((row["doc_id"], row["text"]) for row in result) == sort_rows(rows)
    for row in result:
        text_bytes = (row["text"] or "").encode()
        ids = np.frombuffer(row["token_ids"], "<u4")
        boundaries = [
            *np.frombuffer(row["token_offsets"], "<u4").tolist(),
            len(text_bytes),
        ]
        assert (row["decoded"], row["n_tokens"], row["a.b"]) == (
            text_bytes,
            len(ids),
            7,
        )
        assert [
            text_bytes[start:end] for start, end in zip(boundaries, boundaries[1:])
        ] == [tokens[i] for i in ids]


def test_invalid_utf8_becomes_replacement_character(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    docs = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    assert (
        bpe.encode(docs, RANKS_PATH, round_trip=True, keep=[]).first().decoded
        == "a\ufffdb".encode()
    )


def test_empty_input_returns_no_rows(spark):
    assert bpe.encode(make_documents_df(spark, []), RANKS_PATH).count() == 0


def test_query_digests_match_tiktoken(spark, tiny_tables, library_encoding):
    expected = []
    for doc in queries.read_corpus_table(spark, tiny_tables, "documents").collect():
        ids = np.array(library_encoding.encode_ordinary(doc.text), "<u4")
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (ids.tobytes(), doc.text.encode())
        )
        expected.append((doc.doc_id, len(ids), *digests))
    assert collect_sorted_tuples(
        queries.bpe_round_trip(spark, tiny_tables)
    ) == sort_rows(expected)
