"""Byte-level BPE vocabularies, read from tiktoken rank files or `tokenizers` JSON files."""

import base64
import json
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes indexed by id, and merge rules as (left id, right id, rank, merged id) rows.

    Within a piece, the lowest-ranked pair is merged first, with ties going to the leftmost pair.
    If `whole_pieces` is set, a piece that is already a token is emitted without applying merges.
    """

    tokens: list[bytes]
    merges: np.ndarray
    whole_pieces: bool


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def read_vocabulary(path: str) -> Vocabulary:
    """Read a `.json` or rank file on the driver. Executors do not need access to the file."""
    content = Path(path).read_bytes()
    return (
        _parse_merge_list(content)
        if path.endswith(".json")
        else _parse_rank_file(content)
    )


def _parse_rank_file(content: bytes) -> Vocabulary:
    """Parse a tiktoken file. Two tokens merge if they concatenate to a third, whose id is the rank."""
    lines = filter(None, map(bytes.split, content.splitlines()))
    token_ids = {base64.b64decode(token): int(rank) for token, rank in lines}
    merges = [
        (token_ids[token[:split]], token_ids[token[split:]], rank, rank)
        for token, rank in token_ids.items()
        for split in range(1, len(token))
        if token[:split] in token_ids and token[split:] in token_ids
    ]
    return _build_vocabulary(token_ids, merges, whole_pieces=True)


def _parse_merge_list(content: bytes) -> Vocabulary:
    """Parse a `tokenizers` JSON file. Only the listed pairs merge, ranked by list order."""
    config = json.loads(content)
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    has_supported_options = pre_tokenizer.get(
        "use_regex", True
    ) and not pre_tokenizer.get("add_prefix_space")
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or not has_supported_options
        or config.get("normalizer")
    ):
        raise ValueError(
            "Only byte-level BPE without a normaliser or prefix space is supported"
        )
    token_ids = model["vocab"]
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    merges = [
        (token_ids[a], token_ids[b], rank, token_ids[a + b])
        for rank, (a, b) in enumerate(pairs)
    ]
    # The format encodes spaces and non-printable bytes as code points starting at 256.
    remapped_bytes = [
        value for value in range(256) if value == 32 or not chr(value).isprintable()
    ]
    byte_decoder = dict(enumerate(remapped_bytes, 256))
    decoded_vocab = {
        token.translate(byte_decoder).encode("latin-1"): token_id
        for token, token_id in token_ids.items()
    }
    return _build_vocabulary(
        decoded_vocab, merges, whole_pieces=bool(model.get("ignore_merges"))
    )


def _build_vocabulary(
    token_ids: dict[bytes, int], merges: list[tuple], whole_pieces: bool
) -> Vocabulary:
    if any(bytes([value]) not in token_ids for value in range(256)):
        raise ValueError(
            "A byte-level vocabulary needs a token for each of the 256 bytes"
        )
    tokens = [b""] * (max(token_ids.values()) + 1)
    for token, token_id in token_ids.items():
        tokens[token_id] = token
    return Vocabulary(tokens, np.array(merges, np.int32).reshape(-1, 4), whole_pieces)
