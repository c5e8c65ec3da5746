"""Store a batch of texts in one byte buffer and tokenize it into 64-bit word and shingle hashes."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardledger.llm.arrays import (
    GOLDEN_GAMMA,
    from_binary,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    to_binary,
)


def _build_byte_classes(punctuation_class: int) -> bytes:
    """Build a byte-to-class table: 0 for whitespace, 1 for letters, digits and non-ASCII bytes."""
    ascii_chars = [bytes([value]) for value in range(128)]
    classes = [
        0 if c.isspace() else 1 if c.isalnum() else punctuation_class
        for c in ascii_chars
    ]
    return bytes(classes + [1] * 128)


# A word is a run of bytes with the same nonzero class.
PUNCTUATION_DROPPED = _build_byte_classes(0)
PUNCTUATION_ATTACHED = _build_byte_classes(1)
PUNCTUATION_APART = _build_byte_classes(2)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class TokenizedBatch:
    """The words of a batch: text `i` has the words `offsets[i]` to `offsets[i + 1] - 1`."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    def shingles(
        self, width: int, keep_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of each `width`-word shingle within a text, and the per-text offsets.

        With `keep_short`, a text with at least one but fewer than `width` words yields one shingle.
        """
        counts = np.diff(self.offsets)
        padded_starts = self.offsets[:-1] + np.arange(len(counts)) * width
        size = len(self.hashes) + len(counts) * width
        padded = np.zeros(size + width, np.uint64)
        padded[concat_ranges(padded_starts, counts)] = self.hashes
        window_hashes = padded[:size].copy()
        for step in range(1, width):
            window_hashes *= GOLDEN_GAMMA
            window_hashes += padded[step : size + step]
        counts = np.maximum(counts - width + 1, (counts > 0) & keep_short)
        return mix64(
            window_hashes[concat_ranges(padded_starts, counts)]
        ), lengths_to_offsets(counts)


@dataclass(frozen=True)
class Texts:
    """A batch of texts in one byte buffer: text `i` is `data[offsets[i]:offsets[i + 1]]`."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Create a batch from an Arrow string or binary array. Nulls become empty texts."""
        values, offsets = from_binary(column, np.uint8)
        return cls(values.tobytes(), offsets)

    @classmethod
    def lower_cased(cls, column: pa.Array) -> "Texts":
        """Like `of`, but with Unicode-aware lowercasing."""
        return cls.of(pc.utf8_lower(sanitize_utf8(column)))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def values(self) -> np.ndarray:
        return np.frombuffer(self.data, np.uint8)

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def words(
        self, byte_classes: bytes = PUNCTUATION_ATTACHED, fold_case: bool = True
    ) -> TokenizedBatch:
        """Tokenize into words. With `fold_case`, ASCII letters are hashed case-insensitively."""
        classes = np.frombuffer(self.data.translate(byte_classes), np.uint8)
        is_boundary = np.ones(len(classes) + 1, bool)
        is_boundary[1:-1] = classes[1:] != classes[:-1]
        is_boundary[self.offsets] = True
        in_word = classes != 0
        starts = np.flatnonzero(is_boundary[:-1] & in_word)
        ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
        hashes = hash_slices(
            self.data.lower() if fold_case else self.data, starts, ends - starts
        )
        return TokenizedBatch(
            starts, ends, hashes, np.searchsorted(starts, self.offsets)
        )

    def without(self, starts: np.ndarray, ends: np.ndarray) -> "Texts":
        """Return a copy with these ranges of `data` removed.

        The ranges must be sorted and disjoint, and each must lie within one text.
        """
        retained_ranges = zip([0, *ends.tolist()], [*starts.tolist(), len(self.data)])
        removed_bytes = lengths_to_offsets(ends - starts)[
            np.searchsorted(starts, self.offsets)
        ]
        return Texts(
            b"".join([self.data[start:end] for start, end in retained_ranges]),
            self.offsets - removed_bytes,
        )

    def to_arrow(self) -> pa.Array:
        return to_binary(self.values, self.offsets)


def sanitize_utf8(column: pa.Array) -> pa.Array:
    """Replace invalid UTF-8 bytes with U+FFFD, since Spark does not validate string encoding."""
    try:
        column.validate(full=True)
    except pa.ArrowInvalid:
        raw = column.cast(pa.large_binary()).fill_null(b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in raw], pa.string())
    return column


def sliding_uint64(data: bytes, padding: int = 0) -> np.ndarray:
    """Return the 8 bytes at each position as a little-endian integer, zero-padded past the end."""
    size = len(data) + padding + 1
    return np.ndarray(size, "<u8", data + bytes(padding + 8), strides=(1,))


def hash_slices(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each slice of `data`, reading 8 bytes at a time."""
    windows = sliding_uint64(data)
    hashes = mix64(windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_idx = np.flatnonzero(lengths > 8)
    if len(long_idx):
        extra_blocks = (lengths[long_idx] - 1) // 8
        block_offsets = 8 * concat_ranges(1, extra_blocks)
        block_lengths = np.minimum(
            np.repeat(lengths[long_idx], extra_blocks) - block_offsets, 8
        )
        values = (
            windows[np.repeat(starts[long_idx], extra_blocks) + block_offsets]
            & _LOW_BYTE_MASKS[block_lengths]
        )
        values = mix64(mix64(values) + block_offsets.view(np.uint64) * GOLDEN_GAMMA)
        hashes[long_idx] += np.add.reduceat(
            values, lengths_to_offsets(extra_blocks)[:-1]
        )
    return mix64(hashes + lengths.astype(np.uint64))
