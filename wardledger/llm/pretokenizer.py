r"""Split texts into the pre-tokens that byte-level BPE encodes separately, without a regex engine.

The pre-tokens are the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point maps to a character class, and each class to a transition function of a small DFA.
Function composition is associative, so one prefix scan gives the state before every character of a
batch. The state and class then determine whether a pre-token starts there. Letters and numbers are
defined by Arrow's Unicode tables.
"""

import sys
from enum import IntEnum

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardledger.llm.texts import Texts


class CharClass(IntEnum):
    """Character classes. The last four encode the lookahead that the pattern needs."""

    OTHER = 0
    LETTER = 1
    NUMBER = 2
    BLANK = 3
    SPACE_BEFORE_TEXT = 4
    BLANK_BEFORE_TEXT = 5
    SHORT_CONTRACTION = 6
    LONG_CONTRACTION = 7


class State(IntEnum):
    """Match state of the current pre-token. The first four are runs of the same `CharClass`."""

    OTHERS = 0
    LETTERS = 1
    NUMBERS = 2
    BLANKS = 3
    LEADING_SPACE = 4
    COMPLETE = 5
    ONE_LETTER_DUE = 6
    TWO_LETTERS_DUE = 7


# Contraction suffixes that may follow an apostrophe.
_CONTRACTIONS = {
    CharClass.SHORT_CONTRACTION: "s t m d",
    CharClass.LONG_CONTRACTION: "re ve ll",
}
_CLASS_TESTS = {
    CharClass.LETTER: pc.utf8_is_alpha,
    CharClass.NUMBER: pc.utf8_is_numeric,
    CharClass.BLANK: pc.utf8_is_space,
}
# Control characters that Arrow treats as whitespace but Unicode does not.
_INFORMATION_SEPARATORS = range(0x1C, 0x20)


def _transition(state: State, char_class: CharClass) -> tuple[State, bool]:
    """Return the next state and whether the consumed character starts a pre-token."""
    if state == State.TWO_LETTERS_DUE:
        return State.ONE_LETTER_DUE, False
    if state == State.ONE_LETTER_DUE:
        return State.COMPLETE, False
    if char_class == CharClass.SPACE_BEFORE_TEXT:
        return State.LEADING_SPACE, True
    if char_class == CharClass.BLANK_BEFORE_TEXT:
        return State.COMPLETE, True
    if char_class in _CONTRACTIONS:
        if state in (State.OTHERS, State.LEADING_SPACE):
            return State.OTHERS, False
        is_short = char_class == CharClass.SHORT_CONTRACTION
        return State.ONE_LETTER_DUE if is_short else State.TWO_LETTERS_DUE, True
    return State(char_class), state not in (State(char_class), State.LEADING_SPACE)


class Pretokenizer:
    """Splits text using lookup tables of character classes, DFA transitions and their compositions."""

    def __init__(self):
        code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1]
        characters = pa.array(map(chr, code_points.tolist()))
        self._kinds = np.zeros(sys.maxunicode + 1, np.uint8)
        for char_class, predicate in _CLASS_TESTS.items():
            self._kinds[code_points[predicate(characters).to_numpy(False)]] = char_class
        self._kinds[_INFORMATION_SEPARATORS] = CharClass.OTHER

        # A symbol is a class, offset by len(CharClass) at the start of a text to reset the state.
        transitions = [
            [_transition(state, char_class) for state in State]
            for char_class in CharClass
        ]
        transitions += [
            [_transition(State.COMPLETE, char_class)] * len(State)
            for char_class in CharClass
        ]
        generators = [tuple(state for state, _ in row) for row in transitions]
        functions = list(dict.fromkeys(generators))
        for function in functions:
            composed = dict.fromkeys(
                _compose_transitions(function, second) for second in generators
            )
            functions.extend(
                [candidate for candidate in composed if candidate not in functions]
            )
        function_ids = {function: index for index, function in enumerate(functions)}
        self._function = np.array(
            [function_ids[function] for function in generators], np.int32
        )
        self._composed = np.array(
            [
                [
                    function_ids[_compose_transitions(first, second)]
                    for second in functions
                ]
                for first in functions
            ],
            np.int32,
        )
        self._begins = np.array(
            [
                [row[prefix[State.COMPLETE]][1] for row in transitions]
                for prefix in functions
            ]
        )

    def split(self, texts: Texts) -> np.ndarray:
        """Return each pre-token's byte offset, then the end offset. Texts must be valid UTF-8."""
        byte_offsets, code_points = _decode_code_points(texts.values)
        is_text_start = np.zeros(len(code_points) + 3, bool)
        is_text_start[np.searchsorted(byte_offsets, texts.offsets)] = True
        symbols = self._classify(code_points, is_text_start)
        symbols[is_text_start[: len(code_points)]] += len(CharClass)
        prefixes = self._scan(self._function.take(symbols))
        is_token_start = np.ones(len(code_points), bool)
        is_token_start[1:] = self._begins.take(
            prefixes[:-1] * self._begins.shape[1] + symbols[1:]
        )
        return np.append(byte_offsets[np.flatnonzero(is_token_start)], len(texts.data))

    def _classify(
        self, code_points: np.ndarray, is_text_start: np.ndarray
    ) -> np.ndarray:
        char_classes = self._kinds.take(code_points)
        is_blank = char_classes == CharClass.BLANK.value
        last_blanks = np.flatnonzero(
            is_blank[:-1] & ~is_blank[1:] & ~is_text_start[1 : len(code_points)]
        )
        is_space = code_points[last_blanks] == ord(" ")
        char_classes[last_blanks] = np.where(
            is_space, CharClass.SPACE_BEFORE_TEXT, CharClass.BLANK_BEFORE_TEXT
        )
        apostrophes = np.flatnonzero(code_points == ord("'"))
        for char_class, suffixes in _CONTRACTIONS.items():
            for suffix in suffixes.split():
                matches = apostrophes
                for lookahead, letter in enumerate(suffix, 1):
                    matches = matches[~is_text_start[matches + lookahead]]
                    matches = matches[code_points[matches + lookahead] == ord(letter)]
                char_classes[matches] = char_class
        return char_classes

    def _scan(self, functions: np.ndarray) -> np.ndarray:
        """Compute the inclusive prefix scan under composition, in linear work and logarithmic depth."""
        if len(functions) < 2:
            return functions
        num_functions = len(self._composed)
        pair_prefixes = self._scan(
            self._composed.take(functions[:-1:2] * num_functions + functions[1::2])
        )
        prefixes = functions.copy()
        prefixes[1::2] = pair_prefixes
        remaining = functions[2::2]
        prefixes[2::2] = self._composed.take(
            pair_prefixes[: len(remaining)] * num_functions + remaining
        )
        return prefixes


def _compose_transitions(
    first: tuple[State, ...], second: tuple[State, ...]
) -> tuple[State, ...]:
    return tuple(second[state] for state in first)


def _decode_code_points(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode UTF-8 bytes into the byte offset and value of each code point."""
    byte_offsets = np.flatnonzero((data & 0xC0) != 0x80)
    return byte_offsets, np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
