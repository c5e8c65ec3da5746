"""URL allow and block rules, matched simultaneously by a bit-parallel wildcard automaton.

Each position of each glob is one bit of a multiword Shift-And state (Baeza-Yates and Gonnet,
1992), and `*` is a self-loop on the preceding bit. Each step is one vectorized pass over the state
words of all URLs in a batch, regardless of how the rules overlap, with no backtracking.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wardledger.llm.arrays import run_start_mask
from wardledger.llm.tasks import with_computed_columns
from wardledger.llm.texts import Texts, sanitize_utf8

ALLOW = "allow"
BLOCK = "block"

_HOST_PATH_REGEX = r"://(?P<host>[^/?#]*)(?P<path>[^?#]*)"
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Maximum number of 64-bit state words across all URLs matched in one batch.
_STATE_WORDS = 2**17


@dataclass(frozen=True)
class Rule:
    """A verdict for `pattern`, which is a host and the start of a path, as in `example.org/es/`.

    It fits that host and all its subdomains. `*` stands for any characters and `?` for one; within
    the host, neither reaches into the path. A pattern without a slash fits any path or none.
    """

    verdict: str
    pattern: str

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"A verdict is '{ALLOW}' or '{BLOCK}', not {self.verdict!r}"
            )

    def globs(self) -> list[str]:
        """Expand the pattern into globs over the full host and path; any one of them may match."""
        host, slash, path = self.pattern.partition("/")
        host = host.translate(_ASCII_LOWERCASE_TABLE)
        path_globs = [f"/{path}*"] if slash else ["", "/*"]
        return [
            prefix + host + suffix for prefix in ("", "*.") for suffix in path_globs
        ]


def apply_url_rules(
    pages: DataFrame,
    rules: Sequence[Rule],
    default: str = ALLOW,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Match the `url` column against `rules` and add `host`, `path`, `rule` and `verdict`.

    The host runs from the first `://` to the next `/`, `?` or `#` and is ASCII-lowercased. The path
    continues up to `?` or `#`. Both are empty if the URL is null or has no `://`.

    If several rules match, the longest pattern takes precedence, then block over allow, then
    lexicographic order. If none match, `rule` is null and the verdict is `default`.

    Returns one row per input row, and URLs are never truncated. The columns in `keep` (default:
    all) are passed through, except those that share a name with an added column.
    """
    ranked_rules = sorted(
        rules, key=lambda r: (-len(r.pattern), r.verdict != BLOCK, r.pattern)
    )
    # The automaton uses 64 bytes per glob character, regardless of the number of pages.
    broadcast_automaton = pages.sparkSession.sparkContext.broadcast(
        ShiftAndAutomaton([r.globs() for r in ranked_rules])
    )
    patterns = pa.array([*(rule.pattern for rule in ranked_rules), None], pa.string())
    verdicts = pa.array([*(rule.verdict for rule in ranked_rules), default])

    def match_urls(urls: pa.Array):
        parts = pc.extract_regex(sanitize_utf8(urls), _HOST_PATH_REGEX).flatten()
        host = pc.ascii_lower(parts[0].fill_null(""))
        path = parts[1].fill_null("")
        rule_idx = broadcast_automaton.value.first_match(
            Texts.of(pc.binary_join_element_wise(host, path, ""))
        )
        rule = patterns.take(rule_idx)
        verdict = verdicts.take(rule_idx)
        return {"host": host, "path": path, "rule": rule, "verdict": verdict}

    output_schema = "host string, path string, rule string, verdict string"
    return with_computed_columns(pages, "url", match_urls, output_schema, keep)


class ShiftAndAutomaton:
    """Shift-And matcher for ordered rules, each a list of globs. Earlier rules get lower bits."""

    def __init__(self, rules: Sequence[Sequence[str]]):
        self._rule_count = len(rules)
        globs = [
            (rule_idx, glob) for rule_idx, rule in enumerate(rules) for glob in rule
        ]
        num_words = (
            sum(len(glob.replace("*", "").encode()) + 1 for _, glob in globs) // 64 + 1
        )
        self._advance, self._stay = np.zeros((2, 256, num_words), np.uint64)
        self._initial, self._accepting = np.zeros((2, num_words), np.uint64)
        self._rule_of_bit = np.zeros(64 * num_words, np.int64)
        bit = 0
        for rule_idx, glob in globs:
            accepting_bit = self._add(glob, bit)
            self._rule_of_bit[accepting_bit] = rule_idx
            bit = accepting_bit + 1

    def _add(self, glob: str, bit: int) -> int:
        """Compile `glob` into the state bits starting at `bit` and return its accepting bit.

        No byte transitions into a glob's first bit, so state cannot leak from the previous glob.
        """

        def set_bit(masks: np.ndarray, where=...) -> None:
            masks[where, bit // 64] |= np.uint64(1 << bit % 64)

        byte_values = np.arange(256)
        is_continuation = byte_values & 0xC0 == 0x80
        wildcard_mask = byte_values != ord("/")
        set_bit(self._initial)
        for byte in glob.encode():
            if byte == ord("*"):
                set_bit(self._stay, wildcard_mask)
                continue
            bit += 1
            if byte == ord("?"):
                set_bit(self._advance, wildcard_mask & ~is_continuation)
                set_bit(self._stay, is_continuation)
            else:
                set_bit(self._advance, byte)
                wildcard_mask |= byte == ord("/")
        set_bit(self._accepting)
        return bit

    def first_match(self, texts: Texts) -> np.ndarray:
        """Return the index of the first rule fully matching each text, or the rule count if none."""
        rule_indices = np.full(len(texts), self._rule_count)
        lengths = texts.lengths
        longest_first = np.argsort(-lengths)
        batch_size = max(1, _STATE_WORDS // len(self._initial))
        for batch in np.split(longest_first, range(batch_size, len(texts), batch_size)):
            accepted = (
                self._run(texts.values, texts.offsets[batch], lengths[batch])
                & self._accepting
            )
            row, word = np.nonzero(accepted)
            row, word = row[run_start_mask(row)], word[run_start_mask(row)]
            bits = accepted[row, word]
            lowest_set_bit = np.bitwise_count(~bits & (bits - np.uint64(1)))
            rule_indices[batch[row]] = self._rule_of_bit[64 * word + lowest_set_bit]
        return rule_indices

    def _run(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the final state for each text. Texts must be sorted by descending length."""
        states = np.tile(self._initial, (len(starts), 1))
        active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
        for position, count in enumerate(active_counts.tolist()):
            active_states = states[:count]
            byte_values = data[starts[:count] + position]
            shifted = active_states << 1
            shifted[:, 1:] |= active_states[:, :-1] >> 63
            active_states &= self._stay[byte_values]
            active_states |= shifted & self._advance[byte_values]
        return states
