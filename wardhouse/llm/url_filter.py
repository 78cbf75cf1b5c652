"""Match URLs against glob allowlists and blocklists in one pass with a bit-parallel automaton.

Each glob compiles to a chain of states, and all chains are packed into a single bit vector. Each
input byte advances every chain with one shift and two masks, using the extended Shift-And algorithm
(Navarro and Raffinot, "Flexible pattern matching in strings", 2002). There is no backtracking, so
the cost per byte is fixed.
"""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, concat, lit, regexp_extract, translate

from wardhouse.llm.arrays import struct_array, flatten_text_bytes, make_text_udf
from wardhouse.llm.tables import with_struct_fields

ALLOW, BLOCK = "allow", "block"
# The transition masks use 64 bytes per state and are sent to every executor.
MAX_STATES = 1_000_000

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_GLOB_TOKEN = re.compile(rb"\\.|\*\*|.", re.DOTALL)
_STATE_WORDS_PER_CHUNK = 1 << 16

_BYTES = np.arange(256)
_NOT_SLASH = _BYTES != ord("/")
_IS_UTF8_CONTINUATION = _BYTES >> 6 == 0b10


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs whose concatenated host and path match any of its globs.

    `?` matches one character and `*` matches zero or more, both excluding `/`. `**` matches any
    sequence, including `/`. A backslash escapes the next character.
    """

    name: str
    verdict: str
    globs: tuple[str, ...]

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A verdict is {ALLOW} or {BLOCK}, not {self.verdict!r}")


def site_rule(verdict: str, host: str, path: str = "/") -> UrlRule:
    """Build a rule matching the prefix `path` on a lowercase host and its subdomains."""
    escaped = re.sub(r"[*?\\]", r"\\\g<0>", host + path)
    suffixes = ["**"] if path else ["", "/**"]
    globs = (
        f"{subdomain}{escaped}{suffix}"
        for subdomain in ("", "*.")
        for suffix in suffixes
    )
    return UrlRule(host + path, verdict, tuple(globs))


def apply_url_rules(
    pages: DataFrame, rules: Iterable[UrlRule], default: str = ALLOW
) -> DataFrame:
    """Evaluate the `url` column and add `host`, `path`, the applied `rule` and its `verdict`.

    The host runs from the first `://` to the next `/`, `?` or `#`, with A-Z lowercased. The path
    continues to the next `?` or `#`. Both are empty if the URL is null or has no `://`. The
    matching rule with the longest name takes precedence, and block rules win ties. If no rule
    matches, `rule` is null and the verdict is `default`.

    Every row is evaluated without truncating its URL, including duplicates. Existing columns with
    the output names are replaced, others are preserved, and empty input returns an empty result.
    """
    ranked = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    glob_rules = [rule for rule in ranked for _ in rule.globs]
    automaton = GlobAutomaton([glob for rule in ranked for glob in rule.globs])
    names = pa.array([*(rule.name for rule in glob_rules), None], pa.string())
    verdicts = pa.array([*(rule.verdict for rule in glob_rules), default])

    def match_rules(urls: pa.Array) -> pa.Array:
        glob_indices = automaton.first_matches(urls)
        return struct_array(
            rule=names.take(glob_indices), verdict=verdicts.take(glob_indices)
        )

    url = coalesce("url", lit(""))
    host = translate(
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 1), ascii_uppercase, ascii_lowercase
    )
    parsed_df = pages.withColumns(
        {"host": host, "path": regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)}
    )
    result = make_text_udf(match_rules, "rule string, verdict string")(
        concat("host", "path")
    )
    return with_struct_fields(parsed_df, result)


class GlobAutomaton:
    """Glob matcher with transition masks packed into 64-bit words and indexed by byte value."""

    def __init__(self, globs: Sequence[str]) -> None:
        chains = [_GLOB_TOKEN.findall(glob.encode()) for glob in globs]
        num_states = sum(
            1 + sum(token[:1] != b"*" for token in chain) for chain in chains
        )
        if num_states > MAX_STATES:
            raise ValueError(
                f"The globs need {num_states} states; at most {MAX_STATES} are allowed"
            )
        num_words = num_states // 64 + 1
        self._enter, self._stay = np.zeros((2, 256, num_words), np.uint64)
        self._initial, self._final = np.zeros((2, num_words), np.uint64)
        self._last_states = np.zeros(len(chains), np.int64)
        state = -1
        for index, chain in enumerate(chains):
            state = self._last_states[index] = self._add_chain(chain, state + 1)

    def first_matches(self, texts: pa.Array) -> np.ndarray:
        """Return each text's first matching glob index, or the number of globs if none matches."""
        chunk_size = max(_STATE_WORDS_PER_CHUNK // len(self._initial), 1)
        glob_indices = np.full(len(texts), len(self._last_states))
        for start in range(0, len(texts), chunk_size):
            accepted = self._run(texts[start : start + chunk_size]) & self._final
            matched_rows = np.flatnonzero(accepted.any(axis=1))
            word = (accepted[matched_rows] != 0).argmax(axis=1)
            bits = accepted[matched_rows, word]
            state = 64 * word + np.bitwise_count(~bits & (bits - 1))
            glob_indices[start + matched_rows] = np.searchsorted(
                self._last_states, state
            )
        return glob_indices

    def _add_chain(self, tokens: list[bytes], state: int) -> int:
        """Add a glob and return its final state. The initial `state` has no entry transition."""
        self._initial[state // 64] |= 1 << state % 64
        for token in tokens:
            state += token[:1] != b"*"
            word, bit = state // 64, 1 << state % 64
            if token == b"**":
                self._stay[:, word] |= bit
            elif token == b"*":
                self._stay[_NOT_SLASH, word] |= bit
            elif token == b"?":
                self._enter[_NOT_SLASH & ~_IS_UTF8_CONTINUATION, word] |= bit
                self._stay[_IS_UTF8_CONTINUATION, word] |= bit
            else:
                self._enter[token[-1], word] |= bit
        self._final[state // 64] |= 1 << state % 64
        return state

    def _run(self, texts: pa.Array) -> np.ndarray:
        """Return the active states after each text. Texts run in lockstep, sorted longest first."""
        data, bounds = flatten_text_bytes(texts)
        symbols = np.frombuffer(data, np.uint8)
        lengths = np.diff(bounds)
        order = np.argsort(-lengths)
        starts = bounds[order]
        active_counts = np.searchsorted(-lengths[order], -np.arange(lengths.max()))
        states = np.tile(self._initial, (len(order), 1))
        for position, count in enumerate(active_counts.tolist()):
            active = states[:count]
            input_bytes = symbols[starts[:count] + position]
            shifted = active << 1
            shifted[:, 1:] |= active[:, :-1] >> 63
            states[:count] = (
                shifted & self._enter[input_bytes] | active & self._stay[input_bytes]
            )
        return states[np.argsort(order)]
