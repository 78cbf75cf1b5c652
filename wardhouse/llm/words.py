"""Tokenize batches of text into 64-bit hashes of words and n-grams.

A word is a maximal run of bytes from a given alphabet, with A-Z lowercased. No Python object is
allocated per word.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from wardhouse.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    run_sums,
    mix64,
    make_text_udf,
)

# An alphabet is a lookup table marking which byte values are word characters.
NOT_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
ALPHANUMERIC = bytes(byte > 0x7F or chr(byte).isalnum() for byte in range(256))

_ODD_MULTIPLIER = 0x9E3779B97F4A7C15
_FIRST_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Hashes(NamedTuple):
    """Flattened hashes for a batch of texts. Text i maps to `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""

    def count_words(texts: pa.Array) -> pa.Array:
        *_, bounds = _locate_words(texts, NOT_SPACE)
        return pa.array(np.diff(bounds))

    return make_text_udf(count_words, "long")(text)


def split_words(texts: pa.Array, alphabet: bytes = NOT_SPACE) -> Hashes:
    """Tokenize texts into word hashes. The texts must not be null."""
    data, starts, lengths, bounds = _locate_words(texts, alphabet)
    uint64_view = np.ndarray(len(data), "<u8", data.lower() + bytes(7), strides=1)

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        chunk = uint64_view[positions] & _FIRST_BYTES[np.minimum(remaining, 8)]
        return mix64(chunk + remaining.view(np.uint64) * _ODD_MULTIPLIER)

    # A word's hash sums the hashes of its 8-byte chunks, each mixed with the remaining byte count.
    hashes = hash_chunks(starts, lengths)
    long_idx = np.flatnonzero(lengths > 8)
    num_extra = (lengths[long_idx] - 1) // 8
    offsets = 8 * concat_ranges(np.ones_like(num_extra), num_extra)
    tail_hashes = hash_chunks(
        np.repeat(starts[long_idx], num_extra) + offsets,
        np.repeat(lengths[long_idx], num_extra) - offsets,
    )
    hashes[long_idx] = mix64(
        hashes[long_idx] + run_sums(tail_hashes, lengths_to_offsets(num_extra))
    )
    return Hashes(hashes, bounds)


def sequence_hashes(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Return one hash per word sequence, where column i holds the i-th word of each sequence."""
    combined = np.uint64(0)
    for column in columns:
        combined = combined * _ODD_MULTIPLIER + column
    return mix64(combined)


def shingle_sets(words: Hashes, width: int) -> Hashes:
    """Return the sorted, distinct hashes of each text's `width`-word shingles.

    A text with fewer than `width` words yields one shingle, and a text with no words yields none.
    """
    lengths = words.lengths
    padding = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
    padded = np.insert(words.values, np.repeat(words.bounds[1:], padding), 0)
    num_windows = max(len(padded) - width + 1, 0)
    hashes = sequence_hashes(
        padded[shift : shift + num_windows] for shift in range(width)
    )

    counts = np.maximum(lengths + padding - width + 1, 0)
    starts = lengths_to_offsets(lengths + padding)[:-1]
    return deduplicate_hashes(
        Hashes(hashes[concat_ranges(starts, counts)], lengths_to_offsets(counts))
    )


def deduplicate_hashes(hashes: Hashes) -> Hashes:
    """Sort and deduplicate the hashes within each text."""
    values = hashes.values.copy()
    bounds = hashes.bounds
    for start, stop in zip(bounds.tolist(), bounds[1:].tolist()):
        values[start:stop].sort()
    is_first = run_starts(values)
    is_first[bounds[:-1][hashes.lengths > 0]] = True
    unique_indices = np.flatnonzero(is_first)
    return Hashes(values[unique_indices], np.searchsorted(unique_indices, bounds))


def _locate_words(
    texts: pa.Array, alphabet: bytes
) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """Return the space-joined texts, word start offsets, word lengths and per-text word bounds."""
    encoded = texts.cast(pa.large_binary())
    data = b" ".join([b"", *encoded.to_pylist(), b""])
    is_word_byte = np.frombuffer(data.translate(alphabet), bool)
    edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    starts = np.ascontiguousarray(edges[::2])
    text_bounds = lengths_to_offsets(pc.binary_length(encoded).to_numpy() + 1)
    return data, starts, edges[1::2] - starts, np.searchsorted(starts, text_bounds)
