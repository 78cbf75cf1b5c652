import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import get_shingles, tokenize
from wardhouse.llm.arrays import iter_chunks, factorize_hashes
from wardhouse.llm.words import ALPHANUMERIC, NOT_SPACE, shingle_sets, split_words

TEXTS = st.lists(st.text("aAb \n\x00.é\u00a0", max_size=40), max_size=6)
PATTERNS = {
    NOT_SPACE: r"[^\x20\x09-\x0D]+",
    ALPHANUMERIC: r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
}


@settings(deadline=None)
@given(TEXTS, st.sampled_from(list(PATTERNS)))
def test_hashes_are_equal_iff_words_are_equal(texts, alphabet):
    words = split_words(pa.array(["skipped", *texts])[1:], alphabet)
    expected = [tokenize(text, PATTERNS[alphabet]) for text in texts]
    assert words.lengths.tolist() == list(map(len, expected))
    tokens = [word for text in expected for word in text]
    hashes = words.values.tolist()
    assert len(set(zip(tokens, hashes))) == len(set(tokens)) == len(set(hashes))


def test_long_word_hashes_depend_on_every_byte_and_block_order():
    words = ["a" * i + "b" + "a" * (40 - i) for i in range(41)]
    words += ["1" * 8 + "2" * 8, "2" * 8 + "1" * 8]
    assert len(set(split_words(pa.array([" ".join(words)])).values)) == len(words)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_shingle_set_sizes_and_overlaps_match_reference(texts, width):
    values, offsets = shingle_sets(split_words(pa.array(texts, pa.string())), width)
    sets = [set(values[start:stop]) for start, stop in zip(offsets, offsets[1:])]
    expected = [get_shingles(text, width) for text in texts]
    assert len(values) == sum(map(len, expected))
    assert [len(a & b) for a in sets for b in sets] == [
        len(a & b) for a in expected for b in expected
    ]


def test_chunks_keep_texts_whole_and_in_order():
    texts = ["a" * 5, None, "b" * 100, "", "c" * 7, "d"]
    chunks = [chunk.to_pylist() for chunk in iter_chunks(pa.array(texts), 10)]
    assert len(chunks) > 1
    assert [text for chunk in chunks for text in chunk] == [
        text or "" for text in texts
    ]


@settings(deadline=None)
@given(st.lists(st.integers(0, 9) | st.integers(2**64 - 9, 2**64 - 1)))
def test_factorize_hashes_distinguishes_low_bits(values):
    distinct, indices = factorize_hashes(np.array(values, np.uint64))
    assert distinct.tolist() == sorted(set(values))
    assert distinct[indices].tolist() == values
