"""Perplexity under an interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998).

Training takes one pass and one shuffle per order, highest order first. Kneser-Ney needs
continuation counts: the number of distinct n-grams that extend a shorter one. Weighting each
occurrence of an n-gram with frequency c by 1/c turns that distinct count into a sum. Each pass
therefore looks up the next higher order in its memory-mapped arrays, and only hashes and partial
sums are shuffled.

Texts are split on ASCII whitespace, A-Z is lowercased, and one end token is appended per text.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from wardhouse.llm.arrays import (
    lengths_to_offsets,
    iter_chunks,
    concat_ranges,
    run_sums,
    struct_array,
    make_text_udf,
)
from wardhouse.llm.hash_arrays import HashArrays, KeySpace, PartialSums, sum_into_arrays
from wardhouse.llm.tables import with_struct_fields
from wardhouse.llm.words import sequence_hashes, split_words

_CHUNK_BYTES = 1 << 22
_START, _END = 1, 2
_BASE_PSEUDO_COUNT = 0.1

# Indices of the statistics stored per n-gram. _OCCURRENCES is the raw count. _COUNT is the adjusted
# count, which below the highest order is the number of distinct preceding tokens. The context
# statistics are the total count of the n-gram's extensions and the number of extensions with a
# count of 1, 2 and 3+. The highest order stores one value, which is both raw and adjusted count.
_OCCURRENCES = 0
_TOTAL = 1
_ONCE = 2
_TWICE = 3
_OFTEN = 4
_COUNT = -1
_CONTEXT_SLICE = slice(_TOTAL, _OFTEN + 1)
_NUM_COUNT_TYPES = 6


class _Tokens:
    """The concatenated token hashes of a chunk, with each text padded by start and end tokens."""

    def __init__(self, texts: pa.Array, order: int) -> None:
        words = split_words(texts)
        start_padding = max(order - 1, 1)
        self.bounds = lengths_to_offsets(words.lengths + start_padding + 1)
        self._padded = np.full(order + self.bounds[-1], _START, np.uint64)
        tokens = self._padded[order:]
        tokens[concat_ranges(self.bounds[:-1] + start_padding, words.lengths)] = (
            words.values
        )
        tokens[self.bounds[1:] - 1] = _END
        self.is_predicted = tokens != _START

    def grams(self, n: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each position."""
        size = len(self._padded)
        start = size - self.bounds[-1]
        return sequence_hashes(
            self._padded[start - lag : size - lag] for lag in range(n)
        )

    def text_sums(self, values: np.ndarray) -> np.ndarray:
        return run_sums(values * self.is_predicted, self.bounds)


class _NgramLevel(NamedTuple):
    """The n-gram statistics of one order, and its discounts for counts of 0, 1, 2 and 3+."""

    arrays: HashArrays
    discounts: np.ndarray


@dataclass(frozen=True)
class KneserNeyModel:
    """A fitted model: levels from unigrams up, corpus and vocabulary size, empty-context counts."""

    levels: list[_NgramLevel]
    train_tokens: int
    vocabulary: int
    root: np.ndarray

    def score(self, texts: pa.Array) -> pa.StructArray:
        tokens = _Tokens(texts, len(self.levels))
        probs, context = (
            np.full(tokens.bounds[-1], 1 / (self.vocabulary + 1)),
            self.root,
        )
        # Position 0 is a start token. Every other position's context is the n-gram just before it.
        next_probs = probs[1:]
        for n, (arrays, discounts) in enumerate(self.levels, 1):
            counts = arrays.counts(tokens.grams(n))
            count, total = counts[_COUNT, 1:], context[0]
            discounted = count - discounts.take(count.astype(np.int64), mode="clip")
            backoff_mass = sum(
                discount * freq for discount, freq in zip(discounts[1:], context[1:])
            )
            np.divide(
                discounted + backoff_mass * next_probs,
                total,
                out=next_probs,
                where=total > 0,
            )
            context = counts[_CONTEXT_SLICE, :-1]
            if n == 1:
                unigram_counts = counts[_OCCURRENCES].copy()

        smoothed_total = self.train_tokens + _BASE_PSEUDO_COUNT * (self.vocabulary + 1)
        base_probs = (unigram_counts + _BASE_PSEUDO_COUNT) / smoothed_total
        n_tokens = tokens.text_sums(np.int64(1))
        score = tokens.text_sums(np.log10(probs))
        return struct_array(
            n_tokens=n_tokens,
            n_known=tokens.text_sums((unigram_counts > 0).astype(np.int64)),
            base_score=tokens.text_sums(np.log10(base_probs)),
            score=score,
            perplexity=10 ** (-score / n_tokens),
        )


def fit_kneser_ney(
    documents: DataFrame, order: int = 3, shard_bytes: int = 8 << 20
) -> KneserNeyModel:
    """Fit a model on all n-grams of up to `order` tokens in the `text` column, without pruning.

    The count arrays have one shard per `shard_bytes` of text, which bounds the memory of each
    writing task. They remain in the shared scratch directory until the application ends. A null
    text is treated as empty (a single end token), and duplicate rows are all counted. On empty
    input, the model contains only the unknown token, with probability 1.
    """
    if order < 1:
        raise ValueError("The order must be at least 1")
    texts = documents.select("text")
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    space = KeySpace(total_bytes // shard_bytes + 1)
    levels = []
    longer = None
    for n in range(order, 0, -1):
        count_fn = partial(_partial_counts, n=n, space=space, longer=longer)
        longer, summary = sum_into_arrays(
            texts, count_fn, space, _NUM_COUNT_TYPES if longer else 1, _summarize_counts
        )
        occurrences, total, n_distinct, *counts_of_counts = summary.tolist()
        levels.insert(0, _NgramLevel(longer, _estimate_discounts(counts_of_counts)))
    singletons, doubletons = counts_of_counts[:2]
    root = np.array(
        [total, singletons, doubletons, n_distinct - singletons - doubletons]
    )
    return KneserNeyModel(levels, occurrences, n_distinct, root)


def score_texts(documents: DataFrame, model: KneserNeyModel) -> DataFrame:
    """Score the `text` column, adding `n_tokens`, `n_known`, `base_score`, `score`, `perplexity`.

    `score` is the log10 probability of the whole text, with all out-of-vocabulary words mapped to
    one unknown token. `base_score` is a unigram baseline with add-0.1 smoothing. A null text is
    treated as empty. Every row is scored, including duplicates. Existing columns with these five
    names are overwritten and all others are preserved. Empty input gives an empty result.
    """
    schema = "n_tokens long, n_known long, base_score double, score double, perplexity double"
    return with_struct_fields(
        documents, make_text_udf(model.score, schema, _CHUNK_BYTES)("text")
    )


def _partial_counts(
    batch: pa.RecordBatch, n: int, space: KeySpace, longer: HashArrays | None
) -> Iterator[PartialSums]:
    """Pre-aggregate counts per chunk, so a frequent n-gram is shuffled only once per chunk.

    `longer` holds the counts of the next higher order, or is None for the highest order.
    """
    for texts in iter_chunks(batch["text"], _CHUNK_BYTES):
        tokens = _Tokens(texts, n + 1)
        keys, key_indices = space.distinct_keys(tokens.grams(n))
        sum_by_ngram = partial(np.bincount, key_indices[1:], minlength=len(keys))
        is_predicted = tokens.is_predicted[1:]
        sums = np.empty((_NUM_COUNT_TYPES if longer else 1, len(keys)))
        sums[_OCCURRENCES] = sum_by_ngram(is_predicted)
        if longer:
            sum_by_context = partial(np.bincount, key_indices[:-1], minlength=len(keys))
            occurrences, count = longer.counts(
                tokens.grams(n + 1)[1:], [_OCCURRENCES, _COUNT]
            )
            weights = is_predicted / np.maximum(occurrences, 1)
            sums[_COUNT] = sum_by_ngram(weights)
            sums[_TOTAL] = sum_by_context(weights * count)
            sums[_ONCE] = sum_by_context(weights * (count == 1))
            sums[_TWICE] = sum_by_context(weights * (count == 2))
            sums[_OFTEN] = sum_by_context(weights * (count > 2))
        yield keys, sums


def _summarize_counts(counts: np.ndarray) -> list[int]:
    count = counts[_COUNT]
    counts_of_counts = (np.count_nonzero(count == k) for k in range(1, 5))
    return [
        counts[_OCCURRENCES].sum(),
        count.sum(),
        np.count_nonzero(count),
        *counts_of_counts,
    ]


def _estimate_discounts(counts_of_counts: list[int]) -> np.ndarray:
    """Estimate discounts from the number of n-grams with each count from 1 to 4.

    Fall back to half the count where the estimate is undefined or out of range.
    """
    discounts = np.arange(4) / 2
    for count, (freq, next_freq) in enumerate(
        zip(counts_of_counts, counts_of_counts[1:]), 1
    ):
        if freq and counts_of_counts[0]:
            base_discount = counts_of_counts[0] / (
                counts_of_counts[0] + 2 * counts_of_counts[1]
            )
            estimate = count - (count + 1) * base_discount * next_freq / freq
            if 0 < estimate < count:
                discounts[count] = estimate
    return discounts
