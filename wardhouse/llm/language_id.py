"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984).

Each language has a tree of byte contexts. A byte is coded in the longest context in which it was
observed, with an escape cost for every longer one. Escapes follow method C, with full exclusion
(Moffat, 1990). The statistics are frozen after training, so a text's code length is an exact sum
over its bytes, and the predicted language is the one that compresses it best.

An n-gram (a byte and its preceding context) is encoded as an integer: a leading 1 followed by
those bytes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, make_valid_utf8, octet_length

from wardhouse.llm.arrays import (
    iter_chunks,
    find_sorted_keys,
    run_sums,
    factorize_sorted,
    struct_array,
    flatten_text_bytes,
    make_text_udf,
)
from wardhouse.llm.tables import attach, store, uniform, with_struct_fields
from wardhouse.sources.scratch import scratch_scope

UNDETERMINED = "und"
MAX_ORDER = 6

# Large chunks are faster because each tree is traversed once per distinct n-gram in a chunk.
_CHUNK_BYTES = 1 << 21
_LEADING_ONES = np.array(
    [1 << 8 * length for length in range(MAX_ORDER + 2)], np.uint64
)


class ContextTree:
    """A static PPM model for one language, stored as the cost in bits of each n-gram and escape."""

    def __init__(self, longest_ngrams: np.ndarray, longest_counts: np.ndarray) -> None:
        self._grams, counts = _with_suffixes(longest_ngrams, longest_counts)
        self._contexts, context_ids = np.unique(self._grams >> 8, return_inverse=True)
        escapes = np.bincount(context_ids)
        totals = np.bincount(context_ids, counts) + escapes
        self._gram_bits = np.log2(totals[context_ids] / counts)

        # An escape excludes the bytes seen so far, leaving more probability mass for the rest in
        # the next shorter context. Past the root (index 0), unseen bytes are equally likely.
        non_root = context_ids > 0
        parent_counts = counts[
            np.searchsorted(self._grams, _drop_first_byte(self._grams[non_root]))
        ]
        excluded = np.bincount(context_ids[non_root], parent_counts, len(totals))[1:]
        parent_totals = totals[
            np.searchsorted(self._contexts, _drop_first_byte(self._contexts[1:]))
        ]
        normalizers = np.concatenate(
            ([max(256 - escapes[0], 1)], 1 - excluded / parent_totals)
        )
        self._escape_bits = np.log2(totals / escapes * normalizers)

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of the last byte of each n-gram."""
        bits = np.zeros(len(ngrams))
        rows = np.arange(len(ngrams))
        while len(rows):
            ngram_found, indices = find_sorted_keys(self._grams, ngrams)
            bits[rows[ngram_found]] += self._gram_bits[indices]
            rows = rows[~ngram_found]
            ngrams = ngrams[~ngram_found]
            context_found, indices = find_sorted_keys(self._contexts, ngrams >> 8)
            bits[rows[context_found]] += self._escape_bits[indices]
            has_context = ngrams >= _LEADING_ONES[2]
            rows = rows[has_context]
            ngrams = _drop_first_byte(ngrams[has_context])
        return bits


@dataclass(frozen=True)
class LanguageModels:
    """One context tree per language, sorted by language name."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length in bits of each text (columns) in each language (rows)."""
        ngrams, offsets = _grams(texts, self.order)
        distinct, inverse = factorize_sorted(ngrams)
        costs = (tree.code_lengths(distinct) for tree in self.trees.values())
        return np.array([run_sums(cost[inverse], offsets) for cost in costs])


def fit_languages(
    documents: DataFrame, order: int = 3, sample_bytes: int = 16 << 20
) -> LanguageModels:
    """Train PPM models with contexts of up to `order` bytes on the `text` and `lang` columns.

    The `sample_bytes` budget is split equally among the languages. Whole texts are sampled by hash
    until each language reaches its quota, which bounds the size of the model sent to the executors.
    Duplicates count once. Rows with a null language or a null or empty text are ignored. Texts are
    lowercased.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must lie between 0 and {MAX_ORDER}")
    with scratch_scope(documents.sparkSession):
        counts = (
            _sample_per_language(documents, sample_bytes)
            .mapInArrow(
                partial(_count_ngrams, order=order),
                "lang string, gram long, count long",
            )
            .groupBy("lang", "gram")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
    trees = {}
    for lang in sorted(counts["lang"].unique().to_pylist()):
        rows = counts.filter(pc.equal(counts["lang"], lang))
        trees[lang] = ContextTree(
            rows["gram"].to_numpy().view(np.uint64), rows["count"].to_numpy()
        )
    return LanguageModels(order, trees)


def identify_languages(documents: DataFrame, models: LanguageModels) -> DataFrame:
    """Add `lang_pred`, its probability `score`, and the `code_bits` of `text` in that language.

    Texts are scored in full, with a uniform prior over languages. Ties are broken by language name.
    The prediction is `und`, with score 0 and null bits, if the text is null or has no letters, or
    if no language was trained. Every row is scored, including duplicates. Existing columns with the
    three output names are overwritten and all others are preserved. Empty input gives an empty
    result.
    """
    labels = pa.array(list(models.trees) or [UNDETERMINED])

    def predict(texts: pa.Array) -> pa.Array:
        bits = models.code_lengths(texts) if models.trees else np.zeros((1, len(texts)))
        min_bits = bits.min(axis=0)
        can_predict = pc.and_(
            pc.match_substring_regex(texts, r"\pL"), bool(models.trees)
        )
        return struct_array(
            lang_pred=pc.if_else(
                can_predict, labels.take(bits.argmin(axis=0)), UNDETERMINED
            ),
            score=pc.if_else(
                can_predict, 1 / np.exp2(min_bits - bits).sum(axis=0), 0.0
            ),
            code_bits=pc.if_else(can_predict, min_bits, None),
        )

    return_type = "lang_pred string, score double, code_bits double"
    prediction = make_text_udf(predict, return_type, _CHUNK_BYTES)(
        make_valid_utf8("text")
    )
    return with_struct_fields(documents, prediction)


def _sample_per_language(documents: DataFrame, sample_bytes: int) -> DataFrame:
    labelled = (
        documents.select(col("lang").cast("string"), "text")
        .withColumns({"bytes": octet_length("text"), "draw": uniform("text")})
        .filter(col("lang").isNotNull() & (col("bytes") > 0))
    )
    lang_stats = store(
        labelled.groupBy("lang").agg(
            F.sum("bytes").alias("all"), F.min("draw").alias("first")
        )
    )
    quota_bytes = max(sample_bytes // max(lang_stats.count(), 1), 1)
    # Shuffle only about twice each language's quota. The window then applies the exact cutoff.
    is_candidate = col("draw") <= greatest("first", 2 * quota_bytes / col("all"))
    cumulative_bytes = F.sum("bytes").over(
        Window.partitionBy("lang").orderBy("draw", "text")
    )
    return (
        attach(labelled, lang_stats, "lang")
        .filter(is_candidate)
        .distinct()
        .withColumn("before", cumulative_bytes - col("bytes"))
        .filter(col("before") < quota_bytes)
        .select("lang", make_valid_utf8("text").alias("text"))
    )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            for texts in iter_chunks(
                batch["text"].filter(pc.equal(batch["lang"], lang)), _CHUNK_BYTES
            ):
                ngrams, counts = np.unique(_grams(texts, order)[0], return_counts=True)
                columns = [pa.repeat(lang, len(ngrams)), ngrams.view(np.int64), counts]
                yield pa.record_batch(columns, ["lang", "gram", "count"])


def _grams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the longest n-gram ending at each byte of the texts, and the text offsets."""
    data, offsets = flatten_text_bytes(pc.utf8_lower(texts))
    ngrams = np.ndarray(len(data), ">u8", bytes(7) + data + bytes(1), strides=1).astype(
        np.uint64
    )
    ngrams = _ngram_suffixes(ngrams, _LEADING_ONES[order + 1])
    for position in range(order):
        indices = offsets[:-1][np.diff(offsets) > position] + position
        ngrams[indices] = _ngram_suffixes(ngrams[indices], _LEADING_ONES[position + 1])
    return ngrams, offsets


def _ngram_suffixes(ngrams: np.ndarray, leading_one: np.ndarray) -> np.ndarray:
    return ngrams & (leading_one - 1) | leading_one


def _drop_first_byte(ngrams: np.ndarray) -> np.ndarray:
    """Drop the first byte of each n-gram."""
    lengths = np.searchsorted(_LEADING_ONES, ngrams, side="right") - 1
    return _ngram_suffixes(ngrams, _LEADING_ONES[lengths - 1])


def _with_suffixes(
    ngrams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted n-grams of all lengths, with counts aggregated from the longest n-grams."""
    levels = []
    while len(ngrams):
        levels.append((ngrams, counts))
        has_context = ngrams >= _LEADING_ONES[2]
        ngrams = _drop_first_byte(ngrams[has_context])
        counts = counts[has_context]
    all_ngrams, all_counts = map(np.concatenate, zip(*levels))
    distinct, inverse = factorize_sorted(all_ngrams)
    return distinct, np.bincount(inverse, all_counts)
