"""Benchmark contamination detection using word-level Wu-Manber search.

The patterns are all word n-grams of the benchmark items. A cursor reads the block of words where a
pattern would end, and a shift table gives the distance it can skip without missing a match. In
uncontaminated text that is nearly a whole window. Where the shift is 0, the block's hash selects a
bucket of candidate patterns, which are filtered by prefix block and then verified word by word
(Wu and Manber, "A fast algorithm for multi-pattern searching", 1994).
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    col,
    concat,
    greatest,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from wardhouse.llm.arrays import (
    lengths_to_offsets,
    list_array,
    lengths_to_run_ids,
    concat_ranges,
    run_starts,
    struct_array,
    make_text_udf,
)
from wardhouse.llm.tables import store, with_struct_fields
from wardhouse.llm.words import ALPHANUMERIC, Hashes, sequence_hashes, split_words
from wardhouse.operators.running import sum_before_in_order

# A chunk's words are split into lanes, whose cursors advance together in vectorized operations.
_LANE_WORDS = 192
_SPANS_TYPE = "array<struct<start: long, stop: long>>"


class PatternTable:
    """The shift table and hash buckets for all patterns of one length."""

    def __init__(
        self, words: np.ndarray, starts: np.ndarray, items: np.ndarray, length: int
    ):
        """Index the patterns that begin at `starts` in `words` and belong to `items`."""
        self.length, self._words = length, words
        self._block = min(3, (length + 1) // 2)

        # Deduplicate the patterns, keeping the list of items that each one occurs in.
        pattern_hashes = sequence_hashes(
            words[starts + offset] for offset in range(length)
        )
        buckets = self._bucket_keys(words, starts)
        order = np.lexsort((pattern_hashes, buckets))
        first = np.flatnonzero(run_starts(pattern_hashes[order]))
        self._items = items[order]
        self._item_bounds = np.append(first, len(order))
        self._starts = starts[order[first]]
        self._buckets = buckets[order[first]]

        max_shift = min(length - self._block + 1, 255)
        self._slot_bits = min(max((32 * len(first)).bit_length(), 16), 26)
        self._shifts = np.full(1 << self._slot_bits, max_shift, np.uint8)
        for shift in reversed(range(max_shift)):
            self._shifts[self._slots(words, self._starts - shift)] = shift

    def search(self, texts: Hashes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, start offset in `texts.values` and pattern index of each match."""
        starts = self._unskipped(texts.values)
        rows = np.searchsorted(texts.bounds, starts, side="right") - 1
        in_bounds = starts + self.length <= texts.bounds[rows + 1]
        rows, starts = rows[in_bounds], starts[in_bounds]

        keys = self._bucket_keys(texts.values, starts)
        bucket_starts = np.searchsorted(self._buckets, keys)
        sizes = np.searchsorted(self._buckets, keys, side="right") - bucket_starts
        candidates = lengths_to_run_ids(sizes)
        patterns = concat_ranges(bucket_starts, sizes)
        for i in range(self.length):
            equal = (
                texts.values[starts[candidates] + i]
                == self._words[self._starts[patterns] + i]
            )
            candidates = candidates[equal]
            patterns = patterns[equal]
        return rows[candidates], starts[candidates], patterns

    def items_of(self, rows: np.ndarray, patterns: np.ndarray) -> np.ndarray:
        """Map (text, pattern) matches to a two-row array of text indices and item indices."""
        rows, patterns = np.unique(np.stack([rows, patterns]), axis=1)
        item_starts = self._item_bounds[patterns]
        counts = self._item_bounds[patterns + 1] - item_starts
        return np.stack(
            [np.repeat(rows, counts), self._items[concat_ranges(item_starts, counts)]]
        )

    def _unskipped(self, words: np.ndarray) -> np.ndarray:
        """Return the candidate start offsets that the shift table cannot rule out."""
        stop = len(words) - self.length + 1
        cursors = np.arange(0, stop, _LANE_WORDS)
        ends = np.minimum(cursors + _LANE_WORDS, stop)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._slots(words, cursors)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < ends
            cursors = cursors[is_active]
            ends = ends[is_active]
        return np.concatenate(candidates)

    def _block_hashes(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return sequence_hashes(words[starts + offset] for offset in range(self._block))

    def _slots(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the shift table slots for the suffix blocks of the windows at `starts`."""
        suffixes = self._block_hashes(words, starts + (self.length - self._block))
        return suffixes >> (64 - self._slot_bits)

    def _bucket_keys(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return keys that sort windows by suffix block hash, then by prefix block hash."""
        suffixes = self._block_hashes(words, starts + (self.length - self._block))
        return suffixes << 32 | self._block_hashes(words, starts) >> 32


class BenchmarkIndex:
    """One pattern table per window length, so that a short item doesn't shorten all shifts."""

    def __init__(self, items: pa.Table, window_words: int) -> None:
        self._item_ids = items["item_id"].combine_chunks()
        words = split_words(items["text"].combine_chunks(), ALPHANUMERIC)
        widths = np.minimum(words.lengths, window_words)
        self._tables = []
        for width in np.unique(widths[widths > 0]).tolist():
            rows = np.flatnonzero(widths == width)
            windows = words.lengths[rows] - width + 1
            starts = concat_ranges(words.bounds[rows], windows)
            self._tables.append(
                PatternTable(words.values, starts, np.repeat(rows, windows), width)
            )

    def search(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's `n_words`, matched word `spans` and matched `item_ids`."""
        words = split_words(texts, ALPHANUMERIC)
        is_hit = np.zeros(len(words.values), bool)
        pairs = [np.zeros((2, 0), np.int64)]
        for table in self._tables:
            rows, starts, patterns = table.search(words)
            pairs.append(table.items_of(rows, patterns))
            for offset in range(table.length):
                is_hit[starts + offset] = True
        rows, items = np.unique(np.concatenate(pairs, axis=1), axis=1)
        item_offsets = lengths_to_offsets(np.bincount(rows, minlength=len(texts)))
        return struct_array(
            n_words=words.lengths,
            spans=_hits_to_spans(np.flatnonzero(is_hit), words.bounds),
            item_ids=list_array(self._item_ids.take(items), item_offsets),
        )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_hit_ratio: float = 0.05,
    index_bytes: int = 8 << 20,
) -> DataFrame:
    """Add `n_words`, `spans`, `item_ids`, `n_hit` and `contaminated` based on the `text` column.

    Words are runs of digits, ASCII letters and non-ASCII characters, with A-Z lowercased. A
    benchmark item (item_id, text) shorter than `window_words` forms a single window. A word is a
    hit if it is part of a matched window. `spans` holds the runs of hits as half-open ranges
    [`start`, `stop`), and `item_ids` the ids of the matched items as sorted strings. A document is
    contaminated if it has at least one hit and hits make up at least `min_hit_ratio` of its words.

    About `index_bytes` of the benchmark is sent to the executors at a time. A larger benchmark
    takes several passes over the documents, with the same result.

    Texts are searched in full. A null text has no words, and an item with a null id produces hits
    but is not listed. Every row is checked, including duplicates. Existing columns with the five
    output names are overwritten and all others are preserved. If either input is empty, there are
    no hits.
    """
    return_type = f"n_words long, spans {_SPANS_TYPE}, item_ids array<string>"
    df = documents.select(struct("*").alias("row"))
    for pass_index, items in enumerate(_split_benchmark(benchmark, index_bytes)):
        if pass_index:
            df = store(df).withColumnRenamed("found", "earlier")
        search = make_text_udf(
            BenchmarkIndex(items.toArrow(), window_words).search, return_type
        )
        df = df.withColumn("found", search("row.text"))
        if pass_index:
            df = df.select(
                "row", _merge_findings(col("earlier"), col("found")).alias("found")
            )

    threshold = Fraction(min_hit_ratio).limit_denominator(10**6)
    n_words = col("found.n_words")
    spans = col("found.spans")
    n_hit = aggregate(
        spans, lit(0).cast("long"), lambda n, span: n + span.stop - span.start
    )
    contaminated = (n_hit > 0) & (
        n_hit * threshold.denominator >= n_words * threshold.numerator
    )
    result = struct(
        n_words.alias("n_words"),
        spans.alias("spans"),
        sort_array(array_distinct(array_compact("found.item_ids"))).alias("item_ids"),
        n_hit.alias("n_hit"),
        contaminated.alias("contaminated"),
    )
    return with_struct_fields(df, result, keep="row.*")


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_hit_ratio: float = 0.05,
) -> DataFrame:
    """Filter out contaminated rows, leaving all columns unchanged."""
    wrapped = documents.select("text", struct("*").alias("document"))
    flagged = find_contamination(wrapped, benchmark, window_words, min_hit_ratio)
    return flagged.filter(~col("contaminated")).select("document.*")


def _split_benchmark(benchmark: DataFrame, index_bytes: int) -> list[DataFrame]:
    """Split the benchmark into batches that exceed `index_bytes` by at most one item."""
    items = benchmark.select(
        col("item_id").cast("string"), "text", octet_length("text").alias("bytes")
    ).filter(col("bytes") > 0)
    total_bytes = items.agg(F.sum("bytes")).first()[0] or 0
    if total_bytes <= index_bytes:
        return [items]
    with_offsets = store(
        sum_before_in_order(items, "before", "bytes", [], ["item_id", "bytes"])
    )
    starts = range(0, total_bytes, index_bytes)
    return [
        with_offsets.filter(col("before").between(lo, lo + index_bytes - 1))
        for lo in starts
    ]


def _hits_to_spans(hits: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Group the sorted word positions in `hits` into spans of consecutive words for each text."""
    rows = np.searchsorted(offsets, hits, side="right") - 1
    first = np.flatnonzero(run_starts(rows) | run_starts(hits - np.arange(len(hits))))
    starts = hits[first] - offsets[rows[first]]
    spans = struct_array(start=starts, stop=starts + np.diff(first, append=len(hits)))
    return list_array(
        spans, lengths_to_offsets(np.bincount(rows[first], minlength=len(offsets) - 1))
    )


def _merge_findings(previous: Column, current: Column) -> Column:
    """Combine the results of two passes, merging overlapping or adjacent spans."""

    def merge_span(spans: Column, span: Column) -> Column:
        last = try_element_at(spans, lit(-1))
        extended = last.withField("stop", greatest(last.stop, span.stop))
        merged = array_append(F.slice(spans, 1, size(spans) - 1), extended)
        return when(span.start <= last.stop, merged).otherwise(
            array_append(spans, span)
        )

    sorted_spans = sort_array(concat(previous.spans, current.spans))
    return struct(
        current.n_words.alias("n_words"),
        aggregate(sorted_spans, array().cast(_SPANS_TYPE), merge_span).alias("spans"),
        concat(previous.item_ids, current.item_ids).alias("item_ids"),
    )
