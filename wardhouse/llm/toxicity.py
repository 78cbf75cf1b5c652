"""Detect toxic passages as maximal-scoring segments of words.

Each word is scored by its log-odds of coming from a toxic document, under a Dirichlet prior. One
linear scan finds all maximal-scoring segments of a text (Ruzzo and Tompa, 1999). In clean text the
top segment score follows a Gumbel distribution (Karlin and Altschul, 1990), which gives each
segment a p-value adjusted for text length. A single toxic paragraph is therefore detectable in a
long document, while accumulated noise does not cause a false positive. Evidence is summed across
segments and calibrated to a probability.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    coalesce,
    col,
    exp,
    explode,
    expm1,
    greatest,
    lit,
    log1p,
    struct,
    transform,
    when,
)

from wardhouse.llm.arrays import (
    iter_chunks,
    find_sorted_keys,
    run_sums,
    factorize_sorted,
    struct_array,
    make_text_udf,
)
from wardhouse.llm.minhash import MinHash
from wardhouse.llm.tables import attach, bounded_sample, store, with_struct_fields
from wardhouse.llm.words import ALPHANUMERIC, deduplicate_hashes, split_words
from wardhouse.sources.scratch import scratch_scope

# A word gets its own score only if its G-test is significant at the 0.1% level.
_MIN_G_STATISTIC = 10.83
# All other words need a negative score, or segments would never end.
_MAX_NEUTRAL_SCORE = -0.01
_COUNT_CHUNK_BYTES = 1 << 23
_SEGMENT_TYPE = pa.struct(
    {"start": pa.int64(), "stop": pa.int64(), "log_odds": pa.float64()}
)
_SCAN_SCHEMA = (
    "n_words long, segments array<struct<start: long, stop: long, log_odds: double>>"
)


class Lexicon(NamedTuple):
    """Sorted word hashes with their log-odds, and a default for out-of-vocabulary words."""

    words: np.ndarray
    scores: np.ndarray
    neutral: float

    def scan(self, text: Column | str) -> Column:
        """Return a struct with the text's `n_words` and all its maximal-scoring `segments`."""

        def scan_batch(texts: pa.Array) -> pa.Array:
            words = split_words(texts, ALPHANUMERIC)
            is_known, indices = find_sorted_keys(self.words, words.values)
            scores = np.full(len(is_known), self.neutral)
            scores[is_known] = self.scores[indices]
            segments = [[] for _ in range(len(texts))]
            for row in np.flatnonzero(run_sums(scores > 0, words.bounds)):
                segments[row] = maximal_segments(
                    scores[words.bounds[row] : words.bounds[row + 1]]
                )
            segment_array = pa.array(segments, pa.list_(_SEGMENT_TYPE))
            return struct_array(n_words=words.lengths, segments=segment_array)

        return make_text_udf(scan_batch, _SCAN_SCHEMA)(text)


class Gumbel(NamedTuple):
    """Null distribution of segment scores.

    Clean text has `rate` segments per word. Their scores have an exponential tail above `floor`,
    with decay rate `decay`.
    """

    rate: float
    floor: float
    decay: float

    def surprise(self, log_odds: Column, n_words: Column) -> Column:
        """Return the negative log p-value of a segment score in a clean text of `n_words` words."""
        log_expected = F.log(n_words * self.rate) - (log_odds - self.floor) * self.decay
        p_value = -expm1(-exp(log_expected))
        return when(log_expected < -30, -log_expected).otherwise(-F.log(p_value))


@dataclass(frozen=True)
class ToxicityModel:
    """Word scores, the null distribution, and a logistic mapping from evidence to probability."""

    lexicon: Lexicon
    null: Gumbel
    significance: float
    intercept: float
    slope: float


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    prior_strength: float = 10.0,
    significance: float = 0.01,
    max_examples: int = 100_000,
    max_words: int = 200_000,
) -> ToxicityModel:
    """Train a model on the documents labelled 1 or 0 in `labels` (doc_id, toxic).

    Uses a hash-based sample of at most `max_examples` labels and keeps the `max_words` most
    discriminative words. The prior adds a pseudocount of `prior_strength` documents to each word,
    split by class proportion. A passage is significant if its p-value is at most `significance`.

    Null ids and labels are ignored, and an id with conflicting labels is treated as toxic. Exact
    duplicates and most near-duplicates count once. Unless both classes are present, every text gets
    the same score, which is below 0.5 unless there are only toxic examples.
    """
    with scratch_scope(documents.sparkSession):
        examples = _sample_training_examples(documents, labels, max_examples)
        lexicon, *loo_lexicons = _fit_lexicons(examples, prior_strength, max_words)
        # Leave-one-out (LOO): scan each example with its own counts removed, as if it were unseen.
        clean, toxic = (
            examples.filter(col("toxic") == label).select(
                "toxic", loo.scan("text").alias("scan")
            )
            for label, loo in enumerate(loo_lexicons)
        )
        scans = store(clean.unionByName(toxic).select("toxic", "scan.*"))
        null_dist = _fit_gumbel(scans.filter(col("toxic") == 0))
        evidence = _compute_evidence(
            col("segments"), col("n_words"), null_dist, significance
        )
        histogram = scans.groupBy(F.round(evidence, 3), "toxic").count().collect()
    return ToxicityModel(
        lexicon, null_dist, significance, *_fit_platt_scaling(sorted(histogram))
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability that `text` is toxic, and its significant `passages`.

    Each passage has a zero-based word range [`start`, `stop`), `log_odds` and a `p_value`. Texts
    are scanned in full. Null or empty text gets no passages and the minimum score. Every row is
    scored, including duplicates. Existing `score` and `passages` columns are replaced, other
    columns are preserved, and empty input returns an empty result.
    """
    scanned = documents.withColumn("passages", model.lexicon.scan("text"))
    segments = col("passages.segments")
    n_words = col("passages.n_words")

    def with_p_value(segment: Column) -> Column:
        surprisal = model.null.surprise(segment["log_odds"], n_words)
        return segment.withField("p_value", exp(-surprisal))

    evidence = _compute_evidence(segments, n_words, model.null, model.significance)
    score = 1 / (1 + exp(-(evidence * model.slope + model.intercept)))
    passages = F.filter(
        transform(segments, with_p_value),
        lambda seg: seg["p_value"] <= model.significance,
    )
    return with_struct_fields(
        scanned, struct(score.alias("score"), passages.alias("passages"))
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below `threshold`, with all columns unchanged."""
    scored = score_toxicity(documents.select("text", struct("*").alias("row")), model)
    return scored.filter(col("score") < threshold).select("row.*")


class _CandidateSegment(NamedTuple):
    """A segment with the prefix sums at its start (`low`) and end (`high`).

    `lower` is the stack index of the nearest earlier segment with a smaller `low`, or -1 if none.
    """

    start: int
    stop: int
    low: float
    high: float
    lower: int


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return all maximal-scoring segments in order as (start, stop, sum). Runs in linear time."""
    cumsum = np.concatenate(([0.0], np.cumsum(scores)))
    starts = np.flatnonzero(scores > 0)
    stack: list[_CandidateSegment] = []
    for start, low, high in zip(
        starts.tolist(), cumsum[starts].tolist(), cumsum[starts + 1].tolist()
    ):
        stop, index = start + 1, len(stack) - 1
        while index >= 0:
            previous = stack[index]
            if previous.low < low:
                if previous.high >= high:
                    break
                start, low = previous.start, previous.low
                del stack[index:]
            index = previous.lower
        stack.append(_CandidateSegment(start, stop, low, high, index))
    return [
        (segment.start, segment.stop, segment.high - segment.low) for segment in stack
    ]


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labelled texts, keeping one per MinHash value and label.

    Without deduplication, a heavily duplicated text could make all of its words score as toxic.
    """
    valid_labels = (
        labels.select("doc_id", col("toxic").cast("int"))
        .filter(col("doc_id").isNotNull() & col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sampled_labels = bounded_sample(valid_labels, max_examples)
    minhash = MinHash(permutations=1).sketch("text")["signature"][0]
    return store(
        attach(documents.select("doc_id", "text"), sampled_labels, "doc_id")
        .withColumn("family", minhash)
        .groupBy("family", "toxic")
        .agg(F.min("text").alias("text"))
        .drop("family")
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each word's clean and toxic document frequencies per chunk."""
    for batch in batches:
        labels, offset = batch["toxic"].to_numpy(), 0
        for texts in iter_chunks(batch["text"], _COUNT_CHUNK_BYTES):
            doc_words = deduplicate_hashes(split_words(texts, ALPHANUMERIC))
            words, codes = factorize_sorted(doc_words.values)
            is_toxic = np.repeat(
                labels[offset : offset + len(texts)] == 1, doc_words.lengths
            )
            offset += len(texts)
            yield pa.record_batch(
                {
                    "word": words.view(np.int64),
                    "clean": np.bincount(codes[~is_toxic], minlength=len(words)),
                    "toxic": np.bincount(codes[is_toxic], minlength=len(words)),
                }
            )


def _fit_lexicons(
    examples: DataFrame, prior_strength: float, max_words: int
) -> list[Lexicon]:
    """Return the full lexicon, then its leave-one-out variants for clean and toxic examples."""
    sums = [F.sum(name).alias(name) for name in ("clean", "toxic")]
    partial_counts = examples.mapInArrow(
        _count_words, "word long, clean long, toxic long"
    )
    counts = store(partial_counts.groupBy("word").agg(*sums))
    total_clean, total_toxic = counts.agg(*sums).first()
    if not total_clean or not total_toxic:
        return [Lexicon(np.zeros(0, np.uint64), np.zeros(0), _MAX_NEUTRAL_SCORE)] * 3
    toxic_rate = total_toxic / (total_toxic + total_clean)

    def g_test(clean: Column, toxic: Column) -> Column:
        clean_term, toxic_term = (
            when(
                count > 0, count * F.log(count / ((clean + toxic) * expected))
            ).otherwise(0)
            for count, expected in ((clean, 1 - toxic_rate), (toxic, toxic_rate))
        )
        return 2 * (clean_term + toxic_term)

    def log_odds(clean: Column, toxic: Column) -> Column:
        odds = (toxic / toxic_rate + prior_strength) / (
            clean / (1 - toxic_rate) + prior_strength
        )
        return when(g_test(clean, toxic) >= _MIN_G_STATISTIC, F.log(odds))

    clean = col("clean")
    toxic = col("toxic")
    zero = lit(0)
    variants = {
        "full": (clean, toxic),
        "less_clean": (greatest(clean - 1, zero), toxic),
        "less_toxic": (clean, greatest(toxic - 1, zero)),
    }
    top_words = (
        counts.withColumns(
            {name: log_odds(*variant) for name, variant in variants.items()}
        )
        .filter(coalesce(*variants).isNotNull())
        .orderBy(g_test(clean, toxic).desc(), "word")
        .limit(max_words)
        .toArrow()
    )
    words = top_words["word"].to_numpy().view(np.uint64)
    order = np.argsort(words)
    has_score = top_words["full"].is_valid().to_numpy()
    other_clean = 1 - top_words["clean"].to_numpy()[has_score].sum() / (total_clean + 1)
    other_toxic = 1 - top_words["toxic"].to_numpy()[has_score].sum() / (total_toxic + 1)
    neutral = min(log(other_toxic / other_clean), _MAX_NEUTRAL_SCORE)
    variant_scores = (
        top_words[name].fill_null(neutral).to_numpy() for name in variants
    )
    return [Lexicon(words[order], scores[order], neutral) for scores in variant_scores]


def _fit_gumbel(clean_scans: DataFrame) -> Gumbel:
    """Fit the null distribution to the segment scores of clean texts.

    One pseudo-observation keeps the decay near its theoretical value of 1 when data is sparse.
    """
    total_words = clean_scans.agg(F.sum("n_words")).first()[0] or 0
    segment_scores = clean_scans.select(explode("segments.log_odds").alias("peak"))
    # Sum as decimals so the result doesn't depend on row order.
    count, floor, total = segment_scores.agg(
        F.count("*"), F.min("peak"), F.sum(col("peak").cast("decimal(28,9)"))
    ).first()
    excess = float(total) - count * floor if count else 0.0
    return Gumbel(
        (count + 1) / (total_words + 1), floor or 0.0, (count + 1) / (excess + 1)
    )


def _compute_evidence(
    segments: Column, n_words: Column, null_dist: Gumbel, significance: float
) -> Column:
    """Return log1p of the total surprisal of significant segments, falling back to the maximum."""
    surprisals = transform(
        segments, lambda seg: null_dist.surprise(seg["log_odds"], n_words)
    )
    significant = F.filter(
        surprisals, lambda surprisal: surprisal >= -log(significance)
    )
    total = aggregate(significant, lit(0.0), lambda acc, x: acc + x)
    return log1p(greatest(total, array_max(surprisals)))


def _fit_platt_scaling(histogram: list[tuple[float, int, int]]) -> tuple[float, float]:
    """Fit Platt scaling to (evidence, label, count) rows and return the intercept and slope."""
    evidence, toxic, counts = np.array([(0.0, 0, 1), *histogram], float).T
    positives = counts @ toxic
    negatives = counts @ (1 - toxic)
    targets = np.where(
        toxic == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    inputs, coefs = np.stack([np.ones_like(evidence), evidence]), np.zeros(2)

    def loss(coefs: np.ndarray) -> float:
        return counts @ (np.logaddexp(0, coefs @ inputs) - targets * (coefs @ inputs))

    for _ in range(100):
        probs = (1 + np.tanh(coefs @ inputs / 2)) / 2
        hessian = (inputs * counts * probs * (1 - probs)) @ inputs.T
        step = np.linalg.lstsq(hessian, inputs @ (counts * (probs - targets)))[0]
        while loss(coefs - step) > loss(coefs):
            step /= 2
        coefs -= step
    return float(coefs[0]), max(float(coefs[1]), 0.0)
