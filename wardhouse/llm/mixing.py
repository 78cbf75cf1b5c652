"""Resample sources to target weights by entropy balancing (Hainmueller, 2012).

Each document gets a sampling rate, its expected number of copies. Rates are kept as close to 1 as
possible in relative entropy, subject to each source reaching its target word count and no rate
exceeding the cap. The solution is exponential tilting, `rate = min(exp(tilt * size), cap)`, with
one tilt per source, so the rates of long documents change most. Newton's method solves the convex
dual for the tilts, with one aggregation per iteration.

Rates are rounded to integer copy counts by Pareto order sampling (Rosén, 1997): documents are
ranked in a random order that favours large fractional parts, and are rounded up in that order until
their source's target is met.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, cycle
from math import inf, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    exp,
    floor,
    inline,
    least,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from wardhouse.errors import TrainingError
from wardhouse.llm.tables import store, uniform, with_struct_fields
from wardhouse.llm.words import word_count
from wardhouse.operators.frames import create_small_df
from wardhouse.operators.running import sum_before_in_order
from wardhouse.sources.scratch import scratch_scope

# One row per source is collected to the driver and broadcast.
MAX_SOURCES = 100_000
_MAX_STEPS = 200
_TOLERANCE = 1e-7

Source = str | None
Weights = Mapping[Source, float] | Callable[[Iterable[Source]], Mapping[Source, float]]


@dataclass
class _Quota:
    """A source's target word count and solver state. `low` and `high` bracket the tilt."""

    source: Source
    source_size: int
    target: float
    tilt: float = 0.0
    low: float = -inf
    high: float = inf
    shortfall: float = 0.0
    last_ticket: float = 0.0

    def improve(self, expected_words: float, slope: float) -> bool:
        """Take a Newton step from the current tilt's word count. Return False if converged."""
        residual = expected_words - self.target
        if abs(residual) <= max(_TOLERANCE * self.target, 0.01):
            return False
        self.low, self.high = (
            (self.low, self.tilt) if residual > 0 else (self.tilt, self.high)
        )
        next_tilt = self.tilt - residual / slope if slope else inf
        # The cap puts kinks in the dual, where a Newton step can overshoot. Fall back to bisection.
        self.tilt = (
            next_tilt
            if self.low < next_tilt < self.high
            else (self.low + self.high) / 2
        )
        return True


def cyclic_weights(*pattern: float) -> Weights:
    """Return weights that cycle `pattern` over the sources, sorted by code point, nulls last."""

    def assign_weights(sources: Iterable[Source]) -> dict[Source, float]:
        sorted_sources = sorted(sources, key=lambda source: (source is None, source))
        return dict(zip(sorted_sources, cycle(pattern)))

    return assign_weights


def allocate_capped_targets(
    total: float, weights: Sequence[float], caps: Sequence[float]
) -> list[float]:
    """Allocate `total` by weight, redistributing any excess over a cap among the other entries."""
    if min(weights, default=0) < 0:
        raise ValueError("A weight must not be negative")
    cap_order = sorted(
        (caps[i] / weight, i) for i, weight in enumerate(weights) if weight
    )
    remaining_weights = list(accumulate(weights[i] for _, i in reversed(cap_order)))
    targets = [0.0] * len(weights)
    for _, i in cap_order:
        targets[i] = float(min(caps[i], total * weights[i] / remaining_weights.pop()))
        total -= targets[i]
    return targets


def plan_mixture(
    documents: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Add the sampling plan: `size` (word count), `source_size`, `target`, `rate` and `copies`.

    `budget` times the total word count is allocated across sources by `weights`: either a mapping,
    in which missing sources have weight 0, or a function from all sources to a mapping. No document
    is sampled more than `max_copies` times. Each source's sampled word count is within half a
    document of its target.

    A null source is treated like any other. A null or empty text has size 0 and is sampled once,
    unless its source has words and a target of 0. Rows with the same source, id and size, including
    null ids, are all counted and get the same number of copies, so they are rounded as one large
    document. Existing columns with these five names are overwritten and all others are preserved.
    Empty input gives an empty result. The result is deterministic for the same rows and seed.
    """
    planned = _build_mixture_plan(documents, weights, budget, max_copies, seed)
    plan = struct("size", "source_size", "target", "rate", "copies")
    return with_struct_fields(planned, plan, keep="row.*")


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Emit each row `copies` times, as computed by `plan_mixture`, with its columns unchanged."""
    planned = _build_mixture_plan(documents, weights, budget, max_copies, seed)
    return planned.select(inline(array_repeat("row", col("copies"))))


def _build_mixture_plan(
    documents: DataFrame, weights: Weights, budget: float, max_copies: int, seed: int
) -> DataFrame:
    """Return the plan columns alongside each input row, packed into the `row` struct.

    Only sizes and random draws are shuffled.
    """
    if budget < 0 or max_copies < 1:
        raise ValueError(
            "The budget must not be negative, and at least one copy must be allowed"
        )
    with_sizes = documents.select(
        struct("*").alias("row"),
        col("source").cast("string"),
        word_count("text").alias("size"),
    ).withColumn("draw", uniform(lit(seed), "row.doc_id", "size"))
    rate = when((col("target") == 0) & (col("source_size") > 0), 0.0).otherwise(
        least(exp(col("tilt") * col("size")), lit(float(max_copies)))
    )
    with scratch_scope(documents.sparkSession):
        doc_metadata = store(with_sizes.drop("row"))
        sizes = store(
            doc_metadata.groupBy("source", "size").agg(F.sum("size").alias("words"))
        )
        quotas = _compute_quotas(sizes, weights, budget, max_copies)
        _solve_tilts(sizes, quotas, rate, max_copies)
        _solve_rounding_cutoffs(doc_metadata, quotas, rate)
    round_up = coalesce(_rounding_priority() <= col("last_ticket"), lit(False))
    copies = (floor("rate") + round_up.cast("int")).cast("int")
    return (
        _with_quotas(with_sizes, quotas)
        .withColumn("rate", rate)
        .withColumn("copies", copies)
    )


def _compute_quotas(
    sizes: DataFrame, weights: Weights, budget: float, max_copies: int
) -> list[_Quota]:
    source_totals = (
        sizes.groupBy("source").sum("words").orderBy("source").limit(MAX_SOURCES + 1)
    )
    words_by_source = dict(source_totals.collect())
    if len(words_by_source) > MAX_SOURCES:
        raise ValueError(
            f"A mixture has at most {MAX_SOURCES} sources; group them first"
        )
    weight_by_source = weights(words_by_source) if callable(weights) else weights
    caps = [max_copies * size for size in words_by_source.values()]
    source_weights = [weight_by_source.get(source, 0) for source in words_by_source]
    targets = allocate_capped_targets(
        budget * sum(words_by_source.values()), source_weights, caps
    )
    # At this tilt or above, even a one-word document reaches the cap.
    max_tilt = log(max_copies) + 1
    return [
        _Quota(
            source, size, target, tilt=max_tilt if target == cap else 0.0, high=max_tilt
        )
        for (source, size), target, cap in zip(words_by_source.items(), targets, caps)
    ]


def _with_quotas(df: DataFrame, quotas: list[_Quota]) -> DataFrame:
    double_fields = ["target", "tilt", "shortfall", "last_ticket"]
    quota_df = create_small_df(
        df.sparkSession,
        (
            (
                i,
                quota.source,
                quota.source_size,
                *(getattr(quota, name) for name in double_fields),
            )
            for i, quota in enumerate(quotas)
        ),
        "quota int, name string, source_size long, "
        + ", ".join(f"{n} double" for n in double_fields),
    )
    return df.join(broadcast(quota_df), col("source").eqNullSafe(col("name")))


def _solve_tilts(
    sizes: DataFrame, quotas: list[_Quota], rate: Column, max_copies: int
) -> None:
    """Set each quota's `tilt`, and the `shortfall` that remains when all rates are rounded down."""
    weighted_words = rate * col("words")
    below_cap = col("tilt") * col("size") <= log(max_copies)
    terms = [
        weighted_words,
        when(below_cap, weighted_words * col("size")),
        floor(rate) * col("words"),
    ]
    # Decimal sums are independent of row order, so the tilts are exactly reproducible across runs.
    sums = [
        zeroifnull(F.sum(term.cast("decimal(38,8)")).cast("double")) for term in terms
    ]
    for _ in range(_MAX_STEPS):
        updated = False
        totals = _with_quotas(sizes, quotas).groupBy("quota").agg(*sums)
        for i, expected_words, slope, floor_words in totals.collect():
            quotas[i].shortfall = quotas[i].target - floor_words
            updated |= quotas[i].improve(expected_words, slope)
        if not updated:
            return
    raise TrainingError(f"The mixture's rates did not settle in {_MAX_STEPS} steps")


def _solve_rounding_cutoffs(
    doc_metadata: DataFrame, quotas: list[_Quota], rate: Column
) -> None:
    """Set each quota's `last_ticket` to the priority cutoff that comes closest to its target."""
    candidates = (
        _with_quotas(doc_metadata, quotas)
        .withColumn("rate", rate)
        .withColumn("ticket", _rounding_priority())
        .filter(col("ticket").isNotNull())
        .groupBy("quota", "shortfall", "ticket")
        .agg(F.sum("size").alias("words"))
    )
    running_totals = sum_before_in_order(
        candidates, "ahead", "words", ["quota"], ["ticket"]
    )
    rounded_up = running_totals.filter(
        col("ahead") + col("words") / 2 <= col("shortfall")
    )
    for i, cutoff in rounded_up.groupBy("quota").max("ticket").collect():
        quotas[i].last_ticket = cutoff


def _rounding_priority() -> Column:
    """Return a row's priority for rounding up (lowest first), or null if its rate is an integer."""
    fraction = col("rate") - floor("rate")
    draw = col("draw")
    return try_divide(draw / (1 - draw) * (1 - fraction), fraction)
