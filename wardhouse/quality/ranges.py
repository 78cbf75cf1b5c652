"""Compute each measurement's plausible range by iterative outlier removal (sigma clipping).

One pass is not enough: a single 9999 inflates the standard deviation enough to mask misplaced
decimal points until it is removed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from wardhouse.operators.frames import alias_columns, union_all
from wardhouse.operators.joins import skew_join, materialize_unless_broadcastable
from wardhouse.sources.scratch import materialize
from wardhouse.star.events import readings

# Values entered in place of a missing result.
SENTINEL_VALUES = (999, 9999, 99999)

# Keep values exactly on a bound despite floating-point rounding in the standard deviation.
_BOUND_TOLERANCE_FACTOR = 1 + 1e-9
# Scale values down by an exact power of two so that summing the largest doubles cannot overflow.
_SUM_SCALE_FACTOR = 2.0**64


def compute_plausible_ranges(
    observations: DataFrame, num_stddevs: float = 4.0
) -> DataFrame:
    """Return the range and mean of readings per code and unit after iterative sigma clipping.

    Each pass removes all values more than `num_stddevs` standard deviations from the mean. The
    observations are scanned once: passes run on a histogram and skip series that have converged.
    """
    if num_stddevs < 1:
        raise ValueError("Below one deviation, trimming could remove every value")
    series_key = struct("code", "units").alias("series")
    histogram = materialize(readings(observations).groupBy(series_key, "value").count())
    has_outliers = (col("floor") > col("low")) | (col("ceiling") < col("high"))

    remaining, converged_stats = histogram, []
    while True:
        stats = materialize(_compute_series_stats(remaining, num_stddevs))
        converged_stats.append(stats.filter(~has_outliers))
        bounds = stats.filter(has_outliers).select("series", "floor", "ceiling")
        if bounds.isEmpty():
            break
        remaining = (
            skew_join(histogram, bounds, "series", "inner")
            .filter(col("value").between(col("floor"), col("ceiling")))
            .select(*histogram.columns)
        )

    totals = histogram.groupBy("series").agg(F.sum("count").alias("readings"))
    return totals.join(union_all(converged_stats), "series").select(
        "series.*",
        "readings",
        *alias_columns(
            outliers=col("readings") - col("kept"),
            low_value=col("low"),
            high_value=col("high"),
            mean_value=col("mean"),
        ),
    )


def find_outliers(observations: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return readings outside the plausible range for their code and unit.

    `ranges` is the output of `compute_plausible_ranges` and may be based on earlier data.
    `suggested_value` is the reading with the smallest decimal shift, up to two places, that brings
    it into range. It is null for `SENTINEL_VALUES`, which are not real measurements.
    """
    join_keys = ["code", "units"]
    value = col("value")
    low = col("low_value")
    high = col("high_value")
    bounds = materialize_unless_broadcastable(ranges.select(*join_keys, low, high))
    shifted_values = (value / 10, value * 10, value / 100, value * 100)
    suggestion = coalesce(
        *(when(shifted.between(low, high), shifted) for shifted in shifted_values)
    )
    return (
        skew_join(readings(observations), bounds, join_keys, "inner", nulls_match=True)
        .filter(~value.between(low, high))
        .withColumn("suggested_value", when(~value.isin(*SENTINEL_VALUES), suggestion))
    )


def _compute_series_stats(histogram: DataFrame, num_stddevs: float) -> DataFrame:
    """Compute each series' count, min, max, mean and next clipping bounds (`floor`, `ceiling`).

    The standard deviation uses values centered on the mean and normalized by the range. A naive
    sum of squares would be prone to catastrophic cancellation or overflow.
    """
    value, count, low, high, mean = map(col, ("value", "count", "low", "high", "mean"))
    weighted_mean = (
        F.sum(value / _SUM_SCALE_FACTOR * count) / F.sum(count) * _SUM_SCALE_FACTOR
    )
    base_stats = histogram.groupBy("series").agg(
        *alias_columns(
            kept=F.sum(count),
            low=F.min(value),
            high=F.max(value),
            mean=greatest(F.min(value), least(F.max(value), weighted_mean)),
        )
    )
    half_range = high / 2 - low / 2
    scaled_deviation = zeroifnull(try_divide(value / 2 - mean / 2, half_range))
    scaled_stddev = sqrt(
        F.sum(scaled_deviation * scaled_deviation * count) / col("kept")
    )
    margin = scaled_stddev * (2 * num_stddevs * _BOUND_TOLERANCE_FACTOR) * half_range
    return (
        skew_join(
            histogram, materialize_unless_broadcastable(base_stats), "series", "inner"
        )
        .groupBy(*base_stats.columns)
        .agg(
            *alias_columns(
                floor=greatest(low, mean - margin), ceiling=least(high, mean + margin)
            )
        )
    )
