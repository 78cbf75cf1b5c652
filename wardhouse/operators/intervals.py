"""Aggregate the intervals that enclose each point without a range join.

A range join produces one row per point and enclosing interval, which is quadratic in a hot key's
row count. This operator uses the idea of a centred interval tree instead. The axis is divided into
aligned blocks of 1, 2, 4, ... units. Each interval is split at the coarsest boundary it crosses
into a suffix of one block and a prefix of the next. Within a block, the suffixes that enclose a
point are those that start at or before it, so a running aggregate covers them; prefixes are
symmetric. Each interval yields two rows, and each point one row per level at which it is enclosed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    call_function,
    col,
    collect_set,
    explode,
    least,
    length,
    shiftright,
    when,
    zeroifnull,
)

from wardhouse.operators.frames import alias_columns
from wardhouse.operators.joins import skew_join, materialize_unless_broadcastable
from wardhouse.sources.scratch import materialize

# Offset that makes positions positive. For epoch seconds, this supports dates back to 1426.
_ORIGIN = 2**34
_CELL_KEYS = ["key", "level", "block"]
# A window spans 4,096 edges or buckets of the tier below. Three tiers cover all positions.
_STRETCH_BITS, _TIERS = 12, 3


def aggregate_enclosing_intervals(points: DataFrame, intervals: DataFrame) -> DataFrame:
    """Compute the total weight and minimum label of the intervals that enclose each point.

    `points` has distinct rows (key, at). `intervals` has (key, first, last, weight, label), with
    inclusive integer bounds and `first <= last`. Returns (key, at, weight, label) for the points
    that lie in at least one interval with the same key.
    """
    # Pre-aggregate to one row per edge, so window size is bounded however many intervals overlap.
    half_intervals = materialize_unless_broadcastable(
        _aggregate_totals(_split_intervals(intervals), *_CELL_KEYS, "edge")
    )
    combined = half_intervals.unionByName(
        materialize(_build_probes(points, half_intervals)), allowMissingColumns=True
    )
    return _aggregate_totals(
        _with_running_totals(combined, _TIERS, 0).filter(col("at").isNotNull()),
        "key",
        "at",
    )


def _aggregate_totals(df: DataFrame, *group_columns: Column | str) -> DataFrame:
    return df.groupBy(*group_columns).agg(
        F.sum("weight").alias("weight"), F.min("label").alias("label")
    )


def _with_running_totals(df: DataFrame, tiers: int, frame_end: int) -> DataFrame:
    """Replace weight and label with their running sum and min per cell, up to edge + `frame_end`.

    A cell may span years, so each window covers one bucket of edges (`stretch`) and the totals of
    the preceding buckets are joined in.
    """
    bucketed = df.withColumn("stretch", shiftright("edge", _STRETCH_BITS))
    bucket_window = Window.partitionBy(*_CELL_KEYS, "stretch").orderBy("edge")
    running_window = bucket_window.rangeBetween(Window.unboundedPreceding, frame_end)
    weight = zeroifnull(F.sum("weight").over(running_window))
    label = F.min("label").over(running_window)
    if tiers > 1:
        bucket_totals = _aggregate_totals(
            bucketed, *_CELL_KEYS, col("stretch").alias("edge")
        )
        preceding_totals = _with_running_totals(bucket_totals, tiers - 1, -1).toDF(
            *_CELL_KEYS, "stretch", "earlier", "least"
        )
        bucketed = bucketed.join(preceding_totals, [*_CELL_KEYS, "stretch"])
        weight = weight + col("earlier")
        label = least(label, "least")
    return bucketed.withColumns({"weight": weight, "label": label}).select(*df.columns)


def _split_intervals(intervals: DataFrame) -> DataFrame:
    first = col("first") + _ORIGIN
    last = col("last") + _ORIGIN
    highest_differing_bit = length(F.bin(first.bitwiseXOR(last))) - 1
    endpoints = intervals.select(
        "key",
        "weight",
        "label",
        highest_differing_bit.alias("level"),
        explode(array_distinct(array(first, last))).alias("position"),
    )
    return endpoints.select(
        "key", "level", *_block_and_sort_key(col("position")), "weight", "label"
    )


def _build_probes(points: DataFrame, half_intervals: DataFrame) -> DataFrame:
    """Return one probe row per point and cell in which an interval encloses that point."""
    cells = materialize_unless_broadcastable(
        half_intervals.groupBy(*_CELL_KEYS).agg(F.min("edge").alias("first_edge"))
    )
    # The collected set stays small: there is at most one level per bit.
    levels = cells.groupBy("key").agg(collect_set("level").alias("levels"))
    probes = skew_join(points, levels, "key", "inner").withColumn(
        "level", explode("levels")
    )
    cell_probes = probes.select(
        "key", "level", *_block_and_sort_key(col("at") + _ORIGIN), "at"
    )
    return (
        skew_join(cell_probes, cells, _CELL_KEYS, "inner")
        .filter("edge >= first_edge")
        .drop("first_edge")
    )


def _block_and_sort_key(position: Column) -> list[Column]:
    """Return a position's block and sort key. Suffixes are in even blocks, prefixes in odd ones."""
    block = call_function("shiftright", position, col("level"))
    return alias_columns(
        block=block, edge=when(block % 2 == 0, position).otherwise(-position)
    )
