"""The daily hospital census."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    inline,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from wardhouse.functions.times import to_utc_date
from wardhouse.operators.frames import alias_columns
from wardhouse.operators.joins import materialize_unless_broadcastable

_COUNTS = ("admissions", "discharges", "arrivals")


def compute_daily_census(stays: DataFrame) -> DataFrame:
    """Count admissions, discharges and distinct inpatients per UTC day, with no date gaps.

    Open stays and stays discharged before admission are excluded. Instead of exploding each stay
    into days, the patient count is a running sum of +1 on the first day and -1 after the last day.
    """
    first_day = col("first_day")
    last_day = col("last_day")
    intervals = materialize_unless_broadcastable(
        stays.filter(col("discharged") >= col("admitted")).select(
            "patient_id",
            *alias_columns(
                first_day=to_utc_date(col("admitted")),
                last_day=to_utc_date(col("discharged")),
            ),
        )
    )
    stay_events = intervals.select(
        inline(
            array(
                _build_event(first_day, admissions=1),
                _build_event(last_day, discharges=1),
            )
        )
    )
    occupancy_deltas = _trim_overlaps(intervals).select(
        inline(
            array(
                _build_event(first_day, arrivals=1),
                _build_event(last_day + 1, arrivals=-1),
            )
        )
    )

    # This unpartitioned window holds at most one row per calendar day. Its last row is the day after
    # the final discharge, which has a null next_day and is dropped by the explode.
    day_window = Window.orderBy("day")
    is_event_day = col("census_day") == col("day")
    return (
        stay_events.unionByName(occupancy_deltas)
        .groupBy("day")
        .agg(*(F.sum(col_name).alias(col_name) for col_name in _COUNTS))
        .withColumn("patients", F.sum("arrivals").over(day_window))
        .withColumn("next_day", lead("day").over(day_window))
        .withColumn("census_day", explode(sequence("day", col("next_day") - 1)))
        .select(
            "census_day",
            when(is_event_day, col("admissions")).otherwise(0).alias("admissions"),
            when(is_event_day, col("discharges")).otherwise(0).alias("discharges"),
            "patients",
        )
    )


def _trim_overlaps(intervals: DataFrame) -> DataFrame:
    """Trim each interval to exclude days covered by the same patient's earlier intervals.

    Deduplicating by start day first limits each window partition to one row per calendar day.
    """
    preceding_window = (
        Window.partitionBy("patient_id")
        .orderBy("first_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.groupBy("patient_id", "first_day")
        .agg(F.max("last_day").alias("last_day"))
        .withColumn(
            "first_day",
            greatest("first_day", F.max("last_day").over(preceding_window) + 1),
        )
        .filter(col("first_day") <= col("last_day"))
    )


def _build_event(event_date: Column, **counts: int) -> Column:
    return struct(
        event_date.alias("day"), *(lit(counts.get(c, 0)).alias(c) for c in _COUNTS)
    )
