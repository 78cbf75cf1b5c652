"""Match observations that have no encounter id to visits by patient and time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from wardhouse.functions.times import to_epoch_seconds, to_utc_date
from wardhouse.operators.frames import drop_null_rows, alias_columns
from wardhouse.operators.intervals import aggregate_enclosing_intervals
from wardhouse.operators.joins import skew_join, materialize_unless_broadcastable
from wardhouse.operators.running import max_before
from wardhouse.sources.scratch import materialize


def match_visits(observations: DataFrame, encounters: DataFrame) -> DataFrame:
    """Match each unlinked raw observation to the patient's visit during which it was taken.

    `candidates` counts the distinct visits that contain its timestamp, bounds inclusive. The visit
    with the latest start is chosen, with ties broken by lowest id. Open visits are excluded.
    """
    point = struct(
        *alias_columns(key=col("patient"), at=to_epoch_seconds("obs_time"))
    ).alias("point")
    unlinked = materialize(
        observations.filter(col("encounter").isNull()).select(point, "code", "obs_time")
    )
    points = unlinked.select("point.*").dropna().distinct()
    visits = materialize(
        _filter_candidate_visits(_get_closed_visits(encounters), points).distinct()
    )
    matches = aggregate_enclosing_intervals(
        points, _build_weighted_intervals(visits)
    ).select(struct("key", "at").alias("point"), "weight", "label")
    return skew_join(unlinked, matches, "point").select(
        col("point.key").alias("patient_id"),
        "code",
        "obs_time",
        col("label.id").alias("encounter_id"),
        zeroifnull("weight").alias("candidates"),
    )


def _get_closed_visits(encounters: DataFrame) -> DataFrame:
    visits = encounters.dropna(subset=["id", "patient"]).select(
        "id",
        *alias_columns(
            key=col("patient"),
            start=to_epoch_seconds("start_time"),
            stop=to_epoch_seconds("stop_time"),
        )
    )
    return drop_null_rows(visits, "start", "stop").filter(col("start") <= col("stop"))


def _filter_candidate_visits(visits: DataFrame, points: DataFrame) -> DataFrame:
    """Prune visits that cannot contain any point, which removes most of the input.

    A single-day visit is kept if its patient has a point on that day. A multi-day visit is kept if
    its patient has any point.
    """

    def build_join_key(date_col: Column) -> Column:
        return struct("key", date_col.alias("day"))

    first_day = to_utc_date(col("start"))
    last_day = to_utc_date(col("stop"))
    key_array = array(
        build_join_key(to_utc_date(col("at"))), build_join_key(lit(None).cast("date"))
    )
    point_keys = materialize_unless_broadcastable(
        points.select(explode(key_array).alias("near")).distinct()
    )
    keyed_visits = visits.withColumn(
        "near", build_join_key(when(first_day == last_day, first_day))
    )
    return skew_join(keyed_visits, point_keys, "near", "left_semi").drop("near")


def _build_weighted_intervals(visits: DataFrame) -> DataFrame:
    """Convert visits to intervals whose weights sum to at most 1 per visit id at any time.

    A visit id may have several intervals. Any segment that overlaps an earlier interval gets
    weight 0, but is still considered when choosing the visit with the latest start.
    """
    start, stop = col("start"), col("stop")
    intervals = max_before(
        visits, "covered", "stop", ["key", "id"], to_utc_date(start), [start, stop]
    )
    uncovered_start = greatest(start, col("covered") + 1)
    segments = array(
        struct(
            *alias_columns(
                first=start, last=least(stop, uncovered_start - 1), weight=lit(0)
            )
        ),
        struct(*alias_columns(first=uncovered_start, last=stop, weight=lit(1))),
    )
    label = struct((-start).alias("earliness"), "id").alias("label")
    return intervals.select("key", label, inline(segments)).filter(
        col("first") <= col("last")
    )
