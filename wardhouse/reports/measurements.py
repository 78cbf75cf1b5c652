"""Reports on lab tests and vital signs. Values are grouped by unit, with no unit conversion."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    dense_rank,
    desc,
    hll_sketch_estimate,
    hll_union_agg,
    timestamp_seconds,
    when,
)

from wardhouse.functions.numbers import deviation
from wardhouse.functions.text import distinct_sketch
from wardhouse.functions.times import day, to_epoch_seconds
from wardhouse.operators.frames import drop_null_rows, alias_columns
from wardhouse.operators.joins import hot_key_condition
from wardhouse.sources.tables import SnapshotTable
from wardhouse.star.events import readings

_SKETCHES_SCHEMA = "code string, obs_year int, observations bigint, sketch binary"


def compute_yearly_statistics(observations: DataFrame) -> DataFrame:
    """Compute summary statistics per code, unit and year, without removing outliers."""
    year = F.year(day("obs_time")).alias("obs_year")
    return (
        readings(observations)
        .groupBy("code", "units", year)
        .agg(
            *alias_columns(
                readings=count("*"),
                patients=count_distinct("patient_id"),
                min_value=F.min("value"),
                max_value=F.max("value"),
                mean_value=avg("value"),
                deviation=deviation("value"),
            )
        )
    )


def get_latest_two_readings(observations: DataFrame) -> DataFrame:
    """Return the latest and previous reading per patient, code and unit.

    Readings with the same timestamp are deduplicated to the maximum value. Each task keeps only the
    latest two timestamps per series before the single shuffle. Only hot keys are pre-aggregated,
    since they may have an unbounded number of duplicates at those timestamps.
    """
    series_keys = ["patient_id", "code", "units"]
    readings_df = (
        readings(observations)
        .dropna(subset="patient_id")
        .withColumn("at", to_epoch_seconds("obs_time"))
    )
    readings_df = drop_null_rows(readings_df, "at").select(*series_keys, "at", "value")
    is_hot_key = hot_key_condition(
        observations.withColumnRenamed("patient", "patient_id"), series_keys
    )
    deduplicated_hot = (
        readings_df.filter(is_hot_key)
        .groupBy(*series_keys, "at")
        .agg(F.max("value").alias("value"))
    )
    agg_exprs = []
    for name, rank in (("latest", 1), ("previous", 2)):
        matches_rank = col("place") == rank
        agg_exprs.append(
            timestamp_seconds(F.max(when(matches_rank, col("at")))).alias(f"{name}_at")
        )
        agg_exprs.append(F.max(when(matches_rank, col("value"))).alias(f"{name}_value"))
    return (
        readings_df.filter(~is_hot_key)
        .unionByName(deduplicated_hot)
        .withColumn(
            "place",
            dense_rank().over(Window.partitionBy(*series_keys).orderBy(desc("at"))),
        )
        .filter(col("place") <= 2)
        .groupBy(*series_keys)
        .agg(*agg_exprs)
    )


class PatientSketchStore:
    """Stores HyperLogLog sketches of distinct patients per observation code and year.

    Distinct counts are not additive, but sketches can be merged. Distinct patients for any year
    range can therefore be estimated from this small table without rescanning the observations.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._table = SnapshotTable(spark, folder, _SKETCHES_SCHEMA)

    def summarise(self, observations: DataFrame) -> None:
        """Build sketches from raw observations and overwrite the stored table."""
        valid_observations = observations.dropna(subset=["patient", "code"])
        with_year = drop_null_rows(
            valid_observations.withColumn("obs_year", F.year(day("obs_time"))),
            "obs_year",
        )
        self._table.replace(
            with_year.groupBy("code", "obs_year").agg(
                *alias_columns(
                    observations=count("*"), sketch=distinct_sketch("patient")
                )
            )
        )

    def per_year(self) -> DataFrame:
        return _estimate_distinct_patients(self._table.read())

    def over_years(self, start_year: int = 0, end_year: int = 9999) -> DataFrame:
        """Count observations and estimate distinct patients per code for an inclusive year range."""
        merged = (
            self._table.read()
            .filter(col("obs_year").between(start_year, end_year))
            .groupBy("code")
            .agg(
                *alias_columns(
                    observations=F.sum("observations"), sketch=hll_union_agg("sketch")
                )
            )
        )
        return _estimate_distinct_patients(merged)


def _estimate_distinct_patients(sketches: DataFrame) -> DataFrame:
    return sketches.withColumn("patients", hll_sketch_estimate("sketch")).drop("sketch")
