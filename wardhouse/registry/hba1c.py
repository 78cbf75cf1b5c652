"""Glycemic control reports for registry members, based on HbA1c results."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    floor,
    lit,
    struct,
    timestamp_seconds,
    zeroifnull,
)

from wardhouse.functions.times import DAYS_PER_YEAR, day, to_epoch_seconds, to_utc_date
from wardhouse.operators.frames import drop_null_rows, alias_columns
from wardhouse.star.events import readings

# The source system's code for HbA1c. Results in other units are filtered out, not converted.
HBA1C_CODE = "840001-8"
HBA1C_UNITS = "%"


def get_hba1c_readings(observations: DataFrame, code: str = HBA1C_CODE) -> DataFrame:
    return readings(
        observations.filter((col("code") == code) & (col("units") == HBA1C_UNITS))
    )


def get_latest_results(
    members: DataFrame, hba1c_readings: DataFrame, as_of: date
) -> DataFrame:
    """Return each member's latest result and its age in days, both null for untested members.

    Duplicate results count once. If several results share a timestamp, the highest value is used.
    """
    timestamped_readings = drop_null_rows(
        hba1c_readings.withColumn("at", to_epoch_seconds("obs_time")), "at"
    )
    patient_stats = (
        timestamped_readings.select("patient_id", "at", "value")
        .distinct()
        .groupBy("patient_id")
        .agg(*alias_columns(readings=count("*"), latest=F.max(struct("at", "value"))))
    )
    return members.join(patient_stats, "patient_id", "left").select(
        "patient_id",
        *alias_columns(
            readings=zeroifnull("readings"),
            measured_at=timestamp_seconds("latest.at"),
            hba1c=col("latest.value"),
            days_since=datediff(lit(as_of), to_utc_date(col("latest.at"))),
        ),
    )


def compute_mean_by_years_since_onset(
    members: DataFrame, hba1c_readings: DataFrame
) -> DataFrame:
    """Compute mean HbA1c by whole years since first onset. Years before onset are negative."""
    years = floor(datediff("day", "first_onset") / DAYS_PER_YEAR).cast("int")
    return (
        drop_null_rows(hba1c_readings.withColumn("day", day("obs_time")), "day")
        .groupBy("patient_id", "day")
        .agg(*alias_columns(readings=count("*"), total=F.sum("value")))
        .join(members.filter(col("first_onset").isNotNull()), "patient_id")
        .groupBy(years.alias("years_from_onset"))
        .agg(
            *alias_columns(
                readings=F.sum("readings"),
                patients=count_distinct("patient_id"),
                mean_hba1c=F.sum("total") / F.sum("readings"),
            )
        )
    )
