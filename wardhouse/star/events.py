"""Filtered views of raw visits and observations, shared by several reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, year

from wardhouse.functions.numbers import number
from wardhouse.functions.times import day
from wardhouse.operators.frames import drop_null_rows
from wardhouse.schema import ENCOUNTERS
from wardhouse.star.rows import transform_feed


def readings(observations: DataFrame) -> DataFrame:
    """Return (patient_id, code, units, obs_time, value) for coded rows with a parseable number."""
    numeric = observations.filter(
        (col("obs_type") == "numeric") & col("code").isNotNull()
    )
    parsed = numeric.select(
        col("patient").alias("patient_id"),
        "code",
        "units",
        "obs_time",
        number("obs_value").alias("value"),
    )
    return drop_null_rows(parsed, "value")


def get_visits_with_year(encounters: DataFrame) -> DataFrame:
    """Return the visit fact rows with a parseable start time, adding its year as `visit_year`."""
    visits = transform_feed(encounters, ENCOUNTERS, "start_time")
    return drop_null_rows(
        visits.withColumn("visit_year", year(day("start_time"))), "visit_year"
    )
