"""The model's three features, shared by training, scoring and streaming jobs."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    lit,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from wardhouse.functions.numbers import cost_sum
from wardhouse.functions.times import DAYS_PER_YEAR, day, age_in_days
from wardhouse.operators.frames import drop_null_rows, alias_columns
from wardhouse.operators.joins import skew_join
from wardhouse.schema import ENCOUNTERS, PATIENTS
from wardhouse.sources.extract import Extract
from wardhouse.star.rows import transform_feed

FEATURES = ("total_cost", "encounter_count", "age")


def compute_visit_totals(visits: DataFrame) -> DataFrame:
    """Compute the exact total cost and the count of non-null encounter IDs per patient."""
    return (
        visits.filter(col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(
            *alias_columns(
                total_cost=cost_sum("total_cost"), encounter_count=count("encounter_id")
            )
        )
    )


def with_age(patients: DataFrame, as_of: date) -> DataFrame:
    """Add `age` in fractional years, imputing the mean age of `patients` for null birth dates."""
    age_days = age_in_days(col("birth_date"), as_of)
    mean_age_days = patients.select(avg(age_days)).scalar()
    return patients.withColumn("age", coalesce(age_days, mean_age_days) / DAYS_PER_YEAR)


def with_features(patients: DataFrame, visits: DataFrame, as_of: date) -> DataFrame:
    """Add features computed over the full visit history to each row of the patient dimension."""
    joined = skew_join(
        with_age(patients, as_of), compute_visit_totals(visits), "patient_id"
    )
    return joined.withColumns(
        {
            "total_cost": zeroifnull("total_cost").cast("double"),
            "encounter_count": zeroifnull("encounter_count"),
        }
    )


def extract_features(extract: Extract, as_of: date) -> DataFrame:
    """Transform the raw patient and encounter feeds and apply `with_features`."""
    patients = transform_feed(extract.patients, PATIENTS)
    visits = transform_feed(extract.encounters, ENCOUNTERS)
    return with_features(patients, visits, as_of)


def build_point_in_time_features(
    extract: Extract, as_of_dates: Sequence[date]
) -> DataFrame:
    """Compute features for a small set of as-of dates, using only visits that started before each.

    Returns one row per distinct patient ID, birth date and as-of date, excluding dates before birth.
    """
    # Summing integer cents is as exact as summing decimals and much faster, which matters because
    # there is one sum per as-of date.
    visits = transform_feed(extract.encounters, ENCOUNTERS, "start_time").select(
        "patient_id",
        "encounter_id",
        *alias_columns(
            cents=(col("total_cost") * 100).cast("bigint"), start_day=day("start_time")
        ),
    )
    agg_exprs = (
        struct(
            F.sum(when(col("start_day") < as_of, col("cents"))).alias("cents"),
            count(when(col("start_day") < as_of, col("encounter_id"))).alias("visits"),
        )
        for as_of in as_of_dates
    )
    totals = visits.groupBy("patient_id").agg(array(*agg_exprs).alias("totals"))

    patients = drop_null_rows(transform_feed(extract.patients, PATIENTS), "birth_date")
    exploded_dates = posexplode(array(*map(lit, as_of_dates))).alias(
        "position", "as_of_day"
    )
    as_of_totals = col("totals")[col("position")]
    return (
        patients.select("patient_id", "birth_date")
        .dropna()
        .distinct()
        .join(totals, "patient_id", "left")
        .select("*", exploded_dates)
        .filter(col("as_of_day") >= col("birth_date"))
        .select(
            "patient_id",
            "birth_date",
            "as_of_day",
            *alias_columns(
                total_cost=zeroifnull(as_of_totals["cents"]) / 100,
                encounter_count=zeroifnull(as_of_totals["visits"]),
                age=age_in_days(col("birth_date"), col("as_of_day")) / DAYS_PER_YEAR,
            ),
        )
    )
