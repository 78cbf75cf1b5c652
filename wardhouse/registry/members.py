"""Derive diabetes registry membership from the raw feeds."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit, when

from wardhouse.functions.times import day
from wardhouse.operators.frames import alias_columns
from wardhouse.operators.joins import skew_join, materialize_unless_broadcastable
from wardhouse.registry.view import IS_DIABETES, run_registry_query
from wardhouse.schema import CONDITIONS
from wardhouse.sources.extract import Extract
from wardhouse.star.codes import diagnosis_codes
from wardhouse.star.rows import transform_feed, get_distinct_patient_ids


def get_diabetes_codes(conditions: DataFrame) -> DataFrame:
    """Return the code dimension's diabetes rows, using its description for keyword matching."""
    return materialize_unless_broadcastable(
        diagnosis_codes(conditions).filter(IS_DIABETES)
    )


def build_onset_aggregates() -> list[Column]:
    """Build aggregates for the earliest and latest parseable onset dates in raw diagnoses."""
    onset = day("start_date")
    return alias_columns(first_onset=F.min(onset), last_onset=F.max(onset))


def get_diabetes_members(extract: Extract) -> DataFrame:
    """Return the first and last onset for each registered patient with a qualifying diagnosis."""
    codes = get_diabetes_codes(extract.conditions).select("code")
    return (
        skew_join(extract.conditions, codes, "code", "left_semi")
        .groupBy(col("patient").alias("patient_id"))
        .agg(*build_onset_aggregates())
        .join(get_distinct_patient_ids(extract.patients), "patient_id")
    )


def build_registry(
    patients: DataFrame, conditions: DataFrame, as_of: date
) -> DataFrame:
    """Build the registry from a patient dimension and raw diagnoses."""
    facts = transform_feed(conditions, CONDITIONS)
    return run_registry_query(patients, facts, get_diabetes_codes(conditions), as_of)


def diff_registries(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return patients whose rows differ between two registry versions, ignoring `risk_score`."""
    columns = [column for column in old_df.columns if column != "risk_score"]
    in_old, in_new = col("was"), col("now")
    kind = (
        when(~bool_or(in_old), "entered")
        .when(~bool_or(in_new), "left")
        .otherwise("changed")
    )
    return (
        old_df.withColumn("is_later", lit(False))
        .unionByName(new_df.withColumn("is_later", lit(True)))
        .groupBy(*columns)
        .agg(*alias_columns(was=bool_or(~col("is_later")), now=bool_or("is_later")))
        .groupBy("patient_id")
        .agg(
            *alias_columns(
                change_kind=kind,
                rows_added=count_if(~in_old),
                rows_removed=count_if(~in_new),
            )
        )
        .filter(col("rows_added") + col("rows_removed") > 0)
    )
