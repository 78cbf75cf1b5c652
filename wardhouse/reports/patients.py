"""Patient-level summary across all three fact tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, zeroifnull

from wardhouse.functions.numbers import COST_SUM_TYPE, cost, cost_sum
from wardhouse.functions.times import day
from wardhouse.operators.frames import alias_columns
from wardhouse.sources.extract import Extract
from wardhouse.star.rows import get_distinct_patient_ids


def build_patient_summary(extract: Extract) -> DataFrame:
    """Summarize visits, cost, diagnoses and measurements for each registered patient.

    Each feed is aggregated to one row per patient before joining, which avoids fan-out and lets the
    joins reuse the partitioning of the aggregates.
    """
    patient_id = col("patient").alias("patient_id")
    start_date = day("start_time")
    visits = extract.encounters.groupBy(patient_id).agg(
        *alias_columns(
            visits=count("*"),
            total_cost=cost_sum(cost("total_claim_cost")),
            first_visit=F.min(start_date),
            last_visit=F.max(start_date),
        )
    )
    diagnoses = extract.conditions.groupBy(patient_id).agg(
        count_distinct("code").alias("diagnosis_codes")
    )
    measurements = extract.observations.groupBy(patient_id).agg(
        *alias_columns(observations=count("*"), last_observed=F.max(day("obs_time")))
    )
    return (
        get_distinct_patient_ids(extract.patients)
        .join(visits, "patient_id", "left")
        .join(diagnoses, "patient_id", "left")
        .join(measurements, "patient_id", "left")
        .fillna(0, ["visits", "diagnosis_codes", "observations"])
        .withColumn("total_cost", zeroifnull("total_cost").cast(COST_SUM_TYPE))
    )
