"""Population-level registry reports: prevalence, incidence, comorbidities, cost and risk.

Facts are pre-aggregated per patient before joining to members, so high-volume patients do not
cause join skew.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lead,
    lit,
    make_date,
    row_number,
    sequence,
    try_divide,
    when,
    year,
)

from wardhouse.functions.numbers import cost_sum
from wardhouse.functions.times import completed_years
from wardhouse.operators.frames import alias_columns
from wardhouse.operators.joins import materialize_unless_broadcastable
from wardhouse.registry.members import get_diabetes_members
from wardhouse.registry.view import IS_DIABETES
from wardhouse.schema import PATIENTS
from wardhouse.sources.extract import Extract
from wardhouse.star.codes import diagnosis_codes
from wardhouse.star.events import get_visits_with_year
from wardhouse.star.rows import transform_feed, get_distinct_patient_ids


def compute_kpis(registry: DataFrame) -> DataFrame:
    """Compute patient count, mean age and mean risk by state and gender.

    Rows are deduplicated first so that patients with multiple diagnoses do not bias the means.
    """
    patients = registry.select(
        "patient_id", "state", "gender", "age", "risk_score"
    ).distinct()
    return patients.groupBy("state", "gender").agg(
        count_distinct("patient_id").alias("patients"),
        avg("age").alias("mean_age"),
        avg("risk_score").alias("mean_risk"),
    )


def prevalence(extract: Extract, as_of: date) -> DataFrame:
    """Compute the share of patients in the registry, by state and ten-year age band."""
    birth_date = col("birth_date")
    age_band = when(
        birth_date <= as_of, (completed_years(birth_date, as_of) / 10).cast("int") * 10
    )
    return (
        transform_feed(extract.patients, PATIENTS)
        .filter(col("patient_id").isNotNull())
        .select("patient_id", "state", age_band.alias("age_band"))
        .distinct()
        .transform(_with_membership, extract)
        .groupBy("state", "age_band")
        .agg(*alias_columns(patients=count("*"), members=count_if("is_member")))
        .withColumn("prevalence", col("members") / col("patients"))
    )


def compute_incidence(members: DataFrame) -> DataFrame:
    """Count new members by month of first onset, with a running total and gaps zero-filled."""
    onset = col("first_onset")
    entry_month = col("entry")
    month = col("month")
    # Months are indexed from year 0. The unpartitioned window has one row per month, 7,000 at most.
    month_window = Window.orderBy(entry_month)
    fill_end_month = coalesce(lead(entry_month).over(month_window) - 1, entry_month)
    return (
        members.filter(onset.isNotNull())
        .groupBy((year(onset) * 12 + F.month(onset) - 1).alias("entry"))
        .count()
        .withColumns(
            {
                "until_next": fill_end_month,
                "total_members": F.sum("count").over(month_window),
            }
        )
        .withColumn("month", explode(sequence(entry_month, "until_next")))
        .select(
            make_date((month / 12).cast("int"), month % 12 + 1, lit(1)).alias(
                "month_start"
            ),
            when(month == entry_month, col("count")).otherwise(0).alias("new_members"),
            "total_members",
        )
    )


def compute_comorbidity_rates(extract: Extract) -> DataFrame:
    """Compute member and non-member rates for each non-diabetes diagnosis found among members."""
    is_member = col("is_member")
    patients = materialize_unless_broadcastable(
        _with_membership(get_distinct_patient_ids(extract.patients), extract)
    )
    member_count, non_member_count = patients.agg(
        count_if(is_member), count_if(~is_member)
    ).first()
    non_diabetes_codes = diagnosis_codes(extract.conditions).filter(
        f"({IS_DIABETES}) IS NOT TRUE"
    )
    return (
        extract.conditions.select(col("patient").alias("patient_id"), "code")
        .distinct()
        .join(patients, "patient_id")
        .groupBy("code")
        .agg(
            *alias_columns(
                members_with=count_if(is_member), others_with=count_if(~is_member)
            )
        )
        .filter(col("members_with") > 0)
        .join(non_diabetes_codes, "code")
        .select(
            "code",
            "description",
            "members_with",
            "others_with",
            try_divide("members_with", lit(member_count)).alias("member_share"),
            try_divide("others_with", lit(non_member_count)).alias("other_share"),
        )
    )


def compare_costs(extract: Extract) -> DataFrame:
    """Compare visit counts and costs for members and non-members, by year and encounter class."""
    group_columns = ["visit_year", "encounter_class"]
    return (
        get_visits_with_year(extract.encounters)
        .groupBy(*group_columns, "patient_id")
        .agg(*alias_columns(visits=count("*"), total_cost=cost_sum("total_cost")))
        .join(
            _with_membership(get_distinct_patient_ids(extract.patients), extract),
            "patient_id",
        )
        .groupBy(*group_columns, "is_member")
        .agg(
            *alias_columns(
                visits=F.sum("visits"),
                patients=count("*"),
                total_cost=cost_sum("total_cost"),
            )
        )
        .withColumn(
            "cost_per_patient", col("total_cost").cast("double") / col("patients")
        )
    )


def build_risk_worklist(
    scored_patients: DataFrame, members: DataFrame, limit_per_state: int
) -> DataFrame:
    """Return each state's highest-risk members. Spark applies the limit before the shuffle."""
    risk_window = Window.partitionBy("state").orderBy(desc("log_odds"), "patient_id")
    return (
        scored_patients.groupBy("state", "patient_id")
        .agg(*alias_columns(log_odds=F.max("log_odds"), risk_score=F.max("risk_score")))
        .join(members.select("patient_id"), "patient_id")
        .withColumn("risk_rank", row_number().over(risk_window))
        .filter(col("risk_rank") <= limit_per_state)
        .select("state", "patient_id", "risk_rank", "risk_score")
    )


def _with_membership(patients: DataFrame, extract: Extract) -> DataFrame:
    members = get_diabetes_members(extract).select(
        "patient_id", lit(True).alias("is_member")
    )
    return patients.join(members, "patient_id", "left").fillna(False, ["is_member"])
