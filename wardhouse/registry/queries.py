"""Build registries and their reports from the extract in `data_dir`."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardhouse.defaults import AS_OF, LABEL_SEED
from wardhouse.registry import hba1c, population
from wardhouse.registry.cohorts import CohortRegistries, match_cohort_codes
from wardhouse.registry.members import (
    diff_registries,
    get_diabetes_members,
    build_registry,
)
from wardhouse.registry.view import VIEW_NAME
from wardhouse.risk.model import train_and_score_patients
from wardhouse.schema import CONDITIONS, PATIENTS
from wardhouse.sources.extract import open_extract, read_cohort_rules, read_updates
from wardhouse.sources.scratch import create_scratch_folder
from wardhouse.star.codes import build_clinical_codes
from wardhouse.star.rows import transform_feed
from wardhouse.star.updates import apply_updates


def diabetes_registry(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, seed: int = LABEL_SEED
) -> DataFrame:
    """Return patients with a current or past diabetes diagnosis, with their age and risk score.

    Also registers the result as the temporary view `vw_diabetes_registry`.
    """
    _build_scored_registry(spark, data_dir, as_of, seed).createOrReplaceTempView(
        VIEW_NAME
    )
    return spark.table(VIEW_NAME)


def registry_kpis(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, seed: int = LABEL_SEED
) -> DataFrame:
    """Return the dashboard KPIs: member count, mean age and mean risk by state and gender."""
    return population.compute_kpis(_build_scored_registry(spark, data_dir, as_of, seed))


def registry_prevalence(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the share of patients in the registry, by state and ten-year age band."""
    return population.prevalence(open_extract(spark, data_dir), as_of)


def registry_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of new members per month and the running total."""
    return population.compute_incidence(
        get_diabetes_members(open_extract(spark, data_dir))
    )


def registry_risk_worklist(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    seed: int = LABEL_SEED,
    limit_per_state: int = 25,
) -> DataFrame:
    """Return up to `limit_per_state` of each state's highest-risk members for outreach."""
    extract = open_extract(spark, data_dir)
    scored_patients = train_and_score_patients(extract, as_of, seed)
    return population.build_risk_worklist(
        scored_patients, get_diabetes_members(extract), limit_per_state
    )


def registry_latest_hba1c(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each member's latest HbA1c result and its age in days, including untested members."""
    extract = open_extract(spark, data_dir)
    hba1c_readings = hba1c.get_hba1c_readings(extract.observations)
    return hba1c.get_latest_results(
        get_diabetes_members(extract), hba1c_readings, as_of
    )


def registry_hba1c_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return members' mean HbA1c for each year before and after their first diagnosis."""
    extract = open_extract(spark, data_dir)
    return hba1c.compute_mean_by_years_since_onset(
        get_diabetes_members(extract), hba1c.get_hba1c_readings(extract.observations)
    )


def registry_comorbidities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rate of each comorbidity among members and non-members."""
    return population.compute_comorbidity_rates(open_extract(spark, data_dir))


def registry_cost_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare visit counts and costs for members and non-members, by year and encounter class."""
    return population.compare_costs(open_extract(spark, data_dir))


def registry_changes(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return patients added to, removed from or changed in the registry by the daily updates."""
    extract = open_extract(spark, data_dir)
    old_registry = build_registry(
        transform_feed(extract.patients, PATIENTS), extract.conditions, as_of
    )
    patients = apply_updates(
        extract.patients, read_updates(spark, data_dir, PATIENTS), PATIENTS
    )
    new_conditions = read_updates(spark, data_dir, CONDITIONS).select(
        *CONDITIONS.columns
    )
    new_registry = build_registry(
        patients, extract.conditions.unionByName(new_conditions), as_of
    )
    return diff_registries(old_registry, new_registry)


def cohort_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the codes matching each cohort's rules, for review before publishing a registry."""
    extract = open_extract(spark, data_dir)
    codes = build_clinical_codes(extract.conditions, extract.observations)
    return match_cohort_codes(codes, read_cohort_rules(spark, data_dir))


def cohort_registries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the registries of all cohorts to a scratch folder and return them as stored."""
    registries = CohortRegistries(spark, create_scratch_folder(spark, "cohorts"))
    registries.publish(
        open_extract(spark, data_dir), read_cohort_rules(spark, data_dir)
    )
    return registries.read()


def _build_scored_registry(
    spark: SparkSession, data_dir: str, as_of: date, seed: int
) -> DataFrame:
    extract = open_extract(spark, data_dir)
    return build_registry(
        train_and_score_patients(extract, as_of, seed), extract.conditions, as_of
    )
