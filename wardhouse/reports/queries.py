"""BI reports on the extract in `data_dir`."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardhouse.defaults import AS_OF, LABEL_SEED
from wardhouse.reports import measurements, providers, visits
from wardhouse.reports.census import compute_daily_census
from wardhouse.reports.homes import aggregate_monthly_visits_by_residence
from wardhouse.reports.patients import build_patient_summary
from wardhouse.risk.model import train_and_score_patients
from wardhouse.risk.readmissions import get_distinct_stays, with_readmission
from wardhouse.schema import ENCOUNTERS, PATIENTS, PROVIDERS
from wardhouse.sources.extract import open_extract, read_updates
from wardhouse.sources.scratch import create_scratch_folder
from wardhouse.star.codes import build_clinical_codes
from wardhouse.star.rows import transform_feed
from wardhouse.star.updates import apply_updates, build_scd2_history


def encounters_enriched(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, seed: int = LABEL_SEED
) -> DataFrame:
    """Return each visit with its duration in seconds and the patient's risk score."""
    extract = open_extract(spark, data_dir)
    return visits.enrich_visits(
        extract.encounters, train_and_score_patients(extract, as_of, seed)
    )


def visits_by_home(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly visits and cost by the patient's residence as of the visit date."""
    extract = open_extract(spark, data_dir)
    visit_fact = apply_updates(
        extract.encounters, read_updates(spark, data_dir, ENCOUNTERS), ENCOUNTERS
    )
    history = build_scd2_history(
        extract.patients, read_updates(spark, data_dir, PATIENTS), PATIENTS
    )
    return aggregate_monthly_visits_by_residence(visit_fact, history)


def visit_reason_ranking(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` visit reasons by total cost, per year and encounter class."""
    extract = open_extract(spark, data_dir)
    codes = build_clinical_codes(extract.conditions, extract.observations)
    return visits.get_top_reasons_by_cost(extract.encounters, codes, top_n)


def approx_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate p50, p90 and p99 visit cost per year and encounter class."""
    return visits.estimate_cost_quantiles(open_extract(spark, data_dir).encounters)


def provider_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visits, patients and cost per provider, ranked within each specialty."""
    extract = open_extract(spark, data_dir)
    provider_dim = transform_feed(extract.providers, PROVIDERS)
    return providers.compute_workload(
        provider_dim, transform_feed(extract.encounters, ENCOUNTERS)
    )


def readmission_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30-day readmission rate per organization and discharge year."""
    extract = open_extract(spark, data_dir)
    stays = with_readmission(get_distinct_stays(extract.encounters))
    return providers.compute_readmission_rates_by_organization(
        transform_feed(extract.providers, PROVIDERS), stays
    )


def inpatient_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of admissions, discharges and inpatients."""
    return compute_daily_census(
        get_distinct_stays(open_extract(spark, data_dir).encounters)
    )


def patient_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per patient summarizing visits, cost, diagnoses and measurements."""
    return build_patient_summary(open_extract(spark, data_dir))


def observation_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly statistics for each lab test and vital sign, by unit."""
    return measurements.compute_yearly_statistics(
        open_extract(spark, data_dir).observations
    )


def latest_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest and previous value of each measurement per patient."""
    return measurements.get_latest_two_readings(
        open_extract(spark, data_dir).observations
    )


def approx_patient_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct patients per test, by year and overall (null `obs_year`)."""
    sketch_store = measurements.PatientSketchStore(
        spark, create_scratch_folder(spark, "reach")
    )
    sketch_store.summarise(open_extract(spark, data_dir).observations)
    return sketch_store.per_year().unionByName(
        sketch_store.over_years(), allowMissingColumns=True
    )
