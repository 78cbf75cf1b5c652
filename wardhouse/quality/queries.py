"""Data quality reports for the extract in `data_dir`. Failures are reported, not raised."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardhouse.defaults import AS_OF
from wardhouse.quality import audits
from wardhouse.quality.duplicates import cluster_duplicate_patients
from wardhouse.quality.ranges import compute_plausible_ranges, find_outliers
from wardhouse.quality.visit_match import match_visits
from wardhouse.schema import PATIENTS
from wardhouse.sources.extract import open_extract
from wardhouse.sources.scratch import create_scratch_folder
from wardhouse.star.rows import transform_feed


def check_date_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which time columns fail strict parsing and how many values lenient parsing nulls."""
    return audits.build_date_parsing_report(open_extract(spark, data_dir))


def check_lost_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report observation values dropped by the split into numeric and text columns."""
    return audits.summarize_dropped_values(open_extract(spark, data_dir).observations)


def check_fact_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report diagnoses and observations whose patient differs from the visit's patient."""
    return audits.find_patient_mismatches(open_extract(spark, data_dir))


def check_life_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits, diagnoses and observations dated before birth or after death."""
    return audits.count_facts_outside_lifespan(open_extract(spark, data_dir))


def approx_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count, maximum length and approximate distinct count of each raw column."""
    return audits.profile_feeds(open_extract(spark, data_dir))


def duplicate_patient_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each patient id to a person id by transitively matching duplicate registrations."""
    return cluster_duplicate_patients(
        transform_feed(open_extract(spark, data_dir).patients, PATIENTS)
    )


def observation_visit_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each observation with a null visit key to the visit during which it was taken."""
    extract = open_extract(spark, data_dir)
    return match_visits(extract.observations, extract.encounters)


def observation_plausible_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each measurement's range after iterative sigma clipping at 4 standard deviations."""
    return compute_plausible_ranges(open_extract(spark, data_dir).observations)


def observation_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-range readings, with suggested corrections for misplaced decimal points."""
    observations = open_extract(spark, data_dir).observations
    return find_outliers(observations, compute_plausible_ranges(observations))
