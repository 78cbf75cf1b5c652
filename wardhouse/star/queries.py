"""The star schema's tables, each built from the extract in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from wardhouse import schema
from wardhouse.sources.extract import open_extract, read_optional, read_updates
from wardhouse.star import codes
from wardhouse.star.icd import CHAPTERS_SCHEMA, CROSSWALK_SCHEMA, with_icd_codes
from wardhouse.star.rows import transform_feed
from wardhouse.star.updates import build_scd2_history


def dim_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registrations with a default marital status, a cleaned ZIP and a null risk score."""
    return transform_feed(open_extract(spark, data_dir).patients, schema.PATIENTS)


def dim_patients_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each registration, for point-in-time address lookups."""
    updates = read_updates(spark, data_dir, schema.PATIENTS)
    patients = open_extract(spark, data_dir).patients
    return build_scd2_history(patients, updates, schema.PATIENTS).drop("risk_score")


def dim_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return providers with their specialty, organization and location."""
    return transform_feed(open_extract(spark, data_dir).providers, schema.PROVIDERS)


def dim_clinical_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every diagnosis and observation code, each with one description and vocabulary."""
    extract = open_extract(spark, data_dir)
    return codes.build_clinical_codes(extract.conditions, extract.observations)


def dim_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the diagnosis codes in use, with their row and patient counts."""
    return codes.count_diagnosis_usage(open_extract(spark, data_dir).conditions)


def dim_conditions_icd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the diagnosis codes with their ICD-10 code, category and chapter, where known.

    The `icd_crosswalk` and `icd_chapters` tables are used if present in `data_dir`.
    """
    crosswalk = read_optional(spark, data_dir, "icd_crosswalk", CROSSWALK_SCHEMA)
    chapters = read_optional(spark, data_dir, "icd_chapters", CHAPTERS_SCHEMA)
    return with_icd_codes(
        dim_conditions(spark, data_dir).drop("code_type"), crosswalk, chapters
    )


def code_description_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return codes with conflicting descriptions or vocabularies, flagging the chosen entry."""
    extract = open_extract(spark, data_dir)
    return codes.find_description_conflicts(extract.conditions, extract.observations)


def fact_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visits with date keys and costs in cents."""
    return transform_feed(open_extract(spark, data_dir).encounters, schema.ENCOUNTERS)
