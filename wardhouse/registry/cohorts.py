"""Registries for any number of cohorts, each defined by rows of (cohort, rule_kind, rule_value).

A `code` rule matches that exact code. A `text` rule matches codes whose description contains the
rule value as a literal substring, ignoring case for ASCII letters only.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count_distinct

from wardhouse.functions.text import ascii_lower
from wardhouse.operators.frames import alias_columns
from wardhouse.operators.joins import skew_join, materialize_unless_broadcastable
from wardhouse.operators.substrings import join_on_substring
from wardhouse.registry.members import build_onset_aggregates
from wardhouse.sources.extract import Extract
from wardhouse.sources.scratch import materialize
from wardhouse.sources.tables import SnapshotTable
from wardhouse.star.codes import diagnosis_codes
from wardhouse.star.rows import get_distinct_patient_ids

_REGISTRIES_SCHEMA = (
    "cohort string, patient_id string, codes bigint, first_onset date, last_onset date"
)


def match_cohort_codes(codes: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the code dimension rows matching each cohort's rules, flagged by rule kind."""
    codes = materialize(codes)
    rules = rules.distinct()
    kind = col("rule_kind")
    code_rules = rules.filter(kind == "code").select(
        "cohort", col("rule_value").alias("code"), kind
    )
    descriptions = codes.select("code", ascii_lower("description").alias("text"))
    text_rules = rules.filter(kind == "text").withColumn(
        "piece", ascii_lower("rule_value")
    )
    text_matches = join_on_substring(descriptions, "text", text_rules, "piece").select(
        "cohort", "code", kind
    )
    return (
        code_rules.unionByName(text_matches)
        .groupBy("cohort", "code")
        .agg(
            *alias_columns(
                by_code=bool_or(kind == "code"), by_text=bool_or(kind == "text")
            )
        )
        .join(codes, "code")
        .select("cohort", *codes.columns, "by_code", "by_text")
    )


def get_cohort_members(extract: Extract, rules: DataFrame) -> DataFrame:
    """Return one row per cohort and registered patient with a matching diagnosis, active or not."""
    matched_codes = match_cohort_codes(
        diagnosis_codes(extract.conditions), rules
    ).select("cohort", "code")
    return (
        skew_join(
            extract.conditions,
            materialize_unless_broadcastable(matched_codes),
            "code",
            "inner",
        )
        .groupBy("cohort", col("patient").alias("patient_id"))
        .agg(count_distinct("code").alias("codes"), *build_onset_aggregates())
        .join(get_distinct_patient_ids(extract.patients), "patient_id")
    )


class CohortRegistries:
    """The published members of all cohorts, partitioned by cohort."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = SnapshotTable(spark, folder, _REGISTRIES_SCHEMA)

    def publish(self, extract: Extract, rules: DataFrame) -> None:
        """Overwrite all registries, dropping any cohort that no longer has rules."""
        self._table.replace(get_cohort_members(extract, rules), partition_by=["cohort"])

    def read(self, cohort: str | None = None) -> DataFrame:
        # Spark reads an empty-string partition value back as null.
        members = self._table.read().fillna("", ["cohort"])
        return members if cohort is None else members.filter(col("cohort") == cohort)
