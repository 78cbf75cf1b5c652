"""The clinical code dimension, deduplicated to exactly one description per code."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, struct

from wardhouse.operators.frames import alias_columns
from wardhouse.operators.joins import skew_join, materialize_unless_broadcastable

# A code's vocabulary is determined solely by its source feed.
DIAGNOSIS_VOCABULARY = "SNOMED-CT"
OBSERVATION_VOCABULARY = "LOINC"


def build_clinical_codes(conditions: DataFrame, observations: DataFrame) -> DataFrame:
    """Return one row per code in either raw feed. A code in both is treated as a diagnosis."""
    return _deduplicate_codes(_union_code_entries(conditions, observations))


def diagnosis_codes(conditions: DataFrame) -> DataFrame:
    """Return the diagnosis rows of `build_clinical_codes`, skipping the large observations scan."""
    return _deduplicate_codes(_aggregate_code_entries(conditions, DIAGNOSIS_VOCABULARY))


def count_diagnosis_usage(conditions: DataFrame) -> DataFrame:
    """Return `diagnosis_codes` with each code's row count and distinct patient count."""
    usage = conditions.groupBy("code").agg(
        *alias_columns(diagnosis_rows=count("*"), patients=count_distinct("patient"))
    )
    return diagnosis_codes(conditions).join(usage, "code")


def find_description_conflicts(
    conditions: DataFrame, observations: DataFrame
) -> DataFrame:
    """List all conflicting descriptions and vocabularies per code, flagging the chosen entry."""
    entries = materialize_unless_broadcastable(
        _union_code_entries(conditions, observations)
    )
    conflicts = (
        entries.groupBy("code")
        .agg(*alias_columns(entries=count("*"), kept=F.min(_precedence())))
        .filter(col("entries") > 1)
    )
    return skew_join(entries, conflicts, "code", "inner").select(
        "code",
        "code_type",
        "description",
        "row_count",
        (_precedence() == col("kept")).alias("chosen"),
    )


def _union_code_entries(conditions: DataFrame, observations: DataFrame) -> DataFrame:
    diagnoses = _aggregate_code_entries(conditions, DIAGNOSIS_VOCABULARY)
    return diagnoses.unionByName(
        _aggregate_code_entries(observations, OBSERVATION_VOCABULARY)
    )


def _aggregate_code_entries(raw_df: DataFrame, vocabulary: str) -> DataFrame:
    # A min over strings forces a sort aggregate, so reduce its input with a hash aggregate first.
    return (
        raw_df.filter(col("code").isNotNull())
        .groupBy("code", "description")
        .agg(count("*").alias("row_count"))
        .withColumn("code_type", lit(vocabulary))
    )


def _precedence() -> Column:
    """Return a sort key: diagnoses before observations, then description ascending, nulls last."""
    return struct(
        (col("code_type") != DIAGNOSIS_VOCABULARY).alias("is_observation"),
        col("description").isNull().alias("is_blank"),
        "description",
        "code_type",
    )


def _deduplicate_codes(entries: DataFrame) -> DataFrame:
    preferred = entries.groupBy("code").agg(F.min(_precedence()).alias("kept"))
    return preferred.select("code", "kept.description", "kept.code_type")
