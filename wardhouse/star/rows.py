"""Column mappings from the raw feeds to their dimension and fact tables.

The transform neither filters nor deduplicates: duplicates, null ids and orphaned foreign keys are
left for the quality checks to detect. It is a plain projection, so it also works on streams.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, regexp_replace, when

from wardhouse.functions.numbers import cost, number
from wardhouse.functions.times import date_key, day
from wardhouse.operators.frames import alias_columns
from wardhouse.schema import (
    CONDITIONS,
    ENCOUNTERS,
    OBSERVATIONS,
    PATIENTS,
    PROVIDERS,
    Feed,
)


def transform_feed(raw_df: DataFrame, feed: Feed, *extra_columns: str) -> DataFrame:
    """Project raw rows onto the feed's table schema, followed by the raw `extra_columns`."""
    return raw_df.select(*alias_columns(**get_column_mapping(feed)), *extra_columns)


def get_column_mapping(feed: Feed) -> dict[str, Column]:
    """Map each column of the feed's table to its expression over the raw columns."""
    return _COLUMN_MAPPERS[feed]()


def get_distinct_patient_ids(patients: DataFrame) -> DataFrame:
    """Return the distinct non-null ids of the raw patients, so joining to them cannot fan out."""
    return patients.select(col("id").alias("patient_id")).dropna().distinct()


def _map_patient_columns() -> dict[str, Column]:
    return {
        "patient_id": col("id"),
        **_map_passthrough_columns(
            "first_name", "last_name", "gender", "race", "ethnicity"
        ),
        "marital_status": coalesce("marital", lit("Unknown")),
        "birth_date": day("birthdate"),
        **_map_passthrough_columns("city", "state"),
        # Strip the trailing ".0" left when a spreadsheet treats a ZIP code as a number.
        "zip": regexp_replace("zip", r"\.0\z", ""),
        "risk_score": lit(None).cast("double"),
    }


def _map_provider_columns() -> dict[str, Column]:
    return {
        "provider_id": col("id"),
        "name": col("full_name"),
        "specialty": col("speciality"),
        "organization_id": col("organization"),
        **_map_passthrough_columns("city", "state"),
    }


def _map_encounter_columns() -> dict[str, Column]:
    return {
        "encounter_id": col("id"),
        "patient_id": col("patient"),
        "provider_id": col("provider"),
        "start_date_id": date_key("start_time"),
        "stop_date_id": date_key("stop_time"),
        "encounter_class": col("encounterclass"),
        "base_cost": cost("base_encounter_cost"),
        "total_cost": cost("total_claim_cost"),
        "reason_code": col("reasoncode"),
    }


def _map_condition_columns() -> dict[str, Column]:
    return {
        "patient_id": col("patient"),
        "encounter_id": col("encounter"),
        "start_date_id": date_key("start_date"),
        "condition_code": col("code"),
    }


def _map_observation_columns() -> dict[str, Column]:
    obs_type = col("obs_type")
    return {
        "patient_id": col("patient"),
        "encounter_id": col("encounter"),
        "date_id": date_key("obs_time"),
        "observation_code": col("code"),
        "numeric_value": number(when(obs_type == "numeric", col("obs_value"))),
        "text_value": when(obs_type == "text", col("obs_value")),
        **_map_passthrough_columns("units"),
    }


def _map_passthrough_columns(*columns: str) -> dict[str, Column]:
    return {column: col(column) for column in columns}


_COLUMN_MAPPERS: dict[Feed, Callable[[], dict[str, Column]]] = {
    PATIENTS: _map_patient_columns,
    PROVIDERS: _map_provider_columns,
    ENCOUNTERS: _map_encounter_columns,
    CONDITIONS: _map_condition_columns,
    OBSERVATIONS: _map_observation_columns,
}
