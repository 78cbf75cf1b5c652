"""The diabetes registry definition, written in SQL because catalog views require it."""

from datetime import date
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame

VIEW_NAME = "vw_diabetes_registry"

# A diagnosis qualifies if it has one of these exact SNOMED CT or ICD-10 codes, or its description
# contains the keyword. "Prediabetes" matches; "Diabetic" or the code E11.9 alone does not.
DIABETES_CODES = ("44054006", "E08", "E09", "E10", "E11", "E13")
DIABETES_KEYWORD = "diabetes"

IS_DIABETES = (
    f"code IN {DIABETES_CODES} OR "
    f"contains(translate(description, '{ascii_uppercase}', '{ascii_lowercase}'), '{DIABETES_KEYWORD}')"
)


def build_registry_sql(
    patients: str, conditions: str, codes: str, as_of: date | None
) -> str:
    """Build the registry query over the named star-schema tables.

    The query returns one row per patient record, diagnosis description and onset, including
    resolved diagnoses. Ages are computed on `as_of`, or the current date if it is None. Both sides
    are deduplicated before the join, so duplicates cannot fan out and no final DISTINCT is needed.
    """
    as_of_sql = f"DATE '{as_of.isoformat()}'" if as_of else "current_date()"
    return f"""
        SELECT patient_id, first_name, last_name, gender, age, city, state, risk_score,
               diagnosis, start_date_id
        FROM (
            SELECT DISTINCT patient_id, first_name, last_name, gender, city, state, risk_score,
                   CAST(({_date_key_sql(as_of_sql)} - {_date_key_sql("birth_date")}) / 10000 AS INT) AS age
            FROM {patients}
        )
        JOIN (
            SELECT DISTINCT patient_id, description AS diagnosis, start_date_id
            FROM {conditions}
            JOIN (SELECT * FROM {codes} WHERE {IS_DIABETES}) ON condition_code = code
        ) USING (patient_id)
    """


def run_registry_query(
    patients: DataFrame, conditions: DataFrame, codes: DataFrame, as_of: date | None
) -> DataFrame:
    """Run the query from `build_registry_sql` against DataFrames."""
    query = build_registry_sql("{patients}", "{conditions}", "{codes}", as_of)
    return patients.sparkSession.sql(
        query, patients=patients, conditions=conditions, codes=codes
    )


def _date_key_sql(date_expr: str) -> str:
    return f"(year({date_expr}) * 10000 + month({date_expr}) * 100 + day({date_expr}))"
