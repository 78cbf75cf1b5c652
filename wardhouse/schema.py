"""Explicit schemas for the raw feeds and the star schema. Schemas are never inferred from data.

The table definitions also serve as the data dictionary: they drive the catalog's DDL and column
comments, the constraint checks and the load order.
"""

from dataclasses import dataclass


@dataclass(frozen=True, eq=False)
class Feed:
    """One file in the source system's extract. All columns are strings."""

    name: str
    file_name: str
    headers: dict[str, str]
    """Mapping of column name to CSV header, in column order."""
    optional: tuple[str, ...] = ()
    """Source columns that the warehouse does not require."""

    @property
    def columns(self) -> list[str]:
        return list(self.headers)

    @property
    def schema(self) -> str:
        return ", ".join(f"{column} string" for column in self.headers)

    @property
    def update_schema(self) -> str:
        """The schema of the daily extracts, which adds the ingestion row ID and extract date."""
        return f"update_id bigint, extract_date date, {self.schema}"


PATIENTS = Feed(
    "raw_patients",
    "patients.csv",
    {
        "id": "Id",
        "birthdate": "BIRTHDATE",
        "deathdate": "DEATHDATE",
        "first_name": "FIRST",
        "last_name": "LAST",
        "marital": "MARITAL",
        "race": "RACE",
        "ethnicity": "ETHNICITY",
        "gender": "GENDER",
        "address": "ADDRESS",
        "city": "CITY",
        "state": "STATE",
        "zip": "ZIP",
    },
    optional=("deathdate", "address"),
)
PROVIDERS = Feed(
    "raw_providers",
    "providers.csv",
    {
        "id": "Id",
        "organization": "ORGANIZATION",
        "full_name": "NAME",
        "gender": "GENDER",
        "speciality": "SPECIALITY",
        "city": "CITY",
        "state": "STATE",
    },
    optional=("gender",),
)
ENCOUNTERS = Feed(
    "raw_encounters",
    "encounters.csv",
    {
        "id": "Id",
        "start_time": "START",
        "stop_time": "STOP",
        "patient": "PATIENT",
        "provider": "PROVIDER",
        "encounterclass": "ENCOUNTERCLASS",
        "base_encounter_cost": "BASE_ENCOUNTER_COST",
        "total_claim_cost": "TOTAL_CLAIM_COST",
        "payer": "PAYER",
        "reasoncode": "REASONCODE",
    },
    optional=("payer",),
)
CONDITIONS = Feed(
    "raw_conditions",
    "conditions.csv",
    {
        "start_date": "START",
        "stop_date": "STOP",
        "patient": "PATIENT",
        "encounter": "ENCOUNTER",
        "code": "CODE",
        "description": "DESCRIPTION",
    },
    optional=("stop_date",),
)
OBSERVATIONS = Feed(
    "raw_observations",
    "observations.csv",
    {
        "obs_time": "DATE",
        "patient": "PATIENT",
        "encounter": "ENCOUNTER",
        "code": "CODE",
        "description": "DESCRIPTION",
        "obs_value": "VALUE",
        "units": "UNITS",
        "obs_type": "TYPE",
    },
)

FEEDS = (PATIENTS, PROVIDERS, ENCOUNTERS, CONDITIONS, OBSERVATIONS)


@dataclass(frozen=True)
class Field:
    """A warehouse column. All columns except primary keys are nullable."""

    name: str
    data_type: str
    meaning: str
    max_length: int | None = None
    references: str | None = None
    """The parent table, if this column is a foreign key."""


@dataclass(frozen=True, eq=False)
class Table:
    """A warehouse table. Its first field is the primary key."""

    name: str
    fields: tuple[Field, ...]
    numbered_on_load: bool = False
    """Whether the key is a surrogate key generated at load time and absent from staged rows."""
    stored_by: str | None = None
    """The date key used to partition the table by year."""

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.references]

    @property
    def staged_fields(self) -> tuple[Field, ...]:
        return self.fields[1:] if self.numbered_on_load else self.fields

    @property
    def schema(self) -> str:
        return build_ddl(self.fields)

    @property
    def staged_schema(self) -> str:
        return build_ddl(self.staged_fields)


def build_ddl(fields: tuple[Field, ...]) -> str:
    return ", ".join(f"{field.name} {field.data_type}" for field in fields)


DIM_PATIENTS = Table(
    "dim_patients",
    (
        Field(
            "patient_id",
            "string",
            "Id that the source system gave the registration",
            255,
        ),
        Field("first_name", "string", "Given name", 255),
        Field("last_name", "string", "Family name", 255),
        Field("gender", "string", "Gender as registered", 50),
        Field("race", "string", "Race as registered", 100),
        Field("ethnicity", "string", "Ethnicity as registered", 100),
        Field(
            "marital_status",
            "string",
            "Status letter, or Unknown if none was given",
            50,
        ),
        Field("birth_date", "date", "Day of birth, null if missing or unreadable"),
        Field("city", "string", "Home city", 255),
        Field("state", "string", "Home state", 255),
        Field("zip", "string", "Home postal code, leading zeros kept", 50),
        Field(
            "risk_score", "double", "Probability from the risk model, null until scored"
        ),
    ),
)
DIM_PROVIDERS = Table(
    "dim_providers",
    (
        Field(
            "provider_id", "string", "Id that the source system gave the clinician", 255
        ),
        Field("name", "string", "Full name", 255),
        Field("specialty", "string", "Field of practice", 255),
        Field("organization_id", "string", "Employer", 255),
        Field("city", "string", "City of the workplace", 255),
        Field("state", "string", "State of the workplace", 255),
    ),
)
DIM_CLINICAL_CODES = Table(
    "dim_clinical_codes",
    (
        Field("code", "string", "Diagnosis or measurement code, as text", 255),
        Field("description", "string", "The one wording kept for the code"),
        Field(
            "code_type", "string", "SNOMED-CT for diagnoses, LOINC for measurements", 50
        ),
    ),
)
DIM_DATE = Table(
    "dim_date",
    (
        Field("date_id", "int", "The day as the number yyyyMMdd"),
        Field("full_date", "date", "The day"),
        Field("year", "int", "Calendar year"),
        Field("month", "int", "Month, from 1"),
        Field("day", "int", "Day of the month, from 1"),
        Field("quarter", "int", "Quarter, from 1"),
        Field("is_weekend", "boolean", "Whether the day is a Saturday or a Sunday"),
    ),
)
FACT_ENCOUNTERS = Table(
    "fact_encounters",
    (
        Field(
            "encounter_id", "string", "Id that the source system gave the visit", 255
        ),
        Field("patient_id", "string", "Who was seen", 255, "dim_patients"),
        Field("provider_id", "string", "Who saw them", 255, "dim_providers"),
        Field(
            "start_date_id",
            "int",
            "First day, 19000101 if unknown",
            references="dim_date",
        ),
        Field(
            "stop_date_id",
            "int",
            "Last day, 19000101 if unknown",
            references="dim_date",
        ),
        Field("encounter_class", "string", "Setting of care, such as inpatient", 100),
        Field("base_cost", "decimal(10,2)", "List price of the visit itself"),
        Field("total_cost", "decimal(10,2)", "Everything claimed for the visit"),
        Field("reason_code", "string", "Diagnosis that led to the visit", 255),
    ),
    stored_by="start_date_id",
)
FACT_CONDITIONS = Table(
    "fact_conditions",
    (
        Field("condition_id", "bigint", "Row number given by the load"),
        Field("patient_id", "string", "Who was diagnosed", 255, "dim_patients"),
        Field(
            "encounter_id", "string", "Visit that recorded it", 255, "fact_encounters"
        ),
        Field(
            "start_date_id", "int", "Onset, 19000101 if unknown", references="dim_date"
        ),
        Field("condition_code", "string", "The diagnosis", 255, "dim_clinical_codes"),
    ),
    numbered_on_load=True,
    stored_by="start_date_id",
)
FACT_OBSERVATIONS = Table(
    "fact_observations",
    (
        Field("observation_id", "bigint", "Row number given by the load"),
        Field("patient_id", "string", "Who was measured", 255, "dim_patients"),
        Field(
            "encounter_id", "string", "Visit that recorded it", 255, "fact_encounters"
        ),
        Field(
            "date_id",
            "int",
            "Day it was taken, 19000101 if unknown",
            references="dim_date",
        ),
        Field(
            "observation_code", "string", "What was measured", 255, "dim_clinical_codes"
        ),
        Field("numeric_value", "double", "The result, if its type is numeric"),
        Field("text_value", "string", "The result, if its type is text", 255),
        Field("units", "string", "Unit of the number", 50),
    ),
    numbered_on_load=True,
    stored_by="date_id",
)

DIMENSIONS = (DIM_PATIENTS, DIM_PROVIDERS, DIM_CLINICAL_CODES, DIM_DATE)
FACTS = (FACT_ENCOUNTERS, FACT_CONDITIONS, FACT_OBSERVATIONS)
TABLES = DIMENSIONS + FACTS
TABLES_BY_NAME = {table.name: table for table in TABLES}

# Parent tables load in an earlier stage than their children; tables within a stage are independent.
LOAD_STAGES = (DIMENSIONS, (FACT_ENCOUNTERS,), (FACT_CONDITIONS, FACT_OBSERVATIONS))

# Target table for each feed. Rows map one-to-one.
TABLES_BY_FEED = {
    PATIENTS: DIM_PATIENTS,
    PROVIDERS: DIM_PROVIDERS,
    ENCOUNTERS: FACT_ENCOUNTERS,
    CONDITIONS: FACT_CONDITIONS,
    OBSERVATIONS: FACT_OBSERVATIONS,
}
