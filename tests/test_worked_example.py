"""End-to-end tests from CSV to registry on four synthetic patients, with hand-checkable results."""

import pytest

from tests.support import rows
from wardhouse.defaults import AS_OF
from wardhouse.registry.members import build_registry
from wardhouse.risk.queries import readmission_labels, risk_labels
from wardhouse.sources.extract import open_extract
from wardhouse.star import queries as star

FEEDS = {
    "patients.csv": """\
Id,FIRST,LAST,GENDER,RACE,ETHNICITY,MARITAL,BIRTHDATE,CITY,STATE,ZIP
p1,Ada,Lane,F,white,nonhispanic,M,1960-01-01,Boston,MA,02134
p2,Bo,Ruiz,M,other,hispanic,,2000-02-29,Woburn,MA,1801.0
p3,Cy,Oke,F,black,nonhispanic,S,,Salem,MA,
p4,Di,Wu,M,asian,nonhispanic,S,1985-06-15,Amherst,MA,01002
""",
    "providers.csv": """\
Id,NAME,SPECIALITY,ORGANIZATION,CITY,STATE
d1,"Eli ""Doc"" Marsh, MD",GENERAL PRACTICE,o1,Boston,MA
""",
    "encounters.csv": """\
Id,PATIENT,PROVIDER,START,STOP,ENCOUNTERCLASS,BASE_ENCOUNTER_COST,TOTAL_CLAIM_COST,REASONCODE
e1,p1,d1,2024-02-28T22:00:00Z,2024-02-29T01:00:00Z,inpatient,100.00,1000.25,44054006
e2,p1,d1,2024-03-02T09:00:00Z,2024-03-03T08:00:00Z,inpatient,100.00,500.25,
e3,p2,d1,2024-03-01T10:00:00Z,,ambulatory,50.00,200.00,
e4,p3,d1,2024-03-01T11:00:00Z,2024-03-01T12:00:00Z,wellness,0.00,,
""",
    "conditions.csv": """\
PATIENT,ENCOUNTER,START,CODE,DESCRIPTION
p1,e1,2024-02-28,44054006,Diabetes mellitus type 2
p1,e1,2024-02-28,44054006,Diabetes mellitus type 2
p1,e2,2024-03-02,44054006,Type 2 DM
p2,e3,2024-03-01,15777000,Prediabetes
p3,e4,junk,E11,T2DM
p3,e4,2024-03-01,E11.9,"Diabetic, uncomplicated"
""",
    "observations.csv": """\
PATIENT,ENCOUNTER,DATE,CODE,DESCRIPTION,VALUE,UNITS,TYPE
p1,e1,2024-02-28T22:30:00Z,4548-4,HbA1c,7.2,%,numeric
p1,e2,2024-03-02T09:30:00Z,4548-4,HbA1c,<5,%,numeric
p2,e3,2024-03-01T10:05:00Z,72166-2,Smoking status,Never,,text
p2,,2024-03-01T10:05:00Z,15777000,Last screening,2024-01-01,,date
""",
}


@pytest.fixture
def clinic(tmp_path):
    for name, text in FEEDS.items():
        (tmp_path / name).write_text(text)
    return str(tmp_path)


def test_dimensions(spark, clinic):
    assert rows(
        star.dim_patients(spark, clinic).select("patient_id", "marital_status", "zip")
    ) == [
        ("p1", "M", "02134"),
        ("p2", "Unknown", "1801"),
        ("p3", "S", None),
        ("p4", "S", "01002"),
    ]
    assert rows(star.dim_providers(spark, clinic).select("name")) == [
        ('Eli "Doc" Marsh, MD',)
    ]
    assert rows(star.dim_clinical_codes(spark, clinic)) == [
        ("15777000", "Prediabetes", "SNOMED-CT"),
        ("44054006", "Diabetes mellitus type 2", "SNOMED-CT"),
        ("4548-4", "HbA1c", "LOINC"),
        ("72166-2", "Smoking status", "LOINC"),
        ("E11", "T2DM", "SNOMED-CT"),
        ("E11.9", "Diabetic, uncomplicated", "SNOMED-CT"),
    ]


def test_registry(spark, clinic):
    conditions = open_extract(spark, clinic).conditions
    registry = build_registry(star.dim_patients(spark, clinic), conditions, AS_OF)
    assert rows(registry.select("patient_id", "age", "diagnosis", "start_date_id")) == [
        ("p1", 65, "Diabetes mellitus type 2", 20240228),
        ("p1", 65, "Diabetes mellitus type 2", 20240302),
        ("p2", 24, "Prediabetes", 20240301),
        ("p3", None, "T2DM", 19000101),
    ]


def test_features_and_propensity(spark, clinic):
    expected = {
        "p1": (1500.50, 2, 65.002053, 0.197840),
        "p2": (200.00, 1, 24.840520, 0.025631),
        "p3": (0.00, 1, 43.130276, 0.060456),
        "p4": (0.00, 0, 39.548255, 0.046416),
    }
    actual = {row[0]: row[1:-1] for row in rows(risk_labels(spark, clinic))}
    assert actual == {
        key: pytest.approx(values, abs=1e-6) for key, values in expected.items()
    }


def test_readmissions(spark, clinic):
    labels_df = readmission_labels(spark, clinic).filter("stays > 0")
    assert rows(labels_df) == [("p1", 2, 1, 1)]
