from datetime import date

import pytest

from tests.support import assert_rows_equal, raw, rows
from wardhouse.operators.frames import create_small_df
from wardhouse.schema import ENCOUNTERS, PATIENTS
from wardhouse.star import queries
from wardhouse.star.icd import CHAPTERS_SCHEMA, CROSSWALK_SCHEMA, with_icd_codes
from wardhouse.star.rows import transform_feed


def test_zip_cleanup_strips_only_one_trailing_dot_zero(spark):
    expected = {
        "02134": "02134",
        "1801.0": "1801",
        "1.0.0": "1.0",
        "1.05": "1.05",
        None: None,
    }
    patients = raw(
        spark, PATIENTS, *({"id": zip_code, "zip": zip_code} for zip_code in expected)
    )
    assert_rows_equal(
        transform_feed(patients, PATIENTS).select("patient_id", "zip"), expected.items()
    )


def test_icd_mapping_uses_crosswalk_or_code_and_ignores_description(spark):
    expected = [
        ("44054006", "Asthma", "E11", "E11", "crosswalk"),
        ("44054006.0", None, "E11", "E11", "crosswalk_respelled"),
        (" e119", "Asthma", "E11.9", "E11", "code"),
        ("S72.001A", None, "S72.001A", "S72", "code"),
        ("I10", None, "I10", "I10", "code"),
        ("1", "Type 2 diabetes mellitus", None, None, "unmapped"),
        ("2", "Non-diabetic hyperglycemia", None, None, "unmapped"),
        ("3", "Family history of asthma", None, None, "unmapped"),
        ("4", "Respiratory depression", None, None, "unmapped"),
        ("5", "Ocular hypertension", None, None, "unmapped"),
        ("", None, None, None, "unmapped"),
    ]
    codes = create_small_df(
        spark, [row[:2] for row in expected], "code string, description string"
    )
    assert_rows_equal(with_icd_codes(codes).drop("icd_chapter", "targets"), expected)


def test_dirty_crosswalk_and_overlapping_chapters_do_not_cause_join_fanout(spark):
    crosswalk = [
        ("1", "K21", 2),
        ("1", "j459\n", 2),
        ("1", "A00", None),
        ("1", "NO MAP", 1),
    ]
    crosswalk += [*[("007", "M4A.", 5)] * 2, (" 7.0", "M10", 1), ("E11", "S05.4", None)]
    crosswalk += [
        ("8", "T14.12345", 1),
        ("8", None, 1),
        (None, "A00", 1),
        ("9", "X99", 1),
    ]
    chapters = [
        *[("Airways", "J00", "J96")] * 2,
        ("Joints", "M00", "M97"),
        ("Back", "M40", "M69"),
    ]
    chapters += [
        ("Signs", "R00", "S09"),
        ("Hurts", "S00", "T79"),
        ("Withdrawn", "Z99", "T80"),
    ]
    expected = [
        ("1", "J45.9", "J45", "Airways", "crosswalk", 3),
        ("007", "M4A", "M4A", "Back", "crosswalk", 1),
        ("7", "M10", "M10", "Joints", "crosswalk_respelled", 2),
        ("E11", "S05.4", "S05", "Hurts", "crosswalk", 1),
        ("8", None, None, None, "unmapped", 0),
        ("9", "X99", "X99", None, "crosswalk", 1),
    ]
    mapped_df = with_icd_codes(
        create_small_df(spark, [row[:1] for row in expected], "code string"),
        create_small_df(spark, crosswalk, CROSSWALK_SCHEMA),
        create_small_df(spark, chapters, CHAPTERS_SCHEMA),
    )
    assert_rows_equal(mapped_df, expected)


def test_patient_history_has_at_most_one_active_version_per_day(spark, odd_dir):
    history = queries.dim_patients_history(spark, odd_dir).collect()
    for day in (date(2024, 12, day_of_month) for day_of_month in range(27, 32)):
        active_ids = [
            version.patient_id
            for version in history
            if (version.valid_from or date.min) <= day < (version.valid_to or date.max)
        ]
        assert len(active_ids) == len(set(active_ids)) > 0
