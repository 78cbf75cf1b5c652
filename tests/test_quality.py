import statistics

import pytest

from tests.support import assert_rows_equal, make_extract, raw, rows
from wardhouse.errors import QualityGateError
from wardhouse.operators.frames import create_small_df
from wardhouse.quality import audits
from wardhouse.quality.duplicates import cluster_duplicate_patients
from wardhouse.quality.ranges import compute_plausible_ranges, find_outliers
from wardhouse.quality.visit_match import match_visits
from wardhouse.schema import ENCOUNTERS, OBSERVATIONS, PATIENTS
from wardhouse.star.rows import transform_feed


def test_strict_dates_report_invalid_column_and_allow_nulls(spark):
    audits.require_parseable_dates(
        make_extract(spark, {ENCOUNTERS: [{"start_time": "2020-01-01"}]})
    )
    with pytest.raises(
        QualityGateError, match=r"in raw_encounters.stop_time \(1 rows\)$"
    ):
        audits.require_parseable_dates(
            make_extract(spark, {ENCOUNTERS: [{"stop_time": "soon"}]})
        )


def test_duplicate_patients_cluster_transitively_across_name_and_zip_changes(spark):
    # One synthetic patient whose last name and ZIP change alternately, plus two unrelated
    # patients with the same first name and birthdate.
    person = {"birthdate": "1980-01-01", "first_name": "Ada"}
    chain = [
        person | {"id": f"p{n:02}", "last_name": f"L{n // 2}", "zip": f"{(n + 1) // 2}"}
        for n in range(24)
    ]
    unrelated = [
        person | {"id": patient_id, "last_name": " ", "zip": None}
        for patient_id in ("x", "y")
    ]
    clusters = cluster_duplicate_patients(
        transform_feed(raw(spark, PATIENTS, *chain, *unrelated), PATIENTS)
    )
    assert_rows_equal(
        clusters, [*((r["id"], "p00", 24) for r in chain), ("x", "x", 1), ("y", "y", 1)]
    )


def test_visit_with_multiple_intervals_counts_as_one_candidate(spark):
    def make_visit(visit_id, start_day, stop_day):
        times = {
            "start_time": f"2020-01-{start_day:02}",
            "stop_time": stop_day and f"2020-01-{stop_day:02}",
        }
        return {"id": visit_id, "patient": "p"} | times

    visits = [
        make_visit("a", 1, 20),
        make_visit("a", 5, 6),
        make_visit("a", 5, 25),
        make_visit("b", 3, 9),
    ]
    visits += [make_visit("c", 3, 4), make_visit("open", 4, None)]
    observations = [
        {"patient": "p", "obs_time": f"2020-01-{day:02}"} for day in (4, 6, 25, 26)
    ]
    result = match_visits(
        raw(spark, OBSERVATIONS, *observations), raw(spark, ENCOUNTERS, *visits)
    )
    assert rows(result.select("obs_time", "encounter_id", "candidates")) == [
        ("2020-01-04", "b", 3),
        ("2020-01-06", "a", 2),
        ("2020-01-25", "a", 1),
        ("2020-01-26", None, 0),
    ]


def test_trimming_handles_masked_extreme_and_borderline_outliers(spark):
    normal = [float(n % 7) for n in range(70)]
    cases = {
        "hidden": (normal, [1e3, 1e6, 1e9, 1.7e308, -1.7e308]),
        "at the limit": ([100.1] * 16 + [100.2], []),
        "past the limit": ([100.1] * 17, [100.2]),
        "narrow": ([1e9 + value / 1000 for value in normal], [0.0]),
        "equal": ([0.1] * 3, []),
    }
    records = [
        {"code": code, "obs_type": "numeric", "obs_value": repr(value)}
        for code, (inliers, outliers) in cases.items()
        for value in inliers + outliers
    ]
    expected = [
        (
            code,
            None,
            len(inliers + outliers),
            len(outliers),
            min(inliers),
            max(inliers),
            statistics.mean(inliers),
        )
        for code, (inliers, outliers) in cases.items()
    ]
    assert_rows_equal(
        compute_plausible_ranges(raw(spark, OBSERVATIONS, *records)), expected
    )


def test_suggests_corrections_for_decimal_errors_but_not_sentinel_values(spark):
    values = ("80", "812", "0.5", "9999", "200")
    records = (
        {"code": "c", "obs_type": "numeric", "obs_value": value} for value in values
    )
    schema = "code string, units string, low_value double, high_value double"
    ranges = create_small_df(spark, [("c", None, 30.0, 140.0)], schema)
    outliers = find_outliers(raw(spark, OBSERVATIONS, *records), ranges)
    expected = [(812.0, 81.2), (0.5, 50.0), (9999.0, None), (200.0, None)]
    assert_rows_equal(outliers.select("value", "suggested_value"), expected)
