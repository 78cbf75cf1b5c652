"""Check that each query with a reference SQL statement returns the same result as that statement."""

import re

import pytest

from tests.support import assert_rows_equal, get_executed_plan, raw, settings
from wardhouse.cli import discover_queries
from wardhouse.crosscheck import build_sql_statement, find_sql_files
from wardhouse.reports.measurements import get_latest_two_readings
from wardhouse.schema import OBSERVATIONS

QUERIES = discover_queries()
QUERIES_WITH_SQL = sorted(QUERIES.keys() & find_sql_files().keys())
# These return null metrics when no model can be fitted. The other model queries fail.
MODEL_OPTIONAL_QUERIES = ("risk_model_cross_validation", "readmission_model_backtest")


def test_patient_features_prunes_unused_columns(spark, sample_dir):
    plan = get_executed_plan(QUERIES["patient_features"](spark, sample_dir))
    assert set(re.findall("ReadSchema: (.*)", plan)) == {
        "struct<birthdate:string>",
        "struct<id:string,birthdate:string>",
        "struct<id:string,patient:string,total_claim_cost:string>",
    }


def test_lab_code_filter_is_pushed_down_to_scan(spark, sample_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(QUERIES["registry_latest_hba1c"](spark, sample_dir))
    assert "EqualTo(code,840001-8)" in plan


@pytest.mark.parametrize(
    "query", ["latest_observations", "registry_risk_worklist", "visit_reason_ranking"]
)
def test_window_group_limit_is_applied_before_shuffle(spark, odd_dir, query):
    assert re.search(
        r"WindowGroupLimit .*Partial", get_executed_plan(QUERIES[query](spark, odd_dir))
    )


def test_latest_readings_are_shuffled_once(spark, sample_dir):
    assert (
        get_executed_plan(QUERIES["latest_observations"](spark, sample_dir)).count(
            "Exchange"
        )
        == 1
    )


def test_skewed_series_is_preaggregated_before_final_shuffle(spark):
    reading = {"patient": "p", "code": "c", "obs_type": "numeric"}
    values = [
        ("2024-01-03", "1"),
        ("2024-01-03", "2"),
        ("2024-01-02", "3"),
        ("2024-01-01", "4"),
    ]
    records = [
        reading | {"obs_time": time, "obs_value": value} for time, value in values
    ] * 50
    latest_df = get_latest_two_readings(raw(spark, OBSERVATIONS, *records))
    assert get_executed_plan(latest_df).count("Exchange") == 2
    assert_rows_equal(latest_df.select("latest_value", "previous_value"), [(2.0, 3.0)])
