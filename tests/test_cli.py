import shutil
import subprocess
import sys
from pathlib import Path

import pytest

import wardhouse
from wardhouse.cli import main, discover_queries

AS_OF_ARGS = ("--as-of", "2025-01-01")


@pytest.fixture
def run(spark):
    return lambda *args: main(list(map(str, args)), spark)


def test_quality_gate_subprocess_prints_report_and_exits_with_error(
    odd_csv_dir, monkeypatch
):
    monkeypatch.setenv(
        "PYSPARK_SUBMIT_ARGS", "--conf spark.ui.enabled=false pyspark-shell"
    )
    command = [sys.executable, "-m", "wardhouse", "check", odd_csv_dir, "--governance"]
    source_root = Path(wardhouse.__file__).parents[1]
    process = subprocess.run(
        command, cwd=source_root, capture_output=True, text=True, timeout=300
    )
    assert process.returncode == 1
    assert (
        "negative_cost" in process.stdout and "duplicate_patient_id" in process.stdout
    )
    assert "QualityGateError" in process.stderr and "Traceback" not in process.stderr


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in discover_queries().values())
