"""Check that each stream matches the batch result after a restart and micro-batch replay."""

import os
import time
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import monotonically_increasing_id

from tests.support import raw, rows, get_stages
from wardhouse.crosscheck import build_sql_statement
from wardhouse.schema import ENCOUNTERS, OBSERVATIONS, PATIENTS
from wardhouse.sources.extract import open_extract
from wardhouse.streaming.alerts import ReadmissionAlerts
from wardhouse.streaming.batches import arrivals
from wardhouse.streaming.loads import ObservationLoad

A_YEAR_AGO = time.time() - 365 * 86_400


@pytest.fixture
def extract(spark, odd_dir):
    return open_extract(spark, odd_dir)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def run_with_a_crash(spark, tmp_path):
    """Stream the input in two halves, simulating a crash before the first half's checkpoint commit.

    The first half's output is already written at that point. The second half's files are backdated
    by a year, as if restored from an archive.
    """

    def run(start_query, *dfs):
        inboxes = {str(tmp_path / f"inbox{index}"): df for index, df in enumerate(dfs)}
        for half in (1, 0):
            streams = []
            for inbox, df in inboxes.items():
                batch_df = df.filter(monotonically_increasing_id() % 2 == half)
                batch_df.write.parquet(f"{inbox}/{half}")
                if not half:
                    for path in Path(inbox, str(half)).iterdir():
                        os.utime(path, (A_YEAR_AGO, A_YEAR_AGO))
                streams.append(arrivals(spark, inbox, df.schema.toDDL()))
            start_query(*streams).awaitTermination()
            if half:
                for commit_file in (
                    tmp_path / "job" / "progress" / "commits"
                ).iterdir():
                    commit_file.unlink()

    return run


def test_observation_load_does_not_buffer_rows_for_sorting(spark, folder, tmp_path):
    inbox = str(tmp_path / "inbox")
    job = ObservationLoad(spark, folder)
    records = ({"obs_time": f"{2000 + n % 5}-01-01"} for n in range(100))
    raw(spark, OBSERVATIONS, *records).repartition(3).write.parquet(inbox)
    query = job.start(arrivals(spark, inbox, OBSERVATIONS.schema, files_per_batch=1))
    query.awaitTermination()
    assert (
        max(
            stage.peakExecutionMemory() for stage in get_stages(spark, str(query.runId))
        )
        == 0
    )
    assert job.read().count() == 100


def test_late_arriving_stays_update_and_retract_alert(spark, folder, tmp_path):
    job = ReadmissionAlerts(spark, folder)
    inbox = str(tmp_path / "inbox")

    def process_stays(*intervals):
        stay = {"patient": "p", "encounterclass": "inpatient"}
        stays = (
            stay | {"start_time": start, "stop_time": stop} for start, stop in intervals
        )
        raw(spark, ENCOUNTERS, *stays).write.mode("append").parquet(inbox)
        job.start(arrivals(spark, inbox, ENCOUNTERS.schema)).awaitTermination()
        return rows(job.read().select("readmitted_at"))

    assert process_stays(("2024-01-01", "2024-01-05"), ("2024-02-04", None)) == [
        (datetime(2024, 2, 4),)
    ]
    assert process_stays(("2024-01-05", None)) == [(datetime(2024, 1, 5),)]
    assert process_stays(("2024-01-03", None)) == []
