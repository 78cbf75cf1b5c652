"""Helpers for building small test inputs and comparing Spark results with expected rows."""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, suppress
from datetime import UTC, datetime
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from wardhouse.operators.frames import create_small_df
from wardhouse.schema import FEEDS, Feed
from wardhouse.sources.extract import UPDATE_TABLES, Extract

Result = DataFrame | pa.Table

INPUT_TABLES = (*(feed.name for feed in FEEDS), *UPDATE_TABLES.values(), "cohort_rules")

# Disable automatic broadcast joins so small inputs exercise the same code paths as large ones.
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def raw(spark: SparkSession, feed: Feed, *records: dict) -> DataFrame:
    """Create a DataFrame with the feed's raw schema, filling missing columns with null."""
    return create_small_df(
        spark, ([r.get(c) for c in feed.columns] for r in records), feed.schema
    )


def updates(spark: SparkSession, feed: Feed, *records: dict) -> DataFrame:
    columns = ["update_id", "extract_date", *feed.columns]
    return create_small_df(
        spark, ([r.get(c) for c in columns] for r in records), feed.update_schema
    )


def make_extract(spark: SparkSession, records: dict[Feed, list[dict]]) -> Extract:
    return Extract(spark, lambda feed: raw(spark, feed, *records.get(feed, ())))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_stages(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with metrics for the stages run in the block."""
    job_group, stages = uuid4().hex, []
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    stages += get_stages(spark, job_group)


def get_stages(spark: SparkSession, job_group: str) -> list:
    """Return all stages run by a job group. Long sessions may have evicted skipped stages."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    context.listenerBus().waitUntilEmpty(60_000)
    store, stages = context.statusStore(), {}
    for job_id in tracker.getJobIdsForGroup(job_group):
        num_completed, job_stages = store.job(job_id).numCompletedStages(), {}
        for stage in tracker.getJobInfo(job_id).stageIds:
            with suppress(Py4JJavaError):
                job_stages[stage] = store.lastStageAttempt(stage)
        statuses = [stage.status().name() for stage in job_stages.values()]
        assert (
            statuses.count("COMPLETE") >= num_completed
        ), "The metrics of a stage that ran are gone"
        stages |= job_stages
    return list(stages.values())


def get_parquet_codecs(directory: Path) -> set[str]:
    """Return the compression codecs of non-empty Parquet part files anywhere under a directory."""
    footers = [pq.read_metadata(file) for file in directory.rglob("part-*.parquet")]
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def rows(result: Result) -> list[tuple]:
    """Collect rows in a deterministic order, with timestamps normalized to UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return _sort_records(
        zip(*(map(_normalize_value, column.to_pylist()) for column in table.columns))
    )


def assert_rows_equal(result: Result, expected: Result | Iterable[tuple]) -> None:
    """Assert that the rows match, ignoring order and comparing doubles with a small tolerance."""
    if isinstance(expected, Result):
        assert result.schema.names == expected.schema.names
        expected = rows(expected)
    actual = rows(result)
    expected = _sort_records(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_equal, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_records(records: Iterable[tuple]) -> list[tuple]:
    def sort_key(record: tuple) -> tuple:
        non_floats = [repr(value) for value in record if not isinstance(value, float)]
        return non_floats, [
            float(f"{value:.9e}") for value in record if isinstance(value, float)
        ]

    return sorted(map(tuple, records), key=sort_key)


def _values_equal(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return type(got) is type(wanted) and got == wanted
