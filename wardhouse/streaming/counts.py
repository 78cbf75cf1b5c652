"""Streaming jobs that count each row exactly once, despite late or duplicate delivery."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct
from pyspark.sql.streaming import StreamingQuery

from wardhouse.functions.times import day
from wardhouse.operators.frames import drop_null_rows, alias_columns, union_all
from wardhouse.quality.gate import RULES
from wardhouse.schema import Feed
from wardhouse.streaming.batches import (
    IdempotentCountTable,
    deduplicate_stream,
    for_each_batch,
)


class DailyVisits:
    """Counts distinct visits by start date and encounter class."""

    _KEYS = ("visit_day", "encounter_class")

    def __init__(self, spark: SparkSession, folder: str):
        schema = "visit_day date, encounter_class string, visits bigint"
        self._folder = folder
        self._tally = IdempotentCountTable(spark, folder, schema, self._KEYS)

    def start(
        self, encounters: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        visits = encounters.filter(col("id").isNotNull()).select(
            "id",
            *alias_columns(
                visit_day=day("start_time"), encounter_class=col("encounterclass")
            )
        )
        new_visits = deduplicate_stream(drop_null_rows(visits, "visit_day"))
        return for_each_batch(new_visits, self._folder, interval, self._count)

    def read(self) -> DataFrame:
        return self._tally.read()

    def _count(self, visits: DataFrame, batch_id: int) -> None:
        self._tally.add(
            visits.groupBy(*self._KEYS).agg(count("*").alias("visits")), batch_id
        )


class QualityMonitor:
    """Runs the quality gate rules on each daily extract, counting violations without failing."""

    _KEYS = ("extract_date", "rule_name")

    def __init__(self, spark: SparkSession, folder: str, as_of: date):
        schema = "extract_date date, rule_name string, checked_rows bigint, violations bigint"
        self._folder = folder
        self._as_of = as_of
        self._tally = IdempotentCountTable(spark, folder, schema, self._KEYS)

    def start(
        self, updates: Mapping[Feed, DataFrame], interval: str | None = None
    ) -> StreamingQuery:
        """Monitor the update streams of the feeds that have rules: patients and visits."""
        checks = union_all(self._checks(feed, updates[feed]) for feed in RULES)
        return for_each_batch(
            deduplicate_stream(checks), self._folder, interval, self._count
        )

    def read(self) -> DataFrame:
        return self._tally.read().withColumn("passed", col("violations") == 0)

    def _checks(self, feed: Feed, updates: DataFrame) -> DataFrame:
        results = (
            struct(
                *alias_columns(
                    rule_name=lit(rule.name), broken=rule.broken(self._as_of)
                )
            )
            for rule in RULES[feed]
        )
        return updates.select("extract_date", "update_id", inline(array(*results)))

    def _count(self, checks: DataFrame, batch_id: int) -> None:
        counts = alias_columns(checked_rows=count("*"), violations=count_if("broken"))
        self._tally.add(checks.groupBy(*self._KEYS).agg(*counts), batch_id)
