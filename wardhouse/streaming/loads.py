"""Streaming loads into the star schema tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wardhouse.functions.times import year_from_date_key
from wardhouse.plans.merges import PatientStore
from wardhouse.schema import FACT_OBSERVATIONS, OBSERVATIONS
from wardhouse.sources import files
from wardhouse.sources.parquet import UNSORTED_WRITES, codec
from wardhouse.sources.tables import YEAR_COLUMN, read_folders
from wardhouse.star.rows import transform_feed
from wardhouse.streaming.batches import (
    for_each_batch,
    build_checkpointed_writer,
    start_with_settings,
)


class ObservationLoad:
    """Append a stream of raw observations to the observations fact table, partitioned by year.

    Spark's file sink records each committed micro-batch's files in a metadata log that readers
    rely on, giving exactly-once semantics even if a batch is replayed after a restart.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._table = f"{folder}/table"

    def start(
        self, observations: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        facts = transform_feed(observations, OBSERVATIONS).withColumn(
            YEAR_COLUMN, year_from_date_key("date_id")
        )
        writer = build_checkpointed_writer(facts, self._folder, interval).partitionBy(
            YEAR_COLUMN
        )
        writer = writer.format("parquet").options(
            path=self._table, compression=codec(self._spark)
        )
        return start_with_settings(facts.sparkSession, writer, UNSORTED_WRITES)

    def read(self) -> DataFrame:
        paths = [self._table] if files.exists(self._spark, self._table) else []
        return read_folders(self._spark, paths, FACT_OBSERVATIONS.staged_schema)


class PatientUpdates:
    """Merge a stream of patient updates into the `PatientStore` in `folder`."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self.store = PatientStore(spark, folder)

    def start(self, updates: DataFrame, interval: str | None = None) -> StreamingQuery:
        return for_each_batch(updates, self._folder, interval, self._merge)

    def read(self) -> DataFrame:
        return self.store.read()

    def _merge(self, updates: DataFrame, _: int) -> None:
        self.store.merge(updates)
