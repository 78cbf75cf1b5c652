"""Readers for a source system extract: the five feeds, their daily updates and cohort rules."""

from collections.abc import Callable, Collection
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from wardhouse.errors import MissingInputError
from wardhouse.schema import (
    CONDITIONS,
    ENCOUNTERS,
    FEEDS,
    OBSERVATIONS,
    PATIENTS,
    PROVIDERS,
    Feed,
)
from wardhouse.session import run_concurrently
from wardhouse.sources import files
from wardhouse.sources.csv_files import get_feed_path, read_csv_feed
from wardhouse.sources.parquet import write_parquet
from wardhouse.sources.versions import Versions

UPDATE_TABLES = {
    PATIENTS: "patient_updates",
    ENCOUNTERS: "encounter_updates",
    CONDITIONS: "condition_updates",
}
COHORT_RULES_SCHEMA = "cohort string, rule_kind string, rule_value string"


class Extract:
    """Format-agnostic access to the five raw feeds. Each feed is opened lazily on first use."""

    def __init__(self, spark: SparkSession, read_feed: Callable[[Feed], DataFrame]):
        self.spark = spark
        self._read = cache(read_feed)

    def __getitem__(self, feed: Feed) -> DataFrame:
        return self._read(feed)

    @property
    def patients(self) -> DataFrame:
        return self[PATIENTS]

    @property
    def providers(self) -> DataFrame:
        return self[PROVIDERS]

    @property
    def encounters(self) -> DataFrame:
        return self[ENCOUNTERS]

    @property
    def conditions(self) -> DataFrame:
        return self[CONDITIONS]

    @property
    def observations(self) -> DataFrame:
        return self[OBSERVATIONS]


def is_csv(spark: SparkSession, folder: str) -> bool:
    return any(files.exists(spark, f"{folder}/{feed.file_name}") for feed in FEEDS)


def open_extract(
    spark: SparkSession, folder: str, single_line_feeds: Collection[Feed] = ()
) -> Extract:
    """Open the extract in `folder` as CSV if any CSV feed is present, otherwise as Parquet."""
    if is_csv(spark, folder):
        return open_csv_extract(spark, folder, single_line_feeds)
    return open_parquet_extract(spark, folder)


def open_parquet_extract(spark: SparkSession, folder: str) -> Extract:
    """Open a Parquet extract (`raw_patients.parquet`, etc.)."""
    return Extract(
        spark, lambda feed: _read_parquet(spark, folder, feed.name, feed.schema)
    )


def open_csv_extract(
    spark: SparkSession, folder: str, single_line_feeds: Collection[Feed] = ()
) -> Extract:
    """The feeds delivered as `patients.csv` and so on. Fails at once if one is incomplete.

    The feeds in `single_line` have no line break in any cell, so that their files can be split.
    """

    def read_feed(feed: Feed) -> DataFrame:
        return read_csv_feed(spark, folder, feed, feed in single_line_feeds)

    return Extract(
        spark, dict(zip(FEEDS, run_concurrently(spark, read_feed, FEEDS))).__getitem__
    )


class LandingZone:
    """A Parquet copy of the delivery in `raw_dir`, which avoids parsing the CSV on every read.
    Deliveries that are already Parquet are read in place."""

    def __init__(self, spark: SparkSession, raw_dir: str, folder: str):
        self._spark = spark
        self._raw_dir = raw_dir
        self.versions = Versions(spark, folder)

    def write(self, single_line_feeds: Collection[Feed] = ()) -> None:
        if not is_csv(self._spark, self._raw_dir):
            return
        extract = open_csv_extract(self._spark, self._raw_dir, single_line_feeds)
        previous_version = self.versions.current()
        folder = self.versions.new_folder("feeds")

        def write_feed(feed: Feed) -> None:
            write_parquet(
                extract[feed], self.versions.path(f"{folder}/{feed.name}.parquet")
            )

        run_concurrently(self._spark, write_feed, FEEDS)
        self.versions.commit(previous_version, {"feeds": folder})

    def read(self) -> Extract:
        folder = self.versions.current().folders.get("feeds")
        return open_parquet_extract(
            self._spark, self.versions.path(folder) if folder else self._raw_dir
        )


def compute_delivery_fingerprint(spark: SparkSession, folder: str) -> int:
    """Hash the feed files' paths, sizes and modification times to identify a delivery."""
    if is_csv(spark, folder):
        paths = [get_feed_path(spark, folder, feed) for feed in FEEDS]
    else:
        paths = [_parquet_path(spark, folder, feed.name) for feed in FEEDS]
    files_df = spark.read.format("binaryFile").load(paths)
    return files_df.agg(
        bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()[0]


def read_updates(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    """Read a feed's daily incremental updates since the full extract."""
    return _read_parquet(spark, folder, UPDATE_TABLES[feed], feed.update_schema)


def read_cohort_rules(spark: SparkSession, folder: str) -> DataFrame:
    return _read_parquet(spark, folder, "cohort_rules", COHORT_RULES_SCHEMA)


def read_optional(
    spark: SparkSession, folder: str, name: str, schema: str
) -> DataFrame | None:
    """Read an optional table, or return None if the delivery does not include it."""
    table_exists = files.exists(spark, f"{folder}/{name}.parquet")
    return _read_parquet(spark, folder, name, schema) if table_exists else None


def _read_parquet(
    spark: SparkSession, folder: str, name: str, schema: str
) -> DataFrame:
    return spark.read.schema(schema).parquet(_parquet_path(spark, folder, name))


def _parquet_path(spark: SparkSession, folder: str, name: str) -> str:
    path = f"{folder}/{name}.parquet"
    if not files.exists(spark, path):
        raise MissingInputError(f"{name}.parquet is missing from {folder}")
    return path
