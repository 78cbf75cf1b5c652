"""Merge daily updates into the stored patients, visits and totals, without a full reload.

Every stored row records the update it came from, and is only overwritten by a newer one. Merges
are therefore idempotent and order-independent: late or replayed batches produce the same tables.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from wardhouse.functions.numbers import COST_SUM_TYPE, cost_sum
from wardhouse.functions.times import year_from_date_key
from wardhouse.operators.frames import alias_columns
from wardhouse.operators.joins import skew_join, materialize_unless_broadcastable
from wardhouse.schema import (
    DIM_PATIENTS,
    ENCOUNTERS,
    FACT_ENCOUNTERS,
    PATIENTS,
    TABLES_BY_FEED,
    Feed,
    build_ddl,
)
from wardhouse.sources.extract import open_extract, read_updates
from wardhouse.sources.scratch import materialize
from wardhouse.sources.tables import KeyedTable, YearlyTable
from wardhouse.star.rows import transform_feed
from wardhouse.star.updates import (
    RECENCY_COLUMNS,
    transform_latest_updates,
    drop_stale_updates,
)

_RECENCY_SCHEMA = "extract_date date, update_id bigint"
_TOTALS_SCHEMA = f"patient_id string, row_count bigint, encounter_count bigint, total_cost {COST_SUM_TYPE}"


class _KeyedStore:
    """Stores selected columns of a feed's table, keyed by id. A merge writes only changed ids."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        feed: Feed,
        columns: Collection[str],
    ):
        self._feed = feed
        self._key = TABLES_BY_FEED[feed].key
        fields = tuple(
            field for field in TABLES_BY_FEED[feed].fields if field.name in columns
        )
        schema = f"{build_ddl(fields)}, {_RECENCY_SCHEMA}"
        self.table = KeyedTable(spark, f"{folder}/{name}", schema, [self._key])
        self.set_aside = _get_quarantine_table(spark, folder, feed)

    def load(self, raw_df: DataFrame) -> None:
        """Overwrite the table from a full extract."""
        self.table.replace(
            _with_null_update_metadata(transform_feed(raw_df, self._feed))
        )

    def merge(self, updates: DataFrame) -> None:
        """Upsert each id's latest update, replacing all its rows. Quarantine updates with no id."""
        _quarantine_missing_ids(updates, self.set_aside)
        latest_updates = transform_latest_updates(updates, self._feed).select(
            *self.table.columns
        )
        latest_updates = materialize_unless_broadcastable(latest_updates)
        existing = self.table.read(among=latest_updates.select(self._key))
        self.table.merge(drop_stale_updates(latest_updates, existing, self._key))

    def read(self) -> DataFrame:
        """Return the rows with their `update_id`, which is null if they were never updated."""
        return self.table.read().drop("extract_date")


class PatientStore(_KeyedStore):
    """Stores the patient dimension, without risk scores."""

    def __init__(self, spark: SparkSession, folder: str):
        columns = set(DIM_PATIENTS.columns) - {"risk_score"}
        super().__init__(spark, folder, "patients", PATIENTS, columns)


class VisitLedger(_KeyedStore):
    """Stores each visit's patient and cost, so a corrected visit can be retracted from totals."""

    def __init__(self, spark: SparkSession, folder: str):
        columns = ("encounter_id", "patient_id", "total_cost")
        super().__init__(spark, folder, "visit_ledger", ENCOUNTERS, columns)


class VisitStore:
    """Stores the visit fact table, partitioned by start year."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = f"{FACT_ENCOUNTERS.schema}, {_RECENCY_SCHEMA}"
        self.table = YearlyTable(spark, f"{folder}/visits", schema, "start_date_id")
        self.set_aside = _get_quarantine_table(spark, folder, ENCOUNTERS)

    def load(self, raw_encounters: DataFrame) -> None:
        """Overwrite the table from a full extract."""
        self.table.replace(
            _with_null_update_metadata(transform_feed(raw_encounters, ENCOUNTERS))
        )

    def merge(self, updates: DataFrame) -> list[int]:
        """Upsert like `PatientStore.merge`, rewriting only the affected years, and return them.

        A correction may move a visit to another year, so the partition it leaves is rewritten too.
        """
        _quarantine_missing_ids(updates, self.set_aside)
        version = self.table.versions.current()
        key = FACT_ENCOUNTERS.key
        year = year_from_date_key(self.table.date_key).alias("year")
        latest_updates = materialize(transform_latest_updates(updates, ENCOUNTERS))
        index = self.table.read(version=version).select(key, year, *RECENCY_COLUMNS)
        existing = materialize(
            skew_join(index, latest_updates.select(key), key, "left_semi").distinct()
        )
        upserts = materialize(drop_stale_updates(latest_updates, existing, key))

        replaced_years = existing.join(upserts, key, "left_semi").select("year")
        years = sorted(
            row.year
            for row in replaced_years.union(upserts.select(year)).distinct().collect()
        )
        if years:
            replaced_ids = upserts.select(key, lit(-1).alias("sign"))
            old_rows = skew_join(self.table.read(years, version), replaced_ids, key)
            signed_rows = old_rows.fillna(0, ["sign"]).unionByName(
                upserts.withColumn("sign", lit(1))
            )
            self.table.replace_years(version, years, signed_rows)
        return years

    def read(self) -> DataFrame:
        """Return the fact rows with their `update_id`, which is null if they were never updated."""
        return self.table.read().drop("extract_date")


class PatientTotals:
    """Incrementally maintains each patient's visit count and cost from changes to stored visits.

    A `VisitLedger` is a sufficient source and needs no rewrites. If the full fact table is already
    maintained in a `VisitStore`, that can be the source instead.
    """

    def __init__(
        self, spark: SparkSession, folder: str, visits: VisitLedger | VisitStore
    ):
        self.table = KeyedTable(
            spark, f"{folder}/patient_totals", _TOTALS_SCHEMA, ["patient_id"]
        )
        self._visits = visits.table

    def catch_up(self) -> None:
        """Apply the visit inserts and deletes since the last call to the totals.

        The totals record the last processed visits version, so no change is counted twice. They are
        only fully recomputed after a full load, or if the change history is no longer retained.
        """
        current_version = self._visits.versions.current()
        last_processed_version = self.table.versions.current().notes.get(
            "visits_version", 0
        )
        if last_processed_version == current_version.number:
            return
        changes = self._visits.changes(last_processed_version, current_version.number)
        if changes is None:
            all_visits = self._visits.read(version=current_version).withColumn(
                "sign", lit(1)
            )
            self.table.replace(
                _sum_by_patient(_compute_patient_deltas(all_visits)),
                visits_version=current_version.number,
            )
            return
        deltas = materialize_unless_broadcastable(
            _sum_by_patient(_compute_patient_deltas(changes))
        )
        previous_totals = self.table.read(among=deltas.select("patient_id"))
        self.table.merge(
            _sum_by_patient(previous_totals.unionByName(deltas)),
            visits_version=current_version.number,
        )

    def read(self) -> DataFrame:
        """Return the totals for patients that still have at least one visit."""
        return self.table.read().filter(col("row_count") > 0).drop("row_count")


def merge_daily_updates(spark: SparkSession, data_dir: str, folder: str) -> None:
    """Merge the updates in `data_dir` into the patients, visits and totals in `folder`.

    The first run bootstraps from the full extract in `data_dir`. Later runs need only the updates.
    """
    patients = PatientStore(spark, folder)
    visits = VisitStore(spark, folder)
    for store, feed in ((patients, PATIENTS), (visits, ENCOUNTERS)):
        if not store.table.exists():
            store.load(open_extract(spark, data_dir)[feed])
        store.merge(read_updates(spark, data_dir, feed))
    PatientTotals(spark, folder, visits).catch_up()


def _with_null_update_metadata(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"extract_date": lit(None).cast("date"), "update_id": lit(None).cast("bigint")}
    )


def _get_quarantine_table(spark: SparkSession, folder: str, feed: Feed) -> KeyedTable:
    return KeyedTable(
        spark, f"{folder}/{feed.name}_without_id", feed.update_schema, ["update_id"]
    )


def _quarantine_missing_ids(updates: DataFrame, quarantine_table: KeyedTable) -> None:
    null_id_updates = updates.filter(col("id").isNull())
    if not null_id_updates.isEmpty():
        quarantine_table.merge(null_id_updates.distinct())


def _compute_patient_deltas(signed_visits: DataFrame) -> DataFrame:
    sign = col("sign")
    return signed_visits.filter(col("patient_id").isNotNull()).select(
        "patient_id",
        *alias_columns(
            row_count=sign,
            encounter_count=when(col("encounter_id").isNotNull(), sign).otherwise(0),
            total_cost=when(sign > 0, col("total_cost")).otherwise(-col("total_cost")),
        ),
    )


def _sum_by_patient(contributions: DataFrame) -> DataFrame:
    return contributions.groupBy("patient_id").agg(
        *alias_columns(
            row_count=F.sum("row_count"),
            encounter_count=F.sum("encounter_count"),
            total_cost=cost_sum("total_cost"),
        )
    )
