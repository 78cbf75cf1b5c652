"""Readmission alerts that are corrected when visits arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, timestamp_seconds
from pyspark.sql.streaming import StreamingQuery

from wardhouse.operators.frames import alias_columns
from wardhouse.operators.joins import materialize_unless_broadcastable
from wardhouse.risk.readmissions import (
    STAY_KEY_COLUMNS,
    get_stay_rows,
    with_readmission,
)
from wardhouse.sources.tables import KeyedTable
from wardhouse.streaming.batches import for_each_batch


class ReadmissionAlerts:
    """Maintains an alert for every stay that is followed by a readmission within 30 days.

    A late-arriving stay can fall between any two stored stays and add, update or retract an alert.
    The table therefore holds every stay, with `readmitted` set while its alert is active. This
    history is not kept in the state store, where one patient's stays would have to fit in one task.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = (
            "patient_id string, admitted bigint, discharged bigint, readmitted bigint"
        )
        self._folder = folder
        self._table = KeyedTable(spark, f"{folder}/table", schema, STAY_KEY_COLUMNS)

    def start(
        self, encounters: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        return for_each_batch(
            get_stay_rows(encounters), self._folder, interval, self._revise
        )

    def read(self) -> DataFrame:
        """Return the active alerts."""
        return (
            self._table.read()
            .filter(col("readmitted").isNotNull())
            .select(
                "patient_id",
                *alias_columns(
                    admitted_at=timestamp_seconds("admitted"),
                    discharged_at=timestamp_seconds("discharged"),
                    readmitted_at=timestamp_seconds("readmitted"),
                    gap_seconds=col("readmitted") - col("discharged"),
                ),
            )
        )

    def _revise(self, stays: DataFrame, _: int) -> None:
        """Recompute readmissions for the batch's patients and upsert new or changed stays."""
        incoming = materialize_unless_broadcastable(stays.select(*STAY_KEY_COLUMNS))
        existing = self._table.read(among=incoming.select("patient_id").distinct())
        history = (
            existing.select(
                *STAY_KEY_COLUMNS,
                *alias_columns(is_stored=lit(True), stored=col("readmitted")),
            )
            .unionByName(incoming, allowMissingColumns=True)
            .groupBy(*STAY_KEY_COLUMNS)
            .agg(
                *alias_columns(is_stored=count("is_stored") > 0, stored=F.max("stored"))
            )
        )
        is_unchanged = col("is_stored") & col("readmitted").eqNullSafe(col("stored"))
        self._table.merge(with_readmission(history).filter(~is_unchanged))
