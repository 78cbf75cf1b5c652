"""Streaming queries that maintain running aggregates per patient.

Streaming aggregation partially aggregates a high-volume patient's rows before the shuffle. Each
micro-batch looks up and writes only the patients it changed, reading just the registration buckets
that contain them.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit, size
from pyspark.sql.streaming import StreamingQuery

from wardhouse.operators.joins import skew_join
from wardhouse.operators.logistic import LogisticModel
from wardhouse.registry.members import build_onset_aggregates
from wardhouse.risk.features import compute_visit_totals, with_age
from wardhouse.risk.model import with_scores
from wardhouse.schema import ENCOUNTERS, PATIENTS
from wardhouse.sources.scratch import materialize, create_scratch_folder
from wardhouse.sources.tables import KeyedTable
from wardhouse.star.rows import transform_feed
from wardhouse.streaming.batches import for_each_batch


class RiskScores:
    """Maintain visit totals and a risk score for each row of raw `patients` as encounters arrive.

    The saved model is used for inference only and is never retrained here.
    """

    def __init__(
        self, folder: str, patients: DataFrame, model: LogisticModel, as_of: date
    ):
        schema = "patient_id string, total_cost double, encounter_count bigint, risk_score double"
        self._folder = folder
        self._ages = with_age(transform_feed(patients, PATIENTS), as_of).select(
            "patient_id", "age"
        )
        self._model = model
        self._table = _open_patient_table(patients.sparkSession, folder, schema)

    def start(
        self, encounters: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        ages = _bucket_by_patient(self._ages)
        if not self._table.exists():
            zero_totals = {
                "total_cost": lit(0),
                "encounter_count": lit(0).cast("bigint"),
            }
            self._table.replace(self._scored(ages.read().withColumns(zero_totals)))

        def upsert_scores(batch_df: DataFrame, _: int) -> None:
            self._table.merge(self._scored(_join_registrations(batch_df, ages)))

        totals = compute_visit_totals(transform_feed(encounters, ENCOUNTERS))
        return for_each_batch(totals, self._folder, interval, upsert_scores)

    def read(self) -> DataFrame:
        return self._table.read()

    def _scored(self, totals: DataFrame) -> DataFrame:
        features = totals.withColumn("total_cost", col("total_cost").cast("double"))
        return with_scores(features, self._model)


class RegistryEnrolment:
    """Maintain a registry of the patients in raw `patients` diagnosed with any of `codes`.

    A late-arriving diagnosis with an earlier onset updates the patient's `first_onset`.
    """

    def __init__(self, folder: str, patients: DataFrame, codes: DataFrame):
        schema = "patient_id string, first_onset date, last_onset date, codes bigint"
        self._folder = folder
        self._patient_ids = patients.select(col("id").alias("patient_id"))
        self._codes = codes.select("code")
        self._table = _open_patient_table(patients.sparkSession, folder, schema)

    def start(
        self, conditions: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        patient_ids = _bucket_by_patient(self._patient_ids)

        def upsert_enrolments(batch_df: DataFrame, _: int) -> None:
            self._table.merge(_join_registrations(batch_df, patient_ids).distinct())

        # Each patient's collect_set state is bounded by the number of qualifying codes.
        enrolments = (
            conditions.join(materialize(self._codes), "code", "left_semi")
            .groupBy(col("patient").alias("patient_id"))
            .agg(
                *build_onset_aggregates(),
                size(collect_set("code")).cast("bigint").alias("codes"),
            )
        )
        return for_each_batch(enrolments, self._folder, interval, upsert_enrolments)

    def read(self) -> DataFrame:
        return self._table.read()


def _bucket_by_patient(registrations: DataFrame) -> KeyedTable:
    """Write registrations to a scratch table bucketed by patient ID for per-batch bucket pruning."""
    spark = registrations.sparkSession
    table = _open_patient_table(
        spark,
        create_scratch_folder(spark, "registrations"),
        registrations.schema.toDDL(),
    )
    table.replace(registrations)
    return table


def _join_registrations(aggregates: DataFrame, registrations: KeyedTable) -> DataFrame:
    """Inner-join a micro-batch's per-patient aggregates to their registrations."""
    updated_aggregates = materialize(aggregates)
    batch_registrations = registrations.read(
        among=updated_aggregates.select("patient_id")
    )
    return skew_join(batch_registrations, updated_aggregates, "patient_id", "inner")


def _open_patient_table(spark: SparkSession, folder: str, schema: str) -> KeyedTable:
    return KeyedTable(spark, f"{folder}/table", schema, ["patient_id"])
