"""Jobs that read the extract in `data_dir` and write to a scratch folder.

Each returns the data it wrote. To persist the results, use the job classes directly or the CLI.
"""

from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from wardhouse.defaults import AS_OF, LABEL_SEED
from wardhouse.operators.frames import union_all
from wardhouse.plans.incremental import apply_updates
from wardhouse.plans.merges import PatientStore, PatientTotals, VisitLedger, VisitStore
from wardhouse.plans.patient_merge import (
    merge_duplicate_patients,
    compute_person_totals,
)
from wardhouse.risk.model import ModelStore
from wardhouse.schema import DIM_PATIENTS, ENCOUNTERS, PATIENTS, TABLES_BY_FEED, Table
from wardhouse.session import run_concurrently
from wardhouse.sources.database import Database
from wardhouse.sources.extract import UPDATE_TABLES, open_extract, read_updates
from wardhouse.sources.scratch import materialize, create_scratch_folder
from wardhouse.star.rows import transform_feed


def patient_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the daily updates into the patient dimension and return the stored table."""
    patient_store = PatientStore(spark, create_scratch_folder(spark, "patients"))
    patient_store.load(open_extract(spark, data_dir).patients)
    patient_store.merge(read_updates(spark, data_dir, PATIENTS))
    return patient_store.read()


def encounter_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and corrected visits into the visit fact table and return the stored table."""
    visit_store = VisitStore(spark, create_scratch_folder(spark, "visits"))
    visit_store.load(open_extract(spark, data_dir).encounters)
    visit_store.merge(read_updates(spark, data_dir, ENCOUNTERS))
    return visit_store.read()


def patient_totals_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patient totals after incrementally applying the backlog, then the latest extract."""
    folder = create_scratch_folder(spark, "totals")
    ledger = VisitLedger(spark, folder)
    totals = PatientTotals(spark, folder, ledger)
    ledger.load(open_extract(spark, data_dir).encounters)
    totals.catch_up()

    updates = read_updates(spark, data_dir, ENCOUNTERS)
    extract_date = col("extract_date")
    latest_date = lit(updates.agg(F.max(extract_date)).first()[0])
    for batch_filter in (extract_date < latest_date, extract_date == latest_date):
        ledger.merge(updates.filter(batch_filter))
        totals.catch_up()
    return totals.read()


def _generate_database_name() -> str:
    return f"clinical_{uuid4().hex}"
