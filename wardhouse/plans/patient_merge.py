"""Merge duplicate patients into one record per person and remap their facts to the surviving id."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, lit

from wardhouse.functions.numbers import cost_sum
from wardhouse.operators.frames import deduplicate_by_key, alias_columns, union_all
from wardhouse.operators.joins import skew_join, materialize_unless_broadcastable
from wardhouse.quality.duplicates import cluster_duplicate_patients
from wardhouse.schema import DIM_PATIENTS, FACTS, Table
from wardhouse.session import run_concurrently
from wardhouse.sources.scratch import materialize, scratch_scope
from wardhouse.sources.tables import read_folders
from wardhouse.sources.warehouse import Warehouse

SURVIVOR_IDS_TABLE = "kept_patient_ids"


def merge_duplicate_patients(
    warehouse: Warehouse, read_table: Callable[[Table], DataFrame] | None = None
) -> None:
    """Atomically publish the patient dimension and the three fact tables with one id per person.

    Tables are loaded with `read_table`, which defaults to reading from the warehouse. Each person
    keeps the row that sorts first, including its score; patient rows with a null id are dropped.
    Fact rows are never dropped or duplicated, and their null or unknown patient ids are unchanged.
    """
    spark, read_table = warehouse.spark, read_table or warehouse.read
    with scratch_scope(spark):
        clusters = materialize(
            cluster_duplicate_patients(read_table(DIM_PATIENTS)).drop("cluster_size")
        )
        id_changes = materialize_unless_broadcastable(
            clusters.filter(col("patient_id") != col("person_id"))
        )

        def remap_patient_ids(df: DataFrame) -> DataFrame:
            surviving_id = coalesce("person_id", "patient_id")
            return skew_join(df, id_changes, "patient_id").withColumn(
                "patient_id", surviving_id
            )

        def write_table(table: Table) -> str:
            if table is DIM_PATIENTS:
                patients_with_id = read_table(table).filter(
                    col("patient_id").isNotNull()
                )
                survivors = skew_join(
                    patients_with_id, id_changes, "patient_id", "left_anti"
                )
                return warehouse.write(
                    table, deduplicate_by_key(survivors, "patient_id")
                )
            return warehouse.write(table, remap_patient_ids(read_table(table)))

        tables = (DIM_PATIENTS, *FACTS)
        folders = {
            t.name: folder
            for t, folder in zip(tables, run_concurrently(spark, write_table, tables))
        }
        previous_id_map = remap_patient_ids(get_surviving_id_map(warehouse)).select(
            "earlier_id", "patient_id"
        )
        current_id_map = clusters.toDF("earlier_id", "patient_id")
        id_map = current_id_map.unionByName(
            previous_id_map.join(current_id_map, "earlier_id", "left_anti")
        )
        folders[SURVIVOR_IDS_TABLE] = warehouse.write_part(SURVIVOR_IDS_TABLE, id_map)
        warehouse.publish(folders)


def get_surviving_id_map(warehouse: Warehouse) -> DataFrame:
    """Return the surviving `patient_id` for each `earlier_id`, across all merges so far."""
    folder = warehouse.folder(SURVIVOR_IDS_TABLE)
    schema = "earlier_id string, patient_id string"
    return read_folders(warehouse.spark, [folder] if folder else [], schema)


def compute_person_totals(warehouse: Warehouse) -> DataFrame:
    """Return each person's merged id count, fact row counts and total cost after a merge."""
    dfs_by_kind = dict(
        zip(("visits", "diagnoses", "observations"), map(warehouse.read, FACTS))
    )
    dfs_by_kind = {"merged_ids": get_surviving_id_map(warehouse)} | dfs_by_kind

    def tag_rows(kind: str) -> DataFrame:
        cost = col("total_cost") if kind == "visits" else lit(None)
        return dfs_by_kind[kind].select(
            "patient_id", *alias_columns(kind=lit(kind), cost=cost)
        )

    totals = (
        union_all(map(tag_rows, dfs_by_kind))
        .groupBy("patient_id")
        .agg(
            *(count_if(col("kind") == kind).alias(kind) for kind in dfs_by_kind),
            cost_sum("cost").alias("total_cost"),
        )
    )
    patient_columns = ("patient_id", "first_name", "last_name", "birth_date", "zip")
    return (
        warehouse.read(DIM_PATIENTS).select(*patient_columns).join(totals, "patient_id")
    )
