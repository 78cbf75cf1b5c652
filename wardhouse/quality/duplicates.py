"""Entity resolution: find patient ids that belong to the same person."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    lit,
    nullif,
    posexplode,
    struct,
    trim,
)

from wardhouse.functions.text import ascii_lower
from wardhouse.operators.components import connected_components
from wardhouse.operators.frames import drop_null_rows, alias_columns
from wardhouse.operators.joins import skew_join, materialize_unless_broadcastable


def cluster_duplicate_patients(patients: DataFrame) -> DataFrame:
    """Map each patient id to its cluster's minimum id (`person_id`) and the cluster size.

    Two records match if they share a birth date, a first name, and either a last name or a ZIP.
    Matching is transitive because a person's last name and ZIP can both change over time.
    """
    patients_with_id = patients.filter(col("patient_id").isNotNull())
    components = materialize_unless_broadcastable(
        connected_components(_build_match_edges(patients_with_id))
    )
    clusters = components.groupBy("component").agg(
        *alias_columns(person_id=F.min("node"), cluster_size=count("*"))
    )
    cluster_members = skew_join(components, clusters, "component").withColumnRenamed(
        "node", "patient_id"
    )
    return (
        patients_with_id.select("patient_id")
        .distinct()
        .join(cluster_members, "patient_id", "left")
        .select(
            "patient_id",
            coalesce("person_id", "patient_id").alias("person_id"),
            coalesce("cluster_size", lit(1)).alias("cluster_size"),
        )
    )


def _build_match_edges(patients: DataFrame) -> DataFrame:
    """Link each id to the minimum id with the same match key, avoiding an edge for every pair."""
    match_attributes = drop_null_rows(patients, "birth_date").select(
        "patient_id",
        "birth_date",
        _normalize_text("first_name").alias("first_name"),
        posexplode(array(_normalize_text("last_name"), _normalize_text("zip"))).alias(
            "kind", "trait"
        ),
    )
    match_key = struct("birth_date", "first_name", "kind", "trait").alias("signature")
    keyed_ids = match_attributes.dropna().select(
        col("patient_id").alias("a"), match_key
    )
    shared_keys = (
        keyed_ids.groupBy("signature")
        .agg(*alias_columns(b=F.min("a"), greatest=F.max("a")))
        .filter(col("b") != col("greatest"))
        .drop("greatest")
    )
    edges = skew_join(
        keyed_ids, materialize_unless_broadcastable(shared_keys), "signature", "inner"
    )
    return edges.filter(col("a") != col("b")).select("a", "b").distinct()


def _normalize_text(column: str) -> Column:
    return nullif(ascii_lower(trim(column)), lit(""))
