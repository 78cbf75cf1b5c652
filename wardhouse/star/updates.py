"""Apply daily updates to patients and visits.

Each update is the full new row for an id. Updates can be late or duplicated, so arrival order is
ignored: the latest `extract_date` takes precedence, with ties broken by the highest `update_id`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, lit, max_by, struct

from wardhouse.operators.frames import deduplicate_by_key
from wardhouse.operators.joins import skew_join
from wardhouse.schema import TABLES_BY_FEED, Feed
from wardhouse.star.rows import transform_feed

RECENCY_COLUMNS = ("extract_date", "update_id")


def deduplicate_updates(updates: DataFrame, *group_columns: str) -> DataFrame:
    """Return the latest update per non-null id, or per id and `group_columns` if given."""
    return (
        updates.filter(col("id").isNotNull())
        .groupBy("id", *group_columns)
        .agg(max_by(struct(*updates.columns), struct(*RECENCY_COLUMNS)).alias("winner"))
        .select("winner.*")
    )


def transform_latest_updates(
    updates: DataFrame, feed: Feed, *group_columns: str
) -> DataFrame:
    """Project the latest updates onto the feed's table schema, followed by `RECENCY_COLUMNS`."""
    return transform_feed(
        deduplicate_updates(updates, *group_columns), feed, *RECENCY_COLUMNS
    )


def drop_stale_updates(
    latest_updates: DataFrame, stored: DataFrame, key: str
) -> DataFrame:
    """Drop updates whose key already has the same or a newer update in `stored`."""
    applied = stored.dropna(subset="update_id").select(
        key, struct(*RECENCY_COLUMNS).alias("held")
    )
    is_newer = col("held").isNull() | (struct(*RECENCY_COLUMNS) > col("held"))
    return (
        latest_updates.join(applied, key, "left")
        .filter(is_newer)
        .select(*latest_updates.columns)
    )


def apply_updates(raw_df: DataFrame, updates: DataFrame, feed: Feed) -> DataFrame:
    """Return the feed's table with each id's latest update upserted, without storing the result."""
    key = TABLES_BY_FEED[feed].key
    updated_ids = updates.select(col("id").alias(key)).distinct()
    unchanged = skew_join(transform_feed(raw_df, feed), updated_ids, key, "left_anti")
    return unchanged.unionByName(
        transform_latest_updates(updates, feed).drop(*RECENCY_COLUMNS)
    )


def build_scd2_history(raw_df: DataFrame, updates: DataFrame, feed: Feed) -> DataFrame:
    """Build the feed's SCD Type 2 history, with each version valid in [`valid_from`, `valid_to`).

    An id has at most one version per day, so joining facts by id and day cannot fan out. Its
    initial version is its first row of the full extract in ascending order (nulls last) and has a
    null `valid_from`. Each daily extract contributes the id's latest update. The current version
    has a null `valid_to`. Rows with a null id are excluded.
    """
    key = TABLES_BY_FEED[feed].key
    first_updates = updates.groupBy(col("id").alias(key)).agg(
        F.min("extract_date").alias("valid_to")
    )
    snapshot = deduplicate_by_key(
        transform_feed(raw_df, feed).filter(col(key).isNotNull()), key
    )
    initial_versions = snapshot.withColumn("valid_from", lit(None).cast("date"))
    next_update_date = lead("extract_date").over(
        Window.partitionBy(key).orderBy("extract_date")
    )
    later_versions = (
        transform_latest_updates(updates, feed, "extract_date")
        .withColumns({"valid_from": col("extract_date"), "valid_to": next_update_date})
        .drop(*RECENCY_COLUMNS)
    )
    return initial_versions.join(first_updates, key, "left").unionByName(later_versions)
