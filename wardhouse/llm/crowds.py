"""Candidate pair pruning for large groups of similar documents that fall below the threshold.

Pages generated from one template collide in most MinHash coordinates, so signatures cannot
distinguish them from near-duplicates, but full shingle sets can. A shingle that occurs only in
documents already known to be connected cannot contribute to a new link. For a document with n
shingles, s of which also occur elsewhere, define the slack as s - 2tn / (1 + t). Two documents can
reach similarity t only if their slacks sum to 0 or more. The bound is exact, so pruning saves work
without introducing false negatives.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    struct,
    when,
    zeroifnull,
)

from wardhouse.llm.tables import attach, attach_skewed, store
from wardhouse.operators.joins import skew_join


def with_pruning_columns(
    hub_members: DataFrame, profiles: DataFrame, least: Fraction, max_unlinked: int
) -> DataFrame:
    """Add the `shared` and `active` columns to each hub member (doc_id, hub, size, linked).

    `least` is the similarity threshold. `shared` is an upper bound on the shingles a member has in
    common with any member of a different home hub. Every link between members that are not yet
    connected has an `active` endpoint. For hubs with at most `max_unlinked` unlinked members,
    counting shingles is not worth the cost, so the unlinked members are the active ones.
    """
    linked, size = col("linked"), col("size")
    defaults = {"shared": size, "active": ~linked}
    large = (
        hub_members.filter(~linked)
        .groupBy("hub")
        .count()
        .filter(col("count") > max_unlinked)
    )
    if large.isEmpty():
        return hub_members.withColumns(defaults)

    large_hubs = store(large.select("hub"))
    large_hub_members = skew_join(hub_members, large_hubs, "hub", "left_semi")
    home_hubs = store(
        assign_home_hubs(large_hub_members.select("doc_id").distinct(), hub_members)
    )
    slack = (
        col("shared") * (least.denominator + least.numerator)
        - size * 2 * least.numerator
    )
    member_levels = store(
        large_hub_members.join(
            _count_shared_shingles(profiles, home_hubs), "doc_id", "left"
        )
        .withColumn("shared", zeroifnull("shared"))
        .withColumn("level", greatest(when(linked, slack).otherwise(-slack), lit(0)))
    )
    active = linked == (col("level") > col("cut"))
    flagged = skew_join(
        member_levels, store(_choose_hub_cutoffs(member_levels, large_hubs)), "hub"
    ).withColumn("active", active)
    small_hub_members = skew_join(
        hub_members, large_hubs, "hub", "left_anti"
    ).withColumns(defaults)
    return store(
        small_hub_members.unionByName(flagged.select(small_hub_members.columns))
    )


def assign_home_hubs(members: DataFrame, hub_members: DataFrame) -> DataFrame:
    """Add `home`: the smallest hub id the document is linked to, or its own id if there is none.

    Documents with the same `home` are connected.
    """
    homes = (
        hub_members.filter("linked").groupBy("doc_id").agg(F.min("hub").alias("home"))
    )
    return members.join(homes, "doc_id", "left").withColumn(
        "home", coalesce("home", "doc_id")
    )


def _count_shared_shingles(profiles: DataFrame, members: DataFrame) -> DataFrame:
    """Count each member's shingles that also occur in a member with a different home hub."""
    doc_shingles = attach(
        profiles.select("doc_id", "shingles"), members, "doc_id"
    ).select("doc_id", "home", explode("shingles").alias("shingle"))
    flags = doc_shingles.groupBy("shingle").agg(
        (F.min("home") != F.max("home")).alias("is_shared")
    )
    shared_shingles = store(flags.filter("is_shared").select("shingle"))
    matched = attach_skewed(
        doc_shingles.drop("home"), shared_shingles, "shingle", "left_semi"
    )
    return matched.groupBy("doc_id").agg(count("*").alias("shared"))


def _choose_hub_cutoffs(member_levels: DataFrame, hubs: DataFrame) -> DataFrame:
    """Choose the level cutoff (`cut`) that minimizes the number of active members in each hub.

    Unlinked members at or below the cutoff are active, as are linked members above it. Any
    non-negative cutoff is safe: an unlinked member above it has too little slack to match another
    such member, or any linked member at or below it. Each window partition has one row per level,
    so its size is bounded by the text length.
    """
    deltas = member_levels.select(
        "hub", "level", when(col("linked"), -1).otherwise(1).alias("step")
    )
    return (
        deltas.union(hubs.select("hub", lit(0), lit(0)))
        .groupBy("hub", "level")
        .agg(F.sum("step").alias("step"))
        .withColumn(
            "added", F.sum("step").over(Window.partitionBy("hub").orderBy("level"))
        )
        .groupBy("hub")
        .agg(F.min(struct("added", "level"))["level"].alias("cut"))
    )
