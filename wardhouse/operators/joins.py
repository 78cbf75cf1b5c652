"""Skew-resistant many-to-one joins.

Adaptive query execution splits skewed joins only when both sides come directly from a shuffle,
which is not true of a side just aggregated on the join key. This module detects and salts hot keys.
"""

from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    try_element_at,
    xxhash64,
)

from wardhouse.session import get_shuffle_partitions
from wardhouse.sources.scratch import materialize

# Caps both the number of salted buckets and the replication of their right-side rows.
_MAX_SALT_FACTOR = 1_000
_SHARES_PER_TASK = 4
_BUCKETS_PER_SHARE = 16
_SALT_COLUMN = "_salt"
_SCAN_NODE_NAMES = {
    "LogicalRelation",
    "LocalRelation",
    "Project",
    "Filter",
    "Generate",
    "Union",
}


def estimated_bytes(df: DataFrame) -> int:
    return int(_get_optimized_plan(df).stats().sizeInBytes())


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def materialize_unless_broadcastable(df: DataFrame) -> DataFrame:
    """Materialize `df`, unless broadcastable, so it is computed once and its actual size is known.

    The planner estimates a few hundred codes derived from a huge fact table to be huge as well, and
    would shuffle the other side of a join with them. Once materialized, they are broadcast if they
    are small and shuffled otherwise.
    """
    return df if is_broadcastable(df) else materialize(df)


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join `left`, which may have hot keys, to `right`, which has none.

    `how` is left, inner, left_semi or left_anti. If either side is broadcastable, this is a plain
    join. Otherwise one pass counts the rows per hash bucket of the join key. Skewed buckets are
    salted across as many tasks as they need, and only the matching buckets of `right` are
    replicated. The result is the same either way, even when the key types differ.

    The counting pass reads `keys_from` if given: a cheaper DataFrame with the same keys as `left`.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if not (is_broadcastable(right) or is_broadcastable(left)):
        left, right = _salt_join_inputs(
            left, right, keys, left if keys_from is None else keys_from
        )
        keys = [_SALT_COLUMN, *keys]
    right_aliases = {name: f"_partner_{name}" for name in keys}
    equality_op = "<=>" if nulls_match else "="
    condition = " AND ".join(
        f"{name} {equality_op} {alias}" for name, alias in right_aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(right_aliases), expr(condition), how)
    return joined.drop(_SALT_COLUMN, *right_aliases.values())


def hot_key_condition(df: DataFrame, keys: Sequence[str]) -> Column:
    """Build a predicate that matches every row with a hot key, with few false positives.

    This scans the keys once. If none is hot, the predicate is constant-folded to false and its
    branch is pruned.
    """
    return _estimate_salt_factor(df, xxhash64(*keys)) > _SHARES_PER_TASK


def _salt_join_inputs(
    left: DataFrame, right: DataFrame, keys: list[str], keys_from: DataFrame
) -> tuple[DataFrame, DataFrame]:
    # Hashes depend on the data type, so cast the keys on both sides to their common type first.
    key_schema = left.select(*keys).union(right.select(*keys)).schema
    key_hash = xxhash64(*(col(field.name).cast(field.dataType) for field in key_schema))
    salt_factor = _estimate_salt_factor(keys_from, key_hash)
    replicated_right = right.withColumn(
        _SALT_COLUMN, explode(sequence(lit(0), salt_factor - 1))
    )
    # Mix the hash into the salt so the join sorts on a number and rarely has to compare keys.
    return (
        left.withColumn(
            _SALT_COLUMN, key_hash.bitwiseXOR(_stable_row_id(left) % salt_factor)
        ),
        replicated_right.withColumn(
            _SALT_COLUMN, key_hash.bitwiseXOR(col(_SALT_COLUMN))
        ),
    )


def _estimate_salt_factor(df: DataFrame, key_hash: Column) -> Column:
    """Estimate the number of salt values needed for each key's hash bucket."""
    num_splits = min(
        _SHARES_PER_TASK * get_shuffle_partitions(df.sparkSession), _MAX_SALT_FACTOR
    )
    bucket = pmod(key_hash, num_splits * _BUCKETS_PER_SHARE)
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    target_size = max(sum(bucket_sizes.values()) // num_splits, 1)
    hot_buckets_sql = ", ".join(
        f"{bucket_id}L, {size // target_size}"
        for bucket_id, size in bucket_sizes.items()
        if size >= 2 * target_size
    )
    if not hot_buckets_sql:
        return lit(1)
    return coalesce(try_element_at(expr(f"map({hot_buckets_sql})"), bucket), lit(1))


def _stable_row_id(df: DataFrame) -> Column:
    """Return an id for salting that can separate exact duplicates and is stable on task retry.

    A plain scan uses the row position, because duplicates compress so well that one partition may
    hold them all. Row order is nondeterministic after a shuffle, so other plans use the partition id.
    """
    if _is_plain_scan(_get_optimized_plan(df)):
        return monotonically_increasing_id()
    return spark_partition_id().cast("bigint")


def _is_plain_scan(plan: JavaObject) -> bool:
    children = map(plan.children().apply, range(plan.children().size()))
    return plan.nodeName() in _SCAN_NODE_NAMES and all(map(_is_plain_scan, children))


def _get_optimized_plan(df: DataFrame) -> JavaObject:
    return df._jdf.queryExecution().optimizedPlan()
