"""Running aggregates over groups of any size.

A window function sorts a whole group in one task. These operators split each group into ordered
blocks, apply the window within each block, and combine the result with the preceding blocks'
totals. Each window partition then holds either one block or one row per block.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, spark_partition_id, zeroifnull

from wardhouse.sources.scratch import materialize

_BLOCK_COLUMN = "_block"
_CARRY_COLUMN = "_carry"
_RANGE_COLUMN = "_range"


def sum_before(
    rows: DataFrame,
    name: str,
    value: str,
    keys: Sequence[str],
    block: Column,
    order: Sequence,
) -> DataFrame:
    """Add column `name` with the sum of `value` over the group's preceding rows (0 for the first).

    Rows are ordered by `block`, then by `order`. The keys and the block must be non-null.
    """

    def null_safe_add(block_sum: Column, carry: Column) -> Column:
        return zeroifnull(block_sum) + zeroifnull(carry)

    return _aggregate_preceding(
        rows, name, F.sum, null_safe_add, value, keys, block, order
    )


def min_before(
    rows: DataFrame,
    name: str,
    value: str,
    keys: Sequence[str],
    block: Column,
    order: Sequence,
) -> DataFrame:
    """Like `sum_before`, but compute the minimum (null for a group's first row)."""
    return _aggregate_preceding(rows, name, F.min, least, value, keys, block, order)


def max_before(
    rows: DataFrame,
    name: str,
    value: str,
    keys: Sequence[str],
    block: Column,
    order: Sequence,
) -> DataFrame:
    """Like `sum_before`, but compute the maximum (null for a group's first row)."""
    return _aggregate_preceding(rows, name, F.max, greatest, value, keys, block, order)


def sum_before_in_order(
    rows: DataFrame, name: str, value: str, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Apply `sum_before` to an ordering with no natural blocks, such as a ranking by score.

    Range partitioning defines the blocks. Its boundaries come from a random sample, so the
    partitioned rows are materialized to keep the blocks stable across task retries.
    """
    partitioned = rows.repartitionByRange(*keys, *order).withColumn(
        _RANGE_COLUMN, spark_partition_id()
    )
    return sum_before(
        materialize(partitioned), name, value, keys, col(_RANGE_COLUMN), order
    ).drop(_RANGE_COLUMN)


def _aggregate_preceding(
    rows: DataFrame,
    name: str,
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
    value: str,
    keys: Sequence[str],
    block: Column,
    order: Sequence,
) -> DataFrame:
    frame_bounds = (Window.unboundedPreceding, -1)
    preceding_blocks = (
        Window.partitionBy(*keys).orderBy(_BLOCK_COLUMN).rowsBetween(*frame_bounds)
    )
    preceding_rows = (
        Window.partitionBy(*keys, _BLOCK_COLUMN)
        .orderBy(*order)
        .rowsBetween(*frame_bounds)
    )
    with_block = rows.withColumn(_BLOCK_COLUMN, block)
    preceding_totals = (
        with_block.groupBy(*keys, _BLOCK_COLUMN)
        .agg(aggregate(value).alias(_CARRY_COLUMN))
        .withColumn(_CARRY_COLUMN, aggregate(_CARRY_COLUMN).over(preceding_blocks))
        .filter(col(_CARRY_COLUMN).isNotNull())
    )
    return with_block.join(preceding_totals, [*keys, _BLOCK_COLUMN], "left").select(
        *rows.columns,
        combine(aggregate(value).over(preceding_rows), col(_CARRY_COLUMN)).alias(name)
    )
