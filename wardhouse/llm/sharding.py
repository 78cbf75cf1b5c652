"""Shard a corpus by proportional stratified interleaving, preserving its source mix in each shard.

Rows within each source are shuffled by a seeded hash, and row i of n gets the fractional rank
(i + 1/2) / n. Sorting by that rank distributes each source evenly across the global order, so any
contiguous range has the same source mix as the corpus. The order is then split into equal shards.

Only built-in DataFrame functions are used. Ranks are computed in blocks over narrow numeric rows,
so ranking never sorts an entire source in one task or shuffles the text.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from wardhouse.llm.tables import (
    attach,
    store,
    materialize_result,
    uniform,
    with_struct_fields,
)
from wardhouse.operators.joins import skew_join
from wardhouse.operators.running import sum_before
from wardhouse.session import get_shuffle_partitions

_BLOCK_ROWS = 1 << 18


def assign_shards(
    df: DataFrame,
    num_shards: int,
    seed: int = 0,
    identity: Sequence[str] = ("doc_id", "text"),
) -> DataFrame:
    """Add a zero-based `shard` and a `slot` that numbers each shard's rows consecutively from 0.

    Shard sizes differ by at most one row. Assignment depends on the seed, `source` and the
    `identity` columns, not on input order or partitioning, although duplicates on those columns may
    swap positions. Duplicates are distributed like any other rows rather than placed together.

    A null source is its own stratum, and null, empty or long texts get no special handling. With
    fewer rows than shards, some shards are empty. Existing `shard` and `slot` columns are replaced,
    other columns are preserved, and empty input returns an empty result.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    # Materialize once so row ids stay stable across task retries.
    indexed_df = store(
        df.select(
            struct("*").alias("row"),
            monotonically_increasing_id().alias("number"),
            xxhash64("source").alias("stratum"),
            xxhash64("source", *identity).alias("content"),
        )
    )
    slots_df = materialize_result(
        df.sparkSession,
        lambda: _compute_shard_slots(indexed_df.drop("row"), num_shards, seed),
    )
    return with_struct_fields(
        attach(indexed_df, slots_df, "number"), struct("shard", "slot"), keep="row.*"
    )


def sort_by_shard(sharded_df: DataFrame) -> DataFrame:
    """Range-partition and sort rows into training order. A large shard spans several partitions."""
    return sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard. File name order matches slot order."""
    sort_by_shard(sharded_df).write.partitionBy("shard").parquet(path)


def _compute_shard_slots(df: DataFrame, num_shards: int, seed: int) -> DataFrame:
    num_rows = max(df.count(), 1)
    num_blocks = max(
        num_rows // _BLOCK_ROWS, 8 * get_shuffle_partitions(df.sparkSession)
    )

    copies_df = _rank(
        df, "copy", ["content"], floor(col("number") / _BLOCK_ROWS), ["number"]
    )
    draws_df = store(
        copies_df.withColumn("draw", uniform(lit(seed), "content", "copy"))
    )
    order_by = ["draw", "content", "copy"]
    ranked_df = _rank(
        draws_df, "rank", ["stratum"], floor(col("draw") * num_blocks), order_by
    )

    sizes_df = store(df.groupBy("stratum").count())
    fraction = ((col("rank") + 0.5) / col("count")).alias("fraction")
    fractions_df = store(
        skew_join(ranked_df, sizes_df, "stratum", keys_from=df).select(
            "number", "stratum", fraction
        )
    )
    block = floor(col("fraction") * num_blocks)
    return (
        _rank(fractions_df, "position", [], block, ["fraction", "stratum"])
        .withColumn("shard", expr(f"position * {num_shards} DIV {num_rows}"))
        .select(
            "number",
            col("shard").cast("int"),
            expr(
                f"position - (shard * {num_rows} + {num_shards - 1}) DIV {num_shards}"
            ).alias("slot"),
        )
    )


def _rank(
    df: DataFrame,
    output_col: str,
    keys: Sequence[str],
    block: Column,
    order: Sequence[str],
) -> DataFrame:
    """Add a zero-based row number within each group."""
    return sum_before(
        df.withColumn("one", lit(1)), output_col, "one", keys, block, order
    ).drop("one")
