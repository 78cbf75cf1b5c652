"""Materialize intermediate tables and join results back to documents without shuffling the text."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, shiftrightunsigned, xxhash64

from wardhouse.operators.joins import skew_join
from wardhouse.session import settings
from wardhouse.sources.scratch import create_scratch_folder, scratch_scope

# A hash table of this many narrow numeric rows takes up to about 60 MB.
_BROADCAST_ROWS = 500_000
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def store(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in the shared scratch folder and clean up the upstream shuffle files."""
    return _write(rows, create_scratch_folder(rows.sparkSession, "corpus"))


def materialize_result(spark: SparkSession, job: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `job` and delete its intermediate tables."""
    folder = create_scratch_folder(spark, "corpus")
    with scratch_scope(spark):
        return _write(job(), folder)


def attach(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join wide `rows` to a narrow, materialized lookup table.

    Counts the lookup table and broadcasts it if it has at most `_BROADCAST_ROWS` rows. Otherwise
    both sides are shuffled.
    """
    return rows.join(
        broadcast(lookup) if lookup.count() <= _BROADCAST_ROWS else lookup, key, how
    )


def attach_skewed(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join like `attach`, but salt hot keys when the lookup table is too large to broadcast."""
    if lookup.count() <= _BROADCAST_ROWS:
        return rows.join(broadcast(lookup), key, how)
    return skew_join(rows, lookup, key, how)


def with_struct_fields(rows: DataFrame, struct: Column, keep: str = "*") -> DataFrame:
    """Select `keep` and add the fields of `struct`, replacing columns with the same names."""
    temp_col = f"_{uuid4().hex}"
    df = rows.select(keep, struct.alias(temp_col))
    field_names = df.schema[temp_col].dataType.names
    return df.withColumns({name: col(temp_col)[name] for name in field_names}).drop(
        temp_col
    )


def uniform(*columns: Column | str) -> Column:
    """Hash `columns` to a deterministic pseudorandom number in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*columns), 12) + 0.5) / 2.0**52


def bounded_sample(rows: DataFrame, limit: int) -> DataFrame:
    """Return a materialized sample of at most `limit` rows, selected by content hash.

    Prefilters to about twice the limit, so the final top-k step is cheap regardless of task count.
    """
    full_df = store(rows)
    sample_key = uniform(*rows.columns)
    count = full_df.count()
    if count <= limit:
        return full_df
    return store(
        full_df.filter(sample_key < 2 * limit / count).orderBy(sample_key).limit(limit)
    )


def _write(rows: DataFrame, folder: str) -> DataFrame:
    spark = rows.sparkSession
    with settings(spark, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(folder, mode="append", compression="zstd")
    return spark.read.schema(rows.schema).parquet(folder)
