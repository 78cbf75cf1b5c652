"""Helpers for writing full feeds and tables as Parquet."""

from pyspark.sql import DataFrame, SparkSession

from wardhouse.session import settings

# By default, each task sorts all its rows by the partition columns, uncompressed at many times
# their on-disk size. Concurrent writers keep one file open per partition instead, and sort the
# remaining rows only if the number of partitions exceeds this limit.
UNSORTED_WRITES = {"spark.sql.maxConcurrentOutputFileWriters": "64"}


def write_parquet(df: DataFrame, path: str, *partition_by: str) -> None:
    """Append `df` to `path` as Parquet, partitioned by the `partition_by` columns."""
    spark = df.sparkSession
    writer = df.write.mode("append").partitionBy(*partition_by)
    with settings(spark, UNSORTED_WRITES):
        writer.parquet(path, compression=codec(spark))


def codec(spark: SparkSession) -> str:
    """Return the configured codec, or zstd. Spark's default, Snappy, can't compress random IDs."""
    return spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"
