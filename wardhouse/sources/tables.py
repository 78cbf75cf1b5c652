"""Versioned Parquet tables with atomic writes. A failed write leaves the prior version intact."""

from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from wardhouse.functions.times import year_from_date_key
from wardhouse.operators.frames import create_small_df, union_all
from wardhouse.operators.joins import (
    estimated_bytes,
    skew_join,
    materialize_unless_broadcastable,
)
from wardhouse.session import settings, get_shuffle_partitions
from wardhouse.sources import files
from wardhouse.sources.parquet import UNSORTED_WRITES
from wardhouse.sources.versions import Version, Versions

YEAR_COLUMN = "stored_year"
BUCKET_COLUMN = "stored_bucket"

_BUCKET_BYTES, _MIN_BUCKETS = 128 << 20, 16


def read_folders(spark: SparkSession, paths: Sequence[str], schema: str) -> DataFrame:
    """Read Parquet data from `paths`, returning an empty DataFrame if no paths are given."""
    if not paths:
        return create_small_df(spark, [], schema)
    return (
        spark.read.schema(schema)
        .parquet(*paths)
        .select(*StructType.fromDDL(schema).names)
    )


def list_partitions(spark: SparkSession, path: str, column: str) -> dict[str, str]:
    """Map each value of a partition column to its folder name under `path`."""
    prefix = f"{column}="
    names = (name for name in files.list_names(spark, path) if name.startswith(prefix))
    return {name.removeprefix(prefix): name for name in names}


class StoredTable:
    """Base class for tables with an explicit schema, stored under a versioned root folder."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        self.versions = Versions(spark, root)

    def exists(self) -> bool:
        """Return whether a version has been committed. A table without one reads as empty."""
        return self.versions.current().number > 0

    def _read(self, folders: Iterable[str]) -> DataFrame:
        return read_folders(
            self.spark, list(map(self.versions.path, folders)), self.schema
        )

    def _write(self, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        folder = self.versions.new_folder("rows")
        writer = df.write.mode("append").partitionBy(*partition_by)
        # Spark reads this setting at both planning and execution time. Hold it for the whole write
        # so that a concurrent write in another thread cannot reset it in between.
        with settings(df.sparkSession, UNSORTED_WRITES if partition_by else {}):
            writer.parquet(self.versions.path(folder))
        return folder


class SnapshotTable(StoredTable):
    """A table that is fully overwritten on every write."""

    def read(self) -> DataFrame:
        return self._read(self.versions.current().folders.values())

    def replace(
        self, df: DataFrame, partition_by: Sequence[str] = (), **notes: Any
    ) -> None:
        previous = self.versions.current()
        folder = self._write(df.select(*self.columns), partition_by)
        self.versions.commit(previous, {"rows": folder}, **notes)


class KeyedTable(StoredTable):
    """A merge-on-read table whose upsert cost scales with the batch size, not the table size.

    Rows are partitioned by hash bucket of the first key column. The bucket count is derived from
    the table size on every full rewrite. Each merge writes only its own rows as a new layer, and
    reads return the rows from the latest layer containing each key. When there are more than
    `max_merges` layers, the recent ones are compacted into one. An older layer is included only
    once the newer ones together reach its size, so most of the table is rarely rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        key: Sequence[str],
        max_merges: int = 16,
    ):
        super().__init__(spark, root, schema)
        self.key = key
        self.max_merges = max_merges

    def read(
        self, among: DataFrame | None = None, version: Version | None = None
    ) -> DataFrame:
        """Read the table at `version` (default: current), optionally filtered by key.

        `among` holds distinct values of leading key columns. Only their buckets are scanned.
        """
        version = version or self.versions.current()
        layers_df = self._layers(version.folders.values())
        if among is not None:
            bucket_rows = (
                among.select(self._bucket(self._buckets(version))).distinct().collect()
            )
            bucket = col(BUCKET_COLUMN)
            # Unbucketed rows can match any key, so they cannot be pruned.
            pruned_df = layers_df.filter(
                bucket.isin([b for (b,) in bucket_rows]) | bucket.isNull()
            )
            matched_df = skew_join(
                pruned_df, among, among.columns, "left_semi", nulls_match=True
            )
            layers_df = materialize_unless_broadcastable(matched_df)
        latest_df = (
            self._uppermost(layers_df) if len(version.folders) > 1 else layers_df
        )
        return latest_df.select(*self.columns)

    def replace(self, df: DataFrame, **notes: Any) -> None:
        previous = self.versions.current()
        num_buckets = self._buckets_for(estimated_bytes(df))
        folder = self._write_buckets(df, num_buckets)
        self._commit(previous, [folder], buckets=num_buckets, merged=None, **notes)

    def merge(self, df: DataFrame, **notes: Any) -> None:
        """Upsert `df`, replacing all stored rows with matching keys. Key matching is null-safe.

        The commit is skipped if `df` is empty and no notes are given.
        """
        previous = self.versions.current()
        num_buckets = self._buckets(previous)
        delta_folders = [self._write_buckets(df, num_buckets)]
        if not list_partitions(
            self.spark, self.versions.path(*delta_folders), BUCKET_COLUMN
        ):
            self.versions.discard_own([delta_folders.pop()])
        folders = [*previous.folders.values(), *delta_folders]
        if delta_folders or notes:
            self._commit(
                previous, folders, buckets=num_buckets, merged=delta_folders, **notes
            )
        if len(folders) > self.max_merges:
            sizes = list(map(self._bytes, folders))
            start_indices = (
                i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
            )
            self.compact(keep=next(start_indices, len(folders) - 2))

    def compact(self, keep: int = 0) -> None:
        """Compact all but the oldest `keep` layers into one. With 0, reads become plain scans."""
        current = self.versions.current()
        folders = list(current.folders.values())
        if len(folders) > keep + 1:
            latest_df = self._uppermost(self._layers(folders[keep:]))
            total_bytes = sum(map(self._bytes, folders))
            num_buckets = (
                self._buckets(current) if keep else self._buckets_for(total_bytes)
            )
            compacted = self._write_buckets(latest_df, num_buckets)
            self._commit(
                current, [*folders[:keep], compacted], buckets=num_buckets, merged=[]
            )

    def changes(self, from_version: int, to_version: int) -> DataFrame | None:
        """Return the changelog between two versions, or None if it is unavailable.

        The `sign` column is 1 for added rows and -1 for removed rows.
        """
        if not from_version:
            return None
        base_version, *later_versions = map(
            self.versions.get, range(from_version, to_version + 1)
        )
        if any(version.notes.get("merged") is None for version in later_versions):
            return None
        delta_folders = [
            folder for version in later_versions for folder in version.notes["merged"]
        ]
        required_paths = map(
            self.versions.path, [*base_version.folders.values(), *delta_folders]
        )
        if not all(files.exists(self.spark, path) for path in required_paths):
            return None
        added = materialize_unless_broadcastable(
            self._uppermost(self._layers(delta_folders)).select(self.columns)
        )
        removed = self.read(added.select(*self.key).distinct(), base_version)
        return added.withColumn("sign", lit(1)).unionByName(
            removed.withColumn("sign", lit(-1))
        )

    def _buckets(self, version: Version) -> int:
        return version.notes.get("buckets") or self._buckets_for(0)

    def _buckets_for(self, size: int) -> int:
        return min(
            max(size // _BUCKET_BYTES, _MIN_BUCKETS), get_shuffle_partitions(self.spark)
        )

    def _bytes(self, folder: str) -> int:
        return files.get_total_bytes(self.spark, self.versions.path(folder))

    def _bucket(self, num_buckets: int) -> Column:
        field = StructType.fromDDL(self.schema)[self.key[0]]
        return pmod(xxhash64(col(field.name).cast(field.dataType)), num_buckets).cast(
            "int"
        )

    def _write_buckets(self, df: DataFrame, num_buckets: int) -> str:
        # Rebalance to write few files per bucket and to split buckets skewed by a hot key.
        bucketed_df = df.select(
            *self.columns, self._bucket(num_buckets).alias(BUCKET_COLUMN)
        )
        return self._write(
            bucketed_df.hint("rebalance", BUCKET_COLUMN), [BUCKET_COLUMN]
        )

    def _commit(self, previous: Version, folders: list[str], **notes: Any) -> None:
        self.versions.commit(
            previous, {str(i): name for i, name in enumerate(folders)}, **notes
        )

    def _layers(self, folders: Iterable[str]) -> DataFrame:
        """Union the given layers, including each row's bucket and layer index (`_merge`)."""
        schema = f"{self.schema}, {BUCKET_COLUMN} int"
        layer_paths = [[self.versions.path(folder)] for folder in folders] or [[]]
        layer_dfs = (read_folders(self.spark, paths, schema) for paths in layer_paths)
        return union_all(
            df.withColumn("_merge", lit(i)) for i, df in enumerate(layer_dfs)
        )

    def _uppermost(self, layers_df: DataFrame) -> DataFrame:
        deltas_df = layers_df.filter(col("_merge") > 0)
        latest_merge_df = deltas_df.groupBy(*self.key).agg(
            F.max("_merge").alias("_latest")
        )
        is_current = col("_merge") == zeroifnull("_latest")
        return skew_join(layers_df, latest_merge_df, self.key, nulls_match=True).filter(
            is_current
        )


class YearlyTable(StoredTable):
    """A table partitioned by the year of a date key, with support for per-year overwrites.

    Each partition overwrite stores a changelog so that aggregates can be updated incrementally.
    """

    _CHANGES = "changes"

    def __init__(self, spark: SparkSession, root: str, schema: str, date_key: str):
        super().__init__(spark, root, schema)
        self.date_key = date_key

    def read(
        self, years: Iterable[int] | None = None, version: Version | None = None
    ) -> DataFrame:
        folders = self.year_folders(version or self.versions.current())
        selected_years = folders if years is None else set(years)
        return self._read(
            folder for year, folder in folders.items() if year in selected_years
        )

    def year_folders(self, version: Version) -> dict[int, str]:
        return {
            int(name): folder
            for name, folder in version.folders.items()
            if name.isdigit()
        }

    def replace(self, df: DataFrame) -> None:
        previous = self.versions.current()
        partitions = self._write_parts(
            df.select(*self.columns), year_from_date_key(self.date_key)
        )
        self.versions.commit(previous, partitions)

    def replace_years(
        self, previous: Version, years: Iterable[int], df: DataFrame
    ) -> None:
        """Overwrite the partitions for `years`, leaving the files of all other years untouched.

        `df` must have a `sign` column: 0 for unchanged, 1 for added and -1 for removed rows.
        """
        sign = col("sign")
        year = year_from_date_key(self.date_key).cast("string")
        changes = lit(self._CHANGES)
        target_partitions = when(sign == 0, array(year)).when(
            sign > 0, array(year, changes)
        )
        partition_expr = explode(target_partitions.otherwise(array(changes)))
        new_folders = self._write_parts(df.select(*self.columns, sign), partition_expr)
        replaced = {*map(str, years), self._CHANGES}
        unchanged = {
            name: path
            for name, path in previous.folders.items()
            if name not in replaced
        }
        self.versions.commit(previous, unchanged | new_folders)

    def changes(self, from_version: int, to_version: int) -> DataFrame | None:
        """Return the changelog between two versions, or None if it is unavailable.

        The `sign` column is 1 for added rows and -1 for removed rows.
        """
        versions = map(self.versions.get, range(from_version + 1, to_version + 1))
        folders = (version.folders.get(self._CHANGES) for version in versions)
        paths = [folder and self.versions.path(folder) for folder in folders]
        if not all(path and files.exists(self.spark, path) for path in paths):
            return None
        return read_folders(self.spark, paths, f"{self.schema}, sign int")

    def _write_parts(self, df: DataFrame, partition_expr: Column) -> dict[str, str]:
        folder = self._write(df.withColumn(YEAR_COLUMN, partition_expr), [YEAR_COLUMN])
        partitions = list_partitions(
            self.spark, self.versions.path(folder), YEAR_COLUMN
        )
        return {value: f"{folder}/{name}" for value, name in partitions.items()}
