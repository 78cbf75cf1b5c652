"""Scratch storage in the cluster's shared checkpoint directory.

Intermediate results are written there rather than cached on executors, to survive executor loss.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from wardhouse.errors import MissingInputError
from wardhouse.session import is_local
from wardhouse.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[str]] = ContextVar("scratch_folders")


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty scratch folder that is accessible to all executors.

    It is deleted when the enclosing `scratch_scope` exits, or on application exit if there is none.
    """
    folder = f"{_get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid4().hex}"
    file_system, hadoop_path = files.resolve(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    _scoped_folders.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this context's scratch folders on exit, so they don't accumulate in long jobs."""
    created_folders: list[str] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            file_system, hadoop_path = files.resolve(spark, folder)
            file_system.delete(hadoop_path, True)
            file_system.cancelDeleteOnExit(hadoop_path)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a scratch Parquet table and read it back, so it is computed only once.

    Besides truncating lineage, this gives the optimizer accurate size statistics and enables column
    pruning in downstream reads.
    """
    spark = df.sparkSession
    folder = create_scratch_folder(spark, "rows")
    df.write.mode("append").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def _get_shared_folder(spark: SparkSession) -> str:
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not is_local(spark):
        raise MissingInputError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="wardhouse-"))
    return spark.sparkContext.getCheckpointDir()
