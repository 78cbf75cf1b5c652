"""Helpers for creating and configuring the Spark session and running jobs concurrently."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_settings_lock = Lock()


def get_or_create_session(app_name: str = "wardhouse") -> SparkSession:
    return SparkSession.builder.appName(app_name).getOrCreate()


@contextmanager
def settings(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply `defaults` to config keys that are not already set on the session.

    Contexts may overlap, including across threads. Each setting is reference-counted and unset when
    the last context using it exits.
    """
    with _settings_lock:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        acquired_keys = [
            key
            for key in defaults
            if key in unset_keys or _setting_ref_counts[spark, key]
        ]
        _setting_ref_counts.update((spark, key) for key in acquired_keys)
    try:
        yield
    finally:
        with _settings_lock:
            for key in acquired_keys:
                _setting_ref_counts[spark, key] -= 1
                if not _setting_ref_counts[spark, key]:
                    del _setting_ref_counts[spark, key]
                    spark.conf.unset(key)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with executors in the driver process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `action` on each item in a thread pool, so small tables don't leave the cluster idle.

    Results are returned in input order. All actions finish before the first exception is raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
    return [future.result() for future in futures]
