"""Check that full feed and table writes are compressed and avoid sorting entire partitions."""

import time
from concurrent.futures import ThreadPoolExecutor

from tests.support import assert_rows_equal, get_parquet_codecs
from wardhouse.schema import ENCOUNTERS, FEEDS, PATIENTS
from wardhouse.session import settings
from wardhouse.sources.extract import LandingZone, open_csv_extract
from wardhouse.sources.parquet import UNSORTED_WRITES
from wardhouse.sources.tables import KeyedTable


def test_setting_persists_until_last_overlapping_context_exits(spark):
    key = "spark.wardhouse.example"
    first = settings(spark, {key: "on"})
    second = settings(spark, {key: "on"})
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(key, None) == "on"
    assert spark.conf.get(key, None) is None


def test_merge_succeeds_when_concurrent_write_finishes_first(spark, tmp_path):
    merge_started = tmp_path / "begun"
    other_write_finished = tmp_path / "other_ended"

    def wait_for(marker_file):
        deadline = time.monotonic() + 60
        while not marker_file.exists():
            if time.monotonic() > deadline:
                raise TimeoutError(marker_file)
            time.sleep(0.05)

    def delay_batches(batches):
        merge_started.touch()
        wait_for(other_write_finished)
        yield from batches

    table = KeyedTable(spark, str(tmp_path / "table"), "id bigint", ["id"])
    ids = spark.range(0, 200, numPartitions=2)
    with ThreadPoolExecutor() as pool:
        with settings(spark, UNSORTED_WRITES):
            merge_future = pool.submit(
                table.merge, ids.mapInArrow(delay_batches, ids.schema)
            )
            wait_for(merge_started)
        other_write_finished.touch()
        merge_future.result()
    assert_rows_equal(table.read(), ids)


def test_landing_zone_write_uses_zstd_and_preserves_rows(spark, odd_csv_dir, tmp_path):
    landing = LandingZone(spark, odd_csv_dir, str(tmp_path))
    source = open_csv_extract(spark, odd_csv_dir)
    landing.write()
    assert get_parquet_codecs(tmp_path) == {"ZSTD"}
    for feed in FEEDS:
        assert_rows_equal(landing.read()[feed], source[feed])
