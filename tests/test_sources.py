import csv
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, raise_error, spark_partition_id

from tests.support import assert_rows_equal, raw, rows, settings
from wardhouse.errors import ConcurrentWriteError, MissingInputError
from wardhouse.operators.frames import create_small_df
from wardhouse.schema import CONDITIONS, PROVIDERS
from wardhouse.session import run_concurrently
from wardhouse.sources import files, scratch
from wardhouse.sources.csv_files import NULL_MARKERS, read_csv_feed, write_csv_feed
from wardhouse.sources.extract import open_csv_extract
from wardhouse.sources.tables import KeyedTable, SnapshotTable
from wardhouse.sources.versions import Versions

# Synthetic cell values that exercise CSV parsing edge cases.
EDGE_CASE_CELLS = (
    *(
        "007",
        " padded ",
        " ",
        '"',
        '""',
        'say "ah", twice',
        "a\\",
        '\\",',
        "two\nlines",
        "\n",
    ),
    *(
        "bare\rreturn",
        "both\r\nbreaks",
        "#comment",
        "é\U0001f600",
        " NA",
        "na",
        "x" * 20_000,
    ),
)
HEADER = ["CODE", "Unknown.column", "DESCRIPTION", "START", "ENCOUNTER", "PATIENT"]


def write_csv(path, header, records, line_end="\n", encoding="utf-8"):
    path.parent.mkdir(exist_ok=True)
    with open(path, "w", newline="", encoding=encoding) as file:
        csv.writer(file, lineterminator=line_end).writerows([header, *records])


def make_failing_df(df):
    """Return a DataFrame with the same schema that fails at execution time."""
    return df.repartition(2).filter(raise_error(lit("executor lost")).isNull())


@pytest.mark.parametrize(
    ("line_end", "encoding"), [("\n", "utf-8"), ("\r\n", "utf-8-sig")]
)
def test_csv_read_preserves_values_and_maps_columns_by_header(
    spark, tmp_path, line_end, encoding
):
    records = [[cell, "ignored", "d", "s", "e", cell] for cell in EDGE_CASE_CELLS]
    records += [[marker, "", "", "", "", marker] for marker in ("", *NULL_MARKERS)]
    write_csv(tmp_path / "conditions.csv", HEADER, records, line_end, encoding)

    expected = [("s", None, cell, "e", cell, "d") for cell in EDGE_CASE_CELLS]
    expected += [(None,) * 6] * (len(NULL_MARKERS) + 1)
    assert_rows_equal(read_csv_feed(spark, str(tmp_path), CONDITIONS), expected)


@pytest.mark.parametrize(
    ("line_end", "encoding"), [("\n", "utf-8"), ("\r\n", "utf-8-sig")]
)
def test_single_line_mode_splits_file_across_partitions(
    spark, tmp_path, line_end, encoding
):
    cells = [
        cell for cell in (*EDGE_CASE_CELLS, "", "NA") if not {"\r", "\n"} & set(cell)
    ]
    records = [[cell, "ignored", "d", "s", "e", cell] for cell in cells] * 5
    write_csv(tmp_path / "conditions.csv", HEADER, records, line_end, encoding)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "20000"}):
        split_df = read_csv_feed(spark, str(tmp_path), CONDITIONS, single_line=True)
        assert split_df.select(spark_partition_id()).distinct().count() >= 5
        assert_rows_equal(split_df, read_csv_feed(spark, str(tmp_path), CONDITIONS))


@pytest.mark.parametrize(
    ("record", "complaint"),
    [
        ([*"abcde", "two\nlines,b,c,d,e,f"], "line break"),
        ([*"abc"], "MALFORMED_RECORD"),
    ],
)
def test_single_line_mode_fails_on_malformed_record(spark, tmp_path, record, complaint):
    write_csv(tmp_path / "conditions.csv", HEADER, [record])
    with pytest.raises(Exception, match=complaint):
        read_csv_feed(spark, str(tmp_path), CONDITIONS, single_line=True).select(
            "code"
        ).collect()


def test_rejects_files_with_inconsistent_line_endings(spark, tmp_path):
    for name, line_end in (("1.csv", "\r\n"), ("2.csv", "\n")):
        write_csv(
            tmp_path / "conditions.csv" / name, HEADER, [list("abcdef")], line_end
        )
    with pytest.raises(MissingInputError, match="common line end"):
        read_csv_feed(spark, str(tmp_path), CONDITIONS)


def test_csv_feed_round_trip(spark, tmp_path):
    cells = (*EDGE_CASE_CELLS, None)
    feed_df = raw(
        spark, CONDITIONS, *(dict.fromkeys(CONDITIONS.columns, cell) for cell in cells)
    )
    write_csv_feed(feed_df, str(tmp_path), CONDITIONS)
    assert_rows_equal(read_csv_feed(spark, str(tmp_path), CONDITIONS), feed_df)


def test_error_names_missing_feed_or_required_column(spark, tmp_path):
    write_csv(tmp_path / "conditions.csv", HEADER[1:], [])
    with pytest.raises(MissingInputError, match="patients.csv is missing"):
        open_csv_extract(spark, str(tmp_path))
    with pytest.raises(MissingInputError, match="lacks the columns CODE$"):
        read_csv_feed(spark, str(tmp_path), CONDITIONS)


@pytest.mark.parametrize(
    ("header", "record"),
    [(HEADER, "abcdefg"), (HEADER, "abc"), (HEADER[::-1], "abcdef")],
    ids=["extra cell", "cut row", "other header"],
)
def test_csv_read_fails_on_misaligned_columns(spark, tmp_path, header, record):
    write_csv(tmp_path / "conditions.csv" / "1.csv", HEADER, [list("abcdef")])
    write_csv(tmp_path / "conditions.csv" / "2.csv", header, [list(record)])
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv_feed(spark, str(tmp_path), CONDITIONS).collect()


def test_latest_committed_version_is_current(spark, tmp_path):
    versions = Versions(spark, str(tmp_path))
    for number in range(1, 12):
        committed = versions.commit(versions.current(), {}, **{f"note{number}": number})
        assert versions.current() == committed
        assert committed.number == len(committed.notes) == number


def test_rejects_concurrent_commit_from_stale_version(spark, tmp_path):
    versions = Versions(spark, str(tmp_path))
    base_version = versions.current()
    versions.commit(base_version, {}, writer="first")
    with pytest.raises(ConcurrentWriteError):
        versions.commit(base_version, {}, writer="second")
    assert versions.current().notes == {"writer": "first"}


def test_lists_unused_folders_and_deletes_only_those_from_current_run(spark, tmp_path):
    previous_run, current_run = (
        SnapshotTable(spark, str(tmp_path), "id bigint") for _ in range(2)
    )
    folders = []
    for table in (previous_run, current_run, current_run):
        table.replace(spark.range(1))
        folders.append(table.versions.path(table.versions.current().folders["rows"]))
    assert current_run.versions.unused_folders() == []
    assert (
        current_run.versions.unused_folders(keep=2, older_than=timedelta())
        == folders[:1]
    )
    current_run.versions.discard_own_unused()
    assert [Path(folder).exists() for folder in folders] == [True, False, True]


def test_merge_replaces_all_rows_for_matching_keys_before_and_after_compaction(
    spark, tmp_path
):
    schema = "key string, value int"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], max_merges=3)
    assert table.read().isEmpty()
    expected = [("a", 1), ("a", 1), ("b", 1), ("b", 2), (None, 1)]
    table.replace(create_small_df(spark, expected, schema))
    for updates in (
        [("b", 3)],
        [("b", 4), ("b", 4), ("c", 4)],
        [],
        [(None, 5), ("c", 5)],
    ):
        table.merge(create_small_df(spark, updates, schema))
        expected = [row for row in expected if row[0] not in dict(updates)] + updates
        assert_rows_equal(table.read(), expected)
        assert len(table.versions.current().folders) <= 3
    lookup_keys = create_small_df(spark, [("a",), (None,), ("absent",)], "key string")
    assert_rows_equal(table.read(among=lookup_keys), [("a", 1), ("a", 1), (None, 5)])


def test_small_merges_avoid_full_table_scan_and_rewrite(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "id bigint, value int", ["id"], max_merges=2
    )
    table.replace(spark.range(20_000).withColumn("value", lit(0)))
    base_folder = table.versions.current().folders["0"]
    for value in (1, 2, 3):
        table.merge(spark.range(7, 8).withColumn("value", lit(value)))
    version = table.versions.current()
    assert version.folders["0"] == base_folder and len(version.folders) == 2

    table.merge(table.read().limit(0))
    assert table.versions.current() == version

    # The files of all other buckets are deliberately corrupted, so reading any of them would fail.
    [target_bucket] = Path(table.versions.path(version.folders["1"])).glob("*=*")
    for part_file in Path(table.versions.path(base_folder)).glob("*/*.parquet"):
        if part_file.parent.name != target_bucket.name:
            part_file.write_text("not a table")
    assert rows(table.read(among=spark.range(7, 8))) == [(7, 3)]


def test_scratch_tables_are_written_to_shared_folder(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {scratch.SHARED_FOLDER_SETTING: str(tmp_path)}):
            df = scratch.materialize(spark.range(3))
    assert rows(df) == [(0,), (1,), (2,)]
    assert all(str(tmp_path) in path for path in df.inputFiles())


def test_scratch_scope_deletes_only_its_own_folders(spark):
    unscoped_folder = scratch.create_scratch_folder(spark, "outside")
    with scratch.scratch_scope(spark):
        scoped_folders = run_concurrently(
            spark, lambda label: scratch.create_scratch_folder(spark, label), "ab"
        )
        assert all(files.exists(spark, folder) for folder in scoped_folders)
    assert [
        files.exists(spark, folder) for folder in (unscoped_folder, *scoped_folders)
    ] == [True, False, False]
