"""Read and write source system CSV: a header, quoted fields, doubled quotes and multiline fields.

A file with multiline fields is not splittable, so it is read by a single task. Deliver a large
multiline feed as a folder named after the feed file, containing part files with the same header.
Feeds declared as single-line are read in parallel regardless of their file layout.
"""

import csv
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    expr,
    from_csv,
    inline,
    length,
    lit,
    raise_error,
    replace,
    when,
)

from wardhouse.errors import MissingInputError
from wardhouse.schema import Feed
from wardhouse.session import run_concurrently
from wardhouse.sources import files

# Strings that spreadsheets and dataframe tools use to represent missing values.
NULL_MARKERS = (
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#N/A",
    "#NA",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Fail on rows with the wrong number of fields and on headers that differ between files. With
# Spark's defaults, values would silently end up in the wrong columns.
READ_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
}
WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_MAX_HEADER_BYTES = 1 << 16
_FIRST_LINE = re.compile(rb"([^\r\n]+)(\r\n|\r|\n|)")


def read_csv_feed(
    spark: SparkSession, folder: str, feed: Feed, single_line: bool = False
) -> DataFrame:
    """Read a feed as string columns, matching them by header and ignoring unknown ones.

    Set `single_line` only if no field contains a line break; otherwise the read fails.
    """
    path = get_feed_path(spark, folder, feed)
    header_lines, line_sep = _read_headers(spark, path)
    if single_line:
        raw_df = _read_single_line_csv(spark, path, header_lines, line_sep)
    else:
        # An explicit line separator makes Spark preserve line endings inside fields.
        raw_df = spark.read.options(
            **READ_OPTIONS, inferSchema=False, lineSep=line_sep
        ).csv(path)
    source_headers = set(raw_df.columns)
    required_headers = [
        header for column, header in feed.headers.items() if column not in feed.optional
    ]
    if missing_headers := [
        header for header in required_headers if header not in source_headers
    ]:
        raise MissingInputError(
            f"{path} lacks the columns {', '.join(missing_headers)}"
        )
    return raw_df.select(
        *(
            (
                _nullify_missing_values(header)
                if header in source_headers
                else lit(None).cast("string")
            ).alias(column)
            for column, header in feed.headers.items()
        )
    )


def write_csv_feed(
    df: DataFrame,
    folder: str,
    feed: Feed,
    rows_per_file: int = 500_000,
    compression: str | None = None,
) -> None:
    """Write raw rows in the source system's CSV format, for example to return rejected rows.

    `compression` is a codec name such as gzip. `read_csv_feed` reads compressed files directly.
    """
    output_df = df.select(*feed.columns).toDF(*feed.headers.values())
    writer = output_df.write.options(**WRITE_OPTIONS, maxRecordsPerFile=rows_per_file)
    writer.csv(f"{folder}/{feed.file_name}", compression=compression)


def get_feed_path(spark: SparkSession, folder: str, feed: Feed) -> str:
    path = f"{folder}/{feed.file_name}"
    if not files.exists(spark, path):
        raise MissingInputError(f"The feed {feed.file_name} is missing from {folder}")
    return path


def _read_headers(spark: SparkSession, path: str) -> tuple[set[str], str]:
    """Return the distinct header lines of a feed's files and their common line separator."""

    def read_first_line(file_path: str) -> tuple[bytes, bytes]:
        match = _FIRST_LINE.search(files.read_head(spark, file_path, _MAX_HEADER_BYTES))
        return match.groups() if match else (b"", b"")

    first_lines = run_concurrently(
        spark, read_first_line, files.list_data_files(spark, path)
    )
    line_seps = {sep.decode() for _, sep in first_lines if sep} or {"\n"}
    if len(line_seps) > 1:
        raise MissingInputError(f"The files of {path} lack a common line end")
    return {
        line.decode("utf-8-sig", "replace") for line, _ in first_lines if line
    }, line_seps.pop()


def _read_single_line_csv(
    spark: SparkSession, path: str, header_lines: set[str], line_sep: str
) -> DataFrame:
    """Parse one record per line, failing on unclosed quotes that Spark's CSV reader accepts."""
    if len(header_lines) != 1:
        raise MissingInputError(f"The files of {path} lack a common header")
    [header], line = header_lines, col("value")
    column_names = (name.replace("`", "``") for name in next(csv.reader([header])))
    has_balanced_quotes = length(replace(line, lit('"'))) % 2 == length(line) % 2
    parse_error = raise_error(f"A cell of {path} has a line break or an unpaired quote")
    record = from_csv(
        when(has_balanced_quotes, line).otherwise(parse_error),
        ", ".join(f"`{name}` string" for name in column_names),
        {option: READ_OPTIONS[option] for option in ("escape", "mode")},
    )
    lines_df = spark.read.text(path, lineSep=line_sep).filter(~line.isin("", header))
    return lines_df.select(inline(array(record)))


def _nullify_missing_values(header: str) -> Column:
    null_literals = ", ".join(f"'{marker}'" for marker in ("", *NULL_MARKERS))
    return expr(f"CASE WHEN `{header}` NOT IN ({null_literals}) THEN `{header}` END")
