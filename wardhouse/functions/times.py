"""Column expressions for dates, timestamps, date keys and ages.

A timestamp string is *valid* if it is a real date `YYYY-MM-DD` in the years 1678 to 2261, alone or
followed by `T` or a space, `HH:MM:SS`, optional fractional seconds and an optional `Z`, `+HH:MM` or
`-HH:MM`. The year range excludes placeholders such as 9999-12-31. Invalid strings are treated as
null.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    datediff,
    dayofmonth,
    floor,
    greatest,
    least,
    lit,
    month,
    octet_length,
    unix_date,
    when,
    year,
)

UNKNOWN_DAY = date(1900, 1, 1)
UNKNOWN_DATE_KEY = 19000101
DAYS_PER_YEAR = 365.25
SECONDS_PER_DAY = 86_400

_YEAR_PATTERN = r"(?:2[01]\d\d|1[7-9]\d\d|167[89]|16[89]\d|22[0-5]\d|226[01])"
_TIME_OF_DAY_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d++)?"
_TIMEZONE_PATTERN = r"(?:Z|[+-](?:0\d|1[0-7]):[0-5]\d)"
_TIMESTAMP_PATTERN = (
    rf"^{_YEAR_PATTERN}-\d\d-\d\d(?:[T ]{_TIME_OF_DAY_PATTERN}{_TIMEZONE_PATTERN}?)?\z"
)


def day(column: str) -> Column:
    """Parse the date without time zone conversion, so a late-evening visit keeps its local date."""
    text = col(column)
    return when(text.rlike(_TIMESTAMP_PATTERN), text.substr(1, 10).try_cast("date"))


def to_epoch_seconds(column: str) -> Column:
    """Parse a timestamp string to whole Unix epoch seconds, applying its UTC offset.

    The time zone defaults to UTC and the time of day to midnight.
    """
    text = col(column)

    def two_digits(position: int) -> Column:
        return text.substr(position, 2).try_cast("int")

    has_time = octet_length(text) > 10
    seconds_of_day = two_digits(12) * 3600 + two_digits(15) * 60 + two_digits(18)
    sign = text.substr(-6, 1)
    offset = two_digits(-5) * 3600 + two_digits(-2) * 60
    to_utc = (
        when(text.endswith("Z"), 0).when(sign == "+", -offset).when(sign == "-", offset)
    )
    midnight = unix_date(day(column)).cast("bigint") * SECONDS_PER_DAY
    return midnight + when(has_time, seconds_of_day + to_utc.otherwise(0)).otherwise(0)


def to_utc_date(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(floor(epoch_seconds / SECONDS_PER_DAY).cast("int"))


def date_to_key(date_col: Column) -> Column:
    """Convert a date to an integer yyyyMMdd key."""
    return year(date_col) * 10_000 + month(date_col) * 100 + dayofmonth(date_col)


def date_key(column: str) -> Column:
    """Return the date key of a timestamp string, or `UNKNOWN_DATE_KEY` if it is null or invalid."""
    return coalesce(date_to_key(day(column)), lit(UNKNOWN_DATE_KEY))


def year_from_date_key(column: str) -> Column:
    """Extract the year from a date key."""
    return (col(column) / 10_000).cast("int")


def month_from_date_key(column: str) -> Column:
    """Extract yyyyMM from a date key, clamped to the valid range. Null maps to the lower bound."""
    return least(greatest((col(column) / 100).cast("int"), lit(167801)), lit(226112))


def age_in_days(birth_date: Column, as_of: date | Column) -> Column:
    """Return the age in whole days. The risk model divides this by `DAYS_PER_YEAR`."""
    return datediff(lit(as_of), birth_date)


def completed_years(birth_date: Column, as_of: date | Column) -> Column:
    """Return the age in completed years, truncated toward zero for future birth dates."""
    return ((date_to_key(lit(as_of)) - date_to_key(birth_date)) / 10_000).cast("int")
