from datetime import UTC, date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal
from hashlib import md5

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.support import settings
from wardhouse.functions.numbers import cost, deviation, number
from wardhouse.functions.text import ascii_lower, draw
from wardhouse.functions.times import (
    completed_years,
    date_key,
    day,
    to_epoch_seconds,
    to_utc_date,
)
from wardhouse.operators.frames import create_small_df

# Each example is a whole column of values, so a few examples give good coverage.
few_examples = hypothesis_settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)

# Synthetic, deliberately malformed timestamps and numbers.
INVALID_TIMES = (
    *(
        None,
        "",
        "2021-3-4",
        "2021-02-29",
        "2021-13-01",
        "1677-12-31",
        "2262-01-01",
        "9999-12-31",
    ),
    *(
        " 2021-03-14",
        "2021-03-14 ",
        "2021-03-14\n",
        "2021-03-14T",
        "2021-03-14Z",
        "03/14/2021",
    ),
    *(
        "2021-03-14Tpending",
        "2021-03-14T24:00:00",
        "2021-03-14T23:59:60",
        "2021-03-14T10:00",
    ),
    *(
        "2021-03-14T10:00:00.",
        "2021-03-14T10:00:00+18:00",
        "2021-03-14T10:00:00z",
        "２021-03-14",
    ),
)
INVALID_NUMBERS = (
    *(
        None,
        "",
        " ",
        ".",
        "-",
        "e5",
        "1e",
        "<5",
        "7,2",
        "$8",
        "1d",
        "1f",
        "0x10",
        "NaN",
    ),
    *("Infinity", "1e999", "-1e999", "1e2147483647", "+-1", "1 2", "7\n", "\t7", "٣"),
)


def evaluate(spark, expression, values, data_type="string"):
    input_df = create_small_df(spark, [(value,) for value in values], f"x {data_type}")
    return input_df.select(expression).toArrow().column(0).to_pylist()


def utc_timestamp(*fields):
    return int(datetime(*fields, tzinfo=UTC).timestamp())


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_malformed_input_parses_to_null_without_raising(spark, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert set(evaluate(spark, day("x"), INVALID_TIMES)) == {None}
        assert set(evaluate(spark, to_epoch_seconds("x"), INVALID_TIMES)) == {None}
        assert set(evaluate(spark, date_key("x"), INVALID_TIMES)) == {19000101}
        assert set(evaluate(spark, number("x"), INVALID_NUMBERS)) == {None}
        assert set(evaluate(spark, cost("x"), INVALID_NUMBERS)) == {None}


def test_utc_offset_applies_to_epoch_seconds_but_not_date_key(spark):
    late_evening = ["2021-03-14T23:30:00.999-05:00"]
    assert evaluate(spark, date_key("x"), late_evening) == [20210314]
    assert evaluate(spark, to_epoch_seconds("x"), late_evening) == [
        utc_timestamp(2021, 3, 15, 4, 30)
    ]
    assert evaluate(spark, to_utc_date(to_epoch_seconds("x")), late_evening) == [
        date(2021, 3, 15)
    ]


def test_naive_timestamps_and_dates_parse_as_utc(spark):
    # The first hour of 4 November 2018 falls in a DST gap in the session time zone.
    texts = ["2018-11-04 00:30:00", "2018-11-04", "1678-01-01", "2261-12-31T23:59:59Z"]
    assert evaluate(spark, to_epoch_seconds("x"), texts) == [
        utc_timestamp(2018, 11, 4, 0, 30),
        utc_timestamp(2018, 11, 4),
        utc_timestamp(1678, 1, 1),
        utc_timestamp(2261, 12, 31, 23, 59, 59),
    ]


@few_examples
@given(
    st.lists(
        st.tuples(
            st.datetimes(datetime(1678, 1, 1), datetime(2261, 12, 31)),
            st.integers(-1079, 1079),
        ),
        min_size=30,
    )
)
def test_epoch_seconds_match_standard_library(spark, datetimes_with_offsets):
    aware_datetimes = [
        dt.replace(microsecond=0, tzinfo=timezone(timedelta(minutes=offset)))
        for dt, offset in datetimes_with_offsets
    ]
    texts = [dt.isoformat() for dt in aware_datetimes]
    expected = [int(dt.timestamp()) for dt in aware_datetimes]
    assert evaluate(spark, to_epoch_seconds("x"), texts) == expected


def test_parses_valid_numbers(spark):
    texts = ["7.", ".5", " 1.25e3 ", "+3", "-2E-2", "007", "1.7e308"]
    assert evaluate(spark, number("x"), texts) == list(map(float, texts))


def test_costs_round_exact_decimals_half_away_from_zero(spark):
    expected_costs = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        "-0.004": "0.00",
        " 1.25e3 ": "1250.00",
        "99999999.994": "99999999.99",
        "0e99": "0.00",
        "1e-999999999": "0.00",
    }
    assert evaluate(spark, cost("x"), expected_costs) == list(
        map(Decimal, expected_costs.values())
    )
    assert evaluate(spark, cost("x"), ["99999999.995", "-1e8"]) == [None, None]


@few_examples
@given(st.lists(st.decimals(-99_999_999, 99_999_999, places=3), min_size=30))
def test_costs_match_decimal_rounding(spark, amounts):
    expected = [amount.quantize(Decimal("0.01"), ROUND_HALF_UP) for amount in amounts]
    assert evaluate(spark, cost("x"), map(str, amounts)) == expected


def test_completed_years_increment_on_birthday(spark):
    birthdates = [
        date(2000, 2, 28),
        date(2000, 2, 29),
        date(2024, 2, 27),
        date(2024, 2, 28),
        None,
    ]
    age = completed_years(col("x"), date(2023, 2, 28))
    assert evaluate(spark, age, birthdates, "date") == [23, 22, 0, -1, None]


def test_stddev_of_constant_column_is_zero_across_partitions(spark):
    constant_df = spark.range(0, 1000, 1, 7).select(lit(0.1).alias("x"))
    assert constant_df.agg(deviation("x")).first()[0] == 0.0


def test_only_ascii_letters_are_lowercased(spark):
    assert evaluate(spark, ascii_lower("x"), ["DİABÈTES"]) == ["dİabÈtes"]


def test_draw_returns_md5_prefix_as_integer(spark):
    expected = [int(md5(text.encode()).hexdigest()[:8], 16) for text in ("7:é", "7:")]
    assert evaluate(spark, draw(7, "x"), ["é", None]) == expected
