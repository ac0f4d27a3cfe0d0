"""Test the strict string parsers. All malformed values are synthetic."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

import pytest
from pyspark.sql import functions as F

from pitchlake.functions import text

CASES = {
    "integer": (
        text.read_integer,
        {"7": 7, " -07 ": -7, "+3": 3},
        ["7.0", "2147483648", "\t7", "7\n", "٧", "- 7"],
    ),
    "number": (
        text.read_number,
        {"93.4": 93.4, "1e-05": 1e-5, " .5": 0.5},
        ["1d", "Infinity", "1e999", "0x1p3", "."],
    ),
    "whole": (
        lambda column: F.expr(text.parse_rounded_integer_sql(column, "bigint")),
        {
            "12.0": 12,
            "2.5": 3,
            "-2.5": -3,
            "0.49999999999999999999": 0,
            "9007199254740993.0": 2**53 + 1,
            "1e-99999": 0,
        },
        ["9223372036854775807.5", "1e99999"],
    ),
    "date": (
        text.read_date,
        {"2020-02-29": date(2020, 2, 29)},
        ["2021-02-29", "2021-4-1", "2021-04-01T00", "2021"],
    ),
    "instant": (
        text.read_utc_instant,
        {"2021-03-14T02:30:00Z": datetime(2021, 3, 14, 2, 30)},
        ["2021-03-14T02:30:00", "2021-03-14T25:00:00Z"],
    ),
    "height": (
        text.read_height,
        {"6' 2\"": 74, "5\\' 11\"": 71, "6'0": 72},
        ["6'", "188 cm", "999999999' 1\""],
    ),
    "boolean": (text.read_boolean, {"true": True, "false": False}, ["yes", "1"]),
    "code": (
        partial(text.read_code, codes={"it's": 1, "R": 0}),
        {"it's": 1, "R": 0},
        ["r", "R "],
    ),
}


@pytest.mark.parametrize(
    ("reader", "readable", "unreadable"), CASES.values(), ids=CASES
)
def test_parses_valid_values_and_returns_null_otherwise(
    spark, reader, readable, unreadable
):
    expected = {**readable, **dict.fromkeys([*unreadable, None, "NaN", ""])}
    df = spark.createDataFrame([(value,) for value in expected], "value string")
    assert dict(df.select("value", reader("value")).collect()) == expected


def test_row_hash_distinguishes_rows_with_same_concatenation(spark):
    pairs = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("a", "null"),
        ('a","b', None),
        ("a", "b"),
        ("ab", ""),
    ]
    df = spark.createDataFrame(pairs * 2, "x string, y string")
    assert df.select(text.row_hash(["x", "y"])).distinct().count() == len(pairs)
