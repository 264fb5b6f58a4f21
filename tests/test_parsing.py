"""Lenient parsers: what counts as a number, a month, a date, a publication time, a month key."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from turnstile.functions import parsing as p


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_numbers(spark):
    values = ["8123", "8123.0", " 8123 ", "\t42\n", "9,500", "0", "-1", "+7", ".5", "1e3", "2.5E-1",
              "n/a", "TBD", "NaN", "inf", "-Infinity", "12d", "sold out", "--", "", None, "1.", "1e"]
    want = [8123.0, 8123.0, 8123.0, 42.0, None, 0.0, -1.0, 7.0, 0.5, 1000.0, 0.25,
            None, None, None, None, None, None, None, None, None, None, None, None]
    assert _one(spark, p.parse_number, values) == want


def test_months(spark):
    values = ["July", "Jul", "july", " JULY ", "7", "07", "007", "12", "13", "0", "Sept", "Juli", "", None, "1.0"]
    want = [7, 7, 7, 7, 7, 7, 7, 12, None, None, None, None, None, None, None]
    assert _one(spark, p.parse_month, values) == want


def test_dates_from_parts(spark):
    rows = [(2024, 2, 29), (2023, 2, 29), (2024, 6, 31), (2024, 6, 30), (0, 1, 1), (2024, 13, 1),
            (2024, 1, 0), (None, 1, 1), (2024, None, 1)]
    df = spark.createDataFrame(rows, "y int, m int, d int")
    got = [r[0] for r in df.select(p.date_from_parts(F.col("y"), F.col("m"), F.col("d"))).collect()]
    assert got == [dt.date(2024, 2, 29), None, None, dt.date(2024, 6, 30), None, None, None, None, None]


def test_truncation_toward_zero(spark):
    got = _one(spark, lambda c: p.truncate_to_int(p.parse_number(c)), ["19.7", "19.0", "-0.5", "2019.0", "1e20"])
    assert got == [19, 19, 0, 2019, None]


@pytest.mark.parametrize("text,want", [
    ("2023-05-01 09:00:00", dt.datetime(2023, 5, 1, 9)),
    ("2023-05-01T09:00:00Z", dt.datetime(2023, 5, 1, 9)),
    ("2023-05-01T09:00:00+02:00", dt.datetime(2023, 5, 1, 9)),
    ("2023-05-01T23:30:00-09:30", dt.datetime(2023, 5, 1, 23, 30)),
    ("2023-05-01", dt.datetime(2023, 5, 1)),
    ("2023-05-01 09:00:00.123456", dt.datetime(2023, 5, 1, 9, 0, 0, 123456)),
    ("2023-05-01 09:00:00.5", dt.datetime(2023, 5, 1, 9, 0, 0, 500000)),
    (" 2023-05-01 09:00:00 ", dt.datetime(2023, 5, 1, 9)),
    ("not a date", None), ("TBD", None), ("", None), (None, None), ("yesterday", None),
    ("0000-00-00 00:00:00", None), ("2019-02-30 10:00:00", None), ("2019-02-28 24:00:00", None),
    ("2019-02-28 23:59:60", None), ("2019-02-28 10:00", None), ("2019-02-28  10:00:00", None),
    ("2023-05-01 09:00:00.1234567", None),
])
def test_timestamps(spark, text, want):
    assert _one(spark, p.parse_timestamp, [text]) == [want]


@pytest.mark.parametrize("text,want", [
    ("2019-05", dt.date(2019, 5, 1)), ("2019-05-01", dt.date(2019, 5, 1)), ("2019-05-17", dt.date(2019, 5, 1)),
    (" 2019-05 ", dt.date(2019, 5, 1)), ("2019-13", None), ("2019-00", None), ("2019-02-30", None),
    ("bad", None), ("n.d.", None), ("2019-5", None), ("", None),
])
def test_periods(spark, text, want):
    assert _one(spark, p.parse_period, [text]) == [want]
