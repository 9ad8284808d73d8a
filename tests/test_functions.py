"""Strict text parsers and whole-day arithmetic."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from riskfold.functions import (
    days_from_date,
    days_from_moment,
    dmy_date,
    dmy_moment,
    integer_text,
    months_before,
    number_text,
    yyyymmdd_date,
)


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v"))).first()[0]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("01/06/2024", date(2024, 6, 1)),
        ("1/7/2023", date(2023, 7, 1)),
        ("31/02/1988", None),
        ("001/02/2020", None),
        ("1/2/20201", None),
        ("2024-01-01", None),
        ("bad", None),
        ("", None),
        (None, None),
        (" 1/2/2020", None),
        ("29/02/2024", date(2024, 2, 29)),
    ],
)
def test_dmy_date(spark, text, expected):
    assert one(spark, dmy_date, text) == expected


@pytest.mark.parametrize(
    "text,expected",
    [
        ("29/06/2024 18:00:00", datetime(2024, 6, 29, 18)),
        ("1/7/2024 8:5:3", datetime(2024, 7, 1, 8, 5, 3)),
        ("01/06/2024", None),
        ("01/06/2024 24:00:00", None),
        ("31/04/2024 10:00:00", None),
        ("01/06/2024 10:60:00", None),
    ],
)
def test_dmy_moment(spark, text, expected):
    got = one(spark, dmy_moment, text)
    if expected is None:
        assert got is None
    else:
        assert got == int((expected - datetime(1970, 1, 1)).total_seconds())


def test_yyyymmdd(spark):
    assert one(spark, yyyymmdd_date, "20240102") == date(2024, 1, 2)
    assert one(spark, yyyymmdd_date, "20240230") is None
    assert one(spark, yyyymmdd_date, "202011") is None


@pytest.mark.parametrize("text,expected", [(" 12 ", 12), ("+3", 3), ("-2", -2), ("1.0", None), ("N/A", None), ("", None), (None, None)])
def test_integer_text(spark, text, expected):
    assert one(spark, integer_text, text) == expected


@pytest.mark.parametrize("text,expected", [("6.5", 6.5), (" 12 ", 12.0), ("1e3", 1000.0), (".5", 0.5), ("NaN", None), ("1,000", None), ("", None)])
def test_number_text(spark, text, expected):
    assert one(spark, number_text, text) == expected


def test_days_are_floored(spark):
    as_of = datetime(2024, 7, 1, 12)
    one_hour_later = int((datetime(2024, 7, 1, 13) - datetime(1970, 1, 1)).total_seconds())
    df = spark.createDataFrame([(one_hour_later, date(2024, 7, 1), date(2024, 7, 2))], "m bigint, d date, f date")
    row = df.select(days_from_moment(F.col("m"), as_of), days_from_date(F.col("d"), as_of), days_from_date(F.col("f"), as_of)).first()
    assert tuple(row) == (-1, 0, -1)


def test_months_before_clamps_to_month_end():
    assert months_before(datetime(2025, 1, 1, 12), 6) == datetime(2024, 7, 1, 12)
    assert months_before(datetime(2024, 8, 31, 9), 6) == datetime(2024, 2, 29, 9)
    assert months_before(datetime(2024, 3, 31), 1) == datetime(2024, 2, 29)
