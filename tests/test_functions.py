"""Money, date and duration rules on hand-built texts, odd ones included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marquee.functions.casts import coerce_double, coerce_long, flag_to_boolean, iso_date_or_null
from marquee.functions.dates import normalize_dates, parse_date
from marquee.functions.durations import normalize_durations, parse_minutes
from marquee.functions.money import normalize_money, parse_money

# Free-text values below are made up for the tests, odd forms included.
MONEY = [
    ("$12.5 million", 12_500_000.0),
    ("$1.5 Billion", 1_500_000_000.0),
    ("$3 millon", 3_000_000.0),
    ("$12,345,678", 12_345_678.0),
    ("$1,234.56", 1234.0),
    ("$7 million (US)", 7_000_000.0),
    ("$1.2–1.5 million", 1_500_000.0),
    ("$10–$12 million", 12_000_000.0),
    ("$5 million (re-release)", 5_000_000.0),
    ("$10 million (1990-91)", None),
    ("$1.234", 1.234),
    ("$1.234.567", None),
    ("$1,234 million", None),
    ("A$4 million", 4_000_000.0),
    ("$500", None),
    ("£3 million", None),
    ("N/A", None),
    (None, None),
    ("US$463.0 million", 463_000_000.0),
    ("about $ 2 billion worldwide", 2_000_000_000.0),
    ("$4[2] million", None),
    ("line one $1–\n$9 million", 9_000_000.0),
]


@pytest.mark.parametrize("staged", [False, True])
def test_money(spark, staged):
    df = spark.createDataFrame(MONEY, "t string, expected double")
    got = normalize_money(df, "t", "v") if staged else df.withColumn("v", parse_money("t"))
    for r in got.collect():
        assert r["v"] == r["expected"], r["t"]


def test_money_citations_only_where_asked(spark):
    df = spark.createDataFrame([("$4[2] million",), ("$3[1][12] million",)], "t string")
    rows = df.select(parse_money("t").alias("plain"), parse_money("t", citations=True).alias("cited")).collect()
    assert [(r.plain, r.cited) for r in rows] == [(None, 4_000_000.0), (None, 3_000_000.0)]


DATES = [
    ("July 14, 1996", dt.date(1996, 7, 14)),
    ("1996-07-14", dt.date(1996, 7, 14)),
    ("1996/07/14", dt.date(1996, 7, 14)),
    ("July 1996", dt.date(1996, 7, 1)),
    ("14 July 1996", dt.date(1996, 7, 1)),
    ("1996", dt.date(1996, 1, 1)),
    ("July 4, 1996", dt.date(1996, 1, 1)),
    ("1996-07-04", dt.date(1996, 1, 1)),
    ("july 14, 1996", dt.date(1996, 1, 1)),
    ("1995 July 14, 1996", dt.date(1995, 1, 1)),
    ("February 30, 1996", None),
    ("1996-13-20", None),
    ("TBA", None),
    (None, None),
    ("July 14, 1996 (premiere)", dt.date(1996, 7, 14)),
    ("released 1996|07|21", dt.date(1996, 7, 21)),
]


@pytest.mark.parametrize("staged", [False, True])
def test_dates(spark, staged):
    df = spark.createDataFrame(DATES, "t string, expected date")
    got = normalize_dates(df, "t", "v") if staged else df.withColumn("v", parse_date("t"))
    for r in got.collect():
        assert r["v"] == r["expected"], r["t"]


DURATIONS = [
    ("102 minutes", 102.0),
    ("1 hour 30 minutes", 90.0),
    ("1h 45m", 105.0),
    ("2 hours", 120.0),
    ("1 hour, 30 minutes", 60.0),
    ("1.5 hours", 300.0),
    ("90–95 minutes", 95.0),
    ("90 minutes 100 minutes", 90.0),
    ("90 Minutes", 0.0),
    ("unknown", 0.0),
    ("", 0.0),
    (None, None),
    ("0 m", 0.0),
    ("95 min", 95.0),
]


@pytest.mark.parametrize("staged", [False, True])
def test_durations(spark, staged):
    df = spark.createDataFrame(DURATIONS, "t string, expected double")
    got = normalize_durations(df, "t", "v") if staged else df.withColumn("v", parse_minutes("t"))
    for r in got.collect():
        assert r["v"] == r["expected"], r["t"]


def test_casts(spark):
    rows = [("True", "12.0", "2020-02-29"), ("False", "nan", "2019-02-29"), (None, " 3", "2020-1-01"), ("true", "1e3", None)]
    df = spark.createDataFrame(rows, "flag string, num string, day string")
    got = df.select(
        flag_to_boolean(F.col("flag")).alias("b"),
        coerce_double(F.col("num")).alias("d"),
        coerce_long(F.col("num")).alias("l"),
        iso_date_or_null(F.col("day")).alias("day"),
    ).collect()
    assert [tuple(r) for r in got] == [
        (True, 12.0, 12, dt.date(2020, 2, 29)),
        (False, None, None, None),
        (False, None, None, None),
        (False, 1000.0, 1000, None),
    ]


@pytest.mark.parametrize("text, expected", [("1996-0\u0667-14", dt.date(1996, 1, 1)), ("0000", None), ("July 0000", None), ("0000-07-14", None)])
def test_dates_need_ascii_digits_and_a_real_year(spark, text, expected):
    assert spark.createDataFrame([(text,)], "t string").select(parse_date("t")).first()[0] == expected
