"""The column-normalisation operators on hand-built tables."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from marquee.operators import normalize as N
from marquee.operators.records import RECORD_TYPE


def variant_table(spark, values):
    rows = [(i, json.dumps({"v": v})) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "i int, body string")
    return df.select("i", F.from_json("body", RECORD_TYPE)["v"].alias("v"))


def test_variant_cells_to_values(spark):
    df = variant_table(spark, ["$7 million", ["$7 million", "(US)"], 5, None, "1 hour 30 minutes", ["July 14, 1996"]])
    got = N.normalize_money(df, "v", "money").transform(lambda d: N.normalize_durations(d, "v", "minutes")).transform(
        lambda d: N.normalize_dates(d, "v", "day")
    ).transform(lambda d: N.flatten_list_cells(d, "v", "text")).orderBy("i").collect()
    assert [r["money"] for r in got] == [7e6, 7e6, None, None, None, None]
    assert [r["minutes"] for r in got] == [7.0, 7.0, 0.0, None, 90.0, 0.0]
    assert got[5]["day"] == dt.date(1996, 7, 14)
    assert [r["text"] for r in got] == ["$7 million", "$7 million (US)", None, None, "1 hour 30 minutes", "July 14, 1996"]


def test_identifier_and_forms(spark):
    df = spark.createDataFrame([("see tt0123456789 and tt7654321",), ("none",)], "t string")
    got = N.extract_identifier(df, "t", r"tt\d{7}", "id").collect()
    assert [r["id"] for r in got] == ["tt0123456", None]
    forms = N.extract_first_form(df, "t", [r"(tt)(\d{3})", r"(and)"], "m", groups={"prefix": 1, "digits": 2, "word": 3}).collect()
    assert (forms[0]["prefix"], forms[0]["digits"], forms[0]["word"]) == ("tt", "012", None)


def test_strict_and_lenient_casts(spark):
    df = spark.createDataFrame([("12", "1.5", "2000-01-31"), ("x", "y", None)], "a string, b string, d string")
    ok = N.cast_numeric_strict(df.limit(1), {"a": "bigint", "b": "double"}).transform(lambda d: N.cast_date(d, "d")).first()
    assert (ok["a"], ok["b"], ok["d"]) == (12, 1.5, dt.date(2000, 1, 31))
    with pytest.raises(Exception, match="cannot be cast"):
        N.cast_numeric_strict(df, {"a": "bigint"}).collect()
    lenient = N.cast_numeric_coerce(df, {"a": "bigint", "b": "double"}, default=0).orderBy("d").collect()
    assert [(r["a"], r["b"]) for r in lenient] == [(0, 0.0), (12, 1.5)]


def test_fills(spark):
    df = spark.createDataFrame([(0.0, 9.0), (5.0, 9.0), (None, 9.0), (0.0, None)], "runtime double, running_time double")
    assert [r[0] for r in N.fill_sentinel_from(df, "runtime", "running_time").collect()] == [9.0, 5.0, None, None]
    assert [tuple(r) for r in N.fill_nulls(df, ["runtime"]).collect()][2] == (0.0, 9.0)
