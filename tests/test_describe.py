"""Exact summaries of columns with mostly different values, against pandas."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from marquee import tables
from marquee.operators.profile import describe_columns
from marquee.plans import jobs


def check(rows, frame: pd.DataFrame) -> None:
    assert [r.column_name for r in rows] == list(frame.columns)
    for r in rows:
        values = frame[r.column_name].dropna().astype(float)
        assert (r["nulls"], r["count"]) == (len(frame) - len(values), len(values))
        if len(values):
            want = [values.mean(), values.std() if len(values) > 1 else None, values.min(), *values.quantile([0.25, 0.5, 0.75]), values.max()]
            assert list(r[3:]) == [w if w is None else pytest.approx(w, rel=1e-9) for w in want]
        else:
            assert set(r[3:]) == {None}


@pytest.mark.parametrize("rows", [0, 1, 2, 3000])
def test_columns_with_mostly_different_values(spark, rows):
    rng = np.random.default_rng(rows)
    frame = pd.DataFrame({"spread": rng.normal(size=rows) * 1e6, "zeros": np.where(rng.random(rows) < 0.7, 0.0, rng.random(rows)), "none": np.full(rows, np.nan)})
    frame.loc[rng.random(rows) < 0.1, "spread"] = np.nan
    df = spark.createDataFrame([tuple(None if math.isnan(v) else float(v) for v in r) for r in frame.itertuples(index=False)], "spread double, zeros double, none double")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)  # several sorted partitions
    try:
        check(describe_columns(df.repartition(3), list(frame.columns)).collect(), frame)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_number_columns_of_the_finished_tables(spark, small_root):
    rows = jobs.number_columns_describe(spark, small_root).collect()
    columns = ["runtime", "budget", "revenue", "popularity", "vote_average", "vote_count"]
    check(rows[:-1], pd.DataFrame([r.asDict() for r in jobs.movies_build(spark, small_root).select(columns).collect()], columns=columns, dtype=float))
    check(rows[-1:], pd.DataFrame({"timestamp": [r[0] for r in tables.ratings(spark, small_root).select("timestamp").collect()]}))
