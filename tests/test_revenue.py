"""Revenue estimates: their error on films held back, and which films get one."""

from __future__ import annotations

import os

import pytest

from marquee.plans import jobs
from marquee.plans.revenue import revenue_error, revenue_estimates
from tests.conftest import data_dir

SCHEMA = "kaggle_id long, revenue double, budget double, runtime double, vote_count long, popularity double, vote_average double"


def test_estimates_follow_the_budget_and_never_the_tested_revenue(spark):
    # Made-up films that earn three times their budget; every fifth id is tested, and its own revenue is far off.
    rows = [(i, 3.0 * 1.1**i if i % 5 else 7.0, 1.1**i, 90.0, 5, 1.0, None) for i in range(1, 101)]
    rows += [(101, 0.0, 1e4, 90.0, 5, 1.0, None), (101, None, 10.0, 90.0, 5, 1.0, None), (102, -5.0, None, None, None, None, None)]
    got = {r.kaggle_id: r for r in revenue_estimates(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == 102
    for i in range(1, 101):
        assert got[i].tested == (i % 5 == 0) == (got[i].estimated_revenue is not None)
    assert got[50].estimated_revenue == pytest.approx(3.0 * 1.1**50, rel=0.1) and got[101].estimated_revenue == pytest.approx(3e4, rel=0.15)
    assert got[101].revenue is None and got[102].revenue is None and got[102].estimated_revenue > 0


def test_nothing_to_learn_from(spark):
    df = spark.createDataFrame([(5, 9.0, 1.0, 90.0, 5, 1.0, 1.0), (6, None, 1.0, 90.0, 5, 1.0, 1.0)], SCHEMA)
    assert [r.estimated_revenue for r in revenue_estimates(df).collect()] == [None, None]
    assert revenue_estimates(df.where("false")).count() == 0


def test_error_is_below_that_of_the_mean(spark):
    found = revenue_error(jobs.revenue_estimates(spark, os.path.join(data_dir(), "sf0.1"))).first()
    assert found.tests >= 200 and found.error < 0.85 * found.error_of_mean
