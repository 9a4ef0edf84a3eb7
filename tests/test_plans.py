"""Physical plans: no Python evaluation, no whole-table windows, filters and columns pushed to the scan."""

from __future__ import annotations

import inspect
import re

import pytest

from marquee.plans import jobs, ratings

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
SIDE_EFFECT_FREE = [
    name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if not name.startswith("_") and fn.__module__ == jobs.__name__
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", SIDE_EFFECT_FREE)
def test_no_python_and_no_unpartitioned_window(spark, small_root, name):
    plan = plan_text(getattr(jobs, name)(spark, small_root))
    assert not any(node in plan for node in PYTHON_NODES), name
    for line in plan.splitlines():
        if re.search(r"\bWindow \[", line):
            assert re.search(r"\], \[[^\]]+\], \[", line), f"{name}: window without partitioning: {line[:200]}"


def test_catalogue_flag_filter_reaches_the_scan(spark, small_root):
    plan = plan_text(jobs.catalog_clean(spark, small_root))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(adult,False\)", plan)


def test_rating_counts_prune_columns_and_aggregate_before_shuffle(spark, small_root):
    df = jobs.rating_counts_long(spark, small_root)
    df.collect()
    plan = plan_text(df)
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "timestamp" not in scan.split("ReadSchema:")[1]
    assert "partial_count" in plan


def test_film_filter_reads_keys_at_the_scan(spark, small_root):
    plan = plan_text(jobs.wiki_film_filter(spark, small_root))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "DataFilters" in scan and "from_json" not in scan


def test_ratings_without_a_film_id_are_orphans(spark):
    rated = spark.createDataFrame([(1, 10), (2, 20), (1, None), (2, None), (2, None)], "userId long, movieId long")
    films = spark.createDataFrame([("10",), (None,)], "id string")
    assert sorted(map(tuple, ratings.orphan_ratings(rated, films).collect()), key=str) == [(20, 1, 1), (None, 3, 2)]
