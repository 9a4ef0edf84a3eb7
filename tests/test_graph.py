"""Connected components, and joins in which a few keys hold most rows."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from marquee.operators import combine
from marquee.operators.graph import components


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 130)] + [(5, i) for i in range(50, 80)] + [(7, 7)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 131)} | {i: 5 for i in [5, *range(50, 80)]}


def test_components_of_texts(spark):
    edges = spark.createDataFrame([("c", "b"), ("b", "a"), ("y", "x")], "a string, b string")
    assert dict(components(edges).collect()) == {"a": "a", "b": "a", "c": "a", "x": "x", "y": "x"}


@pytest.mark.parametrize("hot_keys", [1, 4, 10_000])
def test_totals_joined_whatever_is_hot(spark, monkeypatch, hot_keys):
    monkeypatch.setattr(combine, "HOT_KEYS", hot_keys)
    rng = random.Random(1)
    rows = [(rng.choice([0, rng.randrange(20)]), i) for i in range(300)]
    held = Counter(k for k, _ in rows)
    df, totals = spark.createDataFrame(rows, "k long, i long"), spark.createDataFrame(list(held.items()), "k long, n long")
    assert sorted(map(tuple, combine.join_totals(df, totals, ["k"], "n").collect())) == sorted((k, i, held[k]) for k, i in rows)
    assert combine.join_totals(df.where("false"), totals.where("false"), ["k"], "n").count() == 0
