"""Nearest neighbours against brute force on made-up vectors."""

from __future__ import annotations

import numpy as np

from marquee.llm.neighbours import chi_square_quantile, nearest

SCHEMA = "vec_id long, embedding array<float>, rank int"


def test_chi_square_quantile():
    # Published quantiles of the chi-square distribution.
    assert abs(chi_square_quantile(0.95, 8) - 15.507) < 1e-3
    assert abs(chi_square_quantile(0.99, 2) - 9.210) < 1e-3


def test_recall_and_order(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(20, 32))[rng.integers(0, 20, 3000)] * 2 + rng.normal(size=(3000, 32))).astype(np.float32)
    df = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], SCHEMA)
    got = nearest(df, df.where("vec_id % 100 = 0"), cell_rows=500, sample_rows=1000, query_block=10).toPandas()
    hits = 0
    for q, part in got.groupby("query_id"):
        distance = np.sqrt(((vectors.astype(float) - vectors[q].astype(float)) ** 2).sum(axis=1))
        distance[q] = np.inf
        part = part.sort_values("rank")
        assert list(part["rank"]) == list(range(1, 11))
        assert np.allclose(part.score, distance[part.vec_id], rtol=1e-12)
        hits += len(set(part.vec_id) & set(np.argsort(distance)[:10]))
    assert hits >= 0.9 * 300


def test_odd_vectors_and_ties(spark):
    one = [1.0, 0.0]
    rows = [(i, one, 0) for i in range(40)] + [(50, None, 0), (51, [0.0, 0.0], 0), (52, [float("nan"), 1.0], 0), (53, [None, 1.0], 0), (54, [1.0], 0), (None, one, 0), (3, one, 0)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = nearest(df, df.where("vec_id IN (3, 50, 51, 54)")).orderBy("rank").collect()
    assert [(r.query_id, r.vec_id, r.score) for r in got] == [(3, i, 0.0) for i in [0, 1, 2, 4, 5, 6, 7, 8, 9, 10]]
    few = spark.createDataFrame(rows[:3], SCHEMA)
    assert nearest(few, few.where("vec_id = 0")).count() == 2
    none = spark.createDataFrame([], SCHEMA)
    assert nearest(none, none).count() == 0
