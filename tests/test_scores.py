"""Fair film scores against a dense least-squares solution."""

from __future__ import annotations

import random

import numpy as np
import pytest

from marquee import tables
from marquee.plans import ratings


def check(found, rows, penalty: float = 5.0):
    values = np.array([r for _, _, r in rows])
    users, user = np.unique([u for u, _, _ in rows], return_inverse=True)
    films, film = np.unique([f for _, f, _ in rows], return_inverse=True)
    film_at = len(users) + film
    gram, target = penalty * np.eye(len(users) + len(films)), np.zeros(len(users) + len(films))
    for places in (user, film_at):
        np.add.at(target, places, values - values.mean())
        np.add.at(gram, (places, places), 1)
    np.add.at(gram, (user, film_at), 1)
    np.add.at(gram, (film_at, user), 1)
    scores = values.mean() + np.linalg.solve(gram, target)[len(users) :]
    means = np.bincount(film, values) / np.bincount(film)
    assert {r.movieId: r.score for r in found} == pytest.approx(dict(zip(films.tolist(), scores)), rel=1e-5)
    assert {r.movieId: r.mean_rating for r in found} == pytest.approx(dict(zip(films.tolist(), means)))
    assert {r.movieId: r.ratings for r in found} == dict(zip(films.tolist(), np.bincount(film).tolist()))


def test_scores_equal_the_dense_solution(spark):
    rng = random.Random(3)
    # Film 0 has a third of the ratings, user 0 rates everything, and some rows repeat.
    rows = [(rng.randrange(40), rng.choice([0, rng.randrange(30), rng.randrange(30)]), rng.randint(1, 10) / 2) for _ in range(600)]
    rows += [(0, film, 1.0) for film in range(30)] + rows[:20]
    df = spark.createDataFrame([*rows, (None, 1, 5.0)], "userId long, movieId long, rating double")
    check(ratings.film_fair_scores(df).collect(), rows)


def test_equal_ratings_and_no_ratings(spark):
    df = spark.createDataFrame([(u, f, 3.5) for u in range(4) for f in range(u + 1)], "userId long, movieId long, rating double")
    assert {r.score for r in ratings.film_fair_scores(df).collect()} == {3.5}
    assert ratings.film_fair_scores(df.where("false")).count() == 0


def test_whole_table(spark, small_root):
    df = tables.ratings(spark, small_root)
    rows = [(r.userId, r.movieId, r.rating) for r in df.where("userId IS NOT NULL").select("userId", "movieId", "rating").collect()]
    check(ratings.film_fair_scores(df).collect(), rows)
