"""The change log of streams, and the weekly film chart with late ratings and restarts."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict

from marquee.streaming.ratings import read_weekly_chart, run_weekly_chart
from marquee.streaming.updates import log_changes, read_latest


def test_latest_values_with_snapshots_and_a_replayed_batch(spark, scratch):
    rng, expected = random.Random(2), {}
    write = log_changes(scratch, ["k"], snapshot_every=3)
    for batch_id in range(8):
        changed = {rng.randrange(12): (batch_id * 100 + i, None if i == 0 else "x") for i in range(4)}
        expected |= changed
        for _ in range(1 + (batch_id in (2, 5, 6))):  # a batch that is replayed writes the same again
            write(spark.createDataFrame([(k, *v) for k, v in changed.items()], "k long, n long, t string"), batch_id)
        assert {r.k: (r.n, r.t) for r in read_latest(spark, scratch, ["k"]).collect()} == expected
    assert {d for d in os.listdir(os.path.join(scratch, "_snapshots")) if d.startswith("batch")} == {"batch_id=2", "batch_id=5"}


def brute_chart(rows):
    weeks = defaultdict(lambda: defaultdict(list))
    for user, film, rating, seconds in rows:
        if user is not None:
            day = dt.date(1970, 1, 1) + dt.timedelta(days=seconds // 86_400)
            weeks[day - dt.timedelta(days=day.weekday())][film].append(rating)
    return {
        (week, place, film, len(given), sum(given) / len(given))
        for week, films in weeks.items()
        for place, (film, given) in enumerate(sorted(films.items(), key=lambda f: (-len(f[1]), f[0]))[:10], 1)
    }


def test_late_ratings_correct_the_chart_of_their_week(spark, scratch):
    rng = random.Random(4)
    monday = 1_000_080_000 - 1_000_080_000 % 604_800 + 4 * 86_400
    source, target, checkpoint = (os.path.join(scratch, name) for name in ("in", "weeks", "checkpoint"))
    rows = []
    for delivery in range(3):  # each delivery reaches back to the same weeks, their bounds included
        new = [(rng.choice([None, 1, 2, 3]), rng.randrange(15), rng.randint(1, 10) / 2, monday + rng.choice([-604_800, 0, 604_800]) + rng.choice([-1, 0, 604_799])) for _ in range(200)]
        rows += new
        spark.createDataFrame(new, "userId long, movieId long, rating double, timestamp long").repartition(5).write.mode("append").parquet(source)
        run_weekly_chart(spark, source, target, checkpoint, max_files_per_trigger=1)
        assert {tuple(r) for r in read_weekly_chart(spark, target).collect()} == brute_chart(rows)
