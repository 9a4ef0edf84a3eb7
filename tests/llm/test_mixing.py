"""Source mixing against a plain-Python solution of the same problem."""

from __future__ import annotations

import math
import random
import re
from collections import defaultdict

import pytest

from marquee.llm import mixing

SCHEMA = "doc_id long, text string, source string, size string, rate string"


def plain_rates(sizes: list[int], target: float, most: int) -> dict[int, float]:
    """Rates of a source by halving the interval that holds its multiplier."""
    rate = lambda m, size: min(most, math.exp(min(m * size, 1)))
    low, high = -50.0, 50.0
    for _ in range(200):
        middle = (low + high) / 2
        low, high = (middle, high) if sum(s * rate(middle, s) for s in sizes) < target else (low, middle)
    return {s: rate(high, s) for s in sizes}


def plain_targets(sizes: dict, weights: dict, budget: float, most: int) -> dict:
    open_, targets = set(sizes), {}
    while True:
        left = budget * sum(sizes.values()) - sum(targets.values())
        share = {s: left * weights[s] / sum(weights[o] for o in open_) for s in open_}
        full = {s for s in open_ if share[s] >= most * sizes[s]}
        if not full:
            return targets | share
        targets |= {s: most * sizes[s] for s in full}
        open_ -= full
        if not open_:
            return targets


@pytest.fixture(scope="module")
def rows():
    """Made-up documents of four sources, one of them null: many lengths, blanks, nulls, ties and a repeated row."""
    rng = random.Random(4)
    out = [(i, " ".join("w" * rng.randint(1, 3) for _ in range(int(rng.paretovariate(1)) % 3000)), rng.choice(["a", "b", "c", None])) for i in range(600)]
    out += [(600, None, "a"), (601, "", None), (602, " \t\n", "b"), (603, "x " * 900, "c"), (None, "one two", "a"), (7, out[7][1], out[7][2])]
    return [(i, text, source, "extra", "column") for i, text, source in out]


def test_words_come_to_the_targets(spark, rows, monkeypatch):
    monkeypatch.setattr(mixing, "CELL_ROWS", 20)  # deal common sizes to several cells
    weights = {"a": 5.0, "b": 2.0, "c": 1.0, None: 1.0}
    given = spark.createDataFrame(list(weights.items()), "source string, weight double")
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = mixing.mix_sources(docs, given, budget=1.5, most=2).collect()

    size = lambda text: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    assert sorted((r.doc_id or -1, r.source or "", r.size) for r in got) == sorted((i or -1, s or "", size(t)) for i, t, s, *_ in rows)
    sizes, taken = defaultdict(list), defaultdict(int)
    for r in got:
        sizes[r.source].append(r.size)
        taken[r.source] += r.copies * r.size
        assert 0 <= r.copies <= 2 and (r.size or not r.copies)
    targets = plain_targets({s: sum(v) for s, v in sizes.items()}, weights, 1.5, 2)
    rates = {s: plain_rates([n for n in v if n], targets[s], 2) for s, v in sizes.items()}
    for r in got:
        assert r.source_size == sum(sizes[r.source]) and r.target == pytest.approx(targets[r.source])
        assert not r.size or r.rate == pytest.approx(rates[r.source][r.size], abs=1e-6)
    assert taken == pytest.approx(targets, abs=2)

    again = mixing.mix_sources(docs.repartition(3), given, budget=1.5, most=2).collect()
    assert sorted(got, key=str) == sorted(again, key=str)


def test_less_text_than_there_is_and_sources_without_weight(spark, rows):
    given = spark.createDataFrame([("a", 1.0), ("b", 3.0), ("elsewhere", 9.0)], "source string, weight double")
    got = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA), given, budget=0.1, most=3).collect()
    total = sum(r.size for r in got)
    for source, share in (("a", 0.25), ("b", 0.75), ("c", 0), (None, 0)):
        assert sum(r.copies * r.size for r in got if r.source == source) == pytest.approx(0.1 * total * share, abs=2)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    given = spark.createDataFrame([], "source string, weight double")
    assert mixing.mix_sources(docs, given).collect() == []
    only_blank = spark.createDataFrame([(1, " ", "a", "", ""), (2, None, None, "", "")], SCHEMA)
    assert [r.copies for r in mixing.mix_sources(only_blank, given).collect()] == [0, 0]
