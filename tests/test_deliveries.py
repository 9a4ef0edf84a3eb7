"""The movies table after any split and order of deliveries equals the one built at once."""

from __future__ import annotations

import os
import random

import pytest

from marquee import tables
from marquee.plans import deliveries, jobs
from marquee.plans.catalog import UnreadableCatalogError
from tests.helpers import rows_of


def parts(spark, root, n, seed):
    rng = random.Random(seed)
    pages, catalog = tables.wiki_records(spark, root), tables.catalog(spark, root)
    given = [df.randomSplit([rng.random() + 0.05 for _ in range(n)], seed) for df in (pages, catalog)]
    rng.shuffle(given[0])
    return list(zip(*given))


@pytest.mark.parametrize("data", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("snapshot_every", [1, 20])
def test_any_split_gives_the_whole_table(spark, scratch, monkeypatch, data, snapshot_every):
    monkeypatch.setattr(deliveries, "SNAPSHOT_EVERY", snapshot_every)
    root, store = os.path.join(os.environ["TEST_DATA_DIR"], data), os.path.join(scratch, "store")
    given = parts(spark, root, 3, snapshot_every)
    for pages, catalog in given:
        assert deliveries.take_delivery(pages, catalog, store)
    want = jobs.movies_build(spark, root)
    got = deliveries.stored_movies(spark, store)
    assert got.columns == want.columns and rows_of(got) == rows_of(want)
    assert not deliveries.take_delivery(*given[1], store)
    assert rows_of(deliveries.stored_movies(spark, store)) == rows_of(want)


def test_unreadable_rows_and_untouched_films(spark, scratch, small_root):
    store = os.path.join(scratch, "store")
    (pages, catalog), (more_pages, more_catalog) = parts(spark, small_root, 2, 7)
    with pytest.raises(FileNotFoundError):
        deliveries.stored_movies(spark, store)
    assert deliveries.take_delivery(pages, catalog, store, name="monday")
    first = rows_of(deliveries.stored_movies(spark, store))
    with pytest.raises(UnreadableCatalogError):  # a made-up budget
        deliveries.take_delivery(more_pages, more_catalog.selectExpr(*["'lots' AS budget" if c == "budget" else c for c in catalog.columns]), store)
    assert rows_of(deliveries.stored_movies(spark, store)) == first
    assert not deliveries.take_delivery(more_pages, more_catalog, store, name="monday")

    assert deliveries.take_delivery(more_pages, more_catalog, store, name="tuesday")
    touched = {r[0] for r in deliveries.open_run(spark, store, max(deliveries.published_notes(spark, store))).tables["films"].collect()}
    kept = {row: n for row, n in first.items() if row[0] not in touched}
    both = rows_of(deliveries.stored_movies(spark, store))
    assert kept.items() <= both.items()
    # Empty deliveries are fine too.
    assert deliveries.take_delivery(pages.limit(0), catalog.limit(0), store)
    assert rows_of(deliveries.stored_movies(spark, store)) == both
