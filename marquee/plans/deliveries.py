"""Keep the movies table up to date while pages and catalogue rows are delivered in parts.

Each delivery becomes a run of a store (see ``marquee.sinks.runs``) with its own cleaned pages and catalogue rows, the ids
of the films that it touches, and those films' new rows of the movies table. Rows of other films aren't read again or
rewritten. The movies table is, for each film, the rows of the last delivery that touched it. Now and then a delivery
is stored with all films, so a read never opens more than ``SNAPSHOT_EVERY`` runs.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.shape import dedup_keep_first, filter_not_null
from marquee.plans import catalog as cat
from marquee.plans import wiki
from marquee.plans.movies import build_movies
from marquee.sinks.runs import Published, open_run, published_notes, start_run

SNAPSHOT_EVERY = 20


def _content_key(*frames: DataFrame) -> str:
    """Tells deliveries apart by their rows, in whatever order they come."""
    parts = []
    for df in frames:
        row = F.xxhash64(F.to_json(F.struct("*")))
        found = df.agg(F.count(F.lit(1)), F.sum(row.cast("decimal(38,0)")), F.bit_xor(F.xxhash64(row))).first()
        parts.append("/".join(str(v) for v in found))
    return " ".join(parts)


def _stored(spark: SparkSession, store: str, notes: dict[int, dict]) -> list[Published]:
    """The last run that holds all films, and those after it."""
    whole = [number for number, note in notes.items() if note["all_films"]]
    return [open_run(spark, store, number) for number in notes if number >= whole[-1]]


def _all(runs: list[Published], name: str) -> DataFrame:
    return reduce(DataFrame.unionByName, [run.tables[name].withColumn("run", F.lit(run.number)) for run in runs])


def _latest(runs: list[Published]) -> DataFrame:
    if len(runs) == 1:
        return runs[0].tables["movies"]
    last = _all(runs, "films").groupBy("imdb_id").agg(F.max("run").alias("run"))
    return _all(runs, "movies").join(last, ["imdb_id", "run"], "left_semi").drop("run")


def take_delivery(pages: DataFrame, catalog: DataFrame, store: str, name: str | None = None) -> bool:
    """Bring the movies table in ``store`` up to date with raw pages (rec_pos, body) and catalogue rows.

    A film's page and catalogue rows may come in any order and in different deliveries. Returns False, changing nothing, if
    this delivery has been taken in before; it is known by ``name`` or, without one, by its rows. A catalogue row that can't
    be typed fails the delivery and leaves the table as it was, as does any other failure.
    """
    spark = pages.sparkSession
    notes = {number: json.loads(note) for number, note in published_notes(spark, store).items()}
    key = name or _content_key(pages, catalog)
    if any(note["delivery"] == key for note in notes.values()):
        return False
    before = _stored(spark, store, notes) if notes else []
    typed = filter_not_null(cat.clean_catalog(catalog), "imdb_id")

    run = start_run(spark, store, resume=False)
    read = lambda folder: spark.read.parquet(run.path(folder))
    folders = {
        "pages": run.step("pages", lambda: filter_not_null(wiki.clean_wiki(wiki.parse(pages)), "imdb_id")),
        "catalog": run.step("catalog", lambda: typed),
    }
    new_pages, new_catalog = read(folders["pages"]), read(folders["catalog"])
    folders["films"] = run.step("films", lambda: new_pages.select("imdb_id").union(new_catalog.select("imdb_id")).distinct())
    films = read(folders["films"])

    # All that is known of the films in this delivery.
    known = {"pages": new_pages, "catalog": new_catalog}
    if before:
        known = {name: df.unionByName(_all(before, name).drop("run").join(films, "imdb_id", "left_semi")) for name, df in known.items()}
    movies = build_movies(dedup_keep_first(known["pages"], ["imdb_id"], "rec_pos"), known["catalog"])
    all_films = len(before) >= SNAPSHOT_EVERY or not before
    if before and all_films:
        for name in ("pages", "catalog", "films"):
            rows = _all(before, name).drop("run").unionByName(read(folders[name]))
            if name == "pages":
                rows = dedup_keep_first(rows, ["imdb_id"], "rec_pos")
            folders[name] = run.step(f"all-{name}", lambda: rows.distinct() if name == "films" else rows)
        others = _latest(before).join(films, "imdb_id", "left_anti")
        folders["movies"] = run.step("movies", lambda: others.unionByName(movies))
    else:
        folders["movies"] = run.step("movies", lambda: movies)
    run.publish(folders, json.dumps({"delivery": key, "all_films": all_films}))
    return True


def stored_movies(spark: SparkSession, store: str) -> DataFrame:
    """The movies table after all deliveries taken in so far."""
    notes = {number: json.loads(note) for number, note in published_notes(spark, store).items()}
    if not notes:
        raise FileNotFoundError(f"no delivery has been taken into {store}")
    columns = open_run(spark, store, max(notes)).tables["movies"].columns
    return _latest(_stored(spark, store, notes)).select(*columns)
