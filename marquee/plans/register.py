"""A register of every film that the pages or the catalogue know, each once, with all its pages, ids and ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.graph import components
from marquee.plans.ratings import counted
from marquee.plans.unlinked import catalog_films, director_pages, match_pages
from marquee.session import shared_dir

# Kinds of nodes, so that a page, a catalogue film and a film-database id never share a name.
PAGE, FILM, LINK = ("concat('page ', {})", "concat('film ', {})", "concat('link ', {})")


def film_register(records: DataFrame, catalog: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row per film: rec_positions, kaggle_ids, imdb_ids, title, ratings and mean_rating.

    Pages and catalogue rows are one film if they share a film-database id or a catalogue id, or if the page was matched by title and year,
    also by way of others. The first catalogue title in alphabetical order is taken, else the first page title. Films are tied to their
    ids rather than to each other, so an id on very many pages adds one edge for each.
    """
    shared_dir(records.sparkSession)
    pages = director_pages(records).checkpoint()
    films = catalog_films(catalog).where("id IS NOT NULL").distinct().checkpoint()
    matched = match_pages(pages, films).where("kaggle_id IS NOT NULL")
    edges = [
        pages.where("imdb_id IS NOT NULL").selectExpr(f"{PAGE.format('rec_pos')} AS a", f"{LINK.format('imdb_id')} AS b"),
        films.where("imdb_id IS NOT NULL").selectExpr(f"{FILM.format('id')} AS a", f"{LINK.format('imdb_id')} AS b"),
        matched.selectExpr(f"{PAGE.format('rec_pos')} AS a", f"{FILM.format('kaggle_id')} AS b"),
    ]
    found = components(edges[0].unionByName(edges[1]).unionByName(edges[2]))

    rated = counted(ratings).groupBy("movieId").agg(F.count(F.lit(1)).alias("ratings"), F.sum("rating").alias("total"))
    by_id = films.groupBy("id").agg(F.collect_set("imdb_id").alias("imdb_ids"), F.min("title").alias("film_title"))
    entries = (
        by_id.join(rated, F.col("id") == F.col("movieId"), "left")
        .selectExpr(f"{FILM.format('id')} AS node", "id", "imdb_ids", "film_title", "ratings", "total")
        .unionByName(pages.selectExpr(f"{PAGE.format('rec_pos')} AS node", "rec_pos", "array_compact(array(imdb_id)) AS imdb_ids", "title"), allowMissingColumns=True)
    )
    ascending = lambda column: F.sort_array(F.collect_set(column))
    return (
        entries.join(found, "node", "left")
        .groupBy(F.coalesce("component", "node").alias("film"))
        .agg(
            ascending("rec_pos").alias("rec_positions"),
            ascending("id").alias("kaggle_ids"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("imdb_ids")))).alias("imdb_ids"),
            F.coalesce(F.min("film_title"), F.min("title")).alias("title"),
            F.coalesce(F.sum("ratings"), F.lit(0)).alias("ratings"),
            (F.sum("total") / F.sum("ratings")).alias("mean_rating"),
        )
        .drop("film")
    )
