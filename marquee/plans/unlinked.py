"""Find the catalogue film of pages that have no usable film-database id, by title and year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import cells
from marquee.operators.records import filter_key_presence
from marquee.plans import config as cfg
from marquee.plans.wiki import value, with_imdb_id
from marquee.session import shared_dir

TITLE_KEY, YEAR_KEY = "title", "year"
OUTER_SPACE = r"(?U)^\s+|\s+$"


def _title_key(title: str):
    return F.lower(F.regexp_replace(title, OUTER_SPACE, ""))


def director_pages(records: DataFrame) -> DataFrame:
    """Film pages, with or without a link: (rec_pos, imdb_id, title, year); a title is text and a year a whole number, else null."""
    pages = with_imdb_id(filter_key_presence(records, "map_keys(record)", any_of=cfg.DIRECTOR_KEYS, all_of=[], none_of=[cfg.EPISODES_KEY]))
    title, year = value(TITLE_KEY), value(YEAR_KEY)
    number = f"CASE WHEN {cells.kind_sql(year, f'schema_of_variant({year})')} = '{cells.NUMBER}' THEN try_variant_get({year}, '$', 'double') END"
    return pages.selectExpr(
        "rec_pos", "imdb_id", f"{cells.string_sql(title, cells.type_name_sql(title))} AS title", f"{number} AS number"
    ).selectExpr("rec_pos", "imdb_id", "title", "CASE WHEN number = floor(number) THEN try_cast(number AS INT) END AS year")


def catalog_films(catalog: DataFrame) -> DataFrame:
    """Typed catalogue rows as (id, title, year, imdb_id), with ids of another form as null."""
    return catalog.select(
        "id", "title", F.year("release_date").alias("year"), F.when(F.col("imdb_id").rlike(rf"^{cfg.IMDB_ID_PATTERN}\z"), F.col("imdb_id")).alias("imdb_id")
    )


def match_unlinked_pages(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Pages of ``records`` matched with typed ``catalog`` rows by ``match_pages``."""
    shared_dir(records.sparkSession)
    return match_pages(director_pages(records).checkpoint(), catalog_films(catalog))


def match_pages(pages: DataFrame, films: DataFrame) -> DataFrame:
    """Pages that the film-database id leaves without a film, and the film with their title and year, if there is just one.

    ``pages`` and ``films`` are those of ``director_pages`` and ``catalog_films``. Films that another page has by id aren't candidates, nor is a film with an id for a page that has
    another id. Titles are compared in lower case without outer white space. Returns rec_pos, imdb_id, title, year, the
    number of candidates and the id of a single one.
    """
    unlinked = pages.join(films.select("imdb_id"), "imdb_id", "left_anti")
    open_films = films.join(pages.select("imdb_id"), "imdb_id", "left_anti").where("title IS NOT NULL AND year IS NOT NULL")

    # Films of one title and year become one row with its counts, id by id first, so a common title costs no more than its ids.
    ids = open_films.groupBy(_title_key("title").alias("key"), F.col("year").alias("film_year"), "id").agg(F.bool_or(F.col("imdb_id").isNull()).alias("no_id"))
    no_id = F.when(F.col("no_id"), F.col("id"))
    found = ids.groupBy("key", "film_year").agg(
        F.count("id").alias("all_films"), F.min("id").alias("one_film"), F.count(no_id).alias("free_films"), F.min(no_id).alias("free_film")
    ).checkpoint()  # a table of its own, so that Spark can split the pages of a common title
    linked = F.col("imdb_id").isNotNull()
    matched = unlinked.join(found, (_title_key("title") == F.col("key")) & (F.col("year") == F.col("film_year")), "left").select(
        "rec_pos", "imdb_id", "title", "year",
        F.coalesce(F.when(linked, F.col("free_films")).otherwise(F.col("all_films")), F.lit(0)).alias("candidates"),
        F.when(linked, F.col("free_film")).otherwise(F.col("one_film")).alias("film"),
    )
    return matched.select("rec_pos", "imdb_id", "title", "year", "candidates", F.when(F.col("candidates") == 1, F.col("film")).alias("kaggle_id"))
