"""The list columns of the movies table as rows, and what they can be grouped by."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.literals import entries_sql, entry_value_sql, readable_sql
from marquee.functions.sqltext import string

# Columns that hold Python literals, and the key of each entry's code.
LITERAL_COLUMNS = {
    "genres": "id", "production_companies": "id", "production_countries": "iso_3166_1", "spoken_languages": "iso_639_1",
    "belongs_to_collection": "id",
}
SINGLE = "belongs_to_collection"  # holds one entry, not a list
PEOPLE_COLUMNS = ["director", "producers", "writers", "starring", "composers", "cinematography", "editors"]


def _literal_texts(movies: DataFrame, columns: list[str]) -> DataFrame:
    """(kaggle_id, kind, text, readable) of every literal; NULL and empty lists are left out."""
    texts = ", ".join(f"named_struct('kind', {string(c)}, 'text', {c})" for c in columns)
    readable = f"CASE WHEN kind = {string(SINGLE)} THEN {readable_sql('text', single=True)} ELSE {readable_sql('text')} END"
    return (
        movies.selectExpr("kaggle_id", f"inline(array({texts}))")
        .where(F.col("text").isNotNull() & ~F.col("text").rlike(r"^\s*\[\s*\]\s*$"))
        .selectExpr("*", f"{readable} AS readable")
    )


def _literal_links(movies: DataFrame, columns: list[str]) -> DataFrame:
    entries = _literal_texts(movies, columns).where("readable").selectExpr("kaggle_id", "kind", f"posexplode({entries_sql('text')}) AS (position, entry)")
    code = " ".join(f"WHEN {string(c)} THEN {entry_value_sql('entry', LITERAL_COLUMNS[c])}" for c in columns)
    return entries.selectExpr("kaggle_id", "kind", "position", f"CASE kind {code} END AS code", f"{entry_value_sql('entry', 'name')} AS name")


def movie_links(movies: DataFrame) -> DataFrame:
    """One row per film and genre, company, country, language, collection or person: kaggle_id, kind, position, code, name.

    ``kind`` is the column that an entry comes from and ``position`` its 0-based place there. People have no code, and a null
    element gives no row but counts in position. Texts that can't be read give no rows; see ``unreadable_lists``.
    """
    people = ", ".join(f"named_struct('kind', {string(c)}, 'names', {c})" for c in PEOPLE_COLUMNS)
    persons = movies.selectExpr("kaggle_id", f"inline(array({people}))").selectExpr("kaggle_id", "kind", "posexplode(names) AS (position, name)")
    persons = persons.where("name IS NOT NULL").selectExpr("kaggle_id", "kind", "position", "CAST(NULL AS STRING) AS code", "name")
    return _literal_links(movies, list(LITERAL_COLUMNS)).unionByName(persons).distinct()


def unreadable_lists(movies: DataFrame) -> DataFrame:
    """Texts that ``movie_links`` can't read, with the film and the column: kaggle_id, kind, text."""
    return _literal_texts(movies, list(LITERAL_COLUMNS)).where("NOT readable").select("kaggle_id", "kind", "text").distinct()


def _genre_names_sql(text: str) -> str:
    """Distinct genre names in ``text``; NULL if it can't be read."""
    names = f"transform({entries_sql(text)}, e -> {entry_value_sql('e', 'name')})"
    return f"CASE WHEN {readable_sql(text)} THEN array_distinct(filter({names}, n -> n IS NOT NULL)) END"


def genre_year_report(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Films, revenue and ratings per genre and release year.

    A film counts in full under each of its genres, once per genre. Films without a readable genre, and films without a date,
    form groups of their own. Movies rows that share a ``kaggle_id`` within a group are one film, with the largest of their revenues.
    Ratings without a rater don't count. They are added up per film before they meet the films, so a much-rated film is one
    row by then.
    """
    films = movies.selectExpr("kaggle_id", f"explode_outer({_genre_names_sql('genres')}) AS genre", "year(release_date) AS release_year", "revenue")
    films = films.groupBy("genre", "release_year", "kaggle_id").agg(F.max("revenue").alias("revenue"))
    per_film = ratings.where("userId IS NOT NULL").groupBy(F.col("movieId").alias("kaggle_id")).agg(
        F.count(F.lit(1)).alias("ratings"), F.count("rating").alias("rated"), F.sum("rating").alias("stars")
    )
    return films.join(per_film, "kaggle_id", "left").groupBy("genre", "release_year").agg(
        F.count("kaggle_id").alias("films"),
        F.count("revenue").alias("with_revenue"),
        F.sum("revenue").alias("revenue"),
        F.coalesce(F.sum("ratings"), F.lit(0)).alias("ratings"),
        F.try_divide(F.sum("stars"), F.sum("rated")).alias("mean_rating"),
    )
