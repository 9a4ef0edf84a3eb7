"""The whole film job: three raw sources in; ``movies``, ``ratings`` and ``movies_with_ratings`` out.

Two forms, as the job has always been run:

- ``replace`` (scheduled): ``movies`` is replaced, ratings are bulk-loaded replacing
  the old table, ``movies_with_ratings`` is replaced. A rerun leaves the same contents.
- ``notebook`` (interactive): ``movies`` is created and the run fails, changing
  nothing, if it exists; ratings are appended, so each run adds them once more.

``movies`` is written first and read back for the rating join, so the cleaning and
matching lineage is cut at a written table instead of being recomputed. The same goes for replaced ratings.

``run_published_job`` runs the job as numbered runs instead: a run that stops is resumed where it was, half-way through the
ratings too, and its three tables appear together once all are complete.
"""

from __future__ import annotations

import argparse
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType, DoubleType, LongType, StringType, StructField, StructType

from marquee.operators.ordinal import add_row_ordinal
from marquee.plans import catalog as cat
from marquee.plans import movies as mov
from marquee.plans import ratings as rat
from marquee.plans import wiki
from marquee.plans.config import LOAD_BATCH_ROWS, MOVIES_COLUMNS
from marquee.sinks.runs import start_run
from marquee.sinks.tables import Target, load_batched, point_table, read_target, write_table_create, write_table_replace
from marquee.sources.csv import CATALOG_SCHEMA, RATINGS_SCHEMA, read_csv_table
from marquee.sources.records import read_json_records
from marquee.streaming.ratings import load_ratings_stream

REPLACE = "replace"
NOTEBOOK = "notebook"

_ARRAY = ArrayType(StringType())
_MOVIE_TYPES = {
    "kaggle_id": LongType(), "runtime": DoubleType(), "budget": DoubleType(), "revenue": DoubleType(),
    "release_date": DateType(), "popularity": DoubleType(), "vote_average": DoubleType(), "vote_count": LongType(),
    "country": _ARRAY, "distributor": _ARRAY, "producers": _ARRAY, "director": _ARRAY, "starring": _ARRAY,
    "cinematography": _ARRAY, "editors": _ARRAY, "writers": _ARRAY, "composers": _ARRAY, "based_on": _ARRAY,
}
# The 31-column movies table.
MOVIES_SCHEMA = StructType([StructField(name, _MOVIE_TYPES.get(name, StringType())) for name, _ in MOVIES_COLUMNS])


@dataclass(frozen=True)
class FilmTables:
    """Names of the catalog tables to write."""

    movies: str
    ratings: str
    movies_with_ratings: str


@dataclass(frozen=True)
class FilmTargets:
    movies: Target
    ratings: Target
    movies_with_ratings: Target

    @staticmethod
    def under(folder: str) -> "FilmTargets":
        """Parquet folders ``movies``, ``ratings`` and ``movies_with_ratings`` under one folder."""
        base = folder.rstrip("/")
        return FilmTargets(Target.folder(f"{base}/movies"), Target.folder(f"{base}/ratings"), Target.folder(f"{base}/movies_with_ratings"))


    @staticmethod
    def named(tables: FilmTables) -> "FilmTargets":
        return FilmTargets(Target.named(tables.movies), Target.named(tables.ratings), Target.named(tables.movies_with_ratings))


@dataclass(frozen=True)
class FilmJobResult:
    movies: DataFrame
    load_audit: DataFrame


def run_film_job(
    records: DataFrame,
    catalog: DataFrame,
    ratings: DataFrame,
    targets: FilmTargets,
    mode: str = REPLACE,
    batch_rows: int = LOAD_BATCH_ROWS,
) -> FilmJobResult:
    """Run the film job on parsed records ``(rec_pos, record)``, catalogue text and ratings.

    Returns the movies table as written and the per-batch ratings load audit.
    """
    if mode not in (REPLACE, NOTEBOOK):
        raise ValueError(f"mode must be {REPLACE!r} or {NOTEBOOK!r}")
    spark = records.sparkSession
    movies = mov.build_movies(wiki.clean_wiki(records), cat.clean_catalog(catalog))
    if mode == REPLACE:
        write_table_replace(movies, targets.movies)
    else:
        write_table_create(movies, targets.movies)
    audit = load_batched(ratings, targets.ratings, batch_rows, replace=(mode == REPLACE))
    written = read_target(spark, targets.movies, MOVIES_SCHEMA)
    counted = read_target(spark, targets.ratings) if mode == REPLACE else ratings
    write_table_replace(rat.movies_with_ratings(written, counted), targets.movies_with_ratings)
    return FilmJobResult(written, audit)


def run_published_job(
    records: DataFrame,
    catalog: DataFrame,
    rating_files: str,
    store: str,
    tables: FilmTables | None = None,
    resume: bool = True,
    file_format: str = "parquet",
    batch_rows: int = LOAD_BATCH_ROWS,
    files_per_commit: int | None = None,
) -> DataFrame:
    """Run the film job as the next run of ``store`` and publish its three tables together.

    If the last run stopped, it is resumed: finished tables are kept, and the ratings load goes on after the last committed
    batch. ``resume=False`` leaves that run alone and starts another. Ratings are read as a stream of the files in
    ``rating_files``; ``files_per_commit`` of them are loaded between two commits (all, if not given). ``tables`` names catalog
    tables that shall hold the published rows; read all three with ``open_published`` where they must stem from one run.

    Returns the rows loaded in each batch, a batch being a file of at most ``batch_rows`` rows.
    """
    spark = records.sparkSession
    run = start_run(spark, store, resume)
    movies = run.step("movies", lambda: mov.build_movies(wiki.clean_wiki(records), cat.clean_catalog(catalog)))
    load_ratings_stream(
        spark, rating_files, run.path("ratings"), run.path("ratings-progress"), fmt=file_format, max_files_per_trigger=files_per_commit, batch_rows=batch_rows
    )
    ratings = spark.read.parquet(run.path("ratings"))
    both = run.step("movies_with_ratings", lambda: rat.movies_with_ratings(spark.read.parquet(run.path(movies)), ratings))
    folders = {"movies": movies, "ratings": "ratings", "movies_with_ratings": both}
    if tables:
        for name, folder in folders.items():
            point_table(spark, getattr(tables, name), run.path(folder))
    run.publish(folders)
    return ratings.groupBy(F.col("_metadata.file_name").alias("batch")).agg(F.count(F.lit(1)).alias("rows"))


def read_sources(spark: SparkSession, wiki_json: str, catalog_csv: str, ratings_csv: str, wiki_lines: bool = False):
    """Read the raw files with declared schemas: records, catalogue text and ratings."""
    raw = read_json_records(spark, wiki_json, lines=wiki_lines)
    records = add_row_ordinal(raw, [F.col("_file"), F.col("_ord")], "rec_pos").select("rec_pos", "record")
    catalog = read_csv_table(spark, catalog_csv, CATALOG_SCHEMA, multiline=True)
    ratings = read_csv_table(spark, ratings_csv, RATINGS_SCHEMA)
    return records, catalog, ratings


def run_etl(
    spark: SparkSession,
    wiki_json: str,
    catalog_csv: str,
    ratings_csv: str,
    targets: FilmTargets,
    mode: str = REPLACE,
    batch_rows: int = LOAD_BATCH_ROWS,
    wiki_lines: bool = False,
) -> FilmJobResult:
    """Files in (a JSON array or JSON Lines of records, the catalogue CSV, the ratings CSV), tables out."""
    records, catalog, ratings = read_sources(spark, wiki_json, catalog_csv, ratings_csv, wiki_lines)
    return run_film_job(records, catalog, ratings, targets, mode, batch_rows)


def main(argv: list[str] | None = None) -> None:
    from marquee.session import build_session

    parser = argparse.ArgumentParser(description="Clean film records and catalogue, build movies, load ratings.")
    parser.add_argument("--wiki", required=True, help="JSON array (or JSON Lines with --wiki-lines) of scraped records")
    parser.add_argument("--catalog", required=True, help="catalogue CSV export")
    parser.add_argument("--ratings", required=True, help="ratings CSV")
    parser.add_argument("--out", help="folder for the movies, ratings and movies_with_ratings tables")
    parser.add_argument("--runs", metavar="FOLDER", help="publish all three together in FOLDER; a run that stopped is resumed")
    parser.add_argument("--tables", nargs=3, metavar=("MOVIES", "RATINGS", "MOVIES_WITH_RATINGS"), help="names of catalog tables to write")
    parser.add_argument("--mode", choices=[REPLACE, NOTEBOOK], default=REPLACE)
    parser.add_argument("--wiki-lines", action="store_true")
    parser.add_argument("--batch-rows", type=int, default=LOAD_BATCH_ROWS)
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE", help="extra Spark setting")
    args = parser.parse_args(argv)
    if bool(args.out) == bool(args.runs or args.tables):
        parser.error("name --out, or --runs, --tables or both")
    if args.runs and args.mode != REPLACE:
        parser.error(f"--runs replaces the tables; it can't be used with --mode {args.mode}")
    spark = build_session(conf=dict(item.split("=", 1) for item in args.conf))
    tables = FilmTables(*args.tables) if args.tables else None
    if args.runs:
        records, catalog, _ = read_sources(spark, args.wiki, args.catalog, args.ratings, args.wiki_lines)
        loaded = run_published_job(records, catalog, args.ratings, args.runs, tables, file_format="csv", batch_rows=args.batch_rows)
        for row in loaded.orderBy("batch").toLocalIterator():
            print(f"loaded {row['rows']} rows into {row['batch']}")
        return
    targets = FilmTargets.named(tables) if tables else FilmTargets.under(args.out)
    result = run_etl(spark, args.wiki, args.catalog, args.ratings, targets, args.mode, args.batch_rows, args.wiki_lines)
    for row in result.load_audit.orderBy("batch").toLocalIterator():
        print(f"loaded rows {row['first_row']} to {row['end_row']} (total {row['total']})")


if __name__ == "__main__":
    main()
