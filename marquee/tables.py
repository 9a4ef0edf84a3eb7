"""Access to the three raw inputs of the film job stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

WIKI_RECORDS = "wiki_movies_raw"
CATALOG = "movie_metadata"
RATINGS = "user_ratings"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def wiki_records(spark: SparkSession, root: str) -> DataFrame:
    """Scraped film pages: ``rec_pos bigint`` (source order) and ``body`` (one JSON object)."""
    return read_table(spark, root, WIKI_RECORDS)


def catalog(spark: SparkSession, root: str) -> DataFrame:
    """The film catalogue export, every field as text."""
    return read_table(spark, root, CATALOG)


def ratings(spark: SparkSession, root: str) -> DataFrame:
    """User ratings: ``userId``, ``movieId``, ``rating``, ``timestamp`` (epoch seconds)."""
    return read_table(spark, root, RATINGS)
