"""Ratings: counts per film and value, the pivot, distribution summaries and id checks.

Ratings are the largest input and one film can hold a large share of them, so every
count here is a grouped aggregate with map-side partial aggregation: a hot film is
reduced to one row per task before the shuffle. Counts are aggregated before they
are joined to the films.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.casts import epoch_to_timestamp
from marquee.operators.combine import left_join_counts, pivot_counts, rating_column_name
from marquee.operators.effects import column_effects
from marquee.operators.ordinal import add_row_ordinal, load_audit
from marquee.operators.profile import column_profile, describe_numeric, histogram
from marquee.plans.config import LOAD_BATCH_ROWS


def counted(ratings: DataFrame) -> DataFrame:
    """Rating rows that count: those with a rater. Repeats all count."""
    return ratings.where(F.col("userId").isNotNull())


def rating_counts_long(ratings: DataFrame) -> DataFrame:
    return counted(ratings).groupBy("movieId", "rating").agg(F.count(F.lit(1)).alias("ratings"))


def rating_counts_pivot(ratings: DataFrame, values: list[float] | None = None) -> DataFrame:
    """One row per rated film, one ``rating_<v>`` count column per rating value, ascending."""
    return pivot_counts(ratings, "movieId", "rating", "userId", values=values, name=rating_column_name)


def movies_with_ratings(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every film of the movies table with its rating counts per value; unrated films get zeros."""
    return left_join_counts(movies, rating_counts_pivot(ratings), "kaggle_id", "movieId")


def unrated_films(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    rated = counted(ratings).select(F.col("movieId").alias("kaggle_id")).distinct()
    return movies.join(rated, "kaggle_id", "left_anti").select("imdb_id", "kaggle_id", "title")


def orphan_ratings(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rated film ids with no catalogue row whose id text equals the id in decimal digits."""
    ids = catalog.where(F.col("id").isNotNull()).select(F.col("id").alias("id_text")).distinct()
    # Users are counted only for the few films that turn out to have no row.
    rated = ratings.select("movieId").distinct()
    orphans = rated.join(ids, F.col("movieId").cast("string") == F.col("id_text"), "left_anti")
    # Ratings without a film id have no row either.
    orphan_rows = ratings.join(orphans.withColumnRenamed("movieId", "orphan_id"), F.col("movieId").eqNullSafe(F.col("orphan_id")))
    return orphan_rows.groupBy("movieId").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("userId").alias("users"))


def film_fair_scores(ratings: DataFrame, penalty: float = 5.0) -> DataFrame:
    """Each film's mean rating, and its score: the mean of all ratings plus what the film adds once its raters' strictness is taken out.

    The fewer ratings a film has, the nearer its score stays to the mean of all.
    """
    given = counted(ratings)
    mean = given.agg(F.avg("rating")).first()[0] or 0.0
    effects = column_effects(given.select(F.col("userId").alias("row"), F.col("movieId").alias("col"), (F.col("rating") - mean).alias("value")), penalty)
    films = given.groupBy("movieId").agg(F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("mean_rating"))
    scores = effects.select(F.col("col").alias("movieId"), (F.col("effect") + mean).alias("score"))
    return films.join(scores, "movieId").select("movieId", "ratings", "mean_rating", "score")


HALF_STARS_SINCE = "2003-02-18"


def rating_time_profile(ratings: DataFrame, since: str = HALF_STARS_SINCE) -> DataFrame:
    """Ratings per calendar year (UTC) and value, and how many half stars are dated before they were introduced."""
    seconds = F.unix_date(F.lit(since).cast("date")).cast("long") * 86_400
    early = (F.col("rating") != F.floor("rating")) & (F.col("timestamp") < seconds)
    day = F.date_from_unix_date(F.floor(F.col("timestamp") / 86_400).cast("int"))
    return ratings.groupBy(F.year(day).alias("year"), "rating").agg(F.count(F.lit(1)).alias("ratings"), F.count_if(early).alias("too_early"))


def repeated_ratings(ratings: DataFrame) -> DataFrame:
    """Rating rows that were delivered more than once, with the number of copies."""
    return ratings.groupBy("userId", "movieId", "rating", "timestamp").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")


def ratings_profile(ratings: DataFrame) -> DataFrame:
    return column_profile(ratings.select("userId", "movieId", "rating", "timestamp"))


def rating_describe(ratings: DataFrame, approx: bool = False) -> DataFrame:
    return describe_numeric(ratings, "rating", approx=approx)


def rating_histogram(spark: SparkSession, ratings: DataFrame, bins: int = 10) -> DataFrame:
    return histogram(spark, ratings, "rating", bins)


def film_rating_summary(ratings: DataFrame) -> DataFrame:
    """Per film: ratings, mean, min, max and exact median (the mean of the two middle values when even).

    The median comes from Spark's exact ``percentile``, which keeps one counter per
    distinct value and merges partial results, so a film with a huge share of the
    ratings costs no more than its number of distinct rating values.
    """
    r = F.col("rating").cast("double")
    return counted(ratings).groupBy("movieId").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.avg(r).alias("mean_rating"),
        F.min(r).alias("min_rating"),
        F.max(r).alias("max_rating"),
        F.percentile(r, F.lit(0.5)).alias("median_rating"),
    )


def with_timestamps(ratings: DataFrame) -> DataFrame:
    return ratings.select("userId", "movieId", "rating", epoch_to_timestamp(F.col("timestamp")).alias("rated_at"))


def ratings_row_ordinal(ratings: DataFrame) -> DataFrame:
    """Dense 0-based index in (userId nulls first, movieId, timestamp, rating) order."""
    order = [F.col("userId").asc_nulls_first(), F.col("movieId").asc(), F.col("timestamp").asc(), F.col("rating").asc()]
    return add_row_ordinal(ratings.select("userId", "movieId", "rating", "timestamp"), order, "row_index")


def ratings_load_audit(ratings: DataFrame, batch_rows: int = LOAD_BATCH_ROWS) -> DataFrame:
    return load_audit(ratings, batch_rows)


# DuckDB statements of the rating queries, used to test them ------------------------------

RATING_COUNTS_LONG_SQL = """
    SELECT movieId, rating, count(*)::BIGINT AS ratings FROM user_ratings
    WHERE userId IS NOT NULL GROUP BY movieId, rating"""

# Assumes the ten half-star values all occur, as the pivot then has one column for each.
RATING_COUNTS_PIVOT_SQL = (
    "SELECT movieId, "
    + ", ".join(
        f"count(*) FILTER (WHERE rating = {v / 2})::BIGINT AS rating_{v // 2}_{5 * (v % 2)}" for v in range(1, 11)
    )
    + " FROM user_ratings WHERE userId IS NOT NULL GROUP BY movieId"
)

ORPHAN_RATINGS_SQL = """
    SELECT movieId, count(*)::BIGINT AS rows, count(DISTINCT userId)::BIGINT AS users
    FROM user_ratings r
    WHERE NOT EXISTS (SELECT 1 FROM movie_metadata m WHERE m.id = CAST(r.movieId AS VARCHAR))
    GROUP BY movieId"""

RATINGS_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT {i + 1} AS position, '{c}' AS column_name, '{t}' AS data_type, "
    f"count(\"{c}\")::BIGINT AS non_null, (count(*) - count(\"{c}\"))::BIGINT AS nulls FROM user_ratings"
    for i, (c, t) in enumerate([("userId", "bigint"), ("movieId", "bigint"), ("rating", "double"), ("timestamp", "bigint")])
)

RATING_DESCRIBE_SQL = """
    SELECT count(rating)::BIGINT AS count, avg(rating) AS mean, stddev_samp(rating) AS std, min(rating) AS min,
           quantile_cont(rating, 0.25) AS q25, quantile_cont(rating, 0.5) AS q50, quantile_cont(rating, 0.75) AS q75,
           max(rating) AS max
    FROM user_ratings WHERE rating IS NOT NULL"""

RATING_HISTOGRAM_SQL = """
    WITH s AS (SELECT min(rating) AS lo, max(rating) AS hi FROM user_ratings),
    e AS (
        SELECT b.range::INTEGER AS bin, s.lo + b.range * ((s.hi - s.lo) / 10) AS lower,
               s.lo + (b.range + 1) * ((s.hi - s.lo) / 10) AS upper, s.lo, s.hi
        FROM range(10) b, s)
    SELECT bin, lower, upper,
           (SELECT count(*) FROM user_ratings r
            WHERE CASE WHEN e.lo = e.hi THEN e.bin = 0 AND r.rating IS NOT NULL
                       ELSE r.rating >= e.lower AND (r.rating < e.upper OR (e.bin = 9 AND r.rating = e.hi)) END)::BIGINT AS rows
    FROM e"""

FILM_RATING_SUMMARY_SQL = """
    SELECT movieId, count(*)::BIGINT AS ratings, avg(rating) AS mean_rating, min(rating) AS min_rating,
           max(rating) AS max_rating, median(rating) AS median_rating
    FROM user_ratings WHERE userId IS NOT NULL GROUP BY movieId"""

RATINGS_TIMESTAMP_CONVERT_SQL = """
    SELECT userId, movieId, rating, make_timestamp("timestamp" * 1000000) AS rated_at FROM user_ratings"""

RATINGS_ROW_ORDINAL_SQL = """
    SELECT (row_number() OVER (ORDER BY userId NULLS FIRST, movieId, "timestamp", rating) - 1)::BIGINT AS row_index,
           userId, movieId, rating, "timestamp" FROM user_ratings"""

RATINGS_LOAD_AUDIT_SQL = """
    WITH n AS (SELECT count(*)::BIGINT AS n FROM user_ratings),
    b AS (SELECT unnest(range(0, (n + 999999) // 1000000)) AS batch, n FROM n)
    SELECT batch::BIGINT AS batch, (batch * 1000000)::BIGINT AS first_row,
           least((batch + 1) * 1000000, n)::BIGINT AS end_row,
           (least((batch + 1) * 1000000, n) - batch * 1000000)::BIGINT AS rows,
           least((batch + 1) * 1000000, n)::BIGINT AS total
    FROM b"""

RATING_TIME_PROFILE_SQL = """
    SELECT year(epoch_ms("timestamp" * 1000))::INT AS year, rating, count(*)::BIGINT AS ratings,
        count(*) FILTER (rating <> floor(rating) AND "timestamp" < 1045526400)::BIGINT AS too_early
    FROM user_ratings GROUP BY 1, 2"""
RATINGS_REPEATED_ROWS_SQL = """
    SELECT userId, movieId, rating, "timestamp", count(*)::BIGINT AS copies
    FROM user_ratings GROUP BY ALL HAVING count(*) > 1"""
