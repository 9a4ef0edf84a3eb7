"""Structured Streaming forms of the ratings load, of the per-film rating counts and of the weekly film chart.

All read a folder of rating files as a file stream and keep their progress in a
checkpoint folder, so a stopped job resumes from its last committed batch: no input
file is read twice and none is skipped.

- ``start_ratings_load``: copies new rating files into a Parquet table. The file sink
  records each committed batch in its own log, so a batch replayed after a failure
  is not written twice.
- ``start_rating_counts`` and ``start_weekly_chart``: running counts held in the state store. Each batch hands on only the counts it
  changed, to a log that ``read_rating_counts`` and ``read_weekly_chart`` read. Counts are partially aggregated inside each batch before the
  state shuffle, so a film holding a large share of the ratings does not skew the state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from marquee.session import file_system
from marquee.sources.csv import RATINGS_SCHEMA
from marquee.streaming.updates import log_changes, read_latest

COUNT_KEYS = ["movieId", "rating"]
WEEK_KEYS = ["week_start", "movieId"]


def ratings_stream(
    spark: SparkSession,
    source: str,
    schema: StructType = RATINGS_SCHEMA,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming DataFrame of the rating files in ``source`` (Parquet, or headed CSV with ``fmt='csv'``).

    ``source`` may be a single file too. A file is loaded as a whole, so a load can be resumed at file boundaries only.
    """
    fs, path = file_system(spark, source)
    if fs.exists(path) and fs.getFileStatus(path).isFile():
        source = f"{source[:-1]}[{source[-1]}]"  # streams take folders and patterns, and this pattern matches the file alone
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "csv":
        reader = reader.option("header", True).option("quote", '"').option("escape", '"').option("mode", "FAILFAST")
    return reader.format(fmt).load(source)


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def start_ratings_load(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str = "1 second",
    batch_rows: int = 1_000_000,
) -> StreamingQuery:
    """Start copying rating files from ``source`` to the Parquet folder ``target``.

    With ``available_now`` the query processes everything present at start and then
    stops; otherwise it keeps polling every ``interval``.
    """
    stream = ratings_stream(spark, source, fmt=fmt, max_files_per_trigger=max_files_per_trigger)
    writer = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("maxRecordsPerFile", batch_rows)
        .outputMode("append")
    )
    return _trigger(writer, available_now, interval).start(target)


def load_ratings_stream(spark: SparkSession, source: str, target: str, checkpoint: str, **options) -> None:
    """Load every rating file available now, resuming from ``checkpoint``, then stop."""
    loading = True
    while loading:  # until nothing is left, since a query that someone stops ends without an error
        query = start_ratings_load(spark, source, target, checkpoint, available_now=True, **options)
        _finish(query)
        loading = any(p["numInputRows"] for p in query.recentProgress)


def start_rating_counts(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str = "1 second",
) -> StreamingQuery:
    """Start the running per-(movieId, rating) count of ratings with a rater."""
    stream = ratings_stream(spark, source, fmt=fmt, max_files_per_trigger=max_files_per_trigger)
    counts = stream.where(F.col("userId").isNotNull()).groupBy(*COUNT_KEYS).agg(F.count(F.lit(1)).alias("ratings"))
    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(log_changes(target, COUNT_KEYS))
    return _trigger(writer, available_now, interval).start()


def run_rating_counts(spark: SparkSession, source: str, target: str, checkpoint: str, **options) -> None:
    """Bring the counts up to date with every rating file available now, then stop."""
    _finish(start_rating_counts(spark, source, target, checkpoint, available_now=True, **options))


def read_rating_counts(spark: SparkSession, target: str) -> DataFrame:
    """The current count per (movieId, rating)."""
    return read_latest(spark, target, COUNT_KEYS)


def start_weekly_chart(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str = "1 second",
) -> StreamingQuery:
    """Start counting the ratings of each film per week (from Monday, UTC). State never expires, so a late rating corrects its own week."""
    stream = ratings_stream(spark, source, fmt=fmt, max_files_per_trigger=max_files_per_trigger)
    day = F.floor(F.col("timestamp") / 86_400).cast("int")
    monday = F.date_from_unix_date(day - F.pmod(day + 3, F.lit(7)))  # day 0 was a Thursday
    weeks = stream.where("userId IS NOT NULL").groupBy(monday.alias("week_start"), "movieId").agg(
        F.count(F.lit(1)).alias("ratings"), F.sum("rating").alias("total")
    )
    writer = weeks.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(log_changes(target, WEEK_KEYS))
    return _trigger(writer, available_now, interval).start()


def run_weekly_chart(spark: SparkSession, source: str, target: str, checkpoint: str, **options) -> None:
    """Bring the weekly counts up to date with every rating file available now, then stop."""
    _finish(start_weekly_chart(spark, source, target, checkpoint, available_now=True, **options))


def read_weekly_chart(spark: SparkSession, target: str, places: int = 10) -> DataFrame:
    """The films with the most ratings in each week, with the mean of those ratings. Equal numbers go by movieId."""
    order = Window.partitionBy("week_start").orderBy(F.desc("ratings"), "movieId")
    # Spark keeps the first places of each task before it shuffles, so a week with very many films stays small.
    charted = read_latest(spark, target, WEEK_KEYS).withColumn("place", F.row_number().over(order)).where(F.col("place") <= places)
    return charted.select("week_start", "place", "movieId", "ratings", (F.col("total") / F.col("ratings")).alias("mean_rating"))
