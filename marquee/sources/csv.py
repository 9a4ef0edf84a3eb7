"""Headed CSV exports: declared-schema reads and RFC 4180 writes.

Fields holding commas, quotes or line breaks are quoted with ``"`` and inner quotes
are doubled. A NULL is an empty unquoted field; an empty string is ``""``. Leading and
trailing spaces are kept. Schemas are declared, never inferred: inference needs an
extra pass over the data and guesses ``True``/``False`` as booleans.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, DoubleType, StringType, StructField, StructType

# Catalogue export columns, in export order.
CATALOG_COLUMNS = [
    "adult", "belongs_to_collection", "budget", "genres", "homepage", "id", "imdb_id",
    "original_language", "original_title", "overview", "popularity", "poster_path",
    "production_companies", "production_countries", "release_date", "revenue", "runtime",
    "spoken_languages", "status", "tagline", "title", "video", "vote_average", "vote_count",
]

CATALOG_SCHEMA = StructType([StructField(c, StringType()) for c in CATALOG_COLUMNS])

RATINGS_SCHEMA = StructType(
    [
        StructField("userId", LongType()),
        StructField("movieId", LongType()),
        StructField("rating", DoubleType()),
        StructField("timestamp", LongType()),
    ]
)

_QUOTING = {"quote": '"', "escape": '"'}
# Spark reads a quoted empty field as its "empty value"; it is set to this marker so an
# empty string stays distinct from an unquoted empty field (NULL), then mapped back to ''.
_EMPTY = "\u0000"


def read_csv_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    multiline: bool = False,
    header: bool = True,
    na_values: Sequence[str] = (),
    mode: str = "FAILFAST",
) -> DataFrame:
    """Read a headed CSV with a declared schema; empty fields read as NULL.

    Set ``multiline`` only for exports with line breaks inside quoted fields: such files
    cannot be split, so each is read by one task. ``na_values`` lists extra text tokens
    to read as NULL in string columns. ``mode='FAILFAST'`` fails on a malformed line
    rather than silently nulling it.
    """
    reader = (
        spark.read.schema(schema)
        .options(**_QUOTING)
        .option("header", header)
        .option("multiLine", multiline)
        .option("mode", mode)
        .option("nullValue", "")
        .option("emptyValue", _EMPTY)
    )
    df = reader.csv(path)
    tokens = list(na_values)

    def text(name: str) -> Column:
        c = F.col(f"`{name}`")
        c = F.when(c == F.lit(_EMPTY), F.lit("")).otherwise(c)
        return F.when(~c.isin(tokens), c) if tokens else c

    return df.select(*[text(f.name).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f"`{f.name}`") for f in schema.fields])


def write_csv_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a headed CSV folder (one part file per task)."""
    (
        df.write.mode(mode)
        .options(**_QUOTING)
        .option("header", True)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
