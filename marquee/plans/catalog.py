"""The film catalogue: drop adult and corrupt rows, then type flags, numbers and dates.

Every field arrives as text. Rows whose ``adult`` flag is not exactly ``False`` are
dropped. Among kept rows, an unreadable budget, id, popularity or release date fails
the run. All of them are checked in one pass before anything is returned or written, so
the outcome doesn't depend on the columns or rows that a later step reads;
``cast_failures`` lists the rows instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.casts import DECIMAL_TEXT, INTEGER_TEXT, ISO_DATE_TEXT
from marquee.functions.sqltext import ident, raw, string
from marquee.operators.profile import column_profile
from marquee.operators.quality import domain_violations
from marquee.sources.csv import CATALOG_COLUMNS

KEPT_FLAG = "False"


def _failures_sql() -> list[tuple[str, str]]:
    """(field, SQL condition that its text cannot be typed) for the strictly typed fields."""
    return [
        ("budget", f"NOT coalesce(budget RLIKE {raw(INTEGER_TEXT)}, false) OR try_cast(budget AS BIGINT) IS NULL"),
        ("id", f"NOT coalesce(id RLIKE {raw(INTEGER_TEXT)}, false) OR try_cast(id AS BIGINT) IS NULL"),
        ("popularity", f"NOT coalesce(popularity RLIKE {raw(DECIMAL_TEXT)}, false)"),
        ("release_date", f"release_date IS NOT NULL AND {_iso_date('release_date')} IS NULL"),
    ]


def _iso_date(column: str) -> str:
    return f"CASE WHEN {column} RLIKE {raw(ISO_DATE_TEXT)} THEN try_cast({column} AS DATE) END"


def _decimal(column: str, kind: str) -> str:
    number = f"try_cast({column} AS DOUBLE)"
    value = f"try_cast({number} AS BIGINT)" if kind == "bigint" else number
    return f"CASE WHEN {column} RLIKE {raw(DECIMAL_TEXT)} THEN {value} END"


class UnreadableCatalogError(ValueError):
    """Raised when a kept catalogue row holds text that can't be typed."""


def clean_catalog(meta: DataFrame) -> DataFrame:
    """Keep ``adult == 'False'`` rows, drop ``adult``, and type the rest (see module notes)."""
    unreadable = cast_failures(meta).select("field", "value").limit(1).collect()
    if unreadable:
        raise UnreadableCatalogError(f"catalogue {unreadable[0]['field']} cannot be typed: {unreadable[0]['value']}")
    kept = meta.where(F.col("adult") == F.lit(KEPT_FLAG))
    typed = {
        "budget": "try_cast(budget AS BIGINT)",
        "id": "try_cast(id AS BIGINT)",
        "popularity": "try_cast(popularity AS DOUBLE)",
        "release_date": _iso_date("release_date"),
        "revenue": _decimal("revenue", "double"),
        "runtime": _decimal("runtime", "double"),
        "vote_average": _decimal("vote_average", "double"),
        "vote_count": _decimal("vote_count", "bigint"),
        "video": f"video <=> {string('True')}",
    }
    return kept.selectExpr(*[f"{typed.get(name, ident(name))} AS {ident(name)}" for name in kept.columns if name != "adult"])


def cast_failures(meta: DataFrame) -> DataFrame:
    """One row per kept catalogue row and field that cannot be typed: field, value, id, imdb_id, title."""
    kept = meta.where(F.col("adult") == F.lit(KEPT_FLAG))
    entries = ", ".join(
        f"CASE WHEN {cond} THEN named_struct('field', {string(field)}, 'value', {field}) END" for field, cond in _failures_sql()
    )
    return kept.selectExpr(f"explode(filter(array({entries}), e -> e IS NOT NULL)) AS f", "id", "imdb_id", "title").selectExpr(
        "f.field AS field", "f.value AS value", "id", "imdb_id", "title"
    )


# Catalogue columns typed as numbers.
NUMERIC_COLUMNS = ["budget", "id", "popularity", "revenue", "runtime", "vote_average", "vote_count"]


def numeric_shape_report(meta: DataFrame) -> DataFrame:
    """Per numeric column of the kept rows: how its text splits into null, zero, integer, decimal, exponent, other.

    The classes are exclusive; a number equal to 0 counts as zero whatever its form. One aggregate.
    """
    kept = meta.where(F.col("adult") == F.lit(KEPT_FLAG))
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in NUMERIC_COLUMNS:
        t = ident(c)
        number = f"{t} RLIKE {raw(DECIMAL_TEXT)}"
        zero = f"({number} AND try_cast({t} AS DOUBLE) = 0)"
        aggs += [
            F.expr(f"count_if({t} IS NULL)").alias(f"{c}__nulls"),
            F.expr(f"count_if({zero})").alias(f"{c}__zeros"),
            F.expr(f"count_if(NOT {zero} AND {t} RLIKE {raw(INTEGER_TEXT)})").alias(f"{c}__integers"),
            F.expr(f"count_if(NOT {zero} AND {number} AND {t} NOT RLIKE '[eE]' AND {t} NOT RLIKE {raw(INTEGER_TEXT)})").alias(f"{c}__decimals"),
            F.expr(f"count_if(NOT {zero} AND {number} AND {t} RLIKE '[eE]')").alias(f"{c}__exponents"),
            F.expr(f"count_if({t} IS NOT NULL AND NOT {number})").alias(f"{c}__other"),
        ]
    classes = ["nulls", "zeros", "integers", "decimals", "exponents", "other"]
    rows = ", ".join(
        f"named_struct('column_name', {string(c)}, " + ", ".join(f"'{k}', `{c}__{k}`" for k in classes) + ")"
        for c in NUMERIC_COLUMNS
    )
    return kept.agg(*aggs).selectExpr("rows", f"explode(array({rows})) AS r").selectExpr(
        "r.column_name AS column_name", "rows", *[f"r.{k} AS {k}" for k in classes]
    )


def adult_violations(meta: DataFrame) -> DataFrame:
    """Rows whose adult flag is neither 'True' nor 'False' (NULL included), all columns unchanged."""
    return domain_violations(meta, "adult", ["True", "False"])


def video_value_counts(meta: DataFrame) -> DataFrame:
    kept = meta.where(F.col("adult") == F.lit(KEPT_FLAG)).where(F.col("video").isNotNull())
    return kept.groupBy("video").agg(F.count(F.lit(1)).alias("rows"))


def catalog_profile(meta: DataFrame) -> DataFrame:
    return column_profile(meta.select(*CATALOG_COLUMNS))


def duplicate_imdb_ids(meta: DataFrame) -> DataFrame:
    """Film-database ids on two or more catalogue rows, with the number of distinct catalogue ids among them."""
    return (
        meta.where(F.col("imdb_id").isNotNull())
        .groupBy("imdb_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("distinct_ids"))
        .where(F.col("rows") >= 2)
    )


# DuckDB statements of the catalogue reports, used to test them --------------------------

CATALOG_ADULT_VIOLATIONS_SQL = "SELECT * FROM movie_metadata WHERE adult IS NULL OR adult NOT IN ('True', 'False')"

VIDEO_VALUE_COUNTS_SQL = """
    SELECT video, count(*)::BIGINT AS rows FROM movie_metadata
    WHERE adult = 'False' AND video IS NOT NULL GROUP BY video"""

CATALOG_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT {i + 1} AS position, '{c}' AS column_name, 'string' AS data_type, "
    f"count({c})::BIGINT AS non_null, (count(*) - count({c}))::BIGINT AS nulls FROM movie_metadata"
    for i, c in enumerate(CATALOG_COLUMNS)
)

CATALOG_DUPLICATE_KEYS_SQL = """
    SELECT imdb_id, count(*)::BIGINT AS rows, count(DISTINCT id)::BIGINT AS distinct_ids
    FROM movie_metadata WHERE imdb_id IS NOT NULL GROUP BY imdb_id HAVING count(*) >= 2"""

_DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
CATALOG_CAST_FAILURES_SQL = f"""
    WITH kept AS (SELECT * FROM movie_metadata WHERE adult = 'False')
    SELECT 'budget' AS field, budget AS value, id, imdb_id, title FROM kept
      WHERE budget IS NULL OR NOT regexp_full_match(budget, '-?[0-9]+') OR try_cast(budget AS BIGINT) IS NULL
    UNION ALL
    SELECT 'id', id, id, imdb_id, title FROM kept
      WHERE id IS NULL OR NOT regexp_full_match(id, '-?[0-9]+') OR try_cast(id AS BIGINT) IS NULL
    UNION ALL
    SELECT 'popularity', popularity, id, imdb_id, title FROM kept
      WHERE popularity IS NULL OR NOT regexp_full_match(popularity, '{_DECIMAL}')
    UNION ALL
    SELECT 'release_date', release_date, id, imdb_id, title FROM kept
      WHERE release_date IS NOT NULL
        AND (NOT regexp_full_match(release_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') OR try_cast(release_date AS DATE) IS NULL)"""

CATALOG_CLEAN_SQL = f"""
    SELECT belongs_to_collection, CAST(budget AS BIGINT) AS budget, genres, homepage, CAST(id AS BIGINT) AS id,
           imdb_id, original_language, original_title, overview, CAST(popularity AS DOUBLE) AS popularity,
           poster_path, production_companies, production_countries, CAST(release_date AS DATE) AS release_date,
           CASE WHEN regexp_full_match(revenue, '{_DECIMAL}') THEN CAST(revenue AS DOUBLE) END AS revenue,
           CASE WHEN regexp_full_match(runtime, '{_DECIMAL}') THEN CAST(runtime AS DOUBLE) END AS runtime,
           spoken_languages, status, tagline, title, coalesce(video = 'True', false) AS video,
           CASE WHEN regexp_full_match(vote_average, '{_DECIMAL}') THEN CAST(vote_average AS DOUBLE) END AS vote_average,
           CASE WHEN regexp_full_match(vote_count, '{_DECIMAL}') THEN CAST(trunc(CAST(vote_count AS DOUBLE)) AS BIGINT) END AS vote_count
    FROM movie_metadata WHERE adult = 'False'"""
