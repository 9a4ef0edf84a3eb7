"""Jobs against their DuckDB statements over the same tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import duckdb
import pytest

from marquee.plans import catalog, jobs, ratings, wiki
from tests.brute import clean_catalog
from tests.helpers import norm, rows_of, table_rows

CASES = [
    ("wiki_head", jobs.wiki_head, wiki.WIKI_HEAD_SQL),
    ("wiki_key_counts", jobs.wiki_key_counts, wiki.WIKI_KEY_COUNTS_SQL),
    ("wiki_film_filter", jobs.wiki_film_filter, wiki.WIKI_FILM_FILTER_SQL),
    ("wiki_imdb_id", jobs.wiki_imdb_id, wiki.WIKI_IMDB_ID_SQL),
    ("wiki_duplicate_keys", jobs.wiki_duplicate_keys, wiki.WIKI_DUPLICATE_KEYS_SQL),
    ("imdb_id_collisions", jobs.imdb_id_collisions, wiki.IMDB_ID_COLLISIONS_SQL),
    ("catalog_adult_violations", jobs.catalog_adult_violations, catalog.CATALOG_ADULT_VIOLATIONS_SQL),
    ("video_value_counts", jobs.video_value_counts, catalog.VIDEO_VALUE_COUNTS_SQL),
    ("catalog_column_profile", jobs.catalog_column_profile, catalog.CATALOG_COLUMN_PROFILE_SQL),
    ("catalog_duplicate_keys", jobs.catalog_duplicate_keys, catalog.CATALOG_DUPLICATE_KEYS_SQL),
    ("catalog_cast_failures", jobs.catalog_cast_failures, catalog.CATALOG_CAST_FAILURES_SQL),
    ("catalog_clean", jobs.catalog_clean, catalog.CATALOG_CLEAN_SQL),
    ("rating_counts_long", jobs.rating_counts_long, ratings.RATING_COUNTS_LONG_SQL),
    ("rating_counts_pivot", jobs.rating_counts_pivot, ratings.RATING_COUNTS_PIVOT_SQL),
    ("orphan_ratings", jobs.orphan_ratings, ratings.ORPHAN_RATINGS_SQL),
    ("ratings_column_profile", jobs.ratings_column_profile, ratings.RATINGS_COLUMN_PROFILE_SQL),
    ("rating_describe", jobs.rating_describe, ratings.RATING_DESCRIBE_SQL),
    ("rating_histogram", jobs.rating_histogram, ratings.RATING_HISTOGRAM_SQL),
    ("film_rating_summary", jobs.film_rating_summary, ratings.FILM_RATING_SUMMARY_SQL),
    ("ratings_timestamp_convert", jobs.ratings_timestamp_convert, ratings.RATINGS_TIMESTAMP_CONVERT_SQL),
    ("ratings_row_ordinal", jobs.ratings_row_ordinal, ratings.RATINGS_ROW_ORDINAL_SQL),
    ("ratings_load_audit", jobs.ratings_load_audit, ratings.RATINGS_LOAD_AUDIT_SQL),
]


def duck_rows(root: str, sql: str, cols: list[str]) -> Counter:
    con = duckdb.connect()
    for name in ("wiki_movies_raw", "movie_metadata", "user_ratings"):
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(root, name + '.parquet')}')")
    rel = con.sql(sql)
    names = rel.columns
    out = Counter()
    for row in rel.fetchall():
        d = dict(zip(names, row))
        out[tuple(norm(d[c].replace(tzinfo=None) if isinstance(d[c], dt.datetime) else d[c]) for c in cols)] += 1
    return out


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, root, name, job, sql):
    if name == "catalog_clean":
        try:
            clean_catalog(table_rows(root, "movie_metadata"))
        except ValueError:
            pytest.skip("this catalogue has rows that cannot be typed; the failure is tested elsewhere")
    got = job(spark, root)
    assert rows_of(got) == duck_rows(root, sql, got.columns)
