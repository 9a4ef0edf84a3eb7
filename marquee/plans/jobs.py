"""Jobs over a folder of the three raw tables (``wiki_movies_raw``, ``movie_metadata``, ``user_ratings``).

Each job takes ``(spark, root)``, reads the Parquet tables under ``root`` and returns a
lazy DataFrame; nothing is collected except schema-sized values (distinct rating
values, a row count for a ratio or a histogram range).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee import tables
from marquee.operators.profile import constant_columns, describe_columns, stage_row_counts
from marquee.plans import catalog as cat
from marquee.plans import links
from marquee.plans import movies as mov
from marquee.plans import ratings as rat
from marquee.plans import recommend
from marquee.plans import register
from marquee.plans import revenue
from marquee.plans import unlinked
from marquee.plans import wiki


def _records(spark: SparkSession, root: str) -> DataFrame:
    return wiki.parse(tables.wiki_records(spark, root))


def _clean_wiki(spark: SparkSession, root: str) -> DataFrame:
    return wiki.clean_wiki(_records(spark, root))


def _clean_catalog(spark: SparkSession, root: str) -> DataFrame:
    return cat.clean_catalog(tables.catalog(spark, root))


def _pairs(spark: SparkSession, root: str) -> DataFrame:
    return mov.matched_pairs(_clean_wiki(spark, root), _clean_catalog(spark, root))


def _movies(spark: SparkSession, root: str) -> DataFrame:
    return mov.build_movies(_clean_wiki(spark, root), _clean_catalog(spark, root))


# Scraped records -------------------------------------------------------------------

def wiki_head(spark: SparkSession, root: str) -> DataFrame:
    """The first five scraped records in source order."""
    return wiki.head_report(tables.wiki_records(spark, root))


def wiki_key_counts(spark: SparkSession, root: str) -> DataFrame:
    """Every key of any scraped record with how many records hold it (and hold a non-null value)."""
    return wiki.key_count_report(_records(spark, root))


def wiki_records_to_columns(spark: SparkSession, root: str) -> DataFrame:
    """One column per key of any scraped record, values as compact JSON text."""
    return wiki.records_table(_records(spark, root))


def wiki_film_filter(spark: SparkSession, root: str) -> DataFrame:
    """Scraped records that are films."""
    return wiki.film_filter_report(_records(spark, root))


def wiki_alt_titles(spark: SparkSession, root: str) -> DataFrame:
    """Alternate titles of each film record folded into one map."""
    return wiki.alt_titles_report(_records(spark, root))


def wiki_synonym_merge(spark: SparkSession, root: str) -> DataFrame:
    """Every record's keys after synonymous keys are merged, one row per key."""
    return wiki.synonym_merge_report(_records(spark, root))


def wiki_imdb_id(spark: SparkSession, root: str) -> DataFrame:
    """The film-database id of each film record."""
    return wiki.imdb_id_report(_records(spark, root))


def wiki_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Film ids carried by several film records and the record kept."""
    return wiki.duplicate_key_report(_records(spark, root))


def imdb_id_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Links with over-long id numbers and whether the cut id is shared."""
    return wiki.id_collision_report(_records(spark, root))


def wiki_sparse_columns(spark: SparkSession, root: str) -> DataFrame:
    """Which merged record keys survive as columns under the 90% missing rule."""
    return wiki.sparse_column_report(_records(spark, root))


def wiki_non_string_cells(spark: SparkSession, root: str) -> DataFrame:
    """Non-text cells of the free-text fields among kept records."""
    return wiki.non_string_cell_report(_records(spark, root))


def wiki_value_kinds(spark: SparkSession, root: str) -> DataFrame:
    """Per merged key of kept film records, counts of each value kind."""
    return wiki.value_kind_report(_records(spark, root))


def wiki_parse_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per free-text field, present values and how many parse."""
    return wiki.parse_quality_report(_records(spark, root))


def box_office_parse(spark: SparkSession, root: str) -> DataFrame:
    """Box office of every scraped record in dollars."""
    return wiki.box_office_values(_records(spark, root))


def budget_parse(spark: SparkSession, root: str) -> DataFrame:
    """Budget of every scraped record in dollars."""
    return wiki.budget_values(_records(spark, root))


def release_date_parse(spark: SparkSession, root: str) -> DataFrame:
    """Release date of every scraped record."""
    return wiki.release_date_values(_records(spark, root))


def running_time_parse(spark: SparkSession, root: str) -> DataFrame:
    """Running time of every scraped record in minutes."""
    return wiki.running_time_values(_records(spark, root))


def money_form_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How many box-office and budget texts contain each money form."""
    return wiki.money_coverage_report(_records(spark, root))


def money_unmatched(spark: SparkSession, root: str) -> DataFrame:
    """Box-office and budget texts matching no money form."""
    return wiki.money_unmatched_report(_records(spark, root))


def running_time_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Running-time texts that start with a number of minutes, against all present ones."""
    return wiki.running_time_coverage_report(_records(spark, root))


def running_time_unmatched(spark: SparkSession, root: str) -> DataFrame:
    """Running-time texts that do not start with a number of minutes."""
    return wiki.running_time_unmatched_report(_records(spark, root))


def wiki_clean(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per film id."""
    return _clean_wiki(spark, root)


# Catalogue -------------------------------------------------------------------------

def catalog_clean(spark: SparkSession, root: str) -> DataFrame:
    """The typed catalogue; fails when a kept row cannot be typed."""
    return _clean_catalog(spark, root)


def catalog_cast_failures(spark: SparkSession, root: str) -> DataFrame:
    """Kept catalogue rows whose numbers or dates cannot be typed, with the failing field."""
    return cat.cast_failures(tables.catalog(spark, root))


def catalog_numeric_shapes(spark: SparkSession, root: str) -> DataFrame:
    """How the text of each numeric catalogue column splits into shapes, among kept rows."""
    return cat.numeric_shape_report(tables.catalog(spark, root))


def catalog_adult_violations(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue rows with a corrupt adult flag."""
    return cat.adult_violations(tables.catalog(spark, root))


def video_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Raw video flag values among non-adult catalogue rows."""
    return cat.video_value_counts(tables.catalog(spark, root))


def catalog_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Position, type and present/missing counts of each catalogue column."""
    return cat.catalog_profile(tables.catalog(spark, root))


def catalog_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Film-database ids on several catalogue rows."""
    return cat.duplicate_imdb_ids(tables.catalog(spark, root))


# Matching and the movies table ---------------------------------------------------

def wiki_catalog_match(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned records paired with cleaned catalogue rows on the film id."""
    return mov.match_view(_pairs(spark, root))


def date_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Matched pairs whose dates show a wrong match."""
    return mov.conflict_report(_pairs(spark, root))


def movies_missing_titles(spark: SparkSession, root: str) -> DataFrame:
    """Matched pairs whose catalogue title is missing or empty."""
    return mov.missing_title_report(_pairs(spark, root))


def title_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Matched pairs whose two titles differ."""
    return mov.title_mismatch_report(_pairs(spark, root))


def source_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Paired runtime, budget and revenue values from both sources."""
    return mov.source_pair_report(_pairs(spark, root))


def release_date_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Paired release dates from both sources, NULLs kept."""
    return mov.release_date_pair_report(_pairs(spark, root))


def language_counts(spark: SparkSession, root: str) -> DataFrame:
    """Films per record language value."""
    return mov.language_report(_pairs(spark, root))


def original_language_counts(spark: SparkSession, root: str) -> DataFrame:
    """Films per catalogue original language code."""
    return mov.original_language_report(_pairs(spark, root))


def gap_fill_counts(spark: SparkSession, root: str) -> DataFrame:
    """How often a catalogue zero was filled from the record."""
    return mov.gap_fill_report(_pairs(spark, root))


def missing_wiki_release_dates(spark: SparkSession, root: str) -> DataFrame:
    """Kept matched pairs whose record has no release date."""
    return mov.missing_wiki_date_report(_pairs(spark, root))


def matched_video_counts(spark: SparkSession, root: str) -> DataFrame:
    """Kept matched pairs per typed video flag."""
    return mov.matched_video_report(_pairs(spark, root))


def production_company_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Record and catalogue production companies of kept matched pairs, side by side."""
    return mov.production_company_report(_pairs(spark, root))


def movies_build(spark: SparkSession, root: str) -> DataFrame:
    """The 31-column movies table."""
    return _movies(spark, root)


def movies_link_tables(spark: SparkSession, root: str) -> DataFrame:
    """One row per film and genre, company, country, language, collection or person."""
    return links.movie_links(_movies(spark, root))


def genre_year_report(spark: SparkSession, root: str) -> DataFrame:
    """Films, revenue and ratings per genre and release year."""
    return links.genre_year_report(_movies(spark, root), tables.ratings(spark, root))


def film_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Per user: the latest film's rating and its prediction, and the ten unseen films with the highest prediction."""
    return recommend.film_recommendations(tables.ratings(spark, root), tables.catalog(spark, root))


def unlinked_page_match(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue film of pages without a usable film-database id, by title and year."""
    return unlinked.match_unlinked_pages(_records(spark, root), _clean_catalog(spark, root))


def film_register(spark: SparkSession, root: str) -> DataFrame:
    """Every film known to either source, with its pages, ids and ratings."""
    return register.film_register(_records(spark, root), _clean_catalog(spark, root), tables.ratings(spark, root))


def revenue_estimates(spark: SparkSession, root: str) -> DataFrame:
    """Estimated revenue of films for which it is unknown, and of those held back to test the estimates."""
    return revenue.revenue_estimates(_movies(spark, root))


def number_columns_describe(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, spread, extremes and exact quartiles of the number columns of the finished tables."""
    numbers = ["runtime", "budget", "revenue", "popularity", "vote_average", "vote_count"]
    return describe_columns(_movies(spark, root), numbers).unionByName(describe_columns(tables.ratings(spark, root), ["timestamp"]))


def movies_constant_columns(spark: SparkSession, root: str) -> DataFrame:
    """Columns of the movies table with a single value in every row."""
    return constant_columns(_movies(spark, root))


# Ratings -----------------------------------------------------------------------------

def rating_counts_long(spark: SparkSession, root: str) -> DataFrame:
    """Ratings per film and rating value."""
    return rat.rating_counts_long(tables.ratings(spark, root))


def rating_counts_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Per-film rating counts, one column per rating value."""
    return rat.rating_counts_pivot(tables.ratings(spark, root))


def movies_with_ratings(spark: SparkSession, root: str) -> DataFrame:
    """The movies table with a count column per rating value."""
    return rat.movies_with_ratings(_movies(spark, root), tables.ratings(spark, root))


def unrated_films(spark: SparkSession, root: str) -> DataFrame:
    """Films of the movies table without any rating."""
    return rat.unrated_films(_movies(spark, root), tables.ratings(spark, root))


def orphan_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Rated film ids without a catalogue row."""
    return rat.orphan_ratings(tables.ratings(spark, root), tables.catalog(spark, root))


def rating_time_profile(spark: SparkSession, root: str) -> DataFrame:
    """Ratings per year and value, with the half stars dated too early."""
    return rat.rating_time_profile(tables.ratings(spark, root))


def ratings_repeated_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rating rows delivered more than once."""
    return rat.repeated_ratings(tables.ratings(spark, root))


def ratings_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Position, type and present/missing counts of each ratings column."""
    return rat.ratings_profile(tables.ratings(spark, root))


def rating_describe(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, spread, extremes and exact quartiles of all ratings."""
    return rat.rating_describe(tables.ratings(spark, root))


def rating_describe_approx(spark: SparkSession, root: str) -> DataFrame:
    """The rating summary with sketch-based quartiles."""
    return rat.rating_describe(tables.ratings(spark, root), approx=True)


def rating_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Ten equal-width bins of all rating values."""
    return rat.rating_histogram(spark, tables.ratings(spark, root))


def film_rating_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per film: ratings, mean, extremes and median."""
    return rat.film_rating_summary(tables.ratings(spark, root))


def film_fair_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per film: a score corrected for strict raters and few ratings."""
    return rat.film_fair_scores(tables.ratings(spark, root))


def ratings_timestamp_convert(spark: SparkSession, root: str) -> DataFrame:
    """Ratings with epoch seconds converted to timestamps."""
    return rat.with_timestamps(tables.ratings(spark, root))


def ratings_row_ordinal(spark: SparkSession, root: str) -> DataFrame:
    """Dense 0-based row index over all ratings in a fixed order."""
    return rat.ratings_row_ordinal(tables.ratings(spark, root))


def ratings_load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Row range and running total per load batch of the ratings."""
    return rat.ratings_load_audit(tables.ratings(spark, root))


def etl_stage_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts before and after each stage of the film job."""
    raw = tables.wiki_records(spark, root)
    records = wiki.parse(raw)
    meta = tables.catalog(spark, root)
    ratings = tables.ratings(spark, root)
    clean_w = wiki.clean_wiki(records)
    clean_c = cat.clean_catalog(meta)
    return stage_row_counts(
        [
            ("raw_records", raw),
            ("film_records", wiki.film_records(records)),
            ("unique_films", clean_w),
            ("catalog_rows", meta),
            ("catalog_kept", clean_c),
            ("matched", mov.matched_pairs(clean_w, clean_c)),
            ("movies", mov.build_movies(clean_w, clean_c)),
            ("rating_rows", ratings),
            ("rating_rows_counted", rat.counted(ratings)),
        ]
    )
