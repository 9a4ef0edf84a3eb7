"""Join cleaned records with the cleaned catalogue, remove bad matches, fill gaps: the movies table.

Both inputs grow with the data, so the join is a shuffle equi-join on ``imdb_id``.
The cleaned record side is unique per id, so a skewed catalogue id can be split by
adaptive execution without duplicating output, and a side that turns out small is
broadcast by Spark's own run-time size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.sqltext import ident
from marquee.operators.combine import join_with_suffixes
from marquee.operators.quality import column_mismatches, compare_sources, date_conflict_condition, missing_value_rows
from marquee.operators.shape import drop_rows_where
from marquee.plans import config as cfg

SUFFIXES = ("_wiki", "_kaggle")


def matched_pairs(wiki: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every (record, catalogue row) pair with equal non-null ``imdb_id``; colliding names suffixed."""
    return join_with_suffixes(wiki, catalog, "imdb_id", SUFFIXES)


def match_view(pairs: DataFrame) -> DataFrame:
    """The side-by-side columns of matched pairs, values as in their sources."""
    return pairs.select(
        "imdb_id",
        "rec_pos",
        F.col("id").alias("kaggle_id"),
        "title_wiki",
        "title_kaggle",
        "release_date_wiki",
        "release_date_kaggle",
        "running_time",
        "runtime",
        "budget_wiki",
        "budget_kaggle",
        "box_office",
        "revenue",
        "language",
        "original_language",
    )


def conflict() -> Column:
    return date_conflict_condition("release_date_wiki", cfg.CONFLICT_WIKI_AFTER, "release_date_kaggle", cfg.CONFLICT_CATALOG_BEFORE)


def good_pairs(pairs: DataFrame) -> DataFrame:
    """Pairs without a date conflict; a NULL date keeps the pair."""
    return drop_rows_where(pairs, conflict())


def fill_zero_sql(catalog_value: str, fallback: str) -> str:
    """The catalogue value unless it equals 0, then the record's value; NULL stays NULL."""
    c, f = ident(catalog_value), ident(fallback)
    return f"CASE WHEN {c} = 0 THEN CAST({f} AS DOUBLE) ELSE CAST({c} AS DOUBLE) END"


def fill_zero_from(catalog_value: str, fallback: str) -> Column:
    return F.expr(fill_zero_sql(catalog_value, fallback))


def build_movies(wiki: DataFrame, catalog: DataFrame) -> DataFrame:
    """The 31-column movies table."""
    pairs = good_pairs(matched_pairs(wiki, catalog))
    fills = {cat: fill_zero_sql(cat, fallback) for _, cat, fallback in cfg.GAP_FILLS}
    return pairs.selectExpr(*[f"{fills.get(source, ident(source))} AS {ident(name)}" for name, source in cfg.MOVIES_COLUMNS])


def conflict_report(pairs: DataFrame) -> DataFrame:
    return match_view(pairs).where(conflict()).select(
        "imdb_id", "rec_pos", "kaggle_id", "title_kaggle", "release_date_wiki", "release_date_kaggle"
    )


def missing_title_report(pairs: DataFrame) -> DataFrame:
    return missing_value_rows(match_view(pairs), "title_kaggle", blank=True).select(
        "imdb_id", "rec_pos", "kaggle_id", "title_wiki", "title_kaggle"
    )


def title_mismatch_report(pairs: DataFrame) -> DataFrame:
    return column_mismatches(match_view(pairs), "title_wiki", "title_kaggle").select(
        "imdb_id", "rec_pos", "kaggle_id", "title_wiki", "title_kaggle"
    )


def source_pair_report(pairs: DataFrame) -> DataFrame:
    """Paired (record, catalogue) runtime, budget and revenue values, NULL read as 0, with counts."""
    measures = (("runtime", "running_time", "runtime"), ("budget", "budget_wiki", "budget_kaggle"), ("revenue", "box_office", "revenue"))
    values = [
        F.struct(F.lit(measure).alias("measure"), F.col(wiki).cast("double").alias("wiki"), F.col(kaggle).cast("double").alias("kaggle"))
        for measure, wiki, kaggle in measures
    ]
    # One row per film and measure, so the films are matched and counted once for all three.
    rows = match_view(pairs).select(F.inline(F.array(*values))).where("measure <> 'revenue' OR wiki < 1e9")
    return compare_sources(rows, "wiki", "kaggle", fill=0.0, by=("measure",), names=("wiki_value", "kaggle_value"))


def release_date_pair_report(pairs: DataFrame) -> DataFrame:
    return compare_sources(match_view(pairs), "release_date_wiki", "release_date_kaggle", names=("release_date_wiki", "release_date_kaggle"))


def language_report(pairs: DataFrame) -> DataFrame:
    """Films of the movies table per record language value, lists and single values kept apart."""
    return good_pairs(match_view(pairs)).groupBy(F.col("language").alias("language_json")).agg(F.count(F.lit(1)).alias("films"))


def original_language_report(pairs: DataFrame) -> DataFrame:
    return good_pairs(match_view(pairs)).groupBy("original_language").agg(F.count(F.lit(1)).alias("films"))


def gap_fill_report(pairs: DataFrame) -> DataFrame:
    """Per measure: pairs, catalogue zeros, zeros filled from the record, zeros left NULL, catalogue NULLs."""
    view = good_pairs(match_view(pairs))
    aggs = [F.count(F.lit(1)).alias("pairs")]
    for measure, cat, fb in cfg.GAP_FILLS:
        c, f = F.col(cat), F.col(fb)
        zero = F.coalesce(c == 0, F.lit(False))
        aggs += [
            F.count_if(zero).alias(f"{measure}_zero"),
            F.count_if(zero & f.isNotNull() & (f != 0)).alias(f"{measure}_filled"),
            F.count_if(zero & f.isNull()).alias(f"{measure}_to_null"),
            F.count_if(c.isNull()).alias(f"{measure}_catalog_null"),
        ]
    counts = view.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(m).alias("measure"),
                    F.col("pairs").alias("pairs"),
                    F.col(f"{m}_zero").alias("zero"),
                    F.col(f"{m}_filled").alias("filled"),
                    F.col(f"{m}_to_null").alias("to_null"),
                    F.col(f"{m}_catalog_null").alias("catalog_null"),
                )
                for m, _, _ in cfg.GAP_FILLS
            ]
        )
    )
    return counts.select(rows.alias("r")).select("r.*")


def missing_wiki_date_report(pairs: DataFrame) -> DataFrame:
    """Kept pairs whose record has no usable release date (the record date is dropped, so the catalogue's stands)."""
    return missing_value_rows(good_pairs(match_view(pairs)), "release_date_wiki", blank=False).select(
        "imdb_id", "rec_pos", "kaggle_id", "title_kaggle", "release_date_kaggle"
    )


def matched_video_report(pairs: DataFrame) -> DataFrame:
    """Kept pairs per typed catalogue video flag; a single value means the column carries nothing."""
    return good_pairs(pairs).groupBy("video").agg(F.count(F.lit(1)).alias("films"))


def production_company_report(pairs: DataFrame) -> DataFrame:
    """Record and catalogue production companies side by side, to choose which source to keep."""
    return good_pairs(pairs).select(
        "imdb_id",
        "rec_pos",
        F.col("id").alias("kaggle_id"),
        F.to_json("production_company").alias("production_company_wiki"),
        F.col("production_companies").alias("production_companies_kaggle"),
    )
