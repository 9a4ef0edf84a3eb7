"""Scraped film records: filter, fold, merge, key, deduplicate and type them (and reports on each step).

Input is a DataFrame of ``rec_pos bigint`` (source order) and ``body`` (one JSON
object per record); ``parse`` adds the ``record map<string, variant>`` column that
every later step works on. Deduplication is an aggregate keyed by ``imdb_id`` so that
a hot id, or the NULL id of records without a usable link, is pre-aggregated on the
map side instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import cells
from marquee.functions import dates, durations, money
from marquee.functions.dates import normalize_dates
from marquee.functions.durations import normalize_durations, starts_with_minutes
from marquee.functions.money import collapse_ranges_sql, contains_form_one, contains_form_two, normalize_money
from marquee.functions.sqltext import ident, raw, string
from marquee.operators.records import (
    filter_key_presence,
    fold_keys_to_map,
    key_counts,
    merge_synonym_keys,
    parse_records,
    records_to_table,
)
from marquee.operators.shape import head_rows, spread
from marquee.plans import config as cfg


def parse(raw_records: DataFrame) -> DataFrame:
    """``(rec_pos, body)`` -> ``(rec_pos, body, record)``. Parsing is the costly step, so small inputs are spread over the cores first."""
    return parse_records(spread(raw_records.select("rec_pos", "body"), "rec_pos"), "body", "record")


def film_records(records: DataFrame) -> DataFrame:
    """Records with a director key and a film-database link and without an episode count.

    Keys are read from the raw JSON text when it is there, so the test runs at the scan
    without parsing any value.
    """
    keys = "json_object_keys(body)" if "body" in records.columns else "map_keys(record)"
    return filter_key_presence(records, keys, any_of=cfg.DIRECTOR_KEYS, all_of=[cfg.LINK_KEY], none_of=[cfg.EPISODES_KEY])


def fold_alt_titles(records: DataFrame) -> DataFrame:
    """Move the alternate-title keys into ``alt_titles``, NULL when the record has none."""
    return fold_keys_to_map(records, cfg.ALT_TITLE_KEYS, "record", "alt_titles")


def merge_keys(records: DataFrame, only: Sequence[str] | None = None) -> DataFrame:
    """Fold alternate titles, then merge synonymous keys; ``alt_titles`` also goes back in as one object.

    With ``only``, the merged record holds just these of its keys.
    """
    if only is not None:
        wanted = [(target, sources) for target, sources in cfg.SYNONYMS if target in only]
        return merge_synonym_keys(records, wanted, "record", only=only)
    folded = fold_alt_titles(records)
    alt_object = "CASE WHEN alt_titles IS NOT NULL THEN parse_json(to_json(alt_titles)) END"
    return merge_synonym_keys(folded, cfg.SYNONYMS, "record", extra=[("alt_titles", alt_object)])


def value(key: str) -> str:
    """SQL text of a record cell."""
    return f"record[{string(key)}]"


def with_imdb_id(records: DataFrame) -> DataFrame:
    """Add ``imdb_link`` (the value if a string) and ``imdb_id`` (leftmost ``tt`` + 7 digits)."""
    link = cells.string_sql(value(cfg.LINK_KEY), cells.type_name_sql(value(cfg.LINK_KEY)))
    return records.selectExpr("*", f"{link} AS imdb_link").selectExpr(
        "*", f"regexp_substr(imdb_link, {raw(cfg.IMDB_ID_PATTERN)}) AS imdb_id"
    )


def keyed_films(records: DataFrame, only: Sequence[str] | None = None) -> DataFrame:
    """Film records with merged keys, ``imdb_link`` and ``imdb_id``.

    The link is not a synonym key, so it is read before the merge: a filter that
    Catalyst infers on ``imdb_id`` (from a join) is then pushed to the scan as one
    small lookup instead of carrying the whole merge expression with it.
    """
    return merge_keys(with_imdb_id(film_records(records)), only)


def first_per_id(films: DataFrame) -> DataFrame:
    """Keep the record with the smallest ``rec_pos`` per ``imdb_id`` (NULL being one id)."""
    payload = F.struct(*[F.col(c) for c in films.columns if c != "imdb_id"])
    return (
        films.groupBy("imdb_id")
        .agg(F.min_by(payload, F.col("rec_pos")).alias("r"))
        .select("imdb_id", "r.*")
    )


def kept_films(records: DataFrame) -> DataFrame:
    """The records the clean table keeps: one per film id, merged keys, with ``imdb_id``.

    Only what later steps read crosses the dedup shuffle: the raw text and the separate
    alternate-title map (already inside the merged record) are dropped first.
    """
    return first_per_id(keyed_films(records).drop("body", "alt_titles"))


# Cells of a merged record that the cleaned table reads: short name -> raw key.
CELLS = {
    "url": "url",
    "title": "title",
    "bo": cfg.BOX_OFFICE_KEY,
    "bu": cfg.BUDGET_KEY,
    "rd": cfg.RELEASE_DATE_KEY,
    "rt": cfg.RUNNING_TIME_KEY,
    "lang": cfg.LANGUAGE_KEY,
    **{f"a{i}": key for i, (key, _) in enumerate(cfg.ARRAY_COLUMNS)},
}


def record_texts(df: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Add the cells of ``CELLS`` (``<name>_v``, ``<name>_s``) of each merged record."""
    return cells.with_cells(df, "record", {n: CELLS[n] for n in (names or CELLS)})


def _sql(builder, name: str) -> str:
    return builder(*cells.cell_sql(name))


def type_records(kept: DataFrame, keep: list[str] | tuple = ()) -> DataFrame:
    """Typed columns of merged records: strings, money, dates, minutes, language JSON and credit arrays.

    Five projections (cells, type names, texts, tokens, values), so every regex and
    variant lookup runs once per row and the generated code stays small.
    """
    carried = [ident(k) for k in keep]
    arrays = [name for _, name in cfg.ARRAY_COLUMNS]
    texts = record_texts(kept).selectExpr(
        *carried,
        "imdb_id",
        "rec_pos",
        f"{_sql(cells.string_sql, 'url')} AS url",
        f"{_sql(cells.string_sql, 'title')} AS title",
        "imdb_link",
        f"{_sql(cells.joined_text_sql, 'bo')} AS bo_text",
        f"{_sql(cells.joined_text_sql, 'bu')} AS bu_text",
        f"{_sql(cells.joined_text_sql, 'rd')} AS rd_text",
        f"{_sql(cells.joined_text_any_sql, 'rt')} AS rt_text",
        f"{_sql(cells.json_sql, 'lang')} AS language",
        *[f"{_sql(cells.string_array_sql, f'a{i}')} AS {name}" for i, name in enumerate(arrays)],
    )
    tokens = texts.selectExpr(
        *carried, "imdb_id", "rec_pos", "url", "title", "imdb_link", "language", *arrays, "rt_text",
        f"{money.first_amount_sql('bo_text')} AS bo_amount",
        f"{money.first_amount_sql('bu_text', citations=True)} AS bu_amount",
        f"{dates.token_groups_sql('rd_text')} AS rd_groups",
        f"{durations.token_groups_sql('rt_text')} AS rt_groups",
    )
    return tokens.selectExpr(
        *carried, "imdb_id", "rec_pos", "url", "title", "imdb_link",
        f"{money.dollars_sql('bo_amount')} AS box_office",
        f"{money.dollars_sql('bu_amount')} AS budget",
        f"{dates.groups_to_date_sql('rd_groups')} AS release_date",
        f"{durations.groups_to_minutes_sql('rt_text', 'rt_groups')} AS running_time",
        "language", *arrays,
    )


def clean_wiki(records: DataFrame) -> DataFrame:
    """Raw records to one typed row per film id (the cleaned record table). Only cells that it reads cross the dedup shuffle."""
    return type_records(first_per_id(keyed_films(records, only=list(CELLS.values())).drop("body")))


# Reports on the record stages -------------------------------------------------------


def film_filter_report(records: DataFrame) -> DataFrame:
    return film_records(records).select("rec_pos", "body")


def alt_titles_report(records: DataFrame) -> DataFrame:
    """Alternate titles of film records, values as compact JSON text."""
    folded = fold_alt_titles(film_records(records))
    return folded.selectExpr("rec_pos", "transform_values(alt_titles, (k, v) -> to_json(v)) AS alt_titles")


def synonym_merge_report(records: DataFrame) -> DataFrame:
    """Every record's keys after folding and merging, one row per key."""
    merged = merge_keys(records)
    return merged.selectExpr("rec_pos", "explode(record) AS (key_name, v)").selectExpr("rec_pos", "key_name", "to_json(v) AS value_json")


def imdb_id_report(records: DataFrame) -> DataFrame:
    return with_imdb_id(film_records(records)).select("rec_pos", "imdb_link", "imdb_id")


def key_count_report(records: DataFrame) -> DataFrame:
    return key_counts(records, "record")


def head_report(records: DataFrame, n: int = 5) -> DataFrame:
    return head_rows(records.select("rec_pos", "body"), "rec_pos", n)


def records_table(records: DataFrame) -> DataFrame:
    """One column per key of any record (compact JSON text), absent or null keys NULL."""
    return records_to_table(records.select("rec_pos", "record"), "record")


def duplicate_key_report(records: DataFrame) -> DataFrame:
    """Film ids held by two or more film records, the surviving record and whether copies differ.

    Copies differ exactly when the smallest and largest body texts differ, so one
    partially aggregated pass answers it without pairing records.
    """
    films = with_imdb_id(film_records(records)).where(F.col("imdb_id").isNotNull())
    return (
        films.groupBy("imdb_id")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("rec_pos").alias("kept_rec_pos"),
            F.min("body").alias("lo"),
            F.max("body").alias("hi"),
        )
        .where(F.col("records") >= 2)
        .select("imdb_id", "records", "kept_rec_pos", (F.col("lo") != F.col("hi")).alias("differing"))
    )


def id_collision_report(records: DataFrame) -> DataFrame:
    """Links whose id match runs into a further digit, and whether another film record shares the id."""
    films = with_imdb_id(film_records(records)).select("rec_pos", "imdb_link", "imdb_id")
    next_char = F.expr(f"regexp_extract(imdb_link, {raw(cfg.IMDB_ID_PATTERN + '(\\d?)')}, 1)")
    long_links = films.where(F.col("imdb_id").isNotNull() & (next_char != ""))
    per_id = films.where(F.col("imdb_id").isNotNull()).groupBy("imdb_id").agg(F.count(F.lit(1)).alias("n"))
    return long_links.join(per_id, "imdb_id", "left").select("rec_pos", "imdb_link", "imdb_id", (F.col("n") > 1).alias("shared"))


def sparse_column_report(records: DataFrame) -> DataFrame:
    """Per merged key of any film record (plus imdb_id): present values among kept records and whether it is kept.

    The kept-record count is one scalar aggregate; each key's count is a grouped,
    partially aggregated count; keys seen only in dropped copies get 0.
    """
    films = keyed_films(records)
    kept = first_per_id(films.drop("body", "alt_titles"))
    total = kept.count()
    all_keys = films.selectExpr("explode(map_keys(record)) AS column_name").distinct()
    present = (
        kept.selectExpr("explode(record) AS (column_name, v)")
        .selectExpr("column_name", "v IS NOT NULL AND NOT is_variant_null(v) AS present")
        .groupBy("column_name")
        .agg(F.count_if(F.col("present")).alias("non_null"))
    )
    ids = kept.agg(F.count("imdb_id").alias("non_null")).select(F.lit("imdb_id").alias("column_name"), "non_null")
    counted = all_keys.join(present, "column_name", "left").unionByName(ids)
    non_null = F.coalesce(F.col("non_null"), F.lit(0).cast("bigint"))
    nulls = F.lit(total).cast("bigint") - non_null
    return counted.select(
        "column_name",
        non_null.alias("non_null"),
        nulls.alias("nulls"),
        (nulls < F.lit(cfg.MAX_NULL_RATIO * total)).alias("kept"),
    )


PARSED_FIELDS = [
    (cfg.BOX_OFFICE_KEY, "box_office"),
    (cfg.BUDGET_KEY, "budget"),
    (cfg.RELEASE_DATE_KEY, "release_date"),
    (cfg.RUNNING_TIME_KEY, "running_time"),
]


def non_string_cell_report(records: DataFrame) -> DataFrame:
    """Cells of the parsed fields, among kept records, that are lists, numbers or other non-text."""
    kept = kept_films(records)
    entries = ", ".join(f"named_struct('column_name', {string(k)}, 'v', {value(k)})" for k, _ in PARSED_FIELDS)
    exploded = kept.selectExpr("rec_pos", "imdb_id", f"explode(array({entries})) AS c").selectExpr(
        "rec_pos", "imdb_id", "c.column_name AS column_name", "c.v AS v", "schema_of_variant(c.v) AS s"
    )
    kind = cells.kind_sql("v", "s")
    wanted = ", ".join(string(k) for k in (cells.ARRAY, cells.NUMBER, cells.BOOLEAN, cells.OBJECT))
    return exploded.where(F.expr(f"({kind}) IN ({wanted})")).selectExpr("rec_pos", "imdb_id", "column_name", "to_json(v) AS value_json")


def value_kind_report(records: DataFrame) -> DataFrame:
    """Per merged key of the kept film records, how many values are strings, lists, numbers, objects or null.

    Sizes each parsing rule before it runs: a rule written for text sees lists, numbers and nulls too.
    """
    kept = kept_films(records)
    cells_df = kept.selectExpr("explode(record) AS (column_name, v)").selectExpr(
        "column_name", f"{cells.kind_sql('v', 'schema_of_variant(v)')} AS value_kind"
    )
    return cells_df.groupBy("column_name", "value_kind").agg(F.count(F.lit(1)).alias("records"))


def parse_quality_report(records: DataFrame) -> DataFrame:
    """Per free-text field: present raw values among kept records, and how many the rules turned into values."""
    kept = kept_films(records)
    flags = kept.selectExpr(
        "*", *[f"{value(k)} IS NOT NULL AND NOT is_variant_null({value(k)}) AS p_{name}" for k, name in PARSED_FIELDS]
    )
    typed = type_records(flags, keep=[f"p_{name}" for _, name in PARSED_FIELDS])
    aggs = []
    for _, name in PARSED_FIELDS:
        ok = F.col(name).isNotNull() & (F.col(name) != 0) if name == "running_time" else F.col(name).isNotNull()
        aggs += [F.count_if(F.col(f"p_{name}")).alias(f"present_{name}"), F.count_if(ok).alias(f"parsed_{name}")]
    counts = typed.agg(*aggs)
    rows = ", ".join(
        f"named_struct('field', {string(name)}, 'present', present_{name}, 'parsed', parsed_{name})" for _, name in PARSED_FIELDS
    )
    return counts.selectExpr(f"explode(array({rows})) AS r").selectExpr(
        "r.field AS field", "r.present AS present", "r.parsed AS parsed", "r.present - r.parsed AS unparsed"
    )


def _money_texts(records: DataFrame) -> DataFrame:
    """Present box-office and budget values of kept records with the text the money forms are tested on."""
    kept = record_texts(kept_films(records), ["bo", "bu"])
    bo_v, bo_s = cells.cell_sql("bo")
    bu_v, bu_s = cells.cell_sql("bu")
    entries = (
        f"named_struct('column_name', {string(cfg.BOX_OFFICE_KEY)}, 'present', {cells.present_sql(bo_v, bo_s)}, "
        f"'value_text', {cells.joined_text_sql(bo_v, bo_s)}), "
        f"named_struct('column_name', {string(cfg.BUDGET_KEY)}, 'present', {cells.present_sql(bu_v, bu_s)}, "
        f"'value_text', {collapse_ranges_sql(cells.joined_text_sql(bu_v, bu_s))})"
    )
    return (
        kept.selectExpr("rec_pos", f"explode(array({entries})) AS e")
        .selectExpr("rec_pos", "e.column_name AS column_name", "e.present AS present", "e.value_text AS value_text")
        .where(F.col("present"))
    )


def money_coverage_report(records: DataFrame) -> DataFrame:
    texts = _money_texts(records).select(
        "column_name", "value_text", contains_form_one("value_text").alias("one"), contains_form_two("value_text").alias("two")
    )
    t, one, two = F.col("value_text"), F.col("one"), F.col("two")
    return texts.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("values"),
        F.count_if(one).alias("form_one"),
        F.count_if(two).alias("form_two"),
        F.count_if(t.isNotNull() & ~one & ~two).alias("neither"),
    )


def money_unmatched_report(records: DataFrame) -> DataFrame:
    texts = _money_texts(records)
    t = F.col("value_text")
    return texts.where(t.isNotNull() & ~contains_form_one("value_text") & ~contains_form_two("value_text")).select(
        "rec_pos", "column_name", "value_text"
    )


def _running_time_texts(records: DataFrame) -> DataFrame:
    kept = record_texts(kept_films(records), ["rt"])
    v, s = cells.cell_sql("rt")
    return kept.selectExpr("rec_pos", f"{v} AS v", f"{cells.joined_text_sql(v, s)} AS text").where(F.expr(cells.present_sql(v, s)))


def running_time_coverage_report(records: DataFrame) -> DataFrame:
    texts = _running_time_texts(records)
    first = F.coalesce(starts_with_minutes("text"), F.lit(False))
    return texts.agg(F.count(F.lit(1)).alias("values"), F.count_if(first).alias("minutes_first")).select(
        "values", "minutes_first", (F.col("values") - F.col("minutes_first")).alias("other")
    )


def running_time_unmatched_report(records: DataFrame) -> DataFrame:
    texts = _running_time_texts(records)
    first = F.coalesce(starts_with_minutes("text"), F.lit(False))
    return texts.where(~first).select("rec_pos", F.coalesce(F.col("text"), F.to_json("v")).alias("value_text"))


def _texts(records: DataFrame, name: str, builder) -> DataFrame:
    return record_texts(records, [name]).selectExpr("rec_pos", f"{_sql(builder, name)} AS t")


def box_office_values(records: DataFrame) -> DataFrame:
    return normalize_money(_texts(records, "bo", cells.joined_text_sql), "t", "box_office").select("rec_pos", "box_office")


def budget_values(records: DataFrame) -> DataFrame:
    return normalize_money(_texts(records, "bu", cells.joined_text_sql), "t", "budget", citations=True).select("rec_pos", "budget")


def release_date_values(records: DataFrame) -> DataFrame:
    return normalize_dates(_texts(merge_keys(records), "rd", cells.joined_text_sql), "t", "release_date").select("rec_pos", "release_date")


def running_time_values(records: DataFrame) -> DataFrame:
    df = _texts(merge_keys(records), "rt", cells.joined_text_any_sql)
    return normalize_durations(df, "t", "running_time").select("rec_pos", "running_time")


# DuckDB statements of some of the reports above, used to test them ---------------------

_KEYS = "json_keys(body)"
_FILM_WHERE = (
    f"(list_contains({_KEYS}, 'Director') OR list_contains({_KEYS}, 'Directed by')) "
    f"AND list_contains({_KEYS}, 'imdb_link') AND NOT list_contains({_KEYS}, 'No. of episodes')"
)
_FILM_IDS = f"""
    SELECT rec_pos, body, link AS imdb_link, nullif(regexp_extract(link, 'tt[0-9]{{7}}'), '') AS imdb_id
    FROM (
        SELECT rec_pos, body,
               CASE WHEN json_type(body, '$.imdb_link') = 'VARCHAR' THEN json_extract_string(body, '$.imdb_link') END AS link
        FROM wiki_movies_raw WHERE {_FILM_WHERE}
    )"""

WIKI_HEAD_SQL = "SELECT rec_pos, body FROM wiki_movies_raw ORDER BY rec_pos LIMIT 5"

WIKI_KEY_COUNTS_SQL = """
    SELECT je.key AS key_name, count(*)::BIGINT AS records, count(*) FILTER (WHERE je.type <> 'NULL')::BIGINT AS non_null
    FROM wiki_movies_raw, json_each(body) je
    GROUP BY je.key"""

WIKI_FILM_FILTER_SQL = f"SELECT rec_pos, body FROM wiki_movies_raw WHERE {_FILM_WHERE}"

WIKI_IMDB_ID_SQL = f"SELECT rec_pos, imdb_link, imdb_id FROM ({_FILM_IDS})"

WIKI_DUPLICATE_KEYS_SQL = f"""
    WITH f AS ({_FILM_IDS}), g AS (
        SELECT imdb_id, count(*)::BIGINT AS records, min(rec_pos) AS kept_rec_pos, arg_min(body, rec_pos) AS kept_body
        FROM f WHERE imdb_id IS NOT NULL GROUP BY imdb_id HAVING count(*) >= 2)
    SELECT g.imdb_id, g.records, g.kept_rec_pos, bool_or(f.body <> g.kept_body) AS differing
    FROM g JOIN f ON f.imdb_id = g.imdb_id
    GROUP BY g.imdb_id, g.records, g.kept_rec_pos"""

IMDB_ID_COLLISIONS_SQL = f"""
    WITH f AS ({_FILM_IDS}), n AS (SELECT imdb_id, count(*) AS c FROM f WHERE imdb_id IS NOT NULL GROUP BY imdb_id)
    SELECT f.rec_pos, f.imdb_link, f.imdb_id, n.c > 1 AS shared
    FROM f JOIN n ON f.imdb_id = n.imdb_id
    WHERE regexp_extract(f.imdb_link, 'tt[0-9]{{7}}([0-9]?)', 1) <> ''"""
