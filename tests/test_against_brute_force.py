"""The Spark jobs against plain-Python versions, over whole small tables (odd rows included)."""

from __future__ import annotations

import datetime as dt
import json
import os
import statistics
from collections import Counter, defaultdict

import pytest

from marquee.plans import jobs
from marquee.plans.catalog import UnreadableCatalogError, clean_catalog
from marquee.sources.csv import CATALOG_COLUMNS
from tests import brute
from tests.helpers import dicts_as_rows, norm, rows_of, table_rows


def wiki_rows(root):
    return [(r["rec_pos"], r["body"]) for r in table_rows(root, "wiki_movies_raw")]


def catalog_fails(root) -> bool:
    try:
        brute.clean_catalog(table_rows(root, "movie_metadata"))
        return False
    except ValueError:
        return True


CLEAN_COLS = ["imdb_id", "rec_pos", "url", "title", "imdb_link", "box_office", "budget", "release_date",
              "running_time", "language"] + [n for _, n in brute.ARRAYS]


def test_wiki_clean(spark, root):
    got = jobs.wiki_clean(spark, root)
    assert got.columns == CLEAN_COLS
    assert rows_of(got) == dicts_as_rows(brute.clean_wiki(wiki_rows(root)), CLEAN_COLS)


def test_per_record_parses(spark, root):
    recs = brute.parsed(wiki_rows(root))
    expect_bo = Counter((p, norm(brute.money(r.get("Box office"), False))) for p, _, r in recs)
    expect_bu = Counter((p, norm(brute.money(r.get("Budget"), True))) for p, _, r in recs)
    expect_rd = Counter((p, brute.release_date(brute.merge(r).get("Release date"))) for p, _, r in recs)
    expect_rt = Counter((p, norm(brute.running_time(brute.merge(r).get("Running time")))) for p, _, r in recs)
    assert rows_of(jobs.box_office_parse(spark, root)) == expect_bo
    assert rows_of(jobs.budget_parse(spark, root)) == expect_bu
    assert rows_of(jobs.release_date_parse(spark, root)) == expect_rd
    assert rows_of(jobs.running_time_parse(spark, root)) == expect_rt


def test_film_filter_and_ids(spark, root):
    recs = brute.parsed(wiki_rows(root))
    films = [(p, b) for p, b, r in recs if brute.is_film(r)]
    assert rows_of(jobs.wiki_film_filter(spark, root)) == Counter(films)
    ids = Counter()
    for p, _, r in recs:
        if brute.is_film(r):
            link = brute.imdb_link(r)
            ids[(p, link, brute.imdb_id(link))] += 1
    assert rows_of(jobs.wiki_imdb_id(spark, root)) == ids


def test_synonym_merge(spark, root):
    expect = Counter()
    for p, _, r in brute.parsed(wiki_rows(root)):
        for k, v in brute.merge(r).items():
            expect[(p, k, brute.compact(v))] += 1
    got = Counter(
        (p, k, brute.compact(json.loads(v))) for p, k, v in rows_of(jobs.wiki_synonym_merge(spark, root)).elements()
    )
    assert got == expect


def test_key_counts(spark, root):
    records, non_null = Counter(), Counter()
    for _, _, r in brute.parsed(wiki_rows(root)):
        for k, v in r.items():
            records[k] += 1
            non_null[k] += v is not None
    expect = Counter((k, records[k], non_null[k]) for k in records)
    assert rows_of(jobs.wiki_key_counts(spark, root)) == expect


def test_duplicate_keys(spark, root):
    groups = defaultdict(list)
    for p, b, r in brute.parsed(wiki_rows(root)):
        if brute.is_film(r):
            key = brute.imdb_id(brute.imdb_link(r))
            if key is not None:
                groups[key].append((p, b))
    expect = Counter()
    for key, items in groups.items():
        if len(items) >= 2:
            kept = min(items)
            expect[(key, len(items), kept[0], any(b != kept[1] for _, b in items))] += 1
    assert rows_of(jobs.wiki_duplicate_keys(spark, root)) == expect


def test_sparse_columns(spark, root):
    recs = brute.parsed(wiki_rows(root))
    keys = set()
    for _, _, r in recs:
        if brute.is_film(r):
            keys |= set(brute.merge(r))
    kept = brute.kept_films(wiki_rows(root))
    total = len(kept)
    expect = Counter()
    for k in keys | {"imdb_id"}:
        if k == "imdb_id":
            nn = sum(1 for key in kept if key is not None)
        else:
            nn = sum(1 for _, m, _ in kept.values() if m.get(k) is not None)
        expect[(k, nn, total - nn, (total - nn) < 0.9 * total)] += 1
    assert rows_of(jobs.wiki_sparse_columns(spark, root)) == expect


def test_catalog_clean(spark, root):
    meta = table_rows(root, "movie_metadata")
    if catalog_fails(root):
        with pytest.raises(Exception):
            jobs.catalog_clean(spark, root).collect()
        assert jobs.catalog_cast_failures(spark, root).count() > 0
        return
    got = jobs.catalog_clean(spark, root)
    cols = got.columns
    assert "adult" not in cols and len(cols) == 23
    assert rows_of(got) == dicts_as_rows(brute.clean_catalog(meta), cols)
    assert jobs.catalog_cast_failures(spark, root).count() == 0


MOVIE_COLS = ["imdb_id", "kaggle_id", "title", "original_title", "tagline", "belongs_to_collection", "wikipedia_url",
              "imdb_link", "runtime", "budget", "revenue", "release_date", "popularity", "vote_average", "vote_count",
              "genres", "original_language", "overview", "spoken_languages", "country", "production_companies",
              "production_countries", "distributor", "producers", "director", "starring", "cinematography", "editors",
              "writers", "composers", "based_on"]


def test_movies_build(spark, root):
    if catalog_fails(root):
        with pytest.raises(Exception):
            jobs.movies_build(spark, root).collect()
        return
    got = jobs.movies_build(spark, root)
    assert got.columns == MOVIE_COLS
    expect = brute.movies(wiki_rows(root), table_rows(root, "movie_metadata"))
    assert len(expect) > 0
    assert rows_of(got) == dicts_as_rows(expect, MOVIE_COLS)


def rating_rows(root):
    return [(r["userId"], r["movieId"], r["rating"], r["timestamp"]) for r in table_rows(root, "user_ratings")]


def test_rating_counts(spark, root):
    counts = brute.rating_counts(rating_rows(root))
    assert rows_of(jobs.rating_counts_long(spark, root)) == Counter({(m, r, n): 1 for (m, r), n in counts.items()})
    values = sorted({r for _, r in counts})
    piv = jobs.rating_counts_pivot(spark, root)
    names = [f"rating_{v:.1f}".replace(".", "_") for v in values]
    assert piv.columns == ["movieId", *names]
    films = sorted({m for m, _ in counts})
    expect = Counter(tuple([m, *[counts.get((m, v), 0) for v in values]]) for m in films)
    assert rows_of(piv) == expect


def test_movies_with_ratings(spark, root):
    if catalog_fails(root):
        pytest.skip("test_unreadable_catalogue_fails_every_job covers this folder")
    counts = brute.rating_counts(rating_rows(root))
    values = sorted({r for _, r in counts})
    names = [f"rating_{v:.1f}".replace(".", "_") for v in values]
    got = jobs.movies_with_ratings(spark, root)
    assert got.columns == MOVIE_COLS + names
    expect = []
    for m in brute.movies(wiki_rows(root), table_rows(root, "movie_metadata")):
        row = dict(m)
        for v, n in zip(values, names):
            row[n] = counts.get((m["kaggle_id"], v), 0)
        expect.append(row)
    assert rows_of(got) == dicts_as_rows(expect, MOVIE_COLS + names)


def test_rating_summaries(spark, root):
    rows = rating_rows(root)
    values = sorted(r for _, _, r, _ in rows if r is not None)
    got = jobs.rating_describe(spark, root).first()
    assert got["count"] == len(values)
    assert got["mean"] == pytest.approx(statistics.fmean(values), rel=1e-12)
    assert got["std"] == pytest.approx(statistics.stdev(values), rel=1e-9)
    assert (got["min"], got["max"]) == (values[0], values[-1])
    for p, name in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]:
        assert got[name] == pytest.approx(brute.quantile(values, p))
    approx = jobs.rating_describe_approx(spark, root).first()
    n = len(values)
    for p, name in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]:
        q = approx[name]
        lo, hi = values.index(q), n - 1 - values[::-1].index(q)
        assert lo - 0.01 * n <= p * n <= hi + 0.01 * n
    per_film = defaultdict(list)
    for u, m, r, _ in rows:
        if u is not None:
            per_film[m].append(r)
    expect = Counter(
        (m, len(v), norm(statistics.fmean(v)), min(v), max(v), norm(statistics.median(v))) for m, v in per_film.items()
    )
    assert rows_of(jobs.film_rating_summary(spark, root)) == expect


def test_histogram(spark, root):
    values = [r for _, _, r, _ in rating_rows(root) if r is not None]
    lo, hi = min(values), max(values)
    w = (hi - lo) / 10
    counts = Counter()
    for r in values:
        b = next(i for i in range(10) if lo + i * w <= r < lo + (i + 1) * w or (i == 9 and r == hi))
        counts[b] += 1
    expect = Counter((b, norm(lo + b * w), norm(lo + (b + 1) * w), counts.get(b, 0)) for b in range(10))
    assert rows_of(jobs.rating_histogram(spark, root)) == expect


def test_added_match_reports(spark, root):
    if catalog_fails(root):
        pytest.skip("test_unreadable_catalogue_fails_every_job covers this folder")
    w = {r["imdb_id"]: r for r in brute.clean_wiki(wiki_rows(root)) if r["imdb_id"] is not None}
    pairs = []
    for c in brute.clean_catalog(table_rows(root, "movie_metadata")):
        a = w.get(c["imdb_id"])
        if a is None:
            continue
        wd, kd = a["release_date"], c["release_date"]
        if wd is not None and kd is not None and wd > dt.date(1996, 1, 1) and kd < dt.date(1965, 1, 1):
            continue
        pairs.append((a, c))
    missing = Counter((a["imdb_id"], a["rec_pos"], c["id"], c["title"], c["release_date"]) for a, c in pairs if a["release_date"] is None)
    assert rows_of(jobs.missing_wiki_release_dates(spark, root)) == missing
    assert rows_of(jobs.matched_video_counts(spark, root)) == Counter((v, n) for v, n in Counter(c["video"] for _, c in pairs).items())
    companies = Counter(
        (a["imdb_id"], a["rec_pos"], c["id"], json.dumps(a["production_company"], ensure_ascii=False, separators=(",", ":")) if a["production_company"] is not None else None, c["production_companies"])
        for a, c in pairs
    )
    assert rows_of(jobs.production_company_pairs(spark, root)) == companies


def test_value_kinds(spark, root):
    kinds = {str: "string", list: "array", dict: "object", bool: "boolean", type(None): "null"}
    expect = Counter()
    for _, m, _ in brute.kept_films(wiki_rows(root)).values():
        for k, v in m.items():
            expect[(k, kinds.get(type(v), "number"))] += 1
    got = Counter({(r["column_name"], r["value_kind"]): r["records"] for r in jobs.wiki_value_kinds(spark, root).collect()})
    assert got == expect


def test_catalog_numeric_shapes(spark, root):
    import re

    kept = [r for r in table_rows(root, "movie_metadata") if r["adult"] == "False"]
    expect = Counter()
    for c in ["budget", "id", "popularity", "revenue", "runtime", "vote_average", "vote_count"]:
        k = Counter()
        for r in kept:
            t = r[c]
            number = t is not None and brute.DEC_RE.fullmatch(t) is not None
            if t is None:
                k["nulls"] += 1
            elif number and float(t) == 0:
                k["zeros"] += 1
            elif brute.INT_RE.fullmatch(t):
                k["integers"] += 1
            elif number and re.search("[eE]", t):
                k["exponents"] += 1
            elif number:
                k["decimals"] += 1
            else:
                k["other"] += 1
        expect[(c, len(kept), k["nulls"], k["zeros"], k["integers"], k["decimals"], k["exponents"], k["other"])] += 1
    cols = ["column_name", "rows", "nulls", "zeros", "integers", "decimals", "exponents", "other"]
    assert rows_of(jobs.catalog_numeric_shapes(spark, root), cols) == expect


def brute_pairs(root):
    """(cleaned record, cleaned catalogue row) for every match on a non-null film id."""
    w = {r["imdb_id"]: r for r in brute.clean_wiki(wiki_rows(root)) if r["imdb_id"] is not None}
    return [(w[c["imdb_id"]], c) for c in brute.clean_catalog(table_rows(root, "movie_metadata")) if c["imdb_id"] in w]


def conflicting(a, c):
    wd, kd = a["release_date"], c["release_date"]
    return wd is not None and kd is not None and wd > dt.date(1996, 1, 1) and kd < dt.date(1965, 1, 1)


def test_match_reports(spark, root):
    if catalog_fails(root):
        pytest.skip("test_unreadable_catalogue_fails_every_job covers this folder")
    pairs = brute_pairs(root)
    good = [(a, c) for a, c in pairs if not conflicting(a, c)]
    assert jobs.wiki_catalog_match(spark, root).count() == len(pairs)
    assert rows_of(jobs.date_conflicts(spark, root)) == Counter(
        (a["imdb_id"], a["rec_pos"], c["id"], c["title"], a["release_date"], c["release_date"]) for a, c in pairs if conflicting(a, c)
    )
    assert rows_of(jobs.title_mismatches(spark, root)) == Counter(
        (a["imdb_id"], a["rec_pos"], c["id"], a["title"], c["title"]) for a, c in pairs
        if a["title"] is None or c["title"] is None or a["title"] != c["title"]
    )
    assert rows_of(jobs.movies_missing_titles(spark, root)) == Counter(
        (a["imdb_id"], a["rec_pos"], c["id"], a["title"], c["title"]) for a, c in pairs if c["title"] in (None, "")
    )
    dates = Counter((a["release_date"], c["release_date"]) for a, c in pairs)
    assert rows_of(jobs.release_date_pairs(spark, root)) == Counter({(x, y, n): 1 for (x, y), n in dates.items()})
    langs = Counter(a["language"] for a, _ in good)
    assert rows_of(jobs.language_counts(spark, root)) == Counter({(k, n): 1 for k, n in langs.items()})
    orig = Counter(c["original_language"] for _, c in good)
    assert rows_of(jobs.original_language_counts(spark, root)) == Counter({(k, n): 1 for k, n in orig.items()})

    def zero(v):
        return 0.0 if v is None else float(v)

    sp = Counter()
    for a, c in pairs:
        sp[("runtime", zero(a["running_time"]), zero(c["runtime"]))] += 1
        sp[("budget", zero(a["budget"]), zero(c["budget"]))] += 1
        if a["box_office"] is not None and a["box_office"] < 1e9:
            sp[("revenue", zero(a["box_office"]), zero(c["revenue"]))] += 1
    assert rows_of(jobs.source_pairs(spark, root)) == Counter({(m, norm(x), norm(y), n): 1 for (m, x, y), n in sp.items()})
    gaps = Counter()
    for measure, cat_col, wiki_col in [("runtime", "runtime", "running_time"), ("budget", "budget", "budget"), ("revenue", "revenue", "box_office")]:
        cv = [(c[cat_col], a[wiki_col]) for a, c in good]
        gaps[(measure, len(good), sum(1 for x, _ in cv if x == 0), sum(1 for x, f in cv if x == 0 and f is not None and f != 0),
              sum(1 for x, f in cv if x == 0 and f is None), sum(1 for x, _ in cv if x is None))] += 1
    assert rows_of(jobs.gap_fill_counts(spark, root)) == gaps


def test_unrated_films(spark, root):
    if catalog_fails(root):
        pytest.skip("test_unreadable_catalogue_fails_every_job covers this folder")
    rated = {m for u, m, _, _ in rating_rows(root) if u is not None}
    movies = brute.movies(wiki_rows(root), table_rows(root, "movie_metadata"))
    expect = Counter((m["imdb_id"], m["kaggle_id"], m["title"]) for m in movies if m["kaggle_id"] not in rated)
    assert rows_of(jobs.unrated_films(spark, root)) == expect


def test_coverage_reports(spark, root):
    import re

    one = brute.WORDS
    two = brute.FIGURES
    kept = brute.kept_films(wiki_rows(root)).values()
    cover, unmatched = Counter(), Counter()
    for key in ("Box office", "Budget"):
        values = f1 = f2 = neither = 0
        for pos, m, _ in kept:
            v = m.get(key)
            if v is None:
                continue
            values += 1
            t = brute.joined(v)
            if t is None:
                continue
            if key == "Budget":
                t = re.sub(r"\$.*[-—–](?![a-z])", "$", t)
            a, b = bool(one.search(t)), bool(two.search(t))
            f1 += a
            f2 += b
            if not a and not b:
                neither += 1
                unmatched[(pos, key, t)] += 1
        cover[(key, values, f1, f2, neither)] += 1
    assert rows_of(jobs.money_form_coverage(spark, root)) == cover
    assert rows_of(jobs.money_unmatched(spark, root)) == unmatched
    values = first = 0
    rt_unmatched = Counter()
    for pos, m, _ in kept:
        v = m.get("Running time")
        if v is None:
            continue
        values += 1
        t = brute.joined(v)
        if t is not None and re.match(r"^\d*\s*m", t, re.IGNORECASE):
            first += 1
        else:
            rt_unmatched[(pos, t if t is not None else brute.compact(v))] += 1
    assert rows_of(jobs.running_time_coverage(spark, root)) == Counter({(values, first, values - first): 1})
    assert rows_of(jobs.running_time_unmatched(spark, root)) == rt_unmatched
    fields = [("Box office", "box_office"), ("Budget", "budget"), ("Release date", "release_date"), ("Running time", "running_time")]
    clean = {r["rec_pos"]: r for r in brute.clean_wiki(wiki_rows(root))}
    quality = Counter()
    non_string = Counter()
    for key, name in fields:
        present = parsed = 0
        for pos, m, _ in kept:
            v = m.get(key)
            if v is not None:
                present += 1
                if not isinstance(v, str):
                    non_string[(pos, brute.imdb_id(brute.imdb_link(m)), key, brute.compact(v))] += 1
            val = clean[pos][name]
            if val is not None and not (name == "running_time" and val == 0):
                parsed += 1
        quality[(name, present, parsed, present - parsed)] += 1
    assert rows_of(jobs.wiki_parse_quality(spark, root)) == quality
    got_ns = Counter((p, i, k, brute.compact(json.loads(v))) for p, i, k, v in rows_of(jobs.wiki_non_string_cells(spark, root)).elements())
    assert got_ns == non_string


def test_stage_counts_alt_titles_and_match_view(spark, root):
    recs = brute.parsed(wiki_rows(root))
    films = [(p, r) for p, _, r in recs if brute.is_film(r)]
    alt = Counter()
    for p, r in films:
        found = {k: brute.compact(r[k]) for k in brute.ALT if k in r}
        alt[(p, tuple(sorted(found.items())) if found else None)] += 1
    assert rows_of(jobs.wiki_alt_titles(spark, root)) == alt
    if catalog_fails(root):
        pytest.skip("test_unreadable_catalogue_fails_every_job covers this folder")
    pairs = brute_pairs(root)
    view = Counter(
        (a["imdb_id"], a["rec_pos"], c["id"], a["title"], c["title"], a["release_date"], c["release_date"],
         norm(a["running_time"]), norm(c["runtime"]), norm(a["budget"]), c["budget"], norm(a["box_office"]),
         norm(c["revenue"]), a["language"], c["original_language"])
        for a, c in pairs
    )
    assert rows_of(jobs.wiki_catalog_match(spark, root)) == view
    meta = table_rows(root, "movie_metadata")
    ratings = rating_rows(root)
    movies = brute.movies(wiki_rows(root), meta)
    stages = {
        "raw_records": len(recs), "film_records": len(films), "unique_films": len(brute.clean_wiki(wiki_rows(root))),
        "catalog_rows": len(meta), "catalog_kept": len(brute.clean_catalog(meta)), "matched": len(pairs),
        "movies": len(movies), "rating_rows": len(ratings), "rating_rows_counted": sum(1 for u, *_ in ratings if u is not None),
    }
    assert rows_of(jobs.etl_stage_counts(spark, root)) == Counter(stages.items())
    constant = {}
    for col_name in MOVIE_COLS:
        values = {json.dumps(m[col_name], default=str) for m in movies}
        if len(values) == 1:
            v = movies[0][col_name]
            constant[col_name] = None if v is None else (brute.compact(v) if isinstance(v, list) else str(v))
    got = {r["column_name"]: r["value_text"] for r in jobs.movies_constant_columns(spark, root).collect()}
    assert set(got) == set(constant)
    for k, v in constant.items():
        if v is None or isinstance(movies[0][k], (str, list, dt.date)):
            assert got[k] == v, k


def test_records_to_columns(spark, root):
    recs = brute.parsed(wiki_rows(root))
    keys = sorted({k for _, _, r in recs for k in r})
    names, seen = [], Counter()
    for k in keys:
        seen[k.lower()] += 1
        names.append(k if seen[k.lower()] == 1 else f"{k}__{seen[k.lower()]}")
    got = jobs.wiki_records_to_columns(spark, root)
    assert got.columns == ["rec_pos", *names]
    expect = Counter(
        tuple([p, *[brute.compact(r[k]) if r.get(k) is not None else None for k in keys]]) for p, _, r in recs
    )
    actual = Counter(
        tuple([row[0], *[brute.compact(json.loads(v)) if v is not None else None for v in row[1:]]]) for row in got.collect()
    )
    assert actual == expect


CATALOG_JOBS = [
    "catalog_clean", "movies_build", "movies_constant_columns", "movies_with_ratings", "wiki_catalog_match", "date_conflicts",
    "movies_missing_titles", "title_mismatches", "source_pairs", "release_date_pairs", "language_counts", "original_language_counts",
    "gap_fill_counts", "unrated_films", "etl_stage_counts", "missing_wiki_release_dates", "matched_video_counts", "production_company_pairs",
]


@pytest.mark.parametrize("job", CATALOG_JOBS)
def test_unreadable_catalogue_fails_every_job(spark, job):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert jobs.catalog_cast_failures(spark, root).count() > 0
    with pytest.raises(UnreadableCatalogError):
        getattr(jobs, job)(spark, root).collect()


def test_unreadable_row_without_a_film_id_fails_too(spark):
    row = {name: None for name in CATALOG_COLUMNS} | {"adult": "False", "budget": "5\n", "id": "1", "popularity": "1.5"}
    schema = ", ".join(f"`{name}` string" for name in CATALOG_COLUMNS)
    with pytest.raises(UnreadableCatalogError):
        clean_catalog(spark.createDataFrame([row], schema))


def test_repeated_ratings_and_years(spark, root):
    rows = rating_rows(root)
    copies = Counter(rows)
    assert rows_of(jobs.ratings_repeated_rows(spark, root)) == Counter({norm([*k, n]): 1 for k, n in copies.items() if n > 1})
    found = jobs.rating_time_profile(spark, root).collect()
    years = Counter((dt.datetime.fromtimestamp(r[3], dt.UTC).year, r[2]) for r in rows)
    assert {(r["year"], r["rating"]): r["ratings"] for r in found} == years
    early = sum(r[2] % 1 != 0 and r[3] < 1_045_526_400 for r in rows)
    assert sum(r["too_early"] for r in found) == early
