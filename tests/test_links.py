"""Link tables, the genre report and the match of unlinked pages against plain-Python versions."""

from __future__ import annotations

import ast
import json
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from marquee import tables
from marquee.functions.literals import entries_sql, entry_value_sql, readable_sql
from marquee.plans import jobs, links, register, unlinked, wiki
from tests.helpers import rows_of, table_rows

READABLE = [
    "[{'id': 18, 'name': 'Drama'}, {'name': \"Ti'm\", 'id': 7}]", '[{"id": 1, "name": "say \\"hi\\""}]', "[{'id': None, 'name': 'x'}]", "[{}, {'name': 'only'}]",
    r"[{'id': 'tab\t\x41é\U0001F600\101\'\"\\n', 'name': '\\\\x41'}]", " [ { 'id' : -1.5e3 , 'name' : True , } , ] ", "[{'id': 1, 'id': 2}]",
    "[{'id': 3, 'name': 'brackets ]}, {in text'}]", "[{'name': 'a\\\nb'}]", "[" + ", ".join(f"{{'id': {i}, 'name': 'n{i}'}}" for i in range(3000)) + "]",
]
UNREADABLE = ["", "nan", "0.065736", "[1, 2]", "[{'id': 1} {'id': 2}]", "[{'id': 1}", "{'id': 1}", "[{'name': 'a}]", "[{'name': '\\x4'}]", "[{'name': x}]", "[{'a': 1}], []"]


def test_python_literals(spark):
    df = spark.createDataFrame(list(enumerate(READABLE + UNREADABLE)), "i int, t string")
    entries = f"transform({entries_sql('t')}, e -> array({entry_value_sql('e', 'id')}, {entry_value_sql('e', 'name')}))"
    got = df.selectExpr("i", f"{readable_sql('t')} AS ok", f"{entries} AS entries").orderBy("i").collect()
    text = lambda v: v if v is None or isinstance(v, str) else str(v)
    for row, literal in zip(got, READABLE):
        want = [[text(e.get("id")), text(e.get("name"))] for e in ast.literal_eval(literal.strip())]
        assert row.ok and [[v and v.replace("-1.5e3", "-1500.0") for v in e] for e in row.entries] == want
    assert [row.ok for row in got[len(READABLE):]] == [False] * len(UNREADABLE)


MOVIES = [  # made-up films; the second and third row are one film
    (1, "[{'id': 18, 'name': 'Drama'}, {'id': 18, 'name': 'Drama'}, {'id': 35, 'name': 'Comedy'}]", "2000-05-01", 10.0),
    (2, "[{'id': 18, 'name': 'Drama'}]", "2000-01-01", 1.0), (2, "[{'id': 18, 'name': 'Drama'}]", "2000-01-01", 4.0), (2, "[{'id': 18, 'name': 'Drama'}]", "2000-01-01", None),
    (3, "[]", "2000-01-01", None), (4, None, None, 5.0), (5, "nan", None, None), (6, "[{'id': 35, 'name': 'Comedy'}]", None, None),
]


def test_genre_report_counts_no_film_twice(spark):
    movies = spark.createDataFrame(MOVIES, "kaggle_id long, genres string, release_date string, revenue double").withColumn("release_date", F.to_date("release_date"))
    ratings = spark.createDataFrame([(9, 1, 4.0), (9, 1, 4.0), (8, 2, 1.0), (None, 2, 5.0), (8, 4, 3.0), (8, 77, 3.0)], "userId long, movieId long, rating double")
    assert rows_of(links.genre_year_report(movies, ratings)) == Counter([
        ("Drama", 2000, 2, 2, 14.0, 3, 3.0), ("Comedy", 2000, 1, 1, 10.0, 2, 4.0), (None, 2000, 1, 0, None, 0, None),
        (None, None, 2, 1, 5.0, 1, 3.0), ("Comedy", None, 1, 0, None, 0, None),
    ])


def test_links_and_genre_report_of_whole_tables(spark, small_root):
    movies = jobs.movies_build(spark, small_root).collect()
    want, films, ratings = set(), defaultdict(dict), defaultdict(list)
    for r in table_rows(small_root, "user_ratings"):
        if r["userId"] is not None:
            ratings[r["movieId"]].append(r["rating"])
    for m in movies:
        for kind, key in links.LITERAL_COLUMNS.items():
            found = ast.literal_eval(m[kind] or "[]")
            for i, e in enumerate([found] if isinstance(found, dict) else found):
                want.add((m["kaggle_id"], kind, i, None if e.get(key) is None else str(e[key]), e["name"]))
        for kind in links.PEOPLE_COLUMNS:
            want |= {(m["kaggle_id"], kind, i, None, name) for i, name in enumerate(m[kind] or []) if name is not None}
        year = m["release_date"] and m["release_date"].year
        for genre in {e["name"] for e in ast.literal_eval(m["genres"] or "[]")} or {None}:
            group = films[genre, year]
            group[m["kaggle_id"]] = max((v for v in (group.get(m["kaggle_id"]), m["revenue"]) if v is not None), default=None)
    assert rows_of(jobs.movies_link_tables(spark, small_root)) == Counter(want)
    report = Counter()
    for (genre, year), group in films.items():
        revenues, stars = [v for v in group.values() if v is not None], [s for f in group for s in ratings[f]]
        report[genre, year, len(group), len(revenues), round(sum(revenues), 6) if revenues else None, len(stars), round(sum(stars) / len(stars), 6) if stars else None] += 1
    assert rows_of(jobs.genre_year_report(spark, small_root)) == report


def test_unreadable_texts_are_kept_aside(spark):
    row = {c: None for c in [*links.LITERAL_COLUMNS, *links.PEOPLE_COLUMNS]} | {"kaggle_id": 1, "genres": "nan", "belongs_to_collection": "{'id': 3, 'name': 'C'}", "starring": [None, "A", "A"]}
    schema = ", ".join(["kaggle_id long", *[f"{c} string" for c in links.LITERAL_COLUMNS], *[f"{c} array<string>" for c in links.PEOPLE_COLUMNS]])
    movies = spark.createDataFrame([row, row], schema)
    assert rows_of(links.movie_links(movies)) == Counter([(1, "belongs_to_collection", 0, "3", "C"), (1, "starring", 1, None, "A"), (1, "starring", 2, None, "A")])
    assert rows_of(links.unreadable_lists(movies)) == Counter([(1, "genres", "nan")])


def plain_match(pages: list[tuple], films: list[tuple]) -> Counter:
    """``pages`` (rec_pos, imdb_id, title, year) and ``films`` (id, imdb_id, title, year), every page against every film."""
    page_ids, film_ids = {p[1] for p in pages} - {None}, {f[1] for f in films} - {None}
    out = Counter()
    for rec_pos, imdb_id, title, year in pages:
        if imdb_id in film_ids:
            continue
        ids = {
            f[0] for f in films if f[1] not in page_ids and not (imdb_id and f[1]) and None not in (title, year, f[2], f[3])
            and f[2].strip().lower() == title.strip().lower() and f[3] == year
        }
        out[rec_pos, imdb_id, title, year, len(ids), min(ids) if len(ids) == 1 else None] += 1
    return out


def pages_and_films(spark, root: str) -> tuple[list[tuple], list[tuple]]:
    pages = []
    for r in table_rows(root, "wiki_movies_raw"):
        body = json.loads(r["body"])
        if ("Director" in body or "Directed by" in body) and "No. of episodes" not in body:
            found = re.search(r"tt[0-9]{7}", body.get("imdb_link") or "")
            pages.append((r["rec_pos"], found and found[0], body.get("title") if isinstance(body.get("title"), str) else None, body.get("year")))
    films = [(r["id"], r["imdb_id"] if r["imdb_id"] != "0" else None, r["title"], r["release_date"] and r["release_date"].year) for r in jobs.catalog_clean(spark, root).collect()]
    return pages, films


def test_unlinked_pages_of_a_whole_table(spark, small_root):
    got = rows_of(jobs.unlinked_page_match(spark, small_root))
    assert got == plain_match(*pages_and_films(spark, small_root)) and got


@pytest.mark.parametrize("common", [1, 300])
def test_unlinked_pages_by_hand(spark, common):
    """Made-up pages and films: common titles, shared ids, other types than text and whole numbers, and odd spacing."""
    link = lambda n: f"https://films.example/tt{n:07d}/"
    bodies = [
        {"title": " The Film\n", "year": 2001}, {"title": "THE FILM", "year": 2001, "imdb_link": link(5)}, {"title": "Known", "year": 1999, "imdb_link": link(1)},
        {"title": ["The Film"], "year": 2001}, {"title": "The Film", "year": "2001"}, {"title": "The Film", "year": 2001.5}, {"title": "Éclair", "year": 1990},
        {"title": "The Film", "year": 2001, "No. of episodes": None}, *[{"title": "Common", "year": 1980}] * common,
    ]
    raw = spark.createDataFrame([(i, json.dumps({"Director": None, **b})) for i, b in enumerate(bodies)], "rec_pos long, body string")
    films = [(10, None, "the film", 2001), (10, "0", "the film", 2001), (11, "tt0000009", "The Film ", 2001), (12, "tt0000001", "Known", 1999), (13, None, "eclair", 1990),
             *[(100 + i, None, "common", 1980) for i in range(common)]]
    catalog = spark.createDataFrame(films, "id long, imdb_id string, title string, y int").select("*", F.make_date("y", F.lit(3), F.lit(1)).alias("release_date"))
    got = {tuple(r) for r in unlinked.match_unlinked_pages(wiki.parse(raw), catalog).collect()}
    assert got == {
        (0, None, " The Film\n", 2001, 2, None), (1, "tt0000005", "THE FILM", 2001, 1, 10), (3, None, None, 2001, 0, None), (4, None, "The Film", None, 0, None),
        (5, None, "The Film", None, 0, None), (6, None, "Éclair", 1990, 0, None),
        *[(8 + i, None, "Common", 1980, common, 100 if common == 1 else None) for i in range(common)],
    }


def plain_register(pages: list[tuple], films: list[tuple], ratings: list[tuple]) -> Counter:
    """Groups are merged one entry at a time: each is (pages, ids, links, film titles, page titles)."""
    groups = []
    matched = {row[0]: row[5] for row in plain_match(pages, films) if row[5] is not None}
    entries = [({p[0]}, {matched[p[0]]} if p[0] in matched else set(), {p[1]} - {None}, set(), {p[2]} - {None}) for p in pages]
    for entry in entries + [(set(), {f[0]}, {f[1]} - {None}, {f[2]} - {None}, set()) for f in films]:
        same = [g for g in groups if g[1] & entry[1] or g[2] & entry[2]]
        groups = [g for g in groups if g not in same] + [tuple(set().union(*parts) for parts in zip(entry, *same))]
    out = Counter()
    for positions, ids, links_, film_titles, page_titles in groups:
        given = [rating for user, film, rating in ratings if film in ids and user is not None]
        title = min(film_titles or page_titles, default=None)
        out[tuple(sorted(positions)), tuple(sorted(ids)), tuple(sorted(links_)), title, len(given), round(sum(given) / len(given), 6) if given else None] += 1
    return out


def test_register_by_hand(spark):
    """Made-up pages and films, tied over several steps: page 0 - link 1 - film 10 - link 2 - page 1, and page 2 to film 11 by title."""
    link = lambda n: f"tt{n:07d}"
    pages = [(0, link(1), "B", 2000), (1, link(2), None, None), (2, None, "Same", 1990), (3, link(7), "Alone", 1950), (4, None, None, None), (5, link(1), "A", 2000)]
    films = [(10, link(1), "Z", 2000), (10, link(2), "Y", 2000), (11, None, "same ", 1990), (11, None, "same ", 1990), (12, "0", None, None), (13, link(2), None, None)]
    ratings = [(1, 10, 4.0), (1, 10, 4.0), (None, 10, 1.0), (2, 13, 1.0), (3, 12, 2.5), (3, 99, 5.0)]
    bodies = [(pos, json.dumps({"Director": "x", "title": title, "year": year} | ({"imdb_link": id_} if id_ else {}))) for pos, id_, title, year in pages]
    catalog = spark.createDataFrame(films, "id long, imdb_id string, title string, y int").select("*", F.make_date("y", F.lit(3), F.lit(1)).alias("release_date"))
    rated = spark.createDataFrame(ratings, "userId long, movieId long, rating double")
    got = rows_of(register.film_register(wiki.parse(spark.createDataFrame(bodies, "rec_pos long, body string")), catalog, rated))
    assert got == Counter({
        ((0, 1, 5), (10, 13), (link(1), link(2)), "Y", 3, 3.0): 1, ((2,), (11,), (), "same ", 0, None): 1, ((3,), (), (link(7),), "Alone", 0, None): 1,
        ((4,), (), (), None, 0, None): 1, ((), (12,), (), None, 1, 2.5): 1,
    })
    assert got == plain_register(pages, [(i, None if id_ == "0" else id_, *rest) for i, id_, *rest in films], ratings)


def test_register_of_a_whole_table(spark, small_root):
    ratings = [(r["userId"], r["movieId"], r["rating"]) for r in table_rows(small_root, "user_ratings")]
    assert rows_of(jobs.film_register(spark, small_root)) == plain_register(*pages_and_films(spark, small_root), ratings)
