"""Record, catalogue, join and count rules on small hand-built tables, odd rows included."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from marquee.operators.combine import join_with_suffixes, pivot_counts, rating_column_name
from marquee.operators.profile import constant_columns, histogram, value_counts
from marquee.operators.quality import domain_violations
from marquee.operators.records import key_counts, parse_records
from marquee.operators.shape import dedup_keep_first, drop_rows_where, drop_sparse_columns
from marquee.plans import catalog, movies, ratings, wiki
from marquee.sources.csv import CATALOG_COLUMNS


def records(spark, bodies):
    rows = [(i, json.dumps(b)) for i, b in enumerate(bodies)]
    return wiki.parse(spark.createDataFrame(rows, "rec_pos bigint, body string"))


def merged(spark, body):
    row = wiki.merge_keys(records(spark, [body])).select(F.to_json("record").alias("j")).first()
    return json.loads(row["j"])


# Links, keys and titles below are made up for the tests.
LINK = "https://films.example/title/tt0000001/"


def test_film_filter_by_key_presence(spark):
    bodies = [
        {"Director": None, "imdb_link": LINK},
        {"Directed by": "A", "imdb_link": LINK, "No. of episodes": None},
        {"Directed by": "A"},
        {"imdb_link": LINK, "director": "lower-case key"},
        {"Directed by": "A", "imdb_link": None},
    ]
    kept = [r["rec_pos"] for r in wiki.film_records(records(spark, bodies)).collect()]
    assert sorted(kept) == [0, 4]


def test_alt_titles_absent_when_none(spark):
    got = wiki.alt_titles_report(records(spark, [{"Director": "A", "imdb_link": LINK}, {"Director": "A", "imdb_link": LINK, "French": "Le", "McCune–Reischauer": None}])).orderBy("rec_pos").collect()
    assert got[0]["alt_titles"] is None
    assert got[1]["alt_titles"] == {"French": '"Le"', "McCune–Reischauer": "null"}


@pytest.mark.parametrize(
    "body,key,expected",
    [
        ({"Screenplay by": "A", "Story by": "B"}, "Writer(s)", "B"),
        ({"Director": "A", "Directed by": None}, "Director", None),
        ({"Released": "A", "Release Date": "B", "Release date": "C"}, "Release date", "A"),
        ({"Release Date": "B", "Release date": "C", "Original release": "D"}, "Release date", "B"),
        ({"Producer": "P", "Produced by": "Q", "Producer(s)": "R"}, "Producer(s)", "P"),
        ({"Productioncompanies ": "X", "Productioncompany ": "Y"}, "Production company(s)", "Y"),
        ({"Music by": "M", "Theme music composer": "T"}, "Composer(s)", "T"),
        ({"Length": "90 min", "Running time": "80 min"}, "Running time", "90 min"),
    ],
)
def test_synonym_precedence(spark, body, key, expected):
    got = merged(spark, body)
    assert got[key] == expected
    sources = {"Screenplay by", "Story by", "Directed by", "Released", "Release Date", "Original release", "Producer",
               "Produced by", "Productioncompanies ", "Productioncompany ", "Music by", "Theme music composer", "Length"}
    assert not sources & set(got)


def test_imdb_id_cut_to_seven_digits(spark):
    recs = records(spark, [{"Director": "A", "imdb_link": "https://films.example/title/tt12345678/"}, {"Director": "A", "imdb_link": 5}])
    got = {r["rec_pos"]: (r["imdb_link"], r["imdb_id"]) for r in wiki.imdb_id_report(recs).collect()}
    assert got[0][1] == "tt1234567"
    assert got[1] == (None, None)
    shared = wiki.id_collision_report(recs).collect()
    assert [(r["rec_pos"], r["shared"]) for r in shared] == [(0, False)]


def test_dedup_keeps_first_with_null_as_one_key(spark):
    df = spark.createDataFrame([("a", 0, "x"), ("a", 1, "y"), (None, 2, "z"), (None, 3, "w")], "k string, pos long, v string")
    got = {(r["k"], r["pos"], r["v"]) for r in dedup_keep_first(df, ["k"], "pos").collect()}
    assert got == {("a", 0, "x"), (None, 2, "z")}


def test_sparse_columns_drop_at_ninety_percent(spark):
    rows = [(i, "x" if i < 2 else None, "y" if i < 1 else None) for i in range(10)]
    df = spark.createDataFrame(rows, "id long, eight_null string, nine_null string")
    assert drop_sparse_columns(df, 0.9).columns == ["id", "eight_null"]
    assert drop_sparse_columns(df, 0.9, keep=["nine_null"]).columns == ["id", "eight_null", "nine_null"]


def catalog_rows(spark, rows):
    full = [{c: r.get(c, "0" if c in ("budget", "id", "popularity") else None) for c in CATALOG_COLUMNS} for r in rows]
    return spark.createDataFrame([tuple(r[c] for c in CATALOG_COLUMNS) for r in full], ", ".join(f"{c} string" for c in CATALOG_COLUMNS))


def test_adult_flag_filter_and_violations(spark):
    meta = catalog_rows(spark, [{"adult": "False", "id": "1"}, {"adult": "True", "id": "2"}, {"adult": "junk", "id": "3"}, {"adult": None, "id": "4"}])
    assert [r["id"] for r in catalog.clean_catalog(meta).collect()] == [1]
    assert sorted(r["id"] for r in catalog.adult_violations(meta).collect()) == ["3", "4"]


def test_corrupt_rows_are_removed_before_casting(spark):
    # A column-shifted catalogue row, made up for the test.
    meta = catalog_rows(spark, [
        {"adult": "False", "id": "1", "budget": "10", "release_date": "1999-01-02"},
        {"adult": " - Written by someone", "id": "1997-08-20", "budget": "/path.jpg", "popularity": "words"},
    ])
    rows = catalog.clean_catalog(meta).where(F.col("release_date") < F.lit("2000-01-01").cast("date")).collect()
    assert [(r["id"], r["budget"]) for r in rows] == [(1, 10)]


def test_unreadable_kept_row_fails_the_run(spark):
    # Unreadable numbers, made up for the test.
    meta = catalog_rows(spark, [{"adult": "False", "id": "1", "budget": "1,000"}, {"adult": "False", "id": "2", "popularity": None}])
    with pytest.raises(Exception, match="cannot be typed"):
        catalog.clean_catalog(meta).collect()
    failures = sorted((r["field"], r["value"]) for r in catalog.cast_failures(meta).collect())
    assert failures == [("budget", "1,000"), ("popularity", None)]


def test_join_fans_out_and_null_keys_never_match(spark):
    left = spark.createDataFrame([("tt1", "w"), (None, "n")], "imdb_id string, title string")
    right = spark.createDataFrame([("tt1", "k1"), ("tt1", "k2"), (None, "kn")], "imdb_id string, title string")
    got = sorted(tuple(r) for r in join_with_suffixes(left, right, "imdb_id", ("_wiki", "_kaggle")).collect())
    assert got == [("tt1", "w", "k1"), ("tt1", "w", "k2")]
    assert join_with_suffixes(left, right, "imdb_id", ("_wiki", "_kaggle")).columns == ["imdb_id", "title_wiki", "title_kaggle"]
    assert join_with_suffixes(left, right, "imdb_id", null_safe=True).count() == 3


def test_bad_matches_removed_nulls_kept(spark):
    d = dt.date
    df = spark.createDataFrame(
        [(1, d(2006, 7, 14), d(1953, 8, 14)), (2, None, d(1953, 8, 14)), (3, d(1996, 1, 1), d(1953, 8, 14)), (4, d(2006, 7, 14), None)],
        "k int, release_date_wiki date, release_date_kaggle date",
    )
    assert sorted(r["k"] for r in movies.good_pairs(df).collect()) == [2, 3, 4]
    assert [r["k"] for r in df.where(movies.conflict()).collect()] == [1]


def test_gap_fill(spark):
    df = spark.createDataFrame([(0.0, 9.0), (5.0, 9.0), (None, 9.0), (0.0, None)], "runtime double, running_time double")
    got = [r[0] for r in df.select(movies.fill_zero_from("runtime", "running_time")).collect()]
    assert got == [9.0, 5.0, None, None]


def test_value_counts_keep_lists_apart(spark):
    df = spark.createDataFrame([('"English"',), ('["English"]',), ('"English"',), (None,)], "language string")
    got = {r["value"]: r["count"] for r in value_counts(df, "language", dropna=False).collect()}
    assert got == {'"English"': 2, '["English"]': 1, None: 1}


def test_rating_counts_and_left_join(spark):
    r = spark.createDataFrame([(1, 10, 4.0, 0), (None, 10, 4.0, 0), (2, 10, 4.0, 0), (2, 10, 4.0, 0), (3, 99, 0.5, 0)], "userId long, movieId long, rating double, timestamp long")
    piv = ratings.rating_counts_pivot(r)
    assert piv.columns == ["movieId", "rating_0_5", "rating_4_0"]
    assert sorted(tuple(x) for x in piv.collect()) == [(10, 0, 3), (99, 1, 0)]
    films = spark.createDataFrame([(10, "a"), (11, "b"), (10, "a")], "kaggle_id long, title string")
    joined = ratings.movies_with_ratings(films.withColumn("imdb_id", F.lit("tt")), r)
    assert joined.count() == 3
    assert sorted(tuple(x[c] for c in ["kaggle_id", "rating_0_5", "rating_4_0"]) for x in joined.collect()) == [(10, 0, 3), (10, 0, 3), (11, 0, 0)]
    assert rating_column_name(5.0) == "rating_5_0"


def test_pivot_cells_sum_to_counts(spark):
    r = spark.range(2000).select((F.col("id") % 7).alias("movieId"), ((F.col("id") % 10 + 1) / 2).alias("rating"), F.col("id").alias("userId"))
    piv = pivot_counts(r, "movieId", "rating", "userId", name=rating_column_name)
    total = piv.select(sum(F.col(c) for c in piv.columns if c != "movieId").alias("s")).agg(F.sum("s")).first()[0]
    assert total == 2000


def test_histogram_edges_and_constant_input(spark):
    df = spark.createDataFrame([(x,) for x in [0.5, 1.0, 4.5, 5.0, 5.0, None]], "r double")
    got = {r["bin"]: r["rows"] for r in histogram(spark, df, "r", 10).collect()}
    assert (got[0], got[1], got[8], got[9]) == (1, 1, 1, 2) and sum(got.values()) == 5
    same = spark.createDataFrame([(2.0,), (2.0,)], "r double")
    rows = {r["bin"]: (r["lower"], r["upper"], r["rows"]) for r in histogram(spark, same, "r", 10).collect()}
    assert rows[0] == (2.0, 2.0, 2) and all(v[2] == 0 for b, v in rows.items() if b)


def test_constant_columns(spark):
    df = spark.createDataFrame(
        [(1, None, "x", ["a"], None), (1, None, "y", ["a"], 2), (1, None, "x", ["a"], None)],
        "a int, b string, c string, d array<string>, e int",
    )
    got = {r["column_name"]: r["value_text"] for r in constant_columns(df).collect()}
    assert got == {"a": "1", "b": None, "d": '["a"]'}
    assert constant_columns(df.where(F.lit(False))).count() == 0


def test_domain_violations_include_null(spark):
    df = spark.createDataFrame([("True",), ("False",), ("x",), (None,)], "adult string")
    assert sorted(r[0] or "" for r in domain_violations(df, "adult", ["True", "False"]).collect()) == ["", "x"]


def test_drop_rows_where_keeps_unknown(spark):
    df = spark.createDataFrame([(1,), (None,), (3,)], "x int")
    assert sorted(r[0] or 0 for r in drop_rows_where(df, F.col("x") > 2).collect()) == [0, 1]


def test_value_lists_collected_to_the_driver_are_bounded(spark):
    from marquee.operators.combine import distinct_values
    from marquee.operators.records import records_to_table

    df = spark.range(50).select((F.col("id") / 7).alias("v"))
    assert len(distinct_values(df, "v", limit=50)) == 50
    with pytest.raises(ValueError, match="too many"):
        distinct_values(df, "v", limit=10)
    recs = records(spark, [{"a": 1, "A": 2, "b": None}, {"c": "x"}])
    table = records_to_table(recs.select("rec_pos", "record"))
    assert table.columns == ["rec_pos", "A", "a__2", "b", "c"]
    row = table.where("rec_pos = 0").first()
    assert (row["A"], row["a__2"], row["b"], row["c"]) == ("2", "1", None, None)


def test_integer_text_beyond_bigint_fails_the_run(spark):
    meta = catalog_rows(spark, [{"adult": "False", "id": "1", "budget": "99999999999999999999"}])
    with pytest.raises(Exception, match="cannot be typed"):
        catalog.clean_catalog(meta).collect()
    assert [(r["field"], r["value"]) for r in catalog.cast_failures(meta).collect()] == [("budget", "99999999999999999999")]


def test_hot_film_is_summarised_exactly_with_partial_aggregation(spark):
    import statistics

    # Made-up ratings: film 1 holds 40% of the rows, the rest spread over 50 films.
    n = 6000
    df = spark.range(n).select(
        F.when(F.col("id") % 5 < 2, F.lit(1)).otherwise(F.col("id") % 50 + 2).cast("long").alias("movieId"),
        ((F.col("id") * 7 % 10 + 1) / 2).alias("rating"),
        F.col("id").alias("userId"),
        F.lit(0).cast("long").alias("timestamp"),
    ).repartition(8)
    summary = ratings.film_rating_summary(df)
    summary.collect()
    plan = summary._jdf.queryExecution().executedPlan().toString()
    assert "partial_percentile" in plan and "partial_count" in plan
    rows = df.collect()
    hot = sorted(r["rating"] for r in rows if r["movieId"] == 1)
    got = summary.where("movieId = 1").first()
    assert got["ratings"] == len(hot) == 2400
    assert got["median_rating"] == statistics.median(hot)
    assert got["mean_rating"] == pytest.approx(statistics.fmean(hot))
    piv = ratings.rating_counts_pivot(df).where("movieId = 1").first()
    assert sum(v for k, v in piv.asDict().items() if k != "movieId") == 2400


def test_repeated_json_key_keeps_its_last_value(spark):
    rows = spark.createDataFrame([(1, '{"a": 1, "b": 2, "a": 3}')], "rec_pos int, body string")
    record = parse_records(rows).selectExpr("to_json(record) AS j")
    assert json.loads(record.first()["j"]) == {"a": 3, "b": 2}
    assert {r["key_name"]: r["records"] for r in key_counts(parse_records(rows)).collect()} == {"a": 1, "b": 1}
