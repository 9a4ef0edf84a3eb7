"""Sources, sinks, row numbering and the streaming loads, on files the tests write."""

from __future__ import annotations

import glob
import json
import os
import time
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marquee.functions.cells import cell_kind
from marquee.operators.ordinal import add_row_ordinal, batch_audit
from marquee.sinks.tables import (
    Target,
    TargetExistsError,
    load_batched,
    read_target,
    truncate_and_load,
    write_table_append,
    write_table_create,
    write_table_replace,
)
from marquee.sources.csv import RATINGS_SCHEMA, read_csv_table, write_csv_table
from marquee.sources.records import read_json_records
from marquee.streaming.ratings import (
    load_ratings_stream,
    read_rating_counts,
    run_rating_counts,
    start_ratings_load,
)

# Made-up text for the tests: quotes, commas, line breaks, padding, accents and an empty string.
TEXT_ROWS = [
    ("plain", None),
    ("", "empty string, not null"),
    (' lead "quoted" trail ', "two\nlines, and a comma"),
    ("\r\nwindows break", "é ü 漢字"),
    ('"', "'"),
]


def test_csv_round_trip_keeps_text_exactly(spark, scratch):
    df = spark.createDataFrame(TEXT_ROWS, "a string, b string")
    path = os.path.join(scratch, "t")
    write_csv_table(df, path)
    back = read_csv_table(spark, path, df.schema, multiline=True)
    assert Counter(tuple(r) for r in back.collect()) == Counter(TEXT_ROWS)


def test_csv_declared_schema_and_null_ids(spark, scratch):
    path = os.path.join(scratch, "r.csv")
    with open(path, "w") as f:
        f.write("userId,movieId,rating,timestamp\n1,10,4.5,964982703\n,10,3.0,964982224\n")
    rows = read_csv_table(spark, path, RATINGS_SCHEMA).collect()
    assert [tuple(r) for r in rows] == [(1, 10, 4.5, 964982703), (None, 10, 3.0, 964982224)]


RECORDS = [
    {"title": "A", "Release Date": "1999", "Release date": "2000", "n": 3, "x": None},
    {"title": "B", "list": ["p", "q"], "obj": {"k": 1}, "flag": True, "Productioncompany ": "P"},
    {},
]


def test_json_array_keeps_order_presence_and_kinds(spark, scratch):
    path = os.path.join(scratch, "records.json")
    with open(path, "w") as f:
        json.dump(RECORDS, f, ensure_ascii=False)
    df = read_json_records(spark, path)
    cells = df.select("_ord", F.explode("record").alias("k", "v")).select("_ord", "k", cell_kind("v").alias("kind"), F.to_json("v").alias("j"))
    got = {(r["_ord"], r["k"]): (r["kind"], json.loads(r["j"])) for r in cells.collect()}
    assert got[(0, "Release Date")] == ("string", "1999") and got[(0, "Release date")] == ("string", "2000")
    assert got[(0, "n")] == ("number", 3) and got[(0, "x")] == ("null", None)
    assert got[(1, "list")] == ("array", ["p", "q"]) and got[(1, "obj")] == ("object", {"k": 1})
    assert got[(1, "flag")] == ("boolean", True) and (1, "Productioncompany ") in got
    assert len(got) == sum(len(r) for r in RECORDS)
    assert df.count() == 3


def test_json_lines(spark, scratch):
    path = os.path.join(scratch, "records.jsonl")
    with open(path, "w") as f:
        for r in RECORDS:
            f.write(json.dumps(r) + "\n")
    df = read_json_records(spark, path, lines=True)
    ordered = [r["record"] for r in add_row_ordinal(df, ["_file", "_ord"], "n").orderBy("n").collect()]
    assert [len(r) for r in ordered] == [len(r) for r in RECORDS]


@pytest.mark.parametrize("lines", [False, True])
def test_repeated_keys_keep_the_last_value(spark, scratch, lines):
    path = os.path.join(scratch, "records.json")
    with open(path, "w") as f:
        f.write('{"a": 1, "b": 2, "a": 3}\n{"b": 4}' if lines else '[{"a": 1, "b": 2, "a": 3}, {"b": 4}]')
    records = read_json_records(spark, path, lines=lines).select(F.to_json("record").alias("j"))
    assert sorted(sorted(json.loads(r.j, object_pairs_hook=list)) for r in records.collect()) == [[("a", 3), ("b", 2)], [("b", 4)]]


def ratings_df(spark, n=5000):
    return spark.range(n).select(
        F.when(F.col("id") % 97 == 0, F.lit(None)).otherwise(F.col("id") % 50).cast("long").alias("userId"),
        (F.col("id") % 13).alias("movieId"),
        ((F.col("id") % 10 + 1) / 2).alias("rating"),
        (F.lit(900_000_000) + F.col("id")).alias("timestamp"),
    )


def test_write_modes_on_folders(spark, scratch):
    df = ratings_df(spark, 300)
    target = Target.folder(os.path.join(scratch, "t"))
    write_table_create(df, target)
    with pytest.raises(TargetExistsError):
        write_table_create(df.limit(1), target)
    assert read_target(spark, target).count() == 300
    write_table_append(df, target)
    assert read_target(spark, target).count() == 600
    write_table_replace(df, target)
    assert read_target(spark, target).count() == 300


def test_truncate_keeps_definition(spark, scratch):
    location = os.path.join(scratch, "tbl")
    spark.sql(f"CREATE TABLE trunc_test (userId BIGINT, movieId BIGINT, rating DOUBLE, timestamp BIGINT) USING parquet LOCATION '{location}'")
    target = Target.named("trunc_test")
    df = ratings_df(spark, 200)
    truncate_and_load(df, target)
    truncate_and_load(df.select("timestamp", "rating", "movieId", "userId"), target)
    back = read_target(spark, target)
    assert back.columns == ["userId", "movieId", "rating", "timestamp"]
    assert Counter(tuple(r) for r in back.collect()) == Counter(tuple(r) for r in df.collect())
    with pytest.raises(ValueError):
        truncate_and_load(df, Target.named("no_such_table"))


def test_batched_load_bounds_files_and_reports_batches(spark, scratch):
    df = ratings_df(spark, 5000).repartition(2)
    target = Target.folder(os.path.join(scratch, "load"))
    audit = load_batched(df, target, batch_rows=1000).orderBy("batch").collect()
    assert [(r["first_row"], r["end_row"], r["rows"], r["total"]) for r in audit] == [(i * 1000, (i + 1) * 1000, 1000, (i + 1) * 1000) for i in range(5)]
    for f in glob.glob(os.path.join(scratch, "load", "*.parquet")):
        assert pq.ParquetFile(f).metadata.num_rows <= 1000
    load_batched(df, target, batch_rows=1000)
    assert read_target(spark, target).count() == 5000


def test_batch_audit_remainder_and_empty(spark):
    rows = [tuple(r) for r in batch_audit(spark, 2_500_001, 1_000_000).orderBy("batch").collect()]
    assert rows == [(0, 0, 1_000_000, 1_000_000, 1_000_000), (1, 1_000_000, 2_000_000, 1_000_000, 2_000_000), (2, 2_000_000, 2_500_001, 500_001, 2_500_001)]
    assert batch_audit(spark, 0).count() == 0


def test_row_ordinal_dense_and_ordered(spark):
    df = ratings_df(spark, 3000).repartition(7)
    order = [F.col("userId").asc_nulls_first(), "movieId", "timestamp", "rating"]
    got = add_row_ordinal(df, order, "row_index").collect()
    assert sorted(r["row_index"] for r in got) == list(range(3000))
    by_index = [r for r in sorted(got, key=lambda r: r["row_index"])]
    keys = [(r["userId"] is not None, r["userId"] or 0, r["movieId"], r["timestamp"], r["rating"]) for r in by_index]
    assert keys == sorted(keys)


def stage_files(spark, scratch, n_files=4):
    src = os.path.join(scratch, "src")
    ratings_df(spark, 4000).repartition(n_files).write.parquet(src)
    return src


def stop_after_first_batch(query):
    deadline = time.time() + 60
    while not any(p.get("numInputRows", 0) > 0 for p in query.recentProgress) and time.time() < deadline:
        time.sleep(0.2)
    query.stop()


def test_stream_load_resumes_without_loss_or_doubles(spark, scratch):
    src = stage_files(spark, scratch)
    target, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    q = start_ratings_load(spark, src, target, ckpt, max_files_per_trigger=1, available_now=False, interval="0 seconds")
    stop_after_first_batch(q)
    load_ratings_stream(spark, src, target, ckpt, max_files_per_trigger=1)
    load_ratings_stream(spark, src, target, ckpt)
    expected = Counter(tuple(r) for r in spark.read.parquet(src).collect())
    assert Counter(tuple(r) for r in spark.read.parquet(target).select("userId", "movieId", "rating", "timestamp").collect()) == expected


def test_stream_counts_equal_batch_counts(spark, scratch):
    src = stage_files(spark, scratch)
    target, ckpt = os.path.join(scratch, "counts"), os.path.join(scratch, "ckpt")
    run_rating_counts(spark, src, target, ckpt, max_files_per_trigger=1)
    run_rating_counts(spark, src, target, ckpt)
    batch = spark.read.parquet(src).where("userId IS NOT NULL").groupBy("movieId", "rating").count()
    assert Counter(tuple(r) for r in read_rating_counts(spark, target).collect()) == Counter(tuple(r) for r in batch.collect())


def write_raw_files(root: str, folder: str) -> tuple[str, str, str]:
    """The three tables as the raw files the job receives: a JSON array and two headed CSVs."""
    import csv

    wiki = sorted(pq.read_table(os.path.join(root, "wiki_movies_raw.parquet")).to_pylist(), key=lambda r: r["rec_pos"])
    wiki_path = os.path.join(folder, "pages.json")
    with open(wiki_path, "w", encoding="utf-8") as f:
        f.write("[" + ",".join(r["body"] for r in wiki) + "]")
    paths = []
    for name in ("movie_metadata", "user_ratings"):
        table = pq.read_table(os.path.join(root, f"{name}.parquet"))
        path = os.path.join(folder, f"{name}.csv")
        with open(path, "w", encoding="utf-8", newline="") as f:
            writer = csv.writer(f, quoting=csv.QUOTE_MINIMAL)
            writer.writerow(table.column_names)
            for row in table.to_pylist():
                writer.writerow(["" if v is None else v for v in row.values()])
        paths.append(path)
    return wiki_path, paths[0], paths[1]


def test_whole_job_from_raw_files(spark, scratch, small_root):
    from marquee.plans import jobs
    from marquee.plans.etl import FilmTargets, run_etl

    wiki_path, catalog_path, ratings_path = write_raw_files(small_root, scratch)
    targets = FilmTargets.under(os.path.join(scratch, "out"))
    result = run_etl(spark, wiki_path, catalog_path, ratings_path, targets)
    expected = Counter(json.dumps(r.asDict(), default=str, sort_keys=True) for r in jobs.movies_build(spark, small_root).collect())
    got = Counter(json.dumps(r.asDict(), default=str, sort_keys=True) for r in result.movies.collect())
    assert got == expected
    n_ratings = pq.read_metadata(os.path.join(small_root, "user_ratings.parquet")).num_rows
    assert read_target(spark, targets.ratings).count() == n_ratings
    assert result.load_audit.first()["total"] == n_ratings
    assert read_target(spark, targets.movies_with_ratings).count() == sum(expected.values())
    again = run_etl(spark, wiki_path, catalog_path, ratings_path, targets)
    assert again.movies.count() == sum(expected.values())
    assert read_target(spark, targets.ratings).count() == n_ratings


def test_notebook_mode_creates_once_and_appends(spark, scratch, small_root):
    from marquee.plans.etl import NOTEBOOK, FilmTargets, run_etl

    wiki_path, catalog_path, ratings_path = write_raw_files(small_root, scratch)
    targets = FilmTargets.under(os.path.join(scratch, "out"))
    first = run_etl(spark, wiki_path, catalog_path, ratings_path, targets, mode=NOTEBOOK)
    n_movies = first.movies.count()
    with pytest.raises(TargetExistsError):
        run_etl(spark, wiki_path, catalog_path, ratings_path, targets, mode=NOTEBOOK)
    assert read_target(spark, targets.movies).count() == n_movies
    n_ratings = pq.read_metadata(os.path.join(small_root, "user_ratings.parquet")).num_rows
    assert read_target(spark, targets.ratings).count() == n_ratings


def test_failed_replace_keeps_the_old_table_and_failed_create_can_be_retried(spark, scratch):
    good = spark.range(3)
    failing = spark.range(3).selectExpr("if(id = 1, raise_error('unreadable'), id) AS id")
    table = Target.folder(f"{scratch}/table")
    write_table_replace(good, table)
    with pytest.raises(Exception):
        write_table_replace(failing, table)
    assert read_target(spark, table).count() == 3
    fresh = Target.folder(f"{scratch}/fresh")
    with pytest.raises(Exception):
        write_table_create(failing, fresh)
    write_table_create(good, fresh)
    assert read_target(spark, fresh).count() == 3
