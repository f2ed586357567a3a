"""CSV files held in a column, against Python's csv module. The damaged records are made up for the test."""

import csv
import io
import random

import pytest
from pyspark.sql import functions as F

from reelhouse.plans.archive import CREDIT_FILE_FIELDS, MOVIE_FILE_FIELDS, build_raw_tables, load_movie_files, raw_tables
from reelhouse.sources.file_text import read_records

FILES = "file_id long, feed string, source_file string, content string"


def plain_records(content):
    return list(csv.reader(io.StringIO(content, newline=""), strict=True))[1:]


def test_records_equal_those_of_a_csv_reader(spark):
    draw = random.Random(6)
    values = ["", "NULL", "a", 'say "hi"', "back\\", "\\", '"', "line\nbreak", "a,b", " x ", '[{"id": 1, "name": "\\"Q\\""}]', "é"]
    files = []
    for i in range(200):
        out = io.StringIO()
        writer = csv.writer(out, lineterminator="\n", quoting=draw.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
        writer.writerow(["A", "b"])
        for _ in range(draw.randrange(6)):
            writer.writerow(draw.choices(values, k=draw.randrange(2, 6)))
        text = out.getvalue()
        files.append((i, "movies", f"f{i}", text[:-1] if draw.random() < 0.5 else text))
    found = {}
    for row in read_records(spark.createDataFrame(files, FILES)).collect():
        assert row["n_fields"] == len(row["fields"])
        found.setdefault(row["file_id"], []).append(row["fields"])
    assert found == {i: rows for i, _, _, text in files if (rows := plain_records(text))}


def test_a_very_long_record(spark):
    """Half a million quoted quotes in one field."""
    files = [(1, "movies", "f", 'h\n"' + '""' * 500_000 + '",2\n3')]
    rows = read_records(spark.createDataFrame(files, FILES)).select(F.length(F.col("fields")[0]), "n_fields").collect()
    assert [tuple(r) for r in rows] == [(500_000, 2), (1, 1)]


@pytest.fixture()
def files(spark):
    movie = dict.fromkeys(MOVIE_FILE_FIELDS, "") | {"id": "7", "budget": "98.0", "release_date": "2001-02-03", "tagline": "NULL",
                                                    "overview": "ends in \\", "vote_average": "n/a"}
    line = lambda values: ",".join('"' + v.replace('"', '""') + '"' for v in values)
    full = line(movie.values())
    return spark.createDataFrame([
        (1, "movies", "m1", f"{','.join(MOVIE_FILE_FIELDS).upper()}\n{full}\n{line(list(movie.values())[:18])}\n{full},more"),
        (2, "movies", "m2", "header only\n"), (3, "movies", "m2", "header only"),
        (4, "credits", "c1", f"{','.join(CREDIT_FILE_FIELDS)}\n7,T,[],\"[{{\"\"id\"\": 1}}]\"\n8,U,[]"),
        (4, "credits", "c1", f"{','.join(CREDIT_FILE_FIELDS)}\n7,T,[],\"[{{\"\"id\"\": 1}}]\"\n8,U,[]"),
    ], FILES)


def test_movie_files(spark, files, tmp_path):
    rows = load_movie_files(spark, files, str(tmp_path)).collect()
    assert len(rows) == 3
    for r in rows:
        assert (r["id"], r["budget"], str(r["release_date"]), r["tagline"], r["overview"], r["title"]) == (7, 98, "2001-02-03", "NULL", "ends in \\", "")
    assert sorted((r["vote_average"], r["vote_count"]) for r in rows if r["vote_average"] is not None) == [(0.0, 0)]


def test_raw_tables_are_replaced_and_reported(spark, files, tmp_path):
    build_raw_tables(spark, files, str(tmp_path))
    report = build_raw_tables(spark, files, str(tmp_path))
    assert sorted(tuple(r) for r in report.collect()) == [
        ("raw_credits", "c1", 2, 4, 2), ("raw_infos", "m1", 1, 3, 2), ("raw_infos", "m2", 2, 0, 0)]
    tables = raw_tables(spark, str(tmp_path))
    assert {name: t.count() for name, t in tables.items()} == {"raw_infos": 3, "raw_credits": 4}
    assert {tuple(r) for r in tables["raw_credits"].collect()} == {(7, "T", "[]", '[{"id": 1}]', "c1"), (8, "U", "[]", "", "c1")}


def test_backfill_accounts_for_every_record(spark, small_dir, tmp_path):
    """A newer and an older version of a live movie, one without a number, a repeated file and a header."""
    import os
    from datetime import datetime
    from reelhouse.plans.archive import backfill_archive
    from reelhouse.plans.warehouse import published_path, read_silver
    from reelhouse.sources.feeds import read_feeds
    feeds = read_feeds(spark, os.path.join(os.path.dirname(small_dir), "sf0.001"))
    known = feeds.movie_feed.agg(F.min("id")).first()[0]
    line = lambda i, title: ",".join({"id": str(i), "title": title}.get(name, "") for name in MOVIE_FILE_FIELDS)
    rows = [("movies", "a/new", datetime(2030, 1, 1), f"h\n{line(known, 'Newest')}\n{line('x', 'No number')}\n{line(-5, 'Only here')}\n"),
            ("movies", "a/old", datetime(1990, 1, 1), f"h\n{line(known, 'Oldest')}\n{line('', 'No id')}"),
            ("movies", "a/none", datetime(1990, 1, 1), "h\n"), ("credits", "a/credits", datetime(2030, 1, 1), "h\n-5,T,[],[]")]
    files = spark.createDataFrame(rows + rows[:1], "feed string, source_file string, delivered_at timestamp, content string")
    found = {r["source_file"]: tuple(r)[2:] for r in backfill_archive(spark, feeds, files, str(tmp_path)).collect()}
    assert found == {"a/new": (6, 2, 2, 2), "a/old": (2, 0, 1, 1), "a/none": (0, 0, 0, 0), "a/credits": (1, 1, 0, 0)}
    movies = read_silver(spark, published_path(spark, str(tmp_path), "silver"))["movie_infos"]
    assert {r[0] for r in movies.where(F.col("movie_id_old").isin(known, -5)).select("title").collect()} == {"Newest", "Only here"}
