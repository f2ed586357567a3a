"""Typing, JSON validation and current versions against the Python model."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from feed_tables import read_pandas_rows, rows_of
import model
from reelhouse.functions.json_lists import ELEMENT_FIELDS, is_bad_list, parse_list
from reelhouse.functions.typing import decimal_number, iso_date, whole_number
from reelhouse.plans.bronze import quarantine_bad_json, type_movies, typing_rejects
from reelhouse.plans.current import current_credit_versions, current_movie_versions
from reelhouse.sources.feeds import read_feeds


def naive(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def norm(row):
    return {k: naive(v) for k, v in row.items()}


WHOLE_CASES = ["123", "-5", "98.0", "98.", "98.5", " 7 ", "n/a", "", "   ", None, "1e3", "+5",
               "99999999999999999999", "3000000000", "007", "\t7", "12.000"]


def test_whole_and_decimal_numbers(spark):
    df = spark.createDataFrame([(v,) for v in WHOLE_CASES], "s string")
    got = df.select(whole_number(F.col("s"), "long").alias("l"), whole_number(F.col("s"), "int").alias("i"),
                    decimal_number(F.col("s")).alias("d")).collect()
    for v, r in zip(WHOLE_CASES, got):
        assert r["l"] == model.whole(v), v
        assert r["i"] == model.whole(v, 32), v
        assert r["d"] == model.decimal(v), v


DATE_CASES = ["2017-06-17", "2017-6-17", "0000-00-00", "17/06/2017", "2023-02-30", "", None,
              "2017-06-17 ", "2024-02-29", "2023-02-29"]


def test_iso_dates(spark):
    df = spark.createDataFrame([(v,) for v in DATE_CASES], "s string")
    got = [r[0] for r in df.select(iso_date(F.col("s"))).collect()]
    assert got == [model.iso_date(v) for v in DATE_CASES]


# Made-up JSON list fields, including deliberately broken ones.
JSON_CASES = [None, "[]", '[{"id": 1, "name": "a"}]', '[{"id": "7"}]', '[{"id":1', "{'id': 1, 'name': 'x'}",
              "[{'id': 1}]", '[{"id":1}] x', '[{"id":1}] ]', "[1,2]", '[{"id":1}, 3]', '[[{"id":1}]]',
              '{"id":1}', '[{"id":1},]', '[{"id": NaN}]', '[{"id": 01}]', ' [ {"id":1} ] ', "null", "[null]",
              '[{"id":1.5}]', '[{"id":true}]', "[{id:1}]", '[{"id":"tab\there"}]', '[{"a":{"b":[1]}}]',
              '"text"', "", "  ", '[{"id":1}]}', '[{"id": 2, "id": 3}]',
              '[]}, "w": [1]', '[{"id":1}], "w": [2]', '[1],[2]', '[{"a":1}] , {"b":2}]', '[{}]]',
              '[{"id": "\\u009"}]', '[{"name": [1{]}]']


def test_strict_json_lists(spark):
    df = spark.createDataFrame([(v,) for v in JSON_CASES], "t string")
    parsed = parse_list(F.col("t"), ["id", "name"])
    got = df.select(is_bad_list(F.col("t"), parsed).alias("bad"), parsed.alias("p")).collect()
    for text, r in zip(JSON_CASES, got):
        expected = model.parse_list(text)
        assert r["bad"] == (expected == "BAD"), text
        if expected not in (None, "BAD"):
            ids = [model.text_of(e.get("id")) for e in expected]
            assert [e["id"] for e in r["p"]] == ids, text


@pytest.mark.parametrize("folder_name", ["odd", "sf0.1"])
def test_list_validation_matches_python_json(spark, folder_name):
    import os
    from feed_tables import data_root
    folder = os.path.join(data_root(), folder_name)
    feeds = read_feeds(spark, folder)
    got = {(r["table_name"], r["record_id"], naive(r["updated_at"]), r["source_file"], r["field"])
           for r in quarantine_bad_json(feeds.movie_feed, feeds.credit_feed).collect()}
    expected = set()
    for table, key, fields in [("movie_feed", "id", list(ELEMENT_FIELDS)[:5]), ("credit_feed", "movie_id", ["cast", "crew"])]:
        for r in read_pandas_rows(folder, table):
            for f in fields:
                if model.parse_list(r[f]) == "BAD":
                    expected.add((table, r[key], naive(r["updated_at"]), r["source_file"], f))
    assert got == expected
    assert len(got) > 0


def test_typed_bronze_matches_model(spark, odd_dir):
    feeds = read_feeds(spark, odd_dir)
    got = sorted((norm(r) for r in rows_of(type_movies(feeds.movie_feed))),
                 key=lambda r: (r["id"], r["updated_at"], r["source_file"], r["delivered_at"], r["title"] or ""))
    raw = read_pandas_rows(odd_dir, "movie_feed")
    expected = sorted((norm(model.type_movie(r)) for r in raw),
                      key=lambda r: (r["id"], r["updated_at"], r["source_file"], r["delivered_at"], r["title"] or ""))
    assert len(got) == len(raw)
    assert got == expected


def test_typing_rejects(spark, odd_dir):
    feeds = read_feeds(spark, odd_dir)
    got = {(r["id"], naive(r["updated_at"]), r["source_file"], r["field"], r["raw_value"])
           for r in typing_rejects(feeds.movie_feed).collect()}
    expected = set()
    for r in read_pandas_rows(odd_dir, "movie_feed"):
        t = model.type_movie(r)
        for f in ["budget", "revenue", "runtime", "vote_count", "popularity", "vote_average", "release_date"]:
            if r[f] not in (None, "") and t[f] is None:
                expected.add((r["id"], naive(r["updated_at"]), r["source_file"], f, r[f]))
    assert got == expected and got


def test_current_versions_match_model(spark, odd_dir):
    feeds = read_feeds(spark, odd_dir)
    got = {r["id"]: norm(r) for r in rows_of(current_movie_versions(feeds.movie_feed))}
    expected = {k: norm(v) for k, v in model.current_movies(read_pandas_rows(odd_dir, "movie_feed")).items()}
    assert got == expected
    got_c = {r["movie_id"]: norm(r) for r in rows_of(current_credit_versions(feeds.credit_feed))}
    expected_c = {k: norm(v) for k, v in model.current_credits(read_pandas_rows(odd_dir, "credit_feed")).items()}
    assert got_c == expected_c


def test_current_versions_laws(spark, odd_dir):
    feeds = read_feeds(spark, odd_dir)
    base = {r["id"]: norm(r) for r in rows_of(current_movie_versions(feeds.movie_feed))}
    shuffled = feeds.movie_feed.orderBy(F.rand(7)).repartition(5)
    assert {r["id"]: norm(r) for r in rows_of(current_movie_versions(shuffled))} == base
    # Re-delivering every row again (a full rerun over the same files) changes nothing.
    doubled = feeds.movie_feed.unionByName(feeds.movie_feed)
    assert {r["id"]: norm(r) for r in rows_of(current_movie_versions(doubled))} == base
    # An older arrival never replaces the stored version.
    older = feeds.movie_feed.withColumn("updated_at", F.col("updated_at") - F.expr("INTERVAL 400 DAYS")) \
        .withColumn("title", F.lit("stale"))
    with_old = feeds.movie_feed.unionByName(older)
    assert {r["id"]: norm(r) for r in rows_of(current_movie_versions(with_old))} == base


def test_typing_agrees_with_model_on_generated_text(spark):
    rng = random.Random(20260109)
    alphabet = ["0", "1", "7", "9", "-", ".", " ", "\t", "a", "e", "+", "/", ":"]
    values = ["".join(rng.choice(alphabet) for _ in range(rng.randrange(0, 9))) for _ in range(3000)]
    values += [f"{rng.randrange(0, 3000):04d}-{rng.randrange(0, 14):02d}-{rng.randrange(0, 33):02d}" for _ in range(2000)]
    values += [str(rng.randrange(-10**20, 10**20)) + rng.choice(["", ".0", ".00", ".", ".5"]) for _ in range(1000)]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = df.select(whole_number(F.col("s"), "long").alias("l"), whole_number(F.col("s"), "int").alias("i"),
                    decimal_number(F.col("s")).alias("d"), iso_date(F.col("s")).alias("t")).collect()
    for v, r in zip(values, got):
        assert (r["l"], r["i"], r["t"]) == (model.whole(v), model.whole(v, 32), model.iso_date(v)), v
        expected = model.decimal(v)
        assert r["d"] == expected or (r["d"] is not None and expected is not None and abs(r["d"] - expected) < 1e-9), v


def _generated_list_texts(rng, count):
    """Made-up list fields for the test: valid lists of flat objects with random damage."""
    def element():
        parts = []
        for k in rng.sample(["id", "name", "x"], rng.randrange(0, 3)):
            v = rng.choice(['1', '"7"', '"a b"', 'null', 'true', '1.5', '-3', '[1]', '{"q":1}', '"\\u00e9"', '""'])
            parts.append(f'"{k}": {v}')
        return "{" + ", ".join(parts) + "}"
    damage = ["", " ", "\n", ",", "]", "}", "x", "'", "NaN", "[", "{", "null", '"', "\\", "\t", "0"]
    values = []
    for _ in range(count):
        s = "[" + ", ".join(element() for _ in range(rng.randrange(0, 4))) + "]"
        for _ in range(rng.randrange(0, 3)):
            i = rng.randrange(0, len(s) + 1)
            op = rng.random()
            s = s[:i] + rng.choice(damage) + s[i:] if op < 0.4 else (s[:i] + s[i + 1:] if op < 0.7 else s[:i])
        values.append(s)
    return values


def test_list_validation_agrees_with_python_json_on_damaged_text(spark):
    values = _generated_list_texts(random.Random(7), 4000)
    df = spark.createDataFrame([(v,) for v in values], "t string")
    parsed = parse_list(F.col("t"), ["id", "name"])
    got = [r[0] for r in df.select(is_bad_list(F.col("t"), parsed)).collect()]
    mismatches = [v for v, bad in zip(values, got) if bad != (model.parse_list(v) == "BAD")]
    assert mismatches == []


def test_a_list_field_is_parsed_once(spark):
    parsed = spark.createDataFrame([('[{"id": 1}]',)], "text string").select(parse_list(F.col("text"), ["id"]).alias("p"))
    assert parsed._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1
