"""Edge cases of typed text, element ids and means; all values are made up for the test."""

from pyspark.sql import functions as F

from reelhouse.functions.json_lists import json_integer, parse_list
from reelhouse.functions.rounding import rounded_rating_mean
from reelhouse.functions.typing import decimal_number, iso_date, whole_number


def test_line_breaks_are_no_part_of_a_value(spark):
    df = spark.createDataFrame([("5\n", "7.5\n", "2026-01-01\n"), ("5", "7.5", "2026-01-01")], "w string, d string, t string")
    rows = df.select(whole_number(F.col("w"), "long"), decimal_number(F.col("d")), iso_date(F.col("t")).cast("string")).collect()
    assert [tuple(r) for r in rows] == [(None, None, None), (5, 7.5, "2026-01-01")]


def test_quoted_ids_are_digits_and_bare_ids_are_integers(spark):
    text = '[{"id": "4521\\n"}, {"id": "-5"}, {"id": -5}, {"id": "7"}, {"id": 8, "name": "\\"id\\": \\"-1"}]'
    df = spark.createDataFrame([(text,)], "t string").select(F.explode(parse_list(F.col("t"), ["id", "name"])).alias("e"))
    rows = df.select(json_integer(F.col("e.id")), F.col("e.name")).collect()
    assert [r[0] for r in rows] == [None, None, -5, 7, 8]
    assert rows[4][1] == '"id": "-1'


def test_rating_means_drop_no_digits_and_survive_large_values(spark):
    df = spark.createDataFrame([("a", 7.0049999999), ("b", 7.005), ("c", 1e40), ("c", 2.0), ("d", None), ("e", 0.125), ("e", 0.125)],
                               "k string, r double")
    means = dict(df.groupBy("k").agg(rounded_rating_mean(F.col("r"))).collect())
    assert means == {"a": 7.0, "b": 7.01, "c": 5e39, "d": None, "e": 0.13}


def test_blanks_around_a_list(spark):
    texts = ['[{"id": 1}]', ' \t[{"id": 1}]', '[{"id": 1}]\n ', ' [{"id": 1}] ', '{"id": 1}', '[{"id": 1}] x', 'x[{"id": 1}]', ' ', '']
    parsed = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", parse_list(F.col("t"), ["id"]).alias("p"))
    assert [r["i"] for r in parsed.orderBy("i").collect() if r["p"] is not None] == [0, 1, 2, 3]
