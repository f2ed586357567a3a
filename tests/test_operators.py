"""Generic operators: numbering, chains, key checks, cascades, running maxima."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

import model
from reelhouse.operators.merge import resolve_chains
from reelhouse.operators.numbering import dense_ranks, number_rows
from reelhouse.operators.ordered import max_before
from reelhouse.session import checkpoint_root


@pytest.mark.parametrize("descending", [False, True])
def test_numbering_equals_sorting(spark, descending):
    rng = random.Random(3)
    values = rng.sample(range(-10**12, 10**12), 3000) + [2**62, -(2**62)]
    df = spark.createDataFrame([(v,) for v in values], "v long").repartition(7)
    numbered = number_rows(df, "v", "n", descending=descending, rows_per_range=100)
    got = {r["v"]: r["n"] for r in numbered.collect()}
    order = sorted(values, reverse=descending)
    assert got == {v: i + 1 for i, v in enumerate(order)}


def test_numbering_of_text_with_nulls(spark):
    names = [f"name-{i:05d}" for i in range(800)] + ["Ärger", "zebra", "Zebra", "", " "]
    rows = [(n,) for n in names] + [(None,)]
    df = spark.createDataFrame(rows, "s string")
    got = {r["s"]: r["n"] for r in number_rows(df, "s", "n", rows_per_range=50).collect()}
    expected = {v: i + 1 for i, v in enumerate(sorted(names))}
    expected[None] = len(names) + 1
    assert got == expected


def test_dense_rank_matches_spark_window_and_puts_nulls_last(spark):
    rng = random.Random(5)
    values = [rng.choice([None, 10.0, 20.0, 30.0, 30.0, 5.5, 7.25]) for _ in range(500)] + [None, 30.0]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v double")
    ours = dense_ranks(df, {"v": "r"}, rows_per_range=2)
    ref = df.withColumn("r2", F.dense_rank().over(Window.orderBy(F.col("v").desc_nulls_last())))
    joined = ours.join(ref.select("i", "r2"), "i")
    assert joined.where(F.col("r") != F.col("r2")).count() == 0
    assert ours.count() == len(values)


def test_budget_ranks_example(spark):
    df = spark.createDataFrame([(1, 30), (2, 30), (3, 20), (4, None)], "i int, b long")
    got = {r["i"]: r["r"] for r in dense_ranks(df, {"b": "r"}).collect()}
    assert got == {1: 1, 2: 1, 3: 2, 4: 3}


CHAIN_PAIRS = [(1, 2), (2, 3), (3, 4), (10, 11), (11, 10), (12, 10), (20, 20), (30, 31), (30, 29),
               (40, 41), (40, 41), (50, 51), (51, 52), (52, 50), (53, 52), (60, 60), (61, 62)]


def test_merge_chains_and_cycles(spark):
    checkpoint_root(spark)
    df = spark.createDataFrame(CHAIN_PAIRS, "old_id long, new_id long")
    got = {r["old_id"]: (r["final_id"], r["hops"], r["in_cycle"]) for r in resolve_chains(df).collect()}
    assert got == model.resolve_chains(CHAIN_PAIRS)
    assert got[1] == (4, 3, False)
    assert got[12] == (10, None, True)
    assert got[53] == (50, None, True)
    assert 20 not in got and 60 not in got


def test_long_random_chains(spark):
    checkpoint_root(spark)
    rng = random.Random(11)
    pairs = [(i, i + 1) for i in range(300)] + [(rng.randrange(1000, 1100), rng.randrange(1000, 1100))
                                               for _ in range(150)]
    df = spark.createDataFrame(pairs, "old_id long, new_id long")
    got = {r["old_id"]: (r["final_id"], r["hops"], r["in_cycle"]) for r in resolve_chains(df).collect()}
    assert got == model.resolve_chains(pairs)


@pytest.fixture()
def tiny_tables(spark):
    parent = spark.createDataFrame([("a", "A"), ("b", "B"), ("c", "C")], "code string, name string")
    movies = spark.createDataFrame([(1, "a"), (2, "b"), (3, None), (4, "a")], "movie_id long, code string")
    links = spark.createDataFrame([(1, "b"), (2, "a"), (3, "c"), (4, "c")], "movie_id long, code string")
    return {"parent": parent, "movies": movies, "links": links}
PKS = {"parent": ["code"], "movies": ["movie_id"], "links": ["movie_id", "code"]}


def test_max_before_matches_brute_force(spark):
    rng = random.Random(2)
    rows = [(rng.choice([1, 2, 500, 500, 500]), rng.randrange(0, 50_000), rng.randrange(0, 10**6)) for _ in range(400)]
    df = spark.createDataFrame(rows, "k long, t long, v long")
    got = sorted((r["k"], r["t"], r["v"], r["m"]) for r in max_before(df, ["k"], "t", "v", "m", slice_width=997).collect())
    expected = []
    for k, t, v in rows:
        earlier = [v2 for k2, t2, v2 in rows if k2 == k and t2 < t]
        expected.append((k, t, v, max(earlier) if earlier else None))
    assert got == sorted(expected)


def test_stored_keys_never_move_and_new_ones_come_last(spark, tmp_path):
    from reelhouse.operators.key_registry import KeyRegistry

    def numbered(run, ids):
        df = spark.createDataFrame([(v,) for v in ids], "id long")
        return {r[0]: r[1] for r in KeyRegistry(spark, str(tmp_path), run).number(df, "id", "key").collect()}

    assert numbered(1, []) == {}
    assert numbered(1, [50, 10, 30, 10]) == {10: 1, 30: 2, 50: 3}
    # Unseen ids, even smaller ones, get the next numbers; 10 is gone but keeps its number.
    assert numbered(2, [5, 30, 40, 60, 50, 5]) == {30: 2, 50: 3, 5: 4, 40: 5, 60: 6}
    assert numbered(3, [10, 70]) == {10: 1, 70: 7}
    stored = sorted(tuple(r) for r in KeyRegistry(spark, str(tmp_path), 4).pairs("key").collect())
    assert stored == [(5, 4, 2), (10, 1, 1), (30, 2, 1), (40, 5, 2), (50, 3, 1), (60, 6, 2), (70, 7, 3)]


def test_rekey_fails_on_a_source_id_without_surrogate(spark):
    from reelhouse.plans.silver import rekey
    key_map = spark.createDataFrame([(12, 1), (14, 2), (10770, 3)], "old long, new long")
    good = spark.createDataFrame([(12, "a"), (10770, "b"), (None, "c")], "src long, v string")
    rekeyed = sorted((tuple(r) for r in rekey(good, "src", key_map, "old", "new", "id").collect()), key=repr)
    assert rekeyed == sorted([(1, "a"), (3, "b"), (None, "c")], key=repr)
    # Source id 2 exists only as a surrogate id; it must not be taken for a match.
    bad = spark.createDataFrame([(2, "x")], "src long, v string")
    with pytest.raises(Exception, match="no surrogate id"):
        rekey(bad, "src", key_map, "old", "new", "id").collect()


def test_numbering_computes_its_rows_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def noted(x: int) -> int:
        seen.add(1)
        return x

    rows = spark.range(50).select(F.udf(noted, "long")("id").alias("x"))
    numbered = number_rows(rows, "x", "n", rows_per_range=20)
    assert sorted(map(tuple, numbered.collect())) == [(i, i + 1) for i in range(50)]
    assert seen.value == 50


def test_numbered_tables_are_stored_with_zstd(spark):
    numbered = number_rows(spark.range(5), "id", "n")
    assert all(".zstd." in path for path in numbered.inputFiles()) and numbered.inputFiles()
