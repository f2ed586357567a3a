"""What a keyed store writes, and when it parses or merges."""

import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.streaming.store import IndexedStore, KeyedStore

SCHEMA = T.StructType([T.StructField(c, T.LongType()) for c in ("k", "at", "twice")])


def batch(spark, rows):
    return spark.createDataFrame(rows, "k long, at long")


def test_the_first_batch_is_written_once(spark):
    store = KeyedStore(spark, tempfile.mkdtemp(), ["k"], ["at"], SCHEMA)
    double = lambda rows: rows.withColumn("twice", F.col("at") * 2)
    store.merge(batch(spark, [(1, 1), (1, 3), (2, 1)]), 0, double)
    assert store.merged.recorded().isEmpty()
    assert sorted(map(tuple, store.read().collect())) == [(1, 3, 6), (2, 1, 2)]
    store.merge(batch(spark, [(1, 2), (2, 5), (3, 1)]), 1, double)
    assert sorted(map(tuple, store.read().collect())) == [(1, 3, 6), (2, 5, 10), (3, 1, 2)]


def test_the_table_of_a_store_is_plain_files(spark):
    store = KeyedStore(spark, tempfile.mkdtemp(), ["k"], ["at"], SCHEMA)
    for i, rows in enumerate([[(1, 1), (2, 1)], [(2, 2)]]):
        store.merge(batch(spark, rows), i, lambda rows: rows.withColumn("twice", F.col("at") * 2))
    table = store.table(1)
    assert "Aggregate" not in table._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(map(tuple, table.collect())) == [(1, 1, 2), (2, 2, 4)]


def test_indexed_store_writes_each_wide_row_once_and_keeps_the_greatest(spark, tmp_path):
    schema = "id long, at_time long, text string"
    store = IndexedStore(spark, str(tmp_path / "wide"), ["id"], ["at_time"], spark.createDataFrame([], schema).schema)
    batches = [[(1, 5, "a"), (2, 5, "m"), (3, 1, "x")],
               [(1, 4, "late"), (2, 5, "b"), (4, 1, "new")],  # an older version, a tie with a smaller text
               [(2, 5, "z"), (3, 2, "y"), (3, 1, "w")]]  # a tie with a greater text
    for i, rows in enumerate(batches):
        store.merge(spark.createDataFrame(rows, schema), i)
        if i == 1:  # a replayed batch counts once
            store.merge(spark.createDataFrame(rows, schema), i)
    assert sorted(map(tuple, store.read().collect())) == [(1, 5, "a"), (2, 5, "z"), (3, 2, "y"), (4, 1, "new")]
    assert {batch: rows for batch, (_, rows) in store.rows.sizes().items()} == {0: 3, 1: 3, 2: 2}
