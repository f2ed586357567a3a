"""Surrogate ids that are stored between runs and never change.

Every source id gets a number once. Later runs read the stored numbers and give
new source ids the next ones after the largest, in ascending order. No number is
changed, dropped or used again, also when its source id disappears.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.operators.numbering import number_rows
from reelhouse.session import join_path
from reelhouse.streaming.store import BatchLog

PAIR_SCHEMA = T.StructType([T.StructField("source_id", T.LongType()), T.StructField("stable_id", T.LongType()),
                            T.StructField("first_run", T.IntegerType())])


class KeyRegistry:
    """The stored ids under ``root``, one table per kind of key; ``run`` is noted beside the ids that it adds.

    Each call adds one batch of new pairs to a table, or none. A run that stops
    half-way can simply be repeated: what it has stored stays, and only the rest
    is added. Two runs at the same time are not supported.
    """

    def __init__(self, spark: SparkSession, root: str, run: int):
        self.spark = spark
        self.root = root
        self.run = run

    def _log(self, key: str) -> BatchLog:
        return BatchLog(self.spark, join_path(self.root, key), PAIR_SCHEMA)

    def pairs(self, key: str) -> DataFrame:
        """source_id, stable_id and first_run of every id that was ever numbered as ``key``."""
        return self._log(key).read()

    def number(self, df: DataFrame, col: str, key: str) -> DataFrame:
        """Add ``key``: the stored number of ``col``, which must not be null; new ids are stored first."""
        log, known = self._log(key), self.pairs(key)
        new = df.select(F.col(col).alias("source_id")).distinct().join(known, "source_id", "left_anti")
        new = number_rows(new, "source_id", "n")
        if not new.isEmpty():
            last = log.recorded().agg(F.max("batch")).first()[0]
            top = known.agg(F.max("stable_id")).first()[0] or 0
            log.append(new.select("source_id", (F.col("n") + top).alias("stable_id"), F.lit(self.run).alias("first_run")),
                       0 if last is None else last + 1)
        pairs = self.pairs(key).select(F.col("source_id").alias("_source"), F.col("stable_id").alias(key))
        return df.join(pairs, df[col] == pairs["_source"]).drop("_source")
