"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.common import saved


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that links (columns ``a``, ``b``) reach from it.

    Each turn links every node's neighbours to the smallest of them, first the
    larger neighbours and then the smaller ones, until every component is a star.
    That takes about as many turns as the logarithm of the longest path, and a
    node with many links is reduced by a grouped minimum and a join.
    """
    links = saved(spark, edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .where("a != b").distinct(), "links")
    before = _fingerprint(links)
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"),
                                                 F.col("least").alias("b"))
        turned = saved(spark, smaller.where("a != b").distinct(), "links")
        after = _fingerprint(turned)
        if after == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        links, before = turned, after


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
