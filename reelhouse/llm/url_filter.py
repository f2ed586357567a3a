"""URL rules looked up through a cascade of Bloom filters.

A rule names a host and the beginning of a path and says allow or block. It
fits every URL of that host and of its subdomains whose path begins that way;
the longest fitting rule decides.

A URL can only fit rules whose key is one of a few strings cut from the URL
itself. Those strings, over all URLs, are the complete universe of keys. The
first Bloom filter holds the rule keys; the second holds the keys of the
universe that the first one reports falsely; the third holds the rule keys that
the second reports falsely, and so on until a level reports nothing falsely.
Walking the levels then tells exactly whether a key is a rule, with no join of
the URLs against anything. Only the filters' bits reach the Spark driver. Level
one is sized so that about as many false positives remain as there are rules,
so the filters grow with the logarithm of the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.common import checkpointed, lower_ascii

MAX_LEVELS = 40


@dataclass(frozen=True)
class UrlRule:
    host: str
    path: str
    verdict: str

    @property
    def key(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class BloomLevel:
    """One filter: its bits in 64-bit words and how many bits each key sets."""

    words: tuple[int, ...]
    hashes: int
    seed: int

    def holds(self, key: Column) -> Column:
        # One text literal keeps the plan small; Spark turns it into the array once, while planning.
        words = F.split(F.lit(",".join(map(str, self.words))), ",").cast("array<long>")
        hit = F.lit(True)
        for i in range(self.hashes):
            bit = _bit_position(key, len(self.words), self.seed, i)
            hit = hit & (F.getbit(F.element_at(words, (F.shiftright(bit, 6) + 1).cast("int")),
                                  bit.bitwiseAND(F.lit(63)).cast("int")) == 1)
        return hit


def _bit_position(key: Column, n_words: int, seed: int, i: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(seed * 64 + i)), F.lit(n_words * 64).cast("long"))


def url_host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise(F.lit(""))
    rest = F.coalesce(rest, F.lit(""))
    host = lower_ascii(F.regexp_extract(rest, r"^([^/?#]*)", 1))
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return host, path


def build_level(keys: DataFrame, n_keys: int, rate: float, seed: int) -> BloomLevel:
    """A Bloom filter over the distinct ``key`` values with about the given false-positive rate."""
    n_words = max(1, math.ceil(-n_keys * math.log(rate) / math.log(2) ** 2 / 64))
    hashes = max(1, round(n_words * 64 / max(n_keys, 1) * math.log(2)))
    hashes = min(hashes, max(1, math.ceil(-math.log2(rate))))
    bits = keys.select(F.explode(F.array(*[_bit_position(F.col("key"), n_words, seed, i)
                                           for i in range(hashes)])).alias("bit"))
    rows = (bits.groupBy(F.shiftright("bit", 6).alias("word"))
            .agg(F.expr("bit_or(shiftleft(1L, cast(bit & 63 as int)))").alias("value")).collect())
    words = [0] * n_words
    for row in rows:
        words[row["word"]] = row["value"]
    return BloomLevel(tuple(words), hashes, seed)


def cascade_holds(levels: Sequence[BloomLevel], key: Column) -> Column:
    """Exact membership: odd levels hold listed keys, even levels keys to let go."""
    listed = F.lit(len(levels) % 2 == 1)
    for depth in range(len(levels), 0, -1):
        listed = F.when(levels[depth - 1].holds(key), listed).otherwise(F.lit(depth % 2 == 0))
    return listed


def build_cascade(spark: SparkSession, rules: Sequence[UrlRule], universe: DataFrame) -> list[BloomLevel]:
    """Filters that together separate the rule keys from every other ``key`` of ``universe``."""
    if not rules:
        return []
    listed = spark.createDataFrame([(r.key,) for r in rules], "key string").distinct()
    n_listed = len({r.key for r in rules})
    n_universe = universe.agg(F.approx_count_distinct("key")).first()[0]
    levels = [build_level(listed, n_listed, min(0.5, n_listed / max(n_universe, 1)), 1)]
    others = universe.where(levels[0].holds(F.col("key")) & ~F.col("key").isin([r.key for r in rules]))
    others = checkpointed(spark, others.distinct())
    inside, outside = listed, others
    while len(levels) < MAX_LEVELS:
        n_outside = outside.count()
        if n_outside == 0:
            return levels
        level = build_level(outside, n_outside, 0.5 if len(levels) > 1 else 0.1, len(levels) + 1)
        levels.append(level)
        inside, outside = outside, checkpointed(spark, inside.where(level.holds(F.col("key"))))
    raise RuntimeError(f"the filters did not separate the keys within {MAX_LEVELS} levels")


def judge_urls(spark: SparkSession, pages: DataFrame, rules: Sequence[UrlRule], *, id_col: str = "page_id",
               url_col: str = "url", default: str = "allow") -> DataFrame:
    """Per row: id, host, path, the deciding ``rule`` (or null) and the ``verdict``.

    A URL that fits no rule gets ``default``. A null URL and one without ``://``
    have an empty host and path and fit no rule. Repeated rows are judged one by
    one, an empty table gives an empty result, and other columns are ignored.
    Two rules with the same key are an error.
    """
    verdicts = {r.key: r.verdict for r in rules}
    if len(verdicts) != len(rules):
        raise ValueError("two rules share a host and path")
    host, path = url_host_and_path(F.col(url_col))
    parts = pages.select(F.col(id_col).alias(id_col), host.alias("host"), path.alias("path"))
    if not rules:
        return parts.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    labels = sorted({r.host.count(".") + 1 for r in rules})
    lengths = sorted({len(r.path) for r in rules})
    keyed = parts.withColumn("keys", F.array_distinct(F.array(*[
        F.concat(F.substring_index("host", ".", -k), F.substring("path", 1, n)) for k in labels for n in lengths])))
    levels = build_cascade(spark, rules, keyed.select(F.explode("keys").alias("key")))
    fits = F.filter("keys", lambda key: cascade_holds(levels, key))
    longest = F.array_max(F.transform(fits, lambda key: F.struct(F.length(key).alias("n"), key.alias("key"))))
    verdict_of = F.create_map(*[F.lit(x) for pair in verdicts.items() for x in pair])
    return keyed.withColumn("rule", longest["key"]).select(
        id_col, "host", "path", "rule",
        F.coalesce(F.element_at(verdict_of, F.col("rule")), F.lit(default)).alias("verdict"))
