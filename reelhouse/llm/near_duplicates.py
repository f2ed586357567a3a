"""Groups of documents whose sets of word shingles are similar, by a grouped prefix join.

Put all shingles into one fixed order. Two sets can only reach the similarity if
the first few shingles of each, its prefix, have one in common. Rare shingles
come first in the order, so that passages which many documents share seldom
stand in a prefix.

Documents with equal sets count as one. Of the others, those with the same
prefix and size form a group, and groups are joined on the shingles of their
prefixes. Candidates are compared exactly. In a large family of near copies
nearly all documents link to the text that they were made from. It has few
shingles of its own, so every group is first compared with the groups of each
shingle whose texts are the most common; after that, only groups that are not
yet in the same component need to be paired.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.llm.common import saved, texts_of
from reelhouse.llm.components import connected_components
from reelhouse.llm.word_hashes import chunks, hash_words, shingle_set
from reelhouse.session import ship_package

# Shingles are counted in so many bins to tell common ones; the order needs no exact counts to be valid.
BIN_BITS = 20
# Least number of bits in a set's sketch. Large sets have one bit for each shingle, or up to twice as many.
SKETCH_BITS = 512


def _sets(texts: pd.Series, size: int) -> Iterator[np.ndarray]:
    texts = list(texts)
    for part in chunks(texts):
        for words in hash_words(texts[part]):
            yield shingle_set(words, size)


def _commonness(spark: SparkSession, texts: DataFrame, size: int) -> np.ndarray:
    """Per bin of shingles, how common it is: 0, or the logarithm of how often tasks met it that found it common."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1 << BIN_BITS, dtype=np.int64)
        for frame in batches:
            for shingles in _sets(frame["text"], size):
                np.add.at(total, _bin_of(shingles), 1)
        bins = np.flatnonzero(total > 2 * total.mean() + 1)  # the others are not common here
        yield pd.DataFrame({"bin": bins, "n": total[bins]})

    counts = saved(spark, texts.select("text").mapInPandas(count, "bin int, n long")
                   .groupBy("bin").agg(F.sum("n").alias("n")), "bins")
    common = counts.toPandas()
    levels = np.zeros(1 << BIN_BITS, dtype=np.uint8)
    levels[common["bin"].to_numpy(dtype=np.int64)] = 1 + np.log2(common["n"].to_numpy(dtype=float)).astype(np.uint8)
    return levels


def _bin_of(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - BIN_BITS)).astype(np.int64)


def _sketch(shingles: np.ndarray) -> np.ndarray:
    """Each bit is the parity of the number of shingles that fall on it."""
    bits = max(SKETCH_BITS, 1 << (len(shingles) - 1).bit_length()) if len(shingles) else SKETCH_BITS
    odd = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _folded(sketch: Column, length: Column) -> Column:
    """The sketch that the same set has with fewer bits."""
    def part(i: Column) -> Column:
        return F.aggregate(F.sequence(i, F.size(sketch), length), F.lit(0).cast("long"),
                           lambda value, j: value.bitwiseXOR(F.element_at(sketch, j)))
    return F.when(F.size(sketch) == length, sketch).otherwise(F.transform(F.sequence(F.lit(1), length), part))


def _prefixes(levels: Broadcast, size: int, percent: int):
    def list_prefixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Per text the size of its set, how common its shingles are, two hashes of the whole set, and the prefix in the fixed order."""
        for frame in batches:
            rows = []
            for shingles in _sets(frame["text"], size):
                n = len(shingles)
                level = levels.value[_bin_of(shingles)]
                order = np.argsort(level, kind="stable")[:n - -(-n * percent // 100) + 1] if n else []
                rows.append((n, int(16 * level.mean()) if n else 0, int(np.bitwise_xor.reduce(shingles).view(np.int64)) if n else 0,
                             int(shingles.sum(dtype=np.uint64).view(np.int64)) if n else 0, _sketch(shingles),
                             shingles[order].view(np.int64)))
            yield pd.concat([frame[["doc_id"]], pd.DataFrame(
                rows, columns=["n", "fame", "key_a", "key_b", "sketch", "prefix"], index=frame.index)], axis=1)
    return list_prefixes


def _set_lister(size: int):
    def list_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            for at in range(0, len(frame), 500):
                part = frame.iloc[at:at + 500]
                yield pd.DataFrame({"node": part["doc_id"], "shingles": [s.view(np.int64) for s in _sets(part["text"], size)]})
    return list_sets


def similar_enough(common: Column, n: Column, m: Column, percent: int) -> Column:
    """Whether sets of ``n`` and ``m`` elements with ``common`` ones reach the similarity."""
    return common * (100 + percent) >= (n + m) * percent


def _may_be_similar(percent: int) -> Column:
    """For columns n, place and m, other_place: sizes, and what can still follow the common shingle, allow it."""
    rest = F.least(F.col("n") - F.col("place"), F.col("m") - F.col("other_place"))
    return similar_enough(rest, F.col("n"), F.col("m"), percent)


def near_duplicate_groups(spark: SparkSession, docs: DataFrame, *, size: int = 5, percent: int = 80) -> DataFrame:
    """Per row: doc_id, ``n_shingles`` and ``component_id``, the smallest doc_id that links reach.

    Two documents are linked when the Jaccard similarity of their sets of
    ``size``-word shingles is at least ``percent``. Words are separated by white
    space, A-Z count as lower case, and a text of fewer words is one shingle. A
    text without words links with nothing. Rows that share an id are one
    document, linked with whatever any of them is similar to; a null id has no
    component. An empty table gives an empty result; other columns are ignored.
    """
    ship_package(spark)
    texts = texts_of(docs)
    levels = spark.sparkContext.broadcast(_commonness(spark, texts, size))
    rows = saved(spark, texts.mapInPandas(_prefixes(levels, size, percent),
                                          "doc_id long, n int, fame int, key_a long, key_b long, "
                                          "sketch array<long>, prefix array<long>"), "prefixes")
    nodes = saved(spark, rows.where("n > 0 and doc_id is not null").groupBy("key_a", "key_b", "n")
                  .agg(F.min("doc_id").alias("node"), F.first("fame").alias("fame"), F.first("sketch").alias("sketch"),
                       F.first("prefix").alias("prefix")), "nodes")
    links = _links(spark, texts, nodes, size, percent)
    component = connected_components(spark, links)
    of_set = nodes.join(component, "node", "left").select("key_a", "key_b", "n", F.coalesce("component", "node").alias("component"))
    found = rows.select("doc_id", "n", "key_a", "key_b").join(of_set, ["key_a", "key_b", "n"], "left")
    return found.select("doc_id", F.col("n").cast("long").alias("n_shingles"),
                        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))


def _links(spark: SparkSession, texts: DataFrame, nodes: DataFrame, size: int, percent: int) -> DataFrame:
    # A group goes by its smallest node.
    key = F.xxhash64("prefix", "n").alias("key")
    heads = nodes.select(key, "node").groupBy("key").agg(F.min("node").alias("group"))
    members = saved(spark, nodes.select(key, "node").join(heads, "key").select("node", "group"), "members")
    groups = nodes.groupBy(key).agg(F.min("node").alias("group"), F.first("n").alias("n"), F.first("fame").alias("fame"),
                                    F.first("prefix").alias("prefix"))
    # A shingle that only one group has pairs it with no other. Neighbours in the sorted order tell.
    by_shingle = Window.partitionBy("shingle").orderBy("group")
    places = (groups.select("group", "n", "fame", F.posexplode("prefix").alias("place", "shingle"))
              .withColumns({"before": F.lag("group").over(by_shingle), "after": F.lead("group").over(by_shingle)}))
    places = saved(spark, places.where("before is not null or after is not null").drop("before", "after"), "groups")

    # First every group against three groups of each of its shingles, and every member against the head of its group.
    def pick(*order: Column) -> Column:
        return F.min(F.struct(*order, F.col("group").alias("other"), F.col("n").alias("m"), F.col("place").alias("other_place")))

    def drawn(seed: int) -> Column:
        return F.xxhash64("group", F.lit(seed))
    centres = (places.groupBy("shingle").agg(pick(-F.col("fame"), drawn(0)).alias("x"), pick(drawn(1)).alias("y"), pick(drawn(2)).alias("z"))
               .select("shingle", F.explode(F.array_distinct(F.array(*[
                   F.struct(f"{c}.other", f"{c}.m", f"{c}.other_place") for c in "xyz"]))).alias("c")).select("shingle", "c.*"))
    to_centres = (places.join(centres, "shingle").where((F.col("group") != F.col("other")) & _may_be_similar(percent))
                  .select(F.col("group").alias("a"), F.col("other").alias("b")))
    to_heads = members.where("node != group").select(F.col("node").alias("a"), F.col("group").alias("b"))
    first = _verified(spark, texts, nodes, to_centres.union(to_heads), size, percent)

    # Then all groups that share a shingle of their prefixes, and the members of each group among themselves,
    # unless they lie in one component already.
    component = connected_components(spark, first)
    placed = saved(spark, members.join(component, "node", "left")
                   .select("node", "group", F.coalesce("component", "node").alias("component")), "placed")
    spread = placed.groupBy("group").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    left = places.drop("fame").join(spread, "group")
    right = left.select("shingle", F.col("group").alias("other"), F.col("n").alias("m"), F.col("place").alias("other_place"),
                        F.col("low").alias("other_low"), F.col("high").alias("other_high"))
    apart = (F.col("low") != F.col("other_high")) | (F.col("high") != F.col("other_low"))
    pairs = (left.join(right, "shingle").where((F.col("group") < F.col("other")) & apart & _may_be_similar(percent))
             .select("group", "other").distinct()
             .union(spread.where("low != high").select("group", F.col("group").alias("other"))))
    expanded = (pairs.join(placed.select("group", F.col("node").alias("a"), "component"), "group")
                .join(placed.select(F.col("group").alias("other"), F.col("node").alias("b"), F.col("component").alias("c")), "other")
                .where("component != c and a != b").select("a", "b"))
    return first.union(_verified(spark, texts, nodes, expanded, size, percent))


def _verified(spark: SparkSession, texts: DataFrame, nodes: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """Of the candidate pairs ``a``, ``b``, those whose whole sets are similar.

    Two sets differ in at least as many shingles as their sketches in bits. That
    settles most pairs before any whole set is looked at.
    """
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    sketched = (pairs.join(nodes.select(F.col("node").alias("a"), "n", "sketch"), "a")
                .join(nodes.select(F.col("node").alias("b"), F.col("n").alias("m"), F.col("sketch").alias("other")), "b"))
    length = F.least(F.size("sketch"), F.size("other"))
    apart = F.aggregate(F.zip_with(_folded(F.col("sketch"), length), _folded(F.col("other"), length),
                                   lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, k: total + k)
    close = similar_enough((F.col("n") + F.col("m") - apart) / 2, F.col("n"), F.col("m"), percent)
    pairs = saved(spark, sketched.where(close).select("a", "b").distinct(), "pairs")
    needed = saved(spark, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "needed")
    sets = saved(spark, texts.join(needed, "doc_id", "left_semi").mapInPandas(_set_lister(size), "node long, shingles array<long>"), "sets")
    both = (pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b")), "b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    return saved(spark, both.where(similar_enough(common, F.size("of_a"), F.size("of_b"), percent)).select("a", "b").distinct(), "links")
