"""Finds benchmark items inside documents.

A document holds an item when one of its windows, as many words long as the
item, is similar to the item: their five-word shingles, each weighing as much as
it occurs, agree to at least the threshold.

A similar window shares most shingles with its item, so some of them stand next
to one another, and every few shingles of a document are enough to meet one. A
Bloom filter of all benchmark shingles leaves these places, and each says where
an item-sized window may begin. Every window gets a SimHash fingerprint.
Fingerprints are cut into blocks; two of them within the Hamming radius differ by
at most two bits in some block, so looking up every block of the items with up to
two bits flipped finds all of them. The candidates are then compared exactly.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.common import computed, saved, texts_of
from reelhouse.llm.url_filter import build_level

SHINGLE = 5
BLOCKS, BLOCK_BITS = 8, 8
# Some block of two fingerprints has two differing bits at most while they differ in fewer than 3 * BLOCKS bits.
RADIUS = 3 * BLOCKS - 1


def words_of(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda word: word != "")


def shingles_of(words: Column, stride: int = 1) -> Column:
    """A 64-bit value for every ``stride``-th five-word shingle, in order."""
    starts = F.when(F.size(words) >= SHINGLE, F.sequence(F.lit(1), F.size(words) - (SHINGLE - 1), F.lit(stride)))
    return F.coalesce(F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, SHINGLE))), F.array().cast("array<long>"))


def numbered(shingles: Column) -> Column:
    """Shingles told apart by how often they occurred before, so that sets of them compare as weighted ones."""
    return F.transform(shingles, lambda s, i: F.xxhash64(s, F.size(F.filter(F.slice(shingles, F.lit(1), i), lambda x: x == s))))


def simhash(shingles: Column) -> Column:
    """An array of BLOCKS numbers of BLOCK_BITS bits each; every bit is the vote of all shingles."""
    def bit(place: Column) -> Column:
        votes = F.aggregate(shingles, F.lit(0), lambda total, s: total + 2 * F.getbit(s, place).cast("int") - 1)
        return (votes > 0).cast("int")
    return F.transform(F.sequence(F.lit(0), F.lit(BLOCKS - 1)), lambda block: F.aggregate(
        F.sequence(F.lit(0), F.lit(BLOCK_BITS - 1)), F.lit(0), lambda value, i: value * 2 + bit(block * BLOCK_BITS + i)))


def shared_run(n_shingles: int, threshold: float) -> int:
    """How many shingles in a row a window with that similarity to an item of ``n_shingles`` shares at least."""
    common = math.ceil(threshold * n_shingles - 1e-9)
    return math.ceil(common / (n_shingles - common + 1))


def find_benchmark_items(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, *,
                         threshold: float = 0.8) -> DataFrame:
    """One row per document and item that it holds: doc_id, item_id, similarity, first_word and n_words of the window.

    ``benchmark`` has ``item_id`` and ``text``. Items of fewer than five words
    cannot be told from chance and match nothing, nor do null and empty texts.
    Of several similar windows the most similar is returned, of equal ones the
    first. Rows that share a doc_id count as one document; a null doc_id is
    returned like any other. Without documents or items the result is empty.
    """
    texts = benchmark.select("item_id", F.coalesce("text", F.lit("")).alias("text"))
    items = computed(texts, "words", words_of(F.col("text")))
    items = computed(items, "item_shingles", shingles_of(F.col("words"))).where(F.size("item_shingles") > 0)
    items = saved(spark, items.select("item_id", F.size("words").alias("n_words"), "item_shingles",
                                      numbered(F.col("item_shingles")).alias("item_numbered"), simhash(F.col("item_shingles")).alias("blocks")).distinct(), "items")
    places = items.select("n_words", F.posexplode("item_shingles").alias("item_place", "shingle")).distinct()
    known = places.select(F.col("shingle").alias("key")).distinct()
    filter_ = build_level(known, max(known.count(), 1), 1e-5, 1)
    lengths = items.agg(F.min(F.size("item_shingles")), F.max(F.size("item_shingles"))).first()
    stride = min((shared_run(n, threshold) for n in range(lengths[0] or 1, (lengths[1] or 1) + 1)), default=1)

    words = computed(texts_of(docs), "words", words_of(F.col("text"))).select("doc_id", "words")
    sampled = F.transform(shingles_of(F.col("words"), stride), lambda s, i: F.struct(i.alias("step"), s.alias("shingle")))
    hits = F.filter(sampled, lambda s: filter_.holds(s["shingle"]))
    found = computed(words, "hits", hits).where(F.size("hits") > 0)
    found = saved(spark, found.withColumn("row", F.monotonically_increasing_id()), "places")
    starts = (found.select("row", F.explode("hits").alias("hit")).select("row", "hit.*").join(places, "shingle")
              .select("row", "n_words", F.greatest(F.col("step") * stride - F.col("item_place"), F.lit(0)).alias("start"))
              .distinct())
    windows = computed(starts.join(found.select("row", "doc_id", "words"), "row"), "window",
                       F.slice("words", F.col("start") + 1, F.col("n_words")))
    windows = computed(windows, "shingles", shingles_of(F.col("window"))).where(F.size("shingles") > 0)
    windows = windows.select("doc_id", "start", "n_words", numbered(F.col("shingles")).alias("numbered"),
                             simhash(F.col("shingles")).alias("blocks"))
    return _similar(windows, items, threshold)


def _similar(windows: DataFrame, items: DataFrame, threshold: float) -> DataFrame:
    flips = F.array(F.lit(0), *[F.lit(1 << i | 1 << j) for i in range(BLOCK_BITS) for j in range(i + 1)])
    probes = (items.select("item_id", "n_words", "item_numbered", "blocks", F.posexplode("blocks").alias("block", "value"))
              .withColumn("value", F.explode(F.transform(flips, lambda flip: F.col("value").bitwiseXOR(flip))))
              .withColumnRenamed("blocks", "item_blocks"))
    distance = F.aggregate(F.zip_with("blocks", "item_blocks", lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0),
                           lambda total, n: total + n)
    pairs = (windows.select("*", F.posexplode("blocks").alias("block", "value"))
             .join(probes, ["block", "value", "n_words"]).where(distance <= RADIUS))
    similarity = F.size(F.array_intersect("numbered", "item_numbered")) / F.size(F.array_union("numbered", "item_numbered"))
    best = F.max(F.struct("similarity", (-F.col("start")).alias("start"), "n_words"))
    return (pairs.withColumn("similarity", similarity).where(F.col("similarity") >= threshold)
            .groupBy("doc_id", "item_id").agg(best.alias("best"))
            .select("doc_id", "item_id", "best.similarity", (-F.col("best.start")).alias("first_word"), "best.n_words"))
