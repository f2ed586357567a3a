"""Token counts of whole texts from the pieces of their distinct pre-tokens.

Each pre-token is encoded once for the whole corpus. The per-document
frequencies of pre-tokens are joined to these counts and summed, so no list of
token ids is ever kept.

A few pre-tokens make up most of any text. The frequent ones, whose number is
bounded, are looked up inside the tasks that read the texts; only the others
are shuffled, keyed by a 64-bit hash. A pre-token that a third of all documents
use therefore never meets in one task.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.common import saved, texts_of
from reelhouse.llm.pieces import encode_pre_tokens, load_model, pre_tokens
from reelhouse.session import ship_package

# A pre-token is frequent when it makes up at least one part in FREQUENT_SHARE of all pre-tokens, so
# there are at most FREQUENT_SHARE of them, whatever the corpus; natural text has about a tenth of that.
FREQUENT_SHARE = 1_000_000
# Strings are kept beside their counts from this frequency on; rarer pre-tokens are never frequent ones.
FREQUENT_LEAST = 20
# Distinct pre-tokens that a task holds before it passes them on.
HELD_PRE_TOKENS = 400_000
# Rows that one task handles at a time.
BATCH = 1_000


def count_tokens(spark: SparkSession, docs: DataFrame, model_file: str, *, limit: int = 4096,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens).

    The counts are those of the SentencePiece library for the model, without
    begin, end or padding tokens. A null or empty text has no bytes and no
    tokens. Rows that share an id are counted one by one, rows with a null id
    too; an empty table gives an empty result, and other columns are ignored.
    """
    ship_package(spark)
    with open(model_file, "rb") as file:
        proto = spark.sparkContext.broadcast(file.read())
    texts = texts_of(docs, id_col, text_col)
    pieces = _count_pieces(spark, texts, proto)
    total = pieces.agg(F.sum("freq")).first()[0] or 0
    frequent = pieces.where(F.col("token").isNotNull() & (F.col("freq") >= total / FREQUENT_SHARE))
    known = spark.sparkContext.broadcast({r["token"]: r["pieces"] for r in frequent.collect()})

    rows = texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    parts = rows.mapInPandas(_splitter(known), "row long, doc_id long, n_bytes long, token string, n long")
    # The row that stands for a whole text gets a key of its own, so that such rows spread over all tasks.
    keyed = parts.select("row", "doc_id", "n_bytes", "n", F.col("token").isNull().alias("whole"),
                         F.when(F.col("token").isNull(), F.xxhash64("row")).otherwise(F.xxhash64("token")).alias("key"))
    n_tokens = F.when(F.col("whole"), F.col("n")).otherwise(F.col("n") * F.col("pieces"))
    return (keyed.join(pieces.select("key", "pieces"), "key", "left")
            .groupBy("row").agg(F.max("doc_id").alias("doc_id"), F.max("n_bytes").alias("n_bytes"),
                                F.sum(n_tokens).alias("n_tokens"))
            .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))


def _count_pieces(spark: SparkSession, texts: DataFrame, proto: Broadcast) -> DataFrame:
    """Key, frequency in the corpus and number of pieces of every distinct pre-token."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = load_model(proto.value)
        for frame in batches:
            counts = [len(ids) for ids in encode_pre_tokens(model, list(frame["token"]))]
            yield pd.DataFrame({"key": frame["key"], "freq": frame["freq"], "pieces": counts,
                                "token": frame["token"].where(frame["freq"] >= FREQUENT_LEAST, None)})

    distinct = (texts.select("text").mapInPandas(_distinct_pre_tokens, "token string, freq long")
                .groupBy("token").agg(F.sum("freq").alias("freq")))
    encoded = (distinct.select(F.xxhash64("token").alias("key"), "freq", "token")
               .mapInPandas(encode, "key long, freq long, pieces int, token string"))
    return saved(spark, encoded, "pieces")


def _distinct_pre_tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pre-tokens with their frequency, added up over as many texts as fit in bounded memory."""
    found: Counter[str] = Counter()
    for frame in batches:
        for text in frame["text"]:
            found.update(pre_tokens(text))
            if len(found) > HELD_PRE_TOKENS:
                yield pd.DataFrame(found.items(), columns=["token", "freq"])
                found.clear()
    if found:
        yield pd.DataFrame(found.items(), columns=["token", "freq"])


def _splitter(known: Broadcast):
    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """One row for each whole text with the tokens of its frequent pre-tokens, and one for each other pre-token."""
        pieces_of = known.value
        for frame in batches:
            for at in range(0, len(frame), BATCH):
                wholes, others = [], []
                for row, doc_id, text in frame.iloc[at:at + BATCH].itertuples(index=False):
                    n_known = 0
                    for token, freq in Counter(pre_tokens(text)).items():
                        pieces = pieces_of.get(token)
                        if pieces is None:
                            others.append((row, token, freq))
                        else:
                            n_known += pieces * freq
                    wholes.append((row, doc_id, len(text.encode("utf-8", "surrogatepass")), n_known))
                yield pd.DataFrame(wholes, columns=["row", "doc_id", "n_bytes", "n"]).assign(token=None).astype(
                    {"doc_id": "Int64"})
                if others:
                    yield pd.DataFrame(others, columns=["row", "token", "n"]).assign(doc_id=None, n_bytes=None)
    return split
