"""Quality rules: counts over words and lines, and how well a public vocabulary fits the text.

A tokenizer trained on ordinary text spends few tokens on ordinary text. Junk,
markup, shouting and text in the wrong language cost more tokens per character,
fall back to single bytes more often, or use few different tokens. Each
document's figures are compared with the typical figures of its language, taken
over the whole corpus.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.common import saved
from reelhouse.llm.pieces import encode_pre_tokens, load_model, pre_tokens
from reelhouse.session import ship_package

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOLS = "#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
BATCH = 500
CACHED_PRE_TOKENS = 300_000

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "n_tokens long, chars_per_token double, fallback_share double, token_entropy double")


@dataclass(frozen=True)
class FertilityBands:
    """How far a document may lie from the median of its language.

    The share of characters per token that may be missing is ``below`` plus
    ``sampling`` over the square root of the token count, since the figure of a
    short text varies by chance. ``token_entropy`` is relative to the greatest
    entropy that a text of as many tokens can have.
    """

    below: float = 0.05
    above: float = 0.60
    sampling: float = 0.30
    fallback_above: float = 0.10
    least_entropy: float = 0.35


def repeated_words(words: list[str], window: int = WINDOW) -> int:
    """How many words lie in a window of ``window`` words that the list holds twice or more."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), dtype=np.int64, count=len(words)).view(np.uint64)
    rolled = np.zeros(n, dtype=np.uint64)
    for k in range(window):
        rolled = rolled * np.uint64(0x9E3779B97F4A7C15) + (hashes[k:k + n] ^ (hashes[k:k + n] >> np.uint64(29)))
    _, group, size = np.unique(rolled, return_inverse=True, return_counts=True)
    if len(size) == n:
        return 0
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    twice = np.flatnonzero(size[group] > 1)
    np.add.at(edges, twice, 1)
    np.add.at(edges, twice + window, -1)
    return int((np.cumsum(edges) > 0).sum())


def repeated_lines(text: str) -> int:
    """How many lines with a word equal an earlier line."""
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(lines) - len(set(lines))


class PieceStatistics:
    """Token figures of texts; encodes each distinct pre-token once while it stays in the cache."""

    def __init__(self, proto: bytes):
        self.model = load_model(proto)
        self.is_byte = np.array([self.model.is_byte(i) for i in range(self.model.vocab_size())])
        self.line_feed = self.model.encode("\n")[-1]
        self.pieces: dict[str, bytes] = {}

    def of(self, texts: list[str]) -> list[tuple]:
        counts = [Counter(pre_tokens(text)) for text in texts]
        if len(self.pieces) > CACHED_PRE_TOKENS:
            self.pieces.clear()
        new = list({token for count in counts for token in count if token not in self.pieces})
        for token, ids in zip(new, encode_pre_tokens(self.model, new)):
            self.pieces[token] = np.array(ids, dtype=np.uint32).tobytes()
        return [self._figures(text, count) for text, count in zip(texts, counts)]

    def _figures(self, text: str, count: Counter) -> tuple:
        if not count:
            return 0, None, None, None
        coded = [self.pieces[token] for token in count]
        ids = np.frombuffer(b"".join(coded), dtype=np.uint32)
        sizes = np.fromiter(map(len, coded), dtype=np.int64, count=len(coded)) // 4
        freq = np.repeat(np.fromiter(count.values(), dtype=np.int64, count=len(coded)), sizes)
        by_id = np.bincount(ids, weights=freq, minlength=len(self.is_byte))
        total = by_id.sum()
        share = by_id[by_id > 0] / total
        entropy = -(share * np.log2(share)).sum() / np.log2(total) if total > 1 else 1.0
        fallback = by_id[self.is_byte].sum() - by_id[self.line_feed]
        return int(total), len(text) / total, fallback / total, float(entropy)


def _measurer(proto: Broadcast):
    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        statistics = PieceStatistics(proto.value)
        for frame in batches:
            for at in range(0, len(frame), BATCH):
                part = frame.iloc[at:at + BATCH]
                texts = [text or "" for text in part["text"]]
                rows = []
                for text, figures in zip(texts, statistics.of(texts)):
                    words = WORD.findall(text)
                    rows.append((len(words), sum(map(len, words)), sum(map(text.count, SYMBOLS)),
                                 repeated_lines(text), repeated_words(words), *figures))
                measured = pd.DataFrame(rows, columns=[c.split()[0] for c in MEASURES.split(", ")], index=part.index)
                yield pd.concat([part.drop(columns="text"), measured], axis=1)
    return measure


def measure_quality(spark: SparkSession, docs: DataFrame, model_file: str) -> DataFrame:
    """The figures named in MEASURES for every row, with its doc_id and lang."""
    ship_package(spark)
    with open(model_file, "rb") as file:
        proto = spark.sparkContext.broadcast(file.read())
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").cast("string").alias("lang"), "text")
    return rows.mapInPandas(_measurer(proto), f"doc_id long, lang string, {MEASURES}")


def judge_quality(spark: SparkSession, docs: DataFrame, model_file: str,
                  bands: FertilityBands = FertilityBands()) -> DataFrame:
    """Per row: the word and token figures, ``base_failed`` and ``kept``.

    A text fails the base rules with fewer than 20 words or with over 30 % of
    its words in repeated 8-word windows. Of the others, those within the bands
    of their language are kept. Null and empty texts fail. Rows without a
    language are compared with one another. Rows that share an id are judged
    one by one, an empty table gives an empty result, other columns are ignored.
    """
    measured = saved(spark, measure_quality(spark, docs, model_file), "quality")
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
    measured = measured.withColumns({"base_failed": failed, "language": F.coalesce("lang", F.lit(""))})
    typical = (measured.where(~F.col("base_failed")).groupBy("language")
               .agg(F.percentile_approx("chars_per_token", 0.5, 1000).alias("typical_chars"),
                    F.percentile_approx("fallback_share", 0.5, 1000).alias("typical_fallback")))
    judged = measured.join(typical, "language", "left")
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        F.coalesce(~F.col("base_failed") & within_bands(bands), F.lit(False)).alias("kept"),
        "n_tokens", "chars_per_token", "fallback_share", "token_entropy", "typical_chars")


def within_bands(bands: FertilityBands) -> Column:
    ratio = F.col("chars_per_token") / F.col("typical_chars")
    return ((ratio >= 1 - bands.below - bands.sampling / F.sqrt("n_tokens")) & (ratio <= 1 + bands.above)
            & (F.col("fallback_share") <= F.col("typical_fallback") + bands.fallback_above)
            & (F.col("token_entropy") >= bands.least_entropy))
