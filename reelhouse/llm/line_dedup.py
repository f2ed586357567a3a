"""Removes lines and sentences that other documents have had before, by their hashes.

Every text is cut into lines, and these into sentences. They are normalised and
hashed. Spark groups the digests of the whole corpus and keeps, for each, the
occurrence that ranks first. All others go. Only a sentence of very few words
stays, unless its whole line is repeated.

Text without sentence marks can run on for thousands of words. Long sentences are
cut at places that depend on the nearest words alone, so a passage has the same
pieces wherever it stands.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.session import ship_package

LINE = re.compile(r"[^\n]*\n|[^\n]+")
# A sentence with its marks and the spaces after them.
SENTENCE = re.compile(r"[^.!?]+[.!?]*\s*|[.!?]+\s*")
WORD = re.compile(r"\w+")
# Sentences of more words are cut into pieces.
LONGEST = 25
# A cut follows a word whose hash is the smallest among so many words on either side.
REACH = 5
BATCH = 1_000


def _sentences(text: str, start: int, end: int) -> list[tuple[int, int, list[str]]]:
    """Start, end and words of each sentence of a line; what has no words belongs to the sentence before it."""
    found: list[tuple[int, int, list[str]]] = []
    for match in SENTENCE.finditer(text, start, end):
        words = WORD.findall(text, match.start(), match.end())
        if words:
            found.append((match.start(), match.end(), words))
        elif found:
            found[-1] = (found[-1][0], match.end(), found[-1][2])
    return found


def _cuts(words: list[str]) -> list[int]:
    """The numbers of words before each cut; all pieces have at least ``REACH`` words."""
    hashes = np.array([xxhash.xxh32_intdigest(word.lower()) for word in words], dtype=np.uint32)
    around = np.lib.stride_tricks.sliding_window_view(hashes, 2 * REACH + 1)
    cuts, last = [], 0
    for cut in [*(np.flatnonzero(around.argmin(axis=1) == REACH) + REACH + 1).tolist(), len(words)]:
        while cut - last > 2 * LONGEST:  # the same few words over and over have no smallest one
            last += LONGEST
            cuts.append(last)
        cuts.append(cut)
        last = cut
    return cuts[:-1]


def _pieces(text: str, start: int, end: int, words: list[str]) -> Iterator[tuple[int, int, list[str]]]:
    if len(words) > LONGEST:
        starts = [match.start() for match in WORD.finditer(text, start, end)]
        done = 0
        for cut in _cuts(words):
            yield start, starts[cut], words[done:cut]
            start, done = starts[cut], cut
        words = words[done:]
    yield start, end, words


def units_of(text: str, min_words: int) -> Iterator[tuple[int, int, str]]:
    """Start, end and normalised text of all that goes when it is repeated.

    These are the sentences of at least ``min_words`` words, long ones in pieces,
    and the lines that have a shorter one. Other lines go with their sentences.
    """
    for line in LINE.finditer(text):
        sentences = _sentences(text, line.start(), line.end())
        for start, end, words in sentences:
            if len(words) >= min_words:
                for first, last, piece in _pieces(text, start, end, words):
                    yield first, last, " ".join(piece).lower()
        if any(len(words) < min_words for _, _, words in sentences):
            yield line.start(), line.end(), "\n" + "\n".join(" ".join(words) for _, _, words in sentences).lower()


def _unit_lister(min_words: int):
    def list_units(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """A span is one number, the start in its upper half and the end in its lower one."""
        for frame in batches:
            for at in range(0, len(frame), BATCH):
                rows = []
                for rank, row, text in frame.iloc[at:at + BATCH].itertuples(index=False):
                    for start, end, unit in units_of(text or "", min_words):
                        digest = xxhash.xxh3_128_intdigest(unit)
                        rows.append((rank, row, start << 32 | end, (digest >> 64) - (1 << 63), (digest & (1 << 64) - 1) - (1 << 63)))
                yield pd.DataFrame(rows, columns=["rank", "row", "span", "high", "low"])
    return list_units


def _remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in batches:
        texts, spans = [], []
        for text, repeated in zip(frame["text"], frame["repeated"]):
            removed = _merged(repeated) if repeated is not None else []
            kept, at = [], 0
            for start, end in removed:
                kept.append(text[at:start])
                at = end
            texts.append(text and "".join(kept) + text[at:])
            spans.append([{"start": start, "end": end} for start, end in removed])
        yield frame[["doc_id"]].assign(text=texts, removed=spans)


def _merged(spans: Iterable[int]) -> list[list[int]]:
    """Start and end of each stretch that the spans cover."""
    merged: list[list[int]] = []
    for span in sorted(map(int, spans)):
        start, end = span >> 32, span & (1 << 32) - 1
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, *, min_words: int = 5) -> DataFrame:
    """Per row: doc_id, the remaining ``text`` and the spans ``removed`` from the original one.

    Repeated lines go whatever their length, and repeated sentences from
    ``min_words`` words on. Spans are in code points of the original text, the
    end excluded. The first occurrence is that of the smallest doc_id, a null
    one ranking last; within a document, and among rows that share an id, the
    first in the table. Null texts stay null. An empty table gives an empty
    result, and other columns are ignored. ``docs`` must be stored files, whose
    rows keep their order.
    """
    ship_package(spark)
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    units = (rows.select(F.coalesce("doc_id", F.lit(2**63 - 1)).alias("rank"), "row", "text")
             .mapInPandas(_unit_lister(min_words), "rank long, row long, span long, high long, low long"))
    own = F.struct("rank", "row", "span")
    first = units.groupBy("high", "low").agg(F.min(own).alias("first"), F.count("*").alias("n")).where("n > 1")
    repeated = (units.join(first.drop("n"), ["high", "low"]).where(own != F.col("first"))
                .groupBy("row").agg(F.collect_list("span").alias("repeated")))
    return (rows.join(repeated, "row", "left").select("doc_id", "text", "repeated")
            .mapInPandas(_remove, "doc_id long, text string, removed array<struct<start int, end int>>"))
