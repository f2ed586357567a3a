"""Removes every long byte string that a document with a smaller id also holds.

It finds what a suffix array would show, but builds none: strings are grouped by
their hashes in two turns.

In the first turn one position stands for its neighbourhood: of the 33 strings
of 18 bytes inside a 50-byte string, the one with the least hash. Equal 50-byte
strings have the same one wherever they stand, so nothing is missed. Neighbouring
50-byte strings mostly share their representative and form a run, which is
sorted as one row: by the representative and then by the bytes of the whole run.
A run that an earlier document has in full is repeated, and a run whose
representative is unique, or always stands in the same run, is not. Only the rest, mostly runs
at the edges of repeated passages, goes into the second turn, which sorts their 50-byte strings one by one.

Rows of a batch are compared with each other before anything is shuffled, so of
many copies a task sends few runs. Ranks are 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.llm.common import saved, texts_of
from reelhouse.llm.word_hashes import chunks, exact_sums, mixed, stretch_hashes
from reelhouse.session import ship_package

# Characters of text whose runs are compared with each other inside a task.
BATCH_CHARACTERS = 16 << 20
# Longer runs, as in texts that repeat one character, are cut for the second turn.
LONGEST_PIECE = 64
# The first turn ranks strings of this part of the length. Shorter ones make fewer runs, of which more go to the second turn.
FIRST_PART = 0.36
RUNS = "rank long, whole long, start int, stop int, known boolean, row long, doc long"


def _bytes_of(text: str) -> bytes:
    return text.encode("utf-8", "surrogatepass")


def _representatives(hashes: np.ndarray, span: int) -> np.ndarray:
    """The least of every ``span`` neighbouring hashes."""
    width, least = 1, hashes
    while width * 2 <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    return np.minimum(least[:len(least) - (span - width)], least[span - width:])


def _runs(text: str, length: int) -> tuple[np.ndarray, ...]:
    """Neighbouring strings with one representative: its hash, that of all their bytes, the first string and the end."""
    data = np.frombuffer(_bytes_of(text), dtype=np.uint8)
    if len(data) < length:
        return (np.zeros(0, dtype=np.uint64),) * 2 + (np.zeros(0, dtype=np.int64),) * 2
    short = max(1, round(length * FIRST_PART))
    sums = exact_sums(data)
    places = np.arange(len(data) - short + 1)
    ranks = _representatives(stretch_hashes(sums, places, places + short), length - short + 1)
    starts = np.flatnonzero(np.concatenate([[True], ranks[1:] != ranks[:-1]]))
    stops = np.append(starts[1:], len(ranks))
    return ranks[starts], stretch_hashes(sums, starts, stops + length - 1), starts, stops


def _first_turn(length: int):
    def rank(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            for part in chunks(list(frame["text"]), BATCH_CHARACTERS):
                found = [_runs(text, length) for text in frame["text"].iloc[part]]
                sizes = [len(runs[0]) for runs in found]
                ranks, wholes, starts, stops = (np.concatenate(column) for column in zip(*found))
                yield _without_known(ranks, wholes, starts, stops, np.repeat(frame["row"].to_numpy()[part], sizes),
                                     np.repeat(frame["doc"].to_numpy()[part], sizes))
    return rank


def _without_known(ranks, wholes, starts, stops, row, doc) -> pd.DataFrame:
    """One line per run; neighbouring runs that an earlier document of the batch has become one known line."""
    order = np.lexsort((doc, wholes))
    new = np.diff(wholes[order], prepend=~wholes[order][:1]) != 0
    known = np.zeros(len(row), dtype=bool)
    known[order] = doc[order] > doc[order][new][np.cumsum(new) - 1] if len(row) else False
    follows = known[1:] & known[:-1] & (row[1:] == row[:-1])
    first, last = np.append(True, ~follows)[:len(row)], np.append(~follows, True)[:len(row)]
    # Known lines need no partner and are spread evenly.
    ranks = np.where(known, mixed(wholes + row.astype(np.uint64)), ranks)
    return pd.DataFrame({"rank": ranks[first].view(np.int64), "whole": wholes[first].view(np.int64), "start": starts[first],
                         "stop": stops[last], "known": known[first], "row": row[first], "doc": doc[first]})


def _piece_lister(length: int):
    def list_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            pieces = []
            for row, doc_id, text, *runs in frame[["row", "doc", "text", "rank", "start", "stop"]].itertuples(index=False):
                data = _bytes_of(text)
                pieces += [(rank, doc_id, row, at, data[at:min(at + LONGEST_PIECE, stop) + length - 1])
                           for rank, start, stop in zip(*runs) for at in range(start, stop, LONGEST_PIECE)]
            yield pd.DataFrame(pieces, columns=["rank", "doc", "row", "start", "piece"])
    return list_pieces


def _remover(length: int):
    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            rows = []
            for text, starts, stops in zip(frame["text"], frame["start"], frame["stop"]):
                data = _bytes_of(text)
                edges = np.zeros(len(data) + 1, dtype=np.int64)
                if starts is not None:
                    np.add.at(edges, np.asarray(starts), 1)
                    np.add.at(edges, np.asarray(stops) + length - 1, -1)
                gone = np.cumsum(edges[:-1]) > 0
                kept = np.frombuffer(data, dtype=np.uint8)[~gone].tobytes()
                spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
                rows.append((len(data), len(data) - len(kept), spans, hashlib.sha256(kept).hexdigest()))
            yield pd.concat([frame[["doc_id"]], pd.DataFrame(
                rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"], index=frame.index)], axis=1)
    return remove


def remove_repeated_bytes(spark: SparkSession, docs: DataFrame, *, length: int = 50) -> DataFrame:
    """Per row: doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and kept_sha256 of what is left.

    A byte goes if a string of ``length`` bytes around it also starts in a
    document with a smaller doc_id; overlapping strings count, and all strings
    are judged on the original texts. Null and empty texts have no bytes. Rows
    with the same doc_id take nothing from each other, and a null doc_id counts
    as larger than all others. An empty table gives an empty result; other
    columns are ignored. ``docs`` must be stored files, whose rows keep their order.
    """
    ship_package(spark)
    rows = texts_of(docs).select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    doc = F.coalesce("doc_id", F.lit(2**63 - 1)).alias("doc")

    in_rank = Window.partitionBy("rank").orderBy("whole", "doc")
    all_of_rank = in_rank.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    in_whole = Window.partitionBy("rank", "whole").orderBy("doc")
    ranked = (rows.select("row", doc, "text").mapInPandas(_first_turn(length), RUNS)
              .withColumns({"low": F.first("whole").over(all_of_rank), "high": F.last("whole").over(all_of_rank)})
              .withColumn("repeated", F.col("known") | (F.col("doc") > F.first("doc").over(in_whole))))
    runs = saved(spark, ranked.where("repeated or low != high").select("row", "rank", "start", "stop", "repeated"), "runs")

    # Both joins below read the same shuffled texts.
    unsettled = _listed(runs.where("not repeated"), "rank", "start", "stop")
    pieces = (rows.join(unsettled, "row").select("row", doc, "text", "rank", "start", "stop")
              .mapInPandas(_piece_lister(length), "rank long, doc long, row long, start int, piece binary"))
    # Equal strings have equal ranks, so they are in one partition before they are listed.
    strings = (pieces.repartition("rank")
               .select("*", F.explode(F.sequence(F.lit(0), F.length("piece") - length)).alias("step"))
               .select("rank", "doc", "row", (F.col("start") + F.col("step")).alias("start"),
                       F.xxhash64(F.substring("piece", F.col("step") + 1, F.lit(length))).alias("whole")))
    repeated = (strings.withColumn("least", F.first("doc").over(in_whole)).where("doc > least")
                .select("row", "start", (F.col("start") + 1).alias("stop")))
    gone = _listed(runs.where("repeated").select("row", "start", "stop").union(repeated), "start", "stop")
    return (rows.join(gone, "row", "left").select("doc_id", "text", "start", "stop")
            .mapInPandas(_remover(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"))


def _listed(runs: DataFrame, *columns: str) -> DataFrame:
    """Per row of the texts one array for each of the columns."""
    return (runs.groupBy("row").agg(F.collect_list(F.struct(*columns)).alias("runs"))
            .select("row", *[F.col("runs")[column].alias(column) for column in columns]))
