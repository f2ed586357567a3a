"""Personal data: fixed rules for four kinds of identifiers, and patterns that the corpus teaches.

The identifiers that the fixed rules find are the seeds. The places where they
stand induce patterns: the shape of the identifier, and the word before or after
it together with a coarser shape or, for numbers, with a range of lengths however
they are written. Patterns also match strings that no rule knows.
Spark scores the graph of patterns and instances in turns: a pattern is as good
as the instances it matches, an instance as good as its patterns together. What
a trusted pattern matches is a seed in the next turn. The patterns that end up
with a high score then find further identifiers in every text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.common import saved, texts_of
from reelhouse.session import ship_package

KINDS = ("email", "ip", "card", "phone")
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
EMAIL_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++)*+")
NUMBER = re.compile(r"[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Strings that may identify somebody have four digits in a row or an at sign.
HINT = re.compile(r"[0-9]{4,}+|@")
BOUNDARY = re.compile(r"""[\s|"'<>()\[\]{},;=*%$#&!?]""")
LONGEST_CANDIDATE = 80
# A number in groups, as people write it, that is no part of a longer string.
GROUPED = re.compile(r"(?<![\w@.%+/:=-])\(?[0-9](?:[ ()./-]{0,3}+[0-9])++")
CONTEXT_WORD = re.compile(r"[^\W_]+")

Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Looks around each at sign only, since the expression alone is slow on long words."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in EMAIL_CHARACTERS:
            start -= 1
        match = EMAIL.match(text, start) if start < at else None
        if match:
            yield "email", start, match.end()
        done = match.end() if match else at + 1
        at = text.find("@", done)


def _addresses(text: str) -> Iterator[Span]:
    for run in DOTTED.finditer(text):
        parts = list(NUMBER.finditer(text, run.start(), run.end())) if "." in run[0] else []
        for i in range(0, len(parts) - 3, 4):
            four = parts[i:i + 4]
            if all(len(p[0].lstrip("0")) <= 3 and int(p[0].lstrip("0") or 0) <= 255 for p in four):
                yield "ip", four[0].start(), four[3].end()


def _cards(text: str) -> Iterator[Span]:
    for match in CARD.finditer(text):
        if match.end() - match.start() <= 37:
            digits = match[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                yield "card", match.start(), match.end()


def _phones(text: str) -> Iterator[Span]:
    for match in PHONE.finditer(text):
        if 8 <= sum(map(match[0].count, "0123456789")) <= 15:
            yield "phone", match.start(), match.end()


def base_spans(text: str) -> list[Span]:
    """What the fixed rules find, by kind and then by place, in code points with the end excluded."""
    return [*_emails(text), *_addresses(text), *_cards(text), *_phones(text)]


def _numbers(text: str) -> Iterator[tuple[int, int]]:
    """Numbers of 7 to 19 digits, which may hold spaces and brackets."""
    for match in GROUPED.finditer(text):
        start, end = match.span()
        follows = text[end:end + 1]
        if 7 <= _digits(match[0]) <= 19 and end - start <= LONGEST_CANDIDATE and not (follows.isalnum() or follows in ("_", "@")):
            yield start + (match[0][0] == "(" and ")" not in match[0]), end


def _digits(text: str) -> int:
    return sum(map(text.count, "0123456789"))


def _strings(text: str) -> Iterator[tuple[int, int]]:
    """Strings without spaces or brackets that look like identifiers."""
    done = 0
    for hint in HINT.finditer(text):
        if hint.start() < done:
            continue
        start = hint.start()
        while start > done and hint.start() - start < LONGEST_CANDIDATE and not BOUNDARY.match(text[start - 1]):
            start -= 1
        stop = BOUNDARY.search(text, hint.end())
        done = stop.start() if stop else len(text)
        end = done - (len(text[start:done]) - len(text[start:done].rstrip(".:-")))
        if end - start <= LONGEST_CANDIDATE:
            yield start, end


def _apart(candidates: Iterator[tuple[int, int]], known: list[Span]) -> Iterator[tuple[int, int]]:
    """The candidates that touch no known span."""
    taken = sorted((start, end) for _, start, end in known)
    i = 0
    for start, end in candidates:
        while i < len(taken) and taken[i][1] <= start:
            i += 1
        if not (i < len(taken) and taken[i][0] < end):
            yield start, end


def _patterns(text: str, start: int, end: int, kind: str | None = None) -> tuple[str, ...]:
    """The shape of a string, and its neighbours with a coarser shape or, for phone and card numbers, a range of lengths."""
    letters = re.sub(r"[^\W\d_]+", "a", text[start:end])
    shape, coarse = re.sub("[0-9]", "9", letters), re.sub("[0-9]+", "9", letters)
    ahead, behind = text[max(0, start - 40):start], text[end:end + 40]
    patterns = [f"shape {shape}", *(f"after {w.lower()} {coarse}" for w in ahead.split()[-1:]),
                *(f"before {w.lower()} {coarse}" for w in behind.split()[:1])]
    digits = shape.count("9")
    if kind in (None, "phone", "card") and 7 <= digits <= 19 and "a" not in shape and "@" not in shape:
        length = "7-15 digits" if digits <= 15 else "16-19 digits"
        patterns += [f"after {w.lower()} {length}" for w in CONTEXT_WORD.findall(ahead)[-1:]]
        patterns += [f"before {w.lower()} {length}" for w in CONTEXT_WORD.findall(behind)[:1]]
    return tuple(patterns)


def find_spans(text: str, learned: Mapping[str, str]) -> tuple[list[Span], list[Span]]:
    """The spans of the fixed rules, and those that the learned patterns add."""
    base = base_spans(text)
    added: list[Span] = []
    for candidates in (_numbers, _strings) if learned else ():
        for start, end in list(_apart(candidates(text), base + added)):
            kind = next((learned[p] for p in _patterns(text, start, end) if p in learned), None)
            if kind:
                added.append((kind, start, end))
    return base, added


@dataclass(frozen=True)
class BootstrapSettings:
    """When a pattern is trusted.

    It must score ``confidence`` and match ``least_seeds`` different seeds that
    are at least one part in ``share`` of all seeds, which bounds how many
    patterns are ever trusted and broadcast.
    """

    turns: int = 3
    confidence: float = 0.5
    least_seeds: int = 5
    share: int = 20_000


def _edges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in batches:
        rows = []
        for text in frame["text"]:
            base = base_spans(text)
            for kind, start, end in base:
                rows += [(p, text[start:end], kind) for p in _patterns(text, start, end, kind)]
            rows += [(p, text[start:end], None) for start, end in {*_apart(_numbers(text), base), *_apart(_strings(text), base)}
                     for p in _patterns(text, start, end)]
        yield pd.DataFrame(rows, columns=["pattern", "instance", "kind"], dtype=object)


def learn_patterns(spark: SparkSession, docs: DataFrame, settings: BootstrapSettings = BootstrapSettings()) -> dict[str, str]:
    """Trusted patterns with the kind of identifier that they find."""
    ship_package(spark)
    found = texts_of(docs).select("text").mapInPandas(_edges, "pattern string, instance string, kind string")
    edges = saved(spark, found.select("pattern", F.xxhash64("instance").alias("instance"), "kind").distinct(), "edges")
    scores = edges.groupBy("instance").agg(F.max(F.col("kind").isNotNull().cast("double")).alias("score"),
                                           F.max("kind").alias("seed"))
    trusted = None
    for _ in range(settings.turns):
        scores = saved(spark, scores, "scores")
        least = max(settings.least_seeds, scores.where("seed is not null").count() / settings.share)
        rated = saved(spark, edges.select("pattern", "instance").distinct().join(scores, "instance").groupBy("pattern").agg(
            (F.sum("score") / (F.count("*") + 1)).alias("confidence"), F.count("seed").alias("seeds"),
            F.mode("seed").alias("finds")), "patterns")
        good = (F.col("confidence") >= settings.confidence) & (F.col("seeds") >= least)
        trusted = rated.where(good)
        best = F.max(F.when(F.col("finds").isNotNull(), F.struct("confidence", "finds")))["finds"]
        missed = F.exp(F.sum(F.log(F.greatest(1 - F.col("confidence"), F.lit(1e-9)))))
        scores = (edges.join(rated.select("pattern", "confidence", F.when(good, F.col("finds")).alias("finds")), "pattern")
                  .groupBy("instance").agg(F.when(F.count("kind") > 0, 1.0).otherwise(1 - missed).alias("score"),
                                           F.coalesce(F.max("kind"), best).alias("seed")))
    return {row["pattern"]: row["finds"] for row in trusted.select("pattern", "finds").collect()}


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in sorted(
        spans, key=lambda span: (KINDS.index(span[0]), span[1])))


def find_personal_data(spark: SparkSession, docs: DataFrame, learned: Mapping[str, str]) -> DataFrame:
    """Per row: doc_id, the number of base spans of each kind, their digest, and all spans.

    A null or empty text has no spans. Rows that share an id are searched one by
    one, an empty table gives an empty result, and other columns are ignored.
    """
    ship_package(spark)
    patterns = spark.sparkContext.broadcast(dict(learned))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            rows = []
            for text in frame["text"]:
                base, added = find_spans(text, patterns.value)
                rows.append((*(sum(span[0] == kind for span in base) for kind in KINDS),
                             hashlib.sha256(_listed(base).encode()).hexdigest(), _listed(base + added), len(added)))
            names = [*(f"n_{kind}" for kind in KINDS), "base_sha256", "spans", "n_learned"]
            yield pd.concat([frame[["doc_id"]], pd.DataFrame(rows, columns=names, index=frame.index)], axis=1)

    return texts_of(docs).mapInPandas(find, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, "
                                            "base_sha256 string, spans string, n_learned long")


def redact_personal_data(spark: SparkSession, docs: DataFrame, learned: Mapping[str, str]) -> DataFrame:
    """The rows with each identifier in ``text`` replaced by its kind in angle brackets; null texts stay null."""
    ship_package(spark)
    patterns = spark.sparkContext.broadcast(dict(learned))

    def redact(text: str | None) -> str | None:
        if text is None:
            return None
        base, added = find_spans(text, patterns.value)
        done, parts = 0, []
        for start, end, kind in sorted((start, end, kind) for kind, start, end in base + added):
            if start >= done:
                parts += [text[done:start], f"<{kind}>"]
            done = max(done, end)
        return "".join(parts) + text[done:]

    @F.pandas_udf("string")
    def redacted(texts: pd.Series) -> pd.Series:
        return texts.map(redact, na_action=None)

    return docs.withColumn("text", redacted("text"))
