"""Toxicity scores from a weighted lexicon that is learned from labelled documents.

Texts are folded first: letters of other alphabets that look Latin, and digits
that stand for letters, become those letters. Terms are beginnings of words, or
whole words if those are short. Their weights are log ratios of how often they
occur in toxic and in clean labelled documents. Exceptions are longer beginnings
of the same words, and phrases of such a word and a neighbour, that clean
documents use; a term inside one of them doesn't count. One
Aho-Corasick automaton finds all of them in a single pass over a text, and the
sum of weights is set against the number of words before it becomes a
probability.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.common import saved, texts_of
from reelhouse.session import ship_package

# Cyrillic and Greek letters that look like Latin ones, and digits used as letters.
LOOKALIKES = dict(zip("авекмнорстухіјѕԁԛԝ" + "αβεικνορτυχ" + "013457@", "abekmhopctyxijsdqw" + "abeiknoptux" + "oieasta"))
TERM_LENGTHS = range(4, 9)
EXCEPTION_LENGTHS = range(5, 13)
BATCH = 500


class _Folder(dict):
    """Lower case, look-alikes as Latin letters, everything but letters as spaces."""

    def __missing__(self, code: int) -> str:
        low = chr(code).lower()
        low = LOOKALIKES.get(low, low)
        self[code] = folded = low if low.isalpha() else " "
        return folded


_FOLDER = _Folder()


def fold(text: str) -> str:
    return f" {text.translate(_FOLDER)} "


@dataclass(frozen=True)
class TrainingLimits:
    """Bounds of what is learned from; ``rows`` labelled documents are taken in the order of a hash of their id."""

    rows: int = 20_000
    least_documents: int = 5
    least_weight: float = 1.5


@dataclass(frozen=True)
class ToxicityModel:
    """Weights by folded term, exceptions, and the coefficients of the final probability.

    An exception's value says how far before its end the term inside it ends.
    """

    weights: dict[str, float]
    exceptions: dict[str, int] = field(default_factory=dict)
    coefficients: tuple[float, ...] = (0.0, 0.0, -10.0)

    def automaton(self) -> ahocorasick.Automaton | None:
        if not self.weights:
            return None
        automaton = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            automaton.add_word(term, (weight, 0))
        for phrase, back in self.exceptions.items():
            automaton.add_word(phrase, (0.0, back))
        automaton.make_automaton()
        return automaton


def _features(text: str, automaton: ahocorasick.Automaton | None) -> tuple[float, float, float]:
    """Weight per word, weight in the whole text, and the constant."""
    if automaton is None or not text:
        return 0.0, 0.0, 1.0
    folded = fold(text)
    found: dict[int, float] = {}
    harmless = []
    for end, (weight, back) in automaton.iter(folded):
        if weight:
            found[end] = weight
        else:
            harmless.append(end - back)
    for end in harmless:
        found.pop(end, None)
    total = sum(found.values())
    return math.log1p(100 * total / (len(folded.split()) + 10)), math.log1p(total), 1.0


def _term_counter(lengths: range):
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Per term: uses in toxic and in clean texts, and how many toxic texts have it."""
        for frame in batches:
            for at in range(0, len(frame), BATCH):
                uses = {0: Counter(), 1: Counter()}
                documents: Counter[str] = Counter()
                for text, toxic in frame.iloc[at:at + BATCH][["text", "toxic"]].itertuples(index=False):
                    own: Counter[str] = Counter()
                    for word, n in Counter(fold(text).split()).items():
                        if len(word) < lengths.start:
                            own[f" {word} "] += n
                        for length in lengths:
                            if len(word) >= length:
                                own[" " + word[:length]] += n
                    uses[toxic].update(own)
                    if toxic:
                        documents.update(own.keys())
                terms = list(uses[0].keys() | uses[1].keys())
                if terms:
                    yield pd.DataFrame({"term": terms, "toxic": [uses[1][t] for t in terms],
                                        "clean": [uses[0][t] for t in terms], "documents": [documents[t] for t in terms]})
    return count


def _inner_term(word: str, terms: dict[str, float]) -> str | None:
    """The term that a folded word begins with."""
    if f" {word} " in terms:
        return f" {word} "
    return next((f" {word[:n]}" for n in TERM_LENGTHS if len(word) >= n and f" {word[:n]}" in terms), None)


def _phrase_counter(terms: dict[str, float]):
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Per phrase of a word with a term and the word before or after it: uses in toxic and in clean texts."""
        for frame in batches:
            uses: dict[tuple[str, int], list[int]] = {}
            for text, toxic in frame[["text", "toxic"]].itertuples(index=False):
                words = fold(text).split(" ")
                for i, word in enumerate(words):
                    if word and (term := _inner_term(word, terms)):
                        after = len(word) + 1 - len(term)  # from the end of the term to the end of its word
                        if words[i - 1]:
                            uses.setdefault((f" {words[i - 1]} {word} ", after + 1), [0, 0])[toxic] += 1
                        if words[i + 1]:
                            uses.setdefault((f" {word} {words[i + 1]} ", after + 2 + len(words[i + 1])), [0, 0])[toxic] += 1
            if uses:
                yield pd.DataFrame([(phrase, back, n[1], n[0]) for (phrase, back), n in uses.items()],
                                   columns=["term", "back", "toxic", "clean"])
    return count


def learn_toxicity(spark: SparkSession, docs: DataFrame, labels: DataFrame, limits: TrainingLimits = TrainingLimits()) -> ToxicityModel:
    """A model from documents (doc_id, text) and labels (doc_id, toxic: 0 or 1), one per document.

    Without rows of both kinds nothing can be learned, and every score is near 0.
    """
    ship_package(spark)
    # The documents are chosen by id; only the texts of the chosen ones are moved.
    labelled = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = saved(spark, labelled.join(docs.select("doc_id"), "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "doc_id").limit(limits.rows), "labelled")
    sample = saved(spark, texts_of(docs).join(chosen, "doc_id").select("text", "toxic").repartition(spark.sparkContext.defaultParallelism), "labelled")
    terms, exceptions = _learn_terms(spark, sample, limits)
    features = _known_features(sample, ToxicityModel(terms, exceptions))
    if not terms or len(set(features[:, -1])) < 2:
        return ToxicityModel({})
    return ToxicityModel(terms, exceptions, _fit(features[:, :-1], features[:, -1]))


def _learn_terms(spark: SparkSession, sample: DataFrame, limits: TrainingLimits) -> tuple[dict[str, float], dict[str, int]]:
    """Terms with their weights, and exceptions. Both come from the bounded sample, which bounds their number."""
    counts = saved(spark, sample.mapInPandas(_term_counter(range(TERM_LENGTHS.start, EXCEPTION_LENGTHS.stop)),
                                             "term string, toxic long, clean long, documents long")
                   .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"),
                                        F.sum("documents").alias("documents")), "term-counts")
    size, whole = F.length("term") - 1, F.col("term").endswith(" ")
    totals = counts.where((size == TERM_LENGTHS.start) & ~whole).agg(F.sum("toxic"), F.sum("clean")).first()
    weight = (F.log((F.col("toxic") + 0.5) / ((totals[0] or 0) + 1)) - F.log((F.col("clean") + 0.5) / ((totals[1] or 0) + 1)))
    rated = counts.withColumns({"weight": weight, "size": size})
    found = (rated.where((whole | F.col("size").between(TERM_LENGTHS.start, TERM_LENGTHS.stop - 1))
                         & (F.col("documents") >= limits.least_documents) & (F.col("weight") >= limits.least_weight))
             .orderBy(F.desc(F.col("weight") * F.col("documents")), F.desc("size"), "term").collect())
    terms: dict[str, float] = {}
    longer: set[str] = set()  # all beginnings of terms
    for row in found:  # of terms inside one another, the one that tells most stays
        term = row["term"]
        if term not in longer and not any(term[:n] in terms for n in range(2, len(term))):
            terms[term] = row["weight"]
            longer.update(term[:n] for n in range(2, len(term)))
    clean = (F.col("clean") >= limits.least_documents) & (F.col("weight") < 0)
    begins = F.lit(False)
    for n in TERM_LENGTHS:
        begins |= F.substring("term", 1, n + 1).isin(list(terms)) & (size > n)
    exceptions = {r["term"]: len(r["term"]) - next(n for n in range(2, len(r["term"])) if r["term"][:n] in terms)
                  for r in rated.where(clean & begins & ~whole).select("term").collect()}
    phrases = (sample.mapInPandas(_phrase_counter(terms), "term string, back long, toxic long, clean long")
               .groupBy("term", "back").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).withColumn("weight", weight).where(clean))
    return terms, exceptions | {r["term"]: r["back"] for r in phrases.select("term", "back").collect()}


def _known_features(sample: DataFrame, model: ToxicityModel) -> np.ndarray:
    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = model.automaton()
        for frame in batches:
            yield pd.DataFrame([(*_features(text, automaton), float(toxic))
                                for text, toxic in frame[["text", "toxic"]].itertuples(index=False)],
                               columns=["a", "b", "c", "toxic"])
    rows = sample.mapInPandas(measure, "a double, b double, c double, toxic double").collect()
    return np.array([tuple(r) for r in rows], dtype=float).reshape(-1, 4)


def _fit(x: np.ndarray, y: np.ndarray, penalty: float = 1e-2, steps: int = 50) -> tuple[float, ...]:
    """Logistic regression by Newton's method."""
    beta = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(beta)),
                               x.T @ (y - p) - penalty * beta)
        beta += step
        if np.abs(step).max() < 1e-8:
            break
    return tuple(float(b) for b in beta)


def _scorer(model: Broadcast):
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = model.value.automaton()
        coefficients = np.array(model.value.coefficients)
        for frame in batches:
            x = np.array([_features(text, automaton) for text in frame["text"]]).reshape(-1, 3)
            yield pd.DataFrame({"doc_id": frame["doc_id"], "score": 1 / (1 + np.exp(-np.clip(x @ coefficients, -30, 30)))})
    return score


def score_toxicity(spark: SparkSession, docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Per row: doc_id and ``score`` from 0 to 1, near 1 for toxic texts.

    Null and empty texts get the score of a text without any term. Rows that
    share an id are scored one by one, an empty table gives an empty result,
    and no other column is read.
    """
    ship_package(spark)
    return texts_of(docs).mapInPandas(_scorer(spark.sparkContext.broadcast(model)), "doc_id long, score double")


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """Whether a document is kept from training: one in ``folds``, by the CRC-32 of its id as text."""
    return F.crc32(doc_id.cast("string")) % folds == 0


def learn_and_score(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores of all documents from a model that saw no label of a held-out one."""
    known = (labels.select(F.col("doc_id").cast("long").alias("doc_id"), "toxic")
             .where(~held_out(F.col("doc_id"))).dropDuplicates(["doc_id"]))
    model = learn_toxicity(spark, docs, known)
    scored = score_toxicity(spark, docs, model)
    return scored.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
