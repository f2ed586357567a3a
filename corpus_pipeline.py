"""Turns a table of documents into a training mixture.

Each stage takes all documents that the one before it kept. Its result is
written as Parquet and read back, so a stage never runs twice and a lost
executor costs the running stage only. Run it with::

    corpus_pipeline.run(spark, "/data/corpus").write.parquet("/data/mixture")

The folder holds ``documents.parquet`` (doc_id, text, lang, source, n_chars) and
``benchmark.parquet`` (item_id, text).

Decisions are made by doc_id: rows that share one stay or go together, and rows
without one are never removed. An empty table passes through all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.common import read_table, saved
from reelhouse.llm.decontaminate import find_benchmark_items
from reelhouse.llm.jobs import PIECE_MODEL, tokenizer_file
from reelhouse.llm.mixing import mix_sources, tempered_weights
from reelhouse.llm.near_duplicates import near_duplicate_groups
from reelhouse.llm.personal_data import learn_patterns, redact_personal_data
from reelhouse.llm.quality import judge_quality


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Removes documents that are too short, too repetitive or unlike ordinary text of their language."""
    judged = judge_quality(spark, docs, tokenizer_file(PIECE_MODEL))
    return docs.join(judged.where("not kept").select("doc_id"), "doc_id", "left_anti")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of every group of near duplicates keeps the document with the smallest id."""
    groups = near_duplicate_groups(spark, docs, size=5, percent=80)
    return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti")


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Removes documents that hold a benchmark item."""
    leaks = find_benchmark_items(spark, docs, read_table(spark, folder, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti")


def redact_identifiers(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces e-mail addresses, IP addresses, card and phone numbers by their kind; all documents stay."""
    redacted = redact_personal_data(spark, docs, learn_patterns(spark, docs))
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Puts all documents into reading order, each source in proportion to the square root of its size."""
    return mix_sources(spark, docs, tempered_weights(docs))


STAGES = [
    ("quality", keep_good_text),
    ("near_duplicates", keep_one_of_similar),
    ("decontamination", remove_benchmark_leaks),
    ("personal_data", redact_identifiers),
    ("mixture", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents of a folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(spark, stage(spark, docs, folder), name)
    return docs
