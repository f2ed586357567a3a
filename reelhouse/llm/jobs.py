"""One function of (session, folder) per text job, with production parameters.

The folder holds the tables as Parquet, ``<folder>/<table>.parquet``. Every job
reads its whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from reelhouse.llm.common import read_table
from reelhouse.llm.decontaminate import find_benchmark_items
from reelhouse.llm.line_dedup import remove_repeated_passages
from reelhouse.llm.mixing import mix_sources, tempered_weights
from reelhouse.llm.near_duplicates import near_duplicate_groups
from reelhouse.llm.personal_data import find_personal_data, learn_patterns
from reelhouse.llm.quality import judge_quality
from reelhouse.llm.substring_dedup import remove_repeated_bytes
from reelhouse.llm.token_counts import count_tokens
from reelhouse.llm.toxicity import learn_and_score
from reelhouse.llm.url_filter import UrlRule, judge_urls
from reelhouse.llm.vector_codes import code_report, compress_vectors

URL_RULES = (
    UrlRule("net", "/", "block"),
    UrlRule("example.net", "/en/", "allow"),
    UrlRule("example.com", "/de/", "block"),
    UrlRule("org", "/fr/", "allow"),
)

PIECE_MODEL = "piece_bpe_32k.model"


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def judge_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict of the URL rules on every page."""
    return judge_urls(spark, read_table(spark, folder, "pages"), URL_RULES)


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The token count of every document, and whether it exceeds a context of 4,096 tokens."""
    return count_tokens(spark, read_table(spark, folder, "documents"), tokenizer_file(PIECE_MODEL))


def judge_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality figures of every document and whether it is kept."""
    return judge_quality(spark, read_table(spark, folder, "documents"), tokenizer_file(PIECE_MODEL))


def score_document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from the labels of four in five labelled documents."""
    return learn_and_score(spark, read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def find_document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """The identifiers in every document, by the fixed rules and by patterns learned from all documents."""
    docs = read_table(spark, folder, "documents")
    return find_personal_data(spark, docs, learn_patterns(spark, docs))


def mix_document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """All documents interleaved so that sources appear in proportion to the square root of their size."""
    docs = read_table(spark, folder, "documents")
    return mix_sources(spark, docs, tempered_weights(docs))


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how similar the passage is."""
    return find_benchmark_items(spark, read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def remove_repeated_document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier document has, and where they were."""
    return remove_repeated_passages(spark, read_table(spark, folder, "documents"))


def group_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every document, at 85 % of common four-word shingles."""
    return near_duplicate_groups(spark, read_table(spark, folder, "documents"), size=4, percent=85)


def remove_repeated_document_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats 50 bytes or more of an earlier one, and a digest of the rest."""
    return remove_repeated_bytes(spark, read_table(spark, folder, "documents"))


def compress_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """A four-byte code for every embedding, how far it is from the vector, and the same summed per label."""
    codes, books = compress_vectors(spark, read_table(spark, folder, "embeddings"))
    return code_report(spark, codes, books)
