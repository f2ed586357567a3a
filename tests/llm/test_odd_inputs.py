"""Every text operator and pipeline stage on empty tables and repeated rows; word rules and mixtures against plain Python."""

import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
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

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
DOCS = "doc_id long, text string, lang string, source string, n_chars long"
OPERATORS = {
    "tokens": lambda s, d: count_tokens(s, d, MODEL),
    "quality": lambda s, d: judge_quality(s, d, MODEL),
    "near duplicates": lambda s, d: near_duplicate_groups(s, d, size=4, percent=85),
    "passages": remove_repeated_passages,
    "bytes": remove_repeated_bytes,
    "benchmark": lambda s, d: find_benchmark_items(s, d, d.select(F.col("doc_id").alias("item_id"), "text")),
    "personal data": lambda s, d: find_personal_data(s, d, learn_patterns(s, d)),
    "toxicity": lambda s, d: learn_and_score(s, d, d.select("doc_id", F.lit(1).alias("toxic"))),
    "mixture": lambda s, d: mix_sources(s, d, tempered_weights(d)),
    "urls": lambda s, d: judge_urls(s, d.select(F.col("doc_id").alias("page_id"), F.col("text").alias("url")), [UrlRule("net", "/", "block")]),
}


def stored(spark, folder, rows):
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_empty_tables(spark, tmp_path):
    docs = stored(spark, tmp_path, [])
    for name, operator in OPERATORS.items():
        assert operator(spark, docs).count() == 0, name
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, str(tmp_path)).count() == 0, name


def test_repeated_rows(spark, tmp_path):
    """Rows that share id and text each get their result, but for the benchmark, which names a document once."""
    words = [f"w{i}" for i in range(300)]
    rows = [(i, " ".join(random.Random(i).choices(words, k=60)), "en", "a", 1) for i in range(4)] + [(9, None, None, None, None)]
    docs = stored(spark, tmp_path, rows * 2)
    for name, operator in OPERATORS.items():
        found = Counter(r[0] for r in operator(spark, docs).collect())
        assert found == ({i: 1 for i in range(4)} if name == "benchmark" else {i: 2 for i in (0, 1, 2, 3, 9)}), name
    for name, stage in corpus_pipeline.STAGES:
        found = Counter(r["doc_id"] for r in stage(spark, docs, str(tmp_path)).collect())
        assert set(found.values()) <= {2}, name


def plain_word_rules(text):
    word = re.compile(r"[^\x20\x09-\x0D]+")
    words = word.findall(text or "")
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    covered = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 8)}
    lines = [line for line in (text or "").split("\n") if word.search(line)]
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered), failed)


def test_word_rules_equal_plain_counts(spark):
    draw = random.Random(1)
    texts = {i: "".join(draw.choice("ab#é") + draw.choice([" ", " ", "\n", "\t ", ""]) for _ in range(draw.randrange(90))) for i in range(150)}
    texts |= {200: None, 201: "", 202: "word " * 5000, 203: " \n ", 204: " ".join("ab")}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumn("lang", F.lit(None).cast("string"))
    rows = judge_quality(spark, docs, MODEL).collect()
    assert {r["doc_id"]: tuple(r)[1:7] for r in rows} == {i: plain_word_rules(t) for i, t in texts.items()}
    assert not any(r["kept"] for r in rows if r["base_failed"])


@pytest.mark.parametrize("weights", [{"a": 1, "b": 3, "c": 6}, {"a": 2, "b": 2}])
def test_mixture_keeps_to_its_weights(spark, weights):
    """Every slot holds one source, and sources stay within a block of their share while none has run out."""
    draw = random.Random(3)
    rows = [(i, "x" * draw.randrange(50, 150), "en", draw.choice(list(weights)), 1) for i in range(3000)]
    found = mix_sources(spark, spark.createDataFrame(rows, DOCS), {**weights, "other": 1}, block_chars=1000).collect()
    assert sorted(r["doc_id"] for r in found) == list(range(3000))
    slots = {}
    for r in found:
        assert slots.setdefault(r["mix_slot"], r["source"]) == r["source"]
    length, full = sum(weights.values()) + 1, {r["mix_slot"] for r in found if r["mix_complete"]}
    used = Counter()
    for slot in range(max(full, default=-1) + 1):
        used[slots.get(slot)] += 1
        assert all(abs(used[s] - (slot + 1) * w / length) <= 1 for s, w in weights.items())
