"""Keywords that a movie's texts mention but its keyword list lacks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.dictionary import blind

WORD = r"[\p{L}\p{M}\p{Nd}]+"


def words_of(text: Column) -> Column:
    """The longest runs of letters, combining marks and digits."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def runs_of(words: str, n: int) -> Column:
    """Every ``n`` words that stand next to each other, with a space between them."""
    starts = F.when(F.size(words) >= n, F.sequence(F.lit(1), F.greatest(F.size(words) - (n - 1), F.lit(1))))
    return F.coalesce(F.transform(starts, lambda i: F.array_join(F.slice(words, i, n), " ")), F.array().cast("array<string>"))


def missing_keywords(movies: DataFrame, keywords: DataFrame, movie_keywords: DataFrame) -> DataFrame:
    """(movie_id, keyword_id, mention_count) for keywords mentioned in title, tagline or overview that the movie doesn't have.

    Words are compared without case and accents. Keywords with the same words
    are one, named by the smallest id. Every run of as many words as some keyword
    has is looked up among the keywords by equality, once for all texts. Only the
    spellings that name a keyword are then sought in the texts, so the common words
    of all movies never meet in one task.
    """
    named = keywords.select("keyword_id", words_of(F.col("keyword_name")).alias("words")).where(F.size("words") > 0)
    named = named.select("keyword_id", F.size("words").alias("n"), F.array_join("words", " ").alias("name"))
    known = named.groupBy(blind(F.col("name")).alias("key")).agg(F.min("keyword_id").alias("named_by"), F.max("n").alias("n"))
    # As many numbers as there are different lengths of keywords.
    lengths = sorted(r["n"] for r in named.select("n").distinct().collect())

    texts = movies.select("movie_id", F.explode(F.array("title", "tagline", "overview")).alias("text"))
    texts = texts.select("movie_id", F.explode(F.array(words_of(F.col("text")))).alias("words"))
    runs = F.concat(F.array().cast("array<string>"), *[runs_of("words", n) for n in lengths])
    found = texts.select("movie_id", F.explode(runs).alias("run"))
    spellings = found.select("run").distinct().join(known.select("key", "named_by"), blind(F.col("run")) == F.col("key")).select("run", "named_by")
    # As many rows as keywords have spellings in the texts: small enough for every task.
    mentions = found.join(F.broadcast(spellings), "run").groupBy("movie_id", "named_by").agg(F.count("*").alias("mention_count"))
    names = named.select("keyword_id", blind(F.col("name")).alias("own"))
    owned = (movie_keywords.join(names, "keyword_id").join(known.select("key", "named_by"), F.col("own") == F.col("key"))
             .select("movie_id", "named_by").distinct())
    return mentions.join(owned, ["movie_id", "named_by"], "left_anti").select("movie_id", F.col("named_by").alias("keyword_id"), "mention_count")
