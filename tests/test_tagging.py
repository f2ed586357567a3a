"""Missing keywords, complete titles and release changes on small rows made up for the test."""

from datetime import datetime
from reelhouse.plans.tagging import missing_keywords


def test_missing_keywords(spark):
    movies = spark.createDataFrame([
        (1, "The Café", None, "A cafe, by the sea-side: SEA side! seaside. new new new york"),
        (2, "Sea", "", "Owned by the sea"), (3, None, None, None), (4, "x" * 50_000, "éa", "sea sidewalk")],
        "movie_id long, title string, tagline string, overview string")
    keywords = spark.createDataFrame([(10, "cafe"), (9, "CAFÉ!"), (11, "sea side"), (12, "Sea"), (13, "--"), (14, None), (15, "new new"), (16, "by the sea")],
                                     "keyword_id long, keyword_name string")
    own = spark.createDataFrame([(2, 12), (1, 16), (4, 13)], "movie_id long, keyword_id long")
    found = sorted(tuple(r) for r in missing_keywords(movies, keywords, own).collect())
    assert found == [(1, 9, 2), (1, 11, 2), (1, 12, 2), (1, 15, 2), (2, 16, 1), (4, 12, 1)]


def test_words_that_name_no_keyword_stay_in_their_task(spark):
    """Runs of words are looked up in a small table of spellings; no join deals out the words of all movies."""
    movies = spark.createDataFrame([(1, "the sea", None, "the old sea")], "movie_id long, title string, tagline string, overview string")
    keywords = spark.createDataFrame([(7, "Sea")], "keyword_id long, keyword_name string")
    found = missing_keywords(movies, keywords, spark.createDataFrame([], "movie_id long, keyword_id long"))
    assert [tuple(r) for r in found.collect()] == [(1, 7, 2)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "rightHint=(strategy=broadcast)" in plan
