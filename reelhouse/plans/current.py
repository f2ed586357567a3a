"""Current versions: the upsert of every delivered record into one row per key.

The current record of a movie (or of a movie's credits) is the one with the
greatest ``updated_at``; ties go to the later ``delivered_at``, then to the
greater ``source_file``, then to the greater remaining values. The rule is a
pure function of the set of delivered rows, so arrival order, repeats and
reruns cannot change the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.ordered import max_before
from reelhouse.operators.versions import latest_per_key
from reelhouse.plans.bronze import bronze_credits, type_movies

VERSION_ORDER = ["updated_at", "delivered_at", "source_file"]


def current_movies(typed_movies: DataFrame) -> DataFrame:
    """Current version of each movie id from typed (bronze) movie rows."""
    return latest_per_key(typed_movies, ["id"], VERSION_ORDER)


def current_credits(credits: DataFrame) -> DataFrame:
    """Current credits record of each movie id; credits of unknown movies are kept."""
    return latest_per_key(credits, ["movie_id"], VERSION_ORDER)


def movie_version_history(movie_feed: DataFrame) -> DataFrame:
    """Every version of each movie with the period in which it was valid.

    ``valid_to`` is the next greater ``updated_at`` of the movie, null for the
    current version. Rows with the same stamp count once; the one that
    :func:`current_movies` prefers stands for them.
    """
    typed = type_movies(movie_feed)
    versions = latest_per_key(typed, ["id", "updated_at"], VERSION_ORDER)
    # The next greater stamp is the greatest one before when time runs backwards.
    stamps = typed.select("id", "updated_at").distinct().withColumn("back", -F.unix_micros("updated_at"))
    periods = max_before(stamps, ["id"], "back", "back", "next").select(
        "id", "updated_at", F.timestamp_micros(-F.col("next")).alias("valid_to"))
    others = [c for c in typed.columns if c not in ("id", "updated_at")]
    return (versions.join(periods, ["id", "updated_at"], "left")
            .select("id", F.col("updated_at").alias("valid_from"), "valid_to", *others))


def current_movie_versions(movie_feed: DataFrame) -> DataFrame:
    return current_movies(type_movies(movie_feed))


def current_credit_versions(credit_feed: DataFrame) -> DataFrame:
    return current_credits(bronze_credits(credit_feed))


# Reference SQL (DuckDB dialect): the greatest row per key, NULL lowest, over the typed feeds.
_MOVIE_TIE_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in [
    "updated_at", "delivered_at", "source_file", "title", "original_title", "release_date", "status",
    "original_language", "budget", "revenue", "runtime", "popularity", "vote_average", "vote_count",
    "overview", "tagline", "homepage", "genres", "keywords", "production_companies", "production_countries",
    "spoken_languages"])


def _current_movies_sql() -> str:
    from reelhouse.plans.bronze import TYPED_MOVIE_COLUMNS_SQL
    return (f"SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY "
            f"{_MOVIE_TIE_ORDER}) AS _rn FROM (SELECT {TYPED_MOVIE_COLUMNS_SQL} FROM movie_feed)) WHERE _rn = 1")


CURRENT_MOVIE_VERSIONS_SQL = _current_movies_sql()

CURRENT_CREDIT_VERSIONS_SQL = (
    'SELECT * EXCLUDE (_rn) FROM (SELECT movie_id, title, "cast", crew, updated_at, delivered_at, source_file, '
    'row_number() OVER (PARTITION BY movie_id ORDER BY updated_at DESC NULLS LAST, delivered_at DESC NULLS LAST, '
    'source_file DESC NULLS LAST, title DESC NULLS LAST, "cast" DESC NULLS LAST, crew DESC NULLS LAST) AS _rn '
    'FROM credit_feed) WHERE _rn = 1')
