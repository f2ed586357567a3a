"""Bronze layer: typed raw feeds, typing rejects and JSON quarantine.

Every delivered row is kept. Values that do not fit their type become NULL in
bronze and are listed by :func:`typing_rejects`; list fields that are not
JSON arrays of objects stay as text in bronze and are listed by
:func:`quarantine_bad_json`.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.json_lists import ELEMENT_FIELDS, is_bad_list, parse_list
from reelhouse.functions.typing import decimal_number, is_rejected, iso_date, whole_number
from reelhouse.sources.feeds import CREDIT_LIST_COLUMNS, MOVIE_LIST_COLUMNS

# Typed numeric and date fields of a movie record and how each is typed.
MOVIE_TYPED_FIELDS = {
    "release_date": lambda c: iso_date(c),
    "budget": lambda c: whole_number(c, "long"),
    "revenue": lambda c: whole_number(c, "long"),
    "runtime": lambda c: whole_number(c, "int"),
    "popularity": lambda c: decimal_number(c),
    "vote_average": lambda c: decimal_number(c),
    "vote_count": lambda c: whole_number(c, "int"),
}

# Fields reported by typing_rejects, in report order.
REJECT_FIELDS = ["budget", "revenue", "runtime", "vote_count", "popularity", "vote_average", "release_date"]


def type_movies(movie_feed: DataFrame) -> DataFrame:
    """The bronze movie table: one typed row per delivered row, columns in feed order."""
    return movie_feed.select(*[
        MOVIE_TYPED_FIELDS[c](F.col(c)).alias(c) if c in MOVIE_TYPED_FIELDS else F.col(c)
        for c in movie_feed.columns
    ])


def bronze_credits(credit_feed: DataFrame) -> DataFrame:
    """The bronze credits table: every delivered row, unchanged (JSON kept as text)."""
    return credit_feed.select("movie_id", "title", "cast", "crew", "updated_at", "delivered_at", "source_file")


def typing_rejects(movie_feed: DataFrame) -> DataFrame:
    """Present, non-empty raw values that typed to NULL, one row per (record, field)."""
    entries = F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).alias("raw_value"),
                 is_rejected(F.col(f), MOVIE_TYPED_FIELDS[f](F.col(f))).alias("rejected"))
        for f in REJECT_FIELDS
    ])
    exploded = movie_feed.select("id", "updated_at", "source_file", F.inline(entries))
    return (exploded.where("rejected")
            .select("id", "updated_at", "source_file", "field", "raw_value")
            .distinct())


def _bad_fields(df: DataFrame, table: str, key: str, fields: list[str]) -> DataFrame:
    # Entries are made for bad fields only, so the text of good ones is not copied.
    entries = F.array_compact(F.array(*[
        F.when(is_bad_list(F.col(f), parse_list(F.col(f), ELEMENT_FIELDS[f])),
               F.struct(F.lit(f).alias("field"), F.col(f).alias("raw_value")))
        for f in fields
    ]))
    return df.select(F.lit(table).alias("table_name"), F.col(key).alias("record_id"), "updated_at", "source_file", F.inline(entries))


def quarantine_bad_json(movie_feed: DataFrame, credit_feed: DataFrame) -> DataFrame:
    """List fields of both feeds that are present but not JSON arrays of objects."""
    parts = [
        _bad_fields(movie_feed, "movie_feed", "id", MOVIE_LIST_COLUMNS),
        _bad_fields(credit_feed, "credit_feed", "movie_id", CREDIT_LIST_COLUMNS),
    ]
    return reduce(DataFrame.unionByName, parts).distinct()


# Reference SQL (DuckDB dialect) stating the same results over the raw tables.
def _whole_sql(col: str, type_name: str) -> str:
    s = f"trim({col}, ' ')"
    return (f"CASE WHEN {col} IS NULL OR {s} = '' THEN CAST(0 AS {type_name}) "
            f"WHEN regexp_full_match({s}, '-?[0-9]+(\\.0*)?') "
            f"THEN TRY_CAST(regexp_extract({s}, '^(-?[0-9]+)', 1) AS {type_name}) END")


def _decimal_sql(col: str) -> str:
    s = f"trim({col}, ' ')"
    return (f"CASE WHEN {col} IS NULL OR {s} = '' THEN CAST(0 AS DOUBLE) "
            f"WHEN regexp_full_match({s}, '-?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST({s} AS DOUBLE) END")


def _date_sql(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND substr({col}, 1, 4) <> '0000' "
            f"THEN TRY_CAST({col} AS DATE) END")


TYPED_MOVIE_COLUMNS_SQL = ", ".join([
    "id", "title", "original_title", f"{_date_sql('release_date')} AS release_date", "status", "original_language",
    f"{_whole_sql('budget', 'BIGINT')} AS budget", f"{_whole_sql('revenue', 'BIGINT')} AS revenue",
    f"{_whole_sql('runtime', 'INTEGER')} AS runtime", f"{_decimal_sql('popularity')} AS popularity",
    f"{_decimal_sql('vote_average')} AS vote_average", f"{_whole_sql('vote_count', 'INTEGER')} AS vote_count",
    "overview", "tagline", "homepage", "genres", "keywords", "production_companies", "production_countries",
    "spoken_languages", "updated_at", "delivered_at", "source_file",
])

LOAD_BRONZE_MOVIES_SQL = f"SELECT {TYPED_MOVIE_COLUMNS_SQL} FROM movie_feed"

LOAD_BRONZE_CREDITS_SQL = (
    'SELECT movie_id, title, "cast", crew, updated_at, delivered_at, source_file FROM credit_feed')

TYPING_REJECTS_SQL = "SELECT DISTINCT id, updated_at, source_file, field, raw_value FROM (" + " UNION ALL ".join(
    f"SELECT id, updated_at, source_file, '{f}' AS field, {f} AS raw_value, "
    f"({f} IS NOT NULL AND {f} <> '' AND ({expr}) IS NULL) AS rejected FROM movie_feed"
    for f, expr in [
        ("budget", _whole_sql("budget", "BIGINT")), ("revenue", _whole_sql("revenue", "BIGINT")),
        ("runtime", _whole_sql("runtime", "INTEGER")), ("vote_count", _whole_sql("vote_count", "INTEGER")),
        ("popularity", _decimal_sql("popularity")), ("vote_average", _decimal_sql("vote_average")),
        ("release_date", _date_sql("release_date")),
    ]) + ") WHERE rejected"
