"""Checks on the raw feeds: profiling, version conflicts, late arrivals, orphans.

These reports run before or beside the upsert and never fail a load; they
tell the data team what the feeds delivered and what the warehouse will do
with it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.functions.digests import row_digest
from reelhouse.operators.ordered import max_before
from reelhouse.plans.current import CURRENT_CREDIT_VERSIONS_SQL, CURRENT_MOVIE_VERSIONS_SQL
from reelhouse.plans.silver import Silver, recode_language


def _profile_one(df: DataFrame, table: str) -> DataFrame:
    text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in text_cols:
        v = F.col(c)
        stripped = F.trim(v)
        aggs += [
            F.count_if(v.isNull()).alias(f"{c}__null"),
            F.count_if(v == F.lit("")).alias(f"{c}__empty"),
            F.count_if((v != F.lit("")) & (stripped == F.lit(""))).alias(f"{c}__blank"),
            F.count_if((stripped != F.lit("")) & (stripped != v)).alias(f"{c}__padded"),
            F.count_if(v == F.lit("0")).alias(f"{c}__zero"),
        ]
    wide = df.agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 *[F.col(f"{c}__{k}").alias(f"{k}_count") for k in ["null", "empty", "blank", "padded", "zero"]])
        for c in text_cols
    ])
    return wide.select(F.lit(table).alias("table_name"), F.col("_rows").alias("row_count"), F.inline(entries)) \
        .select("table_name", "column_name", "row_count", "null_count", "empty_count", "blank_count",
                "padded_count", "zero_count")


def profile_raw_columns(movie_feed: DataFrame, credit_feed: DataFrame) -> DataFrame:
    """Null, empty, blank (only spaces), padded and '0' counts for every text column.

    One pass per table: all counts are conditional aggregates of a single
    global aggregation, which Spark computes partially on every task.
    """
    parts = [_profile_one(movie_feed, "movie_feed"), _profile_one(credit_feed, "credit_feed")]
    return reduce(DataFrame.unionByName, parts).select(
        "table_name", "column_name", *[F.col(c).cast("long") for c in
                                       ["row_count", "null_count", "empty_count", "blank_count",
                                        "padded_count", "zero_count"]])


def version_conflicts(movie_feed: DataFrame) -> DataFrame:
    """(id, updated_at) stamps carried by two or more different record contents.

    Rows are first reduced to distinct contents with a count (partial
    aggregation absorbs re-sent copies), then grouped by stamp. A digest
    stands for the content, so no text is shuffled.
    """
    content = [c for c in movie_feed.columns if c not in ("delivered_at", "source_file")]
    digests = movie_feed.select("id", "updated_at", row_digest(movie_feed, content).alias("content"))
    per_content = digests.groupBy("id", "updated_at", "content").agg(F.count(F.lit(1)).alias("n"))
    return (per_content.groupBy("id", "updated_at")
            .agg(F.count(F.lit(1)).alias("variant_count"), F.sum("n").cast("long").alias("row_count"))
            .where(F.col("variant_count") >= 2))


def late_versions(movie_feed: DataFrame) -> DataFrame:
    """Records delivered after a newer version of the same movie had already arrived.

    ``superseded_at`` is the greatest ``updated_at`` among rows of the movie
    delivered strictly earlier; the row is late when that is newer than its
    own ``updated_at``. Computed with :func:`~reelhouse.operators.ordered.max_before`,
    which splits a hot movie by delivery hour.
    """
    rows = movie_feed.select("id", "updated_at", "delivered_at", "source_file").distinct()
    rows = rows.withColumn("_delivered_us", F.unix_micros("delivered_at"))
    flagged = max_before(rows, ["id"], "_delivered_us", "updated_at", "superseded_at")
    return (flagged.where(F.col("superseded_at") > F.col("updated_at"))
            .select("id", "updated_at", "delivered_at", "source_file", "superseded_at"))


def orphan_credits(current_credits: DataFrame, movie_feed: DataFrame) -> DataFrame:
    """Current credit records of movies that never appear in the movie feed."""
    ids = movie_feed.select(F.col("id").alias("_id"))
    return (current_credits.join(ids, current_credits["movie_id"] == ids["_id"], "left_anti")
            .select("movie_id", "title", "updated_at"))


def movies_without_credits(current_movies: DataFrame, credit_feed: DataFrame) -> DataFrame:
    """Current movies for which no credits record was ever delivered."""
    ids = credit_feed.select(F.col("movie_id").alias("_mid"))
    return (current_movies.join(ids, current_movies["id"] == ids["_mid"], "left_anti")
            .select("id", "title", "updated_at"))


def _file_stats(df: DataFrame, table: str, key: str) -> DataFrame:
    rows = df.select(key, "source_file", "updated_at", "delivered_at", row_digest(df, df.columns).alias("_row"))
    per_row = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.groupBy("source_file").agg(
        F.sum("_n").cast("long").alias("row_count"),
        F.count(F.lit(1)).cast("long").alias("distinct_rows"),
        F.count_distinct(key).cast("long").alias("record_count"),
        F.min("updated_at").alias("first_update"),
        F.max("updated_at").alias("last_update"),
        F.min("delivered_at").alias("first_delivery"),
        F.max("delivered_at").alias("last_delivery"),
    ).select(F.lit(table).alias("table_name"), "*")


def delivery_file_stats(movie_feed: DataFrame, credit_feed: DataFrame) -> DataFrame:
    """Per delivery file: rows, distinct rows, records and update/delivery time range."""
    return _file_stats(movie_feed, "movie_feed", "id").unionByName(_file_stats(credit_feed, "credit_feed", "movie_id"))


def unknown_language_codes(silver: Silver) -> DataFrame:
    """Language codes of current movies missing from the language list, with movie counts."""
    known = silver.language_ids
    original = silver.current_movies.select(
        F.lit("original_language").alias("field"), F.col("id").alias("movie"),
        recode_language(F.col("original_language")).alias("code"))
    spoken = silver.spoken_elements.select(
        F.lit("spoken_languages").alias("field"), F.col("movie_id_old").alias("movie"), "code")
    codes = original.unionByName(spoken).where(F.col("code").isNotNull())
    unknown = codes.join(known, codes["code"] == known["language_id"], "left_anti")
    return unknown.groupBy("field", "code").agg(F.count_distinct("movie").cast("long").alias("movie_count"))


def unmatched_merge_ids(silver: Silver) -> DataFrame:
    """Merge-map pairs whose old or new company id occurs in no current movie."""
    pairs = (silver.feeds.company_merges.select("old_id", "new_id").distinct()
             .where(F.col("old_id") != F.col("new_id")))
    seen = silver._id_name_elements("production_companies").select(F.col("src").alias("_seen")).distinct()
    old_seen = seen.withColumnRenamed("_seen", "_old_seen")
    new_seen = seen.withColumnRenamed("_seen", "_new_seen")
    flagged = (pairs.join(old_seen, pairs["old_id"] == old_seen["_old_seen"], "left")
               .join(new_seen, F.col("new_id") == new_seen["_new_seen"], "left")
               .select("old_id", "new_id", F.col("_old_seen").isNotNull().alias("old_seen"),
                       F.col("_new_seen").isNotNull().alias("new_seen")))
    return flagged.where(~F.col("old_seen") | ~F.col("new_seen"))


def arrival_day_counts(movie_feed: DataFrame, credit_feed: DataFrame) -> DataFrame:
    """Rows and distinct records per feed and UTC arrival day, over whole tables."""
    def day(ts):
        return F.date_from_unix_date(F.call_function("div", F.unix_micros(ts), F.lit(86_400_000_000)).cast("int"))

    rows = movie_feed.select(F.lit("movie_feed").alias("table_name"), F.col("id").alias("record_id"),
                             day(F.col("delivered_at")).alias("arrival_day")).unionByName(
        credit_feed.select(F.lit("credit_feed").alias("table_name"), F.col("movie_id").alias("record_id"),
                           day(F.col("delivered_at")).alias("arrival_day")))
    return rows.groupBy("table_name", "arrival_day").agg(
        F.count(F.lit(1)).cast("long").alias("row_count"),
        F.count_distinct("record_id").cast("long").alias("record_count"))


# Reference SQL (DuckDB dialect) stating the same reports over the raw tables.
_MOVIE_TEXT = ["title", "original_title", "release_date", "status", "original_language", "budget", "revenue",
               "runtime", "popularity", "vote_average", "vote_count", "overview", "tagline", "homepage", "genres",
               "keywords", "production_companies", "production_countries", "spoken_languages", "source_file"]
_CREDIT_TEXT = ["title", "cast", "crew", "source_file"]

PROFILE_RAW_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS row_count, "
    f'count(*) FILTER (WHERE "{c}" IS NULL) AS null_count, '
    f"count(*) FILTER (WHERE \"{c}\" = '') AS empty_count, "
    f"count(*) FILTER (WHERE \"{c}\" <> '' AND trim(\"{c}\", ' ') = '') AS blank_count, "
    f"count(*) FILTER (WHERE trim(\"{c}\", ' ') <> '' AND trim(\"{c}\", ' ') <> \"{c}\") AS padded_count, "
    f"count(*) FILTER (WHERE \"{c}\" = '0') AS zero_count FROM {t}"
    for t, cols in [("movie_feed", _MOVIE_TEXT), ("credit_feed", _CREDIT_TEXT)] for c in cols)

VERSION_CONFLICTS_SQL = (
    "SELECT id, updated_at, count(*) AS variant_count, sum(n) AS row_count FROM ("
    "SELECT id, updated_at, count(*) AS n FROM movie_feed GROUP BY ALL_CONTENT) "
    "GROUP BY id, updated_at HAVING count(*) >= 2"
).replace("GROUP BY ALL_CONTENT", "GROUP BY " + ", ".join(
    ["id", "updated_at"] + [c for c in _MOVIE_TEXT if c != "source_file"]))

LATE_VERSIONS_SQL = (
    "SELECT * FROM (SELECT r.id, r.updated_at, r.delivered_at, r.source_file, "
    "(SELECT max(o.updated_at) FROM movie_feed o WHERE o.id = r.id AND o.delivered_at < r.delivered_at) "
    "AS superseded_at FROM (SELECT DISTINCT id, updated_at, delivered_at, source_file FROM movie_feed) r) "
    "WHERE superseded_at > updated_at")

ORPHAN_CREDITS_SQL = (
    "SELECT movie_id, title, updated_at FROM (" + CURRENT_CREDIT_VERSIONS_SQL + ") c "
    "WHERE NOT EXISTS (SELECT 1 FROM movie_feed m WHERE m.id = c.movie_id)")

MOVIES_WITHOUT_CREDITS_SQL = (
    "SELECT id, title, updated_at FROM (" + CURRENT_MOVIE_VERSIONS_SQL + ") m "
    "WHERE NOT EXISTS (SELECT 1 FROM credit_feed c WHERE c.movie_id = m.id)")

DELIVERY_FILE_STATS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, source_file, sum(n) AS row_count, count(*) AS distinct_rows, "
    f"count(DISTINCT {key}) AS record_count, min(updated_at) AS first_update, max(updated_at) AS last_update, "
    f"min(delivered_at) AS first_delivery, max(delivered_at) AS last_delivery "
    f"FROM (SELECT *, count(*) AS n FROM {t} GROUP BY ALL) GROUP BY source_file"
    for t, key in [("movie_feed", "id"), ("credit_feed", "movie_id")])

ARRIVAL_DAY_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(DATE '1970-01-01' + CAST(epoch_us(delivered_at) // 86400000000 AS INTEGER) "
    f"AS DATE) AS arrival_day, count(*) AS row_count, count(DISTINCT {key}) AS record_count FROM {t} GROUP BY 2"
    for t, key in [("movie_feed", "id"), ("credit_feed", "movie_id")])
