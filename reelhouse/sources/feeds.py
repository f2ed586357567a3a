"""Feed tables, their declared schemas and readers.

The catalogue arrives as two feeds (movie records and credit records) plus
two hand-kept reference lists. All schemas are declared; nothing is inferred.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reelhouse.session import join_path

MOVIE_TEXT_COLUMNS = [
    "title", "original_title", "release_date", "status", "original_language",
    "budget", "revenue", "runtime", "popularity", "vote_average", "vote_count",
    "overview", "tagline", "homepage",
    "genres", "keywords", "production_companies", "production_countries", "spoken_languages",
]
MOVIE_LIST_COLUMNS = ["genres", "keywords", "production_companies",
                      "production_countries", "spoken_languages"]
CREDIT_LIST_COLUMNS = ["cast", "crew"]
DELIVERY_COLUMNS = ["updated_at", "delivered_at", "source_file"]

# Raw movie feed: id, 19 text fields as delivered, delivery metadata.
MOVIE_FEED_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in MOVIE_TEXT_COLUMNS]
    + [T.StructField("updated_at", T.TimestampType()),
       T.StructField("delivered_at", T.TimestampType()),
       T.StructField("source_file", T.StringType())]
)

CREDIT_FEED_SCHEMA = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("cast", T.StringType()),
    T.StructField("crew", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("delivered_at", T.TimestampType()),
    T.StructField("source_file", T.StringType()),
])

LANGUAGE_CODES_SCHEMA = T.StructType([
    T.StructField("language_id", T.StringType()),
    T.StructField("language_name", T.StringType()),
    T.StructField("language_name_en", T.StringType()),
])

COMPANY_MERGES_SCHEMA = T.StructType([
    T.StructField("old_id", T.LongType()),
    T.StructField("new_id", T.LongType()),
    T.StructField("note", T.StringType()),
])

# Older titles: whole CSV files, one per row.
CATALOGUE_FILES_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("delivered_at", T.TimestampType()),
    T.StructField("content", T.StringType()),
])

TABLE_SCHEMAS = {
    "catalogue_files": CATALOGUE_FILES_SCHEMA,
    "movie_feed": MOVIE_FEED_SCHEMA,
    "credit_feed": CREDIT_FEED_SCHEMA,
    "language_codes": LANGUAGE_CODES_SCHEMA,
    "company_merges": COMPANY_MERGES_SCHEMA,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one feed table stored as Parquet at ``<folder>/<name>.parquet``.

    The declared schema is applied, so only the declared columns are read
    and a stray extra column in a delivery never changes the plan.
    """
    schema = TABLE_SCHEMAS[name]
    df = spark.read.parquet(join_path(folder, f"{name}.parquet"))
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass(frozen=True)
class Feeds:
    """The four inputs of the warehouse."""

    movie_feed: DataFrame
    credit_feed: DataFrame
    language_codes: DataFrame
    company_merges: DataFrame


def read_feeds(spark: SparkSession, folder: str) -> Feeds:
    return Feeds(
        movie_feed=read_table(spark, folder, "movie_feed"),
        credit_feed=read_table(spark, folder, "credit_feed"),
        language_codes=read_table(spark, folder, "language_codes"),
        company_merges=read_table(spark, folder, "company_merges"),
    )


def read_feeds_csv(spark: SparkSession, folder: str) -> Feeds:
    """Read the four inputs as delivered CSV files.

    ``<folder>/movie_feed/`` and ``<folder>/credit_feed/`` hold delivery files
    (any folder depth); ``language_codes`` and ``company_merges`` are CSV
    folders or files with a header row. Every schema is declared.
    """
    from reelhouse.sources.delivery_csv import CSV_OPTIONS

    def read(name: str) -> DataFrame:
        return (spark.read.options(**CSV_OPTIONS).option("recursiveFileLookup", "true")
                .schema(TABLE_SCHEMAS[name]).csv(join_path(folder, name)))

    return Feeds(movie_feed=read("movie_feed"), credit_feed=read("credit_feed"),
                 language_codes=read("language_codes"), company_merges=read("company_merges"))
