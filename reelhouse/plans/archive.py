"""Bronze tables from CSV files of older titles, which arrive whole, one row per file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.typing import whole_number
from reelhouse.plans.bronze import MOVIE_TYPED_FIELDS
from reelhouse.plans.current import current_credit_versions, current_movie_versions
from reelhouse.plans.warehouse import build_silver, new_run_id, open_warehouse, publish, published_path
from reelhouse.session import join_path, write_table
from reelhouse.sources.feeds import CREDIT_FEED_SCHEMA, MOVIE_FEED_SCHEMA, MOVIE_TEXT_COLUMNS, Feeds
from reelhouse.sources.file_text import field, read_records

# Fields of the files in the order in which they stand there.
MOVIE_FILE_FIELDS = [
    "budget", "genres", "homepage", "id", "keywords", "original_language", "original_title", "overview", "popularity",
    "production_companies", "production_countries", "release_date", "revenue", "runtime", "spoken_languages", "status",
    "tagline", "title", "vote_average", "vote_count",
]
CREDIT_FILE_FIELDS = ["movie_id", "title", "cast", "crew"]
RAW_TABLES = {"movies": ("raw_infos", MOVIE_FILE_FIELDS), "credits": ("raw_credits", CREDIT_FILE_FIELDS)}


def record_id(text: Column) -> Column:
    """The id of a record; null if it is no whole number."""
    return F.when(F.trim(text) != "", whole_number(text, "long"))


def typed_movie_records(records: DataFrame) -> DataFrame:
    """Typed movie rows, one per record; text stays as it is."""
    value = {name: field(i) for i, name in enumerate(MOVIE_FILE_FIELDS)}
    return records.select(
        record_id(value["id"]).alias("id"),
        *[MOVIE_TYPED_FIELDS.get(c, lambda text: text)(value[c]).alias(c) for c in MOVIE_TEXT_COLUMNS], "source_file")


def typed_credit_records(records: DataFrame) -> DataFrame:
    """Credit rows, one per record; the lists stay text."""
    return records.select(record_id(field(0)).alias("movie_id"),
                          *[field(i).alias(c) for i, c in enumerate(CREDIT_FILE_FIELDS) if i], "source_file")


def load_movie_files(spark: SparkSession, files: DataFrame, output_root: str) -> DataFrame:
    """Write the movie files as table raw_infos and return it; the count of its rows per source_file is what each file held."""
    path = join_path(output_root, "runs", new_run_id(), "raw_infos")
    typed_movie_records(read_records(files.where("feed = 'movies'").select("source_file", "content"))).write.parquet(path)
    return spark.read.parquet(path)


def build_raw_tables(spark: SparkSession, files: DataFrame, output_root: str) -> DataFrame:
    """Write both raw tables and publish them in place of earlier ones; report what each file brought in.

    One row per (table_name, source_file): file_count, row_count, and
    irregular_count, the records with missing or extra fields.
    """
    run_id = new_run_id()
    root = join_path(output_root, "runs", run_id)
    known = files.where(F.col("feed").isin(*RAW_TABLES)).select("feed", "source_file", "content")
    read_records(known).write.partitionBy("feed").parquet(join_path(root, "records"))
    schema = "source_file string, fields array<string>, n_fields int, feed string"
    records = spark.read.schema(schema).parquet(join_path(root, "records"))
    typed_movie_records(records.where("feed = 'movies'")).write.parquet(join_path(root, "raw_infos"))
    typed_credit_records(records.where("feed = 'credits'")).write.parquet(join_path(root, "raw_credits"))
    publish(spark, output_root, "raw", run_id, root)

    table = F.col("feed")
    for feed, (name, _) in RAW_TABLES.items():
        table = F.when(F.col("feed") == feed, name).otherwise(table)
    expected = F.when(F.col("feed") == "movies", len(MOVIE_FILE_FIELDS)).otherwise(len(CREDIT_FILE_FIELDS))
    loaded = records.groupBy("feed", "source_file").agg(F.count("*").alias("rows"), F.count_if(F.col("n_fields") != expected).alias("irregular"))
    return (known.groupBy("feed", "source_file").agg(F.count("*").alias("file_count")).join(loaded, ["feed", "source_file"], "left")
            .select(table.alias("table_name"), "source_file", "file_count", F.coalesce("rows", F.lit(0)).alias("row_count"),
                    F.coalesce("irregular", F.lit(0)).alias("irregular_count")))


def raw_tables(spark: SparkSession, output_root: str) -> dict[str, DataFrame]:
    """The raw tables published last."""
    root = published_path(spark, output_root, "raw")
    return {name: spark.read.parquet(join_path(root, name)) for name, _ in RAW_TABLES.values()}


def _delivered(records: DataFrame, names: list[str], id_name: str, columns: list[str]) -> DataFrame:
    """Archived records as rows of a live feed, which were changed when their file arrived."""
    value = {name: field(i) for i, name in enumerate(names)} | {"source_file": F.col("source_file")}
    value |= {id_name: record_id(value[id_name]), "updated_at": F.col("delivered_at"), "delivered_at": F.col("delivered_at")}
    return records.select(*[value[c].alias(c) for c in columns])


def backfill_archive(spark: SparkSession, feeds: Feeds, files: DataFrame, output_root: str) -> DataFrame:
    """Build and publish silver and gold over the live feeds and the archive; account for every archived record.

    One row per (feed, source_file): record_count, and how many of those became
    current, were superseded by another version or a repeat, or were rejected
    because their id is no number. Rejected records are written as a table.
    """
    run_id = new_run_id()
    root = join_path(output_root, "runs", run_id)
    known = files.where(F.col("feed").isin(*RAW_TABLES)).select("feed", "source_file", "delivered_at", "content")
    write_table(read_records(known), join_path(root, "records"))
    records = spark.read.parquet(join_path(root, "records"))
    parts = {"movies": (MOVIE_FILE_FIELDS, "id", feeds.movie_feed, MOVIE_FEED_SCHEMA.names, current_movie_versions),
             "credits": (CREDIT_FILE_FIELDS, "movie_id", feeds.credit_feed, CREDIT_FEED_SCHEMA.names, current_credit_versions)}
    current, chosen = {}, []
    for feed, (names, key, live, columns, versions) in parts.items():
        archived = _delivered(records.where(F.col("feed") == feed), names, key, columns).where(F.col(key).isNotNull())
        path = join_path(root, f"current_{feed}")
        write_table(versions(live.select(*columns).unionByName(archived)), path)
        current[f"current_{feed}"] = spark.read.parquet(path)
        chosen.append(current[f"current_{feed}"].groupBy("source_file").agg(F.count("*").alias("chosen")).withColumn("feed", F.lit(feed)))
    own_id = F.when(F.col("feed") == "movies", record_id(field(MOVIE_FILE_FIELDS.index("id")))).otherwise(record_id(field(0)))
    write_table(records.where(own_id.isNull()), join_path(root, "rejected"))
    build_silver(spark, feeds, output_root, run_id, current=current)
    open_warehouse(spark, output_root)

    each = ["feed", "source_file"]
    counted = records.groupBy(*each).agg(F.count("*").alias("records"), F.count_if(own_id.isNull()).alias("rejected"))
    count = lambda name: F.coalesce(name, F.lit(0))
    return (known.select(*each).distinct().join(counted, each, "left").join(chosen[0].unionByName(chosen[1]), each, "left")
            .select(*each, count("records").alias("record_count"), count("chosen").alias("current_count"),
                    (count("records") - count("chosen") - count("rejected")).alias("superseded_count"), count("rejected").alias("rejected_count")))
