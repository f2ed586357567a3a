"""Delivery CSV round trip: prove the file reader loses nothing.

The movie feed is written as delivery CSV files (one per source file) and
read back with the declared all-text schema; the read-back rows must equal
the input as a multiset, including very long overviews, quotes, backslashes,
line breaks, outer spaces, empty strings and NULLs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.session import join_path
from reelhouse.sources.delivery_csv import CSV_OPTIONS, write_delivery_csv
from reelhouse.sources.feeds import MOVIE_FEED_SCHEMA


class RoundTripMismatch(RuntimeError):
    """Rows read back from the delivery files differ from the rows written."""


def csv_round_trip(spark: SparkSession, movie_feed: DataFrame, work_dir: str) -> DataFrame:
    """Write ``movie_feed`` as one CSV file per source_file, read it back, verify, return it."""
    path = join_path(work_dir, "delivery_csv")
    tagged = movie_feed.withColumn("_file", F.sha1(F.col("source_file")))
    write_delivery_csv(tagged, path, file_column="_file")
    back = (spark.read.option("recursiveFileLookup", "true")
            .options(**CSV_OPTIONS).schema(MOVIE_FEED_SCHEMA).csv(path))
    written = movie_feed.select(*[f.name for f in MOVIE_FEED_SCHEMA.fields])
    missing = written.exceptAll(back).limit(1).count()
    extra = back.exceptAll(written).limit(1).count()
    if missing or extra:
        raise RoundTripMismatch(f"delivery CSV round trip changed rows (missing={missing}, extra={extra})")
    return back
