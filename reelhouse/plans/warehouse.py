"""Building, checking and publishing the warehouse.

Layout under an output root::

    runs/<run_id>/bronze/<table>     typed raw rows, every delivered row
    runs/<run_id>/quarantine/<name>  values that could not be typed, broken lists, credits without a movie
    runs/<run_id>/current/<table>    current versions
    runs/<run_id>/staging/<name>     shared intermediate results
    runs/<run_id>/silver/<table>     the twenty silver tables
    published/                       append-only log of (layer, run_id, path)

A run writes only into its own new folder. Silver is published by appending
a record to ``published/`` after every key check passed, so readers never see
a half-written or unchecked layer, and a rerun never deletes anything.
"""

from __future__ import annotations

import argparse
import datetime as _dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.key_registry import KeyRegistry
from reelhouse.operators.keys import cascade_delete, cascade_update, key_report
from reelhouse.plans import gold
from reelhouse.plans.bronze import bronze_credits, quarantine_bad_json, type_movies, typing_rejects
from reelhouse.plans.current import current_credits, current_movies
from reelhouse.plans.feed_checks import orphan_credits
from reelhouse.plans.silver import FOREIGN_KEYS, PRIMARY_KEYS, SILVER_TABLES, Silver
from reelhouse.session import checkpoint_root, join_path, write_table
from reelhouse.sources.feeds import Feeds, read_feeds, read_feeds_csv

class KeyViolation(RuntimeError):
    """A silver key check failed; nothing was published."""


def new_run_id() -> str:
    return _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


def _write(df: DataFrame, path: str) -> DataFrame:
    write_table(df, path)
    return df.sparkSession.read.parquet(path)


def count_rows(frames: dict[str, DataFrame], name_col: str) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
        F.lit(name).alias(name_col), "row_count") for name, df in frames.items()]
    return reduce(DataFrame.unionByName, parts)


def materialize_silver(spark: SparkSession, feeds: Feeds, run_root: str, *,
                       current: dict[str, DataFrame] | None = None,
                       key_registry: KeyRegistry | None = None) -> dict[str, DataFrame]:
    """Write every silver table (and shared intermediates) under ``run_root``; return read-backs.

    Each written result replaces the lazy one in the builder, so later tables
    read it from storage instead of recomputing it, and the lineage of every
    table is cut at the previous write.
    """
    current = current or {}
    silver = Silver(spark, feeds, current_movies=current.get("current_movies"),
                    current_credits=current.get("current_credits"),
                    stage_root=join_path(run_root, "staging"), bundle_lists=True, key_registry=key_registry)
    for name in SILVER_TABLES:
        silver.__dict__[name] = _write(getattr(silver, name), join_path(run_root, "silver", name))
    return {t: getattr(silver, t) for t in SILVER_TABLES}


def check_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """The 41 key checks (19 primary keys, movie_ratings.movie_id, 21 foreign keys)."""
    return key_report(tables, PRIMARY_KEYS, FOREIGN_KEYS)


def raise_on_violations(report: DataFrame) -> None:
    bad = [(r["check_name"], r["violations"]) for r in report.where(F.col("violations") > 0).collect()]
    if bad:
        raise KeyViolation(f"silver key checks failed: {bad}")


def publish(spark: SparkSession, output_root: str, layer: str, run_id: str, path: str) -> None:
    record = spark.createDataFrame(
        [(layer, run_id, path, _dt.datetime.now(_dt.timezone.utc))],
        "layer string, run_id string, path string, published_at timestamp")
    record.coalesce(1).write.mode("append").json(join_path(output_root, "published"))


def published_path(spark: SparkSession, output_root: str, layer: str) -> str:
    log = spark.read.schema("layer string, run_id string, path string, published_at timestamp") \
        .json(join_path(output_root, "published"))
    latest = log.where(F.col("layer") == layer).orderBy(F.col("published_at").desc(), F.col("run_id").desc()).first()
    if latest is None:
        raise FileNotFoundError(f"no published {layer} layer under {output_root}")
    return latest["path"]


def read_silver(spark: SparkSession, silver_root: str) -> dict[str, DataFrame]:
    return {t: spark.read.parquet(join_path(silver_root, t)) for t in SILVER_TABLES}


class SilverTables:
    """Attribute access to a dict of silver tables (what the gold views expect)."""

    def __init__(self, tables: dict[str, DataFrame]):
        self.__dict__.update(tables)


def build_silver(spark: SparkSession, feeds: Feeds, output_root: str, run_id: str | None = None, *,
                 current: dict[str, DataFrame] | None = None, key_registry: KeyRegistry | None = None) -> DataFrame:
    """Write, check and publish the silver layer; return (table_name, row_count).

    Fails with :class:`KeyViolation` before publishing if any check counts a violation.
    """
    run_id = run_id or new_run_id()
    run_root = join_path(output_root, "runs", run_id)
    tables = materialize_silver(spark, feeds, run_root, current=current, key_registry=key_registry)
    raise_on_violations(check_keys(tables))
    publish(spark, output_root, "silver", run_id, join_path(run_root, "silver"))
    return count_rows(tables, "table_name")


def register_gold(spark: SparkSession, silver_tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Register the seven gold views by name in this session."""
    silver = SilverTables(silver_tables)
    for name in gold.GOLD_VIEWS:
        gold.VIEW_BUILDERS[name](silver).createOrReplaceTempView(name)
    return {name: spark.table(name) for name in gold.GOLD_VIEWS}


def build_gold(spark: SparkSession, silver_tables: dict[str, DataFrame]) -> DataFrame:
    """Register the seven gold views by name; return (view_name, row_count)."""
    return count_rows(register_gold(spark, silver_tables), "view_name")


def open_warehouse(spark: SparkSession, output_root: str) -> dict[str, DataFrame]:
    """The gold views over the silver layer published last, registered by name.

    Any later session can call this on the output folder of an earlier build;
    nothing is rebuilt.
    """
    return register_gold(spark, read_silver(spark, published_path(spark, output_root, "silver")))


def write_bronze(feeds: Feeds, run_root: str) -> tuple[dict[str, DataFrame], ...]:
    """Write the typed rows, the rejected values and lists, and the current versions; return three groups of tables."""
    bronze = {
        "bronze_movies": _write(type_movies(feeds.movie_feed), join_path(run_root, "bronze", "movies")),
        "bronze_credits": _write(bronze_credits(feeds.credit_feed), join_path(run_root, "bronze", "credits")),
    }
    quarantine = {"bad_json": _write(quarantine_bad_json(feeds.movie_feed, feeds.credit_feed),
                                     join_path(run_root, "quarantine", "bad_json"))}
    current = {
        "current_movies": _write(current_movies(bronze["bronze_movies"]), join_path(run_root, "current", "movies")),
        "current_credits": _write(current_credits(bronze["bronze_credits"]),
                                  join_path(run_root, "current", "credits")),
    }
    _write(typing_rejects(feeds.movie_feed), join_path(run_root, "quarantine", "typing_rejects"))
    _write(orphan_credits(current["current_credits"], feeds.movie_feed), join_path(run_root, "quarantine", "orphan_credits"))
    return bronze, quarantine, current


def build_layer(spark: SparkSession, feeds: Feeds, output_root: str, layer: str) -> DataFrame:
    """Build one layer from the one published before it; return (table_name or view_name, row_count)."""
    if layer == "bronze":
        run_id = new_run_id()
        run_root = join_path(output_root, "runs", run_id)
        bronze, quarantine, current = write_bronze(feeds, run_root)
        publish(spark, output_root, "bronze", run_id, run_root)
        return count_rows(bronze | quarantine | current, "table_name")
    if layer == "silver":
        run_root = published_path(spark, output_root, "bronze")
        current = {f"current_{name}": spark.read.parquet(join_path(run_root, "current", name)) for name in ("movies", "credits")}
        return build_silver(spark, feeds, output_root, current=current)
    return count_rows(open_warehouse(spark, output_root), "view_name")


def rebuild_warehouse(spark: SparkSession, feeds: Feeds, output_root: str) -> DataFrame:
    """Bronze, quarantine, current, silver and gold, in order; returns the 32-row manifest."""
    checkpoint_root(spark)
    run_id = new_run_id()
    run_root = join_path(output_root, "runs", run_id)
    bronze, quarantine, current = write_bronze(feeds, run_root)
    publish(spark, output_root, "bronze", run_id, run_root)
    tables = materialize_silver(spark, feeds, run_root, current=current)
    raise_on_violations(check_keys(tables))
    publish(spark, output_root, "silver", run_id, join_path(run_root, "silver"))
    silver_manifest = count_rows(tables, "table_name")
    gold_manifest = build_gold(spark, read_silver(spark, published_path(spark, output_root, "silver")))
    parts = [
        count_rows(bronze, "table_name").select(F.lit("bronze").alias("layer"), "table_name", "row_count"),
        count_rows(quarantine, "table_name").select(F.lit("quarantine").alias("layer"), "table_name", "row_count"),
        count_rows(current, "table_name").select(F.lit("current").alias("layer"), "table_name", "row_count"),
        silver_manifest.select(F.lit("silver").alias("layer"), "table_name", "row_count"),
        gold_manifest.select(F.lit("gold").alias("layer"), F.col("view_name").alias("table_name"), "row_count"),
    ]
    return reduce(DataFrame.unionByName, parts)


def _table_sizes(tables: dict[str, DataFrame]) -> DataFrame:
    return count_rows(tables, "table_name")


def cascade_delete_language(spark: SparkSession, tables: dict[str, DataFrame], code: str,
                            output_root: str) -> DataFrame:
    """Delete a language and everything that depends on it; (table_name, rows_before, rows_after).

    Changed tables are written under ``output_root``; the foreign keys are
    checked on the written result.
    """
    after = cascade_delete(tables, FOREIGN_KEYS, "languages", F.col("language_id") == F.lit(code))
    run_root = join_path(output_root, "runs", new_run_id(), "silver")
    written = {t: (_write(after[t], join_path(run_root, t)) if after[t] is not tables[t] else tables[t])
               for t in SILVER_TABLES}
    raise_on_violations(check_keys(written))
    before = _table_sizes(tables).withColumnRenamed("row_count", "rows_before")
    sizes = _table_sizes(written).withColumnRenamed("row_count", "rows_after")
    return before.join(sizes, "table_name").select("table_name", "rows_before", "rows_after")


def cascade_update_language(spark: SparkSession, tables: dict[str, DataFrame], old: str, new: str,
                            output_root: str) -> DataFrame:
    """Rename a language code everywhere it is referenced; (table_name, rows_changed).

    Refuses a new code that already exists. Keys are re-checked on the
    written result.
    """
    if tables["languages"].where(F.col("language_id") == F.lit(new)).limit(1).count() > 0:
        raise ValueError(f"language code {new!r} already exists")
    after = cascade_update(tables, FOREIGN_KEYS, "languages", "language_id", F.lit(old), F.lit(new))
    run_root = join_path(output_root, "runs", new_run_id(), "silver")
    written = {t: (_write(after[t], join_path(run_root, t)) if after[t] is not tables[t] else tables[t])
               for t in SILVER_TABLES}
    raise_on_violations(check_keys(written))
    parts = []
    for t in SILVER_TABLES:
        if after[t] is tables[t]:
            parts.append(spark.range(1).select(F.lit(t).alias("table_name"), F.lit(0).cast("long").alias("rows_changed")))
            continue
        cols = [e.column for e in FOREIGN_KEYS if e.child == t and e.parent == "languages"]
        if t == "languages":
            cols = ["language_id"]
        changed = reduce(lambda a, b: a | b, [F.col(c) == F.lit(old) for c in cols])
        parts.append(tables[t].agg(F.count_if(F.coalesce(changed, F.lit(False))).cast("long").alias("rows_changed"))
                     .select(F.lit(t).alias("table_name"), "rows_changed"))
    return reduce(DataFrame.unionByName, parts)


def main(argv: list[str] | None = None) -> int:
    """Command line: rebuild the warehouse from an input folder into an output root."""
    parser = argparse.ArgumentParser(prog="python -m reelhouse.plans.warehouse",
                                     description="Rebuild bronze, silver and gold from the delivered feeds.")
    parser.add_argument("--input", required=True, help="folder holding the four feed tables")
    parser.add_argument("--input-format", choices=["parquet", "csv"], default="parquet",
                        help="parquet: <input>/<table>.parquet; csv: delivery files under <input>/<table>/")
    parser.add_argument("--output", required=True, help="output root; each run writes a new folder under it")
    parser.add_argument("--layer", choices=["all", "bronze", "silver", "gold"], default="all",
                        help="build one layer from the one published before it under the output root")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default from spark-submit")
    args = parser.parse_args(argv)
    from reelhouse.session import build_session
    spark = build_session("reelhouse-rebuild", args.master)
    feeds = read_feeds(spark, args.input) if args.input_format == "parquet" else read_feeds_csv(spark, args.input)
    if args.layer != "all":
        for name, rows in build_layer(spark, feeds, args.output, args.layer).collect():
            print(f"{args.layer:<11} {name:<24} {rows}")
        return 0
    manifest = rebuild_warehouse(spark, feeds, args.output)
    for row in manifest.collect():
        print(f"{row['layer']:<11} {row['table_name']:<24} {row['row_count']}")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
