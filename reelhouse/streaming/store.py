"""Exactly-once tables written micro-batch by micro-batch.

Nothing is ever overwritten or deleted. Each attempt at a batch writes into a
folder of its own, and an append-only manifest records it once its data is
complete. Readers take the rows of one recorded attempt per batch, so a batch
replayed after a failure by Structured Streaming's ``foreachBatch`` counts
exactly once and a half-written attempt is never seen.

:class:`BatchLog` appends rows (bronze tables, alerts). :class:`KeyedStore`
keeps the current row per key: a batch appends only its own rows, and readers
pick the current one of each key. Once the appended rows outnumber those of the
last merged table (at first, of the first batch), a new merged table is written,
so the rows written stay in proportion to the rows received.

:class:`IndexedStore` does the same for wide rows. These are written once and
stay where they are; a small index says which batch holds the current row of each key.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.operators.versions import latest_per_key
from reelhouse.session import join_path, path_exists

MANIFEST_SCHEMA = "batch long, attempt string, row_count long"
# Appended batches after which a keyed store merges at the latest, so that readers open few folders.
MOST_UNMERGED = 100


class BatchLog:
    """An append-only table: each micro-batch's rows, counted once however often the batch is replayed."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType | None):
        """Without a schema, batches are read as they were written."""
        self.spark = spark
        self.root = root
        self.schema = schema

    def _folder(self, batch_id: int, attempt: str) -> str:
        return join_path(self.root, "data", f"batch={batch_id}", f"attempt={attempt}")

    def append(self, batch: DataFrame, batch_id: int) -> None:
        attempt, written = uuid.uuid4().hex, Observation()
        batch = batch.select(*self.schema.names) if self.schema else batch
        counted = batch.observe(written, F.count(F.lit(1)).alias("rows"))
        # Rows are mostly text, which zstd stores in far less space.
        counted.write.mode("errorifexists").option("compression", "zstd").parquet(self._folder(batch_id, attempt))
        self.spark.createDataFrame([(batch_id, attempt, written.get["rows"])], MANIFEST_SCHEMA).coalesce(1) \
            .write.mode("append").json(join_path(self.root, "manifest"))

    def recorded(self) -> DataFrame:
        """Every completed attempt: batch, attempt, row_count."""
        path = join_path(self.root, "manifest")
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], MANIFEST_SCHEMA)
        return self.spark.read.schema(MANIFEST_SCHEMA).json(path)

    def sizes(self, after: int = -1, before: int | None = None) -> dict[int, tuple[str, int]]:
        """The attempt that counts and its rows, for a range of few batches."""
        span = self.recorded().where(F.col("batch") > after)
        if before is not None:
            span = span.where(F.col("batch") < before)
        return {batch: (attempt, rows) for batch, attempt, rows in sorted(span.collect())}

    def read_some(self, sizes: dict[int, tuple[str, int]]) -> DataFrame:
        if not sizes:
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
        return reader.parquet(*[self._folder(b, attempt) for b, (attempt, _) in sizes.items()])

    def read(self, *extra: str) -> DataFrame:
        """The rows of all batches; ``extra`` may name ``batch``, the batch that brought the row."""
        own = self.recorded().groupBy(F.col("batch").alias("_batch")).agg(F.max("attempt").alias("_attempt"))
        if own.isEmpty():
            return self.spark.createDataFrame([], self.schema)
        stored = T.StructType([*self.schema.fields, T.StructField("batch", T.LongType()), T.StructField("attempt", T.StringType())])
        rows = self.spark.read.schema(stored).parquet(join_path(self.root, "data"))
        return rows.join(own, (rows["batch"] == own["_batch"]) & (rows["attempt"] == own["_attempt"])).select(*self.schema.names, *extra)

    def latest(self) -> DataFrame:
        """The rows of the newest batch, for tables that every batch writes anew."""
        last = self.recorded().agg(F.max("batch")).first()[0]
        return self.read_some({} if last is None else self.sizes(after=last - 1))


class KeyedStore:
    """Current row per key, ordered by ``order`` (greatest wins)."""

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], order: Sequence[str], schema: T.StructType):
        self.keys = list(keys)
        self.order = list(order)
        self.received = BatchLog(spark, join_path(root, "received"), schema)
        self.merged = BatchLog(spark, join_path(root, "merged"), schema)

    def _parts(self, before: int | None = None) -> tuple[dict[int, tuple[str, int]], dict[int, tuple[str, int]]]:
        """The last merged table, and what was received since."""
        merges = self.merged.sizes(before=before)
        last = max(merges, default=-1)
        return {last: merges[last]} if merges else {}, self.received.sizes(after=last, before=before)

    def read(self, before: int | None = None) -> DataFrame:
        """The current rows, or those as stored before batch ``before``."""
        merged, since = self._parts(before)
        if not since:
            return self.merged.read_some(merged)
        if not merged and len(since) == 1:  # a batch holds each key once
            return self.received.read_some(since)
        return latest_per_key(self.merged.read_some(merged).unionByName(self.received.read_some(since)), self.keys, self.order)

    def merge(self, batch: DataFrame, batch_id: int, derive: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
        """Upsert a micro-batch: per key, the greatest of the stored and the new rows counts.

        ``derive`` adds columns that follow from the others; it gets only the batch's current rows.
        """
        given = [c for c in self.received.schema.names if c in batch.columns]
        self.received.append(derive(latest_per_key(batch.select(*given), self.keys, self.order)), batch_id)
        merged, since = self._parts()
        sizes = [rows for _, rows in [*merged.values(), *since.values()]]
        if sum(sizes[1:]) > sizes[0] or len(since) > MOST_UNMERGED:
            self.merged.append(self.read(), batch_id)

    def table(self, batch_id: int) -> DataFrame:
        """The current rows as a written table, for jobs that read them often; they are merged after ``batch_id`` if need be."""
        merged, since = self._parts()
        if len(merged) + len(since) > 1:
            self.merged.append(self.read(), batch_id)
        return self.read()


class IndexedStore:
    """Current row per key, as in :class:`KeyedStore`, for rows too wide to be written again and again."""

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], order: Sequence[str], schema: T.StructType):
        self.keys = list(keys)
        self.order = list(order)
        self.rows = BatchLog(spark, join_path(root, "rows"), schema)
        stamp = [schema[c] for c in self.keys + self.order]
        self.index = BatchLog(spark, join_path(root, "index"), T.StructType([*stamp, T.StructField("at", T.LongType())]))

    def _last_index(self, before: int | None = None) -> DataFrame:
        sizes = self.index.sizes(before=before)
        return self.index.read_some({max(sizes): sizes[max(sizes)]} if sizes else {})

    def merge(self, batch: DataFrame, batch_id: int, derive: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
        """Upsert a micro-batch: per key, the greatest of the stored and the new rows counts.

        ``derive`` adds columns that follow from the others; it gets only the batch's current rows.
        """
        given = [c for c in self.rows.schema.names if c in batch.columns]
        self.rows.append(derive(latest_per_key(batch.select(*given), self.keys, self.order)), batch_id)
        stamp, known = self.keys + self.order, self._last_index(before=batch_id)
        new = self.rows.read_some(self.rows.sizes(after=batch_id - 1, before=batch_id + 1)).select(*stamp, F.lit(batch_id).cast("long").alias("at"))
        both = known.unionByName(new)
        # Rows of two batches that are equal in ``order`` are told apart by their other columns, which only these few need.
        tied = both.groupBy(*stamp).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(*stamp)
        if not tied.isEmpty():
            same = lambda rows: [rows[c].eqNullSafe(tied[c]) for c in stamp]
            stored = self.rows.read("batch").where(F.col("batch") <= batch_id)
            held = self._pick(stored, both.join(tied, same(both), "left_semi"))
            chosen = latest_per_key(held, self.keys, self.order).select(*stamp, F.col("batch").alias("at"))
            both = both.join(tied, same(both), "left_anti").unionByName(chosen)
        self.index.append(latest_per_key(both, self.keys, self.order), batch_id)

    def _pick(self, stored: DataFrame, index: DataFrame) -> DataFrame:
        """The stored rows that an index names, with their batch. Only the index is held in memory; the wide rows aren't sorted."""
        named = index.select(*[F.col(c).alias(f"_{c}") for c in self.keys], "at").hint("shuffle_hash")
        met = [stored[c].eqNullSafe(named[f"_{c}"]) for c in self.keys] + [stored["batch"] == named["at"]]
        # Keys are taken from the index, so that filters on them make it smaller before the wide rows are moved.
        return stored.join(named, met).select(*[F.col(f"_{c}").alias(c) if c in self.keys else stored[c] for c in stored.columns])

    def read(self) -> DataFrame:
        """The current rows; columns that aren't used are not read."""
        return self._pick(self.rows.read("batch"), self._last_index()).drop("batch")
