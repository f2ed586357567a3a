"""Gap-free numbering and dense ranks, spread over tasks at any size.

A window without ``partitionBy`` sends a whole table through one task. Here
Spark deals the rows into sorted ranges and they are written once, each with its
place in its range. The number of rows in each range, all that reaches the Spark
driver, tells how many rows come before it. More rows make more ranges, not
larger ones.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.session import join_path, new_work_dir, write_table

ROWS_PER_RANGE = 200_000
# monotonically_increasing_id: the lower bits count the rows of a partition, the upper ones the partitions.
ROW_BITS = 33


def number_rows(df: DataFrame, col: str | Sequence[str], out: str, *, within: str | None = None,
                descending: bool = False, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Add ``out`` = 1..n in the order of ``col`` (NULLs last); with ``within``, starting anew for each of its values.

    ``col`` must be unique in ``df`` (use :func:`dense_rank` otherwise). The
    numbering is a pure function of the values, so it is reproducible. The
    result is a written table, so later uses don't compute ``df`` again.
    """
    cols = [col] if isinstance(col, str) else list(col)
    group = [] if within is None else [within]
    order = [F.col(c) for c in group] + [F.col(c).desc_nulls_last() if descending else F.col(c).asc_nulls_last() for c in cols]
    root = new_work_dir(df.sparkSession, "numbered")
    # The rows are counted, sampled for the bounds of the ranges, and dealt out: written first, they are computed once.
    write_table(df, join_path(root, "rows"))
    df = df.sparkSession.read.schema(df.schema).parquet(join_path(root, "rows"))
    ranges, path = df.count() // rows_per_range + 2, join_path(root, "places")
    write_table(df.repartitionByRange(ranges, *order).sortWithinPartitions(*order)
                .withColumn("_place", F.monotonically_increasing_id()), path)
    placed = (df.sparkSession.read.schema(T.StructType([*df.schema.fields, T.StructField("_place", T.LongType())])).parquet(path)
              .withColumn("_range", F.shiftright("_place", ROW_BITS)))
    counts = placed.groupBy("_range", *group).agg(F.count("*").alias("n"), F.min("_place").alias("first")).collect()
    # The number of a row is its place less a shift, which holds for all rows of a range and group.
    shifts, before = [], {}
    for row in sorted(counts, key=lambda r: r["first"]):
        key = row[within] if within else None
        shifts.append((row["_range"], *([key] if within else []), row["first"] - before.get(key, 0) - 1))
        before[key] = before.get(key, 0) + row["n"]
    schema = T.StructType([T.StructField("_in", T.LongType())] + [T.StructField("_of", df.schema[g].dataType) for g in group]
                          + [T.StructField("_shift", T.LongType())])
    same = F.col("_range") == F.col("_in")
    if within:
        same &= F.col(within).eqNullSafe(F.col("_of"))
    # One row per range and group, just counted: small enough for every task.
    shift = F.broadcast(df.sparkSession.createDataFrame(shifts, schema))
    return placed.join(shift, same).select(*df.columns, (F.col("_place") - F.col("_shift")).alias(out))


def dense_ranks(df: DataFrame, ranks: Mapping[str, str], *, descending: bool = True,
                rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Add, for each (value column, rank column) of ``ranks``, the dense rank of the value; NULLs share the last rank.

    Values are whole numbers or doubles. The distinct values of all columns are
    numbered in one go and joined back with null-safe equality; adaptive
    execution splits a frequent value on the join.
    """
    field = {v: "_whole" if isinstance(df.schema[v].dataType, T.IntegralType) else "_real" for v in ranks}
    entries = F.array(*[F.struct(F.lit(v).alias("_measure"),
                                 (F.col(v) if field[v] == "_whole" else F.lit(None)).cast("long").alias("_whole"),
                                 (F.col(v) if field[v] == "_real" else F.lit(None)).cast("double").alias("_real")) for v in ranks])
    numbered = number_rows(df.select(F.inline(entries)).distinct(), ["_whole", "_real"], "_rank", within="_measure",
                           descending=descending, rows_per_range=rows_per_range)
    for value, rank in ranks.items():
        own = numbered.where(F.col("_measure") == value).select(F.col(field[value]).alias("_value"), F.col("_rank").cast("int").alias(rank))
        df = df.join(own, df[value].eqNullSafe(own["_value"])).drop("_value")
    return df
