"""Column profiles of the published warehouse, taken from what is stored."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.plans.warehouse import open_warehouse, published_path, read_silver

TABLE = ["layer", "table_name", "column_name"]


def profile_columns(tables: Mapping[tuple[str, str], DataFrame]) -> DataFrame:
    """Rows, nulls and exact distinct values of every column of every (layer, table).

    All columns are counted together, each under a number: whole numbers as they
    are, other values as digests. Equal ones are added up before and after a
    single exchange, so a column with few values moves few rows. Text is
    compared exactly.
    """
    spark = next(iter(tables.values())).sparkSession
    columns = [(*table, c) for table, df in tables.items() for c in df.columns]

    def cell(df: DataFrame, table: tuple[str, str], c: str) -> Column:
        whole = isinstance(df.schema[c].dataType, T.IntegralType)
        return F.struct(F.lit(columns.index((*table, c))).alias("column"), (F.col(c) if whole else F.lit(None)).cast("long").alias("number"),
                        (F.lit(None).cast("binary") if whole else F.unhex(F.md5(F.col(c).cast("string")))).alias("digest"))
    cells = [df.select(F.inline(F.array(*[cell(df, table, c) for c in df.columns]))) for table, df in tables.items()]
    values = reduce(DataFrame.unionByName, cells).groupBy("column", "number", "digest").agg(F.count("*").alias("n"))
    is_null = F.col("number").isNull() & F.col("digest").isNull()
    counted = values.groupBy("column").agg(F.sum("n").alias("row_count"), F.sum(F.when(is_null, F.col("n"))).alias("null_count"),
                                           F.count_if(~is_null).alias("distinct_count"))
    named = spark.createDataFrame([(i, *column) for i, column in enumerate(columns)], "column int, " + ", ".join(f"{c} string" for c in TABLE))
    return named.join(counted, "column", "left").drop("column").fillna(0)


def profile_warehouse(spark: SparkSession, output_root: str) -> DataFrame:
    """The profile of the silver layer published last and of the gold views over it; nothing is built anew."""
    silver = read_silver(spark, published_path(spark, output_root, "silver"))
    gold = open_warehouse(spark, output_root)
    return profile_columns({("silver", name): df for name, df in silver.items()} | {("gold", name): df for name, df in gold.items()})
