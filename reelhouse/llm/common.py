"""Small helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.session import checkpoint_root, new_work_dir

# Characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD_GAP = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def texts_of(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id and the text of each row, a null text read as empty."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def saved(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Cuts the lineage the way ``checkpoint()`` does, but column pruning and
    filters still reach the written files.
    """
    path = new_work_dir(spark, label)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpointed(spark: SparkSession, df: DataFrame) -> DataFrame:
    """A reliable checkpoint of a small intermediate result."""
    checkpoint_root(spark)
    return df.checkpoint()


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def computed(df: DataFrame, name: str, value: Column) -> DataFrame:
    """``df`` with a column whose value is worked out once per row.

    The optimizer copies an expression into every place that uses it, also into
    functions that run for each element of an array. It does not copy what
    ``explode`` returns, here for an array of one.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))
