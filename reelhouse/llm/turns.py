"""The turns of conversations in reading order, cut into blocks that different tasks can work on.

Most conversations are short and make one block. A conversation of any length
is spread over many tasks: no step needs all its turns in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.llm.common import saved

ROW_BITS = 33  # of monotonically_increasing_id: the lower bits count rows, the upper ones partitions


def placed_turns(spark: SparkSession, rows: DataFrame, *, id_col: str = "conv_id", turn_col: str = "turn",
                 role_col: str = "role", text_col: str = "text") -> DataFrame:
    """All turns (conv_id, turn, role, text) with ``place``, a number that grows in reading order.

    Turns are read by conversation, then turn number (nulls first), role and
    text. Rows that repeat others stay, next to them. Rows without a
    conversation id count as one conversation. Other columns are ignored.
    """
    turns = rows.select(F.col(id_col).alias("conv_id"), F.col(turn_col).cast("long").alias("turn"),
                        F.col(role_col).alias("role"), F.col(text_col).alias("text"))
    # The start of a text and a digest order texts without sending whole ones to the Spark driver as range bounds.
    # The last key spreads equal rows over several ranges.
    keyed = turns.withColumns({"start": F.substring("text", 1, 200), "digest": F.xxhash64("text"),
                               "input": F.monotonically_increasing_id()})
    order = ["conv_id", "turn", "role", "start", "digest", "input"]
    ordered = keyed.repartitionByRange(*order).sortWithinPartitions(*order)
    return saved(spark, ordered.select("conv_id", "turn", "role", "text", F.monotonically_increasing_id().alias("place")), "turns")


def with_positions(placed: DataFrame) -> DataFrame:
    """``placed`` (conv_id, place and any other columns) with each turn's ``position`` in its conversation, from 0, and ``n_turns``.

    Only counts per conversation and range are summed up, not the turns themselves.
    """
    placed = placed.withColumn("range", F.shiftright("place", ROW_BITS))
    runs = placed.groupBy("conv_id", "range").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    conversation = Window.partitionBy("conv_id")
    before = F.sum("n").over(conversation.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select(F.col("conv_id").alias("run_conv"), F.col("range").alias("run_range"), "first",
                       F.coalesce(before, F.lit(0)).alias("before"), F.sum("n").over(conversation).alias("n_turns"))
    same = placed["conv_id"].eqNullSafe(runs["run_conv"]) & (placed["range"] == runs["run_range"])
    return (placed.join(runs, same).withColumn("position", F.col("before") + F.col("place") - F.col("first"))
            .drop("range", "run_conv", "run_range", "first", "before"))
