"""Resolving an old-id to new-id map that may hold chains and cycles.

Each round doubles the distance followed (pointer jumping): a pointer that
went ``h`` hops jumps through the pointer of its target, so ``r`` rounds
follow ``2**r`` hops and a chain of length L needs about log2(L) joins. The
loop stops as soon as no pointer lands on a mapped id, or when the jumps are
long enough to prove that the remaining pointers circle forever. Lineage is
cut with ``checkpoint()`` every few rounds.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_CHECKPOINT_EVERY = 4


def resolve_chains(pairs: DataFrame, old: str = "old_id", new: str = "new_id") -> DataFrame:
    """(old_id, final_id, hops, in_cycle) for every old id of a non-self pair.

    Self pairs are ignored and an old id with several new ids follows the
    smallest. A path ending at an id that is no old id gives that id and the
    number of pairs followed. A path that revisits an id gives the smallest id
    on the cycle it enters, with NULL hops.
    """
    edges = (pairs.where(F.col(old) != F.col(new)).groupBy(F.col(old).alias("node"))
             .agg(F.min(new).alias("target")))
    edges = edges.checkpoint()
    n_edges = edges.count()
    state = edges.select("node", F.col("target").alias("jump"), F.lit(1).cast("long").alias("hops"),
                         F.least("node", "target").alias("low"))
    max_rounds = max(1, math.ceil(math.log2(n_edges + 1)) + 1)
    rounds = 0
    while True:
        nxt = state.select(F.col("node").alias("n2"), F.col("jump").alias("j2"),
                           F.col("hops").alias("h2"), F.col("low").alias("l2"))
        joined = state.join(nxt, state["jump"] == nxt["n2"], "left")
        state = joined.select(
            "node",
            F.coalesce("j2", "jump").alias("jump"),
            (F.col("hops") + F.coalesce("h2", F.lit(0))).alias("hops"),
            F.least("low", F.coalesce("l2", "low")).alias("low"),
        )
        rounds += 1
        if rounds % _CHECKPOINT_EVERY == 0:
            state = state.checkpoint()
        if rounds >= max_rounds:
            break
        open_paths = state.join(edges.select(F.col("node").alias("m")), F.col("jump") == F.col("m"), "left_semi")
        if open_paths.limit(1).count() == 0:
            break
    state = state.checkpoint()
    mapped = edges.select(F.col("node").alias("m"))
    flagged = state.join(mapped, state["jump"] == mapped["m"], "left").withColumn(
        "in_cycle", F.col("m").isNotNull()).drop("m")
    # After 2**rounds >= number of pairs hops, a cycling pointer sits on its cycle and
    # its running minimum covers the whole cycle.
    cycle_low = flagged.select(F.col("node").alias("c_node"), F.col("low").alias("c_low"))
    resolved = flagged.join(cycle_low, flagged["jump"] == cycle_low["c_node"], "left")
    return resolved.select(
        F.col("node").alias("old_id"),
        F.when(F.col("in_cycle"), F.col("c_low")).otherwise(F.col("jump")).alias("final_id"),
        F.when(F.col("in_cycle"), F.lit(None)).otherwise(F.col("hops")).cast("int").alias("hops"),
        F.col("in_cycle"),
    )
