"""Interleaving sources so that every stretch of the mixture has the target weights.

Documents of a source are packed into blocks of equal size. Each block is a job
of a proportionate-fair schedule: with weight w, the j-th block of a source is
released at slot floor((j-1)/w) and due by slot ceil(j/w). Taking the released
block with the earliest deadline in every slot keeps each source within one
block of its exact share at all times.

Weights are whole numbers, so the schedule repeats after as many slots as their
sum. One period is worked out beforehand; it depends on the weights alone. A
block's slot then follows from its number, and Spark places all blocks at once.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.llm.common import saved

# Documents are numbered within runs of about so many, so that no source is ordered in one task.
RUN_ROWS = 20_000


def fair_period(weights: Mapping[str, int]) -> dict[str, list[int]]:
    """The slots of one period that each source gets, in order.

    In every slot the released block with the earliest deadline goes first; of
    equal ones the source with the greater weight, then the first by name.
    """
    period = sum(weights.values())
    slots: dict[str, list[int]] = {source: [] for source in weights}
    for slot in range(period):
        due = []
        for source, weight in weights.items():
            done = len(slots[source])
            if done < weight and done * period // weight <= slot:
                due.append((-(-(done + 1) * period // weight), -weight, source))
        slots[min(due)[2]].append(slot)
    return slots


def tempered_weights(docs: DataFrame, *, exponent: float = 0.5, total: int = 1_000, least_share: float = 0.001,
                     other: str = "other") -> dict[str, int]:
    """Whole-number weights in proportion to each source's characters to the power ``exponent``.

    Large sources are held back that way and small ones brought forward. Sources
    below ``least_share`` of all characters, of which there may be many, are
    taken together as ``other``; at most one over ``least_share`` get a weight
    of their own.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0))).cast("double").alias("size"))
    everything = sizes.agg(F.sum("size")).first()[0] or 0.0
    large = F.col("source").isNotNull() & (F.col("size") > 0) & (F.col("size") >= least_share * everything)
    rows = (sizes.groupBy(F.when(large, F.col("source")).otherwise(F.lit(other)).alias("source"))
            .agg(F.sum("size").alias("size")).collect())
    powers = {row["source"]: row["size"] ** exponent for row in rows}
    whole = sum(powers.values()) or 1.0
    return {source: max(1, round(total * power / whole)) for source, power in sorted(powers.items())} or {other: 1}


def mix_sources(spark: SparkSession, docs: DataFrame, weights: Mapping[str, int], *, block_chars: int = 250_000,
                other: str = "other", seed: int = 7) -> DataFrame:
    """Every row with ``mix_slot``, ``mix_order`` and ``mix_complete``, sorted by the first two.

    ``weights`` gives whole-number shares of characters by source. Sources that
    it does not name, and null, share the weight of ``other``, which is 1 if it
    is not named either. All rows are returned. Once a source has run out its
    slots stay empty and the others go on; ``mix_complete`` is true before that
    point, in the part of the mixture that has the target weights. Within a
    source the order is random but reproducible. Repeated rows stay repeated,
    null texts have no characters, an empty table gives an empty result. Input
    columns with one of the three new names are replaced.
    """
    if any(weight <= 0 for weight in weights.values()):
        raise ValueError("weights must be positive whole numbers")
    weights = {other: 1, **weights}
    named = F.col("source").isin([source for source in weights if source != other])
    kept = [c for c in docs.columns if c not in ("mix_slot", "mix_order", "mix_complete")]
    rows = docs.select(F.struct(*kept).alias("row"), F.when(named, F.col("source")).otherwise(F.lit(other)).alias("group"),
                       F.xxhash64(F.lit(seed), "doc_id", "text").alias("mix_order"),
                       F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("chars"))
    # The first bits of the random order cut every source into runs that single tasks can add up.
    bits = max(1, math.ceil(math.log2(max(docs.count(), 1) / RUN_ROWS + 1)))
    rows = rows.withColumn("run", F.shiftright("mix_order", 64 - bits))
    runs = saved(spark, rows.groupBy("group", "run").agg(F.sum("chars").alias("chars")), "runs")
    earlier = Window.partitionBy("group").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = runs.select("group", "run", F.coalesce(F.sum("chars").over(earlier), F.lit(0)).alias("start"))
    before = Window.partitionBy("group", "run").orderBy("mix_order").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("offset", F.coalesce(F.sum("chars").over(before), F.lit(0))).join(starts, ["group", "run"])
    period = fair_period(weights)
    length = sum(weights.values())

    sizes = {row["group"]: row["chars"] for row in runs.groupBy("group").agg(F.sum("chars").alias("chars")).collect()}
    used = {source for source in weights if source != other or source in sizes}
    first_gap = min(_slot_of(-(-sizes.get(source, 0) // block_chars), period[source], length) for source in used) if used else 0

    block = F.floor((F.col("start") + F.col("offset")) / block_chars).cast("long")
    slots = F.element_at(F.create_map(*[x for source in period for x in (F.lit(source), F.lit(period[source]))]), F.col("group"))
    slot = F.floor(block / F.size(slots)) * length + F.element_at(slots, (block % F.size(slots) + 1).cast("int"))
    return (placed.withColumn("mix_slot", slot.cast("long"))
            .select("row.*", "mix_slot", "mix_order", (F.col("mix_slot") < first_gap).alias("mix_complete"))
            .orderBy("mix_slot", "mix_order"))


def _slot_of(block: int, slots: list[int], length: int) -> int:
    return block // len(slots) * length + slots[block % len(slots)]
