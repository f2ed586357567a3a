"""Repairs the structure of conversations by the cheapest edits.

A sound conversation is empty, or has an optional system turn and then user and
assistant turns in alternation, the assistant's last. Turns can be kept, given
another role, deleted or inserted. Blank and repeated turns must go; a turn cut
off in mid-sentence costs extra if it stays.

The cheapest edits are found from the end: the cost vector at a turn holds, for
every role that may stand before it, the cost of everything from there on. A
conversation is cut into blocks that are worked on at the same time, each from a
guessed vector at its end. Edits depend only on the differences inside a vector,
and within a block these soon stop depending on the guess. So fix-up passes
repeat only the blocks whose guess and whose follower's vector differ by more
than a constant, until none do. Then every block traces its edits from each role
that may stand before it, and the same kind of passes settles which one does.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.common import saved
from reelhouse.llm.turns import placed_turns, with_positions
from reelhouse.session import ship_package

KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 3, 4, 3, 3
# What may stand before a turn: nothing, a system, a user or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
# Where an inserted turn, or one with a new role, leads: only one role fits after each.
NEW = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
# Where a turn leads that keeps its role, by the role's initial.
KEPT = {"s": {NOTHING: SYSTEM}, "u": {NOTHING: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
ROLES = {USER: "user", ASSISTANT: "assistant"}
# Cost of what is still to be inserted at the end of a conversation.
AT_END = (0, 2 * INSERT, INSERT, 0)
# Turns that are repaired together.
BLOCK = 512


def costs_before(turn: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """The cost vector before a turn from that after it.

    ``turn`` is the role's initial, upper case if the text is cut off; ``x`` for a turn that must go.
    """
    extra, kept = CUT_OFF * turn.isupper(), KEPT.get(turn.lower(), {})
    costs = [DELETE + after[state] for state in range(4)]
    if turn != "x":
        costs = [min(cost, REROLE + extra + after[NEW[state]],
                     KEEP + extra + after[kept[state]] if state in kept else cost) for state, cost in enumerate(costs)]
    for _ in range(2):
        costs = [min(cost, INSERT + costs[NEW[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


@lru_cache(100_000)
def first_costs(turns: str, end: tuple[int, ...]) -> tuple[int, ...]:
    """The cost vector at the start of a block, less its smallest value."""
    for turn in reversed(turns):
        end = costs_before(turn, end)
    return tuple(cost - min(end) for cost in end)


@lru_cache(100_000)
def traced(turns: str, end: tuple[int, ...], state: int, last: bool) -> tuple[int, tuple[tuple[str, int | None, str | None], ...]]:
    """The cheapest edits of a block, the first in alphabetical order if several are, and the state that they lead to.

    An edit is its initial, the number of the turn in the block (null: inserted) and the new role (null: none).
    """
    costs = [end]
    for turn in reversed(turns):
        costs.append(costs_before(turn, costs[-1]))
    costs.reverse()
    edits: list[tuple[str, int | None, str | None]] = []
    at = 0
    while at < len(turns):
        here, after, extra = costs[at][state], costs[at + 1], CUT_OFF * turns[at].isupper()
        if here == DELETE + after[state]:
            edits.append(("D", at, None))
            at += 1
        elif here == INSERT + costs[at][NEW[state]]:
            state = NEW[state]
            edits.append(("I", None, ROLES[state]))
        else:
            kept = KEPT.get(turns[at].lower(), {}).get(state)
            if kept is not None and here == KEEP + extra + after[kept]:
                state = kept
                edits.append(("K", at, None))
            else:
                state = NEW[state]
                edits.append(("R", at, ROLES[state]))
            at += 1
    while last and AT_END[state]:
        state = NEW[state]
        edits.append(("I", None, ROLES[state]))
    return state, tuple(edits)


def with_faults(placed: DataFrame) -> DataFrame:
    """Every turn's ``fault``: blank, duplicate (of an earlier turn), truncated, or null.

    The first turn with a role and text is found by a grouped minimum, so a text
    that recurs in a huge conversation is reduced before it is shuffled.
    """
    same = F.sha2(F.concat(F.coalesce(F.length("role"), F.lit(-1)).cast("string"), F.lit(":"),
                           F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))), 256)
    solid = F.rtrim(F.coalesce("text", F.lit("")), F.lit(" \t\n\v\f\r"))
    turns = placed.select("conv_id", "place", "role", same.alias("same"),
                          (solid == "").alias("blank"), (~F.right(solid, F.lit(1)).isin(".", "!", "?")).alias("cut"))
    first = turns.groupBy(F.col("conv_id").alias("conv"), F.col("same").alias("as")).agg(F.min("place").alias("first"))
    fault = F.when(F.col("blank"), "blank").when(F.col("place") > F.col("first"), "duplicate").when(F.col("cut"), "truncated")
    return (turns.join(first, turns["conv_id"].eqNullSafe(first["conv"]) & (turns["same"] == first["as"]))
            .select("conv_id", "place", "role", fault.alias("fault")))


def _symbol() -> Column:
    initial = F.substring(F.coalesce("role", F.lit("")), 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    return (F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(known)).otherwise(known))


def _settled(spark: SparkSession, blocks: DataFrame, step: int, first_guess: Column, result: Callable[[Column], Column]) -> DataFrame:
    """``blocks`` with ``given``, which for every block equals the ``result`` of its neighbour ``step`` blocks on.

    Starts from guesses and repeats only what was wrong. Every pass settles at
    least one more block of each conversation, in practice nearly all at once.
    """
    current = saved(spark, blocks.withColumn("given", first_guess).withColumn("result", result(F.col("given"))), "repair-pass")
    while True:
        handed = current.where("n_blocks > 1").select(F.col("conv_id").alias("conv"), (F.col("block") - step).alias("to"),
                                                      F.col("result").alias("handed"))
        same = current["conv_id"].eqNullSafe(handed["conv"]) & (current["block"] == handed["to"])
        wrong = saved(spark, current.where("n_blocks > 1").join(handed, same).where("given != handed")
                      .select(*[c for c in current.columns if c not in ("given", "result")], F.col("handed").alias("given")), "repair-wrong")
        if wrong.isEmpty():
            return current.drop("result")
        mended = wrong.withColumn("result", result(F.col("given"))).select(current.columns)
        keys = wrong.select(F.col("conv_id").alias("conv"), F.col("block").alias("to"))
        right = current.join(keys, current["conv_id"].eqNullSafe(keys["conv"]) & (current["block"] == keys["to"]), "left_anti")
        current = saved(spark, right.unionByName(mended), "repair-pass")


def repair_conversations(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Every edit of every conversation, in order.

    Columns: conv_id; ``block`` and ``step``, which order a conversation's edits;
    ``edit`` (K keep, R new role, D delete, I insert); turn, role and text as
    they were (null for an insert); ``fault`` (blank, duplicate, truncated or
    null); ``new_role`` and ``new_text`` (null for a delete). The edits are the
    cheapest, and the first in alphabetical order if several are.

    Null texts count as blank. A role other than system, user and assistant
    must change or go. Repeated rows count as duplicates. Rows without a
    conversation id form one conversation; an empty table gives no edits.
    """
    ship_package(spark)
    vector, edit_type = "array<int>", "array<struct<edit: string, at: int, role: string>>"
    costs = F.udf(lambda turns, end: list(first_costs(turns, tuple(end))), vector, useArrow=True)
    leads = F.udf(lambda turns, end, state, last: traced(turns, tuple(end), state, last)[0], "int", useArrow=True)
    edits = F.udf(lambda turns, end, state, last: list(traced(turns, tuple(end), state, last)[1]), edit_type, useArrow=True)

    placed = placed_turns(spark, rows)
    faults = saved(spark, with_faults(placed), "turn-faults")
    turns = F.array_sort(F.collect_list(F.struct("position", "place", _symbol().alias("symbol"))))
    blocks = (with_positions(faults).groupBy("conv_id", F.floor(F.col("position") / BLOCK).alias("block"), "n_turns").agg(turns.alias("turns"))
              .select("conv_id", "block", F.ceil(F.col("n_turns") / BLOCK).alias("n_blocks"), F.col("turns.place").alias("places"),
                      F.array_join("turns.symbol", "").alias("turns")))
    last = F.col("block") == F.col("n_blocks") - 1
    at_end = F.array(*map(F.lit, AT_END))
    vectors = _settled(spark, blocks, 1, F.when(last, at_end).otherwise(F.array(*[F.lit(0)] * 4)), lambda end: costs("turns", end))
    states = _settled(spark, vectors.withColumnRenamed("given", "end"), -1, F.lit(NOTHING),
                      lambda state: leads("turns", "end", state, last))
    steps = states.select("conv_id", "block", "places", F.posexplode(edits("turns", "end", "given", last)).alias("step", "found"))
    steps = steps.select("conv_id", "block", "step", "found.edit", F.col("found.role").alias("other"),
                         F.get("places", F.col("found.at")).alias("at"))
    own = placed.join(faults.select("place", "fault"), "place").drop("conv_id")
    old = (steps.where("edit != 'I'").join(own, F.col("at") == F.col("place"))
           .select("conv_id", "block", "step", "edit", "turn", "role", "text", "fault",
                   F.when(F.col("edit") != "D", F.coalesce("other", "role")).alias("new_role"),
                   F.when(F.col("edit") != "D", F.col("text")).alias("new_text")))
    none = F.lit(None).cast("string")
    new = steps.where("edit = 'I'").select("conv_id", "block", "step", "edit", F.lit(None).cast("long").alias("turn"), none.alias("role"),
                                           none.alias("text"), none.alias("fault"), F.col("other").alias("new_role"), F.lit("").alias("new_text"))
    return old.unionByName(new)


REPORT = [("gaps", pa.int64()), ("blank", pa.int64()), ("duplicate", pa.int64()), ("truncated", pa.int64()), ("illegal", pa.int64()),
          ("cost", pa.int64()), ("audit", pa.string()), ("repaired_sha256", pa.string())]


class _Report:
    """The figures of one conversation, from its edits in order."""

    def __init__(self, conv_id):
        self.figures = {"conv_id": conv_id} | {name: 0 for name, _ in REPORT}
        self.audit: list[str] = []
        self.digest = hashlib.sha256()
        self.turns, self.lowest, self.highest, self.before, self.parts = 0, None, None, None, 0

    def add(self, row: dict) -> None:
        edit, figures = row["edit"], self.figures
        self.audit.append(edit)
        figures["cost"] += {"K": KEEP, "R": REROLE, "D": DELETE, "I": INSERT}[edit]
        if row["fault"]:
            figures[row["fault"]] += 1
            figures["cost"] += CUT_OFF * (row["fault"] == "truncated" and edit != "D")
        if edit != "I":
            initial = (row["role"] or "")[:1]
            figures["illegal"] += self.before is not None and self.before + initial not in ("su", "ua", "au")
            self.before = initial
            if row["turn"] is not None and row["turn"] != self.highest:
                self.turns += 1
                self.lowest = row["turn"] if self.lowest is None else self.lowest
                self.highest = row["turn"]
        if edit != "D":
            self.digest.update(f"{chr(10) * (self.parts > 0)}{row['new_role'] or ''}:{row['new_text'] or ''}".encode())
            self.parts += 1

    def row(self) -> dict:
        gaps = self.highest - self.lowest + 1 - self.turns if self.turns else 0
        return self.figures | {"gaps": gaps, "audit": "".join(self.audit), "repaired_sha256": self.digest.hexdigest()}


def repair_report(edits: DataFrame) -> DataFrame:
    """Per conversation: missing turn numbers, faults, neighbours whose roles don't follow each other, and the repair.

    ``audit`` has the initials of all edits, ``repaired_sha256`` is over the
    lines role:text that they leave. A digest takes a conversation's bytes one
    after the other: its edits pass through one task, which holds a batch of
    them at a time.
    """
    key = edits.schema["conv_id"].dataType.simpleString()

    def reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema, open_ = None, None
        for batch in batches:
            schema = schema or pa.schema([("conv_id", batch.schema.field("conv_id").type), *REPORT])
            done = []
            for row in batch.to_pylist():
                if open_ is None or open_.figures["conv_id"] != row["conv_id"]:
                    done += [open_.row()] if open_ else []
                    open_ = _Report(row["conv_id"])
                open_.add(row)
            yield pa.RecordBatch.from_pylist(done, schema)
        if open_:
            yield pa.RecordBatch.from_pylist([open_.row()], schema)

    # Turns come in ascending order, inserted ones between them; a step orders them within their block.
    return (edits.drop("text").repartition("conv_id").sortWithinPartitions("conv_id", "block", "step")
            .mapInArrow(reports, f"conv_id {key}, gaps long, blank long, duplicate long, truncated long, illegal long, "
                                 "cost long, audit string, repaired_sha256 string"))
