"""Repaired conversations against a plain search over all edits. All turns here are made up for the test."""

import hashlib
import random
import re
import sys
from functools import cache

import pytest

import reelhouse.llm.turn_repair as turn_repair
from reelhouse.llm.turn_repair import repair_conversations, repair_report

ROWS = "conv_id long, turn long, role string, text string, place string, fault int"
SOUND = re.compile(r"(s?(ua)+)?")


def plain_repair(rows):
    """The report of one conversation, whose rows are (turn, role, text) in order."""
    faults, seen = [], set()
    for _, role, text in rows:
        solid = (text or "").rstrip(" \t\n\v\f\r")
        faults.append("blank" if not solid else "duplicate" if (role, text) in seen else "truncated" if solid[-1] not in ".!?" else None)
        seen.add((role, text))

    def allowed(before, role):
        return {"": "su", "s": "u", "u": "a", "a": "u"}[before].find(role) >= 0 and role in tuple("sua")

    @cache
    def best(i, before, inserted):
        """(cost, edits, repaired) of the rest, if ``before`` is the last role's initial."""
        ways = [(0, "", ())] if i == len(rows) and before in ("", "a") else []
        for role in ("user", "assistant"):
            if inserted < 3 and allowed(before, role[0]):
                ways.append(after("I", 3, (f"{role}:",), best(i, role[0], inserted + 1)))
        if i < len(rows):
            _, role, text = rows[i]
            ways.append(after("D", 4, (), best(i + 1, before, 0)))
            if faults[i] not in ("blank", "duplicate"):
                extra = 3 * (faults[i] == "truncated")
                for new, edit, cost in ((role or "", "K", 0), ("user", "R", 3), ("assistant", "R", 3)):
                    if new and allowed(before, new[0]):
                        ways.append(after(edit, cost + extra, (f"{new}:{text or ''}",), best(i + 1, new[0], 0)))
        return min(ways, default=(10 ** 9, "", ()))

    def after(edit, cost, repaired, rest):
        return cost + rest[0], edit + rest[1], repaired + rest[2]

    sys.setrecursionlimit(20_000)
    cost, audit, repaired = best(0, "", 0)
    assert SOUND.fullmatch("".join(r[0] for r in repaired))
    initials = [(r or "")[:1] for _, r, _ in rows]
    turns = {t for t, *_ in rows if t is not None}
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, faults.count("blank"), faults.count("duplicate"),
            faults.count("truncated"), sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit,
            hashlib.sha256("\n".join(repaired).encode()).hexdigest())


def made_up(seed, conversations, length):
    draw = random.Random(seed)
    return [(c, draw.choice([t, t, t, t + 1, None]), draw.choice(["user", "assistant", "user", "assistant", "system", "tool", None, ""]),
             draw.choice([f"Yes {t}.", f"No {t}!", "Same.", f"cut {t}", " \n", None, "Why? "]), "x", 1)
            for c in range(conversations) for t in range(draw.randrange(1, length))]


def in_order(rows):
    by = {}
    for conv, *turn, _, _ in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] is not None, r[2] or "", r[3] is not None, r[3] or "")):
        by.setdefault(conv, []).append(tuple(turn))
    return by


@pytest.mark.parametrize("block", [512, 3])
def test_repairs_equal_a_plain_search(spark, monkeypatch, block):
    """Small blocks need guessed vectors and passes that mend them."""
    monkeypatch.setattr(turn_repair, "BLOCK", block)
    rows = made_up(block, 60 if block > 3 else 25, 12 if block > 3 else 40)
    edits = repair_conversations(spark, spark.createDataFrame(rows, ROWS).repartition(5))
    found = {r["conv_id"]: tuple(r)[1:] for r in repair_report(edits).collect()}
    assert found == {c: plain_repair(tuple(turns)) for c, turns in in_order(rows).items()}


def test_blocks_that_hold_no_sound_turn(spark, monkeypatch):
    """Blocks of deleted turns hand on the state before them, so it settles one block a pass."""
    monkeypatch.setattr(turn_repair, "BLOCK", 2)
    rows = [(1, 0, "user", "Hi.", "x", 1)] + [(1, t, "user", "", "x", 1) for t in range(1, 9)] + [(1, 9, "assistant", "Yes.", "x", 1)]
    found = repair_report(repair_conversations(spark, spark.createDataFrame(rows, ROWS))).first()
    assert tuple(found)[1:] == plain_repair(tuple(in_order(rows)[1]))


def test_no_conversations_and_none_without_id(spark):
    assert repair_report(repair_conversations(spark, spark.createDataFrame([], ROWS))).count() == 0
    rows = [(None, 1, "user", "Hi.", "x", 1), (None, 2, "assistant", "a" * 200_000 + ".", "x", 1)]
    assert repair_report(repair_conversations(spark, spark.createDataFrame(rows, ROWS))).first()["audit"] == "KK"
