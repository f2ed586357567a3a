"""Vector codes against plain integer arithmetic over all entries in every round."""

import hashlib
import math
import random

import numpy as np
import pytest

from reelhouse.llm.vector_codes import Codebooks, code_report, compress_vectors, nearest_entries

SCHEMA = "vec_id long, embedding array<float>, label int, codes string, bounds int"


def plain_codes(rows, parts, entries, rounds):
    """(codes and errors by id, codebooks) worked out entry by entry."""
    kept = {i: [math.floor(1024 * float(np.float32(x))) for x in v] for i, v, *_ in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    width = len(next(iter(kept.values()))) // parts
    cut = {i: [v[p * width:(p + 1) * width] for p in range(parts)] for i, v in kept.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def assign():
        found = {}
        for i, own in cut.items():
            ranked = [min((sum((a - b) ** 2 for a, b in zip(own[p], entry)), k) for k, entry in enumerate(books[p]))
                      for p in range(parts)]
            found[i] = [k for _, k in ranked], sum(d for d, _ in ranked)
        return found

    for _ in range(rounds):
        found = assign()
        for p in range(parts):
            for k in range(len(books[p])):
                if own := [cut[i][p] for i in cut if found[i][0][p] == k]:
                    books[p][k] = [sum(x) // len(own) for x in zip(*own)]
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return {i: ("".join(f"{k:02x}" for k in code), error) for i, (code, error) in assign().items()}, digest


def made_up_vectors(seed, n, width=8):
    """Clustered vectors, with repeated ones, a constant one and unusable ones."""
    draw = random.Random(seed)
    centres = [[draw.gauss(0, 1) for _ in range(width)] for _ in range(9)]
    rows = [(i, [c + draw.gauss(0, 0.2) for c in draw.choice(centres)], draw.choice([0, 1, None]), "x", 1) for i in range(n)]
    rows += [(n + i, rows[3][1], 2, "x", 1) for i in range(5)] + [(n + 5, [0.0] * width, None, "x", 1)]
    bad = [None, [None] * width, [float("nan")] + [0.0] * (width - 1), [float("inf")] * width]
    return rows + [(-1 - i, v, 0, "x", 1) for i, v in enumerate(bad)]


@pytest.mark.parametrize("entries", [1, 20, 256])
def test_codes_equal_plain_arithmetic(spark, entries):
    rows = made_up_vectors(entries, 150)
    codes, books = compress_vectors(spark, spark.createDataFrame(rows, SCHEMA).repartition(5), entries=entries)
    want, digest = plain_codes(rows, 4, entries, 4)
    report = {r["vec_id"]: r for r in code_report(spark, codes, books).collect()}
    assert {i: (r["code"], r["error"]) for i, r in report.items()} == want
    assert {r["codebooks_sha256"] for r in report.values()} == {digest}
    labels = {i: label for i, _, label, *_ in rows}
    for i, r in report.items():
        assert r["label_error"] == sum(e for j, (_, e) in want.items() if labels[j] == labels[i])


def test_bounds_spare_most_distances():
    """Later rounds return what a full comparison returns."""
    draw = np.random.default_rng(5)
    parts = np.floor(draw.normal(0, 300, (3000, 4)))
    books = Codebooks.start(parts[:64], 1)
    known = ()
    for _ in range(5):
        code, square, bounds, stamps = nearest_entries(parts, books, 0, *known)
        full = ((parts[:, None] - books.entries[0][None]) ** 2).sum(axis=2)
        assert (code == full.argmin(axis=1)).all() and (square == full.min(axis=1)).all()
        known = (code, bounds, stamps)
        books = books.next_round({(0, int(k)): (int((code == k).sum()), [int(x) for x in parts[code == k].sum(axis=0)])
                                  for k in np.unique(code)})
    assert (stamps < 4).mean() > 0.3


def test_no_usable_vectors(spark):
    for rows in ([], [(1, None, 3, "x", 1)]):
        codes, books = compress_vectors(spark, spark.createDataFrame(rows, SCHEMA))
        assert books is None and code_report(spark, codes, books).count() == 0


def test_vectors_of_different_lengths_are_an_error(spark):
    rows = [(1, [0.0] * 8, 0, "x", 1), (2, [0.0] * 4, 0, "x", 1)]
    with pytest.raises(ValueError):
        compress_vectors(spark, spark.createDataFrame(rows, SCHEMA))
