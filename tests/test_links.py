"""Separation and similarity against plain searches, and column profiles."""

import math
import random

import pytest
from reelhouse.plans.stored_profile import profile_columns


def plain_degrees(cast, start):
    movies, people = {}, {}
    for movie, person in cast:
        movies.setdefault(movie, set()).add(person)
        people.setdefault(person, set()).add(movie)
    degrees, frontier = {start: 0}, [start]
    while frontier:
        frontier = {q for p in frontier for m in people.get(p, ()) for q in movies[m] if q not in degrees}
        degrees |= dict.fromkeys(frontier, max(degrees.values()) + 1)
    return {p: degrees.get(p) for p in people}


def plain_lists(links, n_items):
    features = {}
    for item, feature in links:
        features.setdefault(item, set()).add(feature)
    holders = {}
    for own in features.values():
        for f in own:
            holders[f] = holders.get(f, 0) + 1
    weight = {f: math.log(n_items / n) ** 2 for f, n in holders.items()}
    norm = {i: sum(weight[f] for f in own) for i, own in features.items()}
    lists = {}
    for i in features:
        scores = [(-sum(weight[f] for f in features[i] & features[j]) / math.sqrt(norm[i] * norm[j]), j)
                  for j in features if j != i and norm[i] and norm[j]]
        lists[i] = [(j, -s) for s, j in sorted(scores)[:10] if s < 0]
    return lists


def test_column_profile(spark):
    rows = [(1, "a", None, 1.5), (2, "A", None, 1.5), (3, "a ", None, None), (4, None, None, 0.0), (5, "a", None, 2.0)]
    df = spark.createDataFrame(rows, "id long, s string, n int, d double")
    found = {(r[0], r[1], r[2]): tuple(r)[3:] for r in profile_columns({("x", "t"): df, ("y", "e"): df.select("id").limit(0)}).collect()}
    assert found == {("x", "t", "id"): (5, 0, 5), ("x", "t", "s"): (5, 1, 3), ("x", "t", "n"): (5, 5, 0), ("x", "t", "d"): (5, 1, 3),
                     ("y", "e", "id"): (0, 0, 0)}


def test_profile_moves_whole_numbers_as_they_are(spark):
    df = spark.createDataFrame([(1, "a"), (1, None), (None, "A")], "id long, name string")
    profile = profile_columns({("x", "t"): df})
    assert "hashpartitioning(column#" in profile._jdf.queryExecution().executedPlan().toString()
    assert sorted(tuple(r)[2:] for r in profile.collect()) == [("id", 3, 1, 1), ("name", 3, 1, 2)]
