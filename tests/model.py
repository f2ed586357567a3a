"""A small, slow, obviously-correct Python model of the warehouse rules.

Tests compare the Spark jobs against it on small inputs. It works on lists of
dicts and uses the standard ``json`` module, so it shares no code with the
library.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import defaultdict

WHOLE = re.compile(r"-?[0-9]+(\.0*)?")
DECIMAL = re.compile(r"-?([0-9]+(\.[0-9]*)?|\.[0-9]+)")
ISO_DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")
LONG_MIN, LONG_MAX = -(2 ** 63), 2 ** 63 - 1
INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


def whole(v, bits=64):
    if v is None:
        return 0
    s = v.strip(" ")
    if s == "":
        return 0
    if not WHOLE.fullmatch(s):
        return None
    n = int(s.split(".")[0])
    lo, hi = (LONG_MIN, LONG_MAX) if bits == 64 else (INT_MIN, INT_MAX)
    return n if lo <= n <= hi else None


def decimal(v):
    if v is None:
        return 0.0
    s = v.strip(" ")
    if s == "":
        return 0.0
    return float(s) if DECIMAL.fullmatch(s) else None


def iso_date(v):
    if v is None or not ISO_DATE.fullmatch(v):
        return None
    try:
        return dt.date.fromisoformat(v)
    except ValueError:
        return None


def type_movie(r):
    t = dict(r)
    t["release_date"] = iso_date(r["release_date"])
    t["budget"] = whole(r["budget"])
    t["revenue"] = whole(r["revenue"])
    t["runtime"] = whole(r["runtime"], 32)
    t["popularity"] = decimal(r["popularity"])
    t["vote_average"] = decimal(r["vote_average"])
    t["vote_count"] = whole(r["vote_count"], 32)
    return t


def _reject_constant(name):
    raise ValueError(name)


def parse_list(text):
    """List of dicts for a good field, None for NULL, 'BAD' for a bad field."""
    if text is None:
        return None
    try:
        value = json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return "BAD"
    if not isinstance(value, list) or not all(isinstance(e, dict) for e in value):
        return "BAD"
    return value


def elements(text):
    v = parse_list(text)
    return [] if v is None or v == "BAD" else v


def json_int(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v if LONG_MIN <= v <= LONG_MAX else None
    if isinstance(v, str) and re.fullmatch(r"[0-9]+", v):
        n = int(v)
        return n if n <= LONG_MAX else None
    return None


def text_of(v):
    """The element value as Spark reads it into a string field."""
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def _key(v):
    return (0,) if v is None else (1, v)


def latest(rows, key, order, columns):
    best = {}
    for r in rows:
        k = r[key]
        rank = tuple(_key(r[c]) for c in order + [c for c in columns if c not in order and c != key])
        if k not in best or rank > best[k][0]:
            best[k] = (rank, r)
    return {k: v[1] for k, v in best.items()}


VERSION = ["updated_at", "delivered_at", "source_file"]


def current_movies(movie_rows):
    typed = [type_movie(r) for r in movie_rows]
    cols = list(movie_rows[0].keys())
    return latest(typed, "id", VERSION, cols)


def current_credits(credit_rows):
    cols = list(credit_rows[0].keys())
    return latest(credit_rows, "movie_id", VERSION, cols)


def number(values):
    return {v: i + 1 for i, v in enumerate(sorted(values))}


def id_name_entities(movies, field, trim=False):
    names = defaultdict(list)
    links = set()
    for mid, m in movies.items():
        for e in elements(m[field]):
            src = json_int(e.get("id"))
            if src is None:
                continue
            name = text_of(e.get("name"))
            if name is not None:
                names[src].append(name.strip(" ") if trim else name)
            else:
                names.setdefault(src, [])
            links.add((mid, src))
    return {k: (min(v) if v else None) for k, v in names.items()}, links


def resolve_chains(pairs):
    edges = {}
    for o, n in pairs:
        if o == n:
            continue
        edges[o] = min(edges.get(o, n), n)
    out = {}
    for start in edges:
        path, seen, cur = [start], {start: 0}, start
        while cur in edges:
            cur = edges[cur]
            if cur in seen:
                cycle = path[seen[cur]:]
                out[start] = (min(cycle), None, True)
                break
            seen[cur] = len(path)
            path.append(cur)
        else:
            out[start] = (cur, len(path) - 1, False)
    return out


def mean_half_away(values):
    vals = [v for v in values if v is not None]
    if not vals:
        return None
    s, n = sum(vals), len(vals)
    q = (2 * abs(s) + n) // (2 * n)
    return -q if s < 0 else q


def rating_mean(values):
    from decimal import Decimal
    vals = [Decimal(repr(v)) for v in values if v is not None]
    if not vals:
        return None
    scaled = sum(vals) * 100 / len(vals)
    q = int((abs(scaled) * 2 + 1) // 2)
    return (-q if scaled < 0 else q) / 100
