"""Gold views against the Python model and hand-made cases."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from feed_tables import rows_of
import model
from reelhouse.functions.rounding import rounded_mean, rounded_rating_mean, span_years
from reelhouse.plans import gold
from reelhouse.plans.silver import Silver
from reelhouse.sources.feeds import read_feeds
from silver_model import Expected, blind


@pytest.fixture(scope="module")
def built(spark, odd_dir):
    return Silver(spark, read_feeds(spark, odd_dir)), Expected(odd_dir)


def facts(e):
    ratings = {r["movie_id"]: r["vote_average"] for r in e.movie_ratings()}
    return {m["movie_id"]: dict(m, vote_average=ratings[m["movie_id"]]) for m in e.movie_infos()}


def summary(rows, f):
    dates = [f[m]["release_date"] for m in rows if f[m]["release_date"] is not None]
    oldest, newest = (min(dates), max(dates)) if dates else (None, None)
    out = {"movie_count": len(rows), "oldest_movie_date": oldest, "newest_movie_date": newest,
           "span": (newest - oldest).days // 365 if dates else None}
    for col, total, avg in [("budget", "total_budget_USD", "average_budget_USD"),
                            ("revenue", "total_revenue_USD", "average_revenue_USD"),
                            ("runtime", "total_runtime_min", "average_runtime_min")]:
        vals = [f[m][col] for m in rows if f[m][col] is not None]
        out[total] = sum(vals) if vals else None
        out[avg] = model.mean_half_away(vals)
    out["average_rating"] = model.rating_mean([f[m]["vote_average"] for m in rows])
    return out


def test_actors_directors_companies(built):
    s, e = built
    f = facts(e)
    people, _ = e.people()
    names = {p["people_id"]: p["people_name"] for p in people}
    by_actor = defaultdict(set)
    for r in e.movie_cast():
        by_actor[r["people_id"]].add(r["movie_id"])
    expected = sorted((dict(summary(list(ms), f), name=names[p]) for p, ms in by_actor.items()), key=repr)
    got = sorted(({**{k: v for k, v in r.items() if k not in ("actor_name", "career_years")},
                   "name": r["actor_name"], "span": r["career_years"]} for r in rows_of(gold.actors(s))), key=repr)
    assert got == expected

    companies, bridge = e.companies()
    cnames = {c["company_id"]: c["company_name"] for c in companies}
    by_company = defaultdict(list)
    for r in bridge:
        by_company[r["company_id"]].append(r["movie_id"])
    expected = sorted((dict(summary(ms, f), name=cnames[c]) for c, ms in by_company.items()), key=repr)
    got = sorted(({**{k: v for k, v in r.items() if k not in ("company_name", "business_years")},
                   "name": r["company_name"], "span": r["business_years"]}
                  for r in rows_of(gold.production_companies(s))), key=repr)
    assert got == expected


def test_directors_count_every_director_row(built):
    s, _ = built
    director_jobs = {r["job_id"] for r in s.jobs.collect() if blind(r["job_name"]) == "director"}
    crew = [r for r in s.movie_crew.collect() if r["job_id"] in director_jobs]
    counts = defaultdict(int)
    for r in crew:
        counts[r["people_id"]] += 1
    names = {r["people_id"]: r["people_name"] for r in s.people.collect()}
    expected = sorted((names[p], n) for p, n in counts.items())
    got = sorted((r["director_name"], r["movie_count"]) for r in gold.directors(s).collect())
    assert got == expected


def test_yearly_summary(built):
    s, e = built
    f = facts(e)
    years = defaultdict(list)
    for m, r in f.items():
        if r["release_date"] is not None:
            years[r["release_date"].year].append(m)
    cast_n, crew_n = defaultdict(int), defaultdict(int)
    for r in e.movie_cast():
        cast_n[r["movie_id"]] += 1
    for r in s.movie_crew.collect():
        crew_n[r["movie_id"]] += 1
    genre_table, genre_bridge = e.id_name("genres", False, "genre")
    gname = {g["genre_id"]: g["genre_name"] for g in genre_table}
    got = {r["release_year"]: r for r in rows_of(gold.yearly_summary(s))}
    assert set(got) == set(years)
    for y, ms in years.items():
        exp = summary(ms, f)
        row = got[y]
        assert row["movie_count"] == exp["movie_count"]
        for k in gold.MEASURE_COLUMNS:
            assert row[k] == exp[k], (y, k)
        for counts, col in [(cast_n, "average_cast_count"), (crew_n, "average_crew_count")]:
            assert row[col] == model.mean_half_away([counts[m] for m in ms if counts[m] > 0]), (y, col)
        tally = defaultdict(int)
        mset = set(ms)
        for link in genre_bridge:
            if link["movie_id"] in mset:
                tally[gname[link["genre_id"]]] += 1
        ranked = sorted(tally.items(), key=lambda kv: (-kv[1], kv[0] is None, kv[0] or ""))
        top = [k for k, _ in ranked[:3]] + [None] * 3
        assert [row["first_genre"], row["second_genre"], row["third_genre"]] == top[:3], y


def dense(values):
    order = sorted({v for v in values if v is not None}, reverse=True)
    rank = {v: i + 1 for i, v in enumerate(order)}
    return [rank[v] if v is not None else len(order) + 1 for v in values]


def test_movies_ranked(built):
    s, e = built
    f = facts(e)
    votes = {r["movie_id"]: r["vote_count"] for r in e.movie_ratings()}
    rows = [f[m] for m in f if votes[m] is not None and votes[m] >= 10]
    budget = [r["budget"] for r in rows]
    revenue = [r["revenue"] for r in rows]
    profit = [r["revenue"] - r["budget"] if r["revenue"] is not None and r["budget"] is not None else None for r in rows]
    rating = [r["vote_average"] for r in rows]
    expected = sorted(zip([r["title"] for r in rows], budget, dense(budget), revenue, dense(revenue),
                          profit, dense(profit), rating, dense(rating)), key=repr)
    got_rows = gold.movies_ranked(s).collect()
    got = sorted((tuple(r) for r in got_rows), key=repr)
    assert got == expected
    revs = [r["revenue_USD"] for r in got_rows]
    non_null = [v for v in revs if v is not None]
    assert non_null == sorted(non_null, reverse=True)


def test_rounding_and_spans(spark):
    df = spark.createDataFrame(
        [("a", 2, 7.25, dt.date(2000, 1, 1)), ("a", 3, 7.2, dt.date(2000, 12, 31)), ("a", None, None, None),
         ("b", None, None, None), ("c", 1, 0.005, dt.date(2000, 1, 1)), ("c", 2, 0.0, dt.date(2001, 1, 1)),
         ("d", -3, 1.0, None), ("d", -4, 2.0, None)],
        "k string, v long, r double, d date")
    got = {r["k"]: r for r in df.groupBy("k").agg(
        F.sum("v").alias("total"), rounded_mean(F.col("v")).alias("mean"),
        rounded_rating_mean(F.col("r")).alias("rating"),
        span_years(F.min("d"), F.max("d")).alias("span")).collect()}
    assert (got["a"]["total"], got["a"]["mean"], got["a"]["span"]) == (5, 3, 1)
    assert got["a"]["rating"] == 7.23
    assert (got["b"]["total"], got["b"]["mean"], got["b"]["rating"], got["b"]["span"]) == (None, None, None, None)
    assert got["c"]["mean"] == 2 and got["c"]["span"] == 1 and got["c"]["rating"] == 0.0
    assert got["d"]["mean"] == -4


def test_language_usage_lists_every_language(built):
    s, e = built
    got = {r["language_id"]: (r["count_original"], r["count_spoken"]) for r in gold.language_usage(s).collect()}
    assert set(got) == e.codes
    orig = defaultdict(int)
    for m in e.movie_infos():
        if m["original_language_id"] is not None:
            orig[m["original_language_id"]] += 1
    spoken = defaultdict(int)
    for r in e.spoken():
        spoken[r["language_id"]] += 1
    assert got == {c: (orig[c], spoken[c]) for c in e.codes}


def test_reports_do_not_depend_on_surrogate_ids(spark, odd_dir):
    keyed = Silver(spark, read_feeds(spark, odd_dir))
    plain = Silver(spark, read_feeds(spark, odd_dir), keyed=False)
    for view in ["actors", "directors", "production_companies", "yearly_summary", "movies_ranked"]:
        a = sorted((tuple(r) for r in gold.VIEW_BUILDERS[view](keyed).collect()), key=repr)
        b = sorted((tuple(r) for r in gold.VIEW_BUILDERS[view](plain).collect()), key=repr)
        assert a == b, view
