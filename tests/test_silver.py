"""Silver tables against the Python model, on the small copy with odd rows."""

import pytest

from feed_tables import rows_of
import model
from reelhouse.plans.silver import Silver, repeats_person
from reelhouse.sources.feeds import read_feeds
from silver_model import Expected


@pytest.fixture(scope="module")
def built(spark, odd_dir):
    return Silver(spark, read_feeds(spark, odd_dir)), Expected(odd_dir)


def as_set(rows):
    return sorted((tuple(sorted(r.items())) for r in rows), key=repr)


def check(df, expected):
    got = rows_of(df)
    assert len(got) == len(expected)
    assert as_set(got) == as_set(expected)


def test_movie_infos_and_ratings(built):
    s, e = built
    check(s.movie_infos, e.movie_infos())
    check(s.movie_ratings, e.movie_ratings())


@pytest.mark.parametrize("field,prefix,trim", [("genres", "genre", False), ("keywords", "keyword", True)])
def test_id_name_entities(built, field, prefix, trim):
    s, e = built
    table, bridge = e.id_name(field, trim, prefix)
    check(getattr(s, f"{prefix}s"), table)
    check(getattr(s, f"movie_{prefix}s"), bridge)


def test_companies_after_merging(built):
    s, e = built
    table, bridge = e.companies()
    check(s.prod_companies, table)
    check(s.movie_prod_companies, bridge)


def test_countries_and_spoken_languages(built):
    s, e = built
    table, bridge = e.countries()
    check(s.countries, table)
    check(s.movie_prod_countries, bridge)
    check(s.movie_spoken_languages, e.spoken())


def test_people(built):
    s, e = built
    people, _ = e.people()
    check(s.people, people)


def test_movie_cast(built):
    s, e = built
    check(s.movie_cast, e.movie_cast())


def test_departments_and_jobs(built):
    s, e = built
    check(s.departments, e.dictionary("department"))
    check(s.jobs, e.dictionary("job"))
    assert s.movie_crew.count() > 0


def test_merge_chains(built):
    s, e = built
    got = {r["old_id"]: (r["final_id"], r["hops"], r["in_cycle"]) for r in s.merge_chains.collect()}
    assert got == model.resolve_chains(e.merges)


def test_lists_that_repeat_a_person_are_told_apart(spark):
    lists = [["7", "8"], ["7", "07"], ["x", None], []]
    rows = spark.createDataFrame([(i, [(p,) for p in ids]) for i, ids in enumerate(lists)], "i int, el array<struct<id string>>")
    assert [r[0] for r in rows.orderBy("i").select(repeats_person(rows["el"])).collect()] == [False, True, True, False]
