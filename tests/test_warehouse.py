"""Warehouse properties: gap-free ids, reruns, partitioning, cascades, publication."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from reelhouse.plans import warehouse
from reelhouse.plans.silver import SILVER_TABLES, Silver
from reelhouse.sources.feeds import Feeds, read_feeds

SURROGATE_KEYS = {"movie_infos": "movie_id", "people": "people_id", "genres": "genre_id",
                  "keywords": "keyword_id", "prod_companies": "company_id", "departments": "department_id",
                  "jobs": "job_id"}


def canon(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def built(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="wh-")
    return warehouse.materialize_silver(spark, read_feeds(spark, odd_dir), out)


def test_surrogate_ids_run_one_to_n(built):
    for table, col in SURROGATE_KEYS.items():
        ids = sorted(r[0] for r in built[table].select(col).collect())
        assert ids == list(range(1, len(ids) + 1)), table


def test_every_key_holds(built):
    report = {r["check_name"]: r["violations"] for r in warehouse.check_keys(built).collect()}
    assert len(report) == 41
    assert set(report.values()) == {0}


def test_rebuild_gives_identical_tables(spark, odd_dir, built):
    again = warehouse.materialize_silver(spark, read_feeds(spark, odd_dir), tempfile.mkdtemp(prefix="wh-"))
    for t in SILVER_TABLES:
        assert canon(again[t]) == canon(built[t]), t


def test_result_does_not_depend_on_partitioning(spark, odd_dir, built):
    feeds = read_feeds(spark, odd_dir)
    shuffled = Feeds(feeds.movie_feed.repartition(7, F.rand(1)), feeds.credit_feed.repartition(3, F.rand(2)),
                     feeds.language_codes, feeds.company_merges.repartition(2))
    again = Silver(spark, shuffled)
    for t in ["movie_infos", "people", "movie_cast", "movie_crew", "prod_companies", "movie_prod_companies"]:
        assert canon(again.table(t)) == canon(built[t]), t


def test_cascade_delete_language_leaves_no_orphans(spark, built):
    out = tempfile.mkdtemp(prefix="cascade-")
    report = {r["table_name"]: (r["rows_before"], r["rows_after"])
              for r in warehouse.cascade_delete_language(spark, built, "fr", out).collect()}
    assert len(report) == 20
    fr_movies = {r["movie_id"] for r in built["movie_infos"].where("original_language_id = 'fr'").collect()}
    assert fr_movies
    assert report["languages"] == (built["languages"].count(), built["languages"].count() - 1)
    assert report["movie_infos"][1] == report["movie_infos"][0] - len(fr_movies)
    for child in ["movie_ratings", "movie_cast", "movie_crew", "movie_genres", "movie_keywords"]:
        kept = built[child].where(~F.col("movie_id").isin(list(fr_movies))).count()
        assert report[child][1] == kept, child
    spoken = built["movie_spoken_languages"]
    kept = spoken.where(~F.col("movie_id").isin(list(fr_movies)) & (F.col("language_id") != "fr")).count()
    assert report["movie_spoken_languages"][1] == kept
    for untouched in ["people", "genres", "keywords", "prod_companies", "countries", "jobs"]:
        assert report[untouched][0] == report[untouched][1]


def test_cascade_update_language(spark, built):
    out = tempfile.mkdtemp(prefix="cascade-")
    changed = {r["table_name"]: r["rows_changed"] for r in
               warehouse.cascade_update_language(spark, built, "xx", "zz", out).collect()}
    assert len(changed) == 20
    assert changed["languages"] == 1
    assert changed["movie_infos"] == built["movie_infos"].where("original_language_id = 'xx'").count()
    assert changed["movie_spoken_languages"] == built["movie_spoken_languages"].where("language_id = 'xx'").count()
    assert all(v == 0 for t, v in changed.items()
               if t not in ("languages", "movie_infos", "movie_spoken_languages"))
    with pytest.raises(ValueError):
        warehouse.cascade_update_language(spark, built, "xx", "en", out)


def test_build_refuses_to_publish_broken_keys(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="pub-")
    feeds = read_feeds(spark, odd_dir)
    manifest = {r["table_name"]: r["row_count"] for r in warehouse.build_silver(spark, feeds, out).collect()}
    assert len(manifest) == 20
    assert os.path.isdir(warehouse.published_path(spark, out, "silver"))
    tables = warehouse.read_silver(spark, warehouse.published_path(spark, out, "silver"))
    broken = dict(tables)
    broken["movie_cast"] = tables["movie_cast"].unionByName(tables["movie_cast"].limit(1))
    report = {r["check_name"]: r["violations"] for r in warehouse.check_keys(broken).collect()}
    assert report["pk:movie_cast"] == 2
    with pytest.raises(warehouse.KeyViolation):
        warehouse.raise_on_violations(warehouse.check_keys(broken))


def test_a_later_session_opens_the_published_gold_views(spark, built):
    root = tempfile.mkdtemp(prefix="published-")
    for name, table in built.items():
        table.write.parquet(f"{root}/silver/{name}")
    warehouse.publish(spark, root, "silver", "first", f"{root}/silver")
    later = spark.newSession()
    views = warehouse.open_warehouse(later, root)
    assert len(views) == 7
    expected = warehouse.gold.VIEW_BUILDERS["yearly_summary"](warehouse.SilverTables(built))
    assert canon(later.sql("SELECT * FROM yearly_summary")) == canon(expected)


def test_people_per_year_are_estimated_over_all_credits(built):
    from reelhouse.plans.analytics import approx_distinct_people_per_year
    years = {r["movie_id"]: r["release_date"].year for r in built["movie_infos"].where("release_date is not null").collect()}
    people, movies = {}, {}
    for table in ("movie_cast", "movie_crew"):
        for r in built[table].select("movie_id", "people_id").collect():
            if r["movie_id"] in years:
                people.setdefault(years[r["movie_id"]], set()).add(r["people_id"])
                movies.setdefault(years[r["movie_id"]], set()).add(r["movie_id"])
    got = {r["release_year"]: r for r in approx_distinct_people_per_year(warehouse.SilverTables(built)).collect()}
    assert {y: r["movie_count"] for y, r in got.items()} == {y: len(m) for y, m in movies.items()}
    assert all(abs(got[y]["people_estimate"] - len(p)) <= max(1, 0.1 * len(p)) for y, p in people.items())
