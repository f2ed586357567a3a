"""Physical plans: no Python in the SQL path, no all-pairs joins, filters pushed to the scans."""

import re

import pytest
from pyspark.sql import functions as F

from reelhouse import jobs
from reelhouse.operators.numbering import number_rows
from reelhouse.plans import gold
from reelhouse.plans.silver import Silver
from reelhouse.sources.feeds import read_feeds

PLAN_JOBS = ["current_movie_versions", "quarantine_bad_json", "late_versions", "actor_summary",
             "director_summary", "company_summary", "yearly_summary", "movies_ranked", "language_usage",
             "country_movie_counts", "keyword_yearly_top3", "top_revenue_movies_per_genre",
             "actor_director_pairs", "movie_profile_wide", "silver_movie_cast", "silver_people"]

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_no_python_udf_or_cartesian_product(spark, odd_dir, name):
    plan = executed_plan(getattr(jobs, name)(spark, odd_dir))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def test_vote_filter_reaches_the_scan(spark, odd_dir):
    plan = executed_plan(gold.movies_ranked(Silver(spark, read_feeds(spark, odd_dir), keyed=False)))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(vote_count,10\)", plan)


def test_scans_read_only_needed_columns(spark, odd_dir):
    plan = executed_plan(jobs.country_movie_counts(spark, odd_dir))
    for schema in re.findall(r"ReadSchema: (struct<[^ ]*>)", plan):
        assert "overview" not in schema and "keywords" not in schema


def test_top_k_per_group_is_limited_before_the_shuffle(spark, odd_dir):
    plan = executed_plan(jobs.top_revenue_movies_per_genre(spark, odd_dir))
    assert "WindowGroupLimit" in plan


def test_numbering_avoids_a_single_partition(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 100003).alias("v")).distinct()
    numbered = number_rows(df, "v", "n", rows_per_range=500)
    plan = executed_plan(numbered)
    assert "SinglePartition" not in plan
    assert numbered.agg(F.min("n"), F.max("n"), F.count_distinct("n")).first() == (1, df.count(), df.count())


def test_reports_by_source_id_write_no_people_table(spark, odd_dir):
    silver = Silver(spark, read_feeds(spark, odd_dir), keyed=False)
    assert silver.movie_cast.columns == ["movie_id", "people_id", "character_name"]
    assert "people" not in silver.__dict__
