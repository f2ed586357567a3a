"""Feed-level jobs against reference SQL run by DuckDB over the same tables."""

import datetime as dt
import math
import os

import duckdb
import pytest

from feed_tables import data_root
from reelhouse import jobs
from reelhouse.plans import bronze, current, feed_checks, silver

CASES = [
    ("load_bronze_movies", jobs.load_bronze_movies, bronze.LOAD_BRONZE_MOVIES_SQL),
    ("load_bronze_credits", jobs.load_bronze_credits, bronze.LOAD_BRONZE_CREDITS_SQL),
    ("typing_rejects", jobs.typing_rejects, bronze.TYPING_REJECTS_SQL),
    ("current_movie_versions", jobs.current_movie_versions, current.CURRENT_MOVIE_VERSIONS_SQL),
    ("current_credit_versions", jobs.current_credit_versions, current.CURRENT_CREDIT_VERSIONS_SQL),
    ("profile_raw_columns", jobs.profile_raw_columns, feed_checks.PROFILE_RAW_COLUMNS_SQL),
    ("version_conflicts", jobs.version_conflicts, feed_checks.VERSION_CONFLICTS_SQL),
    ("late_versions", jobs.late_versions, feed_checks.LATE_VERSIONS_SQL),
    ("orphan_credits", jobs.orphan_credits, feed_checks.ORPHAN_CREDITS_SQL),
    ("movies_without_credits", jobs.movies_without_credits, feed_checks.MOVIES_WITHOUT_CREDITS_SQL),
    ("delivery_file_stats", jobs.delivery_file_stats, feed_checks.DELIVERY_FILE_STATS_SQL),
    ("arrival_day_counts", jobs.arrival_day_counts, feed_checks.ARRIVAL_DAY_COUNTS_SQL),
    ("merge_chain_resolution", jobs.merge_chain_resolution, silver.MERGE_CHAIN_RESOLUTION_SQL),
    ("silver_languages", jobs.silver_languages, silver.SILVER_LANGUAGES_SQL),
]


def normal(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    return v


def duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ["movie_feed", "credit_feed", "language_codes", "company_merges"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return [tuple(normal(v) for v in r) for r in con.execute(sql).fetchall()]


@pytest.mark.parametrize("folder_name", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_equals_reference_sql(spark, folder_name, name, job, sql):
    folder = os.path.join(data_root(), folder_name)
    got = sorted((tuple(normal(v) for v in r) for r in job(spark, folder).collect()), key=repr)
    expected = sorted(duck(folder, sql), key=repr)
    assert len(got) == len(expected)
    assert got == expected


def test_chain_sql_on_made_up_cycles(spark):
    """The recursive SQL and the job agree on chains, a cycle, a tail into it and repeats."""
    import model
    pairs = [(1, 2), (2, 3), (10, 11), (11, 10), (12, 10), (20, 20), (30, 31), (30, 29), (40, 41), (40, 41)]
    con = duckdb.connect()
    con.execute("CREATE TABLE company_merges (old_id BIGINT, new_id BIGINT, note VARCHAR)")
    con.executemany("INSERT INTO company_merges VALUES (?, ?, NULL)", pairs)
    got = {r[0]: (r[1], r[2], r[3]) for r in con.execute(silver.MERGE_CHAIN_RESOLUTION_SQL).fetchall()}
    assert got == model.resolve_chains(pairs)
