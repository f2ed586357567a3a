"""Runnable jobs: each takes a SparkSession and the folder holding the feed tables.

Every job reads the four feed tables (Parquet, ``<folder>/<table>.parquet``)
and returns a DataFrame. Jobs that write (bronze, silver, gold, cascades,
round trips) write into a fresh folder under the session's shared
checkpoint folder and never touch the input folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.plans import analytics, archive, bronze, current, feed_checks, gold, links, round_trip, stored_profile, tagging, warehouse
from reelhouse.plans.silver import Silver
from reelhouse.session import new_work_dir
from reelhouse.sources.feeds import read_feeds, read_table


def _silver(spark: SparkSession, folder: str) -> Silver:
    """Keyed silver: surrogate ids 1..n, as published."""
    return Silver(spark, read_feeds(spark, folder))


def _report_silver(spark: SparkSession, folder: str) -> Silver:
    """Silver with source ids kept as ids, for reports that never show surrogate ids."""
    return Silver(spark, read_feeds(spark, folder), keyed=False)


# ---------------------------------------------------------------- bronze and current
def load_bronze_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Typed bronze movie rows: every delivered row, numbers and dates typed leniently."""
    return bronze.type_movies(read_feeds(spark, folder).movie_feed)


def load_bronze_credits(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze credit rows: every delivered row unchanged, JSON kept as text."""
    return bronze.bronze_credits(read_feeds(spark, folder).credit_feed)


def csv_delivery_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the movie feed as delivery CSV files, read them back and verify nothing changed."""
    return round_trip.csv_round_trip(spark, read_feeds(spark, folder).movie_feed, new_work_dir(spark, "round-trip"))


def movie_feed_csv_load(spark: SparkSession, folder: str) -> DataFrame:
    """Typed movie rows from the archived CSV files, one per record, written as a bronze table."""
    return archive.load_movie_files(spark, read_table(spark, folder, "catalogue_files"), new_work_dir(spark, "archive"))


def build_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Write both raw tables from the archived CSV files; report files, records and irregular records per source file."""
    return archive.build_raw_tables(spark, read_table(spark, folder, "catalogue_files"), new_work_dir(spark, "archive"))


def archive_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Build silver and gold over the live feeds and the archived CSV files; what became of each file's records."""
    return archive.backfill_archive(spark, read_feeds(spark, folder), read_table(spark, folder, "catalogue_files"), new_work_dir(spark, "backfill"))


def typing_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Raw movie values that were present but could not be typed (they would silently become NULL)."""
    return bronze.typing_rejects(read_feeds(spark, folder).movie_feed)


def quarantine_bad_json(spark: SparkSession, folder: str) -> DataFrame:
    """List fields of both feeds that are not JSON arrays of objects."""
    feeds = read_feeds(spark, folder)
    return bronze.quarantine_bad_json(feeds.movie_feed, feeds.credit_feed)


def current_movie_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The current version of every movie, whatever order the records arrived in."""
    return current.current_movie_versions(read_feeds(spark, folder).movie_feed)


def movie_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every movie with its period of validity, written as a table."""
    history = current.movie_version_history(read_feeds(spark, folder).movie_feed)
    path = new_work_dir(spark, "movie-history")
    history.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def current_credit_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The current credits record of every movie."""
    return current.current_credit_versions(read_feeds(spark, folder).credit_feed)


# ---------------------------------------------------------------- feed checks
def profile_raw_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Null, empty, blank, padded and zero counts for every text column of both feeds."""
    feeds = read_feeds(spark, folder)
    return feed_checks.profile_raw_columns(feeds.movie_feed, feeds.credit_feed)


def version_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Movies with two different records stamped with the same update time."""
    return feed_checks.version_conflicts(read_feeds(spark, folder).movie_feed)


def late_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Movie records that arrived after a newer version of the same movie."""
    return feed_checks.late_versions(read_feeds(spark, folder).movie_feed)


def orphan_credits(spark: SparkSession, folder: str) -> DataFrame:
    """Current credit records of movies that never appear in the movie feed."""
    feeds = read_feeds(spark, folder)
    return feed_checks.orphan_credits(current.current_credit_versions(feeds.credit_feed), feeds.movie_feed)


def movies_without_credits(spark: SparkSession, folder: str) -> DataFrame:
    """Current movies for which no credits record was ever delivered."""
    feeds = read_feeds(spark, folder)
    return feed_checks.movies_without_credits(current.current_movie_versions(feeds.movie_feed), feeds.credit_feed)


def delivery_file_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct rows, records and time ranges per delivery file."""
    feeds = read_feeds(spark, folder)
    return feed_checks.delivery_file_stats(feeds.movie_feed, feeds.credit_feed)


def arrival_day_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and distinct records per feed and UTC arrival day."""
    feeds = read_feeds(spark, folder)
    return feed_checks.arrival_day_counts(feeds.movie_feed, feeds.credit_feed)


def unknown_language_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Language codes used by current movies that the language list does not know."""
    return feed_checks.unknown_language_codes(_report_silver(spark, folder))


def unmatched_merge_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Company merge pairs that refer to companies seen in no current movie."""
    return feed_checks.unmatched_merge_ids(_report_silver(spark, folder))


def merge_chain_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """The final surviving company of every merged id, following chains and reporting cycles."""
    return _silver(spark, folder).merge_chains


# ---------------------------------------------------------------- silver tables
def _silver_table(name: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return _silver(spark, folder).table(name)
    job.__name__ = f"silver_{name}"
    job.__doc__ = f"The silver table {name}, built from the feeds in ``folder``."
    return job


silver_movie_infos = _silver_table("movie_infos")
silver_movie_ratings = _silver_table("movie_ratings")
silver_people = _silver_table("people")
silver_departments = _silver_table("departments")
silver_jobs = _silver_table("jobs")
silver_movie_crew = _silver_table("movie_crew")
silver_movie_cast = _silver_table("movie_cast")
silver_genres = _silver_table("genres")
silver_movie_genres = _silver_table("movie_genres")
silver_keywords = _silver_table("keywords")
silver_movie_keywords = _silver_table("movie_keywords")
silver_prod_companies = _silver_table("prod_companies")
silver_movie_prod_companies = _silver_table("movie_prod_companies")
silver_countries = _silver_table("countries")
silver_movie_prod_countries = _silver_table("movie_prod_countries")
silver_languages = _silver_table("languages")
silver_movie_spoken_languages = _silver_table("movie_spoken_languages")


def _materialized_silver(spark: SparkSession, folder: str, label: str) -> dict[str, DataFrame]:
    """The twenty silver tables written once under a fresh work folder and read back."""
    return warehouse.materialize_silver(spark, read_feeds(spark, folder), new_work_dir(spark, label))


def key_violation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Violations per primary and foreign key check of the silver layer (41 checks)."""
    return warehouse.check_keys(_materialized_silver(spark, folder, "key-report"))


def build_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Write, check and publish the twenty silver tables; report their sizes."""
    return warehouse.build_silver(spark, read_feeds(spark, folder), new_work_dir(spark, "warehouse"))


def build_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Register the seven gold views over silver; report their sizes."""
    return warehouse.build_gold(spark, _materialized_silver(spark, folder, "gold"))


def rebuild_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild bronze, quarantine, current versions, silver and gold; report every object written."""
    return warehouse.rebuild_warehouse(spark, read_feeds(spark, folder), new_work_dir(spark, "warehouse"))


def published_warehouse_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, nulls and distinct values of every published column, read in a session that did not build the warehouse."""
    output_root = new_work_dir(spark, "warehouse")
    warehouse.rebuild_warehouse(spark, read_feeds(spark, folder), output_root)
    return stored_profile.profile_warehouse(spark.newSession(), output_root)


def cascade_delete_language(spark: SparkSession, folder: str, code: str = "fr") -> DataFrame:
    """Delete a language from silver with everything that depends on it; sizes before and after."""
    out = new_work_dir(spark, "cascade")
    tables = warehouse.materialize_silver(spark, read_feeds(spark, folder), out + "/base")
    return warehouse.cascade_delete_language(spark, tables, code, out)


def cascade_update_language(spark: SparkSession, folder: str, old: str = "xx", new: str = "zz") -> DataFrame:
    """Rename a language code everywhere it is referenced; rows changed per table."""
    out = new_work_dir(spark, "cascade")
    tables = warehouse.materialize_silver(spark, read_feeds(spark, folder), out + "/base")
    return warehouse.cascade_update_language(spark, tables, old, new, out)


# ---------------------------------------------------------------- gold views
def actor_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Career statistics per actor (gold view actors)."""
    return gold.actors(_report_silver(spark, folder))


def director_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Career statistics per main director (gold view directors)."""
    return gold.directors(_report_silver(spark, folder))


def company_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics per production company after merging (gold view production_companies)."""
    return gold.production_companies(_report_silver(spark, folder))


def language_usage(spark: SparkSession, folder: str) -> DataFrame:
    """How often each listed language is an original or a spoken language (gold view)."""
    return gold.language_usage(_report_silver(spark, folder))


def country_movie_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Movies per production country (gold view production_countries)."""
    return gold.production_countries(_report_silver(spark, folder))


def yearly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Volumes, money, runtime, ratings, credit sizes and top genres per release year (gold view)."""
    return gold.yearly_summary(_report_silver(spark, folder))


def movies_ranked(spark: SparkSession, folder: str) -> DataFrame:
    """Movies with at least ten votes ranked by budget, revenue, profit and rating (gold view)."""
    return gold.movies_ranked(_report_silver(spark, folder))


def genre_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics per genre in the shape of the company view."""
    return gold.genre_summary(_report_silver(spark, folder))


def genre_yearly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Movie counts per release year and genre name."""
    return gold.genre_yearly_counts(_report_silver(spark, folder))


# ---------------------------------------------------------------- analytics
def keyword_yearly_top3(spark: SparkSession, folder: str) -> DataFrame:
    """The three most frequent keywords of each release year."""
    return analytics.keyword_yearly_top3(_report_silver(spark, folder))


def company_yearly_top3(spark: SparkSession, folder: str) -> DataFrame:
    """The three most frequent companies of each release year."""
    return analytics.company_yearly_top3(_report_silver(spark, folder))


def country_yearly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Movies per production country and release year."""
    return analytics.country_yearly_counts(_report_silver(spark, folder))


def box_office_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Movie counts, budgets and revenues by release year, genre and country, with every subtotal."""
    return analytics.box_office_cube(_report_silver(spark, folder))


def actor_director_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Movies each actor made with each director."""
    return analytics.actor_director_pairs(_report_silver(spark, folder))


def movie_credit_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Cast and crew sizes of every movie, as credit rows and as distinct people."""
    return analytics.movie_credit_sizes(_report_silver(spark, folder))


def department_job_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Crew credits, movies and people per department and job."""
    return analytics.department_job_counts(_report_silver(spark, folder))


def movie_profile_wide(spark: SparkSession, folder: str) -> DataFrame:
    """One denormalized row per movie with its genres, companies, countries, languages and directors, written as a table."""
    path = new_work_dir(spark, "movie-profile")
    analytics.movie_profile_wide(_report_silver(spark, folder)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def language_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How often each original language goes with each spoken language."""
    return analytics.language_pair_counts(_report_silver(spark, folder))


def top_revenue_movies_per_genre(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest-grossing movies of each genre."""
    return analytics.top_revenue_movies_per_genre(_report_silver(spark, folder))


def company_name_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Companies whose names match apart from case and accents, with a proposed survivor."""
    return analytics.company_name_duplicates(_report_silver(spark, folder))


def person_gender_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """People whose credits disagree on gender, with the gender kept."""
    return analytics.person_gender_conflicts(_report_silver(spark, folder))


def approx_distinct_people_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct credited people per release year (HyperLogLog++)."""
    return analytics.approx_distinct_people_per_year(_report_silver(spark, folder))


def approx_budget_quantiles_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile budget per release year."""
    return analytics.approx_budget_quantiles_per_year(_report_silver(spark, folder))


def approx_top_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Keywords attached to at least half a percent of all movie-keyword links."""
    return analytics.approx_top_keywords(_report_silver(spark, folder))


# ---------------------------------------------------------------- links between movies and people
def actor_separation(spark: SparkSession, folder: str, start: int | None = None) -> DataFrame:
    """Degrees of separation of every actor from one person, by default the one with the most movies."""
    silver = _report_silver(spark, folder)
    degrees = links.degrees_of_separation(spark, silver.movie_cast, start)
    return degrees.join(silver.people.select("people_id", "people_name"), "people_id").select(
        F.col("people_id").alias("people_id_old"), "people_name", "degrees")


def similar_movies(spark: SparkSession, folder: str) -> DataFrame:
    """The ten movies most similar to each movie by their keywords, rare keywords counting more."""
    silver = _report_silver(spark, folder)
    found = links.most_similar(spark, silver.movie_keywords.select(F.col("movie_id").alias("item"), F.col("keyword_id").alias("feature")),
                               silver.current_movies.count())
    return found.select(F.col("item").alias("movie_id_old"), F.col("similar").alias("similar_id_old"), "position", "similarity")


def missing_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Keywords that a movie's title, tagline or overview mentions but its keyword list lacks."""
    silver = _report_silver(spark, folder)
    found = tagging.missing_keywords(silver.movie_infos, silver.keywords, silver.movie_keywords)
    return found.select(F.col("movie_id").alias("movie_id_old"), F.col("keyword_id").alias("keyword_id_old"), "mention_count")


def estimated_revenues(spark: SparkSession, folder: str) -> DataFrame:
    """Every movie's revenue and an estimate of it that doesn't rest on the revenue itself."""
    return analytics.estimated_revenues(_report_silver(spark, folder))
