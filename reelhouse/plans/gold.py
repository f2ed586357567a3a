"""Gold layer: analytical views over the silver tables.

Each view is a function of a :class:`~reelhouse.plans.silver.Silver`-like
object (anything with the silver tables as attributes) that returns a lazy
DataFrame. Aggregation always happens on ids before names are joined, so
namesakes stay apart and the wide name columns never go through a shuffle.
Means use exact integer arithmetic (:mod:`reelhouse.functions.rounding`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.rounding import rounded_mean, rounded_ratio, rounded_rating_mean, span_years
from reelhouse.operators.dictionary import blind
from reelhouse.operators.numbering import dense_ranks

MEASURE_COLUMNS = ["total_budget_USD", "average_budget_USD", "total_revenue_USD", "average_revenue_USD",
                   "total_runtime_min", "average_runtime_min", "average_rating"]

# Job name that marks a main director (compared case- and accent-blind).
DIRECTOR_JOB = "Director"

GOLD_VIEWS = ["actors", "directors", "production_companies", "language_usage",
              "production_countries", "yearly_summary", "movies_ranked"]


def measures() -> list:
    """The shared money, runtime and rating aggregates, in view column order."""
    return [
        F.sum("budget").cast("long").alias("total_budget_USD"),
        rounded_mean(F.col("budget")).alias("average_budget_USD"),
        F.sum("revenue").cast("long").alias("total_revenue_USD"),
        rounded_mean(F.col("revenue")).alias("average_revenue_USD"),
        F.sum("runtime").cast("long").alias("total_runtime_min"),
        rounded_mean(F.col("runtime")).alias("average_runtime_min"),
        rounded_rating_mean(F.col("vote_average")).alias("average_rating"),
    ]


def movie_facts(silver) -> DataFrame:
    """One row per movie with its date, money, runtime and rating."""
    ratings = silver.movie_ratings.select("movie_id", "vote_average")
    return (silver.movie_infos.select("movie_id", "release_date", "budget", "revenue", "runtime")
            .join(ratings, "movie_id", "left"))


def entity_summary(rows: DataFrame, facts: DataFrame, key: str, span_name: str) -> DataFrame:
    """Career-style statistics per ``key`` over (key, movie_id) rows joined to movie facts."""
    joined = rows.join(facts, "movie_id", "left")
    return joined.groupBy(key).agg(
        F.count(F.lit(1)).alias("movie_count"),
        F.min("release_date").alias("oldest_movie_date"),
        F.max("release_date").alias("newest_movie_date"),
        *measures(),
    ).withColumn(span_name, span_years(F.col("oldest_movie_date"), F.col("newest_movie_date")))


def _career_columns(name_col: str, span_name: str) -> list[str]:
    return [name_col, "movie_count", "oldest_movie_date", "newest_movie_date", span_name] + MEASURE_COLUMNS


def director_rows(silver) -> DataFrame:
    """movie_crew rows whose job is Director (case- and accent-blind), not de-duplicated."""
    director_jobs = silver.jobs.where(blind(F.col("job_name")) == blind(F.lit(DIRECTOR_JOB))).select("job_id")
    return silver.movie_crew.join(director_jobs, "job_id", "left_semi")


def actors(silver) -> DataFrame:
    pairs = silver.movie_cast.select("movie_id", "people_id").distinct()
    stats = entity_summary(pairs, movie_facts(silver), "people_id", "career_years")
    names = silver.people.select("people_id", F.col("people_name").alias("actor_name"))
    return (stats.join(names, "people_id", "left")
            .select(*_career_columns("actor_name", "career_years"))
            .orderBy(F.col("movie_count").desc()))


def directors(silver) -> DataFrame:
    rows = director_rows(silver).select("movie_id", "people_id")
    stats = entity_summary(rows, movie_facts(silver), "people_id", "career_years")
    names = silver.people.select("people_id", F.col("people_name").alias("director_name"))
    return (stats.join(names, "people_id", "left")
            .select(*_career_columns("director_name", "career_years"))
            .orderBy(F.col("movie_count").desc()))


def production_companies(silver) -> DataFrame:
    rows = silver.movie_prod_companies.select("movie_id", "company_id")
    stats = entity_summary(rows, movie_facts(silver), "company_id", "business_years")
    names = silver.prod_companies.select("company_id", "company_name")
    return (stats.join(names, "company_id", "left")
            .select(*_career_columns("company_name", "business_years"))
            .orderBy(F.col("movie_count").desc()))


def genre_summary(silver) -> DataFrame:
    rows = silver.movie_genres.select("movie_id", "genre_id")
    stats = entity_summary(rows, movie_facts(silver), "genre_id", "span_years")
    names = silver.genres.select("genre_id", "genre_name")
    return (stats.join(names, "genre_id", "left")
            .select(*_career_columns("genre_name", "span_years"))
            .orderBy(F.col("movie_count").desc()))


def language_usage(silver) -> DataFrame:
    original = (silver.movie_infos.where(F.col("original_language_id").isNotNull())
                .groupBy(F.col("original_language_id").alias("language_id"))
                .agg(F.count(F.lit(1)).alias("count_original")))
    spoken = silver.movie_spoken_languages.groupBy("language_id").agg(F.count(F.lit(1)).alias("count_spoken"))
    return (silver.languages.join(original, "language_id", "left").join(spoken, "language_id", "left")
            .select("language_id", "language_name", "language_name_en",
                    F.coalesce("count_original", F.lit(0)).cast("long").alias("count_original"),
                    F.coalesce("count_spoken", F.lit(0)).cast("long").alias("count_spoken"))
            .orderBy(F.col("count_original").desc()))


def production_countries(silver) -> DataFrame:
    counts = silver.movie_prod_countries.groupBy("country_id").agg(F.count(F.lit(1)).alias("movie_count"))
    return (counts.join(silver.countries, "country_id", "left")
            .select("country_id", "country_name", "movie_count")
            .orderBy(F.col("movie_count").desc()))


def dated_movies(silver) -> DataFrame:
    """(movie_id, release_year) of movies with a release date."""
    return silver.movie_infos.where(F.col("release_date").isNotNull()).select(
        "movie_id", F.year("release_date").alias("release_year"))


def ranked_per_year(counts: DataFrame, item_cols: list, k: int) -> DataFrame:
    """Top ``k`` rows per release_year by movie_count descending, then ``item_cols`` ascending.

    The explicit ``position <= k`` filter lets Spark cut each year's rows to k
    before the window sort (a window group limit).
    """
    order = [F.col("movie_count").desc()] + [F.col(c).asc_nulls_last() for c in item_cols]
    w = Window.partitionBy("release_year").orderBy(*order)
    return counts.withColumn("position", F.row_number().over(w).cast("int")).where(F.col("position") <= k)


def genre_yearly_counts(silver) -> DataFrame:
    """(release_year, genre_name, movie_count): genre links of dated movies grouped by name."""
    links = silver.movie_genres.join(dated_movies(silver), "movie_id")
    per_id = links.groupBy("release_year", "genre_id").agg(F.count(F.lit(1)).alias("n"))
    named = per_id.join(silver.genres.select("genre_id", "genre_name"), "genre_id", "left")
    return named.groupBy("release_year", "genre_name").agg(F.sum("n").cast("long").alias("movie_count"))


def yearly_summary(silver) -> DataFrame:
    dated = dated_movies(silver)
    facts = movie_facts(silver).join(dated, "movie_id")
    base = facts.groupBy("release_year").agg(F.count(F.lit(1)).alias("movie_count"), *measures())

    def credit_mean(bridge: DataFrame, name: str) -> DataFrame:
        per_movie = bridge.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
        per_year = per_movie.join(dated, "movie_id").groupBy("release_year").agg(
            F.sum("n").alias("s"), F.count(F.lit(1)).alias("m"))
        return per_year.select("release_year", rounded_ratio(F.col("s"), F.col("m")).alias(name))

    top = ranked_per_year(genre_yearly_counts(silver), ["genre_name"], 3)
    top_wide = top.groupBy("release_year").agg(
        *[F.max(F.when(F.col("position") == i, F.col("genre_name"))).alias(name)
          for i, name in [(1, "first_genre"), (2, "second_genre"), (3, "third_genre")]])
    return (base.join(credit_mean(silver.movie_cast, "average_cast_count"), "release_year", "left")
            .join(credit_mean(silver.movie_crew, "average_crew_count"), "release_year", "left")
            .join(top_wide, "release_year", "left")
            .select(F.col("release_year").cast("int"), "movie_count", *MEASURE_COLUMNS,
                    "average_cast_count", "average_crew_count", "first_genre", "second_genre", "third_genre")
            .orderBy("release_year"))


def movies_ranked(silver) -> DataFrame:
    ratings = silver.movie_ratings.where(F.col("vote_count") >= 10).select("movie_id", "vote_average")
    movies = silver.movie_infos.join(ratings, "movie_id").select(
        "title", F.col("budget").alias("budget_USD"), F.col("revenue").alias("revenue_USD"),
        (F.col("revenue") - F.col("budget")).alias("profit_USD"), F.col("vote_average").alias("average_rating"))
    ranked = dense_ranks(movies, {"budget_USD": "budget_rank", "revenue_USD": "revenue_rank",
                                  "profit_USD": "profit_rank", "average_rating": "rating_rank"})
    return (ranked.select("title", "budget_USD", "budget_rank", "revenue_USD", "revenue_rank",
                          "profit_USD", "profit_rank", "average_rating", "rating_rank")
            .orderBy(F.col("revenue_USD").desc_nulls_last()))


VIEW_BUILDERS = {
    "actors": actors,
    "directors": directors,
    "production_companies": production_companies,
    "language_usage": language_usage,
    "production_countries": production_countries,
    "yearly_summary": yearly_summary,
    "movies_ranked": movies_ranked,
}
