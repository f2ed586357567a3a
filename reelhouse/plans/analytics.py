"""Further analytics over silver: rankings, pairings, profiles and sketches.

All of them aggregate on ids and attach names afterwards. Where a result is
per year, movies are reduced to (movie_id, release_year) first so the wide
movie rows never go through a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.operators.dictionary import duplicate_name_groups
from reelhouse.plans.gold import dated_movies, director_rows, ranked_per_year
from reelhouse.plans.silver import Silver

# Relative standard deviation of the distinct-people sketch (HyperLogLog++).
PEOPLE_SKETCH_RSD = 0.005
# Accuracy parameter of the budget quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Heavy-hitter threshold: share of all movie-keyword links.
HEAVY_HITTER_SHARE = 0.005


def _yearly_top3(silver: Silver, links: DataFrame, id_col: str, entity: DataFrame,
                 old_col: str, name_col: str) -> DataFrame:
    counts = (links.join(dated_movies(silver), "movie_id")
              .groupBy("release_year", id_col).agg(F.count(F.lit(1)).cast("long").alias("movie_count")))
    named = counts.join(entity.select(id_col, old_col, name_col), id_col, "left")
    top = ranked_per_year(named, [name_col, old_col], 3)
    return top.select(F.col("release_year").cast("int"), "position", old_col, name_col, "movie_count")


def keyword_yearly_top3(silver: Silver) -> DataFrame:
    return _yearly_top3(silver, silver.movie_keywords, "keyword_id", silver.keywords,
                        "keyword_id_old", "keyword_name")


def company_yearly_top3(silver: Silver) -> DataFrame:
    return _yearly_top3(silver, silver.movie_prod_companies, "company_id", silver.prod_companies,
                        "company_id_old", "company_name")


def country_yearly_counts(silver: Silver) -> DataFrame:
    return (silver.movie_prod_countries.join(dated_movies(silver), "movie_id")
            .groupBy(F.col("release_year").cast("int").alias("release_year"), "country_id")
            .agg(F.count(F.lit(1)).cast("long").alias("movie_count")))


def box_office_cube(silver: Silver) -> DataFrame:
    """Movies, budgets and revenues by release year, genre and country, with every subtotal.

    A dimension that a level leaves out is null. Every movie is listed once for
    each combination of its own values, left-out dimensions included, so that
    plain counts and sums are right however many genres or countries it has.
    """
    def with_total(values: Column) -> Column:
        return F.concat(F.array(F.lit(None)), F.coalesce(values, F.array()))

    genres = (silver.movie_genres.join(silver.genres.select("genre_id", "genre_name"), "genre_id")
              .groupBy("movie_id").agg(F.collect_set("genre_name").alias("genre_names")))
    countries = silver.movie_prod_countries.groupBy("movie_id").agg(F.collect_set("country_id").alias("country_ids"))
    year = F.year("release_date")
    movies = (silver.movie_infos.select("movie_id", "budget", "revenue", F.when(year.isNotNull(), F.array(year)).alias("years"))
              .join(genres, "movie_id", "left").join(countries, "movie_id", "left"))
    return (movies.withColumn("release_year", F.explode(with_total(F.col("years"))))
            .withColumn("genre_name", F.explode(with_total(F.col("genre_names"))))
            .withColumn("country_id", F.explode(with_total(F.col("country_ids"))))
            .groupBy("release_year", "genre_name", "country_id")
            .agg(F.count(F.lit(1)).alias("movie_count"), F.sum("budget").cast("long").alias("total_budget_USD"),
                 F.sum("revenue").cast("long").alias("total_revenue_USD")))


def actor_director_pairs(silver: Silver) -> DataFrame:
    """Movies shared by each (actor, director), by people source id.

    Joins the distinct actor pairs and distinct director pairs on movie; the
    fan-out per movie is cast size times director count, which is what the
    result counts, and the result is pre-aggregated per task before the
    shuffle on (actor, director).
    """
    actors_ = silver.movie_cast.select("movie_id", F.col("people_id").alias("actor_id")).distinct()
    directors_ = director_rows(silver).select("movie_id", F.col("people_id").alias("director_id")).distinct()
    pairs = actors_.join(directors_, "movie_id").groupBy("actor_id", "director_id").agg(
        F.count(F.lit(1)).cast("long").alias("movie_count"))
    key = silver.people_key
    a = key.select(F.col("people_id").alias("actor_id"), F.col("people_id_old").alias("actor_id_old"))
    d = key.select(F.col("people_id").alias("director_id"), F.col("people_id_old").alias("director_id_old"))
    return pairs.join(a, "actor_id").join(d, "director_id").select("actor_id_old", "director_id_old", "movie_count")


def movie_credit_sizes(silver: Silver) -> DataFrame:
    cast_sizes = silver.movie_cast.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("cast_rows"), F.count_distinct("people_id").alias("cast_people"))
    crew_sizes = silver.movie_crew.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("crew_rows"), F.count_distinct("people_id").alias("crew_people"))
    director_counts = director_rows(silver).groupBy("movie_id").agg(
        F.count_distinct("people_id").alias("director_count"))
    joined = (silver.movie_key.join(cast_sizes, "movie_id", "left").join(crew_sizes, "movie_id", "left")
              .join(director_counts, "movie_id", "left"))
    counts = ["cast_rows", "cast_people", "crew_rows", "crew_people", "director_count"]
    return joined.select("movie_id_old", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])


def department_job_counts(silver: Silver) -> DataFrame:
    per_ids = silver.movie_crew.groupBy("department_id", "job_id").agg(
        F.count(F.lit(1)).cast("long").alias("credit_rows"),
        F.count_distinct("movie_id").cast("long").alias("movie_count"),
        F.count_distinct("people_id").cast("long").alias("people_count"))
    return (per_ids.join(silver.departments, "department_id").join(silver.jobs, "job_id")
            .select("department_name", "job_name", "credit_rows", "movie_count", "people_count"))


def _sorted_names(links: DataFrame, name_col: str, out: str) -> DataFrame:
    """(movie_id, out): distinct non-NULL names per movie as an ascending array."""
    return links.where(F.col(name_col).isNotNull()).groupBy("movie_id").agg(
        F.array_sort(F.collect_set(name_col)).alias(out))


def movie_profile_wide(silver: Silver) -> DataFrame:
    """One denormalized row per movie with its lists (empty, never NULL, when nothing matches).

    Each list is gathered per movie, so a list is as long as that movie's
    credits or genres, never a whole table.
    """
    genres = _sorted_names(silver.movie_genres.join(silver.genres, "genre_id"), "genre_name", "genre_names")
    companies = _sorted_names(silver.movie_prod_companies.join(silver.prod_companies, "company_id"),
                              "company_name", "company_names")
    countries = _sorted_names(silver.movie_prod_countries, "country_id", "country_ids")
    spoken = _sorted_names(silver.movie_spoken_languages, "language_id", "spoken_language_ids")
    directors_ = _sorted_names(director_rows(silver).select("movie_id", "people_id")
                               .join(silver.people.select("people_id", "people_name"), "people_id"),
                               "people_name", "director_names")
    ratings = silver.movie_ratings.select("movie_id", "vote_average", "vote_count")
    base = silver.movie_infos.select("movie_id", "movie_id_old", "title", "release_date", "budget", "revenue") \
        .join(ratings, "movie_id", "left")
    lists = ["genre_names", "company_names", "country_ids", "spoken_language_ids", "director_names"]
    wide = base
    for part in [genres, companies, countries, spoken, directors_]:
        wide = wide.join(part, "movie_id", "left")
    empty = F.array().cast("array<string>")
    return wide.select("movie_id_old", "title", "release_date", "budget", "revenue", "vote_average", "vote_count",
                       *[F.coalesce(F.col(c), empty).alias(c) for c in lists])


def language_pair_counts(silver: Silver) -> DataFrame:
    originals = silver.movie_infos.where(F.col("original_language_id").isNotNull()).select(
        "movie_id", "original_language_id")
    return (originals.join(silver.movie_spoken_languages, "movie_id")
            .groupBy("original_language_id", F.col("language_id").alias("spoken_language_id"))
            .agg(F.count(F.lit(1)).cast("long").alias("movie_count")))


def top_revenue_movies_per_genre(silver: Silver, k: int = 10) -> DataFrame:
    """The ``k`` highest-grossing movies of each genre (the limit is the report)."""
    movies = silver.movie_infos.where(F.col("revenue").isNotNull()).select(
        "movie_id", "movie_id_old", "title", F.col("revenue").alias("revenue_USD"))
    rows = silver.movie_genres.join(movies, "movie_id")
    w = Window.partitionBy("genre_id").orderBy(F.col("revenue_USD").desc(), F.col("movie_id_old").asc())
    top = rows.withColumn("position", F.row_number().over(w).cast("int")).where(F.col("position") <= k)
    return top.join(silver.genres, "genre_id").select(
        "genre_id_old", "genre_name", "position", "movie_id_old", "title", "revenue_USD")


def company_name_duplicates(silver: Silver) -> DataFrame:
    """Companies whose names match apart from case and accents, with a proposed survivor."""
    pairs = silver._id_name_elements("production_companies").select(
        F.col("src").alias("company_id"), F.col("name").alias("company_name"))
    groups = duplicate_name_groups(pairs, "company_id", "company_name")
    return groups.select("company_id", "company_name", "group_name", F.col("id_count").cast("long"),
                         "survivor_id")


def person_gender_conflicts(silver: Silver) -> DataFrame:
    """People whose credits disagree on gender, with the gender the people table keeps."""
    credits = silver.cast_elements.select("person", "gender").unionByName(
        silver.crew_elements.select("person", "gender"))
    per_person = credits.groupBy("person").agg(
        F.array_sort(F.collect_set("gender")).alias("genders"),
        F.count(F.lit(1)).cast("long").alias("credit_count"))
    conflicts = per_person.where(F.size("genders") >= 2)
    chosen = silver.people.select(F.col("people_id_old").alias("person"), F.col("gender_id").alias("chosen_gender"))
    return conflicts.join(chosen, "person", "left").select(
        F.col("person").alias("people_id_old"), F.col("genders").cast("array<int>"), "chosen_gender", "credit_count")


def approx_distinct_people_per_year(silver: Silver) -> DataFrame:
    """HyperLogLog++ estimate of distinct credited people per release year; movie counts exact."""
    credits = silver.movie_cast.select("movie_id", "people_id").unionByName(
        silver.movie_crew.select("movie_id", "people_id"))
    dated = dated_movies(silver).select("movie_id", F.col("release_year").cast("int").alias("release_year"))
    # Two aggregates: next to an exact distinct count, Spark would keep one sketch per movie.
    people = credits.join(dated, "movie_id").groupBy("release_year").agg(
        F.approx_count_distinct("people_id", PEOPLE_SKETCH_RSD).cast("double").alias("people_estimate"))
    movies = dated.join(credits, "movie_id", "left_semi").groupBy("release_year").agg(
        F.count_distinct("movie_id").cast("long").alias("movie_count"))
    return people.join(movies, "release_year")


def approx_budget_quantiles_per_year(silver: Silver) -> DataFrame:
    """Median and 90th percentile budget per release year from a quantile sketch."""
    rows = silver.movie_infos.where(F.col("release_date").isNotNull() & F.col("budget").isNotNull()) \
        .select(F.year("release_date").cast("int").alias("release_year"), "budget")
    return rows.groupBy("release_year").agg(
        F.count(F.lit(1)).cast("long").alias("budget_count"),
        F.percentile_approx("budget", 0.5, QUANTILE_ACCURACY).cast("long").alias("budget_p50"),
        F.percentile_approx("budget", 0.9, QUANTILE_ACCURACY).cast("long").alias("budget_p90"))


def approx_top_keywords(silver: Silver) -> DataFrame:
    """Keywords attached to at least ``HEAVY_HITTER_SHARE`` of all movie-keyword links.

    Counts are exact: a grouped count is combined map-side, so it costs one
    shuffle of at most one row per keyword and task, and exact counts meet any
    error bound a sketch would.
    """
    counts = silver.movie_keywords.groupBy("keyword_id").agg(F.count(F.lit(1)).alias("n"))
    total = silver.movie_keywords.count()
    heavy = counts.where(F.col("n") >= F.lit(total * HEAVY_HITTER_SHARE))
    return heavy.join(silver.keywords, "keyword_id").select(
        "keyword_id_old", "keyword_name", F.col("n").cast("double").alias("est_count"))


def estimated_revenues(silver) -> DataFrame:
    """Every movie's revenue and an estimate of it from the others' budgets and revenues.

    Revenues follow budgets by a line through their logarithms, fitted to all
    other movies: the sums for the fit are taken once, and each movie's own part
    is taken out again. A movie without a budget gets the others' typical
    revenue. Sums are of decimals, so the order of rows changes nothing.
    """
    movies = silver.movie_infos.select("movie_id_old", F.col("revenue").alias("revenue_USD"),
                                       F.when(F.col("revenue") > 0, F.log("revenue")).alias("y"), F.when(F.col("budget") > 0, F.log("budget")).alias("x"))
    both = F.col("x").isNotNull() & F.col("y").isNotNull()
    parts = {"all": F.when(F.col("y").isNotNull(), 1.0), "all_y": F.col("y"), "n": F.when(both, 1.0), "sx": F.when(both, F.col("x")),
             "sy": F.when(both, F.col("y")), "sxx": F.col("x") * F.col("x") * F.when(both, 1.0), "sxy": F.col("x") * F.col("y")}
    exact = {name: F.coalesce(part, F.lit(0.0)).cast("decimal(28,12)") for name, part in parts.items()}
    totals = movies.agg(*[F.coalesce(F.sum(part), F.lit(0)).alias(name) for name, part in exact.items()]).first()
    rest = {name: (F.lit(totals[name]) - part).cast("double") for name, part in exact.items()}
    spread = rest["n"] * rest["sxx"] - rest["sx"] * rest["sx"]
    slope = (rest["n"] * rest["sxy"] - rest["sx"] * rest["sy"]) / spread
    line = F.when(F.col("x").isNotNull() & (rest["n"] > 1) & (spread > 1e-6), rest["sy"] / rest["n"] + slope * (F.col("x") - rest["sx"] / rest["n"]))
    typical = F.when(rest["all"] > 0, rest["all_y"] / rest["all"])
    return movies.select("movie_id_old", "revenue_USD", F.exp(F.coalesce(line, typical)).alias("estimate_USD"))
