"""Silver layer: twenty cleaned, normalized and keyed tables.

:class:`Silver` derives every table lazily from the four inputs. Intermediate
results (current versions, parsed list elements, id maps) are built once per
instance and shared, so a plan that needs several tables reuses them.

Each list field of a current movie is parsed once with the JVM JSON reader;
bad fields give no elements. Source ids are kept as ``<x>_id_old`` and the
surrogate ids run 1..n in source-id order (see
:mod:`reelhouse.operators.numbering`). Bridges are re-keyed with joins that
fail loudly when a source id has no surrogate.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.json_lists import ELEMENT_FIELDS, json_integer, parse_list
from reelhouse.operators.dictionary import blind, binary, build_dictionary, lookup_blind
from reelhouse.operators.key_registry import KeyRegistry
from reelhouse.operators.keys import ForeignKey
from reelhouse.operators.merge import resolve_chains
from reelhouse.operators.numbering import number_rows
from reelhouse.plans.current import current_credit_versions, current_movie_versions
from reelhouse.session import checkpoint_root, join_path, new_work_dir, write_table
from reelhouse.sources.feeds import MOVIE_LIST_COLUMNS, Feeds

SILVER_TABLES = [
    "movie_infos", "movie_ratings", "prod_status", "people", "roles", "genders",
    "departments", "jobs", "movie_crew", "movie_cast", "genres", "movie_genres",
    "keywords", "movie_keywords", "prod_companies", "movie_prod_companies",
    "countries", "movie_prod_countries", "languages", "movie_spoken_languages",
]

PRIMARY_KEYS = {
    "movie_infos": ["movie_id"],
    "movie_ratings": ["movie_id"],
    "prod_status": ["prod_status_id"],
    "people": ["people_id"],
    "roles": ["role_id"],
    "genders": ["gender_id"],
    "departments": ["department_id"],
    "jobs": ["job_id"],
    "movie_crew": ["movie_id", "people_id", "department_id", "job_id"],
    "movie_cast": ["movie_id", "people_id", "character_name"],
    "genres": ["genre_id"],
    "movie_genres": ["movie_id", "genre_id"],
    "keywords": ["keyword_id"],
    "movie_keywords": ["movie_id", "keyword_id"],
    "prod_companies": ["company_id"],
    "movie_prod_companies": ["movie_id", "company_id"],
    "countries": ["country_id"],
    "movie_prod_countries": ["movie_id", "country_id"],
    "languages": ["language_id"],
    "movie_spoken_languages": ["movie_id", "language_id"],
}

FOREIGN_KEYS = [
    ForeignKey("movie_infos", "original_language_id", "languages", "language_id"),
    ForeignKey("movie_infos", "prod_status_id", "prod_status", "prod_status_id"),
    ForeignKey("people", "gender_id", "genders", "gender_id"),
    ForeignKey("people", "role_id", "roles", "role_id"),
    ForeignKey("movie_ratings", "movie_id", "movie_infos", "movie_id"),
    ForeignKey("movie_crew", "movie_id", "movie_infos", "movie_id"),
    ForeignKey("movie_crew", "people_id", "people", "people_id"),
    ForeignKey("movie_crew", "department_id", "departments", "department_id"),
    ForeignKey("movie_crew", "job_id", "jobs", "job_id"),
    ForeignKey("movie_cast", "movie_id", "movie_infos", "movie_id"),
    ForeignKey("movie_cast", "people_id", "people", "people_id"),
    ForeignKey("movie_genres", "movie_id", "movie_infos", "movie_id"),
    ForeignKey("movie_genres", "genre_id", "genres", "genre_id"),
    ForeignKey("movie_keywords", "movie_id", "movie_infos", "movie_id"),
    ForeignKey("movie_keywords", "keyword_id", "keywords", "keyword_id"),
    ForeignKey("movie_prod_companies", "movie_id", "movie_infos", "movie_id"),
    ForeignKey("movie_prod_companies", "company_id", "prod_companies", "company_id"),
    ForeignKey("movie_prod_countries", "movie_id", "movie_infos", "movie_id"),
    ForeignKey("movie_prod_countries", "country_id", "countries", "country_id"),
    ForeignKey("movie_spoken_languages", "movie_id", "movie_infos", "movie_id"),
    ForeignKey("movie_spoken_languages", "language_id", "languages", "language_id"),
]

# Fixed code lists of the warehouse: production status, credit role and gender.
PROD_STATUS_ROWS = [(0, "Rumored"), (1, "Released"), (2, "Post Production")]
ROLE_ROWS = [(0, "Cast and Crew Member"), (1, "Cast Member"), (2, "Crew Member")]
GENDER_ROWS = [(0, "Not Specified"), (1, "Female"), (2, "Male")]

# Legacy language code and the code it stands for.
LEGACY_LANGUAGE_CODES = {"cn": "zh"}

# Placeholder for a blank character name in the cast bridge.
NO_CHARACTER_NAME = "no character name"


def recode_language(c: Column) -> Column:
    expr = c
    for old, new in LEGACY_LANGUAGE_CODES.items():
        expr = F.when(c == F.lit(old), F.lit(new)).otherwise(expr)
    return expr


def prod_status_code(c: Column) -> Column:
    expr = None
    for code, name in PROD_STATUS_ROWS:
        expr = F.when(c == F.lit(name), F.lit(code)) if expr is None else expr.when(c == F.lit(name), F.lit(code))
    return expr


def rekey(df: DataFrame, old_col: str, key_map: DataFrame, map_old: str, map_new: str,
          new_col: str) -> DataFrame:
    """Replace source ids in ``old_col`` by surrogate ids; fail on an unmatched non-NULL id."""
    m = key_map.select(F.col(map_old).alias("_rk_old"), F.col(map_new).alias("_rk_new"))
    joined = df.join(m, df[old_col] == m["_rk_old"], "left")
    new = F.when(F.col(old_col).isNotNull() & F.col("_rk_new").isNull(),
                 F.raise_error(F.concat(F.lit(f"no surrogate id for {old_col}="),
                                        F.col(old_col).cast("string")))).otherwise(F.col("_rk_new"))
    cols = [new.alias(new_col) if c == old_col else F.col(c) for c in df.columns]
    return joined.select(*cols)


def with_parsed_lists(records: DataFrame) -> DataFrame:
    """Movie or credit records with a column ``parsed_<field>`` for each of their list fields."""
    fields = [c for c in records.columns if c in ELEMENT_FIELDS]
    return records.select("*", *[parse_list(F.col(c), ELEMENT_FIELDS[c]).alias(f"parsed_{c}") for c in fields])


def repeats_person(elements: Column) -> Column:
    """Whether a parsed cast list may name a person more than once; false only if it surely does not."""
    ids = elements.getField("id").try_cast("array<bigint>")
    return F.size(F.array_distinct(ids)) < F.size(ids)


class Silver:
    """Lazily built silver tables over one set of inputs.

    With ``keyed=False`` every surrogate id equals its source id: the tables
    have the same rows, columns and relationships, but the gap-free numbering
    and the re-keying joins are skipped. Reports that output names and source
    ids only (the gold views and analytics) use this cheaper form; the
    published silver layer is always keyed.

    With a ``key_registry``, movies, people, genres, keywords and companies keep
    the surrogate ids that earlier runs gave them.

    ``current_movies`` and ``current_credits``, if given, are written tables.
    Lists that they hold in parsed form, as :func:`with_parsed_lists` adds
    them, are not parsed again.
    """

    def __init__(self, spark: SparkSession, feeds: Feeds, *,
                 current_movies: DataFrame | None = None,
                 current_credits: DataFrame | None = None,
                 stage_root: str | None = None,
                 keyed: bool = True,
                 bundle_lists: bool = False,
                 key_registry: KeyRegistry | None = None):
        self.spark = spark
        self.feeds = feeds
        self._current_movies = current_movies
        self._current_credits = current_credits
        self._stage_root = stage_root
        self.keyed = keyed
        self.bundle_lists = bundle_lists
        self.key_registry = key_registry

    def _stage(self, name: str, df: DataFrame) -> DataFrame:
        """Write a shared intermediate result once and read it back.

        Later consumers read the Parquet files (with column pruning) instead
        of recomputing the plan, and every lineage is cut here. Each builder
        writes into its own new folder under the shared checkpoint folder.
        """
        if self._stage_root is None:
            self._stage_root = new_work_dir(self.spark, "silver-stage")
        path = join_path(self._stage_root, name.strip("_"))
        write_table(df, path)
        return self.spark.read.parquet(path)

    # ------------------------------------------------------------ inputs
    @cached_property
    def current_movies(self) -> DataFrame:
        """Current movie versions, typed, staged once unless they are given as a written table."""
        if self._current_movies is not None:
            return self._current_movies
        return self._stage("current_movies", current_movie_versions(self.feeds.movie_feed))

    @cached_property
    def current_credits(self) -> DataFrame:
        if self._current_credits is not None:
            return self._current_credits
        return current_credit_versions(self.feeds.credit_feed)

    @cached_property
    def language_ids(self) -> DataFrame:
        return self.feeds.language_codes.select("language_id").distinct()

    def _number(self, df: DataFrame, col: str, out: str) -> DataFrame:
        """``df`` with a surrogate id: stored between runs, else numbered 1..n; the source id itself if not keyed."""
        if self.key_registry:
            return self._stage(f"{out}_stable", self.key_registry.number(df, col, out))
        return number_rows(df, col, out) if self.keyed else df.withColumn(out, F.col(col))

    def _rekey(self, df: DataFrame, old_col: str, key_map: DataFrame, map_old: str, map_new: str,
               new_col: str) -> DataFrame:
        if not self.keyed:
            return df.select(*[F.col(c).alias(new_col) if c == old_col else F.col(c) for c in df.columns])
        return rekey(df, old_col, key_map, map_old, map_new, new_col)

    def _parsed_list(self, field: str) -> DataFrame:
        """(movie_id_old, parsed list) for one list field, parsed once and staged on first use."""
        cache = self.__dict__.setdefault("_parsed_lists", {})
        if field not in cache:
            if f"parsed_{field}" in self.current_movies.columns:
                cache[field] = self.current_movies.select(F.col("id").alias("movie_id_old"), F.col(f"parsed_{field}").alias("parsed"))
            elif self.bundle_lists:
                cache[field] = self._movie_list_bundle.select("movie_id_old", F.col(field).alias("parsed"))
            else:
                parsed = self.current_movies.select(F.col("id").alias("movie_id_old"),
                                                    parse_list(F.col(field), ELEMENT_FIELDS[field]).alias("parsed"))
                cache[field] = self._stage(f"parsed_{field}", parsed)
        return cache[field]

    @cached_property
    def _movie_list_bundle(self) -> DataFrame:
        """All five list fields parsed in one job, for builds that need every table."""
        return self._stage("parsed_movie_lists", self.current_movies.select(
            F.col("id").alias("movie_id_old"),
            *[parse_list(F.col(c), ELEMENT_FIELDS[c]).alias(c) for c in MOVIE_LIST_COLUMNS]))

    @cached_property
    def _credit_elements(self) -> DataFrame:
        """Typed cast and crew elements, parsed and written in one job, for builds that need every table."""
        cc = self._credits_of_current_movies
        lists = cc.select(F.col("movie_id").alias("movie_id_old"), *[
            (F.col(f"parsed_{c}") if f"parsed_{c}" in cc.columns else parse_list(F.col(c), ELEMENT_FIELDS[c])).alias(c)
            for c in ["cast", "crew"]])
        # One row for the cast and one for the crew of each movie, then one per element: no text is parsed twice.
        sides = lists.select("movie_id_old", F.inline(F.array(
            F.struct(F.lit(True).alias("in_cast"), F.col("cast"), F.when(F.lit(False), F.col("crew")).alias("crew")),
            F.struct(F.lit(False).alias("in_cast"), F.when(F.lit(False), F.col("cast")).alias("cast"), F.col("crew")))))
        cast = sides.select("movie_id_old", "in_cast", "crew", repeats_person(F.col("cast")).alias("repeats"), F.inline_outer("cast").alias(
            "cast_id", "cast_name", "cast_gender", "character"))
        both = cast.select("*", F.inline_outer("crew").alias("crew_id", "crew_name", "crew_gender", "department", "job"))
        either = lambda field: F.when(F.col("in_cast"), F.col(f"cast_{field}")).otherwise(F.col(f"crew_{field}"))
        return self._stage("credit_elements", both.select(
            "movie_id_old", "in_cast", "repeats", json_integer(either("id")).alias("person"), either("name").alias("name"),
            json_integer(either("gender"), "int").alias("gender"), "character", "department", "job").where("person IS NOT NULL"))

    def movie_elements(self, field: str) -> DataFrame:
        """(movie_id_old, element fields as text) for good ``field`` lists of current movies."""
        return self._parsed_list(field).select("movie_id_old", F.inline(F.col("parsed")))

    def _id_name_elements(self, field: str) -> DataFrame:
        return (self.movie_elements(field)
                .select("movie_id_old", json_integer(F.col("id")).alias("src"), "name")
                .where(F.col("src").isNotNull()))

    # ------------------------------------------------------------ movies
    @cached_property
    def _movies_numbered(self) -> DataFrame:
        cm = self.current_movies
        known = self.language_ids.select(F.col("language_id").alias("_known"))
        lang = recode_language(F.col("original_language"))
        cleaned = cm.select(
            F.col("id"), "title", "release_date",
            F.nullif(F.col("runtime"), F.lit(0)).alias("runtime"),
            F.nullif(F.trim(F.col("overview")), F.lit("")).alias("overview"),
            F.nullif(F.col("tagline"), F.lit("")).alias("tagline"),
            F.nullif(F.col("budget"), F.lit(0)).alias("budget"),
            F.nullif(F.col("revenue"), F.lit(0)).alias("revenue"),
            F.nullif(F.col("homepage"), F.lit("")).alias("homepage"),
            lang.alias("_lang"),
            "original_title",
            prod_status_code(F.col("status")).cast("int").alias("prod_status_id"),
            "popularity", "vote_average", "vote_count",
        )
        with_lang = cleaned.join(known, cleaned["_lang"] == known["_known"], "left") \
            .withColumnRenamed("_known", "original_language_id").drop("_lang")
        return self._number(with_lang, "id", "movie_id")

    @cached_property
    def movie_infos(self) -> DataFrame:
        return self._movies_numbered.select(
            "movie_id", F.col("id").alias("movie_id_old"), "title", "release_date", "runtime",
            "overview", "tagline", "budget", "revenue", "homepage", "original_language_id",
            "original_title", "prod_status_id")

    @cached_property
    def movie_key(self) -> DataFrame:
        return self.movie_infos.select("movie_id", "movie_id_old")

    @cached_property
    def movie_ratings(self) -> DataFrame:
        return self._movies_numbered.select(
            "movie_id", "popularity",
            F.when(F.col("vote_count") == 0, F.lit(None).cast("double"))
            .otherwise(F.col("vote_average")).alias("vote_average"),
            "vote_count")

    def _rekey_movie(self, df: DataFrame) -> DataFrame:
        return self._rekey(df, "movie_id_old", self.movie_key, "movie_id_old", "movie_id", "movie_id")

    # ------------------------------------------------------------ code lists
    @cached_property
    def prod_status(self) -> DataFrame:
        return self.spark.createDataFrame(PROD_STATUS_ROWS, "prod_status_id int, prod_status_name string")

    @cached_property
    def roles(self) -> DataFrame:
        return self.spark.createDataFrame(ROLE_ROWS, "role_id int, role_name string")

    @cached_property
    def genders(self) -> DataFrame:
        return self.spark.createDataFrame(GENDER_ROWS, "gender_id int, gender_name string")

    @cached_property
    def languages(self) -> DataFrame:
        return self.feeds.language_codes.select("language_id", "language_name", "language_name_en")

    # ------------------------------------------------------------ credits
    @cached_property
    def _credits_of_current_movies(self) -> DataFrame:
        ids = self.current_movies.select(F.col("id").alias("_mid"))
        cc = self.current_credits
        return cc.join(ids, cc["movie_id"] == ids["_mid"], "left_semi")

    def _parsed_credits(self, field: str) -> DataFrame:
        """(movie_id_old, parsed cast or crew list), parsed once and staged on first use."""
        cache = self.__dict__.setdefault("_parsed_credit_lists", {})
        if field not in cache and f"parsed_{field}" in self.current_credits.columns:
            cache[field] = self._credits_of_current_movies.select(F.col("movie_id").alias("movie_id_old"),
                                                                  F.col(f"parsed_{field}").alias("parsed"))
        if field not in cache:
            parsed = self._credits_of_current_movies.select(
                F.col("movie_id").alias("movie_id_old"), parse_list(F.col(field), ELEMENT_FIELDS[field]).alias("parsed"))
            cache[field] = self._stage(f"parsed_{field}", parsed)
        return cache[field]

    @cached_property
    def cast_elements(self) -> DataFrame:
        if self.bundle_lists:
            return self._credit_elements.where("in_cast").select("movie_id_old", "repeats", "person", "name", "gender", "character")
        el = self._parsed_credits("cast").select("movie_id_old", repeats_person(F.col("parsed")).alias("repeats"), F.inline("parsed"))
        return el.select("movie_id_old", "repeats", json_integer(F.col("id")).alias("person"), "name",
                         json_integer(F.col("gender"), "int").alias("gender"), "character") \
            .where(F.col("person").isNotNull())

    @cached_property
    def crew_elements(self) -> DataFrame:
        if self.bundle_lists:
            return self._credit_elements.where("NOT in_cast").select("movie_id_old", "person", "name", "gender", "department", "job")
        el = self._parsed_credits("crew").select("movie_id_old", F.inline("parsed"))
        return el.select("movie_id_old", json_integer(F.col("id")).alias("person"), "name",
                         json_integer(F.col("gender"), "int").alias("gender"), "department", "job") \
            .where(F.col("person").isNotNull())

    @cached_property
    def _people_resolved(self) -> DataFrame:
        """One row per person source id: chosen (name, gender) and the cast/crew flags."""
        def candidates(df: DataFrame, is_cast: bool) -> DataFrame:
            return df.select("person", F.trim(F.col("name")).alias("name"), "gender",
                             F.lit(is_cast).alias("in_cast"), F.lit(not is_cast).alias("in_crew"))
        cands = candidates(self.cast_elements, True).unionByName(candidates(self.crew_elements, False))
        # Equal candidates become one first, by hashing: choosing among texts sorts its rows.
        cands = cands.groupBy("person", "name", "gender").agg(F.bool_or("in_cast").alias("in_cast"), F.bool_or("in_crew").alias("in_crew"))
        preference = F.struct(
            F.when(F.col("gender").isin(1, 2), F.lit(0)).otherwise(F.lit(1)).alias("known"),
            F.col("gender").isNull().alias("gender_missing"),
            F.col("gender").alias("gender"),
            F.col("name").isNull().alias("name_missing"),
            F.col("name").alias("name"),
        )
        return cands.groupBy("person").agg(
            F.min(preference).alias("best"),
            F.bool_or("in_cast").alias("in_cast"),
            F.bool_or("in_crew").alias("in_crew"),
        )

    @cached_property
    def people(self) -> DataFrame:
        resolved = self._people_resolved.select(
            F.col("person").alias("people_id_old"),
            F.col("best.name").alias("people_name"),
            F.col("best.gender").cast("int").alias("gender_id"),
            F.when(F.col("in_cast") & F.col("in_crew"), F.lit(0))
            .when(F.col("in_cast"), F.lit(1)).otherwise(F.lit(2)).cast("int").alias("role_id"),
        )
        numbered = self._number(resolved, "people_id_old", "people_id")
        return self._stage("people", numbered.select(
            "people_id", "people_id_old", "people_name", "gender_id", "role_id"))

    @cached_property
    def people_key(self) -> DataFrame:
        return self.people.select("people_id", "people_id_old")

    def _rekey_person(self, df: DataFrame) -> DataFrame:
        if not self.keyed:  # the people table is not needed then, and would be written
            return df.withColumnRenamed("person", "people_id")
        return self._rekey(df, "person", self.people_key, "people_id_old", "people_id", "people_id")

    @cached_property
    def _crew_names(self) -> DataFrame:
        """Every spelling of departments and jobs: few rows, read four times."""
        return self._stage("crew_names", self.crew_elements.select("department", "job").distinct())

    @cached_property
    def departments(self) -> DataFrame:
        return self._stage("departments", build_dictionary(
            self._crew_names, "department", "department_id", "department_name"))

    @cached_property
    def jobs(self) -> DataFrame:
        return self._stage("jobs", build_dictionary(self._crew_names, "job", "job_id", "job_name"))

    def _spelling_map(self, col: str, dictionary: DataFrame, dict_name: str, dict_id: str) -> DataFrame:
        spellings = self._crew_names.select(F.col(col).alias("_spelling")).where(
            F.col("_spelling").isNotNull()).distinct()
        return lookup_blind(spellings, "_spelling", dictionary, dict_name, dict_id)

    @cached_property
    def movie_crew(self) -> DataFrame:
        crew = self.crew_elements.where(F.col("department").isNotNull() & F.col("job").isNotNull())
        dept_map = self._spelling_map("department", self.departments, "department_name", "department_id")
        job_map = self._spelling_map("job", self.jobs, "job_name", "job_id")
        coded = (crew.join(dept_map, crew["department"] == dept_map["_spelling"], "left").drop("_spelling")
                 .join(job_map, F.col("job") == job_map["_spelling"], "left").drop("_spelling"))
        rows = coded.select("movie_id_old", "person", "department_id", "job_id").distinct()
        rows = self._rekey_person(self._rekey_movie(rows))
        return rows.select("movie_id", "people_id", F.col("department_id").cast("int"),
                           F.col("job_id").cast("int"))

    @cached_property
    def movie_cast(self) -> DataFrame:
        character = F.col("character")
        named = F.when(character.isNull() | (F.trim(character) == F.lit("")), F.lit(NO_CHARACTER_NAME)) \
            .otherwise(character)
        rows = self.cast_elements.select("movie_id_old", "person", named.alias("character_name"), "repeats")
        # Spellings are compared within a person's parts in one movie, so only where the list repeats a person.
        single = rows.where("NOT repeats").drop("repeats")
        grouped = rows.where("repeats").drop("repeats").distinct().groupBy("movie_id_old", "person", blind(F.col("character_name")).alias("_k")) \
            .agg(F.min(binary(F.col("character_name"))).alias("character_name"))
        rekeyed = self._rekey_person(self._rekey_movie(single.unionByName(grouped.drop("_k"))))
        return rekeyed.select("movie_id", "people_id", "character_name")

    # ------------------------------------------------------------ genres and keywords
    @cached_property
    def genres(self) -> DataFrame:
        src = self._id_name_elements("genres").groupBy("src").agg(F.min("name").alias("genre_name"))
        numbered = self._number(src, "src", "genre_id")
        return numbered.select("genre_id", F.col("src").alias("genre_id_old"), "genre_name")

    @cached_property
    def movie_genres(self) -> DataFrame:
        links = self._id_name_elements("genres").select("movie_id_old", "src").distinct()
        rows = self._rekey(self._rekey_movie(links), "src", self.genres, "genre_id_old", "genre_id", "genre_id")
        return rows.select("movie_id", "genre_id")

    @cached_property
    def keywords(self) -> DataFrame:
        src = self._id_name_elements("keywords").groupBy("src").agg(
            F.min(F.trim(F.col("name"))).alias("keyword_name"))
        numbered = self._number(src, "src", "keyword_id")
        return numbered.select("keyword_id", F.col("src").alias("keyword_id_old"), "keyword_name")

    @cached_property
    def movie_keywords(self) -> DataFrame:
        links = self._id_name_elements("keywords").select("movie_id_old", "src").distinct()
        rows = self._rekey(self._rekey_movie(links), "src", self.keywords, "keyword_id_old", "keyword_id", "keyword_id")
        return rows.select("movie_id", "keyword_id")

    # ------------------------------------------------------------ companies
    @cached_property
    def merge_chains(self) -> DataFrame:
        checkpoint_root(self.spark)
        pairs = self.feeds.company_merges.select("old_id", "new_id").distinct()
        return resolve_chains(pairs)

    @cached_property
    def company_elements(self) -> DataFrame:
        """Company elements with ``company`` = the merge survivor of the element's own id."""
        el = self._id_name_elements("production_companies")
        chains = self.merge_chains.select(F.col("old_id").alias("_old"), F.col("final_id").alias("_final"))
        joined = el.join(chains, el["src"] == chains["_old"], "left")
        return self._stage("company_elements", joined.select(
            "movie_id_old", "src", "name", F.coalesce(F.col("_final"), F.col("src")).alias("company")))

    @cached_property
    def prod_companies(self) -> DataFrame:
        el = self.company_elements
        named = el.groupBy("company").agg(
            F.min(F.when(F.col("src") == F.col("company"), F.col("name"))).alias("_own"),
            F.min("name").alias("_any"))
        named = named.select("company", F.coalesce("_own", "_any").alias("company_name"))
        numbered = self._number(named, "company", "company_id")
        return numbered.select("company_id", F.col("company").alias("company_id_old"), "company_name")

    @cached_property
    def movie_prod_companies(self) -> DataFrame:
        links = self.company_elements.select("movie_id_old", "company").distinct()
        rows = self._rekey(self._rekey_movie(links), "company", self.prod_companies, "company_id_old",
                     "company_id", "company_id")
        return rows.select("movie_id", "company_id")

    # ------------------------------------------------------------ countries and languages
    @cached_property
    def _country_elements(self) -> DataFrame:
        return (self.movie_elements("production_countries")
                .select("movie_id_old", F.col("iso_3166_1").alias("country_id"), "name")
                .where(F.col("country_id").isNotNull()))

    @cached_property
    def countries(self) -> DataFrame:
        return self._country_elements.groupBy("country_id").agg(F.min("name").alias("country_name"))

    @cached_property
    def movie_prod_countries(self) -> DataFrame:
        links = self._country_elements.select("movie_id_old", "country_id").distinct()
        return self._rekey_movie(links).select("movie_id", "country_id")

    @cached_property
    def spoken_elements(self) -> DataFrame:
        """(movie_id_old, code) of good spoken-language elements, legacy codes recoded."""
        return (self.movie_elements("spoken_languages")
                .select("movie_id_old", recode_language(F.col("iso_639_1")).alias("code"))
                .where(F.col("code").isNotNull()))

    @cached_property
    def movie_spoken_languages(self) -> DataFrame:
        known = self.language_ids
        links = self.spoken_elements.join(known, F.col("code") == known["language_id"], "left_semi")
        links = links.select("movie_id_old", F.col("code").alias("language_id")).distinct()
        return self._rekey_movie(links).select("movie_id", "language_id")

    # ------------------------------------------------------------ all
    def table(self, name: str) -> DataFrame:
        if name not in SILVER_TABLES:
            raise KeyError(name)
        return getattr(self, name)

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in SILVER_TABLES}


# Reference SQL (DuckDB dialect) for the tables that need no JSON parsing.
SILVER_LANGUAGES_SQL = "SELECT language_id, language_name, language_name_en FROM language_codes"

# Follows each merge pair until an id that is no old id, or until the path revisits an id.
MERGE_CHAIN_RESOLUTION_SQL = """
WITH RECURSIVE edges AS (
    SELECT old_id, min(new_id) AS new_id
    FROM (SELECT DISTINCT old_id, new_id FROM company_merges) WHERE old_id <> new_id GROUP BY old_id
), walk(start_id, cur, hops, path) AS (
    SELECT old_id, new_id, 1, [old_id] FROM edges
    UNION ALL
    SELECT w.start_id, e.new_id, w.hops + 1, list_append(w.path, w.cur)
    FROM walk w JOIN edges e ON w.cur = e.old_id
    WHERE NOT list_contains(w.path, w.cur)
), last_step AS (
    SELECT start_id, arg_max(cur, hops) AS cur, max(hops) AS hops, arg_max(path, hops) AS path
    FROM walk GROUP BY start_id
)
SELECT start_id AS old_id,
       CASE WHEN list_contains(path, cur) THEN list_min(list_slice(path, list_position(path, cur), len(path)))
            ELSE cur END AS final_id,
       CASE WHEN list_contains(path, cur) THEN NULL ELSE CAST(hops AS INTEGER) END AS hops,
       list_contains(path, cur) AS in_cycle
FROM last_step
"""
