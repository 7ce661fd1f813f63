"""The star schema: two dimensions, two facts, their checks, the serving views and the load job.

``countries`` and ``tournaments`` get deterministic dense ids (see
``dense_ids``); ``matches`` and ``ratings`` get distinct long ids in place.
The match winner's id is derived from the two team ids already looked up,
so a match needs three country lookups and one tournament lookup.

The load job writes each of the four tables once, into a folder that no reader
sees yet, validates those exact rows, and only then publishes them, dimensions
before facts, through the warehouse's commit log.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fixtura.functions.text import repair_spaces
from fixtura.operators.asof import asof_attach
from fixtura.operators.cleaning import RATINGS_REQUIRED, RESULTS_REQUIRED, apply_name_fixes, complete_rows
from fixtura.operators.keys import dense_ids, row_ids
from fixtura.operators.lookup import broadcast_if_small
from fixtura.operators.quality import TableRules, check_tables
from fixtura.plans.dashboard import CALIBRATION_END, ERA_START, in_window
from fixtura.plans.inputs import Feeds, read_feeds
from fixtura.plans.ratings import rate_matches, rated_ctes
from fixtura.sources.feeds import read_ratings_feed_csv, read_results_feed_csv, sql_with
from fixtura.sources.warehouse import REPLACE, Warehouse, ensure_checkpoint_dir, new_run_id, warehouse_for

NAME_LIMIT = 100

COUNTRIES_SCHEMA = T.StructType(
    [T.StructField("country_id", T.IntegerType(), False), T.StructField("country_name", T.StringType(), False)]
)
TOURNAMENTS_SCHEMA = T.StructType(
    [T.StructField("tournament_id", T.IntegerType(), False), T.StructField("tournament_name", T.StringType(), False)]
)
MATCHES_COLUMNS = (
    "match_id",
    "match_date",
    "home_team_id",
    "away_team_id",
    "home_team_score",
    "away_team_score",
    "tournament_id",
    "location_country_id",
    "winner_id",
    "home_team_rating",
    "away_team_rating",
)
RATINGS_COLUMNS = ("rating_id", "rating", "country_id", "date")
MATCH_ROLES = {"home_team_id": "home_team_rating", "away_team_id": "away_team_rating"}

STAR_RULES = (
    TableRules("countries", ("country_id", "country_name"), "country_id", (), (("country_name", NAME_LIMIT),)),
    TableRules("tournaments", ("tournament_id", "tournament_name"), "tournament_id", (), (("tournament_name", NAME_LIMIT),)),
    TableRules(
        "matches",
        ("match_id", "match_date", "home_team_id", "away_team_id", "home_team_score", "away_team_score"),
        "match_id",
        (
            ("home_team_id", "countries", "country_id"),
            ("away_team_id", "countries", "country_id"),
            ("location_country_id", "countries", "country_id"),
            ("winner_id", "countries", "country_id"),
            ("tournament_id", "tournaments", "tournament_id"),
        ),
    ),
    TableRules(
        "ratings",
        ("rating_id", "rating", "date"),
        "rating_id",
        (("country_id", "countries", "country_id"),),
    ),
)

TABLE_ORDER = ("countries", "tournaments", "matches", "ratings")


@dataclass(frozen=True)
class StarSchema:
    countries: DataFrame
    tournaments: DataFrame
    matches: DataFrame
    ratings: DataFrame

    def as_dict(self) -> dict:
        return {
            "countries": self.countries,
            "tournaments": self.tournaments,
            "matches": self.matches,
            "ratings": self.ratings,
        }


# Builders ---------------------------------------------------------------------

def country_names(clean_matches: DataFrame, clean_ratings: DataFrame) -> DataFrame:
    """Distinct team and venue names of cleaned matches and cleaned ratings (exact text)."""
    from_matches = clean_matches.select(
        F.explode(F.array("home_team", "away_team", "match_location")).alias("country_name")
    )
    from_ratings = clean_ratings.select(F.col("country").alias("country_name"))
    return from_matches.unionByName(from_ratings).where(F.col("country_name").isNotNull()).distinct()


def countries_table(clean_matches: DataFrame, clean_ratings: DataFrame) -> DataFrame:
    """Country dimension: one row per cleaned name with a dense id."""
    return number_countries(country_names(clean_matches, clean_ratings))


def number_countries(names: DataFrame) -> DataFrame:
    """Distinct names, in the column ``country_name``, with a dense id each."""
    return dense_ids(names, "country_name", "country_id").select("country_id", "country_name")


def tournaments_table(clean_matches: DataFrame) -> DataFrame:
    """Tournament dimension: one row per distinct tournament name with a dense id."""
    names = clean_matches.select(F.col("tournament").alias("tournament_name")).distinct()
    return dense_ids(names, "tournament_name", "tournament_id").select("tournament_id", "tournament_name")


def _lookup(df: DataFrame, dim: DataFrame, name_col: str, dim_name: str, dim_id: str, out_id: str) -> DataFrame:
    side = dim.select(F.col(dim_name).alias(f"__{out_id}_name"), F.col(dim_id).alias(out_id))
    return df.join(side, df[name_col] == side[f"__{out_id}_name"], "left").drop(f"__{out_id}_name")


def matches_table(rated: DataFrame, countries: DataFrame, tournaments: DataFrame, first_id=1) -> DataFrame:
    """Match fact: rated matches with names replaced by dimension ids; ids start at ``first_id``."""
    return row_ids(with_ids(rated, countries, tournaments), "match_id", first_id).select(*MATCHES_COLUMNS)


def with_ids(matches: DataFrame, countries: DataFrame, tournaments: DataFrame) -> DataFrame:
    """Matches with the ids of both teams, the venue, the tournament and the winner besides the names."""
    out = _lookup(matches, countries, "home_team", "country_name", "country_id", "home_team_id")
    out = _lookup(out, countries, "away_team", "country_name", "country_id", "away_team_id")
    out = _lookup(out, countries, "match_location", "country_name", "country_id", "location_country_id")
    return _with_tournament_and_winner(out, tournaments)


def _with_tournament_and_winner(matches: DataFrame, tournaments: DataFrame) -> DataFrame:
    """Matches that have both team ids, with the ids of the tournament and the winner."""
    out = _lookup(matches, tournaments, "tournament", "tournament_name", "tournament_id", "tournament_id")
    winner = (
        F.when(F.col("home_team_score") > F.col("away_team_score"), F.col("home_team_id"))
        .when(F.col("home_team_score") < F.col("away_team_score"), F.col("away_team_id"))
    )
    return out.withColumn("winner_id", winner)


def ratings_table(clean_ratings: DataFrame, countries: DataFrame) -> DataFrame:
    """Rating fact: every cleaned rating row with its country id."""
    out = _lookup(clean_ratings, countries, "country", "country_name", "country_id", "country_id")
    return row_ids(out, "rating_id").select(*RATINGS_COLUMNS)


def build_star_schema(feeds: Feeds) -> StarSchema:
    """The four tables as lazy plans over the feeds (nothing is written)."""
    clean_m = feeds.clean_results()
    clean_r = feeds.clean_ratings()
    countries = countries_table(clean_m, clean_r)
    tournaments = tournaments_table(clean_m)
    rated = rate_matches(clean_m, clean_r)
    return StarSchema(
        countries=countries,
        tournaments=tournaments,
        matches=matches_table(rated, countries, tournaments),
        ratings=ratings_table(clean_r, countries),
    )


def star_schema_check(star: StarSchema) -> DataFrame:
    """Violations of the star schema's constraints; empty when every table is valid."""
    return check_tables(star.as_dict(), STAR_RULES)


# Views ----------------------------------------------------------------------------

def match_view(star: StarSchema) -> DataFrame:
    """Every loaded match with team and tournament names, scores and both ratings."""
    home = star.countries.select(F.col("country_id").alias("home_team_id"), F.col("country_name").alias("home_team"))
    away = star.countries.select(F.col("country_id").alias("away_team_id"), F.col("country_name").alias("away_team"))
    return (
        star.matches.join(home, "home_team_id")
        .join(away, "away_team_id")
        .join(star.tournaments, "tournament_id")
        .select(
            "match_date",
            "tournament_name",
            "home_team",
            "away_team",
            "home_team_score",
            "away_team_score",
            "home_team_rating",
            "away_team_rating",
        )
    )


def match_view_from_rated(rated: DataFrame, keep=()) -> DataFrame:
    """The match view computed straight from rated matches, with the columns ``keep`` besides.

    Replacing names by ids and back is lossless, so this equals ``match_view``
    of the loaded schema; single-pass jobs that start from the raw feeds use
    it and skip the id round trip.
    """
    return rated.select(
        "match_date",
        F.col("tournament").alias("tournament_name"),
        "home_team",
        "away_team",
        "home_team_score",
        "away_team_score",
        "home_team_rating",
        "away_team_rating",
        *keep,
    )


def rating_view(star: StarSchema, start: str = ERA_START, end: str = CALIBRATION_END) -> DataFrame:
    """Rating rows dated in ``[start, end)`` with their country names."""
    return (
        star.ratings.where(in_window("date", start, end))
        .join(star.countries, "country_id")
        .select("date", "country_name", "rating")
    )


def rating_view_from_clean(clean_ratings: DataFrame, start: str = ERA_START, end: str = CALIBRATION_END) -> DataFrame:
    """The rating view computed straight from cleaned ratings (every cleaned name has an id)."""
    return clean_ratings.where(in_window("date", start, end)).select(
        "date", F.col("country").alias("country_name"), "rating"
    )


def named_matches(star: StarSchema) -> DataFrame:
    """The matches fact with every id turned back into its name."""
    names = star.countries
    m = star.matches
    for id_col, name_col in (
        ("home_team_id", "home_team"),
        ("away_team_id", "away_team"),
        ("location_country_id", "match_location"),
        ("winner_id", "winner"),
    ):
        side = names.select(F.col("country_id").alias(id_col), F.col("country_name").alias(name_col))
        m = m.join(side, id_col, "left")
    m = m.join(star.tournaments, "tournament_id", "left")
    return m.select(
        "match_date",
        "home_team",
        "away_team",
        "home_team_score",
        "away_team_score",
        "tournament_name",
        "match_location",
        "winner",
        "home_team_rating",
        "away_team_rating",
    )


def register_views(star: StarSchema, prefix: str = "") -> list[str]:
    """Register the four tables and both serving views as temporary views for ``spark.sql``.

    Names are ``countries``, ``tournaments``, ``matches``, ``ratings``,
    ``match_view`` and ``rating_view``, each with ``prefix`` in front.
    """
    views = dict(star.as_dict(), match_view=match_view(star), rating_view=rating_view(star))
    for name, df in views.items():
        df.createOrReplaceTempView(prefix + name)
    return [prefix + n for n in views]


# The load job ----------------------------------------------------------------------

class LoadRejected(RuntimeError):
    """The star schema failed validation; nothing was published."""

    def __init__(self, violations):
        self.violations = violations
        lines = ", ".join(f"{r['table_name']}.{r['column_name']} {r['rule']}={r['violations']}" for r in violations)
        super().__init__(f"star schema rejected: {lines}")


def seen_names(results_feed: DataFrame) -> DataFrame:
    """Distinct names in the rows that cleaning keeps, as delivered: ``country_name`` of teams and venues, ``tournament``.

    Dates and scores are not read here.  A tournament stands beside the home team only.
    """
    none = F.lit(None).cast("string").alias("tournament")
    names = [F.struct(F.col("home_team").alias("country_name"), "tournament")]
    names += [F.struct(F.col(c).alias("country_name"), none) for c in ("away_team", "country")]
    return complete_rows(results_feed, RESULTS_REQUIRED).select(F.inline(F.array(*names))).distinct()


def country_spellings(seen: DataFrame, feeds: Feeds) -> DataFrame:
    """Every spelling of a team or venue in either feed, spaces repaired, as ``alias_name``, and its ``canonical_name``."""
    rated = complete_rows(feeds.ratings, RATINGS_REQUIRED).select(F.col("team").alias("country_name")).distinct()
    spelled = seen.select("country_name").unionByName(rated).select(repair_spaces("country_name").alias("alias_name")).distinct()
    return apply_name_fixes(spelled.withColumn("canonical_name", F.col("alias_name")), feeds.fixes, ("canonical_name",))


def stage_star_schema(feeds: Feeds, warehouse: Warehouse, run_id: str) -> tuple[StarSchema, dict[str, str]]:
    """The four tables, each computed once and written to a folder of its own, and those folders.

    Nothing is visible to readers of the warehouse until the folders are committed.
    Dimensions are written first and the facts are built from those exact rows, so
    every id a fact carries exists in its dimension.  Matches find their ratings by
    team id, so that numbers and not names are shuffled.
    """
    paths: dict[str, str] = {}

    def written(name: str, table: DataFrame) -> DataFrame:
        paths[name] = warehouse.stage(name, table, run_id)
        return table.sparkSession.read.schema(table.schema).parquet(paths[name])

    seen = seen_names(feeds.results).persist(StorageLevel.MEMORY_AND_DISK)
    spellings = country_spellings(seen, feeds).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        countries = written("countries", number_countries(spellings.select(F.col("canonical_name").alias("country_name")).distinct()))
        tournaments = written("tournaments", tournaments_table(seen.where(F.col("tournament").isNotNull())))
        # One lookup by the delivered spelling gives a name's fix and its id.
        known = broadcast_if_small(spellings.join(countries, F.col("canonical_name") == F.col("country_name")).drop("country_name"))
        named = replace(feeds, fixes=known)
        ratings = written("ratings", row_ids(named.clean_ratings(), "rating_id").select(*RATINGS_COLUMNS))
        clean_m = named.clean_results().withColumnRenamed("match_location_id", "location_country_id")
        matches = _with_tournament_and_winner(clean_m, broadcast_if_small(tournaments))
        matches = matches.select(*[c for c in MATCHES_COLUMNS if c != "match_id" and not c.endswith("_rating")])
        rated = asof_attach(matches, ratings, MATCH_ROLES, "match_date", "country_id", "date", "rating")
        matches = written("matches", row_ids(rated, "match_id").select(*MATCHES_COLUMNS))
    finally:
        spellings.unpersist()
        seen.unpersist()
    return StarSchema(countries, tournaments, matches, ratings), paths


def load_star_schema(feeds: Feeds, warehouse: Warehouse, run_id: str | None = None) -> StarSchema:
    """Build, validate and publish the four tables; returns the published tables.

    Raises ``LoadRejected`` (publishing nothing) when any constraint fails.
    """
    run_id = run_id or new_run_id()
    star, paths = stage_star_schema(feeds, warehouse, run_id)
    violations = star_schema_check(star).collect()
    if violations:
        raise LoadRejected(violations)
    warehouse.commit([(name, paths[name], REPLACE) for name in TABLE_ORDER], run_id)  # dimensions before facts
    return read_star_schema(warehouse)


def load_csv_files(spark: SparkSession, results_path: str, ratings_path: str, fixes: DataFrame, warehouse: Warehouse) -> StarSchema:
    """Load headed CSV files of results and ratings as ``load_star_schema`` loads the stored feeds.

    A path names a file or a folder of files; each file's header says which column is which.
    """
    results = stage_feed(read_results_feed_csv(spark, results_path))
    return load_star_schema(Feeds(results, stage_feed(read_ratings_feed_csv(spark, ratings_path)), fixes), warehouse)


def stage_feed(feed: DataFrame) -> DataFrame:
    """A feed parsed once; the load reads it several times."""
    ensure_checkpoint_dir(feed.sparkSession)
    return feed.checkpoint()


def read_star_schema(warehouse: Warehouse) -> StarSchema:
    """The committed tables of a warehouse."""
    return StarSchema(
        countries=warehouse.read("countries"),
        tournaments=warehouse.read("tournaments"),
        matches=warehouse.read("matches"),
        ratings=warehouse.read("ratings"),
    )


# Runners ----------------------------------------------------------------------------

def _warehouse_name(data_dir: str, purpose: str) -> str:
    import hashlib

    return f"{purpose}-{hashlib.sha1(data_dir.encode()).hexdigest()[:12]}"


def _loaded(spark: SparkSession, data_dir: str) -> StarSchema:
    return load_star_schema(read_feeds(spark, data_dir), warehouse_for(spark, _warehouse_name(data_dir, "star")))


def run_match_rating_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feeds of ``data_dir`` into a warehouse in the shared folder; the loaded matches by name."""
    return named_matches(_loaded(spark, data_dir))


# One table's ids mean something only beside the others', so loading a table
# replaces all four in one commit; each job returns its own as written.


def run_countries_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feeds of ``data_dir``; the country dimension as written."""
    return _loaded(spark, data_dir).countries


def run_tournaments_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feeds of ``data_dir``; the tournament dimension as written."""
    return _loaded(spark, data_dir).tournaments


def run_matches_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feeds of ``data_dir``; the match fact table as written."""
    return _loaded(spark, data_dir).matches


def run_ratings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feeds of ``data_dir``; the rating fact table as written."""
    return _loaded(spark, data_dir).ratings


def run_star_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Constraint violations of the star schema built from ``data_dir``, of which nothing is published."""
    warehouse = warehouse_for(spark, _warehouse_name(data_dir, "star-check"))
    return star_schema_check(stage_star_schema(read_feeds(spark, data_dir), warehouse, new_run_id())[0])


def run_match_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The serving match view of the feeds in ``data_dir``."""
    feeds = read_feeds(spark, data_dir)
    return match_view_from_rated(rate_matches(feeds.clean_results(), feeds.clean_ratings()))


def run_rating_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The serving rating view of the feeds in ``data_dir``."""
    return rating_view_from_clean(read_feeds(spark, data_dir).clean_ratings())


# Equivalent DuckDB SQL.  Ids are open, so the views are stated on
# names: the id round trip through the star schema is lossless.

MATCH_VIEW_CTE = """match_view AS (
  SELECT match_date, tournament AS tournament_name, home_team, away_team, home_team_score, away_team_score,
         home_team_rating, away_team_rating FROM rated)"""
RATING_VIEW_CTE = """rating_view AS (
  SELECT "date", country AS country_name, rating FROM clean_ratings
  WHERE "date" >= DATE '2000-01-01' AND "date" < DATE '2026-01-01')"""


def view_ctes():
    """Everything up to ``match_view`` and ``rating_view``."""
    return rated_ctes() + [MATCH_VIEW_CTE, RATING_VIEW_CTE]


MATCH_VIEW_SQL = sql_with(view_ctes(), "SELECT * FROM match_view")
RATING_VIEW_SQL = sql_with(view_ctes(), "SELECT * FROM rating_view")
MATCH_RATING_LOAD_SQL = sql_with(
    view_ctes(),
    """SELECT match_date, home_team, away_team, home_team_score, away_team_score, tournament AS tournament_name,
       match_location,
       CASE WHEN home_team_score > away_team_score THEN home_team
            WHEN home_team_score < away_team_score THEN away_team END AS winner,
       home_team_rating, away_team_rating
FROM rated""",
)
