"""Feed monitoring and data-quality reports.

These answer "what did cleaning do to the feeds?": how raw names and date
texts resolve, which rows were dropped and why, what each delivered file
held, which teams never find a rating, and the current version of every
re-delivered match.  All are grouped aggregations with map-side combining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fixtura.functions.dates import parse_mixed_date
from fixtura.functions.text import repair_spaces
from fixtura.operators.cleaning import (
    FIXES_CTE,
    RATINGS_REQUIRED,
    RESULTS_REQUIRED,
    any_null,
    apply_name_fixes,
    clean_ctes,
    mixed_date_sql,
)
from fixtura.plans.inputs import RESULTS_TABLE, read_feeds
from fixtura.sources.feeds import (
    RATINGS_READ_CTE,
    RESULTS_READ_CTE,
    RESULTS_TEXT_COLUMNS,
    read_results_feed,
    read_text_sql,
    sql_with,
    table_path,
    tokens_to_null,
)


def normalize_team_names(results_feed: DataFrame, ratings_feed: DataFrame, fixes: DataFrame) -> DataFrame:
    """Every distinct raw team or venue spelling, its cleaned name and how many cells hold it."""
    cells = results_feed.select(F.explode(F.array("home_team", "away_team", "country")).alias("raw_name")).unionByName(
        ratings_feed.select(F.col("team").alias("raw_name"))
    )
    counted = cells.where(F.col("raw_name").isNotNull()).groupBy("raw_name").agg(F.count(F.lit(1)).alias("cells"))
    repaired = counted.withColumn("clean_name", repair_spaces("raw_name"))
    return apply_name_fixes(repaired, fixes, ("clean_name",)).select("raw_name", "clean_name", "cells")


def parse_feed_dates(results_feed: DataFrame, ratings_feed: DataFrame) -> DataFrame:
    """Every distinct raw date text of both feeds and the day it denotes (null if none)."""
    texts = results_feed.select(F.col("date").alias("raw_date")).unionByName(
        ratings_feed.select(F.col("date").alias("raw_date"))
    )
    return (
        texts.where(F.col("raw_date").isNotNull())
        .distinct()
        .select("raw_date", parse_mixed_date("raw_date").alias("parsed_date"))
    )


def _first_missing(columns) -> F.Column:
    expr = None
    for c in reversed(columns):
        expr = F.when(F.col(c).isNull(), F.lit(c)).otherwise(expr if expr is not None else F.lit(None))
    return expr


def dropped_rows_report(results_feed: DataFrame, ratings_feed: DataFrame) -> DataFrame:
    """Rows cleaning drops, per feed and first missing required field."""
    results = results_feed.where(any_null(RESULTS_REQUIRED)).select(
        F.lit("results").alias("feed"), _first_missing(RESULTS_REQUIRED).alias("first_missing")
    )
    ratings = ratings_feed.where(any_null(RATINGS_REQUIRED)).select(
        F.lit("ratings").alias("feed"), _first_missing(RATINGS_REQUIRED).alias("first_missing")
    )
    return (
        results.unionByName(ratings)
        .groupBy("feed", "first_missing")
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy("feed", "first_missing")
    )


def feed_file_audit(results_feed: DataFrame) -> DataFrame:
    """Per delivered file: rows, rows cleaning keeps, exact repeat lines, first and last arrival.

    Repeats are counted by grouping identical rows first (nulls compare
    equal), so a file made mostly of one repeated line is combined map-side.
    A task keeps a SHA-256 digest of each line's text instead of the text.
    ``results_feed`` holds the text as delivered: lines that write a missing
    value in different ways are no repeats of each other.
    """
    # With its length before it, no value can pass for a part of its neighbour.
    text = [F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), F.col(c)), F.lit("-")) for c in RESULTS_TEXT_COLUMNS]
    digests = results_feed.select("source_file", "received_at", F.unhex(F.sha2(F.concat(*text), 256)).alias("line"), *RESULTS_REQUIRED)
    kept = ~any_null(RESULTS_REQUIRED)
    lines = tokens_to_null(digests, RESULTS_REQUIRED).groupBy("source_file", "received_at", "line", kept.alias("kept")).agg(
        F.count(F.lit(1)).alias("copies"))
    return (
        lines.groupBy("source_file")
        .agg(
            F.sum("copies").alias("rows"),
            F.sum(F.when(F.col("kept"), F.col("copies")).otherwise(F.lit(0))).alias("kept"),
            (F.sum("copies") - F.count(F.lit(1))).alias("repeats"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .select(
            "source_file",
            F.col("rows").cast("long").alias("rows"),
            F.col("kept").cast("long").alias("kept"),
            F.col("repeats").cast("long").alias("repeats"),
            "first_received",
            "last_received",
        )
        .orderBy("source_file")
    )


def unrated_team_names(clean_matches: DataFrame, clean_ratings: DataFrame) -> DataFrame:
    """Teams of cleaned matches whose exact name never occurs among cleaned rating countries."""
    sides = clean_matches.select(
        F.explode(F.array_distinct(F.array("home_team", "away_team"))).alias("team_name"), "match_date"
    )
    per_team = sides.groupBy("team_name").agg(
        F.count(F.lit(1)).alias("matches"),
        F.min("match_date").alias("first_match"),
        F.max("match_date").alias("last_match"),
    )
    rated = clean_ratings.select(F.col("country").alias("team_name")).distinct()
    return per_team.join(rated, "team_name", "left_anti").orderBy("team_name")


MATCH_KEY = ("match_date", "home_team", "away_team")


def latest_result_per_match(clean_matches_received: DataFrame) -> DataFrame:
    """One row per (match_date, home_team, away_team): the most recently received version.

    Ties on ``received_at`` go to the greatest home score, then away score,
    tournament and venue.  ``deliveries`` counts every cleaned row of the key.
    """
    version = F.struct(
        "received_at", "home_team_score", "away_team_score", "tournament", "match_location"
    )
    return (
        clean_matches_received.groupBy(*MATCH_KEY)
        .agg(F.max(version).alias("v"), F.count(F.lit(1)).alias("deliveries"))
        .select(
            *MATCH_KEY,
            F.col("v.home_team_score").alias("home_team_score"),
            F.col("v.away_team_score").alias("away_team_score"),
            F.col("v.tournament").alias("tournament"),
            F.col("v.match_location").alias("match_location"),
            F.col("v.received_at").alias("received_at"),
            "deliveries",
        )
    )


# Runners ------------------------------------------------------------------------------

def run_read_results_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw results feed of ``data_dir`` as text, missing tokens as null."""
    return read_feeds(spark, data_dir).results


def run_read_ratings_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw rating feed of ``data_dir`` as text, missing tokens as null."""
    return read_feeds(spark, data_dir).ratings


def run_clean_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, repaired match rows of ``data_dir``."""
    return read_feeds(spark, data_dir).clean_results()


def run_clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, repaired rating rows of ``data_dir``."""
    return read_feeds(spark, data_dir).clean_ratings()


def run_normalize_team_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw team or venue spelling with its cleaned name and cell count."""
    f = read_feeds(spark, data_dir)
    return normalize_team_names(f.results, f.ratings, f.fixes)


def run_parse_feed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw date text with the day it denotes."""
    f = read_feeds(spark, data_dir)
    return parse_feed_dates(f.results, f.ratings)


def run_dropped_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows cleaning drops, per feed and first missing field."""
    f = read_feeds(spark, data_dir)
    return dropped_rows_report(f.results, f.ratings)


def run_feed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery file: rows, kept rows, repeats, first and last arrival."""
    return feed_file_audit(read_results_feed(spark, table_path(data_dir, RESULTS_TABLE), tokens=()))


def run_unrated_team_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team names of cleaned matches that never occur among rated countries."""
    f = read_feeds(spark, data_dir)
    return unrated_team_names(f.clean_results(), f.clean_ratings())


def run_latest_result_per_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current version per match key with its delivery count."""
    return latest_result_per_match(read_feeds(spark, data_dir).clean_results(keep=("received_at",)))


# Equivalent DuckDB SQL.

NORMALIZE_TEAM_NAMES_SQL = sql_with(
    [
        RESULTS_READ_CTE,
        RATINGS_READ_CTE,
        FIXES_CTE,
        """cells AS (SELECT home_team AS raw_name FROM results_read UNION ALL SELECT away_team FROM results_read
  UNION ALL SELECT country FROM results_read UNION ALL SELECT team FROM ratings_read)""",
    ],
    """SELECT raw_name, coalesce(f.canonical_name, replace(raw_name, chr(160), ' ')) AS clean_name,
       CAST(count(*) AS BIGINT) AS cells
FROM cells LEFT JOIN fixes f ON f.alias_name = replace(raw_name, chr(160), ' ')
WHERE raw_name IS NOT NULL GROUP BY ALL""",
)
PARSE_FEED_DATES_SQL = sql_with(
    [RESULTS_READ_CTE, RATINGS_READ_CTE],
    f"""SELECT raw_date, {mixed_date_sql('raw_date')} AS parsed_date FROM (
  SELECT "date" AS raw_date FROM results_read UNION SELECT "date" FROM ratings_read) WHERE raw_date IS NOT NULL""",
)


def _first_missing_sql(columns) -> str:
    return "CASE " + " ".join(f"WHEN \"{c}\" IS NULL THEN '{c}'" for c in columns) + " END"


def _any_null_sql(columns) -> str:
    return " OR ".join(f'"{c}" IS NULL' for c in columns)


DROPPED_ROWS_REPORT_SQL = sql_with(
    [RESULTS_READ_CTE, RATINGS_READ_CTE],
    f"""SELECT feed, first_missing, CAST(count(*) AS BIGINT) AS "rows" FROM (
  SELECT 'results' AS feed, {_first_missing_sql(RESULTS_REQUIRED)} AS first_missing FROM results_read
  WHERE {_any_null_sql(RESULTS_REQUIRED)}
  UNION ALL
  SELECT 'ratings', {_first_missing_sql(RATINGS_REQUIRED)} FROM ratings_read WHERE {_any_null_sql(RATINGS_REQUIRED)})
GROUP BY ALL ORDER BY 1, 2""",
)
_FEED_COLUMNS = ", ".join(f'"{c}"' for c in RESULTS_TEXT_COLUMNS) + ", received_at, source_file"
FEED_FILE_AUDIT_SQL = sql_with(
    [f"lines AS (SELECT {_FEED_COLUMNS}, count(*) AS copies FROM match_feed GROUP BY ALL)"],
    f"""SELECT source_file, CAST(sum(copies) AS BIGINT) AS "rows",
       CAST(sum(CASE WHEN {" OR ".join(f"{read_text_sql(c)} IS NULL" for c in RESULTS_REQUIRED)} THEN 0 ELSE copies END) AS BIGINT) AS kept,
       CAST(sum(copies) - count(*) AS BIGINT) AS repeats,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM lines GROUP BY source_file ORDER BY source_file""",
)
UNRATED_TEAM_NAMES_SQL = sql_with(
    clean_ctes()
    + [
        """sides AS (SELECT home_team AS team_name, match_date FROM clean_results
  UNION ALL SELECT away_team, match_date FROM clean_results WHERE away_team <> home_team)"""
    ],
    """SELECT team_name, CAST(count(*) AS BIGINT) AS matches, min(match_date) AS first_match,
       max(match_date) AS last_match
FROM sides s WHERE NOT EXISTS (SELECT 1 FROM clean_ratings r WHERE r.country = s.team_name)
GROUP BY team_name ORDER BY team_name""",
)
LATEST_RESULT_PER_MATCH_SQL = sql_with(
    clean_ctes(),
    """SELECT match_date, home_team, away_team, home_team_score, away_team_score, tournament, match_location,
       received_at, CAST(count(*) OVER (PARTITION BY match_date, home_team, away_team) AS BIGINT) AS deliveries
FROM clean_results
QUALIFY row_number() OVER (PARTITION BY match_date, home_team, away_team
  ORDER BY received_at DESC, home_team_score DESC, away_team_score DESC, tournament DESC, match_location DESC) = 1""",
)
