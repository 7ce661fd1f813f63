"""Unbroken stretches of history: teams' unbeaten runs and countries' reigns at the top of the ratings.

Both first reduce the feed to one row per team and day, so a window over a
team's history holds at most one row per calendar day, however many it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fixtura.operators.asof import collapse_observations
from fixtura.operators.cleaning import clean_ctes
from fixtura.plans.inputs import read_feeds
from fixtura.plans.ratings import rated_ctes
from fixtura.plans.reports import latest_result_per_match
from fixtura.sources.feeds import sql_with


def longest_unbeaten_runs(results: DataFrame) -> DataFrame:
    """Each team's run of most matches between two days of defeat; the earliest among equals.

    Matches on a day on which the team also lost belong to no run.
    ``ended_on`` is the day of the defeat that ended the run, null if none has.
    """
    def side(own: str, other: str):
        return F.struct(F.col(f"{own}_team").alias("team_name"), (F.col(f"{own}_team_score") - F.col(f"{other}_team_score")).alias("ahead"))

    sides = results.select("match_date", F.inline(F.array(side("home", "away"), side("away", "home"))))
    days = sides.groupBy("team_name", "match_date").agg(
        F.count("*").alias("matches"), F.count_if(F.col("ahead") > 0).alias("wins"), F.bool_or(F.col("ahead") < 0).alias("lost"))
    # From the last day back, so that each day only adds to what the window holds.
    later = Window.partitionBy("team_name").orderBy(F.desc("match_date")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    free = days.withColumn("ended_on", F.min(F.when(F.col("lost"), F.col("match_date"))).over(later)).where("NOT lost")
    runs = free.groupBy("team_name", "ended_on").agg(
        F.sum("matches").alias("matches"), F.sum("wins").alias("wins"), F.min("match_date").alias("first_date"), F.max("match_date").alias("last_date"))
    order = F.struct(F.col("matches"), -F.unix_date("first_date"))
    return runs.groupBy("team_name").agg(F.max_by(F.struct(*runs.columns[1:]), order).alias("run")).select(
        "team_name", "run.matches", "run.wins", (F.col("run.matches") - F.col("run.wins")).alias("draws"),
        "run.first_date", "run.last_date", "run.ended_on").orderBy(F.desc("matches"), "team_name")


def top_rated_reigns(ratings: DataFrame) -> DataFrame:
    """Every unbroken run of days on which no country was rated higher than ``country``.

    A rating holds until the country's next one, the last until the latest
    rating date of all.  Only days and countries that can matter are compared:
    within a month, a rating below what another country kept all month is never
    the highest.
    """
    daily = collapse_observations(ratings, "country", "date", ["rating"])
    following = F.lead("date").over(Window.partitionBy("country").orderBy("date"))
    held = daily.withColumn("until", F.coalesce(F.date_sub(following, 1), daily.select(F.max("date")).scalar()))
    months = F.sequence(F.trunc("date", "month"), F.trunc("until", "month"), F.expr("INTERVAL 1 MONTH"))
    parts = held.select("country", "rating", "date", "until", F.explode(months).alias("month")).select(
        "country", "rating", "month", F.greatest("date", "month").alias("start"), F.least("until", F.last_day("month")).alias("end"))
    kept = parts.groupBy("month", "country").agg(F.min("start").alias("start"), F.min("rating").alias("least")).where("start = month")
    floors = kept.groupBy("month").agg(F.max("least").alias("floor"))
    near = parts.where("rating > 0").join(floors, "month", "left").where("floor IS NULL OR rating >= floor")
    days = near.select("country", "rating", F.explode(F.sequence("start", "end")).alias("day"))
    place = F.rank().over(Window.partitionBy("day").orderBy(F.desc("rating")))
    top = days.withColumn("place", place).where("place = 1")
    # Days in a row minus their number are the same day.
    run = F.date_sub("day", F.row_number().over(Window.partitionBy("country").orderBy("day")))
    return top.withColumn("run", run).groupBy("country", "run").agg(
        F.min("day").alias("start_date"), F.max("day").alias("end_date"), F.count("*").cast("int").alias("days"),
        F.max("rating").alias("highest_rating")).drop("run").orderBy("start_date", "country")


def run_longest_unbeaten_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's longest run without defeat, from the current version of every match."""
    return longest_unbeaten_runs(latest_result_per_match(read_feeds(spark, data_dir).clean_results(keep=("received_at",))))


def run_top_rated_reigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reign at the top of the ratings of ``data_dir``."""
    return top_rated_reigns(read_feeds(spark, data_dir).clean_ratings())


# Equivalent DuckDB SQL.

LONGEST_UNBEATEN_RUNS_SQL = sql_with(
    [
        *clean_ctes(),
        """current AS (
  SELECT * FROM clean_results QUALIFY row_number() OVER (PARTITION BY match_date, home_team, away_team
    ORDER BY received_at DESC, home_team_score DESC, away_team_score DESC, tournament DESC, match_location DESC) = 1)""",
        """sides AS (
  SELECT home_team AS team_name, match_date, home_team_score - away_team_score AS ahead FROM current
  UNION ALL SELECT away_team, match_date, away_team_score - home_team_score FROM current)""",
        "defeats AS (SELECT DISTINCT team_name, match_date AS day FROM sides WHERE ahead < 0)",
        """free AS (
  SELECT s.*, (SELECT min(day) FROM defeats d WHERE d.team_name = s.team_name AND d.day > s.match_date) AS ended_on
  FROM sides s ANTI JOIN defeats x ON x.team_name = s.team_name AND x.day = s.match_date)""",
    ],
    """SELECT team_name, count(*) AS matches, count(*) FILTER (ahead > 0) AS wins, count(*) FILTER (ahead = 0) AS draws,
       min(match_date) AS first_date, max(match_date) AS last_date, ended_on
FROM free GROUP BY team_name, ended_on
QUALIFY row_number() OVER (PARTITION BY team_name ORDER BY count(*) DESC, min(match_date)) = 1""",
)
TOP_RATED_REIGNS_SQL = sql_with(
    [
        *rated_ctes(),
        """steps AS (
  SELECT "date" AS day, row_number() OVER (ORDER BY "date") AS step,
         coalesce(lead("date") OVER (ORDER BY "date") - 1, "date") AS until
  FROM (SELECT DISTINCT "date" FROM daily))""",
        """places AS (SELECT day, step, until, country FROM steps CROSS JOIN (SELECT DISTINCT country FROM daily))""",
        """tops AS (
  SELECT * FROM (
    SELECT p.*, last_value(r.rating IGNORE NULLS) OVER (PARTITION BY p.country ORDER BY p.day) AS rating
    FROM places p LEFT JOIN daily r ON r.country = p.country AND r."date" = p.day)
  WHERE rating > 0 QUALIFY rating = max(rating) OVER (PARTITION BY day))""",
        "runs AS (SELECT *, step - row_number() OVER (PARTITION BY country ORDER BY step) AS run FROM tops)",
    ],
    """SELECT country, min(day) AS start_date, max(until) AS end_date, CAST(max(until) - min(day) + 1 AS INTEGER) AS days,
       max(rating) AS highest_rating
FROM runs GROUP BY country, run""",
)
