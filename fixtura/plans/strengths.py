"""Team strengths from match results alone, for teams and years without ratings."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fixtura.operators.strength import PAIRS_PER_TASK, count_pairs, fit_strengths
from fixtura.plans.inputs import read_feeds


def yearly_strengths(matches: DataFrame, pairs_per_task: int = PAIRS_PER_TASK) -> DataFrame:
    """Every team's number of matches and rating in every calendar year it played.

    ``matches`` are cleaned results that kept the feed's ``neutral``.  Years
    are fitted on their own; a team at home has an edge unless the ground is
    neutral.  Ratings are on the usual scale: 1500 for an average team, and
    400 more for ten times the odds.
    """
    year, neutral = F.year("match_date"), F.coalesce(F.lower("neutral") == "true", F.lit(False))
    won = F.expr("CASE WHEN home_team_score > away_team_score THEN 1D WHEN home_team_score = away_team_score THEN 0.5D ELSE 0D END")
    pairs = count_pairs(matches, year, "home_team", "away_team", ~neutral, won)
    sides = F.array_distinct(F.array("home_team", "away_team"))
    played = matches.select(year.alias("year"), F.explode(sides).alias("team_name")).groupBy("year", "team_name").agg(F.count(F.lit(1)).alias("matches"))
    strengths = fit_strengths(pairs, pairs_per_task).withColumnsRenamed({"grp": "year", "side": "team_name"})
    rating = 1500 + 400 / math.log(10) * F.col("strength")
    return played.join(strengths, ["year", "team_name"]).select("year", "team_name", "matches", rating.alias("rating"))


def run_yearly_strength_from_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings of all teams in all years from the results feed of ``data_dir``."""
    return yearly_strengths(read_feeds(spark, data_dir).clean_results(keep=("neutral",)))
