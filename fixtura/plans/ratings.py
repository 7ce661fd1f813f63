"""Rating jobs: rating every match, and the per-team rating series built on the same as-of logic.

Every job here reduces the observations to one row per (team, day) first
(the highest rating of the day), so skew in the raw feed never reaches a
window: per team, windows hold at most one row per calendar day, month or
year.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fixtura.functions.numbers import whole_number
from fixtura.operators.asof import asof_attach, collapse_observations, held_before, resolve_asof
from fixtura.operators.cleaning import clean_ctes
from fixtura.plans.inputs import read_feeds
from fixtura.sources.feeds import sql_with

RATING_ROLES = {"home_team": "home_team_rating", "away_team": "away_team_rating"}


def rate_matches(matches: DataFrame, ratings: DataFrame, inclusive: bool = True) -> DataFrame:
    """Each cleaned match with both teams' latest rating dated on (or, if not inclusive, before) its day.

    Among several ratings of a team on that day the highest counts; a team
    with no earlier rating gets null.  One output row per input row.
    """
    return asof_attach(
        matches,
        ratings,
        RATING_ROLES,
        left_time="match_date",
        obs_key="country",
        obs_time="date",
        value="rating",
        inclusive=inclusive,
    )


def changed_days(known: DataFrame, new: DataFrame, last_year: int) -> DataFrame:
    """Per ``team`` and ``year``, the ``spans`` of days on which a rating of ``new`` is the team's latest.

    Spans are in order and do not overlap; ``day`` is the day number of their first ``date``.  Years after ``last_year`` are left out.
    """
    both = known.join(new.select("country"), "country", "left_semi").withColumn("fresh", F.lit(False)).unionByName(new.withColumn("fresh", F.lit(True)))
    days = both.groupBy("country", "date").agg(F.bool_or("fresh").alias("fresh"))
    following = F.lead("date").over(Window.partitionBy("country").orderBy("date"))
    spans = days.withColumn("until", F.coalesce(F.date_sub(following, 1), F.make_date(F.lit(last_year), F.lit(12), F.lit(31))))
    spans = spans.where(F.col("fresh") & (F.col("date") <= F.col("until")) & (F.year("date") <= last_year))
    years = F.sequence(F.year("date"), F.least(F.year("until"), F.lit(last_year)))
    return spans.select(F.col("country").alias("team"), F.explode(years).alias("year"),
                        F.struct("date", "until", F.coalesce(F.unix_date("date"), F.lit(0)).alias("day")).alias("span")).groupBy(
        "team", "year").agg(F.sort_array(F.collect_list("span")).alias("spans"))


def mark_changed(matches: DataFrame, spans: DataFrame) -> DataFrame:
    """Adds ``changed``: whether the match lies in one of either team's ``spans`` of ``changed_days``."""
    found, hit = matches, F.lit(False)
    for side in ("home", "away"):
        own = spans.select(
            F.col("team").alias(f"{side}_team_of_span"), F.col("year").alias(f"{side}_year_of_span"), F.col("spans.day").alias(f"{side}_days_of_span"),
            F.concat(F.array(F.lit(None).cast("date")), "spans.until").alias(f"{side}_untils_of_span"))
        same = (F.col(f"{side}_team") == F.col(f"{side}_team_of_span")) & (F.year("match_date") == F.col(f"{side}_year_of_span"))
        found = found.join(own, same, "left")
        until = held_before(F.unix_date("match_date") + 1, f"{side}_days_of_span", f"{side}_untils_of_span")
        hit = hit | F.coalesce(F.col("match_date") <= until, F.lit(False))
    return found.select(*matches.columns, hit.alias("changed"))


def daily_team_ratings(ratings: DataFrame) -> DataFrame:
    """One row per (country, date): the day's highest rating, its row count and distinct values."""
    return (
        ratings.where(F.col("country").isNotNull() & F.col("date").isNotNull())
        .groupBy("country", "date")
        .agg(
            F.max("rating").alias("rating"),
            F.count(F.lit(1)).alias("observations"),
            F.count_distinct("rating").alias("distinct_ratings"),
        )
    )


def current_team_ratings(ratings: DataFrame) -> DataFrame:
    """Each country's latest rating date, its highest rating that day and that day's row count."""
    daily = (
        ratings.groupBy("country", "date")
        .agg(F.max("rating").alias("rating"), F.count(F.lit(1)).alias("observations"))
    )
    latest = daily.groupBy("country").agg(F.max(F.struct("date", "rating", "observations")).alias("s"))
    return latest.select(
        "country",
        F.col("s.date").alias("date"),
        F.col("s.rating").alias("rating"),
        F.col("s.observations").alias("observations"),
    )


def ratings_on_date(ratings: DataFrame, on_date="2025-12-31") -> DataFrame:
    """Every country's as-of rating on ``on_date``: its latest date up to it and that day's highest rating."""
    day = F.lit(on_date).cast("date") if not isinstance(on_date, dt.date) else F.lit(on_date)
    latest = (
        ratings.where(F.col("date") <= day)
        .groupBy("country")
        .agg(F.max(F.struct("date", "rating")).alias("s"))
    )
    return latest.select("country", F.col("s.date").alias("rating_date"), F.col("s.rating").alias("rating"))


def _period_panel(ratings: DataFrame, period_of) -> DataFrame:
    """Per country, the last daily rating of every period from its first rated period on.

    ``period_of`` maps a date column to an integer period number.  The panel
    runs to the latest period of any rating; periods with no new rating carry
    the previous one forward.  Columns: country, period, rating, rating_date.
    """
    daily = collapse_observations(ratings, "country", "date", ["rating"])
    per_period = (
        daily.withColumn("period", period_of(F.col("date")))
        .groupBy("country", "period")
        .agg(F.max_by(F.struct("rating", "date"), F.col("date")).alias("last"))
    )
    last_period = per_period.select(F.max("period")).scalar()
    spans = per_period.groupBy("country").agg(F.min("period").alias("first_period"))
    grid = spans.select(
        "country", F.explode(F.sequence(F.col("first_period"), last_period)).alias("period")
    )
    w = (
        Window.partitionBy("country")
        .orderBy("period")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    filled = (
        grid.join(per_period, ["country", "period"], "left")
        .withColumn("asof", F.last("last", ignorenulls=True).over(w))
    )
    return filled.select(
        "country",
        "period",
        F.col("asof.rating").alias("rating"),
        F.col("asof.date").alias("rating_date"),
    )


def year_end_top10(ratings: DataFrame, places: int = 10) -> DataFrame:
    """The ten highest positive as-of ratings on 31 December of every year, ties by country name."""
    panel = _period_panel(ratings, F.year)
    w = Window.partitionBy("period").orderBy(F.desc("rating"), F.asc("country"))
    ranked = panel.where(F.col("rating") > 0).withColumn("place", F.row_number().over(w))
    return ranked.where(F.col("place") <= places).select(
        F.col("period").cast("int").alias("year"),
        F.col("place").cast("int").alias("place"),
        "country",
        "rating",
        "rating_date",
    )


def monthly_team_ratings(ratings: DataFrame) -> DataFrame:
    """Every country's as-of rating at each month end from its first rating to the last rated month."""
    panel = _period_panel(ratings, lambda d: F.year(d) * 12 + F.month(d) - 1)
    month_start = F.make_date(
        F.floor(F.col("period") / 12).cast("int"), (F.col("period") % 12 + 1).cast("int"), F.lit(1)
    )
    return panel.select(
        "country",
        F.last_day(month_start).alias("month_end"),
        "rating",
        "rating_date",
    )


def rating_change_audit(ratings_with_change: DataFrame) -> DataFrame:
    """Each rating row with the change recomputed from the team's previous rating day.

    ``previous_rating`` is the highest rating on the country's latest date
    strictly before the row's date.  ``agrees`` compares it with the change
    the feed reports (null when either side is missing).
    """
    rows = ratings_with_change.select(
        "country", "date", "rating", whole_number("change", strict=False).alias("feed_change")
    )
    daily = collapse_observations(rows, "country", "date", ["rating"])
    probes = daily.select("country", "date")
    previous = resolve_asof(probes, daily, "country", "date", ["rating"], inclusive=False).withColumnRenamed(
        "rating", "previous_rating"
    )
    joined = rows.join(previous, ["country", "date"], "left")
    computed = F.col("rating") - F.col("previous_rating")
    return joined.select(
        "country",
        "date",
        "rating",
        "feed_change",
        "previous_rating",
        computed.alias("computed_change"),
        (F.col("feed_change") == computed).alias("agrees"),
    )


# Runners over a data folder holding match_feed, rating_feed and name_fixes.


def run_rate_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated matches (same-day ratings count) from the feeds in ``data_dir``."""
    feeds = read_feeds(spark, data_dir)
    return rate_matches(feeds.clean_results(), feeds.clean_ratings(), inclusive=True)


def run_rate_matches_strictly_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated matches using only ratings dated before the match day."""
    feeds = read_feeds(spark, data_dir)
    return rate_matches(feeds.clean_results(), feeds.clean_ratings(), inclusive=False)


def run_daily_team_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One rating per team and day from the rating feed of ``data_dir``."""
    return daily_team_ratings(read_feeds(spark, data_dir).clean_ratings())


def run_current_team_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's latest rating from the rating feed of ``data_dir``."""
    return current_team_ratings(read_feeds(spark, data_dir).clean_ratings())


def run_ratings_on_date(spark: SparkSession, data_dir: str, on_date="2025-12-31") -> DataFrame:
    """Every team's as-of rating on ``on_date`` from the rating feed of ``data_dir``."""
    return ratings_on_date(read_feeds(spark, data_dir).clean_ratings(), on_date)


def run_year_end_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest as-of ratings on every 31 December."""
    return year_end_top10(read_feeds(spark, data_dir).clean_ratings())


def run_monthly_team_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every team's as-of rating at each month end since its first rating."""
    return monthly_team_ratings(read_feeds(spark, data_dir).clean_ratings())


def run_rating_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rating row with its change recomputed from the team's previous rating day."""
    return rating_change_audit(read_feeds(spark, data_dir).clean_ratings(keep=("change",)))


# Equivalent DuckDB SQL; DuckDB's native ASOF join is an independent
# implementation of the same lookup.


DAILY_CTE = """daily AS (SELECT country, "date", max(rating) AS rating, CAST(count(*) AS BIGINT) AS observations,
  CAST(count(DISTINCT rating) AS BIGINT) AS distinct_ratings FROM clean_ratings GROUP BY country, "date")"""


def _rated_cte(name: str, op: str) -> str:
    return f"""{name} AS (
  SELECT m.match_date, m.home_team, m.away_team, m.home_team_score, m.away_team_score, m.tournament,
         m.match_location, m.match_winner, h.rating AS home_team_rating, a.rating AS away_team_rating, m.received_at
  FROM clean_results m
  ASOF LEFT JOIN daily h ON m.home_team = h.country AND m.match_date {op} h."date"
  ASOF LEFT JOIN daily a ON m.away_team = a.country AND m.match_date {op} a."date")"""


def rated_ctes():
    """Cleaning plus ``daily``, ``rated`` (same-day counts) and ``rated_before`` (strictly earlier)."""
    return clean_ctes() + [DAILY_CTE, _rated_cte("rated", ">="), _rated_cte("rated_before", ">")]


_RATED_COLUMNS = (
    "match_date, home_team, away_team, home_team_score, away_team_score, tournament, match_location, "
    "match_winner, home_team_rating, away_team_rating"
)
RATE_MATCHES_SQL = sql_with(rated_ctes(), f"SELECT {_RATED_COLUMNS} FROM rated")
RATE_MATCHES_STRICTLY_BEFORE_SQL = sql_with(rated_ctes(), f"SELECT {_RATED_COLUMNS} FROM rated_before")
DAILY_TEAM_RATINGS_SQL = sql_with(
    rated_ctes(), 'SELECT country, "date", rating, observations, distinct_ratings FROM daily'
)
CURRENT_TEAM_RATINGS_SQL = sql_with(
    rated_ctes(),
    'SELECT country, "date", rating, observations FROM daily '
    'QUALIFY row_number() OVER (PARTITION BY country ORDER BY "date" DESC) = 1',
)
RATINGS_ON_DATE_SQL = sql_with(
    rated_ctes(),
    'SELECT country, "date" AS rating_date, rating FROM daily WHERE "date" <= DATE \'2025-12-31\' '
    'QUALIFY row_number() OVER (PARTITION BY country ORDER BY "date" DESC) = 1',
)
YEAR_END_TOP10_SQL = sql_with(
    rated_ctes()
    + [
        'bounds AS (SELECT max(year("date")) AS y1 FROM clean_ratings)',
        'firsts AS (SELECT country, min(year("date")) AS fy FROM clean_ratings GROUP BY country)',
        "years AS (SELECT country, unnest(generate_series(fy, y1)) AS yr FROM firsts, bounds)",
        """asof_ye AS (SELECT y.country, y.yr, d.rating, d."date" AS rating_date
  FROM years y ASOF JOIN daily d ON y.country = d.country AND make_date(CAST(y.yr AS INTEGER), 12, 31) >= d."date")""",
    ],
    """SELECT CAST(yr AS INTEGER) AS "year",
       CAST(row_number() OVER (PARTITION BY yr ORDER BY rating DESC, country) AS INTEGER) AS place,
       country, rating, rating_date
FROM asof_ye WHERE rating > 0
QUALIFY place <= 10""",
)
MONTHLY_TEAM_RATINGS_SQL = sql_with(
    rated_ctes()
    + [
        'lastd AS (SELECT max("date") AS l FROM clean_ratings)',
        'firstd AS (SELECT country, min("date") AS f FROM clean_ratings GROUP BY country)',
        """months AS (SELECT country, CAST(last_day(unnest(generate_series(CAST(date_trunc('month', f) AS TIMESTAMP),
  CAST(date_trunc('month', l) AS TIMESTAMP), INTERVAL 1 MONTH))) AS DATE) AS month_end FROM firstd, lastd)""",
    ],
    """SELECT m.country, m.month_end, d.rating, d."date" AS rating_date
FROM months m ASOF JOIN daily d ON m.country = d.country AND m.month_end >= d."date\"""",
)
RATING_CHANGE_AUDIT_SQL = sql_with(
    rated_ctes(),
    """SELECT c.country, c."date", c.rating, c.feed_change, p.rating AS previous_rating,
       c.rating - p.rating AS computed_change, c.feed_change = c.rating - p.rating AS agrees
FROM clean_ratings c ASOF LEFT JOIN daily p ON c.country = p.country AND c."date" > p."date\"""",
)
