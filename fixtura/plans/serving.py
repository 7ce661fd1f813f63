"""Dashboard jobs over a data folder of raw feeds, and the dashboard's start-up snapshot.

A single job that starts from the raw feeds computes the match view
straight from the rated matches (the id round trip through the star schema
is lossless) and the rating view straight from the cleaned ratings.  Each
job narrows the matches to those its question keeps (date window, majors)
before the as-of lookup, and questions that never read a rating skip the
lookup altogether.  A dashboard that serves from a loaded warehouse passes
the views of ``fixtura.plans.star`` instead; the question functions are the
same.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fixtura.operators.logistic import fit_logistic, grouped_trials
from fixtura.plans import dashboard as q
from fixtura.plans.inputs import read_feeds
from fixtura.plans.ratings import rate_matches
from fixtura.plans.star import match_view_from_rated, rating_view_from_clean, view_ctes
from fixtura.sources.feeds import sql_with


def feed_match_view(spark: SparkSession, data_dir: str, where: Column | None = None) -> DataFrame:
    """The match view of the feeds in ``data_dir``, optionally only for matches passing ``where``.

    ``where`` is a condition on cleaned match columns (``match_date``,
    ``tournament``); it is applied before rating, so the as-of lookup only
    runs for matches the question keeps.  Ratings always keep their full
    history: a match in 2000 may need a rating from 1999.
    """
    feeds = read_feeds(spark, data_dir)
    matches = feeds.clean_results()
    if where is not None:
        matches = matches.where(where)
    return match_view_from_rated(rate_matches(matches, feeds.clean_ratings()))


def feed_match_scores(spark: SparkSession, data_dir: str, where: Column | None = None) -> DataFrame:
    """The match view's rows without the rating columns, for questions that never read a rating.

    Rating adds exactly one row per cleaned match, so these are the match
    view's rows; skipping the lookup saves its shuffles.
    """
    matches = read_feeds(spark, data_dir).clean_results()
    if where is not None:
        matches = matches.where(where)
    return matches.select(
        "match_date",
        F.col("tournament").alias("tournament_name"),
        "home_team",
        "away_team",
        "home_team_score",
        "away_team_score",
    )


def feed_rating_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_view_from_clean(read_feeds(spark, data_dir).clean_ratings())


def _dates(start: str, end: str) -> Column:
    return q.in_window("match_date", start, end)


def _majors() -> Column:
    return F.col("tournament").isin(*q.MAJOR_TOURNAMENTS)


def _upset_rows() -> Column:
    return _dates(q.ERA_START, q.UPSET_WINDOW_END)


def _calibration_rows() -> Column:
    return _dates(q.ERA_START, q.CALIBRATION_END) & (F.col("home_team_score") != F.col("away_team_score"))


def _tournament_rows(tournament: str) -> Column | None:
    return None if tournament == q.ALL_TOURNAMENTS else F.col("tournament") == F.lit(tournament)


def _after_year(year: int) -> Column:
    return F.col("match_date") >= F.lit(f"{year + 1:04d}-01-01").cast("date")


def run_rated_match_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated matches of 2000 to February 2026."""
    return q.rated_match_window(feed_match_view(spark, data_dir, _upset_rows()))


def run_favorite_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Favorite win rate in decisive rated matches per gap bin."""
    return q.favorite_calibration(feed_match_view(spark, data_dir, _calibration_rows()))


def run_calibration_by_tournament(spark: SparkSession, data_dir: str) -> DataFrame:
    """Favorite win rate per tournament and gap bin."""
    return q.calibration_by_tournament(feed_match_view(spark, data_dir, _calibration_rows()))


def run_favorite_outcomes_by_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Favorite wins, draws and losses per gap bin."""
    rows = _dates(q.ERA_START, q.CALIBRATION_END)
    return q.favorite_outcomes_by_gap(feed_match_view(spark, data_dir, rows))


def run_match_favorites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rated match of the upset window with favorite, underdog and upset flags."""
    return q.match_favorites(q.rated_match_window(feed_match_view(spark, data_dir, _upset_rows())))


def _upset_window(spark: SparkSession, data_dir: str, tournament: str | None) -> DataFrame:
    if tournament is None or tournament not in q.MAJOR_TOURNAMENTS:
        rows = _upset_rows() & _majors()
    else:
        rows = _upset_rows() & (F.col("tournament") == F.lit(tournament))
    return q.rated_match_window(feed_match_view(spark, data_dir, rows))


def run_underdog_upsets(spark: SparkSession, data_dir: str, tournament: str = "FIFA World Cup", **limits: int) -> DataFrame:
    """Upset rates of underdogs in one major (any other name: all six).

    ``limits`` may set ``min_matches``, ``loss_gap`` and ``draw_gap``.
    """
    return q.underdog_upsets(_upset_window(spark, data_dir, tournament), tournament, **limits)


def run_top_upsetters(spark: SparkSession, data_dir: str, tournament: str = "FIFA World Cup", **limits: int) -> DataFrame:
    """The five highest non-zero upset rates for one tournament choice; ``limits`` as for ``run_underdog_upsets``, and ``k``."""
    return q.top_upsetters(_upset_window(spark, data_dir, tournament), tournament, **limits)


def run_rating_gap_drift_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median rating gap of rated matches per year: whether fixtures became more even."""
    return q.rating_gap_drift_by_year(q.rated_match_window(feed_match_view(spark, data_dir, _upset_rows())))


def run_tournament_overperformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points of each team in each major against what its ratings led one to expect."""
    return q.tournament_overperformance(_upset_window(spark, data_dir, None))


def run_favorite_win_rate_by_venue(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the higher-rated team wins decisive matches at home, away and on neutral ground."""
    feeds = read_feeds(spark, data_dir)
    matches = feeds.clean_results(keep=("neutral",)).where(q.in_window("match_date", q.ERA_START, q.CALIBRATION_END))
    view = match_view_from_rated(rate_matches(matches, feeds.clean_ratings()), keep=("neutral",))
    return q.favorite_win_rate_by_venue(view)


def run_upsets_by_major(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upset tables of all six majors at once."""
    return q.upsets_by_major(_upset_window(spark, data_dir, None))


def run_tournament_competitiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median rating gap per major."""
    return q.tournament_competitiveness(_upset_window(spark, data_dir, None))


def run_approx_median_gap_by_tournament(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based median rating gap per major."""
    return q.approx_median_gap_by_tournament(_upset_window(spark, data_dir, None))


def run_goals_by_tournament(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean total goals per major."""
    return q.goals_by_tournament(feed_match_scores(spark, data_dir, _majors()))


def run_goals_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean total goals per year."""
    return q.goals_by_year(feed_match_scores(spark, data_dir))


def run_goal_margin_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute goal difference per year."""
    return q.goal_margin_by_year(feed_match_scores(spark, data_dir))


def run_goal_trends(spark: SparkSession, data_dir: str, tournament: str = q.ALL_TOURNAMENTS) -> DataFrame:
    """Yearly goals and margins for one tournament choice, in long form."""
    return q.goal_trends(feed_match_scores(spark, data_dir, _tournament_rows(tournament)), tournament)


def run_goal_trends_by_tournament(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly goals and margins for every chart choice, in long form."""
    return q.goal_trends_by_tournament(feed_match_scores(spark, data_dir))


def run_draw_rate_by_year(spark: SparkSession, data_dir: str, tournament: str = q.ALL_TOURNAMENTS) -> DataFrame:
    """Yearly draw share for one tournament choice."""
    rows = _after_year(q.FIRST_DRAW_YEAR_EXCLUDED)
    only = _tournament_rows(tournament)
    return q.draw_rate_by_year(feed_match_scores(spark, data_dir, rows if only is None else rows & only), tournament)


def run_draw_rate_by_tournament_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly draw share for every chart choice."""
    scores = feed_match_scores(spark, data_dir, _after_year(q.FIRST_DRAW_YEAR_EXCLUDED))
    return q.draw_rate_by_tournament_year(scores)


def run_head_to_head_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meetings, wins, draws and goals per pair of teams."""
    return q.head_to_head_record(feed_match_scores(spark, data_dir))


def run_rating_coverage_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, how many matches found home, away and both ratings."""
    feeds = read_feeds(spark, data_dir)
    return q.rating_coverage_by_year(rate_matches(feeds.clean_results(), feeds.clean_ratings()))


def run_rating_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten positive ratings on the rating view's latest date."""
    return q.rating_leaderboard(feed_rating_view(spark, data_dir))


def run_rating_history(spark: SparkSession, data_dir: str, countries=q.DEFAULT_HISTORY_COUNTRIES) -> DataFrame:
    """Rating view rows of the chosen countries."""
    return q.rating_history(feed_rating_view(spark, data_dir), countries)


def run_rated_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct country names of the rating view."""
    return q.rated_countries(feed_rating_view(spark, data_dir))


# Logistic calibration -------------------------------------------------------------

def favorite_win_logistic(match_view: DataFrame) -> DataFrame:
    """Intercept and slope of P(favorite wins) = logistic(a + b * gap / 100) on decisive rated matches.

    Rows: both ratings present, unequal scores, 2000 to 2025, gap above 0
    (no upper cap).  One output row with the fit and the number of rows.
    """
    base = q.decisive_rated_era(match_view).where(q.rating_gap() > 0)
    grouped = grouped_trials(base, q.rating_gap() / F.lit(100.0), q.favorite_won()).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        a, b = fit_logistic(grouped)
        matches = grouped.agg(F.sum("n").cast("long").alias("matches")).first()["matches"] or 0
    finally:
        grouped.unpersist()
    spark = match_view.sparkSession
    return spark.createDataFrame([(float(a), float(b), int(matches))], "intercept double, slope double, matches bigint")


def run_favorite_win_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic fit of the favorite's win probability on the rating gap."""
    return favorite_win_logistic(feed_match_view(spark, data_dir, _calibration_rows()))


# Dashboard start-up -------------------------------------------------------------------

SNAPSHOT_SCHEMA = "chart string, item string, measure string, value double"


def _long(chart: str, df: DataFrame, item: str, measures) -> DataFrame:
    return df.select(
        F.lit(chart).alias("chart"),
        F.col(item).cast("string").alias("item"),
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
        ).alias("m"),
    ).select("chart", "item", "m.measure", "m.value")


def dashboard_snapshot(match_view: DataFrame, rating_view: DataFrame) -> DataFrame:
    """The four charts drawn at start-up, from views loaded once and kept in memory.

    Competitiveness, the leaderboard, calibration and goals per tournament, in
    one long table (chart, item, measure, value) ready to serve.  The views
    stay persisted for the interactive charts that follow.
    """
    mv = match_view.persist(StorageLevel.MEMORY_AND_DISK)
    rv = rating_view.persist(StorageLevel.MEMORY_AND_DISK)
    window = q.rated_match_window(mv)
    leaderboard = q.rating_leaderboard(rv).withColumn(
        "item", F.concat_ws(" ", F.col("date").cast("string"), F.col("country_name"))
    )
    parts = [
        _long("tournament_competitiveness", q.tournament_competitiveness(window), "tournament_name", ["matches", "median_elo_gap"]),
        _long("rating_leaderboard", leaderboard, "item", ["rating"]),
        _long("favorite_calibration", q.favorite_calibration(mv), "elo_gap_bin", ["matches", "fav_wins", "fav_win_pct"]),
        _long("goals_by_tournament", q.goals_by_tournament(mv), "tournament_name", ["avg_goals"]),
    ]
    return reduce(DataFrame.unionByName, parts)


def run_dashboard_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four start-up charts in one long table."""
    return dashboard_snapshot(feed_match_view(spark, data_dir), feed_rating_view(spark, data_dir))


# Equivalent DuckDB SQL of the dashboard questions, over the views of
# ``fixtura.plans.star``.  round_even(x * 100, 0) / 100 is the same
# halves-to-even rounding as ``round2``.

_MAJORS_SQL = ", ".join("'" + t + "'" for t in q.MAJOR_TOURNAMENTS)


def _r2(expr: str) -> str:
    return f"round_even(({expr}) * 100, 0) / 100"


def _pct(part: str, whole: str) -> str:
    return _r2(f"100 * ({part}) / ({whole})")


_BIN_LABEL = "CAST((b - 1) * 50 + 1 AS VARCHAR) || '-' || CAST(b * 50 AS VARCHAR)"
_GAP = "abs(home_team_rating - away_team_rating)"
_FAV_WON = (
    "((home_team_rating > away_team_rating AND home_team_score > away_team_score) OR "
    "(away_team_rating > home_team_rating AND away_team_score > home_team_score))"
)
_FAV_LOST = (
    "((home_team_rating > away_team_rating AND home_team_score < away_team_score) OR "
    "(away_team_rating > home_team_rating AND away_team_score < home_team_score))"
)
_BINNED_CTES = [
    f"""era AS (SELECT *, {_GAP} AS gap FROM match_view
  WHERE home_team_rating IS NOT NULL AND away_team_rating IS NOT NULL
    AND match_date >= DATE '2000-01-01' AND match_date < DATE '2026-01-01')""",
    """binned AS (SELECT *, CAST(ceil(gap / 50.0) AS INTEGER) AS b FROM era WHERE gap BETWEEN 1 AND 500)""",
]
_WINDOW_CTE = """rated_window AS (SELECT * FROM match_view
  WHERE home_team_rating IS NOT NULL AND away_team_rating IS NOT NULL
    AND match_date >= DATE '2000-01-01' AND match_date < DATE '2026-03-01')"""
_FAVORITES_CTE = """favorites AS (
  SELECT match_date, tournament_name, home_team_score, away_team_score,
         CASE WHEN away_team_rating > home_team_rating THEN away_team ELSE home_team END AS favorite_team,
         CASE WHEN away_team_rating > home_team_rating THEN home_team ELSE away_team END AS underdog_team,
         abs(home_team_rating - away_team_rating) AS rating_gap,
         CASE WHEN fs > us THEN 'won' WHEN fs < us THEN 'lost' ELSE 'drew' END AS favorite_result
  FROM (SELECT *, CASE WHEN away_team_rating > home_team_rating THEN away_team_score ELSE home_team_score END AS fs,
               CASE WHEN away_team_rating > home_team_rating THEN home_team_score ELSE away_team_score END AS us
        FROM rated_window))"""
_LABELLED_CTE = """labelled AS (
  SELECT *, (favorite_result <> 'drew' AND rating_gap >= 150) OR (favorite_result = 'drew' AND rating_gap >= 250) AS counted
  FROM favorites)"""


def _dash(extra_ctes, body: str) -> str:
    return sql_with(view_ctes() + list(extra_ctes), body)


def _upsets_body(where: str, group: str, select_group: str) -> str:
    return f"""SELECT {select_group}, CAST(count(*) AS BIGINT) AS underdog_matches,
       CAST(count_if(favorite_result <> 'won') AS BIGINT) AS underdog_upsets,
       {_pct("count_if(favorite_result <> 'won')", "count(*)")} AS underdog_upset_pct
FROM labelled WHERE counted AND {where}
GROUP BY {group} HAVING count(*) >= 6"""


RATED_MATCH_WINDOW_SQL = _dash([_WINDOW_CTE], "SELECT * FROM rated_window")
FAVORITE_CALIBRATION_SQL = _dash(
    _BINNED_CTES,
    f"""SELECT {_BIN_LABEL} AS elo_gap_bin, CAST(count(*) AS BIGINT) AS matches,
       CAST(count_if({_FAV_WON}) AS BIGINT) AS fav_wins, {_pct(f"count_if({_FAV_WON})", "count(*)")} AS fav_win_pct
FROM binned WHERE home_team_score <> away_team_score GROUP BY b ORDER BY b""",
)
CALIBRATION_BY_TOURNAMENT_SQL = _dash(
    _BINNED_CTES,
    f"""SELECT tournament_name, {_BIN_LABEL} AS elo_gap_bin, CAST(count(*) AS BIGINT) AS matches,
       CAST(count_if({_FAV_WON}) AS BIGINT) AS fav_wins, {_pct(f"count_if({_FAV_WON})", "count(*)")} AS fav_win_pct
FROM binned WHERE home_team_score <> away_team_score GROUP BY tournament_name, b ORDER BY tournament_name, b""",
)
FAVORITE_OUTCOMES_BY_GAP_SQL = _dash(
    _BINNED_CTES,
    f"""SELECT {_BIN_LABEL} AS elo_gap_bin, CAST(count(*) AS BIGINT) AS matches,
       CAST(count_if({_FAV_WON}) AS BIGINT) AS fav_wins,
       CAST(count_if(home_team_score = away_team_score) AS BIGINT) AS draws,
       CAST(count_if({_FAV_LOST}) AS BIGINT) AS fav_losses,
       {_pct(f"count_if({_FAV_WON})", "count(*)")} AS fav_win_pct
FROM binned GROUP BY b ORDER BY b""",
)
MATCH_FAVORITES_SQL = _dash(
    [_WINDOW_CTE, _FAVORITES_CTE, _LABELLED_CTE],
    """SELECT match_date, tournament_name, home_team_score, away_team_score, favorite_team, underdog_team,
       rating_gap, favorite_result, counted, counted AND favorite_result <> 'won' AS is_upset FROM labelled""",
)
UNDERDOG_UPSETS_SQL = _dash(
    [_WINDOW_CTE, _FAVORITES_CTE, _LABELLED_CTE],
    _upsets_body("tournament_name = 'FIFA World Cup'", "underdog_team", "underdog_team"),
)
TOP_UPSETTERS_SQL = _dash(
    [_WINDOW_CTE, _FAVORITES_CTE, _LABELLED_CTE],
    "SELECT * FROM ("
    + _upsets_body("tournament_name = 'FIFA World Cup'", "underdog_team", "underdog_team")
    + ") WHERE underdog_upset_pct > 0 ORDER BY underdog_upset_pct DESC, underdog_team LIMIT 5",
)
UPSETS_BY_MAJOR_SQL = _dash(
    [_WINDOW_CTE, _FAVORITES_CTE, _LABELLED_CTE],
    _upsets_body(
        f"tournament_name IN ({_MAJORS_SQL})",
        "tournament_name, underdog_team",
        "tournament_name AS tournament_choice, underdog_team",
    ),
)
TOURNAMENT_COMPETITIVENESS_SQL = _dash(
    [_WINDOW_CTE],
    f"""SELECT tournament_name, CAST(count(*) AS BIGINT) AS matches, {_r2(f"median({_GAP})")} AS median_elo_gap
FROM rated_window WHERE tournament_name IN ({_MAJORS_SQL}) GROUP BY tournament_name ORDER BY median_elo_gap""",
)
RATING_GAP_DRIFT_BY_YEAR_SQL = _dash(
    [_WINDOW_CTE],
    f"""SELECT CAST(year(match_date) AS INTEGER) AS "year", CAST(count(*) AS BIGINT) AS matches,
       CAST(median({_GAP}) AS DOUBLE) AS median_elo_gap
FROM rated_window GROUP BY 1 ORDER BY 1""",
)
TOURNAMENT_OVERPERFORMANCE_SQL = _dash(
    [
        _WINDOW_CTE,
        """sides AS (
  SELECT tournament_name, home_team AS team_name, home_team_score AS own, away_team_score AS other,
         home_team_rating AS own_rating, away_team_rating AS other_rating FROM rated_window
  UNION ALL SELECT tournament_name, away_team, away_team_score, home_team_score, away_team_rating, home_team_rating
  FROM rated_window)""",
        """scored AS (
  SELECT *, CASE WHEN own > other THEN 1.0 WHEN own = other THEN 0.5 ELSE 0.0 END::DOUBLE AS point,
         1 / (1 + pow(10, (other_rating - own_rating) / 400.0)) AS expected FROM sides)""",
    ],
    f"""SELECT tournament_name, team_name, CAST(count(*) AS BIGINT) AS matches, sum(point) AS points,
       {_r2("sum(expected)")} AS expected_points, {_r2("sum(point) - sum(expected)")} AS surplus
FROM scored WHERE tournament_name IN ({_MAJORS_SQL}) GROUP BY ALL ORDER BY 1, 2""",
)
GOALS_BY_TOURNAMENT_SQL = _dash(
    [],
    f"""SELECT tournament_name, {_r2("avg(home_team_score + away_team_score)")} AS avg_goals
FROM match_view WHERE tournament_name IN ({_MAJORS_SQL}) GROUP BY tournament_name ORDER BY avg_goals DESC""",
)
GOALS_BY_YEAR_SQL = _dash(
    [],
    f"""SELECT CAST(year(match_date) AS INTEGER) AS "year", {_r2("avg(home_team_score + away_team_score)")} AS avg_goals
FROM match_view GROUP BY 1 ORDER BY 1""",
)
GOAL_MARGIN_BY_YEAR_SQL = _dash(
    [],
    f"""SELECT CAST(year(match_date) AS INTEGER) AS "year",
       {_r2("avg(abs(home_team_score - away_team_score))")} AS avg_goal_diff
FROM match_view GROUP BY 1 ORDER BY 1""",
)
_YEAR_TOURNAMENT_CTE = """per_choice AS (
  SELECT 'All' AS tournament_choice, * FROM match_view
  UNION ALL
  SELECT tournament_name AS tournament_choice, * FROM match_view WHERE tournament_name IN ({majors}))""".format(
    majors=_MAJORS_SQL
)
_TRENDS_BODY = f"""SELECT {{choice}} CAST(year(match_date) AS INTEGER) AS "year", 'Average Goals' AS metric,
       {_r2("avg(home_team_score + away_team_score)")} AS value
FROM {{source}} GROUP BY {{group}} year(match_date)
UNION ALL
SELECT {{choice}} CAST(year(match_date) AS INTEGER) AS "year", 'Average Goal Differential' AS metric,
       {_r2("avg(abs(home_team_score - away_team_score))")} AS value
FROM {{source}} GROUP BY {{group}} year(match_date)"""
GOAL_TRENDS_SQL = _dash([], _TRENDS_BODY.format(choice="", source="match_view", group=""))
GOAL_TRENDS_BY_TOURNAMENT_SQL = _dash(
    [_YEAR_TOURNAMENT_CTE],
    _TRENDS_BODY.format(choice="tournament_choice,", source="per_choice", group="tournament_choice,"),
)
_DRAWS_BODY = f"""SELECT {{choice}} CAST(year(match_date) AS INTEGER) AS "year", CAST(count(*) AS BIGINT) AS matches,
       CAST(count_if(home_team_score = away_team_score) AS BIGINT) AS draws,
       {_pct("count_if(home_team_score = away_team_score)", "count(*)")} AS draw_pct
FROM {{source}} WHERE year(match_date) > 1903 GROUP BY {{group}} year(match_date) HAVING count(*) >= 10"""
DRAW_RATE_BY_YEAR_SQL = _dash([], _DRAWS_BODY.format(choice="", source="match_view", group=""))
DRAW_RATE_BY_TOURNAMENT_YEAR_SQL = _dash(
    [_YEAR_TOURNAMENT_CTE],
    _DRAWS_BODY.format(choice="tournament_choice,", source="per_choice", group="tournament_choice,"),
)
RATING_COVERAGE_BY_YEAR_SQL = _dash(
    [],
    f"""SELECT CAST(year(match_date) AS INTEGER) AS "year", CAST(count(*) AS BIGINT) AS matches,
       CAST(count(home_team_rating) AS BIGINT) AS home_rated, CAST(count(away_team_rating) AS BIGINT) AS away_rated,
       CAST(count_if(home_team_rating IS NOT NULL AND away_team_rating IS NOT NULL) AS BIGINT) AS both_rated,
       {_pct("count_if(home_team_rating IS NOT NULL AND away_team_rating IS NOT NULL)", "count(*)")} AS both_rated_pct
FROM rated GROUP BY 1 ORDER BY 1""",
)
RATING_LEADERBOARD_SQL = _dash(
    [],
    """SELECT "date", country_name, rating FROM rating_view
WHERE "date" = (SELECT max("date") FROM rating_view) AND rating > 0
ORDER BY rating DESC, country_name LIMIT 10""",
)
RATING_HISTORY_SQL = _dash(
    [],
    "SELECT * FROM rating_view WHERE country_name IN ("
    + ", ".join("'" + c + "'" for c in q.DEFAULT_HISTORY_COUNTRIES)
    + ') ORDER BY "date", country_name',
)
RATED_COUNTRIES_SQL = _dash([], "SELECT DISTINCT country_name FROM rating_view ORDER BY 1")
HEAD_TO_HEAD_RECORD_SQL = _dash(
    [
        """pairs AS (SELECT least(home_team, away_team) AS team_a, greatest(home_team, away_team) AS team_b,
  CASE WHEN home_team <= away_team THEN home_team_score ELSE away_team_score END AS ag,
  CASE WHEN home_team <= away_team THEN away_team_score ELSE home_team_score END AS bg, match_date FROM match_view)"""
    ],
    """SELECT team_a, team_b, CAST(count(*) AS BIGINT) AS matches, CAST(count_if(ag > bg) AS BIGINT) AS team_a_wins,
       CAST(count_if(bg > ag) AS BIGINT) AS team_b_wins, CAST(count_if(ag = bg) AS BIGINT) AS draws,
       CAST(sum(ag) AS BIGINT) AS team_a_goals, CAST(sum(bg) AS BIGINT) AS team_b_goals,
       min(match_date) AS first_match, max(match_date) AS last_match
FROM pairs GROUP BY team_a, team_b ORDER BY team_a, team_b""",
)
