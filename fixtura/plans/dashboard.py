"""The dashboard's questions, as functions over the serving views.

Inputs are the match view (``match_date, tournament_name, home_team,
away_team, home_team_score, away_team_score, home_team_rating,
away_team_rating``) and the rating view (``date, country_name, rating``).
Each function is one lazy plan: filters first, then a single grouped
aggregation with map-side partial aggregation, then a small sort.  Results
are bounded by the number of groups (bins, years, tournaments, teams).

Percentages are ``100 * part / whole`` and every displayed mean, median and
percentage is rounded to two decimals with halves to even.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fixtura.functions.bins import gap_bin_index, gap_bin_label
from fixtura.functions.numbers import percent, round2

# The six major tournaments, written exactly as in the feed.
MAJOR_TOURNAMENTS = (
    "FIFA World Cup",
    "UEFA Euro",
    "Copa América",
    "AFC Asian Cup",
    "Gold Cup",
    "African Cup of Nations",
)
ALL_TOURNAMENTS = "All"
CHART_CHOICES = (ALL_TOURNAMENTS,) + MAJOR_TOURNAMENTS

# Date windows: the calibration chart and the rating view end with 2025;
# the upset and competitiveness charts also take January and February 2026.
ERA_START = "2000-01-01"
CALIBRATION_END = "2026-01-01"
UPSET_WINDOW_END = "2026-03-01"

LOSS_GAP = 150
DRAW_GAP = 250
MIN_UNDERDOG_MATCHES = 6
MIN_DRAW_YEAR_MATCHES = 10
FIRST_DRAW_YEAR_EXCLUDED = 1903

GOALS_METRIC = "Average Goals"
MARGIN_METRIC = "Average Goal Differential"


# Row-level expressions ------------------------------------------------------

def rating_gap() -> Column:
    return F.abs(F.col("home_team_rating") - F.col("away_team_rating"))


def total_goals() -> Column:
    return F.col("home_team_score") + F.col("away_team_score")


def goal_margin() -> Column:
    return F.abs(F.col("home_team_score") - F.col("away_team_score"))


def both_rated() -> Column:
    return F.col("home_team_rating").isNotNull() & F.col("away_team_rating").isNotNull()


def in_window(col: str, start: str, end: str) -> Column:
    """Half-open date window ``start <= col < end``."""
    return (F.col(col) >= F.lit(start).cast("date")) & (F.col(col) < F.lit(end).cast("date"))


def favorite_won() -> Column:
    """The strictly higher-rated side scored more (false when ratings are equal)."""
    home_fav = F.col("home_team_rating") > F.col("away_team_rating")
    away_fav = F.col("away_team_rating") > F.col("home_team_rating")
    return (home_fav & (F.col("home_team_score") > F.col("away_team_score"))) | (
        away_fav & (F.col("away_team_score") > F.col("home_team_score"))
    )


def favorite_lost() -> Column:
    home_fav = F.col("home_team_rating") > F.col("away_team_rating")
    away_fav = F.col("away_team_rating") > F.col("home_team_rating")
    return (home_fav & (F.col("home_team_score") < F.col("away_team_score"))) | (
        away_fav & (F.col("away_team_score") < F.col("home_team_score"))
    )


def is_draw() -> Column:
    return F.col("home_team_score") == F.col("away_team_score")


def major_only(df: DataFrame) -> DataFrame:
    return df.where(F.col("tournament_name").isin(*MAJOR_TOURNAMENTS))


def tournament_choice(df: DataFrame, tournament: str) -> DataFrame:
    """'All' keeps every row; any other name keeps rows of exactly that tournament."""
    if tournament == ALL_TOURNAMENTS:
        return df
    return df.where(F.col("tournament_name") == F.lit(tournament))


# Views ------------------------------------------------------------------------

def rated_match_window(match_view: DataFrame, start: str = ERA_START, end: str = UPSET_WINDOW_END) -> DataFrame:
    """Matches with both sides rated, played in ``[start, end)``."""
    return match_view.where(both_rated() & in_window("match_date", start, end))


def decisive_rated_era(match_view: DataFrame) -> DataFrame:
    """Rated, decisive matches of 2000 to 2025: the base of the calibration questions."""
    return match_view.where(both_rated() & ~is_draw() & in_window("match_date", ERA_START, CALIBRATION_END))


# Calibration ----------------------------------------------------------------

def _binned(df: DataFrame) -> DataFrame:
    return df.withColumn("__bin", gap_bin_index(rating_gap())).where(F.col("__bin").isNotNull())


def favorite_calibration(match_view: DataFrame) -> DataFrame:
    """Favorite win rate in decisive rated matches of 2000-2025, per rating-gap bin of width 50."""
    per_gap = decisive_rated_era(match_view).groupBy(rating_gap().alias("gap"))
    return calibration_from_gaps(per_gap.agg(F.count(F.lit(1)).alias("matches"), F.count_if(favorite_won()).alias("fav_wins")))


def calibration_from_gaps(counts: DataFrame) -> DataFrame:
    """``favorite_calibration`` from ``matches`` and ``fav_wins`` per rating ``gap``."""
    binned = counts.withColumn("__bin", gap_bin_index("gap")).where(F.col("__bin").isNotNull() & (F.col("matches") > 0))
    agg = binned.groupBy("__bin").agg(F.sum("matches").alias("matches"), F.sum("fav_wins").alias("fav_wins"))
    return agg.orderBy("__bin").select(
        gap_bin_label("__bin").alias("elo_gap_bin"),
        "matches",
        "fav_wins",
        percent("fav_wins", "matches").alias("fav_win_pct"),
    )


def calibration_by_tournament(match_view: DataFrame) -> DataFrame:
    """``favorite_calibration`` separately for every tournament."""
    agg = (
        _binned(decisive_rated_era(match_view))
        .groupBy("tournament_name", "__bin")
        .agg(F.count(F.lit(1)).alias("matches"), F.count_if(favorite_won()).alias("fav_wins"))
    )
    return agg.orderBy("tournament_name", "__bin").select(
        "tournament_name",
        gap_bin_label("__bin").alias("elo_gap_bin"),
        "matches",
        "fav_wins",
        percent("fav_wins", "matches").alias("fav_win_pct"),
    )


def favorite_outcomes_by_gap(match_view: DataFrame) -> DataFrame:
    """Wins, draws and losses of the higher-rated side per gap bin, draws included."""
    base = match_view.where(both_rated() & in_window("match_date", ERA_START, CALIBRATION_END))
    agg = (
        _binned(base)
        .groupBy("__bin")
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.count_if(favorite_won()).alias("fav_wins"),
            F.count_if(is_draw()).alias("draws"),
            F.count_if(favorite_lost()).alias("fav_losses"),
        )
    )
    return agg.orderBy("__bin").select(
        gap_bin_label("__bin").alias("elo_gap_bin"),
        "matches",
        "fav_wins",
        "draws",
        "fav_losses",
        percent("fav_wins", "matches").alias("fav_win_pct"),
    )


# Upsets -----------------------------------------------------------------------

def match_favorites(rated_window: DataFrame, loss_gap: int = LOSS_GAP, draw_gap: int = DRAW_GAP) -> DataFrame:
    """Every rated match labelled with favorite, underdog, gap, the favorite's result and upset flags.

    The away side is the favorite only when rated strictly higher; at equal
    ratings the home side is.  A match counts toward upset rates when the
    favorite lost or won at a gap of at least ``loss_gap`` or drew at a gap of
    at least ``draw_gap``; it is an upset when counted and not won.
    """
    away_fav = F.col("away_team_rating") > F.col("home_team_rating")
    fav = F.when(away_fav, F.col("away_team")).otherwise(F.col("home_team"))
    dog = F.when(away_fav, F.col("home_team")).otherwise(F.col("away_team"))
    fav_score = F.when(away_fav, F.col("away_team_score")).otherwise(F.col("home_team_score"))
    dog_score = F.when(away_fav, F.col("home_team_score")).otherwise(F.col("away_team_score"))
    result = (
        F.when(fav_score > dog_score, F.lit("won")).when(fav_score < dog_score, F.lit("lost")).otherwise(F.lit("drew"))
    )
    gap = rating_gap()
    labelled = rated_window.select(
        "match_date",
        "tournament_name",
        "home_team_score",
        "away_team_score",
        fav.alias("favorite_team"),
        dog.alias("underdog_team"),
        gap.alias("rating_gap"),
        result.alias("favorite_result"),
    )
    res = F.col("favorite_result")
    g = F.col("rating_gap")
    counted = ((res != "drew") & (g >= loss_gap)) | ((res == "drew") & (g >= draw_gap))
    return labelled.withColumn("counted", counted).withColumn(
        "is_upset", F.col("counted") & (res != "won")
    )


def select_upset_tournaments(rated_window: DataFrame, tournament: str) -> DataFrame:
    """One major tournament; any name that is not a major selects all six."""
    names = [tournament] if tournament in MAJOR_TOURNAMENTS else list(MAJOR_TOURNAMENTS)
    return rated_window.where(F.col("tournament_name").isin(*names))


def upset_counts(labelled: DataFrame, *group_cols: str) -> DataFrame:
    """Counted matches and upsets of ``match_favorites`` rows."""
    return (
        labelled.where(F.col("counted"))
        .groupBy(*group_cols)
        .agg(F.count(F.lit(1)).alias("underdog_matches"), F.count_if(F.col("is_upset")).alias("underdog_upsets"))
    )


def _upset_rates(counts: DataFrame, min_matches: int) -> DataFrame:
    return counts.where(F.col("underdog_matches") >= min_matches).withColumn(
        "underdog_upset_pct", percent("underdog_upsets", "underdog_matches")
    )


def underdog_upsets(
    rated_window: DataFrame,
    tournament: str = "FIFA World Cup",
    min_matches: int = MIN_UNDERDOG_MATCHES,
    loss_gap: int = LOSS_GAP,
    draw_gap: int = DRAW_GAP,
) -> DataFrame:
    """Per underdog team: counted matches, upsets and upset rate, highest rate first."""
    labelled = match_favorites(select_upset_tournaments(rated_window, tournament), loss_gap, draw_gap)
    return _upset_rates(upset_counts(labelled, "underdog_team"), min_matches).orderBy(
        F.desc("underdog_upset_pct"), F.asc("underdog_team")
    )


def top_upsetters(
    rated_window: DataFrame,
    tournament: str = "FIFA World Cup",
    k: int = 5,
    min_matches: int = MIN_UNDERDOG_MATCHES,
    loss_gap: int = LOSS_GAP,
    draw_gap: int = DRAW_GAP,
) -> DataFrame:
    """The ``k`` underdogs with the highest non-zero (rounded) upset rate; ties by name."""
    table = underdog_upsets(rated_window, tournament, min_matches, loss_gap, draw_gap)
    return table.where(F.col("underdog_upset_pct") > 0).orderBy(
        F.desc("underdog_upset_pct"), F.asc("underdog_team")
    ).limit(k)


def rating_gap_drift_by_year(rated_window: DataFrame) -> DataFrame:
    """Matches and exact median rating gap per calendar year."""
    per_year = rated_window.groupBy(F.year("match_date").alias("year"))
    return per_year.agg(F.count(F.lit(1)).alias("matches"), F.median(rating_gap()).alias("median_elo_gap")).orderBy("year")


def tournament_overperformance(rated_window: DataFrame) -> DataFrame:
    """Per major and team: points won (a draw is half of one), points its ratings led one to expect, and the difference."""
    def side(own: str, other: str) -> Column:
        score, against = F.col(f"{own}_team_score"), F.col(f"{other}_team_score")
        gap = F.col(f"{other}_team_rating") - F.col(f"{own}_team_rating")
        return F.struct(
            F.col(f"{own}_team").alias("team_name"),
            F.when(score > against, 1.0).when(score == against, 0.5).otherwise(0.0).alias("point"),
            (1 / (1 + F.pow(F.lit(10.0), gap / 400))).alias("expected"),
        )

    sides = major_only(rated_window).select("tournament_name", F.explode(F.array(side("home", "away"), side("away", "home"))).alias("s"))
    return (
        sides.groupBy("tournament_name", F.col("s.team_name").alias("team_name"))
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.sum("s.point").alias("points"),
            round2(F.sum("s.expected")).alias("expected_points"),
            round2(F.sum("s.point") - F.sum("s.expected")).alias("surplus"),
        )
        .orderBy("tournament_name", "team_name")
    )


def favorite_win_rate_by_venue(match_view: DataFrame) -> DataFrame:
    """Favorite win rate in decisive rated matches by where the favorite played.

    ``neutral`` is the feed's text: only 'true' and 'false', in any case, are
    known; matches with any other are counted as of unknown venue.
    """
    flag = F.lower("neutral")
    venue = (
        F.when(flag == "true", "neutral")
        .when(flag == "false", F.when(F.col("home_team_rating") > F.col("away_team_rating"), "home").otherwise("away"))
        .otherwise("unknown")
    )
    decisive = decisive_rated_era(match_view).where(rating_gap() > 0)
    counted = decisive.groupBy(venue.alias("venue")).agg(
        F.count(F.lit(1)).alias("matches"), F.count_if(favorite_won()).alias("fav_wins")
    )
    return counted.withColumn("fav_win_pct", percent("fav_wins", "matches")).orderBy("venue")


def upsets_by_major(
    rated_window: DataFrame,
    min_matches: int = MIN_UNDERDOG_MATCHES,
    loss_gap: int = LOSS_GAP,
    draw_gap: int = DRAW_GAP,
) -> DataFrame:
    """The upset table of every major at once, in one grouped aggregation."""
    labelled = match_favorites(major_only(rated_window), loss_gap, draw_gap)
    return upsets_from_counts(upset_counts(labelled, "tournament_name", "underdog_team"), min_matches)


def upsets_from_counts(counts: DataFrame, min_matches: int = MIN_UNDERDOG_MATCHES) -> DataFrame:
    """``upsets_by_major`` from the ``upset_counts`` per major and underdog."""
    return (
        _upset_rates(counts.withColumnRenamed("tournament_name", "tournament_choice"), min_matches)
        .select("tournament_choice", "underdog_team", "underdog_matches", "underdog_upsets", "underdog_upset_pct")
        .orderBy("tournament_choice", F.desc("underdog_upset_pct"), "underdog_team")
    )


# Competitiveness and goals ------------------------------------------------------

def tournament_competitiveness(rated_window: DataFrame) -> DataFrame:
    """Exact median rating gap per major (draws and zero gaps included), smallest first."""
    agg = (
        major_only(rated_window)
        .groupBy("tournament_name")
        .agg(F.count(F.lit(1)).alias("matches"), F.median(rating_gap()).alias("median_gap"))
    )
    return agg.select(
        "tournament_name", "matches", round2(F.col("median_gap").cast("double")).alias("median_elo_gap")
    ).orderBy("median_elo_gap", "tournament_name")


def approx_median_gap_by_tournament(rated_window: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median gap per major from a mergeable quantile sketch (rank error about 1/accuracy).

    Memory per group is bounded by the sketch, not by the number of distinct
    gaps, so it suits inputs where the exact median's buffers would not fit.
    """
    return (
        major_only(rated_window)
        .groupBy("tournament_name")
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.percentile_approx(rating_gap(), F.lit(0.5), F.lit(accuracy)).cast("double").alias("approx_median_gap"),
        )
        .orderBy("approx_median_gap", "tournament_name")
    )


def goals_by_tournament(match_view: DataFrame) -> DataFrame:
    """Mean total goals per major tournament over all years, highest first."""
    return (
        major_only(match_view)
        .groupBy("tournament_name")
        .agg(round2(F.avg(total_goals())).alias("avg_goals"))
        .orderBy(F.desc("avg_goals"), "tournament_name")
    )


def year_sums(df: DataFrame, extra_group=()) -> DataFrame:
    """Matches, goals, margins and draws per year and ``extra_group``."""
    return df.groupBy(F.year("match_date").alias("year"), *extra_group).agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum(total_goals()).alias("goals"),
        F.sum(goal_margin()).alias("margin"),
        F.count_if(is_draw()).alias("draws"),
    )


def goals_by_year(match_view: DataFrame) -> DataFrame:
    """Mean total goals per calendar year over every match."""
    return (
        match_view.groupBy(F.year("match_date").alias("year"))
        .agg(round2(F.avg(total_goals())).alias("avg_goals"))
        .orderBy("year")
    )


def goal_margin_by_year(match_view: DataFrame) -> DataFrame:
    """Mean absolute goal difference per calendar year over every match."""
    return (
        match_view.groupBy(F.year("match_date").alias("year"))
        .agg(round2(F.avg(goal_margin())).alias("avg_goal_diff"))
        .orderBy("year")
    )


def _long_goal_metrics(wide: DataFrame, id_cols) -> DataFrame:
    return wide.unpivot(list(id_cols), [GOALS_METRIC, MARGIN_METRIC], "metric", "value")


def goal_trends(match_view: DataFrame, tournament: str = ALL_TOURNAMENTS) -> DataFrame:
    """Yearly mean goals and mean margin for one tournament (or 'All'), in long form."""
    wide = (
        tournament_choice(match_view, tournament)
        .groupBy(F.year("match_date").alias("year"))
        .agg(
            round2(F.avg(total_goals())).alias(GOALS_METRIC),
            round2(F.avg(goal_margin())).alias(MARGIN_METRIC),
        )
    )
    return _long_goal_metrics(wide, ["year"]).orderBy("year", "metric")


def _explode_choices(sums: DataFrame) -> DataFrame:
    """Each (year, tournament) partial row once under 'All' and once more under its major."""
    choices = F.array(
        F.lit(ALL_TOURNAMENTS),
        F.when(F.col("tournament_name").isin(*MAJOR_TOURNAMENTS), F.col("tournament_name")),
    )
    return (
        sums.withColumn("tournament_choice", F.explode(choices))
        .where(F.col("tournament_choice").isNotNull())
        .groupBy("tournament_choice", "year")
        .agg(
            F.sum("matches").alias("matches"),
            F.sum("goals").alias("goals"),
            F.sum("margin").alias("margin"),
            F.sum("draws").alias("draws"),
        )
    )


def goal_trends_by_tournament(match_view: DataFrame) -> DataFrame:
    """``goal_trends`` for 'All' and each major at once, from one pre-aggregation by (year, tournament)."""
    return goal_trends_from_sums(year_sums(match_view, [F.col("tournament_name")]))


def goal_trends_from_sums(sums: DataFrame) -> DataFrame:
    """``goal_trends_by_tournament`` from the ``year_sums`` per tournament."""
    per_choice = _explode_choices(sums)
    wide = per_choice.select(
        "tournament_choice",
        "year",
        round2(F.col("goals") / F.col("matches")).alias(GOALS_METRIC),
        round2(F.col("margin") / F.col("matches")).alias(MARGIN_METRIC),
    )
    return _long_goal_metrics(wide, ["tournament_choice", "year"]).orderBy("tournament_choice", "year", "metric")


def draw_rate_by_year(
    match_view: DataFrame,
    tournament: str = ALL_TOURNAMENTS,
    min_matches: int = MIN_DRAW_YEAR_MATCHES,
    after_year: int = FIRST_DRAW_YEAR_EXCLUDED,
) -> DataFrame:
    """Share of draws per year after ``after_year`` with at least ``min_matches`` matches."""
    base = tournament_choice(match_view, tournament).where(F.year("match_date") > after_year)
    return (
        base.groupBy(F.year("match_date").alias("year"))
        .agg(F.count(F.lit(1)).alias("matches"), F.count_if(is_draw()).alias("draws"))
        .where(F.col("matches") >= min_matches)
        .withColumn("draw_pct", percent("draws", "matches"))
        .orderBy("year")
    )


def draw_rate_by_tournament_year(
    match_view: DataFrame,
    min_matches: int = MIN_DRAW_YEAR_MATCHES,
    after_year: int = FIRST_DRAW_YEAR_EXCLUDED,
) -> DataFrame:
    """``draw_rate_by_year`` for 'All' and each major at once."""
    base = match_view.where(F.year("match_date") > after_year)
    return draw_rates_from_sums(year_sums(base, [F.col("tournament_name")]), min_matches, after_year)


def draw_rates_from_sums(
    sums: DataFrame, min_matches: int = MIN_DRAW_YEAR_MATCHES, after_year: int = FIRST_DRAW_YEAR_EXCLUDED
) -> DataFrame:
    """``draw_rate_by_tournament_year`` from the ``year_sums`` per tournament."""
    per_choice = _explode_choices(sums.where(F.col("year") > after_year))
    return (
        per_choice.where(F.col("matches") >= min_matches)
        .select(
            "tournament_choice",
            "year",
            "matches",
            "draws",
            percent("draws", "matches").alias("draw_pct"),
        )
        .orderBy("tournament_choice", "year")
    )


def rating_coverage_by_year(rated_matches: DataFrame) -> DataFrame:
    """Per year: matches, how many had a home, an away and both ratings, and the share with both."""
    return (
        rated_matches.groupBy(F.year("match_date").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.count("home_team_rating").alias("home_rated"),
            F.count("away_team_rating").alias("away_rated"),
            F.count_if(both_rated()).alias("both_rated"),
        )
        .withColumn("both_rated_pct", percent("both_rated", "matches"))
        .orderBy("year")
    )


# Rating view questions -----------------------------------------------------------

def rating_leaderboard(rating_view: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` positive ratings on the view's latest date (taken before the rating filter)."""
    latest = rating_view.select(F.max("date")).scalar()
    return (
        rating_view.where((F.col("date") == latest) & (F.col("rating") > 0))
        .orderBy(F.desc("rating"), F.asc("country_name"))
        .limit(k)
        .select("date", "country_name", "rating")
    )


DEFAULT_HISTORY_COUNTRIES = ("Germany", "Valmora", "Czech Republic")


def rating_history(rating_view: DataFrame, countries=DEFAULT_HISTORY_COUNTRIES) -> DataFrame:
    """Rating rows of the listed countries (exact names) by date; an empty list gives nothing."""
    names = list(countries)
    if not names:
        return rating_view.where(F.lit(False))
    return rating_view.where(F.col("country_name").isin(*names)).orderBy("date", "country_name")


def rated_countries(rating_view: DataFrame) -> DataFrame:
    """Distinct country names of the rating view, for the picker."""
    return rating_view.select("country_name").distinct().orderBy("country_name")


# Team against team ---------------------------------------------------------------

def head_to_head_record(match_view: DataFrame) -> DataFrame:
    """Per unordered pair of teams: meetings, wins of each, draws, goals of each, first and last meeting.

    ``team_a`` is the pair's name that sorts first (code point order).  Every
    match counts, rated or not; partial aggregation combines a frequent pair
    before the shuffle.
    """
    home, away = F.col("home_team"), F.col("away_team")
    a_home = home <= away
    a_goals = F.when(a_home, F.col("home_team_score")).otherwise(F.col("away_team_score"))
    b_goals = F.when(a_home, F.col("away_team_score")).otherwise(F.col("home_team_score"))
    return (
        match_view.groupBy(F.least(home, away).alias("team_a"), F.greatest(home, away).alias("team_b"))
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.count_if(a_goals > b_goals).alias("team_a_wins"),
            F.count_if(b_goals > a_goals).alias("team_b_wins"),
            F.count_if(a_goals == b_goals).alias("draws"),
            F.sum(a_goals).alias("team_a_goals"),
            F.sum(b_goals).alias("team_b_goals"),
            F.min("match_date").alias("first_match"),
            F.max("match_date").alias("last_match"),
        )
        .orderBy("team_a", "team_b")
    )
