"""Forecasts of scheduled fixtures from how past rated matches ended.

A multinomial logistic model gives the chances of a home win, a draw and an
away win from the teams' rating difference and from whether the ground is
neutral.  Past matches are first counted per distinct difference and ground,
so each step of the fit is one small aggregation.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fixtura.operators.cleaning import clean_results
from fixtura.operators.logistic import NotConverged
from fixtura.plans.inputs import Feeds, read_feeds
from fixtura.plans.ratings import rate_matches

LEARN_FROM = "2000-01-01"
SCORE_UNTIL = "2026-03-01"
RESULTS = ("home_wins", "draws", "away_wins")
FIXTURE_COLUMNS = ("match_date", "home_team", "away_team", "tournament", "neutral")


def _chances(coefficients: np.ndarray, features: list[Column]) -> list[Column]:
    """The chances of a home and of an away win; a draw has the rest."""
    odds = [F.exp(sum((float(c) * f for c, f in zip(row, features)), F.lit(0.0))) for row in coefficients]
    return [o / (1 + odds[0] + odds[1]) for o in odds]


def fit_results(counted: DataFrame, max_iter: int = 50, tol: float = 1e-10) -> np.ndarray | None:
    """Maximum-likelihood coefficients (constant, ``x``, ``n``) of a home win and of an away win against a draw.

    ``counted`` has ``matches``, ``home_wins`` and ``away_wins`` per ``x`` and
    ``n``.  None without rows; ``NotConverged`` if there is no maximum.
    """
    features = [F.lit(1.0), F.col("x"), F.col("n")]
    places = [(r, i) for r in range(2) for i in range(3)]
    pairs = list(combinations_with_replacement(range(6), 2))
    found = np.zeros((2, 3))
    for _ in range(max_iter):
        p = _chances(found, features)
        slopes = [F.sum((F.col(("home_wins", "away_wins")[r]) - F.col("matches") * p[r]) * features[i]) for r, i in places]
        bends = []
        for a, b in pairs:
            (r, i), (s, j) = places[a], places[b]
            bends.append(F.sum(F.col("matches") * p[r] * (float(r == s) - p[s]) * features[i] * features[j]))
        sums = counted.agg(*[c.alias(f"s{k}") for k, c in enumerate(slopes + bends)]).first()
        if sums[0] is None:
            return None
        curvature = np.zeros((6, 6))
        for (a, b), value in zip(pairs, sums[6:]):
            curvature[a, b] = curvature[b, a] = value
        if not np.isfinite(curvature).all() or np.linalg.cond(curvature) > 1e12:
            break
        step = np.linalg.solve(curvature, np.array(sums[:6])).reshape(2, 3)
        found = found + step
        if np.abs(step).max() < tol * (1 + np.abs(found).max()):
            return found
    raise NotConverged("no finite maximum was reached: a result may be missing, or every ground alike")


def _difference() -> Column:
    return (F.col("home_team_rating") - F.col("away_team_rating")) / F.lit(100.0)


def _is_neutral() -> Column:
    return F.coalesce(F.lower("neutral") == "true", F.lit(False))


def scheduled_fixtures(feeds: Feeds, played: DataFrame) -> DataFrame:
    """Each distinct match without scores, dated after the last one of ``played``."""
    unplayed = feeds.results.where("home_score IS NULL AND away_score IS NULL")
    # Cleaning drops rows without scores, so these get some that are not read.
    level = unplayed.withColumns({"home_score": F.lit("0"), "away_score": F.lit("0")})
    rows = clean_results(level, feeds.fixes, keep=("neutral",)).withColumn("neutral", _is_neutral())
    return rows.where(F.col("match_date") > played.select(F.max("match_date")).scalar()).select(*FIXTURE_COLUMNS).distinct()


def forecast_fixtures(feeds: Feeds, learn_from: str = LEARN_FROM) -> DataFrame:
    """Every scheduled fixture with both ratings and the chances of each result.

    The chances are null where a team has no rating yet.
    """
    played, ratings = feeds.clean_results(keep=("neutral",)), feeds.clean_ratings()
    past = rate_matches(played.where(F.col("match_date") >= F.lit(learn_from).cast("date")), ratings)
    counted = (
        past.where("home_team_rating IS NOT NULL AND away_team_rating IS NOT NULL")
        .groupBy(_difference().alias("x"), _is_neutral().cast("double").alias("n"))
        .agg(
            F.count("*").alias("matches"),
            F.count_if(F.col("home_team_score") > F.col("away_team_score")).alias("home_wins"),
            F.count_if(F.col("home_team_score") < F.col("away_team_score")).alias("away_wins"),
        )
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        coefficients = fit_results(counted)
    finally:
        counted.unpersist()
    rated = rate_matches(scheduled_fixtures(feeds, played), ratings)
    if coefficients is None:
        home = away = F.lit(None).cast("double")
    else:
        home, away = _chances(coefficients, [F.lit(1.0), _difference(), F.col("neutral").cast("double")])
    return rated.select(
        *FIXTURE_COLUMNS,
        "home_team_rating",
        "away_team_rating",
        home.alias("home_win_prob"),
        (1 - home - away).alias("draw_prob"),
        away.alias("away_win_prob"),
    )


def fit_steady(x: np.ndarray, n: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Coefficients as of ``fit_results``, held near zero by half the sum of their squares, so there is always a maximum.

    ``counts`` has a column for each of ``RESULTS`` and a row for each ``x`` and ``n``.
    """
    features, total, found = np.stack([np.ones_like(x), x, n], axis=1), counts.sum(axis=1), np.zeros((2, 3))

    def worth(c: np.ndarray) -> float:
        return float((counts * np.log(result_chances(c, x, n))).sum() - (c**2).sum() / 2)

    for _ in range(100):
        p = result_chances(found, x, n)[:, [0, 2]]
        slope = (counts[:, [0, 2]] - total[:, None] * p).T @ features - found
        spread = (np.eye(2) * p[:, :, None] - p[:, :, None] * p[:, None, :]) * total[:, None, None]
        curvature = np.einsum("krs,ki,kj->risj", spread, features, features).reshape(6, 6) + np.eye(6)
        step, share = np.linalg.solve(curvature, slope.ravel()).reshape(2, 3), 1.0
        while share > 1e-6 and worth(found + share * step) < worth(found):
            share /= 2
        found = found + share * step
        if np.abs(step).max() < 1e-11:
            break
    return found


def result_chances(coefficients: np.ndarray, x: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The chances of each of ``RESULTS`` for every ``x`` and ``n``."""
    home, away = (c[0] + c[1] * x + c[2] * n for c in coefficients)
    odds = np.stack([home, np.zeros_like(x), away], axis=1)
    odds = np.exp(odds - odds.max(axis=1, keepdims=True))
    return np.maximum(odds / odds.sum(axis=1, keepdims=True), 1e-300)


def _score_year(rows: pd.DataFrame) -> pd.DataFrame:
    """How well the model fitted to the ``past_`` counts forecasts the year's own."""
    rows = rows.sort_values(["x", "n"])  # sums of fractions depend on their order
    past, own = (rows[[f"{when}_{r}" for r in RESULTS]].to_numpy(float) for when in ("past", "own"))
    x, n, played = rows["x"].to_numpy(float), rows["n"].to_numpy(float), own.sum()
    if not played:
        return pd.DataFrame(columns=["year", "matches", "log_loss", "brier", "base_log_loss"])
    p = result_chances(fit_steady(x, n, past), x, n)
    missed = (p**2).sum(axis=1, keepdims=True) - 2 * p + 1
    usual = (past.sum(axis=0) + 1) / (past.sum() + 3)
    return pd.DataFrame({
        "year": rows["year"].iloc[:1], "matches": int(played), "log_loss": -(own * np.log(p)).sum() / played,
        "brier": (own * missed).sum() / played, "base_log_loss": -(own * np.log(usual)).sum() / played})


def forecast_backtest(matches: DataFrame, ratings: DataFrame, start: str = LEARN_FROM, end: str = SCORE_UNTIL) -> DataFrame:
    """Per year after the first, how well a model of all earlier years forecasts its matches.

    ``matches`` are cleaned results with ``neutral``; each is judged by ratings
    dated before its day.  The losses are means over the year's matches: the
    negative log of the chance given to the actual result, the squared error of all
    three chances, and the log loss of always giving each result its earlier share.

    A year's model is fitted in one task from counts per rating difference and
    ground, whose number the range of ratings bounds, not the number of matches.
    """
    first, last = int(start[:4]), int(end[:4])
    played = matches.where((F.col("match_date") >= F.lit(start).cast("date")) & (F.col("match_date") < F.lit(end).cast("date")))
    ahead = F.col("home_team_score") - F.col("away_team_score")
    counted = (
        rate_matches(played, ratings, inclusive=False)
        .where("home_team_rating IS NOT NULL AND away_team_rating IS NOT NULL")
        .groupBy(F.year("match_date").alias("played"), _difference().alias("x"), _is_neutral().cast("double").alias("n"))
        .agg(*[F.count_if(c).alias(r) for r, c in zip(RESULTS, (ahead > 0, ahead == 0, ahead < 0))])
    )
    # A year's counts are its own and, for every later year, part of the past.
    years = counted.withColumn("year", F.explode(F.sequence("played", F.lit(last)))).where(F.col("year") > first)
    own = F.col("played") == F.col("year")
    sums = [F.sum(F.when(c, F.col(r)).otherwise(0)).alias(f"{when}_{r}") for when, c in (("past", ~own), ("own", own)) for r in RESULTS]
    return years.groupBy("year", "x", "n").agg(*sums).groupBy("year").applyInPandas(
        _score_year, "year int, matches bigint, log_loss double, brier double, base_log_loss double").orderBy("year")


def run_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well ratings forecast the matches of each year of ``data_dir``."""
    feeds = read_feeds(spark, data_dir)
    return forecast_backtest(feeds.clean_results(keep=("neutral",)), feeds.clean_ratings())


def run_forecast_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chances of each result for every scheduled fixture of ``data_dir``."""
    return forecast_fixtures(read_feeds(spark, data_dir))
