"""Runs, reigns and forecasts of past years on small made-up histories."""

import datetime as dt

import numpy as np
from helpers import rows_of

from fixtura.plans import forecasts, streaks


def day(text):
    return dt.date.fromisoformat(text)


def test_unbeaten_runs(spark):
    rows = [("2001-01-01", "A", "B", 1, 0), ("2001-01-02", "A", "B", 1, 1), ("2001-01-03", "A", "B", 2, 0), ("2001-01-03", "C", "A", 1, 0),
            ("2001-01-04", "A", "B", 0, 0), ("2001-01-05", "B", "A", 0, 3)]
    results = spark.createDataFrame([(day(d), *r) for d, *r in rows], "match_date date, home_team string, away_team string, home_team_score int, away_team_score int")
    assert rows_of(streaks.longest_unbeaten_runs(results)) == [
        ("A", 2, 1, 1, day("2001-01-01"), day("2001-01-02"), day("2001-01-03")),
        ("B", 1, 0, 1, day("2001-01-02"), day("2001-01-02"), day("2001-01-03")),
        ("C", 1, 1, 0, day("2001-01-03"), day("2001-01-03"), None)]
    assert streaks.longest_unbeaten_runs(results.limit(0)).collect() == []


def test_reigns(spark):
    rows = [("A", "2001-01-10", 0), ("A", "2001-01-20", 1500), ("B", "2001-03-01", 1500), ("A", "2001-03-05", 1400), ("A", "2001-03-05", 1300), ("A", "2001-04-01", 1600)]
    ratings = spark.createDataFrame([(c, day(d), r) for c, d, r in rows], "country string, date date, rating int")
    assert rows_of(streaks.top_rated_reigns(ratings)) == [
        ("A", day("2001-01-20"), day("2001-03-04"), 44, 1500),
        ("A", day("2001-04-01"), day("2001-04-01"), 1, 1600),
        ("B", day("2001-03-01"), day("2001-03-31"), 31, 1500)]


def test_backtest_equals_a_plain_fit(spark):
    draw = np.random.default_rng(5)
    matches, ratings = [], [("A", day("1999-01-01"), 1500), ("B", day("1999-01-01"), 1620), ("C", day("1999-01-01"), 1800)]
    for i in range(240):
        home, away = draw.choice(["A", "B", "C"], 2, replace=False)
        matches.append((dt.date(2000 + i % 4, 1 + i % 12, 5), str(home), str(away), *map(int, draw.integers(0, 4, 2)), ("TRUE", "false", None)[i % 3]))
    schema = "match_date date, home_team string, away_team string, home_team_score int, away_team_score int, neutral string"
    rated = spark.createDataFrame(ratings, "country string, date date, rating int")
    found = forecasts.forecast_backtest(spark.createDataFrame(matches, schema), rated).collect()
    assert [r["year"] for r in found] == [2001, 2002, 2003]

    points = {c: r for c, _, r in ratings}
    features = np.array([[1, (points[h] - points[a]) / 100, n == "TRUE"] for _, h, a, _, _, n in matches], float)
    actual = np.eye(3)[[0 if h > a else 1 if h == a else 2 for _, _, _, h, a, _ in matches]]
    year = np.array([m[0].year for m in matches])

    def chances(c, rows):
        odds = np.exp(rows @ c)
        return odds / odds.sum(axis=1, keepdims=True)

    for row in found:
        past, own, c = year < row["year"], year == row["year"], np.zeros((3, 3))
        for _ in range(20000):  # plain gradient ascent, the draw's coefficients fixed at zero
            c += 0.002 * (features[past].T @ (actual[past] - chances(c, features[past])) - c) * [1, 0, 1]
        p, usual = chances(c, features[own]), (actual[past].sum(axis=0) + 1) / (past.sum() + 3)
        want = [-np.log((p * actual[own]).sum(axis=1)).mean(), ((p - actual[own]) ** 2).sum(axis=1).mean(), -(actual[own] @ np.log(usual)).mean()]
        assert row["matches"] == own.sum() and np.allclose(row[2:], want, atol=1e-7)
    earlier = forecasts.forecast_backtest(spark.createDataFrame([m for m in matches if m[0].year < 2003], schema), rated).collect()
    assert earlier == found[:2]
