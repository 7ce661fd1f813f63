"""Yearly strengths against a dense Newton fit; the results are made up for the tests."""

import datetime as dt
import math
import random

import numpy as np
import pytest

from fixtura.plans.strengths import yearly_strengths

COLUMNS = "match_date date, home_team string, away_team string, home_team_score int, away_team_score int, neutral string"


def made_matches():
    r = random.Random(5)
    rows = [(dt.date(1900, 5, 1), "A", "B", 2, 1, None)]  # a year with one match
    for year, teams, n in ((1950, "ABCDEFG", 60), (1951, "ABXYZ", 200)):
        for _ in range(n):
            home, away = r.sample(teams, 2)
            rows.append((dt.date(year, r.randint(1, 12), 3), home, away, r.randint(0, 3) + (home == "A"), r.randint(0, 3), r.choice(["TRUE", "true", "FALSE", None])))
    rows += rows[-3:]  # repeated rows count
    return rows + [(dt.date(1951, 6, 1), "P", "Q", 9, 0, "False")] * 40 + [(dt.date(1950, 6, 1), "A", "A", 1, 0, None)]


def dense_fit(rows):
    teams = sorted({t for r in rows for t in r[1:3]})
    a, y = np.zeros((len(rows), len(teams) + 1)), np.zeros(len(rows))
    for i, (_, home, away, h, w, neutral) in enumerate(rows):
        a[i, teams.index(home)] += 1
        a[i, teams.index(away)] -= 1
        a[i, -1] = (neutral or "").lower() != "true"
        y[i] = 1 if h > w else 0.5 if h == w else 0
    x = np.zeros(len(teams) + 1)
    for _ in range(500):
        p = 1 / (1 + np.exp(-a @ x))
        slope, curve = a.T @ (y - p) - x, (a.T * (p * (1 - p))) @ a + np.eye(len(x))
        x += 0.5 * np.linalg.solve(curve, slope)
    return {t: (sum(t in r[1:3] for r in rows), 1500 + 400 * s / math.log(10)) for t, s in zip(teams, x)}


@pytest.mark.parametrize("pairs_per_task", [1_000_000, 30])
def test_ratings_equal_a_dense_fit(spark, pairs_per_task):
    rows = made_matches()
    found = yearly_strengths(spark.createDataFrame(rows, COLUMNS), pairs_per_task).collect()
    want = {(y, t): v for y in {r[0].year for r in rows} for t, v in dense_fit([r for r in rows if r[0].year == y]).items()}
    assert {(r["year"], r["team_name"]) for r in found} == set(want) and len(found) == len(want)
    for r in found:
        matches, rating = want[r["year"], r["team_name"]]
        assert r["matches"] == matches and r["rating"] == pytest.approx(rating, abs=1e-6)


def test_no_matches_give_no_ratings(spark):
    assert yearly_strengths(spark.createDataFrame([], COLUMNS)).count() == 0
