"""Fixture forecasts against the equations of their maximum, and spelling suggestions on rows made up for the test."""

import os

import numpy as np
import pytest

from fixtura.operators.logistic import NotConverged
from fixtura.plans import forecasts, spellings

from helpers import rows_of, write_feeds

COUNTS = "x double, n double, matches long, home_wins long, away_wins long"


def test_fit_solves_the_likelihood_equations(spark):
    rng = np.random.default_rng(3)
    rows = []
    for x in np.arange(-4, 4.5, 0.5):
        for n in (0.0, 1.0):
            home, draw, away = rng.multinomial(200, np.array([np.exp(0.3 + 0.6 * x - 0.3 * n), 1, np.exp(-0.2 - 0.5 * x)]) / (1 + np.exp(0.3 + 0.6 * x - 0.3 * n) + np.exp(-0.2 - 0.5 * x)))
            rows.append((float(x), n, int(home + draw + away), int(home), int(away)))
    found = forecasts.fit_results(spark.createDataFrame(rows, COUNTS))
    data = np.array(rows)
    features = np.stack([np.ones(len(data)), data[:, 0], data[:, 1]])
    odds = np.exp(found @ features)
    expected = data[:, 2] * odds / (1 + odds.sum(axis=0))
    assert np.allclose((data[:, 3:].T - expected) @ features.T, 0, atol=1e-6)


def test_fit_without_rows_or_without_a_maximum(spark):
    assert forecasts.fit_results(spark.createDataFrame([], COUNTS)) is None
    with pytest.raises(NotConverged):
        forecasts.fit_results(spark.createDataFrame([(1.0, 0.0, 5, 5, 0), (-1.0, 0.0, 5, 0, 5)], COUNTS))


def test_every_fixture_is_forecast_once(spark, data_root):
    rows = forecasts.run_forecast_fixtures(spark, os.path.join(data_root, "sf0.001")).collect()
    assert rows and len({tuple(r[:5]) for r in rows}) == len(rows)
    for r in rows:
        chances = r[7:]
        if r["home_team_rating"] is None or r["away_team_rating"] is None:
            assert chances == (None, None, None)
        else:
            assert min(chances) > 0 and sum(chances) == pytest.approx(1)


def test_spellings_follow_aliases_then_use(spark, tmp_path):
    def match(home, away, tournament):
        return ("2020-01-01", home, away, "1", "0", tournament, None, "Ost", "FALSE")

    folder = write_feeds(
        str(tmp_path / "feeds"),
        [match("Ost", "Süd", "Copa América"), match("ost ", "Sud", "Copa  America"), match("Ost", "OLD  WEST", "Copa América")],
        [("2019-01-01", "Süd", "1500", "1")],
        [("Old West", "West")],
    )
    assert rows_of(spellings.run_suggest_name_fixes(spark, folder)) == rows_of(spark.createDataFrame([
        ("team", "ost ", "Ost", 1), ("team", "Sud", "Süd", 1), ("team", "OLD  WEST", "West", 1),
        ("tournament", "Copa  America", "Copa América", 1)], "kind string, name string, suggested string, uses long"))
