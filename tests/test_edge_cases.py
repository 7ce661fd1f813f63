"""Hand-derived expectations on a small feed that hits every cleaning and question rule.

The rows are made up for the test; team names only need to exercise the
name fixes and the no-break spaces.
"""

import datetime as dt

import pytest

from fixtura.plans import dashboard as q
from fixtura.plans import ratings, reports, serving, star
from fixtura.plans.inputs import read_feeds

from helpers import rows_of, write_feeds

NB = " "
D = dt.date

RATINGS = [
    ("1872-11-30", "England", "2003", "3"),
    ("1/1/2000", f"West{NB}Germany", "1900", "0"),
    ("2000-01-01", "Czechia", "1750", ""),
    ("3/4/2001", "Czechia", "1650.9", "-100"),
    ("2000-01-01", "Northern Ireland", "1850", "0"),
    ("2000-01-01", "Ireland", "1399", "0"),
    ("2000-01-01", "England", "1900", "0"),
    ("2005-06-01", "England", "", "0"),
    ("12/13/2025", "England", "2000", "5"),
    ("12/13/2025", "Germany", "2000", "5"),
    ("12/13/2025", "Moldova", "0", "0"),
    ("2026-01-15", "Czechia", "1700", "0"),
]
RESULTS = [
    ("1872-11-30", "Scotland", "England", "0", "0", "Friendly", "Glasgow", "Scotland", "FALSE"),
    ("2000-01-01", "Germany", "Czech Republic", "0", "1", "FIFA World Cup", None, "Germany", "FALSE"),
    ("2000-06-01", "Czech Republic", "Germany", "1", "1", "FIFA World Cup", "Prague", "Czechia", "FALSE"),
    ("2001-03-04", "Germany", "Czech Republic", "2", "2", "FIFA World Cup", "Washington, D.C.", f"United{NB}States", "TRUE"),
    ("2001-03-05", "Czech Republic", "Germany", "0", "3", "FIFA World Cup", "Prague", "Czech Republic", "FALSE"),
    ("2002-05-01", "Northern Ireland", "Germany", "1", "0", "UEFA Euro", "Belfast", "Northern Ireland", "FALSE"),
    ("2002-05-02", "England", "Germany", "2", "1", "UEFA Euro", "London", "England", "FALSE"),
    ("2005-07-01", "England", "Republic of Ireland", "4", "0", "Copa América", "London", "England", "FALSE"),
    ("2026-02-01", "England", "Czech Republic", "0", "1", "FIFA World Cup", "London", "England", "FALSE"),
    ("2026-06-20", "England", "Germany", "NA", "NA", "FIFA World Cup", "London", "England", "FALSE"),
]
FIXES = [
    ("West Germany", "Germany"),
    ("Ireland", "Republic of Ireland"),
    ("Czechia", "Czech Republic"),
    ("Democratic Republic of Congo", "DR Congo"),
    ("East Germany", "German DR"),
]


@pytest.fixture(scope="module")
def feed_dir(tmp_path_factory):
    return write_feeds(str(tmp_path_factory.mktemp("edge")), RESULTS, RATINGS, FIXES)


@pytest.fixture(scope="module")
def view(spark, feed_dir):
    return serving.feed_match_view(spark, feed_dir).cache()


def test_row_counts(spark, feed_dir):
    feeds = read_feeds(spark, feed_dir)
    assert feeds.clean_ratings().count() == 11
    assert feeds.clean_results().count() == 9
    built = star.build_star_schema(feeds)
    assert built.countries.count() == 8
    assert built.tournaments.count() == 4
    assert star.rating_view(built).count() == 9
    assert built.matches.where("winner_id IS NULL").count() == 3


def test_rated_matches(spark, feed_dir):
    got = {
        (r.match_date, r.home_team, r.away_team): (r.home_team_rating, r.away_team_rating, r.match_winner)
        for r in ratings.run_rate_matches(spark, feed_dir).collect()
    }
    assert got == {
        (D(1872, 11, 30), "Scotland", "England"): (None, 2003, "draw"),
        (D(2000, 1, 1), "Germany", "Czech Republic"): (1900, 1750, "Czech Republic"),
        (D(2000, 6, 1), "Czech Republic", "Germany"): (1750, 1900, "draw"),
        (D(2001, 3, 4), "Germany", "Czech Republic"): (1900, 1650, "draw"),
        (D(2001, 3, 5), "Czech Republic", "Germany"): (1650, 1900, "Germany"),
        (D(2002, 5, 1), "Northern Ireland", "Germany"): (1850, 1900, "Northern Ireland"),
        (D(2002, 5, 2), "England", "Germany"): (1900, 1900, "England"),
        (D(2005, 7, 1), "England", "Republic of Ireland"): (1900, 1399, "England"),
        (D(2026, 2, 1), "England", "Czech Republic"): (2000, 1700, "Czech Republic"),
    }


def test_strictly_before_drops_same_day_ratings(spark, feed_dir):
    got = {
        (r.match_date, r.home_team): (r.home_team_rating, r.away_team_rating)
        for r in ratings.run_rate_matches_strictly_before(spark, feed_dir).collect()
    }
    assert got[(D(1872, 11, 30), "Scotland")] == (None, None)
    assert got[(D(2000, 1, 1), "Germany")] == (None, None)
    assert got[(D(2001, 3, 4), "Germany")] == (1900, 1750)


def test_favorite_calibration(view):
    assert rows_of(q.favorite_calibration(view)) == [
        ("1-50", 1, 0, 0.0),
        ("101-150", 1, 0, 0.0),
        ("201-250", 1, 1, 100.0),
    ]


def test_underdog_upsets(view):
    window = q.rated_match_window(view)
    assert rows_of(q.underdog_upsets(window, "FIFA World Cup", min_matches=1)) == [("Czech Republic", 4, 3, 75.0)]
    assert q.underdog_upsets(window, "FIFA World Cup").count() == 0
    assert rows_of(q.underdog_upsets(window, "Friendly", min_matches=1)) == [
        ("Czech Republic", 4, 3, 75.0),
        ("Republic of Ireland", 1, 0, 0.0),
    ]
    assert rows_of(q.top_upsetters(window, "Friendly", min_matches=1)) == [("Czech Republic", 4, 3, 75.0)]


def test_competitiveness_and_goals(view):
    window = q.rated_match_window(view)
    assert rows_of(q.tournament_competitiveness(window)) == [
        ("Copa América", 1, 501.0),
        ("FIFA World Cup", 5, 250.0),
        ("UEFA Euro", 2, 25.0),
    ]
    assert rows_of(q.goals_by_tournament(view)) == [
        ("Copa América", 4.0),
        ("FIFA World Cup", 2.2),
        ("UEFA Euro", 2.0),
    ]


def test_goals_and_margins_by_year(view):
    goals = dict(rows_of(q.goals_by_year(view)))
    margins = dict(rows_of(q.goal_margin_by_year(view)))
    assert goals == {1872: 0.0, 2000: 1.5, 2001: 3.5, 2002: 2.0, 2005: 4.0, 2026: 1.0}
    assert margins == {1872: 0.0, 2000: 0.5, 2001: 1.5, 2002: 1.0, 2005: 4.0, 2026: 1.0}
    assert q.goal_trends(view).count() == 12


def test_draw_rate(view):
    assert rows_of(q.draw_rate_by_year(view, min_matches=1)) == [
        (2000, 2, 1, 50.0),
        (2001, 2, 1, 50.0),
        (2002, 2, 0, 0.0),
        (2005, 1, 0, 0.0),
        (2026, 1, 0, 0.0),
    ]
    assert q.draw_rate_by_year(view).count() == 0


def test_leaderboard(spark, feed_dir):
    assert rows_of(serving.run_rating_leaderboard(spark, feed_dir)) == [
        (D(2025, 12, 13), "England", 2000),
        (D(2025, 12, 13), "Germany", 2000),
    ]


def test_unrated_and_dropped(spark, feed_dir):
    assert rows_of(reports.run_unrated_team_names(spark, feed_dir)) == [
        ("Scotland", 1, D(1872, 11, 30), D(1872, 11, 30))
    ]
    assert rows_of(reports.run_dropped_rows_report(spark, feed_dir)) == [
        ("ratings", "rating", 1),
        ("results", "home_score", 1),
    ]


def test_name_normalization(spark, feed_dir):
    names = dict((r.raw_name, r.clean_name) for r in reports.run_normalize_team_names(spark, feed_dir).collect())
    assert names[f"West{NB}Germany"] == "Germany"
    assert names["Northern Ireland"] == "Northern Ireland"
    assert names[f"United{NB}States"] == "United States"
    assert all(NB not in v for v in names.values())


def test_window_bounds(spark, tmp_path):
    # Made-up rows on both sides of the upset window's end and of the draw chart's first year.
    ratings_rows = [("1900-01-01", "A", "1500", "0"), ("1900-01-01", "B", "1800", "0")]
    results = [
        ("2026-02-28", "A", "B", "1", "0", "FIFA World Cup", None, "A", "FALSE"),
        ("2026-03-01", "A", "B", "1", "0", "FIFA World Cup", None, "A", "FALSE"),
    ]
    results += [("1903-05-01", "A", "B", "1", "1", "Friendly", None, "A", "FALSE")] * 10
    results += [("1904-05-01", "A", "B", "1", "1", "Friendly", None, "A", "FALSE")] * 10
    folder = write_feeds(str(tmp_path / "bounds"), results, ratings_rows, [])
    window = rows_of(serving.run_rated_match_window(spark, folder).select("match_date"))
    assert (D(2026, 2, 28),) in window and (D(2026, 3, 1),) not in window
    assert rows_of(serving.run_draw_rate_by_year(spark, folder)) == [(1904, 10, 10, 100.0)]
