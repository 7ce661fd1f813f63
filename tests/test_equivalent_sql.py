"""Each batch job against its equivalent DuckDB SQL, on the small tables and on the odd ones."""

import os

import duckdb
import pytest

from fixtura.operators import cleaning
from fixtura.plans import ratings, reports, serving, star, streaks
from fixtura.sources import feeds

CASES = {
    "read_results_feed": (reports.run_read_results_feed, feeds.READ_RESULTS_FEED_SQL),
    "read_ratings_feed": (reports.run_read_ratings_feed, feeds.READ_RATINGS_FEED_SQL),
    "clean_results": (reports.run_clean_results, cleaning.CLEAN_RESULTS_SQL),
    "clean_ratings": (reports.run_clean_ratings, cleaning.CLEAN_RATINGS_SQL),
    "rate_matches": (ratings.run_rate_matches, ratings.RATE_MATCHES_SQL),
    "rate_matches_strictly_before": (ratings.run_rate_matches_strictly_before, ratings.RATE_MATCHES_STRICTLY_BEFORE_SQL),
    "match_view": (star.run_match_view, star.MATCH_VIEW_SQL),
    "rating_view": (star.run_rating_view, star.RATING_VIEW_SQL),
    "favorite_calibration": (serving.run_favorite_calibration, serving.FAVORITE_CALIBRATION_SQL),
    "calibration_by_tournament": (serving.run_calibration_by_tournament, serving.CALIBRATION_BY_TOURNAMENT_SQL),
    "favorite_outcomes_by_gap": (serving.run_favorite_outcomes_by_gap, serving.FAVORITE_OUTCOMES_BY_GAP_SQL),
    "match_favorites": (serving.run_match_favorites, serving.MATCH_FAVORITES_SQL),
    "underdog_upsets": (serving.run_underdog_upsets, serving.UNDERDOG_UPSETS_SQL),
    "top_upsetters": (serving.run_top_upsetters, serving.TOP_UPSETTERS_SQL),
    "upsets_by_major": (serving.run_upsets_by_major, serving.UPSETS_BY_MAJOR_SQL),
    "tournament_competitiveness": (serving.run_tournament_competitiveness, serving.TOURNAMENT_COMPETITIVENESS_SQL),
    "goals_by_tournament": (serving.run_goals_by_tournament, serving.GOALS_BY_TOURNAMENT_SQL),
    "goals_by_year": (serving.run_goals_by_year, serving.GOALS_BY_YEAR_SQL),
    "goal_margin_by_year": (serving.run_goal_margin_by_year, serving.GOAL_MARGIN_BY_YEAR_SQL),
    "goal_trends": (serving.run_goal_trends, serving.GOAL_TRENDS_SQL),
    "goal_trends_by_tournament": (serving.run_goal_trends_by_tournament, serving.GOAL_TRENDS_BY_TOURNAMENT_SQL),
    "draw_rate_by_year": (serving.run_draw_rate_by_year, serving.DRAW_RATE_BY_YEAR_SQL),
    "draw_rate_by_tournament_year": (serving.run_draw_rate_by_tournament_year, serving.DRAW_RATE_BY_TOURNAMENT_YEAR_SQL),
    "rating_coverage_by_year": (serving.run_rating_coverage_by_year, serving.RATING_COVERAGE_BY_YEAR_SQL),
    "head_to_head_record": (serving.run_head_to_head_record, serving.HEAD_TO_HEAD_RECORD_SQL),
    "rating_leaderboard": (serving.run_rating_leaderboard, serving.RATING_LEADERBOARD_SQL),
    "rating_history": (serving.run_rating_history, serving.RATING_HISTORY_SQL),
    "rated_countries": (serving.run_rated_countries, serving.RATED_COUNTRIES_SQL),
    "daily_team_ratings": (ratings.run_daily_team_ratings, ratings.DAILY_TEAM_RATINGS_SQL),
    "current_team_ratings": (ratings.run_current_team_ratings, ratings.CURRENT_TEAM_RATINGS_SQL),
    "ratings_on_date": (ratings.run_ratings_on_date, ratings.RATINGS_ON_DATE_SQL),
    "year_end_top10": (ratings.run_year_end_top10, ratings.YEAR_END_TOP10_SQL),
    "monthly_team_ratings": (ratings.run_monthly_team_ratings, ratings.MONTHLY_TEAM_RATINGS_SQL),
    "rating_change_audit": (ratings.run_rating_change_audit, ratings.RATING_CHANGE_AUDIT_SQL),
    "normalize_team_names": (reports.run_normalize_team_names, reports.NORMALIZE_TEAM_NAMES_SQL),
    "parse_feed_dates": (reports.run_parse_feed_dates, reports.PARSE_FEED_DATES_SQL),
    "dropped_rows_report": (reports.run_dropped_rows_report, reports.DROPPED_ROWS_REPORT_SQL),
    "feed_file_audit": (reports.run_feed_file_audit, reports.FEED_FILE_AUDIT_SQL),
    "unrated_team_names": (reports.run_unrated_team_names, reports.UNRATED_TEAM_NAMES_SQL),
    "longest_unbeaten_runs": (streaks.run_longest_unbeaten_runs, streaks.LONGEST_UNBEATEN_RUNS_SQL),
    "top_rated_reigns": (streaks.run_top_rated_reigns, streaks.TOP_RATED_REIGNS_SQL),
    "latest_result_per_match": (reports.run_latest_result_per_match, reports.LATEST_RESULT_PER_MATCH_SQL),
}


def _key(row):
    return tuple((v is not None, str(v)) for v in row)


def _norm(rows):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows), key=_key)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    con = duckdb.connect()
    for t in ("match_feed", "rating_feed", "name_fixes"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    yield path, con
    con.close()


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_equivalent_sql(spark, folder, name):
    path, con = folder
    job, sql = CASES[name]
    got = job(spark, path)
    result = con.sql(sql)
    assert [c.lower() for c in got.columns] == [d[0].lower() for d in result.description]
    assert _norm(got.collect()) == _norm(result.fetchall())
