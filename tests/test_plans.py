"""Physical plans of the batch jobs: no pair enumeration and no Python on the rows."""

import contextlib
import io
import os

import pytest
from pyspark.sql import functions as F

from fixtura.plans import ratings, reports, serving, star, streaks
from fixtura.plans.inputs import read_feeds

JOBS = [
    reports.run_clean_results,
    reports.run_feed_file_audit,
    reports.run_latest_result_per_match,
    reports.run_normalize_team_names,
    reports.run_unrated_team_names,
    ratings.run_rate_matches,
    ratings.run_rate_matches_strictly_before,
    ratings.run_year_end_top10,
    ratings.run_monthly_team_ratings,
    ratings.run_rating_change_audit,
    ratings.run_current_team_ratings,
    serving.run_favorite_calibration,
    serving.run_underdog_upsets,
    serving.run_upsets_by_major,
    serving.run_tournament_competitiveness,
    serving.run_goal_trends_by_tournament,
    serving.run_draw_rate_by_tournament_year,
    serving.run_rating_leaderboard,
    serving.run_head_to_head_record,
    star.run_match_view,
    star.run_matches_table,
    star.run_countries_table,
]

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_pairs_and_no_python(spark, data_root, job):
    plan = _plan(job(spark, os.path.join(data_root, "sf0.001")))
    assert not [op for op in FORBIDDEN if op in plan]


def test_unused_columns_are_not_read(spark, data_root):
    plan = _plan(serving.run_rating_leaderboard(spark, os.path.join(data_root, "sf0.001")))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "rating_feed" in line]
    assert scans and all("change" not in line.split("ReadSchema:")[1] for line in scans)


def test_runs_take_time_in_proportion_to_a_history(spark, data_root):
    # For a frame that ends with the last row, Spark goes through all later rows again at every row.
    plan = _plan(streaks.run_longest_unbeaten_runs(spark, os.path.join(data_root, "sf0.001")))
    assert "unboundedpreceding" in plan and "unboundedfollowing" not in plan


def test_ratings_are_looked_up_in_generated_code(spark, data_root):
    # A function over a list's elements is interpreted, and takes time for every earlier rating of the year at every match.
    plan = _plan(ratings.run_rate_matches(spark, os.path.join(data_root, "sf0.001")))
    assert "array_position" in plan and "lambda" not in plan


def test_changed_matches_are_found_in_generated_code(spark):
    matches = spark.createDataFrame([], "match_date date, home_team string, away_team string")
    spans = ratings.changed_days(*[spark.createDataFrame([], "country string, date date, rating int")] * 2, 2005)
    assert "lambda" not in _plan(ratings.mark_changed(matches, spans))


def test_file_audit_keeps_no_text_per_line(spark, data_root):
    plan = _plan(reports.run_feed_file_audit(spark, os.path.join(data_root, "sf0.001")))
    kept = [line for line in plan.splitlines() if "Aggregate(" in line or "Exchange" in line]
    assert kept and not [line for line in kept if "home_team" in line]


def test_a_date_is_read_once_whatever_is_asked_of_it(spark, data_root):
    feeds = read_feeds(spark, os.path.join(data_root, "sf0.001"))
    since = F.lit("2000-01-01").cast("date")
    for rows, day in ((feeds.clean_results(), "match_date"), (feeds.clean_ratings(), "date")):
        assert _plan(rows.where((F.col(day) >= since) & (F.year(day) < 2026))).count("M/d/yyyy") == 1
