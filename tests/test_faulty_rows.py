"""Rows that cannot be read, and where they must show."""

import shutil

import pytest
from helpers import rows_of, write_feeds

from fixtura.operators.logistic import NotConverged, fit_logistic
from fixtura.plans import reports, serving, star
from fixtura.plans.dashboard import favorite_win_rate_by_venue
from fixtura.sources.warehouse import Warehouse
from fixtura.streaming import jobs

GOOD = ("2010-06-01", "Ulm", "Bern", "2", "1", "Gold Cup", "Bern", "Bern", "FALSE")
RATINGS = [("2010-01-01", "Ulm", "1500", "0"), ("2010-01-01", "Bern", "1400", "0")]


@pytest.mark.parametrize("job", [serving.run_goals_by_tournament, star.run_tournaments_table, star.run_countries_table])
def test_unreadable_date_fails_jobs_that_dont_read_it(spark, tmp_path, job):
    folder = write_feeds(str(tmp_path / "in"), [GOOD, ("junk", *GOOD[1:])], RATINGS, [])
    with pytest.raises(Exception, match="unreadable date: junk"):
        job(spark, folder).collect()


def test_loading_again_replaces_the_tables(spark, tmp_path):
    folder = write_feeds(str(tmp_path / "in"), [GOOD], RATINGS, [])
    assert star.run_countries_table(spark, folder).count() == 2
    assert star.run_countries_table(spark, folder).count() == 2
    assert star.run_matches_table(spark, folder).count() == 1


def test_audit_counts_only_lines_equal_as_delivered(spark, tmp_path):
    rows = [GOOD, GOOD, (*GOOD[:6], "NA", *GOOD[7:]), (*GOOD[:6], None, *GOOD[7:])]
    folder = write_feeds(str(tmp_path / "in"), rows, RATINGS, [])
    feed = spark.read.parquet(f"{folder}/match_feed.parquet").drop("received_at")
    from pyspark.sql import functions as F

    found = reports.feed_file_audit(feed.withColumn("received_at", F.lit("2024-01-02").cast("timestamp_ntz"))).first()
    assert (found["rows"], found["kept"], found["repeats"]) == (4, 4, 1)


def test_quarantine_keeps_the_text_and_catches_numbers_too_large(spark, tmp_path):
    odd = [(*GOOD[:3], "1e12", *GOOD[4:]), (*GOOD[:3], "Infinity", *GOOD[4:]), (*GOOD[:3], "NA", *GOOD[4:])]
    folder = write_feeds(str(tmp_path / "in"), [GOOD, *odd], RATINGS, [])
    found = jobs.run_stream_results_quarantine(spark, folder).select("home_score", "reason")
    assert rows_of(found) == [("1e12", "unreadable:home_score"), ("Infinity", "unreadable:home_score"), ("NA", "missing:home_score")]


def test_streams_read_a_feed_folder_given_by_uri(spark, tmp_path):
    folder = write_feeds(str(tmp_path / "in"), [GOOD, GOOD], RATINGS, [])
    file = f"{folder}/match_feed.parquet"
    shutil.move(file, f"{folder}/part.parquet")
    (tmp_path / "in" / "match_feed.parquet").mkdir()
    shutil.move(f"{folder}/part.parquet", f"{file}/part-0.parquet")
    assert jobs.run_stream_drop_repeated_lines(spark, f"file:{folder}").count() == 2
    assert jobs.run_stream_goals_by_year(spark, f"file:{folder}").first()["avg_goals"] == 3.0
    with pytest.raises(Exception, match="does not exist"):
        jobs.run_stream_goals_by_year(spark, f"file:{folder}/none")


def test_separable_sample_has_no_fit(spark):
    rows = spark.createDataFrame([(1.0, 5.0, 0.0), (2.0, 5.0, 5.0)], "x double, n double, k double")
    with pytest.raises(NotConverged):
        fit_logistic(rows)


def test_csv_files_load_like_the_feeds(spark, tmp_path, work_dir):
    (tmp_path / "r.csv").write_text(
        'home_team,date,away_team,home_score,away_score,tournament,city,country,neutral\n'
        'New Ulm,2010-06-01,Bern,2,1,"Gold ""Cup""\nFinal","a, b",Bern,FALSE\n', encoding="utf-8")
    (tmp_path / "e.csv").write_text("date,team,rating,change\n2010-01-01,New\u00a0Ulm,1500,NA\n", encoding="utf-8")
    fixes = spark.createDataFrame([], "alias_name string, canonical_name string")
    loaded = star.load_csv_files(spark, f"{tmp_path}/r.csv", f"{tmp_path}/e.csv", fixes, Warehouse(spark, work_dir))
    row = star.named_matches(loaded).first()
    assert (row["home_team"], row["tournament_name"], row["home_team_rating"], row["away_team_rating"]) == ("New Ulm", 'Gold "Cup"\nFinal', 1500, None)


def test_venue_of_the_favorite(spark):
    rows = [("2010-01-01", 2, 1, 1600, 1500, n) for n in ("TRUE", "false", None, "NA")] + [("2010-01-01", 2, 1, 1500, 1600, "False")]
    view = spark.createDataFrame(rows, "match_date string, home_team_score int, away_team_score int, home_team_rating int, away_team_rating int, neutral string")
    view = view.withColumn("match_date", view.match_date.cast("date"))
    assert rows_of(favorite_win_rate_by_venue(view)) == [("away", 1, 0, 0.0), ("home", 1, 1, 100.0), ("neutral", 1, 1, 100.0), ("unknown", 2, 2, 100.0)]
