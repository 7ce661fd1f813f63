"""CSV deliveries, the approximate median's rank bound and the start-up snapshot."""

import os

import pytest
from pyspark.sql import functions as F

from fixtura.plans import dashboard as q
from fixtura.plans import serving
from fixtura.sources.feeds import read_results_feed, read_results_feed_csv

NB = "\u00a0"


def test_csv_delivery_reads_as_text(spark, tmp_path):
    # Made-up delivery lines with a quoted comma, a doubled quote, a token and a no-break space.
    path = tmp_path / "results_000.csv"
    path.write_text(
        "date,home_team,away_team,home_score,away_score,tournament,city,country,neutral\n"
        '3/4/2001,Germany,Czechia,2.0,NA,Friendly,"Washington, D.C.",United' + NB + 'States,TRUE\n'
        '2001-03-05,"The ""Reds""",Germany,0,3,FIFA World Cup,,Germany,\n',
        encoding="utf-8",
    )
    rows = read_results_feed_csv(spark, str(path)).orderBy("date").collect()
    assert [r.date for r in rows] == ["2001-03-05", "3/4/2001"]
    assert rows[1].city == "Washington, D.C." and rows[1].away_score is None and rows[1].home_score == "2.0"
    assert rows[1].country == f"United{NB}States"
    assert rows[0].home_team == 'The "Reds"' and rows[0].city is None
    assert all(r.source_file.endswith("results_000.csv") for r in rows)


def test_approx_median_within_one_percent(spark, data_root):
    view = serving.feed_match_view(spark, os.path.join(data_root, "sf0.01"))
    window = q.rated_match_window(view)
    approx = {r.tournament_name: r.approx_median_gap for r in q.approx_median_gap_by_tournament(window).collect()}
    gaps = q.major_only(window).select("tournament_name", q.rating_gap().alias("gap")).collect()
    by_t = {}
    for r in gaps:
        by_t.setdefault(r.tournament_name, []).append(r.gap)
    assert set(approx) == set(by_t)
    for t, values in by_t.items():
        n = len(values)
        v = approx[t]
        assert sum(1 for x in values if x <= v) >= 0.49 * n
        assert sum(1 for x in values if x >= v) >= 0.49 * n


def test_snapshot_has_the_four_charts(spark, data_root):
    snap = serving.run_dashboard_snapshot(spark, os.path.join(data_root, "sf0.001"))
    charts = {r.chart for r in snap.select("chart").distinct().collect()}
    assert charts == {"tournament_competitiveness", "rating_leaderboard", "favorite_calibration", "goals_by_tournament"}
    calib = snap.where(F.col("chart") == "favorite_calibration").where(F.col("measure") == "matches")
    assert calib.count() == 10


def test_parquet_feed_keeps_every_row(spark, data_root):
    path = os.path.join(data_root, "odd", "match_feed.parquet")
    assert read_results_feed(spark, path).count() == spark.read.parquet(path).count()


def test_csv_columns_are_found_by_name_in_every_file(spark, tmp_path):
    # Made-up deliveries: the second lists the teams the other way round and has a column more.
    (tmp_path / "a.csv").write_text("date,home_team,away_team,home_score,away_score,tournament,city,country,neutral\n2020-01-01,A,B,1,0,Cup,X,A,FALSE\n")
    (tmp_path / "b.csv").write_text('note,away_team,home_team,date,home_score,away_score,tournament,city,country,neutral\n"x\ny",D,"C, old",2020-01-02,2,2,Cup,,C,TRUE\n')
    (tmp_path / "empty.csv").write_text("")
    rows = read_results_feed_csv(spark, str(tmp_path)).orderBy("date").collect()
    assert [(r["date"], r["home_team"], r["away_team"], r["home_score"], r["city"]) for r in rows] == [
        ("2020-01-01", "A", "B", "1", "X"), ("2020-01-02", "C, old", "D", "2", None)]
    (tmp_path / "c.csv").write_text("date,home_team\n2020-01-01,A\n")
    with pytest.raises(ValueError, match="away_team"):
        read_results_feed_csv(spark, str(tmp_path))
