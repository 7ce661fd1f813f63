"""Load job: lossless round trip, planted constraint violations, failed loads, incremental appends."""

import os

import pytest
from pyspark.sql import functions as F

from fixtura.operators.cleaning import clean_ratings, clean_results
from fixtura.plans import ratings, star
from fixtura.plans.inputs import read_feeds
from fixtura.sources.warehouse import Warehouse, ensure_checkpoint_dir

from helpers import rows_of, write_feeds


def _named_rated(spark, data_dir):
    rated = ratings.run_rate_matches(spark, data_dir)
    return rated.select(
        "match_date", "home_team", "away_team", "home_team_score", "away_team_score",
        F.col("tournament").alias("tournament_name"), "match_location",
        F.when(F.col("match_winner") != "draw", F.col("match_winner")).alias("winner"),
        "home_team_rating", "away_team_rating",
    )


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.001")


def test_load_round_trip_and_rerun(spark, sf, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    first = star.load_star_schema(read_feeds(spark, sf), wh)
    expected = rows_of(_named_rated(spark, sf))
    assert rows_of(star.named_matches(first)) == expected
    assert star.star_schema_check(first).count() == 0
    countries_first = rows_of(first.countries)
    second = star.load_star_schema(read_feeds(spark, sf), wh)
    assert rows_of(star.named_matches(second)) == expected
    assert rows_of(second.countries) == countries_first
    assert second.ratings.count() == read_feeds(spark, sf).clean_ratings().count()


def test_a_load_writes_each_table_once(spark, sf, tmp_path):
    ensure_checkpoint_dir(spark)
    kept = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    before = set(os.listdir(kept))
    wh = Warehouse(spark, str(tmp_path / "wh"))
    star.load_star_schema(read_feeds(spark, sf), wh)
    assert set(os.listdir(kept)) == before
    assert all(len(os.listdir(tmp_path / "wh" / name)) == 1 for name in star.TABLE_ORDER)


def test_failed_load_keeps_previous_tables(spark, sf, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    star.load_star_schema(read_feeds(spark, sf), wh)
    before = rows_of(wh.read("countries"))
    feeds = read_feeds(spark, sf)
    # A made-up tournament name over the 100-character limit must stop the load.
    long_name = "X" * 101
    bad_results = feeds.results.withColumn(
        "tournament", F.when(F.col("tournament") == "Friendly", F.lit(long_name)).otherwise(F.col("tournament"))
    )
    with pytest.raises(star.LoadRejected) as err:
        star.load_star_schema(type(feeds)(bad_results, feeds.ratings, feeds.fixes), wh)
    assert any(v["rule"] == "too_long" for v in err.value.violations)
    assert rows_of(wh.read("countries")) == before
    assert wh.read("tournaments").where(F.col("tournament_name") == long_name).count() == 0


def test_sql_over_registered_views(spark, sf, tmp_path):
    loaded = star.load_star_schema(read_feeds(spark, sf), Warehouse(spark, str(tmp_path / "wh")))
    names = star.register_views(loaded, prefix="t_")
    assert "t_match_view" in names
    got = spark.sql(
        "SELECT count(*) AS n FROM t_matches m JOIN t_countries c ON m.home_team_id = c.country_id"
    ).first()["n"]
    assert got == loaded.matches.count()
    view_rows = spark.sql("SELECT * FROM t_match_view")
    assert rows_of(view_rows) == rows_of(star.match_view_from_rated(ratings.run_rate_matches(spark, sf)))


# Made-up feeds: a former name, a no-break space, a venue seen nowhere else and rows without a score or rating.
_RESULTS = [
    ("2001-02-03", "Old\u00a0Land", "Norby", "2", "1", "Cup", "X", "Farland", "TRUE"),
    ("2001-02-04", "Norby", "New Land", "0", "0", "League", "X", "Norby", "FALSE"),
    ("2001-02-05", "Nowhere", "Norby", "NA", "0", "Gone", "X", "Norby", "FALSE"),
]
_RATINGS = [("2001-01-01", "Old Land", "1500", "0"), ("2001-01-01", "Ratedonly", "1400", "0"), ("2001-01-01", "Unrated", "NA", "0")]
_FIXES = [("Old Land", "New Land")]


def test_names_are_collected_without_reading_dates(spark, tmp_path):
    unreadable = [("no date", *row[1:]) for row in _RESULTS]
    feeds = read_feeds(spark, write_feeds(str(tmp_path / "feeds"), unreadable, _RATINGS, _FIXES))
    seen = star.seen_names(feeds.results)
    assert rows_of(seen.where("tournament IS NOT NULL").select("tournament").distinct()) == [("Cup",), ("League",)]
    assert rows_of(star.country_spellings(seen, feeds)) == [
        ("Farland", "Farland"), ("New Land", "New Land"), ("Norby", "Norby"), ("Old Land", "New Land"), ("Ratedonly", "Ratedonly")]
    # The load itself still refuses such dates.
    with pytest.raises(Exception, match="unreadable date"):
        star.load_star_schema(feeds, Warehouse(spark, str(tmp_path / "wh")))


_KNOWN = [("Old Land", "New Land", 1), ("New Land", "New Land", 1), ("Norby", "Norby", 2), ("Farland", "Farland", 3)]


def test_one_lookup_gives_a_rated_team_its_fix_and_its_id(spark, tmp_path):
    feeds = read_feeds(spark, write_feeds(str(tmp_path / "feeds"), _RESULTS, _RATINGS, _FIXES))
    known = spark.createDataFrame(_KNOWN, "alias_name string, canonical_name string, country_id int")
    assert rows_of(clean_ratings(feeds.ratings, known).select("country", "rating", "country_id")) == [("New Land", 1500, 1), ("Ratedonly", 1400, None)]


def test_one_lookup_gives_each_name_of_a_match_its_fix_and_its_id(spark, tmp_path):
    feeds = read_feeds(spark, write_feeds(str(tmp_path / "feeds"), _RESULTS, _RATINGS, _FIXES))
    known = spark.createDataFrame(_KNOWN, "alias_name string, canonical_name string, country_id int")
    matches = clean_results(feeds.results, known)
    assert rows_of(matches.select("home_team", "home_team_id", "away_team_id", "match_location_id")) == [("New Land", 1, 2, 3), ("Norby", 2, 1, 2)]
