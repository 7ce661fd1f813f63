"""Stream jobs over a feed split into delivery files, stopped halfway and restarted."""

import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fixtura.plans import dashboard as q
from fixtura.plans import ratings, reports
from fixtura.plans.inputs import read_feeds
from fixtura.sources.warehouse import Warehouse
from fixtura.streaming import jobs

from helpers import rows_of

FILES = 6


def _split(table_path, out_dir, files):
    """Write the feed as ``files`` delivery files ordered by arrival."""
    os.makedirs(out_dir, exist_ok=True)
    t = pq.read_table(table_path).sort_by("received_at")
    step = (t.num_rows + files - 1) // files
    for i in range(files):
        pq.write_table(t.slice(i * step, step), os.path.join(out_dir, f"part_{i:03d}.parquet"))


@pytest.fixture(scope="module")
def feeds_dir(data_root, tmp_path_factory):
    root = tmp_path_factory.mktemp("deliveries")
    sf = os.path.join(data_root, "sf0.001")
    _split(os.path.join(sf, "match_feed.parquet"), str(root / "results"), FILES)
    _split(os.path.join(sf, "rating_feed.parquet"), str(root / "ratings"), FILES)
    return sf, str(root)



def test_year_counts_survive_restart(spark, feeds_dir, tmp_path):
    sf, root = feeds_dir
    fixes = read_feeds(spark, sf).fixes
    place = jobs.StreamPlace.under(spark, str(tmp_path / "years"))
    results_dir = os.path.join(root, "results")
    jobs.keep_year_counts(spark, jobs.results_stream(spark, results_dir, max_files_per_trigger=2), fixes, place)
    jobs.keep_year_counts(spark, jobs.results_stream(spark, results_dir, max_files_per_trigger=2), fixes, place)
    counts = place.warehouse.read("year_counts")
    view = ratings.run_rate_matches(spark, sf).withColumnRenamed("tournament", "tournament_name")
    assert rows_of(jobs.draw_rate_from_counts(counts)) == rows_of(q.draw_rate_by_year(view))
    assert rows_of(jobs.goals_by_year_from_counts(counts)) == rows_of(q.goals_by_year(view))


def test_keyed_tables_equal_batch(spark, feeds_dir, tmp_path):
    sf, root = feeds_dir
    feeds = read_feeds(spark, sf)
    place_r = jobs.StreamPlace.under(spark, str(tmp_path / "team"))
    jobs.keep_latest_ratings(spark, jobs.ratings_stream(spark, os.path.join(root, "ratings"), 1), feeds.fixes, place_r)
    assert rows_of(place_r.warehouse.read("team_ratings")) == rows_of(ratings.current_team_ratings(feeds.clean_ratings()))
    place_m = jobs.StreamPlace.under(spark, str(tmp_path / "current"))
    jobs.keep_current_results(spark, jobs.results_stream(spark, os.path.join(root, "results"), 2), feeds.fixes, place_m)
    expected = reports.latest_result_per_match(feeds.clean_results(keep=("received_at",)))
    assert rows_of(jobs.read_current_results(place_m).select(*expected.columns)) == rows_of(expected)


def test_rated_and_quarantined_rows_equal_batch(spark, feeds_dir, tmp_path):
    sf, root = feeds_dir
    feeds = read_feeds(spark, sf)
    results_dir = os.path.join(root, "results")
    place = jobs.StreamPlace.under(spark, str(tmp_path / "rated"))
    jobs.rate_new_results(spark, jobs.results_stream(spark, results_dir, 2), feeds.ratings, feeds.fixes, place)
    # A second start finds nothing new and appends nothing.
    jobs.rate_new_results(spark, jobs.results_stream(spark, results_dir, 2), feeds.ratings, feeds.fixes, place)
    assert rows_of(place.warehouse.read("rated_matches")) == rows_of(ratings.run_rate_matches(spark, sf))
    qplace = jobs.StreamPlace.under(spark, str(tmp_path / "quarantine"))
    jobs.quarantine_results(spark, jobs.results_stream(spark, results_dir, 3), feeds.fixes, qplace)
    quarantined = qplace.warehouse.read("quarantine")
    clean = qplace.warehouse.read("clean_results")
    assert quarantined.count() + clean.count() == feeds.results.count()
    assert rows_of(clean) == rows_of(feeds.clean_results())


def test_late_ratings_revise_matches(spark, feeds_dir, tmp_path):
    sf, root = feeds_dir
    fixes = read_feeds(spark, sf).fixes
    place = jobs.StreamPlace.under(spark, str(tmp_path / "late"))
    jobs.rate_with_late_ratings(
        spark,
        jobs.results_stream(spark, os.path.join(root, "results"), 2),
        jobs.ratings_stream(spark, os.path.join(root, "ratings"), 1),
        fixes,
        place,
    )
    assert rows_of(jobs.read_rated_matches(place)) == rows_of(ratings.run_rate_matches(spark, sf))


def test_repeated_lines_removed_once(spark, feeds_dir, tmp_path):
    sf, root = feeds_dir
    out = str(tmp_path / "distinct")
    ckpt = str(tmp_path / "distinct_ckpt")
    results_dir = os.path.join(root, "results")
    jobs.keep_distinct_lines(spark, jobs.results_stream(spark, results_dir, 2, null_tokens=False), out, ckpt)
    jobs.keep_distinct_lines(spark, jobs.results_stream(spark, results_dir, 2, null_tokens=False), out, ckpt)
    raw = spark.read.parquet(os.path.join(sf, "match_feed.parquet"))
    assert rows_of(spark.read.parquet(out).select(*raw.columns)) == rows_of(raw.distinct())


class StoppingWarehouse(Warehouse):
    """Fails right after its ``last``th commit, before Spark can note that the batch is done."""

    def __init__(self, spark, root, last):
        super().__init__(spark, root)
        self.left = last

    def commit(self, *args, **options):
        super().commit(*args, **options)
        self.left -= 1
        if not self.left:
            raise RuntimeError("stopped after publishing")


def _year_counts(spark, results, ratings_feed, feeds, place):
    jobs.keep_year_counts(spark, results, feeds.fixes, place)
    return lambda: jobs.goals_by_year_from_counts(place.warehouse.read("year_counts"))


def _team_ratings(spark, results, ratings_feed, feeds, place):
    jobs.keep_latest_ratings(spark, ratings_feed, feeds.fixes, place)
    return lambda: place.warehouse.read("team_ratings")


def _current_results(spark, results, ratings_feed, feeds, place):
    jobs.keep_current_results(spark, results, feeds.fixes, place)
    return lambda: jobs.read_current_results(place)


def _clean_results(spark, results, ratings_feed, feeds, place):
    jobs.quarantine_results(spark, results, feeds.fixes, place)
    return lambda: place.warehouse.read("clean_results")


def _late_ratings(spark, results, ratings_feed, feeds, place):
    jobs.rate_with_late_ratings(spark, results, ratings_feed, feeds.fixes, place)
    return lambda: jobs.read_rated_matches(place)


@pytest.mark.parametrize(
    "job, last, expected",
    [
        (_year_counts, 1, lambda f: jobs.goals_by_year_from_counts(jobs.stream_year_counts(f.results, f.fixes))),
        (_team_ratings, 2, lambda f: ratings.current_team_ratings(f.clean_ratings())),
        (_current_results, 2, lambda f: reports.latest_result_per_match(f.clean_results(keep=("received_at",)))),
        (_clean_results, 1, lambda f: f.clean_results()),
        (_late_ratings, 1, lambda f: ratings.rate_matches(f.clean_results(), f.clean_ratings())),
        (_late_ratings, 2, lambda f: ratings.rate_matches(f.clean_results(), f.clean_ratings())),
    ],
)
def test_restart_after_a_published_batch_with_new_files(spark, feeds_dir, tmp_path, job, last, expected):
    sf, root = feeds_dir
    feeds, work = read_feeds(spark, sf), str(tmp_path / "work")

    def deliver(numbers):
        for feed in ("results", "ratings"):
            os.makedirs(tmp_path / feed, exist_ok=True)
            for i in numbers:
                shutil.copy(f"{root}/{feed}/part_{i:03d}.parquet", tmp_path / feed)

    def start(warehouse):
        place = jobs.StreamPlace(warehouse, f"{work}/_checkpoint")
        streams = jobs.results_stream(spark, str(tmp_path / "results"), 2), jobs.ratings_stream(spark, str(tmp_path / "ratings"), 2)
        return job(spark, *streams, feeds, place)

    deliver(range(4))
    with pytest.raises(StreamingQueryException):
        start(StoppingWarehouse(spark, work, last))
    deliver(range(4, FILES))
    found, wanted = start(Warehouse(spark, work))(), expected(feeds)
    assert rows_of(found.select(*wanted.columns)) == rows_of(wanted)


def test_a_batch_is_cleaned_and_written_once(spark, feeds_dir, tmp_path):
    """Results that come before any rating, then ratings alone: a batch without rows of one kind stores none."""
    sf, root = feeds_dir
    place = jobs.StreamPlace.under(spark, str(tmp_path / "late"))
    feeds = read_feeds(spark, sf)
    for feed in ("results", "ratings"):
        os.makedirs(tmp_path / feed)
    for feed, kinds in (("results", {"is_result=true"}), ("ratings", {"is_result=false"})):
        for i in range(FILES):
            shutil.copy(f"{root}/{feed}/part_{i:03d}.parquet", tmp_path / feed)
        before = set(os.listdir(tmp_path / "late/seen_ratings")) if feed == "ratings" else set()
        jobs.rate_with_late_ratings(
            spark, jobs.results_stream(spark, str(tmp_path / "results")), jobs.ratings_stream(spark, str(tmp_path / "ratings")), feeds.fixes, place)
        [run] = set(os.listdir(tmp_path / "late/seen_ratings")) - before
        assert {f for f in os.listdir(tmp_path / "late/seen_ratings" / run) if f.startswith("is_result")} == kinds
    assert rows_of(jobs.read_rated_matches(place)) == rows_of(ratings.run_rate_matches(spark, sf))
