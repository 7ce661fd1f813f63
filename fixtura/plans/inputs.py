"""Loading the three input tables of a data folder and their cleaned forms."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fixtura.operators.cleaning import clean_ratings, clean_results
from fixtura.sources.feeds import read_name_fixes, read_ratings_feed, read_results_feed, table_path

RESULTS_TABLE = "match_feed"
RATINGS_TABLE = "rating_feed"
FIXES_TABLE = "name_fixes"


@dataclass(frozen=True)
class Feeds:
    """The raw result feed, the raw rating feed and the name fixes, all lazy."""

    results: DataFrame
    ratings: DataFrame
    fixes: DataFrame

    def clean_results(self, keep=()) -> DataFrame:
        return clean_results(self.results, self.fixes, keep)

    def clean_ratings(self, keep=()) -> DataFrame:
        return clean_ratings(self.ratings, self.fixes, keep)


def read_feeds(spark: SparkSession, data_dir: str) -> Feeds:
    """The feeds stored under ``data_dir`` as ``match_feed``, ``rating_feed`` and ``name_fixes``."""
    return Feeds(
        results=read_results_feed(spark, table_path(data_dir, RESULTS_TABLE)),
        ratings=read_ratings_feed(spark, table_path(data_dir, RATINGS_TABLE)),
        fixes=read_name_fixes(spark, table_path(data_dir, FIXES_TABLE)),
    )
