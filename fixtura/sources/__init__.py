"""Sources and sinks: raw feeds in, star-schema tables out."""

from fixtura.sources.feeds import (
    NAME_FIXES_SCHEMA,
    RATING_FEED_SCHEMA,
    RESULTS_FEED_SCHEMA,
    read_name_fixes,
    read_ratings_feed,
    read_ratings_feed_csv,
    read_results_feed,
    read_results_feed_csv,
    table_path,
)

__all__ = [
    "NAME_FIXES_SCHEMA",
    "RATING_FEED_SCHEMA",
    "RESULTS_FEED_SCHEMA",
    "read_name_fixes",
    "read_ratings_feed",
    "read_ratings_feed_csv",
    "read_results_feed",
    "read_results_feed_csv",
    "table_path",
]
