"""fixtura: match results and team ratings on Spark.

Cleans raw result and rating feeds, attaches each side's rating to every
match with a distributed as-of join, loads a validated star schema and
answers the dashboard's questions about upsets, calibration, scoring and
leaderboards.  Every job is a function from DataFrames to DataFrames, so
Catalyst plans the whole chain and the same code runs on a laptop or a
cluster.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
