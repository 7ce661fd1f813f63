"""Broadcasting a lookup table only behind a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension row here is an id and a name of at most 100 characters, so one
# million rows stay well under the memory a broadcast may take per executor.
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else unchanged.

    Meant for materialized tables (checkpointed or written), whose count is a
    cheap scan; beyond the limit the planner's own join choice applies.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
