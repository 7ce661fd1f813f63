"""Text repair: missing-value tokens and no-break spaces."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values a CSV loader treats as missing (the pandas default NA strings plus
# empty text).  They match the whole value, case-sensitively, untrimmed.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#N/A",
    "#NA",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

NBSP = "\u00a0"


def missing_to_null(col: Column | str, tokens=MISSING_TOKENS) -> Column:
    """Null when the whole value is a missing token, else the value unchanged."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isin(*tokens), F.lit(None).cast("string")).otherwise(c)


def repair_spaces(col: Column | str) -> Column:
    """Turn every U+00A0 into an ordinary space; no trimming, no case folding."""
    c = F.col(col) if isinstance(col, str) else col
    return F.replace(c, F.lit(NBSP), F.lit(" "))
