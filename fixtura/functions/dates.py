"""Mixed-format date parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Formats tried in order: ISO first, then month first, then day first, so
# '3/4/2001' is 4 March and '13/4/2001' is 13 April.  Leading zeros optional.
DATE_FORMATS = ("yyyy-M-d", "M/d/yyyy", "d/M/yyyy")


_ISO_DAY = r"^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
_SLASHED_DAY = r"^[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"


def usual_day(c: Column) -> Column:
    """What ``DATE_FORMATS`` read in texts with a year of four digits, else null.

    A format that does not fit costs an exception per row, many times what reading the
    text takes.  Here its shape tells the format, and a first number above 12 is the day.
    """
    first, second = F.substring_index(c, "/", 1), F.substring_index(F.substring_index(c, "/", 2), "/", -1)
    day_first = first.try_cast("int") > 12
    slashed = F.concat_ws("-", F.substring_index(c, "/", -1), F.when(day_first, second).otherwise(first), F.when(day_first, first).otherwise(second))
    return F.when(c.rlike(_ISO_DAY), c).when(c.rlike(_SLASHED_DAY), slashed).try_cast("date")


def parse_mixed_date(col: Column | str, formats=DATE_FORMATS) -> Column:
    """The first format that reads the text as a real calendar day, else null."""
    c = F.col(col) if isinstance(col, str) else col
    usual = [usual_day(c)] if formats == DATE_FORMATS else []
    return F.coalesce(*usual, *[F.try_to_date(c, f) for f in formats])


def require_date(col: Column | str, formats=DATE_FORMATS) -> Column:
    """As ``parse_mixed_date``, but a non-null text no format reads fails the job."""
    c = F.col(col) if isinstance(col, str) else col
    parsed = parse_mixed_date(c, formats)
    return F.when(c.isNull(), F.lit(None).cast("date")).otherwise(
        F.coalesce(parsed, F.raise_error(F.concat(F.lit("unreadable date: "), c)).cast("date"))
    )
