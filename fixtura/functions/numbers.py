"""Numeric helpers: whole-number casts, percentages and display rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_number(col: Column | str, what: str = "number", strict: bool = True) -> Column:
    """Read text as a number and truncate it toward zero ('2.0' is 2, '1650.9' is 1650).

    Null stays null.  Text that is not a number fails the job when ``strict``
    (a bad score must not load silently); otherwise it becomes null, and so do
    numbers that no int holds.
    """
    c = _col(col)
    as_double = c.try_cast("double")
    if strict:
        as_double = F.when(c.isNull(), F.lit(None).cast("double")).otherwise(
            F.coalesce(
                as_double,
                F.raise_error(F.concat(F.lit(f"unreadable {what}: "), c)).cast("double"),
            )
        )
    return as_double.cast("int") if strict else as_double.try_cast("int")


def round2(col: Column | str) -> Column:
    """Round to two decimals with halves to even, the way NumPy rounds.

    ``rint(x * 100) / 100`` reproduces NumPy's scale-round-unscale exactly;
    Spark's ``round`` and ``bround`` work in decimal and differ on some ratios.
    """
    return F.rint(_col(col) * F.lit(100.0)) / F.lit(100.0)


def percent(part: Column | str, whole: Column | str) -> Column:
    """``100 * part / whole`` rounded to two decimals, multiplying before dividing."""
    return round2((F.lit(100) * _col(part)) / _col(whole))
