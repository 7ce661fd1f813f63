"""Keyed as-of lookup: the latest observation at or before a probe time.

Spark has no public as-of join, and a range join would emit every
(probe, observation) pair of a key.  Time is cut into years instead:

1. **One table of observations.**  They are reduced to one row per (key,
   time), keeping the preferred value among same-time duplicates (partial
   aggregation, so a hot key is combined map-side).  Each key then gets a row
   for every year from its first observation on, with the observations of that
   year in order and, before them, the last one of the years before.
2. **One equi-join per role.**  A left row joins the year it falls in and takes
   the last observation up to its own time from that short list.  A bit for each
   day of the year tells how many observations that is, so the lookup takes the
   same time however full the year is.  The left side is never reduced, sorted by time or joined to itself; only the small
   table moves if it can be broadcast.

A list has at most one entry per day of its year, however many rows a key has,
and the table is unique on (key, year), so every left row comes out exactly
once.  Where the join has to shuffle, a hot key is spread over its years, and
adaptive execution splits what is still too large.  The lists are hashed, so the
left rows need no sorting.

``inclusive=True`` lets an observation dated on the row's own time count
(a same-day rating); ``inclusive=False`` takes only strictly earlier ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORDS = 6  # of 64 bits, for the days of a year


def collapse_observations(
    obs: DataFrame, key: str, time: str, values, prefer: Column | None = None
) -> DataFrame:
    """One row per (key, time): the preferred observation, by default the greatest values.

    ``prefer`` orders same-time rows; the greatest wins.  Rows with a null
    key or time are dropped (null keys would otherwise match each other).
    """
    values = list(values)
    present = obs.where(F.col(key).isNotNull() & F.col(time).isNotNull()).groupBy(key, time)
    if prefer is None and len(values) == 1:
        # A plain max keeps the hash aggregate with map-side combining.
        return present.agg(F.max(values[0]).alias(values[0]))
    order = prefer if prefer is not None else F.struct(*[F.col(v) for v in values])
    return present.agg(F.max_by(F.struct(*[F.col(v) for v in values]), order).alias("__obs")).select(
        key, time, *[F.col(f"__obs.{v}").alias(v) for v in values]
    )


def resolve_asof(
    probes: DataFrame,
    collapsed: DataFrame,
    key: str,
    time: str,
    values,
    inclusive: bool = True,
    with_time: str | None = None,
) -> DataFrame:
    """For each distinct (key, time) probe, the last collapsed observation at or before it.

    ``probes`` has columns (key, time) and should already be distinct.
    ``collapsed`` is unique on (key, time).  With ``with_time`` the time of
    the observation used is returned under that name.
    """
    values = list(values)
    payload_fields = [F.col(v).alias(v) for v in values]
    if with_time:
        payload_fields.append(F.col(time).alias(with_time))
    obs_side = 0 if inclusive else 1
    probe_side = 1 - obs_side
    obs = collapsed.select(
        F.col(key), F.col(time), F.lit(obs_side).alias("__side"), F.struct(*payload_fields).alias("__payload")
    )
    payload_type = obs.schema["__payload"].dataType
    prb = probes.select(
        F.col(key),
        F.col(time),
        F.lit(probe_side).alias("__side"),
        F.lit(None).cast(payload_type).alias("__payload"),
    )
    w = (
        Window.partitionBy(key)
        .orderBy(F.col(time), F.col("__side"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    carried = obs.unionByName(prb).withColumn("__last", F.last("__payload", ignorenulls=True).over(w))
    out_cols = [F.col(f"__last.{v}").alias(v) for v in values]
    if with_time:
        out_cols.append(F.col(f"__last.{with_time}").alias(with_time))
    return carried.where(F.col("__side") == probe_side).select(key, time, *out_cols)


def asof_attach(
    left: DataFrame,
    observations: DataFrame,
    roles,
    left_time: str,
    obs_key: str,
    obs_time: str,
    value: str,
    inclusive: bool = True,
    prefer: Column | None = None,
) -> DataFrame:
    """Attach to each left row, per role, the latest observation value at or before its time.

    ``roles`` maps a left key column to the output column name, e.g.
    ``{"home_team": "home_team_rating", "away_team": "away_team_rating"}``.
    Among observations sharing the latest time the greatest value wins
    (or the one ``prefer`` ranks highest).  No match gives null.  Left rows
    are never dropped or repeated.
    """
    lists = yearly_lists(collapse_observations(observations, obs_key, obs_time, [value], prefer), obs_key, obs_time, value)
    # The first day whose observations no longer count.
    end = F.unix_date(left_time) + (1 if inclusive else 0)
    end_in_year = F.dayofyear(left_time) - (0 if inclusive else 1)
    later = _year(F.col(left_time)) > dt.date.today().year
    out = left
    for i, (k, out_name) in enumerate(roles.items()):
        side = lists.select(*[F.col(c).alias(f"__{c}{i}") for c in lists.columns])
        same = (F.col(k) == F.col(f"__key{i}")) & (_year(F.col(left_time)) == F.col(f"__year{i}"))
        number = F.when(~later, marks_before(end_in_year, f"__marks{i}", f"__earlier{i}"))
        held = F.when(later, held_before(end, f"__days{i}", f"__held{i}")).otherwise(F.get(f"__held{i}", F.coalesce(number, F.lit(0))))
        out = out.join(side.hint("shuffle_hash"), same, "left").select(*out.columns, held.alias(out_name))
    return out


def marks_before(end: Column, marks: str, earlier: str) -> Column:
    """How many days of a year are marked among its first ``end``; null where none is marked at all.

    ``marks`` has a bit for each day, 64 to a number, and ``earlier`` how many are set in the numbers before each.
    """
    word, below = F.shiftright(end, 6), F.bitwise_not(F.call_function("shiftleft", F.lit(-1).cast("long"), end.bitwiseAND(63)))
    return F.get(earlier, word) + F.bit_count(F.get(marks, word).bitwiseAND(below))


def held_before(end: Column, days: str, held: str) -> Column:
    """What holds just before day number ``end``: the first of ``held`` before all ``days``, then one more from each day on.

    ``days`` are in order.  Sorted in among them, ``end`` takes the place of its value.
    This stays in generated code, which a function over the array's elements would not.
    """
    return F.try_element_at(held, F.array_position(F.sort_array(F.array_append(days, F.coalesce(end, F.lit(0)))), end).cast("int"))


def _year(time: Column) -> Column:
    """The year of ``time``; all years after the present one are one, and so is a missing time."""
    return F.least(F.year(time), F.lit(dt.date.today().year + 1))


def yearly_lists(collapsed: DataFrame, key: str, time: str, value: str) -> DataFrame:
    """Per key and year, from the key's first observation on: the values ``held`` in it.

    ``held`` has the value before the first observation of the year, then the value from each on.
    ``marks`` and ``earlier`` tell their days as ``marks_before`` reads them.  The years after the
    present one are one, and have the ``days`` in order, as day numbers, instead.
    ``collapsed`` is unique on (key, time).
    """
    this_year = dt.date.today().year
    # Once per key and day, the rows are few and even; both steps below then need no further shuffle.
    one = F.struct(F.coalesce(F.unix_date(time), F.lit(0)).alias("at"), F.col(value).alias("value"))
    day = F.dayofyear(time) - 1
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), day.bitwiseAND(63))
    days = collapsed.select(F.col(key).alias("key"), _year(F.col(time)).alias("year"), one.alias("one"), F.shiftright(day, 6).alias("word"), bit.alias("bit"))
    words = [F.coalesce(F.bit_or(F.when(F.col("word") == k, F.col("bit"))), F.lit(0).cast("long")) for k in range(WORDS)]
    years = days.repartition("key").groupBy("key", "year").agg(F.sort_array(F.collect_list("one")).alias("seen"), F.array(*words).alias("marks"))
    order = Window.partitionBy("key").orderBy("year")
    last = F.slice("seen.value", -1, 1)
    none = F.array(F.lit(None).cast(collapsed.schema[value].dataType))
    spans = years.select(
        "key", "year", "marks", F.col("seen.at").alias("days"), F.concat(F.coalesce(F.lag(last).over(order), none), "seen.value").alias("held"), last.alias("last"),
        F.coalesce(F.lead("year").over(order) - 1, F.lit(dt.date.today().year + 1)).alias("until"))
    filled = spans.select("*", F.explode(F.sequence("year", "until")).alias("now"))
    own, later = F.col("now") == F.col("year"), F.col("now") > this_year
    counts = [F.bit_count(F.get("marks", F.lit(k))) for k in range(WORDS - 1)]
    earlier = F.array(*[sum(counts[:k], F.lit(0)) for k in range(WORDS)])
    return filled.select(
        "key", F.col("now").alias("year"), F.when(later, F.when(own, F.col("days")).otherwise(F.slice("days", 1, 0))).alias("days"),
        F.when(own & ~later, F.col("marks")).alias("marks"), F.when(own & ~later, earlier).alias("earlier"),
        F.when(own, F.col("held")).otherwise(F.col("last")).alias("held"))
