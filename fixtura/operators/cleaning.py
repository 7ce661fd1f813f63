"""Cleaning of the raw feeds into typed match and rating rows.

Steps, in this order (the order changes results):

1. no-break spaces in team and venue names become spaces, so a name such as
   ``West<NBSP>Germany`` is caught by the next step;
2. whole-value name fixes replace former names (one pass, no trimming);
3. rows missing a required field are dropped (optional fields never drop a row);
4. scores and ratings are truncated to whole numbers, dates read under the
   mixed-format rule; text that cannot be read fails the job;
5. the winner is named from the typed scores (comparing text would put "10"
   below "9").

Nothing is deduplicated: every kept feed row gives one output row.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fixtura.functions.dates import parse_mixed_date
from fixtura.functions.numbers import whole_number
from fixtura.functions.text import repair_spaces

RESULTS_REQUIRED = ("date", "home_team", "away_team", "home_score", "away_score", "tournament", "country")
RATINGS_REQUIRED = ("date", "team", "rating")

CLEAN_RESULTS_COLUMNS = (
    "match_date",
    "home_team",
    "away_team",
    "home_team_score",
    "away_team_score",
    "tournament",
    "match_location",
    "match_winner",
)
CLEAN_RATINGS_COLUMNS = ("date", "country", "rating")


def any_null(columns) -> Column:
    """True when any of the named columns is null."""
    return reduce(or_, [F.col(c).isNull() for c in columns])


def name_fix_lookup(fixes: DataFrame) -> DataFrame:
    """The usable rows of the name fixes (each alias occurs once in the table), with the ``country_id`` if they have one.

    The table is tiny and fixed; Spark's planner sees its file size and
    broadcasts it, falling back to a shuffle join if it ever grows past the
    broadcast threshold.
    """
    return fixes.where(F.col("alias_name").isNotNull() & F.col("canonical_name").isNotNull()).select(
        "alias_name", "canonical_name", *[c for c in fixes.columns if c == "country_id"]
    )


def apply_name_fixes(df: DataFrame, fixes: DataFrame, columns) -> DataFrame:
    """Replace each listed column's value by its canonical name when it equals an alias.

    Columns must already have their no-break spaces repaired.  One left join
    per column against the small lookup; a miss keeps the value.  If ``fixes``
    has a ``country_id``, the same join adds it as ``<column>_id``, after all columns.
    """
    lookup = name_fix_lookup(fixes)
    out = df
    for i, c in enumerate(columns):
        alias_col, canon_col = f"__alias_{i}", f"__canon_{i}"
        ids = [F.col("country_id").alias(f"{c}_id")] if "country_id" in lookup.columns else []
        side = lookup.select(F.col("alias_name").alias(alias_col), F.col("canonical_name").alias(canon_col), *ids)
        out = (
            out.join(side, out[c] == side[alias_col], "left")
            .withColumn(c, F.coalesce(F.col(canon_col), F.col(c)))
            .drop(alias_col, canon_col)
        )
    return out


def complete_rows(feed: DataFrame, required) -> DataFrame:
    """The rows of a raw feed that cleaning keeps: none of the ``required`` columns is missing."""
    return feed.where(~any_null(required))


def readable(col: str, parsed: Column, what: str) -> Column:
    """True, or a failure of the job for text that ``parsed`` could not read.

    For use in a filter, which stays in the plan when nothing reads the column.
    """
    fail = F.raise_error(F.concat(F.lit(f"unreadable {what}: "), F.col(col))).cast("boolean")
    return F.when(F.col(col).isNull() | parsed.isNotNull(), F.lit(True)).otherwise(fail)


def read_once(df: DataFrame, parsed: dict[str, tuple[str, Column]], others=()) -> DataFrame:
    """Adds a typed column for each name in ``parsed``, which maps it to a text column and the expression that reads it.

    Text that the expression cannot read fails the job, also where nothing uses the column.

    Spark moves a filter below the columns it uses and then reads their text again for each
    condition; for dates that takes longer than the rest of cleaning.  It moves none below an
    ``inline``.  A condition on ``others`` stays above it too, so no row escapes the check.
    """
    row = F.struct(*[value.alias(name) for name, (_, value) in parsed.items()], *others)
    read = df.select(*[c for c in df.columns if c not in others], F.inline_outer(F.array(row)))
    return read.where(reduce(and_, [readable(text, F.col(name), text.replace("_", " ")) for name, (text, _) in parsed.items()]))


def clean_results(results_feed: DataFrame, fixes: DataFrame, keep=()) -> DataFrame:
    """Typed match rows from the raw results feed.

    ``keep`` names raw feed columns (such as ``received_at``) to carry along
    after the cleaned ones.  Name fixes with a ``country_id`` add the ids of both
    teams and the venue at the end.
    """
    complete = complete_rows(results_feed, RESULTS_REQUIRED).select(
        F.col("date"),
        repair_spaces("home_team").alias("home_team"),
        repair_spaces("away_team").alias("away_team"),
        F.col("home_score"),
        F.col("away_score"),
        F.col("tournament"),
        repair_spaces("country").alias("country"),
        *[F.col(k) for k in keep],
    )
    parsed = {
        "match_date": ("date", parse_mixed_date("date")),
        "home_team_score": ("home_score", whole_number("home_score", strict=False)),
        "away_team_score": ("away_score", whole_number("away_score", strict=False)),
    }
    typed = read_once(complete, parsed, ("tournament", *keep)).withColumnRenamed("country", "match_location")
    fixed = apply_name_fixes(typed, fixes, ("home_team", "away_team", "match_location"))
    winner = (
        F.when(F.col("home_team_score") > F.col("away_team_score"), F.col("home_team"))
        .when(F.col("home_team_score") < F.col("away_team_score"), F.col("away_team"))
        .otherwise(F.lit("draw"))
    )
    return fixed.select(
        "match_date",
        "home_team",
        "away_team",
        "home_team_score",
        "away_team_score",
        "tournament",
        "match_location",
        winner.alias("match_winner"),
        *keep,
        *fixed.columns[len(typed.columns):],
    )


def clean_ratings(ratings_feed: DataFrame, fixes: DataFrame, keep=()) -> DataFrame:
    """Typed rating observations (date, country, rating) from the raw rating feed."""
    complete = complete_rows(ratings_feed, RATINGS_REQUIRED).select(
        F.col("date"),
        repair_spaces("team").alias("team"),
        F.col("rating"),
        *[F.col(k) for k in keep],
    )
    parsed = {"day": ("date", parse_mixed_date("date")), "points": ("rating", whole_number("rating", strict=False))}
    typed = read_once(complete, parsed, keep).select(
        F.col("day").alias("date"), F.col("team").alias("country"), F.col("points").alias("rating"), *keep
    )
    fixed = apply_name_fixes(typed, fixes, ("country",))
    return fixed.select(*CLEAN_RATINGS_COLUMNS, *keep, *fixed.columns[len(typed.columns):])


# Equivalent DuckDB SQL of the cleaning steps.

_MIXED_DATE_SQL = (
    "CAST(coalesce(try_strptime({c}, '%Y-%m-%d'), try_strptime({c}, '%m/%d/%Y'), "
    "try_strptime({c}, '%d/%m/%Y')) AS DATE)"
)


def mixed_date_sql(column: str) -> str:
    return _MIXED_DATE_SQL.format(c=column)


def whole_number_sql(column: str) -> str:
    return f"CAST(trunc(TRY_CAST({column} AS DOUBLE)) AS INTEGER)"


FIXES_CTE = """fixes AS (
  SELECT alias_name, min(canonical_name) AS canonical_name FROM name_fixes
  WHERE alias_name IS NOT NULL AND canonical_name IS NOT NULL GROUP BY alias_name)"""

CLEAN_RESULTS_CTES = [
    FIXES_CTE,
    """results_complete AS (
  SELECT "date" AS raw_date, replace(home_team, chr(160), ' ') AS h, replace(away_team, chr(160), ' ') AS a,
         home_score, away_score, tournament, replace(country, chr(160), ' ') AS c, received_at
  FROM results_read
  WHERE "date" IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL AND home_score IS NOT NULL
    AND away_score IS NOT NULL AND tournament IS NOT NULL AND country IS NOT NULL)""",
    f"""results_typed AS (
  SELECT {mixed_date_sql('raw_date')} AS match_date,
         coalesce(fh.canonical_name, h) AS home_team, coalesce(fa.canonical_name, a) AS away_team,
         {whole_number_sql('home_score')} AS home_team_score, {whole_number_sql('away_score')} AS away_team_score,
         tournament, coalesce(fc.canonical_name, c) AS match_location, received_at
  FROM results_complete
  LEFT JOIN fixes fh ON fh.alias_name = h
  LEFT JOIN fixes fa ON fa.alias_name = a
  LEFT JOIN fixes fc ON fc.alias_name = c)""",
    """clean_results AS (
  SELECT match_date, home_team, away_team, home_team_score, away_team_score, tournament, match_location,
         CASE WHEN home_team_score > away_team_score THEN home_team
              WHEN home_team_score < away_team_score THEN away_team ELSE 'draw' END AS match_winner,
         received_at
  FROM results_typed)""",
]

CLEAN_RATINGS_CTES = [
    """ratings_complete AS (
  SELECT "date" AS raw_date, replace(team, chr(160), ' ') AS t, rating, change
  FROM ratings_read WHERE "date" IS NOT NULL AND team IS NOT NULL AND rating IS NOT NULL)""",
    f"""clean_ratings AS (
  SELECT {mixed_date_sql('raw_date')} AS "date", coalesce(f.canonical_name, t) AS country,
         {whole_number_sql('rating')} AS rating, {whole_number_sql('change')} AS feed_change
  FROM ratings_complete LEFT JOIN fixes f ON f.alias_name = t)""",
]


def clean_ctes():
    """Read and clean both feeds: defines results_read, ratings_read, clean_results, clean_ratings."""
    from fixtura.sources.feeds import RATINGS_READ_CTE, RESULTS_READ_CTE

    return [RESULTS_READ_CTE, RATINGS_READ_CTE] + CLEAN_RESULTS_CTES + CLEAN_RATINGS_CTES


def _clean_sql(body: str) -> str:
    from fixtura.sources.feeds import sql_with

    return sql_with(clean_ctes(), body)


CLEAN_RESULTS_SQL = _clean_sql(
    "SELECT match_date, home_team, away_team, home_team_score, away_team_score, tournament, match_location, "
    "match_winner FROM clean_results"
)
CLEAN_RATINGS_SQL = _clean_sql('SELECT "date", country, rating FROM clean_ratings')
