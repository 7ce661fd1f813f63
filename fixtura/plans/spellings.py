"""Names that differ only in case, accents or white space, and the spelling to use.

Such names split a team's or a tournament's matches over several groups.  The
cleaned feeds are counted by name first; only the distinct names are compared.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from fixtura.operators.cleaning import name_fix_lookup
from fixtura.plans.inputs import Feeds, read_feeds


def plain_spelling(name: str) -> str:
    """``name`` without accents, in lower case, with single spaces between its words."""
    letters = (c for c in unicodedata.normalize("NFKD", name) if not unicodedata.category(c).startswith("M"))
    return " ".join("".join(letters).lower().split())


@F.pandas_udf(StringType())
def _plain(names: pd.Series) -> pd.Series:  # Spark has no function for Unicode decomposition
    return names.map(plain_spelling)


def name_uses(feeds: Feeds) -> DataFrame:
    """How many cells of the cleaned feeds hold each name: ``kind`` (team or tournament), ``name``, ``uses``."""
    kinds = {"home_team": "team", "away_team": "team", "match_location": "team", "tournament": "tournament"}
    cells = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(c).alias("name")) for c, kind in kinds.items()])
    in_results = feeds.clean_results().select(F.inline(cells))
    in_ratings = feeds.clean_ratings().select(F.lit("team").alias("kind"), F.col("country").alias("name"))
    return in_results.unionByName(in_ratings).groupBy("kind", "name").agg(F.count("*").alias("uses"))


def suggest_name_fixes(feeds: Feeds) -> DataFrame:
    """Every name that should be spelled otherwise, with the suggestion and its number of uses.

    A team name like a known alias gets the alias's canonical name; other names
    get the most used spelling, of equally used ones the first in code point order.
    """
    names = name_uses(feeds).withColumn("plain", _plain("name"))
    known = (
        name_fix_lookup(feeds.fixes)
        .groupBy(_plain("alias_name").alias("plain"))
        .agg(F.min("canonical_name").alias("canonical"))
        .withColumn("kind", F.lit("team"))
    )
    alike = Window.partitionBy("kind", "plain").orderBy(F.desc("uses"), "name")
    most_used = names.withColumn("most_used", F.first("name").over(alike))
    return (
        most_used.join(known, ["kind", "plain"], "left")
        .withColumn("suggested_name", F.coalesce("canonical", "most_used"))
        .where("suggested_name <> name")
        .select("kind", "name", "suggested_name", "uses")
    )


def run_suggest_name_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names of the feeds in ``data_dir`` that should be spelled otherwise."""
    return suggest_name_fixes(read_feeds(spark, data_dir))
