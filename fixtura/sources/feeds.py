"""Readers for the raw result and rating feeds.

Feeds arrive as text: every business column is declared ``string`` and no
type is inferred, so a stray ``2.0`` or ``3/4/2001`` reaches the cleaning
step exactly as delivered.  Whole-value missing tokens become null here,
once, for every later step.
"""

from __future__ import annotations

import csv
import os
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fixtura.functions.text import MISSING_TOKENS, missing_to_null

_TEXT = T.StringType()

RESULTS_TEXT_COLUMNS = (
    "date",
    "home_team",
    "away_team",
    "home_score",
    "away_score",
    "tournament",
    "city",
    "country",
    "neutral",
)
RATINGS_TEXT_COLUMNS = ("date", "team", "rating", "change")
ARRIVAL_COLUMNS = ("received_at", "source_file")

_ARRIVAL_FIELDS = [
    T.StructField("received_at", T.TimestampNTZType(), True),
    T.StructField("source_file", _TEXT, True),
]

RESULTS_FEED_SCHEMA = T.StructType(
    [T.StructField(c, _TEXT, True) for c in RESULTS_TEXT_COLUMNS] + _ARRIVAL_FIELDS
)
RATING_FEED_SCHEMA = T.StructType(
    [T.StructField(c, _TEXT, True) for c in RATINGS_TEXT_COLUMNS] + _ARRIVAL_FIELDS
)
NAME_FIXES_SCHEMA = T.StructType(
    [T.StructField("alias_name", _TEXT, True), T.StructField("canonical_name", _TEXT, True)]
)


def table_path(data_dir: str, name: str) -> str:
    """Path of a named table under a data folder (one Parquet file or folder per table)."""
    return os.path.join(data_dir, f"{name}.parquet")


def tokens_to_null(df: DataFrame, text_columns, tokens=MISSING_TOKENS) -> DataFrame:
    """Every listed text column with whole-value missing tokens turned into null."""
    return df.select(
        *[missing_to_null(F.col(c), tokens).alias(c) if c in text_columns else F.col(c) for c in df.columns]
    )


def _read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    # The declared schema is applied at the scan: column pruning and filter
    # pushdown still reach the Parquet reader.
    return spark.read.schema(schema).parquet(path)


def read_results_feed(spark: SparkSession, path: str, tokens=MISSING_TOKENS) -> DataFrame:
    """Raw results feed, all text, with missing tokens turned into null; repeats stay."""
    raw = _read_declared(spark, path, RESULTS_FEED_SCHEMA)
    return tokens_to_null(raw, RESULTS_TEXT_COLUMNS, tokens)


def read_ratings_feed(spark: SparkSession, path: str, tokens=MISSING_TOKENS) -> DataFrame:
    """Raw rating feed, all text, with missing tokens turned into null; repeats stay."""
    raw = _read_declared(spark, path, RATING_FEED_SCHEMA)
    return tokens_to_null(raw, RATINGS_TEXT_COLUMNS, tokens)


def read_name_fixes(spark: SparkSession, path: str) -> DataFrame:
    """Former or alternative team names and the name to use instead."""
    return _read_declared(spark, path, NAME_FIXES_SCHEMA)


def _csv_headers(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The files under ``path`` by their header line; empty files have none and are left out."""
    files = [r["path"] for r in spark.read.format("binaryFile").load(path).where("length > 0").select("path").collect()]
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()

    def header(file: str) -> tuple[str, ...]:
        place = jvm.org.apache.hadoop.fs.Path(file)
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(place.getFileSystem(conf).open(place), "UTF-8"))
        try:
            return tuple(next(csv.reader([reader.readLine().removeprefix("\ufeff")]), ()))
        finally:
            reader.close()

    found: dict[tuple[str, ...], list[str]] = {}
    with ThreadPoolExecutor(16) as pool:
        for names, file in zip(pool.map(header, files), files):
            found.setdefault(names, []).append(file)
    return found


def _read_csv(spark: SparkSession, path: str, columns) -> DataFrame:
    """The named columns of headed CSV files, as text; quoted values may hold line breaks and spaces at their ends.

    Every file may list its columns in an order of its own, and others besides.
    """
    parts = []
    for names, files in sorted(_csv_headers(spark, path).items()):
        if missing := [c for c in columns if names.count(c) != 1]:
            raise ValueError(f"{files[0]}: the header must name {', '.join(missing)} once")
        schema = T.StructType([T.StructField(n, _TEXT, True) for n in names])
        reader = spark.read.schema(schema).option("header", True).option("enforceSchema", False)
        rows = reader.option("multiLine", True).option("escape", '"').option("mode", "FAILFAST").csv(files)
        parts.append(rows.select(*columns, "_metadata.file_path"))
    if not parts:
        raise ValueError(f"{path}: no CSV file with a header")
    return reduce(DataFrame.unionAll, parts)


def read_results_feed_csv(spark: SparkSession, path: str, tokens=MISSING_TOKENS) -> DataFrame:
    """A headed results CSV delivery, read as text and tagged with its arrival.

    ``received_at`` is the time of the read and ``source_file`` the file name,
    so CSV deliveries and the Parquet feed share one schema downstream.
    """
    raw = _read_csv(spark, path, RESULTS_TEXT_COLUMNS)
    raw = raw.select(
        *RESULTS_TEXT_COLUMNS,
        F.localtimestamp().alias("received_at"),
        F.col("file_path").alias("source_file"),
    )
    return tokens_to_null(raw, RESULTS_TEXT_COLUMNS, tokens)


def read_ratings_feed_csv(spark: SparkSession, path: str, tokens=MISSING_TOKENS) -> DataFrame:
    """A headed ratings CSV delivery, read as text and tagged with its arrival."""
    raw = _read_csv(spark, path, RATINGS_TEXT_COLUMNS)
    raw = raw.select(
        *RATINGS_TEXT_COLUMNS,
        F.localtimestamp().alias("received_at"),
        F.col("file_path").alias("source_file"),
    )
    return tokens_to_null(raw, RATINGS_TEXT_COLUMNS, tokens)


# Equivalent DuckDB SQL over tables named match_feed, rating_feed and
# name_fixes.  Query SQL elsewhere builds on these common table expressions.


def sql_with(ctes, body: str) -> str:
    """``WITH`` the given common table expressions, then ``body``."""
    return "WITH " + ",\n".join(ctes) + "\n" + body


def read_text_sql(col: str) -> str:
    """A feed column as text, null for missing tokens."""
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
    return f'CASE WHEN "{col}" IN ({tokens}) THEN NULL ELSE "{col}" END'


RESULTS_READ_CTE = (
    "results_read AS (SELECT "
    + ", ".join(f'{read_text_sql(c)} AS "{c}"' for c in RESULTS_TEXT_COLUMNS)
    + ", received_at, source_file FROM match_feed)"
)
RATINGS_READ_CTE = (
    "ratings_read AS (SELECT "
    + ", ".join(f'{read_text_sql(c)} AS "{c}"' for c in RATINGS_TEXT_COLUMNS)
    + ", received_at, source_file FROM rating_feed)"
)
READ_RESULTS_FEED_SQL = sql_with([RESULTS_READ_CTE], "SELECT * FROM results_read")
READ_RATINGS_FEED_SQL = sql_with([RATINGS_READ_CTE], "SELECT * FROM ratings_read")
