"""Structured Streaming versions of the load and the running dashboard tables.

Sources are file streams over the feed folders (new delivery files become
new micro-batches).  Every job keeps its progress in a checkpoint in the
shared folder, so a restart continues where it stopped:

* running aggregates (draws and goals per year) are Spark streaming
  aggregations; their state lives in the state store and the complete
  result is published after each batch;
* each team's current rating is a streaming aggregation in update mode whose
  changed keys are merged into the published table; the changed rows carry
  their full values, so applying a batch twice gives the same table;
* the current version of each match is merged batch by batch into the
  published table, which is the only place that remembers earlier matches;
* row-by-row outputs that need a batch operator (the as-of rating, the
  quarantine split) run in ``foreachBatch`` and publish each batch with an
  idempotency token, so a retried batch is never counted twice;
* exact repeat lines are removed with ``dropDuplicates`` whose state holds
  a hash of each line seen so far, on disk.
"""

from __future__ import annotations

import hashlib
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fixtura.functions.dates import parse_mixed_date
from fixtura.functions.numbers import percent, round2, whole_number
from fixtura.functions.text import MISSING_TOKENS
from fixtura.operators.cleaning import (
    CLEAN_RATINGS_COLUMNS, CLEAN_RESULTS_COLUMNS, RESULTS_REQUIRED, clean_ratings, clean_results, mixed_date_sql,
)
from fixtura.plans.dashboard import FIRST_DRAW_YEAR_EXCLUDED, MIN_DRAW_YEAR_MATCHES
from fixtura.plans.inputs import FIXES_TABLE, RATINGS_TABLE, RESULTS_TABLE
from fixtura.plans.ratings import changed_days, mark_changed, rate_matches
from fixtura.plans.reports import MATCH_KEY
from fixtura.sources.feeds import (
    RATING_FEED_SCHEMA,
    RATINGS_TEXT_COLUMNS,
    RESULTS_FEED_SCHEMA,
    RESULTS_TEXT_COLUMNS,
    read_text_sql,
    tokens_to_null,
    read_name_fixes,
    read_ratings_feed,
    table_path,
)
from fixtura.sources.warehouse import APPEND, REPLACE, Warehouse, ensure_checkpoint_dir, new_run_id, shared_work_dir

# Stream sources -------------------------------------------------------------------


def _file_stream(spark: SparkSession, path: str, schema, max_files_per_trigger, file_glob) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(path)


def results_stream(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
    null_tokens: bool = True,
) -> DataFrame:
    """The results feed as a stream of delivery files in folder ``path``, missing tokens already null.

    ``file_glob`` restricts the folder to matching file names; with
    ``null_tokens=False`` the text stays exactly as delivered.
    """
    raw = _file_stream(spark, path, RESULTS_FEED_SCHEMA, max_files_per_trigger, file_glob)
    return tokens_to_null(raw, RESULTS_TEXT_COLUMNS, MISSING_TOKENS) if null_tokens else raw


def ratings_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None, file_glob: str | None = None
) -> DataFrame:
    """The rating feed as a stream of delivery files in folder ``path``, missing tokens already null."""
    raw = _file_stream(spark, path, RATING_FEED_SCHEMA, max_files_per_trigger, file_glob)
    return tokens_to_null(raw, RATINGS_TEXT_COLUMNS, MISSING_TOKENS)


def _table_stream(spark: SparkSession, data_dir: str, table: str, make, **options) -> DataFrame:
    """A stream over a stored table: its folder, or the data folder filtered to its single file.

    The path's own file system says which it is, so the feeds can lie in any
    store that Spark reads; a missing path fails here.
    """
    path = table_path(data_dir, table)
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    if at.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(at).isDirectory():
        return make(spark, path, **options)
    return make(spark, data_dir, file_glob=os.path.basename(path), **options)


@dataclass(frozen=True)
class StreamPlace:
    """Where a stream job keeps its checkpoint and publishes its tables."""

    warehouse: Warehouse
    checkpoint: str

    @staticmethod
    def under(spark: SparkSession, root: str) -> "StreamPlace":
        return StreamPlace(Warehouse(spark, root), f"{root.rstrip('/')}/_checkpoint")


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
STATE_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _run(spark: SparkSession, writer, checkpoint: str, available_now: bool = True):
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    # A stream takes the session's settings when it starts; the session gets its own back.
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, STATE_ON_DISK)
    try:
        query = writer.start()
    finally:
        spark.conf.set(STATE_STORE, before)
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


# Running aggregates ------------------------------------------------------------------


def _publish_complete(place: StreamPlace, table: str):
    def publish(batch: DataFrame, batch_id: int) -> None:
        run_id = new_run_id()
        path = place.warehouse.stage(table, batch, run_id)
        place.warehouse.commit([(table, path, REPLACE)], run_id, token=f"{table}:{batch_id}")

    return publish


def stream_year_counts(results: DataFrame, fixes: DataFrame) -> DataFrame:
    """Running per-year matches, draws and goals over every cleaned row so far."""
    clean = clean_results(results, fixes)
    return clean.groupBy(F.year("match_date").alias("year")).agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("home_team_score") == F.col("away_team_score")).alias("draws"),
        F.sum(F.col("home_team_score") + F.col("away_team_score")).alias("goals"),
    )


def keep_year_counts(spark: SparkSession, results: DataFrame, fixes: DataFrame, place: StreamPlace, available_now=True):
    """Maintain the ``year_counts`` table from a results stream."""
    counts = stream_year_counts(results, fixes)
    writer = counts.writeStream.outputMode("complete").foreachBatch(_publish_complete(place, "year_counts"))
    return _run(spark, writer, place.checkpoint, available_now)


def draw_rate_from_counts(counts: DataFrame) -> DataFrame:
    return (
        counts.where((F.col("year") > FIRST_DRAW_YEAR_EXCLUDED) & (F.col("matches") >= MIN_DRAW_YEAR_MATCHES))
        .select("year", "matches", "draws", percent("draws", "matches").alias("draw_pct"))
        .orderBy("year")
    )


def goals_by_year_from_counts(counts: DataFrame) -> DataFrame:
    return counts.select("year", round2(F.col("goals") / F.col("matches")).alias("avg_goals")).orderBy("year")


# Keyed tables -------------------------------------------------------------------------


def _merge_keyed(place: StreamPlace, table: str, newer):
    """foreachBatch merging changed full-value rows into a small keyed table.

    ``newer(stored, changed)`` returns the merged table from the stored rows
    and the changed rows of this batch.
    """

    def merge(changed: DataFrame, batch_id: int) -> None:
        wh = place.warehouse
        if wh.has_table(table):
            merged = newer(wh.read(table), changed)
        else:
            merged = newer(None, changed)
        run_id = new_run_id()
        path = wh.stage(table, merged, run_id)
        wh.commit([(table, path, REPLACE)], run_id, token=f"{table}:{batch_id}")

    return merge


def stream_daily_ratings(ratings: DataFrame, fixes: DataFrame) -> DataFrame:
    """Running per (country, date): the highest rating and the row count."""
    clean = clean_ratings(ratings, fixes)
    return clean.groupBy("country", "date").agg(
        F.max("rating").alias("rating"), F.count(F.lit(1)).alias("observations")
    )


def _latest_per_country(stored: DataFrame | None, changed: DataFrame) -> DataFrame:
    # Changed (country, date) rows carry the day's totals so far, so they win
    # over a stored row of the same day; a later date wins over an earlier one.
    rows = changed.select("country", "date", "rating", "observations", F.lit(1).alias("fresh"))
    if stored is not None:
        rows = stored.select("country", "date", "rating", "observations", F.lit(0).alias("fresh")).unionByName(rows)
    best = rows.groupBy("country").agg(F.max(F.struct("date", "fresh", "rating", "observations")).alias("s"))
    return best.select(
        "country",
        F.col("s.date").alias("date"),
        F.col("s.rating").alias("rating"),
        F.col("s.observations").alias("observations"),
    )


def keep_latest_ratings(spark: SparkSession, ratings: DataFrame, fixes: DataFrame, place: StreamPlace, available_now=True):
    """Upsert each team's current rating into the ``team_ratings`` table as observations stream in."""
    daily = stream_daily_ratings(ratings, fixes)
    writer = daily.writeStream.outputMode("update").foreachBatch(
        _merge_keyed(place, "team_ratings", _latest_per_country)
    )
    return _run(spark, writer, place.checkpoint, available_now)


def current_versions(rows: DataFrame) -> DataFrame:
    """One row per match of cleaned ``rows``: its latest version, and the sum of their ``deliveries``."""
    version = ("received_at", "home_team_score", "away_team_score", "tournament", "match_location")
    best = rows.groupBy(*MATCH_KEY).agg(F.max(F.struct(*version)).alias("v"), F.sum("deliveries").alias("deliveries"))
    return best.select(*MATCH_KEY, "v.*", "deliveries", F.year("match_date").alias("match_year"))


CURRENT_RESULTS = "current_results"


def _write_by_year(wh: Warehouse, table: str, df: DataFrame, run_id: str, mode: str, years) -> list:
    """Write ``df`` (with a ``match_year`` column) partitioned by year; commit entries for ``years``."""
    path = f"{wh.root}/{table}/run={run_id}"
    df.write.mode("errorifexists").partitionBy("match_year").parquet(path)
    return [(f"{table}/match_year={y}", f"{path}/match_year={y}", mode) for y in years]


def keep_current_results(spark: SparkSession, results: DataFrame, fixes: DataFrame, place: StreamPlace, available_now=True):
    """Merge streamed results into the ``current_results`` table, one current version per match.

    The table is stored as one partition per match year.  A batch reads the
    partitions that its matches fall in, merges them with its own rows, and
    publishes the new partitions in one commit, so its cost follows the years
    it touches.  A batch that was published before is not merged again.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        wh, token = place.warehouse, f"{CURRENT_RESULTS}:{batch_id}"
        if wh.has_token(token):
            return
        clean = clean_results(batch, fixes, keep=("received_at",)).withColumn("deliveries", F.lit(1))
        fresh = current_versions(clean).persist()
        years = [r["match_year"] for r in fresh.select("match_year").distinct().collect()]
        if years:
            stored = wh.read_partitioned(CURRENT_RESULTS, partitions=[f"match_year={y}" for y in years])
            known = fresh.drop("match_year")
            merged = fresh if stored is None else current_versions(stored.select(known.columns).unionByName(known))
            run_id = new_run_id()
            wh.commit(_write_by_year(wh, CURRENT_RESULTS, merged, run_id, REPLACE, years), run_id, token=token)
        fresh.unpersist()

    return _run(spark, results.writeStream.foreachBatch(merge), place.checkpoint, available_now)


def read_current_results(place: StreamPlace) -> DataFrame:
    """The merged table: every year partition published so far."""
    return place.warehouse.read_partitioned(CURRENT_RESULTS).select(
        *MATCH_KEY, "home_team_score", "away_team_score", "tournament", "match_location", "received_at", "deliveries"
    )


# Repeated lines ----------------------------------------------------------------------------


def drop_repeated_lines(results: DataFrame) -> DataFrame:
    """Each distinct feed line once; the state remembers a hash of every line seen."""
    line = F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in results.columns]))
    return results.withColumn("line_hash", F.unhex(F.sha2(line, 256))).dropDuplicates(["line_hash"]).drop("line_hash")


def keep_distinct_lines(spark: SparkSession, results: DataFrame, out_path: str, checkpoint: str, available_now=True):
    """Append each new distinct line to a Parquet folder (exactly once through the file sink)."""
    writer = drop_repeated_lines(results).writeStream.format("parquet").outputMode("append").option("path", out_path)
    return _run(spark, writer, checkpoint, available_now)


# Batch operators inside a stream -------------------------------------------------------------


def _publish_appends(place: StreamPlace, build):
    """foreachBatch: ``build(batch)`` returns {table: DataFrame}; all are published in one commit."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        wh = place.warehouse
        token = f"batch:{batch_id}"
        if wh.has_token(token):
            return
        run_id = new_run_id()
        entries = [(name, wh.stage(name, df, run_id), APPEND) for name, df in build(batch).items()]
        wh.commit(entries, run_id, token=token)

    return publish


def rate_new_results(spark: SparkSession, results: DataFrame, ratings: DataFrame, fixes: DataFrame, place: StreamPlace, available_now=True):
    """Append each batch of cleaned results, rated against all cleaned ratings, to ``rated_matches``."""
    # Computed once before the stream starts, not in every batch.
    ensure_checkpoint_dir(spark)
    clean_r = clean_ratings(ratings, fixes).checkpoint()

    def build(batch: DataFrame) -> dict:
        return {"rated_matches": rate_matches(clean_results(batch, fixes), clean_r)}

    writer = results.writeStream.foreachBatch(_publish_appends(place, build))
    return _run(spark, writer, place.checkpoint, available_now)


def quarantine_reason(df: DataFrame) -> F.Column:
    """Why a raw result row cannot be loaded, or null when it can."""
    reason = None
    for c in reversed(("date", "home_score", "away_score")):
        unreadable = parse_mixed_date(c).isNull() if c == "date" else whole_number(c, strict=False).isNull()
        reason = F.when(unreadable, F.lit(f"unreadable:{c}")).otherwise(reason if reason is not None else F.lit(None))
    for c in reversed(RESULTS_REQUIRED):
        reason = F.when(F.col(c).isNull(), F.lit(f"missing:{c}")).otherwise(reason)
    return reason


def split_quarantine(batch: DataFrame, fixes: DataFrame) -> dict:
    """{'quarantine': raw rows with a reason, 'clean_results': the rest, cleaned}.

    ``batch`` holds the text as delivered.  Missing tokens decide the reason as
    nulls do, and the quarantined rows keep them.
    """
    raw = F.struct(*batch.columns)
    read = tokens_to_null(batch.withColumn("raw", raw), RESULTS_TEXT_COLUMNS)
    tagged = read.withColumn("reason", quarantine_reason(read))
    return {
        "quarantine": tagged.where(F.col("reason").isNotNull()).select("raw.*", "reason"),
        "clean_results": clean_results(tagged.where(F.col("reason").isNull()), fixes),
    }


def quarantine_results(spark: SparkSession, results: DataFrame, fixes: DataFrame, place: StreamPlace, available_now=True):
    """Split streamed rows into ``quarantine`` (with reasons) and ``clean_results``, one commit per batch."""
    writer = results.writeStream.foreachBatch(_publish_appends(place, lambda b: split_quarantine(b, fixes)))
    return _run(spark, writer, place.checkpoint, available_now)


# Matches revised by late ratings -------------------------------------------------------------


SEEN_RATINGS = "seen_ratings"
RATED_MATCHES = "rated_matches"


def rate_with_late_ratings(
    spark: SparkSession, results: DataFrame, ratings: DataFrame, fixes: DataFrame, place: StreamPlace, available_now=True
):
    """Rate streamed matches against streamed ratings, revising matches a late rating changes.

    Both feeds stream into one query.  A batch is cleaned and written once, ratings and
    matches apart; later steps read those typed rows.  A rating counts from its day until the
    team's next one, so a batch rates its new matches and, again, the stored ones
    of those teams and days.  ``rated_matches`` has one partition per match year;
    only years with such matches are replaced, and their other rows are copied with
    the ratings they have.  Each batch is one commit.
    """
    both = clean_results(results, fixes).withColumn("is_result", F.lit(True)).unionByName(
        clean_ratings(ratings, fixes).withColumn("is_result", F.lit(False)), allowMissingColumns=True
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        wh, token = place.warehouse, f"batch:{batch_id}"
        if wh.has_token(token):
            return
        run_id = new_run_id()
        path = wh.stage(SEEN_RATINGS, batch, run_id, partition_by=("is_result",))
        staged = spark.read.schema(batch.schema).parquet(path)
        new = staged.where("is_result").select(*CLEAN_RESULTS_COLUMNS)
        fresh = staged.where("NOT is_result").select(*CLEAN_RATINGS_COLUMNS)
        # A part without rows has no folder.
        entries = [] if fresh.isEmpty() else [(SEEN_RATINGS, f"{path}/is_result=false", APPEND)]
        known = wh.read(SEEN_RATINGS, fresh.schema) if wh.has_table(SEEN_RATINGS) else fresh.where(F.lit(False))

        stored_years = {int(k.split("=", 1)[1]) for k in wh.partition_paths(RATED_MATCHES)}
        redo = {r[0] for r in new.select(F.year("match_date")).distinct().collect()}
        if stored_years:
            spans = changed_days(known, fresh.select("country", "date", "rating"), max(stored_years)).persist()
            redo |= {r[0] for r in spans.select("year").distinct().collect()} & stored_years
        stored = wh.read_partitioned(RATED_MATCHES, partitions=[f"match_year={y}" for y in redo])
        if redo:
            ratings_now = known.unionByName(fresh)
            if stored is None:
                rated = rate_matches(new, ratings_now)
            else:
                marked = mark_changed(stored, spans)
                again = marked.where("changed").select(*new.columns)
                rated = marked.where("NOT changed").drop("changed").unionByName(rate_matches(new.unionByName(again), ratings_now))
            rated = rated.withColumn("match_year", F.year("match_date"))
            entries += _write_by_year(wh, RATED_MATCHES, rated, run_id, REPLACE, sorted(redo))
        wh.commit(entries, run_id, token=token)
        if stored_years:
            spans.unpersist()

    writer = both.writeStream.foreachBatch(apply)
    return _run(spark, writer, place.checkpoint, available_now)


def read_rated_matches(place: StreamPlace) -> DataFrame:
    """The revised rated matches: every year partition published so far."""
    return place.warehouse.read_partitioned(RATED_MATCHES).select(
        "match_date", "home_team", "away_team", "home_team_score", "away_team_score", "tournament",
        "match_location", "match_winner", "home_team_rating", "away_team_rating",
    )


# Runners over a data folder ---------------------------------------------------------------


def _place(spark: SparkSession, data_dir: str, job: str) -> StreamPlace:
    """A new checkpoint and table folder for one replay of the feeds in ``data_dir``."""
    digest = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12]
    folder = f"{job}-{digest}-{new_run_id()}"
    return StreamPlace.under(spark, os.path.join(shared_work_dir(spark), "fixtura", "streams", folder))


def _fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_name_fixes(spark, table_path(data_dir, FIXES_TABLE))


def run_stream_draw_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the results feed as a stream; the running yearly draw table."""
    place = _place(spark, data_dir, "year-counts")
    keep_year_counts(spark, _table_stream(spark, data_dir, RESULTS_TABLE, results_stream), _fixes(spark, data_dir), place)
    return draw_rate_from_counts(place.warehouse.read("year_counts"))


def run_stream_goals_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the results feed as a stream; the running yearly goals table."""
    place = _place(spark, data_dir, "year-counts")
    keep_year_counts(spark, _table_stream(spark, data_dir, RESULTS_TABLE, results_stream), _fixes(spark, data_dir), place)
    return goals_by_year_from_counts(place.warehouse.read("year_counts"))


def run_stream_latest_rating_per_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the rating feed as a stream; each team's current rating."""
    place = _place(spark, data_dir, "team-ratings")
    keep_latest_ratings(spark, _table_stream(spark, data_dir, RATINGS_TABLE, ratings_stream), _fixes(spark, data_dir), place)
    return place.warehouse.read("team_ratings")


def run_stream_upsert_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the results feed as a stream; one current version per match."""
    place = _place(spark, data_dir, "current-results")
    keep_current_results(spark, _table_stream(spark, data_dir, RESULTS_TABLE, results_stream), _fixes(spark, data_dir), place)
    return read_current_results(place)


def run_stream_drop_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the results feed as a stream; each distinct line once."""
    place = _place(spark, data_dir, "distinct-lines")
    out = f"{place.warehouse.root}/distinct_lines"
    raw = _table_stream(spark, data_dir, RESULTS_TABLE, results_stream, null_tokens=False)
    keep_distinct_lines(spark, raw, out, place.checkpoint)
    return spark.read.schema(RESULTS_FEED_SCHEMA).parquet(out)


def run_stream_rate_new_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the results feed as a stream; rated matches appended per batch."""
    place = _place(spark, data_dir, "rate-new-results")
    ratings = read_ratings_feed(spark, table_path(data_dir, RATINGS_TABLE))
    rate_new_results(
        spark, _table_stream(spark, data_dir, RESULTS_TABLE, results_stream), ratings, _fixes(spark, data_dir), place
    )
    return place.warehouse.read("rated_matches")


def run_stream_results_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the results feed as a stream; the quarantined rows with reasons."""
    place = _place(spark, data_dir, "quarantine")
    quarantine_results(spark, _table_stream(spark, data_dir, RESULTS_TABLE, results_stream, null_tokens=False), _fixes(spark, data_dir), place)
    return place.warehouse.read("quarantine")


def run_stream_rate_with_late_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both feeds as one stream; matches revised as late ratings arrive."""
    place = _place(spark, data_dir, "late-ratings")
    rate_with_late_ratings(
        spark,
        _table_stream(spark, data_dir, RESULTS_TABLE, results_stream),
        _table_stream(spark, data_dir, RATINGS_TABLE, ratings_stream),
        _fixes(spark, data_dir),
        place,
    )
    return read_rated_matches(place)


# Equivalent DuckDB SQL of the stream outputs without a batch twin.

DISTINCT_FEED_LINES_SQL = "SELECT DISTINCT * FROM match_feed"

_REASON_SQL = (
    "CASE "
    + " ".join(f"WHEN {read_text_sql(c)} IS NULL THEN 'missing:{c}'" for c in RESULTS_REQUIRED)
    + f" WHEN {mixed_date_sql('\"date\"')} IS NULL THEN 'unreadable:date'"
    + " WHEN TRY_CAST(trunc(TRY_CAST(home_score AS DOUBLE)) AS INTEGER) IS NULL THEN 'unreadable:home_score'"
    + " WHEN TRY_CAST(trunc(TRY_CAST(away_score AS DOUBLE)) AS INTEGER) IS NULL THEN 'unreadable:away_score' END"
)
RESULTS_QUARANTINE_SQL = f"SELECT * FROM (SELECT *, {_REASON_SQL} AS reason FROM match_feed) WHERE reason IS NOT NULL"
