"""Removing passages that repeat across documents.

A passage is looked for in two ways.  From every line, forward and back, the
shortest stretch of whole lines with at least 50 words is taken: whatever
stands around a repeated passage of that length, such stretches cover all of
its lines.  And the text is cut into chunks of lines at places that the lines
themselves choose, after a line where a rolling hash over it and the line
before is divisible by a small number; they also find shorter passages.  Of
stretches and chunks that occur again anywhere in the corpus, the first stays
and the others go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fixtura.llm.store import stored
from fixtura.sources.feeds import table_path

DIVISOR = 3
LONG_LINE_WORDS = 50


def line_stretches(text: Column, divisor: int = DIVISOR, long_words: int = LONG_LINE_WORDS) -> Column:
    """The text's chunks and shortest long stretches: ``start`` and ``end``, lines from 1, and ``hash``."""
    def is_long(line: Column) -> Column:
        return F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) >= long_words - 1

    def stretches(all_lines: Column) -> Column:
        filled = F.filter(F.transform(all_lines, lambda x, i: F.struct((i + 1).alias("at"), x["words"].alias("words"))), lambda x: x["words"] > 0)
        long = _let(filled, lambda f: F.concat(_shortest(f, long_words), _shortest(F.reverse(f), long_words)))
        return F.transform(F.array_distinct(F.concat(_chunks(all_lines, divisor), long)), lambda s: F.struct(
            s["start"].alias("start"), s["end"].alias("end"), F.xxhash64(F.slice(all_lines, s["start"], s["end"] - s["start"] + 1)["hash"]).alias("hash")))

    return _let(F.transform(F.split(text, "\n", -1), lambda x: F.struct(
        F.xxhash64(x).alias("hash"), is_long(x).alias("long"), F.regexp_count(x, F.lit(r"\S+")).alias("words"))), stretches)


def _chunks(all_lines: Column, divisor: int) -> Column:
    """Chunks of several lines, and long lines, which are chunks of their own; not those that are blank."""
    n = F.size(all_lines)

    def ends(i: Column) -> Column:
        here, after = F.get(all_lines, i - 1), F.get(all_lines, i)
        rolled = F.get(all_lines, i - 2)["hash"].bitwiseXOR(F.shiftleft(here["hash"], 1))
        return (i == n) | here["long"] | after["long"] | F.coalesce(F.pmod(rolled, F.lit(divisor)) == 0, F.lit(False))

    def between(cuts: Column) -> Column:
        return F.transform(cuts, lambda end, k: F.struct((F.coalesce(F.get(cuts, k - 1), F.lit(0)) + 1).alias("start"), end.alias("end")))

    def counts(s: Column) -> Column:
        return ((s["end"] > s["start"]) | F.get(all_lines, s["start"] - 1)["long"]) & F.exists(
            F.slice(all_lines, s["start"], s["end"] - s["start"] + 1), lambda x: x["words"] > 0)

    return F.filter(_let(F.filter(F.sequence(F.lit(1), n), ends), between), counts)


def _shortest(filled: Column, words: int) -> Column:
    """From each of the lines ``filled``, which have a word at least, the shortest stretch with ``words`` words."""
    def grow(s: Column, x: Column) -> Column:
        return F.when(s["words"] >= words, s).otherwise(F.struct((s["words"] + x["words"]).alias("words"), x["at"].alias("to")))

    def stretch(x: Column, i: Column) -> Column:
        none = F.struct(F.lit(0).alias("words"), F.lit(0).alias("to"))
        return _let(F.aggregate(F.slice(filled, i + 1, F.lit(words)), none, grow), lambda s: F.when(
            s["words"] >= words, F.struct(F.least(x["at"], s["to"]).alias("start"), F.greatest(x["at"], s["to"]).alias("end"))))

    return F.filter(F.transform(filled, stretch), lambda s: s.isNotNull())


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once per row."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def remove_repeated_chunks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the passages that stand earlier in the corpus, and ``removed_chunks``, from how many places lines went.

    Stretches of lines with 50 words, chunks of several lines and long lines
    count; other short lines and blank chunks stay.  Those with equal hashes
    are compared byte for byte: if any differ, all of them stay.  Earlier means
    a smaller id, then a smaller place in the text; where a passage overlaps
    its own first occurrence, that one stays whole.  Rows that repeat id and
    text are one document here and keep the same text.  Null texts stay null; a
    text of which nothing is left is empty.
    """
    keyed = docs.withColumn("_row_key", F.xxhash64(id_col, text_col))
    each = (keyed.select(F.col(id_col).alias("id"), F.col("_row_key").alias("row_key"), F.explode(line_stretches(F.col(text_col))).alias("s"))
            .select("id", "row_key", "s.*"))
    several = each.groupBy("hash").count().where("count > 1").select("hash")
    again = stored(each.join(several, "hash", "left_semi"))
    where = F.struct("id", "row_key", "start", "end")
    first = again.groupBy("hash").agg(F.min(where).alias("first"), F.max(where).alias("last")).where("first <> last").select("hash", "first")
    # Lines that go begin after the first occurrence where the two overlap; of the first itself, none go.
    begin = F.when((F.col("first.row_key") == F.col("row_key")) & (F.col("first.end") >= F.col("start")), F.col("first.end") + 1).otherwise(F.col("start"))
    found = (again.join(first, "hash").groupBy(F.col("row_key").alias("_row_key"))
             .agg(F.collect_set(F.struct("hash", "start", "end", begin.alias("begin"))).alias("_found")))
    marked = stored(keyed.join(found, "_row_key", "left").drop("_row_key"))

    lines = F.split(text_col, "\n", -1)
    texts = marked.where("_found IS NOT NULL").select(F.explode(_let(lines, lambda x: F.transform("_found", lambda s: F.struct(
        s["hash"].alias("hash"), F.array_join(F.slice(x, s["start"], s["end"] - s["start"] + 1), "\n").alias("text"))))).alias("s"))
    unlike = (texts.groupBy("s.hash").agg(F.min("s.text").alias("a"), F.max("s.text").alias("b")).where("a <> b")
              .agg(F.collect_list("hash").alias("_unlike")))
    same = F.filter("_found", lambda s: (s["begin"] <= s["end"]) & ~F.array_contains("_unlike", s["hash"]))
    gone = F.array_distinct(F.flatten(F.transform(same, lambda s: F.sequence(s["begin"], s["end"]))))
    kept = _let(lines, lambda x: F.array_join(F.transform(F.array_except(F.sequence(F.lit(1), F.size(x)), F.col("_gone")), lambda i: F.get(x, i - 1)), "\n"))
    places = F.size(F.array_except("_gone", F.transform("_gone", lambda i: i + 1)))
    return (marked.crossJoin(F.broadcast(unlike)).withColumn("_gone", F.coalesce(gone, F.array().cast("array<int>")))
            .withColumn(text_col, F.when(F.size("_gone") == 0, F.col(text_col)).otherwise(kept))
            .select(*docs.columns, places.alias("removed_chunks")))


def run_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of ``data_dir`` without the passages that an earlier one has."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return remove_repeated_chunks(docs).select("doc_id", "text", "removed_chunks")
