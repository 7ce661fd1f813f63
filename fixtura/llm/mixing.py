"""Mixing document sources to target weights.

Each source gets a share of the mix by its weight, up to a number of whole
uses of its text; what a full source leaves goes to the others.  A source's
complete uses take all of its documents.  The rest of its target is drawn by
Efraimidis and Spirakis: every document gets an exponential key whose rate is
its quality, and the documents with the smallest keys are taken until their
words fill the target.  The last of them gives only the words still missing.

The order within a source is cut into cells of the key, so that only the cell
in which the target ends is sorted and summed row by row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fixtura.llm.store import stored
from fixtura.sources.feeds import table_path

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST_USES = 2.0
CELLS = 4096
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most_uses: float = MOST_USES) -> DataFrame:
    """Adds ``target`` to one row per ``source`` with its ``source_size``.

    Sources take the weights in turn, in code point order, null last.  All
    targets grow in proportion to the weights until the mix has ``share`` times
    all words; a source stops at ``most_uses`` times its size.  There are few
    sources beside documents, so they are ranked in one task.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = (sizes.withColumn("place", F.row_number().over(by_name) - 1)
              .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int")))
              .withColumn("most", most_uses * F.col("source_size"))
              .withColumn("full_at", F.col("most") / F.col("weight")))
    by_level = Window.orderBy("full_at", "place")
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_level.rowsBetween(0, Window.unboundedFollowing)
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    level = ranked.withColumn("level", left / F.sum("weight").over(onward))
    # The first source that its level doesn't fill sets the level for all that follow.
    final = F.min(F.when(F.col("level") < F.col("full_at"), F.struct("full_at", "place", "level"))).over(everything)["level"]
    target = F.least("most", F.coalesce(final * F.col("weight"), F.col("most")))
    return level.withColumn("target", target).select("source", "source_size", "target")


def mix_sources(docs: DataFrame, quality: DataFrame | None = None, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                most_uses: float = MOST_USES, seed: int = 1, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How many words the mix takes of each row of ``docs``.

    ``quality`` may give a positive ``weight`` per id; ids without one weigh 1.
    Columns: the id, ``row_key`` (a hash of id and text), ``size`` in words,
    ``source_size``, ``target`` of the source and ``taken``.  Null and empty
    texts have size 0 and nothing is taken of them.  Repeated rows are mixed as
    rows of their own; equal keys go by id.  The same input gives the same mix.
    """
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.xxhash64(id_col, text_col).alias("row_key"), size.alias("size"))
    if quality is not None:
        known = quality.where("weight > 0").groupBy(F.col(id_col).alias("id")).agg(F.max("weight").alias("weight"))
        rows = rows.join(known, "id", "left")
    else:
        rows = rows.withColumn("weight", F.lit(None).cast("double"))
    even = (F.shiftrightunsigned(F.xxhash64("id", F.lit(seed)), 11) + 0.5) / 2.0**53
    key = -F.log(even) / F.coalesce("weight", F.lit(1.0))
    rows = stored(rows.withColumn("key", key).withColumn("cell", F.floor(CELLS * (1 - F.exp(-F.col("key")))).cast("int")).drop("weight"))

    cells = rows.groupBy("source", "cell").agg(F.sum("size").alias("cell_size"))
    targets = source_targets(cells.groupBy("source").agg(F.sum("cell_size").alias("source_size")), weights, share, most_uses)
    uses = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)) + 1e-9)
    earlier = Window.partitionBy("source").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = (cells.withColumn("before", F.coalesce(F.sum("cell_size").over(earlier), F.lit(0)))
             .join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
             .withColumn("uses", uses).withColumn("drawn", F.round(F.col("target") - F.col("uses") * F.col("source_size")).cast("long"))
             .withColumnsRenamed({"source": "s", "cell": "c"}))
    sooner = Window.partitionBy("source", "cell").orderBy("key", "id", "row_key").rowsBetween(Window.unboundedPreceding, -1)
    missing = F.col("drawn") - F.col("before") - F.coalesce(F.sum("size").over(sooner), F.lit(0))
    taken = F.col("uses") * F.col("size") + F.greatest(F.lit(0), F.least("size", missing))
    return (rows.join(cells, F.col("source").eqNullSafe(F.col("s")) & (F.col("cell") == F.col("c")))
            .withColumn("taken", taken.cast("long")).select(F.col("id").alias(id_col), "row_key", "size", "source_size", "target", "taken"))


def mixed_documents(docs: DataFrame, mix: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents of the mix: whole ones once per use, and the one where a source's target ends cut to length.

    Rows of ``docs`` that repeat id and text share evenly what was taken of them.
    """
    drawn = mix.where("taken > 0").groupBy(F.col("row_key").alias("_row_key")).agg(
        F.floor(F.sum("taken") / F.count("*")).alias("_taken"), F.first("size").alias("_size"))
    copies = F.expr("transform(sequence(1, cast(ceil(_taken / _size) AS int)), i -> least(_size, _taken - (i - 1) * _size))")
    words = F.split(F.col(text_col), r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    cut = F.array_join(F.slice(words, 1, F.col("_words").cast("int")), "")
    text = F.when(F.col("_words") == F.col("_size"), F.col(text_col)).otherwise(cut)
    rows = docs.withColumn("_row_key", F.xxhash64(id_col, text_col)).join(drawn, "_row_key").withColumn("_words", F.explode(copies))
    return rows.withColumn(text_col, text).select(docs.columns)


def label_weights(labels: DataFrame) -> DataFrame:
    """Sampling weights from quality labels: good documents are drawn four times as readily as bad ones."""
    return labels.where("quality IS NOT NULL").select("doc_id", F.when(F.col("quality") > 0, 2.0).otherwise(0.5).alias("weight"))


def run_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the standard mix takes of every document of ``data_dir``."""
    docs, labels = (spark.read.parquet(table_path(data_dir, t)) for t in ("documents", "labels"))
    return mix_sources(docs, label_weights(labels)).select("doc_id", "size", "source_size", "target", "taken")
