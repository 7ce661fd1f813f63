"""From raw documents to training sequences, in five stages.

Each stage reads what the one before it has written and works on all of it.
All but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fixtura.llm.language import fit_tagger, held_out, tag_documents
from fixtura.llm.lines import remove_repeated_chunks
from fixtura.llm.mixing import label_weights, mix_sources, mixed_documents
from fixtura.llm.packing import packed_pieces
from fixtura.llm.simhash import near_duplicates
from fixtura.llm.store import stored
from fixtura.sources.feeds import table_path


def _with_text(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of ``docs``, with the number of characters brought up to date."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(columns)


def identify_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their language as ``lang``; null texts and texts without a letter go.

    Where no document to learn from has a language, ``lang`` stays as it is.
    """
    written = docs.where(F.col("text").rlike(r"\p{L}"))
    model = fit_tagger(written.where(~held_out(5)))
    if model is None:
        return written
    return tag_documents(written, model, docs.columns).withColumn("lang", F.col("lang_pred")).select(docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without passages that an earlier one has."""
    return _with_text(remove_repeated_chunks(docs), docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates; of rows that repeat id and text, one.

    Ids may be null or shared by different texts; null ids come last.
    """
    keyed = docs.withColumn("_key", F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("hash")))
    kept = near_duplicates(keyed, id_col="_key").where("_key <=> component_id").select("_key").distinct()
    return keyed.join(kept, "_key", "left_semi").dropDuplicates(["_key"]).select(docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents as often as the mix takes them; the last one of a source may be cut."""
    mix = mix_sources(docs, label_weights(spark.read.parquet(table_path(data_dir, "labels"))))
    return _with_text(mixed_documents(docs, mix), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of the documents, by training sequence."""
    return packed_pieces(docs)


STAGES = [
    ("identify_languages", identify_languages),
    ("remove_repeated_passages", remove_repeated_passages),
    ("remove_near_duplicates", remove_near_duplicates),
    ("mix_to_targets", mix_to_targets),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
