"""Phrases whose words keep together: collocations of two to four words.

Counts are kept as a stream of phrases with their numbers.  A phrase of k
words can be frequent only if its first and its last k - 1 words are, so each
length is counted after the one before it, and only where both parts passed.
What passed is held as a bitmap of fixed size; hashes that meet there let a
phrase be counted in vain, but never lose one.

To score the phrases, the stream is brought into two orders.  In prefix order
every phrase stands with its first words, in suffix order with its last ones.
Each order runs in lockstep with the counts, as a merge join of sorted rows:
it takes up the counts of the parts, and leaves behind the largest count among
the phrases that are one word longer.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fixtura.llm.store import stored
from fixtura.llm.words import cut_words, portions
from fixtura.sources.feeds import table_path

GAPS, ENDS = b" \t", b".,;:!?\n\x0b\x0c\r"
LONGEST = 4
BITMAP_BITS = 1 << 26
_MIX = np.uint64(0x9E3779B97F4A7C15)
COUNT_SCHEMA = "lang string, phrase string, n long"


def _spelled(values: pa.Array) -> np.ndarray:
    return pd.util.hash_array(values.to_numpy(zero_copy_only=False).astype(object), categorize=False)


def _hashed(lang: np.ndarray, words: Sequence[np.ndarray]) -> np.ndarray:
    """Hashes of phrases, from those of their language and of each of their words."""
    value = lang
    for word in words:
        value = (value ^ word) * _MIX
        value ^= value >> np.uint64(29)
    return value


def _passed(bits: np.ndarray | None, hashes: np.ndarray) -> np.ndarray:
    """Whether the bitmap has each of the hashes; without a bitmap all pass."""
    if bits is None:
        return np.ones(len(hashes), bool)
    place = hashes & np.uint64(BITMAP_BITS - 1)
    return (bits[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def phrase_counts(texts: pa.Array, langs: pa.Array, length: int, bits: np.ndarray | None = None) -> pa.RecordBatch:
    """Phrases of ``length`` words in the texts, by language, with their number.

    ``bits`` has the hashes of the phrases one word shorter that may be frequent.
    With a length of 1, a row with an empty phrase has the number of all words.
    """
    words = cut_words(texts, GAPS, ENDS, lower=True)
    lang = pc.dictionary_encode(pc.fill_null(langs.cast(pa.string()), "und"))
    of = lang.indices.to_numpy()[words.row].astype(np.int64)
    seed = _spelled(lang.dictionary)
    coded = pc.dictionary_encode(words.text)
    code = coded.indices.to_numpy().astype(np.int64)
    n = max(0, len(code) - length + 1)
    at = np.flatnonzero(words.piece[:n] == words.piece[length - 1 :])
    if length > 1:
        spelled = _spelled(coded.dictionary)[code]
        parts = _passed(bits, _hashed(seed[of[: n + 1]], [spelled[i : i + n + 1] for i in range(length - 1)]))
        at = at[parts[at] & parts[at + 1]]
    # Words, then pairs, are numbered; a phrase's key is made of those numbers, so unlike phrases never share one.
    key = code[at] * max(1, len(lang.dictionary)) + of[at]
    if length > 1:
        key = key * max(1, len(coded.dictionary)) + code[at + 1]
    if length > 2:
        pair = np.zeros(len(code), np.int64)
        ends = np.unique(np.concatenate([at, at + length - 2]))
        pair[ends] = np.unique(code[ends] * len(coded.dictionary) + code[ends + 1], return_inverse=True)[1]
        key = (pair[at] * len(ends) + pair[at + length - 2]) * len(lang.dictionary) + of[at]
    _, first, number = np.unique(key, return_index=True, return_counts=True)
    first = at[first]
    parts = [coded.dictionary.take(pa.array(code[first + i])) for i in range(length)]
    phrase = pc.binary_join_element_wise(*parts, " ")
    columns = [lang.dictionary.take(pa.array(of[first])), phrase, pa.array(number, pa.int64())]
    if length == 1:
        total = np.bincount(of, minlength=len(lang.dictionary))
        whole = [lang.dictionary, pa.array([""] * len(total), pa.string()), pa.array(total, pa.int64())]
        columns = [pa.concat_arrays(c) for c in zip(columns, whole)]
    return pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "n"])


def _bitmap(counts: DataFrame, length: int) -> np.ndarray:
    """The hashes of phrases of ``length`` words in a bitmap; its size does not depend on their number."""
    def places(batches):
        for batch in batches:
            words = _spelled(pc.split_pattern(batch.column(1), " ").flatten()).reshape(-1, length)
            place = _hashed(_spelled(batch.column(0)), list(words.T)) & np.uint64(BITMAP_BITS - 1)
            yield pa.record_batch([pa.array(place.astype(np.int64))], ["place"])

    rows = (counts.select("lang", "phrase").mapInArrow(places, "place long").groupBy(F.shiftright("place", 6).alias("at"))
            .agg(F.bit_or(F.expr("shiftleft(1L, int(place & 63))")).alias("bits")).toArrow())
    out = np.zeros(BITMAP_BITS // 64, np.uint64)
    out[rows["at"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return out


def frequent_phrases(docs: DataFrame, least: int = 30, longest: int = LONGEST, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """Phrases of up to ``longest`` words that occur ``least`` times or more in a language: lang, phrase, words, n.

    Occurrences may overlap and never cross the end of a piece.  The row with
    an empty phrase and 0 words has the number of all words of the language.
    Null languages count as ``und``, null texts as empty; repeated rows count
    each time.
    """
    context, levels, bits = docs.sparkSession.sparkContext, [], None
    texts = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    for length in range(1, longest + 1):
        shared = context.broadcast(bits)

        def run(batches, length=length, shared=shared):
            for batch in batches:
                for rows in portions(batch, 5_000_000):
                    yield phrase_counts(rows.column(0), rows.column(1), length, shared.value)

        counted = texts.mapInArrow(run, COUNT_SCHEMA).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
        level = stored(counted.where((F.col("n") >= least) | (F.col("phrase") == "")))
        levels.append(level.select("lang", "phrase", F.when(F.col("phrase") == "", 0).otherwise(length).alias("words"), "n"))
        if length < longest:
            bits = _bitmap(level.where("phrase <> ''"), length)
    return reduce(DataFrame.unionByName, levels)


def score_phrases(counts: DataFrame, most_inside: int = 80) -> DataFrame:
    """Phrases of ``counts`` with two words or more, each with its weakest cut: lang, phrase, a, l, r, n, score.

    A cut's score is the phrase's count ``a`` over the counts of its parts,
    ``l`` and ``r``, in two-millionths, rounded down; of equal cuts the first
    counts.  Phrases go of which ``most_inside`` percent or more stand inside
    one that is longer.
    """
    def part(begin: Column, size: Column) -> Column:
        return F.array_join(F.slice("all", begin, size), " ")

    counted = counts.where("words > 0").select("lang", "phrase", "words", "n")
    whole = counted.where("words > 1").withColumn("all", F.split("phrase", " "))
    cuts = whole.select("lang", "phrase", F.col("n").alias("a"), "words", "all", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "words", "k", part(F.lit(1), F.col("k")).alias("first"), part(F.col("k") + 1, F.col("words") - F.col("k")).alias("rest"))

    def meet(stream: DataFrame, key: str, count: str) -> DataFrame:
        side = counted.select("lang", F.col("phrase").alias(key), F.col("n").alias(count))
        return stream.join(side.hint("merge"), ["lang", key])

    sized = meet(meet(cuts, "first", "l"), "rest", "r")
    # Decimals hold products that pass 64 bits.
    score = F.expr("CAST(a AS DECIMAL(20, 0)) * 2000000 div (CAST(l AS DECIMAL(20, 0)) + r)")
    weakest = F.min(F.struct("score", "k", "l", "r"))
    scored = sized.withColumn("score", score).groupBy("lang", "phrase", "a").agg(weakest.alias("cut"))

    longer = cuts.where("words > 2").select("lang", "a", F.explode(F.array(
        F.when(F.col("k") == F.col("words") - 1, F.col("first")), F.when(F.col("k") == 1, F.col("rest")))).alias("phrase"))
    extended = longer.where("phrase IS NOT NULL").groupBy("lang", "phrase").agg(F.max("a").alias("inside"))
    alone = scored.join(extended.hint("merge"), ["lang", "phrase"], "left").where(
        F.col("inside").isNull() | (F.expr(f"CAST(inside AS DECIMAL(20, 0)) * 100 < CAST(a AS DECIMAL(20, 0)) * {most_inside}")))
    total = counts.where("words = 0").select("lang", F.col("n"))
    return alone.join(total, "lang").select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def best_phrases(scored: DataFrame, most: int = 2000) -> DataFrame:
    """The ``most`` best phrases of each language; ties go to the more frequent, then to the first in byte order."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", F.col("score").cast("long").alias("score"))


def run_phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language of ``data_dir`` whose words keep together most."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return best_phrases(score_phrases(frequent_phrases(docs)))
