"""Document fingerprints: the smallest hashes of a text's word shingles.

Two sketches estimate how much two texts share and how many distinct shingles
each has.  The sketch of several parts together is the smallest hashes of
their sketches, so parts can be sketched apart and merged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEPT = 128
SHINGLE_WORDS = 5


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once per row."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def sketch(text: Column, kept: int = KEPT, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The ``kept`` smallest distinct hashes of the text's shingles, ascending.

    Words end at white space and are lower-cased.  A text of fewer words than a
    shingle is one shingle; null and texts without a word have an empty sketch.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), lambda w: w != "")

    def shingles(hashes: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(hashes) - shingle_words + 1))
        return F.when(F.size(hashes) == 0, F.array().cast("array<bigint>")).otherwise(
            F.transform(starts, lambda i: F.xxhash64(F.slice(hashes, i, shingle_words))))

    return F.slice(F.array_sort(F.array_distinct(_let(F.transform(words, lambda w: F.xxhash64(w)), shingles))), 1, kept)


def fingerprint(sketched: Column) -> Column:
    """A sketch as text, 16 hexadecimal digits for each hash."""
    return F.lower(F.array_join(F.transform(sketched, lambda h: F.lpad(F.hex(h), 16, "0")), ""))


def resemblance(a: Column, b: Column, kept: int = KEPT) -> Column:
    """Estimated share of the shingles of two texts that both have; 1 for two empty sketches."""
    least = F.slice(F.array_sort(F.array_union(a, b)), 1, kept)
    both = F.size(F.array_intersect(least, F.array_intersect(a, b)))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), F.lit(1.0)).otherwise(both / F.size(least))


def distinct_shingles(sketched: Column, kept: int = KEPT) -> Column:
    """Estimated number of distinct shingles; exact below ``kept``."""
    reach = (F.element_at(sketched, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(sketched) < kept, F.size(sketched).cast("double")).otherwise((kept - 1) / reach)


def containment(a: Column, b: Column, kept: int = KEPT) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` has too; 1 if ``a`` has none."""
    shared = resemblance(a, b, kept)
    shared = shared / (1 + shared) * (distinct_shingles(a, kept) + distinct_shingles(b, kept))
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a, kept)))


def merge_sketches(parts: DataFrame, key: str, sketch_col: str = "sketch", kept: int = KEPT) -> DataFrame:
    """One sketch for each ``key`` from the sketches of its parts; keys whose parts are all empty are left out."""
    hashes = parts.select(key, F.explode(sketch_col).alias("hash")).distinct()
    first = Window.partitionBy(key).orderBy("hash")
    return (hashes.withColumn("n", F.row_number().over(first)).where(F.col("n") <= kept)
            .groupBy(key).agg(F.array_sort(F.collect_list("hash")).alias(sketch_col)))


def compare_texts(rows: DataFrame, text_col: str, sketch_col: str, other_col: str, next_sketch_col: str) -> DataFrame:
    """Fingerprints of two texts per row, and the likeness of the first to the second and to a third's sketch.

    The first and third text come with their sketches; the second is sketched
    here, in a column of its own so that it is computed once.
    """
    rows = rows.withColumn("other_sketch", sketch(F.col(other_col)))
    return rows.withColumns({
        "fingerprint": fingerprint(F.col(sketch_col)), "edited_fingerprint": fingerprint(F.col("other_sketch")),
        "near_edited": resemblance(F.col(sketch_col), F.col("other_sketch")),
        "near_next": resemblance(F.col(sketch_col), F.col(next_sketch_col))}).drop("other_sketch")
