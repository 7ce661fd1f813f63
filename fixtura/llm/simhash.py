"""Near-duplicate documents by SimHash fingerprints.

Documents whose fingerprints differ in few bits are linked, directly or over
others.  Equal fingerprints are one node.  The candidates come from an
inverted index on the bytes of the fingerprints: ``d`` differing bits spoil at
most ``d`` of the eight bytes, so linked fingerprints share at least
``8 - d`` bytes in their places.  The index is keyed by the values of several
places at once, chosen so that every possible set of shared places holds one
key; a single byte's list would hold 1/256 of all documents.  Pairs within a
list are kept if they share enough bytes in total, then if few enough bits
differ.

A list gives a spanning forest of its links, not all of its pairs, and lists
above a fixed length are cut into blocks that meet two at a time, so a large
group of copies costs neither memory nor rows in proportion to its square.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fixtura.llm.components import connected_components
from fixtura.llm.store import stored
from fixtura.sources.feeds import table_path

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
BLOCK = 20_000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS, chunk: int = 1 << 16) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 for null and for texts without a word.

    A-Z are lower-cased and words end at ASCII white space.  Repeated shingles
    count as often as they occur; a text of fewer words is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]]).tolist()
    ends = (ends - 1).tolist()[min(shingle_words, len(words)) - 1 :]
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for i in range(0, len(ends), chunk):
        spans = zip(starts[i : i + chunk], ends[i : i + chunk])
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(ends)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's id and ``fingerprint`` as a signed 64-bit number."""
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("fingerprint", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            found = np.array([fingerprint(x.as_py(), shingle_words) for x in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], schema.names)

    return docs.select(id_col, text_col).mapInArrow(run, schema)


def index_places(max_bits: int, key_bytes: int = 3) -> list[tuple[int, ...]]:
    """Sets of byte places of which every set of ``8 - max_bits`` shared places holds one.

    The places are dealt in a circle over ``s`` parts; a set of places that is
    spread too thinly over the parts to hold a key doesn't exist.  Chosen
    greedily: always the set that serves most of those not yet served.
    """
    shared = 8 - max_bits
    key_bytes = min(key_bytes, shared)
    if key_bytes < 1:
        raise ValueError("fingerprints that may differ in every byte can't be indexed by bytes")
    left = set(combinations(range(8), shared))
    keys = list(combinations(range(8), key_bytes))
    chosen = []
    while left:
        best = max(keys, key=lambda k: sum(set(k) <= set(x) for x in left))
        chosen.append(best)
        left = {x for x in left if not set(best) <= set(x)}
    return chosen


def forest(values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what the pairs of ``values`` within ``max_bits`` connect.

    A breadth-first search: each value is compared with those not yet reached,
    so a tight group is reached at once and compared no further.  A pair
    counts if at least ``8 - max_bits`` bytes agree and then at most
    ``max_bits`` bits differ.
    """
    left, a, b, queue = np.sort(values), [], [], []
    while len(left) or queue:
        if not queue:
            queue, left = [left[0]], left[1:]
            continue
        at = queue.pop()
        if not len(left):
            break
        apart = left ^ at
        near = np.count_nonzero(apart.view(np.uint8).reshape(-1, 8) == 0, axis=1) >= 8 - max_bits
        near[near] = np.bitwise_count(apart[near]) <= max_bits
        if near.any():
            found = left[near]
            a.append(np.full(len(found), at))
            b.append(found)
            queue.extend(found)
            left = left[~near]
    none = np.empty(0, np.uint64)
    return (np.concatenate(a), np.concatenate(b)) if a else (none, none)


def links(prints: DataFrame, max_bits: int = MAX_BITS, block: int = BLOCK) -> DataFrame:
    """Links ``a``, ``b`` between the distinct values ``fingerprint`` that connect all within ``max_bits`` bits."""
    places = index_places(max_bits)
    key = [F.concat_ws("-", F.lit(i), *[F.shiftrightunsigned("fingerprint", 56 - 8 * p).bitwiseAND(255) for p in at])
           for i, at in enumerate(places)]
    key = [F.xxhash64(k) for k in key]
    index = prints.select("fingerprint", F.explode(F.array(*key)).alias("key"))
    # Only lists above the block length are cut, so this table has few rows: at most 1/block of the index.
    long = index.groupBy("key").count().where(F.col("count") > block).select(
        "key", F.ceil(F.col("count") / block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    other = F.explode(F.expr("CASE WHEN blocks IS NULL THEN array(0) ELSE filter(sequence(0, blocks - 1), x -> x <> own) END"))
    dealt = (index.join(long, "key", "left").withColumn("own", F.coalesce(own, F.lit(0))).withColumn("other", other)
             .select(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("list"), "fingerprint"))

    def run(batches):
        rest = None
        for table in _whole_lists(batches):
            lists, values = table
            edges = np.flatnonzero(np.diff(lists)) + 1
            found = [forest(v, max_bits) for v in np.split(values, edges) if len(v) > 1]
            if found:
                rest = [np.concatenate(c).view(np.int64) for c in zip(*found)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in rest], ["a", "b"])

    return dealt.repartition("list").sortWithinPartitions("list").mapInArrow(run, "a long, b long").distinct()


def _whole_lists(batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sorted rows in portions that end where a list ends."""
    lists, values = [], []
    for batch in batches:
        key, value = batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)
        cut = int(np.searchsorted(key, key[-1])) if len(key) else 0
        if cut:
            yield np.concatenate([*lists, key[:cut]]), np.concatenate([*values, value[:cut]])
            lists, values = [], []
        lists.append(key[cut:])
        values.append(value[cut:])
    if lists:
        yield np.concatenate(lists), np.concatenate(values)


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's id, ``fingerprint`` and ``component_id``: the smallest id among the documents linked to it.

    Fingerprints link at ``max_bits`` or fewer differing bits.  Null and empty
    texts have fingerprint 0, which links like any other.  Repeated rows keep
    their rows.  A null id takes part; a component of null ids has id null.
    """
    prints = stored(fingerprints(docs, shingle_words, id_col, text_col))
    nodes = stored(prints.groupBy("fingerprint").agg(F.min(id_col).alias("least")))
    parts = connected_components(links(nodes.select("fingerprint"), max_bits))
    linked = nodes.join(parts, nodes.fingerprint == parts.node, "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component"))
    ids = linked.groupBy("component").agg(F.min("least").alias("component_id"))
    named = linked.join(ids, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(id_col, "fingerprint", "component_id")


def run_simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of ``data_dir`` with its fingerprint in hex and its group of near-duplicates."""
    found = near_duplicates(spark.read.parquet(table_path(data_dir, "documents")))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
