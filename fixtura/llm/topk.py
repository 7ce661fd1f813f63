"""Exact top-k search by inner product, reading sorted lists only from their ends.

For each dimension the candidates are sorted by their component.  A query
reads the lists from the end that its own component favours, a stretch of all
lists at a time.  What it has read of a candidate, with the best and the worst
that the unread rest of each list can still add, bounds the candidate's score
(the no-random-access algorithm of Fagin, Lotem and Naor).  Reading stops for
a query when its k-th largest lower bound is above the upper bounds of enough
others; only those left get their final scores.

Queries and candidates meet in blocks, and every query keeps k rows of each.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fixtura.sources.feeds import table_path

STRETCHES = (0.5, 0.8, 0.9)  # share of every list read before bounds are compared
FEW = 0.1  # share of the candidates that may be left for final scores


def search_block(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int, at_once: int = 128):
    """Each query's ``k`` best rows other than its own: positions of the query, row ids and scores.

    Scores are exact while they stay under 2^53.  Equal scores go to smaller ids.
    """
    n = len(rows)
    order = np.argsort(rows, axis=0, kind="stable")
    rank = np.empty_like(order)
    np.put_along_axis(rank, order, np.arange(n)[:, None], axis=0)
    lists = np.take_along_axis(rows, order, axis=0)
    out = []
    for first in range(0, len(queries), at_once):
        q, own = queries[first : first + at_once], query_ids[first : first + at_once]
        up, down = np.maximum(q, 0), np.minimum(q, 0)
        left, open_ = [None] * len(q), np.arange(len(q))
        for share in STRETCHES:
            depth = int(share * n)
            if n <= 4 * k or not len(open_):
                break
            high, low = (rank >= n - depth).astype(float), (rank < depth).astype(float)  # read from the top, and from the bottom
            u, d, above, below = up[open_], down[open_], (1 - high).T, (1 - low).T
            read = u @ (rows * high).T + d @ (rows * low).T
            worst = read + (u * lists[0]) @ above + (d * lists[-1]) @ below
            read += (u * lists[n - depth]) @ above + (d * lists[depth - 1]) @ below
            worst[own[open_][:, None] == ids] = -np.inf
            can = read >= np.partition(worst, n - k, axis=1)[:, n - k, None]
            done = can.sum(axis=1) <= max(4 * k, FEW * n)
            for j in np.flatnonzero(done):
                left[open_[j]] = np.flatnonzero(can[j])
            open_ = open_[~done]
        final = rows @ q[open_].T  # lists read to their ends
        place = dict(zip(open_.tolist(), range(len(open_))))
        for j in range(len(q)):
            some = left[j] if left[j] is not None else np.arange(n)
            score = final[:, place[j]] if left[j] is None else rows[some] @ q[j]
            keep = ids[some] != own[j]
            some, score = some[keep], score[keep]
            if len(some) > k:
                keep = score >= np.partition(score, len(some) - k)[len(some) - k]
                some, score = some[keep], score[keep]
            top = np.lexsort((ids[some], -score))[:k]
            out.append((np.full(len(top), first + j), ids[some[top]], score[top]))
    return [np.concatenate(c) for c in zip(*out)] if out else [np.empty(0, np.int64)] * 3


def quantized(vector: Column, scale: int = 1024) -> Column:
    """Components as whole numbers, rounded down after scaling."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, block: int = 8192, query_block: int = 2048,
          id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """The ``k`` rows with the largest inner product for each id that is a query; all, if there are fewer.

    Columns ``query_id``, ``rank`` from 1, the id and ``score``.  Vectors hold
    whole numbers.  Null vectors and vectors with a null component take no
    part; a query meets the vectors of its own length.  Rows with the query's
    id are its own; if several of them are queries, the vector that sorts first
    asks for all.
    """
    good = vectors.where(F.col(vector_col).isNotNull() & ~F.exists(vector_col, lambda x: x.isNull()) & F.col(id_col).isNotNull())
    rows = good.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("v"), F.size(vector_col).alias("width"), is_query.alias("asks"))
    n, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    row_blocks, query_blocks = -(-n // block) or 1, -(-asking // query_block) or 1
    place = F.xxhash64("id", F.lit("block"))

    def spread(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))

    candidates = rows.select("id", "v", "width", F.pmod(place, F.lit(row_blocks)).alias("r"), spread(query_blocks).alias("q"))
    asked_once = rows.where("asks").groupBy("id").agg(F.min("v").alias("v"))
    queries = asked_once.select("id", "v", F.size("v").alias("width"), F.pmod(place, F.lit(query_blocks)).alias("q"), spread(row_blocks).alias("r"))

    def search(asked: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or found.empty:
            return pd.DataFrame({"query_id": [], "id": [], "score": []}).astype("int64")
        ids = asked["id"].to_numpy()
        at, row, score = search_block(np.stack(asked["v"]).astype(float), ids, np.stack(found["v"]).astype(float), found["id"].to_numpy(), k)
        return pd.DataFrame({"query_id": ids[at], "id": row, "score": score.astype("int64")})

    met = queries.groupBy("width", "r", "q").cogroup(candidates.groupBy("width", "r", "q")).applyInPandas(search, "query_id long, id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return met.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")


def run_nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding of ``data_dir``."""
    rows = spark.read.parquet(table_path(data_dir, "embeddings"))
    finite = F.coalesce(~F.exists("embedding", lambda x: F.isnan(x) | (F.abs(x) == float("inf"))), F.lit(False))
    return top_k(rows.where(finite).withColumn("vector", quantized(F.col("embedding"))), F.col("vec_id") % 100 == 0)
