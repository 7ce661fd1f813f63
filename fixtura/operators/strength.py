"""Strengths of the two sides of repeated contests, fitted to the results within each group.

Per group the model has one strength per side and one edge for the side at
home.  The expected result of a contest is ``1 / (1 + exp(-(home - away +
edge)))``; half the squares of all unknowns are taken off the likelihood, so
its maximum is finite and unique.

Contests are first counted per pair of sides.  Each step then solves Newton's
equations by conjugate gradients, which need only products with the counted
pairs.  A group whose pairs fit in one task is solved there.  The pairs of a
larger group stay spread over the cluster, and every product is a sum over
its tasks; the driver keeps a few numbers per side, never the pairs.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fixtura.operators.keys import dense_ids
from fixtura.sources.warehouse import ensure_checkpoint_dir

PAIRS_PER_TASK = 2_000_000
STEPS, TOLERANCE = 60, 1e-10


def count_pairs(contests: DataFrame, group: Column, home: str, away: str, has_edge: Column, result: Column) -> DataFrame:
    """Contests counted by group, sides and edge: ``n`` of them, with ``won`` the sum of their results from 0 to 1."""
    return contests.groupBy(group.alias("grp"), F.col(home).alias("home"), F.col(away).alias("away"), has_edge.cast("double").alias("edge")).agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.sum(result).cast("double").alias("won"))


class Pairs(NamedTuple):
    """Counted pairs with numbered sides; vectors have a number per side, then the edge."""

    home: np.ndarray
    away: np.ndarray
    edge: np.ndarray
    n: np.ndarray
    won: np.ndarray

    def differ(self, v: np.ndarray) -> np.ndarray:
        return v[self.home] - v[self.away] + self.edge * v[-1]

    def gather(self, z: np.ndarray, size: int) -> np.ndarray:
        return np.append(np.bincount(self.home, z, size - 1) - np.bincount(self.away, z, size - 1), (self.edge * z).sum())

    def chance(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.differ(x)))

    def slope(self, x: np.ndarray) -> np.ndarray:
        return self.gather(self.won - self.n * self.chance(x), len(x))

    def curve(self, x: np.ndarray, v: np.ndarray) -> np.ndarray:
        p = self.chance(x)
        return self.gather(self.n * p * (1 - p) * self.differ(v), len(x))

    def weight(self, x: np.ndarray) -> np.ndarray:
        """The curvature along each unknown alone."""
        p = self.chance(x)
        w = self.n * p * (1 - p)
        apart = w * (self.home != self.away)
        return np.append(np.bincount(self.home, apart, len(x) - 1) + np.bincount(self.away, apart, len(x) - 1), (self.edge * w).sum())


def solve(total: Callable[..., np.ndarray], sides: int) -> np.ndarray:
    """Strengths of the numbered sides, then the edge.

    ``total(name, *vectors)`` is the result of that method of ``Pairs``, summed over all pairs.
    """
    x = np.zeros(sides + 1)
    for _ in range(STEPS):
        left, scale, step = total("slope", x) - x, total("weight", x) + 1, np.zeros(sides + 1)
        along = left / scale
        size = left @ along
        least = size * 1e-16
        while size > least:
            product = along + total("curve", x, along)
            share = size / (along @ product)
            step, left = step + share * along, left - share * product
            size, before = left @ (left / scale), size
            along = left / scale + size / before * along
        # Shortened by the largest change that a difference can take, the steps converge from any start.
        largest = np.ptp(step[:-1]) + abs(step[-1]) if sides else 0
        x = x + step * (np.log1p(largest) / largest if largest > 0 else 1)
        if np.abs(step).max() < TOLERANCE:
            return x
    raise ArithmeticError("the strengths did not converge")


def _fit_group(rows: pa.Table) -> pa.Table:
    home, away = (rows[c].combine_chunks() for c in ("home", "away"))
    coded = pa.concat_arrays([home, away]).dictionary_encode()
    at = coded.indices.to_numpy()
    pairs = Pairs(at[: len(home)], at[len(home) :], *(rows[c].to_numpy() for c in ("edge", "n", "won")))
    x = solve(lambda name, *vectors: getattr(pairs, name)(*vectors), len(coded.dictionary))
    return pa.table({"grp": pa.repeat(rows["grp"][0].as_py(), len(x) - 1).cast(rows["grp"].type), "side": coded.dictionary, "strength": x[:-1]})


def _fit_spread(pairs: DataFrame) -> DataFrame:
    """The sides of one group and their strengths, the pairs staying where they are."""
    spark = pairs.sparkSession
    sides = dense_ids(pairs.select(F.explode(F.array("home", "away")).alias("side")).distinct(), "side", "at", start=0).checkpoint()
    for side in ("home", "away"):
        pairs = pairs.withColumnRenamed(side, "side").join(sides, "side").drop("side").withColumnRenamed("at", side)
    pairs = pairs.select(*Pairs._fields).checkpoint()

    def total(name: str, *vectors: np.ndarray) -> np.ndarray:
        shared = spark.sparkContext.broadcast(vectors)

        def run(batches):
            found = sum(getattr(Pairs(*(c.to_numpy() for c in b.columns)), name)(*shared.value) for b in batches)
            if np.ndim(found):
                at = np.flatnonzero(found)
                yield pa.record_batch([pa.array(at), pa.array(found[at])], ["at", "value"])

        sums = pairs.mapInArrow(run, "at long, value double").groupBy("at").agg(F.sum("value").alias("value")).toArrow()
        out = np.zeros(len(vectors[0]))
        out[sums["at"].to_numpy()] = sums["value"].to_numpy()
        shared.unpersist()
        return out

    x = solve(total, sides.count())
    strengths = spark.createDataFrame(pa.table({"at": pa.array(np.arange(len(x) - 1), pa.int32()), "strength": x[:-1]}))
    return sides.join(strengths, "at").select("side", "strength")


def fit_strengths(pairs: DataFrame, pairs_per_task: int = PAIRS_PER_TASK) -> DataFrame:
    """The strength of every side of ``count_pairs`` in every group: grp, side, strength.

    Groups of at most ``pairs_per_task`` counted pairs are solved in a task each.
    """
    ensure_checkpoint_dir(pairs.sparkSession)
    pairs = pairs.checkpoint()
    kinds = dict(pairs.dtypes)
    large = [r["grp"] for r in pairs.groupBy("grp").count().where(F.col("count") > pairs_per_task).collect()]
    small = pairs.where(~F.col("grp").isin(large)) if large else pairs
    found = small.groupBy("grp").applyInArrow(_fit_group, f"grp {kinds['grp']}, side {kinds['home']}, strength double")
    for group in large:
        found = found.unionByName(_fit_spread(pairs.where(F.col("grp") == group)).withColumn("grp", F.lit(group).cast(kinds["grp"])))
    return found
