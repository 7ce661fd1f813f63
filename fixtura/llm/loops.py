"""Passages in which the same words come round again and again.

A run is a stretch of words that repeats itself at some lag, its period, as
far as it goes.  Words are taken in order.  Each word's earlier occurrences
lengthen the matches at their lags; a match that finds no next word ends, and
if it is long enough its run is given out at once.

Few lags have to be followed.  A run of period p that comes round four times
matches 3 p words on end, so the occurrences of a word that count for lag p
are those that follow the same c words, where c is at least 2 p - 1.  Of
these only the latest can lie one period back: an even later one would give
the stretch a shorter period.  So each word has at most one lag per length of
context, and the work stays near the length of the text even if all its words
are the same.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fixtura.llm.words import cut_words, portions

ROUNDS = 4
LEAST_WORDS = 6
_MIX = np.uint64(0x9E3779B97F4A7C15)

RUN = T.StructType([T.StructField(n, T.LongType()) for n in ("start", "length", "period")])


class Run(NamedTuple):
    start: int
    length: int
    period: int


def _names(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Numbers that are equal where both parts are."""
    return np.unique(left * (int(right.max(initial=0)) + 1) + right, return_inverse=True)[1]


def _latest(names: np.ndarray) -> np.ndarray:
    """How far back the same name stood last; 0 if it is new."""
    order = np.argsort(names, kind="stable")
    back = np.zeros(len(names), np.int64)
    same = np.diff(names[order]) == 0
    back[order[1:][same]] = np.diff(order)[same]
    return back


def earlier_occurrences(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words that stood before with the same words in front: their positions, lags and how many words match.

    The contexts have 4, 6, 8, 12, 16, 24 ... words; each is used for the lags that it is the first to settle.
    """
    n, found = len(words), [[np.empty(0, np.int64)] * 3]
    doubled, size, settled = _names(words[:-1], words[1:]), 2, 0  # of the `size` words from each word on
    while settled < n // ROUNDS:
        if 2 * size > n:
            break
        wider = _names(doubled[:-size], doubled[size:])
        for context, names in ((2 * size, wider), (3 * size, _names(wider[: len(wider) - size], wider[size:]) if 3 * size <= n else None)):
            if names is None:
                break
            most = (context + 1) // 2
            lag = _latest(names)
            at = np.flatnonzero((lag > settled) & (lag <= most))
            found.append([at + context - 1, lag[at], np.full(len(at), context)])
            settled = most
            if not lag.any():  # longer contexts are new as well
                settled = n
                break
        doubled, size = wider, 2 * size
    at, lag, matched = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(at, kind="stable")
    return at[order], lag[order], matched[order]


def find_runs(words: np.ndarray) -> list[Run]:
    """All runs of a text given as word numbers, by start and then period."""
    runs: list[Run] = []
    active: dict[int, tuple[int, int]] = {}  # lag: the last word that matched, and how many did

    def end(lag: int, last: int, matched: int) -> None:
        if matched + lag >= max(LEAST_WORDS, ROUNDS * lag):
            runs.append(Run(last - matched - lag + 1, matched + lag, lag))

    for at, lag, context in zip(*(x.tolist() for x in earlier_occurrences(words))):
        last, matched = active.get(lag, (-1, 0))
        if last == at - 1:
            active[lag] = at, matched + 1
            continue
        if matched:
            end(lag, last, matched)
        active[lag] = at, context
    for lag, (last, matched) in active.items():
        end(lag, last, matched)
    return sorted(runs, key=lambda r: (r.start, r.period))


def _may_loop(words: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """Rows in which some four words occur twice; every run has such words."""
    n = max(0, len(words) - 3)
    value = row[:n].astype(np.uint64)
    for i in range(4):
        value = (value ^ words[i : i + n].astype(np.uint64)) * _MIX
        value ^= value >> np.uint64(29)
    whole = np.flatnonzero(row[:n] == row[3:])
    order = np.argsort(value[whole])
    again = whole[order[1:][np.diff(value[whole][order]) == 0]]
    return np.unique(row[again])


def _collapse(texts: pa.Array) -> list[pa.Array]:
    """Runs of each text, and its words but those that only repeat a run's first period."""
    words = cut_words(texts)
    number = pc.dictionary_encode(words.text).indices.to_numpy().astype(np.int64)
    starts = np.searchsorted(words.row, np.arange(len(texts) + 1))
    kept, found = np.ones(len(number), bool), [[] for _ in range(len(texts))]
    for i in _may_loop(number, words.row, len(texts)).tolist():
        begin, stop = starts[i], starts[i + 1]
        found[i] = find_runs(number[begin:stop])
        for run in found[i]:
            kept[begin + run.start + run.period : begin + run.start + run.length] = False
    offsets = np.concatenate([[0], np.cumsum(kept)])[starts]
    rest = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), words.text.filter(pa.array(kept)))
    runs = pa.array([[r._asdict() for r in x] for x in found], pa.list_(pa.struct([(n, pa.int64()) for n in Run._fields])))
    return [runs, pc.binary_join(rest, " ")]


def collapse_loops(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the ``runs`` of each text and the text ``collapsed``, in which every run comes round once.

    A run is a stretch of at least 6 words and four periods that no
    neighbouring word carries on; its period is the smallest it has.  Runs of
    different periods may overlap; a word goes if any of them has it after its
    first period.  The other words are joined by single spaces.  Null and
    empty texts have no runs and collapse to an empty text; repeated rows are
    treated alike.  Columns named ``runs`` or ``collapsed`` are replaced.
    """
    kept = [c for c in docs.columns if c not in ("runs", "collapsed")]
    schema = T.StructType([*docs.select(kept).schema, T.StructField("runs", T.ArrayType(RUN)), T.StructField("collapsed", T.StringType())])

    def run(batches):
        for batch in batches:
            for rows in portions(batch):
                yield pa.RecordBatch.from_arrays([*rows.columns[1:], *_collapse(rows.column(0))], schema.names)

    # The text comes first, under a name of its own, besides the columns that are kept.
    return docs.select(F.col(text_col).alias("_text"), *kept).mapInArrow(run, schema)


def loop_digest(collapsed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One row per text of ``collapse_loops``: its number of runs, the one that comes round most often, and checksums."""
    def more(best, run):
        # Length over period, compared as a product of whole numbers.
        ahead = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | ahead, run).otherwise(best)

    top = F.aggregate("runs", F.lit(None).cast(RUN), more)
    line = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return collapsed.withColumn("top", top).select(
        id_col, F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
