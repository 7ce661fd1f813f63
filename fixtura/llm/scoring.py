"""Language-model scores of texts, by a hashed maximum-entropy model over exact word counts.

Words fall into forms: frequent ones are forms of their own, the others share
one by their last letters.  The model predicts the next word's form from the
words before it: the last one, the two that skip words, and the last two
together.  The softmax is factored into classes in three levels, so a token
costs little however many forms there are.  Within a form, words have their
share of the training counts.

Every pair of a feature and a class has a row of weights in a hashed table.
Forms grow in number with the square root of the training tokens, the table's
rows with the fourth root: more text teaches more words and more of their
order, and what the tasks exchange stays in proportion to their texts.

Training goes over all training texts in rounds.  In a round every task takes
gradient steps over its part of the texts.  Their weights are then averaged,
each row by how much the tasks have learned about it.

Counting covers all words.  The most frequent words are sent to every task;
the others are looked up by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fixtura.llm.language import held_out
from fixtura.llm.store import stored
from fixtura.llm.words import portions
from fixtura.sources.feeds import table_path

TAILS = 64  # forms of the words that have none of their own
FORMS_PER_ROOT = 0.25  # frequent words with forms of their own, for each unit of the square root of the training tokens
ROWS_PER_ROOT = 5500  # rows of weights for each unit of its fourth root
LEVELS = 3
SMOOTHING = 0.1
FREQUENT = 200_000
END = xxhash.xxh64_intdigest(b"\n")  # no word holds a line end
BLOCKS = 128
PART_TASKS = 64  # tasks whose weights are averaged first
PORTION_BYTES = 4_000_000
TOKEN_BYTES = 6  # of text, about
AT_ONCE = 32_768
RATE = 0.8
MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Counts:
    """Training counts: all tokens, distinct ones, the frequent ones by sorted hash, and each form's probability."""

    tokens: int
    distinct: int
    hashes: np.ndarray
    times: np.ndarray
    own: np.ndarray  # sorted hashes of the words that are forms of their own
    form_chance: np.ndarray

    def log_chance(self, times: np.ndarray) -> np.ndarray:
        return np.log10((times + SMOOTHING) / max(self.tokens + SMOOTHING * (self.distinct + 1), SMOOTHING))


    @property
    def width(self) -> int:
        """Choices at each level of classes, enough to tell all forms apart."""
        return max(2, int(np.ceil(len(self.form_chance) ** (1 / LEVELS) - 1e-9)))

    @property
    def hashed_rows(self) -> int:
        return int(ROWS_PER_ROOT * self.tokens**0.25) + 1


def read_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where each text's tokens start, every token's number, and hash and ending of the distinct tokens.

    A-Z are lower-cased, words end at ASCII white space, and each text ends in
    a token of its own.
    """
    lists = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    flat, starts = lists.flatten(), lists.offsets.to_numpy() - lists.offsets[0].as_py()
    real = pc.greater(pc.binary_length(flat), 0)
    starts = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))])[starts]
    words = pc.ascii_lower(flat.filter(real)).dictionary_encode()
    found = words.dictionary.cast(pa.large_binary())
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, found.to_pylist()), np.uint64, len(found))
    number = np.insert(words.indices.to_numpy(), starts[1:], len(found))
    _, ends, data = found.buffers()
    at = np.frombuffer(ends, np.int64)[found.offset : found.offset + len(found) + 1]
    tails = np.zeros(len(found), np.int64)
    if len(found):
        data = np.frombuffer(data, np.uint8)
        last = np.maximum(at[1:] - 1 - np.isin(data[at[1:] - 1], np.frombuffer(b".,;:!?", np.uint8)), at[:-1])
        tails = (data[last].astype(np.int64) * 31 + data[np.maximum(last - 1, at[:-1])] * 7) % TAILS
    return starts + np.arange(len(starts)), number, np.append(hashes, np.uint64(END)), np.append(tails, 0)


def count_tokens(texts: DataFrame) -> DataFrame:
    """How often each token occurs in the one text column: ``hash``, ``tail`` and ``times``."""
    def run(batches):
        for batch in batches:
            _, number, hashes, tails = read_tokens(batch.column(0))
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), pa.array(tails), pa.array(np.bincount(number, minlength=len(hashes)))], ["hash", "tail", "times"])

    each = texts.mapInArrow(run, "hash long, tail long, times long")
    return each.where("times > 0").groupBy("hash").agg(F.min("tail").alias("tail"), F.sum("times").alias("times"))


def summarize(counts: DataFrame, frequent: int = FREQUENT) -> Counts:
    """The totals and the most frequent tokens of a counted corpus, at most ``frequent``.

    A histogram over the logarithm of the counts says from which count on the
    tokens are few enough, so no more than those are sent to the driver.
    """
    level = F.floor(8 * F.log2("times"))
    sizes = sorted(map(tuple, counts.groupBy(level).count().collect()), reverse=True)
    enough = [k for (k, _), held in zip(sizes, np.cumsum([n for _, n in sizes])) if held <= frequent]
    top = counts.where(level >= F.lit(enough[-1] if enough else 1 << 30)).toPandas().sort_values(["times", "hash"], ascending=[False, True])
    by_tail = counts.groupBy("tail").agg(F.sum("times").alias("times"), F.count("*").alias("n")).toPandas()
    own = top.head(int(FORMS_PER_ROOT * by_tail["times"].sum() ** 0.5) + 1)
    mass = np.zeros(len(own) + TAILS)
    mass[len(own) + by_tail["tail"]] = by_tail["times"] + SMOOTHING * by_tail["n"]
    np.subtract.at(mass, len(own) + own["tail"].to_numpy(np.int64), own["times"].to_numpy() + SMOOTHING)
    hashes = own["hash"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    mass[: len(own)] = own["times"].to_numpy()[order] + SMOOTHING
    mass = np.maximum(mass, SMOOTHING)
    every, place = top["hash"].to_numpy(np.int64).view(np.uint64), np.argsort(top["hash"].to_numpy(np.int64).view(np.uint64))
    return Counts(int(by_tail["times"].sum()), int(by_tail["n"].sum()), every[place], top["times"].to_numpy(np.int64)[place], hashes[order], mass / mass.sum())


def _find(sorted_hashes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Places of ``hashes``, -1 for those that are missing."""
    if not len(sorted_hashes):
        return np.full(len(hashes), -1)
    place = np.minimum(np.searchsorted(sorted_hashes, hashes), len(sorted_hashes) - 1)
    return np.where(sorted_hashes[place] == hashes, place, -1)


def token_forms(counts: Counts, hashes: np.ndarray, tails: np.ndarray) -> np.ndarray:
    own = _find(counts.own, hashes)
    return np.where(own >= 0, own, len(counts.own) + tails)


def contexts(forms: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hashes of the four features before each token, from the tokens' forms; before a text stands a form of its own."""
    place = np.arange(len(forms)) - np.repeat(starts[:-1], np.diff(starts))
    back = [np.where(place >= k, np.roll(forms, k) + 1, 0).astype(np.uint64) for k in (1, 2, 3)]
    mixed = [(x * MIX + np.uint64(k)) * MIX for k, x in enumerate((*back, back[0] * MIX + back[1]))]
    return np.stack([x ^ (x >> np.uint64(29)) for x in mixed])


def starting_weights(counts: Counts) -> np.ndarray:
    """Weights by which every token has its form's share of the counts, whatever stands before.

    The hashed rows come first, then one for each class of every level.
    """
    n = counts.width
    chance = np.full(n**LEVELS, 1e-12)
    chance[: len(counts.form_chance)] = counts.form_chance
    each = [chance.reshape(n**k, n, -1).sum(axis=2) for k in range(LEVELS)]
    logs = [np.log(x / x.sum(axis=1, keepdims=True)) for x in each]
    return np.concatenate([np.zeros((counts.hashed_rows, n)), *logs]).astype(np.float32)


def weight_rows(counts: Counts, features: np.ndarray, forms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows that predict each token at every level, one line per feature, and the right choices."""
    n, first, rows, choices = counts.width, 0, [], []
    for k in range(LEVELS):
        group = forms // n ** (LEVELS - k)
        node = first + group
        mixed = (features + node.astype(np.uint64) * MIX) * MIX
        hashed = ((mixed >> np.uint64(32)) * np.uint64(counts.hashed_rows)) >> np.uint64(32)
        rows.append(np.concatenate([hashed.astype(np.int64), counts.hashed_rows + node[None]]))
        choices.append(forms // n ** (LEVELS - k - 1) % n)
        first += n**k
    return np.concatenate(rows, axis=1), np.concatenate(choices)


def _predict(w: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Chances of all choices, one line each, for every column of ``rows``."""
    x = w.take(rows[0], axis=0)
    for r in rows[1:]:
        x += w.take(r, axis=0)
    x = np.ascontiguousarray(x.T)
    x -= x.max(axis=0)
    np.exp(x, out=x)
    x /= x.sum(axis=0)
    return x


def take_steps(w: np.ndarray, squares: np.ndarray, counts: Counts, features: np.ndarray, forms: np.ndarray, at_once: int = AT_ONCE, rate: float = RATE) -> None:
    """Gradient steps over the tokens in order, scaled per row; only rows that the tokens use are touched."""
    last = np.zeros(len(w), np.int32)
    for i in range(0, len(forms), at_once):
        rows, choice = weight_rows(counts, features[:, i : i + at_once], forms[i : i + at_once])
        slope = _predict(w, rows)
        slope[choice, np.arange(len(choice))] -= 1
        # Number the hashed rows in use by where each occurs last; the classes' own rows keep their shares.
        flat = rows[:-1].ravel()
        every = np.arange(flat.size, dtype=np.int32)
        last[flat] = every
        where = last[flat]
        final = where == every
        number, used = (np.cumsum(final) - 1)[where], flat[final]
        step = np.stack([np.bincount(number, np.tile(x, len(rows) - 1), len(used)) for x in slope]).astype(np.float32)
        squares[used] += (step**2).sum(axis=0)
        step *= rate / np.sqrt(squares[used] + 1)
        w[used] = w.take(used, axis=0) - step.T


def train(texts: DataFrame, counts: Counts, rounds: int = 2) -> np.ndarray:
    """Fit the form model on all rows of the one text column, each in one of ``rounds``.

    A task's row of weights counts by the steps that the task took on it.  Rows are
    averaged in blocks, first among some of the tasks, then all.  Tasks take so
    much text each that all their weights together are about as large as the texts.
    """
    context = texts.sparkSession.sparkContext
    known, w = context.broadcast(counts), starting_weights(counts)
    part = F.pmod(F.xxhash64(texts.columns[0], F.lit("round")), F.lit(rounds))
    tasks = max(1, int(TOKEN_BYTES * counts.tokens / (rounds * (2 * w.size + 4 * len(w)))))

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        total, mean = 0, 0
        for seen, weights in zip(rows["seen"], rows["weights"]):
            share = np.frombuffer(seen, np.float32)
            total = total + share
            mean = mean + np.frombuffer(weights, np.float16).reshape(len(share), -1) * share[:, None]
        mean = (mean / total[:, None]).astype(np.float16)
        return pd.DataFrame({"block": rows["block"].iloc[:1], "part": 0, "seen": [total.tobytes()], "weights": [mean.tobytes()]})

    for k in range(rounds):
        now = context.broadcast(w)

        def run(batches):
            mine, squares, seen = now.value.copy(), np.zeros(len(now.value), np.float32), False
            for whole in batches:
                for batch in portions(whole, PORTION_BYTES):
                    starts, number, hashes, tails = read_tokens(batch.column(0))
                    forms = token_forms(known.value, hashes, tails)[number]
                    take_steps(mine, squares, known.value, contexts(forms, starts), forms)
                    seen = True
            if seen:
                part_id = TaskContext.get().partitionId() // PART_TASKS
                for b, (x, y) in enumerate(zip(np.array_split(squares + np.float32(1e-6), BLOCKS), np.array_split(mine.astype(np.float16), BLOCKS))):
                    yield pa.RecordBatch.from_arrays([pa.array([b], pa.int32()), pa.array([part_id], pa.int32()), pa.array([x.tobytes()]), pa.array([y.tobytes()])],
                                                     ["block", "part", "seen", "weights"])

        shape = "block int, part int, seen binary, weights binary"
        parts = texts.where(part == k).coalesce(tasks).mapInArrow(run, shape).groupBy("block", "part").applyInPandas(merge, shape)
        merged = sorted(parts.groupBy("block").applyInPandas(merge, shape).select("block", "weights").collect())
        if merged:
            w = np.concatenate([np.frombuffer(r["weights"], np.float16) for r in merged]).reshape(w.shape).astype(np.float32)
    return w


def score_texts(docs: DataFrame, counts: DataFrame, known: Counts, weights: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's id, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    Scores are log10 probabilities of the whole text and its end: by word
    counts alone, and by the model.  Null and empty texts are the end alone.
    """
    context = docs.sparkSession.sparkContext
    shared = context.broadcast((known, weights))

    def run(batches):
        c, w = shared.value
        row = TaskContext.get().partitionId() << 33
        for whole in batches:
            for batch in portions(whole, PORTION_BYTES):
                starts, number, hashes, tails = read_tokens(batch.column(0))
                forms = token_forms(c, hashes, tails)[number]
                features, gain = contexts(forms, starts), np.empty(len(forms))
                for i in range(0, len(forms), AT_ONCE):
                    form = forms[i : i + AT_ONCE]
                    rows, choice = weight_rows(c, features[:, i : i + AT_ONCE], form)
                    chance = _predict(w, rows)[choice, np.arange(len(choice))].reshape(LEVELS, -1)
                    gain[i : i + AT_ONCE] = np.log10(np.maximum(chance, 1e-30)).sum(axis=0) - np.log10(c.form_chance[form])
                place = _find(c.hashes, hashes)
                often = place >= 0
                chance = np.where(often, c.log_chance(c.times[place] if len(c.times) else np.zeros(len(place))), 0)
                text, mark = np.repeat(np.arange(batch.num_rows), np.diff(starts)), often[number]
                rare = np.concatenate([[0], np.cumsum(~mark)])[starts]
                yield pa.RecordBatch.from_arrays([
                    batch.column(1), pa.array(row + np.arange(batch.num_rows)), pa.array(np.diff(starts)),
                    pa.array(np.bincount(text, mark, batch.num_rows).astype(np.int64)), pa.array(np.bincount(text, chance[number], batch.num_rows)),
                    pa.array(np.bincount(text, gain, batch.num_rows)),
                    pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(hashes.view(np.int64)[number[~mark]]))], names)
                row += batch.num_rows

    kind = docs.select(id_col).schema[0].dataType.simpleString()
    names = [id_col, "row", "n_tokens", "n_frequent", "frequent_score", "gain", "rare"]
    scored = stored(docs.select(text_col, id_col).mapInArrow(
        run, f"`{id_col}` {kind}, row long, n_tokens long, n_frequent long, frequent_score double, gain double, rare array<long>"))
    # Words outside the frequent ones, one row each, meet their exact counts.
    total = max(known.tokens + SMOOTHING * (known.distinct + 1), SMOOTHING)
    times = F.coalesce("times", F.lit(0))
    rare = (scored.select("row", F.explode("rare").alias("hash")).join(counts.select("hash", "times"), "hash", "left")
            .groupBy("row").agg(F.count_if(times > 0).alias("n_rare"), F.sum(F.log10((times + SMOOTHING) / total)).alias("rare_score")))
    base = F.col("frequent_score") + F.coalesce("rare_score", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        id_col, "n_tokens", (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"), base.alias("base_score"), (base + F.col("gain")).alias("score"))


def fit_and_score(docs: DataFrame, learn: Column, text_col: str = "text") -> tuple[DataFrame, Counts]:
    """Scores of all rows of ``docs`` by a model of those where ``learn`` holds, and its counts."""
    texts = docs.where(learn).select(text_col)
    counts = stored(count_tokens(texts))
    known = summarize(counts)
    return score_texts(docs, counts, known, train(texts, known), text_col=text_col), known


def run_document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every document of ``data_dir`` by a model that nine tenths of them train."""
    out = held_out(10)
    scores, known = fit_and_score(spark.read.parquet(table_path(data_dir, "documents")), ~out)
    return scores.select("doc_id", out.alias("held_out"), "n_tokens", "n_known", F.lit(known.tokens).cast("long").alias("train_tokens"), "base_score", "score")
