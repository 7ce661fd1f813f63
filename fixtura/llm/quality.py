"""Document quality from a text classifier and the sites that documents come from.

A logistic classifier reads each text.  Its evidence is summed by host and by
path within the host, and shrunk by hierarchical empirical Bayes: a host's
rate of good documents leans on the global rate, a path's on its host's, the
more so the fewer documents they have.  How much is estimated from how far
the rates spread.  A document's quality joins its own evidence with what the
rest of its path says.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fixtura.llm.language import share_of_hashes, split_words
from fixtura.llm.store import stored
from fixtura.operators.lookup import broadcast_if_small
from fixtura.sources.feeds import table_path

LONG_WORD, SHAPES = 20, 7


@dataclass(frozen=True)
class Classifier:
    """Weights of known words (by their presence), of the text's shape, and what centres and scales the shape."""

    words: dict[str, int]
    weights: np.ndarray
    shape_weights: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    offset: float


def text_shape(starts: np.ndarray, number: np.ndarray, words: pa.Array) -> np.ndarray:
    """Shares of odd words in each text, of repeats, and the text's length."""
    n, text = len(starts) - 1, np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    total = np.maximum(np.diff(starts), 1)
    kinds = [pc.match_substring_regex(words, p).to_numpy(zero_copy_only=False) for p in (r"[^\p{L}\p{M}.,'-]", r"^[^\p{L}]*$", r"\p{Lu}\p{Lu}", r"[.,]$")]
    kinds.append(pc.greater(pc.utf8_length(words), LONG_WORD).to_numpy(zero_copy_only=False))
    columns = [np.bincount(text, k[number], n) / total for k in kinds]
    distinct = np.bincount(np.unique(text * len(words) + number) // max(1, len(words)), minlength=n) / total
    return np.stack([*columns, distinct, np.log(total)], axis=1)


def _known_words(starts, number, words: pa.Array, known: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """Texts and the places of the known words in them, each pair once."""
    core = pc.utf8_trim(pc.utf8_lower(words), characters=".,;:!?\"'()")
    place = np.fromiter((known.get(w, -1) for w in core.to_pylist()), np.int64, len(words))[number]
    pair = np.unique((np.repeat(np.arange(len(starts) - 1), np.diff(starts)) * (len(known) + 1) + place)[place >= 0])
    return pair // (len(known) + 1), pair % (len(known) + 1)


def train(texts: list[str], good: list[bool], least_texts: int = 8, steps: int = 150, decay: float = 1e-3) -> Classifier:
    """Fit by gradient steps scaled per weight; words in fewer than ``least_texts`` texts are not known."""
    starts, number, words = split_words(pa.array(texts, pa.string()))
    every = {w: i for i, w in enumerate(sorted(set(pc.utf8_trim(pc.utf8_lower(words), characters=".,;:!?\"'()").to_pylist()) - {""}))}
    _, place = _known_words(starts, number, words, every)
    often = np.bincount(place, minlength=len(every)) >= least_texts
    known = {w: i for i, w in enumerate(w for w, i in every.items() if often[i])}
    text, place = _known_words(starts, number, words, known)
    shape = text_shape(starts, number, words)
    centre, scale = shape.mean(axis=0), shape.std(axis=0) + 1e-6
    shape, truth = (shape - centre) / scale, np.array(good, float)
    w, v, b = np.zeros(len(known)), np.zeros(SHAPES), float(np.log((truth.sum() + 1) / ((1 - truth).sum() + 1)))
    sw, sv, sb = np.full(len(known), 1e-4), np.full(SHAPES, 1e-4), 1e-4
    for _ in range(steps):
        wrong = (1 / (1 + np.exp(-(np.bincount(text, w[place], len(truth)) + shape @ v + b))) - truth) / len(truth)
        gw, gv, gb = np.bincount(place, wrong[text], len(known)) + decay * w, wrong @ shape + decay * v, wrong.sum()
        sw, sv, sb = sw + gw**2, sv + gv**2, sb + gb**2
        w, v, b = w - 0.2 * gw / np.sqrt(sw), v - 0.2 * gv / np.sqrt(sv), b - 0.2 * gb / np.sqrt(sb)
    return Classifier(known, w, v, centre, scale, b)


def fit_classifier(docs: DataFrame, labels: DataFrame, most: int = 6000, id_col: str = "doc_id", text_col: str = "text") -> Classifier | None:
    """Train on at most about ``most`` labelled documents, drawn by a hash of their id; ``labels`` has ``good``.

    None if no document with a text is labelled.
    """
    labels = labels.where(F.col("good").isNotNull()).groupBy(id_col).agg(F.min("good").alias("good"))
    drawn = labels.where(F.xxhash64(id_col, F.lit("sample")) <= share_of_hashes(most, max(1, labels.count())))
    rows = docs.where(F.col(text_col).isNotNull()).join(F.broadcast(drawn), id_col).select(text_col, "good").collect()
    rows.sort(key=tuple)
    return train([r[0] for r in rows], [r[1] for r in rows]) if rows else None


def text_evidence(docs: DataFrame, model: Classifier, id_col: str, text_col: str, keep: dict[str, Column]) -> DataFrame:
    """The classifier's log odds for each text, null for texts without a word, beside the columns ``keep``."""
    rows = docs.select(F.col(id_col), *[c.alias(n) for n, c in keep.items()], F.col(text_col).alias("_text"))
    schema = T.StructType([*rows.schema.fields[:-1], T.StructField("evidence", T.DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]):
        m = shared.value
        for whole in batches:
            for i in range(0, whole.num_rows, 2000):
                batch = whole[i : i + 2000]
                starts, number, words = split_words(batch.column(batch.num_columns - 1))
                text, place = _known_words(starts, number, words, m.words)
                odds = np.bincount(text, m.weights[place], batch.num_rows) + (text_shape(starts, number, words) - m.centre) / m.scale @ m.shape_weights + m.offset
                real = pc.fill_null(pc.match_substring_regex(batch.column(batch.num_columns - 1), r"\S"), False).to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(odds, mask=~real)], schema.names)

    return rows.mapInArrow(run, schema)


def _prior_strength(groups: DataFrame, parent: str) -> float:
    """How many documents the parent's rate counts for, from the spread of ``good / n`` about ``parent`` beyond chance."""
    p, rate = F.col(parent), F.col("good") / F.col("n")
    row = groups.agg(F.sum(F.col("n") * (rate - p) ** 2), F.sum(p * (1 - p)), F.sum("n"), F.sum(F.col("n") * p * (1 - p))).first()
    if not row[2]:
        return 1.0
    spread = max((row[0] - row[1]) / row[2], 1e-6)
    return float(min(max(row[3] / row[2] / spread - 1, 1.0), 1e6))


def site_rates(scored: DataFrame) -> tuple[DataFrame, float]:
    """Columns ``host``, ``path``, ``n``, ``good`` and ``lean``, ``host_rate`` and the strength of the host's rate; and the global rate."""
    paths = stored(scored.where("evidence IS NOT NULL").groupBy("host", "path").agg(F.count("*").alias("n"), F.sum(_chance(F.col("evidence"))).alias("good")))
    total = paths.agg(F.sum("n"), F.sum("good")).first()
    overall = (total[1] + 1) / (total[0] + 2) if total[0] else 0.5
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good")).withColumn("overall", F.lit(overall))
    strength = _prior_strength(hosts, "overall")
    hosts = hosts.select(F.col("host").alias("h"), ((strength * overall + F.col("good")) / (strength + F.col("n"))).alias("host_rate"))
    paths = paths.join(hosts, F.col("host").eqNullSafe(F.col("h"))).drop("h")
    return stored(paths.withColumn("lean", F.lit(_prior_strength(paths, "host_rate")))), overall


def _chance(odds: Column) -> Column:
    return 1 / (1 + F.exp(-odds))


def rate_documents(docs: DataFrame, model: Classifier | None, host: Column, path: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's id, ``quality`` from 0 to 1, ``evidence`` and ``path_rate``, what the rest of its path says.

    Null texts and texts without a word have quality 0 and no evidence, and say
    nothing about their site.  Null hosts and paths are sites like others.
    Repeated rows are rated once each.  Without a model, nothing is known of any
    row and all three are null.
    """
    if model is None:
        return docs.select(id_col, *[F.lit(None).cast("double").alias(c) for c in ("quality", "evidence", "path_rate")])
    scored = stored(text_evidence(docs, model, id_col, text_col, {"host": host, "path": path}))
    rates, overall = site_rates(scored)
    rates = broadcast_if_small(rates.withColumnsRenamed({"host": "h", "path": "p"}))
    rows = scored.join(rates, F.col("host").eqNullSafe(F.col("h")) & F.col("path").eqNullSafe(F.col("p")), "left")
    own = _chance(F.col("evidence"))
    rate = (F.col("lean") * F.col("host_rate") + F.col("good") - own) / (F.col("lean") + F.col("n") - 1)
    rate = F.least(F.greatest(rate, F.lit(1e-6)), F.lit(1 - 1e-6))
    prior = float(np.log(overall / (1 - overall)))
    return rows.withColumn("path_rate", rate).select(
        id_col, F.coalesce(_chance(F.col("evidence") + F.log(F.col("path_rate") / (1 - F.col("path_rate"))) - prior), F.lit(0.0)).alias("quality"),
        "evidence", "path_rate")


def run_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document of ``data_dir``; ``keep`` says whether it is more likely good than not.

    Both are null if no document is labelled.
    Good means labelled as of quality and not as toxic.  The source is the
    host, and a language's documents within it are a path.
    """
    docs, labels = (spark.read.parquet(table_path(data_dir, t)) for t in ("documents", "labels"))
    good = F.when((F.col("quality") == 0) | (F.col("toxic") == 1), False).when(F.col("quality") == 1, True)
    model = fit_classifier(docs, labels.select("doc_id", good.alias("good")))
    return rate_documents(docs, model, F.col("source"), F.col("lang")).withColumn("keep", F.col("quality") >= 0.5)
