"""Language of every word of code-switched text, by a linear-chain conditional random field.

A word's features are its letter n-grams, those that touch its start or end
being its affixes, and its entry in a lexicon of the words of the training
sample.  Transitions between the languages of neighbouring words are learned
with them.  Forward-backward gives each word's probability of each language;
a document's language is the one with the largest share of its words.

Training needs only the languages of whole documents: the sample is cut into
short runs of words, and runs of different languages are joined, so that the
model sees switches.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fixtura.sources.feeds import table_path

UNKNOWN = "und"
GRAMS = (2, 3)
ROWS = 1 << 16
RESCALE = 8  # steps after which forward and backward weights are brought back to at most 1


@dataclass(frozen=True)
class Tagger:
    """A trained field: weights by hashed n-gram, lexicon and transitions between ``languages``."""

    languages: tuple[str, ...]
    grams: np.ndarray  # ROWS x languages
    lexicon: np.ndarray  # sorted hashes of known words
    shares: np.ndarray  # log share of each language among a known word's uses
    lexicon_weight: np.ndarray  # languages x languages
    moves: np.ndarray  # log weight of a step from one language to another


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Where each text's words start, the number of every word, and the distinct words."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    words = lists.flatten().dictionary_encode()
    return lists.offsets.to_numpy() - lists.offsets[0].as_py(), words.indices.to_numpy(), words.dictionary


def word_features(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Rows of each word's n-grams, where each word's start, its hash, and whether it has a letter."""
    letters = pc.replace_substring_regex(pc.utf8_lower(words), r"[^\p{L}\p{M}]+", "")
    real = pc.match_substring_regex(letters, r"\p{L}").to_numpy(zero_copy_only=False)
    marked = pc.binary_join_element_wise(*[pa.scalar(x, pa.large_string()) if x is not letters else x for x in ("^", letters, "$", "")]).cast(pa.large_binary())
    _, ends, data = marked.buffers()
    at = np.frombuffer(ends, np.int64)[marked.offset : marked.offset + len(marked) + 1]
    text = np.frombuffer(data, np.uint8)[at[0] : at[-1]].astype(np.uint64) + np.uint64(1)
    at = at - at[0]
    word, n = np.repeat(np.arange(len(words)), np.diff(at)), len(text)
    mixed = text * (np.arange(n) - at[word] + 1).astype(np.uint64) ** np.uint64(3) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    whole = np.add.reduceat(mixed * np.uint64(0xBF58476D1CE4E5B9), at[:-1]) if len(words) else np.empty(0, np.uint64)
    rows, of = [], []
    for size in GRAMS:
        if n < size:
            continue
        code = np.full(n - size + 1, size, np.uint64)
        for k in range(size):
            code = (code * np.uint64(0x100000001B3)) ^ text[k : n - size + 1 + k]
        own = word[: n - size + 1] == word[size - 1 :]
        rows.append(((code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48))[own].astype(np.int64) % ROWS)
        of.append(word[: n - size + 1][own])
    rows, of = np.concatenate(rows or [np.empty(0, np.int64)]), np.concatenate(of or [np.empty(0, np.int64)])
    return rows, of, whole, real


def word_scores(words: pa.Array, model: Tagger, block: int = 50_000) -> tuple[np.ndarray, np.ndarray]:
    """Each word's log weight of each language, 0 for words without a letter, and whether it has a letter."""
    scores, real = np.zeros((len(words), len(model.languages)), np.float32), np.zeros(len(words), bool)
    for i in range(0, len(words), block):
        rows, of, whole, letters = word_features(words[i : i + block])
        part = np.stack([np.bincount(of, model.grams[rows, k], len(letters)) for k in range(len(model.languages))], axis=1)
        if len(model.lexicon):
            place = np.minimum(np.searchsorted(model.lexicon, whole), len(model.lexicon) - 1)
            known = model.lexicon[place] == whole
            part[known] += model.shares[place[known]] @ model.lexicon_weight
        scores[i : i + block] = np.where(letters[:, None], part, 0)
        real[i : i + block] = letters
    return scores, real


def word_probabilities(scores: np.ndarray, starts: np.ndarray, moves: np.ndarray, steps: np.ndarray | None = None) -> np.ndarray:
    """Forward-backward over the texts that begin at ``starts``; each word's probability of each language.

    All texts advance together, the longest ones alone at their ends.  The
    expected number of steps from one language to another is added to ``steps``.
    """
    lengths = np.diff(starts)
    order = np.argsort(-lengths, kind="stable")
    longest = int(lengths.max(initial=0))
    active = np.searchsorted(-lengths[order], -np.arange(longest), side="left")
    step = np.concatenate([[0], np.cumsum(active)])
    place = np.empty(len(lengths), np.int64)
    place[order] = np.arange(len(lengths))
    text = np.repeat(np.arange(len(lengths)), lengths)
    at = step[np.arange(len(text)) - starts[text]] + place[text]  # words by position, then by text
    local = np.empty((len(text), scores.shape[1]), np.float32)
    local[at] = np.exp(scores - scores.max(axis=1, keepdims=True))
    ahead, behind, change = local.copy(), np.ones_like(local), np.exp(moves - moves.max()).astype(np.float32)
    span = [slice(a, b) for a, b in zip(step, step[1:])]
    for t in range(1, longest):
        ahead[span[t]] *= ahead[span[t - 1]][: active[t]] @ change
        if t % RESCALE == 0:
            ahead[span[t]] /= ahead[span[t]].max(axis=1, keepdims=True)
    for t in range(longest - 1, 0, -1):
        now = (local[span[t]] * behind[span[t]]) @ change.T
        if t % RESCALE == 0:
            now /= now.max(axis=1, keepdims=True)
        behind[span[t - 1]][: active[t]] = now
    if steps is not None and longest > 1:
        later = np.arange(step[1], step[-1])
        earlier = later - np.repeat(active[:-1], active[1:])
        pair = ahead[earlier][:, :, None] * change * (local * behind)[later][:, None, :]
        steps += (pair / pair.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
    ahead *= behind
    ahead /= ahead.sum(axis=1, keepdims=True)
    return ahead[at]


def train(texts: list[str], labels: list[str], passes: int = 2, joined: int = 4, seed: int = 7) -> Tagger:
    """Fit a tagger on runs of words with one language each.

    Maximizes the likelihood of the words' languages in sequences of
    ``joined`` runs, half of which follow a run of the same language, by
    gradient steps scaled per weight.
    """
    languages = tuple(sorted(set(labels)))
    width, random = len(languages), np.random.default_rng(seed)
    starts, number, words = split_words(pa.array(texts, pa.string()))
    rows, of, whole, real = word_features(words)
    label = np.array([languages.index(x) for x in labels], np.int64)
    uses = np.zeros((len(words), width))
    np.add.at(uses, (number, np.repeat(label, np.diff(starts))), 1)
    often = np.flatnonzero(real & (uses.sum(axis=1) > 1))
    often = often[np.argsort(whole[often])]
    shares = np.log((uses + 0.5) / (uses.sum(axis=1, keepdims=True) + 0.5 * width)).astype(np.float32)
    shares -= shares.mean(axis=1, keepdims=True)
    known = np.zeros((len(words), 1), np.float32)
    known[often] = 1
    grams, squares = np.zeros((ROWS, width), np.float32), np.full((ROWS, width), 1e-3, np.float32)
    lexicon_weight, moves = 0.1 * np.eye(width, dtype=np.float32), np.eye(width, dtype=np.float32)
    by_label = [np.flatnonzero(label == k) for k in range(width)]
    for turn in range(passes):
        order = random.permutation(len(texts))
        rate = 0.5 / (1 + turn)
        for batch in np.array_split(order, max(1, len(order) // 256)):
            chain = [batch]
            for _ in range(joined - 1):
                other = [random.choice(by_label[label[i] if random.random() < 0.5 else random.integers(width)]) for i in chain[-1]]
                chain.append(np.array(other, np.int64))
            runs = np.stack(chain, axis=1).ravel()
            lengths = np.diff(starts)[runs]
            at = np.concatenate([[0], np.cumsum(lengths)])
            place = np.arange(at[-1]) - np.repeat(at[:-1], lengths) + np.repeat(starts[runs], lengths)
            word, truth = number[place], np.repeat(label[runs], lengths)
            used, inner = np.unique(word, return_inverse=True)
            mine = np.isin(of, used)
            row, owner = rows[mine], np.searchsorted(used, of[mine])
            score = np.stack([np.bincount(owner, grams[row, k], len(used)) for k in range(width)], axis=1)
            score += (known[used] * shares[used]) @ lexicon_weight
            score[~real[used]] = 0
            expected = np.zeros((width, width))
            chance = word_probabilities(score[inner].astype(np.float32), at[:: joined], moves, expected)
            wrong = chance - np.eye(width, dtype=np.float32)[truth]
            wrong[~real[word]] = 0
            slope = np.stack([np.bincount(inner, wrong[:, k], len(used)) for k in range(width)], axis=1)
            step = np.stack([np.bincount(row, slope[owner, k], ROWS) for k in range(width)], axis=1)
            squares += step**2
            grams -= rate * step / np.sqrt(squares)
            lexicon_weight -= rate * ((known[used] * shares[used]).T @ slope / len(word)).astype(np.float32)
            inside = np.ones(len(word), bool)
            inside[at[:: joined][:-1]] = False
            later = np.flatnonzero(inside)
            seen = np.bincount(truth[later - 1] * width + truth[later], minlength=width * width).reshape(width, width)
            moves = moves + rate * width * (seen - expected) / max(1, len(later))
    return Tagger(languages, grams, whole[often], shares[often], lexicon_weight, moves.astype(np.float32))


def share_of_hashes(wanted: int, rows: int) -> int:
    """The largest 64-bit hash to take if about ``wanted`` of ``rows`` rows are to be drawn by their hashes."""
    return min(2**63 - 1, wanted * 2**64 // max(1, rows) - 2**63)


def fit_tagger(docs: DataFrame, label_col: str = "lang", id_col: str = "doc_id", text_col: str = "text",
               docs_per_language: int = 500, runs_per_language: int = 1500, run_words: int = 25) -> Tagger | None:
    """Train on a bounded sample of the labelled rows of ``docs``; None if there are none.

    Per language about ``docs_per_language`` documents are drawn by a hash of
    their id, whole, and of their runs of ``run_words`` words
    ``runs_per_language``, again by hash.
    """
    docs = docs.where(F.col(label_col).isNotNull() & F.col(text_col).isNotNull())
    counts = {r[0]: r[1] for r in docs.groupBy(label_col).count().collect()}
    if not counts:
        return None
    most = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, share_of_hashes(docs_per_language, n))])
    drawn = docs.where(F.xxhash64(id_col, F.lit("sample")) <= most[F.col(label_col)])
    words = F.split(F.trim(text_col), r"[\x20\x09-\x0D]+")
    runs = drawn.select(F.col(label_col).alias("label"), words.alias("w")).select(
        "label", F.explode(F.transform(F.sequence(F.lit(0), F.floor((F.size("w") - 1) / run_words).cast("int")),
                                       lambda i: F.array_join(F.slice("w", i * run_words + 1, run_words), " "))).alias("run"))
    first = Window.partitionBy("label").orderBy(F.xxhash64("run"), "run")
    sample = sorted(map(tuple, runs.withColumn("n", F.row_number().over(first)).where(F.col("n") <= runs_per_language)
                        .select("label", "run").collect()))
    return train([x[1] for x in sample], [x[0] for x in sample])


def tag_documents(docs: DataFrame, model: Tagger | None, keep: Sequence[str] = ("doc_id",), text_col: str = "text",
                  words_at_once: int = 1_000_000) -> DataFrame:
    """Language and code-switching of every text of ``docs``.

    Columns: those of ``keep``, ``lang_pred``, ``score`` (the language's share of
    the words) and ``stretches``, the runs of words of one language in order.
    Null texts and texts without a letter get ``und``, score 0 and no
    stretches; so do all texts if there is no model.  Equal shares go to the
    language that sorts first.  Repeated rows are tagged once each.
    """
    stretch = T.StructType([T.StructField("lang", T.StringType()), T.StructField("words", T.LongType())])
    schema = T.StructType([
        *[docs.schema[c] for c in keep], T.StructField("lang_pred", T.StringType()),
        T.StructField("score", T.DoubleType()), T.StructField("stretches", T.ArrayType(stretch))])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for rows in _portions(batch, words_at_once):
                yield pa.RecordBatch.from_arrays([*rows.columns[1:], *_tag(rows.column(0), shared.value)], schema.names)

    # The text comes first, under a name of its own, whether or not it is kept.
    return docs.select(F.col(text_col).alias("_text"), *keep).mapInArrow(run, schema)


def _portions(batch: pa.RecordBatch, words: int):
    """Rows of a batch in portions of about as many words, five bytes reckoned for each."""
    size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(0)), 0).to_numpy(zero_copy_only=False)) // (5 * words)
    cuts = [0, *(np.flatnonzero(np.diff(size)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch[a:b]


def _tag(texts: pa.Array, model: Tagger | None) -> list[pa.Array]:
    n = len(texts)
    starts, number, words = split_words(texts)
    names = np.array([*(model.languages if model else ()), UNKNOWN], object)
    if model:
        scores, real = word_scores(words, model)
        kept = np.flatnonzero(real[number])  # words without a letter say nothing and are passed over
        starts, number = np.searchsorted(kept, starts), number[kept]
        chance = word_probabilities(scores[number], starts, model.moves)
    else:
        starts, chance = np.zeros(n + 1, np.int64), np.zeros((0, 1), np.float32)
    total, text = np.diff(starts), np.repeat(np.arange(n), np.diff(starts))
    share = np.stack([np.bincount(text, c, n) for c in chance.T], axis=1) / np.maximum(total, 1)[:, None]
    best = np.where(total > 0, share.argmax(axis=1), len(names) - 1)
    score = np.where(total > 0, np.minimum(share.max(axis=1), 1), 0)
    each = chance.argmax(axis=1)
    first = np.flatnonzero(np.concatenate([[True], (np.diff(each) != 0) | (np.diff(text) != 0)])) if len(each) else np.empty(0, np.int64)
    stretches = pa.StructArray.from_arrays(
        [pa.array(names[each[first]], pa.string()), pa.array(np.diff(np.append(first, len(each))), pa.int64())], ["lang", "words"])
    offsets = pa.array(np.searchsorted(first, starts), pa.int32())
    return [pa.array(names[best], pa.string()), pa.array(score, pa.float64()), pa.ListArray.from_arrays(offsets, stretches)]


def held_out(folds: int, id_col: str = "doc_id") -> Column:
    """Whether a row belongs to the fold that no model learns from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == 0, F.lit(False))


def identify(docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Languages of ``docs`` by a tagger that four fifths of its labelled rows train."""
    return tag_documents(docs, fit_tagger(docs.where(~held_out(5))), keep)


def run_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document of ``data_dir``, and whether its fold was held out of training."""
    found = identify(spark.read.parquet(table_path(data_dir, "documents")))
    return found.select("doc_id", held_out(5).alias("held_out"), "lang_pred", "score", "stretches")
