"""Packing tokenized documents into training sequences of equal length.

Each task tokenizes the documents of its partition and packs them in groups.
A document's whole sequences are cut off first and stand alone.  What remains
of the documents is dealt over the windows of a group by multiway
differencing (Karmarkar and Karp): the two partial partitions with the
largest imbalance are merged, the fullest window of one with the emptiest of
the other, until one partition is left.  Its windows are nearly equal; what
exceeds the capacity is cut off and fills the windows that have room.

The tasks share nothing, so the work is in proportion to the text, and a
task that is run again gives the same sequences.
"""

from __future__ import annotations

import heapq
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fixtura.sources.feeds import table_path

SEQUENCE_TOKENS = 2048
END_TOKEN = 1
TOKENIZER_FILE = "word_bpe_49k.json"


class _ByteLetters(dict):
    """Characters as the tokenizer's byte alphabet spells them, looked up once each."""

    def __init__(self, spell):
        super().__init__()
        self.spell = spell

    def __missing__(self, code: int) -> str:
        self[code] = self.spell(chr(code))[0][0]
        return self[code]


class WordEncoder:
    """Token ids of texts, as little-endian unsigned 32-bit numbers.

    Tokenizers that drop white space encode each word by itself, so the ids of
    up to ``max_words`` words are remembered; other tokenizers get whole texts.
    """

    def __init__(self, path: str, max_words: int = 400_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.max_words = max_words
        self.known: dict[str, bytes] = {"": b""}
        self.letters = _ByteLetters(pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str)
        self.by_word = self._full("a  Bc,\nd") == self._full("a") + self._full("Bc,") + self._full("d")
        probe = "Überraschung"
        self.by_letter = self.by_word and self._letters(probe.lower()) == self._full(probe)

    def _full(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _letters(self, word: str) -> bytes:
        return np.array([x.id for x in self.tokenizer.model.tokenize(word.translate(self.letters))], "<u4").tobytes()

    def _word(self, word: str) -> bytes:
        """Ids of a new word: plain letters, perhaps with one mark at the end, skip the tokenizer's own normalizing."""
        core, mark = (word[:-1], word[-1]) if word[-1] in ".,;:!?" else (word, "")
        if self.by_letter and core.isalpha() and "Σ" not in core and unicodedata.is_normalized("NFC", core):
            low = core.lower()
            if low.isalpha():
                ids = self.known.get(low) or self._letters(low)
                return ids + self._mark(mark) if mark else ids
        return self._full(word)

    def _mark(self, mark: str) -> bytes:
        if mark not in self.known:
            self.known[mark] = self._full(mark)
        return self.known[mark]

    def encode(self, text: str) -> bytes:
        if not self.by_word:
            return self._full(text)
        words = text.replace("\n", " ").split(" ")
        known = self.known
        try:
            return b"".join([known[w] for w in words])
        except KeyError:
            out = []
            for w in words:
                ids = known.get(w)
                if ids is None:
                    ids = self._word(w)
                    if len(known) < self.max_words:
                        known[w] = ids
                out.append(ids)
            return b"".join(out)


@lru_cache(maxsize=2)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


class Piece(NamedTuple):
    doc: object
    start: int
    ids: bytes
    doc_tokens: int

    @property
    def length(self) -> int:
        return len(self.ids) // 4

    def split(self, n: int) -> tuple[Piece, Piece]:
        """The first ``n`` tokens and the rest."""
        return self._replace(ids=self.ids[: 4 * n]), self._replace(start=self.start + n, ids=self.ids[4 * n :])


def difference(sizes: list[int], windows: int) -> list[list[int]]:
    """Deal items over ``windows`` windows of nearly equal sums; the items' numbers by window.

    Equal imbalances are merged in the order in which they arose, so equal
    input gives an equal result.
    """
    if not sizes:
        return [[] for _ in range(windows)]
    heap = []
    for i, size in enumerate(sizes):
        sums = np.zeros(windows, np.int64)
        sums[0] = size
        heap.append((-size, i, sums, [[i]] + [[] for _ in range(windows - 1)]))
    heapq.heapify(heap)
    made = len(sizes)
    while len(heap) > 1:
        _, _, a, of_a = heapq.heappop(heap)
        _, _, b, of_b = heapq.heappop(heap)
        sums = a + b[::-1]  # sums are kept in falling order: the fullest meets the emptiest
        order = np.argsort(-sums, kind="stable")
        sums = sums[order]
        heapq.heappush(heap, (int(sums[-1] - sums[0]), made, sums, [of_a[k] + of_b[windows - 1 - k] for k in order]))
        made += 1
    return heap[0][3]


def pack_group(pieces: list[Piece], capacity: int) -> list[list[Piece]]:
    """Windows of at most ``capacity`` tokens that hold all ``pieces``, as few as hold them."""
    total, windows = sum(p.length for p in pieces), 1
    while total > windows * capacity:
        windows += 1
    dealt = [[pieces[i] for i in w] for w in difference([p.length for p in pieces], windows)]
    over: list[Piece] = []
    for window in dealt:
        excess = sum(p.length for p in window) - capacity
        while excess > 0:
            longest = max(range(len(window)), key=lambda k: window[k].length)
            kept, cut = window[longest].split(max(0, window[longest].length - excess))
            excess -= cut.length
            over.append(cut)
            window[longest : longest + 1] = [kept] if kept.length else []
    for window in sorted(dealt, key=lambda w: -sum(p.length for p in w)) if over else ():
        room = capacity - sum(p.length for p in window)
        while room and over:
            piece = over.pop()
            if piece.length > room:
                piece, rest = piece.split(room)
                over.append(rest)
            window.append(piece)
            room -= piece.length
    return [w for w in dealt if w]


def _packed(pieces: Iterator[Piece], capacity: int, group_windows: int) -> Iterator[list[list[Piece]]]:
    """Groups of windows; all but the last group fill theirs entirely."""
    full, waiting, tokens = [], [], 0
    for piece in pieces:
        while piece.length >= capacity:
            whole, piece = piece.split(capacity)
            full.append([whole])
        if len(full) >= group_windows:
            yield full
            full = []
        if not piece.length:
            continue
        tokens += piece.length
        if tokens < group_windows * capacity:
            waiting.append(piece)
            continue
        last, rest = piece.split(piece.length - (tokens - group_windows * capacity))
        yield pack_group([*waiting, last], capacity)
        waiting, tokens = [rest] if rest.length else [], rest.length
    yield full + (pack_group(waiting, capacity) if waiting else [])


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS, end_token: int = END_TOKEN,
                   group_windows: int = 32, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack the token ids of ``docs`` into sequences of at most ``capacity`` tokens; one row per piece.

    Columns: the document's id, ``start`` (its tokens before the piece),
    ``length``, ``ids`` (little-endian unsigned 32-bit numbers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (place in the sequence).
    Every document ends in ``end_token``; null and empty texts are that token
    alone.  Repeated rows are packed once each.  Only the last sequence of a
    partition can have room left.  Other columns are not read.
    """
    def run(batches):
        encoder, end = _encoder(tokenizer_file), np.array([end_token], "<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 33

        def pieces():
            for batch in batches:
                for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                    ids = encoder.encode(text.as_py() or "") + end
                    yield Piece(doc, 0, ids, len(ids) // 4)

        for windows in _packed(pieces(), capacity, group_windows):
            rows = []
            for window in windows:
                offset = 0
                for p in window:
                    rows.append((p.doc, p.start, p.length, p.ids, p.doc_tokens, sequence, offset))
                    offset += p.length
                sequence += 1
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds, strict=True)], names)

    from pyspark.sql.pandas.types import to_arrow_type

    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType)] + [
        T.StructField(n, T.BinaryType() if n == "ids" else T.LongType())
        for n in ("start", "length", "ids", "doc_tokens", "sequence_id", "offset")])
    names, kinds = schema.names, [to_arrow_type(f.dataType) for f in schema]
    return docs.select(id_col, text_col).mapInArrow(run, schema)


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """The packed pieces of ``docs`` with a checksum in place of their token ids."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_documents(docs, file).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def run_packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents of ``data_dir`` packed into training sequences."""
    return packed_pieces(spark.read.parquet(table_path(data_dir, "documents")))
