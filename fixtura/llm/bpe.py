"""Byte-pair encoding by way of a table of distinct words, and decoding by way of a table of pieces.

A tokenizer treats every word by itself, and a corpus has far fewer distinct
words than words.  Texts are split in Spark.  Blocks of texts number their
words, so that a text becomes a short list of numbers and each word leaves its
block once.  The words of all blocks meet in one table sorted by word, where
each distinct word is encoded once; its ids are joined back to the blocks that
asked, and there take the positions of the numbers.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from fixtura.sources.feeds import table_path

TOKENIZER_FILE = "byte_bpe_50k.json"
# How the tokenizer splits a text, with spaces and letters of all scripts.
WORD = r"(?U)'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
BLOCK_WORDS = 4_000_000
TABLE_WORDS = 250_000
PACKED = "block long, packed binary"


@lru_cache(maxsize=2)
def _tokenizer(path: str):
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def split_text(text: Column, special: list[str]) -> Column:
    """The words that the tokenizer encodes one by one.

    A text with a special token, or with a character newer than the letters
    that Java knows, stays whole; the tokenizer then splits it.
    """
    whole = text.rlike("|".join([r"\p{Cn}", *(re.sub(r"(\W)", r"\\\1", s) for s in special)]))
    return (F.when(F.coalesce(text, F.lit("")) == "", F.array().cast("array<string>"))
            .when(whole, F.array(text)).otherwise(F.regexp_extract_all(text, F.lit(WORD), F.lit(0))))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, int, pa.Array, np.ndarray]]:
    """Rows in blocks of bounded size: the rows, the block's key, its distinct words and all its words as numbers.

    The key is made of the block's words, so blocks that are read again get it again.  Frequent words have small numbers.
    """
    for batch in batches:
        ends = np.cumsum(pc.list_value_length(batch.column(0)).to_numpy(zero_copy_only=False)) // BLOCK_WORDS
        cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b == a:
                continue
            rows = batch[a:b]
            coded = pc.dictionary_encode(rows.column(0).flatten())
            number = coded.indices.to_numpy()
            order = np.argsort(-np.bincount(number, minlength=len(coded.dictionary)), kind="stable")
            rank = np.empty(len(order), np.uint32)
            rank[order] = np.arange(len(order))
            number, words = rank[number], coded.dictionary.take(pa.array(order))
            lengths = pc.list_value_length(rows.column(0)).to_numpy()
            yield rows, _key(words, number, lengths), words, number
            pa.default_memory_pool().release_unused()


def _key(words: pa.Array, number: np.ndarray, lengths: np.ndarray) -> int:
    import xxhash

    h = xxhash.xxh3_64(number.tobytes())
    h.update(lengths.tobytes())
    offsets, letters = words.buffers()[1:]
    h.update(memoryview(offsets)[: 4 * len(words) + 4])
    h.update(memoryview(letters or b"")[: pc.sum(pc.binary_length(words)).as_py() or 0])
    return h.intdigest() - 2**63


def encode_texts(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text, as little-endian unsigned 32-bit numbers: columns ``id_col`` and ``ids``.

    Special tokens in a text become their own ids; none are added.  Null and
    empty texts have no ids, and repeated rows are encoded alike.  Other
    columns are not read.  ``docs`` is read twice and has to give the same
    rows each time, as stored tables do; if it does not, the job fails.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        special = [t["content"] for t in json.load(f)["added_tokens"]]
    split = docs.select(split_text(F.col(text_col), special).alias("words"), F.col(id_col).alias("id"))

    def list_words(batches):
        for _, block, words, _ in _blocks(batches):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(words), block)), pa.array(np.arange(len(words)), pa.int32()), words], ["block", "number", "word"])

    def number_words(batches):
        for rows, block, _, number in _blocks(batches):
            numbers = pa.ListArray.from_arrays(_offsets(pc.list_value_length(rows.column(0))), pa.array(number))
            yield _packed([block], [pa.record_batch([rows.column(1), numbers], ["id", "numbers"])])

    def encode(batches):
        tokenizer = _tokenizer(tokenizer_file)
        for words in _gathered(batches, TABLE_WORDS):
            distinct = pc.dictionary_encode(words["word"].combine_chunks())
            each = distinct.dictionary
            found = pa.concat_arrays([pa.array([x.ids for x in tokenizer.encode_batch_fast(each[i : i + 10_000].to_pylist(), add_special_tokens=False)], pa.list_(pa.uint32()))
                                      for i in range(0, len(each), 10_000)])
            answers = pa.record_batch([words["number"].combine_chunks(), found.take(distinct.indices)], ["number", "ids"])
            block = words["block"].to_numpy()
            order = np.lexsort((words["number"].to_numpy(), block))
            cuts = [0, *(np.flatnonzero(np.diff(block[order])) + 1).tolist(), len(order)]
            yield _packed(block[order[cuts[:-1]]], [answers.take(pa.array(order[a:b])) for a, b in zip(cuts, cuts[1:])])
            pa.default_memory_pool().release_unused()

    words = split.mapInArrow(list_words, "block long, number int, word string").repartition("word").sortWithinPartitions("word")
    answers, texts = words.mapInArrow(encode, PACKED), split.mapInArrow(number_words, PACKED)
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("ids", T.BinaryType())])
    return texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(lambda t, a: _put_ids(t, a, to_arrow_schema(schema)), schema)


def _offsets(lengths: pa.Array) -> pa.Array:
    return pa.array(np.concatenate([[0], np.cumsum(lengths.to_numpy())]), pa.int32())


def _gathered(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """The batches joined to tables of at least so many rows; only the last may have fewer."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(x.num_rows for x in waiting) >= rows:
            yield pa.Table.from_batches(waiting)
            waiting = []
    if any(x.num_rows for x in waiting):
        yield pa.Table.from_batches(waiting)


def _packed(blocks: Sequence[int], parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    """One row per part, compressed, as the shuffle moves them."""
    out = []
    for part in parts:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, part.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
            writer.write_batch(part)
        out.append(sink.getvalue().to_pybytes())
    return pa.record_batch([pa.array(blocks, pa.int64()), pa.array(out, pa.binary())], ["block", "packed"])


def _unpacked(rows: pa.Table) -> Iterator[pa.Table]:
    for packed in rows["packed"]:
        yield pa.ipc.open_stream(packed.as_buffer()).read_all()


def _put_ids(texts: pa.Table, answers: pa.Table, schema: pa.Schema) -> pa.Table:
    """The texts of one block with ids in place of their words' numbers."""
    found = [*_unpacked(answers)]
    ids = pa.concat_tables(found).combine_chunks() if found else pa.table({"number": pa.array([], pa.int32()), "ids": pa.array([], pa.list_(pa.uint32()))})
    number = ids["number"].to_numpy()
    place = np.full(int(number.max(initial=-1)) + 1, -1, np.int32)
    place[number] = np.arange(len(number))
    out, encoded = [], pa.concat_arrays(ids["ids"].chunks)
    del found, ids
    for rows in _unpacked(texts):
        if (place < 0).any() or pc.max(rows["numbers"].combine_chunks().values).as_py() not in (None, len(place) - 1):
            raise RuntimeError("the texts changed while they were read; store them first")
        for part in rows.to_batches(max_chunksize=500):  # a few texts at a time, as their ids take several copies
            each = encoded.take(pa.array(place[part.column(1).flatten().to_numpy()]))
            ends = _offsets(pc.list_value_length(each)).to_numpy()[_offsets(pc.list_value_length(part.column(1))).to_numpy()]
            whole = pa.Array.from_buffers(pa.binary(), part.num_rows, [None, pa.py_buffer(ends * np.int32(4)), each.values.buffers()[1]])
            out.append(pa.table([part.column(0), whole], schema=schema))
    pa.default_memory_pool().release_unused()
    return pa.concat_tables(out) if out else schema.empty_table()


def pieces(tokenizer_file: str) -> pa.Array:
    """The bytes of every id of a byte-level tokenizer, in the order of the ids; none for an id that is free."""
    # Printable bytes are written as themselves, the others as the characters from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
    vocabulary = _tokenizer(tokenizer_file).get_vocab(with_added_tokens=True)
    out = [b""] * (max(vocabulary.values()) + 1)
    for piece, i in vocabulary.items():
        out[i] = bytes(letters[c] for c in piece) if all(c in letters for c in piece) else piece.encode()
    return pa.array(out, pa.large_binary())


def decode_ids(encoded: DataFrame, tokenizer_file: str, ids_col: str = "ids") -> DataFrame:
    """``encoded`` with the ``decoded`` text of its ids, special tokens included.

    Ids meet their pieces in every task, as the table of pieces is as small as
    the vocabulary.  Bytes that are no UTF-8 become U+FFFD; ids without a piece
    and null ids give nothing.
    """
    schema = T.StructType([*encoded.drop("decoded").schema, T.StructField("decoded", T.StringType())])
    shared = encoded.sparkSession.sparkContext.broadcast(pieces(tokenizer_file))

    def run(batches):
        table = pa.concat_arrays([shared.value, pa.array([b""], pa.large_binary())])
        for batch in batches:
            for a in range(0, batch.num_rows, 1000):
                rows = batch[a : a + 1000]
                ids = pc.fill_null(rows.column(0), b"").cast(pa.large_binary())
                start = np.concatenate([[0], np.cumsum(pc.binary_length(ids).to_numpy() // 4)])
                joined = np.frombuffer(b"".join(ids.to_pylist()), "<u4")
                found = table.take(pa.array(np.minimum(joined, len(table) - 1)))
                ends = np.concatenate([[0], np.cumsum(pc.binary_length(found).to_numpy())])[start]
                text = pa.Array.from_buffers(pa.large_binary(), rows.num_rows, [None, pa.py_buffer(ends), found.buffers()[2]])
                try:
                    text = text.cast(pa.string())
                except pa.ArrowInvalid:
                    text = pa.array([t.decode("utf-8", "replace") for t in text.to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([*rows.columns[1:], text], schema.names)

    return encoded.select(F.col(ids_col).alias("_ids"), *schema.names[:-1]).mapInArrow(run, schema)


def run_token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text of ``data_dir`` encoded and decoded again, with checksums of both."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return decode_ids(encode_texts(docs, file), file).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
