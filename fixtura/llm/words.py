"""Whole Arrow batches of texts cut into words at once."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b" \t\n\x0b\x0c\r"


class Words(NamedTuple):
    """The words of some texts in order, the row of each, and the number of its piece; pieces never cross rows."""

    text: pa.Array
    row: np.ndarray
    piece: np.ndarray


def cut_words(texts: pa.Array, gaps: bytes = SPACES, ends: bytes = b"", lower: bool = False) -> Words:
    """Words of ``texts``: stretches without the ASCII characters ``gaps`` and ``ends``, which also end a piece.

    Null texts have no words.  ``lower`` turns A-Z into a-z and leaves other letters as they are.
    """
    kind, letter = np.zeros(256, np.uint8), np.arange(256, dtype=np.uint8)
    kind[list(gaps)], kind[list(ends)] = 1, 2
    if lower:
        letter[65:91] += 32
    whole = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = whole.buffers()
    start = np.frombuffer(offsets, np.int64)[whole.offset : whole.offset + len(whole) + 1] if len(whole) else np.zeros(1, np.int64)
    letters = np.frombuffer(data, np.uint8)[start[0] : start[-1]] if data is not None else np.empty(0, np.uint8)
    start = start - start[0]
    kinds = kind[letters]
    inside = kinds == 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begin = start[:-1][np.diff(start) > 0]
    first[begin] = inside[begin]
    at = np.flatnonzero(first)
    row = np.searchsorted(start, at, side="right") - 1
    lengths = np.add.reduceat(inside, at, dtype=np.int64) if len(at) else np.empty(0, np.int64)
    spelled = pa.StringArray.from_buffers(len(at), pa.py_buffer(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)), pa.py_buffer(letter[letters[inside]]))
    ended = np.searchsorted(np.flatnonzero(kinds == 2), at) if ends else np.zeros(len(at), np.int64)
    new = np.concatenate([[True], (np.diff(row) != 0) | (np.diff(ended) != 0)])[: len(at)]
    return Words(spelled, row, np.cumsum(new))


def portions(batch: pa.RecordBatch, most_bytes: int = 16_000_000) -> Iterator[pa.RecordBatch]:
    """Rows of a batch, whose first column is the text, in portions of about as many bytes or single longer rows."""
    size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(0)), 0).to_numpy(zero_copy_only=False).astype(np.int64)) // most_bytes
    cuts = [0, *(np.flatnonzero(np.diff(size)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch[a:b]
