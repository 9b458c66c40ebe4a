"""Texts of Arrow batches as NumPy bytes, for operators that read every byte."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Bytes of text taken at a time; a longer text is taken alone.
SLICE = 4_000_000
MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)
ODD = np.uint64(0x9E3779B97F4A7C15)


def closed(text: Column) -> Column:
    """``text`` with a line end after it, which keeps words of neighbouring
    texts apart; a null text is empty."""
    return F.concat(F.coalesce(text, F.lit("")), F.lit("\n"))


def slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, offsets of its texts, bytes) for runs of rows in ``column``."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2], dtype=np.uint8)
    at = 0
    while at < len(column):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE, side="right")) - 1)
        yield at, offsets[at : end + 1] - offsets[at], data[offsets[at] : offsets[end]]
        at = end


def eights(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one number; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    return np.ndarray(len(data) + 1, dtype="<u8", buffer=padded, strides=(1,))


def mixed(first: np.ndarray, then: np.ndarray) -> np.ndarray:
    """A hash of two numbers in this order."""
    out = (first ^ (first >> np.uint64(32))) * ODD + then
    return (out ^ (out >> np.uint64(29))) * ODD


def word_hashes(eight: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """A hash of each word's length and its first and last eight bytes.

    Words that differ may share it, so whoever uses it compares the words.
    """
    head = eight[start] & MASKS[np.minimum(length, 8)]
    tail = eight[start + np.maximum(length - 8, 0)] & MASKS[np.minimum(length, 8)]
    return mixed(mixed(head, tail), length.astype(np.uint64))
