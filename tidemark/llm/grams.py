"""Character n-grams of many texts at once, as NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are worked on at once; a longer text is taken alone.
PIECE_BYTES = 2_000_000


def pieces(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of rows with about ``PIECE_BYTES`` of text each."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts):
        limit = (ends[at - 1] if at else 0) + PIECE_BYTES
        to = max(at + 1, int(np.searchsorted(ends, limit, "right")))
        yield at, to
        at = to


def points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All code points of the texts in a row, and the number of them in each text."""
    sizes = pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    joined = "".join(t for t in texts.to_pylist() if t)
    return np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32), sizes


@cache
def letters() -> np.ndarray:
    """For each code point its lower case if it is a letter, else 0."""
    table = np.zeros(0x110000, np.uint32)
    for i in range(0x110000):
        if (c := chr(i)).isalpha():
            table[i] = ord(low) if len(low := c.lower()) == 1 else i
    return table


def runs(ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of a sorted array and where each begins."""
    if not len(ordered):
        return ordered, np.zeros(0, np.int64)
    starts = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
    return ordered[starts], starts


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each key once, with the sum of its counts."""
    order = np.argsort(keys, kind="stable")
    found, starts = runs(keys[order])
    return found, np.add.reduceat(counts[order], starts, axis=0) if len(starts) else counts[:0]
