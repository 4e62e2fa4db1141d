"""Columnar text helpers shared by the corpus operators.

Tasks read texts as Arrow columns and hash all words of a slice at once.
A slice holds about a megabyte of text, so memory does not grow with the
partition. A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ratecraft.session import stored

__all__ = ["ALPHANUMERIC", "LINES", "LOWER", "SLICE_BYTES", "SPACED", "WORDS_AND_MARKS", "few_rows", "mix",
           "owners", "shingles", "slices", "stored", "tokens"]

SLICE_BYTES = 1 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Byte classes: 0 separates tokens; a change of class also ends a token.
SPACED = np.ones(256, np.uint8)
SPACED[[32, *range(9, 14)]] = 0
LINES = np.ones(256, np.uint8)
LINES[10] = 0
ALPHANUMERIC = np.zeros(256, np.uint8)
ALPHANUMERIC[[*range(48, 58), *range(97, 123), *range(128, 256)]] = 1
WORDS_AND_MARKS = np.full(256, 2, np.uint8)
WORDS_AND_MARKS[[*range(48, 58), *range(65, 91), 95, *range(97, 123), *range(128, 256)]] = 1
WORDS_AND_MARKS[[32, *range(9, 14)]] = 0

_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes evenly over all bits."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def few_rows(batches: Iterable[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that what a task makes of one stays small."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
        del batch
        pa.default_memory_pool().release_unused()


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple]:
    """Yield (first row, end row, bytes, text offsets) for runs of whole texts."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    n = len(texts)
    if not n:
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < n:
        end = int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1
        end = min(n, max(row + 1, end))
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def tokens(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray):
    """Hash every token of the texts.

    Returns the tokens' hashes, first and end bytes, and for each text the
    number of the first token at or after its start (one entry more than texts).
    """
    if not len(data):
        none = np.empty(0, np.int64)
        return none.astype(np.uint64), none, none, np.zeros(len(offsets), np.int64)
    kind = classes[data]
    edge = np.empty(len(data) + 1, bool)
    np.not_equal(kind[1:], kind[:-1], out=edge[1:-1])
    edge[0] = True
    edge[offsets] = True
    edges = np.flatnonzero(edge)
    starts, lengths = edges[:-1], np.diff(edges)
    power = np.cumprod(np.full(int(lengths.max()), _BASE, np.uint64))
    place = np.arange(len(data)) - np.repeat(starts, lengths)
    sums = np.add.reduceat((data.astype(np.uint64) + np.uint64(1)) * power[place], starts)
    keep = kind[starts] > 0
    starts, lengths = starts[keep], lengths[keep]
    hashes = mix(sums[keep] + lengths.astype(np.uint64))
    return hashes, starts, starts + lengths, np.searchsorted(starts, offsets)


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` tokens, by its first token."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * _BASE + hashes[k:k + n]
    return mix(out)


def owners(first: np.ndarray) -> np.ndarray:
    """For each token the number of its text."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))
