"""Hashes of the words of whole Arrow batches, without a Python string each.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form
feed and carriage return.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

FACTOR = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
STEP_BYTES = 1_000_000
_WHITE = np.zeros(256, bool)
_WHITE[[32, 9, 10, 11, 12, 13]] = True
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``FACTOR`` and of its inverse, modulo 2**64."""
    global _powers
    if len(_powers[0]) < size:
        out = []
        for base in (FACTOR, INVERSE):
            powers = np.full(size * 5 // 4, base, np.uint64)
            powers[0] = 1
            out.append(np.multiply.accumulate(powers))
        _powers = tuple(out)
    return _powers[0][:size], _powers[1][:size]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _spans(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for each span, the same at every place."""
    up, down = _tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return mixed((sums[end] - sums[start]) * down[start])


def word_hashes(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in a row, and the number of words of each text.

    Works on about ``STEP_BYTES`` of text at a time (a longer text alone)."""
    text = pc.fill_null(text, "").cast(pa.large_string())
    if not len(text):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    offsets = np.frombuffer(text.buffers()[1], np.int64)[text.offset:text.offset + len(text) + 1]
    data = np.frombuffer(text.buffers()[2] or b"", np.uint8)
    hashes, counts, at = [], [], 0
    while at < len(text):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + STEP_BYTES, side="right")) - 1)
        part = offsets[at:to + 1]
        found = _hash_texts(data[part[0]:part[-1]], part - part[0])
        hashes.append(found[0])
        counts.append(found[1])
        at = to
    return np.concatenate(hashes), np.concatenate(counts)


def _hash_texts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets) - 1, np.int64)
    inside = ~_WHITE[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    counts = np.diff(np.searchsorted(start, offsets))
    return _spans(data.astype(np.uint64) + np.uint64(1), start, end), counts


def window_hashes(words: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``words`` where ``size`` words of one text begin, and the hash
    of those words."""
    ends = np.repeat(np.cumsum(counts), counts)
    start = np.flatnonzero(np.arange(len(words)) + size <= ends)
    return start, _spans(words, start, start + size)
