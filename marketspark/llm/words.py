"""Words of a batch of texts as numpy arrays, without a Python object per word.

A batch of texts is one run of UTF-8 bytes.  Words are runs of bytes between
ASCII white space (``[\\x20\\x09-\\x0D]``) that do not cross texts.  A word's key
is a 64-bit hash of its bytes, computed from running sums, so the cost per
word does not depend on Python.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 21  # text bytes handled at once inside a task
_SPAN = 1 << 19
_BASE = 0x9E3779B97F4A7C1B  # 3 modulo 8, so 1 - _BASE has a single factor 2
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_BYTE_FOLDED = _BYTE.copy()
_BYTE_FOLDED[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base % 2**64, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS: tuple[np.ndarray, np.ndarray] | None = None


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, at least ``n`` of each."""
    global _POWERS
    if n > _SPAN:
        return _powers(_BASE, n), _powers(pow(_BASE, -1, 2**64), n)
    if _POWERS is None:
        _POWERS = _powers(_BASE, _SPAN), _powers(pow(_BASE, -1, 2**64), _SPAN)
    return _POWERS


def span_keys(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold: bool = False) -> np.ndarray:
    """64-bit keys of the byte spans ``[start, end)``, which are in order and do not overlap.

    With ``fold``, A-Z count as a-z.  An empty span has a key of its own.
    """
    out = np.empty(len(start), np.uint64)
    table = _BYTE_FOLDED if fold else _BYTE
    at = 0
    while at < len(start):
        low = start[at]
        to = max(at + 1, int(np.searchsorted(end, low + _SPAN - 1, "right")))
        size = int(end[to - 1] - low)
        power, inverse = _power_tables(size + 1)
        total = np.zeros(size + 1, np.uint64)
        np.cumsum(table[data[low : low + size]] * power[:size], out=total[1:])
        s, e = start[at:to] - low, end[at:to] - low
        out[at:to] = (total[e] - total[s]) * inverse[s] + (e - s).astype(np.uint64)
        at = to
    return mix(out)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts (null: empty) and the n + 1 bounds between texts."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    buffers = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(buffers[1], np.int64 if wide else np.int32)
    bounds = bounds[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] is not None else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


class Words:
    """The words of a batch of texts.

    ``data`` and ``bounds`` are the texts; ``start`` and ``end`` the byte spans
    of the words in order; ``first[i] : first[i + 1]`` the words of text ``i``.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.bounds = text_bytes(texts)
        inside = np.zeros(len(self.data) + 2, bool)
        np.logical_not(_SPACE[self.data], out=inside[1:-1])
        opens = inside[1:-1] & ~inside[:-2]
        closes = inside[1:-1] & ~inside[2:]
        edge = self.bounds[1:-1]
        edge = edge[(edge > 0) & (edge < len(self.data))]
        opens[edge] = inside[edge + 1]
        closes[edge - 1] = inside[edge]
        self.start = np.flatnonzero(opens)
        self.end = np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.start, self.bounds)

    def __len__(self) -> int:
        return len(self.start)

    def keys(self, fold: bool = False) -> np.ndarray:
        return span_keys(self.data, self.start, self.end, fold)

    def text_of(self) -> np.ndarray:
        """The index of the text that holds each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.first))


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(code of each key, position of the first key with each code)."""
    import pandas as pd

    codes, found = pd.factorize(keys)
    at = np.empty(len(found), np.int64)
    at[codes[::-1]] = np.arange(len(keys) - 1, -1, -1)
    return codes, at


def spread_runs(offset: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Indexes ``offset[i] .. offset[i] + size[i] - 1`` of every run ``i``, one after another."""
    before = np.cumsum(size) - size
    return np.repeat(offset - before, size) + np.arange(int(size.sum()))


def blocks(batches: Iterator[pa.RecordBatch], column: str, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches whose texts take at most ``limit`` bytes, or one row."""
    for batch in batches:
        _, bounds = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + limit, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to
