"""Packing the tokens of a corpus into windows of equal capacity with little padding.

Documents longer than a window are cut into full windows and a rest.  The
pieces are dealt into groups of about ``GROUP`` by a hash, and each group is
divided among its windows by Karmarkar-Karp differencing: every piece starts as
a partition of its own; the two partitions with the largest imbalance are merged,
the fullest part of one with the emptiest of the other, until one is left.  Its
parts are the windows.  If any exceeds the capacity, one window is added and the
group is divided anew.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.llm.encode import append_id, encoder
from marketspark.llm.words import blocks
from marketspark.session import stored

GROUP = 1000


def divide(sizes: np.ndarray, parts: int) -> np.ndarray:
    """The part (0 to ``parts`` - 1) of each piece, with sums of sizes as equal as differencing makes them."""
    heap = []
    for i, size in enumerate(sizes.tolist()):
        sums = np.zeros(parts, np.int64)
        sums[-1] = size
        heap.append((-size, i, sums, i))
    heapq.heapify(heap)
    number = len(heap)
    while len(heap) > 1:
        _, _, a, left = heapq.heappop(heap)
        _, _, b, right = heap[0]
        sums = a + b[::-1]
        order = np.argsort(sums, kind="stable")
        sums = sums[order]
        heapq.heapreplace(heap, (int(sums[0] - sums[-1]), number, sums, (left, right, order)))
        number += 1
    out = np.zeros(len(sizes), np.int64)
    todo = [(heap[0][3], np.arange(parts))] if heap else []
    while todo:
        node, names = todo.pop()
        if isinstance(node, int):
            out[node] = names[-1]
            continue
        left, right, order = node
        merged = np.empty(parts, np.int64)
        merged[order] = names
        todo += [(left, merged), (right, merged[::-1])]
    return out


def windows(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The window of each piece (none above ``capacity``), in as few windows as differencing can fill."""
    full = sizes >= capacity
    out = np.empty(len(sizes), np.int64)
    out[full] = np.arange(full.sum())
    rest = sizes[~full]
    count = max(1, -(-int(rest.sum()) // capacity))
    while len(rest):
        part = divide(rest, count)
        if np.bincount(part, rest).max() <= capacity:
            out[~full] = full.sum() + part
            break
        count += 1
    return out


PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """The documents' token ids cut into pieces of at most ``capacity``.

    ``start`` counts the document's ids before the piece, ``doc_tokens`` all of
    them with the closing ``end_id``.  Null and empty texts have that id alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        for block in blocks(batches, "text"):
            ids, bounds = append_id(*encode.encode(block.column("text")), end_id)
            raw = memoryview(ids.astype("<u4").tobytes())
            rows = []
            for doc_id, low, high in zip(block.column("doc_id").to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                for at in range(low, high, capacity):
                    to = min(at + capacity, high)
                    rows.append((doc_id, at - low, to - at, zlib.crc32(raw[4 * at : 4 * to]), high - low))
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows, strict=True)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def pack(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 4096) -> DataFrame:
    """Every piece of every document with its ``sequence_id`` and its ``offset`` there.

    Sequences hold at most ``capacity`` ids; offsets are gapless from 0.  Rows
    that repeat an id are packed each on its own; an empty table gives no rows.
    """
    pieces = stored(token_pieces(docs, tokenizer, end_id, capacity), "pieces")
    groups = max(1, -(-pieces.count() // GROUP))

    def place(group: pa.Table) -> pa.Table:
        group = group.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        length = group["length"].to_numpy()
        part = windows(length, capacity)
        order = np.argsort(part, kind="stable")
        before = np.cumsum(length[order]) - length[order]
        offset = np.empty(len(part), np.int64)
        offset[order] = before - before[np.searchsorted(part[order], part[order])]
        names = pa.array((group["bucket"].to_numpy() << 32) + part)
        return group.drop_columns(["bucket"]).append_column("sequence_id", names).append_column("offset", pa.array(offset))

    bucket = F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups))
    return pieces.withColumn("bucket", bucket).groupBy("bucket").applyInArrow(place, f"{PIECES}, sequence_id long, offset long")
