"""Token ids of a corpus in grammar-compressed shards that any document can be read from alone.

A shard is a run of documents in id order.  Its ids are compressed by Re-Pair:
pairs of neighbouring symbols that occur often are replaced by new symbols,
again and again, and each new symbol's rule (its pair) and the number of ids it
stands for are stored beside the symbols.  No rule reaches across the end of a
document, so a document starts at a symbol, found by adding up lengths.

The shards are rows of a Parquet table, which keeps them readable from any
store that Spark reads and leaves no partial shard behind when a task is lost:

- ``part``, ``shard``: the writing task's partition and the shard's number in it
- ``before``: ids of the partition's earlier shards
- ``doc_ids``, ``sizes``: the documents and their numbers of ids
- ``base``: the first rule's symbol; lower symbols are ids
- ``rules``: pairs of symbols, ``lengths``: ids under each rule (unsigned 32-bit)
- ``symbols``: the compressed ids, ``width`` bytes each; all little-endian
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.llm.encode import append_id, encoder
from marketspark.llm.order import part_offsets
from marketspark.llm.words import blocks, spread_runs

SHARD_IDS = 1 << 21
ROUNDS = 8
LEAST_GAIN = 0.01  # a round that removes a smaller share of the symbols is the last
LEAST_USES = 24  # a rule costs 12 bytes and saves 2 each time it is used
_SLOT_BITS = 20

SHARD_SCHEMA = (
    "part long, shard long, before long, doc_ids array<long>, sizes array<long>, "
    "base long, rules binary, lengths binary, width int, symbols binary"
)


def _slots(pair: np.ndarray) -> np.ndarray:
    """A hash slot for each pair; the top bits of one product are even enough to count by."""
    return ((pair ^ pair >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)


def _frequent_pairs(pair: np.ndarray, slot: np.ndarray, open_: np.ndarray, most: int, least: int) -> np.ndarray:
    """Up to ``most`` pairs that occur ``least`` times or more, most frequent first.

    One pair stands for each hash slot; a frequent pair left out this time can
    stand for its slot in a later round, when the other has been replaced.
    """
    holder = np.zeros(1 << _SLOT_BITS, np.uint64)
    holder[slot[open_]] = pair[open_]
    uses = np.bincount(slot[open_ & (holder[slot] == pair)], minlength=len(holder))
    often = np.flatnonzero(uses >= least)
    return holder[often[np.argsort(-uses[often], kind="stable")][:most]]


def compress(ids: np.ndarray, end_id: int, base: int, most_rules: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(symbols, rules, lengths) of ``ids``; rule ``i`` is symbol ``base + i``."""
    symbols = np.asarray(ids, np.uint32)
    rules, lengths = np.zeros((0, 2), np.uint32), np.ones(base, np.uint32)
    for _ in range(ROUNDS):
        if len(symbols) < 2 or len(rules) >= most_rules:
            break
        left, right = symbols[:-1], symbols[1:]
        pair = left.astype(np.uint64) << np.uint64(32) | right
        slot = _slots(pair)
        chosen = _frequent_pairs(pair, slot, (left != end_id) & (right != end_id), most_rules - len(rules), LEAST_USES)
        if not len(chosen):
            break
        holder = np.zeros(1 << _SLOT_BITS, np.uint64)
        rule = np.zeros(1 << _SLOT_BITS, np.uint32)
        chosen_slot = _slots(chosen)
        holder[chosen_slot] = chosen
        rule[chosen_slot] = base + len(rules) + np.arange(len(chosen))
        hit = np.flatnonzero((rule[slot] > 0) & (holder[slot] == pair))
        # Hits in a row overlap: every second one is taken.
        opens = np.flatnonzero(np.diff(hit, prepend=-2) > 1)
        in_run = np.arange(len(hit)) - np.repeat(opens, np.diff(opens, append=len(hit)))
        hit = hit[in_run % 2 == 0]
        symbols = symbols.copy()
        symbols[hit] = rule[slot[hit]]
        keep = np.ones(len(symbols), bool)
        keep[hit + 1] = False
        symbols = symbols[keep]
        new = np.stack([chosen >> np.uint64(32), chosen & np.uint64(0xFFFFFFFF)], 1).astype(np.uint32)
        gain = len(hit) / (len(symbols) + len(hit))
        lengths = np.concatenate([lengths, lengths[new].sum(1, dtype=np.uint32)])
        rules = np.concatenate([rules, new])
        if gain < LEAST_GAIN:
            break
    return symbols, rules, lengths[base:]


def expand(symbols: np.ndarray, rules: np.ndarray, lengths: np.ndarray, base: int) -> np.ndarray:
    """The ids that ``symbols`` stand for."""
    size = np.concatenate([np.ones(base, np.int64), lengths.astype(np.int64)])
    under = [None] * len(rules)
    one = np.arange(base, dtype="<u4").tobytes()
    text = lambda s: one[4 * s : 4 * s + 4] if s < base else under[s - base]
    for i, (left, right) in enumerate(rules.tolist()):
        under[i] = text(left) + text(right)
    pool = np.frombuffer(one + b"".join(under), "<u4")
    symbols = symbols.astype(np.int64)
    return pool[spread_runs((np.cumsum(size) - size)[symbols], size[symbols])]


def _arrays(shard: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    return (
        np.frombuffer(shard["symbols"], f"<u{shard['width']}"),
        np.frombuffer(shard["rules"], "<u4").reshape(-1, 2),
        np.frombuffer(shard["lengths"], "<u4"),
        shard["base"],
    )


def ids_between(shard: dict, start: int, end: int) -> np.ndarray:
    """Ids ``start`` to ``end`` (exclusive) of a shard, expanding only the symbols that cover them."""
    symbols, rules, lengths, base = _arrays(shard)
    size = np.concatenate([np.ones(base, np.int64), lengths])[symbols]
    upto = np.cumsum(size)
    low, high = np.searchsorted(upto, start, "right"), np.searchsorted(upto, end, "left") + 1
    skipped = start - (upto[low - 1] if low else 0)
    return expand(symbols[low:high], rules, lengths, base)[skipped : skipped + end - start]


def write_token_files(
    docs: DataFrame, location: str, tokenizer: str, end_id: int, shard_ids: int = SHARD_IDS
) -> None:
    """Encode ``doc_id`` and ``text`` of ``docs`` and write the shards to the new folder ``location``.

    Documents follow each other in ascending ``doc_id`` over partitions and
    shards (null ids first, equal ids next to each other), each ended by
    ``end_id``.  Null and empty texts have that id alone.  A shard is closed
    once it has ``shard_ids`` ids; one long document may exceed that.
    """

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        base = encode.tokenizer.get_vocab_size(with_added_tokens=True)
        schema = pa.schema([
            ("part", pa.int64()), ("shard", pa.int64()), ("before", pa.int64()),
            ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("base", pa.int64()),
            ("rules", pa.binary()), ("lengths", pa.binary()), ("width", pa.int32()), ("symbols", pa.binary()),
        ])
        part, number, before = TaskContext.get().partitionId(), 0, 0
        names, sizes, ids, held = [], [], [], 0

        def close() -> pa.RecordBatch:
            narrow = base < 1 << 16
            symbols, rules, lengths = compress(np.concatenate(ids), end_id, base, (1 << 16) - base if narrow else 1 << 16)
            width = 2 if narrow else 4
            row = {
                "part": part, "shard": number, "before": before, "doc_ids": names, "sizes": sizes, "base": base,
                "rules": rules.astype("<u4").tobytes(), "lengths": lengths.astype("<u4").tobytes(),
                "width": width, "symbols": symbols.astype(f"<u{width}").tobytes(),
            }
            return pa.RecordBatch.from_pylist([row], schema)

        for block in blocks(batches, "text"):
            found, bounds = append_id(*encode.encode(block.column("text")), end_id)
            names += block.column("doc_id").to_pylist()
            sizes += np.diff(bounds).tolist()
            ids.append(found)
            held += len(found)
            if held >= shard_ids:
                yield close()
                number, before = number + 1, before + held
                names, sizes, ids, held = [], [], [], 0
        if held:
            yield close()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(shards, SHARD_SCHEMA).write.parquet(location)


def read_token_files(spark: SparkSession, location: str) -> DataFrame:
    """Every document of the shards: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before it; ``ids`` are
    little-endian unsigned 32-bit integers.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                shard = batch.slice(i, 1).to_pylist()[0]
                sizes = np.array(shard["sizes"], np.int64)
                end = np.cumsum(sizes)
                raw = expand(*_arrays(shard)).astype("<u4").tobytes()
                bounds = np.concatenate([[0], end * 4]).astype(np.int64)
                ids = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(sizes), [None, pa.py_buffer(bounds.tobytes()), pa.py_buffer(raw)]
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([shard["part"]] * len(sizes), pa.int64()),
                        pa.array(shard["doc_ids"], pa.int64()),
                        pa.array(shard["before"] + end - sizes),
                        pa.array(sizes),
                        ids.cast(pa.binary()),
                    ],
                    ["part", "doc_id", "at", "n_tokens", "ids"],
                )

    shards = spark.read.schema(SHARD_SCHEMA).parquet(location)
    sizes = shards.select("part", F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x).alias("size"))
    found = shards.mapInArrow(documents, "part long, doc_id long, at long, n_tokens long, ids binary")
    return found.join(part_offsets(spark, sizes), "part").select(
        "doc_id", (F.col("part_start") + F.col("at")).alias("start"), "n_tokens", "ids"
    )
