"""Groups of documents whose sets of word shingles nearly agree.

1. Every text becomes a set of hashed five-word shingles.  Texts with equal
   sets are one class, represented by its smallest document id.
2. The set is sketched by rounds of bin placement: in each round every shingle
   falls into one random bin of the sketch with a value above those of earlier
   rounds, and each bin keeps its smallest value.  Rounds go on until all bins
   are full; from round ``BINS`` on, all shingles are placed in one bin a round,
   so small sets fill up too.  Two sets agree in a bin with a probability equal
   to their Jaccard similarity.
3. Representatives that agree in a whole band of bins share a bucket.  Each is
   compared with the hub of its bucket: the member that shares its buckets with
   most others, so the least edited of a group of near copies.  This joins up
   even huge groups with a link for each member.  Only members that stay outside
   their hub's group are compared with the rest of the bucket.
4. Pairs count only if their full sets reach the wanted similarity.

With 32 bands of 4 bins a pair at similarity 0.75 is missed with a
probability of 5 in a million, at 0.8 of 5 in a hundred million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketspark.llm.components import connected_components
from marketspark.llm.words import Words, blocks, mix, spread_runs
from marketspark.session import stored

WIDTH = 5
BINS = 256
BANDS, ROWS = 32, 4
# Of the 256 lowest bits of two sketches at similarity 0.75, 32 differ on
# average; more than 66 do in fewer than one pair in a hundred million.
MOST_DIFFERENT_BITS = 66
# Bits that each shingle flips: as many differ as the sets do, or fewer.
PARITY_BITS = 1024


def shingle_sets(texts: pa.Array, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed shingles of each text in ascending order, and the n + 1 bounds between texts.

    Words are compared with A-Z as a-z.  A text with fewer than ``width`` words
    has one shingle of all of them; without words it has none.
    """
    words = Words(texts)
    keys, first = words.keys(fold=True), words.first
    count = np.diff(first)
    size = np.where(count >= width, count - width + 1, np.minimum(count, 1))
    bounds = np.concatenate([[0], np.cumsum(size)])
    at = spread_runs(first[:-1], size)
    out = np.zeros(len(at), np.uint64)
    left = np.repeat(count, size) - (at - np.repeat(first[:-1], size))  # words from here to the text's end
    for j in range(width):
        there = left > j
        out[there] = mix(out[there] + keys[at[there] + j] + np.uint64(1))
    for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        out[low:high].sort()
    new = np.ones(len(out), bool)
    new[1:] = out[1:] != out[:-1]
    new[bounds[:-1][size > 0]] = True
    return out[new], np.concatenate([[0], np.cumsum(new)])[bounds]


def sketches(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The ``BINS`` bins of each set; a set without shingles keeps the largest value in all."""
    sets = len(bounds) - 1
    out = np.full(sets * BINS, np.iinfo(np.uint64).max, np.uint64)
    owner = np.repeat(np.arange(sets), np.diff(bounds))
    todo = np.ones(len(values), bool)
    for turn in range(2 * BINS):
        value, own = values[todo], owner[todo]
        if not len(value):
            break
        h = mix(value + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 % 2**64))
        place = (h >> np.uint64(56)).astype(np.int64) if turn < BINS else turn - BINS
        np.minimum.at(out, own * BINS + place, h >> np.uint64(16) & np.uint64((1 << 40) - 1) | np.uint64(turn << 40))
        if turn < 8 or turn % 8 == 0:
            full = (out.reshape(sets, BINS) != np.iinfo(np.uint64).max).all(1)
            todo = ~full[owner]
    return out.reshape(sets, BINS)


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, "text"):
        values, bounds = shingle_sets(block.column("text"))
        size = np.diff(bounds)
        total = lambda x: np.diff(np.concatenate([np.zeros(1, np.uint64), np.cumsum(x, dtype=np.uint64)])[bounds])
        bins = sketches(values, bounds)
        band = bins[:, : BANDS * ROWS].reshape(-1, BANDS, ROWS)
        keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), band.shape[:2])
        for j in range(ROWS):
            keys = mix(keys + band[:, :, j])
        bits = np.packbits((bins & np.uint64(1)).astype(np.uint8), axis=1).view(np.int64)
        flips = np.repeat(np.arange(len(size)) * PARITY_BITS, size) + (mix(values) >> np.uint64(54)).astype(np.int64)
        odd = np.bincount(flips, minlength=len(size) * PARITY_BITS).reshape(-1, PARITY_BITS) & 1
        bits = np.hstack([bits, np.packbits(odd.astype(np.uint8), axis=1).view(np.int64)])
        rows = lambda x: pa.FixedSizeListArray.from_arrays(pa.array(np.ascontiguousarray(x).view(np.int64).ravel()), x.shape[1]).cast(pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [
                block.column("doc_id").cast(pa.int64()), pa.array(size), pa.array(total(mix(values)).view(np.int64)),
                pa.array(total(mix(values ^ np.uint64(_SECOND))).view(np.int64)), rows(keys), rows(bits),
            ],
            ["doc_id", "n_shingles", "set1", "set2", "bands", "bits"],
        )


_SECOND = 0xD6E8FEB86659FD93


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, "text"):
        values, bounds = shingle_sets(block.column("text"))
        sets = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values.view(np.int64)))
        yield pa.RecordBatch.from_arrays([block.column("doc_id").cast(pa.int64()), sets], ["id", "shingles"])


def _alike(a: str, b: str) -> Column:
    """Cheap test on sketches and set sizes that pairs at the wanted similarity pass."""
    def different(start: int, bits: int) -> Column:
        return sum(
            (F.bit_count(F.col(f"{a}.bits")[i].bitwiseXOR(F.col(f"{b}.bits")[i])) for i in range(start // 64, (start + bits) // 64)),
            F.lit(0),
        )

    x, y = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    return (
        (F.least(x, y) * 100 >= F.greatest(x, y) * 75)
        # Sets at 75 percent similarity differ in a seventh of their summed sizes at most.
        & (different(BINS, PARITY_BITS) * 7 <= x + y)
        & (different(0, BINS) <= MOST_DIFFERENT_BITS)
    )


def _confirmed(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full shingle sets have at least ``percent`` similarity."""
    pairs = stored(pairs, "candidates")
    wanted = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    # The same plan at every size: the ids grow with the corpus, so they are never broadcast.
    texts = docs.select("doc_id", "text").join(wanted.hint("merge"), "doc_id", "left_semi")
    sets = stored(texts.mapInArrow(_full_sets, "id long, shingles array<long>").dropDuplicates(["id"]), "shingles")
    both = (
        pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("sa")), "a")
        .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("sb")), "b")
    )
    common = F.size(F.array_intersect("sa", "sb"))
    return both.where(common * 100 >= (F.size("sa") + F.size("sb") - common) * percent).select("a", "b")


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs`` (``doc_id``, ``text``).

    Documents whose shingle sets have at least ``percent`` (75 or more) Jaccard
    similarity are linked; ``component_id`` is the smallest id that links lead
    to, and that document is ``kept``.  Texts without words (null, empty, white
    space) have no shingles and no links.  Rows that repeat an id with the same
    text share its result.  A null id is its own component, null, and kept.
    """
    if percent < 75:
        raise ValueError("candidates are found for similarities of 75 percent or more")
    sketch = stored(
        docs.select("doc_id", "text").mapInArrow(
            _sketched, "doc_id long, n_shingles long, set1 long, set2 long, bands array<long>, bits array<long>"
        ),
        "sketches",
    )
    known = sketch.where("n_shingles > 0 and doc_id is not null")
    classes = known.groupBy("set1", "set2").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    copies = stored(classes.where("copies > 1").drop("copies"), "copies")
    later = known.join(copies, ["set1", "set2"]).where("doc_id != first_id").select("doc_id", "first_id")
    later = stored(later.distinct(), "copies")
    alone = known.join(later, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    alone = stored(alone.select(F.col("doc_id").alias("id"), "n_shingles", "bands", "bits"), "representatives")

    members = alone.select("id", F.explode("bands").alias("band"))
    sizes = stored(members.groupBy("band").agg(F.count("*").alias("size")).where("size > 1"), "bucket-sizes")
    members = stored(members.join(sizes, "band"), "buckets")
    company = members.groupBy("id").agg(F.sum("size").alias("company"))
    hubs = members.join(company, "id").groupBy("band").agg(F.max(F.struct("company", (-F.col("id")).alias("id"))).alias("hub"))
    members = members.drop("size").join(stored(hubs.select("band", (-F.col("hub.id")).alias("hub")), "hubs"), "band")
    members = stored(members, "buckets")
    facts = alone.select("id", "n_shingles", "bits")
    stars = members.where("id != hub").select("id", "hub").distinct()
    stars = (
        stars.join(facts.alias("x"), "id")
        .join(facts.withColumnRenamed("id", "hub").alias("y"), "hub")
        .where(_alike("x", "y")).select(F.col("id").alias("a"), F.col("hub").alias("b"))
    )
    links = stored(_confirmed(stars, docs, percent), "links")
    groups = connected_components(links)

    group = lambda key: groups.select(F.col("id").alias(key), F.col("component").alias(f"{key}_group"))
    grouped = members.join(group("id"), "id", "left").join(group("hub"), "hub", "left").select(
        "band", "id", F.coalesce("id_group", "id").alias("group"), F.coalesce("hub_group", "hub").alias("hub_group")
    )
    grouped = stored(grouped, "buckets")
    outside = grouped.where("group != hub_group")
    open_buckets = grouped.join(outside.select("band").distinct(), "band", "left_semi").join(facts, "id")
    open_buckets = stored(open_buckets, "buckets")
    x, y = open_buckets.where("group != hub_group").alias("x"), open_buckets.alias("y")
    # A pair of two outsiders is met twice; its smaller id comes first in both.
    rest = (
        x.join(y, (F.col("x.band") == F.col("y.band")) & (F.col("x.group") != F.col("y.group")) & _alike("x", "y"))
        .select(F.greatest("x.id", "y.id").alias("a"), F.least("x.id", "y.id").alias("b")).distinct()
    )
    more = stored(_confirmed(rest, docs, percent), "links")
    if not more.isEmpty():
        groups = connected_components(links.union(more))

    found = (
        sketch.select("doc_id", "n_shingles")
        .join(later, "doc_id", "left")
        .withColumn("id", F.coalesce("first_id", "doc_id"))
        .join(groups, "id", "left")
        .withColumn("component_id", F.coalesce("component", "id"))
    )
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))

