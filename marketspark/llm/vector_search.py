"""Exact top-k inner-product search by a dual traversal of cover trees.

Vectors are dealt into blocks of bounded size, and each block of queries meets
each block of vectors in a task of its own.  There both sides are indexed by a
cover tree.  A pair of nodes is skipped if no vector under one can reach the
worst kth score of the queries under the other, by the product of the centres
and the covering radii.  Spark then merges the best of all blocks.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VECTOR_BLOCK, QUERY_BLOCK = 4096, 4096
LEAF = 256
NONE = np.iinfo(np.int64).min  # no vector yet


@dataclass
class Node:
    """Rows ``rows`` of a block, all within ``radius`` of ``centre``; a leaf has no children."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)


def cover_tree(vectors: np.ndarray, rows: np.ndarray | None = None, leaf: int = LEAF) -> Node:
    """A cover tree of ``vectors``: children are far from each other and cover half the parent's radius.

    Rows that would be alone in a child stay together in one leaf of the parent.
    """
    rows = np.arange(len(vectors)) if rows is None else rows
    centre = vectors[rows[0]]
    distance = np.sqrt(((vectors[rows] - centre) ** 2).sum(1))
    node = Node(rows, centre, float(distance.max()))
    if len(rows) <= leaf or node.radius == 0:
        return node
    left, alone = rows, []
    length = (vectors**2).sum(1)
    while len(left):
        # Distances of the next possible centres to all that are left, in one product.
        some = left[:leaf]
        apart = length[some][:, None] + length[left] - 2 * vectors[some] @ vectors[left].T
        near, free = apart <= node.radius**2 / 4, np.ones(len(left), bool)
        for i in range(len(some)):
            if free[i]:
                mine = near[i] & free
                free &= ~mine
                if mine.sum() == 1:
                    alone.append(some[i])
                else:
                    node.children.append(cover_tree(vectors, left[mine], leaf))
        left = left[free]
    for at in range(0, len(alone), leaf):
        some = np.array(alone[at : at + leaf])
        middle = vectors[some].mean(0)
        node.children.append(Node(some, middle, float(np.sqrt(((vectors[some] - middle) ** 2).sum(1)).max())))
    return node


def search(
    queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, vector ids and scores of the ``k`` best vectors for each query, itself (the same id) left out."""
    size = len(ids)
    by_id = np.argsort(ids, kind="stable")
    place = np.empty(size, np.int64)
    place[by_id] = np.arange(size)[::-1]
    # Score and place in one number: equal scores rank by the smaller id.  The worst comes first.
    best = np.full((len(queries), k), NONE)
    stack = [(cover_tree(queries), cover_tree(vectors))]
    while stack:
        q, v = stack.pop()
        most = q.centre @ v.centre + q.radius * np.linalg.norm(v.centre) + v.radius * np.linalg.norm(q.centre)
        if most + q.radius * v.radius + 1e-3 < best[q.rows, 0].min() // size:
            continue
        if not q.children and not v.children:
            for at in range(0, len(v.rows), 4 * LEAF):  # a leaf of equal vectors can be large
                some = v.rows[at : at + 4 * LEAF]
                found = np.rint(queries[q.rows] @ vectors[some].T).astype(np.int64) * size + place[some]
                found[query_ids[q.rows][:, None] == ids[some]] = NONE
                better = found.max(1) > best[q.rows, 0]
                rows = q.rows[better]
                best[rows] = np.partition(np.hstack([best[rows], found[better]]), -k, axis=1)[:, -k:]
            continue
        if q.children and (not v.children or q.radius > v.radius):
            stack += [(child, v) for child in q.children]
        else:  # the most promising last, so that it is searched first
            stack += [(q, child) for child in sorted(v.children, key=lambda c: q.centre @ c.centre)]
    row, column = np.nonzero(best != NONE)
    found = best[row, column]
    return query_ids[row], ids[by_id[::-1][found % size]], found // size


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """One row for each vector, shorter ones filled up with zeros."""
    size = pc.list_value_length(vectors).to_numpy()
    out = np.zeros((len(size), width))
    out[np.arange(width) < size[:, None]] = pc.list_flatten(vectors).to_numpy()
    return out


def top_k(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k`` best vectors for each query.

    ``vectors`` has ``vec_id`` and ``vector``, an array of integers.  Scores are
    inner products, exact below 2**50; ties go to the smaller id.  Null vectors and null ids, and
    vectors with null components, take no part.  Shorter vectors count as
    filled up with zeros.  With fewer than ``k`` others, all are returned.
    """
    vectors = vectors.where("vec_id is not null and vector is not null and not exists(vector, x -> x is null)")
    total, queries = vectors.agg(F.count("*"), F.count_if(is_query)).first()
    vector_blocks, query_blocks = max(1, -(-total // VECTOR_BLOCK)), max(1, -(-queries // QUERY_BLOCK))
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    data = vectors.select("vec_id", "vector", block(vector_blocks).alias("v"), every(query_blocks).alias("q"))
    asked = vectors.where(is_query).select("vec_id", "vector", block(query_blocks).alias("q"), every(vector_blocks).alias("v"))

    def meet(some: pa.Table, ask: pa.Table) -> pa.Table:
        if not len(some) or not len(ask):
            return schema.empty_table()
        width = max(pc.max(pc.list_value_length(side["vector"])).as_py() for side in (some, ask))
        best = search(
            _matrix(ask["vector"], width), ask["vec_id"].to_numpy(), _matrix(some["vector"], width), some["vec_id"].to_numpy(), k
        )
        return pa.table(list(best), schema=schema)

    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])
    found = data.groupBy("v", "q").cogroup(asked.groupBy("v", "q")).applyInArrow(meet, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
