"""Exact top-k search by inner product with one KD-tree per shard of vectors.

Boxes are tight, so the best product that a query can have inside a box bounds all of its
vectors. A tree is walked best box first for a block of queries together; a query leaves
out every box whose bound is under its kth score. Each query first searches one shard, and
that kth score goes with it to all the others. Shards and blocks are bounded, so no task grows.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD = 8192
QUERY_BLOCK = 1024
LEAF = 256
_LOWEST = np.iinfo(np.int64).min


class Tree:
    """Vectors in boxes: node i has children 2i + 1 and 2i + 2, or is a leaf."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.boxes: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self.leaves: dict[int, np.ndarray] = {}
        todo = [(0, np.arange(len(vectors)))]
        while todo:
            node, rows = todo.pop()
            part = vectors[rows]
            low, high = self.boxes[node] = part.min(axis=0), part.max(axis=0)
            widest = int(np.argmax(high - low))
            if len(rows) <= LEAF or low[widest] == high[widest]:
                self.leaves[node] = rows
                continue
            half = len(rows) // 2  # split at the median
            order = np.argpartition(part[:, widest], half)
            todo += [(2 * node + 1, rows[order[:half]]), (2 * node + 2, rows[order[half:]])]

    def search(self, queries: np.ndarray, own: np.ndarray, ids: np.ndarray, k: int, floor: np.ndarray) -> tuple[np.ndarray, ...]:
        """The k best (query, row, score) of each query, ties to the smaller id, none under ``floor``; ``own`` has the queries' ids."""
        best = np.full((len(queries), k), _LOWEST)
        kth = floor.copy()
        found = [(np.zeros(0, np.int64),) * 3]
        positive, negative = np.maximum(queries, 0), np.minimum(queries, 0)

        def enter(node: int, asking: np.ndarray) -> None:
            low, high = self.boxes[node]
            bound = (positive[asking] @ high + negative[asking] @ low).astype(np.int64)
            heapq.heappush(heap, (-int(bound.max()), node, asking, bound))

        heap: list[tuple] = []
        enter(0, np.arange(len(queries)))
        while heap:
            _, node, asking, bound = heapq.heappop(heap)
            asking = asking[bound >= kth[asking]]
            if not len(asking):
                continue
            if node not in self.leaves:
                enter(2 * node + 1, asking)
                enter(2 * node + 2, asking)
                continue
            rows = self.leaves[node]
            scores = (queries[asking] @ self.vectors[rows].T).astype(np.int64)
            scores[own[asking][:, None] == ids[rows][None, :]] = _LOWEST
            best[asking] = np.sort(np.concatenate([best[asking], scores], axis=1), axis=1)[:, -k:]
            kth[asking] = np.maximum(kth[asking], best[asking, 0])
            q, r = np.nonzero((scores >= kth[asking][:, None]) & (scores > _LOWEST))
            found.append((asking[q], rows[r], scores[q, r]))
        query, row, score = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.lexsort((ids[row], -score, query))
        query, row, score = query[order], row[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        return query[rank < k], row[rank < k], score[rank < k]


def _search(k: int):
    def run(cell: pa.Table) -> pa.Table:
        cell = cell.combine_chunks()
        asks = cell["asks"].to_numpy()
        vectors = cell["vector"].combine_chunks().flatten().to_numpy().astype(np.float64).reshape(len(asks), -1)
        ids, floor = cell["vec_id"].to_numpy(), cell["floor"].to_numpy()
        if asks.all() or not asks.any():
            query = row = score = np.zeros(0, np.int64)
        else:
            query, row, score = Tree(vectors[~asks]).search(vectors[asks], ids[asks], ids[~asks], k, floor[asks])
        return pa.table({"query_id": ids[asks][query], "vec_id": ids[~asks][row], "score": score})

    return run


def search_vectors(vectors: DataFrame, asked: Column, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every vector that ``asked`` selects.

    ``vectors`` needs vec_id and vector, an array of whole numbers below 2**20 or so, for which
    products are exact; other columns are ignored. Returns query_id, rank (from 1), vec_id and score; equal scores go to the smaller
    vec_id. Repeated rows count once. Differing vectors under one vec_id all take part, as one query and one candidate, whose score is
    the largest product of any of them. Rows with the query's own vec_id are no candidates, and vectors are compared only with others of their
    length. Null and empty vectors, and those with a null, take no part; a query without candidates gives no row.
    """
    known = vectors.where(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & ~F.exists("vector", lambda x: x.isNull()))
    known = known.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<long>").alias("vector"), asked.alias("asks"))
    known = known.groupBy("vec_id", "vector").agg(F.bool_or("asks").alias("asks")).withColumn("length", F.size("vector"))
    per_id = known.groupBy("vec_id").agg(F.count("*").alias("rows"), F.count_if("asks").alias("queries"))
    rows, queries, most = per_id.agg(*[F.coalesce(x, F.lit(0)) for x in (F.sum("rows"), F.sum("queries"), F.max("rows"))]).first()
    enough = k * max(1, most)  # so many vectors belong to at least k ids
    shards, blocks = max(1, -(-rows // SHARD)), max(1, -(-queries // QUERY_BLOCK))
    part = lambda n, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    cell = ["length", "shard", "block"]
    columns = [*cell, "vec_id", "vector", "asks", "floor"]
    home = part(shards, 3)

    stored = known.select("length", part(shards, 1).alias("shard"), every(blocks).alias("block"), "vec_id", "vector",
                          F.lit(False).alias("asks"), F.lit(_LOWEST).alias("floor"))
    asking = known.where("asks").select("length", part(blocks, 2).alias("block"), "vec_id", "vector", "asks")
    search = lambda questions: (stored.unionByName(questions.select(*columns)).groupBy(*cell)
                                .applyInArrow(_search(enough), "query_id long, vec_id long, score long")
                                .groupBy("query_id", "vec_id").agg(F.max("score").alias("score")))
    first = search(asking.select("*", home.alias("shard"), F.lit(_LOWEST).alias("floor"))).checkpoint()
    kth = first.groupBy("query_id").agg(F.get(F.sort_array(F.collect_list("score"), asc=False), F.lit(k - 1)).alias("kth"))
    onward = (asking.join(kth, F.col("vec_id") == F.col("query_id"), "left").withColumn("floor", F.coalesce("kth", F.lit(_LOWEST)))
              .select("*", every(shards).alias("shard")).where(F.col("shard") != home))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = first.unionByName(search(onward)).groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
