"""Search among repeated rows and several vectors under one vec_id."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from orderlake.llm import vector_search


def search(spark, rows, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD", 100)
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in rows], "vec_id long, vector array<long>")
    return sorted(tuple(r) for r in vector_search.search_vectors(frame, F.col("vec_id") % 50 == 0).collect())


def brute_force(rows):
    expected = []
    for q in sorted({i for i, _ in rows if i % 50 == 0}):
        best = {}
        for _, asked in (r for r in rows if r[0] == q):
            for i, v in rows:
                if i != q:
                    best[i] = max(best.get(i, -10**9), int(asked @ v))
        expected += [(q, k + 1, i, s) for k, (i, s) in enumerate(sorted(best.items(), key=lambda x: (-x[1], x[0]))[:5])]
    return expected


def test_repeated_rows_take_one_rank(spark, monkeypatch):
    rows = list(enumerate(np.random.default_rng(3).integers(-3, 4, (300, 6))))
    assert search(spark, rows + rows[:150] + rows[:60], monkeypatch) == brute_force(rows)


def test_vectors_under_one_id_count_as_one(spark, monkeypatch):
    vectors = np.random.default_rng(4).integers(-3, 4, (400, 6))
    rows = [(i % 300, v) for i, v in enumerate(vectors)]
    assert search(spark, rows, monkeypatch) == brute_force(rows)
