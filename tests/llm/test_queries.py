"""Corpus jobs over tables that are written here: what they derive from the operators' results."""

from __future__ import annotations

import hashlib
import math

from orderlake.llm import queries


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_vectors_are_searched_in_steps(spark, scratch):
    odd = [None, [], [math.nan, 1.0], [math.inf, 1.0], [None, 1.0]]
    vectors = [[math.sin(i), -math.cos(i) / 3] for i in range(60)] + odd
    spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    stored = {r.vec_id: r.embedding for r in spark.read.parquet(f"{scratch}/embeddings.parquet").collect()}
    steps = {i: [math.floor(256 * x) for x in stored[i]] for i in range(60)}
    expected = []
    for q in (0, 50):
        best = sorted((-sum(a * b for a, b in zip(steps[q], v)), i) for i, v in steps.items() if i != q)[:5]
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(tuple(r) for r in queries.search_vectors(spark, scratch).collect()) == expected


def test_digests_are_those_of_the_texts(spark, scratch):
    passage = " ".join(f"p{i}" for i in range(35))
    texts = [f"one  {passage}\ttwo", f"{passage} three\n", None, "a\tb", "a b"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    kept = {r.doc_id: r.kept_sha256 for r in queries.remove_repeats(spark, scratch).collect()}
    assert kept == {i: sha(t) for i, t in enumerate(["one two", "three", "", "a b", "a b"])}
    copies = {r.doc_id: (r.keep_id, r.text_sha256) for r in queries.drop_exact_copies(spark, scratch).collect()}
    assert copies[4] == (3, sha("a b")) and copies[2] == (2, sha(""))
    assert {r.doc_id: r.restored_sha256 for r in queries.move_middles(spark, scratch).collect()} == {i: sha(t or "") for i, t in enumerate(texts)}
