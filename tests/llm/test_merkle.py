"""Merkle manifests against a plain version in Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from orderlake.llm import merkle


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def climb(nodes):
    """Root of a list of digests, and for each of them the siblings from the bottom up."""
    proofs = [[] for _ in nodes]
    above = list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, at in enumerate(above):
            run = nodes[at // 3 * 3:at // 3 * 3 + 3]
            proofs[leaf] += run[:at % 3] + run[at % 3 + 1:]
        nodes = [sha("".join(nodes[i:i + 3])) for i in range(0, len(nodes), 3)]
        above = [at // 3 for at in above]
    return nodes[0], proofs


def expected(rows):
    """(doc_id, leaf, subroot, root, digest of the siblings) of rows (doc_id, source, leaf)."""
    sources = sorted({s for _, s, _ in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        members = sorted((r for r in rows if r[1] == source), key=lambda r: (r[0] is not None, r[0] or 0, r[2]))
        trees.append((members, *climb([leaf for *_, leaf in members])))
    root, upper = climb([subroot for _, subroot, _ in trees])
    return sorted((str(doc), leaf, subroot, root, sha("".join(own + above)))
                  for (members, subroot, proofs), above in zip(trees, upper) for (doc, _, leaf), own in zip(members, proofs))


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 3, "a": 4}, {"a": 700, None: 82, "é": 1, "Z": 81, "z": 2, "": 9}, {str(i): 1 + i % 3 for i in range(100)}])
def test_roots_and_proofs(spark, sizes):
    rows = [(i * 7 % 1000 - 3, s, sha(f"{s}{i}")) for s, n in sizes.items() for i in range(n)]
    rows += [rows[0], (None, rows[0][1], sha("no id")), (rows[0][0], rows[0][1], sha("same id"))]
    leaves = spark.createDataFrame(rows, "doc_id long, source string, leaf string").withColumn("root", F.lit("clash"))
    got = merkle.manifest(leaves.repartition(5)).withColumn("siblings", merkle.proof_digest(F.col("proof"))).collect()
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.siblings) for r in got) == expected(rows)
    assert all(r.verified and r.folded_root == r.root for r in got)


def test_changed_rows_do_not_verify(spark):
    docs = spark.range(200).select(F.col("id").alias("doc_id"), (F.col("id") % 3).cast("string").alias("source"), F.concat(F.lit("text "), "id").alias("text"))
    leaf = merkle.record_digest("doc_id", "text")
    changed = F.col("doc_id") % 10 == 0
    leaves = docs.select("*", leaf.alias("leaf"), F.when(changed, merkle.record_digest("doc_id", F.lit("other"))).otherwise(leaf).alias("presented"))
    assert {(r.doc_id % 10 == 0, r.verified) for r in merkle.manifest(leaves).collect()} == {(True, False), (False, True)}


def test_record_digest_and_empty_table(spark):
    row = spark.createDataFrame([(7, None, "é:1", "")], "a long, b string, c string, d string")
    assert row.select(merkle.record_digest("a", "b", "c", "d")).first()[0] == sha("1:7-4:é:10:")
    assert merkle.manifest(spark.createDataFrame([], "doc_id long, source string, leaf string")).count() == 0
