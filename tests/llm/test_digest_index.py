"""The digest index over several batches, reopened between them."""

import hashlib
import re

from orderlake.llm.digest_index import DigestIndex

SCHEMA = "doc_id long, text string, kept string"


def digest(text):
    return hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()).hexdigest()


def add(index, rows):
    """The result of one batch, by row; the third column clashes with one of the result."""
    got = index.add(index.spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)).collect()
    assert sorted((str(r.doc_id), r.text_sha256) for r in got) == sorted((str(i), digest(t)) for i, t in rows)
    return {(r.doc_id, r.text_sha256): (r.keep_id, r.group_size, r.kept) for r in got}


def test_batches(spark, scratch):
    first = [(5, "a  b"), (3, "a\tb"), (9, "a b "), (4, None), (6, ""), (8, " "), (7, "\n\x0b"), (None, "a b"), (None, "alone"), (10, "\x1f"), (11, "long " * 100_000)]
    got = add(DigestIndex(spark, scratch, buckets=3), first)
    for doc_id, text in first:
        group = [i for i, t in first if digest(t) == digest(text)]
        keep = min((i for i in group if i is not None), default=None)
        assert got[doc_id, digest(text)] == (keep, len(group), doc_id == keep)

    again = DigestIndex(spark, scratch)
    assert again.buckets == 3
    assert add(again, first) == got  # a batch that is repeated changes nothing
    n = again.read().count()
    assert n == len({digest(t) for _, t in first})
    later = add(again, [(1, "a b"), (2, "new"), (12, "new")])
    assert later == {(1, digest("a b")): (3, 1, False), (2, digest("new")): (2, 2, True), (12, digest("new")): (2, 2, False)}
    assert DigestIndex(spark, scratch).read().count() == n + 1
    assert add(again, []) == {}


def test_new_batches_meet_the_index_where_it_lies(spark, scratch):
    index = DigestIndex(spark, scratch, buckets=int(spark.conf.get("spark.sql.shuffle.partitions")))
    groups = index.spark.createDataFrame([("x", 1)], "text_sha256 string, keep_id long").groupBy("text_sha256").count()
    plan = index.unseen(groups)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and plan.count("Exchange hashpartitioning") == 1
