"""Archives of pages with null and repeated page_ids."""

from __future__ import annotations

from orderlake.llm import warc


def test_null_page_id_loses_no_page(spark):
    pages = [(None, "first"), (1, "a"), (None, "b"), (2, "c"), (None, "a"), (3, "d")]
    frame = spark.createDataFrame([(i, "http://x/", h) for i, h in pages], "page_id long, url string, html string").coalesce(1)
    got = sorted(((r.page_id or 0, r.payload_bytes, r.record_type, r.refers_to or 0) for r in warc.archive(frame).collect()))
    assert got == [(0, 1, "response", 0), (0, 1, "revisit", 1), (0, 5, "response", 0), *((i, 1, "response", 0) for i in (1, 2, 3))]


def test_two_payloads_under_one_page_id(spark):
    pages = [(1, "copied"), (1, "its own payload"), (2, "copied")]
    frame = spark.createDataFrame([(i, "http://x/", h) for i, h in pages], "page_id long, url string, html string")
    got = sorted((r.page_id, r.payload_bytes, r.record_type) for r in warc.archive(frame).collect())
    assert got == [(1, 6, "revisit"), (1, 15, "response"), (2, 6, "response")]
