"""Bad values, late files and interrupted loads must not lose rows or stop a job. All inputs are made up for the tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from orderlake.functions.cleaning import epoch_seconds_to_timestamp
from orderlake.functions.json_fields import parse_object
from orderlake.operators.graph import smallest_reachable
from orderlake.plans.model import stream_line_item_rows


def test_submission_times_out_of_range_are_null(spark):
    rows = spark.createDataFrame([("1500000000",), ("15000000000000",), ("1500000000000000",), ("x",)], "t string")
    got = [r[0] is None for r in rows.select(epoch_seconds_to_timestamp("t")).collect()]
    assert got == [False, True, True, True]


def test_only_one_whole_json_object_is_an_order(spark):
    bodies = ['{"a": 1}', '{"a": 1} tail', '{"a": 1}{"a": 2}', '{"a": 1},{"a": 2}', "{'a': 1}", "[]", "", None]
    rows = spark.createDataFrame([(b,) for b in bodies], "body string")
    assert [r[0] for r in rows.select(parse_object(F.col("body"))).collect()] == [{"a": "1"}] + [None] * 7


def test_an_odd_product_keeps_the_other_lines_of_its_order(spark):
    body = '{"orderId": "O", "products": [{"productId": "P1", "quantity": 2}, "odd", {"productId": "P2"}]}'
    files = spark.createDataFrame([("f", None, body)], "file_name string, arrived_at timestamp, body string")
    assert [r.product_id for r in stream_line_item_rows(files).collect()] == ["P1", None, "P2"]


def test_long_chains_are_one_component(spark):
    chain = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {(r.component) for r in smallest_reachable(chain).collect()} == {0}
