"""Stored-table behaviour: checked appends, history rebuilds, month rebuilds, merges,
incremental file loads and table contracts, on small rows built here."""

import datetime

import pytest
from pyspark.sql import functions as F

from orderlake.plans.lake import Lake, SchemaMismatch, align_to_schema
from orderlake.plans.quality import check_table_contracts
from orderlake.schemas import HISTORY_LOAD, LOAD_ID, ORDERS_SCHEMA


def orders_df(spark, rows):
    """orders rows from (order_id, month, state, file) tuples."""
    full = []
    for oid, month, state, file in rows:
        ts = None if month is None else datetime.datetime(int(month[:4]), int(month[5:]), 2)
        full.append((ts, month, oid, "C1", "R1", None, None, None, state, 501, file, ts))
    return spark.createDataFrame(full, ORDERS_SCHEMA)


def test_align_to_schema_rules(spark):
    target = spark.createDataFrame([], "a int, b string, c double").schema
    df = spark.createDataFrame([("x", 1)], "B string, a int")
    out = align_to_schema(df, target)
    assert out.columns == ["a", "b", "c"] and out.first() == (1, "x", None)
    with pytest.raises(SchemaMismatch):
        align_to_schema(spark.createDataFrame([("1",)], "a string"), target)
    with pytest.raises(SchemaMismatch):
        align_to_schema(spark.createDataFrame([(1, 2)], "a int, z int"), target)


def test_checked_append_keeps_rows_and_rejects_whole_batch(spark):
    lake = Lake.create(spark)
    assert lake.overwrite_dataset(spark.createDataFrame([(1, "x")], "a int, b string"), "t") == 1
    assert lake.append_dataset(spark.createDataFrame([("y", 2)], "b string, a int"), "t") == 1
    with pytest.raises(SchemaMismatch):
        lake.append_dataset(spark.createDataFrame([(3, "z", 1)], "a int, b string, c int"), "t")
    assert sorted(lake.read_dataset("t").collect()) == [(1, "x"), (2, "y")]


def test_history_rebuild_keeps_streamed_loads(spark):
    lake = Lake.create(spark)
    lake.replace_table(orders_df(spark, [("O1", "2018-01", "NC", "a")]), "orders")
    lake.insert_rows(orders_df(spark, [("S1", "2018-01", "NC", "s")]), "orders", "orders-g0-0000000000")
    lake.insert_rows(orders_df(spark, [("S1", "2018-01", "NC", "s")]), "orders", "orders-g0-0000000000")
    lake.replace_history(orders_df(spark, [("O1", "2018-01", "NC", "a"),
                                           ("O2", "2018-02", "NC", "a")]), "orders")
    rows = lake.read("orders", include_load_id=True).select("order_id", LOAD_ID).collect()
    assert sorted(rows) == [("O1", HISTORY_LOAD), ("O2", HISTORY_LOAD), ("S1", "orders-g0-0000000000")]
    assert lake.drop_loads("orders", "orders-") == 1
    assert lake.read("orders").count() == 2


def test_table_contracts_report(spark):
    orders = orders_df(spark, [("O1", "2018-01", "NC", "a"), ("O1", "2018-02", "NC", "a"),
                               (None, "2018-02", "NC", "a")])
    report = {(r["table_name"], r["rule"]): (r["observed"], r["passed"])
              for r in check_table_contracts({"orders": orders}).collect()}
    assert report == {("orders", "schema"): (0, True), ("orders", "row_count"): (3, True),
                      ("orders", "null_key"): (1, False), ("orders", "repeated_key"): (1, False)}
    wrong = orders.withColumn("shipping_address_zip", F.col("shipping_address_zip").cast("string"))
    report = {r["rule"]: r["observed"] for r in check_table_contracts({"orders": wrong}).collect()}
    assert report["schema"] == 1


def test_bucketed_fact_tables_join_without_shuffle(spark):
    from tests_support import raw_rows
    from orderlake.plans.model import build_line_items, build_orders
    raw = raw_rows(spark, [{"order_id": f"O{i % 7}", "submitted_at": "1509863400",
                            "product_id": "P1", "product_quantity": "1"} for i in range(40)])
    lake = Lake.create(spark, buckets=4)
    lake.replace_table(build_orders(raw), "orders")
    lake.replace_table(build_line_items(raw), "line_items")
    lake.insert_rows(build_orders(raw_rows(spark, [{"order_id": "S1"}])), "orders", "stream-1")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = lake.read("line_items").join(lake.read("orders"), "order_id")
        assert joined.count() == 40
        text = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "SortMergeJoin" in text and "Exchange hashpartitioning(order_id" not in text
    assert lake.read("orders").count() == 8


def test_open_finds_the_same_lake_again(spark, scratch):
    first = Lake.open(spark, f"{scratch}/lake")
    first.overwrite_dataset(spark.range(3), "numbers")
    again = Lake.open(spark, f"{scratch}/lake/")
    assert (again.database, again.read_dataset("numbers").count()) == (first.database, 3)
    assert Lake.open(spark, f"{scratch}/other").database != first.database
