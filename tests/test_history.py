"""Withdrawing batch files and forgetting customers in stored history."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderlake.plans import history
from orderlake.plans.history import PERSONAL, anonymize_inactive_customers, store_history, withdraw_file
from orderlake.plans.lake import Lake
from orderlake.plans.model import build_line_items, build_orders, build_sales_reps
from orderlake.plans.sales import orders_by_state
from tests_support import raw_rows

TABLES = ("batched_orders", "sales_reps", "orders", "line_items")


def line(file, order, customer="c1", rep="r1", at="100", **more):
    return {"ingest_file_name": file, "order_id": order, "customer_id": customer, "sales_rep_id": rep, "submitted_at": at, "product_id": "p", **more}


ROWS = [line("a", "o1"), line("b", "o1"), line("b", "o1"), line("c", "o1"), line("b", "o2", "c2", "r2"), line("b", "o3", None, at=None),
        line("c", "o3", None, at=None), line("a", "o4", shipping_address_zip="7"), line("c", "o4", shipping_address_zip="8"), line("b", None, None, None),
        line("b", "null", None), line("c", None, "null", "r3", at="40000000")]


def rows(frame):
    return Counter(tuple(r) for r in frame.drop("ingested_at").collect())


def stored(lake):
    return {t: rows(lake.read(t)) for t in TABLES}


def expected(raw):
    return {"batched_orders": rows(raw), "sales_reps": rows(build_sales_reps(raw)), "orders": rows(build_orders(raw)), "line_items": rows(build_line_items(raw))}


@pytest.mark.parametrize("files", ["b", "ab", "bac"])
def test_withdrawn_files_leave_what_others_hold(spark, files):
    raw, lake = raw_rows(spark, ROWS), Lake.create(spark)
    store_history(lake, raw)
    assert stored(lake) == expected(raw)
    for i, file in enumerate(files, 1):
        assert withdraw_file(lake, file)
        assert stored(lake) == expected(raw.where(~F.col("ingest_file_name").isin(*files[:i])))
    assert not withdraw_file(lake, files[0])
    assert not withdraw_file(lake, "unknown")
    assert stored(lake) == expected(raw.where(~F.col("ingest_file_name").isin(*files)))


def test_broken_withdrawal_is_finished_by_the_next(spark, monkeypatch):
    raw, lake = raw_rows(spark, ROWS), Lake.create(spark)
    store_history(lake, raw)
    with monkeypatch.context() as m:
        m.setattr(lake, "insert_rows", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            withdraw_file(lake, "a")
    assert withdraw_file(lake, "a")
    assert stored(lake) == expected(raw.where("ingest_file_name != 'a'"))


def test_inactive_customers_are_forgotten_everywhere(spark):
    day = 86_400
    person = {"shipping_address_attention": "A. Name", "shipping_address_address": "1 Street", "shipping_address_city": "Town", "shipping_address_state": "NC",
              "shipping_address_zip": "12345"}
    made_up = [line("a", "o1", "gone", at=str(day), **person), line("b", "o1", None, at=str(day), **person), line("a", "o2", "stays", at=str(day), **person),
               line("b", "o3", "stays", at=str(3 * day), **person), line("b", "o2", None, at=str(day), **person), line("b", "o4", "no time", at=None, **person),
               line("a", None, "gone", at=None, **person), line("c", "o5", "at the cutoff", at=str(2 * day), **person), line("c", None, None, **person),
               line("c", "o3", "gone", at=str(day), **person)]
    raw, lake = raw_rows(spark, made_up), Lake.create(spark)
    store_history(lake, raw)
    by_state = orders_by_state(lake.read("orders")).collect()
    months = {s["submitted_yyyy_mm"]: s for s in lake.partitions("orders")}
    assert anonymize_inactive_customers(lake, "1970-01-03T00:00:00Z")

    def hidden(r):  # o3 names the customer in one file and another customer in the other
        return r["customer_id"] == "gone" or (r["customer_id"] is None and r["order_id"] in ("o1", "o3"))

    for table, before in (("orders", build_orders(raw)), ("batched_orders", raw)):
        wanted = Counter(tuple(None if c in PERSONAL and hidden(r) else r[c] for c in before.columns if c != "ingested_at") for r in before.collect())
        assert rows(lake.read(table).select(before.columns)) == wanted
    assert orders_by_state(lake.read("orders")).collect() == by_state
    assert {s["submitted_yyyy_mm"] for s in lake.partitions("orders")} == set(months)
    after = stored(lake)
    assert not anonymize_inactive_customers(lake, "1970-01-03T00:00:00Z")
    assert stored(lake) == after
    # records that were changed still move to the next file
    assert withdraw_file(lake, "a")
    assert {r[-1] for r in stored(lake)["orders"]} == {"b", "c"}


def test_record_digest_tells_nulls_from_text(spark):
    raw = raw_rows(spark, [line("a", "null", None), line("a", None, "null"), line("a", None, None), line("a", '","', None)])
    assert history.record_files(raw).where("table_name = 'orders'").select("record").distinct().count() == 4
