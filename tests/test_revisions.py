"""Change log, order-time records and monthly revisions on small made-up orders."""

import json
from datetime import datetime, timezone

from pyspark.sql import functions as F

from orderlake.plans.documents import order_documents
from orderlake.plans.revisions import monthly_sales_revisions, order_change_log, sales_at_order_time
from tests_support import raw_rows

JULY, AUGUST = datetime(2019, 7, 3, tzinfo=timezone.utc), datetime(2019, 8, 3, tzinfo=timezone.utc)


def line(order, rep="r1", at="1561000000", **more):  # June 2019
    return {"order_id": order, "sales_rep_id": rep, "submitted_at": at, "product_id": "p", "product_quantity": "2", "product_sold_price": "1.50", **more}


def order_files(spark, *files):
    """Made-up order files: (name, arrival, order id, units of product p, time of submission)."""
    bodies = [(name, at, json.dumps({"orderId": order, "salesRepId": "r1", "submittedAt": when, "products": [{"productId": "p", "quantity": n, "soldPrice": 1.5}] if n else []}))
              for name, at, order, n, when in files]
    return spark.createDataFrame(bodies, "file_name string, arrived_at timestamp, body string")


def test_only_changes_are_logged(spark):
    june = "2019-06-20T03:06:40Z"
    files = order_files(spark, ("a", JULY, "o1", 2, june), ("b", AUGUST, "o1", 5, june), ("c", AUGUST, "o1", 5, june), ("d", AUGUST, "o1", 0, june), ("e", JULY, "new", 1, june))
    log = {(r.ingest_file_name, r.field, r.product_id, r.old_value, r.new_value) for r in order_change_log(raw_rows(spark, [line("o1"), line("o2")]), files).collect()}
    assert log == {("b", "product_quantity", "p", "2", "5"), ("b", "product_amount", "p", "3.00", "7.50"),
                   ("d", "product_quantity", "p", "5", None), ("d", "product_amount", "p", "7.50", None)}


def test_each_month_end_shows_what_was_known(spark):
    files = order_files(spark, ("a", JULY, "o1", 4, "2019-06-20T00:00:00Z"), ("b", JULY, "o1", 0, "2019-05-20T00:00:00Z"), ("c", AUGUST, "o3", 1, "2019-06-30T23:00:00Z"))
    found = {tuple(map(str, r)) for r in monthly_sales_revisions(raw_rows(spark, [line("o1"), line("o2")]), files).collect()}
    assert found == {("2019-07", "2019-06", "1", "3.00", "-1", "-3.00"), ("2019-07", "2019-05", "1", "0.00", "1", "0.00"),
                     ("2019-08", "2019-06", "2", "4.50", "1", "1.50"), ("2019-08", "2019-05", "1", "0.00", "0", "0.00")}


def test_reps_are_as_known_at_the_order(spark):
    named = lambda order, at, name, **more: line(order, at=at, sales_rep_last_name=name, **more)
    day = 86_400
    rows = [named("o1", str(10 * day), "Old"), named("o2", str(20 * day + 5), "Young"), named("o2b", str(20 * day + 5), None), named("o3", str(20 * day + 4), "Old"),
            named("o4", str(90 * day), "Last"), line("o5", rep=None), line("o6", rep="r2", at=None, sales_rep_last_name="Timeless")]
    files = order_files(spark, ("a", JULY, "o7", 1, "1970-02-25T00:00:00Z"), ("b", JULY, "o8", 1, "1969-01-01T00:00:00Z"))
    products = spark.createDataFrame([("p", "red", 2.0), ("p", "blue", 1.0), ("p", None, 1.0)], "product_id string, color string, price double")
    for raw in (raw_rows(spark, rows), raw_rows(spark, rows + [{**r, "order_id": None} for r in rows])):  # repeated records change nothing
        documents = order_documents(raw, files).checkpoint()
        sales = sales_at_order_time(documents, raw, products.unionAll(products)).collect()
        assert {r.order_id: r.sales_rep_last_name for r in sales} == {
            "o1": "Old", "o2": "Young", "o2b": "Young", "o3": "Old", "o4": "Last", "o5": None, "o6": "Timeless", "o7": "Young", "o8": "Old"}
        assert len(sales) == 9 and {(r.color, r.price) for r in sales} == {("blue", 1.0)}
        assert {str(r.profit) for r in sales} == {"1.00", "0.50"}


def test_empty_inputs(spark):
    raw, files = raw_rows(spark, [line("o1")]), order_files(spark, ("a", JULY, "o1", 2, "2019-06-20T00:00:00Z"))
    assert order_change_log(raw, files.where("false")).count() == 0
    assert monthly_sales_revisions(raw, files.where("false")).count() == 0
    assert monthly_sales_revisions(raw.where(F.lit(False)), files).count() == 1
