"""Hand-built raw rows for the ingestion and table-build rules, odd rows included."""

import datetime
from decimal import Decimal

from pyspark.sql import Row
from pyspark.sql import functions as F

from orderlake.plans.ingest import (
    ingest_csv_orders,
    ingest_fixed_width_orders,
    ingest_tsv_orders,
    union_batches,
)
from orderlake.plans.model import (
    build_line_items,
    build_orders,
    build_products,
    build_sales_reps,
    stream_line_item_rows,
    stream_orders_rows,
    split_order_files,
)
from tests_support import raw_rows
from orderlake.schemas import CSV_HEADER, FIXED_WIDTH_LAYOUT, PRODUCT_XML_SCHEMA, RAW_FIELDS


def fixed_line(**values):
    """A fixed-width line with each given field placed at its position."""
    chars = [" "] * 409
    for name, start, width in FIXED_WIDTH_LAYOUT:
        text = values.get(name, "")[:width]
        chars[start - 1:start - 1 + len(text)] = list(text)
    return "".join(chars)


def test_fixed_width_cuts_trims_and_nulls(spark):
    full = fixed_line(order_id="  O1  ", sales_rep_ssn="900-00-0001", product_quantity="3")
    short = full[:60]  # cut off inside customer_id
    tabbed = fixed_line(order_id="O\t2")
    crlf = fixed_line(order_id="O3") + "\r"
    lines = spark.createDataFrame(
        [(full, "a.txt"), (short, "a.txt"), ("", "a.txt"), (tabbed, "a.txt"), (crlf, "a.txt")],
        "value string, source_file string")
    out = ingest_fixed_width_orders(lines).collect()
    assert len(out) == 5
    assert out[0]["order_id"] == "O1" and out[0]["sales_rep_ssn"] == "900-00-0001"
    assert out[0]["customer_id"] is None and out[0]["product_quantity"] == "3"
    assert out[1]["customer_id"] is None and out[1]["product_sold_price"] is None
    assert all(v is None for k, v in out[2].asDict().items() if k in RAW_FIELDS)
    assert out[3]["order_id"] == "O\t2"
    assert out[4]["order_id"] == "O3" and out[4]["product_sold_price"] is None
    assert {r["ingest_file_name"] for r in out} == {"a.txt"}


def test_fixed_width_counts_characters_not_bytes(spark):
    line = fixed_line(sales_rep_first_name="Iñaki", sales_rep_last_name="Cressby")
    out = ingest_fixed_width_orders(
        spark.createDataFrame([(line, "a.txt")], "value string, source_file string")).first()
    assert out["sales_rep_first_name"] == "Iñaki" and out["sales_rep_last_name"] == "Cressby"


def test_delimited_null_token_is_exact(spark):
    cols = RAW_FIELDS + ["source_file"]
    values = ["null", "NULL", " x ", None] + ["v"] * 15 + ["b.tsv"]
    tsv = spark.createDataFrame([tuple(values)], ", ".join(f"{c} string" for c in cols))
    row = ingest_tsv_orders(tsv).first()
    assert row["submitted_at"] is None
    assert row["order_id"] == "NULL"
    assert row["customer_id"] == " x "
    assert row["sales_rep_id"] is None
    assert row["ingest_file_name"] == "b.tsv"


def test_csv_names_by_position(spark):
    cols = CSV_HEADER + ["source_file"]
    values = [f"v{i}" for i in range(19)] + ["c.csv"]
    values[1] = "null"
    csv = spark.createDataFrame([tuple(values)], ", ".join(f"`{c}` string" for c in cols))
    row = ingest_csv_orders(csv).first()
    assert row["submitted_at"] == "v0" and row["order_id"] is None
    assert row["product_sold_price"] == "v18" and row["ingest_file_name"] == "c.csv"


def test_union_keeps_every_row(spark):
    a = raw_rows(spark, [{"order_id": "O1"}, {"order_id": "O1"}])
    b = raw_rows(spark, [{"order_id": "O2"}])
    assert union_batches(a, b).count() == 3


def test_sales_reps_flag_ssn_and_keep_spellings(spark):
    raw = raw_rows(spark, [
        {"sales_rep_id": "R1", "sales_rep_ssn": "900-00-0001", "sales_rep_zip": "00501",
         "ingest_file_name": "b"},
        {"sales_rep_id": "R1", "sales_rep_ssn": "900000001", "sales_rep_zip": "00501"},
        {"sales_rep_id": "R1", "sales_rep_ssn": "900000001", "sales_rep_zip": "00501",
         "ingest_file_name": "a"},
        {"sales_rep_id": "R2", "sales_rep_ssn": None, "sales_rep_zip": "x"},
    ])
    reps = {(r["sales_rep_id"], r["_error_ssn_format"]): r for r in build_sales_reps(raw).collect()}
    assert len(reps) == 3
    assert reps[("R1", True)]["sales_rep_ssn"] == 900000001
    assert reps[("R1", False)]["sales_rep_zip"] == 501
    assert reps[("R1", False)]["ingest_file_name"] == "a"
    assert reps[("R2", False)]["sales_rep_ssn"] is None and reps[("R2", False)]["sales_rep_zip"] is None


def test_orders_collapse_lines_and_keep_versions(spark):
    base = {"order_id": "O1", "submitted_at": "1509863400", "shipping_address_zip": "00501"}
    raw = raw_rows(spark, [
        {**base, "ingest_file_name": "2018.tsv"},
        {**base, "ingest_file_name": "2017.txt"},
        {**base, "shipping_address_attention": "desk (2)"},
        {"order_id": "O2", "submitted_at": "x"},
    ])
    orders = build_orders(raw).collect()
    assert len(orders) == 3
    o1 = [r for r in orders if r["order_id"] == "O1" and r["shipping_address_attention"] is None][0]
    assert o1["ingest_file_name"] == "2017.txt"
    assert o1["submitted_at"] == datetime.datetime(2017, 11, 5, 6, 30)
    assert o1["submitted_yyyy_mm"] == "2017-11" and o1["shipping_address_zip"] == 501
    o2 = [r for r in orders if r["order_id"] == "O2"][0]
    assert o2["submitted_at"] is None and o2["submitted_yyyy_mm"] is None


def test_month_key_is_utc_whatever_the_session_zone(spark):
    raw = raw_rows(spark, [{"order_id": "O1", "submitted_at": "1517443199"}])  # 2018-01-31T23:59:59Z
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = build_orders(raw).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row["submitted_yyyy_mm"] == "2018-01"


def test_line_items_type_and_keep_repeats(spark):
    raw = raw_rows(spark, [
        {"order_id": "O1", "product_quantity": "3", "product_sold_price": "1.005"},
        {"order_id": "O1", "product_quantity": "3", "product_sold_price": "1.005"},
        {"order_id": "O1", "product_quantity": "3.0", "product_sold_price": "123456789.5"},
        {"order_id": "O1", "product_quantity": "x", "product_sold_price": "-2.675"},
        {"order_id": "O1", "product_quantity": " 2 ", "product_sold_price": "99999999.99"},
    ])
    out = build_line_items(raw).collect()
    assert len(out) == 5
    assert [r["product_quantity"] for r in out] == [3, 3, None, None, 2]
    assert [r["product_sold_price"] for r in out] == [
        Decimal("1.01"), Decimal("1.01"), None, Decimal("-2.68"), Decimal("99999999.99")]


def test_products_drop_unpriced_and_keep_text(spark):
    price = Row(_base_price=1.0, _color_adj=1.0, _size_adj=1.5, usd=900.4)
    no_usd = Row(_base_price=1.0, _color_adj=1.0, _size_adj=1.5, usd=None)
    catalog = spark.createDataFrame([
        ("P4", "green", "ring", "000004", "S11", price),
        ("P4", "green", "ring", "000004", "S11", price),
        ("P5", " Red", "ring", "007", "S1", no_usd),
        ("P6", None, None, "000006", "S2", None),
    ], PRODUCT_XML_SCHEMA)
    out = build_products(catalog).collect()
    assert len(out) == 2
    assert out[0]["model_number"] == "000004" and out[0]["price"] == 900.4


def _files(spark, bodies):
    return spark.createDataFrame(
        [(f"f{i}.json", datetime.datetime(2020, 1, 1, 0, i), b) for i, b in enumerate(bodies)],
        "file_name string, arrived_at timestamp, body string")


def test_order_json_rules(spark):
    bodies = [
        '{"orderId":"O1","customerID":"C1","salesRepId":"R1","submittedAt":"2020-01-01T00:30:00+02:00",'
        '"shippingAddress":{"state":"NC","zip":501},"products":[{"productID":"P1","quantity":"2",'
        '"soldPrice":1.005},{"productId":"P2","quantity":2.0,"soldPrice":"123456789.5"}],"channel":"web"}',
        '{"orderId":"O2","submittedAt":"2020-02-01 10:00:00","products":[]}',
        '{"orderId":"O3","submittedAt":"yesterday","products":null}',
        '{"orderId":"O4","submittedAt":"2020-02-01T10:00:00Z"',
        '{"submittedAt":"2020-02-01T10:00:00Z"}',
    ]
    files = _files(spark, bodies)
    orders = {r["ingest_file_name"]: r for r in stream_orders_rows(files).collect()}
    assert set(orders) == {"f0.json", "f1.json", "f2.json", "f4.json"}
    o1 = orders["f0.json"]
    assert o1["customer_id"] == "C1" and o1["shipping_address_zip"] == 501
    assert o1["submitted_at"] == datetime.datetime(2019, 12, 31, 22, 30)
    assert o1["submitted_yyyy_mm"] == "2019-12"
    assert orders["f1.json"]["submitted_at"] == datetime.datetime(2020, 2, 1, 10, 0)
    assert orders["f2.json"]["submitted_at"] is None
    assert orders["f4.json"]["order_id"] is None
    lines = stream_line_item_rows(files).collect()
    assert [(r["product_id"], r["product_quantity"], r["product_sold_price"]) for r in lines] == [
        ("P1", 2, Decimal("1.01")), ("P2", None, None)]
    accepted, rejected = split_order_files(files)
    reasons = {r["file_name"]: r["reason"] for r in rejected.collect()}
    assert reasons == {"f2.json": "bad_submitted_at", "f3.json": "invalid_json",
                       "f4.json": "missing_order_id"}
    assert accepted.count() == 2


def test_utc_fields_ignore_session_zone_in_repeated_hour(spark):
    from orderlake.functions.cleaning import utc_date, utc_hour, utc_month, utc_year
    # 08:30Z and 09:30Z are both 01:30 on the Los Angeles clock on 2018-11-04.
    df = spark.createDataFrame([(1541320200,), (1541323800,), (1543622399,), (None,)], "s long").select(
        F.timestamp_seconds("s").alias("t"))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        rows = df.select(utc_hour("t"), utc_date("t"), utc_month("t"), utc_year("t")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [tuple(r) for r in rows] == [
        (8, datetime.date(2018, 11, 4), "2018-11", 2018),
        (9, datetime.date(2018, 11, 4), "2018-11", 2018),
        (23, datetime.date(2018, 11, 30), "2018-11", 2018),
        (None, None, None, None)]


def test_current_order_is_the_latest_file_or_the_last_batch_record(spark):
    import datetime
    from orderlake.plans.model import current_orders
    from orderlake.schemas import ORDER_FILE_SCHEMA
    from tests_support import raw_rows
    raw = raw_rows(spark, [
        {"order_id": "A", "customer_id": "old", "ingest_file_name": "2018"},
        {"order_id": "A", "customer_id": None, "ingest_file_name": "2019"},
        {"order_id": "A", "customer_id": "new", "ingest_file_name": "2019"},
        {"order_id": "B", "customer_id": "batch", "ingest_file_name": "2019"},
        {"order_id": None, "customer_id": "nobody", "ingest_file_name": "2019"}])
    day = datetime.datetime(2020, 1, 1)
    files = spark.createDataFrame([  # order files made up for the test
        ("1", day, '{"orderId": "B", "customerId": "first"}'),
        ("3", day + datetime.timedelta(1), '{"orderId": "B", "customerId": "last"}'),
        ("2", day + datetime.timedelta(1), '{"orderId": "B", "customerId": "tie"}'),
        ("9", day + datetime.timedelta(2), '{"orderId": "B", ')], ORDER_FILE_SCHEMA)
    rows = current_orders(raw, files).select("order_id", "customer_id", "ingest_file_name").collect()
    assert sorted(map(tuple, rows)) == [("A", "new", "2019"), ("B", "last", "3")]
