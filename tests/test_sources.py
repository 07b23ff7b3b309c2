"""Readers of the original file formats, on small files written here (made-up rows)."""

import os

from orderlake.plans.ingest import ingest_csv_orders, ingest_fixed_width_orders, ingest_tsv_orders
from orderlake.plans.lake import Lake
from orderlake.plans.model import build_products, stream_orders_rows
from orderlake.schemas import CSV_HEADER, RAW_FIELDS
from orderlake.sources.files import (
    infer_json_schema,
    read_csv_positional,
    read_fixed_width_text,
    read_order_json_files,
    read_product_xml,
    read_tsv,
)

from tests_support import raw_rows


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_fixed_width_text_file(spark, scratch):
    line = "1509863400".ljust(15) + "O1".ljust(40)
    write(f"{scratch}/fw/orders_2017.txt", line + "\n" + line + "\n")
    rows = ingest_fixed_width_orders(read_fixed_width_text(spark, f"{scratch}/fw")).collect()
    assert len(rows) == 2 and rows[0]["order_id"] == "O1" and rows[0]["customer_id"] is None
    assert rows[0]["ingest_file_name"].startswith("file:") and rows[0]["ingest_file_name"].endswith(
        "orders_2017.txt")


def test_tsv_file_keeps_text(spark, scratch):
    header = "\t".join(RAW_FIELDS)
    values = ["1514806266", "O1", "null", "NULL", ' "q" '] + [""] + ["v"] * 13
    write(f"{scratch}/tsv/orders_2018.tsv", header + "\n" + "\t".join(values) + "\n")
    row = ingest_tsv_orders(read_tsv(spark, f"{scratch}/tsv")).first()
    assert row["customer_id"] is None and row["sales_rep_id"] == "NULL"
    assert row["sales_rep_ssn"] == ' "q" '
    assert row["sales_rep_first_name"] is None  # an empty field reads as null


def test_csv_file_names_by_position(spark, scratch):
    header = ",".join(f"col{i}" for i in range(19))
    values = ["1546300800", "O9"] + ["null"] + ["x"] * 16
    write(f"{scratch}/csv/orders_2019.csv", header + "\n" + ",".join(values) + "\n")
    df = read_csv_positional(spark, f"{scratch}/csv")
    assert df.columns[:19] == CSV_HEADER
    row = ingest_csv_orders(df).first()
    assert row["order_id"] == "O9" and row["customer_id"] is None


def test_product_xml_file(spark, scratch):
    write(f"{scratch}/xml/products.xml", """<products>
  <product product_id="P4"><color>green</color><model_name>small ring</model_name>
    <model_number>000004</model_number><size>S11</size>
    <price base_price="900.4" color_adj="1.0" size_adj="1.5"><usd>900.4</usd></price></product>
  <product product_id="P25"><color>red</color><model_number>007</model_number></product>
</products>""")
    catalog = read_product_xml(spark, f"{scratch}/xml")
    products = build_products(catalog).collect()
    assert [(p["product_id"], p["model_number"], p["price"], p["size_adj"]) for p in products] == [
        ("P4", "000004", 900.4, 1.5)]
    assert catalog.count() == 2


def test_json_order_files(spark, scratch):
    write(f"{scratch}/json/a.json", '{"orderId":"O1","submittedAt":"2020-01-01T00:00:00Z","products":[]}')
    write(f"{scratch}/json/b.json", '{"orderId":"O2","customerID":"C2"}')
    files = read_order_json_files(spark, f"{scratch}/json")
    orders = sorted((r["order_id"], r["customer_id"]) for r in stream_orders_rows(files).collect())
    assert orders == [("O1", None), ("O2", "C2")]
    assert {"orderId", "customerID"} <= set(infer_json_schema(spark, f"{scratch}/json").names)


def test_cached_view_serves_three_extractions(spark):
    lake = Lake.create(spark)
    raw = raw_rows(spark, [{"order_id": "O1"}, {"order_id": "O2"}])
    cached = lake.cache_view(raw, "raw_batch_for_test")
    assert spark.catalog.isCached("raw_batch_for_test")
    assert cached.count() == 2
    lake.release_view("raw_batch_for_test")
    assert not spark.catalog.tableExists("raw_batch_for_test")


def test_inferred_schema_lists_every_key_spelling(spark):
    import duckdb

    from orderlake import jobs
    from conftest import data_dir
    path = f"{data_dir('odd')}/order_stream_files.parquet"
    expected = dict(duckdb.sql(
        f"SELECT k, count(*) FROM (SELECT unnest(json_keys(body)) AS k FROM '{path}' "
        f"WHERE json_valid(body) AND json_type(body) = 'OBJECT') GROUP BY k").fetchall())
    rows = jobs.run_infer_order_json_schema(spark, data_dir("odd")).collect()
    assert {r.key: r.files for r in rows} == expected
    types = {r.key: r.value_type for r in rows}
    assert types["products"].startswith("ARRAY<OBJECT<") and "soldPrice" in types["products"]
    assert types["shippingAddress"].startswith("OBJECT<")


def test_command_line_lists_and_runs_jobs(spark, capsys):
    from orderlake import jobs
    from conftest import data_dir
    assert jobs.main(["orderlake.jobs"]) == 2
    assert "orders_by_state" in capsys.readouterr().out
    assert jobs.main(["orderlake.jobs", "batch_ingest_counts", data_dir()]) == 0
    assert "ingest_file_name" in capsys.readouterr().out
