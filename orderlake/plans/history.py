"""Batch history stored file by file, so that single files can be withdrawn and customers forgotten.

Every batch file is a load of its own in the raw rows (``batched_orders``), ``line_items`` and
``orders``, so taking it out of them drops partitions and rewrites nothing else. An order or rep
record belongs to the smallest file that holds it. ``record_files`` remembers all the others: when a
record's file goes, the record moves to the next one. Every change is staged before the first row is
dropped, and a change that broke off is finished by running it again.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.plans.lake import Lake, read_complete
from orderlake.plans.loads import mark_done, next_attempt, replace_staged
from orderlake.plans.model import LINEAGE, ORDER_KEY, SALES_REP_KEY, build_line_items, build_orders, build_sales_reps, typed_order_rows, typed_sales_rep_rows
from orderlake.schemas import HISTORY_LOAD, LOAD_ID

FILE = "ingest_file_name"
RECORD_KEYS = {"orders": ORDER_KEY, "sales_reps": SALES_REP_KEY}
PERSONAL = ["customer_id", "shipping_address_attention", "shipping_address_address", "shipping_address_city", "shipping_address_zip"]


def file_load(file_name: str) -> str:
    """Load id of one batch file."""
    return f"{HISTORY_LOAD}-{hashlib.sha256(file_name.encode()).hexdigest()[:16]}"


def _file_load(file_name: str = FILE) -> Column:
    return F.concat(F.lit(f"{HISTORY_LOAD}-"), F.sha2(file_name, 256).substr(1, 16))


def _record(table: str, rows: DataFrame) -> Column:
    """A digest of the values that make a row of ``table`` a record of its own; nulls are equal, and no text is null."""
    values = [F.unix_micros(c) if rows.schema[c].dataType.typeName() == "timestamp" else F.col(c) for c in RECORD_KEYS[table]]
    return F.sha2(F.to_json(F.array(*[v.cast("string") for v in values])), 256).alias("record")


def record_files(raw: DataFrame) -> DataFrame:
    """(table_name, record, ingest_file_name, ingested_at): every file that holds each order and rep record."""
    typed = {"orders": typed_order_rows(raw), "sales_reps": typed_sales_rep_rows(raw)}
    one = lambda table, rows: rows.select(F.lit(table).alias("table_name"), _record(table, rows), *LINEAGE).distinct()
    return one("orders", typed["orders"]).unionByName(one("sales_reps", typed["sales_reps"]))


def store_history(lake: Lake, raw: DataFrame) -> None:
    """Store raw batch rows and the tables built from them, file by file."""
    lake.replace_table(raw, "batched_orders", _file_load())
    raw = lake.read("batched_orders")
    lake.replace_table(record_files(raw), "record_files", _file_load())
    lake.replace_table(build_sales_reps(raw), "sales_reps")
    lake.replace_table(build_orders(raw), "orders", _file_load())
    lake.replace_table(build_line_items(raw), "line_items", _file_load())


# --- withdrawing a file -------------------------------------------------------------------

def _moved(lake: Lake, table: str, file_name: str) -> DataFrame:
    """The records of ``table`` that belong to a file and that others hold too, each with the smallest of these."""
    load = F.col(LOAD_ID).startswith(file_load(file_name))
    rows = lake.read(table, include_load_id=True)
    own = (rows.where(load) if LOAD_ID in rows.columns else rows).where(F.col(FILE) == file_name)
    others = lake.read("record_files", include_load_id=True).where(~load & (F.col("table_name") == table))
    smallest = F.min(F.struct(*LINEAGE)).alias("next")
    found = others.join(own.select(_record(table, own)).distinct(), "record", "left_semi").groupBy("record").agg(smallest)
    return own.drop(*LINEAGE, LOAD_ID).withColumn("record", _record(table, own)).join(found, "record").select("*", "next.*").drop("record", "next")


def withdraw_file(lake: Lake, file_name: str) -> bool:
    """Take a batch file out of the lake; what other files also hold stays. False if the lake does not have the file."""
    load = file_load(file_name)
    folder = next_attempt(lake, f"withdraw-{load}")
    if read_complete(lake, f"{folder}/sales_reps") is None:
        if not any((s[LOAD_ID] or "").startswith(load) for s in lake.partitions("record_files")):
            return False
        _moved(lake, "orders", file_name).write.mode("overwrite").parquet(f"{folder}/orders")
        reps = lake.read("sales_reps")
        left = reps.where(F.col(FILE) != file_name).unionByName(_moved(lake, "sales_reps", file_name))
        left.write.mode("overwrite").parquet(f"{folder}/sales_reps")
    for table in ("batched_orders", "line_items", "orders", "record_files"):
        lake.drop_loads(table, load)
    # a load of their own beside the next file's rows, which goes when that file is withdrawn in its turn
    moved = F.concat(_file_load(), F.lit(load.removeprefix(HISTORY_LOAD)))
    lake.insert_rows(lake.spark.read.parquet(f"{folder}/orders"), "orders", moved)
    lake.replace_table(lake.spark.read.parquet(f"{folder}/sales_reps"), "sales_reps")
    mark_done(lake, folder)
    return True


def rows_per_file(lake: Lake, tables: tuple[str, ...] = ("batched_orders", "sales_reps", "orders", "line_items")) -> DataFrame:
    """(table_name, ingest_file_name, row_count) of what is stored."""
    out = None
    for table in tables:
        one = lake.read(table).groupBy(FILE).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(table).alias("table_name"), FILE, "row_count")
        out = one if out is None else out.unionByName(one)
    return out


# --- forgetting customers -----------------------------------------------------------------

def _who(rows: DataFrame) -> Column:
    """Whom a row is about: its customer, or else its order."""
    return F.coalesce(F.concat(F.lit("customer "), rows["customer_id"]), F.concat(F.lit("order "), rows["order_id"]))


def inactive_customers(orders: DataFrame, cutoff: str) -> DataFrame:
    """Customers with orders but none at or after ``cutoff`` (ISO time), and the orders that name one of them, as in ``_who``."""
    last = orders.where("customer_id is not null").groupBy("customer_id").agg(F.max("submitted_at").alias("last"))
    gone = last.where(F.col("last") < F.lit(cutoff).cast("timestamp")).select("customer_id")
    theirs = orders.where("order_id is not null").join(gone, "customer_id", "left_semi").select("order_id").distinct()
    return gone.select(F.concat(F.lit("customer "), "customer_id").alias("who")).unionByName(theirs.select(F.concat(F.lit("order "), "order_id").alias("who")))


def _stage_anonymized(lake: Lake, table: str, by: str, gone: DataFrame, folder: str) -> int:
    """Stage the new rows of all partitions of ``table`` that name someone ``gone``; returns how many partitions that are."""
    rows = lake.read(table, include_load_id=True)
    rows.join(gone, _who(rows) == gone["who"], "left_semi").select(by).distinct().write.mode("overwrite").parquet(f"{folder}/{table}/values")
    values = [r[0] for r in lake.spark.read.parquet(f"{folder}/{table}/values").collect()]
    rows = rows.where(F.coalesce(F.col(by).isin([v for v in values if v is not None]), F.lit(None in values)))
    marked = rows.join(gone, _who(rows) == gone["who"], "left")
    marked.select(*[F.when(F.col("who").isNull(), F.col(c)).alias(c) if c in PERSONAL else F.col(c) for c in rows.columns]).write.mode("overwrite").parquet(f"{folder}/{table}/rows")
    return len(values)


def anonymize_inactive_customers(lake: Lake, cutoff: str) -> bool:
    """Take personal data off all orders of customers who have not ordered since ``cutoff``, in ``orders`` and the raw rows.

    Rows without a customer follow their order id. States, times and reps stay, so sales figures do, too. Only
    partitions that name such a customer are rewritten. False if there is nothing left to take off.
    """
    folder = next_attempt(lake, f"anonymize-{hashlib.sha256(cutoff.encode()).hexdigest()[:16]}")
    partitions = {"orders": "submitted_yyyy_mm", "batched_orders": LOAD_ID, "record_files": LOAD_ID}
    if read_complete(lake, f"{folder}/record_files/rows") is None:
        gone = inactive_customers(lake.read("orders"), cutoff)
        if not sum([_stage_anonymized(lake, t, partitions[t], gone, folder) for t in ("orders", "batched_orders")]):
            return False
        # records are known by their values, and these have changed
        raw = lake.spark.read.parquet(f"{folder}/batched_orders/rows")
        raw.select(LOAD_ID).distinct().write.mode("overwrite").parquet(f"{folder}/record_files/values")
        record_files(raw).withColumn(LOAD_ID, _file_load()).write.mode("overwrite").parquet(f"{folder}/record_files/rows")
    for table, by in partitions.items():
        replace_staged(lake, table, by, f"{folder}/{table}/rows", f"{folder}/{table}/values")
    mark_done(lake, folder)
    return True
