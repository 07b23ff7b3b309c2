"""From raw rows to the lake's four tables, and from order files to rows of those tables.

Batch builds read the raw order-line rows of :mod:`orderlake.plans.ingest`:

* ``sales_reps`` -- one row per distinct rep record; the SSN spelling is flagged before
  the hyphens are removed, so a rep seen with both spellings keeps two rows;
* ``orders``     -- one row per distinct order record, with a UTC month key;
* ``line_items`` -- every line, repeats kept, with typed quantity and sold price;
* ``products``   -- the catalog flattened, without products that have no price.

The order-file functions turn arrived JSON files into ``orders`` and ``line_items`` rows.
They are plain DataFrame transforms, so the same code serves a static read of the files
and a Structured Streaming query over them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.cleaning import (
    epoch_seconds_to_timestamp,
    has_hyphen,
    iso_to_timestamp,
    strip_chars,
    to_int,
    to_long,
    to_money,
    utc_month,
)
from orderlake.functions.json_fields import field, parse_object, parse_object_array
from orderlake.operators.dedup import ROWS, count_distinct_rows, dedup_keep_smallest
from orderlake.schemas import (
    LINE_ITEMS_SCHEMA,
    ORDERS_SCHEMA,
    PRODUCTS_SCHEMA,
    SALES_REPS_SCHEMA,
)

LINEAGE = ["ingest_file_name", "ingested_at"]

SALES_REP_COLUMNS = SALES_REPS_SCHEMA.names
ORDER_COLUMNS = ORDERS_SCHEMA.names
LINE_ITEM_COLUMNS = LINE_ITEMS_SCHEMA.names
PRODUCT_COLUMNS = PRODUCTS_SCHEMA.names

SALES_REP_KEY = [c for c in SALES_REP_COLUMNS if c not in LINEAGE]
ORDER_KEY = [c for c in ORDER_COLUMNS if c not in LINEAGE and c != "submitted_yyyy_mm"]


# --- batch builds -------------------------------------------------------------------

def typed_sales_rep_rows(raw: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Rep columns of raw rows, typed, before deduplication (plus ``extra`` columns)."""
    return raw.select(
        "sales_rep_id",
        to_long(strip_chars("sales_rep_ssn", "-")).alias("sales_rep_ssn"),
        "sales_rep_first_name",
        "sales_rep_last_name",
        "sales_rep_address",
        "sales_rep_city",
        "sales_rep_state",
        to_int("sales_rep_zip").alias("sales_rep_zip"),
        "ingest_file_name",
        "ingested_at",
        has_hyphen("sales_rep_ssn").alias("_error_ssn_format"),
        *extra,
    )


def build_sales_reps(raw: DataFrame) -> DataFrame:
    """Rep dimension: one row per distinct typed rep record; lineage of the smallest file."""
    return dedup_keep_smallest(typed_sales_rep_rows(raw), SALES_REP_KEY, LINEAGE).select(
        *SALES_REP_COLUMNS
    )


def typed_order_rows(raw: DataFrame) -> DataFrame:
    """Order columns of raw rows, typed, before deduplication (no month key yet)."""
    return raw.select(
        epoch_seconds_to_timestamp("submitted_at").alias("submitted_at"),
        "order_id",
        "customer_id",
        "sales_rep_id",
        "shipping_address_attention",
        "shipping_address_address",
        "shipping_address_city",
        "shipping_address_state",
        to_int("shipping_address_zip").alias("shipping_address_zip"),
        "ingest_file_name",
        "ingested_at",
    )


def build_orders(raw: DataFrame) -> DataFrame:
    """Order fact: lines collapsed to distinct order records, with the UTC month key.

    An order whose lines disagree in any order field keeps one row per version; an order
    found in two files keeps one row, with the lineage of the smaller file name.
    """
    deduped = dedup_keep_smallest(typed_order_rows(raw), ORDER_KEY, LINEAGE)
    return deduped.withColumn("submitted_yyyy_mm", utc_month("submitted_at")).select(
        *ORDER_COLUMNS
    )


def build_line_items(raw: DataFrame) -> DataFrame:
    """Line-item fact: every raw line, typed; exact repeats are kept."""
    return raw.select(
        "order_id",
        "product_id",
        to_int("product_quantity").alias("product_quantity"),
        to_money("product_sold_price").alias("product_sold_price"),
        "ingest_file_name",
        "ingested_at",
    )


def flatten_catalog(catalog: DataFrame) -> DataFrame:
    """Catalog rows flattened to the products columns, priced or not."""
    return catalog.select(
        F.col("_product_id").alias("product_id"),
        "color",
        "model_name",
        "model_number",
        F.col("price._base_price").alias("base_price"),
        F.col("price._color_adj").alias("color_adj"),
        F.col("price._size_adj").alias("size_adj"),
        F.col("price.usd").alias("price"),
        "size",
    )


def build_products(catalog: DataFrame) -> DataFrame:
    """Products: the flattened catalog without rows that have no price; repeats kept."""
    return flatten_catalog(catalog).where(F.col("price").isNotNull())


def current_orders(raw: DataFrame, files: DataFrame) -> DataFrame:
    """One row per order id: its latest arrived order file, else its record in the last of the batch files.

    What remains equal is decided by the values, column by column; nulls lose.
    """
    values = ["submitted_at", "submitted_yyyy_mm", *[c for c in ORDER_KEY if c not in ("order_id", "submitted_at")]]
    # the lines of an order are reduced to its different records before any are compared
    batch = count_distinct_rows(typed_order_rows(raw).drop("ingested_at")).select(
        "*", utc_month("submitted_at").alias("submitted_yyyy_mm"), F.lit(None).cast("timestamp").alias("arrived_at"))
    streamed = order_rows_from_files(parse_order_files(files), extra=("arrived_at",)).drop("ingested_at").withColumn(ROWS, F.lit(1).cast("long"))
    rows = batch.withColumn("streamed", F.lit(False)).unionByName(streamed.withColumn("streamed", F.lit(True)))
    latest = F.max(F.struct("streamed", "arrived_at", "ingest_file_name", *values)).alias("latest")
    return (rows.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(latest, F.sum(ROWS).alias(ROWS)).where(F.col(ROWS) > 0)
            .select("order_id", *[f"latest.{c}" for c in values], "latest.ingest_file_name"))


# --- order files ---------------------------------------------------------------------

def parse_order_files(files: DataFrame) -> DataFrame:
    """Arrived order files with their JSON parsed into case-insensitive fields.

    Adds ``_doc`` (the top-level object as a string map, null when the body is not a JSON
    object) and the raw text of each field the tables need.
    """
    doc = parse_object(F.col("body"))
    return files.select("*", doc.alias("_doc")).select(
        "*",
        field(F.col("_doc"), "orderId").alias("_order_id"),
        field(F.col("_doc"), "submittedAt").alias("_submitted_at"),
    )


def order_rows_from_files(parsed: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One ``orders`` row per file whose body is a JSON object (re-sent files included).

    ``extra`` names input columns (such as ``arrived_at``) carried after the order columns.
    """
    doc = F.col("_doc")
    address = F.col("_address")
    submitted = iso_to_timestamp(F.col("_submitted_at"))
    with_address = parsed.where(doc.isNotNull()).select("*", parse_object(field(doc, "shippingAddress")).alias("_address"))
    return with_address.select(
        submitted.alias("submitted_at"),
        utc_month(submitted).alias("submitted_yyyy_mm"),
        F.col("_order_id").alias("order_id"),
        field(doc, "customerId").alias("customer_id"),
        field(doc, "salesRepId").alias("sales_rep_id"),
        field(address, "attention").alias("shipping_address_attention"),
        field(address, "address").alias("shipping_address_address"),
        field(address, "city").alias("shipping_address_city"),
        field(address, "state").alias("shipping_address_state"),
        to_int(field(address, "zip")).alias("shipping_address_zip"),
        F.col("file_name").alias("ingest_file_name"),
        F.current_timestamp().alias("ingested_at"),
        *extra,
    )


def line_item_rows_from_files(parsed: DataFrame) -> DataFrame:
    """One ``line_items`` row per element of each valid file's ``products`` array."""
    doc = F.col("_doc")
    products = parse_object_array(field(doc, "products"))
    exploded = parsed.where(doc.isNotNull()).select(
        "file_name", "_order_id", F.explode(products).alias("_p")
    )
    p = F.col("_p")
    return exploded.select(
        F.col("_order_id").alias("order_id"),
        field(p, "productId").alias("product_id"),
        to_int(field(p, "quantity")).alias("product_quantity"),
        to_money(field(p, "soldPrice")).alias("product_sold_price"),
        F.col("file_name").alias("ingest_file_name"),
        F.current_timestamp().alias("ingested_at"),
    )


def stream_orders_rows(files: DataFrame) -> DataFrame:
    """``orders`` rows of arrived order files (static or streaming DataFrame)."""
    return order_rows_from_files(parse_order_files(files))


def stream_line_item_rows(files: DataFrame) -> DataFrame:
    """``line_items`` rows of arrived order files (static or streaming DataFrame)."""
    return line_item_rows_from_files(parse_order_files(files))


def split_order_files(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted parsed files, rejected files with reason)."""
    parsed = parse_order_files(files).withColumn("_reject", reject_reason_expr())
    accepted = parsed.where(F.col("_reject").isNull()).drop("_reject")
    rejected = parsed.where(F.col("_reject").isNotNull()).select(
        "file_name", "arrived_at", F.col("_reject").alias("reason"), "body"
    )
    return accepted, rejected


def reject_reason_expr() -> F.Column:
    """Why a parsed order file cannot become a valid order, or null when it can.

    Only the first failing check is named: invalid_json, missing_order_id,
    bad_submitted_at.
    """
    order_id = F.col("_order_id")
    return (
        F.when(F.col("_doc").isNull(), F.lit("invalid_json"))
        .when(order_id.isNull() | (F.trim(order_id) == ""), F.lit("missing_order_id"))
        .when(iso_to_timestamp(F.col("_submitted_at")).isNull(), F.lit("bad_submitted_at"))
    )
