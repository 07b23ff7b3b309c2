"""Layouts and published schemas of the order lake.

Every raw batch record describes one line item, with the order, the sales rep and the
shipping address repeated on each line. The same 19 fields appear in all three yearly
formats; only their encoding differs.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 19 raw order-line fields of the fixed-width history file, as
# (name, 1-based start, width) in record order. A full record is 409 characters.
FIXED_WIDTH_LAYOUT: list[tuple[str, int, int]] = [
    ("submitted_at", 1, 15),
    ("order_id", 16, 40),
    ("customer_id", 56, 40),
    ("sales_rep_id", 96, 40),
    ("sales_rep_ssn", 136, 15),
    ("sales_rep_first_name", 151, 15),
    ("sales_rep_last_name", 166, 15),
    ("sales_rep_address", 181, 40),
    ("sales_rep_city", 221, 20),
    ("sales_rep_state", 241, 2),
    ("sales_rep_zip", 243, 5),
    ("shipping_address_attention", 248, 30),
    ("shipping_address_address", 278, 40),
    ("shipping_address_city", 318, 20),
    ("shipping_address_state", 338, 2),
    ("shipping_address_zip", 340, 5),
    ("product_id", 345, 40),
    ("product_quantity", 385, 5),
    ("product_sold_price", 390, 20),
]

FIXED_WIDTH_RECORD_LENGTH = max(start + width - 1 for _, start, width in FIXED_WIDTH_LAYOUT)

RAW_FIELDS: list[str] = [name for name, _, _ in FIXED_WIDTH_LAYOUT]

# Header of the comma-separated history file, in the same order as RAW_FIELDS.
CSV_HEADER: list[str] = [
    "submittedAt", "orderId", "customerId", "salesRepId", "salesRepSsn",
    "salesRepFirstName", "salesRepLastName", "salesRepAddress", "salesRepCity",
    "salesRepState", "salesRepZip", "shippingAttention", "shippingAddress",
    "shippingCity", "shippingState", "shippingZip", "productId", "productQuantity",
    "productSoldPrice",
]

LINEAGE_COLUMNS = ["ingest_file_name", "ingested_at"]

# Hidden partition column of the fact tables that makes stream appends replay-safe:
# "history" for batch loads, "<query>-<batch id>" for each streamed micro-batch.
LOAD_ID = "_load_id"
HISTORY_LOAD = "history"


STRING, BIGINT, INT = T.StringType(), T.LongType(), T.IntegerType()
BOOLEAN, TIMESTAMP, DOUBLE = T.BooleanType(), T.TimestampType(), T.DoubleType()
MONEY = T.DecimalType(10, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype) for name, dtype in fields])


BATCHED_ORDERS_SCHEMA = _struct(
    *[(name, STRING) for name in RAW_FIELDS],
    ("ingest_file_name", STRING), ("ingested_at", TIMESTAMP),
)

SALES_REPS_SCHEMA = _struct(
    ("sales_rep_id", STRING), ("sales_rep_ssn", BIGINT), ("sales_rep_first_name", STRING),
    ("sales_rep_last_name", STRING), ("sales_rep_address", STRING), ("sales_rep_city", STRING),
    ("sales_rep_state", STRING), ("sales_rep_zip", INT), ("ingest_file_name", STRING),
    ("ingested_at", TIMESTAMP), ("_error_ssn_format", BOOLEAN),
)

ORDERS_SCHEMA = _struct(
    ("submitted_at", TIMESTAMP), ("submitted_yyyy_mm", STRING), ("order_id", STRING),
    ("customer_id", STRING), ("sales_rep_id", STRING), ("shipping_address_attention", STRING),
    ("shipping_address_address", STRING), ("shipping_address_city", STRING),
    ("shipping_address_state", STRING), ("shipping_address_zip", INT),
    ("ingest_file_name", STRING), ("ingested_at", TIMESTAMP),
)

LINE_ITEMS_SCHEMA = _struct(
    ("order_id", STRING), ("product_id", STRING), ("product_quantity", INT),
    ("product_sold_price", MONEY), ("ingest_file_name", STRING), ("ingested_at", TIMESTAMP),
)

PRODUCTS_SCHEMA = _struct(
    ("product_id", STRING), ("color", STRING), ("model_name", STRING), ("model_number", STRING),
    ("base_price", DOUBLE), ("color_adj", DOUBLE), ("size_adj", DOUBLE), ("price", DOUBLE),
    ("size", STRING),
)

# Published schema and key column of each lake table.
TABLE_SCHEMAS: dict[str, T.StructType] = {
    "sales_reps": SALES_REPS_SCHEMA,
    "orders": ORDERS_SCHEMA,
    "line_items": LINE_ITEMS_SCHEMA,
    "products": PRODUCTS_SCHEMA,
}
TABLE_KEYS: dict[str, str] = {
    "sales_reps": "sales_rep_id",
    "orders": "order_id",
    "line_items": "order_id",
    "products": "product_id",
}

# Product catalog as read from its XML export: attributes carry a "_" prefix and the
# price element becomes a struct. model_number is text so leading zeros survive.
PRODUCT_XML_SCHEMA = _struct(
    ("_product_id", STRING), ("color", STRING), ("model_name", STRING),
    ("model_number", STRING), ("size", STRING),
    ("price", _struct(("_base_price", DOUBLE), ("_color_adj", DOUBLE), ("_size_adj", DOUBLE),
                      ("usd", DOUBLE))),
)

# One arrived order file: where it landed, when, and its text.
ORDER_FILE_SCHEMA = _struct(("file_name", STRING), ("arrived_at", TIMESTAMP), ("body", STRING))
