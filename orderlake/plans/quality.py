"""Data-quality reports over raw rows and lake tables.

These jobs make visible what the table builds keep silent: repeated keys, values lost
to typing, orphaned lines, unpriced and duplicated catalog entries, and the table
contracts that gate a full load. Each is one aggregation or one join; none brings rows
to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.functions.cleaning import (
    utc_month,
    epoch_seconds_to_timestamp,
    to_int,
    to_long,
    to_money,
    strip_chars,
)
from orderlake.operators.aggregates import largest, smallest
from orderlake.schemas import FIXED_WIDTH_RECORD_LENGTH, RAW_FIELDS, TABLE_KEYS, TABLE_SCHEMAS


# --- raw batch audits ------------------------------------------------------------------

def batch_ingest_counts(raw: DataFrame) -> DataFrame:
    """Per ingested file: rows, distinct orders, and rows missing an order id or price."""
    return raw.groupBy("ingest_file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("order_id").alias("distinct_orders"),
        F.count_if(F.col("order_id").isNull()).alias("null_order_ids"),
        F.count_if(F.col("product_sold_price").isNull()).alias("null_prices"),
    )


MISSING_MARKERS = ("null", "none", "n/a", "")

# White space for padding and marker checks: space, tab, line feed, vertical tab, form
# feed and carriage return.
WHITE_SPACE = " \t\n\u000b\f\r"


def null_token_audit(raw: DataFrame, fields: list[str] = RAW_FIELDS) -> DataFrame:
    """Per (file, field): null values, values that look like missing markers, padded values.

    One aggregation computes all counters for all fields; the wide result is then
    unpivoted, so the raw rows are read once whatever the number of fields.
    """
    aggs = []
    for f in fields:
        c = F.col(f)
        stripped = F.btrim(c, F.lit(WHITE_SPACE))
        aggs += [
            F.count_if(c.isNull()).alias(f"{f}__nulls"),
            F.count_if(F.lower(stripped).isin(*MISSING_MARKERS)).alias(f"{f}__marker_like"),
            F.count_if(stripped != c).alias(f"{f}__padded"),
        ]
    wide = raw.groupBy("ingest_file_name").agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f"{f}__nulls").alias("nulls"),
                 F.col(f"{f}__marker_like").alias("marker_like"),
                 F.col(f"{f}__padded").alias("padded"))
        for f in fields
    ])).alias("_s")
    return wide.select("ingest_file_name", stacked).select("ingest_file_name", "_s.*")


def fixed_width_record_audit(fixed_lines: DataFrame,
                             record_length: int = FIXED_WIDTH_RECORD_LENGTH) -> DataFrame:
    """Lines whose length, without one trailing carriage return, is not the record length."""
    value = F.col("value")
    one_cr_removed = F.when(value.endswith("\r"), F.expr("substring(value, 1, char_length(value) - 1)")
                            ).otherwise(value)
    length = F.char_length(one_cr_removed).cast("int")
    issue = (F.when(F.col("line_length") == 0, F.lit("empty"))
             .when(F.col("line_length") < record_length, F.lit("short"))
             .otherwise(F.lit("long")))
    return (fixed_lines.select("source_file", "value", length.alias("line_length"))
            .where(F.col("line_length") != record_length)
            .select("source_file", "value", "line_length", issue.alias("issue")))


# Raw fields that are typed by the table builds, with the typing each one gets.
TYPED_FIELDS = {
    "submitted_at": lambda c: epoch_seconds_to_timestamp(c),
    "sales_rep_ssn": lambda c: to_long(strip_chars(c, "-")),
    "sales_rep_zip": to_int,
    "shipping_address_zip": to_int,
    "product_quantity": to_int,
    "product_sold_price": to_money,
}


def quarantine_untypable_lines(raw: DataFrame) -> DataFrame:
    """One row per (raw row, field) whose non-null text types to null."""
    checks = F.array(*[
        F.when(F.col(f).isNotNull() & typed(F.col(f)).isNull(),
               F.struct(F.lit(f).alias("field"), F.col(f).alias("raw_value")))
        for f, typed in TYPED_FIELDS.items()
    ])
    failing = F.explode(F.filter(checks, lambda s: s.isNotNull())).alias("_f")
    return raw.select("ingest_file_name", "order_id", "product_id", failing).select(
        "ingest_file_name", "order_id", "product_id", "_f.field", "_f.raw_value")


def cross_file_order_duplicates(raw: DataFrame) -> DataFrame:
    pairs = raw.where(F.col("order_id").isNotNull()).select(
        "order_id", "ingest_file_name").distinct()
    return pairs.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("file_count"),
        smallest("ingest_file_name").alias("first_file"),
        largest("ingest_file_name").alias("last_file"),
    ).where(F.col("file_count") >= 2)


# --- table audits ----------------------------------------------------------------------

def rep_identity_conflicts(sales_reps: DataFrame) -> DataFrame:
    """Rep ids with several rows: how many, and how many SSN spellings and addresses."""
    return sales_reps.where(F.col("sales_rep_id").isNotNull()).groupBy("sales_rep_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct("_error_ssn_format").alias("ssn_spellings"),
        # Null counts as an address value: count distinct over a null-safe wrapper.
        F.count_distinct(F.struct("sales_rep_address")).alias("addresses"),
    ).where(F.col("versions") >= 2)


def order_identity_conflicts(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct("ingest_file_name").alias("files"),
    ).where(F.col("versions") >= 2)


def repeated_line_items(line_items: DataFrame) -> DataFrame:
    keys = ["ingest_file_name", "order_id", "product_id", "product_quantity",
            "product_sold_price"]
    return line_items.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences")).where(
        F.col("occurrences") >= 2)


def orphan_line_items(line_items: DataFrame, orders: DataFrame,
                      products: DataFrame) -> DataFrame:
    """Lines whose order or priced product is unknown.

    Each side is reduced to its distinct keys before a left join, so repeated order or
    product rows never multiply the lines.
    """
    order_ids = orders.where(F.col("order_id").isNotNull()).select(
        "order_id", F.lit(True).alias("_has_order")).distinct()
    product_ids = products.where(F.col("product_id").isNotNull()).select(
        "product_id", F.lit(True).alias("_has_product")).distinct()
    li = line_items.select("ingest_file_name", "order_id", "product_id")
    joined = li.join(order_ids, "order_id", "left").join(product_ids, "product_id", "left")
    out = joined.select(
        "ingest_file_name", "order_id", "product_id",
        F.col("_has_order").isNull().alias("missing_order"),
        F.col("_has_product").isNull().alias("missing_product"),
    )
    return out.where(F.col("missing_order") | F.col("missing_product"))


def orders_without_lines(orders: DataFrame, line_items: DataFrame) -> DataFrame:
    o = orders.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        smallest("submitted_yyyy_mm").alias("submitted_yyyy_mm"))
    li = line_items.where(F.col("order_id").isNotNull()).select("order_id")
    return o.join(li, "order_id", "left_anti")


def unknown_rep_orders(orders: DataFrame, sales_reps: DataFrame) -> DataFrame:
    reps = sales_reps.where(F.col("sales_rep_id").isNotNull()).select("sales_rep_id").distinct()
    o = orders.select("order_id", "sales_rep_id", "ingest_file_name")
    return o.join(reps, "sales_rep_id", "left_anti").select(
        "order_id", "sales_rep_id", "ingest_file_name")


def unpriced_products(catalog: DataFrame, line_items: DataFrame) -> DataFrame:
    """Catalog products with no priced listing, why, and how many lines they leave unpriced."""
    per = catalog.groupBy(F.col("_product_id").alias("product_id")).agg(
        F.count_if(F.col("price.usd").isNotNull()).alias("_priced"),
        F.count_if(F.col("price").isNull()).alias("_no_price"),
    ).where(F.col("_priced") == 0)
    reason = F.when(F.col("_no_price") > 0, F.lit("no_price")).otherwise(F.lit("no_usd"))
    lines = line_items.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"))
    return per.join(lines, "product_id", "left").select(
        "product_id", reason.alias("reason"),
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"))


def duplicate_catalog_products(catalog: DataFrame) -> DataFrame:
    row = F.struct(*[F.col(c) for c in catalog.columns])
    return catalog.groupBy(F.col("_product_id").alias("product_id")).agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_distinct("price.usd").alias("distinct_usd"),
        (F.count_distinct(F.struct(row.alias("r"))) == 1).alias("identical"),
    ).where(F.col("listings") >= 2)


# --- table contracts -------------------------------------------------------------------

def _type_signature(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def schema_mismatch(df: DataFrame, expected: T.StructType) -> int:
    """1 when the columns and types differ from the published schema, else 0."""
    return int(_type_signature(df.schema) != _type_signature(expected))


def table_contract_rules(table_name: str, df: DataFrame) -> DataFrame:
    """One row per rule for one table, from one read of it, grouped by its key."""
    key = TABLE_KEYS[table_name]
    mismatch = schema_mismatch(df, TABLE_SCHEMAS[table_name])
    no_price = F.count_if(F.col("price").isNull()) if table_name == "products" else F.lit(0)
    per_key = df.groupBy(F.col(key).alias("key")).agg(F.count(F.lit(1)).alias("n"), no_price.alias("no_price"))
    total = per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("key").isNull(), F.col("n"))), F.lit(0)).alias("null_key"),
        F.count_if(F.col("key").isNotNull() & (F.col("n") > 1)).alias("repeated_key"),
        F.coalesce(F.sum("no_price"), F.lit(0)).alias("null_price"),
    )
    rules = [("schema", F.lit(mismatch).cast("bigint")), ("row_count", F.col("row_count")),
             ("null_key", F.col("null_key")), ("repeated_key", F.col("repeated_key"))]
    if table_name == "products":
        rules.append(("null_price", F.col("null_price")))
    stacked = F.explode(F.array(*[
        F.struct(F.lit(r).alias("rule"), v.cast("bigint").alias("observed")) for r, v in rules
    ])).alias("_r")
    out = total.select(F.lit(table_name).alias("table_name"), stacked).select(
        "table_name", "_r.rule", "_r.observed")
    passed = F.when(F.col("rule") == "row_count", F.col("observed") > 0).otherwise(
        F.col("observed") == 0)
    return out.select("table_name", "rule", "observed", passed.alias("passed"))


def check_table_contracts(tables: dict[str, DataFrame]) -> DataFrame:
    """Contract report for the lake tables: schema, row count, null and repeated keys."""
    reports = [table_contract_rules(name, df) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, reports)


def late_arrivals_by_month(stream_orders: DataFrame) -> DataFrame:
    """Per submission month: streamed orders, and those whose file arrived after the month
    had closed (a later UTC month), which change a month's totals after it was reported.

    ``stream_orders`` are order rows of arrived files carrying ``arrived_at``.
    """
    o = stream_orders.where(F.col("submitted_yyyy_mm").isNotNull())
    after_close = utc_month("arrived_at") > F.col("submitted_yyyy_mm")
    out = o.groupBy("submitted_yyyy_mm").agg(
        F.count(F.lit(1)).alias("streamed_orders"),
        F.count_if(after_close).alias("arrived_after_close"),
    )
    return out.select("*", (F.col("arrived_after_close") / F.col("streamed_orders")).alias(
        "late_share"))


def column_profile(table_name: str, df: DataFrame) -> DataFrame:
    """One row per column of a table: its rows, and the column's values and different values, nulls aside."""
    counts = df.agg(F.count(F.lit(1)).alias("row_count"), *[
        F.struct(F.lit(c).alias("column_name"), F.count(c).alias("non_null"), F.count_distinct(c).alias("distinct_values")).alias(f"_{i}")
        for i, c in enumerate(df.columns)])
    return (counts.select("row_count", F.explode(F.array(*[f"_{i}" for i in range(len(df.columns))])).alias("_c"))
            .select(F.lit(table_name).alias("table_name"), "_c.column_name", "row_count", "_c.non_null", "_c.distinct_values"))
