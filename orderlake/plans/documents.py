"""Orders as nested documents: the current version of each with its lines, in the layout of arriving order files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.plans.model import build_line_items, current_orders, parse_order_files, line_item_rows_from_files

ADDRESS = ("attention", "address", "city", "state", "zip")


def order_documents(raw: DataFrame, files: DataFrame) -> DataFrame:
    """One document per order id of batch rows and order files, as :func:`current_orders` has it, with ``products``.

    The lines come from the file that the current version comes from, so an order that was exported, sent or changed
    again has them once. They are sorted by product, quantity and price, nulls first; an order without lines has an empty list.
    """
    lines = build_line_items(raw).unionByName(line_item_rows_from_files(parse_order_files(files)))
    product = F.struct("product_id", F.col("product_quantity").alias("quantity"), F.col("product_sold_price").alias("sold_price"))
    # both sides are dealt by order and file, so each is shuffled once
    by_file = lines.where("order_id is not null").groupBy("order_id", "ingest_file_name").agg(F.sort_array(F.collect_list(product)).alias("products"))
    return (current_orders(raw, files).join(by_file, ["order_id", "ingest_file_name"], "left")
            .select("order_id", "submitted_at", "customer_id", "sales_rep_id",
                    F.struct(*[F.col(f"shipping_address_{c}").alias(c) for c in ADDRESS]).alias("shipping_address"),
                    F.coalesce("products", F.array().cast(by_file.schema["products"].dataType)).alias("products")))


def _utc_text(time: Column) -> Column:
    """ISO-8601 text of an instant, in UTC whatever the session's zone."""
    seconds = (F.unix_micros(time).cast("decimal(24,6)") / F.lit(1_000_000)).cast("decimal(18,6)")
    return F.date_format(F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'") + F.make_dt_interval(secs=seconds), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


def as_order_json(documents: DataFrame) -> DataFrame:
    """Documents as JSON text in a column ``value``, with the keys of arriving order files; nulls are left out."""
    return documents.select(F.to_json(F.struct(
        F.col("order_id").alias("orderId"), F.col("customer_id").alias("customerId"), F.col("sales_rep_id").alias("salesRepId"),
        _utc_text(F.col("submitted_at")).alias("submittedAt"), F.col("shipping_address").alias("shippingAddress"),
        F.transform("products", lambda p: F.struct(p["product_id"].alias("productId"), p["quantity"].alias("quantity"),
                                                   p["sold_price"].alias("soldPrice"))).alias("products"))).alias("value"))
