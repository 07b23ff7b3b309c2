"""Market-basket analysis: products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def product_pairs_in_orders(line_items: DataFrame, min_orders: int = 2) -> DataFrame:
    """Unordered product pairs found together in at least ``min_orders`` distinct orders.

    Lines are first reduced to distinct (order, product) baskets, so repeated lines
    count an order once. A pair can only reach ``min_orders`` if both products do, so
    products in fewer orders are pruned before the self-join on order id. The pairs of
    an order are its output itself, so the join emits each order's pairs of surviving
    products exactly once (``product_a < product_b``) and aggregates them partially
    before the shuffle.
    """
    baskets = line_items.where(
        F.col("order_id").isNotNull() & F.col("product_id").isNotNull()
    ).select("order_id", "product_id").distinct()
    frequent = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n")).where(
        F.col("_n") >= min_orders).select("product_id")
    kept = baskets.join(frequent, "product_id", "left_semi")
    a = kept.select("order_id", F.col("product_id").alias("product_a"))
    b = kept.select("order_id", F.col("product_id").alias("product_b"))
    pairs = a.join(b, "order_id").where(F.col("product_a") < F.col("product_b"))
    return pairs.groupBy("product_a", "product_b").agg(
        F.count(F.lit(1)).alias("orders")).where(F.col("orders") >= min_orders)
