"""Products to offer each customer next, learned from which products are bought together.

A product's chance with a customer is a mix of two estimates: its share of all buyers, and how
often it is found in the orders of those who bought what the customer has. Rare pairs prove little, so
the second estimate leans towards the first until a product has been in many orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.operators.topk import top_k_per_group
from orderlake.plans.baskets import product_pairs_in_orders

NEIGHBOURS = 20  # products remembered as bought together with each
PRIOR_ORDERS = 50  # orders of a product that weigh as much as its share of all buyers


def purchases(orders: DataFrame, line_items: DataFrame, cutoff: str) -> DataFrame:
    """Distinct (customer_id, product_id, order_id) of lines in orders submitted before ``cutoff`` (ISO time)."""
    known = orders.where(F.col("customer_id").isNotNull() & (F.col("submitted_at") < F.lit(cutoff).cast("timestamp"))).select("order_id", "customer_id").distinct()
    return line_items.where("product_id is not null").select("order_id", "product_id").distinct().join(known, "order_id")


def neighbours(bought: DataFrame, popularity: DataFrame) -> DataFrame:
    """(product_id, other, lift): for each product, the others that its orders hold more often than their share of buyers lets expect."""
    baskets = bought.select("order_id", "product_id").distinct()
    pairs = product_pairs_in_orders(baskets)
    both = pairs.select(F.col("product_a").alias("product_id"), F.col("product_b").alias("other"), "orders").unionByName(
        pairs.select(F.col("product_b").alias("product_id"), F.col("product_a").alias("other"), "orders"))
    sold = baskets.groupBy("product_id").agg(F.count("*").alias("sold"))
    lift = (F.col("orders") - F.col("sold") * F.col("share")) / (F.col("sold") + PRIOR_ORDERS)
    scored = (both.join(sold, "product_id").join(popularity.select(F.col("product_id").alias("other"), "share"), "other")
              .select("product_id", "other", lift.alias("lift")).where("lift > 0"))
    return top_k_per_group(scored, ["product_id"], [F.desc("lift"), F.asc("other")], NEIGHBOURS).drop("rank")


def recommend_products(orders: DataFrame, line_items: DataFrame, cutoff: str, k: int = 10) -> DataFrame:
    """The ``k`` products with the best chance for every customer with a purchase before ``cutoff``: (customer_id, rank, product_id).

    Only products that others bought and the customer did not are offered; fewer rows if there are fewer of these.
    """
    bought = purchases(orders, line_items, cutoff).checkpoint()
    own = bought.select("customer_id", "product_id").distinct()
    customers = own.select("customer_id").distinct().count()
    buyers = own.groupBy("product_id").agg(F.count("*").alias("buyers"))
    place = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.desc("buyers"), "product_id"))
    popular = buyers.select("product_id", (F.col("buyers") / F.lit(max(1, customers))).alias("share"), place.alias("place")).checkpoint()

    # the k most popular products that a customer lacks are among the first k + n, of which the customer has n at most
    places = own.join(popular, "product_id").groupBy("customer_id").agg(F.collect_set("place").alias("has"))
    first = F.slice(F.array_except(F.sequence(F.lit(1), F.size("has") + k), "has"), 1, k)
    usual = (places.select("customer_id", F.explode(first).alias("place")).join(popular, "place")
             .select("customer_id", "product_id", F.lit(0.0).alias("lift")))
    related = own.join(neighbours(bought, popular), "product_id").select("customer_id", F.col("other").alias("product_id"), "lift")
    chances = (related.join(own, ["customer_id", "product_id"], "left_anti").unionByName(usual)
               .groupBy("customer_id", "product_id").agg(F.sum("lift").alias("lift")).join(popular.select("product_id", "share"), "product_id"))
    return (top_k_per_group(chances, ["customer_id"], [F.desc(F.col("share") + F.col("lift")), F.asc("product_id")], k)
            .select("customer_id", "rank", "product_id"))
