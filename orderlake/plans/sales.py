"""Sales analytics over the lake's tables.

Every function takes table DataFrames and returns a lazily evaluated answer. Joins are
inner equi-joins that Spark plans itself: with adaptive execution on, a side whose
measured size is under the broadcast threshold is broadcast, and larger sides use a
sort-merge join whose skewed partitions (a hot rep or product) are split at run time.
Aggregations are partial before their shuffle, so a hot key is pre-aggregated on the
map side.

A rep id can be stored in several versions, and a sale counts once for each. Reports
therefore total the lines of each rep id first and multiply by the number of versions,
instead of aggregating the far larger join of lines and versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.cleaning import line_profit, line_revenue, month_index
from orderlake.operators.aggregates import smallest
from orderlake.operators.quantiles import exact_median_of_money
from orderlake.operators.topk import top_k, top_k_per_group
from orderlake.plans.lake import shared_root

MONEY = "decimal(38,2)"


# --- joined datasets -----------------------------------------------------------------

def product_line_items(line_items: DataFrame, products: DataFrame) -> DataFrame:
    """Each line joined to every product row with its product_id (exact match)."""
    li = line_items.select("order_id", "product_id", "product_quantity", "product_sold_price")
    p = products.select("product_id", "color", "model_name", "model_number", "size", "price")
    return li.join(p, "product_id").select(
        "order_id", "product_id", "product_quantity", "product_sold_price",
        "color", "model_name", "model_number", "size", "price",
    )


def order_lines(orders: DataFrame, line_items: DataFrame, products: DataFrame) -> DataFrame:
    """Line-grain join of lines, orders and priced products, with each line's profit.

    The small catalog is joined first so that unpriced lines drop out before the
    line-to-order join, the only join of two large inputs.
    """
    li = line_items.select("order_id", "product_id", "product_quantity", "product_sold_price")
    p = products.select("product_id", "color", "price")
    o = orders.select("order_id", "sales_rep_id", "shipping_address_state", "submitted_yyyy_mm")
    return li.join(p, "product_id").join(o, "order_id").withColumn("profit", line_profit())


def sales_fact(orders: DataFrame, line_items: DataFrame, products: DataFrame,
               sales_reps: DataFrame) -> DataFrame:
    """Every order line beside every stored version of its rep."""
    r = sales_reps.select("sales_rep_id", "sales_rep_first_name", "sales_rep_last_name",
                          "_error_ssn_format")
    return order_lines(orders, line_items, products).join(r, "sales_rep_id").select(
        "order_id", "product_id", "sales_rep_id", "shipping_address_state",
        "submitted_yyyy_mm", "color", "sales_rep_first_name", "sales_rep_last_name",
        "_error_ssn_format", "product_quantity", "product_sold_price", "price", "profit",
    )


def with_rep_versions(per_rep: DataFrame, sales_reps: DataFrame, *attributes: str) -> DataFrame:
    """Totals per rep id beside the number of the rep's ``versions`` with each value of ``attributes``."""
    versions = sales_reps.groupBy("sales_rep_id", *attributes).agg(F.count(F.lit(1)).alias("versions"))
    return per_rep.join(versions, "sales_rep_id")


def over_versions(total: str) -> F.Column:
    """Sum of a total per rep id, counted once for each version of the rep."""
    return F.sum(F.col(total) * F.col("versions"))


# --- the three business questions ----------------------------------------------------

def orders_by_state(orders: DataFrame) -> DataFrame:
    """Question 1: order rows per shipping state, largest first (ties by state, null last)."""
    return (
        orders.groupBy("shipping_address_state").count()
        .orderBy(F.desc("count"), F.asc_nulls_last("shipping_address_state"))
    )


def _price_stats(lines: DataFrame, sales_reps: DataFrame, *keys: str) -> tuple[DataFrame, list]:
    """Sold prices totalled per rep id and ``keys``, beside the rep's SSN flags, and the statistics of them."""
    price = F.col("product_sold_price")
    per_rep = lines.groupBy("sales_rep_id", *keys).agg(
        F.count(F.lit(1)).alias("n"), F.count(price).alias("priced"), F.sum(price).alias("total"),
        F.min(price).alias("low"), F.max(price).alias("high"))
    mean = F.try_divide(over_versions("total"), over_versions("priced"))
    return with_rep_versions(per_rep, sales_reps, "_error_ssn_format"), [
        mean.cast("decimal(14,6)").alias("avg_sold_price"),
        F.min("low").alias("min_sold_price"),
        F.max("high").alias("max_sold_price"),
    ]


def sale_price_stats(lines: DataFrame, sales_reps: DataFrame, color: str = "green", state: str = "NC",
                     bad_ssn: bool = True) -> DataFrame:
    """Question 2: unweighted average, minimum and maximum sold price of matching lines.

    Always one row; no matching line gives nulls.
    """
    kept = lines.where(
        (F.col("color") == F.lit(color))
        & (F.col("shipping_address_state") == F.lit(state))
        & F.col("price").isNotNull()
    )
    per_rep, stats = _price_stats(kept, sales_reps.where(F.col("_error_ssn_format") == F.lit(bad_ssn)))
    return per_rep.agg(*stats)


def top_rep_by_profit(lines: DataFrame, sales_reps: DataFrame, k: int = 1) -> DataFrame:
    """Question 3: the rep name(s) with the largest total profit; same-name reps merged."""
    names = ["sales_rep_first_name", "sales_rep_last_name"]
    per_rep = lines.groupBy("sales_rep_id").agg(F.sum("profit").alias("profit"))
    totals = with_rep_versions(per_rep, sales_reps, *names).groupBy(*names).agg(
        over_versions("profit").cast("decimal(32,2)").alias("total_profit"))
    return top_k(totals, k, [F.desc_nulls_last("total_profit"), *[F.asc_nulls_last(n) for n in names]])


def price_stats_by_color_state(lines: DataFrame, sales_reps: DataFrame) -> DataFrame:
    """Question 2 for every (color, state, SSN flag) group."""
    keys = ["color", "shipping_address_state"]
    per_rep, stats = _price_stats(lines, sales_reps, *keys)
    return per_rep.groupBy(*keys, "_error_ssn_format").agg(over_versions("n").alias("lines"), *stats)


# --- revenue and profit ----------------------------------------------------------------

def monthly_sales_by_state(lines: DataFrame, sales_reps: DataFrame) -> DataFrame:
    keys = ["shipping_address_state", "submitted_yyyy_mm"]
    per_rep = lines.groupBy("sales_rep_id", *keys).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("product_quantity").alias("units"),
        F.sum(line_revenue()).alias("revenue"),
        F.sum("profit").alias("profit"),
    )
    return with_rep_versions(per_rep, sales_reps).groupBy(*keys).agg(
        over_versions("lines").alias("lines"),
        over_versions("units").cast("bigint").alias("units"),
        over_versions("revenue").cast(MONEY).alias("revenue"),
        over_versions("profit").cast(MONEY).alias("profit"),
    )


def state_month_over_month_growth(monthly: DataFrame) -> DataFrame:
    """Revenue per state and month beside the previous calendar month's revenue.

    The previous month is found by an equi-join on (state, month - 1), not by a window,
    so a missing month gives null instead of an older month's revenue.
    """
    cur = monthly.where(
        F.col("shipping_address_state").isNotNull() & F.col("submitted_yyyy_mm").isNotNull()
    ).select("shipping_address_state", "submitted_yyyy_mm", "revenue")
    prev = cur.select(
        "shipping_address_state",
        F.date_format(F.add_months(F.to_date(F.concat("submitted_yyyy_mm", F.lit("-01"))), 1),
                      "yyyy-MM").alias("submitted_yyyy_mm"),
        F.col("revenue").alias("prev_revenue"),
    )
    out = cur.join(prev, ["shipping_address_state", "submitted_yyyy_mm"], "left")
    growth = F.when(
        F.col("prev_revenue").isNotNull() & (F.col("prev_revenue") != 0),
        ((F.col("revenue") - F.col("prev_revenue")).cast("double")
         / F.col("prev_revenue").cast("double")),
    )
    return out.select("shipping_address_state", "submitted_yyyy_mm", "revenue",
                      "prev_revenue", growth.alias("growth"))


def revenue_by_rep(orders: DataFrame, line_items: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue and profit per rep id, from lines joined to orders and priced products."""
    li = line_items.select("order_id", "product_id", "product_quantity", "product_sold_price")
    p = products.select("product_id", "price")
    o = orders.select("order_id", "sales_rep_id").where(F.col("sales_rep_id").isNotNull())
    joined = li.join(p, "product_id").join(o, "order_id")
    return joined.groupBy("sales_rep_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(line_revenue()).cast(MONEY).alias("revenue"),
        F.sum(line_profit()).cast(MONEY).alias("profit"),
    )


def top_reps_by_profit_k(rep_revenue: DataFrame, k: int = 10) -> DataFrame:
    ranked = top_k(rep_revenue.where(F.col("profit").isNotNull()), k,
                   [F.desc("profit"), F.asc("sales_rep_id")])
    w = Window.orderBy(F.desc("profit"), F.asc("sales_rep_id"))
    return ranked.select(F.row_number().over(w).alias("rank"), "sales_rep_id", "profit")


def rep_state(sales_reps: DataFrame) -> DataFrame:
    """Each rep id's state: the smallest non-null state among its rep rows."""
    return sales_reps.groupBy("sales_rep_id").agg(smallest("sales_rep_state").alias("sales_rep_state"))


def rep_profit_rank_in_state(rep_revenue: DataFrame, sales_reps: DataFrame) -> DataFrame:
    """Dense rank of reps by profit within their state.

    The window partitions by state over one row per rep, so its input is bounded by the
    number of reps, not by the number of lines.
    """
    r = rep_revenue.where(F.col("profit").isNotNull()).select("sales_rep_id", "profit")
    joined = r.join(rep_state(sales_reps), "sales_rep_id", "left")
    w = Window.partitionBy("sales_rep_state").orderBy(F.desc("profit"))
    return joined.select("sales_rep_state", "sales_rep_id", "profit",
                         F.dense_rank().over(w).alias("rank"))


def rep_cumulative_monthly_revenue(orders: DataFrame, line_items: DataFrame) -> DataFrame:
    li = line_items.select("order_id", "product_quantity", "product_sold_price")
    o = orders.select("order_id", "sales_rep_id", "submitted_yyyy_mm").where(
        F.col("sales_rep_id").isNotNull() & F.col("submitted_yyyy_mm").isNotNull()
    )
    monthly = li.join(o, "order_id").groupBy("sales_rep_id", "submitted_yyyy_mm").agg(
        F.coalesce(F.sum(line_revenue()), F.lit(0)).cast(MONEY).alias("revenue")
    )
    w = (Window.partitionBy("sales_rep_id").orderBy("submitted_yyyy_mm")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return monthly.select("sales_rep_id", "submitted_yyyy_mm", "revenue",
                          F.sum("revenue").over(w).cast(MONEY).alias("running_revenue"))


def profit_by_product(product_lines: DataFrame) -> DataFrame:
    return product_lines.groupBy("product_id").agg(
        smallest("color").alias("color"),
        smallest("model_name").alias("model_name"),
        F.sum("product_quantity").cast("bigint").alias("units"),
        F.sum(line_revenue()).cast(MONEY).alias("revenue"),
        F.sum(line_profit()).cast(MONEY).alias("profit"),
    )


def top_products_by_units(orders: DataFrame, line_items: DataFrame, k: int = 20) -> DataFrame:
    """The k products with most units per order year; ranked within each year.

    Units are summed per (year, product) first, so the per-year window ranks one row per
    product, never the lines themselves.
    """
    li = line_items.select("order_id", "product_id", "product_quantity").where(
        F.col("product_id").isNotNull() & F.col("product_quantity").isNotNull()
    )
    o = orders.select("order_id", F.substring("submitted_yyyy_mm", 1, 4).alias("year")).where(
        F.col("year").isNotNull()
    )
    units = li.join(o, "order_id").groupBy("year", "product_id").agg(
        F.sum("product_quantity").cast("bigint").alias("units")
    )
    ranked = top_k_per_group(units, ["year"], [F.desc("units"), F.asc("product_id")], k, "rank")
    return ranked.select("year", "rank", "product_id", "units")


def color_revenue_share_by_state(lines: DataFrame, sales_reps: DataFrame) -> DataFrame:
    per_rep = lines.groupBy("sales_rep_id", "shipping_address_state", "color").agg(
        F.sum(line_revenue()).alias("revenue"))
    per = with_rep_versions(per_rep, sales_reps).groupBy("shipping_address_state", "color").agg(
        over_versions("revenue").cast(MONEY).alias("revenue"))
    w = Window.partitionBy("shipping_address_state")
    total = F.sum("revenue").over(w)
    share = F.when(total.isNotNull() & (total != 0),
                   F.col("revenue").cast("double") / total.cast("double"))
    return per.select("shipping_address_state", "color", "revenue", share.alias("share"))


def below_catalog_sales_by_rep(lines: DataFrame, sales_reps: DataFrame) -> DataFrame:
    below = F.col("profit") < 0
    per_rep = lines.where(F.col("profit").isNotNull()).groupBy("sales_rep_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(below).alias("below_lines"),
        F.sum(F.when(below, F.col("profit"))).alias("lost"),
    ).where(F.col("below_lines") > 0)
    return with_rep_versions(per_rep, sales_reps).select("sales_rep_id", *[
        (F.col(c) * F.col("versions")).cast(t).alias(c)
        for c, t in (("lines", "bigint"), ("below_lines", "bigint"), ("lost", MONEY))])


def sold_price_outliers(product_lines: DataFrame, low: float = 0.5,
                        high: float = 2.0) -> DataFrame:
    ratio = F.col("product_sold_price").cast("double") / F.col("price")
    return product_lines.where(
        F.col("product_sold_price").isNotNull() & (F.col("price") > 0)
    ).select("order_id", "product_id", "product_sold_price", "price",
             ratio.alias("ratio")).where((F.col("ratio") < low) | (F.col("ratio") > high))


def exact_sold_price_median_by_state(lines: DataFrame, sales_reps: DataFrame) -> DataFrame:
    per_rep = lines.where(F.col("product_sold_price").isNotNull()).groupBy(
        "sales_rep_id", "shipping_address_state", "product_sold_price").agg(F.count(F.lit(1)).alias("lines"))
    return exact_median_of_money(
        with_rep_versions(per_rep, sales_reps), ["shipping_address_state"], "product_sold_price",
        out_scale=3, frequency=F.col("lines") * F.col("versions"),
    ).withColumnRenamed("n", "lines")


def approx_sold_price_quantiles_by_color(product_lines: DataFrame,
                                         accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile per color from a mergeable quantile sketch.

    ``percentile_approx`` keeps a bounded summary per group with rank error 1/accuracy,
    and always returns a value present in the group.
    """
    s = product_lines.where(F.col("product_sold_price").isNotNull())
    q = F.percentile_approx("product_sold_price", [0.5, 0.9], accuracy)
    return s.groupBy("color").agg(F.count(F.lit(1)).alias("lines"), q.alias("_q")).select(
        "color", "lines", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


# --- orders and customers ---------------------------------------------------------------

def order_totals(line_items: DataFrame) -> DataFrame:
    return line_items.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("product_id").alias("distinct_products"),
        F.sum("product_quantity").cast("bigint").alias("units"),
        F.sum(line_revenue()).cast(MONEY).alias("amount"),
    )


def order_first_month(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        smallest("submitted_yyyy_mm").alias("submitted_yyyy_mm"))


def basket_size_distribution(totals: DataFrame, orders: DataFrame) -> DataFrame:
    first = order_first_month(orders)
    joined = totals.select("order_id", "lines").join(first, "order_id", "left")
    return joined.groupBy(F.substring("submitted_yyyy_mm", 1, 4).alias("year"), "lines").agg(
        F.count(F.lit(1)).alias("orders"))


def customer_order_summary(orders: DataFrame, totals: DataFrame) -> DataFrame:
    """Per customer: distinct orders, first and last order time, and spend.

    Spend sums each of the customer's distinct orders once, so an order stored in
    several versions is not counted twice.
    """
    o = orders.where(F.col("customer_id").isNotNull())
    per_customer = o.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.min("submitted_at").alias("first_order_at"),
        F.max("submitted_at").alias("last_order_at"),
    )
    pairs = o.where(F.col("order_id").isNotNull()).select("customer_id", "order_id").distinct()
    spend = pairs.join(totals.select("order_id", "amount"), "order_id").groupBy(
        "customer_id").agg(F.sum("amount").cast(MONEY).alias("spend"))
    return per_customer.join(spend, "customer_id", "left").select(
        "customer_id", "orders", "first_order_at", "last_order_at", "spend")


def _customer_months(orders: DataFrame) -> DataFrame:
    return orders.where(
        F.col("customer_id").isNotNull() & F.col("submitted_yyyy_mm").isNotNull()
    ).select("customer_id", "submitted_yyyy_mm").distinct()


def repeat_customers_by_year(orders: DataFrame) -> DataFrame:
    """Customers per year, and how many of them had ordered in an earlier year.

    A customer returns in a year when that year is after their first year, so one
    aggregate of first years and an equi-join answer it without comparing years pairwise.
    """
    years = _customer_months(orders).select(
        "customer_id", F.substring("submitted_yyyy_mm", 1, 4).alias("year")).distinct()
    first = years.groupBy("customer_id").agg(smallest("year").alias("first_year"))
    return years.join(first, "customer_id").groupBy("year").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("year") > F.col("first_year")).alias("returning"),
    )


def first_order_cohort_retention(orders: DataFrame) -> DataFrame:
    months = _customer_months(orders)
    cohort = months.groupBy("customer_id").agg(smallest("submitted_yyyy_mm").alias("cohort"))
    joined = months.join(cohort, "customer_id")
    after = (month_index("submitted_yyyy_mm") - month_index("cohort")).cast("int")
    return joined.groupBy("cohort", after.alias("months_after")).agg(
        F.count(F.lit(1)).alias("customers"))


def approx_distinct_customers_by_state(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per state; partial sketches merge."""
    return orders.groupBy("shipping_address_state").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers"))


def orders_by_state_month(orders: DataFrame) -> DataFrame:
    return orders.groupBy("shipping_address_state", "submitted_yyyy_mm").agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.count_distinct("order_id").alias("distinct_orders"),
    )


def daily_order_volume(orders: DataFrame) -> DataFrame:
    from orderlake.functions.cleaning import utc_date
    o = orders.where(F.col("submitted_at").isNotNull())
    return o.groupBy(utc_date("submitted_at").alias("order_date")).agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.count_distinct("order_id").alias("distinct_orders"),
    )


def hour_of_day_profile(orders: DataFrame) -> DataFrame:
    from orderlake.functions.cleaning import utc_hour, utc_year
    pairs = orders.where(
        F.col("order_id").isNotNull() & F.col("submitted_at").isNotNull()
    ).select("order_id", "submitted_at").distinct()
    per = pairs.groupBy(utc_year("submitted_at").alias("year"),
                        utc_hour("submitted_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("orders"))
    total = F.sum("orders").over(Window.partitionBy("year"))
    return per.select("year", "hour", "orders",
                      (F.col("orders").cast("double") / total.cast("double")).alias("share"))


def rep_vs_ship_state_matrix(orders: DataFrame, sales_reps: DataFrame) -> DataFrame:
    per_rep = orders.groupBy("sales_rep_id", "shipping_address_state").agg(F.count(F.lit(1)).alias("orders"))
    return with_rep_versions(per_rep, sales_reps, "sales_rep_state").groupBy(
        "sales_rep_state", "shipping_address_state").agg(over_versions("orders").alias("joined_rows"))


def ssn_format_by_state(sales_reps: DataFrame) -> DataFrame:
    """Per rep state: distinct rep ids, how many submitted a hyphenated SSN, and the share.

    Rows are first collapsed to one per (state, rep id); a second aggregation counts
    the non-null ids, so a state whose rows all lack an id still forms a group.
    """
    per_rep = sales_reps.groupBy("sales_rep_state", "sales_rep_id").agg(
        F.max("_error_ssn_format").alias("_flagged"))
    out = per_rep.groupBy("sales_rep_state").agg(
        F.count("sales_rep_id").alias("reps"),
        F.count_if(F.col("sales_rep_id").isNotNull() & F.col("_flagged")).alias("flagged"),
    )
    share = F.when(F.col("reps") > 0, F.col("flagged").cast("double") / F.col("reps"))
    return out.select("sales_rep_state", "reps", "flagged", share.alias("flagged_share"))


def approx_top_products_by_lines(line_items: DataFrame, min_share: float = 0.0075) -> DataFrame:
    """Heavy-hitter products by line count, from one pass over the lines.

    Counts are combined map-side, so only per-partition partial counts per product cross
    the shuffle. They are exact, which meets any estimate bound. The per-product counts
    are checkpointed once; the line total is their sum, and a product is kept when its
    count reaches ``min_share`` of it, between the 0.5% exclusion and the 1% inclusion
    thresholds.
    """
    shared_root(line_items.sparkSession)
    li = line_items.where(F.col("product_id").isNotNull()).select("product_id")
    counts = li.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    total = counts.agg(F.sum("n")).first()[0] or 0
    return counts.where(F.col("n") >= F.lit(min_share * total)).select(
        "product_id", F.col("n").cast("double").alias("est_lines"))
