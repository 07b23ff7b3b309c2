"""How orders and sales reps looked at other times: what changed about an order, and who sold it by the records of that day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from orderlake.functions.cleaning import epoch_seconds_to_timestamp, line_profit, line_revenue, utc_month
from orderlake.operators.dedup import ROWS, count_distinct_rows
from orderlake.plans.lake import shared_root
from orderlake.plans.model import (
    build_line_items,
    current_orders,
    line_item_rows_from_files,
    order_rows_from_files,
    parse_order_files,
    typed_sales_rep_rows,
)

TRACKED = ["submitted_at", "customer_id", "sales_rep_id", *[f"shipping_address_{c}" for c in ("attention", "address", "city", "state", "zip")]]
REP_VALUES = ["sales_rep_first_name", "sales_rep_last_name", "sales_rep_state", "_error_ssn_format"]
_BEFORE_ALL = -(2**63)  # where an unknown time sorts, in microseconds
_DAY = 86_400_000_000


def _versions(raw: DataFrame, files: DataFrame, *columns: Column | str) -> DataFrame:
    """Every version of each order, batch rows first (``sent`` 0, no ``arrived_at``), with ``columns`` computed from its order row."""
    kept = ["order_id", "arrived_at", "ingest_file_name", *columns]
    first = current_orders(raw, files.where("false")).withColumn("arrived_at", F.lit(None).cast("timestamp"))
    sent = order_rows_from_files(parse_order_files(files), extra=("arrived_at",)).where("order_id is not null")
    return first.select(*kept, F.lit(0).alias("sent")).unionByName(sent.select(*kept, F.lit(1).alias("sent")))


def _in_order() -> WindowSpec:
    return Window.partitionBy("order_id").orderBy("sent", "arrived_at", "ingest_file_name")


def order_change_log(raw: DataFrame, files: DataFrame) -> DataFrame:
    """One row per value that an arrived order file changed, compared with the version of the order before it.

    The first version is that of the batch rows, or the first file if there are none. Besides the order's own columns,
    the units and amount of each product are compared. A file that repeats the version before it gives no row.
    """
    shared_root(raw.sparkSession)
    texts = [F.unix_seconds("submitted_at").cast("string").alias("submitted_at"), *[F.col(c).cast("string").alias(c) for c in TRACKED[1:]]]
    before = F.lag(F.struct("values", "ingest_file_name")).over(_in_order())
    steps = (_versions(raw, files, F.struct(*texts).alias("values")).withColumn("before", before).where("before is not null")
             .select("order_id", F.col("arrived_at").alias("changed_at"), "ingest_file_name", "values", "before").checkpoint())

    key = ["order_id", "changed_at", "ingest_file_name"]
    entry = lambda field, old, new: F.struct(F.lit(field).alias("field"), old.cast("string").alias("old_value"), new.cast("string").alias("new_value"))
    own = steps.select(*key, F.lit(None).cast("string").alias("product_id"),
                       F.inline(F.array(*[entry(c, F.col(f"before.values.{c}"), F.col(f"values.{c}")) for c in TRACKED])))

    # the lines of both versions, each marked by whether it is the new one's
    lines = build_line_items(raw).unionByName(line_item_rows_from_files(parse_order_files(files))).where("product_id is not null")
    lines = lines.select("order_id", F.col("ingest_file_name").alias("file"), "product_id", "product_quantity",
                         line_revenue().alias("amount"))
    sides = steps.select(*key, F.inline(F.array(F.struct(F.col("before.ingest_file_name").alias("file"), F.lit(False).alias("new")),
                                                F.struct(F.col("ingest_file_name").alias("file"), F.lit(True).alias("new")))))
    total = lambda c, new: F.sum(F.when(F.col("new") == new, F.col(c)))
    products = sides.join(lines, ["order_id", "file"]).groupBy(*key, "product_id").agg(
        *[total(c, new).alias(f"{c}_{new}") for c in ("product_quantity", "amount") for new in (False, True)])
    products = products.select(*key, "product_id", F.inline(F.array(
        entry("product_quantity", F.col("product_quantity_False"), F.col("product_quantity_True")),
        entry("product_amount", F.col("amount_False"), F.col("amount_True")))))
    return (own.unionByName(products).where(~F.col("old_value").eqNullSafe(F.col("new_value")))
            .select("order_id", "changed_at", "ingest_file_name", "field", "product_id", "old_value", "new_value"))


def monthly_sales_revisions(raw: DataFrame, files: DataFrame) -> DataFrame:
    """Orders and revenue by month of submission, as they stood at the end of each month in which order files arrived.

    Batch rows are known from the start. An order counts with its version of that time, so each version is added in the month in which it
    arrives and taken out in the month in which another replaces it; the figures are running totals of these changes.
    """
    known = _versions(raw, files, "submitted_yyyy_mm").withColumn("as_of", F.coalesce(utc_month("arrived_at"), F.lit("")))
    # a version that is replaced within its month is in no month's figures
    known = known.withColumn("until", F.lead("as_of").over(_in_order())).where("until is null or until != as_of")
    lines = build_line_items(raw).unionByName(line_item_rows_from_files(parse_order_files(files)))
    revenue = lines.where("order_id is not null").groupBy("order_id", "ingest_file_name").agg(F.sum(line_revenue()).alias("revenue"))
    change = lambda month, sign: F.struct(F.col(month).alias("as_of"), F.lit(sign).alias("orders"), (F.coalesce("revenue", F.lit(0)) * sign).cast("decimal(38,2)").alias("revenue"))
    key = ["as_of", "submitted_yyyy_mm"]
    changes = (known.join(revenue, ["order_id", "ingest_file_name"], "left").select("submitted_yyyy_mm", F.inline(F.array(change("as_of", 1), change("until", -1))))
               .where("as_of is not null").groupBy(*key).agg(F.sum("orders").alias("orders"), F.sum("revenue").cast("decimal(38,2)").alias("revenue")))

    months = sorted(r[0] for r in files.select(utc_month("arrived_at")).distinct().collect() if r[0])  # as many as there are months
    following = F.filter(F.array(*map(F.lit, months)).cast("array<string>"), lambda month: month >= F.col("first"))
    unchanged = changes.groupBy("submitted_yyyy_mm").agg(F.min("as_of").alias("first")).select(
        F.explode(following).alias("as_of"), "submitted_yyyy_mm", F.lit(0).alias("orders"), F.lit(0).cast("decimal(38,2)").alias("revenue"))
    every = changes.unionByName(unchanged).groupBy(*key).agg(*[F.sum(c).alias(f"{c}_change") for c in ("orders", "revenue")])
    so_far = Window.partitionBy("submitted_yyyy_mm").orderBy("as_of").rowsBetween(Window.unboundedPreceding, 0)
    types = {"orders": "long", "revenue": "decimal(38,2)"}
    return every.select(F.col("as_of").alias("as_of_yyyy_mm"), "submitted_yyyy_mm", *[F.sum(f"{c}_change").over(so_far).cast(t).alias(c) for c, t in types.items()],
                        *[F.col(f"{c}_change").cast(t).alias(f"{c}_change") for c, t in types.items()]).where("as_of_yyyy_mm != ''")


def _micros(time: Column) -> Column:
    return F.coalesce(F.unix_micros(time), F.lit(_BEFORE_ALL))


def with_rep_records(orders: DataFrame, raw: DataFrame) -> DataFrame:
    """Orders with ``rep``, the record of their sales rep that was submitted last by then, or else the earliest.

    ``orders`` needs sales_rep_id and submitted_at and is read twice. An unknown time is before all others; of records
    with the same time, the one with the larger values counts. Orders and records meet within one rep's day, and what
    is known from earlier days is looked up by day, so a rep with very many orders is no single task's work.
    """
    seen = typed_sales_rep_rows(raw.withColumn("_at", _micros(epoch_seconds_to_timestamp("submitted_at"))), extra=("_at",))
    records = (count_distinct_rows(seen.where("sales_rep_id is not null").select("sales_rep_id", "_at", *REP_VALUES))
               .groupBy("sales_rep_id", "_at").agg(F.max(F.struct(*REP_VALUES)).alias("rep"), F.sum(ROWS).alias(ROWS)).where(F.col(ROWS) > 0).drop(ROWS))
    asked = orders.select("sales_rep_id", _micros(F.col("submitted_at")).alias("_at"), F.struct("*").alias("order"))
    events = records.unionByName(asked, allowMissingColumns=True).withColumn("_day", F.floor(F.col("_at") / F.lit(_DAY)))

    so_far = Window.partitionBy("sales_rep_id", "_day").orderBy("_at", F.col("order").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    same_day = events.withColumn("rep", F.last("rep", ignorenulls=True).over(so_far)).where("order is not null")
    recorded = F.when(F.col("rep").isNotNull(), F.col("_at"))
    days = events.where("sales_rep_id is not null").groupBy("sales_rep_id", "_day").agg(F.min_by("rep", recorded).alias("first"), F.max_by("rep", recorded).alias("last"))
    by_day = Window.partitionBy("sales_rep_id").orderBy("_day")
    earlier = F.last("last", ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    earliest = F.first("first", ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    known = days.select("sales_rep_id", "_day", F.coalesce(earlier, earliest).alias("known"))
    return same_day.join(known, ["sales_rep_id", "_day"], "left").select("order.*", F.coalesce("rep", "known").alias("rep"))


def sales_at_order_time(documents: DataFrame, raw: DataFrame, products: DataFrame) -> DataFrame:
    """Every line of the current orders once, with its rep as known when the order was submitted, and its profit.

    ``documents`` are those of :func:`orderlake.plans.documents.order_documents`, stored, as they are read twice. Repeated records of a rep or
    product add no lines: a product has its smallest color and price. An unknown rep or product gives nulls.
    """
    priced = products.groupBy("product_id").agg(F.min("color").alias("color"), F.min("price").alias("price"))
    lines = with_rep_records(documents, raw).select(
        "order_id", "sales_rep_id", F.col("shipping_address.state").alias("shipping_address_state"), utc_month("submitted_at").alias("submitted_yyyy_mm"),
        *[F.col(f"rep.{c}").alias(c) for c in REP_VALUES], F.explode("products").alias("line"))
    lines = lines.select("*", F.col("line.product_id").alias("product_id"), F.col("line.quantity").alias("product_quantity"), F.col("line.sold_price").alias("product_sold_price"))
    return lines.join(priced, "product_id", "left").select(
        "order_id", "product_id", "sales_rep_id", "shipping_address_state", "submitted_yyyy_mm", *REP_VALUES, "color",
        "product_quantity", "product_sold_price", "price", line_profit().alias("profit"))
