"""Runnable jobs: each takes a session and the folder of raw-zone tables.

A job reads the raw inputs under ``base_dir`` (see :mod:`orderlake.sources.inputs`),
runs one piece of the lake's work as Spark plans and returns its answer as a
DataFrame. Analytic jobs derive the lake tables lazily from the raw inputs, so each is
a single plan from the scans to the answer. Jobs whose purpose is to store something
(table builds, loads, merges) write into a fresh lake under the session's shared
checkpoint folder and return what they stored.

Run one from the command line with ``python -m orderlake.jobs NAME BASE_DIR``.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.plans import baskets, documents, entities, history, quality, recommendations, revisions, sales
from orderlake.plans.ingest import (
    ingest_csv_orders,
    ingest_fixed_width_orders,
    ingest_tsv_orders,
)
from orderlake.plans.lake import Lake
from orderlake.plans.lake_frames import LakeFrames
from orderlake.plans.loads import (
    latest_per_order,
    load_new_files,
    loaded_file_counts,
    merge_orders,
    rebuild_month,
)
from orderlake.plans.model import build_orders, current_orders, order_rows_from_files, parse_order_files
from orderlake.schemas import BATCHED_ORDERS_SCHEMA
from orderlake.sources.inputs import RawInputs, read_input

RAW_DATASET = "batched_orders"


def frames(spark: SparkSession, base_dir: str) -> LakeFrames:
    return LakeFrames.from_inputs(RawInputs.load(spark, base_dir))


def _sales(f: LakeFrames) -> tuple[DataFrame, DataFrame]:
    """What the reports on sold lines take: the lines with their orders and prices, and the reps."""
    return sales.order_lines(f.orders, f.line_items, f.products), f.sales_reps


# --- raw batch landing -------------------------------------------------------------------

def land_batched_orders(lake: Lake, inputs: RawInputs) -> dict[str, int]:
    """Land the raw batch dataset: overwrite with 2017, then append 2018 and 2019.

    Each append is checked against the stored schema. Returns the dataset's row count
    after each load.
    """
    counts = {"fixed_width": lake.overwrite_dataset(
        ingest_fixed_width_orders(inputs.fixed_lines), RAW_DATASET)}
    total = counts["fixed_width"]
    for name, rows in (("tsv", ingest_tsv_orders(inputs.tsv_rows)),
                       ("csv", ingest_csv_orders(inputs.csv_rows))):
        total += lake.append_dataset(rows, RAW_DATASET, stored_rows=total)
        counts[name] = total
    return counts


def run_ingest_fixed_width_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land the 2017 fixed-width lines as raw order-line rows, replacing the raw dataset."""
    inputs = RawInputs.load(spark, base_dir)
    lake = Lake.create(spark)
    lake.overwrite_dataset(ingest_fixed_width_orders(inputs.fixed_lines), RAW_DATASET)
    return lake.read_dataset(RAW_DATASET)


def _append_one_year(spark: SparkSession, base_dir: str, which: str) -> DataFrame:
    inputs = RawInputs.load(spark, base_dir)
    lake = Lake.create(spark)
    # A new lake starts from an empty raw dataset with the published schema.
    lake.overwrite_dataset(spark.createDataFrame([], BATCHED_ORDERS_SCHEMA), RAW_DATASET)
    rows = ingest_tsv_orders(inputs.tsv_rows) if which == "tsv" else ingest_csv_orders(
        inputs.csv_rows)
    lake.append_dataset(rows, RAW_DATASET)
    return lake.read_dataset(RAW_DATASET)


def run_ingest_tsv_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append the 2018 tab-separated rows to the raw dataset after a schema check."""
    return _append_one_year(spark, base_dir, "tsv")


def run_ingest_csv_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append the 2019 comma-separated rows, named by position, after a schema check."""
    return _append_one_year(spark, base_dir, "csv")


def run_ingest_batched_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land all three years as one raw dataset: overwrite, then two checked appends."""
    lake = Lake.create(spark)
    land_batched_orders(lake, RawInputs.load(spark, base_dir))
    return lake.read_dataset(RAW_DATASET)


# --- table builds ----------------------------------------------------------------------------

def _build_and_store(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    f = frames(spark, base_dir)
    built = {
        "sales_reps": lambda: f.sales_reps,
        "orders": lambda: f.batch_orders,
        "line_items": lambda: f.batch_line_items,
        "products": lambda: f.products,
    }[table]()
    lake = Lake.create(spark)
    lake.replace_table(built, table)
    return lake.read(table)


def run_build_sales_reps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the rep dimension: SSN spelling flagged, SSN and ZIP typed, repeats dropped."""
    return _build_and_store(spark, base_dir, "sales_reps")


def run_build_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the order fact from batch history, one row per distinct order record, by month."""
    return _build_and_store(spark, base_dir, "orders")


def run_build_line_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store every batch line with typed quantity and sold price, repeats kept."""
    return _build_and_store(spark, base_dir, "line_items")


def run_build_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the priced catalog products and verify no stored price is missing."""
    out = _build_and_store(spark, base_dir, "products")
    unpriced = out.where(F.col("price").isNull()).limit(1).count()
    if unpriced:
        raise ValueError("products table holds a product without a price")
    return out


# --- joined datasets and business questions -----------------------------------------------------

def run_product_line_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines of batch and stream joined with their catalog product's attributes."""
    f = frames(spark, base_dir)
    return sales.product_line_items(f.line_items, f.products)


def run_sales_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line-grain join of lines, orders, priced products and reps, with each line's profit."""
    f = frames(spark, base_dir)
    return sales.sales_fact(f.orders, f.line_items, f.products, f.sales_reps)


def run_orders_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Question 1: order rows per shipping state, largest first; published as a view."""
    out = sales.orders_by_state(frames(spark, base_dir).orders)
    out.createOrReplaceTempView("question_1_results")
    return out


def run_sale_price_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Question 2: price statistics of green products shipped to NC by reps with hyphenated SSNs."""
    out = sales.sale_price_stats(*_sales(frames(spark, base_dir)))
    out.select(
        F.col("avg_sold_price").alias("avg(product_sold_price)"),
        F.col("min_sold_price").alias("min(product_sold_price)"),
        F.col("max_sold_price").alias("max(product_sold_price)"),
    ).createOrReplaceTempView("question_2_results")
    return out


def answer_sale_price_stats(spark: SparkSession, base_dir: str) -> tuple:
    """Question 2 as three Python values (average, minimum, maximum)."""
    row = run_sale_price_stats(spark, base_dir).first()
    return row["avg_sold_price"], row["min_sold_price"], row["max_sold_price"]


def run_top_rep_by_profit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Question 3: the rep name with the largest total profit; published as a view."""
    out = sales.top_rep_by_profit(*_sales(frames(spark, base_dir)))
    out.select("sales_rep_first_name", "sales_rep_last_name",
               F.col("total_profit").alias("sum(total_profit)")).createOrReplaceTempView(
        "question_3_results")
    return out


def run_price_stats_by_color_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Question 2 for every color, state and SSN-flag group."""
    return sales.price_stats_by_color_state(*_sales(frames(spark, base_dir)))


def run_monthly_sales_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines, units, revenue and profit per shipping state and month."""
    return sales.monthly_sales_by_state(*_sales(frames(spark, base_dir)))


def run_state_month_over_month_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each state's monthly revenue beside the previous month's, with the change."""
    return sales.state_month_over_month_growth(
        sales.monthly_sales_by_state(*_sales(frames(spark, base_dir))))


def run_revenue_by_rep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders, lines, revenue and profit per rep id, reps sharing a name kept apart."""
    f = frames(spark, base_dir)
    return sales.revenue_by_rep(f.orders, f.line_items, f.products)


def run_top_reps_by_profit_k(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most profitable rep ids, ranked."""
    f = frames(spark, base_dir)
    return sales.top_reps_by_profit_k(sales.revenue_by_rep(f.orders, f.line_items, f.products))


def run_rep_profit_rank_in_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reps ranked by profit within their own state."""
    f = frames(spark, base_dir)
    return sales.rep_profit_rank_in_state(
        sales.revenue_by_rep(f.orders, f.line_items, f.products), f.sales_reps)


def run_rep_cumulative_monthly_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each rep's monthly revenue and running total."""
    f = frames(spark, base_dir)
    return sales.rep_cumulative_monthly_revenue(f.orders, f.line_items)


def run_profit_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units, revenue and profit per product with its catalog attributes."""
    f = frames(spark, base_dir)
    return sales.profit_by_product(sales.product_line_items(f.line_items, f.products))


def run_top_products_by_units(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 products with most units sold in each year."""
    f = frames(spark, base_dir)
    return sales.top_products_by_units(f.orders, f.line_items)


def run_color_revenue_share_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each color's share of its state's revenue."""
    return sales.color_revenue_share_by_state(*_sales(frames(spark, base_dir)))


def run_below_catalog_sales_by_rep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per rep, lines sold under catalog price and the profit lost on them."""
    return sales.below_catalog_sales_by_rep(*_sales(frames(spark, base_dir)))


def run_sold_price_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines sold at under half or over twice the catalog price, for pricing review."""
    f = frames(spark, base_dir)
    return sales.sold_price_outliers(sales.product_line_items(f.line_items, f.products))


def run_exact_sold_price_median_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact median sold price per shipping state."""
    return sales.exact_sold_price_median_by_state(*_sales(frames(spark, base_dir)))


def run_approx_sold_price_quantiles_by_color(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch-based median and 90th percentile of sold price per color."""
    f = frames(spark, base_dir)
    return sales.approx_sold_price_quantiles_by_color(
        sales.product_line_items(f.line_items, f.products))


def run_approx_top_products_by_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products holding at least about 1% of all lines, from one pass."""
    return sales.approx_top_products_by_lines(frames(spark, base_dir).line_items)


def run_approx_distinct_customers_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct customers per state."""
    return sales.approx_distinct_customers_by_state(frames(spark, base_dir).orders)


def run_order_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines, distinct products, units and amount per order."""
    return sales.order_totals(frames(spark, base_dir).line_items)


def run_basket_size_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many orders have each number of lines, per year."""
    f = frames(spark, base_dir)
    return sales.basket_size_distribution(sales.order_totals(f.line_items), f.orders)


def run_customer_order_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer: orders, first and last order time, and spend."""
    f = frames(spark, base_dir)
    return sales.customer_order_summary(f.orders, sales.order_totals(f.line_items))


def run_repeat_customers_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers per year and how many had ordered in an earlier year."""
    return sales.repeat_customers_by_year(frames(spark, base_dir).orders)


def run_first_order_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers by first-order month and the later months they ordered in."""
    return sales.first_order_cohort_retention(frames(spark, base_dir).orders)


def run_orders_by_state_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order rows and distinct orders per state and month."""
    return sales.orders_by_state_month(frames(spark, base_dir).orders)


def run_daily_order_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order rows and distinct orders per UTC day."""
    return sales.daily_order_volume(frames(spark, base_dir).orders)


def run_hour_of_day_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each year's orders submitted in each UTC hour."""
    return sales.hour_of_day_profile(frames(spark, base_dir).orders)


def run_rep_vs_ship_state_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Joined order rows by rep state against shipping state."""
    f = frames(spark, base_dir)
    return sales.rep_vs_ship_state_matrix(f.orders, f.sales_reps)


def run_ssn_format_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of reps per state that gave a hyphenated SSN."""
    return sales.ssn_format_by_state(frames(spark, base_dir).sales_reps)


def run_product_pairs_in_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product pairs bought together in at least two orders."""
    return baskets.product_pairs_in_orders(frames(spark, base_dir).line_items)


# --- rep identity ----------------------------------------------------------------------------

def run_sales_reps_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store each rep record version with when it was first and last seen."""
    history = entities.sales_reps_history(frames(spark, base_dir).raw)
    lake = Lake.create(spark)
    history.write.mode("overwrite").format("parquet").saveAsTable(
        lake.qualified("sales_reps_history"))
    return spark.table(lake.qualified("sales_reps_history"))


def run_rep_entity_resolution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rep ids grouped into persons through shared ids and SSNs."""
    return entities.rep_entity_resolution(frames(spark, base_dir).sales_reps)


def run_sales_by_rep_entity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profit per resolved person rather than per rep name."""
    f = frames(spark, base_dir)
    return entities.sales_by_rep_entity(sales.revenue_by_rep(f.orders, f.line_items, f.products), f.sales_reps)


# --- quality reports -----------------------------------------------------------------------------

def run_batch_ingest_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, distinct orders and missing ids and prices per ingested file."""
    return quality.batch_ingest_counts(frames(spark, base_dir).raw)


def run_null_token_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per file and field: nulls, leftover missing markers and padded values."""
    return quality.null_token_audit(frames(spark, base_dir).raw)


def run_fixed_width_record_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the fixed-width lines that do not have the 409-character layout."""
    rejected = quality.fixed_width_record_audit(RawInputs.load(spark, base_dir).fixed_lines)
    lake = Lake.create(spark)
    rejected.write.mode("overwrite").format("parquet").saveAsTable(
        lake.qualified("fixed_width_quarantine"))
    return spark.table(lake.qualified("fixed_width_quarantine"))


def run_quarantine_untypable_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the raw values that typing turns into nulls, with their field."""
    rejected = quality.quarantine_untypable_lines(frames(spark, base_dir).raw)
    lake = Lake.create(spark)
    rejected.write.mode("overwrite").format("parquet").saveAsTable(
        lake.qualified("untypable_lines"))
    return spark.table(lake.qualified("untypable_lines"))


def run_cross_file_order_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders whose lines appear in more than one batch file."""
    return quality.cross_file_order_duplicates(frames(spark, base_dir).raw)


def run_rep_identity_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rep ids with several dimension rows and what differs between them."""
    return quality.rep_identity_conflicts(frames(spark, base_dir).sales_reps)


def run_order_identity_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order ids with several order rows and how many files they come from."""
    return quality.order_identity_conflicts(frames(spark, base_dir).orders)


def run_repeated_line_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Identical batch lines repeated within one file."""
    return quality.repeated_line_items(frames(spark, base_dir).batch_line_items)


def run_orphan_line_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines whose order or priced product is unknown."""
    f = frames(spark, base_dir)
    return quality.orphan_line_items(f.line_items, f.orders, f.products)


def run_orders_without_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders that have no line items at all."""
    f = frames(spark, base_dir)
    return quality.orders_without_lines(f.orders, f.line_items)


def run_unknown_rep_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders whose rep id is missing from the rep dimension."""
    f = frames(spark, base_dir)
    return quality.unknown_rep_orders(f.orders, f.sales_reps)


def run_unpriced_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog products without a price and how many lines they leave unpriced."""
    f = frames(spark, base_dir)
    return quality.unpriced_products(f.catalog, f.line_items)


def run_duplicate_catalog_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product ids listed more than once in the catalog."""
    return quality.duplicate_catalog_products(RawInputs.load(spark, base_dir).catalog)


def run_current_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current row of every order, from batch history, arrived order files and their later changes."""
    f = frames(spark, base_dir)
    return current_orders(f.raw, f.order_files.unionByName(read_input(spark, base_dir, "order_update_files")))


def run_monthly_sales_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each month's sales changed afterwards, month end by month end, as late and changed orders arrived."""
    f = frames(spark, base_dir)
    return revisions.monthly_sales_revisions(f.raw, f.order_files.unionByName(read_input(spark, base_dir, "order_update_files")))


def run_order_change_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which values of which orders changed, from what to what, when and by which file."""
    f = frames(spark, base_dir)
    return revisions.order_change_log(f.raw, f.order_files.unionByName(read_input(spark, base_dir, "order_update_files")))


def run_sales_at_order_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every current order line once, with its sales rep's record as known when the order was submitted."""
    f = frames(spark, base_dir)
    files = f.order_files.unionByName(read_input(spark, base_dir, "order_update_files"))
    stored = Lake.create(spark).dataset_path("order_documents")
    documents.order_documents(f.raw, files).write.parquet(stored)
    return revisions.sales_at_order_time(spark.read.parquet(stored), f.raw, f.products)


def run_order_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export every current order with its lines as one JSON document, in the layout of arriving order files."""
    f = frames(spark, base_dir)
    files = f.order_files.unionByName(read_input(spark, base_dir, "order_update_files"))
    lake = Lake.create(spark)
    stored = lake.dataset_path("order_documents")
    documents.order_documents(f.raw, files).write.parquet(stored)
    documents.as_order_json(spark.read.parquet(stored)).write.text(lake.dataset_path("order_documents_json"))
    return spark.read.parquet(stored)


def run_product_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten products to offer each customer next, learned from all orders before July 2019."""
    f = frames(spark, base_dir)
    return recommendations.recommend_products(f.orders, f.line_items, "2019-07-01T00:00:00Z")


def run_late_arrivals_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month, streamed orders whose file arrived after the month had closed."""
    files = RawInputs.load(spark, base_dir).order_files
    return quality.late_arrivals_by_month(
        order_rows_from_files(parse_order_files(files), extra=("arrived_at",)))


def run_check_table_contracts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Schema, row count, null and repeated key rules for the four tables."""
    f = frames(spark, base_dir)
    return quality.check_table_contracts({
        "sales_reps": f.sales_reps, "orders": f.orders,
        "line_items": f.line_items, "products": f.products,
    })


# --- table maintenance --------------------------------------------------------------------------

def run_incremental_batch_file_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load every batch file once, then run the same load again; report stored rows per file."""
    inputs = RawInputs.load(spark, base_dir)
    lake = Lake.create(spark)
    sources = [ingest_fixed_width_orders(inputs.fixed_lines),
               ingest_tsv_orders(inputs.tsv_rows),
               ingest_csv_orders(inputs.csv_rows)]
    for _ in range(2):
        for rows in sources:
            load_new_files(lake, rows)
    return loaded_file_counts(lake)


def build_order_lake(spark: SparkSession, f: LakeFrames, lake: Lake | None = None) -> Lake:
    """Store the four tables built from batch history."""
    lake = lake or Lake.create(spark)
    lake.replace_table(f.sales_reps, "sales_reps")
    lake.replace_table(f.batch_orders, "orders")
    lake.replace_table(f.batch_line_items, "line_items")
    lake.replace_table(f.products, "products")
    return lake


def run_rebuild_month_partition(spark: SparkSession, base_dir: str,
                                month: str | None = None) -> DataFrame:
    """Rebuild one month of ``orders`` from raw history; report rows per month after it.

    The orders table first holds batch history and the streamed orders (appended as
    one load); the month defaults to the latest month of batch history.
    """
    f = frames(spark, base_dir)
    lake = Lake.create(spark)
    lake.replace_table(f.batch_orders, "orders")
    lake.insert_rows(f.stream_orders, "orders", "stream_orders-static")
    if month is None:
        month = f.batch_orders.agg(F.max("submitted_yyyy_mm")).first()[0]
    rebuild_month(lake, build_orders(f.raw), month)
    return lake.read("orders").groupBy("submitted_yyyy_mm").agg(
        F.count(F.lit(1)).alias("order_rows"))


def run_retract_source_file(spark: SparkSession, base_dir: str, file_name: str | None = None) -> DataFrame:
    """Load all batch files, withdraw one of them, and count the rows that each other file has left in every table.

    The file defaults to the last one of the tab-separated history.
    """
    inputs = RawInputs.load(spark, base_dir)
    lake = Lake.create(spark)
    history.store_history(lake, LakeFrames.from_inputs(inputs).raw)
    history.withdraw_file(lake, file_name or inputs.tsv_rows.agg(F.max("source_file")).first()[0])
    return history.rows_per_file(lake)


def run_anonymize_inactive_customers(spark: SparkSession, base_dir: str, cutoff: str = "2019-01-01T00:00:00Z") -> DataFrame:
    """Take personal data off the orders of customers without an order since ``cutoff``, in the stored orders and raw rows."""
    f = frames(spark, base_dir)
    lake = Lake.create(spark)
    history.store_history(lake, f.raw)
    lake.insert_rows(f.stream_orders, "orders", "stream_orders-static")
    history.anonymize_inactive_customers(lake, cutoff)
    return lake.read("orders").select("order_id", "submitted_at", "customer_id", "sales_rep_id", *[f"shipping_address_{c}" for c in documents.ADDRESS], "ingest_file_name")


def run_upsert_orders_from_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge streamed orders into batch-built ``orders`` by order id, latest arrival wins."""
    inputs = RawInputs.load(spark, base_dir)
    f = LakeFrames.from_inputs(inputs)
    lake = Lake.create(spark)
    lake.replace_table(f.batch_orders, "orders")
    rows = order_rows_from_files(parse_order_files(inputs.order_files), extra=("arrived_at",))
    merge_orders(lake, latest_per_order(rows), "upsert")
    return lake.read("orders").select(
        "order_id", "submitted_at", "submitted_yyyy_mm", "customer_id", "sales_rep_id",
        "shipping_address_state", "ingest_file_name")


def run_infer_order_json_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """The schema of the order files inferred from their content: one row per top-level
    key spelling, with the files carrying it and the merged type of its values.

    Bodies are parsed once into variants and exploded into (key, value) pairs; the
    per-key type is a mergeable schema aggregate, so the job is one distributed pass.
    Bodies that are not JSON objects are left out. Key spellings that differ only in
    case (customerId, customerID) show up as separate rows.
    """
    files = RawInputs.load(spark, base_dir).order_files
    return spark.sql(
        "SELECT e.key, count(*) AS files, schema_of_variant_agg(e.value) AS value_type "
        "FROM {files}, LATERAL variant_explode(try_parse_json(body)) AS e GROUP BY e.key",
        files=files)


JOBS = {name[len("run_"):]: fn for name, fn in list(globals().items())
        if name.startswith("run_") and callable(fn)}


def main(argv: list[str]) -> int:
    if len(argv) != 3 or argv[1] not in JOBS:
        print(f"usage: python -m orderlake.jobs NAME BASE_DIR\njobs: {', '.join(sorted(JOBS))}")
        return 2
    from orderlake.session import get_session
    spark = get_session()
    JOBS[argv[1]](spark, argv[2]).show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv))
