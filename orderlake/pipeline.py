"""The full load: every raw input into the lake's tables, then the three answers.

1. land the raw batch dataset (2017 overwrite, 2018 and 2019 checked appends);
2. build ``sales_reps``, ``orders``, ``line_items`` and ``products`` from it;
3. drain the order-file landing directory into ``orders`` and ``line_items`` with the
   two checkpointed streams;
4. check the table contracts, failing the load on a broken rule;
5. publish the three question views.

Rerunning it on the same input leaves the same tables: the raw dataset and the batch
history are rebuilt in place, and the streams resume from their checkpoints, so files
already streamed are not added again.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.jobs import RAW_DATASET, land_batched_orders
from orderlake.plans import quality, sales
from orderlake.plans.lake import Lake
from orderlake.plans.model import build_line_items, build_orders, build_products, build_sales_reps
from orderlake.sources.inputs import RawInputs
from orderlake.streaming import jobs as sj
from orderlake.streaming.sources import order_file_stream

TABLES = ("sales_reps", "orders", "line_items", "products")

# Rules that stop a load. Repeated keys are reported but expected: a rep seen with two
# SSN spellings keeps two rows, an order whose lines disagree keeps several, and many
# lines share an order id.
BLOCKING_RULES = ("schema", "row_count", "null_price")


class ContractViolation(RuntimeError):
    """A lake table broke a blocking contract rule."""


def publish_questions(spark: SparkSession, lake: Lake) -> None:
    orders = lake.read("orders")
    sold = sales.order_lines(orders, lake.read("line_items"), lake.read("products"))
    reps = lake.read("sales_reps")
    sales.orders_by_state(orders).createOrReplaceTempView("question_1_results")
    sales.sale_price_stats(sold, reps).select(
        F.col("avg_sold_price").alias("avg(product_sold_price)"),
        F.col("min_sold_price").alias("min(product_sold_price)"),
        F.col("max_sold_price").alias("max(product_sold_price)"),
    ).createOrReplaceTempView("question_2_results")
    sales.top_rep_by_profit(sold, reps).select(
        "sales_rep_first_name", "sales_rep_last_name",
        F.col("total_profit").alias("sum(total_profit)"),
    ).createOrReplaceTempView("question_3_results")


def answer_from_stored_lake(spark: SparkSession, root: str) -> DataFrame:
    """The rows of all three question views over the lake that an earlier session left under ``root``.

    ``question`` tells the answers apart; columns of the other questions are null. The views stay published in this session.
    """
    publish_questions(spark, Lake.attach(spark, root))
    prices = {f"{f}(product_sold_price)": f"{f}_sold_price" for f in ("avg", "min", "max")}
    answers = [spark.table("question_1_results"), spark.table("question_2_results").withColumnsRenamed(prices),
               spark.table("question_3_results").withColumnRenamed("sum(total_profit)", "total_profit")]
    numbered = [a.select(F.lit(i).alias("question"), "*") for i, a in enumerate(answers, 1)]
    return numbered[0].unionByName(numbered[1], allowMissingColumns=True).unionByName(numbered[2], allowMissingColumns=True)


def run_full_load(spark: SparkSession, inputs: RawInputs, landing_dir: str, lake: Lake,
                  settings: sj.StreamSettings = sj.StreamSettings(),
                  max_files_per_trigger: int = 1, cache_raw: bool = False,
                  compact_streams: bool = False, layout: str = "records") -> DataFrame:
    """Load everything into ``lake`` and return (table_name, row_count) per table.

    With ``cache_raw`` the raw batch dataset is cached once for the three table builds;
    by default each build reads only its own columns from the stored Parquet dataset.
    With ``compact_streams`` the drained streams' micro-batch loads are merged into one
    load per partition; every batch is committed by then, so none can be replayed.
    ``layout`` is how order files lie in the landing directory.
    """
    land_batched_orders(lake, inputs)
    raw = lake.read_dataset(RAW_DATASET)
    if cache_raw:
        raw = lake.cache_view(raw, f"{lake.database}_batched_orders")
    lake.replace_table(build_sales_reps(raw), "sales_reps")
    lake.replace_history(build_orders(raw), "orders")
    lake.replace_history(build_line_items(raw), "line_items")
    if cache_raw:
        lake.release_view(f"{lake.database}_batched_orders")
    lake.replace_table(build_products(inputs.catalog), "products")

    for table, start in (("orders", sj.start_orders_stream),
                         ("line_items", sj.start_line_items_stream)):
        files = order_file_stream(spark, landing_dir, max_files_per_trigger, layout)
        query = start(lake, files, settings=settings)
        sj.run_to_end(query)
        if compact_streams and query.lastProgress is not None:
            sj.compact_stream_loads(lake, table, table, query.lastProgress["batchId"])
    lake.refresh(TABLES)

    report = quality.check_table_contracts({t: lake.read(t) for t in TABLES})
    broken = report.where(~F.col("passed") & F.col("rule").isin(*BLOCKING_RULES)).collect()
    if broken:
        raise ContractViolation(f"table contracts broken: {[tuple(r) for r in broken]}")
    publish_questions(spark, lake)

    counts = None
    for t in TABLES:
        one = lake.read(t).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t).alias("table_name"), "row_count")
        counts = one if counts is None else counts.unionByName(one)
    return counts


def main(argv: list[str]) -> int:
    parser = argparse.ArgumentParser(prog="python -m orderlake.pipeline", description="Load a lake and answer the three questions.")
    parser.add_argument("base_dir", help="folder of the raw inputs")
    parser.add_argument("landing_dir", help="folder where order files arrive")
    parser.add_argument("max_files", nargs="?", type=int, default=1000, help="landing files per micro-batch")
    parser.add_argument("buckets", nargs="?", type=int, help="store orders and lines in so many buckets by order id")
    parser.add_argument("--lake", help="folder of the lake; an existing one is brought up to date")
    parser.add_argument("--original-files", action="store_true",
                        help="base_dir has text, TSV, CSV and XML files in folders fixed, tsv, csv and catalog; landing_dir has JSON files")
    args = parser.parse_args(argv[1:])
    from orderlake.session import get_session
    spark = get_session()
    lake = Lake.open(spark, args.lake, args.buckets) if args.lake else Lake.create(spark, buckets=args.buckets)
    inputs = (RawInputs.from_files(spark, args.base_dir, orders=args.landing_dir) if args.original_files
              else RawInputs.load(spark, args.base_dir))
    counts = run_full_load(spark, inputs, args.landing_dir, lake, max_files_per_trigger=args.max_files,
                           layout="json" if args.original_files else "records")
    counts.show()
    for view in ("question_1_results", "question_2_results", "question_3_results"):
        spark.table(view).show(truncate=False)
    print(f"tables are in database {lake.database} under {lake.root}")
    return 0


if __name__ == "__main__":
    import sys
    sys.exit(main(sys.argv))
