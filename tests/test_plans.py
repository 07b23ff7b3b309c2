"""Physical plans: pruned and pushed-down scans, top-k without a full sort, month
partition pruning, and no Python evaluation in the analytic jobs."""

import pytest
from pyspark.sql import functions as F

from orderlake import jobs
from orderlake.plans import sales
from orderlake.plans.lake import Lake
from orderlake.plans.lake_frames import LakeFrames
from orderlake.plans.model import current_orders
from orderlake.sources.inputs import RawInputs

from conftest import data_dir


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_question_two_pushes_color_into_catalog_scan(spark):
    text = plan(jobs.run_sale_price_stats(spark, data_dir()))
    assert "EqualTo(color,green)" in text


def test_question_one_reads_only_order_columns(spark):
    text = plan(jobs.run_orders_by_state(spark, data_dir()))
    for line in text.splitlines():
        if "batch_tsv_rows" in line and "ReadSchema" in line:
            assert "product_sold_price" not in line and "product_id" not in line


def test_top_k_is_take_ordered(spark):
    f = LakeFrames.from_inputs(RawInputs.load(spark, data_dir()))
    text = plan(sales.top_reps_by_profit_k(sales.revenue_by_rep(f.orders, f.line_items, f.products)))
    assert "TakeOrderedAndProject" in text


def test_month_filter_prunes_partitions(spark):
    f = LakeFrames.from_inputs(RawInputs.load(spark, data_dir()))
    lake = Lake.create(spark)
    lake.replace_table(f.batch_orders, "orders")
    df = lake.read("orders").where(F.col("submitted_yyyy_mm") == "2018-06")
    df.collect()
    text = plan(df)
    assert "PartitionFilters: [isnotnull(submitted_yyyy_mm" in text
    assert "EqualTo" in text or "= 2018-06" in text


@pytest.mark.parametrize("name", ["sales_fact", "top_rep_by_profit", "product_pairs_in_orders",
                                  "null_token_audit", "rep_cumulative_monthly_revenue"])
def test_no_python_evaluation(spark, name):
    text = plan(jobs.JOBS[name](spark, data_dir()))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_question_two_filters_state_before_order_deduplication(spark):
    text = plan(jobs.run_sale_price_stats(spark, data_dir()))
    dedup_at = text.index("hashpartitioning(submitted_at")
    assert "= NC)" in text[dedup_at:]  # the state filter runs below the dedup shuffle


@pytest.mark.parametrize("build", [lambda f: f.batch_orders, lambda f: f.sales_reps, lambda f: current_orders(f.raw, f.order_files)])
def test_raw_lines_are_reduced_by_hash_before_any_sort(spark, build):
    text = plan(build(LakeFrames.from_inputs(RawInputs.load(spark, data_dir()))))
    below_sorts = text[text.rindex("- Sort ["):]
    assert "SortAggregate" not in below_sorts
    assert below_sorts.index("HashAggregate") < below_sorts.index("FileScan")
