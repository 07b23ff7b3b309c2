"""The approximate queries against exact answers over the whole sf0.01 tables."""

from pyspark.sql import functions as F

from orderlake import jobs
from orderlake.plans import sales
from orderlake.plans.lake_frames import LakeFrames
from orderlake.sources.inputs import RawInputs

from conftest import data_dir


def frames(spark):
    return LakeFrames.from_inputs(RawInputs.load(spark, data_dir("sf0.01")))


def test_distinct_customers_within_five_percent(spark):
    f = frames(spark)
    exact = dict(f.orders.groupBy("shipping_address_state").agg(
        F.count_distinct("customer_id")).collect())
    approx = dict(sales.approx_distinct_customers_by_state(f.orders).collect())
    assert set(exact) == set(approx)
    for state, n in exact.items():
        assert abs(approx[state] - n) <= 0.05 * n


def test_quantiles_are_present_values_within_rank_bound(spark):
    f = frames(spark)
    lines = sales.product_line_items(f.line_items, f.products).where(
        F.col("product_sold_price").isNotNull())
    values = {}
    for r in lines.select("color", "product_sold_price").collect():
        values.setdefault(r.color, []).append(r.product_sold_price)
    for r in sales.approx_sold_price_quantiles_by_color(
            sales.product_line_items(f.line_items, f.products)).collect():
        v = sorted(values[r.color])
        n = len(v)
        assert r.lines == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            assert got in v
            lo = sum(1 for x in v if x < got)
            hi = sum(1 for x in v if x <= got)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_heavy_hitters_meet_bounds(spark):
    f = frames(spark)
    li = f.line_items.where(F.col("product_id").isNotNull())
    n = li.count()
    exact = dict(li.groupBy("product_id").count().collect())
    got = dict(jobs.run_approx_top_products_by_lines(spark, data_dir("sf0.01")).collect())
    for p, c in exact.items():
        if c >= 0.01 * n:
            assert p in got
        if c < 0.005 * n:
            assert p not in got
    for p, est in got.items():
        assert abs(est - exact[p]) <= 0.001 * n
