"""Recommendations: which products may be offered, and how many customers go on to buy one of them."""

import collections

import pytest

from orderlake.plans.lake_frames import LakeFrames
from orderlake.plans.recommendations import recommend_products
from orderlake.sources.inputs import RawInputs
from conftest import data_dir

CUTOFF = "2019-07-01T00:00:00Z"


def bought(orders, line_items, condition):
    """The products of each customer in orders that meet a condition."""
    out = collections.defaultdict(set)
    pairs = orders.where(condition).where("customer_id is not null").select("order_id", "customer_id").distinct().join(line_items.where("product_id is not null"), "order_id")
    for r in pairs.select("customer_id", "product_id").distinct().collect():
        out[r.customer_id].add(r.product_id)
    return out


def by_customer(frame):
    out = collections.defaultdict(list)
    for r in sorted(frame.collect(), key=lambda r: (r.customer_id, r.rank)):
        assert r.rank == len(out[r.customer_id]) + 1
        out[r.customer_id].append(r.product_id)
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_held_out_orders(spark, scale):
    f = LakeFrames.from_inputs(RawInputs.load(spark, data_dir(scale)))
    before, after = (bought(f.orders, f.line_items, f"submitted_at {x} timestamp'{CUTOFF}'") for x in ("<", ">="))
    offered = by_customer(recommend_products(f.orders, f.line_items, CUTOFF))
    buyers = collections.Counter(p for products in before.values() for p in products)
    popular = sorted(buyers, key=lambda p: (-buyers[p], p))
    assert set(offered) == set(before)
    hits = usual = 0
    for customer, own in before.items():
        allowed = [p for p in popular if p not in own]
        assert len(set(offered[customer])) == len(offered[customer]) == min(10, len(allowed))
        assert not set(offered[customer]) - set(allowed)
        new = after[customer] - own
        hits += bool(new & set(offered[customer]))
        usual += bool(new & set(allowed[:10]))
    print(scale, "customers who bought an offered product:", hits, "with the most popular ones:", usual)
    assert hits >= 0.75 * usual > 0


def test_products_bought_together_are_offered(spark):
    orders = [(f"o{i}", f"c{i}", "2019-01-01") for i in range(300)] + [("last", "new", "2019-01-01"), ("late", "new", "2020-01-01"), ("x", None, "2019-01-01")]
    lines = [(f"o{i}", p) for i in range(300) for p in (("tea", "cup") if i < 100 else ("ink",))] + [("last", "tea"), ("late", "cup"), ("x", "lone"), (None, "tea"), ("last", None)]
    orders = spark.createDataFrame(orders, "order_id string, customer_id string, submitted_at string").selectExpr("order_id", "customer_id", "timestamp(submitted_at) as submitted_at")
    got = by_customer(recommend_products(orders, spark.createDataFrame(lines, "order_id string, product_id string"), CUTOFF))
    assert got["new"] == ["cup", "ink"]  # ink sells more, but not to those who buy tea
    assert got["c200"] == ["tea", "cup"]
    assert recommend_products(orders.limit(0), spark.createDataFrame([], "order_id string, product_id string"), CUTOFF).count() == 0
