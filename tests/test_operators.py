"""Operators checked against brute-force versions on small rows built here."""

import random
import statistics
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from itertools import combinations

from pyspark.sql import functions as F

from orderlake.operators.graph import connected_components
from orderlake.operators.quantiles import exact_median_of_money
from orderlake.operators.topk import top_k_per_group
from orderlake.plans.baskets import product_pairs_in_orders
from orderlake.plans.entities import rep_entity_resolution


def union_find_components(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for e, link in pairs:
        if e is None:
            continue
        find(e)
        if link is not None:
            ra, rb = find(e), find(("link", link))
            parent[ra] = rb
    groups = defaultdict(list)
    for e, _ in pairs:
        if e is not None:
            groups[find(e)].append(e)
    return {e: min(members) for members in groups.values() for e in members}


def test_connected_components_match_union_find(spark):
    rng = random.Random(7)
    for trial in range(3):
        pairs = [(f"r{rng.randrange(30):02d}" if rng.random() > 0.05 else None,
                  rng.randrange(25) if rng.random() > 0.2 else None) for _ in range(60)]
        df = spark.createDataFrame(pairs, "e string, link int")
        got = dict(connected_components(df, "e", "link").collect())
        assert got == union_find_components(pairs)


def test_rep_entities_chain_through_ssn(spark):
    reps = spark.createDataFrame(
        [("A", 1), ("B", 1), ("B", 2), ("C", 2), ("D", None), (None, 3), ("E", 3)],
        "sales_rep_id string, sales_rep_ssn bigint")
    got = {r.sales_rep_id: (r.entity_id, r.entity_reps) for r in rep_entity_resolution(reps).collect()}
    assert got == {"A": ("A", 3), "B": ("A", 3), "C": ("A", 3), "D": ("D", 1), "E": ("E", 1)}


def test_product_pairs_match_brute_force(spark):
    rng = random.Random(3)
    lines = [(f"O{rng.randrange(40)}", f"P{rng.randrange(12)}") for _ in range(200)]
    lines += [(None, "P1"), ("O1", None), ("O1", "P1"), ("O1", "P1")]
    df = spark.createDataFrame(lines, "order_id string, product_id string")
    baskets = defaultdict(set)
    for o, p in lines:
        if o is not None and p is not None:
            baskets[o].add(p)
    counts = Counter(pair for ps in baskets.values() for pair in combinations(sorted(ps), 2))
    expected = {k: v for k, v in counts.items() if v >= 2}
    got = {(r.product_a, r.product_b): r.orders for r in product_pairs_in_orders(df).collect()}
    assert got == expected


def test_exact_median_matches_statistics(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["NC", "CA", None]), Decimal(rng.randrange(1, 100000)) / 100) for _ in range(301)]
    rows.append(("NC", None))
    df = spark.createDataFrame(rows, "s string, p decimal(10,2)")
    got = {r.s: (r.n, r.median) for r in exact_median_of_money(df, ["s"], "p").collect()}
    for s in {"NC", "CA", None}:
        values = [p for k, p in rows if k == s and p is not None]
        exp = Decimal(statistics.median(values)).quantize(Decimal("0.001"), ROUND_HALF_UP)
        assert got[s] == (len(values), exp)


def test_top_k_per_group_breaks_ties(spark):
    df = spark.createDataFrame([("y", "b", 5), ("y", "a", 5), ("y", "c", 1), ("z", "a", 2)],
                               "g string, k string, v int")
    out = top_k_per_group(df, ["g"], [F.desc("v"), F.asc("k")], 2, "rank").collect()
    assert sorted((r.g, r.rank, r.k) for r in out) == [("y", 1, "a"), ("y", 2, "b"), ("z", 1, "a")]


def test_sales_by_rep_entity_credits_persons(spark):
    from orderlake.plans.entities import sales_by_rep_entity
    reps = spark.createDataFrame([("A", 1), ("B", 1), ("C", 2)], "sales_rep_id string, sales_rep_ssn bigint")
    sales = spark.createDataFrame(
        [("A", Decimal("1.50")), ("B", Decimal("2.00")), ("C", Decimal("-1.00")), ("C", None)],
        "sales_rep_id string, profit decimal(22,2)")
    got = [(r.entity_id, r.rep_ids, r.total_profit) for r in sales_by_rep_entity(sales, reps).collect()]
    assert got == [("A", 2, Decimal("3.50")), ("C", 1, Decimal("-1.00"))]
