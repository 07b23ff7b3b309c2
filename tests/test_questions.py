"""The three business questions on small made-up tables: unknown reps, no matching
lines, same-name reps, ties and the order of Question 1's rows."""

from decimal import Decimal

from orderlake.plans import sales
from orderlake.schemas import LINE_ITEMS_SCHEMA, ORDERS_SCHEMA, PRODUCTS_SCHEMA, SALES_REPS_SCHEMA


def orders(spark, rows):
    """(order_id, rep, state) -> orders rows."""
    return spark.createDataFrame(
        [(None, "2020-01", o, "C", r, None, None, None, s, None, "f", None) for o, r, s in rows],
        ORDERS_SCHEMA)


def lines(spark, rows):
    """(order_id, product_id, quantity, sold price) -> line rows."""
    return spark.createDataFrame(
        [(o, p, q, None if d is None else Decimal(d), "f", None) for o, p, q, d in rows],
        LINE_ITEMS_SCHEMA)


def products(spark, rows):
    """(product_id, color, price) -> product rows."""
    return spark.createDataFrame(
        [(p, c, "m", "000001", 1.0, 1.0, 1.0, price, "S") for p, c, price in rows], PRODUCTS_SCHEMA)


def reps(spark, rows):
    """(rep_id, first, last, flagged) -> rep rows."""
    return spark.createDataFrame(
        [(r, 1, f, l, None, None, "NC", 1, "f", None, flag) for r, f, l, flag in rows],
        SALES_REPS_SCHEMA)


def test_unknown_rep_counts_for_q1_only(spark):
    o = orders(spark, [("O1", "R1", "NC"), ("O2", "R9", "NC")])
    li = lines(spark, [("O1", "P1", 1, "10.00"), ("O2", "P1", 1, "20.00")])
    p = products(spark, [("P1", "green", 5.0)])
    r = reps(spark, [("R1", "A", "B", True)])
    assert sales.orders_by_state(o).collect() == [("NC", 2)]
    assert [x.order_id for x in sales.sales_fact(o, li, p, r).collect()] == ["O1"]
    assert sales.sale_price_stats(sales.order_lines(o, li, p), r).first() == (Decimal("10.000000"), Decimal("10.00"), Decimal("10.00"))


def test_q2_without_matching_lines_is_one_row_of_nulls(spark):
    o = orders(spark, [("O1", "R1", "CA")])
    li = lines(spark, [("O1", "P1", 1, "10.00")])
    sold = sales.order_lines(o, li, products(spark, [("P1", "green", 5.0)]))
    r = reps(spark, [("R1", "A", "B", True)])
    assert sales.sale_price_stats(sold, r).collect() == [(None, None, None)]


def test_q2_average_is_unweighted_and_rounded_half_up(spark):
    o = orders(spark, [("O1", "R1", "NC")])
    li = lines(spark, [("O1", "P1", 5, "1.00"), ("O1", "P1", 1, "1.00"), ("O1", "P1", 1, "2.01")])
    sold = sales.order_lines(o, li, products(spark, [("P1", "green", 5.0)]))
    r = reps(spark, [("R1", "A", "B", True)])
    assert sales.sale_price_stats(sold, r).first()[0] == Decimal("1.336667")


def test_q3_merges_same_name_reps_and_breaks_ties_by_name(spark):
    o = orders(spark, [("O1", "R1", "NC"), ("O2", "R2", "NC"), ("O3", "R3", "NC")])
    li = lines(spark, [("O1", "P1", 1, "15.00"), ("O2", "P1", 1, "15.00"), ("O3", "P1", 2, "15.00")])
    p = products(spark, [("P1", "red", 5.004)])  # the catalog price rounds to 5.00
    r = reps(spark, [("R1", "Ann", "Lee", False), ("R2", "Ann", "Lee", False),
                     ("R3", "Abe", "Zed", False)])
    sold = sales.order_lines(o, li, p)
    top = sales.top_rep_by_profit(sold, r).collect()
    assert top == [("Abe", "Zed", Decimal("20.00"))]
    assert [tuple(x) for x in sales.top_rep_by_profit(sold, r, 2).collect()] == [
        ("Abe", "Zed", Decimal("20.00")), ("Ann", "Lee", Decimal("20.00"))]


def test_q1_rows_are_ordered_by_count_then_state(spark):
    o = orders(spark, [("O1", "R", "TX"), ("O2", "R", "AL"), ("O3", "R", None), ("O4", "R", None),
                       ("O5", "R", "TX"), ("O6", "R", "CA")])
    assert [tuple(x) for x in sales.orders_by_state(o).collect()] == [
        ("TX", 2), (None, 2), ("AL", 1), ("CA", 1)]


def test_reports_count_a_sale_once_per_version_of_its_rep(spark):
    o = orders(spark, [("O1", "R1", "NC"), ("O2", "R2", "NC")])
    li = lines(spark, [("O1", "P1", 2, "10.00"), ("O2", "P1", 1, "4.00"), ("O2", "P1", 3, None)])
    p = products(spark, [("P1", "green", 5.0)])
    r = reps(spark, [("R1", "Ann", "Lee", True), ("R1", "Ann", "Lee", True), ("R2", "Bo", "Ray", True)])
    sold = sales.order_lines(o, li, p)
    assert sales.sale_price_stats(sold, r).first() == (Decimal("8.000000"), Decimal("4.00"), Decimal("10.00"))
    assert sales.top_rep_by_profit(sold, r).collect() == [("Ann", "Lee", Decimal("20.00"))]
    assert [tuple(x)[2:] for x in sales.monthly_sales_by_state(sold, r).collect()] == [
        (4, 8, Decimal("44.00"), Decimal("19.00"))]
    assert [tuple(x) for x in sales.exact_sold_price_median_by_state(sold, r).collect()] == [("NC", 3, Decimal("10.000"))]
    assert [tuple(x) for x in sales.below_catalog_sales_by_rep(sold, r).collect()] == [("R2", 1, 1, Decimal("-1.00"))]
