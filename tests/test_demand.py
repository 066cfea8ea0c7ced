"""Baskets and monthly sales made up for the test, with results worked out by hand."""

from __future__ import annotations

import pytest

from pricewise.operators.demand import bought_together, price_elasticity


def test_pairs_that_share_orders(spark):
    orders = {1: [10, 11, 12], 2: [10, 11], 3: [10], 4: [11, 12], 5: [13]}
    baskets = spark.createDataFrame([(o, p) for o, ps in orders.items() for p in ps], "order_id long, product_id long")
    assert {tuple(r) for r in bought_together(baskets).collect()} == {
        (10, 11, 2, 3, 3, 2 * 5 / 9),
        (11, 12, 2, 3, 2, 2 * 5 / 6),
    }
    assert {(r.product_a, r.product_b) for r in bought_together(baskets, min_orders=1).collect()} == {(10, 11), (10, 12), (11, 12)}
    assert bought_together(baskets.limit(0)).count() == 0


def test_reaction_of_sales_to_prices(spark):
    prices = [1.0, 2.0, 4.0]
    rows = [(1, 64 / p**2, 64 / p) for p in prices]  # twice the price, a quarter of the units
    rows += [(2, 5.0, 5 * p) for p in prices]  # units never change
    rows += [(3, u, u) for u in (1.0, 2.0, 3.0)]  # the price never changes
    rows += [(4, 1.0, 1.0), (4, 2.0, 5.0), (4, 3.0, 0.0)]  # a month given away leaves two
    monthly = spark.createDataFrame(rows, "product_id long, units_sold double, revenue double")
    got = {r.product_id: r for r in price_elasticity(monthly).collect()}
    assert set(got) == {1, 2}
    assert (got[1].months, got[1].elasticity, got[1].fit) == (3, pytest.approx(-2), pytest.approx(1))
    assert (got[2].elasticity, got[2].fit) == (0, None)
