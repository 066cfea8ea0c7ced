"""The dashboard summary of facts made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pricewise.operators.cube import price_cube


def test_levels_add_up_and_products_without_a_category_stay_apart(spark):
    day = lambda m, d: dt.date(2026, m, d)
    rows = [
        (day(1, 1), "North", "Tea", D("1.00")),
        (day(1, 31), "North", "Tea", D("1.01")),
        (day(1, 2), "South", "Tea", D("2.00")),
        (day(2, 1), "North", "Loose nails", D("9.00")),
    ]
    facts = spark.createDataFrame(rows, "date_id date, supermarket_name string, product_name string, price_gbp decimal(10,2)")
    catalog = spark.createDataFrame([("Tea", "Drinks"), ("Milk", "Dairy")], "product_name string, category string")
    cube = price_cube(facts, catalog).collect()
    got = {tuple(r)[:6]: tuple(r)[6:] for r in cube}
    assert len(got) == len(cube)
    assert got[True, True, True, None, None, None] == (4, 2, D("1.00"), D("9.00"), D("3.252500"), D("1.505"))
    assert got[True, True, False, None, None, None] == (1, 1, D("9.00"), D("9.00"), D("9.000000"), D("9.000"))
    assert got[False, False, False, day(1, 1), "North", "Drinks"] == (2, 1, D("1.00"), D("1.01"), D("1.005000"), D("1.005"))
    totals = {}
    for key, values in got.items():
        totals[key[:3]] = totals.get(key[:3], 0) + values[0]
    assert len(totals) == 8 and set(totals.values()) == {4}
    assert price_cube(facts.limit(0), catalog).count() == 0


def test_facts_are_not_first_grouped_by_product_and_price_together(spark, capsys):
    facts = spark.createDataFrame([], "date_id date, supermarket_name string, product_name string, price_gbp decimal(10,2)")
    price_cube(facts, spark.createDataFrame([], "product_name string, category string")).explain()
    plan = capsys.readouterr().out
    assert plan.rindex("Expand") > plan.rindex("HashAggregate")
