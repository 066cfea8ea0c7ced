"""Sales facts, rejects and best-sellers from order lines made up for the test."""

from __future__ import annotations

import datetime as dt

from pricewise.plans.sales_star import build_sales_star
from pricewise.session import run_folder
from pricewise.sources.store import TableStore

LINES = [
    (1, 10, 1, 5.0, 50.0, 0.1),
    (1, 10, 1, 5.0, 50.0, 0.1),  # the same line again
    (1, 10, 2, 5.0, 50.0, 0.1),
    (1, 11, 3, 10.0, 20.0, 0.0),
    (2, 12, 1, 1.0, 7.0, 0.0),
    (2, 11, None, 3.0, 6.0, 0.5),
    (2, 11, None, 3.0, 6.0, 0.5),  # nulls equal nulls
    (3, 10, 1, 1.0, 1.0, 0.0),
    (9, 10, 1, 1.0, 1.0, 0.0),
    (1, 99, 4, 1.0, 1.0, 0.0),
    (1, None, 5, 1.0, 1.0, 0.0),
    (1, 10, 6, None, 1.0, 0.0),
    (1, 10, 7, 1.0, float("nan"), 0.0),
    (1, 10, 8, 1.0, 1.0, None),
    (1, 10, 9, 0.0, 1.0, 0.0),
    (1, 10, 10, 1.0, -1.0, 0.0),
]


def test_every_distinct_line_is_accepted_or_set_aside(spark):
    lines = spark.createDataFrame(LINES, "l_orderkey long, l_partkey long, l_linenumber int, l_quantity double, l_extendedprice double, l_discount double")
    orders = spark.createDataFrame([(1, "2026-01-31 23:59:59"), (2, "2026-02-01 00:00:00"), (3, None)], "o_orderkey long, d string").selectExpr(
        "o_orderkey", "cast(d AS timestamp_ntz) AS o_orderdate"
    )
    parts = spark.createDataFrame([(10, "Pan"), (11, None), (12, "Pan")], "p_partkey long, p_name string")
    store = TableStore(spark, run_folder(spark, "sales-test"))
    january, february = dt.date(2026, 1, 1), dt.date(2026, 2, 1)
    assert {tuple(r) for r in build_sales_star(store, lines, orders, parts).collect()} == {
        (january, 10, "Pan", 10.0, 90.0, 1),
        (january, 11, None, 10.0, 20.0, 1),
        (february, 11, None, 3.0, 3.0, 1),
        (february, 12, "Pan", 1.0, 7.0, 2),
    }
    outcomes = {r.outcome: r["count"] for r in store.read("sales").groupBy("outcome").count().collect()}
    assert outcomes == {
        "accepted": 5,
        "unknown order": 1,
        "order without a date": 1,
        "unknown product": 2,
        "missing amount": 3,
        "amount not above zero": 2,
    }
    assert {r.date_id for r in store.read("dim_sale_date").collect()} == {dt.date(2026, 1, 31), february}
