"""Ties and fences that only exact arithmetic gets right, on small invented prices."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from pricewise import session
from pricewise.operators import analytics, cleaning
from pricewise.plans import script_path
from pricewise.session import run_folder
from pricewise.sources import csv_io, feed
from pricewise.sources.store import TableStore
from pricewise.sources.tables import OBS_SCHEMA

OBS = "fact_id string, raw_date date, supermarket string, product_name string, price_gbp decimal(10,2)"
FACTS = "supermarket_name string, store_type string, product_name string, date_id date, price_gbp decimal(10,2)"
DAY = dt.date(2026, 1, 1)


def _observations(spark, prices, names=None):
    names = names or ["Oats"] * len(prices)
    return spark.createDataFrame([(f"F{i}", DAY, "Brook Lane", n, Decimal(p)) for i, (n, p) in enumerate(zip(names, prices))], OBS)


def test_a_price_on_the_fence_is_kept(spark):
    rows = _observations(spark, ["0.50", "0.50", "0.60", "0.70", "1.00"])
    for parts in (1, 4):
        assert cleaning.transform_clean(rows.repartition(parts)).count() == 5
        assert cleaning.product_iqr_outliers(rows.repartition(parts)).count() == 0


def _two_stores(spark):
    prices = [("A", "Superstore", p) for p in ("0.10", "0.20", "0.30")] + [("B", "Discount", "0.20")]
    return spark.createDataFrame([(s, t, "Oats", DAY, Decimal(p)) for s, t, p in prices], FACTS)


def test_equal_means_are_ties(spark):
    facts = _two_stores(spark)
    assert {r.price_rank for r in analytics.supermarket_ranking(facts).collect()} == {1}
    compared = analytics.product_comparison(facts).first()
    assert (compared.cheapest_store, compared.dearest_store, compared.spread) == ("A", "A", 0)
    assert analytics.store_type_gap(facts).first().share_discount_lower == 0
    catalog = spark.createDataFrame([("Oats", "Pantry")], "product_name string, category string")
    extremes = analytics.category_extremes(facts, catalog).first()
    assert (extremes.cheapest_store, extremes.dearest_store) == ("A", "A")


def test_clean_rows_keep_odd_names(spark):
    # Made-up names that a CSV file would not bring back.
    names = ["", "two\nlines", "carriage\rreturn", "plain"]
    root = run_folder(spark, "odd-names")
    store = script_path.script_warehouse(TableStore(spark, f"{root}/tables"))
    clean = script_path.clean_and_export(store, _observations(spark, ["1.00"] * 4, names), f"{root}/csv")
    assert sorted(r.product_name for r in clean.collect()) == sorted(names)


def test_clean_export_is_gzipped_and_whole(spark, tmp_path):
    store = script_path.script_warehouse(TableStore(spark, f"{tmp_path}/tables"))
    rows = _observations(spark, ["1.00"] * 3, [" padded ", 'a "b", c', "plain"])
    clean = script_path.clean_and_export(store, rows, f"{tmp_path}/csv")
    files = [p.name for p in tmp_path.glob("csv/part-*")]
    assert files and all(name.endswith(".csv.gz") for name in files)
    assert sorted(csv_io.read_csv(spark, f"{tmp_path}/csv", OBS_SCHEMA).collect()) == sorted(clean.collect())


def test_long_and_quoted_csv_lines(spark):
    # A made-up delivery: 40 columns, a very long quoted name, a quote inside an unquoted field.
    extra = ",".join(f"x{i}" for i in range(36))
    name = "a" * 50_000
    lines = [
        ("f", 1, f"{extra},fact_id,raw_date,supermarket,product_name,price_gbp"),
        ("f", 2, f'{extra},F1,2026-01-01,Brook Lane,"{name}",1.00'),
        ("f", 3, f'{extra},F2,2026-01-01,Tar"nside,6" pipe,1.00'),
        ("f", 4, f'{extra},F3,2026-01-01,Brook Lane,"{chr(34) * 20_000}",1.00'),
        ("f", 5, f"{extra},F4,2026-01-01,Brook Lane,1.00"),
    ]
    parsed = {r.line_no: r for r in feed.parse_lines(spark.createDataFrame(lines, "file_name string, line_no long, line string")).collect()}
    assert parsed[2].product_name == name and parsed[2].reason is None
    assert parsed[3].fact_id == "F2" and parsed[3].reason is None
    assert len(parsed[4].product_name) == 10_000
    assert "has 40 fields, header has 41" in parsed[5].reason


def _series(spark, prices):
    rows = [("A", "Superstore", "Oats", DAY + dt.timedelta(days=d), Decimal(p)) for d, p in prices.items()]
    return spark.createDataFrame(rows, FACTS)


def test_promotions_return_and_lasting_cuts_do_not(spark):
    usual = {d: "1.00" for d in range(5)}
    found = analytics.promotion_days(_series(spark, usual | {5: "0.80", 6: "0.79", 9: "0.90"})).orderBy("date_id").collect()
    assert [(r.date_id.day, r.usual_price, r.return_date.day) for r in found] == [(6, Decimal("1.00"), 10), (7, Decimal("1.00"), 10)]
    assert analytics.promotion_days(_series(spark, usual | {d: "0.70" for d in range(5, 30)})).count() == 0
    assert analytics.promotion_days(_series(spark, usual | {5: "0.70", 13: "1.00"})).count() == 0


@pytest.mark.parametrize("master, shared", [("local", False), ("local[8]", False), ("local[*]", False), ("local-cluster[3,2,3000]", True), ("yarn", True), ("spark://host:7077", True)])
def test_only_local_sessions_may_use_a_private_folder(master, shared):
    assert session.needs_shared_folder(master) is shared
