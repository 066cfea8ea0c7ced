"""Survey generation: the laws every generated file must satisfy (stores made up for the tests)."""

from __future__ import annotations

from pyspark.sql import functions as F

from pricewise.operators import generate
from tests import golden


def test_generated_prices_follow_the_laws(spark):
    stores = golden.stores(spark)
    days, products = 7, 13
    rows = generate.generate_raw_prices(spark, stores, "2026-01-01", days, products, seed=5)
    pdf = rows.toPandas()
    cells = days * len(golden.GOLDEN_STORES) * products
    assert cells <= len(pdf) <= 3 * cells
    assert pdf.groupby(["raw_date", "supermarket", "product_name"]).size().between(1, 3).all()
    assert len(pdf.groupby(["raw_date", "supermarket", "product_name"])) == cells
    ids = sorted(int(f[1:]) for f in pdf.fact_id)
    assert ids == list(range(len(pdf)))
    assert pdf.price_gbp.min() >= 0.5 and pdf.price_gbp.max() <= 50
    # Ids increase in day, store (by id), product, observation order.
    name_rank = {name: rank for rank, (_, name, *_) in enumerate(sorted(golden.GOLDEN_STORES))}
    ordered = pdf.assign(_s=pdf.supermarket.map(name_rank), _n=pdf.fact_id.str[1:].astype(int))
    ordered = ordered.sort_values("_n")
    keys = list(zip(ordered.raw_date, ordered._s, ordered.product_name))
    assert keys == sorted(keys)


def test_generation_does_not_depend_on_partitioning(spark):
    stores = golden.stores(spark)
    a = generate.generate_raw_prices(spark, stores, "2026-01-01", 5, 11, seed=9)
    b = generate.generate_raw_prices(spark, stores.repartition(3), "2026-01-01", 5, 11, seed=9).repartition(7)
    assert sorted(tuple(r) for r in a.collect()) == sorted(tuple(r) for r in b.collect())


def test_grid_has_every_cell_once(spark):
    grid = generate.observation_grid(spark, golden.stores(spark), "2026-01-01", 3, 1001)
    assert grid.count() == 3 * len(golden.GOLDEN_STORES) * 1001
    assert grid.select("raw_date", "supermarket", "product_name").distinct().count() == 3 * len(golden.GOLDEN_STORES) * 1001
    assert grid.filter(F.col("product_name") == "Product_1000").count() == 3 * len(golden.GOLDEN_STORES)


def test_ids_gap_free_on_a_larger_grid(spark):
    rows = generate.generate_raw_prices(spark, golden.stores(spark), "2026-01-01", 90, 200, seed=7)
    stats = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("fact_id").alias("ids"),
        F.max(F.substring("fact_id", 2, 20).cast("long")).alias("top"),
    ).first()
    assert stats.n == stats.ids == stats.top + 1
