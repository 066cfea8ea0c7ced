"""Synthetic price surveys as distributed table operators.

Every random draw is a hash of the row's coordinates and a seed, so the same
parameters give the same rows whatever the partitioning or the number of
executors (``rand(seed)`` would depend on how rows are split into tasks).

Ids are gap-free in (day, store, product, observation) order without a
global sort: the observations before each cell come from per-partition
running sums plus partition offsets (``ranking.with_running_total``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewise.functions.text import padded_id
from pricewise.operators.ranking import with_running_total

PRODUCT_WIDTH = 3
FACT_WIDTH = 6


def _unit(seed: int, *cols) -> F.Column:
    """A uniform draw in [0, 1) from the hash of ``cols`` and ``seed``."""
    h = F.xxhash64(F.lit(seed), *cols)
    return F.pmod(h, F.lit(1 << 52)).cast("double") / float(1 << 52)


def product_range(spark: SparkSession, m: int) -> DataFrame:
    """``product_no, product_name``: ``Product_001`` .. ``Product_<m>``, never truncated."""
    return spark.range(1, m + 1).select(
        F.col("id").alias("product_no"),
        padded_id("Product_", F.col("id"), PRODUCT_WIDTH).alias("product_name"),
    )


def _store_list(stores: DataFrame) -> DataFrame:
    """``store_no, supermarket``: stores numbered 1.. in ascending id order (a handful of rows)."""
    return stores.select(
        F.row_number().over(Window.orderBy("supermarket_id")).alias("store_no"),
        F.col("supermarket_name").alias("supermarket"),
    )


def observation_grid(
    spark: SparkSession, stores: DataFrame, start: str, days: int, products: int
) -> DataFrame:
    """Every (day, store, product) cell with its ``cell_no`` in day, store, product order.

    One ``range`` over all cells is decoded into its three coordinates with
    integer arithmetic, so the grid is spread evenly over tasks and needs no
    cartesian join; the store name comes from an equi-join with the store list.
    Output: ``cell_no, day_no, store_no, product_no, raw_date, supermarket,
    product_name``.
    """
    n_stores = stores.count()
    per_day = n_stores * products
    cells = spark.range(days * per_day).select(
        F.col("id").alias("cell_no"),
        (F.col("id") / per_day).cast("long").alias("day_no"),
        ((F.col("id") / products).cast("long") % n_stores + 1).cast("int").alias("store_no"),
        (F.col("id") % products + 1).alias("product_no"),
    )
    return cells.join(_store_list(stores), "store_no").select(
        "cell_no",
        "day_no",
        "store_no",
        "product_no",
        F.date_add(F.to_date(F.lit(start)), F.col("day_no").cast("int")).alias("raw_date"),
        "supermarket",
        padded_id("Product_", F.col("product_no"), PRODUCT_WIDTH).alias("product_name"),
    )


def generate_raw_prices(
    spark: SparkSession,
    stores: DataFrame,
    start: str = "2026-01-01",
    days: int = 90,
    products: int = 200,
    seed: int = 42,
    min_obs: int = 1,
    max_obs: int = 3,
    low: float = 0.50,
    high: float = 50.00,
) -> DataFrame:
    """One to three priced observations per cell, with gap-free ids from ``F000000``.

    Output: ``fact_id, raw_date, supermarket, product_name, price_gbp``.
    Prices are whole pence drawn uniformly from ``low`` to ``high``.
    """
    grid = observation_grid(spark, stores, start, days, products)
    span = max_obs - min_obs + 1
    cells = grid.withColumn(
        "k", (F.floor(_unit(seed, F.col("cell_no"), F.lit(-1)) * span) + min_obs).cast("int")
    )
    # Observations before each cell in cell order: the per-partition running
    # sums plus offsets of ``with_running_total``.
    numbered = with_running_total(cells, [F.col("cell_no")], F.col("k"), "_before", "_through")
    rows = numbered.withColumn("obs", F.explode(F.sequence(F.lit(1), F.col("k"))))
    cents_low = int(round(low * 100))
    cents_span = int(round(high * 100)) - cents_low + 1
    price_cents = F.floor(_unit(seed, F.col("cell_no"), F.col("obs")) * cents_span) + cents_low
    return rows.select(
        padded_id("F", F.col("_before") + F.col("obs") - 1, FACT_WIDTH).alias("fact_id"),
        "raw_date",
        "supermarket",
        "product_name",
        (price_cents.cast("decimal(12,0)") / 100).cast("decimal(10,2)").alias("price_gbp"),
    )
