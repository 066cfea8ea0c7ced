"""The dashboard's summary: prices at every level of month, store and category, totals included."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEVELS = {"month": "all_months", "supermarket_name": "all_supermarkets", "category": "all_categories"}


def price_cube(facts: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per combination of month, store and category, and per combination of fewer of them.

    A column that a level leaves out is NULL and its ``all_...`` flag true; a
    NULL category without the flag stands for products outside the catalogue.
    Within month, store and category, facts are counted per product and per
    price, each on its own: together these are far fewer rows than facts, and
    the eight levels multiply only them.  Exact medians need only the prices.
    """
    listed = facts.join(catalog.select("product_name", "category"), "product_name", "left").select(
        F.trunc("date_id", "month").alias("month"), "supermarket_name", "category", "product_name", "price_gbp"
    )
    counted = (
        listed.groupingSets([[*LEVELS, "product_name"], [*LEVELS, "price_gbp"]], *LEVELS, "product_name", "price_gbp")
        .agg(F.count(F.lit(1)).alias("rows"), F.grouping("price_gbp").alias("per_product"))
        .withColumn("n", F.when(F.col("per_product") == 0, F.col("rows")))
        .withColumn("pence", (F.col("price_gbp") * 100).cast("long"))
    )
    levels = counted.cube(*LEVELS).agg(
        *(F.grouping(c).cast("boolean").alias(flag) for c, flag in LEVELS.items()),
        F.sum("n").alias("obs_count"),
        F.count_distinct("product_name").alias("products"),
        F.min("price_gbp").alias("min_price"),
        F.max("price_gbp").alias("max_price"),
        F.sum(F.col("pence").cast("decimal(20,0)") * F.col("n")).alias("total"),
        F.percentile("pence", F.lit(0.5), F.col("n")).alias("median"),
    )
    # Rounded half up once, in whole millionths: (2 * total + n) / 2n, rounded down.
    millionths = F.expr("(2 * 10000 * total + obs_count) div (2 * obs_count)").cast("decimal(20,0)")
    return levels.where("obs_count > 0").select(
        *LEVELS.values(),
        *LEVELS,
        "obs_count",
        "products",
        "min_price",
        "max_price",
        (millionths * F.lit(Decimal("0.000001"))).cast("decimal(14,6)").alias("avg_price"),
        ((F.col("median") * 10).cast("decimal(20,0)") * F.lit(Decimal("0.001"))).cast("decimal(11,3)").alias("median_price"),
    )
