"""The sales star schema: order lines to checked sales, their dimensions and monthly best-sellers.

Every distinct order line ends up in the ``sales`` table, in a partition for
its ``outcome``: ``accepted`` lines are the sales facts, all others are set
aside under the reason for it.  Both come from one pass over the joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewise.operators.dealing import dealt_by_key
from pricewise.operators.dimensions import dim_date
from pricewise.sources.store import TableStore

ACCEPTED = "accepted"


def checked_sales(lines: DataFrame, orders: DataFrame, parts: DataFrame) -> DataFrame:
    """One row per distinct order line, with its sale date and ``outcome``.

    ``outcome`` is ``accepted`` or the first reason against the line.  An
    amount that is no number or infinite counts as missing.
    """
    o = orders.select(F.col("o_orderkey").alias("l_orderkey"), F.to_date("o_orderdate").alias("date_id"), F.lit(True).alias("has_order"))
    p = parts.select(F.col("p_partkey").alias("l_partkey"), F.lit(True).alias("has_part"))
    # Lines meet by order before repeats are dropped: few repeat, so each task would first hold its whole input file.
    joined = dealt_by_key(lines, "l_orderkey").distinct().join(o, "l_orderkey", "left").join(p, "l_partkey", "left")
    amounts = ["l_quantity", "l_extendedprice", "l_discount"]
    missing = F.lit(False)
    for c in amounts:
        missing = missing | F.col(c).isNull() | F.isnan(c) | (F.abs(c) == float("inf"))
    outcome = (
        F.when(F.col("has_order").isNull(), "unknown order")
        .when(F.col("date_id").isNull(), "order without a date")
        .when(F.col("has_part").isNull(), "unknown product")
        .when(missing, "missing amount")
        .when((F.col("l_quantity") <= 0) | (F.col("l_extendedprice") <= 0), "amount not above zero")
        .otherwise(ACCEPTED)
    )
    return joined.select(
        F.col("l_orderkey").alias("order_id"),
        F.col("l_linenumber").alias("line_number"),
        "date_id",
        F.col("l_partkey").alias("product_id"),
        F.col("l_quantity").alias("quantity"),
        F.col("l_extendedprice").alias("list_price"),
        F.col("l_discount").alias("discount"),
        outcome.alias("outcome"),
    )


def best_sellers(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Units sold and revenue per month and product, with the product's rank by units in that month."""
    # Whole sums, so that equal quantities share a rank in any order of addition.
    units = F.sum(F.col("quantity").cast("decimal(28,8)")).cast("double")
    revenue = F.sum(F.col("list_price") * (1 - F.col("discount")))
    month = F.trunc("date_id", "month").alias("month")
    monthly = sales.groupBy(month, "product_id").agg(units.alias("units_sold"), revenue.alias("revenue"))
    rank = F.rank().over(Window.partitionBy("month").orderBy(F.desc("units_sold")))
    named = monthly.withColumn("sales_rank", rank).join(products, "product_id")
    return named.select("month", "product_id", "product_name", "units_sold", "revenue", "sales_rank")


def build_sales_star(store: TableStore, lines: DataFrame, orders: DataFrame, parts: DataFrame) -> DataFrame:
    """Write ``dim_sold_product``, ``sales`` and ``dim_sale_date``, and return the monthly best-sellers."""
    store.write("dim_sold_product", parts.select(F.col("p_partkey").alias("product_id"), F.col("p_name").alias("product_name")))
    store.write("sales", checked_sales(lines, orders, parts), partition_by=["outcome"])
    facts = store.read("sales").where(F.col("outcome") == ACCEPTED)
    store.write("dim_sale_date", dim_date(facts, "date_id"))
    return best_sellers(facts, store.read("dim_sold_product"))
