"""What sales say about demand: products bought together, and how sales react to prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise.operators.dealing import dealt_by_key


def bought_together(baskets: DataFrame, min_orders: int = 2) -> DataFrame:
    """Pairs of products that share at least ``min_orders`` orders, with their lift.

    ``baskets`` has one row per order and different product (``order_id``,
    ``product_id``) and is read three times, so pass a stored table.  Lift
    above 1 means that the two are bought together more often than chance.

    A product in fewer orders than ``min_orders`` has no such pair and leaves
    before pairs are formed.  Work grows with the square of the products in
    one order, not with how many orders hold a product.  Orders and pairs are
    dealt out in small parts; most pairs occur once, so they meet before they
    are counted.
    """
    all_orders = baskets.agg(F.count_distinct("order_id").cast("double")).scalar()
    sold = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders")).where(F.col("orders") >= min_orders)
    frequent = dealt_by_key(baskets.join(sold, "product_id"), "order_id")
    side = lambda x: frequent.select("order_id", F.col("product_id").alias(f"product_{x}"), F.col("orders").alias(f"orders_{x}"))
    together = side("a").join(side("b"), "order_id").where("product_a < product_b").drop("order_id")
    pairs = (
        dealt_by_key(together, "product_a", "product_b")
        .groupBy("product_a", "product_b", "orders_a", "orders_b")
        .agg(F.count(F.lit(1)).alias("orders_together"))
        .where(F.col("orders_together") >= min_orders)
    )
    lift = F.col("orders_together") * all_orders / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def price_elasticity(monthly: DataFrame, min_months: int = 3, min_change: float = 0.01) -> DataFrame:
    """How strongly each product's monthly sales react to its price.

    ``monthly`` has ``product_id``, ``units_sold`` and ``revenue`` per month.
    ``elasticity`` is the slope of the least-squares line of ln(units) on
    ln(price): at -2, a price 1% higher goes with about 2% fewer units.
    ``fit`` is the share of the variance that the line explains, NULL if the
    units never change.  Products with fewer than ``min_months`` months, or
    whose highest price is less than ``min_change`` above the lowest, are
    left out: they show no reaction.
    """
    priced = monthly.where("revenue > 0 AND units_sold > 0").withColumn("price", F.col("revenue") / F.col("units_sold"))
    units, price = F.ln("units_sold"), F.ln("price")
    constant = F.min("units_sold") == F.max("units_sold")
    return (
        priced.groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("months"),
            F.when(constant, 0.0).otherwise(F.regr_slope(units, price)).alias("elasticity"),
            F.when(~constant, F.least(F.regr_r2(units, price), F.lit(1.0))).alias("fit"),
            (F.max("price") / F.min("price")).alias("change"),
        )
        .where((F.col("months") >= min_months) & (F.col("change") >= 1 + min_change))
        .drop("change")
    )
