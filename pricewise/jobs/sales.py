"""Sales jobs: order lines to a star schema and its best-sellers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.operators import demand
from pricewise.plans.sales_star import ACCEPTED, build_sales_star, checked_sales
from pricewise.session import run_folder
from pricewise.sources.store import TableStore
from pricewise.sources.tables import read_table


def sales_star_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sales facts and their dimensions, and rank each month's best-selling products."""
    lines, orders, parts = (read_table(spark, data_dir, t) for t in ("lineitem", "orders", "part"))
    return build_sales_star(TableStore(spark, run_folder(spark, "sales")), lines, orders, parts)


_SALES_CTE = """
WITH sales AS (SELECT DISTINCT * FROM lineitem),
facts AS (
    SELECT o_orderkey AS order_id, CAST(date_trunc('month', o_orderdate) AS DATE) AS month, p_partkey AS product_id, p_name AS product_name,
           l_quantity, l_extendedprice * (1 - l_discount) AS revenue
    FROM sales JOIN orders ON o_orderkey = l_orderkey JOIN part ON p_partkey = l_partkey
    WHERE o_orderdate IS NOT NULL AND l_quantity > 0 AND l_extendedprice > 0 AND l_discount IS NOT NULL
), monthly AS (
    SELECT month, product_id, product_name, sum(l_quantity) AS units_sold, sum(revenue) AS revenue
    FROM facts GROUP BY ALL
)"""

SALES_STAR_BUILD_SQL = (
    _SALES_CTE
    + """
SELECT *, CAST(rank() OVER (PARTITION BY month ORDER BY units_sold DESC) AS INTEGER) AS sales_rank FROM monthly
"""
)


def bought_together(spark: SparkSession, data_dir: str, min_orders: int = 2) -> DataFrame:
    """Products that customers buy together, with how much more often than chance."""
    lines, orders, parts = (read_table(spark, data_dir, t) for t in ("lineitem", "orders", "part"))
    store = TableStore(spark, run_folder(spark, "baskets"))
    sales = checked_sales(lines, orders, parts).where(F.col("outcome") == ACCEPTED)
    store.write("baskets", sales.select("order_id", "product_id").distinct())
    return demand.bought_together(store.read("baskets"), min_orders)


BOUGHT_TOGETHER_SQL = (
    _SALES_CTE
    + """, baskets AS (SELECT DISTINCT order_id, product_id FROM facts),
sold AS (SELECT product_id, count(*) AS orders FROM baskets GROUP BY product_id)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together,
       any_value(x.orders) AS orders_a, any_value(y.orders) AS orders_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM baskets) / (any_value(x.orders) * any_value(y.orders)) AS lift
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN sold x ON x.product_id = a.product_id JOIN sold y ON y.product_id = b.product_id
GROUP BY a.product_id, b.product_id HAVING count(*) >= 2
"""
)


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly each product's monthly sales react to its price."""
    return demand.price_elasticity(sales_star_build(spark, data_dir))


PRICE_ELASTICITY_SQL = (
    _SALES_CTE
    + """
SELECT product_id, count(*) AS months, regr_slope(ln(units_sold), ln(revenue / units_sold)) AS elasticity,
       CASE WHEN min(units_sold) < max(units_sold) THEN regr_r2(ln(units_sold), ln(revenue / units_sold)) END AS fit
FROM monthly WHERE revenue > 0 GROUP BY product_id
HAVING count(*) >= 3 AND max(revenue / units_sold) >= 1.01 * min(revenue / units_sold)
"""
)
