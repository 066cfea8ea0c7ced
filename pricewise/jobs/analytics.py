"""Business questions over the facts: price levels, trends, volatility, inflation, coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricewise.jobs.inputs import FACTS_CTE, fact_rows
from pricewise.operators import analytics, cube, history, pack_sizes
from pricewise.session import checkpoint_root, run_folder
from pricewise.sources import csv_io, tables
from pricewise.sources.store import TableStore


def overall_avg_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline mean price over all facts, and the fact count."""
    return analytics.overall_avg_price(fact_rows(spark, data_dir))


OVERALL_AVG_PRICE_SQL = (
    "WITH "
    + FACTS_CTE
    + "\nSELECT avg(CAST(price_gbp AS DOUBLE)) AS avg_price, CAST(count(*) AS BIGINT) AS obs_count FROM facts"
)


def supermarket_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores ranked from dearest to cheapest by mean price."""
    return analytics.supermarket_ranking(fact_rows(spark, data_dir))


SUPERMARKET_RANKING_SQL = (
    "WITH "
    + FACTS_CTE
    + """
SELECT supermarket_name, avg_price, obs_count,
       CAST(rank() OVER (ORDER BY avg_price DESC) AS INTEGER) AS price_rank
FROM (SELECT supermarket_name, avg(CAST(price_gbp AS DOUBLE)) AS avg_price,
             CAST(count(*) AS BIGINT) AS obs_count
      FROM facts GROUP BY supermarket_name)
"""
)


def product_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's store means: cheapest and dearest store and the spread."""
    return analytics.product_comparison(fact_rows(spark, data_dir))


PRODUCT_COMPARISON_SQL = (
    "WITH "
    + FACTS_CTE
    + """,
per AS (
    SELECT product_name, supermarket_name, avg(CAST(price_gbp AS DOUBLE)) AS m
    FROM facts GROUP BY product_name, supermarket_name
)
SELECT product_name, CAST(count(*) AS BIGINT) AS stores, min(m) AS lowest_avg, max(m) AS highest_avg,
       max(m) - min(m) AS spread,
       arg_min(supermarket_name, (m, supermarket_name)) AS cheapest_store,
       arg_min(supermarket_name, (-m, supermarket_name)) AS dearest_store
FROM per GROUP BY product_name
"""
)


def daily_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price per store and day, with the change from the store's previous day."""
    return analytics.daily_price_trend(fact_rows(spark, data_dir))


DAILY_PRICE_TREND_SQL = (
    "WITH "
    + FACTS_CTE
    + """
SELECT supermarket_name, date_id, avg_price, obs_count,
       avg_price - lag(avg_price) OVER (PARTITION BY supermarket_name ORDER BY date_id) AS change
FROM (SELECT supermarket_name, date_id, avg(CAST(price_gbp AS DOUBLE)) AS avg_price,
             CAST(count(*) AS BIGINT) AS obs_count
      FROM facts GROUP BY supermarket_name, date_id)
"""
)


def price_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price and count by weekday and by calendar month."""
    return analytics.price_seasonality(fact_rows(spark, data_dir))


PRICE_SEASONALITY_SQL = (
    "WITH "
    + FACTS_CTE
    + """
SELECT 'weekday' AS grouping, dayname(date_id) AS period, avg(CAST(price_gbp AS DOUBLE)) AS avg_price,
       CAST(count(*) AS BIGINT) AS obs_count
FROM facts GROUP BY dayname(date_id)
UNION ALL
SELECT 'month', strftime(date_id, '%Y-%m'), avg(CAST(price_gbp AS DOUBLE)), CAST(count(*) AS BIGINT)
FROM facts GROUP BY strftime(date_id, '%Y-%m')
"""
)


def supermarket_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """How stable each store's prices are: deviation of daily means, absolute and relative."""
    return analytics.supermarket_volatility(fact_rows(spark, data_dir))


SUPERMARKET_VOLATILITY_SQL = (
    "WITH "
    + FACTS_CTE
    + """,
daily AS (
    SELECT supermarket_name, date_id, avg(CAST(price_gbp AS DOUBLE)) AS m FROM facts
    GROUP BY supermarket_name, date_id
)
SELECT supermarket_name, CAST(count(*) AS BIGINT) AS days, avg(m) AS mean_daily,
       stddev_samp(m) AS std_daily,
       CASE WHEN avg(m) <> 0 THEN stddev_samp(m) / avg(m) END AS cv
FROM daily GROUP BY supermarket_name
"""
)


def category_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cheapest and dearest store in each product category."""
    return analytics.category_extremes(
        fact_rows(spark, data_dir), tables.product_catalog(spark, data_dir)
    )


CATEGORY_EXTREMES_SQL = (
    "WITH "
    + FACTS_CTE
    + """,
per AS (
    SELECT c.category, f.supermarket_name, avg(CAST(f.price_gbp AS DOUBLE)) AS m
    FROM facts f JOIN product_catalog c ON f.product_name = c.product_name
    WHERE c.category IS NOT NULL
    GROUP BY c.category, f.supermarket_name
)
SELECT category, arg_min(supermarket_name, (m, supermarket_name)) AS cheapest_store,
       min(m) AS cheapest_avg,
       arg_min(supermarket_name, (-m, supermarket_name)) AS dearest_store, max(m) AS dearest_avg
FROM per GROUP BY category
"""
)


def store_type_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: daily gap between superstores and discounters, and how often discounters win."""
    return analytics.store_type_gap(fact_rows(spark, data_dir))


STORE_TYPE_GAP_SQL = (
    "WITH "
    + FACTS_CTE
    + """,
daily AS (
    SELECT product_name, date_id,
           avg(CASE WHEN store_type = 'Discount' THEN CAST(price_gbp AS DOUBLE) END) AS lo,
           avg(CASE WHEN store_type = 'Superstore' THEN CAST(price_gbp AS DOUBLE) END) AS hi
    FROM facts GROUP BY product_name, date_id
)
SELECT product_name, CAST(count(*) AS BIGINT) AS days_both, avg(hi - lo) AS mean_gap,
       avg(CASE WHEN lo < hi THEN 1.0 ELSE 0.0 END) AS share_discount_lower
FROM daily WHERE lo IS NOT NULL AND hi IS NOT NULL GROUP BY product_name
"""
)


def product_fluctuation(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` products by sample deviation of their daily mean price."""
    return analytics.product_fluctuation(fact_rows(spark, data_dir), k)


PRODUCT_FLUCTUATION_SQL = (
    "WITH "
    + FACTS_CTE
    + """,
daily AS (
    SELECT product_name, date_id, avg(CAST(price_gbp AS DOUBLE)) AS m FROM facts
    GROUP BY product_name, date_id
), per AS (
    SELECT product_name, CAST(count(*) AS BIGINT) AS days, stddev_samp(m) AS std_daily
    FROM daily GROUP BY product_name HAVING count(*) >= 2
)
SELECT CAST(row_number() OVER (ORDER BY std_daily DESC, product_name) AS INTEGER) AS fluctuation_rank,
       product_name, days, std_daily
FROM per ORDER BY std_daily DESC, product_name LIMIT 10
"""
)


def most_priced_products(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` products by number of price observations."""
    return analytics.most_priced_products(fact_rows(spark, data_dir), k)


MOST_PRICED_PRODUCTS_SQL = (
    "WITH "
    + FACTS_CTE
    + """,
per AS (SELECT product_name, CAST(count(*) AS BIGINT) AS obs_count FROM facts GROUP BY product_name)
SELECT CAST(row_number() OVER (ORDER BY obs_count DESC, product_name) AS INTEGER) AS count_rank,
       product_name, obs_count
FROM per ORDER BY obs_count DESC, product_name LIMIT 10
"""
)

_PAIRS_CTE = """,
pairs AS (
    SELECT store_type, supermarket_id, supermarket_name, product_name,
           CAST(date_trunc('week', date_id) AS DATE) AS period_start,
           avg(CAST(price_gbp AS DOUBLE)) AS m
    FROM facts GROUP BY ALL
)"""


def inflation_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly price index against the first week over pairs priced in both."""
    return analytics.inflation_index(fact_rows(spark, data_dir))


INFLATION_INDEX_SQL = (
    "WITH "
    + FACTS_CTE
    + _PAIRS_CTE
    + """,
base AS (SELECT * FROM pairs WHERE period_start = (SELECT min(period_start) FROM pairs))
SELECT p.period_start, CAST(count(*) AS BIGINT) AS pairs, 100.0 * sum(p.m) / sum(b.m) AS price_index
FROM pairs p JOIN base b ON p.supermarket_id = b.supermarket_id AND p.product_name = b.product_name
GROUP BY p.period_start
"""
)


def inflation_by_store_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly price index computed per store type."""
    return analytics.inflation_by_store_type(fact_rows(spark, data_dir))


INFLATION_BY_STORE_TYPE_SQL = (
    "WITH "
    + FACTS_CTE
    + _PAIRS_CTE
    + """,
first_week AS (SELECT store_type, min(period_start) AS b FROM pairs GROUP BY store_type),
base AS (SELECT p.* FROM pairs p JOIN first_week f ON p.store_type = f.store_type AND p.period_start = f.b)
SELECT p.store_type, p.period_start, CAST(count(*) AS BIGINT) AS pairs,
       100.0 * sum(p.m) / sum(b.m) AS price_index
FROM pairs p JOIN base b ON p.store_type = b.store_type AND p.supermarket_id = b.supermarket_id
                        AND p.product_name = b.product_name
GROUP BY p.store_type, p.period_start
"""
)


def inflation_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contributions of products, stores and categories to the first-to-last week index change."""
    return analytics.inflation_contributors(
        fact_rows(spark, data_dir), tables.product_catalog(spark, data_dir)
    )


INFLATION_CONTRIBUTORS_SQL = (
    "WITH "
    + FACTS_CTE
    + _PAIRS_CTE
    + """,
common AS (
    SELECT b.supermarket_name, b.product_name, b.m AS bm, l.m AS lm
    FROM pairs b JOIN pairs l ON b.supermarket_id = l.supermarket_id AND b.product_name = l.product_name
    WHERE b.period_start = (SELECT min(period_start) FROM pairs)
      AND l.period_start = (SELECT max(period_start) FROM pairs)
), total AS (SELECT sum(bm) AS t FROM common),
tagged AS (
    SELECT c.*, k.category FROM common c LEFT JOIN product_catalog k ON c.product_name = k.product_name
)
SELECT 'product' AS dimension, product_name AS group_value,
       100.0 * sum(lm - bm) / (SELECT t FROM total) AS contribution FROM tagged GROUP BY product_name
UNION ALL
SELECT 'supermarket', supermarket_name, 100.0 * sum(lm - bm) / (SELECT t FROM total)
FROM tagged GROUP BY supermarket_name
UNION ALL
SELECT 'category', category, 100.0 * sum(lm - bm) / (SELECT t FROM total) FROM tagged GROUP BY category
"""
)


def completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of expected day, store and product cells that have at least one fact."""
    return analytics.completeness(fact_rows(spark, data_dir))


COMPLETENESS_SQL = (
    "WITH "
    + FACTS_CTE
    + """,
cells AS (SELECT DISTINCT date_id, supermarket_name, product_name FROM facts),
st AS (
    SELECT CAST(max(date_id) - min(date_id) + 1 AS BIGINT) AS d, count(DISTINCT supermarket_name) AS s,
           count(DISTINCT product_name) AS p, min(date_id) AS d0, max(date_id) AS d1
    FROM facts
), days AS (
    SELECT CAST(unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS DATE) AS date_id FROM st
), out AS (
    SELECT 'supermarket' AS dimension, supermarket_name AS group_value, count(*) AS observed_cells,
           (SELECT d * p FROM st) AS expected_cells
    FROM cells GROUP BY supermarket_name
    UNION ALL
    SELECT 'product', product_name, count(*), (SELECT d * s FROM st) FROM cells GROUP BY product_name
    UNION ALL
    SELECT 'day', strftime(days.date_id, '%Y-%m-%d'), count(cells.date_id), (SELECT s * p FROM st)
    FROM days LEFT JOIN cells ON days.date_id = cells.date_id GROUP BY days.date_id
)
SELECT dimension, group_value, CAST(observed_cells AS BIGINT) AS observed_cells,
       CAST(expected_cells AS BIGINT) AS expected_cells,
       CAST(observed_cells AS DOUBLE) / expected_cells AS completeness
FROM out
"""
)


def store_price_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each store's like-for-like price position per category and week (100 = market average)."""
    return analytics.store_price_position(
        fact_rows(spark, data_dir), tables.product_catalog(spark, data_dir)
    )


STORE_PRICE_POSITION_SQL = (
    "WITH "
    + FACTS_CTE
    + """,
weekly AS (
    SELECT f.*, c.category, CAST(date_trunc('week', f.date_id) AS DATE) AS period_start
    FROM facts f JOIN product_catalog c ON f.product_name = c.product_name
    WHERE c.category IS NOT NULL
), market AS (
    SELECT product_name, period_start, avg(CAST(price_gbp AS DOUBLE)) AS m FROM weekly GROUP BY ALL
)
SELECT w.category, w.period_start, w.supermarket_name, CAST(count(*) AS BIGINT) AS obs_count,
       100.0 * avg(CAST(w.price_gbp AS DOUBLE) / m.m) AS price_position
FROM weekly w JOIN market m ON w.product_name = m.product_name AND w.period_start = m.period_start
GROUP BY w.category, w.period_start, w.supermarket_name
"""
)


def price_drop_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store-product days priced at least 20% below the previous seven observed days' mean."""
    return analytics.price_drop_days(fact_rows(spark, data_dir))


PRICE_DROP_DAYS_SQL = (
    "WITH "
    + FACTS_CTE
    + """,
daily AS (
    SELECT supermarket_name, product_name, date_id, avg(CAST(price_gbp AS DOUBLE)) AS avg_price
    FROM facts GROUP BY ALL
), based AS (
    SELECT *,
           avg(avg_price) OVER (PARTITION BY supermarket_name, product_name ORDER BY date_id
                                ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS baseline_price,
           count(*) OVER (PARTITION BY supermarket_name, product_name ORDER BY date_id
                          ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS history
    FROM daily
)
SELECT supermarket_name, product_name, date_id, avg_price, baseline_price,
       100.0 * (1 - avg_price / baseline_price) AS drop_pct
FROM based WHERE history >= 3 AND avg_price <= 0.8 * baseline_price
"""
)


def promotion_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store-product days at 80% or less of the usual price that return to it within a week."""
    return analytics.promotion_days(fact_rows(spark, data_dir))


PROMOTION_DAYS_SQL = (
    "WITH "
    + FACTS_CTE
    + """,
daily AS (
    SELECT supermarket_name, product_name, date_id,
           CAST(round(sum(CAST(price_gbp * 100 AS BIGINT)) / count(*)) / 100 AS DECIMAL(10, 2)) AS price
    FROM facts GROUP BY ALL
), usual AS (
    SELECT d.supermarket_name, d.product_name, d.date_id, d.price, quantile_disc(b.price, 0.5) AS usual_price
    FROM daily d JOIN daily b USING (supermarket_name, product_name)
    WHERE b.date_id BETWEEN d.date_id - 14 AND d.date_id - 1
    GROUP BY ALL HAVING count(*) >= 3
)
SELECT u.supermarket_name, u.product_name, u.date_id, u.price, u.usual_price, min(a.date_id) AS return_date
FROM usual u JOIN daily a USING (supermarket_name, product_name)
WHERE 100 * u.price <= 80 * u.usual_price AND a.date_id BETWEEN u.date_id + 1 AND u.date_id + 7
  AND 100 * a.price BETWEEN 90 * u.usual_price AND 110 * u.usual_price
GROUP BY ALL
"""
)


def restated_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean prices per store as published two days later and as corrected since."""
    return history.restated_daily_prices(tables.price_obs(spark, data_dir), tables.supermarkets(spark, data_dir))


_MEAN_SQL = """CAST(((2 * CAST(sum(price_gbp) * 100 AS HUGEINT) * 10000 + count(*)) // (2 * count(*)))
            / 1000000.0 AS DECIMAL(14,6))"""

# The state at each publication is looked up anew among all rows delivered before it.
RESTATED_DAILY_PRICES_SQL = (
    "WITH "
    + FACTS_CTE
    + f""",
days AS (SELECT DISTINCT raw_date AS day FROM price_obs WHERE raw_date IS NOT NULL),
known AS (
    SELECT day, o.*, row_number() OVER (PARTITION BY day, fact_id ORDER BY ingest_seq DESC) AS rn
    FROM days JOIN price_obs o ON o.loaded_at < day + INTERVAL 2 DAY
), first AS (
    SELECT day AS date_id, supermarket_name, {_MEAN_SQL} AS first_avg, count(*) AS first_count
    FROM known JOIN supermarkets s ON upper(trim(supermarket, ' ')) = upper(s.supermarket_name)
    WHERE rn = 1 AND raw_date = day AND product_name IS NOT NULL AND price_gbp > 0
    GROUP BY day, supermarket_name
), final AS (
    SELECT date_id, supermarket_name, {_MEAN_SQL} AS final_avg, count(*) AS final_count
    FROM facts GROUP BY date_id, supermarket_name
)
SELECT date_id, supermarket_name, first_avg, coalesce(first_count, 0) AS first_count, final_avg,
       coalesce(final_count, 0) AS final_count, final_avg - first_avg AS revision
FROM first FULL JOIN final USING (date_id, supermarket_name)
"""
)


def unit_price_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue products by price per kilogram, litre or item within their category.

    Products whose pack size can't be read are written to the table
    ``unreadable_pack_sizes``.
    """
    sized = pack_sizes.with_pack_content(tables.product_catalog(spark, data_dir))
    store = TableStore(spark, run_folder(spark, "unit-prices"))
    store.write("unreadable_pack_sizes", sized.where("content IS NULL").select("product_name", "pack_size"))
    return pack_sizes.unit_price_ranking(fact_rows(spark, data_dir), sized)


UNIT_PRICE_RANKING_SQL = (
    "WITH "
    + FACTS_CTE
    + """,
read AS (
    SELECT *, regexp_extract(lower(replace(pack_size, ' ', '')),
                             '^(?:([0-9]+)x)?([0-9]*[.]?[0-9]*)(g|kg|ml|l|pints|pk)$', ['times', 'number', 'unit']) AS p
    FROM product_catalog
), sized AS (
    SELECT product_name, category,
           CASE WHEN p.unit IN ('g', 'kg') THEN 'kg' WHEN p.unit = 'pk' THEN 'item' ELSE 'litre' END AS measure,
           coalesce(TRY_CAST(p.times AS DOUBLE), 1) * TRY_CAST(p.number AS DOUBLE)
               * CASE p.unit WHEN 'g' THEN 0.001 WHEN 'ml' THEN 0.001 WHEN 'pints' THEN 0.56826125 ELSE 1 END AS quantity
    FROM read WHERE p.unit <> ''
), priced AS (
    SELECT s.product_name, category, measure, quantity,
           CAST(round(median(CAST(price_gbp AS DOUBLE)) / quantity + 1e-9, 4) AS DECIMAL(14, 4)) AS unit_price
    FROM sized s JOIN facts f ON f.product_name = s.product_name
    WHERE quantity > 0 GROUP BY s.product_name, category, measure, quantity
)
SELECT *, CAST(rank() OVER (PARTITION BY category, measure ORDER BY unit_price) AS INTEGER) AS value_rank FROM priced
"""
)


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prices at every level of month, store and category for the dashboard, also exported as CSV in place of the last export."""
    store = TableStore(spark, run_folder(spark, "dashboard"))
    store.write("price_cube", cube.price_cube(fact_rows(spark, data_dir), tables.product_catalog(spark, data_dir)))
    summary = store.read("price_cube")
    csv_io.export_csv(TableStore(spark, f"{checkpoint_root(spark)}/pricewise/exports"), "price_cube", summary)
    return summary


DASHBOARD_CUBE_SQL = (
    "WITH "
    + FACTS_CTE
    + """, placed AS (
    SELECT CAST(date_trunc('month', date_id) AS DATE) AS month, supermarket_name, category, f.product_name, price_gbp
    FROM facts f LEFT JOIN product_catalog c ON c.product_name = f.product_name
)
SELECT grouping(month) = 1 AS all_months, grouping(supermarket_name) = 1 AS all_supermarkets, grouping(category) = 1 AS all_categories,
       month, supermarket_name, category, count(*) AS obs_count, count(DISTINCT product_name) AS products,
       min(price_gbp) AS min_price, max(price_gbp) AS max_price,
       CAST(((2 * CAST(sum(price_gbp) * 100 AS HUGEINT) * 10000 + count(*)) // (2 * count(*))) / 1000000.0 AS DECIMAL(14,6)) AS avg_price,
       CAST(quantile_cont(CAST(price_gbp * 100 AS DOUBLE), 0.5) / 100 AS DECIMAL(11,3)) AS median_price
FROM placed GROUP BY CUBE (month, supermarket_name, category) HAVING count(*) > 0
"""
)
