"""Shared derived inputs of the jobs: staging, clean rows and named facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricewise.operators import analytics, cleaning, staging
from pricewise.sources import tables


def staging_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered rows reduced to the newest row per ``fact_id`` (five columns)."""
    return staging.staging_rows(tables.price_obs(spark, data_dir))


def clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """SQL-path clean rows of the staging table."""
    return cleaning.clean_view(staging_table(spark, data_dir))


def fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts with store and product names (clean rows whose store is known)."""
    return analytics.named_facts(clean_rows(spark, data_dir), tables.supermarkets(spark, data_dir))


# Common table expressions shared by the plain-SQL statements of the queries (DuckDB dialect).
STAGING_CTE = """
staging AS (
    SELECT fact_id, raw_date, supermarket, product_name, price_gbp
    FROM (SELECT *, row_number() OVER (PARTITION BY fact_id ORDER BY ingest_seq DESC) AS rn
          FROM price_obs)
    WHERE rn = 1
)"""

CLEAN_CTE = (
    STAGING_CTE
    + """,
clean AS (
    SELECT fact_id, raw_date, trim(supermarket, ' ') AS supermarket,
           trim(product_name, ' ') AS product_name, price_gbp
    FROM staging
    WHERE raw_date IS NOT NULL AND supermarket IS NOT NULL
      AND product_name IS NOT NULL AND price_gbp > 0
)"""
)

FACTS_CTE = (
    CLEAN_CTE
    + """,
facts AS (
    SELECT c.fact_id, c.raw_date AS date_id, s.supermarket_id, s.supermarket_name,
           s.store_type, c.product_name, c.price_gbp
    FROM clean c JOIN supermarkets s ON upper(c.supermarket) = upper(s.supermarket_name)
)"""
)

PARTLY_CLEANED_CTE = (
    STAGING_CTE
    + """,
partly AS (
    SELECT DISTINCT fact_id, raw_date, supermarket, product_name, price_gbp
    FROM staging
    WHERE fact_id IS NOT NULL AND raw_date IS NOT NULL AND supermarket IS NOT NULL
      AND product_name IS NOT NULL AND price_gbp IS NOT NULL AND price_gbp > 0
)"""
)

QUARTILES_CTE = (
    PARTLY_CLEANED_CTE
    + """,
quartiles AS (
    SELECT quantile_cont(CAST(price_gbp AS DOUBLE), 0.25) AS q1,
           quantile_cont(CAST(price_gbp AS DOUBLE), 0.75) AS q3
    FROM partly
),
bounds AS (
    SELECT q1, q3, q3 - q1 AS iqr, round(q1 - 1.5 * (q3 - q1), 8) AS lower_bound,
           round(q3 + 1.5 * (q3 - q1), 8) AS upper_bound
    FROM quartiles
)"""
)
