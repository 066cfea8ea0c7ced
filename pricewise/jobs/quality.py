"""Profiling and script-path cleaning jobs over the staging table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.jobs.inputs import PARTLY_CLEANED_CTE, QUARTILES_CTE, STAGING_CTE, staging_table
from pricewise.operators import cleaning, quality, ranking, staging
from pricewise.operators.dealing import dealt_by_key
from pricewise.plans import script_path
from pricewise.session import run_folder
from pricewise.sources import tables
from pricewise.sources.store import TableStore
from pricewise.sources.tables import OBS_COLUMNS


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging row count and NULLs per column."""
    return quality.null_profile(staging_table(spark, data_dir))


NULL_PROFILE_SQL = (
    "WITH "
    + STAGING_CTE
    + """
SELECT CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count_if(fact_id IS NULL) AS BIGINT) AS null_fact_id,
       CAST(count_if(raw_date IS NULL) AS BIGINT) AS null_dates,
       CAST(count_if(supermarket IS NULL) AS BIGINT) AS null_supermarket,
       CAST(count_if(product_name IS NULL) AS BIGINT) AS null_product,
       CAST(count_if(price_gbp IS NULL) AS BIGINT) AS null_price
FROM staging
"""
)


def invalid_price_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rows priced at or below zero."""
    return quality.invalid_price_count(staging_table(spark, data_dir))


INVALID_PRICE_COUNT_SQL = (
    "WITH " + STAGING_CTE + "\nSELECT CAST(count_if(price_gbp <= 0) AS BIGINT) AS invalid_prices FROM staging"
)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observation keys delivered more than once, with how often each came."""
    return staging.repeated_keys(tables.price_obs(spark, data_dir).select("fact_id"))


DUPLICATE_KEYS_SQL = """
SELECT fact_id, CAST(count(*) AS BIGINT) AS key_count FROM price_obs GROUP BY fact_id HAVING count(*) > 1
"""


def price_stats_pop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min, max, mean and population deviation of uncleaned staging prices."""
    return quality.price_stats(staging_table(spark, data_dir), population=True)


PRICE_STATS_POP_SQL = (
    "WITH "
    + STAGING_CTE
    + """
SELECT min(price_gbp) AS min_price, max(price_gbp) AS max_price,
       avg(CAST(price_gbp AS DOUBLE)) AS avg_price, stddev_pop(CAST(price_gbp AS DOUBLE)) AS std_price
FROM staging
"""
)


def price_stats_samp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min, max, mean and sample deviation after dropping incomplete, non-positive and repeated rows."""
    return quality.price_stats(cleaning.partly_cleaned(staging_table(spark, data_dir)), population=False)


PRICE_STATS_SAMP_SQL = (
    "WITH "
    + PARTLY_CLEANED_CTE
    + """
SELECT min(price_gbp) AS min_price, max(price_gbp) AS max_price,
       avg(CAST(price_gbp AS DOUBLE)) AS avg_price, stddev_samp(CAST(price_gbp AS DOUBLE)) AS std_price
FROM partly
"""
)


def price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact, linearly interpolated first and third quartiles of the partly cleaned prices."""
    return cleaning.price_quartiles(cleaning.partly_cleaned(staging_table(spark, data_dir)))


PRICE_QUARTILES_SQL = "WITH " + QUARTILES_CTE + "\nSELECT q1, q3 FROM quartiles"


def approx_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and third quartiles within 0.01% rank error, from mergeable per-task summaries."""
    rows = cleaning.partly_cleaned(staging_table(spark, data_dir))
    return ranking.approx_quantiles(rows, "price_gbp", [0.25, 0.75], ["q1", "q3"], 0.0001)


def fixed_outlier_count(
    spark: SparkSession,
    data_dir: str,
    lo: float = quality.FIXED_LOWER,
    hi: float = quality.FIXED_UPPER,
) -> DataFrame:
    """Staging prices outside the fixed limits ``lo`` and ``hi``."""
    return quality.fixed_outlier_count(staging_table(spark, data_dir), lo, hi)


FIXED_OUTLIER_COUNT_SQL = (
    "WITH "
    + STAGING_CTE
    + "\nSELECT CAST(count_if(price_gbp < -36.64 OR price_gbp > 62.40) AS BIGINT) AS outliers FROM staging"
)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row data quality summary of delivered rows and staging."""
    return quality.quality_report(tables.price_obs(spark, data_dir))


QUALITY_REPORT_SQL = (
    "WITH "
    + STAGING_CTE
    + """
SELECT (SELECT CAST(count(*) AS BIGINT) FROM price_obs) AS raw_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT fact_id FROM price_obs GROUP BY fact_id
                                              HAVING count(*) > 1)) AS repeated_keys,
       CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count_if(raw_date IS NULL) AS BIGINT) AS null_dates,
       CAST(count_if(supermarket IS NULL) AS BIGINT) AS null_supermarket,
       CAST(count_if(product_name IS NULL) AS BIGINT) AS null_product,
       CAST(count_if(price_gbp IS NULL) AS BIGINT) AS null_price,
       CAST(count_if(price_gbp <= 0) AS BIGINT) AS invalid_prices,
       min(price_gbp) AS min_price, max(price_gbp) AS max_price,
       avg(CAST(price_gbp AS DOUBLE)) AS avg_price, stddev_pop(CAST(price_gbp AS DOUBLE)) AS std_price,
       CAST(count_if(price_gbp < -36.64 OR price_gbp > 62.40) AS BIGINT) AS outliers
FROM staging
"""
)


def preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` staging rows in key order."""
    return quality.preview(staging_table(spark, data_dir), n)


PREVIEW_SQL = "WITH " + STAGING_CTE + "\nSELECT * FROM staging ORDER BY fact_id LIMIT 10"


def iqr_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outlier fences at 1.5 interquartile ranges beyond the exact quartiles."""
    rows = cleaning.partly_cleaned(staging_table(spark, data_dir))
    return cleaning.iqr_bounds(cleaning.price_quartiles(rows))


IQR_BOUNDS_SQL = "WITH " + QUARTILES_CTE + "\nSELECT * FROM bounds"


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows the script path removes as price outliers."""
    rows = cleaning.partly_cleaned(staging_table(spark, data_dir))
    return cleaning.iqr_outliers(rows, cleaning.iqr_bounds(cleaning.price_quartiles(rows)))


IQR_OUTLIERS_SQL = (
    "WITH "
    + QUARTILES_CTE
    + """
SELECT p.* FROM partly p, bounds b
WHERE CAST(p.price_gbp AS DOUBLE) < b.lower_bound OR CAST(p.price_gbp AS DOUBLE) > b.upper_bound
"""
)


def price_outliers_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partly cleaned rows outside their own product's 1.5 × IQR fences, with the fences."""
    return cleaning.product_iqr_outliers(cleaning.partly_cleaned(staging_table(spark, data_dir)))


PRICE_OUTLIERS_BY_PRODUCT_SQL = (
    "WITH "
    + PARTLY_CLEANED_CTE
    + """,
q AS (
    SELECT product_name, quantile_cont(CAST(price_gbp AS DOUBLE), 0.25) AS q1,
           quantile_cont(CAST(price_gbp AS DOUBLE), 0.75) AS q3
    FROM partly GROUP BY product_name
), f AS (
    SELECT product_name, round(q1 - 1.5 * (q3 - q1), 8) AS lower_bound, round(q3 + 1.5 * (q3 - q1), 8) AS upper_bound FROM q
)
SELECT p.fact_id, p.raw_date, p.supermarket, p.product_name, p.price_gbp, f.lower_bound, f.upper_bound
FROM partly p JOIN f ON p.product_name = f.product_name
WHERE CAST(p.price_gbp AS DOUBLE) < f.lower_bound OR CAST(p.price_gbp AS DOUBLE) > f.upper_bound
"""
)


def transform_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Script-path cleaning: writes the step counts and the clean CSV export, returns the export.

    The export is read back with the observation schema, so what is returned
    is what a downstream load would see.
    """
    root = run_folder(spark, "transform-clean")
    store = TableStore(spark, root)
    stg = script_path.stage_rows(store, staging_table(spark, data_dir))
    return script_path.clean_and_export(store, stg, f"{root}/retail_clean_csv")


TRANSFORM_CLEAN_SQL = (
    "WITH "
    + QUARTILES_CTE
    + """
SELECT p.* FROM partly p, bounds b
WHERE CAST(p.price_gbp AS DOUBLE) >= b.lower_bound AND CAST(p.price_gbp AS DOUBLE) <= b.upper_bound
"""
)


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered rows with exact repeats (all five observation columns) kept once."""
    return cleaning.dedup_rows(dealt_by_key(tables.price_obs(spark, data_dir).select(*OBS_COLUMNS), *OBS_COLUMNS))


DEDUP_ROWS_SQL = "SELECT DISTINCT fact_id, raw_date, supermarket, product_name, price_gbp FROM price_obs"


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts at the start of script-path cleaning and after each of its four steps."""
    return cleaning.cleaning_funnel(staging_table(spark, data_dir))


CLEANING_FUNNEL_SQL = (
    "WITH "
    + QUARTILES_CTE
    + """
SELECT 'staging' AS step, CAST(count(*) AS BIGINT) AS row_count FROM staging
UNION ALL SELECT 'after_drop_nulls', CAST(count(*) AS BIGINT) FROM staging
    WHERE fact_id IS NOT NULL AND raw_date IS NOT NULL AND supermarket IS NOT NULL
      AND product_name IS NOT NULL AND price_gbp IS NOT NULL
UNION ALL SELECT 'after_positive_prices', CAST(count(*) AS BIGINT) FROM staging
    WHERE fact_id IS NOT NULL AND raw_date IS NOT NULL AND supermarket IS NOT NULL
      AND product_name IS NOT NULL AND price_gbp > 0
UNION ALL SELECT 'after_dedup', CAST(count(*) AS BIGINT) FROM partly
UNION ALL SELECT 'after_outliers', CAST(count(*) AS BIGINT) FROM partly p, bounds b
    WHERE CAST(p.price_gbp AS DOUBLE) BETWEEN b.lower_bound AND b.upper_bound
"""
)


def price_ntile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rows split into four equal-count buckets by ascending price (NULLs first)."""
    stg = staging_table(spark, data_dir).select("fact_id", "price_gbp")
    order = [F.col("price_gbp"), F.col("fact_id")]
    return ranking.with_ntile(stg, order, 4, "quartile")


PRICE_NTILE_SQL = (
    "WITH "
    + STAGING_CTE
    + """
SELECT fact_id, price_gbp,
       CAST(ntile(4) OVER (ORDER BY price_gbp ASC NULLS FIRST, fact_id) AS INTEGER) AS quartile
FROM staging
"""
)


def ntile_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest price in the first and third equal-count price buckets (a report, not true quartiles)."""
    buckets = price_ntile(spark, data_dir)
    return buckets.agg(
        F.min(F.when(F.col("quartile") == 1, F.col("price_gbp"))).alias("q1"),
        F.min(F.when(F.col("quartile") == 3, F.col("price_gbp"))).alias("q3"),
    )


NTILE_QUARTILES_SQL = (
    "WITH "
    + STAGING_CTE
    + """,
ranked AS (
    SELECT price_gbp, ntile(4) OVER (ORDER BY price_gbp ASC NULLS FIRST, fact_id) AS quartile FROM staging
)
SELECT min(CASE WHEN quartile = 1 THEN price_gbp END) AS q1,
       min(CASE WHEN quartile = 3 THEN price_gbp END) AS q3
FROM ranked
"""
)
