"""Data quality profiles of the staging table.

Every profile is a single global aggregate (partial aggregates per task, one
tiny final merge), and ``quality_report`` computes them all in one scan.
Counts use ``count_if`` so an empty input gives 0, not NULL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewise.functions.text import strip_spaces
from pricewise.operators.cleaning import CLEAN_CONDITION
from pricewise.operators.facts import match_store
from pricewise.operators.ranking import materialize_small
from pricewise.operators.staging import repeated_keys, staging_rows


def _price() -> Column:
    return F.col("price_gbp")


# Price limits of the fixed-limit outlier check, as stated for the staging
# profile: lower -36.64, upper 62.40.
FIXED_LOWER = -36.64
FIXED_UPPER = 62.40


def _null_counts(with_fact_id: bool = True) -> list[Column]:
    cols = [
        ("null_fact_id", "fact_id"),
        ("null_dates", "raw_date"),
        ("null_supermarket", "supermarket"),
        ("null_product", "product_name"),
        ("null_price", "price_gbp"),
    ]
    if not with_fact_id:
        cols = cols[1:]
    return [F.count_if(F.col(c).isNull()).alias(name) for name, c in cols]


def null_profile(staging: DataFrame) -> DataFrame:
    """Row count and NULLs per column: one row."""
    return staging.agg(F.count(F.lit(1)).alias("total_rows"), *_null_counts())


def invalid_price_count(staging: DataFrame) -> DataFrame:
    """Rows with a price at or below zero; NULL prices are not counted."""
    return staging.agg(F.count_if(_price() <= 0).alias("invalid_prices"))


def _outside(lo: float, hi: float) -> Column:
    bounds = _price().cast("decimal(12,2)")
    return (bounds < F.lit(lo).cast("decimal(12,2)")) | (bounds > F.lit(hi).cast("decimal(12,2)"))


def fixed_outlier_count(
    staging: DataFrame, lo: float = FIXED_LOWER, hi: float = FIXED_UPPER
) -> DataFrame:
    """Rows priced below ``lo`` or above ``hi`` (the limits are inside)."""
    return staging.agg(F.count_if(_outside(lo, hi)).alias("outliers"))


def price_stats(rows: DataFrame, population: bool) -> DataFrame:
    """Minimum, maximum, mean and standard deviation of the non-NULL prices.

    ``population`` selects the divisor n (population) or n - 1 (sample).
    """
    std = F.stddev_pop if population else F.stddev_samp
    return rows.agg(
        F.min(_price()).alias("min_price"),
        F.max(_price()).alias("max_price"),
        F.avg(_price().cast("double")).alias("avg_price"),
        std(_price().cast("double")).alias("std_price"),
    )


def quality_report(
    raw: DataFrame,
    lo: float = FIXED_LOWER,
    hi: float = FIXED_UPPER,
    key: str = "fact_id",
    order: str = "ingest_seq",
) -> DataFrame:
    """One-row summary of the delivered rows and of staging, from one shuffle.

    One grouped aggregate per key yields both the key's number of delivered
    rows and its newest row (``max_by`` on the load order), so raw counts,
    repeated keys and the staging profile come from one shuffle.  Partial
    aggregation runs before that shuffle, so a key delivered very many times
    costs one row per task.
    """
    cols = ["raw_date", "supermarket", "product_name", "price_gbp"]
    per_key = raw.groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"),
        F.max_by(F.struct(*cols), F.col(order)).alias("_row"),
    )
    stg = per_key.select(key, "_n", *[F.col("_row")[c].alias(c) for c in cols])
    return stg.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("raw_rows"),
        F.count_if(F.col("_n") > 1).alias("repeated_keys"),
        F.count(F.lit(1)).alias("total_rows"),
        *_null_counts(with_fact_id=False),
        F.count_if(_price() <= 0).alias("invalid_prices"),
        F.min(_price()).alias("min_price"),
        F.max(_price()).alias("max_price"),
        F.avg(_price().cast("double")).alias("avg_price"),
        F.stddev_pop(_price().cast("double")).alias("std_price"),
        F.count_if(_outside(lo, hi)).alias("outliers"),
    )


def preview(staging: DataFrame, n: int = 10, key: str = "fact_id") -> DataFrame:
    """The ``n`` rows with the smallest key: a top-n per task, then one merge."""
    return staging.orderBy(F.col(key)).limit(n)


def layer_counts(price_obs: DataFrame, stores: DataFrame) -> DataFrame:
    """Rows in every layer from delivered rows to the daily aggregate: ``table_name, row_count``.

    Staging is computed once and counted per day, store and product name;
    all layers behind it follow from these counts.
    """
    clean = F.expr(CLEAN_CONDITION)
    names = [F.when(clean, F.col("raw_date")).alias("date_id")]
    names += [F.when(clean, strip_spaces(c)).alias(c) for c in ("supermarket", "product_name")]
    cells = staging_rows(price_obs).groupBy(*names).agg(F.count("*").alias("n"))
    cells = materialize_small(cells)
    kept = cells.where("date_id IS NOT NULL")
    facts = match_store(kept, stores)
    rows = F.count("*")
    counted = [
        ("raw", price_obs, rows),
        ("staging", cells, F.sum("n")),
        ("clean_view", kept, F.sum("n")),
        ("dim_supermarket", stores, rows),
        ("dim_product", kept.select("product_name").distinct(), rows),
        ("dim_date", kept.select("date_id").distinct(), rows),
        ("fact_prices", facts, F.sum("n")),
        ("agg_daily_prices", facts.select("date_id", "supermarket_name", "product_name").distinct(), rows),
    ]
    one_each = [df.agg(F.coalesce(n, F.lit(0)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name, df, n in counted]
    return reduce(DataFrame.unionByName, one_each)
