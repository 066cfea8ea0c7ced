"""Fact rows: swapping names for dimension ids, strict lookups, the daily aggregate.

Store and date dimensions are small (one row per store or day) and the
product dimension has one row per product, so Spark's size-checked
broadcast (``spark.sql.autoBroadcastJoinThreshold``, and the adaptive
re-plan once the real size is known) turns these joins into map-side hash
joins without any shuffle of the fact rows.  No hint is forced on a side
whose size is not known to be bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise.sources.tables import OBS_COLUMNS


def _store_key(col: str) -> F.Column:
    return F.upper(F.col(col))


def match_store(clean: DataFrame, stores: DataFrame) -> DataFrame:
    """Clean rows with their store, matched on upper-cased names.

    Adds ``supermarket_id, supermarket_name, store_type``; rows with no such
    store are dropped (see ``unmatched_store_rows`` for them).
    """
    s = stores.select(
        "supermarket_id",
        "supermarket_name",
        "store_type",
        _store_key("supermarket_name").alias("_store_key"),
    )
    return clean.join(s, _store_key("supermarket") == F.col("_store_key"), "inner").drop("_store_key")


def unmatched_store_rows(clean: DataFrame, stores: DataFrame) -> DataFrame:
    """Clean rows whose upper-cased store name matches no known store."""
    s = stores.select(_store_key("supermarket_name").alias("_store_key"))
    return clean.join(s, _store_key("supermarket") == F.col("_store_key"), "left_anti").select(
        *OBS_COLUMNS
    )


def fact_prices(
    clean: DataFrame,
    stores: DataFrame,
    products: DataFrame,
    dates: DataFrame | None = None,
) -> DataFrame:
    """SQL-path facts: store matched ignoring case, product by exact name.

    ``dates``, when given, keeps only rows whose date is in the date
    dimension (a semi join: it never multiplies rows).
    """
    matched = match_store(clean, stores)
    with_product = matched.join(products.select("product_id", "product_name"), "product_name", "inner")
    if dates is not None:
        with_product = with_product.join(
            dates.select(F.col("date_id").alias("raw_date")), "raw_date", "left_semi"
        )
    return with_product.select(
        "fact_id",
        F.col("raw_date").alias("date_id"),
        "product_id",
        "supermarket_id",
        "price_gbp",
    )


def strict_store_split(clean: DataFrame, stores: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Exact store lookup: (rows with a store id, rows whose name matches no store exactly)."""
    s = stores.select("supermarket_id", F.col("supermarket_name").alias("supermarket"))
    matched = clean.join(s, "supermarket", "inner")
    missing = clean.join(s.select("supermarket"), "supermarket", "left_anti")
    return matched, missing


class UnknownStoreError(ValueError):
    """Raised when clean rows name a store that has no exact match."""

    def __init__(self, rows: list, total: int):
        self.rows = rows
        self.total = total
        shown = ", ".join(f"{r['fact_id']}:{r['supermarket']!r}" for r in rows)
        super().__init__(f"{total} clean rows have no exact store match, e.g. {shown}")


def check_stores(clean: DataFrame, stores: DataFrame, sample: int = 20) -> DataFrame:
    """Fail before any write if a clean row's store has no exact match.

    Only the count and a bounded sample of offending rows reach the driver.
    Returns the matched rows (with ``supermarket_id``) when all rows match.
    """
    matched, missing = strict_store_split(clean, stores)
    bad = missing.select("fact_id", "supermarket").orderBy("fact_id").limit(sample).collect()
    if bad:
        raise UnknownStoreError(bad, missing.count())
    return matched


def raise_for_unknown_stores(rejected: DataFrame, sample: int = 20) -> None:
    """Raise ``UnknownStoreError`` when ``rejected`` (rows without a store match) has rows.

    Meant for a materialized table of rejected rows, so the count and the
    bounded sample do not recompute the cleaning.
    """
    bad = rejected.select("fact_id", "supermarket").orderBy("fact_id").limit(sample).collect()
    if bad:
        raise UnknownStoreError(bad, rejected.count())


def script_facts(matched: DataFrame, products: DataFrame) -> DataFrame:
    """Script-path facts from store-matched clean rows and a product dimension (exact names)."""
    return matched.join(products.select("product_id", "product_name"), "product_name", "inner").select(
        "fact_id",
        F.col("raw_date").alias("date_id"),
        "product_id",
        "supermarket_id",
        "price_gbp",
    )


def daily_mean(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``avg_price`` (DECIMAL(14,6), rounded half up) and ``obs_count`` per key."""
    return rows.groupBy(*keys).agg(
        F.avg("price_gbp").cast("decimal(14,6)").alias("avg_price"),
        F.count(F.lit(1)).alias("obs_count"),
    )


def name_facts(facts: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Put store and product names back on fact rows (joins on the dimension ids)."""
    return facts.join(
        stores.select("supermarket_id", "supermarket_name", "store_type"), "supermarket_id"
    ).join(products.select("product_id", "product_name"), "product_id")


def agg_daily_prices(facts: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Mean price and observation count per day, store name and product name.

    Partial aggregation per task keeps a popular (day, store, product) cell
    from costing more than one row per task in the shuffle.
    """
    named = name_facts(facts, stores, products)
    return daily_mean(named, ["date_id", "supermarket_name", "product_name"]).select(
        "date_id", "supermarket_name", "product_name", "avg_price", "obs_count"
    )
