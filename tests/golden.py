"""A small delivery that triggers every cleaning rule, built in the tests.

The rows are made up for the tests: a repeated observation under a new key
(F000003), a correction (F000004), padded names (F000005), an unknown store
(F000006), an outlier (F000007), a NULL in each nullable column, a zero and
a negative price, a rounding tie (F000014) and an exact copy (F000000).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# (fact_id, raw_date, supermarket, product_name, price_gbp) in load order.
GOLDEN_LINES = [
    ("F000000", "2026-01-01", "Brook Lane", "Product_002", "2.00"),
    ("F000001", "2026-01-01", "Brook Lane", "Product_001", "1.00"),
    ("F000002", "2026-01-01", "Brook Lane", "Product_001", "1.01"),
    ("F000003", "2026-01-01", "Brook Lane", "Product_001", "1.01"),
    ("F000004", "2026-01-01", "Cheapside", "Product_001", "9.99"),
    ("F000005", "2026-01-02", " number nine ", " Product_002 ", "2.50"),
    ("F000006", "2026-01-02", "Pop-up Stall", "Product_001", "3.00"),
    ("F000007", "2026-01-02", "Yew Tree Foods", "Product_003", "500.00"),
    ("F000008", None, "Brook Lane", "Product_001", "1.50"),
    ("F000009", "2026-01-02", None, "Product_001", "1.50"),
    ("F000010", "2026-01-02", "Brook Lane", None, "1.50"),
    ("F000011", "2026-01-02", "Brook Lane", "Product_001", None),
    ("F000012", "2026-01-03", "Kiosk 14", "Product_001", "0.00"),
    ("F000013", "2026-01-03", "Kiosk 14", "Product_002", "-1.00"),
    ("F000014", "2026-01-03", "Kiosk 14", "Product_002", "2.205"),
    ("F000004", "2026-01-01", "Cheapside", "Product_001", "0.90"),
    ("F000000", "2026-01-01", "Brook Lane", "Product_002", "2.00"),
]

# What the tests need of stores: several of each type, a name with small and capital letters
# for matches that ignore case, and one that nobody has observed.
GOLDEN_STORES = [
    ("K14", "Kiosk 14", "Station Hall", "Convenience"),
    ("C02", "Cheapside", "Old Market", "Discount"),
    ("Y31", "Yew Tree Foods", "Ring Road", "Superstore"),
    ("N09", "Number Nine", "Harbour", "Convenience"),
    ("B07", "Brook Lane", "Mill End", "Superstore"),
    ("Q55", "Quiet Corner", "Upper Field", "Discount"),
]


def delivered(spark: SparkSession, lines=None) -> DataFrame:
    """The lines as delivered rows: load order, one batch per line, typed like staging."""
    rows = [(i + 1, i + 1) + tuple(r) for i, r in enumerate(lines or GOLDEN_LINES)]
    df = spark.createDataFrame(
        rows,
        "ingest_seq long, batch_id long, fact_id string, raw_date string, supermarket string, "
        "product_name string, price_gbp string",
    )
    return df.select(
        "ingest_seq",
        "batch_id",
        F.timestamp_seconds(F.col("ingest_seq")).cast("timestamp_ntz").alias("loaded_at"),
        "fact_id",
        F.to_date("raw_date").alias("raw_date"),
        "supermarket",
        "product_name",
        F.col("price_gbp").cast("decimal(10,2)").alias("price_gbp"),
    )


def stores(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        GOLDEN_STORES, "supermarket_id string, supermarket_name string, location string, store_type string"
    )
