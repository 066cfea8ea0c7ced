"""Input tables and the shared column layouts.

Inputs are Parquet tables in one folder, one ``<name>.parquet`` per table.
Readers only name the table; Catalyst prunes columns and pushes filters into
the scan, so a job that needs two columns reads two columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The five observation columns every layer from staging to the clean export
# carries, in their delivered order.
OBS_COLUMNS = ["fact_id", "raw_date", "supermarket", "product_name", "price_gbp"]

PRICE = T.DecimalType(10, 2)

OBS_SCHEMA = T.StructType(
    [
        T.StructField("fact_id", T.StringType()),
        T.StructField("raw_date", T.DateType()),
        T.StructField("supermarket", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("price_gbp", PRICE),
    ]
)

SUPERMARKET_SCHEMA = T.StructType(
    [
        T.StructField("supermarket_id", T.StringType()),
        T.StructField("supermarket_name", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("store_type", T.StringType()),
    ]
)

FACT_SCHEMA = T.StructType(
    [
        T.StructField("fact_id", T.StringType()),
        T.StructField("date_id", T.DateType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("supermarket_id", T.StringType()),
        T.StructField("price_gbp", PRICE),
    ]
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def price_obs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered observation rows, one per loaded line, with their load order."""
    return read_table(spark, data_dir, "price_obs")


def supermarkets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store reference rows: id, canonical name, town and store type."""
    return read_table(spark, data_dir, "supermarkets").select(
        *SUPERMARKET_SCHEMA.fieldNames()
    )


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product reference rows: canonical name, category, brand and pack size."""
    return read_table(spark, data_dir, "product_catalog")


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text lines of delivered CSV files: file name, line number and text."""
    return read_table(spark, data_dir, "feed_lines")


def demo_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item sales of the demonstration flow."""
    return read_table(spark, data_dir, "demo_tally")
