"""Survey generation jobs: the expected observation grid and a synthetic raw price file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricewise.operators import generate
from pricewise.session import checkpoint_root
from pricewise.sources import csv_io, tables
from pricewise.sources.store import TableStore
from pricewise.sources.tables import OBS_SCHEMA


def observation_grid(
    spark: SparkSession, data_dir: str, start: str = "2026-01-01", days: int = 90, products: int = 200
) -> DataFrame:
    """Every day, store and product cell a full survey should cover."""
    grid = generate.observation_grid(spark, tables.supermarkets(spark, data_dir), start, days, products)
    return grid.select("raw_date", "supermarket", "product_name")


OBSERVATION_GRID_SQL = """
SELECT CAST(DATE '2026-01-01' + CAST(d.i AS INTEGER) AS DATE) AS raw_date, s.supermarket_name AS supermarket,
       printf('Product_%03d', p.j) AS product_name
FROM range(90) d(i), supermarkets s, range(1, 201) p(j)
"""


def generate_raw_prices(
    spark: SparkSession,
    data_dir: str,
    start: str = "2026-01-01",
    days: int = 90,
    products: int = 200,
    seed: int = 42,
) -> DataFrame:
    """Export a synthetic raw price file as CSV with a header, in place of the last one, and read it back."""
    rows = generate.generate_raw_prices(
        spark, tables.supermarkets(spark, data_dir), start, days, products, seed
    )
    exports = TableStore(spark, f"{checkpoint_root(spark)}/pricewise/exports")
    csv_io.export_csv(exports, "raw_prices", rows)
    return csv_io.read_export(exports, "raw_prices", OBS_SCHEMA)
