"""The demonstration flow: extract item sales, transform them, load them.

Three plain functions composed in order; the transform is one projection,
so the flow runs as a single narrow stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def scale_column(df: DataFrame, column: str, factor: int) -> DataFrame:
    """Multiply ``column`` by ``factor``, keeping its type; NULL stays NULL."""
    col: Column = F.col(column)
    return df.withColumn(column, (col * F.lit(factor)).cast(df.schema[column].dataType))


def extract(items: DataFrame) -> DataFrame:
    return items.select("item", "sales")


def transform(items: DataFrame) -> DataFrame:
    return scale_column(items, "sales", 2)


def run_demo_flow(items: DataFrame) -> DataFrame:
    """``extract`` -> ``transform``; the caller loads (writes or shows) the result."""
    return transform(extract(items))
