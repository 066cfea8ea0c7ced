"""The demonstration extract, transform and load flow over item sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricewise.plans.demo import run_demo_flow
from pricewise.sources import tables


def demo_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read item sales and double every sales figure; text and repeats are kept."""
    return run_demo_flow(tables.demo_tally(spark, data_dir))


DEMO_FLOW_SQL = "SELECT item, sales * 2 AS sales FROM demo_tally"
