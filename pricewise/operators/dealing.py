"""Dealing rows out by key before a step that needs all rows of a key together."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Parts at first; adaptive execution then joins small neighbours.  Up to 200 parts,
# Spark writes rows straight to them and doesn't hold an input file in memory to sort it.
FIRST_PARTS = 200


def dealt_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` with all rows of a key in one task, and more tasks for more rows.

    A session with few shuffle partitions would otherwise get tasks that grow
    with the input; one with more than ``FIRST_PARTS`` keeps its number.
    """
    parts = max(FIRST_PARTS, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return df.hint("rebalance", parts, *keys)
