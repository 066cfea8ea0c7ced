"""Applying delivery batches to a stored fact table.

A delivered row is *accepted* when it is complete, priced above zero and its
space-stripped store name matches a known store ignoring case.  Accepted
rows replace the stored fact of their key; rejected rows change nothing, so
a correction that cleaning rejects leaves the earlier fact in place.

The stored table keeps each fact's load position (``ingest_seq``) and a
newer row only replaces an older one, so replaying a batch, or applying
batches in a different grouping, gives the same table.  A fact whose date
moves is one row under its new date, because the key is the whole identity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricewise.functions.text import strip_spaces
from pricewise.operators.staging import upsert_by_key
from pricewise.sources.store import TableStore

STORED_FACT_SCHEMA = T.StructType(
    [
        T.StructField("fact_id", T.StringType()),
        T.StructField("ingest_seq", T.LongType()),
        T.StructField("date_id", T.DateType()),
        T.StructField("supermarket_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("price_gbp", T.DecimalType(10, 2)),
    ]
)


def accepted_rows(delivered: DataFrame, stores: DataFrame) -> DataFrame:
    """Delivered rows that may become facts, with their store id and stripped names."""
    s = stores.select("supermarket_id", F.upper("supermarket_name").alias("_store_key"))
    complete = delivered.filter(
        F.col("raw_date").isNotNull()
        & F.col("supermarket").isNotNull()
        & F.col("product_name").isNotNull()
        & (F.col("price_gbp") > 0)
    )
    return complete.join(s, F.upper(strip_spaces("supermarket")) == F.col("_store_key"), "inner").select(
        "fact_id",
        "ingest_seq",
        "batch_id",
        F.col("raw_date").alias("date_id"),
        "supermarket_id",
        strip_spaces("product_name").alias("product_name"),
        "price_gbp",
    )


def batch_rounds(delivered: DataFrame, rounds: int) -> DataFrame:
    """``batch_id, round``: batches in order of their first load position, cut into ``rounds``.

    One row per delivery batch, so the ordering window is small.
    """
    firsts = delivered.groupBy("batch_id").agg(F.min("ingest_seq").alias("_first"))
    w = Window.orderBy("_first", "batch_id")
    n = firsts.agg(F.count(F.lit(1))).scalar()
    return firsts.select(
        "batch_id",
        F.floor((F.row_number().over(w) - 1) * F.lit(rounds) / n).cast("int").alias("round"),
    )


def apply_fact_batches(
    store: TableStore,
    delivered: DataFrame,
    stores: DataFrame,
    rounds: int = 3,
    table: str = "fact_prices",
) -> DataFrame:
    """Apply the delivered batches to ``table`` in ``rounds`` writes; return the final facts."""
    store.schemas.setdefault(table, STORED_FACT_SCHEMA)
    store.create_if_absent(table, STORED_FACT_SCHEMA)
    accepted = accepted_rows(delivered, stores).join(
        batch_rounds(delivered, rounds), "batch_id"
    )
    for r in range(rounds):
        incoming = accepted.filter(F.col("round") == r).drop("batch_id", "round")
        stored = store.read(table)
        store.write(table, upsert_by_key(stored, incoming, "fact_id", "ingest_seq"))
    return store.read(table).select(
        "fact_id", "date_id", "supermarket_id", "product_name", "price_gbp"
    )
