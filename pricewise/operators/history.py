"""What was known at an earlier moment: versions of keyed rows and the time in which each one held.

A delivered row holds from its arrival until a row of the same key with a
higher load position arrives.  One window per key finds both ends, so the
state at any number of moments takes a single pass over the deliveries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewise.operators.cleaning import clean_view
from pricewise.operators.facts import match_store


def with_replaced_at(
    rows: DataFrame, key: str = "fact_id", order: str = "ingest_seq", arrival: str = "loaded_at"
) -> DataFrame:
    """``rows`` with ``replaced_at``: when a newer row of the key had first arrived, NULL for the newest row."""
    newer = Window.partitionBy(key).orderBy(F.col(order).desc()).rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumn("replaced_at", F.min(arrival).over(newer))


def known_before(moment: Column, arrival: str = "loaded_at") -> Column:
    """Whether a row was its key's newest one among the rows that arrived before ``moment``."""
    return (F.col(arrival) < moment) & (F.col("replaced_at").isNull() | (F.col("replaced_at") >= moment))


def restated_daily_prices(price_obs: DataFrame, stores: DataFrame, days_to_publish: int = 2) -> DataFrame:
    """Daily mean prices per store as first published and as known in the end.

    A day's prices are published at midnight, ``days_to_publish`` days after
    it began.  A correction that moves an observation to another day counts
    for the old day until it arrives, and for the new day from then on.
    """
    published = F.date_add("raw_date", days_to_publish).cast("timestamp_ntz")
    versions = with_replaced_at(price_obs).select(
        "fact_id",
        "raw_date",
        "supermarket",
        "product_name",
        "price_gbp",
        known_before(published).alias("first"),
        F.col("replaced_at").isNull().alias("final"),
    )
    clean = clean_view(versions, keep=["first", "final"]).where("first OR final")
    per_day = match_store(clean, stores).groupBy(F.col("raw_date").alias("date_id"), "supermarket_name")

    def measures(state: str) -> list[Column]:
        mean = F.avg(F.when(F.col(state), F.col("price_gbp"))).cast("decimal(14,6)")
        return [mean.alias(f"{state}_avg"), F.count_if(state).alias(f"{state}_count")]

    revision = (F.col("final_avg") - F.col("first_avg")).cast("decimal(15,6)")
    return per_day.agg(*measures("first"), *measures("final")).withColumn("revision", revision)
