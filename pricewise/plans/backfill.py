"""Stores that join a running warehouse, and the observations that waited for them.

The load keeps clean observations of unknown stores in
``rejected_unknown_store``.  When the store list grows, the rows of the new
stores leave that quarantine and become facts; stored facts never change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise.operators import facts
from pricewise.operators.staging import insert_if_absent
from pricewise.sources.store import TableStore


def add_stores(store: TableStore, stores: DataFrame) -> DataFrame:
    """Add the missing ``stores`` to the warehouse with their earlier observations; return the added facts.

    A store is missing if neither its id nor its name, ignoring case, is
    stored.  What leaves the quarantine is written once, as
    ``released_facts``; the other tables are brought up to date from there,
    the quarantine last.  After a stop in between, the next run releases the
    same rows again and skips facts that are already stored.  A second run
    adds nothing.
    """
    known = store.read("dim_supermarket")
    name = F.upper("supermarket_name")
    new = insert_if_absent(known, stores, "supermarket_id").withColumn("_name", name)
    new = new.join(known.select(name.alias("_name")), "_name", "left_anti").drop("_name")
    if not new.isEmpty():
        store.write("dim_supermarket", known.unionByName(new))
        known = store.read("dim_supermarket")

    waiting, stored = store.read("rejected_unknown_store"), store.read("fact_prices")
    store.write("released_facts", facts.fact_prices(waiting, known, store.read("dim_product")))
    released = store.read("released_facts")
    added = released.join(stored.select("fact_id"), "fact_id", "left_anti").select(*stored.columns)
    if not released.isEmpty():
        store.write("fact_prices", stored.unionByName(added))
        refresh_days(store, store.read("fact_prices"), released.select("date_id").distinct())
        store.write("rejected_unknown_store", facts.unmatched_store_rows(waiting, known))
    return added


def refresh_days(store: TableStore, current: DataFrame, days: DataFrame) -> None:
    """Compute the daily aggregate of ``days`` again from the ``current`` facts; other days are carried over."""
    concerned = current.join(days, "date_id", "left_semi")
    fresh = facts.agg_daily_prices(concerned, store.read("dim_supermarket"), store.read("dim_product"))
    kept = store.read("agg_daily_prices").join(days, "date_id", "left_anti")
    store.write("agg_daily_prices", kept.unionByName(fresh))
