"""Faulty deliveries taken back out of a loaded warehouse, as if they had never arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise.operators import cleaning, dimensions, facts
from pricewise.operators.staging import insert_if_absent, latest_per_key
from pricewise.plans.backfill import refresh_days
from pricewise.sources.store import TableStore


def faulty_deliveries(delivered: DataFrame, limit: float = 0.05) -> DataFrame:
    """Deliveries of which more than the share ``limit`` of rows lack a value or have no positive price."""
    usable = F.coalesce(F.expr(cleaning.CLEAN_CONDITION), F.lit(False))
    return delivered.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows"), F.count_if(~usable).alias("bad_rows")).where(F.col("bad_rows") / F.col("rows") > limit)


def withdraw_deliveries(store: TableStore, delivered: DataFrame, faulty: DataFrame) -> DataFrame:
    """Take the deliveries in ``faulty`` (``batch_id``) back and return the facts that changed.

    ``delivered`` holds all rows that were loaded.  An observation falls back
    to its newest row from another delivery and has no fact if there is none,
    or if that row can't become one.  Only observations of the faulty
    deliveries are looked at again; stored product ids stay.

    The deliveries are listed in ``withdrawn_deliveries`` and the changes in
    ``withdrawn_facts``.  Facts are written last: after a stop in between, the
    next run finds the same changes, and a run after a whole one finds none.
    """
    store.write("withdrawn_deliveries", faulty)
    faulty = store.read("withdrawn_deliveries").select("batch_id")
    store.write("withdrawn_keys", delivered.join(faulty, "batch_id", "left_semi").select("fact_id").distinct())
    keys = store.read("withdrawn_keys")
    sound = delivered.join(faulty, "batch_id", "left_anti").join(keys, "fact_id", "left_semi")
    stored_staging, stored = store.read("stg_retail_prices"), store.read("fact_prices")
    store.write("restored_rows", latest_per_key(sound, columns=stored_staging.columns))
    restored = store.read("restored_rows")
    clean = cleaning.clean_view(restored)

    # Earlier rows may name products and days that no newest row had.
    products, days = store.read("dim_product"), store.read("dim_date")
    store.write("dim_product", products.unionByName(dimensions.extend_product_dim(products, clean.select("product_name"))))
    store.write("dim_date", days.unionByName(insert_if_absent(days, dimensions.dim_date(clean), "date_id")))
    stores, products = store.read("dim_supermarket"), store.read("dim_product")
    store.write("restored_facts", facts.fact_prices(clean, stores, products))
    fallen_back = store.read("restored_facts")

    store.write("withdrawn_facts", _changes(*(facts.name_facts(x, stores, products) for x in (stored.join(keys, "fact_id", "left_semi"), fallen_back))))
    changes = store.read("withdrawn_facts")
    current = stored.join(keys, "fact_id", "left_anti").unionByName(fallen_back)
    concerned = changes.select(F.explode(F.array("old_date", "new_date")).alias("date_id")).where("date_id IS NOT NULL").distinct()
    refresh_days(store, current, concerned)
    store.write("stg_retail_prices", stored_staging.join(keys, "fact_id", "left_anti").unionByName(restored))
    waiting = store.read("rejected_unknown_store").join(keys, "fact_id", "left_anti")
    store.write("rejected_unknown_store", waiting.unionByName(facts.unmatched_store_rows(clean, stores)))
    store.write("fact_prices", current)
    return changes


def _changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Observations whose fact differs, with both facts side by side."""
    columns = {"date": "date_id", "supermarket": "supermarket_name", "product": "product_name", "price": "price_gbp"}
    side = lambda df, x: df.select("fact_id", *(F.col(c).alias(f"{x}_{name}") for name, c in columns.items()))
    same = F.lit(True)
    for name in columns:
        same = same & F.col(f"old_{name}").eqNullSafe(F.col(f"new_{name}"))
    change = F.when(F.col("new_date").isNull(), "removed").when(F.col("old_date").isNull(), "restored").otherwise("replaced")
    both = side(old, "old").join(side(new, "new"), "fact_id", "full").where(~same)
    return both.select("fact_id", change.alias("change"), *(f"{x}_{name}" for x in ("old", "new") for name in columns))
