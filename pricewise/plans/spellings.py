"""Products stored under several spellings, merged into one with their facts and daily aggregate."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewise.functions.text import fold_for_matching, single_spaced
from pricewise.operators import facts
from pricewise.sources.store import TableStore


def repeated_spellings(products: DataFrame, stored_facts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Products to give up, each with the product to keep instead and its number of facts.

    Names are the same product if they differ only in case, accents or the
    amount and kind of white space.  A spelling of the catalogue is kept
    before others, then the one with most facts, then the smallest.
    """
    counts = stored_facts.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    listed = catalog.select("product_name").distinct().withColumn("listed", F.lit(1))
    spelled = products.join(counts, "product_id", "left").join(listed, "product_name", "left").fillna(0, ["n", "listed"])
    folded = spelled.withColumn("folded", fold_for_matching(single_spaced("product_name")))
    best_first = Window.partitionBy("folded").orderBy(F.desc("listed"), F.desc("n"), "product_name")
    kept = folded.select(
        "product_id",
        "product_name",
        F.first("product_id").over(best_first).alias("kept_id"),
        F.first("product_name").over(best_first).alias("kept_name"),
        F.col("n").alias("moved_facts"),
    )
    return kept.where("product_id <> kept_id")


def merge_spellings(store: TableStore, catalog: DataFrame) -> DataFrame:
    """Merge repeated spellings in the warehouse and return the products given up.

    Ids of all other products stay, and no fact is lost or changes its
    price.  The product table is written last, so a run after a stop carries
    on; a run after a whole one merges nothing.
    """
    products, stored = store.read("dim_product"), store.read("fact_prices")
    store.write("merged_products", repeated_spellings(products, stored, catalog))
    merged = store.read("merged_products")
    if merged.isEmpty():
        return merged
    kept_id = F.coalesce("kept_id", "product_id").alias("product_id")
    moved = stored.join(merged.select("product_id", "kept_id"), "product_id", "left")
    moved = moved.select(*(kept_id if c == "product_id" else F.col(c) for c in stored.columns))

    concerned = moved.join(merged.select(F.col("kept_id").alias("product_id")).distinct(), "product_id", "left_semi")
    fresh = facts.agg_daily_prices(concerned, store.read("dim_supermarket"), products)
    names = merged.select(F.explode(F.array("product_name", "kept_name")).alias("product_name")).distinct()
    store.write("agg_daily_prices", store.read("agg_daily_prices").join(names, "product_name", "left_anti").unionByName(fresh))
    store.write("fact_prices", moved)
    store.write("dim_product", products.join(merged, "product_id", "left_anti"))
    return merged
