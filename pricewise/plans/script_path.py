"""The script path: CSV files to staging, cleaning with outlier removal, star schema.

Steps and the tables they write (all in one ``TableStore``):

1. ``load_staging_from_csv`` - parse delivered lines once (``parsed_lines``),
   quarantine bad lines (``rejected_lines``), replace staging rows by key
   (``stg_retail_prices``).
2. ``transform_clean`` (see ``pricewise.operators.cleaning``) plus the clean
   CSV export and the step counts.
3. ``load_analytics`` - check every store name before any write, then add
   missing dimension rows (stored rows win) and replace facts by key.

The store check happens before the first dimension write, so a load with an
unknown store writes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricewise.functions.text import fact_number
from pricewise.operators import cleaning, dimensions, facts, staging
from pricewise.plans.sql_path import DATE_SCHEMA, PRODUCT_SCHEMA
from pricewise.sources import csv_io, feed
from pricewise.sources.store import TableStore
from pricewise.sources.tables import FACT_SCHEMA, OBS_COLUMNS, OBS_SCHEMA, SUPERMARKET_SCHEMA

REJECT_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("reason", T.StringType()),
    ]
)

PARSED_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        *OBS_SCHEMA.fields,
        T.StructField("reason", T.StringType()),
    ]
)

SCRIPT_TABLES = {
    "parsed_lines": PARSED_SCHEMA,
    "stg_retail_prices": OBS_SCHEMA,
    "rejected_lines": REJECT_SCHEMA,
    "cleaning_funnel": T.StructType(
        [T.StructField("step", T.StringType()), T.StructField("row_count", T.LongType())]
    ),
    "dim_supermarket": SUPERMARKET_SCHEMA,
    "dim_product": PRODUCT_SCHEMA,
    "dim_date": DATE_SCHEMA,
    "fact_prices": FACT_SCHEMA,
    "rejected_unknown_store": OBS_SCHEMA,
}


def script_warehouse(store: TableStore) -> TableStore:
    """Give every script-path table an empty first version if it has none."""
    for name, schema in SCRIPT_TABLES.items():
        store.schemas.setdefault(name, schema)
        store.create_if_absent(name, schema)
    return store


def load_staging_from_csv(
    store: TableStore, lines: DataFrame, earlier: DataFrame | None = None
) -> DataFrame:
    """Parse delivered lines into staging; the last good line per key wins.

    ``earlier`` seeds an empty staging table (for instance with rows loaded by
    another route).  Bad lines are written to ``rejected_lines``.  Loading the
    same lines again gives the same staging table.
    """
    script_warehouse(store)
    # Parse once (one de-duplicating shuffle of the lines); the quarantine and
    # the staging load both read the parsed table.
    store.write("parsed_lines", feed.parse_lines(lines))
    parsed = store.read("parsed_lines")
    store.write("rejected_lines", feed.rejected_lines(parsed))
    stored = store.read("stg_retail_prices")
    if earlier is not None and not stored.limit(1).count():
        stored = earlier.select(*OBS_COLUMNS)
    newest = staging.latest_per_key(
        feed.good_lines(parsed), "fact_id", ["file_name", "line_no"], OBS_COLUMNS
    )
    store.write("stg_retail_prices", staging.upsert_by_key(stored, newest, "fact_id"))
    return store.read("stg_retail_prices")


def stage_rows(store: TableStore, stg: DataFrame) -> DataFrame:
    """Write a staging table computed elsewhere (five columns) and read it back."""
    script_warehouse(store)
    store.write("stg_retail_prices", stg.select(*OBS_COLUMNS))
    return store.read("stg_retail_prices")


def clean_and_export(store: TableStore, stg: DataFrame, csv_path: str) -> DataFrame:
    """Script-path cleaning: step counts to ``cleaning_funnel``, clean rows to a CSV folder.

    The partly cleaned rows (no NULLs, positive price, no repeats) are
    written once as ``partly_cleaned``; the fences, the step counts and the
    export all read that table instead of recomputing staging and the repeat
    removal for each action.  Returns the clean rows of the stored table, whose
    text is exactly as delivered; the CSV folder is an export for others.  Its
    files are gzipped, as plain text takes several times the stored tables' space.
    """
    store.schemas.setdefault("partly_cleaned", OBS_SCHEMA)
    usable = cleaning.positive_prices(cleaning.drop_null_rows(stg.select(*OBS_COLUMNS)))
    store.write("repeated_keys", staging.repeated_keys(usable))
    store.write("partly_cleaned", cleaning.dedup_by_key(usable, store.read("repeated_keys")))
    rows = store.read("partly_cleaned")
    bounds = cleaning.iqr_bounds(cleaning.price_quartiles(rows))
    store.write("cleaning_funnel", cleaning.cleaning_funnel(stg, deduped=rows, bounds=bounds))
    clean = cleaning.iqr_inliers(rows, bounds)
    csv_io.write_csv(clean, csv_path, gzip=True)
    return clean


def load_analytics(store: TableStore, clean: DataFrame, stores: DataFrame) -> DataFrame:
    """Dimensions and facts from clean rows, with an exact store lookup.

    The rows without an exact store match are written to
    ``rejected_unknown_store`` first (one pass over the clean rows); when there
    are any, ``facts.UnknownStoreError`` is raised before any dimension or
    fact is written.
    """
    script_warehouse(store)
    matched, missing = facts.strict_store_split(clean, stores)
    store.write("rejected_unknown_store", missing.select(*OBS_COLUMNS))
    facts.raise_for_unknown_stores(store.read("rejected_unknown_store"))

    stored_stores = store.read("dim_supermarket")
    new_stores = staging.insert_if_absent(stored_stores, stores, "supermarket_id")
    store.write("dim_supermarket", stored_stores.unionByName(new_stores))

    stored_products = store.read("dim_product")
    numbered = clean.select("product_name", fact_number("fact_id").alias("_n"))
    new_products = dimensions.extend_product_dim(stored_products, numbered, "_n")
    store.write("dim_product", stored_products.unionByName(new_products))
    dim_product = store.read("dim_product")

    stored_dates = store.read("dim_date")
    new_dates = staging.insert_if_absent(stored_dates, dimensions.dim_date(clean), "date_id")
    store.write("dim_date", stored_dates.unionByName(new_dates))

    incoming = facts.script_facts(matched, dim_product)
    stored_facts = store.read("fact_prices")
    store.write("fact_prices", staging.upsert_by_key(stored_facts, incoming, "fact_id"))
    return store.read("fact_prices")


def keep_rejected(own: TableStore, warehouse: TableStore) -> None:
    """Copy the rows that made a load fail to the run's own tables, where later runs leave them."""
    own.schemas.setdefault("rejected_unknown_store", OBS_SCHEMA)
    own.write("rejected_unknown_store", warehouse.read("rejected_unknown_store"))
