"""Warehouse jobs: staging, clean view, dimensions, facts and the daily aggregate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.jobs.inputs import (
    CLEAN_CTE,
    FACTS_CTE,
    QUARTILES_CTE,
    STAGING_CTE,
    clean_rows,
    staging_table,
)
from pricewise.operators import cleaning, dimensions, facts, quality, staging
from pricewise.plans import sql_path
from pricewise.plans.backfill import add_stores
from pricewise.plans.fact_upsert import apply_fact_batches
from pricewise.plans.spellings import merge_spellings
from pricewise.plans.withdrawal import faulty_deliveries, withdraw_deliveries
from pricewise.session import run_folder
from pricewise.sources import tables
from pricewise.sources.store import TableStore
from pricewise.sources.tables import OBS_COLUMNS, OBS_SCHEMA


def star_schema_sql_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: stage, clean, build the star schema and the stored daily aggregate.

    Writes staging, the rejected unknown-store rows, the three dimensions, the
    fact table and ``agg_daily_prices`` under a fresh warehouse folder, also
    registers them (and the clean view) in the catalog, and returns the
    stored aggregate.
    """
    root = run_folder(spark, "sql-path")
    suffix = root.rsplit("-", 1)[-1]
    result = sql_path.build_sql_path(
        spark,
        tables.price_obs(spark, data_dir),
        tables.supermarkets(spark, data_dir),
        root,
        catalog_databases=(f"staging_{suffix}", f"analytics_{suffix}"),
    )
    return result.agg_daily_prices


STAR_SCHEMA_SQL_BUILD_SQL = (
    "WITH "
    + FACTS_CTE
    + """
SELECT date_id, supermarket_name, product_name,
       CAST(((2 * CAST(sum(price_gbp) * 100 AS HUGEINT) * 10000 + count(*)) // (2 * count(*)))
            / 1000000.0 AS DECIMAL(14,6)) AS avg_price,
       CAST(count(*) AS BIGINT) AS obs_count
FROM facts
GROUP BY date_id, supermarket_name, product_name
"""
)


def staging_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce delivered rows to staging (newest row per key, whole) and write it."""
    store = TableStore(spark, run_folder(spark, "staging"), {"stg_retail_prices": sql_path.STAGING_SCHEMA})
    store.create_if_absent("stg_retail_prices")
    sql_path.load_staging(store, tables.price_obs(spark, data_dir))
    return store.read("stg_retail_prices").select(*OBS_COLUMNS)


STAGING_UPSERT_SQL = "WITH " + STAGING_CTE + "\nSELECT * FROM staging"


def clean_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """SQL-path clean rows: complete, positive price, names stripped of outer spaces."""
    return clean_rows(spark, data_dir)


CLEAN_VIEW_SQL = "WITH " + CLEAN_CTE + "\nSELECT * FROM clean"


def dim_product_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product dimension of the SQL path: distinct clean names numbered in byte order."""
    return dimensions.dim_product_sorted(clean_rows(spark, data_dir))


DIM_PRODUCT_SORTED_SQL = (
    "WITH "
    + CLEAN_CTE
    + """
SELECT printf('P%03d', row_number() OVER (ORDER BY product_name)) AS product_id, product_name
FROM (SELECT DISTINCT product_name FROM clean)
"""
)


def dim_product_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product dimension of the script path: ids in order of each name's first observation."""
    return dimensions.dim_product_first_seen(cleaning.transform_clean(staging_table(spark, data_dir)))


DIM_PRODUCT_FIRST_SEEN_SQL = (
    "WITH "
    + QUARTILES_CTE
    + """,
clean AS (
    SELECT p.* FROM partly p, bounds b
    WHERE CAST(p.price_gbp AS DOUBLE) BETWEEN b.lower_bound AND b.upper_bound
)
SELECT printf('P%03d', row_number() OVER (ORDER BY min(CAST(substr(fact_id, 2) AS BIGINT)), product_name))
           AS product_id,
       product_name
FROM clean GROUP BY product_name
"""
)


def dim_product_extend(
    spark: SparkSession, data_dir: str, first_batch_before: str = "2025-11-01"
) -> DataFrame:
    """Product dimension after two loads: stored ids kept, later names numbered after them.

    Batch 1 is the delivered rows loaded before ``first_batch_before``; batch
    2 is every delivered row.  Each batch's names are the clean-view names of
    its own staging rows.
    """
    raw = tables.price_obs(spark, data_dir)
    first = raw.filter(F.col("loaded_at") < F.to_timestamp(F.lit(first_batch_before)))
    names_1 = cleaning.clean_view(staging.staging_rows(first)).select("product_name")
    names_2 = cleaning.clean_view(staging.staging_rows(raw)).select("product_name")
    store = TableStore(spark, run_folder(spark, "dim-product"), {"dim_product": sql_path.PRODUCT_SCHEMA})
    store.create_if_absent("dim_product")
    for names in (names_1, names_2):
        stored = store.read("dim_product")
        store.write("dim_product", stored.unionByName(dimensions.extend_product_dim(stored, names)))
    return store.read("dim_product")


DIM_PRODUCT_EXTEND_SQL = """
WITH s1 AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fact_id ORDER BY ingest_seq DESC) AS rn
                   FROM price_obs WHERE loaded_at < TIMESTAMP '2025-11-01 00:00:00') WHERE rn = 1
), s2 AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fact_id ORDER BY ingest_seq DESC) AS rn
                   FROM price_obs) WHERE rn = 1
), n1 AS (
    SELECT DISTINCT trim(product_name, ' ') AS product_name FROM s1
    WHERE raw_date IS NOT NULL AND supermarket IS NOT NULL AND product_name IS NOT NULL AND price_gbp > 0
), n2 AS (
    SELECT DISTINCT trim(product_name, ' ') AS product_name FROM s2
    WHERE raw_date IS NOT NULL AND supermarket IS NOT NULL AND product_name IS NOT NULL AND price_gbp > 0
), d1 AS (
    SELECT row_number() OVER (ORDER BY product_name) AS n, product_name FROM n1
), d2 AS (
    SELECT (SELECT count(*) FROM d1) + row_number() OVER (ORDER BY product_name) AS n, product_name
    FROM n2 WHERE product_name NOT IN (SELECT product_name FROM d1)
)
SELECT printf('P%03d', n) AS product_id, product_name FROM (SELECT * FROM d1 UNION ALL SELECT * FROM d2)
"""


def dim_product_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product dimension where names equal ignoring case and accents are one product."""
    return dimensions.dim_product_folded(clean_rows(spark, data_dir))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date dimension: one row per observed clean date with its parts and weekday name."""
    return dimensions.dim_date(clean_rows(spark, data_dir))


DIM_DATE_SQL = (
    "WITH "
    + CLEAN_CTE
    + """
SELECT date_id, CAST(day(date_id) AS INTEGER) AS day, CAST(month(date_id) AS INTEGER) AS month,
       CAST(year(date_id) AS INTEGER) AS year, dayname(date_id) AS weekday
FROM (SELECT DISTINCT raw_date AS date_id FROM clean)
"""
)


def fact_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """SQL-path facts: names swapped for dimension ids; unknown stores dropped."""
    clean = clean_rows(spark, data_dir)
    stores = tables.supermarkets(spark, data_dir)
    return facts.fact_prices(clean, stores, dimensions.dim_product_sorted(clean))


FACT_PRICES_SQL = (
    "WITH "
    + FACTS_CTE
    + """,
products AS (
    SELECT printf('P%03d', row_number() OVER (ORDER BY product_name)) AS product_id, product_name
    FROM (SELECT DISTINCT product_name FROM clean)
)
SELECT f.fact_id, f.date_id, p.product_id, f.supermarket_id, f.price_gbp
FROM facts f JOIN products p ON f.product_name = p.product_name
"""
)


def unmatched_store_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows the fact load drops because their store matches no known supermarket."""
    return facts.unmatched_store_rows(clean_rows(spark, data_dir), tables.supermarkets(spark, data_dir))


UNMATCHED_STORE_ROWS_SQL = (
    "WITH "
    + CLEAN_CTE
    + """
SELECT * FROM clean c
WHERE NOT EXISTS (SELECT 1 FROM supermarkets s WHERE upper(s.supermarket_name) = upper(c.supermarket))
"""
)


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of every layer from delivered rows to the daily aggregate."""
    return quality.layer_counts(tables.price_obs(spark, data_dir), tables.supermarkets(spark, data_dir))


ROW_COUNTS_SQL = (
    "WITH "
    + FACTS_CTE
    + """
SELECT 'raw' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM price_obs
UNION ALL SELECT 'staging', CAST(count(*) AS BIGINT) FROM staging
UNION ALL SELECT 'clean_view', CAST(count(*) AS BIGINT) FROM clean
UNION ALL SELECT 'dim_supermarket', CAST(count(*) AS BIGINT) FROM supermarkets
UNION ALL SELECT 'dim_product', CAST(count(DISTINCT product_name) AS BIGINT) FROM clean
UNION ALL SELECT 'dim_date', CAST(count(DISTINCT raw_date) AS BIGINT) FROM clean
UNION ALL SELECT 'fact_prices', CAST(count(*) AS BIGINT) FROM facts
UNION ALL SELECT 'agg_daily_prices', CAST(count(*) AS BIGINT)
          FROM (SELECT DISTINCT date_id, supermarket_name, product_name FROM facts)
"""
)


def fact_upsert(spark: SparkSession, data_dir: str, rounds: int = 1) -> DataFrame:
    """Keep the fact table current batch by batch; rejected corrections leave stored facts alone.

    The newest accepted row of each key wins, so all waiting batches can go
    into one write of the fact table; ``rounds`` spreads them over several.
    """
    store = TableStore(spark, run_folder(spark, "fact-upsert"))
    return apply_fact_batches(
        store,
        tables.price_obs(spark, data_dir),
        tables.supermarkets(spark, data_dir),
        rounds=rounds,
    )


FACT_UPSERT_SQL = """
WITH accepted AS (
    SELECT o.*, s.supermarket_id FROM price_obs o
    JOIN supermarkets s ON upper(trim(o.supermarket, ' ')) = upper(s.supermarket_name)
    WHERE o.raw_date IS NOT NULL AND o.supermarket IS NOT NULL AND o.product_name IS NOT NULL
      AND o.price_gbp > 0
), latest AS (
    SELECT *, row_number() OVER (PARTITION BY fact_id ORDER BY ingest_seq DESC) AS rn FROM accepted
)
SELECT fact_id, raw_date AS date_id, supermarket_id, trim(product_name, ' ') AS product_name, price_gbp
FROM latest WHERE rn = 1
"""


def staging_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append delivery batches to a key-checked staging table, stopping at the first bad batch.

    Writes the stored table and, when a batch fails, a report of that batch's
    offending keys next to it.
    """
    raw = tables.price_obs(spark, data_dir)
    store = TableStore(spark, run_folder(spark, "staging-append"), {"stg_retail_prices": OBS_SCHEMA})
    store.create_if_absent("stg_retail_prices")
    failing = staging.first_failing_batch(raw)
    report = staging.failing_batch_report(raw)
    store.write("append_failures", report)
    appended = staging.rows_before(raw, failing).select(*OBS_COLUMNS)
    stored = store.read("stg_retail_prices")
    store.write("stg_retail_prices", stored.unionByName(appended))
    return store.read("stg_retail_prices")


STAGING_APPEND_SQL = """
WITH occ AS (
    SELECT fact_id, batch_id,
           row_number() OVER (PARTITION BY fact_id ORDER BY batch_id) AS n
    FROM price_obs
), fail AS (
    SELECT min(batch_id) AS b FROM occ WHERE n = 2
)
SELECT fact_id, raw_date, supermarket, product_name, price_gbp
FROM price_obs
WHERE (SELECT b FROM fail) IS NULL OR batch_id < (SELECT b FROM fail)
"""


def store_backfill(spark: SparkSession, data_dir: str, first_type: str = "Superstore") -> DataFrame:
    """Facts that a warehouse of superstores gains when the whole store list arrives."""
    stores = tables.supermarkets(spark, data_dir)
    first = stores.where(F.col("store_type") == first_type)
    built = sql_path.build_sql_path(spark, tables.price_obs(spark, data_dir), first, run_folder(spark, "backfill"))
    return add_stores(built.store, stores)


STORE_BACKFILL_SQL = FACT_PRICES_SQL + """JOIN supermarkets s ON s.supermarket_id = f.supermarket_id
WHERE s.store_type IS DISTINCT FROM 'Superstore'
"""


def withdraw_faulty_deliveries(spark: SparkSession, data_dir: str, limit: float = 0.05) -> DataFrame:
    """Facts that change when deliveries with too many bad rows are taken back out of the loaded warehouse."""
    delivered = tables.price_obs(spark, data_dir)
    built = sql_path.build_sql_path(spark, delivered, tables.supermarkets(spark, data_dir), run_folder(spark, "withdrawal"))
    return withdraw_deliveries(built.store, delivered, faulty_deliveries(delivered, limit))


_SOUND_FACTS_CTE = FACTS_CTE.replace("price_obs", "sound_obs").replace("staging", "sound_staging").replace("clean", "sound_clean").replace("facts AS", "new_facts AS")

WITHDRAW_FAULTY_DELIVERIES_SQL = (
    "WITH "
    + FACTS_CTE
    + """, sound_obs AS (
    SELECT * FROM price_obs WHERE batch_id NOT IN (
        SELECT batch_id FROM price_obs GROUP BY batch_id
        HAVING count(*) FILTER (raw_date IS NULL OR supermarket IS NULL OR product_name IS NULL OR price_gbp IS NULL OR price_gbp <= 0)
               > 0.05 * count(*))
),"""
    + _SOUND_FACTS_CTE
    + """
SELECT fact_id, CASE WHEN n.fact_id IS NULL THEN 'removed' WHEN o.fact_id IS NULL THEN 'restored' ELSE 'replaced' END AS change,
       o.date_id AS old_date, o.supermarket_name AS old_supermarket, o.product_name AS old_product, o.price_gbp AS old_price,
       n.date_id AS new_date, n.supermarket_name AS new_supermarket, n.product_name AS new_product, n.price_gbp AS new_price
FROM facts o FULL JOIN new_facts n USING (fact_id)
WHERE (o.date_id, o.supermarket_name, o.product_name, o.price_gbp) IS DISTINCT FROM (n.date_id, n.supermarket_name, n.product_name, n.price_gbp)
"""
)


def merge_product_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that the loaded warehouse gives up because another spelling of the same name is kept."""
    delivered, stores = tables.price_obs(spark, data_dir), tables.supermarkets(spark, data_dir)
    built = sql_path.build_sql_path(spark, delivered, stores, run_folder(spark, "spellings"))
    return merge_spellings(built.store, tables.product_catalog(spark, data_dir))


MERGE_PRODUCT_SPELLINGS_SQL = (
    "WITH "
    + FACTS_CTE
    + """, named AS (
    SELECT product_name, 'P' || CASE WHEN i < 1000 THEN lpad(i::VARCHAR, 3, '0') ELSE i::VARCHAR END AS product_id
    FROM (SELECT product_name, row_number() OVER (ORDER BY product_name) AS i FROM (SELECT DISTINCT product_name FROM clean))
), spelled AS (
    SELECT *, (SELECT count(*) FROM facts f WHERE f.product_name = d.product_name) AS n,
           product_name IN (SELECT product_name FROM product_catalog) AS listed,
           lower(strip_accents(trim(regexp_replace(product_name, '[\\s\\x0B\\x{85}\\p{Z}]+', ' ', 'g')))) AS folded
    FROM named d
), kept AS (
    SELECT product_id, product_name, first_value(product_id) OVER w AS kept_id, first_value(product_name) OVER w AS kept_name, n AS moved_facts
    FROM spelled WINDOW w AS (PARTITION BY folded ORDER BY listed DESC, n DESC, product_name)
)
SELECT * FROM kept WHERE product_id <> kept_id
"""
)
