"""Queries without a plain SQL statement, checked against straightforward Python on real tables."""

from __future__ import annotations

import unicodedata

import pandas as pd
import pyarrow.parquet as pq

from pricewise.jobs import warehouse
from tests.test_feed import brute_force


def _latest(obs: pd.DataFrame) -> pd.DataFrame:
    return obs.sort_values("ingest_seq").groupby("fact_id").tail(1)


def _fold(name: str) -> str:
    """Case- and accent-insensitive form: decompose, drop combining marks, fold case."""
    decomposed = unicodedata.normalize("NFD", name)
    return "".join(c for c in decomposed if not unicodedata.combining(c)).casefold()


def test_folded_products_match_python_folding(spark, small_dir):
    obs = pd.read_parquet(f"{small_dir}/price_obs.parquet")
    stg = _latest(obs)
    clean = stg[
        stg.raw_date.notna() & stg.supermarket.notna() & stg.product_name.notna() & (stg.price_gbp > 0)
    ]
    names = clean.product_name.str.strip(" ")
    groups: dict[str, str] = {}
    for n in names:
        key = _fold(n)
        if key not in groups or n.encode() < groups[key].encode():
            groups[key] = n
    expected = sorted(groups.values(), key=lambda s: s.encode())
    got = warehouse.dim_product_folded(spark, small_dir).orderBy("product_id").collect()
    assert [r.product_name for r in got] == expected
    assert [r.product_id for r in got] == [f"P{i:03d}" for i in range(1, len(expected) + 1)]


def _script_path_expected(data_dir: str, lines: str = "feed_lines", earlier: str = "price_obs") -> pd.DataFrame | None:
    """One run of the script path in pandas: CSV lines over staging, cleaning, exact store lookup.

    Returns the expected facts, or None when the load must be refused.
    """
    obs = pd.read_parquet(f"{data_dir}/{earlier}.parquet")
    staging = {
        r.fact_id: (r.fact_id, r.raw_date, r.supermarket, r.product_name, r.price_gbp)
        for r in _latest(obs).itertuples()
    }
    table = pq.read_table(f"{data_dir}/{lines}.parquet").to_pylist()
    good, _ = brute_force([(r["file_name"], r["line_no"], r["line"]) for r in table])
    for pos in sorted(good):
        staging[good[pos][0]] = good[pos]
    df = pd.DataFrame(list(staging.values()), columns=["fact_id", "raw_date", "supermarket", "product_name", "price_gbp"])
    df = df.dropna()
    df = df[df.price_gbp.astype(float) > 0]
    df["raw_date"] = pd.to_datetime(df.raw_date).dt.date
    df["price_gbp"] = df.price_gbp.astype(float)
    df = df.drop_duplicates()
    q1, q3 = df.price_gbp.quantile(0.25), df.price_gbp.quantile(0.75)
    iqr = q3 - q1
    df = df[(df.price_gbp >= q1 - 1.5 * iqr) & (df.price_gbp <= q3 + 1.5 * iqr)]
    stores = pd.read_parquet(f"{data_dir}/supermarkets.parquet")
    if not df.supermarket.isin(set(stores.supermarket_name)).all():
        return None
    first = df.assign(n=df.fact_id.str[1:].astype(int)).groupby("product_name").n.min().sort_values()
    ids = {name: f"P{i:03d}" for i, name in enumerate(first.index, start=1)}
    sid = dict(zip(stores.supermarket_name, stores.supermarket_id))
    return pd.DataFrame(
        {
            "fact_id": df.fact_id,
            "date_id": df.raw_date,
            "product_id": df.product_name.map(ids),
            "supermarket_id": df.supermarket.map(sid),
            "price_gbp": df.price_gbp,
        }
    )


def _typed(rows):
    return sorted((r.fact_id, r.date_id, r.product_id, r.supermarket_id, float(r.price_gbp)) for r in rows)


def _write_made_up_tables(spark, folder: str) -> None:
    """Small input tables, made up for the test, whose store names all match exactly."""
    from tests import golden

    lines = [
        ("F000001", "2026-01-01", "Brook Lane", "Milk", "1.00"),
        ("F000002", "2026-01-01", "Brook Lane", "Milk", "1.10"),
        ("F000003", "2026-01-01", "Cheapside", "Bread", "0.90"),
        ("F000004", "2026-01-02", "Cheapside", "Bread", "0.95"),
        ("F000005", "2026-01-02", "Number Nine", "Eggs", "2.00"),
        ("F000006", "2026-01-02", "Number Nine", "Eggs", None),
        ("F000007", "2026-01-03", "Brook Lane", "Tea", "0.00"),
        ("F000008", "2026-01-03", "Brook Lane", "Tea", "250.00"),
        ("F000009", "2026-01-03", "Yew Tree Foods", "Tea", "1.75"),
        ("F000010", "2026-01-03", "Yew Tree Foods", "Milk", "1.05"),
        ("F000003", "2026-01-01", "Cheapside", "Bread", "0.85"),
        ("F000001", "2026-01-01", "Brook Lane", "Milk", "1.00"),
    ]
    golden.delivered(spark, lines).write.parquet(f"{folder}/price_obs.parquet")
    golden.delivered(spark, lines).limit(0).write.parquet(f"{folder}/partner_obs.parquet")
    golden.stores(spark).write.parquet(f"{folder}/supermarkets.parquet")
    feed = [
        ("in/a.csv", 1, "product_name,price_gbp,fact_id,raw_date,supermarket"),
        ("in/a.csv", 2, "Milk,1.20,F000002,2026-01-04,Brook Lane"),
        ("in/a.csv", 3, "Bread,abc,F000011,2026-01-04,Cheapside"),
        ("in/a.csv", 4, '"Jam, strawberry",2.40,F000012,2026-01-04,Kiosk 14'),
        ("in/a.csv", 5, "Tea,1.80,F000013,2026-01-05"),
    ]
    delivered = spark.createDataFrame(feed, "file_name string, line_no long, line string")
    delivered.write.parquet(f"{folder}/feed_lines.parquet")
    delivered.limit(0).write.parquet(f"{folder}/partner_lines.parquet")
