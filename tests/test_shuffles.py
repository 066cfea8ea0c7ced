"""What runs before and after a shuffle, where the other way would hold whole input files in memory."""

from __future__ import annotations

from pricewise.jobs import quality
from pricewise.operators import cleaning, demand, pack_sizes, staging
from pricewise.plans.sales_star import checked_sales
from pricewise.sources.tables import OBS_SCHEMA

ROW = (1, "F1", None, "Shop", "Tea", None)


def _before_shuffle(df, capsys) -> str:
    """The plan's steps below its only shuffle."""
    capsys.readouterr()
    df.explain()
    above, below = capsys.readouterr().out.split("Exchange ")
    return below


def test_rows_meet_by_key_before_they_are_sorted(spark, capsys):
    rows = spark.createDataFrame([ROW], "ingest_seq long, " + OBS_SCHEMA.toDDL())
    assert "Sort" not in _before_shuffle(staging.latest_per_key(rows), capsys)


def test_rows_meet_before_repeats_are_dropped(spark, small_dir, capsys):
    assert "Aggregate" not in _before_shuffle(quality.dedup_rows(spark, small_dir), capsys)


def test_keys_meet_before_they_are_counted(spark, capsys):
    rows = spark.createDataFrame([ROW], "ingest_seq long, " + OBS_SCHEMA.toDDL())
    assert "Aggregate" not in _before_shuffle(staging.repeated_keys(rows), capsys)


def test_tasks_stay_small_in_a_session_with_few_shuffle_partitions(spark, capsys):
    rows = spark.createDataFrame([ROW], "ingest_seq long, " + OBS_SCHEMA.toDDL())
    for df in (staging.latest_per_key(rows), staging.repeated_keys(rows)):
        df.explain()
        assert "hashpartitioning(fact_id#" in (plan := capsys.readouterr().out) and ", 200)" in plan


def test_only_rows_of_repeated_keys_are_compared(spark, capsys):
    one, other = ("F1", None, "Shop", "Tea", None), ("F1", None, "Shop", "Jam", None)
    rows = spark.createDataFrame([one, one, other, ("F2", *one[1:])], OBS_SCHEMA)
    assert sorted(r[0] + r[3] for r in cleaning.dedup_by_key(rows, staging.repeated_keys(rows)).collect()) == ["F1Jam", "F1Tea", "F2Tea"]
    single = rows.where("fact_id = 'F2'")
    capsys.readouterr()
    cleaning.dedup_by_key(single, staging.repeated_keys(single)).explain()
    assert "Exchange" not in capsys.readouterr().out


def test_only_listed_products_are_counted_by_price(spark, capsys):
    prices = spark.createDataFrame([("Tea 80g", 1.0), ("Jam", 2.0)], "product_name string, price_gbp double")
    catalog = spark.createDataFrame([("Tea 80g", None, "80g")], "product_name string, category string, pack_size string")
    capsys.readouterr()
    pack_sizes.unit_price_ranking(prices, pack_sizes.with_pack_content(catalog)).explain()
    assert "LeftSemi" in capsys.readouterr().out


def test_order_lines_and_pairs_are_dealt_before_they_are_counted(spark, small_dir, capsys):
    lines, orders, parts = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("lineitem", "orders", "part"))
    capsys.readouterr()
    checked_sales(lines, orders, parts).explain()
    assert "hashpartitioning(l_orderkey#" in (plan := capsys.readouterr().out) and ", 200)" in plan
    demand.bought_together(spark.createDataFrame([(1, 2), (1, 3)], "order_id long, product_id long")).explain()
    pairs = [x for x in capsys.readouterr().out.splitlines() if "hashpartitioning(product_a#" in x]
    assert pairs and all(", 200)" in x for x in pairs)
