"""Edge cases of the cleaning, numbering and date rules.

Every row here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from pricewise.operators import cleaning, quality, ranking, staging
from pricewise.operators.staging import first_failing_batch, failing_batch_report
from pricewise.plans.demo import run_demo_flow
from pricewise.sources.tables import OBS_SCHEMA
from tests import golden


def _obs(spark, rows):
    return spark.createDataFrame(rows, OBS_SCHEMA)


def test_empty_input(spark):
    empty = _obs(spark, [])
    prof = quality.null_profile(empty).first()
    assert prof.total_rows == 0 and prof.null_price == 0
    stats = quality.price_stats(empty, population=True).first()
    assert stats.min_price is None and stats.std_price is None
    assert cleaning.transform_clean(empty).count() == 0
    q = cleaning.price_quartiles(empty).first()
    assert q.q1 is None and q.q3 is None
    assert quality.invalid_price_count(empty).first().invalid_prices == 0


def test_one_row(spark):
    one = _obs(spark, [("F1", dt.date(2026, 1, 1), "Brook Lane", "Milk", Decimal("2.00"))])
    assert quality.price_stats(one, population=True).first().std_price == 0.0
    assert quality.price_stats(one, population=False).first().std_price is None
    assert cleaning.transform_clean(one).count() == 1
    order = [F.col("price_gbp"), F.col("fact_id")]
    b = ranking.with_ntile(one, order, 4, "q").first()
    assert b.q == 1


def _prices(spark, values):
    return _obs(
        spark,
        [(f"F{i:06d}", dt.date(2026, 1, 1), "Brook Lane", "Milk", Decimal(v)) for i, v in enumerate(values)],
    )


def test_fence_is_inclusive(spark):
    kept = cleaning.transform_clean(_prices(spark, ["1", "2", "3", "4", "7"]))
    assert kept.count() == 5
    dropped = cleaning.transform_clean(_prices(spark, ["1", "2", "3", "4", "7.01"]))
    assert sorted(r.price_gbp for r in dropped.collect()) == [Decimal(x) for x in ("1", "2", "3", "4")]


def test_clean_view_keeps_blank_names_and_tabs(spark):
    rows = [
        ("F1", dt.date(2026, 1, 1), "  Brook Lane ", "   ", Decimal("1.00")),
        ("F2", dt.date(2026, 1, 1), "\tBrook Lane", " Milk\t ", Decimal("1.00")),
        ("F3", dt.date(2026, 1, 1), "Brook Lane", "Milk", Decimal("0.00")),
    ]
    got = sorted((r.fact_id, r.supermarket, r.product_name) for r in cleaning.clean_view(_obs(spark, rows)).collect())
    assert got == [("F1", "Brook Lane", ""), ("F2", "\tBrook Lane", "Milk\t")]


def test_staging_latest_row_wins_whole(spark):
    raw = golden.delivered(
        spark,
        [
            ("F1", "2026-01-01", "Brook Lane", "Milk", "1.00"),
            ("F1", "2026-01-05", None, "Milk", None),
        ],
    )
    row = staging.staging_rows(raw).first()
    assert (row.raw_date, row.supermarket, row.price_gbp) == (dt.date(2026, 1, 5), None, None)


def test_price_rounding_on_entry(spark):
    raw = golden.delivered(spark, [("F1", "2026-01-01", "Brook Lane", "Milk", "0.004")])
    assert raw.first().price_gbp == Decimal("0.00")
    assert cleaning.clean_view(staging.staging_rows(raw)).count() == 0


def test_upsert_replay_changes_nothing(spark):
    stored = spark.createDataFrame([("F1", 1, "a"), ("F2", 2, "b")], "fact_id string, ingest_seq long, v string")
    batch = spark.createDataFrame([("F2", 5, "c"), ("F3", 6, "d"), ("F1", 0, "old")], "fact_id string, ingest_seq long, v string")
    once = staging.upsert_by_key(stored, batch, "fact_id", "ingest_seq")
    twice = staging.upsert_by_key(once, batch, "fact_id", "ingest_seq")
    expected = [("F1", 1, "a"), ("F2", 5, "c"), ("F3", 6, "d")]
    assert sorted(tuple(r) for r in once.collect()) == expected
    assert sorted(tuple(r) for r in twice.collect()) == expected


def test_append_stops_at_first_repeat(spark):
    rows = spark.createDataFrame(
        [("F1", 1), ("F2", 1), ("F3", 2), ("F1", 3), ("F4", 3), ("F5", 4), ("F5", 4)],
        "fact_id string, batch_id long",
    )
    assert first_failing_batch(rows).first().batch_id == 3
    report = {(r.batch_id, r.fact_id, r.reason) for r in failing_batch_report(rows).collect()}
    assert report == {(3, "F1", "already stored")}
    clean = spark.createDataFrame([("F1", 1), ("F2", 2)], "fact_id string, batch_id long")
    assert first_failing_batch(clean).count() == 0


def test_demo_flow_doubles_sales(spark):
    items = spark.createDataFrame(
        [("apple", 10), ("banana", 20), ("fig", None), ("apple", 10)], "item string, sales long"
    )
    got = sorted((r.item, r.sales) for r in run_demo_flow(items).collect())
    assert got == [("apple", 20), ("apple", 20), ("banana", 40), ("fig", None)]
