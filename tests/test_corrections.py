"""Corrections across batches: moved dates, rejected corrections, replays."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pricewise.plans.fact_upsert import apply_fact_batches
from pricewise.session import run_folder
from pricewise.sources.store import TableStore
from tests import golden

# Made-up deliveries: batch 1 loads three observations; batch 2 moves F1 to
# another month, sets F2's price to 0 (which cleaning rejects) and adds F4.
FIRST = [
    ("F1", "2026-01-01", "Brook Lane", "Milk", "1.00"),
    ("F2", "2026-01-01", "Brook Lane", "Milk", "2.00"),
    ("F3", "2026-01-02", "Cheapside", "Bread", "1.50"),
]
SECOND = [
    ("F1", "2026-02-05", "Brook Lane", "Milk", "1.20"),
    ("F2", "2026-01-01", "Brook Lane", "Milk", "0.00"),
    ("F4", "2026-01-02", " cheapside ", "Bread", "2.50"),
]


def _deliveries(spark):
    rows = golden.delivered(spark, FIRST + SECOND)
    # Lines 1-3 form batch 1, lines 4-6 batch 2.
    return rows.withColumn("batch_id", F.when(F.col("ingest_seq") <= 3, 1).otherwise(2))


def test_fact_upsert_keeps_fact_of_rejected_correction(spark):
    store = TableStore(spark, run_folder(spark, "corrections"))
    out = apply_fact_batches(store, _deliveries(spark), golden.stores(spark), rounds=2)
    got = {r.fact_id: (r.date_id, r.price_gbp) for r in out.collect()}
    assert got == {
        "F1": (dt.date(2026, 2, 5), Decimal("1.20")),
        "F2": (dt.date(2026, 1, 1), Decimal("2.00")),
        "F3": (dt.date(2026, 1, 2), Decimal("1.50")),
        "F4": (dt.date(2026, 1, 2), Decimal("2.50")),
    }


def test_append_refuses_repeated_keys_and_keeps_table(spark):
    from pricewise.plans.appends import DuplicateKeyError, append_batch
    from pricewise.sources.tables import OBS_COLUMNS, OBS_SCHEMA

    store = TableStore(spark, run_folder(spark, "appends"), {"stg": OBS_SCHEMA})
    rows = golden.delivered(spark, FIRST).select(*OBS_COLUMNS)
    assert append_batch(store, "stg", rows).count() == 3
    again = golden.delivered(spark, SECOND[2:] + SECOND[2:]).select(*OBS_COLUMNS)
    with pytest.raises(DuplicateKeyError) as err:
        append_batch(store, "stg", again)
    assert err.value.sample == [("F4", "repeated in batch")]
    with pytest.raises(DuplicateKeyError):
        append_batch(store, "stg", golden.delivered(spark, SECOND[:1]).select(*OBS_COLUMNS))
    assert sorted(r.fact_id for r in store.read("stg").collect()) == ["F1", "F2", "F3"]
