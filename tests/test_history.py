"""Prices as first published and as restated, worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from pricewise.operators.history import known_before, restated_daily_prices, with_replaced_at
from tests import golden

# Made up for the test: arrival, then the delivered line.
DELIVERIES = [
    ("2026-01-01 20:00", ("F1", "2026-01-01", "Brook Lane", "Milk", "1.00")),
    ("2026-01-02 23:59", ("F2", "2026-01-01", "brook lane ", "Milk", "2.00")),
    ("2026-01-02 08:00", ("F4", "2026-01-02", "Cheapside", "Tea", "4.00")),
    # Arrives at the moment of publication, so the first figures lack it.
    ("2026-01-03 00:00", ("F3", "2026-01-01", "Brook Lane", "Milk", "6.00")),
    # Moves F1 to the next day, after the first and before the second day's publication.
    ("2026-01-03 09:00", ("F1", "2026-01-02", "Brook Lane", "Milk", "1.50")),
    # Takes back the only price of its store.
    ("2026-01-09 09:00", ("F4", "2026-01-02", "Cheapside", "Tea", "0.00")),
    # Known only long after its day was published.
    ("2026-01-09 10:00", ("F5", "2026-01-01", "Kiosk 14", "Jam", "3.00")),
]


def _rows(spark):
    rows = golden.delivered(spark, [line for _, line in DELIVERIES])
    arrivals = F.array(*[F.lit(at).cast("timestamp_ntz") for at, _ in DELIVERIES])
    return rows.withColumn("loaded_at", arrivals[F.col("ingest_seq").cast("int") - 1])


def test_restated_prices(spark):
    got = restated_daily_prices(_rows(spark), golden.stores(spark)).collect()
    first, second = dt.date(2026, 1, 1), dt.date(2026, 1, 2)
    assert {tuple(r) for r in got} == {
        (first, "Brook Lane", Decimal("1.5"), 2, Decimal("4"), 2, Decimal("2.5")),
        (first, "Kiosk 14", None, 0, Decimal("3"), 1, None),
        (second, "Brook Lane", Decimal("1.5"), 1, Decimal("1.5"), 1, Decimal("0")),
        (second, "Cheapside", Decimal("4"), 1, None, 0, None),
    }


def test_state_at_any_moment_is_the_newest_row_before_it(spark):
    versions = with_replaced_at(_rows(spark))
    for moment in ("2026-01-01 00:00", "2026-01-03 00:00", "2026-01-03 12:00", "2026-02-01 00:00"):
        newest = {}
        for (at, line), seq in zip(DELIVERIES, range(1, 99)):
            if at < moment:
                newest[line[0]] = seq
        got = versions.where(known_before(F.lit(moment).cast("timestamp_ntz"))).collect()
        assert {r.fact_id: r.ingest_seq for r in got} == newest
