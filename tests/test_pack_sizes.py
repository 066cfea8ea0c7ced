"""Pack sizes and unit prices from a catalogue made up for the test."""

from __future__ import annotations

from decimal import Decimal

import pytest

from pricewise.operators.pack_sizes import unit_price_ranking, with_pack_content

SIZES = {
    "500g": ("kg", "0.5"),
    "1.5 KG": ("kg", "1.5"),
    " 4 x 330ml ": ("litre", "1.32"),
    "4X330ML": ("litre", "1.32"),
    "2L": ("litre", "2"),
    "4 Pints": ("litre", "2.273045"),
    "6pk": ("item", "6"),
    ".5l": ("litre", "0.5"),
    "0g": None,
    "0 x 5g": None,
    "about 500g": None,
    "500": None,
    "g": None,
    "2 x 3 x 5g": None,
    "5 oz": None,
    "": None,
    None: None,
}


@pytest.fixture(scope="module")
def sized(spark):
    rows = [(str(size), size, "Drinks" if size and "L" in size.upper() else None) for size in SIZES]
    return with_pack_content(spark.createDataFrame(rows, "product_name string, pack_size string, category string")).cache()


def test_sizes(sized):
    got = {r.pack_size: r.measure and (r.measure, r.content) for r in sized.collect()}
    assert got == {size: read and (read[0], Decimal(read[1])) for size, read in SIZES.items()}


def test_ranks(spark, sized):
    prices = [("2L", "1.00"), ("2L", "1.01"), (".5l", "0.25"), ("4X330ML", "1.00"), ("500g", "1.00"), ("500g", "9.00"), ("500g", "2.00"), ("5 oz", "1.00")]
    facts = spark.createDataFrame(prices, "product_name string, p string").selectExpr("product_name", "cast(p AS decimal(10,2)) AS price_gbp")
    got = {r.product_name: (r.measure, r.quantity, r.unit_price, r.value_rank) for r in unit_price_ranking(facts, sized).collect()}
    assert got == {
        ".5l": ("litre", 0.5, Decimal("0.5000"), 1),
        "2L": ("litre", 2.0, Decimal("0.5025"), 2),
        "4X330ML": ("litre", 1.32, Decimal("0.7576"), 3),
        "500g": ("kg", 0.5, Decimal("4.0000"), 1),
    }
