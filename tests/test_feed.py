"""Delivered CSV lines: the Spark loader against a plain Python reading of the same files."""

from __future__ import annotations

import csv
import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from pricewise.plans import script_path
from pricewise.session import run_folder
from pricewise.sources import csv_io, feed
from pricewise.sources.store import TableStore
from pricewise.sources.tables import OBS_SCHEMA

MISSING = {"", "NA", "N/A", "NULL", "null", "nan", "NaN", "None"}
COLS = ["fact_id", "raw_date", "supermarket", "product_name", "price_gbp"]


def brute_force(lines):
    """Parse (file_name, line_no, line) rows one file at a time with the csv module.

    Returns (good rows keyed by (file_name, line_no), {(file_name, line_no): reason}).
    """
    files = {}
    for name, no, text in set(lines):
        files.setdefault(name, {})[no] = text
    good, bad = {}, {}
    for name, by_no in files.items():
        header = None
        for no in sorted(by_no):
            text = by_no[no].removeprefix("﻿") if no == 1 else by_no[no]
            text = text.rstrip("\r")
            if no == 1:
                header = next(csv.reader([text]))
                continue
            if text == "":
                continue
            fields = next(csv.reader([text]))
            if len(fields) != len(header):
                bad[(name, no)] = "count"
                continue
            rec = {c: fields[header.index(c)] if c in header else None for c in COLS}
            rec = {c: (None if v is None or v in MISSING else v) for c, v in rec.items()}
            if rec["fact_id"] is None:
                bad[(name, no)] = "fact_id"
                continue
            if rec["raw_date"] is not None:
                try:
                    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", rec["raw_date"]):
                        raise ValueError
                    rec["raw_date"] = dt.date.fromisoformat(rec["raw_date"])
                except ValueError:
                    bad[(name, no)] = "date"
                    continue
            if rec["price_gbp"] is not None:
                if not re.fullmatch(r"-?\d+(\.\d+)?", rec["price_gbp"]):
                    bad[(name, no)] = "price"
                    continue
                rec["price_gbp"] = Decimal(rec["price_gbp"]).quantize(Decimal("0.01"), ROUND_HALF_UP)
            good[(name, no)] = tuple(rec[c] for c in COLS)
    return good, bad


def _lines_df(spark, lines):
    return spark.createDataFrame(lines, "file_name string, line_no long, line string")


# Made-up delivery files: reordered header with a byte-order mark, carriage
# returns, missing-value tokens, padded quoted names, short lines, bad dates
# and prices, a blank line, and a file listed twice.
HANDMADE = [
    ("a.csv", 1, "﻿price_gbp,fact_id,supermarket,raw_date,product_name\r"),
    ("a.csv", 2, '2.505,F1,Brook Lane,2026-01-01," Milk, whole "\r'),
    ("a.csv", 3, "NA,F2,NULL,2026-01-02,Bread\r"),
    ("a.csv", 4, "1.00,F3,Brook Lane,31/10/2025,Eggs\r"),
    ("a.csv", 5, "\r"),
    ("a.csv", 6, "£2.50,F4,Brook Lane,2026-01-01,Tea\r"),
    ("a.csv", 7, "1.00,F5,Brook Lane\r"),
    ("a.csv", 8, "2,50,F6,Brook Lane,2026-01-01,Jam"),
    ("b.csv", 1, "fact_id,raw_date,supermarket,product_name,price_gbp"),
    ("b.csv", 2, ",2026-01-01,Brook Lane,Milk,1.00"),
    ("b.csv", 3, "F1,2026-02-30,Brook Lane,Milk,1.00"),
    ("b.csv", 4, "F1,2026-01-03,  tarnside ,Milk,-0.004"),
    ("b.csv", 1, "fact_id,raw_date,supermarket,product_name,price_gbp"),
    ("b.csv", 2, ",2026-01-01,Brook Lane,Milk,1.00"),
    ("b.csv", 3, "F1,2026-02-30,Brook Lane,Milk,1.00"),
    ("b.csv", 4, "F1,2026-01-03,  tarnside ,Milk,-0.004"),
]


def _spark_parse(spark, lines):
    parsed = feed.parse_lines(_lines_df(spark, lines))
    good = {
        (r.file_name, r.line_no): tuple(r[c] for c in COLS)
        for r in feed.good_lines(parsed).collect()
    }
    bad = {(r.file_name, r.line_no): r.reason for r in feed.rejected_lines(parsed).collect()}
    return good, bad


def test_handmade_lines(spark):
    good, bad = _spark_parse(spark, HANDMADE)
    exp_good, exp_bad = brute_force(HANDMADE)
    assert good == exp_good
    assert set(bad) == set(exp_bad)
    assert all(bad.values())
    assert good[("a.csv", 2)] == ("F1", dt.date(2026, 1, 1), "Brook Lane", " Milk, whole ", Decimal("2.51"))
    assert good[("a.csv", 3)][2] is None and good[("a.csv", 3)][4] is None


def test_delivered_feed_matches_brute_force(spark, data_root):
    path = f"{data_root}/sf0.01/feed_lines.parquet"
    table = pq.read_table(path).to_pylist()
    lines = [(r["file_name"], r["line_no"], r["line"]) for r in table]
    exp_good, exp_bad = brute_force(lines)
    parsed = feed.parse_lines(spark.read.parquet(path))
    good = {(r.file_name, r.line_no): tuple(r[c] for c in COLS) for r in feed.good_lines(parsed).collect()}
    bad = {(r.file_name, r.line_no) for r in feed.rejected_lines(parsed).collect()}
    assert bad == set(exp_bad)
    assert good == exp_good


def test_last_line_wins_and_reload_changes_nothing(spark):
    store = TableStore(spark, run_folder(spark, "feed-test"))
    lines = _lines_df(spark, HANDMADE)
    first = sorted(tuple(r) for r in script_path.load_staging_from_csv(store, lines).collect())
    again = sorted(tuple(r) for r in script_path.load_staging_from_csv(store, lines).collect())
    assert first == again
    by_key = {r[0]: r for r in first}
    # b.csv line 4 comes after a.csv line 2 in file order and replaces F1 whole.
    assert by_key["F1"][2] == "  tarnside " and by_key["F1"][4] == Decimal("0.00")
    assert store.read("rejected_lines").count() == 6


def test_csv_export_keeps_text(spark):
    rows = [
        ("F1", dt.date(2026, 1, 1), "  Brook Lane ", '\tMilk, "whole"  ', Decimal("1.50")),
        ("F2", dt.date(2026, 1, 2), "Cheapside", "Crème", Decimal("0.10")),
    ]
    df = spark.createDataFrame(rows, OBS_SCHEMA)
    path = f"{run_folder(spark, 'csv-export')}/out"
    csv_io.write_csv(df, path)
    back = sorted(tuple(r) for r in csv_io.read_csv(spark, path, OBS_SCHEMA).collect())
    assert back == sorted(rows)


@pytest.mark.parametrize("bad", ["abc", "2026-02-30"])
def test_typed_read_fails_on_malformed_values(spark, bad):
    path = f"{run_folder(spark, 'csv-bad')}/in"
    spark.createDataFrame(
        [("F1", bad if "-" in bad else "2026-01-01", "Brook Lane", "Milk", bad if "-" not in bad else "1.00")],
        "fact_id string, raw_date string, supermarket string, product_name string, price_gbp string",
    ).write.option("header", "true").csv(path)
    with pytest.raises(Exception):
        csv_io.read_csv(spark, path, OBS_SCHEMA).collect()
