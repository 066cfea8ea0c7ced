"""The versioned table store: commits, replays, empty reads, no overwrites."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import types as T

from pricewise.session import run_folder
from pricewise.sources.csv_io import export_csv, read_csv, read_export
from pricewise.sources.store import TableStore


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_versions_reads_and_pinned_replay(spark):
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])
    store = TableStore(spark, run_folder(spark, "store"), {"t": schema})
    assert store.read("t").count() == 0 and store.versions("t") == []
    one = spark.createDataFrame([("a", 1)], store.schemas["t"])
    two = spark.createDataFrame([("a", 1), ("b", 2)], store.schemas["t"])
    store.write("t", one)
    store.write("t", two)
    assert store.versions("t") == [1, 2]
    assert _rows(store.read("t")) == [("a", 1), ("b", 2)]
    assert _rows(store.read_before("t", 2)) == [("a", 1)]
    assert store.read_before("t", 1).count() == 0
    # Asking for a committed version again writes nothing and returns its folder.
    path = store.write("t", one, version=2)
    assert path == store.committed("t")[2]
    assert _rows(store.read_version("t", 2)) == [("a", 1), ("b", 2)]


def test_uncommitted_folder_is_ignored(spark):
    root = run_folder(spark, "store-partial")
    store = TableStore(spark, root)
    store.write("t", spark.createDataFrame([("a", 1)], "k string, v long"))
    # A folder left by a write that never committed (no _SUCCESS marker).
    partial = f"{root}/t/v000002-deadbeef"
    spark.createDataFrame([("zz", 9)], "k string, v long").write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(partial)
    assert not os.path.exists(partial.removeprefix("file:") + "/_SUCCESS")
    assert store.versions("t") == [1]
    assert _rows(store.read("t")) == [("a", 1)]
    store.write("t", spark.createDataFrame([("b", 2)], "k string, v long"))
    assert _rows(store.read("t")) == [("b", 2)]


def test_failed_write_leaves_current_version(spark):
    store = TableStore(spark, run_folder(spark, "store-fail"))
    store.write("t", spark.createDataFrame([("a", 1)], "k string, v long"))
    bad = spark.createDataFrame([("x",)], "s string").selectExpr("s AS k", "CAST(s AS BIGINT) AS v")
    with pytest.raises(Exception):
        store.write("t", bad)
    assert _rows(store.read("t")) == [("a", 1)]


def test_second_export_replaces_the_first_for_every_reader(spark):
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])
    exports = TableStore(spark, run_folder(spark, "exports"))
    with pytest.raises(FileNotFoundError):
        read_export(exports, "prices", schema)
    export_csv(exports, "prices", spark.range(100).selectExpr("concat(' k', id) AS k", "id AS v").repartition(4))
    first = exports.current_path("prices")
    export_csv(exports, "prices", spark.createDataFrame([(" a,b ", 1)], schema))
    assert _rows(read_export(TableStore(spark, exports.root), "prices", schema)) == [(" a,b ", 1)]
    assert read_csv(spark, first, schema).count() == 100
