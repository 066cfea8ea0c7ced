"""The whole corpus pipeline on a small table."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_documents_become_windows(spark, small_dir):
    pieces = corpus_pipeline.run(spark, small_dir).cache()
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    kept = pieces.select("doc_id").distinct()
    assert kept.join(docs, "doc_id", "left_anti").isEmpty()
    assert 0.5 * docs.count() < kept.count() < docs.count()
    # Every id of a kept document lies in exactly one piece, and windows have no gaps.
    whole = pieces.groupBy("doc_id").agg(F.sum("length").alias("held"), F.max("doc_tokens").alias("all"))
    assert whole.where("held <> all").isEmpty()
    windows = pieces.groupBy("sequence_id").agg(F.sum("length").alias("held"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert windows.where("held <> end OR end > 2048").isEmpty()
