"""Corpus preparation jobs over a folder of tables: one function per query, ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.llm.bpe_codec import round_trips
from pricewise.llm.jaccard_join import jaccard_components
from pricewise.llm.line_rules import judge_documents
from pricewise.llm.packing import pack_documents
from pricewise.llm.personal_data import KINDS, find_personal_data, written_spans
from pricewise.llm.phrase_index import find_test_passages
from pricewise.llm.quality_model import score_quality
from pricewise.llm.suffix_dedup import remove_repeats
from pricewise.llm.token_store import read_ids, write_store
from pricewise.llm.toxicity_model import score_toxicity
from pricewise.llm.warc import read_archives, write_archives
from pricewise.session import run_folder
from pricewise.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents grouped by links of 0.9 Jaccard similarity over three-word shingles."""
    return jaccard_components(read_table(spark, data_dir, "documents"), width=3, percent=90)


def token_store_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store and read every one back by its key."""
    docs, folder = read_table(spark, data_dir, "documents"), run_folder(spark, "token-store")
    write_store(docs, folder, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    keys = spark.read.parquet(f"{folder}/entries").select("doc_id", "copy")
    return read_ids(spark, folder, keys).select("doc_id", "start", "n_tokens", "ids_crc32")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents cut into training windows of 2048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=1).drop("ids")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and list the records read back."""
    folder = run_folder(spark, "archives")
    archives = write_archives(read_table(spark, data_dir, "pages"), folder)
    return read_archives(spark, folder, archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def _remainder(divisor: int):
    """Remainder of the CRC-32 of the document id's digits."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labelled ones."""
    labels = read_table(spark, data_dir, "labels").where(_remainder(3) != 1)
    scored = score_quality(read_table(spark, data_dir, "documents"), labels)
    return scored.select("doc_id", (_remainder(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def line_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word and line measures of every document, and whether the rules keep it."""
    return judge_documents(read_table(spark, data_dir, "documents"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that repeat ten successive words of a benchmark item."""
    return find_test_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")).drop("spans")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labelled ones."""
    labels = read_table(spark, data_dir, "labels").where(_remainder(4) != 2)
    scored = score_toxicity(read_table(spark, data_dir, "documents"), labels, threshold=0.3)
    return scored.select("doc_id", (_remainder(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts of the exact kinds, and all spans."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    counts = [F.size(F.filter("base", lambda s: s.kind == k)).cast("long").alias(f"n_{kind}") for k, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(written_spans("base"), 256).alias("base_sha256"), written_spans("spans").alias("spans"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without 50-byte strings of earlier ones."""
    return remove_repeats(read_table(spark, data_dir, "documents")).drop("kept")


def encoded_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's ids and of the text that they decode to."""
    found = round_trips(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return found.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
