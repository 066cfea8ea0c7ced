"""Prepare a document corpus for training, one written table per stage.

Toxic documents go first, then all but one of each group of near duplicates
and the documents that repeat benchmark items; personal data is masked in the
rest, which is cut into training windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.llm.jaccard_join import jaccard_components
from pricewise.llm.packing import pack_documents
from pricewise.llm.personal_data import redact
from pricewise.llm.phrase_index import find_test_passages
from pricewise.llm.queries import tokenizer_file
from pricewise.llm.toxicity_model import drop_toxic
from pricewise.session import run_folder
from pricewise.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on the labelled ones, lets pass."""
    return drop_toxic(docs, read_table(spark, data_dir, "labels"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group (five-word shingles, similarity of 0.8)."""
    groups = jaccard_components(docs, width=5, percent=80)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that repeat no ten successive words of a benchmark item."""
    leaked = find_test_passages(docs, read_table(spark, data_dir, "benchmark")).where("contaminated").select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti").select(*docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    masked = redact(docs)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training windows of 2048 tokens, a row per piece of a document."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=1)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("benchmark_decontamination", without_benchmark),
    ("personal_data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each is written and read again by the next."""
    docs, folder = read_table(spark, data_dir, "documents"), run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
