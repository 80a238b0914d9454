"""From raw documents to packed training sequences, one stored stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keelson.llm import benchmark_leaks, packing, quality_rules, secrets, similar_texts
from keelson.llm.frames import documents, settled, tokenizer_file


def good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule."""
    return quality_rules.keep_good(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of similar texts."""
    return similar_texts.one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return benchmark_leaks.without_leaks(docs, documents(spark, sf_dir, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take secrets out of the texts."""
    return secrets.redact(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay the documents' tokens into sequences."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", good_text),
    ("similar texts", one_of_each),
    ("benchmark leaks", without_benchmark),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each stage's result is stored before the next reads it."""
    docs = documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = settled(stage(spark, docs, sf_dir))
    return docs
