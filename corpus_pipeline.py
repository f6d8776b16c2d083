"""From raw documents to packed training sequences, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from propwatch.llm import decontaminate, packing, pii, quality, simhash
from propwatch.llm.queries import documents, word_tokenizer
from propwatch.session import run_dir


def good_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    return simhash.keep_one(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that don't repeat the benchmark."""
    return decontaminate.keep_clean(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def without_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, with personal data masked."""
    return pii.redact(docs)


def packed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Every document's token pieces: their ids, and the sequence and place that they take."""
    return packing.pack(packing.token_pieces(docs, word_tokenizer()))


STAGES = [
    ("quality rules", good_quality),
    ("near duplicates", one_of_each),
    ("benchmark decontamination", without_benchmarks),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages on the ``documents`` table; each reads what the one before wrote to the shared folder."""
    docs, folder = documents(spark, tables), run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
