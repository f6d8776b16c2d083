"""Corpus jobs over a folder of tables: each function takes (spark, tables_folder)."""

from __future__ import annotations

import os
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propwatch.llm import (clustering, decontaminate, language, licenses, mixing, packing, pii, quality, simhash, token_matrix,
                           whitening)


def documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def word_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality.quality_report(documents(spark, tables))


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data per document: counts, a digest of the spans of the four common kinds, and all spans."""
    common = ("email", "ip", "card", "phone")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    found = documents(spark, tables).select("doc_id", pii.spans_by_kind(F.col("text"), common).alias("s"))
    return found.select("doc_id", *[F.col("s.counts")[k].alias(f"n_{k}") for k in common],
                        F.sha2(listed("s.chosen"), 256).alias("base_sha256"), listed("s.all").alias("spans"))


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(documents(spark, tables)).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document stands in benchmark items, and in which."""
    found = decontaminate.contamination(documents(spark, tables), spark.read.parquet(f"{tables}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def packed_pieces(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """The sequence and place of every document's token pieces."""
    return packing.pack(packing.token_pieces(documents(spark, tables), tokenizer or word_tokenizer()).drop("ids"))


def token_sequences(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """All documents as rows of a token matrix, with segment lengths and positions."""
    return token_matrix.sequences(documents(spark, tables), tokenizer or word_tokenizer())


def license_notices(spark: SparkSession, tables: str) -> DataFrame:
    """The licences that every document names, and where."""
    return licenses.scan(documents(spark, tables))


def languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from four fifths of those that are marked with one."""
    docs = documents(spark, tables)
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    found = language.predict(docs, language.fit(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "runner_up", "ambiguous")


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of every document a mixture of one and a half times all words takes.

    Sources weigh 5, 2 and 1 in turn, by name, and none is taken more than twice."""
    rows = mixing.measured(documents(spark, tables))
    names = sorted(mixing.source_sizes(rows), key=lambda name: (name is None, name or ""))
    planned = mixing.plan(rows, dict(zip(names, cycle((5, 2, 1)))), share=1.5, most=2)
    return mixing.with_copies(rows, planned).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def embedding_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Every embedding with its cluster out of 40, the squared distance to its centroid and a digest of that."""
    found = clustering.cluster(spark.read.parquet(f"{tables}/embeddings.parquet"), k=40, rounds=5, dims=64, scale=256, salt="2:")
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.withColumn("centroid_sha256", digest).drop("centroid")


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Every embedding on the eight leading components of all, each with variance 1. Deviations beyond 64 bits are null."""
    found = whitening.whiten(spark.read.parquet(f"{tables}/embeddings.parquet"), components=8, scale=1024)
    return found.withColumn("deviation", F.col("deviation").try_cast("bigint"))
