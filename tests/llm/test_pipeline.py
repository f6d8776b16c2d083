"""The corpus pipeline on odd rows: decisions take effect and columns stay."""

import os

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from propwatch.llm import quality
from propwatch.llm.queries import word_tokenizer


def test_stages_on_odd_rows(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, kept = docs.columns, set(quality.quality_report(docs).where("kept").toPandas()["doc_id"])
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables).checkpoint()
        assert docs.columns == columns and 0 < docs.count() <= before, name
        before = docs.count()
        if name == "quality rules":
            assert {r["doc_id"] for r in docs.select("doc_id").collect()} == kept
    last = corpus_pipeline.STAGES[-1][1](spark, docs, tables)
    assert last.where("piece = 0").count() == before
    # The packed ids are those of the documents as the stages before left them.
    packed, whole = {}, Tokenizer.from_file(word_tokenizer())
    for r in last.orderBy("piece").collect():
        packed[r["doc_id"]] = packed.get(r["doc_id"], b"") + r["ids"]
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert len(texts) == before
    for d, text in texts.items():
        assert np.frombuffer(packed[d], "<u4").tolist() == [*whole.encode(text, add_special_tokens=False).ids, 0]


def test_whole_run(spark):
    assert corpus_pipeline.run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")).count() > 0
