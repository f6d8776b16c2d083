"""Benchmark contamination against a plain Python version."""

import random
import re

from propwatch.llm import decontaminate as d

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(text, items):
    own, hit, found = words(text), set(), set()
    for name, item in items:
        bench = words(item)
        n = min(13, len(bench))
        for i in range(len(bench) - n + 1 if n else 0):
            for at in range(len(own) - n + 1):
                if own[at:at + n] == bench[i:i + n]:
                    hit.update(range(at, at + n))
                    found.add(name)
    return len(own), len(hit), sorted(map(str, found)), len(hit) > 0 and 20 * len(hit) >= len(own)


def test_equals_plain_python(spark, monkeypatch):
    rng = random.Random(4)
    text = lambda n: " ".join(rng.choice(["the", "of", "Über", "x1", "sea", "🙂", "day"]) + rng.choice(["", ",", "."]) for _ in range(n))
    long = [" ".join(f"w{rng.randrange(40)}" for _ in range(60)) for _ in range(6)]
    items = [(2, long[0]), (10, long[1]), (3, "Rare phrase"), (4, None), (5, " ., "), (6, long[0][40:130]), (7, text(20)), (7, long[2])]
    texts = [None, "", "...", text(400), "a rare, PHRASE! and rare phrase", long[0], text(30) + " " + long[1][25:120] + " " + text(300),
             long[2].upper() + "\n" + long[0], "rare", "phrase", text(2000) + " rare phrase", items[6][1] + items[6][1]]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, n_words string").repartition(2)
    bench = spark.createDataFrame(items, "item_id int, text string")
    for shard, block in ((1 << 21, 1 << 20), (100, 50)):
        monkeypatch.setattr(d, "SHARD_BYTES", shard)
        monkeypatch.setattr(d, "QUERY_WORDS", block)
        got = {r[0]: tuple(r[1:]) for r in d.contamination(docs, bench).collect()}
        assert got == {i: brute(t, items) for i, t in enumerate(texts)}


def test_repeated_and_missing_ids_are_judged_by_their_texts(spark):
    bad, good = " ".join(f"b{i}" for i in range(15)), " ".join(f"g{i}" for i in range(15))
    rows = [(1, bad), (1, good), (None, good), (None, bad), (None, None)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, bad string")
    kept = d.keep_clean(docs, spark.createDataFrame([(1, bad)], "item_id int, text string"))
    assert kept.columns == docs.columns and {(r[0], r[1]) for r in kept.collect()} == {(1, good), (None, good), (None, None)}


def test_proximity(spark):
    docs = spark.createDataFrame([(1, "red old boat"), (2, "red boat"), (3, "red very old and big boat")], "doc_id int, text string")
    near = lambda slop: {r["doc_id"] for r in d.find_phrases(d.build_index(docs), d.phrases(["red boat"]), slop).collect() if r["spans"]}
    assert near(0) == {2} and near(1) == {1, 2}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id int, text string")
    none = docs.limit(0)
    assert d.contamination(none, docs.withColumnRenamed("doc_id", "item_id")).collect() == []
    assert [tuple(r) for r in d.contamination(docs, none.withColumnRenamed("doc_id", "item_id")).collect()] == [(1, 2, 0, [], False)]
